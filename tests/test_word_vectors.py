"""Tests for word vector training: vocabulary, determinism and embedding quality."""

from collections import Counter

import numpy as np
import pytest
from pyspark.ml.feature import Word2Vec
from pyspark.sql.functions import desc

from postsieve.functions.text import terms
from postsieve.models.folder import ModelFolder
from postsieve.operators.batches import batch_by_number, batch_by_arrival_second
from postsieve.operators.embedding import Embedding
from postsieve.operators.word2vec import SHARD_TERMS, WordVectorTrainer, learn_embedding
from postsieve.plans.common import read_labelled_records
from postsieve.plans.terms_sql import TERM_COUNTS_BY_CLASS
from postsieve.plans.vectors import train_word_vectors
from postsieve.sources import tables
from postsieve.sources.workspace import cached
from tests import plain
from tests.compare import assert_same_rows, collect_rows, run_sql


def term_counts(data_dir: str) -> tuple[Counter, Counter]:
    """Return total and spam-only term counts for the training feed."""
    total_counts, spam_counts = Counter(), Counter()
    for row in run_sql(data_dir, TERM_COUNTS_BY_CLASS):
        total_counts[row["term"]] += row["n"]
        spam_counts[row["term"]] += row["n"] * (row["class"] == "spam")
    return total_counts, spam_counts


@pytest.fixture(scope="module")
def learned(spark, large_dir, tmp_path_factory) -> Embedding:
    model_dir = str(tmp_path_factory.mktemp("words"))
    train_word_vectors(spark, large_dir, model_dir)
    return ModelFolder(spark, model_dir).features()


def test_every_term_meeting_min_count_has_vector(spark, data_dir):
    words = collect_rows(train_word_vectors(spark, data_dir))
    total_counts, _ = term_counts(data_dir)
    assert sorted((w["word"], w["n"]) for w in words) == sorted(
        i for i in total_counts.items() if i[1] >= 5
    )
    for word in words:
        assert len(word["vector"]) == 32
        assert np.isfinite(word["vector"]).all()
        assert any(word["vector"])


def test_nearest_neighbours_have_same_class(learned, large_dir):
    assert learned.shard_terms == SHARD_TERMS
    assert nearest_neighbour_accuracy(learned, large_dir) >= 0.9


@pytest.mark.parametrize(
    ("shard_terms", "shards"), [(10**9, [1]), (10_000, range(32, 200))]
)
def test_nearest_neighbour_accuracy_with_one_or_many_shards(
    spark, large_dir, shard_terms, shards
):
    with cached(
        batch_by_arrival_second(read_labelled_records(spark, large_dir, "train_lines"))
    ) as messages_df:
        trainer = WordVectorTrainer(
            messages_df, tables.stop_words(spark, large_dir), shard_terms
        )
        assert trainer.shards in shards
        assert nearest_neighbour_accuracy(trainer.fit(32), large_dir) >= 0.9


def nearest_neighbour_accuracy(embedding: Embedding, large_dir: str) -> float:
    total_counts, spam_counts = term_counts(large_dir)
    spam_ratio = {
        term: spam_counts[term] / n for term, n in total_counts.items() if n >= 50
    }
    discriminative_words = [
        row
        for row in collect_rows(embedding.words)
        if abs(spam_ratio.get(row["word"], 0.5) - 0.5) >= 0.25
    ]
    vectors = plain.columns_to_array(discriminative_words, "vector")
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    nearest = (vectors @ vectors.T - 3 * np.eye(len(vectors))).argmax(axis=1)
    is_spam = np.array([spam_ratio[row["word"]] > 0.5 for row in discriminative_words])
    return np.mean(is_spam[nearest] == is_spam)


def test_classification_accuracy_is_comparable_to_mllib_word2vec(
    spark, learned, large_dir
):
    train_df, test_df = (
        read_labelled_records(spark, large_dir, f"{name}_lines")
        for name in ("train", "test")
    )
    sentences_df = train_df.select(terms(learned.stop_words).alias("terms"))
    mllib_model = Word2Vec(vectorSize=32, seed=42, inputCol="terms").fit(sentences_df)

    def least_squares_accuracy(embedding: Embedding) -> float:
        train_rows, test_rows = (
            collect_rows(embedding.transform(df.select("label", "text")))
            for df in (train_df, test_df)
        )
        design_matrix = np.column_stack(
            [plain.columns_to_array(train_rows, "feature"), np.ones(len(train_rows))]
        )
        *weights, intercept = np.linalg.lstsq(
            design_matrix, 2 * plain.columns_to_array(train_rows, "label") - 1
        )[0]
        return plain.accuracy(test_rows, weights, intercept)

    mllib_accuracy = least_squares_accuracy(
        Embedding.from_mllib(mllib_model, learned.stop_words)
    )
    assert least_squares_accuracy(learned) >= mllib_accuracy - 0.01


def test_vectors_are_independent_of_row_order_and_partitioning(spark, small_dir):
    messages_df = batch_by_number(tables.read_mail_with_body(spark, small_dir))
    reordered_df = messages_df.repartition(5).sortWithinPartitions(desc("text"))
    assert_same_rows(
        learn_embedding(messages_df, [], 8).words,
        learn_embedding(reordered_df, [], 8).words,
    )


def test_training_is_stable_with_single_word_vocabulary(spark):
    messages_df = spark.createDataFrame(
        [(1, "again " * 200_000), (2, " ")], "place long, text string"
    )
    [word] = learn_embedding(messages_df, [], 4).words.collect()
    assert (word.word, word.n) == ("again", 200_000)
    assert 0 < np.linalg.norm(word.vector) < 10
