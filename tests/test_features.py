"""Tests for embeddings and TF-IDF: MLlib parity and results above and below size thresholds."""

import numpy as np
import pytest
from pyspark.ml import Pipeline
from pyspark.ml.feature import IDF, CountVectorizer, VectorAssembler, Word2Vec
from pyspark.ml.functions import vector_to_array
from pyspark.sql.functions import col, length, lit, spark_partition_id

from postsieve.functions.text import terms
from postsieve.models.catalog import Catalog
from postsieve.models.folder import ModelFolder
from postsieve.operators.embedding import Embedding
from postsieve.operators.tfidf import TfIdf, append_entry, fit_vocabulary
from postsieve.sources import tables
from tests import plain
from tests.compare import assert_same_rows, collect_rows
from tests.samples import STOP_WORDS


@pytest.fixture(scope="module")
def mail(spark, awkward_dir):
    return tables.read_mail_with_body(spark, awkward_dir).select("mail_id", "text")


@pytest.fixture(scope="module")
def embedding(spark, awkward_dir):
    return Catalog(spark, awkward_dir).embedding(32)


@pytest.fixture(scope="module")
def tfidf(mail):
    return TfIdf.fit(mail, STOP_WORDS)


def test_mean_vectors_match_mllib(mail):
    terms_df = mail.withColumn("terms", terms(STOP_WORDS))
    model = Word2Vec(vectorSize=8, seed=1, inputCol="terms", outputCol="mean").fit(
        terms_df
    )
    mllib_df = model.transform(terms_df).withColumn(
        "feature", vector_to_array(col("mean"))
    )
    actual_df = Embedding.from_mllib(model, STOP_WORDS).transform(mail)
    assert_same_rows(
        actual_df.select("mail_id", "feature"), mllib_df.select("mail_id", "feature")
    )


def test_cogroup_embedding_matches_broadcast_embedding(mail, embedding, capsys):
    large_embedding = Embedding(
        embedding.words, 32, STOP_WORDS, "large", broadcast_bytes=0
    )
    assert_same_rows(large_embedding.transform(mail), embedding.transform(mail))
    assert_same_rows(large_embedding.coverage(mail), embedding.coverage(mail))
    assert large_embedding.transform(mail.limit(0)).count() == 0
    large_embedding.transform(mail).explain()
    assert "CoGroups" in capsys.readouterr().out


def test_duplicate_texts_are_distributed_across_partitions(spark, setting, embedding):
    setting("spark.sql.adaptive.enabled", "false")
    large_embedding = Embedding(
        embedding.words, 32, STOP_WORDS, "large", broadcast_bytes=0
    )
    df = large_embedding.transform(
        spark.range(800).select(lit("free cash").alias("text"))
    )
    partition_sizes = [
        row["count"] for row in df.groupBy(spark_partition_id()).count().collect()
    ]
    assert max(partition_sizes) < sum(partition_sizes) == 800


def test_large_word_vectors_are_projected_before_broadcast(mail, embedding, capsys):
    large_embedding = Embedding(
        embedding.words, 32, STOP_WORDS, "large", broadcast_bytes=1000
    )
    directions = np.random.default_rng(0).normal(size=(2, 32))
    assert_same_rows(
        large_embedding.project(mail, directions), embedding.project(mail, directions)
    )
    large_embedding.project(mail, directions).explain()
    assert "Exchange" not in capsys.readouterr().out


def test_broadcast_word_vectors_avoid_shuffle(mail, embedding, capsys):
    embedding.transform(mail).explain()
    assert "Exchange" not in capsys.readouterr().out


def test_invalid_utf8_is_treated_as_out_of_vocabulary(spark, embedding):
    # Synthetic, deliberately corrupted text: "cash", a space and an invalid UTF-8 byte.
    corrupted_df = spark.sql("SELECT CAST(X'6361736820FF' AS STRING) AS text")
    assert embedding.coverage(corrupted_df).first() == (2, 1)


def test_vocabulary_is_truncated_by_count_then_code_point(spark):
    texts_df = spark.createDataFrame([("b b b 🎁 🎁 ￮ ￮ z z once",)], "text string")
    vocabulary_df = fit_vocabulary(texts_df, [], size=3).select(
        "term_index", "term", "n"
    )
    assert sorted(vocabulary_df.collect()) == [(0, "b", 3), (1, "z", 2), (2, "￮", 2)]


def test_assembled_vectors_match_mllib(mail, tfidf):
    with_length_df = mail.withColumn("length", length("text"))
    stages = [
        CountVectorizer(inputCol="terms", outputCol="counts"),
        IDF(inputCol="counts", outputCol="weights"),
        VectorAssembler(inputCols=["weights", "length"], outputCol="assembled"),
    ]
    terms_df = with_length_df.withColumn("terms", terms(STOP_WORDS))
    model = Pipeline(stages=stages).fit(terms_df)
    mllib_vectors = dict(
        model.transform(terms_df).select("mail_id", "assembled").collect()
    )
    term_to_index = dict(tfidf.vocabulary.select("term", "term_index").collect())
    mllib_order = [term_to_index[term] for term in model.stages[0].vocabulary] + [
        tfidf.width
    ]

    for row in append_entry(
        tfidf.transform(with_length_df), tfidf.width, "length"
    ).collect():
        dense = np.zeros(tfidf.width + 1)
        dense[row.indices] = row.feature
        np.testing.assert_allclose(
            dense[mllib_order], mllib_vectors[row.mail_id].toArray()
        )


def test_zero_idf_term_has_weight_row_but_no_sparse_entry(spark):
    texts_df = spark.createDataFrame(
        [(1, "x y x"), (2, "x z"), (3, "x")], "id long, text string"
    )
    model = TfIdf.fit(texts_df, [])
    weights = {
        (row.id, row.term): row.weight for row in model.term_weights(texts_df).collect()
    }
    rare_idf = pytest.approx(np.log(2))
    assert weights == {
        (1, "x"): 0,
        (2, "x"): 0,
        (3, "x"): 0,
        (1, "y"): rare_idf,
        (2, "z"): rare_idf,
    }
    indices = dict(model.transform(texts_df).select("id", "indices").collect())
    assert indices == {1: [1], 2: [2], 3: []}


def test_normalized_tfidf_projection_matches_dot_product(mail):
    model = TfIdf.fit(mail, STOP_WORDS, size=10, unit_length=True)
    direction = np.arange(10.0)
    projected = dict(model.project(mail, direction[None]).collect())
    for row in model.transform(mail).collect():
        assert np.linalg.norm(row.feature) == pytest.approx(1 if row.indices else 0)
        assert projected[row.mail_id] == pytest.approx(
            [direction[row.indices] @ row.feature]
        )


def test_non_broadcast_tfidf_matches_broadcast_tfidf(mail, tfidf):
    sizes = (tfidf.width, tfidf.n_messages)
    large_tfidf = TfIdf(
        tfidf.vocabulary, *sizes, STOP_WORDS, "large", broadcast_bytes=0
    )
    assert_same_rows(large_tfidf.transform(mail), tfidf.transform(mail))


def test_with_axes_projects_mean_vectors(mail, embedding):
    axes = np.random.default_rng(0).normal(size=(2, 32))
    unprojected = collect_rows(embedding.transform(mail).orderBy("mail_id"))
    projected = collect_rows(
        embedding.with_axes(axes).transform(mail).orderBy("mail_id")
    )
    expected = plain.columns_to_array(unprojected, "feature") @ axes.T
    np.testing.assert_allclose(
        plain.columns_to_array(projected, "feature"), expected, atol=1e-12
    )


def test_features_save_load_round_trip(spark, tmp_path, mail, embedding, tfidf):
    for features in (embedding, embedding.with_axes(np.eye(2, 32, 5)), tfidf):
        ModelFolder(spark, str(tmp_path)).save_features(features)
        loaded = ModelFolder(spark, str(tmp_path)).features()
        assert (loaded.feature_id, loaded.width) == (
            features.feature_id,
            features.width,
        )
        assert_same_rows(loaded.transform(mail), features.transform(mail))
    assert loaded.n_messages == mail.count()
