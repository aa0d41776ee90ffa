import math
from collections import defaultdict
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from postsieve.llm.quality import (
    FtrlOptimizer,
    QualityModel,
    QualitySettings,
    hashed_ngrams,
)
from postsieve.llm.sampling import bounded_sample
from postsieve.sources.local import create_local_df
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, documents, generate_text

SMALL_SETTINGS = QualitySettings(hash_bits=14, shards=3, epochs=2)


def labels(spark, pairs):
    rows = [
        {"doc_id": doc_id, "quality": quality, "text": "mine"}
        for doc_id, quality in pairs
    ]
    return create_local_df(spark, rows, "doc_id bigint, quality int, text string")


def vectors(*texts) -> list[dict]:
    bounds, indices, values = hashed_ngrams(pa.array(texts, pa.string()))
    parts = zip(
        np.split(indices, bounds[1:-1]), np.split(values, bounds[1:-1]), strict=True
    )
    return [dict(zip(*part, strict=True)) for part in parts]


def test_ftrl_updates_match_published_algorithm():
    settings = QualitySettings(alpha=0.3, beta=1, l1=0.2, l2=0.1)
    rng = np.random.default_rng(1)
    optimizer = FtrlOptimizer(np.zeros((2, 30)), settings)
    z = defaultdict(float)
    n = defaultdict(float)

    def compute_weight(i: int) -> float:
        thresholded_z = z[i] - math.copysign(0.2, z[i])
        return (
            0.0
            if abs(z[i]) <= 0.2
            else -thresholded_z / ((1 + math.sqrt(n[i])) / 0.3 + 0.1)
        )

    for _ in range(60):
        indices, x, label = (
            rng.choice(30, 4, replace=False),
            rng.random(4),
            rng.integers(2),
        )
        optimizer.learn(indices, x, label)
        prev_weights = [compute_weight(i) for i in indices]
        error = 1 / (1 + math.exp(-np.dot(prev_weights, x))) - label
        for i, value, w in zip(indices, x, prev_weights, strict=True):
            gradient = error * value
            z[i] += (
                gradient - (math.sqrt(n[i] + gradient**2) - math.sqrt(n[i])) / 0.3 * w
            )
            n[i] += gradient**2
    assert optimizer.weights() == pytest.approx([compute_weight(i) for i in range(30)])
    assert 0 < np.count_nonzero(optimizer.weights()) < 30


def test_features_are_per_document_unigrams_and_bigrams():
    _, text_vector, empty_vector, null_vector, _ = vectors(
        "x", "a b c a b", "", None, "y"
    )
    assert [text_vector] == vectors("a b c a b")
    assert sorted(text_vector.values()) == pytest.approx(
        np.sqrt(np.array([1, 1, 1, 2, 2, 2, 9]) / 9)
    )
    assert empty_vector == null_vector == {2**19: 1}


def test_repetition_features_share_two_buckets_across_words():
    left, right = vectors("la la la la", "Ho. Ho. Ho.")
    assert len(left.keys() & right.keys() - {2**19}) == 2


def test_detects_unseen_low_quality_text_regardless_of_partitioning(spark):
    texts = [generate_text(i, 50) if i % 2 else f"junk{i} " * 50 for i in range(90)]
    docs_df = documents(spark, [*enumerate(texts), *EDGE_CASE_DOCUMENTS])
    edge_case_labels = [
        (None, 0),
        (1, None),
        (2, 7),
        (900, 0),
        (900, 1),
        (905, 1),
        (907, 1),
        (5000, 1),
    ]
    labels_df = labels(spark, [(i, i % 2) for i in range(60)] + edge_case_labels)
    model = QualityModel.fit(docs_df, labels_df, SMALL_SETTINGS)
    repartitioned_model = QualityModel.fit(
        docs_df.repartition(7), labels_df, SMALL_SETTINGS
    )
    assert np.array_equal(model.weights, repartitioned_model.weights)

    scored = model.score(docs_df).collect()
    assert len(scored) == 90 + len(EDGE_CASE_DOCUMENTS) and all(
        0 <= row.score <= 1 for row in scored
    )
    scores = {row.doc_id: row.score for row in scored}
    assert [int(scores[i] >= 0.5) for i in range(60, 90)] == [0, 1] * 15
    assert scores[900] == scores[901]


def test_untrained_model_returns_neutral_score(spark):
    model = QualityModel.fit(
        documents(spark, []), labels(spark, []), replace(SMALL_SETTINGS, epochs=1)
    )
    assert model.score(documents(spark, [(1, "words")])).first().score == 0.5
    assert model.score(documents(spark, [])).isEmpty()


def test_bounded_sample_selects_rows_with_smallest_hashes(spark):
    df = spark.range(20_000)
    expected = (
        df.selectExpr("id", "xxhash64(id) AS hash")
        .orderBy("hash")
        .select("id")
        .take(50)
    )
    assert bounded_sample(df, 50, "id").collect() == expected
