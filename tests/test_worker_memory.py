"""Tests for Python worker memory usage when encoding messages as vectors."""

import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from postsieve.operators.embedding import Embedding, _build_mean_encoder
from postsieve.operators.lookup import BROADCAST_THRESHOLD_BYTES, TermLookup

WORDS, DIM = 50_000, 128
TABLE_BYTES = WORDS * DIM * 4


def make_lookup_df(spark, vocab_size: int):
    return spark.range(vocab_size, numPartitions=4).selectExpr(
        "concat('w', id) AS term", f"array_repeat(float(id), {DIM}) AS numbers"
    )


@pytest.mark.parametrize(
    ("directions", "expected"),
    [(None, [25_000] * DIM), (np.ones((1, DIM)), [25_000 * DIM])],
)
def test_task_does_not_copy_word_vectors(spark, directions, expected):
    encoder = _build_mean_encoder(directions)

    def profiling_encoder(vectors: np.ndarray):
        tracemalloc.start()
        encode = encoder(vectors)
        allocated_bytes = (
            tracemalloc.get_traced_memory()[1] + pa.total_allocated_bytes()
        )
        tracemalloc.stop()
        return lambda hits: [
            encode(hits)[-1],
            pa.array([allocated_bytes] * len(hits.n_terms)),
        ]

    message_df = spark.range(1, numPartitions=1).selectExpr("'w1 w49999' AS text")
    lookup = TermLookup(make_lookup_df(spark, WORDS), DIM, [])
    [row] = lookup.encode(
        message_df, profiling_encoder, "mean array<double>, added bigint"
    ).collect()
    assert row.mean == expected
    assert row.added < TABLE_BYTES / 4


@pytest.mark.parametrize("broadcast_bytes", [BROADCAST_THRESHOLD_BYTES, 0])
def test_long_messages_are_tokenized_in_bounded_chunks(spark, broadcast_bytes):
    def counting_encoder(vectors: np.ndarray):
        return lambda hits: [
            pa.array(np.diff(hits.bounds)),
            pa.array([len(hits.rows)] * len(hits.n_terms)),
        ]

    messages_df = spark.range(40, numPartitions=1).selectExpr(
        "id", "repeat('w1 ', 100000) AS text"
    )
    lookup = TermLookup(make_lookup_df(spark, 3), DIM, [], broadcast_bytes)
    rows = lookup.encode(
        messages_df, counting_encoder, "n_known bigint, at_once bigint"
    ).collect()
    assert sorted((row.id, row.n_known) for row in rows) == [
        (i, 100_000) for i in range(40)
    ]
    assert max(row.at_once for row in rows) < 1_000_000


def test_mean_vectors_include_all_terms_for_long_and_equal_length_messages(spark):
    lengths = [0, 1, 1023, 1024, 1025, 3000, *[7] * 400]
    rows = [(i, " ".join(f"w{i + k}" for k in range(n))) for i, n in enumerate(lengths)]
    messages_df = spark.createDataFrame(rows, "id int, text string").coalesce(1)
    embedding = Embedding(
        make_lookup_df(spark, 4000).toDF("word", "vector"), DIM, [], "counting"
    )
    means = {row.id: row.feature for row in embedding.transform(messages_df).collect()}
    assert means == {i: [i + max(n - 1, 0) / 2] * DIM for i, n in enumerate(lengths)}
