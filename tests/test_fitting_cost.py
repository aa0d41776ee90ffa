"""Tests that feature fitting pre-aggregates before shuffling and matches reference results."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from postsieve.operators import lookup, word2vec
from postsieve.operators.terms import term_statistics, term_totals
from tests.compare import assert_same_rows


@pytest.mark.parametrize("count", [term_totals, term_statistics])
def test_term_counting_does_not_explode_tokens(spark, capsys, count):
    # Synthetic edge-case message bodies.
    texts = [
        "Cash the  cash\tnow ",
        "",
        " \n",
        None,
        " İ ΟΔΟΣ now",
        "cash " * 500_000,
        "The now",
    ]
    messages_df = spark.createDataFrame(
        [(text,) for text in texts], "text string"
    ).coalesce(1)
    counts_df = count(messages_df, ["THE"])
    counts_df.explain()
    assert "Generate" not in capsys.readouterr().out
    expected_df = term_statistics(messages_df, ["THE"], F.count("*"))
    assert_same_rows(counts_df, expected_df.select(*counts_df.columns))


def test_lookup_deduplicates_tokens_within_block():
    texts = pa.concat_tables(
        [pa.table({"_for": [7, 7], "text": ["b A b", "a  c"]})] * 2
    )
    distinct_tokens = lookup._get_distinct_block_tokens(texts).sort_by("term")
    assert distinct_tokens.to_pydict() == {"_for": [7] * 4, "term": ["", "a", "b", "c"]}


@pytest.mark.parametrize("dim", [3, 32, 50, 128])
def test_vector_sum_uses_whole_stage_codegen_for_any_dimension(spark, capsys, dim):
    vectors = np.arange(6 * dim, dtype=np.float32).reshape(6, dim)
    chunks = pa.Table.from_batches(word2vec._chunk_vectors(np.arange(6) % 2, vectors))
    totals_df = word2vec._sum_by_word(spark.createDataFrame(chunks), dim)
    totals = {row.word_id: row.total for row in totals_df.collect()}
    assert totals == {
        word_id: vectors[word_id::2].sum(axis=0).tolist() for word_id in (0, 1)
    }
    totals_df.explain()
    final_plan = capsys.readouterr().out.partition("Initial Plan")[0]
    aggregate_lines = [
        line for line in final_plan.splitlines() if " HashAggregate" in line
    ]
    assert aggregate_lines
    assert all("*(" in line for line in aggregate_lines)


@pytest.mark.parametrize("rows", [[4], [2, 2, 2], [3, 0, 1], [1, 4, 1, 0, 4, 1, 1, 3]])
def test_adagrad_step_sums_gradients_of_repeated_rows(rows):
    rows, optimizer = np.array(rows), word2vec._AdaGrad(np.ones((5, 3), np.float32), 8)
    gradients = np.random.default_rng(0).normal(size=(len(rows), 3)).astype(np.float32)
    optimizer.gradients_of(rows)[:] = gradients
    optimizer.step(rows)
    gradient_sums = np.array([gradients[rows == row].sum(axis=0) for row in range(5)])
    rates = word2vec.LEARNING_RATE / np.sqrt(
        1 + np.square(gradient_sums).sum(axis=1, keepdims=True)
    )
    assert optimizer.values == pytest.approx(1 + rates * gradient_sums)
