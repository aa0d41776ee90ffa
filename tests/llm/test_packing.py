from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from postsieve.llm.packing import (
    assemble_sequences,
    chunk_documents,
    pack_chunks,
    plan_best_fit,
)
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    count_by_columns,
    documents,
    generate_text,
)


def best_fit_decreasing(lengths: list[int], capacity: int) -> list[list[int]]:
    sequences = []
    for length in sorted(lengths, reverse=True):
        candidates = [
            sequence for sequence in sequences if sum(sequence) + length <= capacity
        ]
        if candidates:
            max(candidates, key=sum).append(length)
        else:
            sequences.append([length])
    return sequences


@settings(deadline=None)
@given(st.lists(st.integers(1, 12), max_size=120))
def test_histogram_plan_matches_best_fit_decreasing(lengths):
    sequences = defaultdict(list)
    for run in plan_best_fit(Counter(lengths), 12):
        for rank in range(run.count):
            sequence = sequences[run.first_sequence + rank // run.per_sequence]
            assert (
                sum(sequence) == run.first_offset + rank % run.per_sequence * run.length
            )
            sequence.append(run.length)
    assert [sequences[i] for i in range(len(sequences))] == best_fit_decreasing(
        lengths, 12
    )


def test_plan_size_is_bounded_for_billions_of_chunks():
    histogram = {length: 10**10 // length for length in range(1, 1025)}
    assert len(plan_best_fit(histogram, 1024)) < 10 * 1024


@pytest.mark.parametrize("length", [0, 13, None])
def test_rejects_invalid_chunk_length(length):
    with pytest.raises(ValueError, match="from 1 to 12"):
        plan_best_fit({length: 1}, 12)


def test_sequences_contain_all_chunks_without_gaps(spark, token_ids):
    rows = [(i, generate_text(i, 7 * i)) for i in range(60)] + EDGE_CASE_DOCUMENTS
    expected = Counter()
    for doc_id, text in rows:
        ids = np.array([*token_ids(text), 2], "<u4")
        bounds = [0, *range(len(ids) % 256 or 256, len(ids) + 1, 256)]
        for chunk_index, (start, end) in enumerate(
            zip(bounds, bounds[1:], strict=False)
        ):
            expected[
                doc_id, chunk_index, start, end - start, ids[start:end].tobytes()
            ] += 1

    packed_df = pack_chunks(
        chunk_documents(documents(spark, rows), end_id=2, capacity=256), 256
    )
    assert (
        count_by_columns(packed_df, "doc_id", "piece", "start", "length", "ids")
        == expected
    )
    chunks = packed_df.collect()
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    }
    for row in chunks:
        assert sequences[row.sequence_id][4 * row.offset :][: 4 * row.length] == row.ids
    expected_bins = best_fit_decreasing([row.length for row in chunks], 256)
    assert sorted(len(ids) // 4 for ids in sequences.values()) == sorted(
        map(sum, expected_bins)
    )


def test_ranks_skewed_chunk_length_across_partitions(spark, setting):
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    chunks_df = spark.range(3000).selectExpr(
        "id AS doc_id", "0 AS piece", "3L AS length", "7 AS rank"
    )
    placements = count_by_columns(
        pack_chunks(chunks_df, 10), "doc_id", "sequence_id", "offset", "rank"
    )
    assert placements == Counter((i, i // 3, i % 3 * 3, 7) for i in range(3000))


def test_empty_input_returns_no_chunks(spark):
    assert pack_chunks(chunk_documents(documents(spark, []), end_id=2)).isEmpty()
