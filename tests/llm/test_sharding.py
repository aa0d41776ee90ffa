import hashlib
from collections import Counter, defaultdict
from heapq import heapreplace

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from postsieve.llm import sharding
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    count_by_columns,
    documents,
    generate_text,
)


def assign_test_shards(docs, num_shards: int):
    size = sharding.document_size()
    group = sharding.text_group_key()
    return sharding.assign_shards(docs, num_shards, size=size, group=group)


@settings(deadline=None)
@given(
    st.lists(st.integers(0, 300), min_size=1, max_size=7),
    st.integers(0, 9),
    st.integers(1, 99),
)
def test_bulk_assignment_matches_sequential_greedy_assignment(
    loads, weight, num_groups
):
    heap = sorted((load, shard) for shard, load in enumerate(loads))
    expected_heap = list(heap)
    expected_counts = Counter()
    for _ in range(num_groups):
        load, shard = expected_heap[0]
        heapreplace(expected_heap, (load + weight, shard))
        expected_counts[shard] += 1
    assert sharding.assign_groups_to_shards(heap, weight, num_groups) == expected_counts
    assert sorted(heap) == sorted(expected_heap)


def test_assigning_a_trillion_groups_skips_overloaded_shard():
    heap = [(0, 0), (5, 1), (10**15, 2)]
    assert sharding.assign_groups_to_shards(heap, 10, 10**12) == {
        0: 5 * 10**11,
        1: 5 * 10**11,
    }


def test_shard_loads_match_longest_processing_time_first(spark, setting):
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rows = [
        (i, generate_text(i % 150, i % 150 % 11)) for i in range(400)
    ] + EDGE_CASE_DOCUMENTS
    rows += [(1000 + i, "a third of all rows") for i in range(200)]
    weights = Counter()
    for _, text in rows:
        weights[text or ""] += len((text or "").encode()) + 16
    heap = [(0, shard) for shard in range(7)]
    for weight in sorted(weights.values(), reverse=True):
        heapreplace(heap, (heap[0][0] + weight, heap[0][1]))

    assigned = assign_test_shards(documents(spark, rows), 7).collect()
    assert Counter((row.doc_id, row.text) for row in assigned) == Counter(rows)
    assert {row.weight for row in assigned} == {"mine"}
    shard_texts = defaultdict(set)
    shard_slots = defaultdict(list)
    for row in assigned:
        shard_texts[row.shard].add(row.text or "")
        shard_slots[row.shard].append(row.slot)
    assert sum(map(len, shard_texts.values())) == len(weights)
    assert sorted(
        (sum(map(weights.get, shard_texts[shard])), shard) for shard in shard_texts
    ) == sorted(heap)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in shard_slots.values()
    )


def test_equal_size_groups_fill_lowest_shards_in_key_order(spark):
    texts = sorted("abc", key=lambda text: hashlib.md5(text.encode()).digest())
    assigned = count_by_columns(
        assign_test_shards(documents(spark, enumerate("abc")), 40), "shard", "text"
    )
    assert assigned == Counter(enumerate(texts))


def test_rows_with_null_group_and_size_share_a_shard(spark):
    docs = documents(spark, [(3, "c"), (1, "a"), (2, "b")])
    null = lit(None).cast("bigint")
    assigned = sharding.assign_shards(docs, 2, size=null, group=null)
    assert set(count_by_columns(assigned, "doc_id", "shard", "slot")) == {
        (1, 0, 0),
        (2, 0, 1),
        (3, 0, 2),
    }


def test_output_is_partitioned_by_shard(spark, tmp_path):
    rows = [(i, generate_text(i, i)) for i in range(20)]
    sharding.write_shards(documents(spark, rows), str(tmp_path / "out"), 3)
    assert len(list((tmp_path / "out").glob("shard=*"))) == 3
    assert count_by_columns(
        spark.read.parquet(str(tmp_path / "out")), "doc_id", "text"
    ) == Counter(rows)


def test_empty_input_returns_no_rows(spark):
    assert assign_test_shards(documents(spark, []), 40).isEmpty()
