"""Size-balanced sharding that keeps groups together, using longest processing time first (LPT).

Groups are sorted by descending size, and each is assigned to the least-loaded shard (Graham, 1969).
Groups of equal size are interchangeable, so the planner processes a histogram of sizes instead of
individual groups. Sizes that sum to ``N`` have fewer than ``sqrt(2 * N)`` distinct values.
"""

from collections import Counter
from collections.abc import Iterable, Iterator
from heapq import heappop, heappush
from itertools import batched

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    desc,
    lit,
    md5,
    octet_length,
    struct,
    unhex,
    xxhash64,
)

from postsieve.llm.positions import expand_runs, with_position
from postsieve.llm.rows import pack_row_struct, row_number, unpack_row_struct
from postsieve.operators.joins import join_salted
from postsieve.sources.workspace import Scratch, materialize

ROW_OVERHEAD_BYTES = 16
RUN_FIELDS = ["first_position", "count", "shard", "first_slot"]
RUNS_PER_BATCH = 10_000


def document_size() -> Column:
    """Return the text's size in UTF-8 bytes (0 if null) plus a fixed per-row overhead."""
    return coalesce(octet_length("text"), lit(0)).cast("bigint") + ROW_OVERHEAD_BYTES


def text_group_key() -> Column:
    """Return a grouping key shared by identical texts. Null text is treated as empty."""
    return unhex(md5(coalesce("text", lit(""))))


def assign_shards(
    docs: DataFrame, num_shards: int, *, size: Column, group: Column
) -> DataFrame:
    """Add a zero-based ``shard`` and a contiguous, zero-based ``slot`` within that shard.

    Rows with the same ``group``, including null, get consecutive slots ordered by ``doc_id``. A
    null ``size`` counts as 0. Ties between groups are broken by key, and ties between shards by
    lowest index. Duplicate rows each get their own slot, and empty input gives empty output.
    """
    if num_shards < 1:
        raise ValueError("There must be at least one shard.")
    # Wrap the join key in a struct to make the join null-safe.
    key = struct(group.alias("key")).alias("group")
    weight = coalesce(size, lit(0))
    packed = materialize(
        pack_row_struct(docs, row_number(), "doc_id", key, weight.alias("size"))
    )
    with Scratch() as scratch:
        agg_exprs = [F.sum("size").alias("weight"), F.count("*").alias("n")]
        groups = scratch.store(packed.groupBy("group").agg(*agg_exprs))
        members = packed.select("row_no", "doc_id", "group")
        weighted = scratch.store(
            join_salted(members, groups, "group", xxhash64("row_no"))
        )
        order_by = [*_order_by_weight_desc(), "group", "doc_id", "row_no"]
        positions = with_position(weighted, order_by, scratch).select(
            "row_no", "position"
        )
        assignments = materialize(
            positions.join(_plan_shard_slots(groups, num_shards), "position")
        )
    assigned = packed.join(assignments.hint("merge"), "row_no")
    return unpack_row_struct(assigned, shard=col("shard"), slot=col("slot"))


def write_shards(docs: DataFrame, path: str, num_shards: int) -> None:
    """Write documents to the new directory ``path``, with one ``shard=N`` partition per shard.

    Identical texts stay together. Large shards are split across write tasks by slot range.
    """
    assigned = assign_shards(
        docs, num_shards, size=document_size(), group=text_group_key()
    )
    sorted_docs = assigned.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_docs.write.partitionBy("shard").parquet(path)


def assign_groups_to_shards(
    heap: list[tuple[int, int]], weight: int, count: int
) -> Counter[int]:
    """Greedily assign ``count`` groups of equal ``weight``, each to the least-loaded shard.

    ``heap`` holds ``(load, shard)`` pairs and is updated in place. Returns the number of groups
    assigned to each shard. Shards whose loads are within one group of each other would be filled
    round-robin, so full rounds are assigned in bulk.
    """
    if weight == 0:
        return Counter({heap[0][1]: count})
    groups_per_shard = Counter()
    while count:
        round_shards = [heappop(heap)]
        threshold = (round_shards[0][0] + weight, round_shards[0][1])
        while heap and len(round_shards) < count and heap[0] < threshold:
            round_shards.append(heappop(heap))
        num_rounds = count // len(round_shards)
        if heap:
            num_rounds = min(
                num_rounds, max(1, (heap[0][0] - round_shards[-1][0]) // weight)
            )
        for load, shard in round_shards:
            heappush(heap, (load + num_rounds * weight, shard))
            groups_per_shard[shard] += num_rounds
        count -= num_rounds * len(round_shards)
    return groups_per_shard


def _order_by_weight_desc() -> list[Column]:
    return [desc("weight"), asc("n")]


def _plan_shard_runs(
    histogram: Iterable[dict], num_shards: int
) -> Iterator[tuple[int, int, int, int]]:
    """Yield a ``RUN_FIELDS`` tuple for each run of rows assigned consecutive slots in a shard."""
    heap = [(0, shard) for shard in range(num_shards)]
    next_slot = Counter()
    position = 0
    for entry in histogram:
        groups_per_shard = assign_groups_to_shards(
            heap, entry["weight"], entry["count"]
        )
        for shard in sorted(groups_per_shard):
            num_rows = groups_per_shard[shard] * entry["n"]
            yield position, num_rows, shard, next_slot[shard]
            position += num_rows
            next_slot[shard] += num_rows


def _plan_shard_slots(groups: DataFrame, num_shards: int) -> DataFrame:
    """Map each row ``position`` to a shard and slot, with groups ordered by descending weight."""

    def to_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        entries = (entry for batch in batches for entry in batch.to_pylist())
        for runs in batched(_plan_shard_runs(entries, num_shards), RUNS_PER_BATCH):
            yield pa.record_batch(list(map(list, zip(*runs, strict=True))), RUN_FIELDS)

    histogram = groups.groupBy("weight", "n").count()
    sorted_histogram = histogram.repartition(1).sortWithinPartitions(
        *_order_by_weight_desc()
    )
    runs = sorted_histogram.mapInArrow(
        to_runs, ", ".join(f"{name} bigint" for name in RUN_FIELDS)
    )
    return expand_runs(runs).selectExpr(
        "first_position + nth AS position",
        "int(shard) AS shard",
        "first_slot + nth AS slot",
    )
