"""Exact top-k search by inner product, as a Voronoi kNN join (Lu et al., 2012).

Queries and data are partitioned by nearest pivot. Per-cell statistics bound the search radius
around each pivot, and a data row is replicated only to the groups with a cell whose radius covers
it. Each group is processed in *tiles* of bounded size, which spreads skewed cells over many tasks.
"""

import math
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    explode,
    expr,
    floor,
    forall,
    lit,
    pmod,
    row_number,
    transform,
    when,
)

from postsieve.functions.arrow import group_consecutive_rows
from postsieve.llm.positions import MAX_TASKS
from postsieve.llm.voronoi import (
    Cells,
    CellGroup,
    iter_slices,
    to_padded_matrix,
    plan_groups,
    replicate_to_groups,
)
from postsieve.sources.local import create_local_df
from postsieve.sources.workspace import Scratch, materialize

TILE_QUERIES, TILE_ROWS = 1_024, 8_192
QUERY_SIDE, DATA_SIDE = 0, 1
LAYOUT_SCHEMA = (
    "group bigint, cells array<bigint>, first bigint, blocks bigint, slices bigint"
)
NO_SCORE = np.iinfo(np.int64).min


def quantize(vector: Column | str, scale: int) -> Column:
    """Map each component ``x`` to ``floor(scale * x)``, or null if it is null or not finite."""
    return transform(
        vector, lambda x: when(F.abs(x) < math.inf, floor(x.cast("double") * scale))
    )


def top_k_inner_products(
    queries: DataFrame,
    data: DataFrame,
    k: int,
    *,
    tile_queries: int = TILE_QUERIES,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Return each query's top ``k`` rows of ``data`` by inner product, excluding its own id.

    Both inputs have a ``vec_id`` and an integer ``vector``. The output columns are ``query_id``,
    ``rank`` (1-based), ``vec_id`` and ``score``. Ties are broken by ascending id, and a query gets
    fewer than ``k`` results if there are too few rows.

    Rows with a null id, vector or component are dropped, and short vectors are zero-padded.
    Duplicate data rows count as separate results. Duplicate queries are deduplicated, while
    different queries with the same id are ranked independently. Raises ``ValueError`` if the vector
    norms are large enough for scores to overflow 64 bits.
    """
    data = _filter_valid_vectors(data)
    with Scratch() as scratch:
        distinct_queries = scratch.store(_filter_valid_vectors(queries).distinct())
        cells = Cells.fit(distinct_queries, data)
        assigned_queries = materialize(cells.assign(distinct_queries, is_query=True))
    groups = plan_groups(cells, assigned_queries, data, k, tile_queries)
    layout = list(_plan_tile_layout(groups, tile_queries, tile_rows))
    tiled = _replicate_to_tiles(
        assigned_queries, replicate_to_groups(cells, groups, data), layout
    )
    candidates = tiled.sortWithinPartitions("tile", "side", "vec_id").mapInArrow(
        lambda batches: _compute_tile_top_k(batches, cells, k),
        "query_id bigint, query_hash bigint, vec_id bigint, score bigint",
    )
    rank_window = Window.partitionBy("query_id", "query_hash").orderBy(
        desc("score"), "vec_id"
    )
    ranked = candidates.withColumn("rank", row_number().over(rank_window))
    return ranked.filter(col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    typed = df.select(col("vec_id").cast("bigint"), col("vector").cast("array<bigint>"))
    return typed.filter(
        col("vec_id").isNotNull() & forall("vector", lambda x: x.isNotNull())
    )


def _plan_tile_layout(
    groups: list[CellGroup], tile_queries: int, tile_rows: int
) -> Iterator[dict]:
    """Yield each group's tile grid: query ``blocks`` by data ``slices``, starting at ``first``."""
    first_tile = 0
    for group_id, group in enumerate(groups):
        blocks = math.ceil(group.n_queries / tile_queries)
        slices = max(math.ceil(group.n_rows / tile_rows), 1)
        yield dict(
            group=group_id,
            cells=group.cells,
            first=first_tile,
            blocks=blocks,
            slices=slices,
        )
        first_tile += blocks * slices


def _replicate_to_tiles(
    queries: DataFrame, data: DataFrame, layout: list[dict]
) -> DataFrame:
    """Replicate queries and data rows across their group's tiles, and repartition by tile.

    Each query is hashed to one block and replicated to every slice. Each data row is hashed to one
    slice and replicated to every block.
    """
    groups = create_local_df(queries.sparkSession, layout, LAYOUT_SCHEMA)
    cells = groups.withColumn("cell", explode("cells"))
    common_exprs = ["vec_id", "vector", "xxhash64(vec_id, vector) AS hash"]
    tiled_queries = (
        queries.join(broadcast(cells.drop("cells")), "cell")
        .withColumn("slice", expr("explode(sequence(0L, slices - 1))"))
        .selectExpr(
            *common_exprs, "first + pmod(hash, blocks) * slices + slice AS tile"
        )
        .withColumn("side", lit(QUERY_SIDE))
    )
    tiled_data = (
        data.join(broadcast(groups.drop("cells")), "group")
        .withColumn("block", expr("explode(sequence(0L, blocks - 1))"))
        .selectExpr(
            *common_exprs, "first + block * slices + pmod(hash, slices) AS tile"
        )
        .withColumn("side", lit(DATA_SIDE))
    )
    n_partitions = min(
        1 + sum(group["blocks"] * group["slices"] for group in layout), MAX_TASKS
    )
    partition_id = pmod("tile", lit(n_partitions)).cast("int")
    return tiled_queries.unionByName(tiled_data).repartitionById(
        n_partitions, partition_id
    )


def _compute_tile_top_k(
    batches: Iterator[pa.RecordBatch], cells: Cells, k: int
) -> Iterator[pa.RecordBatch]:
    """Compute each tile's top ``k`` by buffering its queries and streaming its data in id order."""
    for tile in group_consecutive_rows(iter_slices(batches), "tile"):
        query_batches, top_k = [], None
        for batch in chain.from_iterable(group_consecutive_rows(tile, "side")):
            if batch["side"][0].as_py() == QUERY_SIDE:
                query_batches.append(batch)
            elif query_batches:
                top_k = top_k or _TopKAccumulator(
                    pa.concat_batches(query_batches), cells, k
                )
                top_k.offer(batch)
        if top_k:
            yield top_k.answers()


class _TopKAccumulator:
    """Tracks the ``k`` highest-scoring rows for each query, keeping the earlier row on ties."""

    def __init__(self, queries: pa.RecordBatch, cells: Cells, k: int):
        self._queries = queries
        self._width = cells.width
        self._k = k
        # Float matrix products are much faster, and exact while every sum fits the 53-bit mantissa.
        self._type = np.float64 if cells.largest_score < 2**52 else np.int64
        self._vectors = to_padded_matrix(queries["vector"], cells.width).astype(
            self._type
        )
        self._scores = np.full((queries.num_rows, k), NO_SCORE)
        self._ids = np.zeros_like(self._scores)

    def offer(self, batch: pa.RecordBatch) -> None:
        ids = batch["vec_id"].to_numpy()
        vectors = to_padded_matrix(batch["vector"], self._width)
        batch_scores = (self._vectors @ vectors.astype(self._type).T).astype(np.int64)
        batch_scores[self._queries["vec_id"].to_numpy()[:, None] == ids] = NO_SCORE

        scores = np.hstack([self._scores, batch_scores])
        ids = np.hstack([self._ids, np.broadcast_to(ids, batch_scores.shape)])
        kth_score = np.partition(scores, -self._k, axis=1)[:, [-self._k]]
        is_above = scores > kth_score
        is_tied = scores == kth_score
        remaining_slots = self._k - is_above.sum(axis=1, keepdims=True)
        mask = is_above | (is_tied & (is_tied.cumsum(axis=1) <= remaining_slots))
        self._scores, self._ids = scores[mask].reshape(-1, self._k), ids[mask].reshape(
            -1, self._k
        )

    def answers(self) -> pa.RecordBatch:
        has_score = self._scores != NO_SCORE
        query_keys = self._queries.select(["vec_id", "hash"]).take(
            np.nonzero(has_score)[0]
        )
        columns = [*query_keys.columns, self._ids[has_score], self._scores[has_score]]
        return pa.record_batch(columns, ["query_id", "query_hash", "vec_id", "score"])
