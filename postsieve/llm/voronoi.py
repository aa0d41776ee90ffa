"""Voronoi partitioning for inner-product search, with distance bounds to prune data per cell.

Vectors are mapped onto a unit sphere, where a higher inner product means a shorter distance
(Neyshabur and Srebro, 2015). The planning data has at most one row per pivot.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    collect_list,
    count,
    explode,
    get,
    lit,
    pmod,
    sort_array,
    xxhash64,
)

from postsieve.functions.arrow import get_list_offsets, to_list_array
from postsieve.functions.ragged import lengths_to_offsets, get_run_offsets
from postsieve.llm.sampling import bounded_sample
from postsieve.sources.workspace import Scratch

MAX_PIVOTS = 2_048
BUCKETS_PER_NEIGHBOUR = 8
ROWS_PER_SLICE = 1_024
# Far larger than the rounding error of unit-sphere distances, so no true neighbour is pruned.
DISTANCE_TOLERANCE = 1e-5
DIAMETER = 2.0
# Cells with a search radius below this all fall into the same band when grouped.
NARROW_RADIUS = 0.25


@dataclass(frozen=True, eq=False)
class Cells:
    """Voronoi pivots in the augmented space, for data vectors with a norm of at most ``radius``.

    The pivots are a sample of at most ``MAX_PIVOTS`` queries plus the origin. Points far from all
    other pivots are assigned to the origin, which keeps the other cells compact.
    """

    width: int
    radius: float
    largest_score: float
    pivots: np.ndarray

    @classmethod
    def fit(cls, queries: DataFrame, data: DataFrame) -> "Cells":
        query_stats = _compute_vector_stats(queries)
        data_stats = _compute_vector_stats(data)
        width = max(query_stats.width, data_stats.width)
        max_score = query_stats.length * data_stats.length
        if max_score >= 2**63 * (1 - DISTANCE_TOLERANCE):
            raise ValueError("The inner products of these vectors may not fit 64 bits.")
        sample_size = min(math.isqrt(data_stats.n), MAX_PIVOTS)
        sample = bounded_sample(queries, sample_size, "vec_id", "vector").toArrow()[
            "vector"
        ]
        points = _augment_query_vectors(
            to_padded_matrix(sample.combine_chunks(), width)
        )
        pivots = np.unique(np.vstack([points, np.zeros(width + 1)]), axis=0)
        return cls(width, max(data_stats.length, 1.0), max_score, pivots)

    def distances(self, vectors: pa.Array, is_query: bool) -> np.ndarray:
        """Return the distance from each vector to each pivot."""
        matrix = to_padded_matrix(vectors, self.width)
        points = (
            _augment_query_vectors(matrix)
            if is_query
            else _augment_data_vectors(matrix / self.radius)
        )
        return _pairwise_distances(points, self.pivots)

    def assign(self, df: DataFrame, is_query: bool) -> DataFrame:
        """Add each row's ``cell`` and its ``distance`` from that cell's pivot."""

        @arrow_udf("struct<cell: bigint, distance: double>")
        def nearest_pivot_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for vectors in iter_slices(batches):
                distances = self.distances(vectors, is_query)
                assignments = {
                    "cell": distances.argmin(axis=1),
                    "distance": distances.min(axis=1),
                }
                yield pa.record_batch(assignments).to_struct_array()

        return df.withColumn("nearest", nearest_pivot_udf("vector")).select(
            *df.columns, "nearest.*"
        )


class CellGroup(NamedTuple):
    """Query cells processed together: ``n_queries`` queries against at most ``n_rows`` data rows.

    All top-k neighbours of the queries in ``cells[i]`` lie within ``reaches[i]`` of its pivot.
    """

    cells: list[int]
    reaches: np.ndarray
    n_queries: int
    n_rows: int


def plan_groups(
    cells: Cells, queries: DataFrame, data: DataFrame, k: int, size: int
) -> list[CellGroup]:
    """Compute each query cell's search radius and form groups of about ``size`` queries.

    ``queries`` must already be assigned to cells. If a query is within ``query_radii[i]`` of pivot
    ``i``, and ``k + 1`` distinct ids lie within ``core_radii[j]`` of a pivot ``j`` at distance
    ``d`` from it, the query's neighbours are at most ``query_radii[i] + d + core_radii[j]`` away.
    """
    n_cells = len(cells.pivots)
    query_counts, query_radii = _collect_cell_arrays(
        _compute_cell_stats(queries), n_cells, [0, 0]
    )
    with Scratch() as scratch:
        assigned = scratch.store(cells.assign(data, is_query=False).drop("vector"))
        data_counts, data_radii = _collect_cell_arrays(
            _compute_cell_stats(assigned), n_cells, [0, 0]
        )
        (core_radii,) = _collect_cell_arrays(
            _compute_core_distances(assigned, k + 1), n_cells, [np.inf]
        )

    pivot_distances = _pairwise_distances(cells.pivots, cells.pivots)
    search_radii = (
        np.minimum(
            2 * query_radii + (pivot_distances + core_radii).min(axis=1), DIAMETER
        )
        + DISTANCE_TOLERANCE
    )
    groups = []
    for cell_ids in _group_query_cells(query_counts, search_radii, size):
        is_in_range = (
            pivot_distances[cell_ids] - data_radii <= search_radii[cell_ids, None]
        ).any(axis=0)
        sizes = int(query_counts[cell_ids].sum()), int(data_counts[is_in_range].sum())
        groups.append(CellGroup(cell_ids, search_radii[cell_ids], *sizes))
    return groups


def replicate_to_groups(
    cells: Cells, groups: list[CellGroup], data: DataFrame
) -> DataFrame:
    """Replicate each data row to every ``group`` index with a cell whose search radius covers it."""
    cell_ids = [cell for group in groups for cell in group.cells]
    search_radii = np.array([radius for group in groups for radius in group.reaches])
    group_starts = lengths_to_offsets(np.array([len(group.cells) for group in groups]))[
        :-1
    ]

    @arrow_udf("array<bigint>")
    def target_groups_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for vectors in iter_slices(batches):
            is_in_range = (
                cells.distances(vectors, is_query=False)[:, cell_ids] <= search_radii
            )
            is_needed = np.logical_or.reduceat(is_in_range, group_starts, axis=1)
            yield to_list_array(
                lengths_to_offsets(is_needed.sum(axis=1)), np.nonzero(is_needed)[1]
            )

    return data.withColumn("group", explode(target_groups_udf("vector")))


def iter_slices(batches: Iterator) -> Iterator:
    """Slice Arrow arrays or batches to limit the memory used by the pivot distance matrix."""
    for batch in batches:
        for offset in range(0, len(batch), ROWS_PER_SLICE):
            yield batch.slice(offset, ROWS_PER_SLICE)


def to_padded_matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """Convert integer lists to a zero-padded matrix with one row per list."""
    matrix = np.zeros((len(vectors), width), np.int64)
    lengths = np.diff(get_list_offsets(vectors))
    matrix[np.arange(width) < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrix


def _compute_vector_stats(df: DataFrame) -> Row:
    """Return the vector count ``n``, maximum dimension ``width`` and maximum L2 norm ``length``."""
    return df.selectExpr(
        "count(*) AS n",
        "coalesce(max(size(vector)), 0) AS width",
        "coalesce(sqrt(max(aggregate(vector, 0D, (sum, x) -> sum + double(x) * x))), 0) AS length",
    ).first()


def _compute_cell_stats(assigned: DataFrame) -> DataFrame:
    return assigned.groupBy("cell").agg(count("*"), F.max("distance"))


def _compute_core_distances(assigned: DataFrame, size: int) -> DataFrame:
    """Compute a radius around each cell's pivot that contains at least ``size`` distinct ids.

    Ids are hashed into buckets, so the nearest rows of different buckets always have different ids.
    The bound is nearly as tight as ranking a cell's rows, and allows map-side aggregation. Cells
    with fewer than ``size`` non-empty buckets are omitted.
    """
    bucket = pmod(xxhash64("vec_id"), lit(BUCKETS_PER_NEIGHBOUR * size))
    nearest = assigned.groupBy("cell", bucket).agg(F.min("distance").alias("distance"))
    core_distance = get(sort_array(collect_list("distance")), size - 1)
    return nearest.groupBy("cell").agg(core_distance).dropna()


def _collect_cell_arrays(
    summary: DataFrame, n_cells: int, defaults: list[float]
) -> np.ndarray:
    """Collect the columns after ``cell`` as per-cell arrays, with ``defaults`` for missing cells."""
    table = np.tile(np.array(defaults, float), (n_cells, 1))
    for cell, *values in summary.collect():
        table[cell] = values
    return table.T


def _group_query_cells(
    query_counts: np.ndarray, search_radii: np.ndarray, size: int
) -> Iterator[list[int]]:
    """Yield groups of non-empty cells with similar search radii and about ``size`` queries."""
    bands = np.floor(np.log2(np.maximum(search_radii, NARROW_RADIUS)))
    sorted_cells = sorted(
        np.flatnonzero(query_counts).tolist(), key=search_radii.__getitem__
    )
    for _, band_cells in groupby(sorted_cells, key=bands.__getitem__):
        band = list(band_cells)
        offsets = get_run_offsets(
            lengths_to_offsets(query_counts[band].astype(np.int64))[:-1] // size
        )
        yield from (band[start:end] for start, end in pairwise(offsets))


def _augment_query_vectors(matrix: np.ndarray) -> np.ndarray:
    """Normalize query vectors and append a zero component.

    A zero vector stays at the origin, equidistant from all data vectors.
    """
    norms = np.linalg.norm(matrix.astype(float), axis=1, keepdims=True)
    return np.pad(matrix / np.maximum(norms, 1), ((0, 0), (0, 1)))


def _augment_data_vectors(scaled: np.ndarray) -> np.ndarray:
    """Append a component that gives each vector unit norm. Input norms must be at most 1."""
    residual = np.maximum(1 - (scaled**2).sum(axis=1, keepdims=True), 0)
    return np.hstack([scaled, np.sqrt(residual)])


def _pairwise_distances(points: np.ndarray, others: np.ndarray) -> np.ndarray:
    squared = (
        (points**2).sum(axis=1)[:, None]
        + (others**2).sum(axis=1)
        - 2 * points @ others.T
    )
    return np.sqrt(np.maximum(squared, 0))
