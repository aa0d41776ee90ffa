"""k-means on the ``feature`` column: mini-batch updates (Sculley, 2010) and full refinement."""

from collections.abc import Sequence
from dataclasses import dataclass
from statistics import NormalDist

import numpy as np
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import col, lit

from postsieve.functions.arrow import to_matrix
from postsieve.operators.partials import sum_over_partitions
from postsieve.operators.projection import principal_axes

NUM_CLUSTERS = 2
CONVERGENCE_TOLERANCE = 0.001


@dataclass(frozen=True, eq=False)
class Assignment:
    """Per-cluster centroid, point count, vector sum and sum of squared distances (``dist2``)."""

    positions: np.ndarray
    counts: np.ndarray
    sums: np.ndarray
    dist2: np.ndarray

    @property
    def score(self) -> float:
        """Negative inertia (the sum of squared distances to the nearest centroid)."""
        return 0.0 - float(self.dist2.sum())

    @property
    def baseline(self) -> float:
        """The score of a single centroid at the mean of all points."""
        offsets = self.positions - self.sums.sum(axis=0) / self.counts.sum()
        residuals = self.sums - self.counts[:, None] * self.positions
        inertia_delta = (2 * residuals + self.counts[:, None] * offsets) * offsets
        return min(0.0, self.score - float(inertia_delta.sum()))


@dataclass(frozen=True, eq=False)
class Centres:
    """Centroid ``positions``, one per row, and the cumulative point count of each cluster."""

    positions: np.ndarray
    counts: np.ndarray

    @classmethod
    def at(cls, centroids: np.ndarray) -> "Centres":
        return cls(
            np.asarray(centroids, dtype=np.float64), np.zeros(len(centroids), np.int64)
        )

    @classmethod
    def from_rows(cls, saved_rows: list[Row]) -> "Centres":
        """Deserialize from one row per ``cluster``, with its ``centre`` and ``absorbed`` count."""
        rows = sorted(saved_rows, key=lambda row: row.cluster)
        return cls(
            np.array([row.centre for row in rows]),
            np.array([row.absorbed for row in rows]),
        )

    def as_rows(self) -> list[dict]:
        """Serialize to the format read by :meth:`from_rows`."""
        return [
            {"cluster": cluster, "centre": centroid, "absorbed": self.counts[cluster]}
            for cluster, centroid in enumerate(self.positions)
        ]

    @property
    def width(self) -> int:
        return self.positions.shape[1]

    def absorb(self, counts: np.ndarray, sums: np.ndarray) -> "Centres":
        """Update each centroid's running mean. Centroids with no new points are unchanged."""
        total = self.counts + counts
        means = (self.counts[:, None] * self.positions + sums) / np.maximum(total, 1)[
            :, None
        ]
        return Centres(np.where(counts[:, None] > 0, means, self.positions), total)

    def learn(self, points: DataFrame, tasks: int | None = None) -> "Centres":
        """Return the centroids after one mini-batch update."""
        assignment = assign(points, self.positions, tasks)
        return self.absorb(assignment.counts, assignment.sums)


def squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return squared distances (points x centroids), subtracting directly to keep ties exact."""
    return np.stack(
        [np.square(points - centroid).sum(axis=1) for centroid in centroids], axis=1
    )


def assign(
    points: DataFrame, centroids: np.ndarray, tasks: int | None = None
) -> Assignment:
    """Assign points to the nearest centroid without shuffling them. Ties go to the lowest index."""
    return assign_per_model(points, [centroids], tasks)[0]


def assign_per_model(
    points: DataFrame, models: Sequence[np.ndarray], tasks: int | None = None
) -> list[Assignment]:
    """Compute :func:`assign` for each set of centroids in ``models`` in a single scan."""
    width = models[0].shape[1]
    ends = np.cumsum([len(centroids) for centroids in models])

    def accumulate(batches, totals: np.ndarray) -> None:
        for batch in batches:
            vectors = to_matrix(batch["feature"], width)
            for centroids, sums in zip(
                models, np.split(totals, ends[:-1]), strict=True
            ):
                dist2 = squared_distances(vectors, centroids)
                members = dist2.argmin(axis=1) == np.arange(len(centroids))[:, None]
                sums += members @ np.column_stack(
                    [vectors, dist2.min(axis=1), np.ones(len(dist2))]
                )

    totals = sum_over_partitions(
        points.select("feature"), accumulate, (ends[-1], width + 2), tasks
    )
    return [
        Assignment(
            centroids, sums[:, -1].astype(np.int64), sums[:, :width], sums[:, width]
        )
        for centroids, sums in zip(models, np.split(totals, ends[:-1]), strict=True)
    ]


def seed_along_principal_axis(
    points: DataFrame, width: int, k: int = NUM_CLUSTERS
) -> Centres | None:
    """Initialize ``k`` centroids along the first principal axis (based on Su and Dy, 2007).

    There is no random sampling, so an outlier cannot be picked as a seed. Return None if there are
    fewer than two distinct points.
    """
    pca = principal_axes(points, width, count=1)
    if pca is None:
        return None
    z_scores = [NormalDist().inv_cdf((i + 0.5) / k) for i in range(k)]
    return Centres.at(
        pca.mean + np.outer(z_scores, np.sqrt(pca.variances[0]) * pca.axes[0])
    )


def first_distinct_points(
    points: DataFrame, limit: int, *order_by: str
) -> list[tuple[float, ...]]:
    """Return the first ``limit`` distinct points sorted by ``order_by``, or all if there are fewer.

    Each scan takes the top rows after filtering out points already found, which avoids a shuffle.
    """
    distinct_points = []
    while len(distinct_points) < limit:
        top_rows = points.orderBy(*order_by).select("feature").take(limit)
        new_points = dict.fromkeys(tuple(row.feature) for row in top_rows)
        distinct_points += new_points
        if len(top_rows) < limit:
            break
        for point in new_points:
            points = points.filter(col("feature") != lit(list(point)))
    return distinct_points[:limit]


def seed_with_first_points(points: DataFrame, *order_by: str) -> Centres | None:
    """Initialize centroids from the first two distinct points by ``order_by``; None if fewer."""
    seeds = first_distinct_points(points, NUM_CLUSTERS, *order_by)
    return Centres.at(seeds) if len(seeds) == NUM_CLUSTERS else None


def refine_until_converged(
    points: DataFrame,
    initial_centroids: Centres,
    tolerance: float = CONVERGENCE_TOLERANCE,
) -> Assignment:
    """Run Lloyd's algorithm until each centroid is within ``tolerance`` of its cluster mean.

    Every iteration that moves a centroid reduces the inertia, which guarantees termination.
    ``points`` is scanned once per iteration and should be cached.
    """
    centroids = initial_centroids.positions
    while True:
        assignment = assign(points, centroids)
        means = (
            Centres.at(centroids).absorb(assignment.counts, assignment.sums).positions
        )
        if np.linalg.norm(means - centroids, axis=1).max() < tolerance:
            return assignment
        centroids = means
