"""Train and evaluate mini-batch k-means for several values of k at once.

All models share each scan of the data. With squared distances, a point's mean distance to a cluster
follows from its mean and variance, so the exact silhouette needs no pairwise distances.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from postsieve.functions.arrow import to_matrix
from postsieve.operators.batches import BatchQueue
from postsieve.operators.features import StoredVectors
from postsieve.operators.kmeans import (
    Assignment,
    Centres,
    assign_per_model,
    first_distinct_points,
    squared_distances,
)
from postsieve.operators.partials import sum_over_partitions

K_VALUES = tuple(range(2, 13))


def train_kmeans_per_k(queue: BatchQueue, k_values: Sequence[int]) -> list[Centres]:
    """Train one model per k on all batches. Rows must have a ``row_id`` and a ``feature``.

    Centres are seeded with the first ``k`` distinct points. A ``k`` is skipped if there are fewer.
    """
    if min(k_values, default=0) < 1:
        raise ValueError("Give one or more positive numbers of clusters.")
    seeds = first_distinct_points(queue.all_rows(), max(k_values), "batch", "row_id")
    models = [Centres.at(seeds[:k]) for k in sorted(set(k_values)) if k <= len(seeds)]
    if not models:
        return []
    with queue.as_vectors(queue.keys, StoredVectors(models[0].width)) as batches:
        for batch in batches:
            fits = assign_per_model(
                batch.rows, [model.positions for model in models], batch.tasks
            )
            models = [
                m.absorb(fit.counts, fit.sums)
                for m, fit in zip(models, fits, strict=True)
            ]
    return models


def evaluate_clusters(points: DataFrame, models: Sequence[Centres]) -> list[dict]:
    """Compute size, class counts, squared distance sum and mean silhouette per model and cluster.

    Points must have a ``feature`` and a ``label`` (0 counts as ham and 1 as spam).
    """
    if not models:
        return []
    fits = assign_per_model(points, [model.positions for model in models])
    width = models[0].width

    def accumulate_metrics(
        batches: Iterator[pa.RecordBatch], totals: np.ndarray
    ) -> None:
        for batch in batches:
            vectors = to_matrix(batch["feature"], width)
            labels = batch["label"].to_numpy(zero_copy_only=False)
            for fit, sums in zip(fits, totals, strict=True):
                nearest = squared_distances(vectors, fit.positions).argmin(axis=1)
                metrics = (
                    labels == 0,
                    labels == 1,
                    _compute_silhouettes(vectors, nearest, fit),
                )
                sums += [
                    np.bincount(nearest, metric, sums.shape[1]) for metric in metrics
                ]

    shape = len(fits), 3, max(len(fit.counts) for fit in fits)
    totals = sum_over_partitions(
        points.select("feature", "label"), accumulate_metrics, shape
    )
    return [
        {
            "k": len(fit.counts),
            "cluster": cluster,
            "centre": fit.positions[cluster],
            "n": n,
            "ham": int(ham[cluster]),
            "spam": int(spam[cluster]),
            "dist2_sum": fit.dist2[cluster],
            "silhouette": silhouette_sums[cluster] / max(n, 1),
        }
        for fit, (ham, spam, silhouette_sums) in zip(fits, totals, strict=True)
        for cluster, n in enumerate(fit.counts)
    ]


def _compute_silhouettes(
    vectors: np.ndarray, nearest: np.ndarray, fit: Assignment
) -> np.ndarray:
    """Return each point's silhouette: 0 in a singleton cluster or if all others are empty."""
    if np.count_nonzero(fit.counts) < 2:
        return np.zeros(len(vectors))
    sizes = np.maximum(fit.counts, 1)
    means = fit.sums / sizes[:, None]
    variances = (fit.dist2 / sizes - np.square(means - fit.positions).sum(axis=1)).clip(
        min=0
    )
    distances = squared_distances(vectors, means) + np.where(
        fit.counts > 0, variances, np.inf
    )
    is_assigned = nearest[:, None] == np.arange(len(means))
    n = sizes[nearest]
    within = distances[is_assigned] * n / np.maximum(n - 1, 1)
    between = np.where(is_assigned, np.inf, distances).min(axis=1)
    max_dist = np.maximum(within, between)
    return np.divide(
        between - within, max_dist, np.zeros(len(n)), where=(n > 1) & (max_dist > 0)
    )
