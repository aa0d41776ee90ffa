"""Single-process reference implementations used to verify the library's results."""

import re
from itertools import groupby
from operator import itemgetter

import numpy as np

from postsieve.plans.common_sql import (
    LABELLED_VECTORS,
    VECTORS,
    embedding_ctes,
    labelled_records_cte,
)
from tests.compare import run_sql


def tokens(text: str) -> list[str]:
    parts = re.split(r"[ \t\n\v\f\r]", text.lower())
    while text and parts and not parts[-1]:
        parts.pop()
    return parts


def read_stored_vectors(data_dir: str, labelled: bool) -> list[dict]:
    cte = LABELLED_VECTORS if labelled else VECTORS
    return run_sql(
        data_dir, f"WITH {cte} SELECT * FROM vectors ORDER BY batch_no, row_id"
    )


def read_feed_vectors(data_dir: str, table: str, dim: int) -> list[dict]:
    statement = f"WITH {labelled_records_cte(table)}, {embedding_ctes(dim)} SELECT * FROM vectors"
    return run_sql(data_dir, f"{statement} ORDER BY line_id, pos")


def columns_to_array(rows: list[dict], *columns: str) -> np.ndarray:
    return np.array([itemgetter(*columns)(row) for row in rows])


def group_by_key(rows: list[dict], key: str) -> list[tuple]:
    sorted_rows = sorted(rows, key=itemgetter(key))
    return [
        (value, list(group))
        for value, group in groupby(sorted_rows, key=itemgetter(key))
    ]


def accuracy(rows: list[dict], weights, intercept: float) -> float:
    predictions = columns_to_array(rows, "feature") @ np.array(weights) + intercept > 0
    return float(np.mean(predictions == columns_to_array(rows, "label")))


def train_one_epoch(
    algo: str, rows: list[dict], w: np.ndarray, b: float, rows_seen: int
) -> np.ndarray:
    for t, row in enumerate(rows, start=rows_seen + 1):
        x = np.array(row["feature"])
        y = 2 * row["label"] - 1
        margin = y * (w @ x + b)
        if algo == "svm":
            learning_rate = 10_000 / (999 + t)
            w = w * (1 - 0.0001 * learning_rate)
            step = learning_rate * (margin <= 1)
        elif algo == "perceptron":
            step = float(margin <= 0)
        else:
            step = min(1, max(0, 1 - margin) / (x @ x)) if x.any() else 0
        w, b = w + step * y * x, b + step * y
    return np.append(w, b)


def train_linear_versions(
    algo: str, rows: list[dict], initial: dict | None = None
) -> list[dict]:
    """Return the model after each batch: one epoch per envelope, averaged with row-count weights."""
    initial = initial or {"weights": np.zeros(32), "intercept": 0.0, "rows_seen": 0}
    w, b, rows_seen = (
        np.array(initial["weights"]),
        initial["intercept"],
        initial["rows_seen"],
    )
    versions = []
    for batch_no, batch in group_by_key(rows, "batch_no"):
        accuracy_before = accuracy(batch, w, b)
        envelopes = [envelope for _, envelope in group_by_key(batch, "envelope_id")]
        mean = sum(
            len(e) * train_one_epoch(algo, e, w, b, rows_seen) for e in envelopes
        ) / len(batch)
        w, b, rows_seen = mean[:-1], mean[-1], rows_seen + len(batch)
        versions.append(
            {
                "batch_no": batch_no,
                "n": len(batch),
                "rows_seen": rows_seen,
                "weights": w,
                "intercept": b,
                "accuracy_before": accuracy_before,
                "accuracy_after": accuracy(batch, w, b),
            }
        )
    return versions


def fit_optimal_svm(rows: list[dict]) -> np.ndarray:
    """Fit the optimal SVM weights and intercept using iteratively reweighted least squares."""
    signs = 2 * columns_to_array(rows, "label") - 1
    signed_x = signs[:, None] * np.column_stack(
        [columns_to_array(rows, "feature"), np.ones(len(rows))]
    )
    model = np.zeros(signed_x.shape[1])
    penalty = np.diag([2 * len(rows) * 0.0001] * (len(model) - 1) + [0])
    for _ in range(3000):
        residuals = np.abs(1 - signed_x @ model).clip(min=1e-9)
        model = np.linalg.solve(
            signed_x.T / residuals @ signed_x + penalty,
            signed_x.T @ (1 + 1 / residuals),
        )
    return model


def squared_distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.array(
        [[np.sum((point - centre) ** 2) for centre in centres] for point in points]
    )


def kmeans_step(points: np.ndarray, centres: np.ndarray, counts: np.ndarray) -> None:
    """Assign all points to clusters, then update ``centres`` and ``counts`` in place per point."""
    for point, nearest in zip(
        points, squared_distances(points, centres).argmin(1), strict=True
    ):
        counts[nearest] += 1
        centres[nearest] += (point - centres[nearest]) / counts[nearest]


def principal_axes(points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the top two sign-normalized principal axes and explained variance ratios via SVD."""
    _, singular_values, axes = np.linalg.svd(
        points - points.mean(0), full_matrices=False
    )
    signed_axes = np.array(
        [axis * np.sign(axis[np.abs(axis).argmax()]) for axis in axes[:2]]
    )
    return signed_axes, singular_values[:2] ** 2 / np.sum(singular_values**2)


def auc(labels: np.ndarray, scores: np.ndarray) -> float:
    score_diffs = scores[labels == 1, None] - scores[labels == 0]
    return float(np.mean(np.sign(score_diffs)) + 1) / 2


def only(rows: list[dict], *columns: str) -> list[dict]:
    return [{column: row[column] for column in columns} for row in rows]
