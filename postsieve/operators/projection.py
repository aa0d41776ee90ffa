"""Single-pass principal component analysis (PCA) of the ``feature`` column."""

import uuid
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from postsieve.functions.arrow import to_matrix
from postsieve.operators.embedding import Embedding
from postsieve.operators.partials import sum_over_partitions

MIN_VARIANCE_SHARE = 1e-6


@dataclass(frozen=True)
class PrincipalAxes:
    """Unit-length principal ``axes``, one per row, and their variances, in descending order."""

    axes: np.ndarray
    variances: np.ndarray
    total_variance: float
    mean: np.ndarray

    @property
    def explained(self) -> np.ndarray:
        return self.variances / self.total_variance


def principal_axes(df: DataFrame, width: int, count: int = 2) -> PrincipalAxes | None:
    """Return the top covariance eigenvectors, or None if there are fewer than two distinct vectors.

    The sign of each axis is chosen so that its largest-magnitude entry is positive.
    """
    mean, covariance = _mean_and_covariance(df, np.zeros(width))
    if covariance is None and mean.any():
        mean, covariance = _mean_and_covariance(df, mean)
    if covariance is None:
        return None
    variances, eigenvectors = np.linalg.eigh(covariance)
    axes = eigenvectors.T[::-1][:count]
    largest_entries = np.take_along_axis(
        axes, np.abs(axes).argmax(axis=1, keepdims=True), axis=1
    )
    return PrincipalAxes(
        axes=axes * np.sign(largest_entries),
        variances=variances[::-1][:count].clip(min=0),
        total_variance=float(variances.sum()),
        mean=mean,
    )


def _mean_and_covariance(
    df: DataFrame, origin: np.ndarray
) -> tuple[np.ndarray, np.ndarray | None]:
    """Compute the mean and covariance from moments about ``origin``. The covariance is None if lost
    to cancellation; a second pass about the mean can then distinguish tiny from zero variance.
    """
    width = len(origin)

    def accumulate_moments(batches, moments: np.ndarray) -> None:
        for batch in batches:
            shifted = np.ones((batch.num_rows, width + 1))
            shifted[:, :width] = to_matrix(batch["feature"], width) - origin
            moments += shifted.T @ shifted

    moments = sum_over_partitions(
        df.select("feature"), accumulate_moments, (width + 1, width + 1)
    )
    moments /= max(moments[width, width], 1)
    mean_offset = moments[width, :width]
    second_moments = moments[:width, :width]
    covariance = second_moments - np.outer(mean_offset, mean_offset)
    is_precise = np.trace(covariance) > MIN_VARIANCE_SHARE * np.trace(second_moments)
    return origin + mean_offset, covariance if is_precise else None


def onto_principal_axes(
    embedding: Embedding, messages: DataFrame, count: int = 2
) -> Embedding:
    """Return ``embedding`` projected onto the top ``count`` principal axes of ``messages``.

    The result is a new feature space with its own ``feature_id``. If the message vectors have zero
    variance, the choice of axes is arbitrary, so the first ``count`` coordinate axes are used.
    """
    pca = principal_axes(
        embedding.transform(messages.select("text")), embedding.width, count
    )
    reduced = embedding.with_axes(pca.axes if pca else np.eye(count, embedding.width))
    reduced.feature_id = f"{embedding.feature_id}-pca-{count}-{uuid.uuid4().hex[:12]}"
    return reduced
