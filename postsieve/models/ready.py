"""Models for inference, each paired with features of the dimension it was trained on."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, get, lit

from postsieve.functions.vectors import nearest_centre, unpack_2d_vector
from postsieve.operators.features import Features, require_width
from postsieve.operators.kmeans import Centres
from postsieve.operators.linear import LinearModel, with_scores

# Model versions are comparable by `save_id` only if they share the same series key.
SERIES_KEY_COLUMNS = ("algo", "feature_id", "lineage")
IDENTITY_SCHEMA = "algo string, feature_id string, lineage string, save_id bigint"


@dataclass(frozen=True)
class Classifier:
    """A linear model with its features and the ``lineage`` that scopes its version numbers."""

    features: Features
    model: LinearModel
    lineage: str | None = None

    def __post_init__(self):
        require_width(self.features, self.model.dim, f"{self.model.algo} model")

    @property
    def identity(self) -> dict[str, Column]:
        """The ``IDENTITY_SCHEMA`` columns that identify this model in saved results."""
        series_key = zip(
            SERIES_KEY_COLUMNS,
            (self.model.algo, self.features.feature_id, self.lineage),
            strict=True,
        )
        version = {"save_id": lit(self.model.save_id).cast("bigint")}
        return {name: lit(value).cast("string") for name, value in series_key} | version

    def score(self, df: DataFrame) -> DataFrame:
        """Add the :attr:`identity` columns and a ``score`` to each row. Labels are not required."""
        output_cols = self.identity | {"score": get("scores", 0)}
        return (
            with_scores(df, self.features, [self.model])
            .withColumns(output_cols)
            .drop("scores")
        )


@dataclass(frozen=True, eq=False)
class Clusterer:
    """Cluster centres in the 2D subspace of the feature space spanned by ``axes``."""

    features: Features
    axes: np.ndarray
    centres: Centres

    def __post_init__(self):
        require_width(self.features, self.axes.shape[1], "cluster model")

    @property
    def word_axes(self) -> np.ndarray:
        """The axes in word vector space, composed with any projection the features apply."""
        feature_axes = getattr(self.features, "axes", None)
        return self.axes if feature_axes is None else self.axes @ feature_axes

    def assign(self, df: DataFrame) -> DataFrame:
        """Add coordinates ``x1``, ``x2``, nearest ``cluster`` and squared distance ``dist2``."""
        points = self.features.project(df, self.axes).withColumns(
            unpack_2d_vector("projection")
        )
        nearest = nearest_centre(["x1", "x2"], self.centres.positions)
        return points.withColumns(nearest).drop("projection")

    def plot_table(self, df: DataFrame, *key_cols: str) -> DataFrame:
        """Return scatter plot data: coordinates, label (``y_true``) and cluster (``y_pred``)."""
        y_true = col("label").alias("y_true")
        y_pred = col("cluster").alias("y_pred")
        return self.assign(df).select(*key_cols, "x1", "x2", y_true, y_pred)
