"""Interface for the fitted feature transformers used in training and scoring."""

from dataclasses import dataclass
from typing import Protocol

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import array

from postsieve.functions.vectors import dot


class Features(Protocol):
    """A ``width``-dimensional feature space. Models record the ``feature_id`` used in training."""

    feature_id: str
    width: int

    def transform(self, df: DataFrame) -> DataFrame:
        """Add a ``feature`` vector column, plus ``indices`` if the vectors are sparse."""

    def project(self, df: DataFrame, directions: np.ndarray) -> DataFrame:
        """Add ``projection``, the vector's dot product with each row of ``directions``."""


@dataclass(frozen=True)
class StoredVectors:
    """Precomputed features read from an existing ``feature`` column."""

    width: int

    @property
    def feature_id(self) -> str:
        return f"stored-{self.width}"

    def transform(self, df: DataFrame) -> DataFrame:
        return df

    def project(self, df: DataFrame, directions: np.ndarray) -> DataFrame:
        return df.withColumn(
            "projection", array(*(dot("feature", d) for d in directions))
        )


def require_width(features: Features, width: int, description: str) -> None:
    """Raise ``ValueError`` if ``width`` does not match the feature dimension."""
    if width != features.width:
        raise ValueError(
            f"The {description} is {width} wide, but features {features.feature_id!r} "
            f"are {features.width} wide."
        )
