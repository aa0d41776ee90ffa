"""Vector arithmetic on array columns, compatible with whole-stage code generation."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_contains,
    array_max,
    coalesce,
    col,
    expr,
    get,
    least,
    lit,
    size,
    when,
)


def is_finite_vector(vector_col: str, width: int) -> Column:
    """Check whether an array column holds exactly ``width`` finite numbers. Never returns null."""
    infinity = lit(float("inf")).cast("float")
    # array_contains is null, not false, for an array with a null entry, and NaN sorts last.
    is_finite = ~array_contains(vector_col, -infinity) & (
        array_max(vector_col) < infinity
    )
    return coalesce((size(vector_col) == width) & is_finite, lit(False))


def dot(vector: str, weights: Iterable[float]) -> Column:
    """Compute the dot product of an array column and constant weights in double precision.

    The sum is unrolled because higher-order array functions are interpreted, which takes
    about six times as long.
    """
    products = (
        f"get(`{vector}`, {i}) * {float(weight)!r}D" for i, weight in enumerate(weights)
    )
    return expr(" + ".join(products))


def nearest_centre(
    coord_cols: list[str], centres: Iterable[Iterable[float]]
) -> dict[str, Column]:
    """Return the nearest ``cluster`` (lowest index on a tie) and its squared distance ``dist2``."""
    distances = []
    for centre in centres:
        diffs = [
            col(name) - float(coord)
            for name, coord in zip(coord_cols, centre, strict=True)
        ]
        distances.append(sum(diff * diff for diff in diffs))
    cluster, dist2 = lit(0), distances[0]
    for cluster_id, distance in enumerate(distances[1:], start=1):
        cluster = when(distance < dist2, cluster_id).otherwise(cluster)
        dist2 = least(dist2, distance)
    return {"cluster": cluster, "dist2": dist2}


def unpack_2d_vector(vector_col: str) -> dict[str, Column]:
    """Unpack a two-element array column into columns ``x1`` and ``x2``."""
    return {"x1": get(vector_col, 0), "x2": get(vector_col, 1)}
