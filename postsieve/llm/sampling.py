"""Bounded-size sampling for model training, deterministic across runs and partitionings."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import xxhash64

# Sampling twice the target size plus this margin makes the risk of too few rows negligible.
OVERSAMPLE_ROWS = 100


def bounded_sample(df: DataFrame, size: int, *keys: Column | str) -> DataFrame:
    """Return the ``size`` rows whose unique ``keys`` hash lowest, or all rows if there are fewer.

    Rows are prefiltered within each partition, so the task that ranks the candidates receives
    about ``2 * size`` rows regardless of the partition count.
    """
    hash_fraction = xxhash64(*keys) / 2.0**64 + 0.5
    candidates = df.filter(hash_fraction * df.count() <= 2 * size + OVERSAMPLE_ROWS)
    return candidates.orderBy(hash_fraction).limit(size)
