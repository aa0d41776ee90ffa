"""Running totals, ranks and top-N keys, computed without a single-partition global sort."""

from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    desc,
    lit,
    row_number,
    spark_partition_id,
    struct,
)

from postsieve.sources.workspace import materialize

ROWS_PER_WINDOW = 1_000_000


def running_totals(
    df: DataFrame,
    order_by: Sequence[Column | str],
    value_cols: Mapping[str, Column],
    *,
    rows_per_window: int = ROWS_PER_WINDOW,
) -> DataFrame:
    """Add a running total for each of ``value_cols``. ``order_by`` must not produce ties.

    ``df`` is counted first and should be materialized. Above ``rows_per_window`` rows it is
    range-partitioned, and each partition's totals are offset by the sum of all preceding ones.
    """
    window = Window.orderBy(*order_by).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    num_ranges = -(-df.count() // rows_per_window)
    if num_ranges <= 1:
        return df.withColumns(
            {name: F.sum(col).over(window) for name, col in value_cols.items()}
        )

    # Range boundaries are sampled, so materialize to give both reads the same partitioning.
    partitioned = materialize(
        df.repartitionByRange(num_ranges, *order_by).withColumn(
            "_range", spark_partition_id()
        )
    )
    preceding_ranges = Window.orderBy("_range").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offset = struct(
        *(F.sum(name).over(preceding_ranges).alias(name) for name in value_cols)
    )
    offsets = (
        partitioned.groupBy("_range")
        .agg(*(F.sum(col).alias(name) for name, col in value_cols.items()))
        .select("_range", offset.alias("_lift"))
    )
    partition_window = window.partitionBy("_range")
    totals = {
        name: F.sum(col).over(partition_window) + coalesce(F.col("_lift")[name], lit(0))
        for name, col in value_cols.items()
    }
    return (
        partitioned.join(offsets, "_range").withColumns(totals).drop("_range", "_lift")
    )


def rank_top_n(counts: DataFrame, key: str, top_n: int, rank: str) -> DataFrame:
    """Return the ``top_n`` rows with the highest ``n``, with a zero-based rank in column ``rank``.

    Ties are broken by ``key``. ``counts`` is read several times and should be cached.
    """
    rank_expr = row_number().over(Window.orderBy(desc("n"), key)) - 1
    return select_top_n(counts, key, top_n).withColumn(rank, rank_expr)


def select_top_n(counts: DataFrame, key: str, top_n: int) -> DataFrame:
    """Return the same rows as :func:`rank_top_n`, unordered and without a global sort.

    Rows above the cutoff count are selected directly. Rows tied at the cutoff may make up most of
    the table, so they are ranked using range partitions.
    """
    cutoff = get_count_at_rank(counts, top_n)
    if cutoff == 0:
        return counts
    above = counts.filter(F.col("n") > cutoff)
    tied = counts.filter(F.col("n") == cutoff)
    ranked = running_totals(tied, [key], {"_place": lit(1)}, rows_per_window=top_n)
    return above.unionByName(
        ranked.filter(F.col("_place") <= top_n - above.count()).drop("_place")
    )


def get_count_at_rank(counts: DataFrame, rank: int) -> int:
    """Return the ``rank``-th highest ``n`` (one-based), or 0 if there are fewer rows.

    Only a histogram of the counts is collected to the driver. Its size is bounded, because counts
    that sum to ``N`` have fewer than ``sqrt(2 * N)`` distinct values.
    """
    histogram = counts.groupBy("n").count().toArrow().sort_by([("n", "descending")])
    bin_index = np.searchsorted(np.cumsum(histogram["count"].to_numpy()), rank)
    return histogram["n"][bin_index].as_py() if bin_index < len(histogram) else 0
