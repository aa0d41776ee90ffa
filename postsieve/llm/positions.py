"""Global row numbering and run expansion, for assigning positions by rank without data skew."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    least,
    lit,
    monotonically_increasing_id,
    sequence,
    spark_partition_id,
)

from postsieve.sources.workspace import Scratch

MAX_TASKS = 100_000
# Runs are split into large chunks and then small ones to keep the exploded arrays small.
LONG_STRETCH, SHORT_STRETCH = 2**22, 256


def with_position(
    df: DataFrame, order_by: Sequence[Column | str], scratch: Scratch
) -> DataFrame:
    """Add a zero-based ``position`` to a materialized DataFrame. ``order_by`` must have no ties.

    Rows are range-partitioned evenly, however often a value repeats, and numbered within each
    partition. A lookup table with one row per partition then supplies the global offsets.
    """
    index_cols = {
        "_range": spark_partition_id(),
        "_place": monotonically_increasing_id(),
    }
    # Range boundaries are sampled, so materialize the result to give both reads the same ones.
    partitioned = scratch.store(
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumns(index_cols)
    )
    stats = partitioned.groupBy("_range").agg(
        F.count("*").alias("n"), F.min("_place").alias("first")
    )
    preceding_rows = F.sum("n").over(Window.orderBy("_range")) - col("n")
    offsets = stats.select("_range", (preceding_rows - col("first")).alias("_shift"))
    return (
        partitioned.join(broadcast(offsets), "_range")
        .withColumn("position", col("_place") + col("_shift"))
        .drop("_range", "_place", "_shift")
    )


def expand_runs(runs: DataFrame) -> DataFrame:
    """Repeat each row ``count`` times, with a zero-based index in ``nth``.

    Long runs are split across tasks. Spark estimates the output to be as small as the input, so
    a merge join hint prevents it from being broadcast.
    """
    count = col("count").cast("bigint")
    nth = col("nth")

    def split_chunks(chunks: DataFrame, length: Column | int, step: int) -> DataFrame:
        starts = sequence(nth, least(nth + length, count) - 1, lit(step))
        return chunks.withColumn("nth", explode(starts))

    full_runs = runs.withColumn("nth", lit(0).cast("bigint"))
    small_chunks = split_chunks(
        split_chunks(full_runs, count, LONG_STRETCH), LONG_STRETCH, SHORT_STRETCH
    )
    return split_chunks(repartition_for_explode(small_chunks), SHORT_STRETCH, 1).hint(
        "merge"
    )


def repartition_for_explode(df: DataFrame) -> DataFrame:
    """Spread distinct rows across all shuffle partitions before an explode.

    Adaptive query execution would otherwise coalesce them into a few tasks based on their
    pre-explode size.
    """
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(num_partitions, *df.columns)
