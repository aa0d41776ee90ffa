"""Sketches for approximate term statistics, with size independent of the vocabulary."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    explode_outer,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    row_number,
    when,
    xxhash64,
)

from postsieve.functions.text import terms

# 2**14 HyperLogLog registers give a standard error of 0.8%.
HLL_LOG_REGISTERS = 14
# Spark applies window group limits of up to 1,000 rows within each task, before the shuffle.
SUMMARY_CAPACITY = 1_000
SUMMARY_SCHEMA = "class string, term string, n bigint"


def estimate_distinct_terms(
    messages: DataFrame, stop_words: Sequence[str], group_col: str
) -> DataFrame:
    """Return ``n_terms`` and approximate ``distinct_terms`` per ``scope`` (a group or ``all``)."""
    exploded = messages.select(
        group_col, explode_outer(terms(stop_words)).alias("term")
    )
    # Hash the terms first: the sketch ignores empty strings, but the empty term must be counted.
    term_hash = when(col("term").isNotNull(), xxhash64("term"))
    sketches = exploded.groupBy(group_col).agg(
        count("term").alias("n"),
        hll_sketch_agg(term_hash, HLL_LOG_REGISTERS).alias("sketch"),
    )
    per_group = sketches.select(
        col(group_col).cast("string").alias("scope"),
        col("n").alias("n_terms"),
        hll_sketch_estimate("sketch").alias("distinct_terms"),
    )
    overall = sketches.agg(
        lit("all"),
        coalesce(F.sum("n"), lit(0)),
        hll_sketch_estimate(hll_union_agg("sketch")),
    )
    return per_group.union(overall)


def merge_frequent_terms(
    summary: DataFrame, counts: DataFrame, places: int = SUMMARY_CAPACITY
) -> DataFrame:
    """Merge exact ``counts`` per class and term into a Misra-Gries ``summary``.

    For each class, the summary holds fewer than ``places`` counters, plus the exact total count in
    a row with a null term. Counters never overestimate, and underestimate by at most that total
    divided by ``places``, regardless of how the counts were batched or ordered (Agarwal et al.,
    2012). ``counts`` is read twice and should be cached.
    """
    is_total = col("term").isNull()
    class_totals = (
        counts.unionByName(summary.filter(is_total))
        .groupBy("class")
        .agg(lit(None).cast("string").alias("term"), F.sum("n").alias("n"))
    )
    counters = (
        counts.unionByName(summary.filter(~is_total))
        .groupBy("class", "term")
        .agg(F.sum("n").alias("n"))
    )
    class_window = Window.partitionBy("class")
    rank = row_number().over(class_window.orderBy(desc("n"), "term"))
    top_terms = counters.withColumn("place", rank).filter(col("place") <= places)
    cutoff = F.max(when(col("place") == places, col("n")).otherwise(0)).over(
        class_window
    )
    decremented = top_terms.select("class", "term", (col("n") - cutoff).alias("n"))
    return decremented.filter("n > 0").unionByName(class_totals)


def frequent_terms(summary: DataFrame, min_share: float) -> DataFrame:
    """Return the terms whose ``estimate`` is at least ``min_share`` of their class's ``total``."""
    total = F.max(when(col("term").isNull(), col("n"))).over(
        Window.partitionBy("class")
    )
    rows = summary.select(
        "class", "term", total.alias("total"), col("n").alias("estimate")
    )
    return rows.filter(
        col("term").isNotNull() & (col("estimate") >= min_share * col("total"))
    )
