"""Frequency-based label indexing and deterministic train/test splitting."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    lit,
    pmod,
    row_number,
    when,
    xxhash64,
)

from postsieve.operators.joins import join_counted_keys
from postsieve.operators.ranking import running_totals
from postsieve.sources.workspace import materialize


def fit_label_index(messages: DataFrame) -> DataFrame:
    """Assign each ``class`` a zero-based ``label`` by descending row count ``n``, then by class."""
    return _index_by_frequency(
        materialize(messages.groupBy("class").agg(count("*").alias("n")))
    )


def apply_label_index(
    messages: DataFrame, label_index: DataFrame, key_col: str
) -> DataFrame:
    """Add the ``label`` for each message's class. ``key_col`` uniquely identifies a message."""
    return join_counted_keys(messages, label_index, "class", xxhash64(key_col)).drop(
        "n"
    )


def fit_label_index_per_group(messages: DataFrame, group_col: str) -> DataFrame:
    """Return the count ``n``, within-group ``label`` and ``overall_label`` per group and class."""
    counts = materialize(
        messages.groupBy(group_col, "class").agg(count("*").alias("n"))
    )
    overall_index = _index_by_frequency(
        counts.groupBy("class").agg(F.sum("n").alias("n"))
    )
    group_window = Window.partitionBy(group_col).orderBy(desc("n"), "class")
    return counts.withColumn("label", row_number().over(group_window) - 1.0).join(
        overall_index.select("class", col("label").alias("overall_label")), "class"
    )


def assign_train_test_split(key_col: str, n_buckets: int = 11) -> Column:
    """Assign about ``1 / n_buckets`` of keys to ``test`` and the rest to ``train`` by key hash."""
    return when(pmod(xxhash64(key_col), lit(n_buckets)) == 0, "test").otherwise("train")


def _index_by_frequency(counts: DataFrame) -> DataFrame:
    ranked = running_totals(counts, [desc("n"), "class"], {"label": lit(1)})
    return ranked.withColumn("label", col("label") - 1.0)
