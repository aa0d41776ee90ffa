"""Exploratory queries on the stored corpus: completeness, labels, lengths and the holdout split."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrays_zip, col, count, inline, lit, percentile_approx

from postsieve.functions.text import snippet
from postsieve.operators.evaluation import evaluate_constant_baselines
from postsieve.operators.labels import (
    apply_label_index,
    fit_label_index,
    fit_label_index_per_group,
    assign_train_test_split,
)
from postsieve.sources import tables
from postsieve.sources.versioned import publish
from postsieve.sources.workspace import resolve_output_dir

PREVIEW_ROWS = 20
LENGTH_PERCENTS = (5, 25, 50, 75, 95, 99)


def drop_incomplete_mail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop messages with a null body or class. Empty strings are kept."""
    return tables.read_complete_mail(spark, data_dir).select("mail_id", "text", "class")


def preview_mail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 20 complete messages by ID, with bodies truncated to 20 characters."""
    snippets_df = tables.read_complete_mail(spark, data_dir).select(
        "mail_id", snippet().alias("snippet"), "class"
    )
    return snippets_df.orderBy("mail_id").limit(PREVIEW_ROWS)


def holdout_split(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Split all mail 10:1 by a hash of ``mail_id`` and write train and test partitions."""
    split_df = tables.read_table(spark, data_dir, "mail").withColumn(
        "split", assign_train_test_split("mail_id")
    )
    published_df = publish(
        split_df,
        f"{resolve_output_dir(spark, output_dir)}/mail",
        partition_by=["split"],
    )
    return published_df.select("mail_id", "class", "split")


def index_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each complete message's class as a numeric label. The most frequent class is 0."""
    mail_df = tables.read_complete_mail(spark, data_dir).select("mail_id", "class")
    indexed_df = apply_label_index(mail_df, fit_label_index(mail_df), "mail_id")
    return indexed_df.select("mail_id", "class", "label")


def index_labels_per_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare per-batch label indexes with the global index, flagging mismatches in ``differs``.

    Each mismatch would swap the labels for a learner that refitted the index on every batch.
    """
    indexes_df = fit_label_index_per_group(
        tables.read_complete_mail(spark, data_dir), "batch_no"
    )
    differs = (col("label") != col("overall_label")).alias("differs")
    return indexes_df.select(
        "batch_no", "class", "n", "label", "overall_label", differs
    )


def message_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the length of each message body in Unicode code points, including whitespace."""
    length = F.length("text").alias("length")
    return tables.read_mail_with_body(spark, data_dir).select(
        "mail_id", "class", length
    )


def approx_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate six body length percentiles per class, with a relative rank error of 0.0001."""
    probabilities = [percent / 100 for percent in LENGTH_PERCENTS]
    aggregated_df = (
        tables.read_labelled_mail(spark, data_dir)
        .groupBy("class")
        .agg(
            count("*").alias("n"),
            lit(list(LENGTH_PERCENTS)).alias("percent"),
            percentile_approx(F.length("text"), probabilities, 10_000).alias("length"),
        )
    )
    quantiles_df = aggregated_df.select(
        "class", "n", inline(arrays_zip("percent", "length"))
    )
    return quantiles_df.select("class", "percent", "n", "length")


def baseline_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the always-ham and always-spam baselines that any model should outperform."""
    return evaluate_constant_baselines(tables.read_labelled_mail(spark, data_dir))
