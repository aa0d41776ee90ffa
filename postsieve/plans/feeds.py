"""Queries that parse raw feed lines into typed messages and quarantine invalid input."""

from pyspark.sql import DataFrame, SparkSession

from postsieve.operators import envelopes
from postsieve.plans.common import read_feed_stream, resolve_stream_dirs
from postsieve.sources import tables
from postsieve.sources.versioned import publish
from postsieve.sources.workspace import resolve_output_dir
from postsieve.streaming import ingest


def decode_envelopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the training feed's well-formed lines, keeping incomplete and null records."""
    lines_df = tables.read_table(spark, data_dir, "train_lines").select(
        "line_id", "value"
    )
    return envelopes.decode(envelopes.deduplicate_lines(lines_df))


def quarantine_bad_records(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish invalid training lines and records, with reasons, as the ``rejects`` snapshot."""
    lines_df = tables.read_table(spark, data_dir, "train_lines").select(
        "line_id", "value"
    )
    rejects_df = envelopes.rejected(
        envelopes.screen(envelopes.deduplicate_lines(lines_df))
    )
    return publish(rejects_df, f"{resolve_output_dir(spark, output_dir)}/rejects")


def ingest_feeds_stream(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest both feeds into one deduplicated message table, routing invalid input to rejects."""
    feeds = {
        name: read_feed_stream(spark, data_dir, f"{name}_lines")
        for name in ("train", "test")
    }
    return ingest.ingest_feeds(feeds, *resolve_stream_dirs(spark, output_dir))


def feed_batch_counts_stream(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count training feed lines and records per second to detect empty and single-class batches."""
    feed = read_feed_stream(spark, data_dir, "train_lines")
    return ingest.count_by_second(feed, *resolve_stream_dirs(spark, output_dir))
