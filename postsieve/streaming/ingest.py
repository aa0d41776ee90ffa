"""Streaming ingestion of feeds into message tables and per-second counts."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, timestamp_micros, unix_micros

from postsieve.functions.metrics import sum_counts
from postsieve.operators import envelopes
from postsieve.sources.feeds import Source, arrival_second, union_feeds
from postsieve.sources.keyed import KeyedTable
from postsieve.sources.versioned import VersionedTable
from postsieve.streaming.checkpoints import is_same_checkpoint
from postsieve.streaming.runner import StreamJob

MESSAGE_KEY = ["feed", "line_id", "pos"]
MESSAGES_SCHEMA = (
    "feed string, line_id bigint, pos int, received_at timestamp, "
    "subject string, text string, class string"
)
PER_SECOND_COUNT_COLUMNS = ("lines", "malformed", "records", "usable", "spam")


def ingest_feeds(
    feeds: Mapping[str, Source], output_dir: str, checkpoint_dir: str
) -> DataFrame:
    """Merge named feeds into the ``messages`` table, keyed by feed, line ID and position.

    Streaming state deduplicates lines within a checkpoint. If the feeds are replayed with a new
    checkpoint, rows are deduplicated by key against the output of earlier checkpoints.
    """
    source = union_feeds(feeds)
    job = StreamJob(source, output_dir, checkpoint_dir, keyed=source.has_line_ids)
    messages_table = job.table("messages", MESSAGES_SCHEMA)
    rejects_table = job.rejects

    def merge_batch(validated_df: DataFrame, batch_id: int) -> None:
        _insert_missing(rejects_table, batch_id, envelopes.rejected(validated_df))
        _insert_missing(
            messages_table, batch_id, envelopes.filter_valid_messages(validated_df)
        )

    job.run_on_lines(envelopes.screen, merge_batch)
    return messages_table.read()


def _insert_missing(table: VersionedTable, batch_id: int, df: DataFrame) -> None:
    """Append rows whose keys were not written under an earlier checkpoint.

    Duplicates have the same ``received_at``, so the anti join only reads existing rows within the
    batch's time range.
    """
    prior_versions = [
        version
        for version in table.versions
        if not is_same_checkpoint(version, batch_id)
    ]
    if prior_versions:
        received_micros = unix_micros("received_at")
        time_range = df.agg(F.min(received_micros), F.max(received_micros)).first()
        start, end = (
            timestamp_micros(lit(micros).cast("bigint")) for micros in time_range
        )
        existing_df = table.read(prior_versions).filter(
            col("received_at").between(start, end)
        )
        df = df.join(existing_df, MESSAGE_KEY, "anti").select(*df.columns)
    table.append(batch_id, df)


def land_complete_messages(
    feed: Source, output_dir: str, checkpoint_dir: str
) -> DataFrame:
    """Append the text and class of every record where both are non-null.

    This is the simplest ingestion path: class values are not validated and duplicates are kept.
    """
    table = VersionedTable(
        feed.spark, f"{output_dir}/messages", "text string, class string"
    )

    def append_batch(lines_df: DataFrame, batch_id: int) -> None:
        table.append(
            batch_id, envelopes.decode(lines_df).dropna(subset=["text", "class"])
        )

    StreamJob(feed, output_dir, checkpoint_dir).run(append_batch)
    return table.read()


def count_by_second(feed: Source, output_dir: str, checkpoint_dir: str) -> DataFrame:
    """Upsert line and record counts per one-second arrival window, including late data."""
    schema = "batch_start timestamp, " + ", ".join(
        f"{name} bigint" for name in PER_SECOND_COUNT_COLUMNS
    )
    sum_aggs = sum_counts(*PER_SECOND_COUNT_COLUMNS)
    table = KeyedTable(
        feed.spark, f"{output_dir}/seconds", schema, ["batch_start"], sum_aggs
    )

    def count_records(lines_df: DataFrame) -> DataFrame:
        timestamped_df = lines_df.select(arrival_second(), "value")
        return envelopes.count_records_per_line(timestamped_df).withColumn(
            "lines", lit(1)
        )

    def upsert_batch(counts_df: DataFrame, batch_id: int) -> None:
        table.upsert(batch_id, counts_df.groupBy("batch_start").agg(*sum_aggs))

    StreamJob(feed, output_dir, checkpoint_dir).run_on_lines(
        count_records, upsert_batch
    )
    return table.read()
