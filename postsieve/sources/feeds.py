"""Streaming sources. A *feed* is a stream of text lines, each a JSON array of messages."""

import posixpath
from collections.abc import Callable, Mapping
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, timestamp_seconds, unix_seconds

from postsieve.functions.frames import union_all
from postsieve.sources.files import FileSystem, escape_glob
from postsieve.sources.tables import LINES_SCHEMA, SCHEMAS

# Split a backlog into micro-batches that fit in the executor cache and are cheap to retry.
BYTES_PER_CORE_AND_TRIGGER = 256 * 2**20
# By default Spark ignores files over a week older than the newest; late files must still be read.
MAX_FILE_AGE = "36500d"


@dataclass(frozen=True)
class Source:
    """A streaming DataFrame and its execution settings.

    A ``live`` source is polled every second until the job is stopped; otherwise only the currently
    available data is read. A source that is not ``replayable`` cannot resend data after a restart.
    ``present_files`` lists a file source's current files, so a job can tell when it has caught up.
    """

    rows: DataFrame
    live: bool = False
    replayable: bool = True
    present_files: Callable[[], list[str]] = list

    @property
    def spark(self) -> SparkSession:
        return self.rows.sparkSession

    @property
    def has_line_ids(self) -> bool:
        return "line_id" in self.rows.columns


def parquet_feed(
    spark: SparkSession,
    path: str,
    *,
    live: bool = False,
    files_per_trigger: int | None = None,
) -> Source:
    """Stream stored lines with ``line_id`` and ``received_at``. Repeated IDs are duplicates."""
    return _file_source(spark, "parquet", LINES_SCHEMA, path, live, files_per_trigger)


def text_feed(
    spark: SparkSession,
    path: str,
    *,
    live: bool = False,
    files_per_trigger: int | None = None,
) -> Source:
    """Stream lines from UTF-8 text files.

    Lines have no ID, and ``received_at`` is the file's modification time.
    """
    source = _file_source(spark, "text", "value string", path, live, files_per_trigger)
    received_at = col("_metadata.file_modification_time").alias(
        "received_at", metadata={}
    )
    return replace(source, rows=source.rows.select(received_at, "value"))


def socket_feed(spark: SparkSession, host: str, port: int) -> Source:
    """Stream lines from a TCP server, timestamped on arrival.

    A socket is a single, non-replayable connection and is best suited to demos. Land the feed in
    files for high volumes or when data loss is unacceptable.
    """
    reader = spark.readStream.format("socket").options(
        host=host, port=port, includeTimestamp=True
    )
    lines = reader.load().select(col("timestamp").alias("received_at"), "value")
    return Source(lines, live=True, replayable=False)


def vector_feed(
    spark: SparkSession,
    path: str,
    *,
    live: bool = False,
    files_per_trigger: int | None = None,
) -> Source:
    """Stream precomputed message vectors with the ``feature_rows`` schema."""
    return _file_source(
        spark, "parquet", SCHEMAS["feature_rows"], path, live, files_per_trigger
    )


def union_feeds(feeds: Mapping[str, Source]) -> Source:
    """Union feeds of the same type into one source, adding a ``feed`` column to identify each."""
    tagged = [
        feed.rows.select(lit(name).alias("feed"), "*") for name, feed in feeds.items()
    ]
    return Source(
        union_all(tagged),
        live=any(feed.live for feed in feeds.values()),
        replayable=all(feed.replayable for feed in feeds.values()),
        present_files=lambda: [
            file for feed in feeds.values() for file in feed.present_files()
        ],
    )


def arrival_second() -> Column:
    """Return ``received_at`` truncated to the second, aliased as ``batch_start``."""
    return timestamp_seconds(unix_seconds("received_at")).alias("batch_start")


def _file_source(
    spark: SparkSession,
    file_format: str,
    schema: str,
    path: str,
    live: bool,
    files_per_trigger: int | None,
) -> Source:
    reader = (
        spark.readStream.format(file_format)
        .schema(schema)
        .option("maxFileAge", MAX_FILE_AGE)
    )
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    else:
        cores = spark.sparkContext.defaultParallelism
        reader = reader.option("maxBytesPerTrigger", cores * BYTES_PER_CORE_AND_TRIGGER)
    if FileSystem(spark, path).is_file(path):
        # The file source only accepts directories and globs, so match a single file with a glob.
        directory, filename = posixpath.split(escape_glob(path))
        path = posixpath.join(directory, f"{{{filename}}}")

    def list_input_files() -> list[str]:
        return spark.read.load(path, file_format, schema).inputFiles()

    return Source(reader.load(path), live, present_files=list_input_files)
