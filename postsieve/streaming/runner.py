"""Run micro-batch handlers over a stream with exactly-once output across restarts.

A micro-batch keeps its ID when Spark replays it after a failure. Handlers commit their output
under that ID and skip existing commits, which makes writes idempotent.
"""

import threading
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, monotonically_increasing_id, xxhash64
from pyspark.sql.streaming import StreamingQuery

from postsieve.operators import envelopes
from postsieve.sources.feeds import Source
from postsieve.sources.versioned import VersionedTable
from postsieve.sources.workspace import cached, is_local, temporary_tables
from postsieve.streaming.checkpoints import register_checkpoint, has_committed
from postsieve.threads import SparkThreads

Handler = Callable[[DataFrame, int], None]
Transform = Callable[[DataFrame], DataFrame]

TRIGGER_SECONDS = 1
LEAST_CLUSTER_PARTITIONS = 200

# Deduplication state holds every line ID seen, so store it on disk instead of the executor heap.
STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_STARTING = threading.Lock()


@dataclass(frozen=True)
class StreamJob:
    """A streaming job defined by a source, an output directory and a checkpoint.

    Each ``run`` method calls ``handler(df, batch_id)`` per micro-batch and blocks until the source
    is exhausted or the job is stopped. It returns whether all input available at startup was
    processed. With a live source, ``tick`` is also called every second on the caller's thread.

    A new checkpoint rereads a replayable source from the beginning, so the output directory accepts
    one only if the output is ``keyed``, meaning it deduplicates against existing rows.
    """

    source: Source
    output_dir: str
    checkpoint_dir: str
    keyed: bool = False
    tick: Callable[[], None] | None = None

    @property
    def rejects(self) -> VersionedTable:
        """The quarantine table of invalid lines and records, with rejection reasons."""
        return self.table("rejects")

    def table(self, name: str, schema: str | None = None) -> VersionedTable:
        """Open a versioned table in the output directory."""
        return VersionedTable(self.source.spark, f"{self.output_dir}/{name}", schema)

    def run(self, handler: Handler) -> bool:
        """Run ``handler`` on each micro-batch of raw source rows."""
        return self._run(self.source.rows, handler)

    def run_on_lines(self, transform: Transform, handler: Handler) -> bool:
        """Deduplicate lines by ID, apply ``transform`` and pass the cached result to ``handler``.

        Duplicates can arrive arbitrarily late, so there is no watermark and state never expires.
        If the source has no line IDs, they are generated and deduplication is skipped.
        """
        has_line_ids = self.source.has_line_ids

        def process_lines(lines_df: DataFrame, batch_id: int) -> None:
            if not has_line_ids:
                line_id = xxhash64(lit(batch_id), monotonically_increasing_id())
                lines_df = lines_df.withColumn("line_id", line_id)
            with cached(transform(lines_df)) as batch_df:
                # Consume every row to update the state store, even if a replay skips all writes.
                batch_df.select().write.format("noop").mode("append").save()
                handler(batch_df, batch_id)

        stream_df = (
            _deduplicate_lines(self.source.rows) if has_line_ids else self.source.rows
        )
        return self._run(stream_df, process_lines)

    def run_on_messages(self, handler: Handler) -> bool:
        """Run ``handler`` on valid messages and quarantine invalid input in :attr:`rejects`."""
        rejects_table = self.rejects

        def quarantine_and_process(validated_df: DataFrame, batch_id: int) -> None:
            with SparkThreads(self.source.spark, 1) as pool:
                quarantine_future = pool.submit(
                    rejects_table.append, batch_id, envelopes.rejected(validated_df)
                )
                handler(envelopes.filter_valid_messages(validated_df), batch_id)
                quarantine_future.result()

        return self.run_on_lines(envelopes.screen, quarantine_and_process)

    def append(self, transform: Transform, name: str, schema: str) -> DataFrame:
        """Append each micro-batch's transformed messages to a table and return the full table."""
        table = self.table(name, schema)
        self.run_on_messages(lambda df, batch_id: table.append(batch_id, transform(df)))
        return table.read()

    def _run(self, stream_df: DataFrame, handler: Handler) -> bool:
        source = self.source
        checkpoint_dir = self.checkpoint_dir
        if not source.replayable:
            checkpoint_dir = f"{checkpoint_dir}/run-{uuid.uuid4().hex}"
        allow_new_checkpoint = self.keyed or not source.replayable
        first_batch_id = register_checkpoint(
            source.spark, checkpoint_dir, self.output_dir, allow_new_checkpoint
        )

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with temporary_tables():
                handler(batch_df, first_batch_id + batch_id)

        writer = stream_df.writeStream.foreachBatch(process_batch)
        if source.live:
            writer = writer.trigger(processingTime=f"{TRIGGER_SECONDS} second")
        else:
            writer = writer.trigger(availableNow=True)
        backlog_files = source.present_files()
        checkpoint_location = f"{checkpoint_dir}/stream"
        with _STARTING, _state_defaults(source.spark):
            query = writer.start(checkpointLocation=checkpoint_location)
        self._await(query)
        return has_committed(source.spark, checkpoint_location, backlog_files)

    def _await(self, query: StreamingQuery) -> None:
        try:
            while not query.awaitTermination(TRIGGER_SECONDS):
                if self.tick and self.source.live:
                    self.tick()
        finally:
            query.stop()


def _deduplicate_lines(lines_df: DataFrame) -> DataFrame:
    """Deduplicate lines by ``line_id`` and, if present, ``feed``.

    Streaming deduplication has no map-side step, so each Arrow batch is deduplicated before the
    shuffle. This reduces skew from hot keys, whose duplicates would all go to a single task.
    """
    keys = [name for name in ("feed", "line_id") if name in lines_df.columns]

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed_keys = pa.table(batch.select(keys)).append_column(
                "at", [np.arange(batch.num_rows)]
            )
            first_indices = indexed_keys.group_by(keys, use_threads=False).aggregate(
                [("at", "min")]
            )
            yield batch.take(first_indices["at_min"].to_numpy())

    return lines_df.mapInArrow(deduplicate_batches, lines_df.schema).dropDuplicates(
        keys
    )


@contextmanager
def _state_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset state store and shuffle configs during query startup.

    The checkpoint permanently fixes the number of state partitions, so it cannot adapt at runtime.
    """
    num_cores = spark.sparkContext.defaultParallelism
    num_partitions = (
        num_cores if is_local(spark) else max(num_cores, LEAST_CLUSTER_PARTITIONS)
    )
    defaults = STATE_STORE_DEFAULTS | {
        "spark.sql.shuffle.partitions": str(num_partitions)
    }
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
