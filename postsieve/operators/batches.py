"""Partition rows into sequential batches for incremental training."""

import math
from collections import defaultdict
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, unix_seconds, xxhash64
from pyspark.sql.types import StructType

from postsieve.operators.features import Features, StoredVectors
from postsieve.sources.versioned import VersionedTable
from postsieve.sources.workspace import create_scratch_folder, temporary_tables

# Target (min, max) rows per task: fewer don't justify a core, and more are split across tasks.
ROWS_PER_TASK = (20_000, 250_000)
# Keep row groups small: training is expensive per byte, and files split only between row groups.
PARQUET_OPTIONS = {
    "parquet.block.size": 4 * 2**20,
    "parquet.enable.dictionary": "false",
}

MESSAGE_SCHEMA = "batch bigint, place bigint, text string, label double"
VECTOR_SCHEMA = (
    "batch bigint, shard bigint, place bigint, feature array<float>, label double"
)


@dataclass(frozen=True)
class Batch:
    """The ``n`` ``rows`` for one batch ``key``, received up to and including ``micro_batch``.

    ``tasks`` is the read parallelism, derived from the row count.
    """

    key: int
    micro_batch: int
    n: int
    tasks: int
    rows: DataFrame


class BatchQueue:
    """Pending training rows, partitioned on disk by micro-batch and ``batch`` key.

    Rows may arrive in any order. Each is written once, and a batch reads only its own
    partitions, so training on all batches costs one scan rather than one per batch.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str | StructType):
        self._table = VersionedTable(spark, path, schema)
        self._waiting: dict[int, dict[int, int]] = defaultdict(dict)

    @property
    def keys(self) -> list[int]:
        """The keys of the pending batches, in ascending order."""
        return sorted(self._waiting)

    def put(self, micro_batch: int, rows: DataFrame) -> None:
        """Store a micro-batch, skipping it if it is already committed."""
        if micro_batch not in self._table:
            # Rebalance to split large batches and merge small ones into reasonably sized files.
            rebalanced = rows.hint("rebalance", "batch")
            self._table.commit(micro_batch, rebalanced, ["batch"], PARQUET_OPTIONS)
            self._note(self._sizes([micro_batch]))

    def recover(self, processed: DataFrame) -> None:
        """Rebuild the queue after a restart from stored rows not covered by ``processed``."""
        self._waiting.clear()
        if self._table.versions:
            progress = processed.groupBy("batch").agg(
                F.max("micro_batch").alias("reached")
            )
            sizes = self._sizes(self._table.versions).join(progress, "batch", "left")
            self._note(sizes.filter("reached IS NULL OR version > reached"))

    def all_rows(self) -> DataFrame:
        """Return all rows received so far, provided no batch has been marked as learned."""
        return self._table.read()

    @contextmanager
    def as_vectors(
        self, keys: list[int], features: Features
    ) -> Iterator[Iterator[Batch]]:
        """Yield the pending batches for ``keys``, with text replaced by feature vectors.

        A single job encodes all batches into a shared scratch folder, which is removed on exit.
        """
        table = self._table
        if isinstance(features, StoredVectors) or not keys:
            yield (self._batch(key, self._folders(key), table.schema) for key in keys)
            return
        reader = table.spark.read.schema(table.schema).option("basePath", table.path)
        texts = reader.parquet(
            *(folder for key in keys for folder in self._folders(key))
        )
        scratch = create_scratch_folder(table.spark, "vectors")
        try:
            with temporary_tables():
                vectors = features.transform(texts.select(*table.schema.names))
                writer = vectors.write.options(**PARQUET_OPTIONS).partitionBy("batch")
                writer.mode("append").parquet(scratch.path)
            yield (
                self._batch(key, [f"{scratch.path}/batch={key}"], vectors.schema)
                for key in keys
            )
        finally:
            scratch.remove()

    def mark_learned(self, keys: list[int]) -> None:
        """Dequeue these batches and delete this run's fully processed micro-batches.

        The latest micro-batch is retained so that a replay of it can be detected.
        """
        for key in keys:
            del self._waiting[key]
        pending = (
            micro_batch for counts in self._waiting.values() for micro_batch in counts
        )
        self._table.retire(before=min(pending, default=self._table.last_version))

    def _folders(self, key: int) -> list[str]:
        return [
            f"{self._table.folder(version)}/batch={key}"
            for version in self._waiting[key]
        ]

    def _batch(self, key: int, folders: list[str], schema: StructType) -> Batch:
        file_schema = StructType([field for field in schema if field.name != "batch"])
        df = self._table.spark.read.schema(file_schema).parquet(*folders)
        n_rows, (min_rows, max_rows) = sum(self._waiting[key].values()), ROWS_PER_TASK
        n_cores = self._table.spark.sparkContext.defaultParallelism
        n_tasks = max(min(n_rows // min_rows, n_cores), math.ceil(n_rows / max_rows))
        return Batch(
            key, max(self._waiting[key]), n_rows, n_tasks, df.coalesce(n_tasks)
        )

    def _sizes(self, micro_batches: list[int]) -> DataFrame:
        return (
            self._table.read(micro_batches, numbered=True)
            .groupBy("batch", "version")
            .count()
        )

    def _note(self, sizes: DataFrame) -> None:
        for row in sizes.collect():
            self._waiting[row["batch"]][row["version"]] = row["count"]


@contextmanager
def staged_batches(rows: DataFrame) -> Iterator[BatchQueue]:
    """Stage ``rows`` as a batch queue in a shared scratch folder, which is removed on exit."""
    folder = create_scratch_folder(rows.sparkSession, "batches")
    try:
        queue = BatchQueue(rows.sparkSession, folder.path, rows.schema)
        queue.put(0, rows)
        yield queue
    finally:
        folder.remove()


def batch_by_number(mail: DataFrame) -> DataFrame:
    """Convert stored mail to training rows, batched by ``batch_no``."""
    return _to_training_rows(mail, col("batch_no"), "mail_id")


def batch_by_arrival_second(records: DataFrame) -> DataFrame:
    """Convert feed records to training rows, batched by arrival time truncated to the second."""
    return _to_training_rows(records, unix_seconds("received_at"), "line_id", "pos")


def batch_stored_vectors(vectors: DataFrame) -> DataFrame:
    """Convert stored vectors to training rows, batched by ``batch_no`` and sharded by envelope."""
    return vectors.select(
        col("batch_no").cast("bigint").alias("batch"),
        col("envelope_id").alias("shard"),
        col("row_id").alias("place"),
        "feature",
        "label",
    )


def _to_training_rows(messages: DataFrame, batch: Column, *key_cols: str) -> DataFrame:
    """Select training columns with a hashed sort key that shuffles each batch deterministically."""
    sort_key = xxhash64(lit("place"), *key_cols).alias("place")
    return messages.select(
        batch.cast("bigint").alias("batch"), sort_key, "text", "label"
    )
