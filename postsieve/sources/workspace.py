"""Shared storage for intermediate results, accessible to all executors and surviving their loss."""

import atexit
import shutil
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from postsieve.sources.files import OwnedFolder

_OWNER: ContextVar["Scratch | None"] = ContextVar(
    "owner of materialized tables", default=None
)


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in single-process local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def shared_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``.

    Only a local session may leave it unset, and then gets a temporary folder. On a cluster such a
    folder would be a different one on every machine.
    """
    sc = spark.sparkContext
    configured_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir.rstrip("/")
    if not is_local(spark):
        raise ValueError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    temp_dir = tempfile.mkdtemp(prefix="postsieve-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    sc.setCheckpointDir(temp_dir)
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, prefix: str) -> OwnedFolder:
    """Create a scratch directory in shared storage."""
    return OwnedFolder(spark, shared_dir(spark), f"{prefix}-")


def resolve_output_dir(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir``, defaulting to a new directory in shared storage."""
    return output_dir or create_scratch_folder(spark, "output").path


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to shared storage and read the table back, truncating lineage.

    The table is deleted when the enclosing :func:`temporary_tables` block exits, or at application
    exit if there is no such block.
    """
    scratch = Scratch()
    materialized_df = scratch.store(rows)
    scratch.keep(materialized_df)
    return materialized_df


class Scratch:
    """Context manager that owns intermediate tables and deletes them on exit."""

    def __init__(self):
        self._folders: dict[DataFrame, OwnedFolder] = {}

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self.release(*self._folders)

    def store(self, rows: DataFrame) -> DataFrame:
        """Write ``rows`` to shared storage and read the table back, truncating lineage."""
        table_dir = create_scratch_folder(rows.sparkSession, "table")
        materialized_df = _written(rows, table_dir)
        self._folders[materialized_df] = table_dir
        return materialized_df

    def keep(self, *tables: DataFrame) -> None:
        """Retain tables beyond this block, with the same lifetime as :func:`materialize` output."""
        for table in tables:
            table_dir = self._folders.pop(table)
            if owner := _OWNER.get():
                owner._folders[table] = table_dir
            else:
                table_dir.remove_at_exit()

    def release(self, *tables: DataFrame) -> None:
        """Delete tables returned by :meth:`store`. They must not be read afterwards."""
        for table in tables:
            self._folders.pop(table).remove()


@contextmanager
def temporary_tables() -> Iterator[None]:
    """On exit, delete the tables materialized by the current thread within the block.

    Results that depend on those tables must be written or collected before the block exits.
    """
    with Scratch() as scratch:
        token = _OWNER.set(scratch)
        try:
            yield
        finally:
            _OWNER.reset(token)


def _written(rows: DataFrame, table_dir: OwnedFolder) -> DataFrame:
    try:
        rows.write.mode("append").parquet(table_dir.path, compression="zstd")
    except Exception:
        table_dir.remove()
        raise
    return rows.sparkSession.read.schema(rows.schema).parquet(table_dir.path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` within the block. Lineage is preserved, so lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
