"""Versioned Parquet tables with atomic, idempotent commits.

Each write attempt uses its own directory, ``version=N/attempt=X``, and is committed by creating a
marker file there. Readers never see partial writes, and replaying a committed version is a no-op.
No files are overwritten or renamed, so the protocol also suits object stores. A table supports
only one writer at a time.

In an append-only log, small versions are compacted into a new attempt of the last version in the
range, with the first version recorded in the marker name. Readers use the widest range available.
"""

import math
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StringType, StructField, StructType

from postsieve.sources.files import FileSystem, OwnedFolder
from postsieve.sources.local import arrow_table, as_struct, create_local_df

MARKER = "_COMMITTED"
# Compact this many adjacent versions at a time, unless their total size exceeds the byte limit.
MERGED_VERSIONS, MERGED_BYTES = 32, 2**30
_MARKER_PATH = re.compile(
    rf"(?P<folder>.*/version=(?P<last>\d+)/attempt=\w+)/{MARKER}(?:_FROM_(?P<first>\d+))?"
)
_FOLDER_FIELDS = [
    StructField("version", LongType()),
    StructField("attempt", StringType()),
]


class VersionedTable:
    """A table of committed versions, read as an append-only log or as individual snapshots.

    ``schema`` is required only to read a table with no versions or to commit in-memory rows.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: str | StructType | None = None
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = as_struct(schema) if schema else None
        self._files = FileSystem(spark, self.path)
        marker_paths = self._files.glob(self.path, f"version=*/attempt=*/{MARKER}*")
        self._folders = _committed_folders(marker_paths)
        self._written: dict[int, OwnedFolder] = {}
        # Version ranges by compaction tier, and replaced directories awaiting deletion.
        self._tiers: dict[int, list[tuple[int, int]]] = defaultdict(list)
        self._replaced: list[OwnedFolder] = []

    def __contains__(self, version: int) -> bool:
        return version in self._folders

    @property
    def versions(self) -> list[int]:
        """The committed versions in ascending order."""
        return sorted(self._folders)

    @property
    def last_version(self) -> int:
        """The latest committed version, or -1 if there are none."""
        return max(self._folders, default=-1)

    def folder(self, version: int) -> str:
        return self._folders[version]

    def size(self, version: int) -> int:
        """Return the size of ``version`` in bytes, or 0 if it is not committed."""
        return self._files.size(self.folder(version)) if version in self else 0

    @contextmanager
    def writing(self, version: int, marker: str = MARKER) -> Iterator[OwnedFolder]:
        """Yield a new attempt directory and commit it as ``version`` if the block succeeds."""
        attempt_dir = OwnedFolder(
            self.spark, self.path, "attempt=", within=f"version={version}"
        )
        yield attempt_dir
        attempt_dir.create(f"{attempt_dir.path}/{marker}")
        self._folders[version] = attempt_dir.path
        self._written[version] = attempt_dir

    def commit(
        self,
        version: int,
        rows: DataFrame,
        partition_by: Sequence[str] = (),
        options: Mapping[str, int | str] | None = None,
    ) -> None:
        """Write ``rows`` as ``version``, unless that version is already committed."""
        self.schema = self.schema or rows.schema
        if version not in self:
            writer = rows.select(*self.schema.names).write.options(**options or {})
            with self.writing(version) as attempt_dir:
                writer.partitionBy(*partition_by).mode("append").parquet(
                    attempt_dir.path
                )

    def append(self, version: int, rows: DataFrame) -> None:
        """Commit the next log version and compact older versions appended by this instance.

        Compacted rows take the last version in their range, and the directory count grows
        logarithmically with the number of versions. The latest version is excluded from compaction
        because it is the only one that can be replayed.
        """
        previous_version = self.last_version
        self.commit(version, rows)
        if previous_version < version and previous_version in self._written:
            self._merge_when_full(0, previous_version, previous_version)

    def commit_local(self, version: int, rows: list[dict]) -> None:
        """Like :meth:`commit`, but for a small list of in-memory rows."""
        if version not in self:
            with self.writing(version) as attempt_dir:
                attempt_dir.create_parquet(
                    attempt_dir.path, arrow_table(rows, self.schema)
                )

    def read(
        self, versions: Iterable[int] | None = None, *, numbered: bool = False
    ) -> DataFrame:
        """Read ``versions`` (all by default), adding a ``version`` column if ``numbered``."""
        paths = [
            self.folder(v) for v in (self.versions if versions is None else versions)
        ]
        reader = self.spark.read.option("basePath", self.path)
        if self.schema:
            schema = StructType(self.schema.fields + _FOLDER_FIELDS)
            reader = reader.schema(schema)
        elif not paths:
            raise FileNotFoundError(f"Nothing is committed in {self.path}.")
        df = (
            reader.parquet(*paths) if paths else create_local_df(self.spark, [], schema)
        )
        columns = (
            self.schema.names if self.schema else df.drop("version", "attempt").columns
        )
        return df.select(*columns, "version") if numbered else df.select(*columns)

    def latest(self) -> DataFrame:
        """Read the latest committed version."""
        return self.read(self.versions[-1:])

    def retire(self, before: int) -> None:
        """Delete versions older than ``before``, but only those written by this instance."""
        for version in [version for version in self._written if version < before]:
            del self._folders[version]
            self._written.pop(version).remove()

    def supersede(self, version: int, rows: DataFrame) -> None:
        """Commit a running job's next snapshot, retaining the previous one for in-flight reads."""
        previous_version = self.last_version
        self.commit(version, rows)
        self.retire(before=previous_version)

    def _merge_when_full(self, tier: int, first: int, last: int) -> None:
        self._tiers[tier].append((first, last))
        if len(self._tiers[tier]) < MERGED_VERSIONS:
            return
        (first, *_), versions = zip(*self._tiers.pop(tier), strict=True)
        if sum(map(self.size, versions)) > MERGED_BYTES:
            # These versions are too large to compact, and no later compaction may span them.
            self._tiers.clear()
            return
        # Retain replaced directories for in-flight reads until tier 0 fills up again.
        while tier == 0 and self._replaced:
            self._replaced.pop().remove()
        input_dirs = [self._written[version] for version in versions]
        with self.writing(last, f"{MARKER}_FROM_{first}") as attempt_dir:
            self.read(versions).hint("rebalance").write.mode("append").parquet(
                attempt_dir.path
            )
        self._replaced += input_dirs
        for version in versions[:-1]:
            del self._folders[version], self._written[version]
        self._merge_when_full(tier + 1, first, last)


def _committed_folders(marker_paths: Iterable[str]) -> dict[int, str]:
    """Map committed versions to their directories, skipping those replaced by compaction."""
    commits = [
        (int(marker["last"]), -int(marker["first"] or marker["last"]), marker["folder"])
        for marker in filter(None, map(_MARKER_PATH.fullmatch, marker_paths))
    ]
    version_paths, min_covered_version = {}, math.inf
    for last, negated_first, path in sorted(commits, reverse=True):
        if last < min_covered_version:
            version_paths[last], min_covered_version = path, -negated_first
    return version_paths


def publish(rows: DataFrame, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Commit ``rows`` as the table's latest snapshot and read it back."""
    table = VersionedTable(rows.sparkSession, path)
    table.commit(table.last_version + 1, rows, partition_by)
    return table.latest()


def read_published(spark: SparkSession, path: str) -> DataFrame:
    """Read the latest snapshot of a table written with :func:`publish`."""
    return VersionedTable(spark, path).latest()
