"""A table with one row per key, maintained by streaming upserts."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession

from postsieve.sources.versioned import VersionedTable

REWRITE_BYTES = 256 * 2**20
MAX_PENDING = 32


class KeyedTable:
    """A table that upserts each versioned batch of changes exactly once.

    ``merge_exprs`` has one aggregate per non-key column and defines how rows with equal ``keys``
    are merged. The aggregates must be associative and commutative, such as sum, min and max.

    A small table is rewritten on every upsert (copy-on-write). Above ``rewrite_bytes``, changes
    are stored as pending deltas, merged on read, and compacted once ``max_pending`` have
    accumulated, so that a small micro-batch does not incur the cost of rewriting a large table.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        merge_exprs: Sequence[Column],
        *,
        rewrite_bytes: int = REWRITE_BYTES,
        max_pending: int = MAX_PENDING,
    ):
        self._merged = VersionedTable(spark, f"{path}/merged", schema)
        self._pending = VersionedTable(spark, f"{path}/pending", schema)
        self._keys, self._merge = keys, merge_exprs
        self._rewrite_bytes = rewrite_bytes
        self._max_pending = max_pending

    @property
    def last_version(self) -> int:
        """The highest upserted version, or -1 if there is none."""
        return max(self._merged.last_version, self._pending.last_version)

    def upsert(self, version: int, changes: DataFrame) -> None:
        """Upsert ``changes``. Versions must increase; any up to ``last_version`` is skipped."""
        base_version = self._merged.last_version
        if version <= self.last_version:
            return
        is_large = self._merged.size(base_version) > self._rewrite_bytes
        if is_large and len(self._pending_versions()) < self._max_pending:
            self._pending.commit(version, changes)
        else:
            self._merged.supersede(
                version, self._combine(self._stored().unionByName(changes))
            )
            self._pending.retire(before=base_version)

    def read(self) -> DataFrame:
        """Return the current rows, one per key."""
        return (
            self._combine(self._stored())
            if self._pending_versions()
            else self._stored()
        )

    def _pending_versions(self) -> list[int]:
        base_version = self._merged.last_version
        return [version for version in self._pending.versions if version > base_version]

    def _stored(self) -> DataFrame:
        merged = self._merged.latest()
        pending = self._pending_versions()
        return merged.unionByName(self._pending.read(pending)) if pending else merged

    def _combine(self, df: DataFrame) -> DataFrame:
        return df.groupBy(*self._keys).agg(*self._merge)
