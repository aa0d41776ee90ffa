"""Stored predictions for each message, maintained across model versions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, struct, when

from postsieve.functions.labels import score_to_class
from postsieve.models.ready import IDENTITY_SCHEMA, SERIES_KEY_COLUMNS
from postsieve.sources.versioned import VersionedTable

SCHEMA = f"mail_id bigint, {IDENTITY_SCHEMA}, score double, previous_score double, verdict string"


class PredictionTable:
    """One row per message. Rescoring touches every row, so each merge commits a full snapshot."""

    def __init__(self, spark: SparkSession, path: str):
        self._table = VersionedTable(spark, path, SCHEMA)

    def merge(self, scored: DataFrame) -> None:
        """Upsert predictions by ``mail_id``, keeping any stored prediction from an equal or newer
        version of the same model series. Merging the same scores again changes no rows.
        """
        score_cols = [*SERIES_KEY_COLUMNS, "save_id", "score"]
        incoming = scored.select("mail_id", struct(*score_cols).alias("fresh"))
        same_series = " AND ".join(
            f"{name} <=> fresh.{name}" for name in SERIES_KEY_COLUMNS
        )
        is_current = f"coalesce({same_series} AND save_id >= fresh.save_id, false)"
        should_update = expr(f"fresh IS NOT NULL AND NOT {is_current}")
        source_cols = {name: f"fresh.{name}" for name in score_cols} | {
            "previous_score": "score"
        }
        updates = {
            name: when(should_update, col(source)).otherwise(col(name))
            for name, source in source_cols.items()
        }
        merged = self.read().join(incoming, "mail_id", "full").withColumns(updates)
        self._table.commit(
            self._table.last_version + 1, merged.withColumn("verdict", score_to_class())
        )

    def read(self) -> DataFrame:
        return self._table.latest()

    def changed(self) -> DataFrame:
        """Return the messages whose predicted class changed in their last update."""
        updated = self.read().filter(col("previous_score").isNotNull())
        reclassified = updated.filter(
            score_to_class("previous_score") != col("verdict")
        )
        renames = {
            "previous_score": "old_score",
            "score": "new_score",
            "verdict": "new_verdict",
        }
        return reclassified.select("mail_id", *renames).withColumnsRenamed(renames)
