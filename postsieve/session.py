"""Spark session setup for the CLI."""

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Recording the call site of every column operation slows down plans built once per batch.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(overrides: dict[str, str] | None = None) -> SparkSession:
    """Get or create a session with ``SETTINGS`` and ``overrides`` on top of Spark's defaults."""
    builder = SparkSession.builder.appName("postsieve").config(
        map=SETTINGS | (overrides or {})
    )
    return builder.getOrCreate()
