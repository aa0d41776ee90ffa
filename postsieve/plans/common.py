"""Input readers and output directory helpers shared by the named queries."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from postsieve.operators import envelopes
from postsieve.operators.features import StoredVectors
from postsieve.sources import tables
from postsieve.sources.feeds import Source, parquet_feed
from postsieve.sources.workspace import resolve_output_dir

STORED_VECTOR_FEATURES = StoredVectors(tables.FEATURE_WIDTH)


def read_feed_stream(spark: SparkSession, data_dir: str, table_name: str) -> Source:
    """Read a stored feed table as a bounded stream."""
    return parquet_feed(spark, tables.table_path(data_dir, table_name))


def read_labelled_records(
    spark: SparkSession, data_dir: str, table_name: str
) -> DataFrame:
    """Read the ham and spam messages of a stored feed as a batch DataFrame."""
    lines_df = envelopes.deduplicate_lines(
        tables.read_table(spark, data_dir, table_name)
    )
    return tables.filter_labelled(envelopes.decode(lines_df))


def resolve_stream_dirs(spark: SparkSession, output_dir: str | None) -> tuple[str, str]:
    """Return a streaming job's output and checkpoint directories. Reusing them resumes the job."""
    base_dir = resolve_output_dir(spark, output_dir)
    return base_dir, f"{base_dir}/checkpoint"


def get_latest_version_per_batch(
    versions_df: DataFrame, component_col: str
) -> DataFrame:
    """Return the latest version per batch and model component, with metrics over all its versions.

    Late-arriving rows for an already trained batch create another version with the same key.
    """
    window = Window.partitionBy("batch", component_col)
    n = col("n")
    sums = {
        name: F.sum(name).over(window) for name in ("n", "n_known", "score", "baseline")
    }
    weighted_means = {
        name: F.sum(col(name) * n).over(window) / sums["n"]
        for name in ("accuracy_before", "accuracy_after")
    }
    metrics = {
        name: expr
        for name, expr in (sums | weighted_means).items()
        if name in versions_df.columns
    }
    aggregated_df = versions_df.withColumns(
        metrics | {"last": F.max("version").over(window)}
    )
    return aggregated_df.filter("version = last").drop("last")
