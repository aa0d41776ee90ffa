"""Readers for the input tables, each a file or directory at ``<data_dir>/<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from postsieve.functions.labels import CLASSES, is_labelled, encode_label
from postsieve.functions.vectors import is_finite_vector
from postsieve.sources.local import collect_at_most

LINES_SCHEMA = "line_id bigint, received_at timestamp, value string"
SCHEMAS = {
    "mail": "mail_id bigint, batch_no int, subject string, text string, class string",
    "train_lines": LINES_SCHEMA,
    "test_lines": LINES_SCHEMA,
    "feature_rows": (
        "row_id bigint, batch_no int, envelope_id bigint, feature array<float>, label double"
    ),
    "stop_words": "word string",
    "word_vectors": (
        "word string, vector_32 array<float>, vector_64 array<float>, vector_128 array<float>"
    ),
    "linear_models": (
        "save_id bigint, algo string, dim int, committed boolean, rows_seen bigint, "
        "weights array<double>, intercept double"
    ),
    "cluster_models": (
        "save_id bigint, dim int, committed boolean, axis_1 array<double>, axis_2 array<double>, "
        "centres array<struct<n: bigint, x1: double, x2: double>>"
    ),
}
VECTOR_WIDTHS = (32, 64, 128)
FEATURE_WIDTH = 32
MAX_STOP_WORDS = 100_000


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema, without filtering."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_stop_words(spark: SparkSession, path: str) -> tuple[str, ...]:
    """Read stop words from a Parquet ``word`` column into a sorted tuple to pass to operators."""
    df = spark.read.schema(SCHEMAS["stop_words"]).parquet(path)
    return tuple(
        sorted(row.word for row in collect_at_most(df, MAX_STOP_WORDS, "stop words"))
    )


def stop_words(spark: SparkSession, data_dir: str) -> tuple[str, ...]:
    """Return the words in the ``stop_words`` input table."""
    return read_stop_words(spark, table_path(data_dir, "stop_words"))


def read_mail_with_body(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read mail with a non-null body, adding ``label`` (null unless the class is ham or spam)."""
    mail = read_table(spark, data_dir, "mail")
    return mail.filter(col("text").isNotNull()).withColumn("label", encode_label())


def read_complete_mail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read mail with a non-null body and class, without validating the class value."""
    return read_table(spark, data_dir, "mail").filter(
        "text IS NOT NULL AND class IS NOT NULL"
    )


def filter_labelled(mail: DataFrame) -> DataFrame:
    """Keep ham and spam messages with a non-null body, and add ``label``."""
    is_valid = col("text").isNotNull() & col("class").isin(*CLASSES)
    return mail.filter(is_valid).withColumn("label", encode_label())


def read_labelled_mail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ham and spam messages with a non-null body, and add ``label``."""
    return filter_labelled(read_table(spark, data_dir, "mail"))


def vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the stored message vectors that have the expected dimension and only finite values."""
    df = read_table(spark, data_dir, "feature_rows")
    return df.filter(is_finite_vector("feature", FEATURE_WIDTH))


def filter_valid_examples(rows: DataFrame, width: int) -> DataFrame:
    """Keep rows that are labelled ham or spam and have a vector of ``width`` finite values."""
    return rows.filter(is_labelled() & is_finite_vector("feature", width))


def read_labelled_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the valid stored vectors that are labelled ham or spam."""
    return filter_valid_examples(
        read_table(spark, data_dir, "feature_rows"), FEATURE_WIDTH
    )


def spread(df: DataFrame, key: str = "mail_id") -> DataFrame:
    """Repartition a scan with few splits by ``key`` to use all cores. Large scans are unchanged."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df if 2 * df.rdd.getNumPartitions() > cores else df.repartition(cores, key)
