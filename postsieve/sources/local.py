"""Helpers for small tables, such as model parameters, that fit in driver memory."""

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def as_struct(schema: str | StructType) -> StructType:
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


def arrow_table(rows: list[dict], schema: str | StructType) -> pa.Table:
    return pa.Table.from_pylist(rows, to_arrow_schema(as_struct(schema)))


def create_local_df(
    spark: SparkSession, rows: list[dict], schema: str | StructType
) -> DataFrame:
    """Create a small DataFrame that can be read without starting Python workers."""
    struct = as_struct(schema)
    return spark.createDataFrame(arrow_table(rows, struct), struct)


def collect_at_most(df: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect a small DataFrame, raising rather than truncating if it exceeds ``limit`` rows."""
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"Expected at most {limit:,} {description}.")
    return rows
