"""Row keys, and helpers for passing input columns through an operator unchanged."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import isnull, monotonically_increasing_id, struct, xxhash64


def doc_id() -> Column:
    return F.col("doc_id").cast("bigint").alias("doc_id")


def document_key() -> Column:
    """Return ``document``, a non-null key that sorts documents by id with null ids last.

    A hash of the text distinguishes rows with the same id, so only duplicate rows share a key.
    """
    # Match the stored key's type exactly, so joins need no cast and can reuse the partitioning.
    key = struct(isnull("doc_id"), "doc_id", xxhash64("text"))
    return key.cast("struct<no_id: boolean, doc_id: bigint, text_hash: bigint>").alias(
        "document"
    )


def row_number() -> Column:
    """Return ``row_no``, a unique row id. It is only stable once the rows are materialized."""
    return monotonically_increasing_id().alias("row_no")


def pack_row_struct(rows: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Pack all columns into a ``row`` struct and add ``extra_cols`` without name collisions."""
    return rows.select(struct("*").alias("row"), *extra_cols)


def unpack_row_struct(rows: DataFrame, **result_cols: Column) -> DataFrame:
    """Unpack the ``row`` struct and add ``result_cols``, replacing columns of the same name."""
    # Spark column names are case-insensitive, and result column names are lowercase.
    input_cols = {
        name.lower() if name.lower() in result_cols else name: F.col("row")[name]
        for name in rows.schema["row"].dataType.names
    }
    return rows.select(
        *(col.alias(name) for name, col in (input_cols | result_cols).items())
    )
