"""Parse and validate feed lines, each a JSON list of records: ``[[subject, body, class], ...]``.

Columns other than ``value``, such as the line ID, are passed through unchanged.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    concat,
    exists,
    from_json,
    get,
    inline,
    lit,
    md5,
    posexplode,
    size,
    struct,
    transform,
    when,
)

from postsieve.functions.labels import CLASSES, SPAM

FIELDS = ("subject", "text", "class")
# Match the JSON standard: by default, Spark accepts non-standard syntax and limits string length.
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "maxStringLen": str(2**31 - 1),
}


def parse_line(value_col: str = "value") -> Column:
    """Parse a line into records, returning null unless it is a JSON array of arrays and nulls.

    Spark's parser ignores trailing content after the first JSON value. To detect it, the line is
    wrapped in a list whose next element must be a sentinel. The sentinel is the line's own hash,
    so it cannot appear in the line.
    """
    digest = md5(value_col)
    wrapped = concat(lit("["), value_col, lit(',[["'), digest, lit('"]]]'))
    parsed = from_json(wrapped, "array<array<array<string>>>", _STRICT_JSON_OPTIONS)
    sentinel = array(array(digest))
    # Bind the result to a lambda variable so it can be referenced twice but parsed only once.
    checked = transform(
        array(parsed), lambda pair: when(get(pair, 1) == sentinel, pair[0])
    )
    return checked[0]


def reject_reason(record: Column) -> Column:
    """Return a record's rejection reason, or null if valid. A null class is valid (unlabelled)."""
    return (
        when(record.isNull() | (size(record) < len(FIELDS)), "short_record")
        .when(get(record, 1).isNull(), "null_body")
        .when(~get(record, 2).isin(*CLASSES), "unknown_class")
    )


def deduplicate_lines(lines: DataFrame) -> DataFrame:
    """Deduplicate stored lines by ``line_id``."""
    return lines.dropDuplicates(["line_id"])


def decode(lines: DataFrame) -> DataFrame:
    """Explode well-formed lines into records with ``pos``, ``n_fields`` and the three fields."""
    passthrough_cols = lines.drop("value").columns
    records = lines.select(
        *passthrough_cols, posexplode(parse_line()).alias("pos", "record")
    )
    n_fields = coalesce(array_size("record"), lit(0)).alias("n_fields")
    return records.select(*passthrough_cols, "pos", n_fields, *_fields(col("record")))


def screen(lines: DataFrame) -> DataFrame:
    """Validate lines, returning one row per record and one per malformed line (``pos`` -1).

    Invalid rows have a ``reason`` and keep their JSON in ``raw``. Split the result with
    :func:`filter_valid_messages` and :func:`rejected`.
    """
    passthrough_cols = lines.drop("value").columns
    has_bad_record = exists("records", lambda record: reject_reason(record).isNotNull())
    # Parsing fields as strings loses their JSON types, so re-parse bad records as raw text.
    parsed = lines.withColumn("records", parse_line()).withColumn(
        "sources",
        when(has_bad_record, from_json("value", "array<string>", _STRICT_JSON_OPTIONS)),
    )

    def validate_record(record: Column, pos: Column) -> Column:
        reason = reject_reason(record)
        raw = when(reason.isNotNull(), coalesce(get("sources", pos), lit("null")))
        return _build_validation_struct(pos, record, reason, raw)

    null_record = lit(None).cast("array<string>")
    malformed = _build_validation_struct(
        lit(-1), null_record, lit("malformed_line"), col("value")
    )
    results = coalesce(transform("records", validate_record), array(malformed))
    return parsed.select(*passthrough_cols, inline(results))


def filter_valid_messages(validated_df: DataFrame) -> DataFrame:
    """Return the valid messages: those that have a body and are ham, spam or unlabelled."""
    return validated_df.filter(col("reason").isNull()).drop("reason", "raw")


def rejected(validated_df: DataFrame) -> DataFrame:
    """Return the lines and records that failed validation."""
    return validated_df.filter(col("reason").isNotNull()).drop(*FIELDS)


def count_records_per_line(lines: DataFrame) -> DataFrame:
    """Return a 0/1 ``malformed`` flag and ``records``, ``usable`` and ``spam`` counts per line."""

    def count_with_class(*classes: str) -> Column:
        matching = F.filter(
            "parsed",
            lambda record: get(record, 1).isNotNull() & get(record, 2).isin(*classes),
        )
        return array_size(matching)

    counts = {
        "malformed": col("parsed").isNull(),
        "records": array_size("parsed"),
        "usable": count_with_class(*CLASSES),
        "spam": count_with_class(SPAM),
    }
    return lines.withColumn("parsed", parse_line()).select(
        *lines.drop("value").columns,
        *(
            coalesce(count.cast("bigint"), lit(0)).alias(name)
            for name, count in counts.items()
        ),
    )


def _fields(record: Column) -> list[Column]:
    return [get(record, index).alias(name) for index, name in enumerate(FIELDS)]


def _build_validation_struct(
    pos: Column, record: Column, reason: Column, raw: Column
) -> Column:
    return struct(
        pos.alias("pos"), *_fields(record), reason.alias("reason"), raw.alias("raw")
    )
