"""Passage deduplication using sliding windows of consecutive lines.

Only window digests are shuffled to detect duplicates. Document text is shuffled once, to join it
with the positions of its duplicate windows.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_join,
    array_size,
    coalesce,
    col,
    collect_set,
    count,
    flatten,
    get,
    length,
    lit,
    md5,
    posexplode,
    sequence,
    split,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
)

from postsieve.llm.expressions import let
from postsieve.llm.rows import (
    pack_row_struct,
    document_key,
    row_number,
    unpack_row_struct,
)
from postsieve.operators.joins import join_salted
from postsieve.sources.workspace import Scratch, materialize

WINDOW_LINES = 3


def remove_repeated_lines(
    docs: DataFrame, window_size: int = WINDOW_LINES
) -> DataFrame:
    """Remove from ``text`` every line in a previously seen window of ``window_size`` lines.

    Lines are split on line feeds and must match exactly. The first occurrence is the earliest one
    in the document with the smallest id, and duplicates within a document also count. All-blank
    windows are treated as formatting, never as duplicates. Adds ``n_lines`` (the original line
    count) and ``n_removed``.

    No rows are dropped: the text becomes empty if all lines are removed, and a null text stays null
    with zero lines. Null ids sort last, and rows with the same id are ordered by text hash. Rows
    with the same id and text are treated as one document and get the same result.
    """
    output_columns = {name: col(name) for name in ("text", "n_lines", "n_removed")}
    return unpack_row_struct(_deduplicate_lines(docs, window_size), **output_columns)


def trim_documents(docs: DataFrame, window_size: int = WINDOW_LINES) -> DataFrame:
    """Deduplicate like :func:`remove_repeated_lines`, and drop rows that become blank as a result.

    No columns are added. If ``n_chars`` exists, it is updated to match the shortened text.
    """
    was_trimmed = col("n_removed") > 0
    updates = {"text": col("text")}
    if "n_chars" in docs.columns:
        updates["n_chars"] = when(was_trimmed, length("text")).otherwise(
            col("row.n_chars")
        )
    return unpack_row_struct(
        _deduplicate_lines(docs, window_size).filter(
            ~was_trimmed | col("text").rlike(r"\S")
        ),
        **updates
    )


def _deduplicate_lines(docs: DataFrame, window_size: int) -> DataFrame:
    with Scratch() as scratch:
        duplicates_df = materialize(
            _find_duplicate_windows(
                scratch.store(_hash_line_windows(docs, window_size)), scratch
            )
        )
    # Avoid a broadcast join: the duplicates grow with the corpus and only look small on disk.
    joined_df = pack_row_struct(docs, document_key()).join(
        duplicates_df.hint("merge"), "document", "left"
    )
    lines_df = joined_df.select(
        "row",
        split("row.text", "\n").alias("lines"),
        _get_covered_lines(coalesce("starts", array()), window_size).alias("covered"),
    )
    lines, covered = col("lines"), col("covered")
    retained_indices = array_except(sequence(lit(0), array_size(lines) - 1), covered)
    retained_lines = let(
        lines, lambda arr: transform(retained_indices, lambda i: get(arr, i))
    )
    return lines_df.select(
        "row",
        array_join(retained_lines, "\n").alias("text"),
        coalesce(array_size(lines), lit(0)).cast("bigint").alias("n_lines"),
        array_size(covered).cast("bigint").alias("n_removed"),
    )


def _hash_line_windows(docs: DataFrame, window_size: int) -> DataFrame:
    """Return the ``digest``, ``document`` key and ``start`` line of each non-blank window."""

    def hash_window(window: Column) -> Column:
        return when(window.rlike(r"\S"), unhex(md5(window)))

    def hash_all_windows(lines: Column) -> Column:
        starts = sequence(lit(1), array_size(lines) - window_size + 1)
        windows = transform(
            starts, lambda start: array_join(F.slice(lines, start, window_size), "\n")
        )
        return when(array_size(lines) >= window_size, transform(windows, hash_window))

    exploded_digests = posexplode(let(split("text", "\n"), hash_all_windows)).alias(
        "start", "digest"
    )
    windows_df = docs.select(document_key(), "text").select(
        "document", exploded_digests
    )
    return windows_df.filter(col("digest").isNotNull()).select("*", row_number())


def _find_duplicate_windows(windows_df: DataFrame, scratch: Scratch) -> DataFrame:
    """Return the ``starts`` of duplicate windows per ``document``, excluding first occurrences."""
    position = struct("document", "start")
    counts_df = windows_df.groupBy("digest").agg(
        F.min(position).alias("first"), count("*").alias("n")
    )
    repeated_digests_df = scratch.store(counts_df.filter("n > 1"))
    occurrences_df = join_salted(
        windows_df, repeated_digests_df, "digest", xxhash64("row_no")
    )
    duplicates_df = occurrences_df.filter(position != col("first"))
    return duplicates_df.groupBy("document").agg(collect_set("start").alias("starts"))


def _get_covered_lines(starts: Column, window_size: int) -> Column:
    """Return the distinct line indices covered by the windows, which may overlap."""
    line_ranges = transform(
        starts, lambda start: sequence(start, start + window_size - 1)
    )
    return array_distinct(flatten(line_ranges))
