"""Column expressions for finding text spans by regex and redacting them."""

import operator
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_size,
    coalesce,
    concat,
    element_at,
    format_string,
    get,
    greatest,
    left,
    length,
    lit,
    regexp_extract_all,
    right,
    sort_array,
    split,
    struct,
    transform,
    upper,
    when,
)

from postsieve.llm.expressions import let, prefix_scan

CONTEXT_CHARACTERS = 40


def find_all(text: Column, pattern: str, prefilter: str) -> Column:
    """Return the leftmost non-overlapping matches of ``pattern``.

    Each match has ``start``, ``end``, ``value``, and the context ``before`` and ``after`` it.
    Texts that do not match the cheaper ``prefilter`` regex yield an empty array.

    Spark does not expose match offsets, so they are derived from the lengths of the matches and
    of the gaps between them, which ``split`` returns.
    """

    def build_match_structs(values: Column, gaps: Column, ends: Column) -> Column:
        return transform(
            values,
            lambda value, i: struct(
                (get(ends, i) - length(value)).alias("start"),
                get(ends, i).alias("end"),
                value.alias("value"),
                right(get(gaps, i), lit(CONTEXT_CHARACTERS)).alias("before"),
                left(get(gaps, i + 1), lit(CONTEXT_CHARACTERS)).alias("after"),
            ),
        )

    def locate_matches(values: Column, gaps: Column) -> Column:
        strides = transform(
            values, lambda value, i: length(get(gaps, i)) + length(value)
        )
        return let(
            prefix_scan(strides, operator.add),
            lambda ends: build_match_structs(values, gaps, ends),
        )

    def locate_if_nonempty(values: Column) -> Column:
        located = let(split(text, pattern), lambda gaps: locate_matches(values, gaps))
        return when(array_size(values) > 0, located)

    matches = let(regexp_extract_all(text, lit(pattern), 0), locate_if_nonempty)
    return coalesce(when(text.rlike(prefilter), matches), array())


def filter_spans(
    matches: Column, kind: str, predicate: Callable[[Column], Column]
) -> Column:
    """Filter the output of :func:`find_all` by ``predicate`` and return spans of ``kind``."""
    return transform(
        F.filter(matches, predicate),
        lambda match: struct(
            lit(kind).alias("kind"), match.start.alias("start"), match.end.alias("end")
        ),
    )


def redact(text: Column, spans: Column) -> Column:
    """Replace each span in ``text`` with a placeholder for its kind, such as ``[EMAIL]``.

    Overlapping spans are merged and take the kind of the first span.
    """

    def replace_spans(chars: Column, sorted_spans: Column, max_ends: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            return array_join(F.slice(chars, start + 1, end - start), "")

        def redact_segment(span: Column, i: Column) -> Column:
            prev_end = coalesce(get(max_ends, i - 1), lit(0))
            mask = format_string("[%s]", upper(span.kind))
            return when(
                span.start >= prev_end, concat(slice_text(prev_end, span.start), mask)
            )

        suffix = slice_text(element_at(max_ends, -1), array_size(chars))
        return concat(array_join(transform(sorted_spans, redact_segment), ""), suffix)

    def apply_masks(sorted_spans: Column) -> Column:
        return let(
            prefix_scan(sorted_spans["end"], greatest),
            lambda max_ends: let(
                split(text, ""),
                lambda chars: replace_spans(chars, sorted_spans, max_ends),
            ),
        )

    sortable_spans = transform(
        spans,
        lambda span: struct(
            *(span[name].alias(name) for name in ("start", "end", "kind"))
        ),
    )
    return let(
        sort_array(sortable_spans),
        lambda sorted_spans: when(
            array_size(sorted_spans) > 0, apply_masks(sorted_spans)
        ).otherwise(text),
    )
