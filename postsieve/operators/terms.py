"""Term counts and frequencies for messages. Every function reads the ``text`` column."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    explode_outer,
    get,
    inline,
    lit,
    make_valid_utf8,
    posexplode,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from postsieve.functions.arrow import get_list_offsets, slice_by_text_bytes, tokenize
from postsieve.functions.ragged import get_parent_indices, get_run_offsets
from postsieve.functions.text import is_stop_word, terms, tokens
from postsieve.operators.lookup import SLICE_TEXT_BYTES


def term_totals(
    messages: DataFrame, stop_words: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Count the occurrences ``n`` of each ``term``, grouped by the ``by`` columns.

    Counts are partially aggregated before the shuffle, so a frequent term shuffles one row per task.
    """
    if not by:
        return _count_corpus_terms(messages, stop_words).drop("df")
    exploded = messages.select(*by, explode(tokens()).alias("term"))
    filtered = exploded.filter(~is_stop_word(col("term"), stop_words))
    return filtered.groupBy(*by, "term").agg(count("*").alias("n"))


def term_statistics(
    messages: DataFrame, stop_words: Sequence[str], *more: Column
) -> DataFrame:
    """Compute the count ``n``, document frequency ``df`` and aggregates ``more`` per ``term``.

    Each message emits its terms followed by its distinct terms, so one aggregation by term gives
    both counts without a shuffle by message. ``more`` must be insensitive to duplicate rows.
    """
    if not more:
        return _count_corpus_terms(messages, stop_words)
    tokenized = messages.withColumn("terms", terms(stop_words)).withColumn(
        "length", size("terms")
    )
    exploded_terms = posexplode(concat("terms", array_distinct("terms"))).alias(
        "at", "term"
    )
    is_occurrence = col("at") < col("length")
    return (
        tokenized.select(*messages.drop("text").columns, "length", exploded_terms)
        .groupBy("term")
        .agg(
            count_if(is_occurrence).alias("n"),
            count_if(~is_occurrence).alias("df"),
            *more
        )
    )


def term_frequencies(messages: DataFrame, stop_words: Sequence[str]) -> DataFrame:
    """Return one row per message and distinct ``term``, with its term frequency ``tf``.

    Each message's terms are sorted and run-length encoded, which avoids a shuffle.
    """
    sorted_terms = col("ordered")
    run_ends = F.filter(
        transform(
            sorted_terms,
            lambda term, i: when(~term.eqNullSafe(get(sorted_terms, i + 1)), i),
        ),
        lambda end: end.isNotNull(),
    )

    def encode_run(end: Column, i: Column) -> Column:
        length = end - coalesce(get("run_ends", i - 1), lit(-1))
        return struct(
            get(sorted_terms, end).alias("term"), length.cast("bigint").alias("tf")
        )

    return (
        messages.withColumn("ordered", sort_array(terms(stop_words)))
        .withColumn("run_ends", run_ends)
        .select(
            *messages.drop("text").columns, inline(transform("run_ends", encode_run))
        )
    )


def term_shares(messages: DataFrame, stop_words: Sequence[str]) -> DataFrame:
    """Compute the count ``n`` and summed per-message relative frequency ``share`` per ``term``."""
    tokenized = messages.select(terms(stop_words).alias("terms")).withColumn(
        "of", size("terms")
    )
    # With a plain explode, Spark infers a non-empty filter that tokenizes the text a second time.
    exploded = tokenized.select("of", explode_outer("terms").alias("term"))
    return (
        exploded.filter(col("term").isNotNull())
        .groupBy("term")
        .agg(count("*").alias("n"), F.sum(1 / col("of")).alias("share"))
    )


def _count_corpus_terms(messages: DataFrame, stop_words: Sequence[str]) -> DataFrame:
    """Compute ``n`` and ``df`` per ``term``. No other columns are needed, so counts are
    pre-aggregated per Arrow slice instead of exploding to one row per occurrence."""

    def count_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_by_text_bytes(batches, SLICE_TEXT_BYTES):
            token_lists = tokenize(batch["text"])
            encoded = token_lists.flatten().dictionary_encode()
            ids = encoded.indices.to_numpy()
            pairs = np.sort(
                get_parent_indices(get_list_offsets(token_lists)) << 32 | ids
            )
            doc_freq = np.bincount(pairs[get_run_offsets(pairs)[:-1]] & 0xFFFFFFFF)
            yield pa.record_batch(
                {"term": encoded.dictionary, "n": np.bincount(ids), "df": doc_freq}
            )

    texts = messages.filter("text IS NOT NULL").select(
        make_valid_utf8("text").alias("text")
    )
    partial_counts = texts.mapInArrow(count_slices, "term string, n bigint, df bigint")
    filtered = partial_counts.filter(~is_stop_word(col("term"), stop_words))
    return filtered.groupBy("term").agg(F.sum("n").alias("n"), F.sum("df").alias("df"))
