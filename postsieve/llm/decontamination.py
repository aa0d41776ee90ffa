"""Benchmark contamination detection in training documents using suffix arrays (Lee et al., 2022).

Documents are split into shards within each partition. A word-level suffix array is built per shard
and queried with every benchmark suffix to find the longest exact matches and their positions.
Documents are never shuffled, so duplicates and common passages do not cause task skew.

Only A-Z are lowercased. A word is a run of ASCII letters, digits and non-ASCII characters.
"""

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrow_udf,
    col,
    concat,
    count,
    get,
    inline,
    lit,
    min_by,
    sort_array,
    struct,
    transform,
)
from pyspark.sql.types import StringType

from postsieve.functions.arrow import get_list_offsets
from postsieve.functions.ragged import get_parent_indices, concat_ranges
from postsieve.llm.arrays import CHUNK_BYTES, chunk_slices, split_words, to_utf8_bytes
from postsieve.llm.expressions import let
from postsieve.llm.rows import pack_row_struct, unpack_row_struct
from postsieve.llm.suffix_array import SuffixArray
from postsieve.sources.workspace import Scratch

WINDOW_WORDS = 13
CONTAMINATION_THRESHOLD = Fraction(1, 20)
BLOCK_BYTES = 8 * 2**20
ITEM_OVERHEAD_BYTES = 16

SPANS_TYPE = "array<struct<start: bigint, end: bigint>>"
MATCHES_TYPE = "array<struct<item_id: {}, start: bigint, length: bigint>>"
ID_TYPES = {"bigint": pa.int64(), "string": pa.string()}
_LOWERCASE_TABLE = np.frombuffer(bytes(range(256)).lower(), np.uint8)
_IS_WORD_BYTE = np.array([byte > 127 or chr(byte).isalnum() for byte in range(256)])


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    window: int = WINDOW_WORDS,
    threshold: Fraction = CONTAMINATION_THRESHOLD,
    block_bytes: int = BLOCK_BYTES,
    shard_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Annotate each document with its overlap with ``benchmark`` (``item_id``, ``text``).

    A match is ``window`` or more consecutive words of an item, or all words of a shorter item.
    Positions are zero-based word offsets. The added columns are:

    - ``spans``: the ranges from ``start`` to ``end`` (exclusive) covered by matches;
    - ``matches``: per matching item, the ``start`` and ``length`` of its first longest match;
    - ``n_words`` and ``n_hit``: the total word count and the number of words within spans;
    - ``contaminated``: whether the matched fraction of words is nonzero and at least ``threshold``.

    Null texts have no words, and items without words match nothing. Item ids are integers or
    strings; items with the same id, including null, are treated as one item. Each document row is
    evaluated independently, regardless of its id.

    The benchmark is broadcast one block of ``block_bytes`` at a time. Each block after the first
    requires an extra pass over a copy of the documents materialized in the shared directory.
    """
    has_string_ids = isinstance(
        benchmark.select("item_id").schema[0].dataType, StringType
    )
    id_type = "string" if has_string_ids else "bigint"
    searched_df = _search_all_blocks(
        docs,
        _iter_benchmark_blocks(benchmark, id_type, block_bytes),
        id_type,
        window,
        shard_bytes,
    )
    zero = lit(0).cast("bigint")
    n_hit = aggregate("spans", zero, lambda acc, span: acc + span.end - span.start)
    meets_threshold = (
        n_hit * threshold.denominator >= col("n_words") * threshold.numerator
    )
    return unpack_row_struct(
        searched_df,
        spans=col("spans"),
        matches=_keep_longest_per_item(col("matches")),
        n_words=col("n_words"),
        n_hit=n_hit,
        contaminated=(n_hit > 0) & meets_threshold,
    )


def decontaminate(docs: DataFrame, benchmark: DataFrame, **kwargs) -> DataFrame:
    """Drop contaminated documents. ``kwargs`` are passed to :func:`find_contamination`."""
    flagged_df = find_contamination(pack_row_struct(docs, "text"), benchmark, **kwargs)
    return unpack_row_struct(flagged_df.filter(~col("contaminated")))


def get_longest_matches(contamination_df: DataFrame) -> DataFrame:
    """Return each matched item's longest match in the corpus and its document count, ``n_docs``.

    ``contamination_df`` is the output of :func:`find_contamination`. Ties are broken by the
    smallest ``doc_id``.
    """
    matches_df = contamination_df.select("doc_id", inline("matches"))
    sort_key = struct(-col("length"), "doc_id", "start")
    item_stats_df = matches_df.groupBy("item_id").agg(
        min_by(struct("doc_id", "start", "length"), sort_key).alias("longest"),
        count("*").alias("n_docs"),
    )
    return item_stats_df.select("item_id", "longest.*", "n_docs")


def _iter_benchmark_blocks(
    benchmark: DataFrame, id_type: str, block_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Yield at least one block of items, each exceeding ``block_bytes`` by at most one item."""
    schema = pa.schema({"item_id": ID_TYPES[id_type], "text": pa.binary()})
    items_df = benchmark.selectExpr(
        f"{id_type}(item_id) AS item_id", "binary(text) AS text"
    )
    block, buffered_bytes = [], 0
    for item in items_df.filter("text IS NOT NULL").toLocalIterator():
        if buffered_bytes >= block_bytes:
            yield pa.RecordBatch.from_pylist(block, schema)
            block, buffered_bytes = [], 0
        block.append(item.asDict())
        buffered_bytes += len(item.text) + ITEM_OVERHEAD_BYTES
    yield pa.RecordBatch.from_pylist(block, schema)


def _search_all_blocks(
    docs: DataFrame,
    blocks: Iterator[pa.RecordBatch],
    id_type: str,
    window: int,
    shard_bytes: int,
) -> DataFrame:
    """Return ``row`` structs with ``n_words`` and the ``spans`` and ``matches`` from all blocks."""
    matches_type = MATCHES_TYPE.format(id_type)
    empty_spans = array().cast(SPANS_TYPE)
    empty_matches = array().cast(matches_type)
    result_df = pack_row_struct(
        docs, empty_spans.alias("spans"), empty_matches.alias("matches")
    )
    block_bc, last_stored = None, []
    with Scratch() as scratch:
        for block in blocks:
            if block_bc is not None:
                result_df = scratch.store(result_df)
                scratch.release(*last_stored)
                last_stored = [result_df]
                block_bc.destroy()
            block_bc = docs.sparkSession.sparkContext.broadcast(block)
            searched_df = result_df.withColumn(
                "found", _search_block(block_bc, matches_type, window, shard_bytes)
            )
            matches = concat("matches", "found.matches").alias("matches")
            result_df = searched_df.select(
                "row", "found.n_words", "found.spans", matches
            )
        scratch.keep(*last_stored)
    return result_df


def _search_block(
    block_bc: Broadcast, matches_type: str, window: int, shard_bytes: int
) -> Column:
    """Return a struct of ``n_words``, ``spans`` merged with earlier ones, and new ``matches``."""

    @arrow_udf(f"struct<n_words: bigint, spans: {SPANS_TYPE}, matches: {matches_type}>")
    def search(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        benchmark = _BenchmarkBlock(block_bc.value, window)
        for texts, spans in batches:
            for shard in chunk_slices(texts, shard_bytes):
                yield benchmark.find_in(_EncodedTexts(texts[shard]), spans[shard])

    return search(col("row.text").cast("binary"), "spans")


def _keep_longest_per_item(matches: Column) -> Column:
    """Keep the longest match per ``item_id``, sorted by id. Benchmark rows may share an id."""

    def add_sort_key(match: Column) -> Column:
        return struct(match.item_id, -match.length, match.start, match.alias("match"))

    def keep_first_per_item(sorted_matches: Column) -> Column:
        return F.filter(
            sorted_matches,
            lambda match, i: (i == 0)
            | ~match.item_id.eqNullSafe(get(sorted_matches, i - 1).item_id),
        )

    return let(
        sort_array(transform(matches, add_sort_key))["match"], keep_first_per_item
    )


class _EncodedTexts:
    """Texts encoded as a flat array of word ids, each followed by a unique negative sentinel."""

    def __init__(self, texts: pa.Array):
        data, byte_offsets = to_utf8_bytes(texts)
        words, word_offsets = split_words(
            _LOWERCASE_TABLE.take(data), byte_offsets, _IS_WORD_BYTE
        )
        self.vocabulary = words.dictionary
        self.counts = np.diff(word_offsets)
        self.bounds = word_offsets + np.arange(len(word_offsets))
        sentinels = -1 - np.arange(len(texts))
        self.numbers = np.insert(words.indices.to_numpy(), word_offsets[1:], sentinels)

    def owners(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.bounds, positions, "right") - 1

    def by_text(
        self, text_indices: np.ndarray, **fields: np.ndarray | pa.Array
    ) -> pa.Array:
        """Group entries into a list of structs per text. ``text_indices`` must be sorted."""
        offsets = np.searchsorted(text_indices, np.arange(len(self.bounds))).astype(
            np.int32
        )
        return pa.ListArray.from_arrays(
            offsets, pa.record_batch(fields).to_struct_array()
        )


class _BenchmarkBlock:
    """A block of benchmark items, encoded once and reused to search multiple shards."""

    def __init__(self, items: pa.RecordBatch, window: int):
        self._item_ids = items["item_id"]
        self._words = _EncodedTexts(items["text"])
        self._items = get_parent_indices(self._words.bounds)
        self._least = np.minimum(self._words.counts, window)[self._items]

    def find_in(self, shard: _EncodedTexts, previous_spans: pa.Array) -> pa.StructArray:
        # Track the furthest span end per position, and (text, item, -length, position) per match.
        extents = _compute_span_extents(previous_spans, shard)
        match_batches = [np.empty((0, 4), np.int64)]
        for item_indices, positions, length in self._matches(shard):
            extents[positions] = np.maximum(extents[positions], positions + length)
            columns = [
                shard.owners(positions),
                item_indices,
                np.full(len(positions), -length),
                positions,
            ]
            match_batches.append(_deduplicate_matches(np.column_stack(columns)))

        text_indices, item_indices, neg_lengths, positions = _deduplicate_matches(
            np.vstack(match_batches)
        ).T
        matches = shard.by_text(
            text_indices,
            item_id=self._item_ids.take(item_indices),
            start=positions - shard.bounds[text_indices],
            length=-neg_lengths,
        )
        result = {
            "n_words": shard.counts,
            "spans": _spans(extents, shard),
            "matches": matches,
        }
        return pa.record_batch(result).to_struct_array()

    def _matches(
        self, shard: _EncodedTexts
    ) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
        """Yield item indices, their match positions in the shard, and the match length."""
        id_offset = len(shard.counts)
        suffix_array = SuffixArray(shard.numbers.astype(np.int64) + id_offset)
        shard_word_ids = pc.add(
            pc.index_in(self._words.vocabulary, shard.vocabulary), id_offset
        )
        pattern = self._words.numbers.astype(np.int64)
        is_word = self._words.numbers >= 0
        pattern[is_word] = shard_word_ids.fill_null(-1).to_numpy()[pattern[is_word]]
        for length, starts, lo, hi in suffix_array.longest_matches(
            pattern, self._least
        ):
            unique_ranges = np.unique(
                np.column_stack([self._items[starts], lo, hi]), axis=0
            )
            item_indices, lo, hi = unique_ranges.T
            positions = suffix_array.order[concat_ranges(lo, hi - lo)]
            yield np.repeat(item_indices, hi - lo), positions, length


def _deduplicate_matches(matches: np.ndarray) -> np.ndarray:
    sorted_matches = matches[np.lexsort(matches.T[::-1])]
    return sorted_matches[
        np.diff(sorted_matches[:, :2], axis=0, prepend=-1).any(axis=1)
    ]


def _compute_span_extents(spans: pa.Array, shard: _EncodedTexts) -> np.ndarray:
    offsets = shard.bounds[get_parent_indices(get_list_offsets(spans))]
    flat_spans = spans.flatten()
    extents = np.zeros(len(shard.numbers), np.int64)
    extents[flat_spans.field("start").to_numpy() + offsets] = (
        flat_spans.field("end").to_numpy() + offsets
    )
    return extents


def _spans(extents: np.ndarray, shard: _EncodedTexts) -> pa.Array:
    is_covered = np.maximum.accumulate(extents) > np.arange(len(extents))
    starts, ends = np.flatnonzero(np.diff(is_covered, prepend=False)).reshape(-1, 2).T
    text_indices = shard.owners(starts)
    return shard.by_text(
        text_indices,
        start=starts - shard.bounds[text_indices],
        end=ends - shard.bounds[text_indices],
    )
