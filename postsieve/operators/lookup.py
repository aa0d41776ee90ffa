"""Look up message terms in a static term-to-vector table for use by vector encoders.

Exploding terms, joining them to vectors and regrouping would copy a vector per occurrence and
shuffle one per message. Instead, lookups run on whole messages in Arrow batches.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    octet_length,
    pmod,
    xxhash64,
)
from pyspark.sql.types import FloatType, StructType

from postsieve.functions.arrow import (
    get_list_offsets,
    slice_by_text_bytes,
    to_matrix,
    tokenize,
)
from postsieve.functions.ragged import lengths_to_offsets
from postsieve.functions.vectors import dot
from postsieve.sources.workspace import materialize

BROADCAST_THRESHOLD_BYTES = 128 * 2**20
BLOCK_TEXT_BYTES = 8 * 2**20
# Tokens use far more memory than their source text, so limit how much is tokenized at once.
SLICE_TEXT_BYTES = 2 * 2**20
OFFSET_BYTES = 8


class TermMatches(NamedTuple):
    """Lookup results for a batch of messages. Message ``i`` has ``n_terms[i]`` terms, and its
    in-vocabulary terms map to the table row indices ``rows[bounds[i]:bounds[i + 1]]``.
    """

    n_terms: np.ndarray
    bounds: np.ndarray
    rows: np.ndarray


class _Table(NamedTuple):
    """Lookup entries in the layout encoders expect, so each Python worker holds only one copy."""

    terms: pa.Array
    numbers: np.ndarray

    @classmethod
    def of(cls, entries: pa.Table, width: int) -> "_Table":
        vectors = to_matrix(entries["numbers"].combine_chunks(), width, dtype=None)
        return cls(entries["term"].combine_chunks(), vectors)


# Takes the lookup matrix (one row per term) and returns a function that encodes a batch. Every core
# holds the matrix in memory, so an encoder should not copy it.
Encoder = Callable[[np.ndarray], Callable[[TermMatches], list[pa.Array]]]


class TermLookup:
    """A materialized table mapping each unique ``term`` to a ``numbers`` vector of size ``width``.

    The table size is computed once. If it fits in ``broadcast_bytes``, it is broadcast to avoid a
    shuffle. Otherwise, messages are hashed into small blocks, each cogrouped with the entries for
    its terms. A term is shuffled once per block regardless of its frequency, which avoids key skew.
    """

    def __init__(
        self,
        entries: DataFrame,
        width: int,
        stop_words: Sequence[str],
        broadcast_bytes: int = BROADCAST_THRESHOLD_BYTES,
    ):
        self._entries = entries
        self._width = width
        self._stop_words = sorted({word.lower() for word in stop_words})
        self._broadcast_bytes = broadcast_bytes
        self._projection: tuple[np.ndarray, TermLookup] | None = None

    def encode(
        self, messages: DataFrame, encoder: Encoder, output_ddl: str
    ) -> DataFrame:
        """Replace the non-null ``text`` column with the encoded columns in ``output_ddl``."""
        schema = StructType(
            messages.drop("text").schema.fields + StructType.fromDDL(output_ddl).fields
        )
        width = self._width
        stop_words = self._stop_words
        broadcast_table = self._broadcast

        def encode_batches(
            batches: Iterable[pa.RecordBatch], table: _Table
        ) -> Iterator:
            encode = encoder(table.numbers)
            for batch in slice_by_text_bytes(batches, SLICE_TEXT_BYTES):
                output_cols = encode(
                    _find_terms(batch["text"], table.terms, stop_words)
                )
                yield pa.record_batch(
                    batch.drop_columns("text").columns + output_cols, schema.names
                )

        def encode_partition(batches: Iterable[pa.RecordBatch]) -> Iterator:
            # Workers retain memory freed by earlier tasks; release it before loading the table.
            for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
                pool.release_unused()
            return encode_batches(batches, broadcast_table.value)

        sanitized = messages.withColumn("text", make_valid_utf8("text"))
        if broadcast_table is None:
            return self._encode_in_blocks(sanitized, encode_batches, schema)
        return sanitized.mapInArrow(encode_partition, schema)

    @property
    def is_broadcast(self) -> bool:
        return self._broadcast is not None

    def projected(self, directions: np.ndarray) -> "TermLookup":
        """Return a lookup of each term vector's dot products with ``directions``.

        The latest projection is cached, so a stream scoring with one model sizes and broadcasts it
        only once. Its broadcast is unpersisted when a new projection replaces it.
        """
        if self._projection:
            cached_directions, cached_lookup = self._projection
            if np.array_equal(cached_directions, directions):
                return cached_lookup
            if cached_lookup.is_broadcast:
                cached_lookup._broadcast.unpersist()
        dot_products = array(*(dot("numbers", direction) for direction in directions))
        entries = self._entries.withColumn(
            "numbers", dot_products.cast("array<double>")
        )
        lookup = TermLookup(
            entries, len(directions), self._stop_words, self._broadcast_bytes
        )
        self._projection = directions, lookup
        return lookup

    @cached_property
    def _broadcast(self) -> Broadcast | None:
        is_float32 = self._entries.schema["numbers"].dataType.elementType == FloatType()
        entry_bytes = (
            octet_length("term") + OFFSET_BYTES + self._width * (4 if is_float32 else 8)
        )
        if (
            self._entries.agg(F.sum(entry_bytes)).first()[0] or 0
        ) > self._broadcast_bytes:
            return None
        table = _Table.of(self._entries.toArrow(), self._width)
        return self._entries.sparkSession.sparkContext.broadcast(table)

    def _encode_in_blocks(
        self, messages: DataFrame, encode_batches: Callable, schema: StructType
    ) -> DataFrame:
        # Hash row IDs to spread duplicate texts across blocks; materialize to keep the IDs stable.
        indexed = materialize(
            messages.withColumn("_row", monotonically_increasing_id())
        )
        text_bytes = (
            indexed.agg(F.sum(octet_length("text") + OFFSET_BYTES)).first()[0] or 0
        )
        n_blocks = (
            indexed.sparkSession.sparkContext.defaultParallelism
            + text_bytes // BLOCK_TEXT_BYTES
        )
        blocks = indexed.withColumn(
            "_block", pmod(xxhash64("_row"), lit(n_blocks))
        ).drop("_row")
        texts = blocks.select(col("_block").alias("_for"), "text").groupBy("_for")
        block_terms = texts.applyInArrow(
            _get_distinct_block_tokens, "_for bigint, term string"
        )
        entries = block_terms.join(self._entries, "term")
        width = self._width

        def encode_block(block_messages: pa.Table, block_entries: pa.Table) -> pa.Table:
            batches = block_messages.drop_columns("_block").to_batches()
            return pa.Table.from_batches(
                encode_batches(batches, _Table.of(block_entries, width))
            )

        cogrouped = blocks.groupBy("_block").cogroup(entries.groupBy("_for"))
        return cogrouped.applyInArrow(encode_block, schema)


def _get_distinct_block_tokens(texts: pa.Table) -> pa.Table:
    """Return a block's distinct tokens, to avoid shuffling one row per occurrence."""
    slices = slice_by_text_bytes(texts.to_batches(), SLICE_TEXT_BYTES)
    slice_tokens = pa.concat_arrays(
        [tokenize(part["text"]).flatten().unique() for part in slices]
    )
    terms = slice_tokens.unique()
    return pa.table({"_for": pa.repeat(texts["_for"][0], len(terms)), "term": terms})


def _find_terms(
    texts: pa.Array, vocabulary: pa.Array, stop_words: Sequence[str]
) -> TermMatches:
    """Tokenize ``texts`` and look up the tokens in ``vocabulary``, excluding stop words.

    The hash table is built from the batch's distinct tokens and probed with the vocabulary, so it
    stays small enough for the CPU cache regardless of vocabulary size.
    """
    token_lists = tokenize(texts)
    encoded = token_lists.flatten().dictionary_encode()
    distinct_tokens = encoded.dictionary
    token_ids = encoded.indices.to_numpy()
    matches = pc.index_in(vocabulary, distinct_tokens)
    table_rows = np.full(len(distinct_tokens), -1)
    table_rows[matches.drop_null().to_numpy()] = pc.indices_nonzero(
        matches.is_valid()
    ).to_numpy()
    is_stop_word = pc.is_in(distinct_tokens, pa.array(stop_words, distinct_tokens.type))

    row_indices = table_rows[token_ids]
    is_term = ~is_stop_word.to_numpy(zero_copy_only=False)[token_ids]
    in_vocab = is_term & (row_indices >= 0)
    token_offsets = get_list_offsets(token_lists)
    n_terms = np.diff(lengths_to_offsets(is_term)[token_offsets])
    return TermMatches(
        n_terms, lengths_to_offsets(in_vocab)[token_offsets], row_indices[in_vocab]
    )
