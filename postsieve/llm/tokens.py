"""Tokenize text with a ``tokenizers`` file. Tables store ids as packed little-endian uint32."""

import os
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import make_valid_utf8
from tokenizers import Tokenizer, pre_tokenizers

from postsieve.functions.ragged import lengths_to_offsets, concat_ranges
from postsieve.llm.arrays import to_utf8_bytes, to_binary
from postsieve.llm.rows import doc_id

ID_TYPE = np.dtype("<u4")
DEFAULT_TOKENIZER = "byte_bpe_50k.json"
REMEMBERED_IDS = 4_000_000
WORDS_PER_CALL = 64


def broadcast_encoder(
    spark: SparkSession, end_id: int, path: str | None = None
) -> Callable[[], "TokenEncoder"]:
    """Broadcast a tokenizer file, by default the byte BPE in ``$TOKENIZER_DIR``.

    Returns a function that tasks call to get their encoder. Workers retain broadcast values across
    tasks, so the encoder and its word cache are stored in the broadcast value for reuse.
    """
    file = Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    broadcast = spark.sparkContext.broadcast(
        {"definition": file.read_text(encoding="utf-8")}
    )

    def get_encoder() -> TokenEncoder:
        if "encoder" not in broadcast.value:
            broadcast.value["encoder"] = TokenEncoder(
                broadcast.value["definition"], end_id
            )
        return broadcast.value["encoder"]

    return get_encoder


def prepare_for_tokenization(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, replacing invalid UTF-8 with replacement characters."""
    return docs.select(doc_id(), make_valid_utf8("text").alias("text"))


class TokenEncoder:
    """Encodes text like ``tokenizer.encode(text, add_special_tokens=False)``, appending ``end_id``.

    A byte-level tokenizer never merges across words, so texts are split into words and only cache
    misses are tokenized, which is several times faster. Other tokenizers receive whole texts.
    """

    def __init__(self, definition: str, end_id: int):
        # Each Spark task has only one core, so disable tokenizer parallelism by default.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._end_id = end_id
        self._memory = (
            _WordTokenCache(self._tokenizer)
            if _supports_word_splitting(self._tokenizer)
            else None
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and per-text offsets. Null text is treated as empty."""
        ids, offsets = self._by_word(texts) if self._memory else self._by_text(texts)
        return np.insert(ids, offsets[1:], self._end_id), offsets + np.arange(
            len(offsets)
        )

    def _by_text(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        encode = self._tokenizer.encode
        encoded = [
            encode(text or "", add_special_tokens=False).ids
            for text in texts.to_pylist()
        ]
        ids = np.array([token for tokens in encoded for token in tokens], ID_TYPE)
        return ids, lengths_to_offsets(np.array([len(tokens) for tokens in encoded]))

    def _by_word(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, text_offsets = to_utf8_bytes(texts)
        boundaries = _find_word_boundaries(data, text_offsets)
        ids, word_offsets = self._memory.spell(
            to_binary(data, boundaries).dictionary_encode()
        )
        return ids, word_offsets[np.searchsorted(boundaries, text_offsets)]


class _WordTokenCache:
    """A cache of token ids by word, cleared once it holds more than ``REMEMBERED_IDS`` ids."""

    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer = tokenizer
        vocabulary = tokenizer.get_vocab()
        # A byte-level vocabulary represents each byte as one character.
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self._forget()

    def spell(self, words: pa.DictionaryArray) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of ``words`` and the per-word offsets."""
        entries = self._entries(words.dictionary)
        word_indices = words.indices.to_numpy()
        starts = self._bounds[entries]
        lengths = (self._bounds[entries + 1] - starts).take(word_indices)
        return self._ids.take(
            concat_ranges(starts.take(word_indices), lengths)
        ), lengths_to_offsets(lengths)

    def _forget(self) -> None:
        self._words = pa.array([], pa.binary())
        self._ids, self._bounds = np.empty(0, ID_TYPE), np.zeros(1, np.int64)

    def _entries(self, unique_words: pa.Array) -> np.ndarray:
        if len(self._ids) > REMEMBERED_IDS:
            self._forget()
        positions = pc.index_in(self._words, unique_words).fill_null(-1).to_numpy()
        hits = np.flatnonzero(positions >= 0)
        entries = np.full(len(unique_words), -1)
        entries[positions[hits]] = hits
        misses = np.flatnonzero(entries < 0)
        entries[misses] = len(self._words) + np.arange(len(misses))
        self._learn(unique_words.take(misses))
        return entries

    def _learn(self, words: pa.Array) -> None:
        data, offsets = to_utf8_bytes(words)
        # Words with a leading space are split by the tokenizer, so they can be passed as one text.
        can_concat = _is_word_start(data)[offsets[:-1]] & (np.diff(offsets) > 1)
        can_concat[::WORDS_PER_CALL] = False
        texts = to_binary(data, offsets[np.append(~can_concat, True)]).cast(pa.string())
        encoded = []
        for text in texts.to_pylist():
            encoded += self._tokenizer.encode_batch_fast(
                [text], add_special_tokens=False
            )[0].ids
        ids = np.array(encoded, ID_TYPE)
        ends = np.searchsorted(np.cumsum(self._token_bytes[ids]), offsets[1:], "right")
        self._words = pa.concat_arrays([self._words, words])
        self._bounds = np.concatenate([self._bounds, len(self._ids) + ends])
        self._ids = np.concatenate([self._ids, ids])


def _find_word_boundaries(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the byte offsets where the byte-level pre-tokenizer splits regardless of context.

    These are text boundaries, word starts, and positions between an ASCII letter and a comma, full
    stop or line feed.
    """
    left, right = data[:-1], data[1:]
    is_letter = (left | 0x20) - np.uint8(ord("a")) < 26
    is_delimiter = (right == ord(",")) | (right == ord(".")) | (right == ord("\n"))
    is_boundary = _is_word_start(data)
    is_boundary[1:-1] |= is_letter & is_delimiter
    is_boundary[offsets] = True
    return np.flatnonzero(is_boundary)


def _is_word_start(data: np.ndarray) -> np.ndarray:
    """Return a mask over offsets 0 to ``len(data)`` marking spaces followed by non-whitespace."""
    right = data[1:]
    is_start = np.zeros(len(data) + 1, bool)
    # Non-ASCII whitespace has a UTF-8 lead byte of C2 or E1 to E3.
    is_non_space = (
        (right > ord(" ")) & (right != 0xC2) & ((right < 0xE1) | (right > 0xE3))
    )
    is_start[:-2] = (data[:-1] == ord(" ")) & is_non_space
    return is_start


def _supports_word_splitting(tokenizer: Tokenizer) -> bool:
    """Return whether splitting at :func:`_find_word_boundaries` leaves token ids unchanged."""
    splitter = tokenizer.pre_tokenizer
    added = tokenizer.get_added_tokens_decoder().values()
    data, offsets = to_utf8_bytes(
        pa.array([token.content for token in added], pa.string())
    )
    return (
        isinstance(splitter, pre_tokenizers.ByteLevel)
        and splitter.use_regex
        and not splitter.add_prefix_space
        and tokenizer.normalizer is None
        and all(tokenizer.token_to_id(byte) is not None for byte in splitter.alphabet())
        and all(
            token.content.isascii() and not (token.lstrip or token.rstrip)
            for token in added
        )
        and np.array_equal(_find_word_boundaries(data, offsets), offsets)
    )
