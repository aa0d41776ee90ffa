"""Arrow strings as flat bytes and words, with *offsets* as in :mod:`postsieve.functions.ragged`."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from postsieve.functions.ragged import lengths_to_offsets, get_run_offsets

# Processing text needs tens of times its size in memory, so tasks work in chunks of this size.
CHUNK_BYTES = 2 * 2**20


def to_utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of ``texts`` and their offsets. Nulls count as empty."""
    filled = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets_buffer, data = filled.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(filled) + 1, 8 * filled.offset
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Return a zero-copy binary array over the raw bytes of ``values``, split at ``offsets``."""
    offsets_buffer = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    buffers = [None, offsets_buffer, pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def split_words(
    data: np.ndarray, offsets: np.ndarray, class_lookup: np.ndarray
) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Split texts into dictionary-encoded words, and return them with each text's word offsets.

    A word is a run of bytes with the same class in ``class_lookup``. Class 0 marks separators.
    """
    byte_classes = class_lookup.take(data)
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = byte_classes[1:] != byte_classes[:-1]
    is_boundary[offsets] = True
    run_offsets = np.flatnonzero(is_boundary)
    word_runs = np.flatnonzero(byte_classes[run_offsets[:-1]] != 0)
    words = to_binary(data, run_offsets).take(word_runs).dictionary_encode()
    return words, np.searchsorted(run_offsets[word_runs], offsets)


def chunk_slices(texts: pa.Array, target_bytes: int = CHUNK_BYTES) -> list[slice]:
    """Return consecutive row slices, each exceeding ``target_bytes`` by at most one text."""
    starts = lengths_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy())[:-1]
    return [
        slice(*span)
        for span in pairwise(get_run_offsets(starts // target_bytes).tolist())
    ]


def iter_text_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the rows of ``batches`` in chunks that hold a bounded amount of ``text``."""
    for batch in batches:
        for row_slice in chunk_slices(batch["text"]):
            yield batch[row_slice]
