"""Vectorized Arrow operations for use inside tasks, avoiding per-row Python objects."""

from collections.abc import Iterable, Iterator
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from postsieve.functions.ragged import lengths_to_offsets, get_run_offsets
from postsieve.functions.text import WHITE_SPACE

# Capital dotted I and capital sigma: the only letters with no one-to-one Unicode lowercase mapping.
_SPECIAL_CASING_PATTERN = "İ|Σ"


def to_matrix(
    vectors: pa.Array, width: int, dtype: type | None = np.float64
) -> np.ndarray:
    """Convert a list array to a matrix, one row per list. Each list must have ``width`` entries."""
    values = vectors.flatten().to_numpy(zero_copy_only=False)
    return np.asarray(values, dtype=dtype).reshape(len(vectors), width)


def from_matrix(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to a list array, one list per row."""
    num_rows, width = matrix.shape
    return to_list_array(np.arange(num_rows + 1) * width, matrix.ravel())


def to_list_array(offsets: np.ndarray, values: np.ndarray) -> pa.Array:
    """Build a list array where list ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))


def get_list_offsets(lists: pa.Array) -> np.ndarray:
    """Return each list's start offset in ``lists.flatten()``, followed by the final end offset."""
    offsets = lists.offsets.to_numpy().astype(np.intp)
    return offsets - offsets[0]


def group_consecutive_rows(
    batches: Iterable[pa.RecordBatch], column: str
) -> Iterator[Iterator[pa.RecordBatch]]:
    """Yield an iterator of batch slices for each run of equal values in the numeric ``column``."""
    slices = (
        batch[start:end]
        for batch in batches
        for start, end in pairwise(get_run_offsets(batch[column].to_numpy()).tolist())
    )
    return (run for _, run in groupby(slices, key=lambda rows: rows[column][0].as_py()))


def slice_by_text_bytes(
    batches: Iterable[pa.RecordBatch], target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Yield slices with at most ``target_bytes`` of ``text``, excluding each slice's last row."""
    for batch in batches:
        starts = lengths_to_offsets(
            pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        )[:-1]
        for start, end in pairwise(get_run_offsets(starts // target_bytes).tolist()):
            yield batch[start:end]


def tokenize(texts: pa.Array) -> pa.Array:
    """Tokenize Arrow strings, matching the output of :func:`postsieve.functions.text.tokens`.

    Transferring text to Python and splitting it here takes a third as long as transferring tokens.
    """
    trimmed = pc.ascii_rtrim(_lower(texts), WHITE_SPACE)
    for character in WHITE_SPACE.replace(" ", ""):
        trimmed = pc.replace_substring(trimmed, character, " ")
    token_lists = pc.split_pattern(trimmed, " ")
    is_blank = pc.and_(pc.equal(trimmed, ""), pc.not_equal(texts, ""))
    return pc.if_else(is_blank, pa.scalar([], token_lists.type), token_lists)


def _lower(texts: pa.Array) -> pa.Array:
    lowered = pc.utf8_lower(texts)
    has_special_casing = pc.match_substring_regex(texts, _SPECIAL_CASING_PATTERN)
    if not has_special_casing.true_count:
        return lowered
    replacements = [
        text.lower() for text in texts.filter(has_special_casing).to_pylist()
    ]
    return pc.replace_with_mask(
        lowered, has_special_casing, pa.array(replacements, texts.type)
    )
