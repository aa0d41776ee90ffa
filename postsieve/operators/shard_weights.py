"""Per-shard weights of a linear model, with updates vectorized across shards.

In both the dense and sparse layouts, the shard weights are no larger than the input rows.
``visit(row_indices)`` selects row ``row_indices[i]`` for shard ``i`` and returns the dot products,
``step`` adds multiples of those rows to the weights, and ``mixed`` returns the sum of the shard
weights scaled by ``mixing_coefs``. Iterating yields each row's feature indices and values.
"""

from collections.abc import Iterator
from itertools import pairwise, repeat

import numpy as np
import pyarrow as pa

from postsieve.functions.arrow import get_list_offsets, to_matrix
from postsieve.functions.ragged import get_parent_indices, concat_ranges


class DenseRows:
    """Rows with dense ``feature`` vectors. Each shard stores a full copy of the weights."""

    def __init__(self, rows: pa.RecordBatch, width: int):
        self._vectors = to_matrix(rows["feature"], width)
        self.squared_lengths = np.einsum("ij,ij->i", self._vectors, self._vectors)

    def __iter__(self) -> Iterator[tuple[slice, np.ndarray]]:
        return zip(repeat(slice(None)), self._vectors)

    def dot(self, weights: np.ndarray) -> np.ndarray:
        return self._vectors @ weights

    def start(self, weights: np.ndarray, row_shard_ids: np.ndarray) -> None:
        self._weights = np.tile(weights, (row_shard_ids.max() + 1, 1))

    def visit(self, row_indices: np.ndarray) -> np.ndarray:
        self._visited = self._vectors[row_indices]
        return np.einsum("ij,ij->i", self._weights[: len(row_indices)], self._visited)

    def step(self, factors: np.ndarray) -> None:
        self._weights[: len(factors)] += factors[:, None] * self._visited

    def mixed(self, mixing_coefs: np.ndarray) -> np.ndarray:
        return mixing_coefs @ self._weights


class SparseRows:
    """Sparse rows with ``feature`` values at ``indices``. Shards store only the weights they use."""

    def __init__(self, rows: pa.RecordBatch, width: int):
        self._width = width
        self._bounds = get_list_offsets(rows["indices"])
        self._indices = rows["indices"].flatten().to_numpy()
        self._values, self._rows = rows[
            "feature"
        ].flatten().to_numpy(), get_parent_indices(self._bounds)
        self.squared_lengths = np.bincount(self._rows, self._values**2, rows.num_rows)

    def __iter__(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for start, end in pairwise(self._bounds.tolist()):
            yield self._indices[start:end], self._values[start:end]

    def dot(self, weights: np.ndarray) -> np.ndarray:
        products = weights[self._indices] * self._values
        return np.bincount(self._rows, products, len(self.squared_lengths))

    def start(self, weights: np.ndarray, row_shard_ids: np.ndarray) -> None:
        shard_feature_keys = row_shard_ids[self._rows] * self._width + self._indices
        unique_keys, self._slots = np.unique(shard_feature_keys, return_inverse=True)
        self._slot_shards, self._slot_indices = np.divmod(unique_keys, self._width)
        self._start, self._weights = weights, weights[self._slot_indices]

    def visit(self, row_indices: np.ndarray) -> np.ndarray:
        lengths = self._bounds[row_indices + 1] - self._bounds[row_indices]
        entries = concat_ranges(self._bounds[row_indices], lengths)
        shards = np.repeat(np.arange(len(row_indices)), lengths)
        slots = self._slots[entries]
        values = self._values[entries]
        self._visited = shards, slots, values
        return np.bincount(shards, self._weights[slots] * values, len(row_indices))

    def step(self, factors: np.ndarray) -> None:
        shards, slots, values = self._visited
        self._weights[slots] += factors[shards] * values

    def mixed(self, mixing_coefs: np.ndarray) -> np.ndarray:
        deltas = (self._weights - self._start[self._slot_indices]) * mixing_coefs[
            self._slot_shards
        ]
        return mixing_coefs.sum() * self._start + np.bincount(
            self._slot_indices, deltas, self._width
        )


def wrap_feature_rows(rows: pa.RecordBatch, width: int) -> DenseRows | SparseRows:
    return (SparseRows if "indices" in rows.schema.names else DenseRows)(rows, width)
