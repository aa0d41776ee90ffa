"""Embed messages as the mean of their word vectors, optionally projected onto principal axes."""

import copy
from collections.abc import Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Word2VecModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postsieve.functions.arrow import from_matrix
from postsieve.functions.ragged import get_run_offsets
from postsieve.operators.features import require_width
from postsieve.operators.lookup import (
    BROADCAST_THRESHOLD_BYTES,
    Encoder,
    TermMatches,
    TermLookup,
)

# Maximum number of word vectors copied at once, regardless of table size or message length.
CHUNK_ROWS = 1_024
# For tables at least this wide, row-wise access is faster than column-wise access.
WIDE_TABLE_THRESHOLD = 16


class Embedding:
    """A fitted text pipeline: tokenization, stop word removal, embedding and optional projection.

    ``words`` maps each unique ``word`` to a ``vector`` of length ``dim``. A message's embedding is
    the sum of its in-vocabulary term vectors divided by its total term count, or zeros if it has no
    terms. The output also includes ``n_terms`` and ``n_known``, and drops ``text``.
    ``shard_terms`` records the sharding used for vectors trained by this library.
    """

    def __init__(
        self,
        words: DataFrame,
        dim: int,
        stop_words: Sequence[str],
        feature_id: str,
        *,
        shard_terms: int | None = None,
        broadcast_bytes: int = BROADCAST_THRESHOLD_BYTES,
    ):
        self.words = words
        self.dim = dim
        self.stop_words = tuple(stop_words)
        self.feature_id = feature_id
        self.shard_terms = shard_terms
        self.axes: np.ndarray | None = None
        entries = words.select(
            F.col("word").alias("term"), F.col("vector").alias("numbers")
        )
        self._lookup = TermLookup(entries, dim, stop_words, broadcast_bytes)

    @classmethod
    def from_mllib(cls, model: Word2VecModel, stop_words: Sequence[str]) -> "Embedding":
        """Create an embedding from a trained MLlib model, e.g. ``Word2VecModel.load(path)``."""
        words = model.getVectors().withColumn(
            "vector", vector_to_array(F.col("vector"), "float32")
        )
        return cls(words, model.getVectorSize(), stop_words, model.uid)

    @property
    def width(self) -> int:
        return self.dim if self.axes is None else len(self.axes)

    def with_axes(self, axes: np.ndarray) -> "Embedding":
        """Return a copy that also applies an uncentred projection onto the rows of ``axes``."""
        require_width(self, axes.shape[1], "projection")
        projected = copy.copy(self)
        projected.axes = self._in_word_space(axes)
        return projected

    def transform(self, messages: DataFrame) -> DataFrame:
        """Replace ``text`` with its ``feature`` vector."""
        return self._encode(messages, self.axes, "feature")

    def project(self, messages: DataFrame, directions: np.ndarray) -> DataFrame:
        """Replace ``text`` with ``projection``, its vector's dot product with each direction.

        Averaging is linear, so the word vectors are projected first. Scoring a message then sums
        one value per term instead of ``dim``, and its full vector is never materialized.
        """
        return self._encode(messages, self._in_word_space(directions), "projection")

    def coverage(self, messages: DataFrame) -> DataFrame:
        """Replace ``text`` with only the ``n_terms`` and ``n_known`` counts."""
        return self.project(messages, np.empty((0, self.width))).drop("projection")

    def _in_word_space(self, directions: np.ndarray) -> np.ndarray:
        return directions if self.axes is None else directions @ self.axes

    def _encode(
        self, messages: DataFrame, directions: np.ndarray | None, name: str
    ) -> DataFrame:
        lookup = self._lookup
        if directions is not None and not lookup.is_broadcast:
            # Project a large table before the shuffle: it may then be small enough to broadcast.
            lookup = lookup.projected(directions)
            directions = None
        fields = f"n_terms int, n_known int, {name} array<double>"
        return lookup.encode(messages, _build_mean_encoder(directions), fields)


def _build_mean_encoder(directions: np.ndarray | None) -> Encoder:
    def make_encoder(vectors: np.ndarray):
        table = vectors if directions is None else _project_vectors(vectors, directions)
        sum_vectors = (
            _sum_by_row if table.shape[1] >= WIDE_TABLE_THRESHOLD else _sum_by_column
        )

        def encode(hits: TermMatches) -> list[pa.Array]:
            means = sum_vectors(table, hits) / np.maximum(hits.n_terms, 1)[:, None]
            counts = [
                pa.array(count, pa.int32())
                for count in (hits.n_terms, np.diff(hits.bounds))
            ]
            return [*counts, from_matrix(means)]

        return encode

    return make_encoder


def _project_vectors(vectors: np.ndarray, directions: np.ndarray) -> np.ndarray:
    """Compute ``vectors @ directions.T`` in chunks to avoid a float64 copy of all vectors."""
    products = np.empty(
        (len(directions), len(vectors)), np.result_type(directions, vectors)
    )
    for start in range(0, len(vectors), CHUNK_ROWS):
        chunk = slice(start, start + CHUNK_ROWS)
        products[:, chunk] = directions @ vectors[chunk].T
    return products.T


def _sum_by_column(table: np.ndarray, hits: TermMatches) -> np.ndarray:
    """Sum each message's vectors from a narrow table, one column at a time."""
    non_empty = np.flatnonzero(np.diff(hits.bounds))
    sums = np.zeros((table.shape[1], len(hits.n_terms)))
    for total, col in zip(sums, table.T, strict=True):
        total[non_empty] = np.add.reduceat(
            col[hits.rows], hits.bounds[non_empty], dtype=np.float64
        )
    return sums.T


def _sum_by_row(table: np.ndarray, hits: TermMatches) -> np.ndarray:
    """Sum each message's vectors from a wide table, batching messages by known term count."""
    lengths = np.diff(hits.bounds)
    by_length = np.argsort(lengths)
    sums = np.zeros((len(lengths), table.shape[1]))
    for start, end in pairwise(get_run_offsets(lengths[by_length]).tolist()):
        length = lengths[by_length[start]]
        for chunk_start in range(0, length, CHUNK_ROWS):
            term_offsets = np.arange(
                chunk_start, min(chunk_start + CHUNK_ROWS, length)
            )[:, None]
            batch_size = CHUNK_ROWS // len(term_offsets)
            for batch_start in range(start, end, batch_size):
                message_idx = by_length[
                    batch_start : min(batch_start + batch_size, end)
                ]
                vectors = table.take(
                    hits.rows[hits.bounds[message_idx] + term_offsets], axis=0
                )
                sums[message_idx] += vectors.sum(axis=0, dtype=np.float64)
    return sums
