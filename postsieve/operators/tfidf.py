"""TF-IDF features based on a fixed vocabulary and its inverse document frequencies."""

import uuid
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    length,
    lit,
    log,
    log1p,
    when,
    xxhash64,
    zip_with,
)

from postsieve.functions.arrow import from_matrix, to_list_array
from postsieve.operators.joins import join_counted_keys
from postsieve.operators.lookup import (
    BROADCAST_THRESHOLD_BYTES,
    TermMatches,
    TermLookup,
)
from postsieve.operators.ranking import rank_top_n
from postsieve.operators.terms import term_frequencies, term_statistics, term_totals
from postsieve.sources.workspace import cached, materialize

VOCABULARY_SIZE = 262_144
LOG_LENGTH_SCALE = 0.1


def rank_terms(counts: DataFrame, size: int = VOCABULARY_SIZE) -> DataFrame:
    """Materialize the ``size`` most frequent terms in ``counts``, ranked in ``term_index``."""
    with cached(counts):
        return materialize(rank_top_n(counts, "term", size, rank="term_index"))


def fit_vocabulary(
    messages: DataFrame, stop_words: Sequence[str], size: int = VOCABULARY_SIZE
) -> DataFrame:
    """Return ``term``, its count ``n`` and ``term_index`` for the ``size`` most frequent terms."""
    return rank_terms(term_totals(messages, stop_words), size)


def count_known_terms(
    messages: DataFrame, vocabulary: DataFrame, stop_words: Sequence[str]
) -> DataFrame:
    """Return one row per message and in-vocabulary term, with ``tf`` and the vocabulary columns."""
    message_key = xxhash64(*messages.drop("text").columns)
    term_counts = term_frequencies(messages, stop_words)
    return join_counted_keys(term_counts, vocabulary, "term", spread_by=message_key)


class TfIdf:
    """Sparse TF-IDF features over a ``vocabulary`` fitted on ``n_messages`` messages.

    A term's weight is ``tf * ln((n_messages + 1) / (df + 1))``. With ``unit_length``, vectors are
    L2-normalized so that a single very long message cannot dominate an online learner.
    ``with_length`` appends the feature ``0.1 * ln(1 + characters)``, which ``width`` includes.
    """

    def __init__(
        self,
        vocabulary: DataFrame,
        width: int,
        n_messages: int,
        stop_words: Sequence[str],
        feature_id: str,
        *,
        unit_length: bool = False,
        with_length: bool = False,
        broadcast_bytes: int = BROADCAST_THRESHOLD_BYTES,
    ):
        self.vocabulary = vocabulary
        self.width = width
        self.n_messages = n_messages
        self.stop_words = tuple(stop_words)
        self.feature_id = feature_id
        self.unit_length = unit_length
        self.with_length = with_length
        entries = vocabulary.select("term", array("term_index", "idf").alias("numbers"))
        self._lookup = TermLookup(entries, 2, stop_words, broadcast_bytes)

    @classmethod
    def fit(
        cls,
        messages: DataFrame,
        stop_words: Sequence[str],
        size: int = VOCABULARY_SIZE,
        *,
        unit_length: bool = False,
        with_length: bool = False,
    ) -> "TfIdf":
        """Fit on the non-null ``text`` column. Messages with no terms still count as documents."""
        n_messages = messages.count()
        idf = log((n_messages + 1) / (F.col("df") + 1))
        statistics = term_statistics(messages.select("text"), stop_words)
        vocabulary = rank_terms(statistics, size).withColumn("idf", idf)
        width = vocabulary.count() + with_length
        feature_id = f"tfidf-{width}-{uuid.uuid4().hex[:12]}"
        options = {"unit_length": unit_length, "with_length": with_length}
        return cls(vocabulary, width, n_messages, stop_words, feature_id, **options)

    def term_weights(self, messages: DataFrame) -> DataFrame:
        """Return one row per message and in-vocabulary ``term``, with its unnormalized ``weight``."""
        term_counts = count_known_terms(messages, self.vocabulary, self.stop_words)
        weight = (F.col("tf") * F.col("idf")).alias("weight")
        return term_counts.select(*messages.drop("text").columns, "term", weight)

    def transform(self, messages: DataFrame) -> DataFrame:
        """Replace ``text`` with its non-zero weights, ``feature``, and their ascending ``indices``.

        ``n_known`` counts occurrences of in-vocabulary terms, including those with zero weight.
        """
        unit_length = self.unit_length

        def make_encoder(lookup_values: np.ndarray):
            def encode(matches: TermMatches) -> list[pa.Array]:
                message_indices, indices, weights = _compute_tfidf_entries(
                    matches, lookup_values, unit_length
                )
                offsets = np.searchsorted(
                    message_indices, np.arange(len(matches.bounds))
                )
                entries = [
                    to_list_array(offsets, indices.astype(np.int32)),
                    to_list_array(offsets, weights),
                ]
                return [pa.array(np.diff(matches.bounds), pa.int32()), *entries]

            return encode

        schema = "n_known int, indices array<int>, feature array<double>"
        if not self.with_length:
            return self._lookup.encode(messages, make_encoder, schema)
        vectors = self._lookup.encode(
            _with_scaled_length(messages), make_encoder, schema
        )
        return append_entry(vectors, self.width - 1, "_length").drop("_length")

    def project(self, messages: DataFrame, directions: np.ndarray) -> DataFrame:
        """Replace ``text`` with ``projection``, its vector's dot product with each direction."""
        unit_length = self.unit_length

        def make_encoder(lookup_values: np.ndarray):
            def encode(matches: TermMatches) -> list[pa.Array]:
                message_indices, indices, weights = _compute_tfidf_entries(
                    matches, lookup_values, unit_length
                )
                products = np.zeros((len(directions), len(matches.n_terms)))
                for product, direction in zip(products, directions, strict=True):
                    np.add.at(product, message_indices, weights * direction[indices])
                return [from_matrix(products.T)]

            return encode

        schema = "projection array<double>"
        if not self.with_length:
            return self._lookup.encode(messages, make_encoder, schema)
        term_projections = self._lookup.encode(
            _with_scaled_length(messages), make_encoder, schema
        )
        length_coefs = lit(directions[:, -1].tolist())
        projection = zip_with(
            "projection", length_coefs, lambda x, coef: x + coef * F.col("_length")
        )
        return term_projections.withColumn("projection", projection).drop("_length")


def append_entry(vectors: DataFrame, index: int, value_col: str) -> DataFrame:
    """Append the value of ``value_col`` to each sparse vector at ``index``, omitting zeros."""
    is_nonzero = F.col(value_col) != 0
    extended = {
        "indices": array_append("indices", index),
        "feature": array_append("feature", F.col(value_col).cast("double")),
    }
    return vectors.withColumns(
        {
            name: when(is_nonzero, col).otherwise(F.col(name))
            for name, col in extended.items()
        }
    )


def _with_scaled_length(messages: DataFrame) -> DataFrame:
    return messages.withColumn("_length", log1p(length("text")) * LOG_LENGTH_SCALE)


def _compute_tfidf_entries(
    matches: TermMatches, lookup_values: np.ndarray, unit_length: bool
) -> tuple[np.ndarray, ...]:
    """Return each non-zero entry's message index, term index and weight, sorted in that order."""
    message_indices = np.repeat(
        np.arange(len(matches.n_terms)), np.diff(matches.bounds)
    )
    indices = lookup_values[matches.rows, 0].astype(np.int64)
    idf = lookup_values[matches.rows, 1]
    _, first_positions, tf = np.unique(
        message_indices << 32 | indices, return_index=True, return_counts=True
    )
    weights = tf * idf[first_positions]
    nonzero_positions = first_positions[weights > 0]
    weights = weights[weights > 0]
    message_indices = message_indices[nonzero_positions]
    indices = indices[nonzero_positions]
    if unit_length:
        weights /= np.sqrt(np.bincount(message_indices, np.square(weights)))[
            message_indices
        ]
    return message_indices, indices, weights
