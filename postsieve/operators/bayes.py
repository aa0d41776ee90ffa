"""Multinomial naive Bayes, backed by a table of counts that grows with the vocabulary.

Counts are additive, so the model is independent of how messages are batched or ordered. The row
with a null ``term`` holds the message counts, so a single commit contains the whole model.
"""

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_append, col, count, explode, lit, log

from postsieve.functions.arrow import from_matrix
from postsieve.functions.labels import CLASSES, class_counts
from postsieve.functions.metrics import sum_counts
from postsieve.functions.ragged import get_parent_indices
from postsieve.functions.text import is_stop_word, tokens
from postsieve.operators.linear import LinearModel
from postsieve.operators.lookup import (
    BROADCAST_THRESHOLD_BYTES,
    TermMatches,
    TermLookup,
)
from postsieve.sources.workspace import materialize

NAIVE_BAYES = "naive_bayes"
COUNTS_SCHEMA = "term string, ham bigint, spam bigint"


def count_by_class(messages: DataFrame, stop_words: Sequence[str]) -> DataFrame:
    """Count messages and ``text`` terms by ``label``, partially aggregating before the shuffle."""
    term = col("term")
    tokens_with_sentinel = array_append(tokens(), lit(None).cast("string"))
    exploded = messages.select("label", explode(tokens_with_sentinel).alias("term"))
    filtered = exploded.filter(term.isNull() | ~is_stop_word(term, stop_words))
    return filtered.groupBy("term").agg(*class_counts())


def log_odds(counts: DataFrame) -> tuple[DataFrame, LinearModel]:
    """Return a ``weight`` per ``term`` and a model that adds the prior log odds to their sum.

    Each weight is the term's spam-to-ham log-likelihood ratio. The likelihoods and the prior use
    Laplace (add-one) smoothing. Only the table's totals are collected to the driver.
    """
    is_term = col("term").isNotNull()
    sums = counts.groupBy(is_term.alias("is_term")).agg(
        count("*"), *sum_counts(*CLASSES)
    )
    totals = {row.is_term: row[1:] for row in sums.collect()}
    vocab_size, ham_terms, spam_terms = totals.get(True, (0, 0, 0))
    _, n_ham, n_spam = totals.get(False, (0, 0, 0))
    p_spam = (col("spam") + 1) / max(spam_terms + vocab_size, 1)
    p_ham = (col("ham") + 1) / max(ham_terms + vocab_size, 1)
    weights = counts.filter(is_term).select(
        "term", (log(p_spam) - log(p_ham)).alias("weight")
    )
    log_prior = math.log((n_spam + 1) / (n_ham + 1))
    return materialize(weights), LinearModel(
        NAIVE_BAYES, np.ones(1), log_prior, n_ham + n_spam
    )


class TermWeightFeatures:
    """A single feature: the sum of a message's term ``weights``. Unknown terms are ignored."""

    width = 1

    def __init__(
        self,
        weights: DataFrame,
        stop_words: Sequence[str],
        feature_id: str,
        *,
        broadcast_bytes: int = BROADCAST_THRESHOLD_BYTES,
    ):
        self.feature_id = feature_id
        entries = weights.select("term", array("weight").alias("numbers"))
        self._lookup = TermLookup(entries, self.width, stop_words, broadcast_bytes)

    def transform(self, messages: DataFrame) -> DataFrame:
        """Replace ``text`` with its ``feature`` vector."""
        return self.project(messages, np.eye(1)).withColumnRenamed(
            "projection", "feature"
        )

    def project(self, messages: DataFrame, directions: np.ndarray) -> DataFrame:
        """Replace ``text`` with ``projection``, its vector's dot product with each direction."""

        def make_encoder(weights: np.ndarray):
            def encode(matches: TermMatches) -> list[pa.Array]:
                sums = np.bincount(
                    get_parent_indices(matches.bounds),
                    weights[matches.rows, 0],
                    len(matches.n_terms),
                )
                return [from_matrix(np.outer(sums, directions))]

            return encode

        return self._lookup.encode(messages, make_encoder, "projection array<double>")
