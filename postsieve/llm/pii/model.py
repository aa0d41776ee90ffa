"""A span classifier trained with weak supervision (Ratner et al., 2016).

A single pass counts all candidates in the corpus, grouped by votes and format features. Training
needs only these counts, and the number of groups is bounded by the labelers, not the corpus size.
Expectation-maximization estimates each labeler's accuracy from them (Dawid and Skene, 1979), which
gives each candidate a soft label. A logistic regression is fit on those labels and applied as a
column expression.
"""

from collections import defaultdict
from collections.abc import Mapping
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    concat,
    expr,
    get,
    inline,
    least,
    length,
    lit,
    sort_array,
    struct,
    transform,
)

from postsieve.llm.expressions import let
from postsieve.llm.logistic import fit_logistic, logit, sigmoid
from postsieve.llm.pii.labelers import PII_TYPES, LABELERS, find_candidates, votes
from postsieve.llm.pii.rules import RULES, extract_digits, rule_spans
from postsieve.llm.pii.spans import redact, filter_spans
from postsieve.llm.rows import pack_row_struct, unpack_row_struct

# Excludes candidates with probability 0.5, where all labelers abstain or their votes are tied.
THRESHOLD = 0.6

# Format features: a value's digit count (capped), and which of these characters it contains.
MAX_DIGITS, MARKS = 20, " .-(+"
NUM_FORMAT_FEATURES = MAX_DIGITS + 1 + 2 ** len(MARKS)

# Prior accuracies are weighted by this pseudo-count of votes. Estimates are clipped so that no
# labeler is treated as uninformative or perfect.
BELIEF_VOTES = 20
ACCURACY_RANGE = (0.55, 0.98)
EM_STEPS = 200
L2_PENALTY = 0.05


class SpanClassifier(NamedTuple):
    """Labeler accuracies, vote weights and format feature weights for one PII type."""

    accuracies: np.ndarray
    vote_weights: np.ndarray
    form_weights: np.ndarray

    def log_odds(self, features: Column) -> Column:
        terms = [
            get(features.votes, i) * float(w) for i, w in enumerate(self.vote_weights)
        ]
        weights = expr(
            f"array({', '.join(f'{float(w)!r}D' for w in self.form_weights)})"
        )
        return aggregate(
            features.form, sum(terms), lambda acc, idx: acc + get(weights, idx)
        )


@dataclass(frozen=True)
class PiiModel:
    """One classifier for each PII type that had candidates in the training corpus."""

    classifiers: Mapping[str, SpanClassifier]

    @classmethod
    def fit(cls, docs: DataFrame) -> "PiiModel":
        """Fit on every candidate in the ``text`` column, including those in duplicate rows."""
        features = concat(
            *(_extract_candidate_features(col("text"), kind) for kind in PII_TYPES)
        )
        counts_df = (
            docs.select(inline(features)).groupBy("kind", "votes", "form").count()
        )
        rows_by_kind = defaultdict(list)
        for row in sorted(counts_df.collect()):
            rows_by_kind[row.kind].append(row)
        return cls(
            {kind: _fit_span_classifier(rows) for kind, rows in rows_by_kind.items()}
        )

    def find(self, docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
        """Add ``rule_spans`` and ``spans`` (rule matches plus candidates above ``threshold``).

        Both are sorted by kind (email, ip, card, phone, name) and then by position. Spans are
        deduplicated but may overlap. A null or empty text has no spans. Each row is processed
        independently, regardless of its id.
        """
        text = col("text")
        rule_matches = concat(*(rule_spans(text, kind) for kind in RULES)).alias(
            "proven"
        )
        packed_df = pack_row_struct(docs, "text", rule_matches)
        spans = concat(
            *(self._spans(text, col("proven"), kind, threshold) for kind in PII_TYPES)
        )
        return unpack_row_struct(packed_df, rule_spans=col("proven"), spans=spans)

    def redact(self, docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
        """Replace every PII span in ``text`` with its kind. Null texts remain null."""
        spans_df = self.find(pack_row_struct(docs, "text"), threshold)
        return unpack_row_struct(spans_df, text=redact(col("text"), col("spans")))

    def _spans(
        self, text: Column, rule_matches: Column, kind: str, threshold: float
    ) -> Column:
        spans = F.filter(rule_matches, lambda span: span.kind == kind)
        if kind not in self.classifiers:
            return spans

        def exceeds_threshold(candidate: Column) -> Column:
            log_odds = let(
                _extract_features(candidate, kind), self.classifiers[kind].log_odds
            )
            return log_odds > float(logit(threshold))

        predicted_spans = filter_spans(
            find_candidates(text, kind), kind, exceeds_threshold
        )
        return let(
            sort_array(concat(spans, predicted_spans)),
            lambda sorted_spans: F.filter(
                sorted_spans, lambda span, i: ~span.eqNullSafe(get(sorted_spans, i - 1))
            ),
        )


def estimate_accuracies(
    vote_matrix: np.ndarray, counts: np.ndarray, priors: np.ndarray
) -> np.ndarray:
    """Estimate each labeler's accuracy, excluding abstentions, from labeler agreement using EM.

    ``vote_matrix`` has one row of votes per candidate group, and ``counts`` holds the group sizes.
    Assumes independent labeler errors and a uniform class prior.
    """
    accuracies = priors
    num_votes = counts @ (vote_matrix != 0)
    for _ in range(EM_STEPS):
        pii_probs = compute_soft_labels(vote_matrix, accuracies)[:, None]
        expected_correct = counts @ (
            (vote_matrix > 0) * pii_probs + (vote_matrix < 0) * (1 - pii_probs)
        )
        estimates = (expected_correct + BELIEF_VOTES * priors) / (
            num_votes + BELIEF_VOTES
        )
        accuracies = estimates.clip(*ACCURACY_RANGE)
    return accuracies


def compute_soft_labels(vote_matrix: np.ndarray, accuracies: np.ndarray) -> np.ndarray:
    """Return the probability that each candidate is PII, given its votes."""
    return sigmoid(vote_matrix @ logit(accuracies))


def _extract_features(candidate: Column, kind: str) -> Column:
    """Build the classifier input: labeler ``votes`` and two format feature indices in ``form``."""
    value = candidate.value
    digit_count = least(length(extract_digits(value)), lit(MAX_DIGITS))
    punctuation_mask = sum(
        value.contains(char).cast("int") * 2**bit for bit, char in enumerate(MARKS)
    )
    return struct(
        lit(kind).alias("kind"),
        votes(candidate, kind).alias("votes"),
        array(digit_count, MAX_DIGITS + 1 + punctuation_mask).alias("form"),
    )


def _extract_candidate_features(text: Column, kind: str) -> Column:
    return transform(
        find_candidates(text, kind),
        lambda candidate: _extract_features(candidate, kind),
    )


def _fit_span_classifier(rows: list[Row]) -> SpanClassifier:
    vote_matrix = np.array([row.votes for row in rows])
    counts = np.array([row["count"] for row in rows])
    accuracies = estimate_accuracies(
        vote_matrix, counts, np.array(list(LABELERS.values()))
    )
    format_features = np.eye(NUM_FORMAT_FEATURES)[[row.form for row in rows]].sum(
        axis=1
    )
    # Augment the data by masking each labeler in turn, so the format features learn to compensate.
    labeler_masks = np.vstack([np.ones(len(LABELERS)), 1 - np.eye(len(LABELERS))])
    mask_weights = np.array([len(LABELERS)] + [1] * len(LABELERS)) / (2 * len(LABELERS))
    weights = fit_logistic(
        np.vstack(
            [np.hstack([vote_matrix * mask, format_features]) for mask in labeler_masks]
        ),
        np.tile(compute_soft_labels(vote_matrix, accuracies), len(labeler_masks)),
        np.outer(mask_weights, counts).ravel(),
        L2_PENALTY,
    )
    return SpanClassifier(
        accuracies, weights[: len(LABELERS)], weights[len(LABELERS) :]
    )
