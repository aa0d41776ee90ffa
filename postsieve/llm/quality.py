"""Quality classifier: logistic regression on hashed word n-grams, trained with FTRL-Proximal.

Training examples are partitioned into a fixed number of shards. In each epoch, every shard starts
from the broadcast state and makes one follow-the-regularised-leader update per example (McMahan et
al., 2013). The shard states are then averaged. Scoring is a sparse dot product with no shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, avg, broadcast, col, lit, pmod, xxhash64

from postsieve.functions.arrow import get_list_offsets, to_list_array
from postsieve.functions.ragged import get_parent_indices
from postsieve.llm.arrays import (
    chunk_slices,
    split_words,
    to_utf8_bytes,
    iter_text_chunks,
)
from postsieve.llm.logistic import sigmoid
from postsieve.llm.sampling import bounded_sample
from postsieve.sources.workspace import cached

ECHO_WORDS = 2
# A word is a run of letters (class 1), digits (2) or punctuation (3). Whitespace is class 0.
_BYTE_CLASSES = np.array(
    [
        (
            1
            if b > 127 or chr(b).isalpha()
            else 2 if chr(b).isdigit() else 3 if b > 32 else 0
        )
        for b in range(256)
    ],
    np.uint8,
)
# Multiplicative hashing constant: the odd integer nearest to 2 ** 64 divided by the golden ratio.
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class QualitySettings:
    """Hyperparameters for feature hashing, the optimizer and distributed training.

    Training uses at most ``max_examples`` labelled ids. The model depends on ``shards`` and
    ``epochs``, but not on the cluster or the input partitioning.
    """

    hash_bits: int = 19
    ngram_words: int = 2
    alpha: float = 16.0
    beta: float = 1.0
    l1: float = 0.05
    l2: float = 0.001
    max_examples: int = 200_000
    shards: int = 8
    epochs: int = 4


DEFAULT_SETTINGS = QualitySettings()


class SparseRows(NamedTuple):
    """A CSR matrix: row ``i`` spans ``bounds[i]:bounds[i + 1]`` of ``indices`` and ``values``."""

    bounds: np.ndarray
    indices: np.ndarray
    values: np.ndarray


@dataclass(frozen=True, eq=False)
class QualityModel:
    """A logistic regression model with one weight per hash bucket, followed by the intercept."""

    weights: np.ndarray
    settings: QualitySettings

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        settings: QualitySettings = DEFAULT_SETTINGS,
    ) -> "QualityModel":
        """Train on text alone to predict the 0/1 ``quality`` in ``labels``, joined on ``doc_id``.

        Other label values and null ids are ignored, and multiple labels for one id are averaged.
        Null text is treated as empty, and duplicate documents count as separate examples. With no
        examples, all weights are zero.
        """
        state = np.zeros((2, 2**settings.hash_bits + 1), np.float32)
        with cached(_build_examples(docs, labels, settings)) as examples:
            for _ in range(settings.epochs):
                state = _train_epoch(state, examples, settings)
        return cls(FtrlOptimizer(state, settings).weights(), settings)

    def score(self, docs: DataFrame) -> DataFrame:
        """Add ``score``, the predicted probability of label 1.

        Each row is scored on its full text. Null or empty text is scored by the intercept alone.
        """
        weights_bc = docs.sparkSession.sparkContext.broadcast(self.weights)
        settings = self.settings

        @arrow_udf("double")
        def score_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for texts in batches:
                for chunk in chunk_slices(texts):
                    offsets, indices, values = hashed_ngrams(texts[chunk], settings)
                    products = weights_bc.value[indices] * values
                    yield pa.array(sigmoid(np.add.reduceat(products, offsets[:-1])))

        return docs.withColumn("score", score_texts(col("text").cast("binary")))


class FtrlOptimizer:
    """FTRL-Proximal optimizer for logistic loss.

    ``state`` holds two accumulators per coordinate: the sum of gradients adjusted for learning
    rate decay (``z``), and the sum of squared gradients (``n``).
    """

    def __init__(self, state: np.ndarray, settings: QualitySettings):
        self.state = state.astype(np.float64)
        self._settings = settings
        self._z, self._n = self.state

    def weights(self, indices: np.ndarray | slice = slice(None)) -> np.ndarray:
        """Return the weights at ``indices``. A weight is exactly zero where ``abs(z) <= l1``."""
        z, settings = self._z[indices], self._settings
        denominator = (
            settings.beta + np.sqrt(self._n[indices])
        ) / settings.alpha + settings.l2
        return (z.clip(-settings.l1, settings.l1) - z) / denominator

    def learn(self, indices: np.ndarray, values: np.ndarray, label: float) -> None:
        weights = self.weights(indices)
        old_n = self._n[indices]
        gradient = (sigmoid(weights @ values) - label) * values
        self._n[indices] = new_n = old_n + gradient**2
        sigma = (np.sqrt(new_n) - np.sqrt(old_n)) / self._settings.alpha
        self._z[indices] += gradient - sigma * weights


def hashed_ngrams(
    texts: pa.Array, settings: QualitySettings = DEFAULT_SETTINGS
) -> SparseRows:
    """Return a sparse vector of hashed n-gram features for each text.

    Each value is the square root of a bucket's relative frequency; the intercept feature is 1.
    Case is preserved and punctuation is tokenized because both are quality signals. N-grams that
    repeat one of the previous ``ECHO_WORDS`` n-grams share a bucket, so repetition is detected
    regardless of which word is repeated.
    """
    words, offsets = split_words(*to_utf8_bytes(texts), _BYTE_CLASSES)
    vocab_hashes = map(
        xxhash.xxh64_intdigest, words.dictionary.to_numpy(zero_copy_only=False)
    )
    hashes = np.fromiter(vocab_hashes, np.uint64)[words.indices.to_numpy()]
    text_indices = get_parent_indices(offsets)
    bits = settings.hash_bits
    num_features = 2**bits + 1

    keys = [np.arange(len(texts)) * num_features + 2**bits]
    for shift, ngrams in enumerate(_ngram_hashes(hashes, settings.ngram_words)):
        buckets = (ngrams * _MULTIPLIER >> (64 - bits)).view(np.int64)
        is_within_text = text_indices[shift:] == text_indices[: len(ngrams)]
        keys.append((text_indices[shift:] * num_features + buckets)[is_within_text])

    unique_keys, counts = np.unique(np.concatenate(keys), return_counts=True)
    rows, indices = np.divmod(unique_keys, num_features)
    totals = np.maximum(np.bincount(rows, counts) - 1, 1)
    values = np.where(indices == 2**bits, 1.0, np.sqrt(counts / totals[rows]))
    row_offsets = np.searchsorted(rows, np.arange(len(texts) + 1))
    return SparseRows(row_offsets, indices.astype(np.int32), values.astype(np.float32))


def _ngram_hashes(hashes: np.ndarray, max_n: int) -> Iterator[np.ndarray]:
    """For each n from 1 to ``max_n``, yield the hashes of the n-grams starting at each word."""
    ngrams = hashes
    for n in range(1, max_n + 1):
        is_repeat = np.zeros(len(ngrams), bool)
        for lag in range(1, ECHO_WORDS + 1):
            is_repeat[lag:] |= ngrams[lag:] == ngrams[:-lag]
        yield np.where(is_repeat, np.uint64(n), ngrams)
        ngrams = ngrams[:-1] * _MULTIPLIER + hashes[n:]


def _build_examples(
    docs: DataFrame, labels: DataFrame, settings: QualitySettings
) -> DataFrame:
    """Build each example's ``label`` and features, in hash order with one partition per shard."""

    def featurize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches):
            offsets, indices, values = hashed_ngrams(chunk["text"], settings)
            features = {
                "indices": to_list_array(offsets, indices),
                "values": to_list_array(offsets, values),
            }
            yield pa.record_batch({"label": chunk["label"]} | features)

    valid_labels = labels.filter(col("doc_id").isNotNull() & col("quality").isin(0, 1))
    mean_labels = valid_labels.groupBy("doc_id").agg(avg("quality").alias("label"))
    sampled_labels = broadcast(
        bounded_sample(mean_labels, settings.max_examples, "doc_id")
    )
    labelled = docs.select("doc_id", col("text").cast("binary")).join(
        sampled_labels, "doc_id"
    )
    hashed = labelled.select("label", "text", xxhash64("text", "doc_id").alias("place"))
    shard = pmod("place", lit(settings.shards)).cast("int")
    sharded = hashed.repartitionById(settings.shards, shard).sortWithinPartitions(
        "place"
    )
    return sharded.mapInArrow(
        featurize, "label double, indices array<int>, values array<float>"
    )


def _train_epoch(
    state: np.ndarray, examples: DataFrame, settings: QualitySettings
) -> np.ndarray:
    """Train each shard for one epoch and return the mean state, weighted by example count."""
    state_bc = examples.sparkSession.sparkContext.broadcast(state)

    def train_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        optimizer = FtrlOptimizer(state_bc.value, settings)
        num_examples = 0
        for batch in batches:
            indices, values = (
                batch[name].flatten().to_numpy() for name in ("indices", "values")
            )
            spans = pairwise(get_list_offsets(batch["indices"]).tolist())
            for (start, end), label in zip(
                spans, batch["label"].to_pylist(), strict=True
            ):
                optimizer.learn(
                    indices[start:end].astype(np.intp), values[start:end], label
                )
            num_examples += batch.num_rows
        if num_examples:
            yield pa.record_batch(
                {"n": [num_examples], "state": [np.float32(optimizer.state).tobytes()]}
            )

    # Safe to collect: there is one state per shard, and the settings bound their count and size.
    shard_states = examples.mapInArrow(train_shard, "n bigint, state binary").collect()
    state_bc.unpersist()
    if not shard_states:
        return state
    weighted_sum = sum(
        row.n * np.frombuffer(row.state, np.float32) for row in shard_states
    )
    return weighted_sum.reshape(state.shape) / sum(row.n for row in shard_states)
