"""Distributed training of skip-gram word vectors with negative sampling (Mikolov et al., 2013).

Terms are counted, and messages are hash-partitioned into shards of bounded size. Each shard trains
for one epoch, holding vectors only for its own words. A word is initialized identically in every
shard, so its vectors can be averaged in a single aggregation by word. That shared initialization
would dominate the averaged updates, so it is scaled by ``1 / sqrt(shards)``, the factor by which
averaging reduces independent noise.

No process holds the full vocabulary, which is unbounded, and the result depends only on the
messages, the seed and the shard size. MLlib's trainer has neither property: it collects the
model, and its tasks update it concurrently.
"""

import math
import uuid
from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    expr,
    flatten,
    lit,
    pmod,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from postsieve.functions.arrow import (
    from_matrix,
    get_list_offsets,
    group_consecutive_rows,
    to_list_array,
)
from postsieve.functions.ragged import (
    lengths_to_offsets,
    get_parent_indices,
    get_run_offsets,
)
from postsieve.operators.embedding import Embedding
from postsieve.operators.lookup import TermLookup
from postsieve.operators.terms import term_totals
from postsieve.sources.workspace import materialize

# Skip-gram settings: minimum word count, context window size and random seed.
MIN_COUNT = 5
WINDOW = 5
SEED = 42

LEARNING_RATE = 0.5
# Negative samples are drawn in proportion to word frequency raised to this power.
NOISE_POWER = 0.75
SHARD_TERMS = 200_000
# Maximum terms per task, across all its shards. A task sums its shards' vectors before the shuffle.
TASK_TERMS = 32_000_000
# A tile of consecutive terms shares its negative samples, which turns the updates into small matrix
# products (Ji et al., 2016). Vectors are updated once per step.
TILE_TERMS = 32
TILE_NEGATIVES = 8
STEP_TERMS = 2_048
# Process this many tiles at a time so their vectors stay in the CPU cache across matrix products.
CACHED_TILES = 8
# Spark skips whole-stage codegen for aggregations over 100 columns, so sum vectors in chunks.
PART_WIDTH = 32


class WordVectorTrainer:
    """Counts the terms in ``messages`` once, then fits word vectors of any dimension.

    ``messages`` is read several times and should be materialized. Its ``place`` column, a hash of
    the message key, determines shard assignment and order within a shard. Shards hold about
    ``shard_terms`` terms: larger shards converge further in their single epoch, while smaller ones
    give more parallelism on a small corpus.
    """

    def __init__(
        self,
        messages: DataFrame,
        stop_words: Sequence[str],
        shard_terms: int = SHARD_TERMS,
        min_count: int = MIN_COUNT,
    ):
        self._messages = messages.select("place", "text")
        self._stop_words = stop_words
        counts = materialize(
            term_totals(messages, stop_words).filter(col("n") >= min_count)
        )
        self._vocabulary = counts.withColumn("word_id", xxhash64("term"))
        ids = self._vocabulary.select("term", array("word_id").alias("numbers"))
        self._lookup = TermLookup(ids, 1, stop_words)
        self._shard_terms = shard_terms
        n_terms = counts.agg(F.sum("n")).first()[0] or 1
        cores = messages.sparkSession.sparkContext.defaultParallelism
        self.shards = math.ceil(n_terms / shard_terms)
        # Tasks have equal runtimes, so a partial final wave would leave cores idle.
        self._tasks = min(
            self.shards, cores * math.ceil(n_terms / (cores * TASK_TERMS))
        )

    def fit(self, dim: int, seed: int = SEED) -> Embedding:
        """Train for one epoch and return an embedding with each word's vector and count ``n``."""

        def make_word_id_encoder(lookup_values: np.ndarray):
            return lambda matches: [
                to_list_array(matches.bounds, lookup_values[matches.rows, 0])
            ]

        sentences = self._lookup.encode(
            self._messages, make_word_id_encoder, "word_ids array<bigint>"
        )
        n_shards = self.shards

        def train_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for shard in group_consecutive_rows(batches, "shard"):
                yield from _train_shard(shard, dim, seed, n_shards)

        shard_vectors = (
            sentences.withColumn("shard", pmod(F.hash("place"), lit(n_shards)))
            .repartitionById(self._tasks, col("shard") % self._tasks)
            .sortWithinPartitions("shard", "place")
            .mapInArrow(
                train_partition, "word_id bigint, part int, weighted array<float>"
            )
        )
        summed = _sum_by_word(shard_vectors, dim)
        mean = transform("total", lambda x: (x / col("n")).cast("float"))
        word_vectors = self._vocabulary.join(summed, "word_id").select(
            col("term").alias("word"), "n", mean.alias("vector")
        )
        feature_id = f"word2vec-{dim}-{uuid.uuid4().hex[:12]}"
        table = materialize(word_vectors)
        return Embedding(
            table, dim, self._stop_words, feature_id, shard_terms=self._shard_terms
        )


def learn_embedding(
    messages: DataFrame,
    stop_words: Sequence[str],
    dim: int,
    shard_terms: int = SHARD_TERMS,
) -> Embedding:
    """Train ``dim``-dimensional word vectors on ``messages``."""
    return WordVectorTrainer(messages, stop_words, shard_terms).fit(dim)


def _sum_by_word(chunks: DataFrame, dim: int) -> DataFrame:
    """Sum the chunks from :func:`_chunk_vectors` by word and reassemble them into ``total``."""
    sum_exprs = ", ".join(
        f"sum(get(weighted, {i}))" for i in range(min(dim, PART_WIDTH))
    )
    summed = chunks.groupBy("word_id", "part").agg(
        expr(f"array({sum_exprs})").alias("total")
    )
    if dim <= PART_WIDTH:
        return summed.drop("part")
    sorted_chunks = sort_array(collect_list(struct("part", "total")))["total"]
    return summed.groupBy("word_id").agg(
        F.slice(flatten(sorted_chunks), 1, dim).alias("total")
    )


def _chunk_vectors(
    word_ids: np.ndarray, vectors: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Split word vectors into numbered chunks of at most ``PART_WIDTH`` dimensions."""
    for chunk_id, start in enumerate(range(0, vectors.shape[1], PART_WIDTH)):
        chunk_ids = np.full(len(word_ids), chunk_id, np.int32)
        chunk = from_matrix(vectors[:, start : start + PART_WIDTH])
        yield pa.record_batch(
            {"word_id": word_ids, "part": chunk_ids, "weighted": chunk}
        )


def _train_shard(
    batches: Iterator[pa.RecordBatch], dim: int, seed: int, n_shards: int
) -> Iterator[pa.RecordBatch]:
    """Train on one shard and yield each word's vector, weighted by its count in that shard."""
    sentences = pa.concat_arrays([batch["word_ids"] for batch in batches])
    encoded = sentences.flatten().dictionary_encode()
    if len(encoded):
        words = encoded.indices.to_numpy()
        lengths = np.diff(get_list_offsets(sentences))
        message_indices = np.repeat(np.arange(len(sentences), dtype=np.int32), lengths)
        word_ids = encoded.dictionary.to_numpy()
        initial_vectors = _init_vectors(word_ids, dim, seed)
        vectors = _train_skip_gram(
            words,
            message_indices,
            initial_vectors,
            np.random.default_rng([seed, len(words)]),
        )
        vectors -= initial_vectors * (1 - 1 / math.sqrt(n_shards))
        vectors *= np.bincount(words).astype(np.float32)[:, None]
        yield from _chunk_vectors(word_ids, vectors)


def _init_vectors(word_ids: np.ndarray, dim: int, seed: int) -> np.ndarray:
    """Derive pseudorandom vectors with a norm of about 0.6 by multiplicative hashing of word IDs."""
    multipliers = np.random.default_rng(seed).integers(2**63, size=dim) | 1
    return (word_ids[:, None] * multipliers).astype(np.float32) / (
        2.0**63 * math.sqrt(dim)
    )


def _train_skip_gram(
    words: np.ndarray,
    message_indices: np.ndarray,
    initial_vectors: np.ndarray,
    rng: np.random.Generator,
) -> np.ndarray:
    """Train vectors for one epoch over ``words``; ``message_indices`` gives each word's message."""
    targets_per_step = (
        STEP_TERMS // TILE_TERMS * (TILE_TERMS + 2 * WINDOW + TILE_NEGATIVES)
    )
    centres = _AdaGrad(initial_vectors.copy(), STEP_TERMS)
    contexts = _AdaGrad(np.zeros_like(initial_vectors), targets_per_step)
    noise_cdf = np.cumsum(np.bincount(words) ** NOISE_POWER)
    for tiles, context_weights in _iter_context_tiles(words, message_indices):
        negatives = np.searchsorted(
            noise_cdf, noise_cdf[-1] * rng.random((len(tiles), TILE_NEGATIVES))
        )
        sources = tiles[:, WINDOW:-WINDOW]
        targets = np.hstack([tiles, negatives])
        centre_grads = centres.gradients_of(sources)
        context_grads = contexts.gradients_of(targets)
        for start in range(0, len(tiles), CACHED_TILES):
            block = slice(start, start + CACHED_TILES)
            u = centres.values.take(sources[block], axis=0)
            v = contexts.values.take(targets[block], axis=0)
            score_grads = _compute_score_gradients(
                u @ v.swapaxes(1, 2), context_weights[block]
            )
            np.matmul(score_grads, v, out=centre_grads[block])
            np.matmul(score_grads.swapaxes(1, 2), u, out=context_grads[block])
        centres.step(sources.ravel())
        contexts.step(targets.ravel())
    return centres.values


def _compute_score_gradients(
    scores: np.ndarray, context_weights: np.ndarray
) -> np.ndarray:
    """Return log-likelihood gradients for ``scores``: context words first, then negative samples."""
    grads = -0.5 - 0.5 * np.tanh(0.5 * scores)
    positive_grads = grads[:, :, :-TILE_NEGATIVES]
    positive_grads *= context_weights
    positive_grads += context_weights
    # Give a term's negative samples the same total weight as its context words.
    grads[:, :, -TILE_NEGATIVES:] *= (
        context_weights.sum(axis=2, keepdims=True) / TILE_NEGATIVES
    )
    return grads


def _iter_context_tiles(
    words: np.ndarray, message_indices: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each step's word tiles, extended by ``WINDOW`` on both sides, and the weight of each
    (centre, context) pair. Weights decay with distance and are zero across message boundaries.
    """
    offsets = np.arange(TILE_TERMS + 2 * WINDOW)
    centre_slice = slice(WINDOW, -WINDOW)
    distances = np.abs(offsets - offsets[centre_slice, None])
    distance_weights = np.float32(
        (distances > 0) * (WINDOW + 1 - distances).clip(min=0) / WINDOW
    )
    n_terms = len(words)
    padding = (WINDOW, TILE_TERMS + WINDOW)
    words = np.pad(words, padding)
    message_indices = np.pad(message_indices, padding, constant_values=-1)
    for start in range(0, n_terms, STEP_TERMS):
        positions = (
            np.arange(start, min(start + STEP_TERMS, n_terms), TILE_TERMS)[:, None]
            + offsets
        )
        tile_messages = message_indices[positions]
        same_message = (
            tile_messages[:, centre_slice, None] == tile_messages[:, None, :]
        ) & (tile_messages[:, None, :] >= 0)
        yield words[positions], distance_weights * same_message


class _AdaGrad:
    """AdaGrad (Duchi et al., 2011) with a learning rate per vector, to suit frequent and rare words.

    Each step updates up to ``step_rows`` vectors, reusing preallocated buffers.
    """

    def __init__(self, values: np.ndarray, step_rows: int):
        self.values = values
        self._squares = np.ones(len(values), np.float32)
        self._gradients, self._layered = np.empty(
            (2, step_rows, values.shape[1]), np.float32
        )

    def gradients_of(self, rows: np.ndarray) -> np.ndarray:
        """Return the buffer to fill with one gradient for each of ``rows`` before the next step."""
        return self._gradients[: rows.size].reshape(*rows.shape, -1)

    def step(self, rows: np.ndarray) -> None:
        """Apply a gradient ascent step to ``rows``, summing the gradients of duplicates."""
        order, group_offsets = _group_by_occurrence_rank(rows)
        # Use "clip" because in its default mode, take writes to a temporary array first.
        grouped_grads = self._gradients.take(
            order, 0, self._layered[: len(rows)], "clip"
        )
        unique_rows = rows[order[: group_offsets[1]]]
        updates = grouped_grads[: group_offsets[1]]
        for start, end in pairwise(group_offsets[1:].tolist()):
            partial_sums = updates[: end - start]
            partial_sums += grouped_grads[start:end]
        self._squares[unique_rows] += np.einsum("ij,ij->i", updates, updates)
        updates *= (LEARNING_RATE / np.sqrt(self._squares[unique_rows]))[:, None]
        updates += self.values.take(
            unique_rows, 0, self._gradients[: len(unique_rows)], "clip"
        )
        self.values[unique_rows] = updates


def _group_by_occurrence_rank(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return positions in ``rows`` grouped by occurrence (first, second, ...) and the group offsets.

    Each group lists the most frequent rows first, so it aligns with a prefix of the first group.
    Adding whole groups then replaces the much slower ``np.add.at``.
    """
    positions = np.arange(len(rows))
    sort_order = np.sort(rows.astype(np.int64) << 32 | positions) & 0xFFFFFFFF
    run_offsets = get_run_offsets(rows[sort_order])
    counts = np.diff(run_offsets)
    group_offsets = lengths_to_offsets(
        len(counts) - np.cumsum(np.bincount(counts))[:-1]
    )
    run_starts = run_offsets[np.argsort(-counts)]
    ranks = get_parent_indices(group_offsets)
    return (
        sort_order[run_starts[positions - group_offsets[ranks]] + ranks],
        group_offsets,
    )
