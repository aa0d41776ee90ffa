"""Streaming model training in event-time batches.

Micro-batch boundaries depend on file arrival and trigger timing, but a model must see each second
of data in full and in order, so rows are first queued by event-time second. A live job trains on a
second once the feed has advanced past the allowed lateness or gone idle. A bounded job trains only
after reading its entire source, since any file may contain late rows; if stopped early, it neither
fits features nor trains. Rows that arrive after their second has been processed form an additional
batch with the same key, so no row is dropped or trained on twice.
"""

import logging
import threading
import time
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, timestamp_seconds

from postsieve.functions.frames import union_all
from postsieve.models.counts import CountsStore
from postsieve.models.folder import ModelFolder
from postsieve.models.ready import Classifier, Clusterer
from postsieve.operators.batches import (
    MESSAGE_SCHEMA,
    VECTOR_SCHEMA,
    BatchQueue,
    batch_by_number,
    batch_stored_vectors,
    batch_by_arrival_second,
)
from postsieve.operators.embedding import Embedding
from postsieve.operators.features import Features, StoredVectors
from postsieve.operators.kmeans import NUM_CLUSTERS
from postsieve.operators.linear import ALGOS, SHARD_ROWS
from postsieve.operators.recipes import TF_IDF, FeatureRecipe, FitFeatures
from postsieve.operators.training import ClassifierLearner, ClusterLearner, Learner
from postsieve.operators.word2vec import SHARD_TERMS, learn_embedding
from postsieve.sources.feeds import Source
from postsieve.sources.tables import filter_labelled, filter_valid_examples
from postsieve.streaming.runner import StreamJob
from postsieve.threads import SparkThreads

LOG = logging.getLogger(__name__)


@dataclass(frozen=True)
class Pace:
    """Controls when a job trains on its queued batches.

    A live job waits for rows up to ``lateness`` batch keys late, and flushes the queue after
    ``quiet_seconds`` without input. Both live and bounded jobs stop training after
    ``max_batches``, leaving the remaining batches for the next run.
    """

    lateness: int = 5
    quiet_seconds: float = 30
    max_batches: int | None = None


DEFAULT_TRIGGER_POLICY = Pace()


class _TrainingRun:
    """Manages a learner, its batch queue and its model store, resuming from the previous run."""

    def __init__(
        self,
        source: Source,
        model_dir: str,
        schema: str,
        start: Learner,
        features: Features | FitFeatures,
        pace: Pace,
    ):
        self._source, self._model_dir = source, model_dir
        self._start = start
        self._features = features
        self._pace = pace
        self._allowance = pace.max_batches
        self._lock = threading.Lock()
        self._last_arrival = time.monotonic()
        self._queue = BatchQueue(source.spark, f"{model_dir}/queue", schema)
        self._recover()

    @property
    def has_features(self) -> bool:
        return not callable(self._features)

    def freeze_features(self, load_messages: Callable[[], DataFrame]) -> None:
        """Fit the features on ``load_messages()`` and save them, skipping steps already done."""
        if not self.has_features:
            self._features = self._features(load_messages())
        if not self._folder.has_features:
            self._folder.save_features(self._features)

    def receive(self, batch_df: DataFrame, micro_batch_id: int) -> None:
        """Queue a micro-batch and, in a live job, train on batches past the allowed lateness."""
        with self._lock:
            self._queue.put(micro_batch_id, batch_df)
            if self._source.live:
                keys = self._queue.keys
                self._learn(
                    [key for key in keys if key < keys[-1] - self._pace.lateness]
                )
            self._last_arrival = time.monotonic()

    def learn_if_quiet(self) -> None:
        """Train on all queued batches if the source has been idle for over ``quiet_seconds``."""
        with self._lock:
            if time.monotonic() - self._last_arrival > self._pace.quiet_seconds:
                self._learn(self._queue.keys)

    def finish(self, source_exhausted: bool) -> DataFrame:
        """Train on queued batches, unless a bounded job stopped early, and return all versions."""
        with self._lock:
            if self._source.live:
                # Stopping may have interrupted a batch, so reload committed state from the store.
                self._recover()
            if self._source.live or source_exhausted:
                self._learn(self._queue.keys)
            else:
                LOG.warning(
                    "Stopped before the end of the source. Run the job again to learn it."
                )
            return self._folder.history(self._start)

    def _recover(self) -> None:
        self._folder = ModelFolder(self._source.spark, self._model_dir)
        self._learner = self._folder.resume(self._start)
        self._queue.recover(self._folder.history(self._start))
        if self._folder.has_features:
            frozen = self._folder.features()
            if self.has_features and self._features.feature_id != frozen.feature_id:
                raise ValueError(
                    f"{self._model_dir} is frozen on features {frozen.feature_id!r}."
                )
            self._features = frozen

    def _learn(self, keys: list[int]) -> None:
        if self._allowance is not None:
            keys = keys[: self._allowance]
            self._allowance -= len(keys)
        if keys:
            self.freeze_features(self._queue.all_rows)
            self._learner = self._folder.train(
                self._learner, self._queue, keys, self._features
            )
            self._queue.mark_learned(keys)


def train_on_feed(
    feed: Source,
    model_dir: str,
    checkpoint_dir: str,
    learner: Learner,
    features: Features | FitFeatures,
    pace: Pace = DEFAULT_TRIGGER_POLICY,
    bootstrap: DataFrame | None = None,
) -> DataFrame:
    """Train ``learner`` on a feed's labelled messages, and return all versions in ``model_dir``.

    ``features`` is either fitted features or a function that fits them. Fitting uses all labelled
    messages in the ``bootstrap`` corpus if given, and otherwise the entire feed, which must then be
    bounded. In both cases the features are saved with the model and stay frozen, even across
    restarts. A second with no labelled messages produces no model version.
    """
    training = _TrainingRun(feed, model_dir, MESSAGE_SCHEMA, learner, features, pace)
    if bootstrap is not None:
        training.freeze_features(lambda: batch_by_number(filter_labelled(bootstrap)))
    if feed.live and not training.has_features:
        raise ValueError(
            "A live feed has no end: give it saved features or a bootstrap corpus."
        )

    def process_batch(messages_df: DataFrame, micro_batch_id: int) -> None:
        training.receive(
            batch_by_arrival_second(filter_labelled(messages_df)), micro_batch_id
        )

    job = StreamJob(feed, model_dir, checkpoint_dir, tick=training.learn_if_quiet)
    versions_df = training.finish(job.run_on_messages(process_batch))
    return versions_df.withColumn("batch_start", timestamp_seconds("batch"))


def train_on_chains(
    feed: Source,
    output_dir: str,
    checkpoint_dir: str,
    learner: Learner,
    chain_dirs: Mapping[str, str],
    pace: Pace = DEFAULT_TRIGGER_POLICY,
) -> DataFrame:
    """Like :func:`train_on_feed`, but train one model per saved feature chain in a single pass.

    ``chain_dirs`` maps chain names to their directories. No features are fitted. Each model is
    written to ``models/<name>``, and all versions are returned with the name in a ``chain`` column.
    """
    trainings = []
    for name, path in chain_dirs.items():
        model_dir = f"{output_dir}/models/{name}"
        chain = ModelFolder(feed.spark, path).features()
        trainings.append(
            _TrainingRun(feed, model_dir, MESSAGE_SCHEMA, learner, chain, pace)
        )

    def parallel_map[T](func: Callable[[_TrainingRun], T]) -> list[T]:
        with SparkThreads(feed.spark, len(trainings)) as pool:
            return list(pool.map(func, trainings))

    def process_batch(messages_df: DataFrame, micro_batch_id: int) -> None:
        batch_df = batch_by_arrival_second(filter_labelled(messages_df))
        parallel_map(lambda training: training.receive(batch_df, micro_batch_id))

    def train_if_idle() -> None:
        parallel_map(_TrainingRun.learn_if_quiet)

    job = StreamJob(feed, output_dir, checkpoint_dir, tick=train_if_idle)
    source_exhausted = job.run_on_messages(process_batch)
    histories = parallel_map(lambda training: training.finish(source_exhausted))
    chain_histories = zip(chain_dirs, histories, strict=True)
    versions_df = union_all(
        [df.withColumn("chain", lit(name)) for name, df in chain_histories]
    )
    return versions_df.withColumn("batch_start", timestamp_seconds("batch"))


def train_on_vectors(
    source: Source,
    model_dir: str,
    checkpoint_dir: str,
    learner: Learner,
    dim: int,
    pace: Pace = DEFAULT_TRIGGER_POLICY,
) -> DataFrame:
    """Like :func:`train_on_feed`, for a stream of labelled vectors batched by ``batch_no``."""
    training = _TrainingRun(
        source, model_dir, VECTOR_SCHEMA, learner, StoredVectors(dim), pace
    )

    def process_batch(batch_df: DataFrame, micro_batch_id: int) -> None:
        training.receive(
            batch_stored_vectors(filter_valid_examples(batch_df, dim)), micro_batch_id
        )

    job = StreamJob(source, model_dir, checkpoint_dir, tick=training.learn_if_quiet)
    return training.finish(job.run(process_batch))


def train_classifiers(
    feed: Source,
    model_dir: str,
    checkpoint_dir: str,
    *,
    algos: Sequence[str],
    dim: int,
    stop_words: Sequence[str],
    shard_rows: int = SHARD_ROWS,
    shard_terms: int = SHARD_TERMS,
    pace: Pace = DEFAULT_TRIGGER_POLICY,
    bootstrap: DataFrame | None = None,
) -> DataFrame:
    """Fit ``dim``-dimensional word vectors, and train new classifiers on them."""
    learner = ClassifierLearner(algos, shard_rows=shard_rows)
    recipe = FeatureRecipe(stop_words, dim=dim, shard_terms=shard_terms)
    return train_on_feed(
        feed, model_dir, checkpoint_dir, learner, recipe, pace, bootstrap
    )


def train_tfidf_classifiers(
    feed: Source,
    model_dir: str,
    checkpoint_dir: str,
    *,
    algos: Sequence[str],
    stop_words: Sequence[str],
    shard_rows: int = SHARD_ROWS,
    pace: Pace = DEFAULT_TRIGGER_POLICY,
    bootstrap: DataFrame | None = None,
) -> DataFrame:
    """Fit a fixed vocabulary, and train new classifiers on L2-normalized TF-IDF vectors."""
    learner = ClassifierLearner(algos, shard_rows=shard_rows)
    recipe = FeatureRecipe(stop_words, TF_IDF)
    return train_on_feed(
        feed, model_dir, checkpoint_dir, learner, recipe, pace, bootstrap
    )


def train_naive_bayes(
    feed: Source, model_dir: str, checkpoint_dir: str, *, stop_words: Sequence[str]
) -> DataFrame:
    """Update the naive Bayes model in ``model_dir`` with each micro-batch, and return its counts.

    No features need fitting and updates are order-independent, so rows are never queued, whether
    the feed is live or bounded.
    """
    store = CountsStore(feed.spark, model_dir)
    store.begin(stop_words)
    job = StreamJob(feed, model_dir, checkpoint_dir)
    job.run_on_messages(
        lambda df, micro_batch_id: store.learn(micro_batch_id, filter_labelled(df))
    )
    return store.counts()


def train_clusters(
    feed: Source,
    model_dir: str,
    checkpoint_dir: str,
    *,
    dim: int,
    stop_words: Sequence[str],
    k: int = NUM_CLUSTERS,
    shard_terms: int = SHARD_TERMS,
    pace: Pace = DEFAULT_TRIGGER_POLICY,
    bootstrap: DataFrame | None = None,
) -> DataFrame:
    """Fit word vectors and a 2D PCA projection, and train ``k`` centroids in that space."""
    learner = ClusterLearner(k=k)
    recipe = FeatureRecipe(stop_words, dim=dim, pca_k=2, shard_terms=shard_terms)
    return train_on_feed(
        feed, model_dir, checkpoint_dir, learner, recipe, pace, bootstrap
    )


def resume_classifier(
    feed: Source,
    model_dir: str,
    checkpoint_dir: str,
    saved: Classifier,
    pace: Pace = DEFAULT_TRIGGER_POLICY,
    shard_rows: int = SHARD_ROWS,
) -> DataFrame:
    """Resume training ``saved``, writing new versions to ``model_dir``, not its original store."""
    if saved.model.algo not in ALGOS:
        raise ValueError(
            f"A {saved.model.algo} model can be trained on only in its own folder."
        )
    learner = ClassifierLearner([saved.model], shard_rows=shard_rows)
    return train_on_feed(feed, model_dir, checkpoint_dir, learner, saved.features, pace)


def resume_clusters(
    feed: Source,
    model_dir: str,
    checkpoint_dir: str,
    saved: Clusterer,
    pace: Pace = DEFAULT_TRIGGER_POLICY,
) -> DataFrame:
    """Resume training a ``saved`` cluster model, reusing its counts and PCA projection."""
    projected_features = saved.features.with_axes(saved.axes)
    learner = ClusterLearner(saved.centres)
    return train_on_feed(
        feed, model_dir, checkpoint_dir, learner, projected_features, pace
    )


def learn_word_vectors(
    feed: Source,
    output_dir: str,
    checkpoint_dir: str,
    *,
    dim: int,
    stop_words: Sequence[str],
    shard_terms: int = SHARD_TERMS,
) -> Embedding:
    """Accumulate a feed's labelled messages and fit word vectors on all of them when it ends.

    A rerun reads only new data, refits on the full accumulated corpus, and supersedes the saved
    vectors. Other jobs load the vectors with ``ModelFolder(spark, output_dir).features()``. A
    bounded job that is stopped early saves no vectors and raises :class:`InterruptedError`.
    """
    job = StreamJob(feed, output_dir, checkpoint_dir)
    corpus = job.table("corpus", MESSAGE_SCHEMA)

    def append_to_corpus(messages_df: DataFrame, micro_batch_id: int) -> None:
        corpus.append(
            micro_batch_id, batch_by_arrival_second(filter_labelled(messages_df))
        )

    if not job.run_on_messages(append_to_corpus) and not feed.live:
        raise InterruptedError(
            "The feed was not read to its end. Run the job again to resume."
        )
    store = ModelFolder(feed.spark, output_dir)
    store.save_features(learn_embedding(corpus.read(), stop_words, dim, shard_terms))
    return store.features()
