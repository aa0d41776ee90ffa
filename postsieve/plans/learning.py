"""Incremental classifier training on stored vectors and on the raw training feed."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from postsieve.models.catalog import Catalog
from postsieve.models.folder import ModelFolder
from postsieve.operators.batches import batch_stored_vectors
from postsieve.operators.linear import ALGOS
from postsieve.operators.svm import fit_svm
from postsieve.operators.training import ClassifierLearner
from postsieve.plans.common import (
    STORED_VECTOR_FEATURES,
    read_feed_stream,
    get_latest_version_per_batch,
    resolve_stream_dirs,
)
from postsieve.sources import tables
from postsieve.sources.feeds import vector_feed
from postsieve.sources.local import create_local_df
from postsieve.sources.workspace import cached, resolve_output_dir
from postsieve.streaming import training

BATCHES_BEFORE_RESTART = 4


def svm_batch_updates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the linear SVM weights after each batch of stored vectors.

    Each update runs one gradient pass per envelope and averages the results.
    """
    return _weights_by_batch(spark, data_dir, output_dir, "svm")


def perceptron_batch_updates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the perceptron weights after each batch of stored vectors.

    Each update runs one pass per envelope and averages the results.
    """
    return _weights_by_batch(spark, data_dir, output_dir, "perceptron")


def passive_aggressive_batch_updates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the PA-I classifier weights after each batch of stored vectors.

    Each update runs one pass per envelope and averages the results.
    """
    return _weights_by_batch(spark, data_dir, output_dir, "passive_aggressive")


def batch_accuracy_before_after(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return a perceptron's accuracy on each batch before and after training on it.

    Only the first is an out-of-sample estimate; the gap shows how optimistic training accuracy is.
    """
    versions = _train_on_vectors(
        spark, data_dir, output_dir, ClassifierLearner(["perceptron"])
    )
    return versions.select(_batch_no(), "n", "accuracy_before", "accuracy_after")


def svm_until_converged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear SVM on all stored vectors, guaranteed within 0.005 of the optimal objective.

    This is the baseline for the single-pass learners. The result is empty unless both classes
    are present.
    """
    with cached(
        tables.read_labelled_vectors(spark, data_dir).select("feature", "label")
    ) as examples:
        fit = fit_svm(examples, STORED_VECTOR_FEATURES.width)
    schema = "n bigint, weights array<double>, intercept double, objective double, accuracy double"
    if fit is None:
        return create_local_df(spark, [], schema)
    row = {
        "n": fit.model.rows_seen,
        "weights": fit.model.weights,
        "intercept": fit.model.intercept,
        "objective": fit.objective,
        "accuracy": fit.accuracy,
    }
    return create_local_df(spark, [row], schema)


def train_svm_stream(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train a linear SVM and 128-dim word vectors on the raw feed; return per-second accuracy."""
    return _train_from_text(spark, data_dir, output_dir, "svm", 128)


def train_perceptron_stream(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train a perceptron and 32-dim word vectors on the raw feed; return per-second accuracy."""
    return _train_from_text(spark, data_dir, output_dir, "perceptron", 32)


def train_passive_aggressive_stream(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train a PA-I model and 32-dim word vectors on the raw feed; return per-second accuracy."""
    return _train_from_text(spark, data_dir, output_dir, "passive_aggressive", 32)


def train_three_classifiers_stream(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train all three classifiers in one pass over the feed, using saved 64-dim word vectors."""
    versions = training.train_on_feed(
        read_feed_stream(spark, data_dir, "train_lines"),
        *resolve_stream_dirs(spark, output_dir),
        ClassifierLearner(ALGOS),
        Catalog(spark, data_dir).embedding(64),
    )
    per_second = get_latest_version_per_batch(versions, "algo")
    return per_second.select(
        "algo", "batch_start", "n", "weights", "intercept", _accuracy()
    )


def resume_classifier_stream(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Resume training the saved 32-dim passive-aggressive classifier on the raw feed."""
    versions = training.resume_classifier(
        read_feed_stream(spark, data_dir, "train_lines"),
        *resolve_stream_dirs(spark, output_dir),
        Catalog(spark, data_dir).classifier("passive_aggressive", 32),
    )
    return get_latest_version_per_batch(versions, "algo").select(
        "batch_start",
        "rows_seen",
        "weights",
        "intercept",
        "accuracy_before",
        "accuracy_after",
    )


def restart_perceptron_stream(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Resume training the saved perceptron on streamed vectors, restarting the stream once.

    The second run recovers from only the checkpoint and the model store, and produces the same
    committed versions as an uninterrupted run.
    """
    saved_model = (
        Catalog(spark, data_dir)
        .classifier("perceptron", STORED_VECTOR_FEATURES.width, STORED_VECTOR_FEATURES)
        .model
    )
    stream_dirs = resolve_stream_dirs(spark, output_dir)

    def run_stream(trigger: training.Pace) -> DataFrame:
        source = vector_feed(spark, tables.table_path(data_dir, "feature_rows"))
        learner = ClassifierLearner([saved_model], measure=False)
        return training.train_on_vectors(
            source, *stream_dirs, learner, STORED_VECTOR_FEATURES.width, trigger
        )

    run_stream(training.Pace(max_batches=BATCHES_BEFORE_RESTART))
    versions = get_latest_version_per_batch(run_stream(training.Pace()), "algo")
    return versions.select(_batch_no(), "rows_seen", "weights", "intercept")


def _train_on_vectors(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    learner: ClassifierLearner,
) -> DataFrame:
    store = ModelFolder(spark, resolve_output_dir(spark, output_dir))
    examples = batch_stored_vectors(tables.read_labelled_vectors(spark, data_dir))
    return store.train_on_table(learner, examples, STORED_VECTOR_FEATURES)


def _weights_by_batch(
    spark: SparkSession, data_dir: str, output_dir: str | None, algo: str
) -> DataFrame:
    learner = ClassifierLearner([algo], measure=False)
    versions = _train_on_vectors(spark, data_dir, output_dir, learner)
    return versions.select(_batch_no(), "rows_seen", "weights", "intercept")


def _train_from_text(
    spark: SparkSession, data_dir: str, output_dir: str | None, algo: str, dim: int
) -> DataFrame:
    versions = training.train_classifiers(
        read_feed_stream(spark, data_dir, "train_lines"),
        *resolve_stream_dirs(spark, output_dir),
        algos=[algo],
        dim=dim,
        stop_words=tables.stop_words(spark, data_dir),
    )
    return get_latest_version_per_batch(versions, "algo").select(
        "batch_start", "n", "rows_seen", _accuracy()
    )


def _batch_no() -> Column:
    return col("batch").cast("int").alias("batch_no")


def _accuracy() -> Column:
    return col("accuracy_after").alias("accuracy")
