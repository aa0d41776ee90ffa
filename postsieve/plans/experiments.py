"""End-to-end experiments: fit features, train on one set of messages and test on another."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from postsieve import jobs
from postsieve.functions.metrics import CONFUSION_COLUMNS, METRICS
from postsieve.functions.vectors import unpack_2d_vector
from postsieve.models.catalog import Catalog
from postsieve.models.counts import CountsStore
from postsieve.models.folder import ModelFolder
from postsieve.models.ready import SERIES_KEY_COLUMNS
from postsieve.operators.batches import batch_by_arrival_second
from postsieve.operators.linear import ALGOS
from postsieve.operators.projection import onto_principal_axes
from postsieve.operators.recipes import TF_IDF_AND_LENGTH, FeatureRecipe, FitFeatures
from postsieve.operators.training import ClassifierLearner
from postsieve.plans.common import (
    read_feed_stream,
    read_labelled_records,
    get_latest_version_per_batch,
    resolve_stream_dirs,
)
from postsieve.sources import tables
from postsieve.sources.local import create_local_df
from postsieve.sources.workspace import resolve_output_dir
from postsieve.streaming import scoring, training
from postsieve.threads import SparkThreads


def holdout_evaluation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train a perceptron on a 10:1 train/test split of the corpus and score the holdout set."""
    return jobs.evaluate_on_holdout(
        tables.read_table(spark, data_dir, "mail"),
        resolve_output_dir(spark, output_dir),
        algo="perceptron",
        dim=32,
        stop_words=tables.stop_words(spark, data_dir),
    )


def tune_vector_size(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compare all three classifiers on the test feed, using new 32-, 64- and 128-dim embeddings."""
    comparison_df = jobs.compare_embedding_dims(
        batch_by_arrival_second(read_labelled_records(spark, data_dir, "train_lines")),
        read_labelled_records(spark, data_dir, "test_lines"),
        resolve_output_dir(spark, output_dir),
        algos=ALGOS,
        dims=tables.VECTOR_WIDTHS,
        stop_words=tables.stop_words(spark, data_dir),
    )
    return comparison_df.select(
        "algo", "dim", "n", "spam", *CONFUSION_COLUMNS, *METRICS
    )


def cross_validate_settings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Tune classifier penalties and step sizes with 5-fold cross-validation on stored vectors."""
    vectors_df = tables.read_table(spark, data_dir, "feature_rows")
    return jobs.tune_settings(
        vectors_df, resolve_output_dir(spark, output_dir), width=tables.FEATURE_WIDTH
    )


def compare_cluster_counts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compare class counts, dispersion and silhouette for k=2 to 12 in the saved 2D PCA space."""
    return jobs.tune_cluster_count(
        tables.read_table(spark, data_dir, "feature_rows"),
        resolve_output_dir(spark, output_dir),
        axes=Catalog(spark, data_dir).clusterer(tables.FEATURE_WIDTH).axes,
    )


def svm_on_projection(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Classify the test feed on two principal components to measure the signal left in 2D."""
    predictions_df = jobs.classify_with_pca(
        batch_by_arrival_second(read_labelled_records(spark, data_dir, "train_lines")),
        _read_test_messages(spark, data_dir),
        resolve_output_dir(spark, output_dir),
        algo="svm",
        embedding=Catalog(spark, data_dir).embedding(128),
    )
    points_df = predictions_df.withColumns(unpack_2d_vector("feature"))
    return points_df.select("line_id", "pos", "x1", "x2", "label", "prediction")


def train_tfidf_classifier_stream(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train an SVM on the training feed's sparse TF-IDF vectors and score the test feed.

    If there is no training data, the model weights remain zero and every score is 0.
    """
    model_dir, checkpoint_dir = resolve_stream_dirs(spark, output_dir)
    training.train_tfidf_classifiers(
        read_feed_stream(spark, data_dir, "train_lines"),
        model_dir,
        checkpoint_dir,
        algos=["svm"],
        stop_words=tables.stop_words(spark, data_dir),
    )
    store = ModelFolder(spark, model_dir)
    test_df = _read_test_messages(spark, data_dir)
    if store.has_features:
        scored_df = store.classifier("svm").score(test_df)
    else:
        scored_df = test_df.withColumn("score", lit(0.0))
    return jobs.save_test_results(
        scored_df.select("line_id", "pos", "label", "score"), model_dir
    )


def train_naive_bayes_stream(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train a naive Bayes classifier on the training feed's term counts and score the test feed.

    Scores are the log odds of spam. Each model version is evaluated in its own directory.
    """
    base_dir = resolve_output_dir(spark, output_dir)
    model_dir, checkpoint_dir = resolve_stream_dirs(spark, f"{base_dir}/model")
    training.train_naive_bayes(
        read_feed_stream(spark, data_dir, "train_lines"),
        model_dir,
        checkpoint_dir,
        stop_words=tables.stop_words(spark, data_dir),
    )
    classifier = CountsStore(spark, model_dir).classifier()
    test_feed = read_feed_stream(spark, data_dir, "test_lines")
    test_dirs = resolve_stream_dirs(
        spark, f"{base_dir}/test-{classifier.model.save_id}"
    )
    predictions_df = scoring.evaluate_each_message(test_feed, classifier, *test_dirs)
    return predictions_df.select("line_id", "pos", "label", "score", "prediction")


def train_on_saved_chains_stream(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train an SVM on the feed with each of three feature pipelines fitted on stored mail.

    The pipelines are 128-dim word embeddings, their 2D PCA projection, and TF-IDF with body length.
    Each one-second batch reports its in-vocabulary term count and its accuracy after training.
    """
    model_dir, checkpoint_dir = resolve_stream_dirs(spark, output_dir)
    versions_df = training.train_on_chains(
        read_feed_stream(spark, data_dir, "train_lines"),
        model_dir,
        checkpoint_dir,
        ClassifierLearner(["svm"]),
        _get_or_create_chain_dirs(spark, data_dir, f"{model_dir}/chains"),
    )
    return get_latest_version_per_batch(versions_df, "chain").selectExpr(
        "chain",
        "batch_start",
        "dim AS width",
        "n",
        "n_known",
        "accuracy_after AS accuracy",
    )


def train_then_evaluate_stream(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train a 32-dim SVM on the training feed and evaluate the saved model on the test feed.

    The two streaming jobs share only the model directory. Returns one row of confusion counts and
    metrics, or an empty DataFrame if there is no training data.
    """
    base_dir = resolve_output_dir(spark, output_dir)
    model_dir, checkpoint_dir = resolve_stream_dirs(spark, f"{base_dir}/model")
    versions_df = training.train_classifiers(
        read_feed_stream(spark, data_dir, "train_lines"),
        model_dir,
        checkpoint_dir,
        algos=["svm"],
        dim=32,
        stop_words=tables.stop_words(spark, data_dir),
    )
    if versions_df.isEmpty():
        return create_local_df(spark, [], scoring.OVERALL_SCHEMA).drop(
            *SERIES_KEY_COLUMNS
        )
    test_feed = read_feed_stream(spark, data_dir, "test_lines")
    test_dirs = resolve_stream_dirs(spark, f"{base_dir}/test")
    results_df = scoring.evaluate_classifier(
        test_feed, model_dir, *test_dirs, algo="svm"
    )
    return results_df.drop(*SERIES_KEY_COLUMNS)


def train_then_assign_clusters_stream(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train k-means (k=2) on the training feed and apply the saved model to the test feed.

    Returns each test message's 2D coordinates, label and cluster, or an empty DataFrame if there is
    no training data.
    """
    base_dir = resolve_output_dir(spark, output_dir)
    model_dir, checkpoint_dir = resolve_stream_dirs(spark, f"{base_dir}/model")
    versions_df = training.train_clusters(
        read_feed_stream(spark, data_dir, "train_lines"),
        model_dir,
        checkpoint_dir,
        dim=32,
        stop_words=tables.stop_words(spark, data_dir),
    )
    if versions_df.isEmpty():
        return create_local_df(spark, [], scoring.ASSIGNMENTS_SCHEMA)
    test_feed = read_feed_stream(spark, data_dir, "test_lines")
    return scoring.assign_clusters(
        test_feed, model_dir, *resolve_stream_dirs(spark, f"{base_dir}/test")
    )


def _get_or_create_chain_dirs(
    spark: SparkSession, data_dir: str, folder: str
) -> dict[str, str]:
    """Return the directory of each feature pipeline, fitting any that are missing.

    A resumed run reuses the pipelines that its models were trained on.
    """
    paths = {name: f"{folder}/{name}" for name in ("words", "plane", "tfidf")}
    mail_df = tables.read_table(spark, data_dir, "mail")
    stop_words = tables.stop_words(spark, data_dir)

    def fit_if_missing(name: str, recipe: FitFeatures) -> None:
        if not ModelFolder(spark, paths[name]).has_features:
            jobs.fit_features(mail_df, paths[name], recipe)

    with SparkThreads(spark, 1) as pool:
        tfidf_future = pool.submit(
            fit_if_missing, "tfidf", FeatureRecipe(stop_words, TF_IDF_AND_LENGTH)
        )
        fit_if_missing("words", FeatureRecipe(stop_words, dim=128))
        embedding = ModelFolder(spark, paths["words"]).features()
        fit_if_missing("plane", partial(onto_principal_axes, embedding))
        tfidf_future.result()
    return paths


def _read_test_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_labelled_records(spark, data_dir, "test_lines").select(
        "line_id", "pos", "label", "text"
    )
