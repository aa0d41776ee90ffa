"""Queries that evaluate saved classifiers on the test feed, stored corpus and stored vectors."""

from collections.abc import Sequence
from itertools import batched, product

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, desc, get, lag, rank

from postsieve.functions.frames import union_all
from postsieve.functions.labels import CLASSES, class_counts
from postsieve.functions.metrics import CONFUSION_COLUMNS, METRICS
from postsieve.models.catalog import Catalog
from postsieve.models.ready import SERIES_KEY_COLUMNS
from postsieve.operators.evaluation import (
    unpivot_confusion_matrix,
    join_model_metadata,
    estimate_auc,
    score_per_model,
    summarize_models,
    sweep_thresholds,
)
from postsieve.operators.linear import ALGOS, LinearModel, with_scores
from postsieve.plans.common import (
    STORED_VECTOR_FEATURES,
    read_feed_stream,
    read_labelled_records,
    resolve_stream_dirs,
)
from postsieve.sources import tables
from postsieve.sources.feeds import vector_feed
from postsieve.sources.versioned import publish
from postsieve.sources.workspace import resolve_output_dir
from postsieve.streaming import scoring

# Embedding dimension used to serve each saved classifier.
SERVING_WIDTHS = {"svm": 128, "perceptron": 32, "passive_aggressive": 32}
MODELS_PER_SCAN = 256


def evaluate_svm_stream(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute the saved 128-dim SVM's confusion matrix and metrics on the full test feed."""
    return _evaluate_on_feed(spark, data_dir, output_dir, "svm")


def evaluate_perceptron_stream(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute the saved 32-dim perceptron's confusion matrix and metrics on the full test feed."""
    return _evaluate_on_feed(spark, data_dir, output_dir, "perceptron")


def evaluate_passive_aggressive_stream(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute the saved 32-dim PA-I model's confusion matrix and metrics on the full test feed."""
    return _evaluate_on_feed(spark, data_dir, output_dir, "passive_aggressive")


def running_metrics_stream(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Track the saved 64-dim SVM's per-second accuracy and cumulative metrics on the test feed."""
    feed = read_feed_stream(spark, data_dir, "test_lines")
    stream_dirs = resolve_stream_dirs(spark, output_dir)
    return scoring.evaluate_by_second(feed, data_dir, *stream_dirs, algo="svm", dim=64)


def upsert_evaluations_stream(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert per-batch confusion counts for the three saved classifiers on streamed vectors.

    Late-arriving rows are included.
    """
    return scoring.evaluate_on_vectors(
        vector_feed(spark, tables.table_path(data_dir, "feature_rows")),
        _load_stored_vector_models(spark, data_dir),
        *resolve_stream_dirs(spark, output_dir),
    )


def confusion_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report the labelled confusion matrix of each serving classifier on the test feed.

    The test results are published as ``results``, and the report is built only from that table.
    """
    catalog = Catalog(spark, data_dir)
    models = catalog.latest_models(list(SERVING_WIDTHS.items()))
    results_df = _evaluate_on_text(
        read_labelled_records(spark, data_dir, "test_lines"), catalog, models
    )
    return unpivot_confusion_matrix(
        publish(results_df, f"{resolve_output_dir(spark, output_dir)}/results"), "algo"
    )


def compare_saved_models(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rank every classifier and dimension pair by F1 on the corpus and publish the result."""
    catalog = Catalog(spark, data_dir)
    models = catalog.latest_models(list(product(ALGOS, tables.VECTOR_WIDTHS)))
    results_df = _evaluate_on_text(
        tables.read_labelled_mail(spark, data_dir), catalog, models
    )
    # An unpartitioned window is safe here because there is only one row per model.
    f1_rank = rank().over(Window.orderBy(desc("f1"))).alias("place")
    ranked_df = results_df.select(
        "algo", "dim", "save_id", *CONFUSION_COLUMNS, *METRICS, f1_rank
    )
    return publish(ranked_df, f"{resolve_output_dir(spark, output_dir)}/comparison")


def learning_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate every committed model version on the test feed.

    ``gained`` is the change in the number of correct predictions from the previous version.
    """
    catalog = Catalog(spark, data_dir)
    messages_df = read_labelled_records(spark, data_dir, "test_lines")
    results_df = _evaluate_on_text(messages_df, catalog, catalog.all_models())
    n_correct = col("tn") + col("tp")
    correct_delta = n_correct - lag(n_correct).over(
        Window.partitionBy("algo", "dim").orderBy("save_id")
    )
    return results_df.select(
        "save_id",
        "algo",
        "dim",
        "rows_seen",
        "accuracy",
        "f1",
        correct_delta.alias("gained"),
    )


def evaluate_feature_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Evaluate the three saved classifiers on the stored vectors and count ``skipped`` rows."""
    models, scored_df = _score_stored_vectors(spark, data_dir)
    n_stored = tables.read_table(spark, data_dir, "feature_rows").count()
    results_df = summarize_models(scored_df, models).select(
        "algo",
        "save_id",
        "n",
        (n_stored - col("n")).alias("skipped"),
        *CONFUSION_COLUMNS,
        *METRICS,
    )
    return publish(
        results_df,
        f"{resolve_output_dir(spark, output_dir)}/results",
        partition_by=["algo"],
    )


def classifier_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the majority ``vote`` and true class counts per combination of model predictions."""
    models = _load_stored_vector_models(spark, data_dir)
    scored_df = with_scores(
        tables.read_labelled_vectors(spark, data_dir), STORED_VECTOR_FEATURES, models
    )
    prediction_cols = [
        (get("scores", i) > 0).cast("int").alias(algo) for i, algo in enumerate(ALGOS)
    ]
    majority_vote = (
        (2 * sum(col(algo) for algo in ALGOS) > len(ALGOS)).cast("int").alias("vote")
    )
    return (
        scored_df.groupBy(*prediction_cols)
        .agg(*class_counts())
        .select(*ALGOS, majority_vote, *CLASSES)
    )


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each classifier's false positives and false negatives across decision thresholds.

    Thresholds range from -5 to 5 in steps of 0.25.
    """
    models, scored_df = _score_stored_vectors(spark, data_dir)
    sweep_df = sweep_thresholds(scored_df, len(models), reach=20, per_unit=4)
    return join_model_metadata(sweep_df, models).select(
        "algo", "step", "threshold", *CONFUSION_COLUMNS, *METRICS
    )


def approx_ranking_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each classifier's ROC AUC to within 0.001 without sorting the rows."""
    models, scored_df = _score_stored_vectors(spark, data_dir)
    auc_df = join_model_metadata(estimate_auc(scored_df), models, "left")
    return auc_df.fillna(0, list(CLASSES)).select("algo", *CLASSES, "auc")


def _evaluate_on_feed(
    spark: SparkSession, data_dir: str, output_dir: str | None, algo: str
) -> DataFrame:
    feed = read_feed_stream(spark, data_dir, "test_lines")
    dim = SERVING_WIDTHS[algo]
    stream_dirs = resolve_stream_dirs(spark, output_dir)
    return scoring.evaluate_classifier(
        feed, data_dir, *stream_dirs, algo=algo, dim=dim
    ).drop(*SERIES_KEY_COLUMNS)


def _evaluate_on_text(
    messages_df: DataFrame, catalog: Catalog, models: Sequence[LinearModel]
) -> DataFrame:
    """Compute confusion counts and metrics per model.

    Up to ``MODELS_PER_SCAN`` models share a single scan, regardless of their dimensions.
    """
    input_df = messages_df.select("label", "text")
    return union_all(
        summarize_models(
            score_per_model(input_df, *catalog.in_one_space(model_group)), model_group
        )
        for model_group in batched(models, MODELS_PER_SCAN)
    )


def _load_stored_vector_models(spark: SparkSession, data_dir: str) -> list[LinearModel]:
    return Catalog(spark, data_dir).latest_models(
        [(algo, STORED_VECTOR_FEATURES.width) for algo in ALGOS]
    )


def _score_stored_vectors(
    spark: SparkSession, data_dir: str
) -> tuple[list[LinearModel], DataFrame]:
    models = _load_stored_vector_models(spark, data_dir)
    return models, score_per_model(
        tables.read_labelled_vectors(spark, data_dir), STORED_VECTOR_FEATURES, models
    )
