"""Predictions from the saved classifiers, with error analysis and feature attribution."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, when

from postsieve.functions.labels import score_to_label, score_to_class
from postsieve.functions.metrics import confusion_counts
from postsieve.functions.vectors import dot
from postsieve.jobs import update_predictions
from postsieve.models.catalog import Catalog
from postsieve.models.ready import SERIES_KEY_COLUMNS, Classifier
from postsieve.operators.terms import term_shares
from postsieve.plans.common import read_feed_stream, resolve_stream_dirs
from postsieve.sources import tables
from postsieve.sources.versioned import publish
from postsieve.sources.workspace import resolve_output_dir
from postsieve.streaming.scoring import classify_feed


def classify_mail(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the saved 128-dim SVM's prediction for every stored body, labelled or not."""
    mail = tables.read_mail_with_body(spark, data_dir).select("mail_id", "text")
    scored = Catalog(spark, data_dir).classifier("svm", 128).score(mail)
    predictions = scored.select(
        "mail_id", "save_id", "score", score_to_class().alias("verdict")
    )
    return publish(predictions, f"{resolve_output_dir(spark, output_dir)}/verdicts")


def classify_feed_stream(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Classify each test feed message as it arrives, using the saved 32-dim perceptron."""
    feed = read_feed_stream(spark, data_dir, "test_lines")
    stream_dirs = resolve_stream_dirs(spark, output_dir)
    predictions = classify_feed(feed, data_dir, *stream_dirs, algo="perceptron", dim=32)
    return predictions.drop(*SERIES_KEY_COLUMNS, "save_id")


def rescore_mail_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return messages whose prediction differs between the last two 32-dim perceptron versions.

    The older version's predictions are written first, then the newer ones are merged in.
    """
    catalog = Catalog(spark, data_dir)
    embedding = catalog.embedding(32)
    models = catalog.recent_models("perceptron", 32, count=2)
    classifiers = [
        Classifier(embedding, model, catalog.lineage) for model in reversed(models)
    ]
    mail = tables.read_table(spark, data_dir, "mail")
    return update_predictions(
        mail, resolve_output_dir(spark, output_dir), *classifiers
    ).changed()


def errors_by_subject(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the saved 32-dim PA-I classifier's errors by subject, with one example of each.

    Partial aggregation means a bulk mailing's subject is shuffled only once per task.
    """
    mail = tables.read_labelled_mail(spark, data_dir).select(
        "mail_id", "subject", "label", "text"
    )
    scored = Catalog(spark, data_dir).classifier("passive_aggressive", 32).score(mail)
    misclassified_id = when(score_to_label() != col("label"), col("mail_id"))
    return (
        scored.groupBy(coalesce("subject", lit("")).alias("subject"))
        .agg(
            count("*").alias("n"),
            *confusion_counts(),
            F.min(misclassified_id).alias("example_id"),
        )
        .filter(col("example_id").isNotNull())
        .select("subject", "n", "fp", "fn", "example_id")
    )


def word_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each word's contribution to the scores of the saved 128-dim SVM.

    ``lean`` is the dot product of the word vector and the model weights, and ``influence`` is the
    word's total contribution. Influences sum to the total of all message scores, excluding the
    intercept.
    """
    catalog = Catalog(spark, data_dir)
    svm = catalog.classifier("svm", 128)
    word_scores = svm.features.words.select(
        "word", dot("vector", svm.model.weights).alias("lean")
    )
    mail = tables.spread(
        tables.read_mail_with_body(spark, data_dir).select("mail_id", "text")
    )
    shares = term_shares(mail, catalog.stop_words).withColumnRenamed("term", "word")
    influence = (col("lean") * col("share")).alias("influence")
    return shares.join(word_scores, "word").select("word", "n", "lean", influence)
