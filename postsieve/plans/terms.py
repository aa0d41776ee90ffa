"""Tokenization, vocabulary and TF-IDF queries."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, lit, size

from postsieve.functions.frames import union_all
from postsieve.functions.metrics import sum_counts
from postsieve.functions.text import tokens, without_stop_words
from postsieve.models.folder import ModelFolder
from postsieve.operators.sketches import estimate_distinct_terms
from postsieve.operators.terms import term_totals
from postsieve.operators.tfidf import (
    TfIdf,
    append_entry,
    count_known_terms,
    fit_vocabulary,
)
from postsieve.plans.common import read_feed_stream, resolve_stream_dirs
from postsieve.sources import tables
from postsieve.sources.versioned import publish
from postsieve.sources.workspace import resolve_output_dir
from postsieve.streaming import features


def tokenize_mail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lowercase each message body and split it on every ASCII whitespace character."""
    return _read_texts(spark, data_dir).select("mail_id", tokens().alias("tokens"))


def remove_stop_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove stop words from each body's tokens and report how many were ``removed``."""
    terms = without_stop_words(col("tokens"), tables.stop_words(spark, data_dir))
    removed_count = (size("tokens") - size("terms")).alias("removed")
    tokenized = tokenize_mail(spark, data_dir)
    return tokenized.withColumn("terms", terms).select(
        "mail_id", "terms", removed_count
    )


def count_vocabulary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Index the top 262,144 terms by frequency and publish them as ``vocabulary``."""
    vocabulary = fit_vocabulary(
        _read_texts(spark, data_dir), tables.stop_words(spark, data_dir)
    )
    path = f"{resolve_output_dir(spark, output_dir)}/vocabulary"
    return publish(vocabulary.select("term", "term_index", "n"), path)


def term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the frequency of each vocabulary term in each message that contains it."""
    mail = _read_texts(spark, data_dir)
    stop_words = tables.stop_words(spark, data_dir)
    counts = count_known_terms(mail, fit_vocabulary(mail, stop_words), stop_words)
    return counts.select("mail_id", "term", "tf")


def idf_weights(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute each vocabulary term's document frequency and IDF; save them with the corpus size."""
    tfidf = TfIdf.fit(_read_texts(spark, data_dir), tables.stop_words(spark, data_dir))
    ModelFolder(spark, resolve_output_dir(spark, output_dir)).save_features(tfidf)
    return tfidf.vocabulary.select("term", "df", "idf")


def tf_idf_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the TF-IDF weight of each vocabulary term in each message that contains it."""
    mail = _read_texts(spark, data_dir)
    return TfIdf.fit(mail, tables.stop_words(spark, data_dir)).term_weights(mail)


def assemble_tfidf_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build a labelled training table of sparse features: TF-IDF weights, then body length.

    The table is saved as ``examples``, alongside the vocabulary that maps its indices to terms.
    """
    base_dir = resolve_output_dir(spark, output_dir)
    mail = tables.spread(
        tables.read_labelled_mail(spark, data_dir).select("mail_id", "label", "text")
    )
    tfidf = TfIdf.fit(mail, tables.stop_words(spark, data_dir))
    ModelFolder(spark, base_dir).save_features(tfidf)
    featurized = tfidf.transform(mail.withColumn("length", length("text")))
    examples = append_entry(featurized, tfidf.width, "length").select(
        "mail_id",
        "label",
        lit(tfidf.width + 1).alias("size"),
        "indices",
        col("feature").alias("weights"),
    )
    return publish(examples, f"{base_dir}/examples")


def vocabulary_by_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct, new and cumulative term counts for each batch.

    The varying vocabulary sizes show why incremental training needs a frozen vocabulary.
    """
    mail = tables.read_mail_with_body(spark, data_dir).select(
        "mail_id", "batch_no", "text"
    )
    batch_terms = term_totals(
        tables.spread(mail), tables.stop_words(spark, data_dir), by=["batch_no"]
    )
    # Each term has at most one row per batch, so frequent terms do not skew this window.
    is_new = col("batch_no") == F.min("batch_no").over(Window.partitionBy("term"))
    indicators = [
        mail.select("batch_no", lit(1).alias("messages")),
        batch_terms.select(
            "batch_no", lit(1).alias("width"), is_new.cast("int").alias("new_terms")
        ),
    ]
    counts = (
        union_all(indicators)
        .groupBy("batch_no")
        .agg(*sum_counts("messages", "width", "new_terms"))
    )
    # An unpartitioned window is safe: there is one row per batch, and batches grow in size
    # rather than in number.
    return counts.withColumn(
        "total_terms", F.sum("new_terms").over(Window.orderBy("batch_no"))
    )


def approx_vocabulary_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct term counts per batch and for the whole corpus, using sketches."""
    mail = tables.spread(
        tables.read_mail_with_body(spark, data_dir).select(
            "mail_id", "batch_no", "text"
        )
    )
    return estimate_distinct_terms(mail, tables.stop_words(spark, data_dir), "batch_no")


def tfidf_frozen_stream(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute TF-IDF for the test feed, using a frozen vocabulary fitted on the stored corpus."""
    return features.compute_feed_tfidf(
        read_feed_stream(spark, data_dir, "test_lines"),
        _read_texts(spark, data_dir),
        *resolve_stream_dirs(spark, output_dir),
        stop_words=tables.stop_words(spark, data_dir),
    )


def vocabulary_upsert_stream(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert running term counts from the training feed, sufficient to fit the next vocabulary."""
    return features.count_feed_terms(
        read_feed_stream(spark, data_dir, "train_lines"),
        *resolve_stream_dirs(spark, output_dir),
        stop_words=tables.stop_words(spark, data_dir),
    )


def approx_frequent_terms_stream(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Find the most frequent ham and spam terms in the training feed, using a fixed-size sketch.

    Every term with at least 0.3% of its class's occurrences is reported, and none below 0.2%.
    """
    return features.track_frequent_terms(
        read_feed_stream(spark, data_dir, "train_lines"),
        *resolve_stream_dirs(spark, output_dir),
        stop_words=tables.stop_words(spark, data_dir),
    )


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.spread(
        tables.read_mail_with_body(spark, data_dir).select("mail_id", "text")
    )
