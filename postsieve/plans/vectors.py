"""Word vectors, message vectors and their principal components."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if

from postsieve.functions.metrics import safe_divide, sum_counts
from postsieve.functions.vectors import dot, unpack_2d_vector
from postsieve.jobs import fit_and_apply_chain
from postsieve.models.catalog import Catalog
from postsieve.operators.projection import principal_axes
from postsieve.operators.recipes import FeatureRecipe
from postsieve.operators.terms import term_totals
from postsieve.operators.word2vec import MIN_COUNT
from postsieve.plans.common import read_feed_stream, resolve_stream_dirs
from postsieve.sources import tables
from postsieve.sources.local import create_local_df
from postsieve.sources.versioned import publish
from postsieve.sources.workspace import resolve_output_dir
from postsieve.streaming.features import featurize_feed
from postsieve.streaming.training import learn_word_vectors


def embedding_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return words occurring at least ``MIN_COUNT`` times and whether each has a saved vector."""
    mail = tables.spread(
        tables.read_mail_with_body(spark, data_dir).select("mail_id", "text")
    )
    counts = term_totals(mail, tables.stop_words(spark, data_dir)).filter(
        col("n") >= MIN_COUNT
    )
    saved_words = tables.read_table(spark, data_dir, "word_vectors").select("word")
    return counts.join(saved_words, counts.term == saved_words.word, "left").select(
        counts.term.alias("word"), "n", saved_words.word.isNotNull().alias("has_vector")
    )


def embed_mail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Embed each message as the mean of its saved 64-dim word vectors.

    Out-of-vocabulary terms count as zero vectors.
    """
    mail = tables.spread(
        tables.read_mail_with_body(spark, data_dir).select("mail_id", "text")
    )
    return Catalog(spark, data_dir).embedding(64).transform(mail)


def vector_coverage_by_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the saved word vectors' term coverage per batch. Refit them if coverage declines."""
    mail = tables.read_mail_with_body(spark, data_dir).select("batch_no", "text")
    counts = (
        Catalog(spark, data_dir)
        .embedding(32)
        .coverage(mail)
        .groupBy("batch_no")
        .agg(
            count("*").alias("messages"),
            *sum_counts("n_terms", "n_known"),
            count_if(col("n_known") == 0).alias("blind"),
        )
    )
    coverage = safe_divide("n_known", "n_terms").alias("coverage")
    return counts.select(
        "batch_no", "messages", "n_terms", "n_known", coverage, "blind"
    )


def featurize_feed_stream(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the training feed to a table of 32-dim message vectors and labels."""
    feed = read_feed_stream(spark, data_dir, "train_lines")
    embedding = Catalog(spark, data_dir).embedding(32)
    return featurize_feed(feed, embedding, *resolve_stream_dirs(spark, output_dir))


def train_word_vectors(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train 32-dim skip-gram vectors for terms seen at least five times in the training feed."""
    embedding = learn_word_vectors(
        read_feed_stream(spark, data_dir, "train_lines"),
        *resolve_stream_dirs(spark, output_dir),
        dim=32,
        stop_words=tables.stop_words(spark, data_dir),
    )
    return embedding.words


def fit_feature_chain(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit, save and reload a 128-dim feature pipeline, then project labelled mail to 2D with it."""
    points = fit_and_apply_chain(
        tables.read_table(spark, data_dir, "mail"),
        resolve_output_dir(spark, output_dir),
        FeatureRecipe(tables.stop_words(spark, data_dir), dim=128, pca_k=2),
    )
    return points.withColumns(unpack_2d_vector("feature")).drop("feature")


def fit_principal_axes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit two-component PCA on the stored vectors; publish the loadings and explained variance."""
    pca = principal_axes(tables.vectors(spark, data_dir), tables.FEATURE_WIDTH)
    axes = zip(pca.axes, pca.explained, strict=True) if pca else []
    rows = [
        {"axis": axis, "position": position, "loading": loading, "explained": explained}
        for axis, (loadings, explained) in enumerate(axes, start=1)
        for position, loading in enumerate(loadings)
    ]
    df = create_local_df(
        spark, rows, "axis int, position int, loading double, explained double"
    )
    return publish(df.coalesce(1), f"{resolve_output_dir(spark, output_dir)}/axes")


def project_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project each stored vector onto the first two principal axes, without centring.

    The result is empty if all vectors are identical.
    """
    df = tables.vectors(spark, data_dir)
    pca = principal_axes(df, tables.FEATURE_WIDTH)
    if pca is None:
        return create_local_df(
            spark, [], "row_id bigint, label double, x1 double, x2 double"
        )
    x1, x2 = (dot("feature", axis) for axis in pca.axes)
    return df.select("row_id", "label", x1.alias("x1"), x2.alias("x2"))
