"""Queries that cluster messages and compare the clusters with the true labels."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, floor, greatest, lit, when

from postsieve.functions.labels import CLASSES, HAM, SPAM, class_counts
from postsieve.functions.metrics import safe_divide
from postsieve.functions.vectors import unpack_2d_vector
from postsieve.jobs import cluster_corpus
from postsieve.models.catalog import Catalog
from postsieve.models.folder import ModelFolder
from postsieve.operators import kmeans
from postsieve.operators.training import ClusterLearner
from postsieve.plans.common import (
    STORED_VECTOR_FEATURES,
    read_feed_stream,
    get_latest_version_per_batch,
    resolve_stream_dirs,
)
from postsieve.sources import tables
from postsieve.sources.local import create_local_df
from postsieve.sources.versioned import publish
from postsieve.sources.workspace import cached, resolve_output_dir
from postsieve.streaming import scoring, training

CELLS_PER_UNIT = 10


def train_clusters_stream(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train k-means (k=2) on the raw feed, using a 2D PCA projection of new 128-dim embeddings.

    Each one-second batch reports its ``score`` and a ``baseline``, which is the score of a single
    centroid at the batch mean.
    """
    versions_df = training.train_clusters(
        read_feed_stream(spark, data_dir, "train_lines"),
        *resolve_stream_dirs(spark, output_dir),
        dim=128,
        stop_words=tables.stop_words(spark, data_dir),
    )
    batch_metrics_df = get_latest_version_per_batch(versions_df, "cluster").filter(
        "cluster = 0"
    )
    return batch_metrics_df.select("batch_start", "n", "rows_seen", "score", "baseline")


def resume_clusters_stream(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Resume training the saved 128-dim cluster model on the raw feed.

    Returns the centroids and their counts after each one-second batch.
    """
    versions_df = training.resume_clusters(
        read_feed_stream(spark, data_dir, "train_lines"),
        *resolve_stream_dirs(spark, output_dir),
        Catalog(spark, data_dir).clusterer(128),
    )
    centroids_df = get_latest_version_per_batch(versions_df, "cluster").withColumns(
        unpack_2d_vector("centre")
    )
    return centroids_df.select(
        "batch_start", "cluster", col("absorbed").alias("n"), "x1", "x2"
    )


def assign_clusters_stream(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each test message's 2D coordinates, label and cluster from the saved 128-dim model."""
    feed = read_feed_stream(spark, data_dir, "test_lines")
    return scoring.assign_clusters(
        feed, data_dir, *resolve_stream_dirs(spark, output_dir), dim=128
    )


def cluster_plot_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish each stored message's 2D coordinates, label and cluster for plotting."""
    mail_df = tables.read_mail_with_body(spark, data_dir).select(
        "mail_id", "label", "text"
    )
    assignments_df = (
        Catalog(spark, data_dir).clusterer(128).plot_table(mail_df, "mail_id")
    )
    return publish(
        assignments_df, f"{resolve_output_dir(spark, output_dir)}/assignments"
    )


def cluster_mail_from_text(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Cluster the stored corpus (k=2) from its raw text, using 128-dim word embeddings."""
    return cluster_corpus(
        tables.read_table(spark, data_dir, "mail"),
        resolve_output_dir(spark, output_dir),
        dim=128,
        stop_words=tables.stop_words(spark, data_dir),
    )


def kmeans_batch_updates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run mini-batch k-means (k=2) on the stored vectors and return the centroids after each batch.

    The centroids are initialised from the first two distinct vectors. If there are fewer than two,
    nothing is trained and the result is empty.
    """
    vectors_df = tables.vectors(spark, data_dir)
    initial_centroids = kmeans.seed_with_first_points(vectors_df, "batch_no", "row_id")
    points_df = vectors_df.select(
        col("batch_no").cast("bigint").alias("batch"), "feature"
    )
    versions_df = ModelFolder(
        spark, resolve_output_dir(spark, output_dir)
    ).train_on_table(
        ClusterLearner(initial_centroids),
        points_df.filter(lit(initial_centroids is not None)),
        STORED_VECTOR_FEATURES,
    )
    batch_no = col("batch").cast("int").alias("batch_no")
    return versions_df.select(
        batch_no, "cluster", col("absorbed").alias("n"), "centre", "score"
    )


def kmeans_until_stable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run k-means (k=2) to convergence on all stored vectors, to benchmark single-pass training."""
    schema = (
        "cluster int, centre array<double>, n bigint, dist2_sum double, total bigint"
    )
    with cached(tables.vectors(spark, data_dir).select("feature")) as points_df:
        initial_centroids = kmeans.seed_along_principal_axis(
            points_df, STORED_VECTOR_FEATURES.width
        )
        if initial_centroids is None:
            return create_local_df(spark, [], schema)
        converged = kmeans.refine_until_converged(points_df, initial_centroids)
    rows = [
        {
            "cluster": cluster,
            "centre": centroid,
            "n": converged.counts[cluster],
            "dist2_sum": converged.dist2[cluster],
            "total": converged.counts.sum(),
        }
        for cluster, centroid in enumerate(converged.positions)
    ]
    return create_local_df(spark, rows, schema)


def assign_nearest_centre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stored vector's nearest saved centroid and squared distance in 2D PCA space."""
    return _assign_stored_vectors(spark, data_dir).select("row_id", "cluster", "dist2")


def cluster_score_by_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each batch against the saved centroids to find where they fit poorly.

    The score is the negative sum of squared distances to the nearest centroid.
    """
    return (
        _assign_stored_vectors(spark, data_dir)
        .groupBy("batch_no")
        .agg(count("*").alias("n"), (-F.sum("dist2")).alias("score"))
        .withColumn("mean_score", col("score") / col("n"))
    )


def cluster_label_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute class counts and purity per saved cluster to measure spam/ham separation."""
    assignments_df = _assign_stored_vectors(spark, data_dir)
    counts_df = assignments_df.groupBy("cluster").agg(
        count("*").alias("n"), *class_counts()
    )
    clusters_df = create_local_df(
        spark, [{"cluster": i} for i in range(kmeans.NUM_CLUSTERS)], "cluster int"
    )
    ham, spam = col(HAM), col(SPAM)
    return (
        clusters_df.join(counts_df, "cluster", "left")
        .fillna(0)
        .select(
            "cluster",
            *CLASSES,
            (col("n") - ham - spam).alias("unlabelled"),
            when(spam > ham, SPAM).otherwise(HAM).alias("majority"),
            safe_divide(greatest(ham, spam), ham + spam).alias("purity"),
        )
    )


def cluster_density_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bin the projected vectors into 0.1-wide grid cells so plots scale to any number of points."""
    cell_cols = [
        floor(col(f"x{axis}") * CELLS_PER_UNIT).alias(f"cell_{axis}") for axis in (1, 2)
    ]
    return (
        _assign_stored_vectors(spark, data_dir)
        .groupBy(*cell_cols, "cluster")
        .agg(count("*").alias("n"), *class_counts())
    )


def _assign_stored_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    clusterer = Catalog(spark, data_dir).clusterer(
        STORED_VECTOR_FEATURES.width, STORED_VECTOR_FEATURES
    )
    return clusterer.assign(tables.vectors(spark, data_dir))
