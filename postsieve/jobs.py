"""End-to-end batch jobs. Each takes input messages, an output directory and its settings.

A *corpus* has the columns ``mail_id``, ``batch_no``, ``text`` and ``class``. *Training rows* come
from ``batch_by_number`` or ``batch_by_arrival_second`` in :mod:`postsieve.operators.batches`.
Rerunning with the same output directory supersedes earlier results without deleting them.
"""

from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from postsieve.functions.frames import union_all
from postsieve.functions.labels import encode_label, score_to_label
from postsieve.functions.vectors import is_finite_vector, unpack_2d_vector
from postsieve.models.folder import ModelFolder
from postsieve.models.ready import Classifier, Clusterer
from postsieve.models.verdicts import PredictionTable
from postsieve.operators.batches import batch_by_number, staged_batches
from postsieve.operators.cluster_counts import (
    K_VALUES,
    evaluate_clusters,
    train_kmeans_per_k,
)
from postsieve.operators.cross_validation import FOLDS, SETTINGS, cross_validate
from postsieve.operators.embedding import Embedding
from postsieve.operators.evaluation import (
    score_per_model,
    summarize_models,
    summarize_scores,
)
from postsieve.operators.features import Features, StoredVectors
from postsieve.operators.kmeans import NUM_CLUSTERS
from postsieve.operators.linear import SHARD_ROWS
from postsieve.operators.projection import onto_principal_axes
from postsieve.operators.recipes import FeatureRecipe, FitFeatures
from postsieve.operators.training import ClassifierLearner, ClusterLearner
from postsieve.operators.word2vec import SHARD_TERMS, WordVectorTrainer, learn_embedding
from postsieve.sources.local import create_local_df
from postsieve.sources.tables import filter_labelled, filter_valid_examples, spread
from postsieve.sources.versioned import publish
from postsieve.sources.workspace import cached
from postsieve.threads import SparkThreads

HELD_OUT_ONE_IN = 11
CENTRES_SCHEMA = "k int, cluster int, centre array<double>, absorbed bigint, axes array<array<double>>"
RATINGS_SCHEMA = (
    "k int, cluster int, centre array<double>, n bigint, ham bigint, spam bigint, "
    "dist2_sum double, silhouette double"
)


def fit_features(corpus: DataFrame, output_dir: str, recipe: FitFeatures) -> Features:
    """Fit a feature pipeline on all labelled messages, save it, and return the reloaded copy."""
    store = ModelFolder(corpus.sparkSession, output_dir)
    store.save_features(recipe(batch_by_number(spread(filter_labelled(corpus)))))
    return store.features()


def fit_and_apply_chain(
    corpus: DataFrame, output_dir: str, recipe: FeatureRecipe
) -> DataFrame:
    """Fit a pipeline with :func:`fit_features` and add ``feature`` to the labelled messages."""
    messages = spread(filter_labelled(corpus)).select("mail_id", "label", "text")
    return fit_features(corpus, output_dir, recipe).transform(messages)


def evaluate_on_holdout(
    corpus: DataFrame,
    output_dir: str,
    *,
    algo: str,
    dim: int,
    stop_words: Sequence[str],
    shard_rows: int = SHARD_ROWS,
    shard_terms: int = SHARD_TERMS,
) -> DataFrame:
    """Hold out messages whose id is divisible by 11, train on the rest, and score the holdout set.

    The word vectors and model are fitted on the training set only. The model is trained on one
    batch per ``batch_no``.
    """
    messages = filter_labelled(corpus)
    is_held_out = col("mail_id") % HELD_OUT_ONE_IN == 0
    with staged_batches(batch_by_number(messages.filter(~is_held_out))) as batches:
        embedding = learn_embedding(batches.all_rows(), stop_words, dim, shard_terms)
        trained = ModelFolder(corpus.sparkSession, output_dir).train_afresh(
            ClassifierLearner([algo], measure=False, shard_rows=shard_rows),
            batches,
            embedding,
        )
    holdout_df = messages.filter(is_held_out).select("mail_id", "label", "text")
    scored_df = Classifier(embedding, *trained.models(embedding)).score(holdout_df)
    return save_test_results(scored_df.select("mail_id", "label", "score"), output_dir)


def cluster_corpus(
    corpus: DataFrame,
    output_dir: str,
    *,
    dim: int,
    stop_words: Sequence[str],
    k: int = NUM_CLUSTERS,
    shard_terms: int = SHARD_TERMS,
) -> DataFrame:
    """Fit word vectors, 2D PCA and k-means, then assign a cluster to each non-null message body."""
    messages = corpus.filter(col("text").isNotNull()).withColumn(
        "label", encode_label()
    )
    with staged_batches(batch_by_number(messages).drop("label")) as batches:
        texts = batches.all_rows()
        embedding = learn_embedding(texts, stop_words, dim, shard_terms)
        projection = onto_principal_axes(embedding, texts)
        trained = ModelFolder(corpus.sparkSession, output_dir).train_afresh(
            ClusterLearner(measure=False, k=k), batches, projection
        )
    clusterer = Clusterer(embedding, projection.axes, trained.centres(projection))
    assignments = clusterer.plot_table(
        messages.select("mail_id", "label", "text"), "mail_id"
    )
    return publish(assignments, f"{output_dir}/assignments")


def update_predictions(
    corpus: DataFrame, output_dir: str, *versions: Classifier
) -> PredictionTable:
    """Score non-null message bodies with each classifier version and merge into ``verdicts``."""
    messages = corpus.filter(col("text").isNotNull()).select("mail_id", "text")
    prediction_table = PredictionTable(corpus.sparkSession, f"{output_dir}/verdicts")
    for classifier in versions:
        prediction_table.merge(classifier.score(messages))
    return prediction_table


def classify_with_pca(
    train_df: DataFrame,
    test_df: DataFrame,
    output_dir: str,
    *,
    algo: str,
    embedding: Embedding,
) -> DataFrame:
    """Train on the top two principal components of ``train_df``; project and score ``test_df``."""
    with staged_batches(train_df) as batches:
        projection = onto_principal_axes(embedding, batches.all_rows())
        trained = ModelFolder(train_df.sparkSession, output_dir).train_afresh(
            ClassifierLearner([algo], measure=False), batches, projection
        )
    classifier = Classifier(
        StoredVectors(projection.width), *trained.models(projection)
    )
    return save_test_results(
        classifier.score(projection.transform(test_df)), output_dir
    )


def compare_embedding_dims(
    train_df: DataFrame,
    test_df: DataFrame,
    output_dir: str,
    *,
    algos: Sequence[str],
    dims: Sequence[int],
    stop_words: Sequence[str],
) -> DataFrame:
    """Train every algorithm on new word vectors of each dimension, and compare on ``test_df``.

    Each dimension's models and word vectors are saved under ``dim-<dim>``, and the results as
    ``comparison``. Message decoding and term counting run once for all dimensions.
    """
    spark = train_df.sparkSession
    with staged_batches(train_df) as batches, cached(
        test_df.select("label", "text")
    ) as messages:
        embedding_trainer = WordVectorTrainer(batches.all_rows(), stop_words)

        def train_and_evaluate(dim: int) -> DataFrame:
            embedding = embedding_trainer.fit(dim)
            trained = ModelFolder(spark, f"{output_dir}/dim-{dim}").train_afresh(
                ClassifierLearner(algos, measure=False), batches, embedding
            )
            models = trained.models(embedding)
            metrics_df = summarize_models(
                score_per_model(messages, embedding, models), models
            )
            extra_cols = {
                "spam": col("tp") + col("fn"),
                "feature_id": lit(embedding.feature_id),
            }
            return metrics_df.withColumns(extra_cols).drop("save_id")

        with SparkThreads(spark, len(dims)) as pool:
            results = list(pool.map(train_and_evaluate, dims))
        return publish(union_all(results), f"{output_dir}/comparison")


def tune_settings(
    vectors: DataFrame,
    output_dir: str,
    *,
    width: int,
    settings: Mapping[str, Sequence[float]] = SETTINGS,
    folds: int = FOLDS,
    shard_rows: int = SHARD_ROWS,
) -> DataFrame:
    """Cross-validate hyperparameters on stored vectors, and save the results as ``comparison``.

    Rows that are not ham or spam, or whose vector is not ``width`` finite numbers, are excluded.
    """
    results = cross_validate(
        filter_valid_examples(vectors, width), width, settings, folds, shard_rows
    )
    return publish(results.coalesce(1), f"{output_dir}/comparison")


def tune_cluster_count(
    vectors: DataFrame,
    output_dir: str,
    *,
    axes: np.ndarray,
    counts: Sequence[int] = K_VALUES,
) -> DataFrame:
    """Train and evaluate k-means for each k on stored vectors projected onto two ``axes``.

    The models and axes are saved as ``centres``, and per-cluster metrics as ``comparison``.
    Every finite vector with the same dimension as the axes is used, regardless of its label.
    """
    spark = vectors.sparkSession
    features = StoredVectors(axes.shape[1])
    valid_df = vectors.filter(is_finite_vector("feature", features.width))
    points = features.project(valid_df, axes).selectExpr(
        "bigint(batch_no) AS batch", "row_id", "projection AS feature", "label"
    )
    with staged_batches(points) as batches:
        models = train_kmeans_per_k(batches, counts)
        metrics_df = create_local_df(
            spark, evaluate_clusters(batches.all_rows(), models), RATINGS_SCHEMA
        )
    centres = [
        row | {"k": len(model.counts), "axes": axes.tolist()}
        for model in models
        for row in model.as_rows()
    ]
    publish(
        create_local_df(spark, centres, CENTRES_SCHEMA).coalesce(1),
        f"{output_dir}/centres",
    )
    comparison = metrics_df.withColumns(unpack_2d_vector("centre")).select(
        "k", "cluster", "x1", "x2", "n", "ham", "spam", "dist2_sum", "silhouette"
    )
    return publish(comparison.coalesce(1), f"{output_dir}/comparison")


def save_test_results(scored_df: DataFrame, output_dir: str) -> DataFrame:
    """Save scored test rows as ``predictions``, and confusion counts and metrics as ``metrics``."""
    predicted_df = scored_df.withColumn("prediction", score_to_label())
    published_df = publish(predicted_df, f"{output_dir}/predictions")
    publish(summarize_scores(published_df), f"{output_dir}/metrics")
    return published_df
