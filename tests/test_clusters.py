"""Tests for PCA and k-means clustering."""

import numpy as np
import pytest

from postsieve.models.catalog import Catalog
from postsieve.models.folder import ModelFolder
from postsieve.operators import kmeans
from postsieve.operators.features import StoredVectors
from postsieve.operators.projection import principal_axes
from postsieve.operators.training import ClusterLearner
from postsieve.plans import clusters, vectors
from tests import plain
from tests.compare import assert_same_rows, collect_rows

with_nonempty_datasets = pytest.mark.parametrize(
    "data_dir", ["small_dir", "awkward_dir"], indirect=True
)


@pytest.fixture
def points(spark):
    def make_points_df(*batches):
        rows = [
            (i, [float(x) for x in point])
            for i, batch in enumerate(batches)
            for point in batch
        ]
        return spark.createDataFrame(rows, "batch long, feature array<double>")

    return make_points_df


@pytest.fixture
def train(spark, tmp_path):
    def train_and_collect_versions(learner, df):
        versions_df = ModelFolder(spark, str(tmp_path)).train_on_table(
            learner, df, StoredVectors(2)
        )
        return versions_df.orderBy("batch", "cluster").collect()

    return train_and_collect_versions


@with_nonempty_datasets
def test_pca_axes_and_projections_match_svd(spark, data_dir):
    rows = sorted(
        plain.read_stored_vectors(data_dir, labelled=False),
        key=lambda row: row["row_id"],
    )
    axes, explained = plain.principal_axes(plain.columns_to_array(rows, "feature"))
    fitted = collect_rows(
        vectors.fit_principal_axes(spark, data_dir).orderBy("axis", "position")
    )
    np.testing.assert_allclose(
        plain.columns_to_array(fitted, "loading"), axes.ravel(), atol=1e-9
    )
    np.testing.assert_allclose(
        plain.columns_to_array(fitted, "explained"), explained.repeat(32)
    )

    projected = collect_rows(
        vectors.project_features(spark, data_dir).orderBy("row_id")
    )
    expected = plain.columns_to_array(rows, "feature") @ axes.T
    np.testing.assert_allclose(
        plain.columns_to_array(projected, "x1", "x2"), expected, atol=1e-9
    )


@pytest.mark.parametrize("rows", [[], [(1, 2)], [(0, 0)] * 3, [(0.1, 1e9 / 7)] * 1001])
def test_pca_and_seeding_require_two_distinct_vectors(points, rows):
    assert principal_axes(points(rows), 2) is None
    assert kmeans.seed_with_first_points(points(rows), "batch") is None


def test_pca_detects_small_variance_with_large_mean(points):
    fitted = principal_axes(points([(1e6, 1e6)] * 999 + [(1e6, 1e6 - 0.001)]), 2)
    np.testing.assert_allclose(fitted.axes, [[0, 1], [1, 0]], atol=1e-6)


@pytest.mark.parametrize(
    "query",
    [
        vectors.fit_principal_axes,
        vectors.project_features,
        clusters.kmeans_batch_updates,
        clusters.kmeans_until_stable,
        clusters.resume_clusters_stream,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_dir, query):
    assert query(spark, empty_dir).collect() == []


def test_mini_batch_updates_match_hand_computed_values(points, train):
    learner = ClusterLearner(kmeans.Centres.at([[0, 0], [10, 10]]))
    versions = train(
        learner, points([(0, 1), (1, 0), (9, 10)], [(2, 2), (11, 10)], [(1, 1)])
    )
    assert [(v.centre, v.absorbed, v.score) for v in versions] == [
        ([0.5, 0.5], 2, -1),
        ([9, 10], 1, -1),
        ([1, 1], 3, -3),
        ([10, 10], 2, -3),
        ([1, 1], 4, 0),
        ([10, 10], 2, 0),
    ]
    assert [v.baseline for v in versions[2::2]] == pytest.approx([-72.5, 0])


def test_assignment_breaks_ties_by_lowest_cluster_index(points):
    assignment = kmeans.assign(points([(0, 3)]), np.array([[0.1, 0], [-0.1, 0]]))
    assert assignment.counts.tolist() == [1, 0]


def test_seeding_waits_for_two_distinct_points_without_dropping_rows(points, train):
    versions = train(ClusterLearner(), points([(9, 0), (9, 0)], [(0, 0), (12, 0)]))
    assert [(v.batch, v.centre, v.absorbed, v.rows_seen) for v in versions] == [
        (0, [9, 0], 2, 2),
        (1, [0, 0], 1, 4),
        (1, [10, 0], 3, 4),
    ]


@with_nonempty_datasets
def test_batch_updates_match_reference(spark, data_dir):
    rows = plain.read_stored_vectors(data_dir, labelled=False)
    first = rows[0]["feature"]
    centroids = np.array(
        [first, next(row["feature"] for row in rows if row["feature"] != first)]
    )
    counts, expected = np.zeros(2, int), []
    for batch_no, batch in plain.group_by_key(rows, "batch_no"):
        features = plain.columns_to_array(batch, "feature")
        plain.kmeans_step(features, centroids, counts)
        score = -plain.squared_distances(features, centroids).min(axis=1).sum()
        expected += [
            {
                "batch_no": batch_no,
                "cluster": i,
                "n": counts[i],
                "centre": [*centroid],
                "score": score,
            }
            for i, centroid in enumerate(centroids)
        ]
    assert_same_rows(clusters.kmeans_batch_updates(spark, data_dir), expected)


@with_nonempty_datasets
def test_resumed_centroids_match_reference(spark, data_dir):
    clusterer = Catalog(spark, data_dir).clusterer(128)
    centroids = clusterer.centres.positions
    counts = clusterer.centres.counts
    expected = []
    messages = plain.read_feed_vectors(data_dir, "train_lines", 128)
    for batch_start, batch in plain.group_by_key(messages, "batch_start"):
        plain.kmeans_step(
            plain.columns_to_array(batch, "feature") @ clusterer.axes.T,
            centroids,
            counts,
        )
        expected += [
            {
                "batch_start": batch_start,
                "cluster": i,
                "n": counts[i],
                "x1": x1,
                "x2": x2,
            }
            for i, (x1, x2) in enumerate(centroids)
        ]
    assert_same_rows(clusters.resume_clusters_stream(spark, data_dir), expected)


@with_nonempty_datasets
def test_kmeans_converges_to_stable_centroids(spark, data_dir):
    features = plain.columns_to_array(
        plain.read_stored_vectors(data_dir, labelled=False), "feature"
    )
    result = collect_rows(
        clusters.kmeans_until_stable(spark, data_dir).orderBy("cluster")
    )
    distances = plain.squared_distances(
        features, plain.columns_to_array(result, "centre")
    )
    assert [row["cluster"] for row in result] == [0, 1]
    for row in result:
        cluster_mask = distances.argmin(axis=1) == row["cluster"]
        assert (row["n"], row["total"]) == (cluster_mask.sum(), len(features))
        assert row["dist2_sum"] == pytest.approx(
            distances[cluster_mask, row["cluster"]].sum()
        )
        assert (
            np.linalg.norm(features[cluster_mask].mean(axis=0) - row["centre"]) <= 0.001
        )
