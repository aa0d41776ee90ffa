"""Tests for hyperparameter and cluster count tuning against naive reference implementations."""

import numpy as np
import pytest
from pyspark.sql.functions import col, pmod, xxhash64

from postsieve import jobs
from postsieve.models.catalog import Catalog
from postsieve.operators import batches, cross_validation
from postsieve.operators.cross_validation import SETTINGS, cross_validate
from postsieve.plans.experiments import cross_validate_settings
from postsieve.sources import tables
from postsieve.sources.versioned import read_published
from tests import plain
from tests.compare import assert_same_rows, collect_rows

POINTS_SCHEMA = "row_id bigint, batch_no int, feature array<float>, label double"


def train_one_epoch(
    algo: str,
    hyperparam: float,
    rows: list[dict],
    initial_state: np.ndarray,
    steps: float,
):
    w, b = initial_state[:-1], initial_state[-1]
    for t, row in enumerate(rows):
        x = np.array(row["feature"])
        y = 2 * row["label"] - 1
        margin = y * (w @ x + b)
        if algo == "svm":
            learning_rate = 1 / (hyperparam * (round(hyperparam**-0.75) + steps + t))
            w = w * (1 - hyperparam * learning_rate)
            step_size = learning_rate * (margin <= 1)
        elif algo == "perceptron":
            step_size = hyperparam * (margin <= 0)
        else:
            step_size = min(hyperparam, max(0, 1 - margin) / (x @ x)) if x.any() else 0
        w, b = w + step_size * y * x, b + step_size * y
    return np.append(w, b)


def mean_silhouette(
    distances: np.ndarray, assignments: np.ndarray, cluster: int
) -> float:
    member_dists = distances[assignments == cluster]
    other_clusters = set(assignments) - {cluster}
    if len(member_dists) < 2 or not other_clusters:
        return 0.0
    intra_dist = member_dists[:, assignments == cluster].sum(axis=1) / (
        len(member_dists) - 1
    )
    inter_dist = np.min(
        [
            member_dists[:, assignments == other].mean(axis=1)
            for other in other_clusters
        ],
        axis=0,
    )
    return np.mean((inter_dist - intra_dist) / np.maximum(intra_dist, inter_dist))


@pytest.mark.parametrize("query", ["cross_validate_settings"])
def test_cross_validation_scores_held_out_folds_and_selects_best_hyperparameter(
    spark, outcome, query, data_dir
):
    rows = plain.read_stored_vectors(data_dir, labelled=True)
    assert len(outcome.rows) == 45
    for model in outcome.rows:
        fold = [row for row in rows if row["row_id"] % 5 == model["fold"]]
        accuracy = (
            plain.accuracy(fold, model["weights"], model["intercept"]) if fold else 0
        )
        assert (model["n"], model["rows_seen"]) == (len(fold), len(rows) - len(fold))
        assert model["correct"] == round(accuracy * len(fold))
    for algo, models in plain.group_by_key(outcome.rows, "algo"):
        by_hyperparam = plain.group_by_key(models, "setting")
        correct = {
            value: plain.columns_to_array(group, "correct").sum()
            for value, group in by_hyperparam
        }
        assert tuple(correct) == SETTINGS[algo]
        assert all(
            m["chosen"] == (m["setting"] == max(correct, key=correct.get))
            for m in models
        )
    assert_same_rows(
        read_published(spark, f"{outcome.output_dir}/comparison"), outcome.rows
    )


@pytest.mark.parametrize("rows_per_task", [(20_000, 250_000), (10, 20)])
def test_models_match_reference_fitted_on_training_folds(
    spark, awkward_dir, monkeypatch, setting, rows_per_task
):
    monkeypatch.setattr(batches, "ROWS_PER_TASK", rows_per_task)
    monkeypatch.setattr(cross_validation, "BLOCK_SHARDS", 3)
    setting("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    examples_df = tables.read_labelled_vectors(spark, awkward_dir)
    examples_df = examples_df.withColumn("row_id", col("row_id") - 100)
    folds_df = examples_df.withColumns(
        {"place": xxhash64("row_id"), "fold": pmod("row_id", 5)}
    )
    shards_by_batch = []
    for _, batch in plain.group_by_key(
        collect_rows(folds_df.orderBy("place")), "batch_no"
    ):
        for _, fold in plain.group_by_key(batch, "fold"):
            for row in fold:
                row["shard"] = row["fold"], row["place"] % -(-len(fold) // 4)
        shards_by_batch.append(
            (np.bincount(plain.columns_to_array(batch, "fold"), minlength=5), batch)
        )

    for model in collect_rows(cross_validate(examples_df, 32, shard_rows=4)):
        state, steps, trial = np.zeros(33), 0.0, (model["algo"], model["setting"])
        for fold_sizes, batch in shards_by_batch:
            if train_rows := [row for row in batch if row["fold"] != model["fold"]]:
                shards = [shard for _, shard in plain.group_by_key(train_rows, "shard")]
                weighted_states = [
                    len(shard) * train_one_epoch(*trial, shard, state, steps)
                    for shard in shards
                ]
                state = sum(weighted_states) / len(train_rows)
                steps += (
                    len(train_rows)
                    / np.ceil(np.delete(fold_sizes, model["fold"]) / 4).sum()
                )
        assert [*model["weights"], model["intercept"]] == pytest.approx(state, abs=1e-9)


def test_selected_hyperparameters_are_accurate_and_models_are_distinct(
    spark, large_dir
):
    models = collect_rows(cross_validate_settings(spark, large_dir))
    assert len({tuple(model["weights"]) for model in models}) == 45
    for _, best_models in plain.group_by_key(
        [model for model in models if model["chosen"]], "algo"
    ):
        correct, n = plain.columns_to_array(best_models, "correct", "n").sum(axis=0)
        assert correct / n >= 0.85


@pytest.mark.parametrize(
    "options",
    [
        {"folds": 1},
        {"settings": {}},
        {"settings": {"svm": [0]}},
        {"settings": {"forest": [1]}},
    ],
)
def test_cross_validation_rejects_invalid_options(spark, awkward_dir, options):
    with pytest.raises(ValueError):
        cross_validate(tables.read_labelled_vectors(spark, awkward_dir), 32, **options)


@pytest.mark.parametrize("query", ["compare_cluster_counts"])
def test_cluster_tuning_matches_reference_kmeans_and_silhouette(
    spark, outcome, query, data_dir
):
    rows = plain.read_stored_vectors(data_dir, labelled=False)
    axes = Catalog(spark, data_dir).clusterer(32).axes
    points = np.array([axes @ row["feature"] for row in rows]).reshape(-1, 2)
    batch_nos = plain.columns_to_array(rows, "batch_no")
    labels = plain.columns_to_array(rows, "label")
    pairwise_dist2 = np.square(points[:, None] - points).sum(axis=2)
    seeds = list(dict.fromkeys(map(tuple, points)))
    expected = []
    for k in range(2, min(12, len(seeds)) + 1):
        centres, counts = np.array(seeds[:k]), np.zeros(k)
        for batch_no in np.unique(batch_nos):
            plain.kmeans_step(points[batch_nos == batch_no], centres, counts)
        dist2 = plain.squared_distances(points, centres)
        for cluster, (x1, x2) in enumerate(centres):
            in_cluster = dist2.argmin(axis=1) == cluster
            expected.append(
                {"k": k, "cluster": cluster, "x1": x1, "x2": x2, "n": in_cluster.sum()}
                | {
                    "ham": np.sum(labels[in_cluster] == 0),
                    "spam": np.sum(labels[in_cluster] == 1),
                }
                | {"dist2_sum": dist2[in_cluster, cluster].sum()}
                | {
                    "silhouette": mean_silhouette(
                        pairwise_dist2, dist2.argmin(axis=1), cluster
                    )
                }
            )
    assert_same_rows(outcome.rows, expected)
    saved_centres = collect_rows(
        read_published(spark, f"{outcome.output_dir}/centres").orderBy("k", "cluster")
    )
    for centre, expected_row in zip(saved_centres, expected, strict=True):
        assert centre["centre"] == pytest.approx(
            [expected_row["x1"], expected_row["x2"]]
        )
        assert centre["axes"] == axes.tolist()


def test_duplicates_are_counted_but_seeded_once_and_oversized_k_is_skipped(
    spark, tmp_path
):
    x_coords = [0.0] * 20 + [-0.0, 4.0, 4.0, 5.0]
    rows = [(row_id, 1, [x, 0.0], None) for row_id, x in enumerate(x_coords)]
    points_df = spark.createDataFrame(rows, POINTS_SCHEMA)
    metrics_df = jobs.tune_cluster_count(
        points_df, str(tmp_path), axes=np.eye(2), counts=[4, 1, 3]
    )
    actual = (
        metrics_df.orderBy("k", "cluster")
        .select("k", "n", "ham", "silhouette")
        .collect()
    )
    assert actual == [(1, 24, 0, 0.0), (3, 21, 0, 1.0), (3, 2, 0, 1.0), (3, 1, 0, 0.0)]
