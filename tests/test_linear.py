"""Tests for the three online linear classifiers and the SVM trained to convergence."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, expr, xxhash64

from postsieve.models.catalog import Catalog
from postsieve.operators.linear import (
    ALGOS,
    LinearModel,
    shard_and_update_models,
    svm_learning_rate,
    update_models,
)
from postsieve.operators.svm import fit_svm
from postsieve.plans import learning
from tests import plain
from tests.compare import assert_same_rows, collect_rows

EXAMPLES_SCHEMA = "shard long, place long, feature array<double>, label double"
FOUR_ROWS = [
    ([1.0, 0.0], 1.0),
    ([0.0, 1.0], 0.0),
    ([1.0, 1.0], 1.0),
    ([-1.0, 2.0], 0.0),
]
MODEL_COLUMNS = ("batch_no", "rows_seen", "weights", "intercept")


def objective(rows: list[dict], weights, intercept: float) -> float:
    signs = 2 * plain.columns_to_array(rows, "label") - 1
    weights = np.array(weights)
    margins = signs * (plain.columns_to_array(rows, "feature") @ weights + intercept)
    return np.maximum(0, 1 - margins).mean() + 0.00005 * weights @ weights


@pytest.mark.parametrize(
    ("algo", "shards", "expected"),
    [
        ("svm", 1, [19.940179, 0, 9.990030]),
        ("perceptron", 1, [2, 0, 1]),
        ("passive_aggressive", 1, [1.5, -0.5, 0.5]),
        ("perceptron", 2, [0.5, -0.5, 0]),
    ],
)
def test_updates_match_hand_computed_values(spark, algo, shards, expected):
    rows = [(i % shards, i, *example) for i, example in enumerate(FOUR_ROWS)]
    examples_df = spark.createDataFrame(rows[::-1], EXAMPLES_SCHEMA)
    [model] = update_models([LinearModel.untrained(algo, 2)], examples_df, tasks=1)
    assert [*model.weights, model.intercept] == pytest.approx(expected, abs=1e-6)
    assert model.rows_seen == 4


@pytest.mark.parametrize("tasks", [1, 7])
@pytest.mark.parametrize("sparse", [False, True])
def test_shard_can_span_multiple_arrow_batches(spark, setting, tasks, sparse):
    setting("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(300, 6)) * (rng.random((300, 6)) < 0.4)
    rows = [
        {
            "shard": max(0, i % 9 - 2),
            "place": i,
            "feature": x.tolist(),
            "label": float(x.sum() > 0),
        }
        for i, x in enumerate(vectors)
    ]
    examples_df = spark.createDataFrame(rows, EXAMPLES_SCHEMA)
    if sparse:
        sparse_vectors = [
            {"indices": x.nonzero()[0].tolist(), "feature": x[x != 0].tolist()}
            for x in vectors
        ]
        sparse_rows = [
            row | vector for row, vector in zip(rows, sparse_vectors, strict=True)
        ]
        examples_df = spark.createDataFrame(
            sparse_rows, f"{EXAMPLES_SCHEMA}, indices array<int>"
        )

    initial_models = [
        LinearModel(algo, np.ones(6), 0.5, rows_seen=10) for algo in ALGOS
    ]
    for model in update_models(initial_models, examples_df, tasks):
        shards = [shard for _, shard in plain.group_by_key(rows, "shard")]
        weighted_sum = sum(
            len(s) * plain.train_one_epoch(model.algo, s, np.ones(6), 0.5, 10)
            for s in shards
        )
        np.testing.assert_allclose(
            [*model.weights, model.intercept], weighted_sum / 300
        )


def make_alternating_examples(spark, n: int, spam_feature_value: float):
    is_spam = col("id") % 2
    return spark.range(n).select(
        xxhash64("id").alias("place"),
        array((2 * is_spam - 1) * spam_feature_value).alias("feature"),
        is_spam.cast("double").alias("label"),
    )


def test_svm_adapts_to_large_batch_after_training_on_many_rows(spark):
    n = 200_000
    untrained = LinearModel.untrained("svm", 1)
    [stale_model] = shard_and_update_models(
        [untrained], make_alternating_examples(spark, n, -0.01), n, tasks=8
    )
    [model] = shard_and_update_models(
        [stale_model], make_alternating_examples(spark, n, 0.02), n, tasks=8
    )
    assert stale_model.weights[0] < -5 and model.weights[0] > 0
    assert model.rows_seen == 2 * n


def test_svm_learning_rate_decays_monotonically_across_batch_sizes(spark):
    def measure_learning_rate(model: LinearModel) -> float:
        misclassified_df = spark.createDataFrame([(0, 0, [-1e6], 1.0)], EXAMPLES_SCHEMA)
        return (
            shard_and_update_models([model], misclassified_df, 1, tasks=1)[0].intercept
            - model.intercept
        )

    models = [LinearModel.untrained("svm", 1)]
    for n in (50, 20_000, 50):
        models += shard_and_update_models(
            models[-1:], make_alternating_examples(spark, n, 1.0), n, 2, 100
        )
    assert [model.steps for model in models] == [0, 50, 150, 200]
    assert list(map(measure_learning_rate, models)) == pytest.approx(
        [svm_learning_rate(t) for t in (1, 51, 151, 201)]
    )
    assert (
        svm_learning_rate(1)
        > svm_learning_rate(51)
        > svm_learning_rate(151)
        > svm_learning_rate(201)
    )


@pytest.mark.parametrize("sparse", [False, True])
def test_vectorized_updates_handle_uneven_shards(spark, sparse):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(400, 6)) * (rng.random((400, 6)) < 0.4)
    rows = [
        {
            "shard": int(rng.geometric(0.05)),
            "place": i,
            "feature": x.tolist(),
            "label": i % 2.0,
        }
        for i, x in enumerate(vectors)
    ]
    examples_df = spark.createDataFrame(rows, EXAMPLES_SCHEMA)
    if sparse:
        indices = expr("filter(sequence(0, 5), i -> feature[i] != 0)")
        values = F.filter("feature", lambda value: value != 0)
        examples_df = examples_df.withColumns({"indices": indices, "feature": values})

    initial_models = [
        LinearModel(algo, np.ones(6), 0.5, rows_seen=10) for algo in ALGOS
    ]
    for model in update_models(initial_models, examples_df, tasks=1):
        shards = [shard for _, shard in plain.group_by_key(rows, "shard")]
        weighted_sum = sum(
            len(s) * plain.train_one_epoch(model.algo, s, np.ones(6), 0.5, 10)
            for s in shards
        )
        np.testing.assert_allclose(
            [*model.weights, model.intercept], weighted_sum / 400
        )


@pytest.mark.parametrize("shards", [1, 4])
def test_ties_and_zero_vectors_match_reference_across_shard_counts(spark, shards):
    examples = [([0.1, 0.7], 1.0), ([0.1, 0.7], 0.0), ([0.0, 0.0], 1.0), *FOUR_ROWS]
    shard = [
        {"place": i, "feature": x, "label": y} for i, (x, y) in enumerate(examples)
    ]
    rows = [row | {"shard": shard_id} for shard_id in range(shards) for row in shard]
    initial_models = [LinearModel.untrained(algo, 2) for algo in ALGOS]
    for model in update_models(
        initial_models, spark.createDataFrame(rows, EXAMPLES_SCHEMA), tasks=1
    ):
        expected = plain.train_one_epoch(model.algo, shard, np.zeros(2), 0.0, 0)
        np.testing.assert_allclose(
            [*model.weights, model.intercept], expected, atol=1e-12
        )


def test_empty_batch_leaves_model_unchanged(spark):
    model = LinearModel("svm", np.ones(2), 1.0, rows_seen=3)
    assert update_models(
        [model], spark.createDataFrame([], EXAMPLES_SCHEMA), tasks=2
    ) == [model]


def test_unknown_algorithm_raises():
    with pytest.raises(ValueError, match="Unknown learner"):
        LinearModel.untrained("forest", 2)


@pytest.mark.parametrize("algo", ALGOS)
def test_batch_updates_match_reference(spark, data_dir, algo):
    expected = plain.train_linear_versions(
        algo, plain.read_stored_vectors(data_dir, labelled=True)
    )
    actual_df = getattr(learning, f"{algo}_batch_updates")(spark, data_dir)
    assert_same_rows(actual_df, plain.only(expected, *MODEL_COLUMNS))


def test_accuracy_before_and_after_update_matches_reference(spark, data_dir):
    expected = plain.train_linear_versions(
        "perceptron", plain.read_stored_vectors(data_dir, labelled=True)
    )
    actual_df = learning.batch_accuracy_before_after(spark, data_dir)
    assert_same_rows(
        actual_df,
        plain.only(expected, "batch_no", "n", "accuracy_before", "accuracy_after"),
    )


def test_perceptron_resumed_from_saved_model_matches_reference(spark, data_dir):
    [saved_model] = Catalog(spark, data_dir).recent_models("perceptron", 32, count=1)
    rows = plain.read_stored_vectors(data_dir, labelled=True)
    expected = plain.train_linear_versions("perceptron", rows, saved_model.as_row())
    actual_df = learning.restart_perceptron_stream(spark, data_dir)
    assert_same_rows(actual_df, plain.only(expected, *MODEL_COLUMNS))


def test_table_rerun_excludes_versions_from_previous_run(spark, awkward_dir, tmp_path):
    first_run_df = learning.perceptron_batch_updates(spark, awkward_dir, str(tmp_path))
    assert_same_rows(
        learning.perceptron_batch_updates(spark, awkward_dir, str(tmp_path)),
        first_run_df,
    )


@pytest.mark.parametrize("data_dir", ["small_dir", "awkward_dir"], indirect=True)
def test_converged_svm_is_close_to_exact_solver(spark, data_dir):
    rows = plain.read_stored_vectors(data_dir, labelled=True)
    [fit] = collect_rows(learning.svm_until_converged(spark, data_dir))
    assert fit["n"] == len(rows)
    assert fit["objective"] == pytest.approx(
        objective(rows, fit["weights"], fit["intercept"])
    )
    assert fit["accuracy"] == pytest.approx(
        plain.accuracy(rows, fit["weights"], fit["intercept"])
    )
    *weights, intercept = plain.fit_optimal_svm(rows)
    assert -1e-5 <= fit["objective"] - objective(rows, weights, intercept) <= 0.005


@pytest.mark.parametrize("scale", [0.001, 1.0, 1000.0])
def test_fit_svm_converges_to_known_optimum(spark, scale):
    rows = [([5 * scale], 1.0), ([3 * scale], 0.0)]
    fit = fit_svm(spark.createDataFrame(rows, "feature array<double>, label double"), 1)
    optimal_weight = min(1 / scale, scale / 0.0001)
    min_objective = 1 - optimal_weight * scale + 0.00005 * optimal_weight**2
    assert min_objective - 1e-12 <= fit.objective <= min_objective + 0.005


def test_fit_svm_requires_both_classes(spark, empty_dir):
    spam_only_df = spark.createDataFrame(
        [([1.0], 1.0)] * 3, "feature array<double>, label double"
    )
    assert fit_svm(spam_only_df, 1) is None
    assert learning.svm_until_converged(spark, empty_dir).count() == 0
