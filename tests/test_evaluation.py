"""Tests for metrics, the confusion matrix report, threshold sweeps and approximate queries."""

import numpy as np
import pytest
from pyspark.sql.functions import col

from postsieve.functions.metrics import CONFUSION_SCHEMA, METRICS, format_percent
from postsieve.operators import evaluation, sketches
from postsieve.plans import corpus, terms
from postsieve.plans.common_sql import LABELLED_MAIL
from postsieve.plans.evaluation import approx_ranking_quality
from postsieve.plans.evaluation_sql import AREA_UNDER_ROC_CURVE
from postsieve.plans.terms_sql import DISTINCT_TERMS_BY_SCOPE, TERM_COUNTS_BY_CLASS
from tests import plain
from tests.compare import collect_rows, run_sql

SCORED_SCHEMA = "model int, label double, score double"


@pytest.mark.parametrize(
    ("cells", "expected"),
    [
        ((655, 916, 144, 1285), (0.646667, 0.583826, 0.899230, 0.707989)),
        ((655, 916, 130, 1299), (0.651333, 0.586456, 0.909027, 0.712953)),
        ((297, 1274, 117, 1312), (0.536333, 0.507347, 0.918125, 0.653549)),
        ((5, 0, 0, 0), (1, 0, 0, 0)),
        ((0, 0, 0, 0), (0, 0, 0, 0)),
    ],
)
def test_metrics_for_known_confusion_matrices(spark, cells, expected):
    cell_rows = [(0, 0.0, 0.0), (0, 0.0, 1.0), (0, 1.0, -1.0), (0, 1.0, 0.1)]
    rows = [
        row for row, count in zip(cell_rows, cells, strict=True) for _ in range(count)
    ]
    summary = evaluation.summarize_scores(
        spark.createDataFrame(rows, SCORED_SCHEMA)
    ).first()
    assert summary[:4] == cells
    assert [summary[name] for name in METRICS] == pytest.approx(expected, abs=1e-6)


def test_confusion_report_labels_and_formats_each_cell(spark):
    report_df = evaluation.unpivot_confusion_matrix(
        spark.createDataFrame([(655, 916, 144, 1285)], CONFUSION_SCHEMA)
    )
    assert report_df.select("cell", "n", "percent").collect() == [
        ("True Neg", 655, "21.83%"),
        ("False Pos", 916, "30.53%"),
        ("False Neg", 144, "4.80%"),
        ("True Pos", 1285, "42.83%"),
    ]


def test_format_percent_rounds_half_to_even(spark):
    df = spark.createDataFrame(
        [(1, 32), (3, 32), (1, 800), (7, 7), (0, 0)], "n long, of long"
    )
    formatted = [row[0] for row in df.select(format_percent("n", "of")).collect()]
    assert formatted == ["3.12%", "9.38%", "0.12%", "100.00%", "0.00%"]


def test_score_equal_to_threshold_is_classified_as_ham(spark):
    scores = [-1e300, -0.5, -0.25, 0.0, 1e-300, 0.25, 0.5, 1e300]
    scored_df = spark.createDataFrame(
        [(0, 1.0, score) for score in scores], SCORED_SCHEMA
    )
    result = evaluation.sweep_thresholds(scored_df, 1, reach=2, per_unit=4).collect()
    assert {row.threshold: row.tp for row in result} == {
        -0.5: 6,
        -0.25: 5,
        0: 4,
        0.25: 2,
        0.5: 1,
    }


def test_auc_estimate_handles_many_ties_and_narrow_score_range(spark):
    rng = np.random.default_rng(0)
    labels = (rng.random(9000) < 0.3).astype(float)
    base_scores = rng.normal(size=9000) + labels
    variants = [
        base_scores,
        np.where(np.arange(9000) % 3, base_scores, 0.2),
        7 + base_scores * 1e-12,
        0 * base_scores,
    ]
    rows = [
        (model, float(label), float(score))
        for model, scores in enumerate(variants)
        for label, score in zip(labels, scores, strict=True)
    ]
    scored_df = spark.createDataFrame(
        [*rows, (8, 0.0, 1.0), (9, 1.0, 1.0)], SCORED_SCHEMA
    )
    auc_by_model = {
        row.model: row.auc for row in evaluation.estimate_auc(scored_df).collect()
    }
    expected = {
        model: plain.auc(labels, scores) for model, scores in enumerate(variants)
    }
    assert auc_by_model == pytest.approx(expected | {8: None, 9: None}, abs=0.001)


def test_approx_ranking_quality_is_close_to_exact_auc(spark, data_dir):
    actual = {
        row.pop("algo"): row
        for row in collect_rows(approx_ranking_quality(spark, data_dir))
    }
    exact = {row.pop("algo"): row for row in run_sql(data_dir, AREA_UNDER_ROC_CURVE)}
    assert actual == {
        algo: pytest.approx(row, abs=0.001) for algo, row in exact.items()
    }


def test_approx_vocabulary_size_is_close_to_exact_count(spark, data_dir):
    actual = {
        row["scope"]: row
        for row in collect_rows(terms.approx_vocabulary_size(spark, data_dir))
    }
    exact = {row["scope"]: row for row in run_sql(data_dir, DISTINCT_TERMS_BY_SCOPE)}
    for row in exact.values():
        row["distinct_terms"] = pytest.approx(row["distinct_terms"], rel=0.03, abs=1)
    assert actual == exact


def test_approx_length_quantiles_are_within_rank_error(spark, data_dir):
    sql = f"WITH {LABELLED_MAIL} SELECT class, length(text) AS n FROM messages"
    rows_by_class = dict(plain.group_by_key(run_sql(data_dir, sql), "class"))
    quantiles = collect_rows(corpus.approx_length_quantiles(spark, data_dir))
    assert len(quantiles) == 6 * len(rows_by_class)
    for row in quantiles:
        lengths = plain.columns_to_array(rows_by_class[row["class"]], "n")
        ranks = 1 + np.flatnonzero(np.sort(lengths) == row["length"])
        assert row["n"] == len(lengths)
        assert (
            np.abs(ranks - row["n"] * row["percent"] / 100).min() <= 1 + row["n"] / 1000
        )


def test_approx_frequent_terms_are_within_error_bounds(spark, data_dir):
    result = terms.approx_frequent_terms_stream(spark, data_dir).collect()
    reported = {(row["class"], row.term): row for row in result}
    for exact in run_sql(data_dir, TERM_COUNTS_BY_CLASS):
        row, max_error = (
            reported.pop((exact["class"], exact["term"]), None),
            exact["total"] / 1000,
        )
        if row is None:
            assert exact["n"] < 3 * max_error
        else:
            assert row.total == exact["total"]
            assert (
                max(2 * max_error, exact["n"] - max_error) <= row.estimate <= exact["n"]
            )
    assert not reported


def test_term_sketch_size_stays_bounded_as_vocabulary_grows(spark):
    summary_df = spark.createDataFrame([], sketches.SUMMARY_SCHEMA)
    for step in range(4):
        rare_terms = [("spam", f"junk{step}-{i}", 1 + i % 3) for i in range(60)]
        counts_df = spark.createDataFrame(
            [("spam", "cash", 60), *rare_terms], summary_df.schema
        )
        merged_rows = sketches.merge_frequent_terms(
            summary_df, counts_df, places=10
        ).collect()
        summary_df = spark.createDataFrame(merged_rows, summary_df.schema)
        assert summary_df.filter(col("term").isNotNull()).count() < 10
    [cash_row] = sketches.frequent_terms(summary_df, 0.2).collect()
    assert (cash_row.term, cash_row.total) == ("cash", 720)
    assert 240 - 720 / 10 <= cash_row.estimate <= 240
