"""Check reports against hand-computed values on tiny tables of synthetic mail.

"cash" has the vector (1, 0, ...) and "lunch" (-1, 0, ...), so each message reduces to a scalar x.
The latest SVM predicts spam for x > 0, the perceptron for x > 0.6 and the PA-I model for x < 0.
An older SVM never predicts spam.
"""

import pytest

from postsieve.plans.registry import QUERIES
from tests import samples
from tests.samples import make_line

WIDTHS = (32, 64, 128)


def vector(*leading: float, dim: int = 32) -> list[float]:
    return [*leading, *[0.0] * (dim - len(leading))]


def make_saved_model_rows(dim: int) -> list[tuple]:
    return [
        (dim + 0, dim, True, "svm", 10, vector(dim=dim), 0.0),
        (dim + 1, dim, True, "svm", 20, vector(2, dim=dim), 0.0),
        (dim + 2, dim, True, "perceptron", 20, vector(1, dim=dim), -0.6),
        (dim + 3, dim, True, "passive_aggressive", 20, vector(-1, dim=dim), 0.0),
        (dim + 4, dim, False, "svm", 30, [9.0], 0.0),
    ]


CENTRES = [{"n": 1, "x1": -1.0, "x2": 0.0}, {"n": 1, "x1": 1.0, "x2": 0.0}]
TABLES = {
    "mail": [
        (1, 1, "offer", "cash cash CASH", "spam"),  # x = 1
        (2, 1, "offer", "the cash odd", "spam"),  # x = 1/2
        (3, 1, None, "lunch", "ham"),  # x = -1
        (4, 2, "", "cash odd odd odd", "ham"),  # x = 1/4
        (5, 2, "notes", "odd", "ham"),  # x = 0
        (6, 2, "notes", "the", "Spam"),
        (7, 2, "notes", None, "spam"),
    ],
    "test_lines": [
        make_line(2, 3, ("cash odd", "ham"), ("cash odd", "spam")),
        make_line(1, 0, ("cash", "spam"), ("lunch", "ham"), ("odd", "spam")),
    ],
    "feature_rows": [
        (1, 1, 1, vector(1, 0.5), 1.0),
        (2, 1, 1, vector(0.25), 0.0),
        (3, 1, 1, vector(0.25), 1.0),
        (4, 2, 2, vector(-0.25), 0.0),
        (5, 2, 2, vector(0), None),
        (6, 2, 2, [1.0], 1.0),
    ],
    "stop_words": [("the",)],
    "word_vectors": [
        (word, *(vector(x, dim=dim) for dim in WIDTHS))
        for word, x in (("cash", 1), ("lunch", -1))
    ],
    "linear_models": [row for dim in WIDTHS for row in make_saved_model_rows(dim)],
    "cluster_models": [(1, 32, True, vector(1), vector(0, 1), CENTRES)],
}

EXPECTED = {
    "index_labels": [
        *[(1, "spam", 1), (2, "spam", 1), (3, "ham", 0), (4, "ham", 0), (5, "ham", 0)],
        (6, "Spam", 2),
    ],
    "index_labels_per_batch": [
        (1, "ham", 1, 1, 0, True),
        (1, "spam", 2, 0, 1, True),
        (2, "Spam", 1, 1, 2, True),
        (2, "ham", 2, 0, 0, False),
    ],
    "baseline_metrics": [
        ("always_ham", 3, 0, 2, 0, 3 / 5, 0, 0, 0, True),
        ("always_spam", 0, 3, 0, 2, 2 / 5, 2 / 5, 1, 4 / 7, False),
    ],
    "embedding_vocabulary": [("cash", 5, True), ("odd", 5, False)],
    "vector_coverage_by_batch": [(1, 3, 6, 5, 5 / 6, 0), (2, 3, 5, 1, 1 / 5, 2)],
    "word_influence": [("cash", 5, 2, 2 * (1 + 1 / 2 + 1 / 4)), ("lunch", 1, -2, -2)],
    "errors_by_subject": [("", 2, 1, 0, 3), ("offer", 2, 0, 2, 1)],
    "compare_saved_models": [
        row
        for dim in WIDTHS
        for row in [
            ("svm", dim, dim + 1, 2, 1, 0, 2, 4 / 5, 2 / 3, 1, 4 / 5, 1),
            ("perceptron", dim, dim + 2, 3, 0, 1, 1, 4 / 5, 1, 1 / 2, 2 / 3, 4),
            ("passive_aggressive", dim, dim + 3, 2, 1, 2, 0, 2 / 5, 0, 0, 0, 7),
        ]
    ],
    "learning_curve": [
        row
        for dim in WIDTHS
        for row in [
            (dim + 0, "svm", dim, 10, 2 / 5, 0, None),
            (dim + 1, "svm", dim, 20, 3 / 5, 2 / 3, 1),
            (dim + 2, "perceptron", dim, 20, 3 / 5, 1 / 2, None),
            (dim + 3, "passive_aggressive", dim, 20, 1 / 5, 0, None),
        ]
    ],
    "classifier_agreement": [
        (0, 0, 1, 0, 1, 0),
        (1, 0, 0, 0, 1, 1),
        (1, 1, 0, 1, 0, 1),
    ],
    "running_metrics_stream": [
        (3, 2 / 3, 1, 0, 1, 1, 2 / 3, 1, 1 / 2, 2 / 3),
        (2, 1 / 2, 1, 1, 1, 2, 3 / 5, 2 / 3, 2 / 3, 2 / 3),
    ],
    "cluster_score_by_batch": [(1, 3, -22 / 16, -22 / 48), (2, 2, -25 / 16, -25 / 32)],
    "cluster_label_table": [(0, 1, 0, 1, "ham", 1), (1, 1, 2, 0, "spam", 2 / 3)],
    "cluster_density_grid": [
        (-3, 0, 0, 1, 1, 0),
        (0, 0, 0, 1, 0, 0),
        (2, 0, 1, 2, 1, 1),
        (10, 5, 1, 1, 0, 1),
    ],
}


@pytest.fixture(scope="module")
def tiny_dir(tmp_path_factory) -> str:
    return samples.write_tables(tmp_path_factory.mktemp("tiny"), TABLES)


@pytest.mark.parametrize("name", EXPECTED)
def test_report_matches_hand_computed_values(spark, tiny_dir, name):
    rows = sorted(
        map(tuple, QUERIES[name](spark, tiny_dir).drop("batch_start").collect())
    )
    assert rows == [pytest.approx(row) for row in sorted(EXPECTED[name])]
