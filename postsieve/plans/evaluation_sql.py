"""DuckDB reference SQL for the queries in :mod:`postsieve.plans.evaluation`."""

from postsieve.plans.common_sql import (
    LABELLED_MAIL,
    LABELLED_VECTORS,
    METRICS,
    cells,
    embedding_ctes,
    labelled_records_cte,
    scoring_ctes,
)

_TEST_FEED = labelled_records_cte("test_lines")
_WIDTHS = (32, 64, 128)
_RESULTS = f"""
SELECT models.algo, dim, save_id, rows_seen, count(score) AS n, {cells()}
FROM models LEFT JOIN scored USING (save_id) GROUP BY models.algo, dim, save_id, rows_seen"""


def _build_results_sql(
    messages_cte: str, dim: int, algo: str | None = None, versions: int | None = 1
) -> str:
    return f"(WITH {messages_cte}, {embedding_ctes(dim)}, {scoring_ctes(dim, algo, versions)} {_RESULTS})"


def _build_overall_metrics_sql(algo: str, dim: int) -> str:
    return f"SELECT save_id, n, tn, fp, fn, tp, {METRICS} FROM {_build_results_sql(_TEST_FEED, dim, algo)}"


EVALUATE_SVM_STREAM = _build_overall_metrics_sql("svm", 128)
EVALUATE_PERCEPTRON_STREAM = _build_overall_metrics_sql("perceptron", 32)
EVALUATE_PASSIVE_AGGRESSIVE_STREAM = _build_overall_metrics_sql(
    "passive_aggressive", 32
)

RUNNING_METRICS_STREAM = f"""
WITH {_TEST_FEED}, {embedding_ctes(64)}, {scoring_ctes(64, "svm")},
seconds AS (SELECT batch_start, count(*) AS n, {cells()} FROM scored GROUP BY batch_start),
so_far AS (
    SELECT batch_start, n, (tn + tp) / n AS batch_accuracy,
        (sum(tn) OVER earlier)::BIGINT AS tn, (sum(fp) OVER earlier)::BIGINT AS fp,
        (sum(fn) OVER earlier)::BIGINT AS fn, (sum(tp) OVER earlier)::BIGINT AS tp
    FROM seconds WINDOW earlier AS (ORDER BY batch_start)
)
SELECT *, {METRICS} FROM so_far
"""

UPSERT_EVALUATIONS_STREAM = f"""
WITH {LABELLED_VECTORS}, {scoring_ctes(32)}
SELECT algo, batch_no, save_id, {cells()} FROM scored GROUP BY algo, batch_no, save_id
"""

CONFUSION_REPORT = f"""
WITH results AS (
    SELECT * FROM {_build_results_sql(_TEST_FEED, 128, "svm")}
    UNION ALL
    SELECT * FROM {_build_results_sql(_TEST_FEED, 32)} WHERE algo <> 'svm'
),
listed AS (
    SELECT algo, unnest(['True Neg', 'False Pos', 'False Neg', 'True Pos']) AS cell,
        unnest([tn, fp, fn, tp]) AS n, greatest(results.n, 1) AS total
    FROM results
)
SELECT algo, cell, n, n / total AS share,
    printf('%.2f%%', round_even(10000 * n / total, 0) / 100) AS "percent"
FROM listed
"""

COMPARE_SAVED_MODELS = f"""
SELECT algo, dim, save_id, tn, fp, fn, tp, {METRICS}, (rank() OVER (ORDER BY f1 DESC))::INT AS place
FROM ({" UNION ALL ".join(_build_results_sql(LABELLED_MAIL, dim) for dim in _WIDTHS)})
"""

LEARNING_CURVE = f"""
SELECT save_id, algo, dim, rows_seen, accuracy, f1,
    tn + tp - lag(tn + tp) OVER (PARTITION BY algo, dim ORDER BY save_id) AS gained
FROM (
    SELECT *, {METRICS}
    FROM ({" UNION ALL ".join(_build_results_sql(_TEST_FEED, dim, versions=None) for dim in _WIDTHS)})
)
"""

EVALUATE_FEATURE_TABLE = f"""
WITH {LABELLED_VECTORS}, {scoring_ctes(32)}
SELECT algo, save_id, n, (SELECT count(*) FROM feature_rows) - n AS skipped, tn, fp, fn, tp,
    {METRICS}
FROM ({_RESULTS})
"""

CLASSIFIER_AGREEMENT = f"""
WITH {LABELLED_VECTORS}, {scoring_ctes(32)},
answers AS (
    SELECT label,
        max((score > 0)::INT) FILTER (algo = 'svm') AS svm,
        max((score > 0)::INT) FILTER (algo = 'perceptron') AS perceptron,
        max((score > 0)::INT) FILTER (algo = 'passive_aggressive') AS passive_aggressive,
        median((score > 0)::INT)::INT AS vote
    FROM scored GROUP BY row_id, label
)
SELECT svm, perceptron, passive_aggressive, vote,
    count(*) FILTER (label = 0) AS ham, count(*) FILTER (label = 1) AS spam
FROM answers GROUP BY svm, perceptron, passive_aggressive, vote
"""

THRESHOLD_SWEEP = f"""
WITH {LABELLED_VECTORS}, {scoring_ctes(32)},
steps AS (SELECT algo, unnest(range(-20, 21))::INT AS step FROM models),
counted AS (
    SELECT algo, step, step / 4 AS threshold, {cells("step / 4")}
    FROM steps LEFT JOIN scored USING (algo) GROUP BY algo, step
)
SELECT *, {METRICS} FROM counted
"""

# Exact ROC AUC, computed from the rank sum of the spam rows and used to validate the estimates.
AREA_UNDER_ROC_CURVE = f"""
WITH {LABELLED_VECTORS}, {scoring_ctes(32)},
ranked AS (
    SELECT algo, label, rank() OVER (PARTITION BY algo ORDER BY score)
        + (count(*) OVER (PARTITION BY algo, score) - 1) / 2 AS middle_rank
    FROM scored
)
SELECT algo, count(*) FILTER (label = 0) AS ham, count(*) FILTER (label = 1) AS spam,
    (sum(middle_rank) FILTER (label = 1) - spam * (spam + 1) / 2) / nullif(ham * spam, 0) AS auc
FROM models LEFT JOIN ranked USING (algo) GROUP BY algo
"""
