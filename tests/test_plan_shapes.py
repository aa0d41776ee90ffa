"""Physical plan tests that catch performance regressions small datasets would not reveal."""

import re

import pytest

from postsieve.operators import sketches
from postsieve.plans.registry import QUERIES
from postsieve.sources import tables


@pytest.fixture
def plan_of(spark, awkward_dir, capsys, monkeypatch):
    """Return a function that explains a query without scan repartitioning, as on a large table."""
    monkeypatch.setattr(tables, "spread", lambda df: df)

    def explain(query_name: str) -> str:
        QUERIES[query_name](spark, awkward_dir).explain()
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "name",
    [
        "remove_stop_words",
        "term_counts",
        "tf_idf_weights",
        "embed_mail",
        "project_features",
        "assign_nearest_centre",
    ],
)
def test_fitted_transforms_do_not_shuffle(plan_of, name):
    assert not re.search(r"\bExchange\b", plan_of(name))


@pytest.mark.parametrize(
    "name",
    ["remove_stop_words", "term_counts", "vocabulary_by_batch", "word_influence"],
)
def test_text_is_tokenized_once(plan_of, name):
    assert plan_of(name).count("split(") == 1


@pytest.mark.parametrize(
    ("name", "pushed", "read"),
    [
        ("embed_mail", "IsNotNull(text)", "mail_id:bigint,text:string"),
        ("baseline_metrics", "In(class, [ham,spam])", "text:string,class:string"),
        (
            "threshold_sweep",
            "In(label, [0.0,1.0])",
            "feature:array<float>,label:double",
        ),
    ],
)
def test_single_scan_with_predicate_pushdown_and_column_pruning(
    plan_of, name, pushed, read
):
    [scan] = re.findall(r"PushedFilters: (.*), ReadSchema: struct<(.*)>", plan_of(name))
    assert pushed in scan[0]
    assert scan[1] == read


def test_frequent_terms_apply_partial_window_limit_before_shuffle(spark, capsys):
    counts_df = spark.createDataFrame([("spam", "cash", 1)], sketches.SUMMARY_SCHEMA)
    sketches.merge_frequent_terms(counts_df, counts_df).explain()
    assert re.search("WindowGroupLimit.*Partial", capsys.readouterr().out)
