"""Tests that queries match their reference SQL, if any, on typical, edge-case and empty data."""

import json
from importlib import import_module
from importlib.util import find_spec

import pytest

from postsieve.plans.registry import QUERIES
from tests.compare import assert_same_rows, run_sql


def get_reference_sql(query_name: str) -> str | None:
    module = f"{QUERIES[query_name].__module__}_sql"
    return (
        getattr(import_module(module), query_name.upper(), None)
        if find_spec(module)
        else None
    )


def normalize_json(rows: list[dict]) -> list[dict]:
    """Normalize rejected records' JSON in place so comparisons ignore whitespace and escaping."""
    for row in rows:
        if row.get("reason", "malformed_line") != "malformed_line":
            row["raw"] = json.dumps(json.loads(row["raw"]))
    return rows


@pytest.mark.parametrize("query", [name for name in QUERIES if get_reference_sql(name)])
def test_query_matches_reference_sql(outcome, query, data_dir, empty_dir):
    expected = run_sql(data_dir, get_reference_sql(query))
    assert expected or data_dir == empty_dir
    assert_same_rows(normalize_json(outcome.rows), normalize_json(expected))
