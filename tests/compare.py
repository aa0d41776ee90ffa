"""Helpers for querying Parquet tables with DuckDB and comparing results, ignoring row order."""

from datetime import datetime
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tests.samples import SCHEMAS


def run_sql(data_dir: str, statement: str) -> list[dict]:
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(data_dir) / f"{name}.parquet"
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {name} AS SELECT * FROM '{files}'")
        return pa.table(connection.sql(statement)).to_pylist()


def collect_rows(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def assert_same_rows(
    actual: DataFrame | list[dict], expected: DataFrame | list[dict]
) -> None:
    """Assert that columns and rows match, ignoring row order, with a 1e-9 tolerance for floats."""
    actual, expected = (
        sorted(
            map(
                _split_float_values,
                collect_rows(rows) if isinstance(rows, DataFrame) else rows,
            )
        )
        for rows in (actual, expected)
    )
    assert len(actual) == len(expected)
    for (actual_repr, _), (expected_values, _) in zip(actual, expected, strict=True):
        assert actual_repr == expected_values
    actual_values, expected_values = (
        [x for _, floats in rows for x in floats] for rows in (actual, expected)
    )
    np.testing.assert_allclose(actual_values, expected_values, rtol=1e-9, atol=1e-9)


def _split_float_values(row: dict) -> tuple[str, list[float]]:
    """Return the row's repr with floats replaced by a placeholder, and the extracted floats."""
    floats = []

    def normalize(value):
        if isinstance(value, list | np.ndarray):
            return [normalize(entry) for entry in value]
        if isinstance(value, float):
            floats.append(value)
            return float
        if isinstance(value, np.integer):
            return int(value)
        return value.replace(tzinfo=None) if isinstance(value, datetime) else value

    return repr({name: normalize(value) for name, value in row.items()}), floats
