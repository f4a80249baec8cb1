"""Shared test helpers."""

from __future__ import annotations

import csv
import math
import os
from collections.abc import Iterable, Mapping, Sequence
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from modelyard.sources.tables import SCHEMAS


def require_data_dir(name: str) -> str:
    """Return the path to a shared dataset such as 'sf0.01', or skip the test if ``TEST_DATA_DIR`` is unset."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR names no folder of sample data")
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def write_tables(data_dir: Path, **tables: Iterable[Mapping | Sequence]) -> str:
    """Write small Parquet tables with their declared schemas. Rows are tuples, or mappings that may omit columns."""
    for name, rows in tables.items():
        schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
        records = [
            (
                row
                if isinstance(row, Mapping)
                else dict(zip(schema.names, row, strict=True))
            )
            for row in rows
        ]
        pq.write_table(
            pa.Table.from_pylist(records, schema), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def run_sql(data_dir: str, query: str) -> pa.Table:
    """Run a DuckDB query with each table in ``data_dir`` registered as a view."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            file_pattern = f"{path}/*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{file_pattern}')"
            )
        return connection.sql(query).to_arrow_table()


def assert_matches_sql(df: DataFrame, data_dir: str, query: str) -> None:
    """Assert that ``df`` has the same columns and rows as the DuckDB query result, ignoring row order."""
    actual = df.toArrow()
    expected = run_sql(data_dir, query)
    assert actual.column_names == expected.column_names
    assert_same_rows(_to_tuples(actual), _to_tuples(expected))


def assert_same_rows(
    actual: Iterable[Sequence] | DataFrame, expected: Iterable[Sequence] | DataFrame
) -> None:
    """Assert that rows match within floating-point tolerance, ignoring order. NaN equals NaN but not null."""
    actual_rows, expected_rows = (
        sorted(
            map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows),
            key=_sort_key,
        )
        for rows in (actual, expected)
    )
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"
    for actual_row, expected_row in zip(actual_rows, expected_rows, strict=True):
        assert _is_close(
            actual_row, expected_row
        ), f"{actual_row} instead of {expected_row}"


def compute_roc_auc(is_positive: Sequence[bool], scores: Sequence[float]) -> float:
    """Compute ROC AUC as the fraction of correctly ranked positive-negative pairs, counting ties as half."""
    is_positive = np.asarray(is_positive, bool)
    scores = np.asarray(scores, float)
    negatives = np.sort(scores[~is_positive])
    positives = scores[is_positive]
    doubled_u_statistic = sum(
        np.searchsorted(negatives, positives, side).sum() for side in ("left", "right")
    )
    return doubled_u_statistic / (2 * len(positives) * len(negatives))


def read_csv_records(output_dir: str | Path) -> list[dict[str, str]]:
    """Read the records from all CSV part files under ``output_dir`` using Python's ``csv`` module."""
    records = []
    for path in sorted(Path(output_dir).rglob("part-*")):
        with path.open(newline="", encoding="utf-8") as csv_file:
            records += csv.DictReader(csv_file)
    return records


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def _to_tuples(table: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns), strict=True))


def _has_float(value: object) -> bool:
    return (
        any(map(_has_float, value))
        if isinstance(value, list | tuple)
        else isinstance(value, float)
    )


def _sort_key(row: tuple) -> tuple:
    """Build a sort key with non-float values first, so floating-point error does not change the row order."""
    exact_key = repr(
        [value for value in row if value is not None and not _has_float(value)]
    )
    return exact_key, [
        f"{value + 0.0:.6e}" if isinstance(value, float) else repr(value)
        for value in row
    ]


def _is_close(own: object, other: object) -> bool:
    if isinstance(own, list | tuple) and isinstance(other, list | tuple):
        return len(own) == len(other) and all(map(_is_close, own, other))
    if isinstance(own, float) and isinstance(other, float | int):
        return math.isclose(own, other, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(own) and math.isnan(other)
        )
    return type(own) is type(other) and own == other
