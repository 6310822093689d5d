"""Helpers for comparing Spark results with expected rows."""

from __future__ import annotations

from contextlib import contextmanager
from math import isclose

import duckdb

from tests.support.build import INPUT_TABLES

# Disable auto-broadcast joins and partition coalescing so that joins and ID assignment run as they
# would on large data. Pacific/Apia is an edge-case time zone that skipped an entire calendar day.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.session.timeZone": "Pacific/Apia",
}

_SPARK_TYPES = {"varchar": "string", "integer": "int"}


def collect_dicts(df) -> list[dict]:
    return df.toArrow().to_pylist()


def collect_tuples(df, *columns: str) -> list[tuple]:
    """Collect rows as tuples. If `columns` are given, select and sort by them; otherwise preserve row order."""
    return [
        tuple(row.values())
        for row in collect_dicts(
            df.select(*columns).orderBy(*columns) if columns else df
        )
    ]


def _values_match(actual, expected) -> bool:
    if isinstance(actual, float) and expected is not None:
        return isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-12)
    return actual == expected


def assert_same_rows(df, expected: list[dict], ordered=False) -> None:
    """Assert that rows match on the columns of `df`, with a tolerance for doubles only."""
    actual = collect_dicts(df)
    assert len(actual) == len(expected)
    if not ordered:
        sort_columns = [name for name, sql_type in df.dtypes if sql_type != "double"]
        actual, expected = (
            sorted(
                rows,
                key=lambda row: [
                    (row[name] is None, row[name]) for name in sort_columns
                ],
            )
            for rows in (actual, expected)
        )
    for actual_row, expected_row in zip(actual, expected):
        assert all(
            _values_match(value, expected_row[name])
            for name, value in actual_row.items()
        ), (actual_row, expected_row)


def run_sql(data_dir: str, sql: str):
    connection = duckdb.connect()
    for table in INPUT_TABLES:
        connection.sql(
            f"CREATE VIEW {table.name} AS FROM '{data_dir}/{table.name}.parquet'"
        )
    relation = connection.sql(sql)
    types = [
        _SPARK_TYPES.get(str(sql_type).lower(), str(sql_type).lower())
        for sql_type in relation.types
    ]
    columns = relation.columns
    return list(zip(columns, types)), [
        dict(zip(columns, row)) for row in relation.fetchall()
    ]


def fetch_sql_rows(data_dir: str, sql: str) -> list[dict]:
    return run_sql(data_dir, sql)[1]


def assert_matches_sql(df, data_dir: str, sql: str, ordered=False) -> None:
    expected_dtypes, expected = run_sql(data_dir, sql)
    assert df.dtypes == expected_dtypes
    assert_same_rows(df, expected, ordered)


@contextmanager
def settings(spark, values: dict[str, str]):
    """Temporarily override the Spark session configuration."""
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)
