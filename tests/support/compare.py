"""Helpers for reading tables as lists of dicts and comparing results."""

import math
from datetime import datetime
from operator import itemgetter

import duckdb
import numpy as np
import pyarrow.parquet as pq

from starloom.sources.tables import SCHEMAS, table_path


def read_table_rows(data_dir, table_name):
    return pq.read_table(table_path(data_dir, table_name)).to_pylist()


def collect_rows(df):
    return df.toArrow().to_pylist()


def run_duckdb_query(data_dir, sql):
    with duckdb.connect() as connection:
        for table_name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {table_name} AS SELECT * FROM '{table_path(data_dir, table_name)}'"
            )
        return connection.sql(sql).to_arrow_table().to_pylist()


def assert_same_rows(actual, expected, key, tolerance=1e-8):
    """Assert that both sides have the same unique keys, columns and values. `actual` may be a DataFrame."""
    actual = actual if isinstance(actual, list) else collect_rows(actual)
    key_columns = key.split()
    actual_by_key, expected_by_key = (
        {tuple(row[name] for name in key_columns): row for row in rows}
        for rows in (actual, expected)
    )
    assert len(actual_by_key) == len(actual), "repeated keys"
    assert len(expected_by_key) == len(expected) > 0
    assert actual_by_key.keys() == expected_by_key.keys()
    for row_key, row in expected_by_key.items():
        assert list(actual_by_key[row_key]) == list(row)
        mismatches = {
            name: (actual_by_key[row_key][name], row[name])
            for name in row
            if not _values_match(actual_by_key[row_key][name], row[name], tolerance)
        }
        assert not mismatches, row_key


def _values_match(actual, expected, tolerance):
    if isinstance(expected, dict):
        return _values_match(list(actual.values()), list(expected.values()), tolerance)
    if isinstance(expected, list):
        return len(actual) == len(expected) and all(
            _values_match(a, e, tolerance) for a, e in zip(actual, expected)
        )
    if isinstance(actual, float) and expected is not None:
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(
            actual, expected, rel_tol=1e-11, abs_tol=tolerance
        )
    if isinstance(actual, datetime) and expected is not None:
        return actual.timestamp() == expected.timestamp()
    return actual == expected


def drop_fields(rows, *field_names):
    return [
        {name: value for name, value in row.items() if name not in field_names}
        for row in rows
    ]


def group_rows(rows, *key_columns):
    groups = {}
    for row in rows:
        groups.setdefault(itemgetter(*key_columns)(row), []).append(row)
    return groups


def columns(rows, *column_names):
    return np.array(
        [[row[name] for name in column_names] for row in rows], float
    ).reshape(-1, len(column_names))
