"""Helpers for collecting query results as plain Python values."""

from collections import Counter
from pathlib import Path

import duckdb

from rollbook.portable_sql import build_statement
from rollbook.sources.schemas import TABLE_SCHEMAS


def collect_dicts(df):
    """Collect a DataFrame as a list of dicts, preserving row order."""
    return [row.asDict(recursive=True) for row in df.collect()]


def only(df):
    """Return the row of a single-row DataFrame as a dict."""
    (row,) = collect_dicts(df)
    return row


def values(df, *columns):
    """Collect one column as values or several as tuples, sorted ascending with nulls first."""
    rows = [tuple(row) for row in df.select(*columns).collect()]
    rows.sort(key=lambda row: [(value is not None, value) for value in row])
    return [row[0] for row in rows] if len(columns) == 1 else rows


def collect_by_key(df, key_column, value_column):
    """Return a dict mapping `key_column` to `value_column`. Keys must be unique."""
    pairs = df.select(key_column, value_column).collect()
    assert len(dict(pairs)) == len(pairs)
    return dict(pairs)


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def get_scanned_tables(df):
    """Return the names of the source tables that a DataFrame scans."""
    return {Path(file).parent.stem for file in df.inputFiles()}


def to_multiset(rows):
    """Convert dict rows to a multiset for order-independent comparison."""
    return Counter(map(_to_hashable, rows))


def run_sql(source_dir, query):
    """Run a DuckDB query against the extract in `source_dir` and return its rows as dicts."""
    with duckdb.connect() as connection:
        for table in TABLE_SCHEMAS:
            path = Path(source_dir) / f"{table}.parquet"
            files = path / "*.parquet" if path.is_dir() else path
            connection.sql(f"CREATE VIEW {table} AS SELECT * FROM '{files}'")
        return connection.sql(query).to_arrow_table().to_pylist()


def expected(source_dir, statement_name):
    """Return the expected rows by running one of the library's SQL statements in DuckDB."""
    return run_sql(source_dir, build_statement(statement_name))


def _to_hashable(value):
    if isinstance(value, dict):
        return tuple((key, _to_hashable(item)) for key, item in value.items())
    return tuple(map(_to_hashable, value)) if isinstance(value, list) else value
