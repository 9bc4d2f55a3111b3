"""Helpers to deduplicate by key, union DataFrames and fill in missing groups."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def first_per_key(
    df: DataFrame, key_cols: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first row per key by `order_by`. Nulls sort first; other columns break ties."""
    return _select_one_per_key(df, key_cols, order_by, F.min)


def last_per_key(
    df: DataFrame, key_cols: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the last row per key by `order_by`. Nulls sort first; other columns break ties."""
    return _select_one_per_key(df, key_cols, order_by, F.max)


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union all `dfs` by column name."""
    return reduce(DataFrame.unionByName, dfs)


def fill_missing_labels(
    report: DataFrame, column: str, labels: Iterable[str]
) -> DataFrame:
    """Return the report with one row per label, filling empty groups with zero counts."""
    labels_df = report.sparkSession.range(1, numPartitions=1).select(
        F.explode(F.lit(list(labels))).alias(column)
    )
    return labels_df.join(report, column, "left").fillna(0)


def _select_one_per_key(
    df: DataFrame,
    key_cols: Sequence[str],
    order_by: Sequence[str],
    agg_fn: Callable[[Column], Column],
) -> DataFrame:
    other_cols = [
        column for column in df.columns if column not in (*key_cols, *order_by)
    ]
    selected = df.groupBy(*key_cols).agg(
        agg_fn(F.struct(*order_by, *other_cols)).alias("picked")
    )
    return selected.select(*key_cols, "picked.*").select(*df.columns)
