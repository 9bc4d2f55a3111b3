"""Sort keys and sorted arrays, expressed to allow partial aggregation before a shuffle.

The first row of each group is selected with `min` or `max` of a struct. Unlike a window function,
this is reduced map-side, so a skewed group with a third of all rows costs no more than the rest.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def nulls_last_sort_key(column: str) -> tuple[Column, str]:
    """Return two struct fields that sort by `column` ascending, with nulls last."""
    return F.isnull(column).alias(f"{column}_is_null"), column


def collect_sorted_set(column: Column | str) -> Column:
    """Aggregate distinct non-null values into an ascending array, empty if there are none."""
    return F.sort_array(F.collect_set(column))


def collect_sorted_list(column: Column | str) -> Column:
    """Aggregate non-null values into an ascending array, keeping duplicates."""
    return F.sort_array(F.collect_list(column))


def coalesce_empty_array(column: str) -> Column:
    """Replace nulls in `column`, such as those from an outer join, with an empty array."""
    return F.coalesce(column, F.array()).alias(column)
