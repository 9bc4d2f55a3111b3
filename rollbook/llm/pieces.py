"""Handle skew by splitting the few groups that are too large for one task into ordered chunks."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from rollbook.operators.joins import lookup_join
from rollbook.operators.ranking import add_group_row_numbers
from rollbook.storage.scratch import materialize


@dataclass(frozen=True)
class GroupSplit:
    """Rows separated into groups within the size limit (`short`) and oversized groups (`long`).

    `long` is None if no group is oversized. Its rows have an ascending `position`, a zero-based
    chunk index `piece`, and their group's chunk count `pieces`, which is at most `most_pieces`.
    """

    short: DataFrame
    long: DataFrame | None = None
    most_pieces: int = 1


def split_long_groups(
    df: DataFrame, group_col: str, order_by: Sequence[Column | str], chunk_size: int
) -> GroupSplit:
    """Split groups of more than `chunk_size` rows into chunks, ordered by `order_by`.

    `group_col` must not contain nulls.
    """
    observation = Observation()
    sizes = df.groupBy(group_col).count().filter(F.col("count") > chunk_size)
    long_groups = materialize(
        sizes.observe(observation, F.max("count").alias("most")), "long-groups"
    )
    if not (max_size := observation.get["most"]):
        return GroupSplit(df)
    numbered = add_group_row_numbers(
        lookup_join(df, long_groups, [group_col], "left_semi"), group_col, order_by
    )
    chunked = lookup_join(numbered.rows, numbered.extents(), [group_col]).select(
        *df.columns,
        "position",
        F.expr(f"(position - group_start) DIV {chunk_size} AS piece"),
        F.expr(f"(group_size - 1) DIV {chunk_size} + 1 AS pieces"),
    )
    return GroupSplit(
        lookup_join(df, long_groups, [group_col], "left_anti"),
        chunked,
        -(-max_size // chunk_size),
    )
