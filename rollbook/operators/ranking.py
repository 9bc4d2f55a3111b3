"""Global row numbering and ranking without a single-partition window."""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rollbook.operators.joins import lookup_join
from rollbook.operators.sizing import cores, estimate_sort_partitions
from rollbook.storage.scratch import materialize

# Values that differ only in this many low bits share a band and are counted in one task.
_BAND_BITS = 17

_STRIDE = 1 << 16


def add_row_numbers(
    df: DataFrame, order_by: Sequence[Column | str], output_cols: Sequence[str] = ()
) -> DataFrame:
    """Return `output_cols` (all by default) and each row's zero-based `position` by `order_by`.

    Rows are range-partitioned, sorted and materialized to fix their order, so each partition only
    needs its row offset. The input partition id acts as a tiebreaker that lets equal rows span
    partitions, so even a value that makes up a third of the table is not a bottleneck.
    """
    output_cols = output_cols or df.columns
    partition_id = F.spark_partition_id().alias("range_no")
    sorted_df = materialize(
        df.select("*", partition_id)
        .repartitionByRange(*order_by, "range_no")
        .sortWithinPartitions(*order_by)
        .select(
            *output_cols, partition_id, F.monotonically_increasing_id().alias("slot")
        ),
        "sorted",
    )
    offsets = F.from_json(
        F.lit(json.dumps(_collect_partition_offsets(sorted_df))), "array<bigint>"
    )
    return sorted_df.select(
        *output_cols, (F.col("slot") + offsets[F.col("range_no")]).alias("position")
    )


@dataclass(frozen=True)
class NumberedGroups:
    """`rows` with a global `position` that is contiguous for each value of the `group` column."""

    rows: DataFrame
    group: str

    def extents(self) -> DataFrame:
        """Return each group's `group_size` and `group_start`; its row n is at group_start + n."""
        return self.rows.groupBy(self.group).agg(
            F.min("position").alias("group_start"), F.count("*").alias("group_size")
        )


def add_group_row_numbers(
    df: DataFrame,
    group_col: str,
    order_by: Sequence[Column | str],
    output_cols: Sequence[str] = (),
) -> NumberedGroups:
    """Number the rows of `df` by group, then by `order_by`. Groups may be of any size."""
    return NumberedGroups(
        add_row_numbers(
            df, [group_col, *order_by], output_cols and [group_col, *output_cols]
        ),
        group_col,
    )


def range_join(
    ranges: DataFrame, numbered: DataFrame, chunk_bits: int, on: Sequence[str] = ()
) -> DataFrame:
    """Join `ranges` to the rows whose `position` is between `first` and `last`, inclusive.

    Runs as an equi-join on the `on` columns and on chunks of 2 ** `chunk_bits` positions.
    """
    low, high = (f"shiftright({bound}, {chunk_bits})" for bound in ("first", "last"))
    # Explode in two steps so that no array exceeds _STRIDE chunks, even for very large ranges.
    strides = F.expr(f"explode(sequence({low}, {high}, {_STRIDE}))")
    chunk_ids = F.expr(
        f"explode(sequence(chunk, least(chunk + {_STRIDE - 1}, {high})))"
    )
    chunks = (
        ranges.filter("first <= last")
        .withColumn("chunk", strides)
        .withColumn("chunk", chunk_ids)
    )
    chunked_rows = numbered.withColumn("chunk", F.shiftright("position", chunk_bits))
    joined = lookup_join(materialize(chunks, "chunks"), chunked_rows, [*on, "chunk"])
    return joined.filter("position BETWEEN first AND last").drop("chunk")


def count_greater(
    df: DataFrame, probes: DataFrame, group_col: str, value_col: str
) -> DataFrame:
    """For each distinct (group, value) in `probes`, count that group's larger values in `df`.

    The count is returned as `greater`, without joining rows to probes. Integer values are bucketed
    into bands, and the result is the sum of two running totals: higher values in the same band, and
    higher bands. The second window processes one row per band regardless of input size.

    Values may have high cardinality, so they are aggregated only after repartitioning, with a
    partition count that scales with the input. Hot values are salted with one salt per core.
    """
    values = df.selectExpr(
        group_col, value_col, "1 AS weight", "false AS is_probed"
    ).unionByName(
        probes.selectExpr(group_col, value_col, "0 AS weight", "true AS is_probed")
    )
    num_partitions = estimate_sort_partitions(values)
    aggs = F.sum("weight").alias("weight"), F.bool_or("is_probed").alias("is_probed")
    partial_counts = materialize(
        values.withColumn("share", F.spark_partition_id() % cores(values))
        .repartition(num_partitions, group_col, value_col, "share")
        .groupBy(group_col, value_col, "share")
        .agg(*aggs)
        .withColumn("band", F.shiftright(value_col, _BAND_BITS))
        .drop("share"),
        "tallies",
    )

    def sum_weight_above(order_col: str, *partition_cols: str) -> Column:
        window = Window.partitionBy(*partition_cols).orderBy(F.desc(order_col))
        return F.sum("weight").over(window) - F.col("weight")

    bands = partial_counts.groupBy(group_col, "band").agg(
        F.sum("weight").alias("weight")
    )
    above_band = bands.select(
        group_col, "band", sum_weight_above("band", group_col).alias("above_band")
    )
    counts = (
        partial_counts.repartition(num_partitions, group_col, "band")
        .groupBy(group_col, "band", value_col)
        .agg(*aggs)
    )
    in_band = counts.withColumn(
        "in_band", sum_weight_above(value_col, group_col, "band")
    ).filter("is_probed")
    return lookup_join(in_band, above_band, [group_col, "band"]).selectExpr(
        group_col, value_col, "above_band + in_band AS greater"
    )


def _collect_partition_offsets(sorted_df: DataFrame) -> list[int]:
    """Return each partition's offset from `slot` to `position`, collecting one row per partition."""
    partition_stats = (
        sorted_df.groupBy("range_no").agg(F.min("slot"), F.count("*")).collect()
    )
    offsets, preceding_rows = {}, 0
    for partition_id, first_slot, row_count in sorted(partition_stats):
        offsets[partition_id] = preceding_rows - first_slot
        preceding_rows += row_count
    return [
        offsets.get(partition_id, 0)
        for partition_id in range(max(offsets, default=0) + 1)
    ]
