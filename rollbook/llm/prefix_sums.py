"""Compute prefix sums over a whole DataFrame without a single-partition window."""

from __future__ import annotations

import json
from collections.abc import Iterator, Sequence
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.storage.scratch import materialize


def with_prefix_sums(
    df: DataFrame, order_by: Sequence[Column | str], **amounts: Column
) -> DataFrame:
    """Add an exclusive prefix sum column for each of `amounts`, ordered by `order_by`.

    Amounts must be non-null bigint or double columns. Rows are range-partitioned, summed within
    each partition and materialized, which pins the partition boundaries. One total per partition
    is then collected and added as an offset to the later partitions.
    """
    names = list(amounts)

    def sum_within_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        running_totals = dict.fromkeys(names, 0)
        for batch in batches:
            for name in names:
                sums = np.cumsum(np.r_[running_totals[name], batch[name].to_numpy()])
                batch = batch.set_column(
                    batch.schema.get_field_index(name), name, sums[:-1]
                )
                running_totals[name] = sums[-1]
            yield batch

    row_amounts = F.struct(*(amount.alias(name) for name, amount in amounts.items()))
    partitioned = (
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .select(
            F.struct("*").alias("row"),
            row_amounts.alias("own"),
            F.spark_partition_id().alias("range"),
        )
        .select("*", "own.*")
    )
    local_sums = materialize(
        partitioned.mapInArrow(sum_within_partition, partitioned.schema),
        "running-totals",
    )

    sum_exprs = (F.sum(f"own.{name}").alias(name) for name in names)
    partition_totals = {
        row["range"]: row
        for row in local_sums.groupBy("range").agg(*sum_exprs).collect()
    }

    def add_partition_offset(name: str) -> Column:
        partition_ids = range(max(partition_totals, default=0))
        totals = (
            partition_totals[pid][name] if pid in partition_totals else 0
            for pid in partition_ids
        )
        offsets_json = F.lit(json.dumps(list(accumulate(totals, initial=0))))
        offsets = F.from_json(offsets_json, f"array<{dict(local_sums.dtypes)[name]}>")
        return (F.col(name) + offsets[F.col("range")]).alias(name)

    return local_sums.select("row.*", *map(add_partition_offset, names))
