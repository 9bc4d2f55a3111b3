"""Range partitioning and sorting by sourcedId without a sampling pass.

Ids are hex MD5 digests and therefore uniformly distributed, so the prefix determines a row's
partition. Spark's range partitioning would evaluate the input twice to find the boundaries.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rollbook.operators.joins import lookup_join
from rollbook.operators.ranking import range_join
from rollbook.operators.sizing import estimate_sort_partitions
from rollbook.storage.scratch import materialize

# Buckets are ranked on demand and hold about 2 ** _BUCKET_BITS ids each.
_BUCKET_BITS = 15

# Number of low bits that `monotonically_increasing_id` uses for the row index within a partition.
_ROW_BITS = 33


def sort_by_id(df: DataFrame, sourced_id: Column | None = None) -> DataFrame:
    """Range-partition `df` by ascending id and sort within each partition.

    Once written, file statistics prune an id lookup to a single file. If `df` has no sourcedId,
    pass `sourced_id`; the column is added after the shuffle because digests do not compress.
    """
    num_partitions = estimate_sort_partitions(df)
    id_expr = F.col("sourcedId") if sourced_id is None else sourced_id
    partitioned = df.repartitionById(
        num_partitions, _bucket_for_id(num_partitions, id_expr)
    )
    return partitioned.withColumn("sourcedId", id_expr).sortWithinPartitions(
        "sourcedId"
    )


def with_positions(
    sorted_df: DataFrame, unsorted_df: DataFrame | None = None
) -> DataFrame:
    """Add a zero-based `position` to the output of `sort_by_id`.

    An extra pass reads only the ids to count the rows per partition. Passing the same rows as
    `unsorted_df` lets that pass skip shuffling and sorting them.
    """
    partition_id = F.spark_partition_id()
    if unsorted_df is None:
        partition_ids = sorted_df.select(partition_id)
    else:
        partition_ids = unsorted_df.select(
            F.zeroifnull(_bucket_for_id(estimate_sort_partitions(sorted_df)))
        )
    counts = dict(partition_ids.toDF("number").groupBy("number").count().collect())
    offsets = accumulate(
        (counts.get(n, 0) for n in range(max(counts, default=0))), initial=0
    )
    offset = F.from_json(F.lit(json.dumps(list(offsets))), "array<bigint>")[
        partition_id
    ]
    row_index = F.monotonically_increasing_id() % (1 << _ROW_BITS)
    return sorted_df.withColumn("position", offset + row_index)


def summarize_id_ranges(stored_df: DataFrame, group_col: str) -> DataFrame:
    """Aggregate `stored_df` map-side into one id range per group, file split and batch.

    Each range has a `row_count`, a `last_modified` and an `id_count`, which excludes an id shared
    with the end of the previous range. The id counts sum to the group's distinct count unless a
    range `overlaps` another, which never happens in files written from `sort_by_id`.
    """
    agg_aliases = {
        "id_count": "row_count",
        "id_count_distinct": "id_count",
        "id_min": "first_id",
        "id_max": "last_id",
        "modified_max": "last_modified",
    }

    def aggregate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            grouped = pa.table(batch).group_by([group_col, "split"], use_threads=False)
            stats = grouped.aggregate(
                [tuple(agg_name.split("_", 1)) for agg_name in agg_aliases]
            )
            yield from stats.select([group_col, *agg_aliases]).rename_columns(
                agg_aliases
            ).to_batches()

    projected = stored_df.selectExpr(
        group_col,
        "xxhash64(input_file_name(), input_file_block_start()) AS split",
        # Null counts as one distinct id and sorts first.
        "coalesce(concat('+', sourcedId), '') AS id",
        "dateLastModified AS modified",
    )
    dtypes = dict(projected.dtypes)
    id_ranges = projected.mapInArrow(
        aggregate_batches,
        f"{group_col} {dtypes[group_col]}, row_count bigint, id_count bigint, "
        f"first_id string, last_id string, last_modified {dtypes['modified']}",
    )
    prev_last_id = F.lag("last_id").over(
        Window.partitionBy(group_col).orderBy("first_id", "last_id")
    )
    shares_boundary = F.col("first_id").eqNullSafe(prev_last_id)
    return id_ranges.select(
        group_col,
        "row_count",
        (F.col("id_count") - shares_boundary.cast("int")).alias("id_count"),
        "last_modified",
        (F.col("first_id") < prev_last_id).alias("overlaps"),
    )


@dataclass(frozen=True)
class IdBuckets:
    """Bucketed `ids` and the position range (`extents`) of each `bucket` within its `group`."""

    ids: DataFrame
    extents: DataFrame
    group: str

    def totals(self) -> DataFrame:
        """Return the number of ids per group as `total_count`."""
        return self.extents.groupBy(self.group).agg(
            (F.max("last") + 1).alias("total_count")
        )

    def ids_at(self, positions: DataFrame) -> DataFrame:
        """Add the sourcedId found at each row's zero-based `position` within its group."""
        key_cols = [self.group, "bucket"]
        bucketed = range_join(self.extents, positions, _BUCKET_BITS, [self.group])
        bucketed = materialize(
            bucketed.withColumn("rank", F.expr("position - first + 1")), "located"
        )
        rank = F.row_number().over(Window.partitionBy(*key_cols).orderBy("sourcedId"))
        candidates = lookup_join(
            self.ids, bucketed.select(*key_cols).distinct(), key_cols, "left_semi"
        )
        matched = lookup_join(
            bucketed, candidates.withColumn("rank", rank), [*key_cols, "rank"]
        )
        return matched.select(*positions.columns, "sourcedId")


def bucket_ids(ids: DataFrame, group_col: str) -> IdBuckets:
    """Bucket and count each group's stored `ids` by prefix, scaling the buckets to the id count."""
    bucketed = ids.withColumn(
        "bucket", _bucket_for_id(1 + (ids.count() >> _BUCKET_BITS))
    )
    end = F.sum("count").over(Window.partitionBy(group_col).orderBy("bucket"))
    first = (end - F.col("count")).alias("first")
    last = (end - 1).alias("last")
    extents = (
        bucketed.groupBy(group_col, "bucket")
        .count()
        .select(group_col, "bucket", first, last)
    )
    return IdBuckets(bucketed, materialize(extents, "buckets"), group_col)


def _bucket_for_id(buckets: int, sourced_id: Column | str = "sourcedId") -> Column:
    prefix = F.conv(F.substring(sourced_id, 1, 8), 16, 10).cast("bigint")
    return F.shiftright(prefix * buckets, 32).cast("int")
