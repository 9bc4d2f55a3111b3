"""Size-based join and partitioning heuristics. They use file statistics and run no Spark jobs."""

from __future__ import annotations

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"

# Spark's minimum input split size. Building entities justifies a task for much less input.
_MIN_SPLIT_BYTES = 4 << 20
_MIN_TASK_BYTES = 48 << 10
# On-disk input size that one task can sort in memory once expanded.
_SORT_TASK_BYTES = 16 << 20
# On-disk input size whose hash table fits in one task's memory.
_HASH_TASK_BYTES = 4 << 20
_UNKNOWN_SIZE_BYTES = 1 << 60


def estimate_input_bytes(df: DataFrame) -> int:
    """Return the on-disk size of all tables that `df` reads. Unknown sizes count as very large."""
    return sum(map(_get_scan_bytes, _get_scan_nodes(df)))


def fits_broadcast(df: DataFrame) -> bool:
    """Whether the tables behind `rows` are within `spark.sql.autoBroadcastJoinThreshold`."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimate_input_bytes(df) <= threshold


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if the input tables are small.

    Spark would otherwise estimate a join of small tables as the product of their sizes.
    """
    return F.broadcast(df) if fits_broadcast(df) else df


def hint_hash_join_if_small(df: DataFrame) -> DataFrame:
    """Hint a shuffle hash join if the partitions of `df` are small, to avoid sorting either side."""
    partition_bytes = estimate_input_bytes(df) // int(
        df.sparkSession.conf.get(SHUFFLE_PARTITIONS_KEY)
    )
    use_hash_join = partition_bytes <= _HASH_TASK_BYTES and not fits_broadcast(df)
    return df.hint("shuffle_hash") if use_hash_join else df


def cores(df: DataFrame) -> int:
    """Return the number of tasks the cluster can run concurrently."""
    return df.sparkSession.sparkContext.defaultParallelism


def get_parallelism(df: DataFrame) -> int:
    """Return the larger of the core count and the shuffle partition count."""
    return max(cores(df), int(df.sparkSession.conf.get(SHUFFLE_PARTITIONS_KEY)))


def estimate_sort_partitions(df: DataFrame) -> int:
    """Estimate the number of partitions for sorting `df` from its input size.

    Each table is counted once, even if the plan scans it multiple times.
    """
    input_bytes = sum(
        {
            scan.semanticHash(): _get_scan_bytes(scan) for scan in _get_scan_nodes(df)
        }.values()
    )
    if input_bytes >= _UNKNOWN_SIZE_BYTES:
        return get_parallelism(df)
    return max(
        1,
        min(cores(df), input_bytes // _MIN_TASK_BYTES),
        input_bytes // _SORT_TASK_BYTES,
    )


def fills_all_cores(df: DataFrame) -> bool:
    """Return whether the input is large enough for its scan to use most cores."""
    return 2 * (1 + estimate_input_bytes(df) // _MIN_SPLIT_BYTES) > cores(df)


def repartition_if_small(df: DataFrame, *columns: str) -> DataFrame:
    """Repartition a small input across the cores before it is expanded into wide entity rows.

    `columns` should form a nearly unique key. A large input is returned unchanged.
    """
    num_partitions = min(cores(df), estimate_input_bytes(df) // _MIN_TASK_BYTES)
    return (
        df
        if num_partitions < 2 or fills_all_cores(df)
        else df.repartition(num_partitions, *columns)
    )


def _get_scan_nodes(df: DataFrame) -> list[JavaObject]:
    scans = df._jdf.queryExecution().analyzed().collectLeaves()
    return [scans.apply(i) for i in range(scans.size())]


def _get_scan_bytes(scan: JavaObject) -> int:
    return int(str(scan.stats().sizeInBytes()))
