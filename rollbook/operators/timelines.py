"""As-of lookups and sessionization that tolerate skewed keys.

A window partitioned only by key would process a hot key in a single task. Rows are bucketed by time
first, so those windows only process one row per bucket.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rollbook.operators.joins import lookup_join
from rollbook.storage.scratch import materialize

_TIME_BUCKET_SIZE = timedelta(hours=1)


def find_latest_event_times(
    events: DataFrame,
    key_cols: Sequence[str],
    time_col: str,
    probes: DataFrame | None = None,
) -> DataFrame:
    """Find the latest event time as of each distinct key and timestamp in `events` and `probes`.

    `earlier` is the last event time strictly before the timestamp, and `latest` is the last one at
    or before it. Each is null if there is no such event. Keys and timestamps must not be null.
    """
    timeline = events.select(*key_cols, time_col, F.col(time_col).alias("event"))
    if probes is not None:
        timeline = timeline.unionByName(
            probes.select(*key_cols, time_col), allowMissingColumns=True
        )
    grouped = timeline.groupBy(
        *key_cols, _time_bucket(time_col, _TIME_BUCKET_SIZE), time_col
    )
    timestamps = materialize(grouped.agg(F.max("event").alias("event")), "moments")

    def get_previous_event_time(order_col: str, *partition_cols: str) -> Column:
        window = Window.partitionBy(*key_cols, *partition_cols).orderBy(order_col)
        return F.max("event").over(window.rowsBetween(Window.unboundedPreceding, -1))

    buckets = timestamps.groupBy(*key_cols, "slice").agg(F.max("event").alias("event"))
    before_bucket = buckets.select(
        *key_cols, "slice", get_previous_event_time("slice").alias("carried")
    )
    in_bucket = timestamps.withColumn(
        "in_slice", get_previous_event_time(time_col, "slice")
    )
    return in_bucket.join(before_bucket, [*key_cols, "slice"]).select(
        *key_cols,
        time_col,
        F.coalesce("in_slice", "carried").alias("earlier"),
        F.coalesce("event", "in_slice", "carried").alias("latest"),
    )


def with_session_start(
    df: DataFrame, key_cols: Sequence[str], time_col: str, max_gap: timedelta
) -> DataFrame:
    """Add each row's session start time as `started_at`. Keys and timestamps must not be null.

    A key's session ends after more than `max_gap` of inactivity. Such a gap cannot occur within a
    bucket of size `max_gap`, so only the first and last timestamps of each bucket are compared.
    """
    bucketed = df.select("*", _time_bucket(time_col, max_gap))
    bounds = bucketed.groupBy(*key_cols, "slice").agg(
        F.min(time_col).alias("first"), F.max(time_col).alias("last")
    )
    window = Window.partitionBy(*key_cols).orderBy("slice")
    is_same_session = (
        F.col("first") - F.lag("last").over(window) <= F.lit(max_gap)
    ).eqNullSafe(True)
    session_starts = bounds.withColumn(
        "start", F.when(~is_same_session, F.col("first"))
    ).select(*key_cols, "slice", F.max("start").over(window).alias("started_at"))
    return lookup_join(
        bucketed, materialize(session_starts, "sessions"), [*key_cols, "slice"]
    ).drop("slice")


def _time_bucket(time_col: str, bucket_size: timedelta) -> Column:
    seconds = F.expr(
        f"cast(`{time_col}` - TIMESTAMP_NTZ '1970-01-01 00:00:00' AS decimal(18, 6))"
    )
    return F.floor(
        seconds * 1_000_000 / (bucket_size // timedelta(microseconds=1))
    ).alias("slice")
