"""Daily student headcounts per school."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rollbook.entities.calendars import get_instructional_days
from rollbook.sources.extract import Extract
from rollbook.sources.parquet import read_extract

_SCHOOL_YEAR_KEY = ["school_id", "school_year"]

# Sentinel epoch days beyond any real date, used for an association's null begin and end dates.
_ALWAYS, _FOREVER = -(1 << 31) + 1, (1 << 31) - 1


def build_enrollment_intervals(associations: DataFrame) -> DataFrame:
    """Build non-overlapping [`first`, `stop`) epoch-day intervals per student, school and year.

    Associations with the same begin date are pre-aggregated, so each window partition has at most
    one row per date, regardless of how many associations a student has.
    """
    intervals = (
        associations.selectExpr(
            *_SCHOOL_YEAR_KEY,
            "usi",
            f"coalesce(unix_date(begin_date), {_ALWAYS}) AS first",
            f"coalesce(unix_date(end_date), {_FOREVER}) AS stop",
        )
        .filter("first < stop")
        .groupBy(*_SCHOOL_YEAR_KEY, "usi", "first")
        .agg(F.max("stop").alias("stop"))
    )
    preceding_window = (
        Window.partitionBy("usi", *_SCHOOL_YEAR_KEY)
        .orderBy("first")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    adjusted_start = F.greatest("first", F.max("stop").over(preceding_window))
    return intervals.withColumn("first", adjusted_start).filter("first < stop")


def compute_daily_headcounts(extract: Extract) -> DataFrame:
    """Count distinct students with an active association per school and instructional day.

    To avoid a range join of students to days, each interval emits +1 at its start and -1 at its
    end. A running total of these deltas by date gives the headcount.
    """
    deltas = build_enrollment_intervals(extract.associations("student")).selectExpr(
        *_SCHOOL_YEAR_KEY,
        "stack(2, first, 1, stop, -1) AS (day, move)",
        "false AS has_lessons",
    )
    instructional_days = get_instructional_days(extract).selectExpr(
        *_SCHOOL_YEAR_KEY,
        "unix_date(calendar_date) AS day",
        "0 AS move",
        "true AS has_lessons",
    )
    daily_deltas = (
        deltas.unionByName(instructional_days)
        .groupBy(*_SCHOOL_YEAR_KEY, "day")
        .agg(F.sum("move").alias("move"), F.max("has_lessons").alias("has_lessons"))
    )
    cumulative_window = Window.partitionBy(*_SCHOOL_YEAR_KEY).orderBy("day")
    return (
        daily_deltas.withColumn("students", F.sum("move").over(cumulative_window))
        .filter("has_lessons")
        .selectExpr(
            *_SCHOOL_YEAR_KEY, "date_from_unix_date(day) AS calendar_date", "students"
        )
    )


def daily_school_headcount(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count the students on each school's rosters on every instructional day."""
    return compute_daily_headcounts(read_extract(spark, source_dir))
