"""School calendars: instructional days and school year date ranges."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.functions.ordering import collect_sorted_set
from rollbook.sources.extract import Extract
from rollbook.sources.parquet import read_extract

_SCHOOL_YEAR_KEY = ["school_id", "school_year"]
_DISTRICT_YEAR_KEY = ["district_id", "school_year"]


def get_instructional_days(extract: Extract) -> DataFrame:
    """Return calendar rows that have an instructional event, with the event's code_value."""
    events_df = extract.crosswalk.meaning("Calendar", "TRUE", "event_descriptor_id")
    return extract["calendar_dates"].join(events_df, "event_descriptor_id")


def get_instructional_date_ranges(extract: Extract) -> DataFrame:
    """Return each school year's first and last instructional day per calendar and per school.

    School-level rollup rows have a null calendar_code.
    """
    calendar_key = [*_SCHOOL_YEAR_KEY, "calendar_code"]
    event_ranges_df = (
        get_instructional_days(extract)
        .groupBy(*calendar_key, "code_value")
        .agg(*_date_range_aggs())
    )
    return event_ranges_df.groupingSets(
        [calendar_key, _SCHOOL_YEAR_KEY], *calendar_key
    ).agg(
        F.min("first_day").alias("first_day"),
        F.max("last_day").alias("last_day"),
        collect_sorted_set("code_value").alias("event_codes"),
    )


def derive_district_years(extract: Extract) -> DataFrame:
    """Derive each district's school years from the mode of its schools' first and last days.

    Ties resolve to the earliest date. Schools with a null district_id form one group.
    """
    return (
        _get_school_year_ranges(extract)
        .groupBy(*_DISTRICT_YEAR_KEY)
        .agg(*_date_mode_aggs())
    )


def summarize_district_year_agreement(extract: Extract) -> DataFrame:
    """Return district years with counts of all schools and of those whose dates differ."""
    school_ranges_df = _get_school_year_ranges(extract)
    district_years_df = school_ranges_df.groupBy(*_DISTRICT_YEAR_KEY).agg(
        *_date_mode_aggs(), F.count("*").alias("schools")
    )
    range_key = [*_DISTRICT_YEAR_KEY, "first_day", "last_day"]
    range_counts_df = school_ranges_df.groupBy(F.struct(*range_key).alias("span")).agg(
        F.count("*").alias("agreeing")
    )
    return district_years_df.join(
        range_counts_df, F.struct(*range_key) == F.col("span"), "left"
    ).selectExpr(
        *range_key, "schools", "schools - coalesce(agreeing, 0) AS differing_schools"
    )


def calendar_windows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find each school year's first and last instructional day, per calendar and per school."""
    return get_instructional_date_ranges(read_extract(spark, source_dir))


def school_year_spans(spark: SparkSession, source_dir: str) -> DataFrame:
    """Derive each district's school year dates and count the schools whose dates differ."""
    return summarize_district_year_agreement(read_extract(spark, source_dir))


def _get_school_year_ranges(extract: Extract) -> DataFrame:
    date_ranges_df = (
        get_instructional_days(extract)
        .groupBy(*_SCHOOL_YEAR_KEY)
        .agg(*_date_range_aggs())
    )
    return extract.with_district(date_ranges_df)


def _date_range_aggs() -> list[Column]:
    return [
        F.min("calendar_date").alias("first_day"),
        F.max("calendar_date").alias("last_day"),
    ]


def _date_mode_aggs() -> list[Column]:
    return [
        F.mode(column, deterministic=True).alias(column)
        for column in ("first_day", "last_day")
    ]
