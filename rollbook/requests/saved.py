"""Saved queries, run against the roster in `published_dir` if given, otherwise the source."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rollbook.entities.catalog import SUBSETS
from rollbook.entities.roster import Roster, open_roster
from rollbook.entities.users import student_users
from rollbook.operators.grouping import union_by_name
from rollbook.requests.query import (
    Request,
    all_pages,
    build_date_pushdown_filter,
    page,
    search,
)
from rollbook.sources.parquet import read_extract

# The display label column for each entity that has subsets.
_LABEL_COLUMNS = {"academicSessions": "title", "orgs": "name", "users": "identifier"}

# Student directory for family names D through O, using English collation.
STUDENT_DIRECTORY = Request(
    "students",
    filter="familyName>='d' AND familyName<'P'",
    fields="sourcedId,givenName,familyName",
    sort="familyName,givenName",
    locale="en",
)


def subset_views(
    spark: SparkSession, source_dir: str, published_dir: str | None = None
) -> DataFrame:
    """Register the five subsets as Spark SQL views and list the records in each."""
    open_roster(spark, source_dir, published_dir).create_views(SUBSETS)
    return union_by_name(
        spark.table(name).selectExpr(
            f"'{name}' AS collection",
            "sourcedId",
            "dateLastModified",
            f"{_LABEL_COLUMNS[subset.entity.name]} AS label",
        )
        for name, subset in SUBSETS.items()
    )


def query_students(
    spark: SparkSession, source_dir: str, published_dir: str | None = None
) -> DataFrame:
    """Fetch a page of recently modified students with family names from M onward."""
    request = Request(
        "students",
        filter="familyName>='M' AND dateLastModified>'2024-01-01'",
        fields="sourcedId,givenName,familyName,email",
        sort="familyName,givenName",
        offset=25,
    )
    return page(_load_student_roster(spark, source_dir, published_dir), request)


def dictionary_order_pages(
    spark: SparkSession,
    source_dir: str,
    request: Request = STUDENT_DIRECTORY,
    published_dir: str | None = None,
) -> DataFrame:
    """Paginate students using locale collation: de la Cruz sorts under D, Émile under E."""
    load_roster = (
        _load_student_roster if request.collection == "students" else open_roster
    )
    return all_pages(load_roster(spark, source_dir, published_dir), request)


def page_sort_desc(
    spark: SparkSession,
    source_dir: str,
    sort: str = "title, shoeSize, location",
    order_by: str = "DESC",
    published_dir: str | None = None,
) -> DataFrame:
    """Fetch the first page of classes in the requested order; unknown sort fields are ignored."""
    request = Request(
        "classes", fields="sourcedId,title,location", sort=sort, order_by=order_by
    )
    return page(open_roster(spark, source_dir, published_dir), request)


def page_limit_offset(
    spark: SparkSession,
    source_dir: str,
    limit: int | str = 100,
    offset: int | str = 2000,
    fields: str = "sourcedId,status,beginDate",
    published_dir: str | None = None,
) -> DataFrame:
    """Fetch a page of enrollments at a large offset, in the default sort order."""
    request = Request("enrollments", fields=fields, limit=limit, offset=offset)
    return page(open_roster(spark, source_dir, published_dir), request)


def filter_and(
    spark: SparkSession,
    source_dir: str,
    filter_expr: str = "familyName=\"Brevanto\" AND dateLastModified>'2023-01-01'",
    published_dir: str | None = None,
) -> DataFrame:
    """Find the users with a given family name whose records were modified after a date."""
    fields = "sourcedId,identifier,givenName,familyName,dateLastModified"
    request = Request("users", filter_expr, fields)
    return search(open_roster(spark, source_dir, published_dir), request)


def filter_or(
    spark: SparkSession,
    source_dir: str,
    filter_expr: str = (
        "asian='true' OR nativeHawaiianOrOtherPacificIslander='true' OR birthDate<'2008-01-01'"
    ),
    published_dir: str | None = None,
) -> DataFrame:
    """Find the demographic records that meet at least one of several conditions."""
    fields = "sourcedId,birthDate,sex,asian,nativeHawaiianOrOtherPacificIslander"
    request = Request("demographics", filter_expr, fields)
    return search(open_roster(spark, source_dir, published_dir), request)


def filter_range(
    spark: SparkSession,
    source_dir: str,
    filter_expr: str = "beginDate>='2025-01-01' AND beginDate<='2025-01-31'",
    published_dir: str | None = None,
) -> DataFrame:
    """Find the enrollments that begin within a date range."""
    request = Request(
        "enrollments", filter_expr, "sourcedId,role,beginDate,endDate,dateLastModified"
    )
    if published_dir:
        return search(open_roster(spark, source_dir, published_dir), request)
    extract = read_extract(spark, source_dir)
    date_filter = build_date_pushdown_filter(
        request, {"beginDate": "begin_date", "endDate": "end_date"}
    )
    associations = extract["section_associations"].filter(date_filter)
    return search(
        Roster.live(extract.replacing(section_associations=associations)), request
    )


def filter_not_equal(
    spark: SparkSession,
    source_dir: str,
    filter_expr: str = "location!='Online'",
    published_dir: str | None = None,
) -> DataFrame:
    """Find the classes with a non-null location that differs from the given value."""
    fields = "sourcedId,title,classCode,location"
    request = Request("classes", filter_expr, fields)
    return search(open_roster(spark, source_dir, published_dir), request)


def filter_regex(
    spark: SparkSession,
    source_dir: str,
    filter_expr: str = "title~'(Inquiry|Practice|Patterns) [1-3]'",
    published_dir: str | None = None,
) -> DataFrame:
    """Find the courses whose title matches a regular expression."""
    fields = "sourcedId,title,courseCode,schoolYear"
    request = Request("courses", filter_expr, fields)
    return search(open_roster(spark, source_dir, published_dir), request)


def _load_student_roster(
    spark: SparkSession, source_dir: str, published_dir: str | None
) -> Roster:
    """Load a roster for student queries, skipping other user types when building from source."""
    if published_dir:
        return open_roster(spark, source_dir, published_dir)
    return Roster(lambda _: student_users(read_extract(spark, source_dir)))
