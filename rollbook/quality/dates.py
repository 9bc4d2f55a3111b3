"""Check that association dates fall within their session."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rollbook.operators.joins import lookup_join
from rollbook.sources.extract import Extract
from rollbook.sources.parquet import read_extract
from rollbook.sources.schemas import ASSOCIATION_KEY, SESSION_KEY


def find_invalid_association_dates(extract: Extract) -> DataFrame:
    """Return the associations that begin or end outside their session, or end before they begin."""
    sessions = extract["school_sessions"].selectExpr(
        *SESSION_KEY, "begin_date AS opens", "end_date AS closes"
    )
    checked = lookup_join(
        extract["section_associations"], sessions, SESSION_KEY
    ).selectExpr(
        *ASSOCIATION_KEY,
        "end_date",
        "(begin_date < opens OR begin_date > closes) IS TRUE AS begins_outside",
        "(end_date < opens OR end_date > closes) IS TRUE AS ends_outside",
        "(end_date < begin_date) IS TRUE AS reversed",
    )
    return checked.filter("begins_outside OR ends_outside OR reversed").distinct()


def enrollments_outside_session(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find the enrollments whose dates are reversed or fall outside their session."""
    return find_invalid_association_dates(read_extract(spark, source_dir))
