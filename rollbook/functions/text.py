"""Strict parsers and normalization helpers for external string input."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

DATE_PATTERN = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
TIMESTAMP_PATTERN = DATE_PATTERN + "(?:T(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]Z)?"

# The format an email address must match to be considered valid.
EMAIL_PATTERN = "[a-zA-Z0-9_.-]+[+]?[a-zA-Z0-9.-]*@[a-zA-Z0-9.-]+[.][a-zA-Z0-9]{2,9}"


def is_full_match(text: Column, pattern: str) -> Column:
    """Check that all of `text` matches `pattern`. Unlike `$`, this rejects a trailing newline."""
    return text.rlike(rf"\A(?:{pattern})\z")


def is_valid_regex(pattern: Column) -> Column:
    """Check whether `pattern` is a valid regex. Using an invalid one would fail the whole job."""
    match_result = F.try_reflect(
        F.lit("java.util.regex.Pattern"), F.lit("matches"), pattern, F.lit("")
    )
    return match_result.isNotNull()


def parse_strict_date(text: Column) -> Column:
    """Parse `text` as a yyyy-MM-dd date, returning null if it is invalid."""
    return F.when(is_full_match(text, DATE_PATTERN), text.try_cast("date"))


def parse_strict_timestamp(text: Column) -> Column:
    """Parse a date (as midnight) or a timestamp like 2024-09-03T07:05:00Z; null if invalid."""
    return F.when(
        is_full_match(text, TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz")
    )


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Return a TIMESTAMP_NTZ literal. A plain literal would be shifted by the local time zone."""
    return F.lit(timestamp.isoformat()).cast("timestamp_ntz")


def normalize_text(column: str) -> Column:
    """Trim and lowercase `column`, for comparing names and addresses."""
    return F.lower(F.trim(column))


def to_boolean_string(condition: Column) -> Column:
    """Format a boolean as 'true' or 'false', per the roster format. Null becomes 'false'."""
    return F.when(condition, "true").otherwise("false")
