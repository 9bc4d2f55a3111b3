"""Deterministic ids: every sourcedId is the MD5 of a natural key, so it is stable across rebuilds.

Consumers store these ids. Changing how one is derived re-keys their data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A unique_id is only unique within a person type; the prefix prevents collisions across types.
USER_ID_PREFIXES = {"student": "STU", "staff": "STA", "contact": "PAR"}

# The key excludes the school year, so a section that recurs every year keeps its class id.
CLASS_KEY = ("local_course_code", "school_id", "section_identifier", "session_name")


def concat_key(*columns: str) -> Column:
    """Concatenate `columns` with '-', treating nulls as empty strings."""
    parts = ", ".join(f"coalesce(cast(`{column}` AS string), '')" for column in columns)
    return F.expr(f"concat_ws('-', {parts})")


def hash_id(column: str) -> Column:
    """Hash a single column, such as an org number or school year, to an id. Nulls stay null."""
    return F.md5(F.col(column).cast("string"))


def session_id(name_column: str = "session_name") -> Column:
    """Return the id of a school session. The session name is case-sensitive."""
    return F.md5(concat_key("school_id", name_column))


def course_id(org_column: str = "district_id") -> Column:
    """Return the id of a course code, scoped to the organization in `org_column`."""
    return F.md5(concat_key(org_column, "course_code"))


def class_key() -> Column:
    """Return the lowercase natural key that is hashed to a class id."""
    return F.lower(concat_key(*CLASS_KEY))


def class_id() -> Column:
    """Return the id of the class that a section is published as."""
    return F.md5(class_key())


def enrollment_key() -> Column:
    """Return the lowercase natural key that is hashed to an enrollment id."""
    return F.lower(concat_key("unique_id", *CLASS_KEY, "begin_date"))


def enrollment_id() -> Column:
    """Return the id of an enrollment, derived from the person, class and begin date."""
    return F.md5(enrollment_key())


def user_id() -> Column:
    """Return the user id for `person_type` and `unique_id`, or null for unknown person types."""
    cases = " ".join(
        f"WHEN '{person_type}' THEN '{prefix}-'"
        for person_type, prefix in USER_ID_PREFIXES.items()
    )
    return F.expr(f"md5(concat(CASE person_type {cases} END, unique_id))")


def pack_id(column: str) -> Column:
    """Encode an id as binary to reduce shuffle size.

    MD5 hex ids shrink by about half. A tag byte keeps other strings from colliding with them.
    """
    id_sql = f"`{column}`"
    hex_sql = f"concat(X'00', unhex({id_sql}))"
    text_sql = f"concat(X'01', binary({id_sql}))"
    return F.expr(
        f"if(rlike({id_sql}, r'\\A[0-9a-f]{{32}}\\z'), {hex_sql}, {text_sql})"
    )


def unpack_id(column: str) -> Column:
    """Decode an id that was encoded with `pack_id`."""
    tag_sql = f"substring(`{column}`, 1, 1)"
    data_sql = f"substring(`{column}`, 2)"
    return F.expr(f"if({tag_sql} = X'00', lower(hex({data_sql})), string({data_sql}))")


def row_digest(df: DataFrame) -> Column:
    """Hash all columns of `df`. Spark's hash functions skip nulls, so null flags are included."""
    parts = (
        f"isnull(`{name}`), "
        + (f"to_json(`{name}`)" if "array" in data_type else f"`{name}`")
        for name, data_type in df.dtypes
    )
    return F.expr(f"xxhash64({', '.join(parts)})")
