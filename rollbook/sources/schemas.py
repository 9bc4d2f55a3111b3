"""Declared schemas and keys of the source extract."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

SESSION_KEY = ["school_id", "school_year", "session_name"]
OFFERING_KEY = [*SESSION_KEY, "local_course_code"]
SECTION_KEY = [*OFFERING_KEY, "section_identifier"]
ASSOCIATION_KEY = ["usi", *SECTION_KEY, "begin_date"]

_SESSION_COLUMNS = {
    "school_id": "bigint",
    "school_year": "int",
    "session_name": "string",
}
_OFFERING_COLUMNS = {**_SESSION_COLUMNS, "local_course_code": "string"}
_SECTION_COLUMNS = {**_OFFERING_COLUMNS, "section_identifier": "string"}

TABLE_SCHEMAS = {
    "descriptors": {
        "descriptor_id": "bigint",
        "namespace": "string",
        "code_value": "string",
        "short_description": "string",
        "description": "string",
    },
    "descriptor_mappings": {
        "namespace": "string",
        "code_value": "string",
        "mapped_namespace": "string",
        "mapped_value": "string",
    },
    "education_orgs": {
        "org_id": "bigint",
        "org_uuid": "string",
        "org_type": "string",
        "org_name": "string",
        "district_id": "bigint",
        "state_id": "bigint",
        "parent_district_id": "bigint",
        "last_modified_date": "timestamp_ntz",
    },
    "school_sessions": {
        **_SESSION_COLUMNS,
        "begin_date": "date",
        "end_date": "date",
        "term_descriptor_id": "bigint",
        "total_instructional_days": "int",
        "last_modified_date": "timestamp_ntz",
    },
    "calendar_dates": {
        "school_id": "bigint",
        "school_year": "int",
        "calendar_code": "string",
        "calendar_date": "date",
        "event_descriptor_id": "bigint",
    },
    "course_catalog": {
        "course_code": "string",
        "org_id": "bigint",
        "course_title": "string",
        "last_modified_date": "timestamp_ntz",
    },
    "course_offerings": {
        **_OFFERING_COLUMNS,
        "local_course_title": "string",
        "course_code": "string",
        "course_org_id": "bigint",
    },
    "sections": {
        **_SECTION_COLUMNS,
        "classroom_code": "string",
        "class_periods": "array<string>",
        "last_modified_date": "timestamp_ntz",
    },
    "people": {
        "usi": "bigint",
        "person_type": "string",
        "unique_id": "string",
        "first_name": "string",
        "middle_name": "string",
        "last_surname": "string",
        "preferred_first_name": "string",
        "preferred_last_surname": "string",
        "birth_date": "date",
        "birth_city": "string",
        "sex_descriptor_id": "bigint",
        "country_descriptor_id": "bigint",
        "state_descriptor_id": "bigint",
        "last_modified_date": "timestamp_ntz",
    },
    "person_records": {
        "usi": "bigint",
        "kind": "string",
        "org_id": "bigint",
        "descriptor_id": "bigint",
        "student_usi": "bigint",
        "school_year": "int",
        "entry_date": "date",
        "exit_date": "date",
        "is_primary": "boolean",
        "is_hispanic": "boolean",
        "do_not_publish": "boolean",
        "email_address": "string",
        "identification_code": "string",
        "contact_title": "string",
        "create_date": "timestamp_ntz",
        "last_modified_date": "timestamp_ntz",
    },
    "section_associations": {
        "usi": "bigint",
        "person_type": "string",
        **_SECTION_COLUMNS,
        "begin_date": "date",
        "end_date": "date",
        "position_descriptor_id": "bigint",
        "last_modified_date": "timestamp_ntz",
    },
    "api_calls": {
        "call_id": "bigint",
        "sent_at": "timestamp_ntz",
        "logged_at": "timestamp_ntz",
        "client_key": "string",
        "scopes": "string",
        "http_method": "string",
        "resource_name": "string",
        "resource_id": "string",
        "q_filter": "string",
        "q_fields": "string",
        "q_sort": "string",
        "q_order_by": "string",
        "q_limit": "string",
        "q_offset": "string",
        "body": "string",
    },
}

# The tables that entities are built from. The call log is not needed for a refresh.
ROSTER_TABLES = tuple(name for name in TABLE_SCHEMAS if name != "api_calls")


def to_ddl(columns: Mapping[str, str]) -> str:
    """Format a column-to-type mapping as a Spark DDL schema string."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in columns.items())


def conform_to_schema(df: DataFrame, table: str) -> DataFrame:
    """Select and cast the columns of `df` to match the schema of `table`.

    Column matching ignores case and underscores. Missing columns are filled with nulls.
    """
    source_columns = {
        column.replace("_", "").lower(): f"`{column}`" for column in df.columns
    }
    return df.selectExpr(
        *(
            f"cast({source_columns.get(column.replace('_', ''), 'NULL')} AS {data_type}) AS {column}"
            for column, data_type in TABLE_SCHEMAS[table].items()
        )
    )
