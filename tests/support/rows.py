"""Source row builders for tests. Each builder supplies defaults that a test can override.

All people, addresses and payloads built with these helpers are synthetic.
"""

import hashlib
import json
import uuid
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from rollbook.sources.schemas import TABLE_SCHEMAS

DEFAULT_MODIFIED_AT = datetime(2025, 1, 1)
DEFAULT_SENT_AT = datetime(2025, 3, 2)
SCHOOL, DISTRICT = 11, 1

_SESSION_DEFAULTS = {"school_id": SCHOOL, "school_year": 2025, "session_name": "Fall"}
_OFFERING_DEFAULTS = {**_SESSION_DEFAULTS, "local_course_code": "ART"}
_SECTION_DEFAULTS = {**_OFFERING_DEFAULTS, "section_identifier": "A"}

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<string>": pa.list_(pa.string()),
}


def md5(text):
    return hashlib.md5(str(text).encode()).hexdigest()


def day(day_number):
    """Return the date for `day_number`, where day 1 is 2025-01-01."""
    return date(2024, 12, 31) + timedelta(days=day_number)


def code(descriptor_id, kind, code_value, *mapped_values, namespace="core"):
    """Build a descriptor row and its mappings to the roster vocabulary."""
    key = {"namespace": f"uri://{namespace}/{kind}", "code_value": code_value}
    target = {"mapped_namespace": f"uri://roster/{kind}"}
    return [
        (
            "descriptors",
            {"descriptor_id": descriptor_id, "short_description": code_value, **key},
        ),
        *(
            ("descriptor_mappings", {**key, **target, "mapped_value": v})
            for v in mapped_values
        ),
    ]


def org(org_id, org_type, **columns):
    names = {"org_uuid": f"uuid-{org_id}", "org_name": f"Org {org_id}"}
    return _make_row(
        "education_orgs", {"org_id": org_id, "org_type": org_type, **names}, columns
    )


def school(org_id=SCHOOL, district_id=DISTRICT, **columns):
    return org(org_id, "school", district_id=district_id, **columns)


def schools(names):
    """Build one school row per name, with sequential IDs starting at 0."""
    return [school(org_id, org_name=name) for org_id, name in enumerate(names)]


def session(term_descriptor_id, **columns):
    date_range = {
        "begin_date": day(1),
        "end_date": day(90),
        "total_instructional_days": 60,
    }
    defaults = {
        **_SESSION_DEFAULTS,
        **date_range,
        "term_descriptor_id": term_descriptor_id,
    }
    return _make_row("school_sessions", defaults, columns)


def calendar_day(day_number, event_descriptor_id, **columns):
    calendar = {"school_id": SCHOOL, "school_year": 2025, "calendar_code": "main"}
    event = {
        "calendar_date": day(day_number),
        "event_descriptor_id": event_descriptor_id,
    }
    return _make_row("calendar_dates", {**calendar, **event}, columns)


def course(**columns):
    defaults = {"course_code": "ART1", "org_id": DISTRICT, "course_title": "Art"}
    return _make_row("course_catalog", defaults, columns)


def offering(**columns):
    defaults = {**_OFFERING_DEFAULTS, "course_code": "ART1", "course_org_id": DISTRICT}
    return _make_row("course_offerings", defaults, columns)


def section(**columns):
    return _make_row("sections", _SECTION_DEFAULTS, columns)


def person(usi, person_type="student", **columns):
    names = {"unique_id": f"U{usi}", "first_name": "Ada", "last_surname": "Quill"}
    return _make_row(
        "people", {"usi": usi, "person_type": person_type, **names}, columns
    )


def record(usi, kind, **columns):
    return "person_records", {"usi": usi, "kind": kind, **columns}


def seat(usi, person_type="student", **columns):
    defaults = {"usi": usi, "person_type": person_type, **_SECTION_DEFAULTS}
    return _make_row("section_associations", defaults, columns)


def write(call_id, resource_name, body, **columns):
    """Build a POST call sent `call_id` minutes after DEFAULT_SENT_AT, serializing a dict body to JSON."""
    payload = json.dumps(body) if isinstance(body, dict) else body
    return _make_api_call(call_id, "POST", resource_name, {"body": payload, **columns})


def read(call_id, resource_name, **columns):
    return _make_api_call(
        call_id, "GET", resource_name, {"scopes": "roster.readonly", **columns}
    )


def session_body(**overrides):
    return {
        "schoolReference": {"schoolId": SCHOOL},
        "schoolYearTypeReference": {"schoolYear": 2025},
        "sessionName": "Fall",
        "beginDate": "2025-01-01",
        "endDate": "2025-03-31",
        "termDescriptor": "uri://core/Term#Autumn",
        "totalInstructionalDays": 60,
        **overrides,
    }


def student_section_body(usi, **overrides):
    return {
        "studentReference": {"studentUniqueId": f"U{usi}"},
        "sectionReference": {
            "schoolId": SCHOOL,
            "schoolYear": 2025,
            "sessionName": "Fall",
            "localCourseCode": "ART",
            "sectionIdentifier": "A",
        },
        "beginDate": "2025-01-01",
        **overrides,
    }


def write_source(source_dir, rows):
    """Append `rows` to the extract in `source_dir` as one new file per table, creating missing tables."""
    rows_by_table = {table: [] for table in TABLE_SCHEMAS}
    for item in rows:
        for table, row in item if isinstance(item, list) else [item]:
            assert row.keys() <= TABLE_SCHEMAS[table].keys(), row
            rows_by_table[table].append(row)
    for table, table_rows in rows_by_table.items():
        path = Path(source_dir) / f"{table}.parquet"
        if table_rows or not path.exists():
            path.mkdir(parents=True, exist_ok=True)
            schema = pa.schema(
                {
                    name: _ARROW_TYPES[dtype]
                    for name, dtype in TABLE_SCHEMAS[table].items()
                }
            )
            file = path / f"{uuid.uuid4()}.parquet"
            pq.write_table(pa.Table.from_pylist(table_rows, schema), file)
    return str(source_dir)


def rewrite_table(source_dir, table, transform):
    """Apply `transform` to each Parquet file of a table, overwriting the file in place."""
    for file in (Path(source_dir) / f"{table}.parquet").iterdir():
        pq.write_table(transform(pq.read_table(file)), file)


def read_source(source_dir, table):
    """Read a source table as the (table, row) pairs that `write_source` accepts."""
    return [
        (table, row)
        for row in pq.read_table(Path(source_dir) / f"{table}.parquet").to_pylist()
    ]


def _make_api_call(call_id, http_method, resource_name, columns):
    sent_at = DEFAULT_SENT_AT + timedelta(minutes=call_id)
    call = {
        "call_id": call_id,
        "http_method": http_method,
        "resource_name": resource_name,
    }
    return "api_calls", {**call, "sent_at": sent_at, "logged_at": sent_at, **columns}


def _make_row(table, defaults, columns):
    audit_columns = (
        {"last_modified_date": DEFAULT_MODIFIED_AT}
        if "last_modified_date" in TABLE_SCHEMAS[table]
        else {}
    )
    return table, {**audit_columns, **defaults, **columns}
