"""Generate dirty test data by injecting nulls and duplicate rows into a copy of an extract."""

import random

from rollbook.sources.schemas import ASSOCIATION_KEY, TABLE_SCHEMAS
from tests.support.rows import read_source, write_source

_NULLABLE_COLUMNS = {
    "descriptors": ["description"],
    "education_orgs": ["district_id", "state_id", "parent_district_id"],
    "calendar_dates": ["event_descriptor_id"],
    "course_offerings": ["local_course_title"],
    "sections": ["classroom_code", "class_periods"],
    "people": [
        "middle_name",
        "birth_date",
        "sex_descriptor_id",
        "country_descriptor_id",
    ],
    "person_records": [
        name for name in TABLE_SCHEMAS["person_records"] if name not in ("usi", "kind")
    ],
    "section_associations": ["begin_date", "end_date", "position_descriptor_id"],
    "api_calls": [
        "scopes",
        "resource_id",
        "q_filter",
        "q_sort",
        "q_limit",
        "q_offset",
        "body",
    ],
}

_TABLES_ALLOWING_DUPLICATES = (
    "descriptor_mappings",
    "calendar_dates",
    "person_records",
    "section_associations",
    "api_calls",
)

# Rows with the same key must be exact duplicates.
_KEY_COLUMNS = {"section_associations": ASSOCIATION_KEY, "api_calls": ["call_id"]}


def write_dirty_copy(source_dir, output_dir, seed=0, fraction=0.12):
    """Copy an extract, nulling optional values and duplicating eligible rows with probability `fraction`."""
    rng = random.Random(seed)
    rows = []
    for table in TABLE_SCHEMAS:
        first_row_by_key = {}
        for _, row in read_source(source_dir, table):
            row |= {
                name: None
                for name in _NULLABLE_COLUMNS.get(table, ())
                if rng.random() < fraction
            }
            if table in _KEY_COLUMNS:
                row = first_row_by_key.setdefault(
                    tuple(map(row.get, _KEY_COLUMNS[table])), row
                )
            should_duplicate = (
                table in _TABLES_ALLOWING_DUPLICATES and rng.random() < fraction
            )
            rows += [(table, row)] * (3 if should_duplicate else 1)
    rng.shuffle(rows)
    write_source(output_dir, rows[::2])
    return write_source(output_dir, rows[1::2])
