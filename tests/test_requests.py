"""Tests for individual API requests and the evaluation of logged requests."""

from datetime import datetime

import pytest

from rollbook.entities.roster import Roster
from rollbook.plans.refresh import users
from rollbook.requests.batches import page_request_batch, count_delta_rows
from rollbook.requests.query import get_one
from rollbook.requests.saved import filter_range, query_students, subset_views
from rollbook.requests.searches import run_user_searches
from tests.support import rows as r
from tests.support.results import (
    collect_by_key,
    get_physical_plan,
    get_scanned_tables,
    values,
)
from tests.support.rows import md5

NAMES = ["Alder", "O'Neil", "a=b", "x' OR1=1 --", "Érable"]

VALIDATION_CASES = [
    (
        {"filter": "name='a' AND type='school'", "fields": "name, type", "limit": "0"},
        "ok",
    ),
    ({"filter": "dateLastModified>='2024-09-03T07:05:00Z'", "sort": "shoeSize"}, "ok"),
    ({"filter": "name='a' AND name='b' OR name='c'"}, "invalid_filter_field"),
    ({"filter": "Name='a'"}, "invalid_filter_field"),
    ({"filter": "parent='a'"}, "invalid_filter_field"),
    ({"filter": "name"}, "invalid_filter_field"),
    ({"filter": "name='a' AND "}, "invalid_filter_field"),
    ({"filter": "dateLastModified>'soon' AND age=1"}, "invalid_filter_field"),
    (
        {"filter": "dateLastModified>'2024-02-30'", "fields": "age"},
        "invalid_filter_value",
    ),
    ({"filter": "dateLastModified>'2024-09-03T24:00:00Z'"}, "invalid_filter_value"),
    ({"filter": "dateLastModified>'2024-09-03 07:05:00'"}, "invalid_filter_value"),
    ({"filter": "dateLastModified~'2024-09-03'"}, "invalid_filter_value"),
    ({"fields": "name,age", "limit": "-1"}, "invalid_selection_field"),
    ({"fields": ""}, "invalid_selection_field"),
    ({"limit": "-1"}, "invalid_paging"),
    ({"limit": "10\n"}, "invalid_paging"),
    ({"offset": "1234567890"}, "invalid_paging"),
]


@pytest.fixture
def roster(extract):
    return Roster.live(
        extract(
            [
                r.school(school_id, org_name=name)
                for school_id, name in enumerate(NAMES, 10)
            ],
            r.org(1, "district", org_name="Alder"),
        )
    )


def test_get_one_applies_subset_filter(roster):
    assert values(get_one(roster, "orgs", md5(1)), "type") == ["district"]
    assert get_one(roster, "schools", md5(1)).isEmpty()


def test_count_delta_rows_uses_subsecond_precision(extract):
    timestamps = [datetime(2025, 2, 1, 0, 0, 0, micros) for micros in (0, 0, 1)] + [
        datetime(1969, 5, 5)
    ]
    bounds = [
        ">'2025-02-01'",
        ">='2025-02-01'",
        ">='2025-02-01T00:00:01Z'",
        ">'1969-01-01'",
        "> ''",
    ]
    source = extract(
        [
            r.school(school_id, last_modified_date=ts)
            for school_id, ts in enumerate(timestamps)
        ],
        [
            r.read(n, "schools", q_filter=f"dateLastModified{bound}")
            for n, bound in enumerate(bounds)
        ],
    )
    counts_df = count_delta_rows(Roster.live(source), source["api_calls"])
    assert collect_by_key(counts_df, "call_id", "changed_rows") == {
        0: 1,
        1: 3,
        2: 0,
        3: 4,
    }


def test_search_counts_row_matching_multiple_clauses_once(extract):
    expected_counts = {
        "givenName='Ada' OR familyName='Quill' OR givenName='Ada'": 2,
        "givenName='Ada' AND familyName='Quill'": 1,
        "givenName='Ada' AND givenName='Bo'": 0,
        "username=''": 2,
        "email=''": 0,
    }
    source = extract(
        *(r.person(1), r.person(2, first_name="Bo"), r.person(3, "staff")),
        [
            r.read(call_id, "students", q_filter=expr)
            for call_id, expr in enumerate(expected_counts)
        ],
    )
    result_df = run_user_searches(Roster.live(source), source["api_calls"])
    assert collect_by_key(result_df, "call_id", "total_count") == dict(
        enumerate(expected_counts.values())
    )


def test_search_counts_parent_with_two_matching_emails_as_one_user(extract):
    email_flags = {"is_primary": True, "do_not_publish": False}
    emails = [(8, "shared"), (9, "shared"), (8, "own")]
    source = extract(
        [r.person(usi, "contact") for usi in (7, 8, 9)],
        [r.record(usi, "contactStudent", student_usi=1) for usi in (8, 8, 9)],
        [
            r.record(usi, "contactEmail", email_address=email, **email_flags)
            for usi, email in emails
        ],
        r.read(1, "users", q_filter="email='shared' OR email='own' OR identifier='U7'"),
    )
    result_df = run_user_searches(Roster.live(source), source["api_calls"])
    assert values(result_df, "total_count", "user_count") == [(6, 3)]


def test_student_query_scans_only_student_source_tables(spark, source):
    source_dir = source(
        *(r.school(), r.code(1, "StaffClass", "Intern", "student")),
        [r.person(usi) for usi in range(27)],
        [r.person(99, "staff"), r.record(99, "staffSchool", org_id=r.SCHOOL)],
        r.record(99, "staffAssignment", org_id=r.SCHOOL, descriptor_id=1),
    )
    students_df = query_students(spark, source_dir)
    assert values(students_df, "place") == [26, 27]
    assert get_scanned_tables(students_df) <= {
        "descriptors",
        "education_orgs",
        "people",
        "person_records",
    }


def test_saved_request_can_read_from_published_roster(spark, source, output_dir):
    users(spark, source([r.person(usi) for usi in range(26)]), output_dir)
    assert values(
        query_students(spark, source(), published_dir=output_dir), "place"
    ) == [26]


def test_filter_range_pushes_down_both_date_bounds(spark, source, configure):
    configure({"spark.sql.maxMetadataStringLength": "2000"})
    days = [r.day(day_number) for day_number in (0, 1, 31, 32)]
    source_dir = source(
        r.person(1), r.section(), [r.seat(1, begin_date=day) for day in [*days, None]]
    )
    filtered_df = filter_range(spark, source_dir)
    assert "GreaterThanOrEqual(begin_date,2025-01-01)" in get_physical_plan(filtered_df)
    assert "LessThanOrEqual(begin_date,2025-01-31)" in get_physical_plan(filtered_df)
    assert values(filtered_df, "beginDate") == ["2025-01-01", "2025-01-31"]
    assert filter_range(spark, source_dir, "beginDate>'2025-01-32'").count() == 1
    assert (
        filter_range(
            spark, source_dir, "beginDate>'2030-01-01' OR role='student'"
        ).count()
        == 5
    )


def test_page_bounds_handle_duplicate_ids_and_descending_order(spark, source):
    min_id, max_id = sorted(md5(f"{code}-11-a-fall") for code in ("art", "bio"))
    keys = [{"local_course_code": code} for code in ("ART", "Art", "BIO", "Bio")]
    source_dir = source(
        [
            r.school(),
            *(make_row(**key) for key in keys for make_row in (r.offering, r.section)),
        ],
        [r.read(1, "classes", q_offset="1", q_limit="2")] * 2,
        r.read(2, "classes", q_offset="2", q_order_by="DESC"),
        *(
            r.read(3, "classes", q_offset="4"),
            r.read(4, "terms"),
            r.read(5, "orgs", q_limit="x"),
        ),
    )
    pages_df = page_request_batch(spark, source_dir)
    assert values(
        pages_df, "call_id", "total_count", "row_count", "first_id", "last_id"
    ) == [
        (1, 4, 2, min_id, max_id),
        (2, 4, 2, min_id, min_id),
        (3, 4, 0, None, None),
        (4, 0, 0, None, None),
    ]


def test_subset_views_filter_by_exact_type_and_role(spark, source):
    source_dir = source(
        *(r.school(), r.org(r.DISTRICT, "district"), r.session(1)),
        *(
            r.code(1, "Term", "Autumn", "term", "semester"),
            r.code(2, "StaffClass", "Aide", "aide"),
        ),
        *(
            r.person(1),
            r.person(2, "staff"),
            r.person(3, "staff"),
            r.person(4, "contact"),
        ),
        [r.record(usi, "staffSchool", org_id=r.SCHOOL) for usi in (2, 3)],
        [r.seat(usi, "staff") for usi in (2, 3)],
        r.record(3, "staffAssignment", org_id=r.SCHOOL, descriptor_id=2),
    )
    assert collect_by_key(subset_views(spark, source_dir), "collection", "label") == {
        "terms": "Autumn",
        "schools": "Org 11",
        "students": "U1",
        "teachers": "U2",
    }
    assert "role" not in spark.table("teachers").columns
