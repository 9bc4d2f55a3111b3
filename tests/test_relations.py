"""Tests for nested collections, using hand-computed edge cases."""

from rollbook.relations.accounts import school_members, user_roles, users_merged
from rollbook.relations.courses import course_classes, school_courses
from rollbook.relations.families import households
from rollbook.relations.hierarchy import org_ancestors, org_children
from rollbook.relations.rosters import class_rosters, user_classes
from rollbook.relations.terms import term_classes, term_grading_periods
from tests.support import rows as r
from tests.support.results import collect_by_key, only, values
from tests.support.rows import md5

CLASS_A = md5("art-11-a-fall")
CLASS_B = md5("art-11-b-fall")


def make_class_rows(section_identifier="A", **offering_key):
    section = r.section(section_identifier=section_identifier, **offering_key)
    return [r.offering(**offering_key), section]


def test_class_rosters_merges_sections_with_same_class_id(spark, source):
    other_key = {"school_year": 2024, "local_course_code": "Art"}
    source_dir = source(
        *(
            r.school(),
            make_class_rows(),
            make_class_rows(**other_key),
            r.section(section_identifier="B"),
        ),
        *(r.person(1), r.person(2), r.person(3, "staff")),
        *(
            r.seat(1),
            r.seat(1, **other_key),
            r.seat(2, **other_key),
            r.seat(3, "staff"),
            r.seat(404),
        ),
    )
    rosters_df = class_rosters(spark, source_dir)
    student_ids = sorted([md5("STU-U1"), md5("STU-U2")])
    assert collect_by_key(rosters_df, "class_id", "student_ids") == {
        CLASS_A: student_ids,
        CLASS_B: [],
    }
    assert values(rosters_df, "students", "teacher_ids") == [
        (0, []),
        (2, [md5("STA-U3")]),
    ]


def test_user_classes_ignores_reenrollments_and_sections_without_offering(
    spark, source
):
    source_dir = source(
        *(
            r.school(),
            r.school(12),
            make_class_rows(),
            make_class_rows(school_id=12),
            r.person(1, "staff"),
        ),
        [r.seat(1, "staff", begin_date=r.day(day)) for day in (1, 9)],
        r.seat(1, "staff", school_id=12),
        [r.section(school_year=2024), r.seat(1, "staff", school_year=2024)],
    )
    assert only(user_classes(spark, source_dir)) == {
        "user_id": md5("STA-U1"),
        "school_year": 2025,
        "role": "teacher",
        "schools": 2,
        "class_ids": sorted([CLASS_A, md5("art-12-a-fall")]),
    }


def test_course_classes_groups_by_offering_district_not_defining_org(spark, source):
    source_dir = source(
        *(r.school(), r.school(12, None), r.course(org_id=9)),
        *(r.offering(course_org_id=9), r.section(), make_class_rows(school_year=2024)),
        r.offering(school_id=12),
        r.offering(local_course_code="MISSPELT", course_code="art1"),
    )
    classes_by_course = collect_by_key(
        course_classes(spark, source_dir), "course_id", "class_ids"
    )
    assert classes_by_course == {md5("1-ART1"): [CLASS_A], md5("-ART1"): []}


def test_school_courses_prefers_district_title_then_lowest_org_id(spark, source):
    source_dir = source(
        *(r.school(11, 5), r.school(12, 6)),
        [
            r.course(org_id=org_id, course_title=f"Art of {org_id}")
            for org_id in (9, 5, 3)
        ],
        *(r.offering(), r.offering(session_name="Spring"), r.offering(school_id=12)),
    )
    courses_df = school_courses(spark, source_dir)
    assert values(courses_df, "school_id", "course_id", "title", "offerings") == [
        (11, md5("5-ART1"), "Art of 5", 2),
        (12, md5("6-ART1"), "Art of 3", 1),
    ]


def test_school_members_includes_staff_only_if_primary_role_is_teacher(spark, source):
    source_dir = source(
        *(r.school(), r.code(1, "StaffClass", "Head", "principal", "teacher")),
        *(r.person(1), r.person(2, "staff"), r.person(3, "staff")),
        [
            r.record(1, "studentSchool", org_id=org_id)
            for org_id in (r.SCHOOL, r.SCHOOL, 404)
        ],
        [r.record(usi, "staffSchool", org_id=r.SCHOOL) for usi in (2, 3)],
        [r.seat(usi, "staff") for usi in (2, 3)],
        r.record(3, "staffAssignment", org_id=r.SCHOOL, descriptor_id=1),
    )
    assert values(school_members(spark, source_dir), "role", "user_id") == [
        ("student", md5("STU-U1")),
        ("teacher", md5("STA-U2")),
    ]


def test_term_classes_separates_school_years_with_same_term_id(spark, source):
    source_dir = source(
        *(
            r.school(),
            r.code(1, "Term", "Autumn", "term"),
            r.code(2, "Term", "Half", "semester"),
        ),
        *(
            r.session(1),
            r.session(1, school_year=2024),
            r.session(2, session_name="Half"),
        ),
        *(make_class_rows(), r.section(school_year=2024)),
    )
    assert values(
        term_classes(spark, source_dir), "school_year", "term_id", "class_ids"
    ) == [
        (2024, md5("11-Fall"), []),
        (2025, md5("11-Fall"), [CLASS_A]),
    ]


def test_term_grading_periods_uses_inclusive_bounds_and_excludes_self_matches(
    spark, source
):
    def make_period(name, begin_day, end_day, **columns):
        date_range = {"begin_date": r.day(begin_day), "end_date": r.day(end_day)}
        return r.session(2, session_name=name, **date_range, **columns)

    source_dir = source(
        *(r.school(), r.code(1, "Term", "Both", "term", "gradingPeriod"), r.session(1)),
        r.code(2, "Term", "Quarter", "gradingPeriod"),
        *(
            make_period("Same", 1, 90),
            make_period("Over", 50, 91),
            make_period("Old", 2, 3, school_year=2024),
        ),
    )
    periods_df = term_grading_periods(spark, source_dir)
    assert values(periods_df, "term_name", "period_id") == [("Fall", md5("11-Same"))]


def test_parent_role_is_primary_if_primary_for_any_child(spark, source):
    def make_school_enrollment(usi, org_id, entry_day):
        return r.record(
            usi, "studentSchool", org_id=org_id, entry_date=r.day(entry_day)
        )

    source_dir = source(
        [r.school(school_id) for school_id in (11, 12, 13)],
        *(r.person(1), r.person(2), r.person(9, "contact")),
        *(
            make_school_enrollment(1, 11, 1),
            make_school_enrollment(1, 13, 2),
            make_school_enrollment(1, 12, 3),
            make_school_enrollment(2, 11, 1),
        ),
        [r.record(9, "contactStudent", student_usi=usi) for usi in (1, 2)],
    )
    roles_df = user_roles(spark, source_dir).filter("role = 'parent'")
    assert collect_by_key(roles_df, "org_sourced_id", "role_type") == {
        md5(11): "primary",
        md5(12): "primary",
        md5(13): "secondary",
    }


def test_org_children_lists_direct_children_and_ignores_parent_districts(spark, source):
    source_dir = source(
        *(r.org(9, "state"), r.org(1, "district", state_id=9)),
        r.org(3, "serviceCenter", state_id=9),
        *(
            r.org(2, "district", parent_district_id=1),
            r.school(state_id=9),
            r.school(12, 9),
        ),
    )
    children_df = org_children(spark, source_dir).selectExpr(
        "sourcedId", "children.href"
    )
    assert collect_by_key(children_df, "sourcedId", "href") == {
        md5(9): [f"/orgs/{md5(1)}"],
        md5(1): [f"/orgs/{md5(11)}"],
        md5(2): [],
    }


def test_users_merged_collects_distinct_non_null_values_case_sensitively(spark, source):
    email_flags = {"is_primary": True, "do_not_publish": False}
    source_dir = source(
        *(r.person(1), r.person(9, "contact")),
        [r.record(9, "contactStudent", student_usi=1)] * 2,
        [
            r.record(9, "contactEmail", email_address=email, **email_flags)
            for email in ("a", "A", None)
        ],
    )
    merged_df = users_merged(spark, source_dir)
    assert values(merged_df, "role", "emails", "grades", "org_ids", "source_rows") == [
        ("parent", ["A", "a"], [], [], 6),
        ("student", [], [], [], 1),
    ]


def test_households_connect_through_shared_students_but_not_unknown_ones(spark, source):
    edges = [(5, 2), (5, 3), (6, 3), (6, 3), (6, 404), (7, 404), (8, 2), (8, 4)]
    source_dir = source(
        [r.person(usi) for usi in (2, 3, 4)] + [r.person(8, "staff")],
        [r.person(usi, "contact") for usi in (5, 6, 7)],
        [
            r.record(usi, "contactStudent", student_usi=student_usi)
            for usi, student_usi in edges
        ],
    )
    assert values(
        households(spark, source_dir), "household_id", "usi", "students", "contacts"
    ) == [
        *((2, usi, 2, 2) for usi in (2, 3, 5, 6)),
        (4, 4, 1, 0),
        (7, 7, 0, 1),
    ]


def test_org_ancestors_prefers_parent_district_over_state(spark, source):
    source_dir = source(
        *(r.school(11, district_id=1), r.school(12, district_id=404)),
        r.org(1, "district", parent_district_id=2, state_id=8),
        *(r.org(2, "district", state_id=9), r.org(8, "state"), r.org(9, "state")),
    )
    assert values(
        org_ancestors(spark, source_dir), "org_id", "depth", "ancestor_id"
    ) == [
        *((1, 1, 2), (1, 2, 9)),
        (2, 1, 9),
        *((11, 1, 1), (11, 2, 2), (11, 3, 9)),
    ]
