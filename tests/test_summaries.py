"""Tests for calendar, people and class summary jobs, using hand-computed synthetic cases."""

from datetime import date

from rollbook.entities.calendars import calendar_windows
from rollbook.people.emails import parent_email
from rollbook.people.identifiers import user_identifiers
from rollbook.people.staff import district_staff_classification, staff_roles
from rollbook.reports.mailing import class_parent_emails
from rollbook.reports.population import org_demographics
from rollbook.reports.teaching import primary_teachers
from tests.support import rows as r
from tests.support.results import only, values
from tests.support.rows import md5


def make_contact_email(usi, address, is_primary=True, do_not_publish=False):
    flags = {"is_primary": is_primary, "do_not_publish": do_not_publish}
    return r.record(usi, "contactEmail", email_address=address, **flags)


def test_parent_email_must_be_explicitly_primary_and_publishable(spark, source):
    source_dir = source(
        [
            make_contact_email(1, "ok"),
            make_contact_email(1, "ok"),
            make_contact_email(1, None),
        ],
        [make_contact_email(2, "no", is_primary=flag) for flag in (None, False)],
        [make_contact_email(3, "no", do_not_publish=flag) for flag in (None, True)],
    )
    assert only(parent_email(spark, source_dir)) == {"usi": 1, "email": "ok"}


def test_staff_roles_ranks_school_with_null_create_date_as_latest(spark, source):
    create_dates = {100: None, 12: None, 9: r.DEFAULT_MODIFIED_AT}
    source_dir = source(
        [r.school(school_id) for school_id in create_dates],
        [
            r.record(1, "staffSchool", org_id=n, create_date=ts)
            for n, ts in create_dates.items()
        ],
        *(r.code(1, "StaffClass", "Aide", "aide"), r.seat(1, "staff", school_id=12)),
        [r.record(1, "staffAssignment", org_id=9, descriptor_id=n) for n in (1, 404)],
    )
    row = only(staff_roles(spark, source_dir))
    assert row["latest_school_id"] == 12
    roles = [
        (role["org"]["sourcedId"], role["role"], role["roleType"])
        for role in row["roles"]
    ]
    assert roles == [
        (md5(9), None, "secondary"),
        (md5(9), "aide", "secondary"),
        (md5(12), None, "primary"),
        (md5(100), None, "secondary"),
    ]


def test_any_instructional_event_extends_calendar_and_school_windows(spark, source):
    source_dir = source(
        *(
            r.code(1, "Calendar", "Lessons", "TRUE"),
            r.code(2, "Calendar", "Half day", "TRUE"),
        ),
        r.code(3, "Calendar", "Holiday", "true"),
        [r.calendar_day(*event) for event in [(1, 3), (2, 3), (2, 1), (8, None)]],
        r.calendar_day(5, 2, calendar_code="night"),
    )
    windows_df = calendar_windows(spark, source_dir)
    assert values(
        windows_df, "calendar_code", "first_day", "last_day", "event_codes"
    ) == [
        (None, r.day(2), r.day(5), ["Half day", "Lessons"]),
        ("main", r.day(2), r.day(2), ["Lessons"]),
        ("night", r.day(5), r.day(5), ["Half day"]),
    ]


def test_user_identifiers_groups_by_issuer_for_students_but_not_staff(spark, source):
    def make_id_record(usi, kind, org_id, code, system_id=1):
        return r.record(
            usi, kind, org_id=org_id, descriptor_id=system_id, identification_code=code
        )

    source_dir = source(
        *(r.code(1, "StudentId", "State"), r.person(1), r.person(2, "staff")),
        make_id_record(1, "studentIdCode", None, "007"),
        [make_id_record(1, "studentIdCode", 5, code) for code in ("b", None, "b")],
        [
            make_id_record(2, "staffIdCode", *args)
            for args in [(5, "y"), (6, "x"), (6, "unknown", 404)]
        ],
        make_id_record(2, "studentIdCode", 5, "wrong kind"),
    )
    assert values(
        user_identifiers(spark, source_dir), "usi", "org_id", "ids.identifier"
    ) == [
        (1, None, ["007"]),
        (1, 5, [None, "b", "b"]),
        (2, None, ["x", "y"]),
    ]


def test_district_staff_classification_requires_known_district_and_descriptor(
    spark, source
):
    source_dir = source(
        *(r.org(r.DISTRICT, "district"), r.school(), r.school(12, 2)),
        *(
            r.code(1, "StaffClass", "Head", "principal", "teacher"),
            r.code(2, "StaffClass", "Cook"),
        ),
        [r.record(1, "staffSchool", org_id=school_id) for school_id in (11, 12)],
        [
            r.record(1, "staffAssignment", org_id=r.DISTRICT, descriptor_id=n)
            for n in (1, 2, 404)
        ],
        r.record(1, "staffAssignment", org_id=2, descriptor_id=1),
    )
    classifications_df = district_staff_classification(spark, source_dir)
    assert values(classifications_df, "school_id", "job_code", "classification") == [
        (11, "Cook", None),
        (11, "Head", "principal"),
        (11, "Head", "teacher"),
    ]


def test_primary_user_id_requires_exactly_one_primary_teacher(spark, source):
    def make_assignment(usi, identifier, position_id):
        return r.seat(
            usi,
            "staff",
            section_identifier=identifier,
            position_descriptor_id=position_id,
        )

    source_dir = source(
        *(
            r.code(1, "Position", "Lead", "TRUE"),
            r.person(1, "staff"),
            r.person(2, "staff"),
        ),
        [r.section(section_identifier=identifier) for identifier in "ABC"],
        *(
            make_assignment(1, "A", 1),
            make_assignment(1, "A", 1),
            make_assignment(2, "A", None),
            make_assignment(404, "A", 1),
        ),
        *(make_assignment(1, "B", 1), make_assignment(2, "B", 1)),
    )
    report_df = primary_teachers(spark, source_dir)
    assert values(
        report_df, "section_identifier", "teachers", "primaries", "primary_user_id"
    ) == [
        ("A", 2, 1, md5("STA-U1")),
        ("B", 2, 2, None),
        ("C", 0, 0, None),
    ]


def test_org_demographics_counts_multi_school_student_once_per_district(spark, source):
    district_by_school = {11: 1, 12: 1, 13: None}
    source_dir = source(
        *(r.code(1, "Sex", "X", "female", "male"), r.person(1, sex_descriptor_id=1)),
        [r.school(*args) for args in district_by_school.items()],
        [
            row
            for n in district_by_school
            for row in (r.section(school_id=n), r.seat(1, school_id=n))
        ],
    )
    report_df = org_demographics(spark, source_dir)
    assert values(report_df, "level", "org_id", "students", "female", "male") == [
        ("district", 1, 1, 1, 1),
        *(("school", school_id, 1, 1, 1) for school_id in district_by_school),
    ]


def test_class_parent_emails_includes_begin_date_and_excludes_end_date(spark, source):
    as_of_date = date(2025, 2, 3)
    source_dir = source(
        [r.section(), r.person(9, "contact"), *(r.person(usi) for usi in (1, 2, 3))],
        *(r.seat(1), r.seat(2, begin_date=as_of_date), r.seat(3, end_date=as_of_date)),
        [r.record(9, "contactStudent", student_usi=usi) for usi in (1, 1, 2, 3)],
        *(
            make_contact_email(9, "p@example.org"),
            make_contact_email(9, "no", do_not_publish=None),
        ),
    )
    assert values(
        class_parent_emails(spark, source_dir), "parent_id", "email", "children"
    ) == [(md5("PAR-U9"), "p@example.org", 2)]
