"""Tests for the precedence rules that resolve a person's conflicting records."""

from rollbook.people.emails import email_validity, get_staff_emails, get_student_emails
from rollbook.people.staff import classify_staff_schools, get_main_roles
from rollbook.people.students import build_student_role_lists, get_yearly_grade_levels
from tests.support import rows as r
from tests.support.results import collect_by_key, only, values

HOME, WORK, BACKUP = 1, 2, 3
MAIL_TYPES = (
    r.code(HOME, "Mail", "Home/Personal"),
    r.code(WORK, "Mail", "Work"),
    r.code(BACKUP, "Mail", "Backup"),
)


def address(usi, record_type, email_type, email, withheld=None):
    return r.record(
        usi,
        record_type,
        descriptor_id=email_type,
        email_address=email,
        do_not_publish=withheld,
    )


def test_do_not_publish_on_preferred_email_suppresses_all_emails(extract):
    source = extract(
        *MAIL_TYPES,
        *(address(usi, "studentEmail", BACKUP, "backup") for usi in (1, 2, 3, 4)),
        address(1, "studentEmail", HOME, "home"),
        address(2, "studentEmail", HOME, "home", withheld=True),
        *(
            address(3, "studentEmail", HOME, "home", withheld=flag)
            for flag in (False, True)
        ),
        *(
            address(4, "studentEmail", BACKUP, None),
            address(4, "studentEmail", 404, "unknown"),
        ),
    )
    assert collect_by_key(get_student_emails(source), "usi", "email") == {
        1: "home",
        4: "backup",
    }


def test_office_email_is_ranked_by_contact_title_and_ignores_do_not_publish(extract):
    source = extract(
        *MAIL_TYPES,
        *(address(usi, "staffEmail", BACKUP, "own") for usi in (1, 2)),
        r.record(
            1,
            "staffOffice",
            contact_title="Work",
            email_address="desk",
            do_not_publish=True,
        ),
        r.record(2, "staffOffice", email_address="untitled"),
    )
    assert collect_by_key(get_staff_emails(source), "usi", "email") == {
        1: "desk",
        2: "own",
    }


def test_email_validation_requires_full_match(spark, source):
    # Synthetic email addresses.
    expected = {
        "A.b+c@x.test": True,
        "a@x.test\n": False,
        " a@x.test": False,
        None: None,
    }
    source_dir = source([address(1, "staffEmail", WORK, email) for email in expected])
    assert (
        collect_by_key(email_validity(spark, source_dir), "email", "is_valid")
        == expected
    )


def test_grade_level_prefers_open_enrollment_and_breaks_ties_lexicographically(extract):
    def make_enrollment(usi, grade, **dates):
        return r.record(
            usi, "studentSchool", descriptor_id=grade, entry_date=r.day(1), **dates
        )

    source = extract(
        *(r.code(9, "Grade", "Level 9"), r.code(10, "Grade", "Level 10")),
        *(make_enrollment(1, 9, exit_date=r.day(50)), make_enrollment(1, 10)),
        *(make_enrollment(2, 9), make_enrollment(2, 10)),
    )
    assert collect_by_key(get_yearly_grade_levels(source), "usi", "grade_level") == {
        1: "Level 10",
        2: "Level 9",
    }


def test_latest_and_flagged_schools_are_primary(extract):
    enrollments = [
        (9, 1, True),
        (9, 1, None),
        (10, 5, False),
        (11, 5, None),
        (404, 9, None),
    ]
    source = extract(
        [r.school(org_id) for org_id in (9, 10, 11)],
        [
            r.record(
                1,
                "studentSchool",
                org_id=org_id,
                entry_date=r.day(entry_day),
                is_primary=is_primary,
            )
            for org_id, entry_day, is_primary in enrollments
        ],
    )
    student = only(build_student_role_lists(source))
    assert student["latest_school_id"] == 10
    assert [role["roleType"] for role in student["roles"]] == [
        "primary",
        "secondary",
    ] * 2


def test_staff_classification_uses_district_assignment_only_as_fallback(extract):
    aide, principal, unmapped = 1, 2, 3
    assignments_by_usi = {
        1: [(r.SCHOOL, principal), (r.DISTRICT, aide)],
        2: [(r.SCHOOL, principal), (r.SCHOOL, unmapped), (r.DISTRICT, aide)],
        3: [(r.SCHOOL, unmapped)],
        4: [],
    }
    source = extract(
        r.school(),
        r.code(aide, "StaffClass", "Helper", "aide"),
        r.code(principal, "StaffClass", "Head", "principal"),
        r.code(unmapped, "StaffClass", "Cook"),
        [r.record(usi, "staffSchool", org_id=r.SCHOOL) for usi in assignments_by_usi],
        [
            r.record(
                usi, "staffAssignment", org_id=org_id, descriptor_id=classification_id
            )
            for usi, assignments in assignments_by_usi.items()
            for org_id, classification_id in assignments
        ],
        r.seat(3, "staff"),
    )
    assert values(classify_staff_schools(source), "usi", "classification") == [
        (1, "principal"),
        (2, "aide"),
        (2, "principal"),
        (3, None),
        (4, None),
    ]
    assert collect_by_key(get_main_roles(source), "usi", "role") == {
        1: "principal",
        2: "aide",
        3: "teacher",
    }
