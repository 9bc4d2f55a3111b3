"""Tests for the data quality checks, using synthetic rows designed to fail them."""

import json
import random
from itertools import combinations

import pytest
from rollbook.entities.roster import Roster
from rollbook.quality.conformance import entity_conformance
from rollbook.quality.duplicates import duplicate_students
from rollbook.quality.integrity import source_integrity
from tests.support import rows as r
from tests.support.results import collect_dicts, only, values


def edit_distance(a, b):
    if not a or not b:
        return len(a + b)
    if a[0] == b[0]:
        return edit_distance(a[1:], b[1:])
    return 1 + min(
        edit_distance(a[1:], b), edit_distance(a, b[1:]), edit_distance(a[1:], b[1:])
    )


@pytest.mark.usefixtures("as_on_a_cluster")
def test_duplicate_detection_matches_pairwise_comparison(spark, source):
    rng = random.Random(5)

    def generate_name():
        return "".join(rng.choices("aAé𠮷 ", k=rng.randrange(4)))

    students = {
        usi: (rng.choice([1, 1, 2, None]), generate_name(), generate_name())
        for usi in range(150)
    }
    expected = []
    for (a, (birth_day, *names)), (b, (other_birth_day, *other_names)) in combinations(
        students.items(), 2
    ):
        normalized_names = (
            [name.strip(" ").lower() for name in parts]
            for parts in (names, other_names)
        )
        distance = sum(map(edit_distance, *normalized_names))
        if birth_day and birth_day == other_birth_day and distance <= 1:
            expected.append((a, b, distance))

    source_dir = source(
        [
            r.person(
                usi,
                birth_date=birth_day and r.day(birth_day),
                first_name=first,
                last_surname=last,
            )
            for usi, (birth_day, first, last) in students.items()
        ]
    )
    assert {distance for *_, distance in expected} == {0, 1}
    assert (
        values(duplicate_students(spark, source_dir), "usi_a", "usi_b", "distance")
        == expected
    )


def test_orphans_are_quarantined_with_violated_rule(spark, source, store, output_dir):
    source_dir = source(
        r.person(1), r.record(1, "studentOrg"), r.record(1, "studentOrg", org_id=404)
    )
    report_df = source_integrity(spark, source_dir, output_dir)
    counts = values(report_df, "checked_rows", "orphan_rows", "rule")
    assert len(counts) == 11
    assert counts[-2:] == [(1, 1, "record_org"), (2, 0, "record_person")]
    orphan = only(store["quarantine/orphans"].read())
    assert (orphan["rule"], json.loads(orphan["row"])["org_id"]) == ("record_org", 404)


def test_conformance_quarantines_exactly_the_invalid_rows(
    spark, source, store, output_dir
):
    def make_student(usi, country, state, grade):
        birthplace = {"country_descriptor_id": country, "state_descriptor_id": state}
        enrollment = {"org_id": r.SCHOOL, "descriptor_id": grade, "school_year": 2025}
        return [
            r.person(usi, **birthplace),
            r.record(usi, "studentSchool", **enrollment),
        ]

    source_dir = source(
        *(r.school(), r.code(1, "Term", "Autumn", "Term", "Term"), r.session(1)),
        *(
            r.code(2, "Country", "CA"),
            r.code(3, "Country", "AB"),
            r.code(4, "State", "FR"),
        ),
        *(r.code(5, "Grade", "09"), r.code(6, "Grade", "9")),
        *(
            make_student(1, 2, 2, 5),
            make_student(2, 3, 4, 5),
            make_student(3, None, None, 6),
            r.person(4),
        ),
        # A class without a title and an enrollment that ends before it begins both pass validation.
        *(r.offering(), r.section(), r.seat(1, begin_date=r.day(9), end_date=r.day(2))),
    )
    report = collect_dicts(entity_conformance(spark, source_dir, output_dir))
    assert len({(row["entity"], row["field"]) for row in report}) == len(report) == 42
    assert sorted(tuple(row.values()) for row in report if row["failed_rows"]) == [
        ("academicSessions", "type", "enum", "error", 2, 2),
        ("demographics", "countryOfBirthCode", "enum", "error", 4, 1),
        ("demographics", "stateOfBirthAbbreviation", "enum", "error", 4, 1),
        ("users", "grades", "enum", "error", 4, 1),
    ]
    assert values(
        store["quarantine/entities"].read(), "failed_fields", "sourcedId", "copies"
    ) == [
        (["countryOfBirthCode", "stateOfBirthAbbreviation"], r.md5("STU-U2"), 1),
        (["grades"], r.md5("STU-U3"), 1),
        (["type"], r.md5("11-Fall"), 2),
    ]
