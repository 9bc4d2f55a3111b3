"""Tests for report edge cases and the accuracy of estimates against exact results."""

import random

import pytest
from rollbook.reports.headcount import compute_daily_headcounts
from tests.support import rows as r
from tests.support.results import expected, values


def test_headcount_deduplicates_students_with_overlapping_enrollments(extract):
    enrollments = [
        (1, 1, 4),
        (1, 2, 3),
        (1, 3, 5),
        (1, 6, None),
        (2, None, 2),
        (3, 5, 2),
        (4, 3, 3),
    ]
    source = extract(
        r.code(1, "Calendar", "Lessons", "TRUE"),
        [r.calendar_day(day, 1) for day in (1, 1, 2, 3, 4, 5, 6)],
        [
            r.seat(usi, begin_date=begin and r.day(begin), end_date=end and r.day(end))
            for usi, begin, end in enrollments
        ],
        r.seat(9, "staff"),
    )
    counts = values(compute_daily_headcounts(source), "calendar_date", "students")
    assert [student_count for _, student_count in counts] == [2, 1, 1, 1, 0, 1]
