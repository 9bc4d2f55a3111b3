"""Tests for enrollment version history, as-of lookups and the underlying timeline operators."""

import random
from datetime import timedelta

import pytest
from rollbook.operators.timelines import find_latest_event_times, with_session_start
from rollbook.plans.history import (
    HISTORY_TABLE,
    enrollment_history,
    publish_history,
)
from rollbook.sources.parquet import read_extract
from tests.support import rows as r
from tests.support.results import to_multiset, collect_dicts, values

STUDENT_SECTION_RESOURCE = "studentSectionAssociations"
KEY_TIME_SCHEMA = "key int, time timestamp_ntz"


def at(minute):
    return r.DEFAULT_SENT_AT + timedelta(minutes=minute)


def generate_keyed_timestamps(seed):
    rng = random.Random(seed)
    offsets = [timedelta(0), timedelta(0), timedelta(microseconds=1)]
    timestamps = (
        at(15 * rng.randrange(-150, 150)) + rng.choice(offsets) for _ in range(300)
    )
    return [(rng.choice([0, 0, 0, 1, 2]), ts) for ts in timestamps]


def test_history_versions_and_lookups_handle_ties_and_deletes(
    spark, source, store, output_dir
):
    def make_write(call_id, minute, end_date, method="POST"):
        body = r.student_section_body(1, endDate=end_date)
        return r.write(
            call_id,
            STUDENT_SECTION_RESOURCE,
            body,
            sent_at=at(minute),
            http_method=method,
        )

    enrollment_id = r.md5("u1-art-11-a-fall-2025-01-01")
    lookup_minutes = (9, 10, 199, 200, 300, 5000)
    source_dir = source(
        *(r.section(), r.person(1), r.person(2, "staff", unique_id="u1")),
        [r.seat(1, begin_date=r.day(1))] * 2
        + [r.seat(2, "staff", begin_date=r.day(1))],
        [make_write(2, 10, "2025-02-02"), make_write(1, 10, None, "DELETE")] * 2,
        [
            make_write(3, 200, "2025-03-03"),
            make_write(4, 200, None, "DELETE"),
            make_write(0, 300, "2025-04-04"),
        ],
        make_write(5, 400, "no date"),
        [
            r.read(n, "enrollments", resource_id=enrollment_id, scopes=None)
            for n in lookup_minutes
        ]
        * 2,
        r.read(11, "enrollments", resource_id=enrollment_id.upper()),
    )
    history_df = enrollment_history(spark, source_dir, output_dir)
    assert values(
        history_df, "role", "valid_from", "valid_to", "endDate", "lookup_ids"
    ) == [
        ("student", None, at(10), None, [9]),
        ("student", at(10), at(200), "2025-02-02", [10, 199]),
        ("student", at(300), None, "2025-04-04", [300, 5000]),
        ("teacher", None, None, None, list(lookup_minutes)),
    ]
    first_run = to_multiset(collect_dicts(store[HISTORY_TABLE].read()))
    assert (
        to_multiset(
            collect_dicts(publish_history(read_extract(spark, source_dir), store))
        )
        == first_run
    )


@pytest.mark.usefixtures("as_on_a_cluster")
def test_latest_event_times_match_brute_force(spark):
    events = generate_keyed_timestamps(0)[:60]
    probes = generate_keyed_timestamps(1)
    expected = []
    for key, ts in sorted({*events, *probes}):
        previous_ts = max(
            (event_ts for k, event_ts in events if k == key and event_ts < ts),
            default=None,
        )
        expected.append(
            (key, ts, previous_ts, ts if (key, ts) in events else previous_ts)
        )
    dfs = [spark.createDataFrame(rows, KEY_TIME_SCHEMA) for rows in (events, probes)]
    result_df = find_latest_event_times(dfs[0], ["key"], "time", dfs[1])
    assert values(result_df, *result_df.columns) == expected


@pytest.mark.usefixtures("as_on_a_cluster")
def test_sessionization_matches_sequential_scan(spark):
    rows = generate_keyed_timestamps(2)
    max_gap = timedelta(minutes=15)
    expected = []
    for key, ts in sorted(rows):
        same_session = (
            expected and expected[-1][0] == key and ts - expected[-1][1] <= max_gap
        )
        expected.append((key, ts, expected[-1][2] if same_session else ts))
    result_df = with_session_start(
        spark.createDataFrame(rows, KEY_TIME_SCHEMA), ["key"], "time", max_gap
    )
    assert values(result_df, "key", "time", "started_at") == expected
