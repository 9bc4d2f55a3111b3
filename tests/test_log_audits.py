"""Tests for gateway log audits of client sync gaps and ignored fields, using synthetic data."""

import json
import random
from collections import defaultdict
from datetime import timedelta

import pytest

from rollbook.ingest.undeclared import DECLARED_FIELDS, ignored_payload_fields
from rollbook.requests.syncs import sync_gaps
from tests.support import rows as r
from tests.support.results import values

JSON_TYPES = {
    dict: "object",
    list: "array",
    str: "string",
    bool: "boolean",
    type(None): "null",
}


def test_sync_gaps_reports_skipped_and_overlapping_ranges(spark, source):
    def read_page(minute, offset, limit=10, **overrides):
        defaults = {
            "q_offset": str(offset),
            "q_limit": str(limit),
            "client_key": "tool",
        }
        return r.read(minute, "orgs", **defaults | overrides)

    just_after_timeout = r.DEFAULT_SENT_AT + timedelta(minutes=35, microseconds=1)
    source_dir = source(
        [r.school(school_id) for school_id in range(55)],
        *(
            [read_page(1, 0)] * 2,
            read_page(2, 10, scopes=None),
            read_page(3, 20),
            read_page(4, 25),
            read_page(5, 28, 4),
        ),
        read_page(20, 50),
        *(
            read_page(35, 0, 30, sent_at=just_after_timeout),
            read_page(36, 30, 99),
            read_page(37, 55),
        ),
        *(
            read_page(6, 7, q_order_by="DESC"),
            read_page(7, 10, client_key=None),
            read_page(8, 10, q_sort="name"),
        ),
        r.read(9, "users", client_key="tool"),
    )
    result_df = sync_gaps(spark, source_dir)
    assert values(result_df, "first_call_id", "direction", *result_df.columns[5:]) == [
        (1, "asc", 6, 1, 30, False, [(11, 20), (36, 50)], [(26, 32)]),
        (6, "desc", 1, 0, 10, False, [], []),
        (9, "asc", 1, 0, 0, True, [], []),
        (35, "asc", 3, 0, 55, True, [], []),
    ]


def iter_json_paths(value, path=None):
    if path is not None:
        yield path, JSON_TYPES.get(type(value), "number")
    if isinstance(value, dict):
        for key, member in value.items():
            yield from iter_json_paths(member, key if path is None else f"{path}.{key}")
    elif isinstance(value, list):
        for element in value:
            yield from iter_json_paths(element, f"{path}[]")


def reference_ignored_fields(log):
    calls_by_field = defaultdict(list)
    for load, fields in DECLARED_FIELDS.items():
        for call in {call["call_id"]: call for _, call in log}.values():
            if (
                call["resource_name"] != load.resource
                or call["http_method"] not in load.methods
            ):
                continue
            try:
                body = json.loads(call["body"] or "")
            except json.JSONDecodeError:
                continue
            for path, json_type in iter_json_paths(
                body if isinstance(body, dict) else {}
            ):
                if not any(f"{field.path}.".startswith(f"{path}.") for field in fields):
                    calls_by_field[load.resource, path, json_type].append(call)
    for key, calls in sorted(calls_by_field.items()):
        clients = {call.get("client_key") for call in calls} - {None}
        call_ids = {call["call_id"] for call in calls}
        first_seen = min(c["sent_at"] for c in calls)
        yield *key, len(calls), len(call_ids), len(clients), first_seen


def test_ignored_fields_reports_undeclared_paths_with_counts(spark, source):
    weeks = [{"days": [1, 2.5]}, {"days": None}]
    body = r.session_body(
        academicWeeks=weeks, schoolReference={"schoolId": 1, "link": "x"}
    )
    source_dir = source(
        [r.write(1, "sessions", body, client_key="tool")] * 2,
        r.write(
            2, "sessions", '{"academicWeeks": {"gone": 1}, "academic\\u0057eeks": []}'
        ),
        r.write(3, "sessions", '{"cut": 1} {'),
        r.write(4, "sessions", {"deleted": 1}, http_method="DELETE"),
    )
    result_df = ignored_payload_fields(spark, source_dir)
    assert values(result_df, *result_df.columns[1:-1]) == [
        ("academicWeeks", "array", 2, 2, 1),
        ("academicWeeks[]", "object", 2, 1, 1),
        ("academicWeeks[].days", "array", 1, 1, 1),
        ("academicWeeks[].days", "null", 1, 1, 1),
        ("academicWeeks[].days[]", "number", 2, 1, 1),
        ("schoolReference.link", "string", 1, 1, 1),
    ]


@pytest.mark.usefixtures("as_on_a_cluster")
def test_ignored_fields_matches_reference_at_any_nesting_depth(
    spark, source, sample_dir
):
    rng = random.Random(0)
    keys = [
        "a",
        "A",
        " a",
        "",
        "a.b",
        "b",
        "a[]",
        'é"𠮷',
        "schoolReference",
        "schoolId",
        "value",
    ]
    scalars = [
        "1",
        "-0.5",
        "1e40",
        "9" * 50,
        "true",
        "null",
        '""',
        '"[1]"',
        '"{\\"a\\": 1}"',
    ]

    def generate_json(depth):
        if not depth or rng.random() < 0.3:
            return rng.choice(scalars)
        children = [generate_json(depth - 1) for _ in range(rng.randint(0, 3))]
        if rng.random() < 0.3:
            return f"[{', '.join(children)}]"
        return (
            "{"
            + ", ".join(
                f"{json.dumps(rng.choice(keys))}: {child}" for child in children
            )
            + "}"
        )

    resources = [load.resource for load in DECLARED_FIELDS]
    bodies = [
        *(generate_json(8) for _ in range(150)),
        '{"deep": ' * 14 + "[]" + "}" * 14,
    ]
    log = r.read_source(sample_dir, "api_calls") + [
        r.write(-i, rng.choice(resources), body, client_key=rng.choice([None, *"xy"]))
        for i, body in enumerate(bodies, 1)
    ]
    result_df = ignored_payload_fields(spark, source(log))
    assert values(result_df, *result_df.columns) == list(reference_ignored_fields(log))
