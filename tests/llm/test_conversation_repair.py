"""Tests for conversation repair against a brute-force edit search. All turns are synthetic."""

import hashlib
import heapq
import random
import re
from collections import defaultdict
from itertools import pairwise, product

import pytest
from pyspark.sql import functions as F

from rollbook.llm import edit_search
from rollbook.llm.conversation_repair import (
    FAULT_TYPES,
    repair_conversations,
    build_repair_reports,
)
from tests.llm.support import EDGE_CASE_TEXTS, create_df, with_clashing_columns
from tests.support.results import to_multiset, collect_dicts, only

TURN_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
ROLES = {"s": "system", "u": "user", "a": "assistant", "x": "tool", "-": "user"}


def find_min_cost_repair(rows):
    """Return the cheapest (cost, audit, turns) for (role, text, fault) rows by uniform-cost search."""
    queue, visited = [(0, "", 0, ())], set()
    while True:
        cost, audit, position, turns = heapq.heappop(queue)
        initials = "".join(role[:1] or "?" for role, _ in turns)
        state = (position, initials[-1:])
        if state in visited or not re.fullmatch("s?(ua)*u?", initials):
            continue
        if position == len(rows) and re.fullmatch("(s?(ua)+)?", initials):
            return cost, audit, turns
        visited.add(state)
        edits = [(3, "I", 0, [(role, "")]) for role in ("user", "assistant")]
        for role, text, fault in rows[position : position + 1]:
            edits.append((4, "D", 1, []))
            if fault in (None, "truncated"):
                penalty = 3 * bool(fault)
                edits.append((penalty, "K", 1, [(role, text)]))
                edits += [
                    (3 + penalty, "R", 1, [(new_role, text)])
                    for new_role in ("user", "assistant")
                ]
        for edit_cost, op, consumed, added in edits:
            heapq.heappush(
                queue,
                (cost + edit_cost, audit + op, position + consumed, (*turns, *added)),
            )


def brute_force_repair(turn_rows):
    conversations = defaultdict(list)
    for conv_id, turn, role, text in turn_rows:
        conversations[conv_id].append((turn is not None, turn, role or "", text or ""))
    for conv_id, raw_turns in conversations.items():
        rows = []
        for *_, role, text in sorted(raw_turns):
            last_char = text.rstrip(" \t\n\x0b\x0c\r")[-1:]
            fault_flags = (
                not last_char,
                (role, text) in [row[:2] for row in rows],
                last_char not in ".!?",
            )
            rows.append(
                (
                    role,
                    text,
                    next(
                        (f for f, flag in zip(FAULT_TYPES, fault_flags) if flag), None
                    ),
                )
            )
        turn_numbers = {turn for has_turn, turn, *_ in raw_turns if has_turn}
        transitions = [prev[0][:1] + curr[0][:1] for prev, curr in pairwise(rows)]
        cost, audit, turns = find_min_cost_repair(rows)
        yield {
            "conv_id": conv_id,
            "gaps": (
                max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
                if turn_numbers
                else 0
            ),
            **{fault: sum(row[2] == fault for row in rows) for fault in FAULT_TYPES},
            "illegal": sum(
                transition not in ("su", "ua", "au") for transition in transitions
            ),
            "cost": cost,
            "audit": audit,
            "repaired_sha256": hashlib.sha256(
                "\n".join(map(":".join, turns)).encode()
            ).hexdigest(),
        }


def generate_random_turns(seed, conv_id, count):
    rng = random.Random(seed)
    roles = ["user", "assistant"] * 4 + ["system", "tool", "agent", "", None]
    texts = [
        *EDGE_CASE_TEXTS,
        *(f"Say {n}{end}" for n in range(30) for end in ("", ".", "? \n")),
    ]
    turn_numbers = [None, *range(-2, count)]
    return [
        (conv_id, *map(rng.choice, (turn_numbers, roles, texts))) for _ in range(count)
    ]


def assert_search_matches_reference(turn_codes):
    faults = [
        "blank" if c == "-" else "truncated" if c.isupper() else None
        for c in turn_codes
    ]
    rows = [(ROLES[code.lower()], "", fault) for code, fault in zip(turn_codes, faults)]
    (move,) = edit_search.best_moves(f"^{''.join(turn_codes)}$")
    assert (move.cost, move.audit.upper()) == find_min_cost_repair(rows)[:2], turn_codes


def test_edit_search_matches_reference_on_short_and_long_conversations():
    for length in range(5):
        for turn_codes in product("suaxSUA-", repeat=length):
            assert_search_matches_reference(turn_codes)
    rng = random.Random(0)
    for length in [*range(5, 40), 70, 300] * 3:
        assert_search_matches_reference(rng.choices("suuuaaaxSUAX--", k=length))


def test_repair_matches_hand_computed_example(spark):
    rows = [
        (1, 0, "system", "Be brief."),
        (1, 1, "assistant", "Hello!"),
        (1, 1, "assistant", "Hello!"),
        (1, 4, "user", "Why is the"),
        (1, 5, "user", " "),
        (1, 6, "user", "Because."),
    ]
    actual = only(repair_conversations(create_df(spark, rows, TURN_SCHEMA)))
    assert [tuple(turn.values()) for turn in actual.pop("turns")] == [
        ("system", "Be brief."),
        ("user", ""),
        ("assistant", "Hello!"),
        ("user", "Why is the"),
        ("assistant", "Because."),
    ]
    counts = {
        "gaps": 2,
        "blank": 1,
        "duplicate": 1,
        "truncated": 1,
        "illegal": 4,
        "cost": 17,
    }
    assert actual == {
        "conv_id": 1,
        "piece": 0,
        "pieces": 1,
        **counts,
        "audit": "KIKDKDR",
    }


@pytest.mark.parametrize("piece_rows", [3, 256])
def test_edge_cases_match_reference_for_any_chunk_size(
    spark, small_batches, piece_rows
):
    rows = [
        row for size in range(1, 25) for row in generate_random_turns(size, size, size)
    ]
    rows += generate_random_turns(0, None, 7) + [(99, None, None, None)] * 4
    rows += [(98, n, "user", "long " * 200_000 + end) for n, end in enumerate("a.a")]
    turns_df = with_clashing_columns(
        create_df(spark, rows, TURN_SCHEMA), "piece", "rows", "count", "position"
    )
    reports_df = build_repair_reports(repair_conversations(turns_df, piece_rows))
    assert to_multiset(collect_dicts(reports_df)) == to_multiset(
        brute_force_repair(rows)
    )


def test_skewed_conversation_is_split_across_partitions(spark, as_on_a_cluster):
    rows = [
        row
        for conv_id in range(1, 201)
        for row in generate_random_turns(conv_id, conv_id, 6)
    ]
    rows += generate_random_turns(0, 0, 600)
    chunks_df = repair_conversations(create_df(spark, rows, TURN_SCHEMA), piece_rows=25)
    assert to_multiset(collect_dicts(build_repair_reports(chunks_df))) == to_multiset(
        brute_force_repair(rows)
    )
    assert (
        chunks_df.filter("conv_id = 0")
        .select(F.spark_partition_id())
        .distinct()
        .count()
        > 4
    )


def test_empty_input_produces_no_reports(spark):
    assert (
        build_repair_reports(
            repair_conversations(create_df(spark, [], TURN_SCHEMA))
        ).count()
        == 0
    )
