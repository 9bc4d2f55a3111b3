"""Tests for hard negative mining against brute-force pairwise scoring."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from rollbook.llm.anchor_tree import ROOT, build_spanning_tree, traverse_anchors
from rollbook.llm.hard_negatives import MiningConfig, mine_hard_negatives
from tests.llm.support import create_df, with_clashing_columns
from tests.support.results import values

VECTOR_SCHEMA = "vec_id bigint, embedding array<double>, label int"


def collect_hard_negatives(spark, rows, anchor_interval, config=MiningConfig()):
    vectors_df = with_clashing_columns(
        create_df(spark, rows, VECTOR_SCHEMA), "id", "vector", "rank"
    )
    result_df = mine_hard_negatives(
        vectors_df, F.col("vec_id") % anchor_interval == 0, config
    )
    return values(result_df, *result_df.columns)


def brute_force_negatives(rows, anchor_interval):
    valid_rows = {}
    for vec_id, vector, label in rows:
        is_complete = None not in (vec_id, vector, label) and None not in vector
        if is_complete and all(abs(component) < 1e20 for component in vector):
            row = label, [math.floor(256 * component) for component in vector]
            valid_rows[vec_id] = min(valid_rows.get(vec_id, row), row)
    results = []
    for anchor in (vec_id for vec_id in valid_rows if vec_id % anchor_interval == 0):
        label, query = valid_rows[anchor]
        scores = {
            n: sum(a * b for a, b in zip(query, v)) for n, (_, v) in valid_rows.items()
        }
        ranked = sorted(valid_rows.keys() - {anchor}, key=lambda n: (-scores[n], n))
        for positive in [n for n in ranked if valid_rows[n][0] == label][:5]:
            positive_score = scores[positive]
            candidates = [
                n
                for n in ranked
                if 50 * positive_score <= 100 * scores[n] <= 95 * positive_score
            ]
            negatives = enumerate(
                [n for n in candidates if valid_rows[n][0] != label][:3], 1
            )
            results += [
                (anchor, positive, rank, n, positive_score, scores[n])
                for rank, n in negatives
            ]
    return sorted(results)


def test_score_bounds_are_inclusive_and_ties_break_by_smallest_id(spark):
    scores = {
        1: (100, 0),
        2: (96, 1),
        3: (49, 1),
        4: (50, 1),
        5: (95, 2),
        6: (50, 1),
        7: (50, 2),
    }
    rows = [(0, [1 / 256], 0)] + [
        (n, [s / 256], label) for n, (s, label) in scores.items()
    ]
    assert collect_hard_negatives(spark, rows, 50) == [
        (0, 1, 1, 5, 100, 95),
        (0, 1, 2, 4, 100, 50),
        (0, 1, 3, 6, 100, 50),
    ]


@pytest.mark.parametrize(
    "mining", [MiningConfig(), MiningConfig(anchor_block=7, candidate_block=40)]
)
def test_edge_cases_match_reference_for_any_block_size(spark, as_on_a_cluster, mining):
    rng = random.Random(1)
    rows = [
        (n, [rng.gauss(0, 0.01) for _ in range(length)], rng.randrange(4))
        for n, length in enumerate(rng.choices([0, 3, 6, 6], k=220), -20)
    ]
    rows += [(n, [0.01, -0.01, 0.02], n % 2) for n in range(200, 300)]
    rows += [(n, [4e6 + n / 256, 1 / 256], n % 2) for n in range(300, 310)]
    rows += [(n, [3e6 + n / 256, 3 / 256], n % 3) for n in range(310, 320)]
    rows += [
        (400 + 5 * n, [1.0, x], 1)
        for n, x in enumerate([None, math.nan, -math.inf, 1e30])
    ]
    rows += [
        (None, [1.0], 1),
        (500, None, 1),
        (505, [1.0], None),
        (510, [0.01] * 500, 77),
    ]
    rows += [*rows[:30], (15, [0.02], 0)]
    expected = brute_force_negatives(rows, 5)
    assert len(expected) > 500 and max(row[-1] for row in expected) > 1 << 53
    assert collect_hard_negatives(spark, rows, 5, mining) == expected


@pytest.mark.parametrize("rows", [[], [(1, [1.0], 0), (50, [1.0], 1)]])
def test_returns_no_rows_for_empty_input_or_no_positives(spark, rows):
    assert collect_hard_negatives(spark, rows, 50) == []


def test_spanning_tree_is_minimal_and_orders_parents_first():
    points = np.array([[50], [0], [10], [11], [30], [31], [11]])
    order, parents = build_spanning_tree(points)
    assert parents[0] == ROOT and (parents < np.arange(len(points))).all()
    assert np.abs(points[order][1:] - points[order][parents[1:]]).sum() == 50


def test_bounds_prune_most_candidates_for_clustered_anchors_without_missing_matches():
    rng = np.random.default_rng(0)
    candidates = rng.integers(-100, 100, (2000, 16))
    anchors = rng.integers(-100, 100, (4, 16)).repeat(50, 0) + rng.integers(
        -3, 3, (200, 16)
    )
    order, parents = build_spanning_tree(anchors)
    min_score, max_score = 20_000, 30_000

    def overlaps_score_range(_, low, high):
        return (low <= max_score) & (high >= min_score)

    visits = list(
        traverse_anchors(anchors[order], parents, candidates, overlaps_score_range)
    )
    for exact, (rescored, scores) in zip(anchors[order] @ candidates.T, visits):
        assert (scores == exact[rescored]).all()
        assert set(np.flatnonzero((exact >= min_score) & (exact <= max_score))) <= set(
            rescored
        )
    assert sum(len(rescored) for rescored, _ in visits) < 0.35 * len(anchors) * len(
        candidates
    )
