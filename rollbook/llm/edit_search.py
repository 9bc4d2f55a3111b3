"""Find the minimum-cost edits that make roles alternate, using depth-first branch and bound.

A well-formed conversation is empty, or has at most one system turn followed by user/assistant
pairs. This is modelled as a finite-state machine. Each row is a *step*, a set of weighted state
transitions (*moves*), and the search selects one move per step. The solutions for a segment of
steps form a step themselves, so a conversation of any length can be solved in bounded segments.

Cost ties are broken by the lexicographically smallest *audit*, an edit script of Delete, Insert,
Keep and Rerole (change role) codes. Codes are lowercase when an assistant turn is expected, so they
also record which role an edit assigns. Case does not affect the ordering, because two audits are
always in the same state where they first differ.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cache, lru_cache
from itertools import product
from math import inf
from typing import NamedTuple

START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT, END = range(5)

DELETE_COST = 4
INSERT_COST = REROLE_COST = TRUNCATED_COST = 3

# A row is encoded as its role's initial or OTHER_ROLE (uppercase if truncated), or as UNUSABLE if
# it must be deleted. OPENING and CLOSING mark the start and end of a conversation.
ROLES = "sua"
OTHER_ROLE = "x"
UNUSABLE = "-"
OPENING = "^"
CLOSING = "$"

# A segment's moves are labelled with consecutive letters starting from this one, in audit order.
FIRST_CHOICE = "A"

_SEGMENT_LENGTH = 16


class Move(NamedTuple):
    """A state transition with its cost and edit script."""

    cost: int
    audit: str
    source: int
    target: int


# The moves available at a step, in ascending order of cost.
Step = tuple[Move, ...]


@lru_cache(1 << 16)
def best_moves(rows: str) -> Step:
    """Return the minimum-cost move through the encoded `rows` for each reachable pair of states."""
    return merged([_build_step(row) for row in rows])


def solve_segments(segments: Sequence[Sequence[Move]]) -> Step:
    """Return the best moves across solved `segments`. Each audit holds one move label per segment."""

    def label_moves(moves: Sequence[Move]) -> Step:
        ranked = enumerate(sorted(moves, key=lambda move: move[1:]), ord(FIRST_CHOICE))
        return tuple(
            sorted(move._replace(audit=chr(code_point)) for code_point, move in ranked)
        )

    return merged([label_moves(moves) for moves in segments])


def merged(steps: Sequence[Step]) -> Step:
    """Merge consecutive `steps` into one step holding the best move for each pair of states."""
    while len(steps) > _SEGMENT_LENGTH:
        steps = [_solve_steps(tuple(steps[i : i + 4])) for i in range(0, len(steps), 4)]
    return _solve_steps(tuple(steps))


def find_min_cost_path(
    steps: Sequence[Step], bounds: Sequence[int], source: int, target: int
) -> Move | None:
    """Return the exact minimum (cost, audit) path from `source` to `target`, or None if unreachable."""
    incumbent = (inf, "")
    best_prefix: dict[tuple[int, int], tuple[int, str]] = {}
    stack = [(0, source, 0, "")]
    while stack:
        depth, state, cost, audit = stack.pop()
        can_prune = (cost + bounds[depth], audit) >= incumbent
        if can_prune or best_prefix.get((depth, state), (inf, "")) <= (cost, audit):
            continue
        best_prefix[depth, state] = cost, audit
        if depth < len(steps):
            stack += [
                (depth + 1, move.target, cost + move.cost, audit + move.audit)
                for move in reversed(steps[depth])
                if move.source == state
            ]
        elif state == target:
            incumbent = cost, audit
    return Move(*incumbent, source, target) if incumbent[0] < inf else None


def suffix_lower_bounds(steps: Sequence[Step]) -> list[int]:
    """Return a cost lower bound for each suffix of `steps`, summing single steps and disjoint pairs."""
    bounds = [0] * (len(steps) + 1)
    for i in reversed(range(len(steps))):
        bounds[i] = steps[i][0].cost + bounds[i + 1]
        if i + 1 < len(steps):
            next_costs = {move.source: move.cost for move in reversed(steps[i + 1])}
            pair_cost = min(
                move.cost + next_costs.get(move.target, inf) for move in steps[i]
            )
            bounds[i] = max(bounds[i], pair_cost + bounds[i + 2])
    return bounds


@lru_cache(1 << 12)
def _solve_steps(steps: tuple[Step, ...]) -> Step:
    bounds = suffix_lower_bounds(steps)
    state_pairs = product(
        {move.source for move in steps[0]}, {move.target for move in steps[-1]}
    )
    return tuple(
        sorted(
            filter(
                None, (find_min_cost_path(steps, bounds, *pair) for pair in state_pairs)
            )
        )
    )


@cache
def _build_step(row: str) -> Step:
    """Build the moves for one encoded row.

    Insertions attach to the next kept row, as inserting before a deletion would lose the tie-break.
    """
    if row == OPENING:
        return (Move(0, "", START, START),)
    moves = []
    for state in range(END):
        insertion = _edit_move("I", INSERT_COST, state)
        moves += _moves_without_insertion(row, state)
        for next_move in _moves_without_insertion(row, insertion.target):
            audit = insertion.audit + next_move.audit
            moves.append(
                Move(insertion.cost + next_move.cost, audit, state, next_move.target)
            )
        if row != CLOSING:
            moves.append(_edit_move("D", DELETE_COST, state)._replace(target=state))
    return tuple(sorted(moves))


def _moves_without_insertion(row: str, state: int) -> list[Move]:
    if row == CLOSING:
        return [Move(0, "", state, END)] if state in (START, AFTER_ASSISTANT) else []
    if row == UNUSABLE:
        return []
    penalty = TRUNCATED_COST * row.isupper()
    role = row.lower()
    if role == ("a" if state == AFTER_USER else "u"):
        return [_edit_move("K", penalty, state)]
    system_moves = (
        [Move(penalty, "K", START, AFTER_SYSTEM)]
        if (role, state) == ("s", START)
        else []
    )
    return [*system_moves, _edit_move("R", penalty + REROLE_COST, state)]


def _edit_move(edit_code: str, cost: int, state: int) -> Move:
    """Build the move for an edit that produces a turn with the role expected in `state`."""
    if state == AFTER_USER:
        return Move(cost, edit_code.lower(), state, AFTER_ASSISTANT)
    return Move(cost, edit_code, state, AFTER_USER)
