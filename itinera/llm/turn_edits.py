"""Minimum-cost edit scripts that make a conversation's roles match `(s?(ua)+)?`.

The pattern is an optional system turn followed by complete user-assistant exchanges. Rows are encoded as a string with
one symbol each: `s`, `u`, `a` or `o` (other) for the role, in upper case if the text is truncated, or `b` and `d` for
blank and duplicate rows, which must be deleted. A cost vector holds the minimum remaining cost from each of the
pattern's four states.
"""

from collections.abc import Sequence
from functools import reduce
from itertools import accumulate
from math import isqrt
from typing import NamedTuple

Costs = Sequence[int]

STATES = EMPTY, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT = range(4)
DELETE_COST = 3
INSERT_COST = 2
REROLE_COST = 2
TRUNCATED_COST = 1

# After the last row, the only remaining cost is inserting the turns that complete an exchange.
FINAL_COSTS = (0, 2 * INSERT_COST, INSERT_COST, 0)
_INFINITE_COST = 2**60


class Edit(NamedTuple):
    """An edit operation: its one-letter code, its cost, the next state, and the role it assigns, if any."""

    letter: str
    cost: int
    state: int
    role: str | None = None


def _get_insertion_edit(state: int) -> Edit:
    next_state, role = (
        (AFTER_ASSISTANT, "assistant") if state == AFTER_USER else (AFTER_USER, "user")
    )
    return Edit("I", INSERT_COST, next_state, role)


def _choices(state: int, symbol: str) -> list[Edit]:
    """Return the edits allowed at a row, in alphabetical order. Every edit except insertion consumes the row."""
    insertion = _get_insertion_edit(state)
    penalty = TRUNCATED_COST * symbol.isupper()
    edits = [Edit("D", DELETE_COST, state), insertion]
    if symbol.lower() == insertion.role[0]:
        edits.append(Edit("K", penalty, insertion.state))
    if symbol.lower() == "s" and state == EMPTY:
        edits.append(Edit("K", penalty, AFTER_SYSTEM))
    if symbol not in "bd":
        edits.append(Edit("R", REROLE_COST + penalty, insertion.state, insertion.role))
    return edits


_ALLOWED_EDITS = {
    symbol: [_choices(state, symbol) for state in STATES] for symbol in "suaoSUAObd"
}


def cheapest_script(
    symbols: str, state: int = EMPTY, costs_after: Costs | None = None
) -> list[Edit]:
    """Return the minimum-cost edit script for `symbols`, breaking ties lexicographically by edit code.

    For a segment of a conversation, pass its initial `state` and the `costs_after` it. The backward pass checkpoints a
    cost vector only every sqrt(n) rows, and the forward pass recomputes the vectors within each block.
    """
    block_size = isqrt(len(symbols)) + 1
    blocks = [
        symbols[start : start + block_size]
        for start in range(0, len(symbols), block_size)
    ]
    checkpoints = list(
        accumulate(
            blocks[:0:-1], _compute_backward_costs, initial=costs_after or FINAL_COSTS
        )
    )
    script = []
    for block in blocks:
        costs = list(
            accumulate(reversed(block), _backward_step, initial=checkpoints.pop())
        )
        for symbol in block:
            current, consumed = costs.pop(), False
            while not consumed:
                edit = _first_optimal_edit(
                    _ALLOWED_EDITS[symbol][state], current[state], current, costs[-1]
                )
                script.append(edit)
                state, consumed = edit.state, edit.letter != "I"
    while costs_after is None and FINAL_COSTS[state]:
        script.append(_get_insertion_edit(state))
        state = script[-1].state
    return script


def crossing_costs(symbols: str) -> list[Costs]:
    """Return the minimum costs of consuming `symbols`, indexed by end state and then by start state."""
    return [
        _compute_backward_costs(
            [0 if state == end_state else _INFINITE_COST for state in STATES], symbols
        )
        for end_state in STATES
    ]


def costs_across(after: Costs, crossing: Sequence[Costs]) -> Costs:
    """Return the cost vector before a segment, given the vector `after` it.

    `crossing` is the segment's cost matrix from `crossing_costs`.
    """
    return [
        min(crossing[end_state][state] + after[end_state] for end_state in STATES)
        for state in STATES
    ]


def _first_optimal_edit(
    edits: list[Edit], min_cost: int, current: Costs, after: Costs
) -> Edit:
    return next(
        edit
        for edit in edits
        if edit.cost + (current if edit.letter == "I" else after)[edit.state]
        == min_cost
    )


def _compute_backward_costs(after: Costs, symbols: str) -> Costs:
    return reduce(_backward_step, reversed(symbols), after)


def _backward_step(after: Costs, symbol: str) -> Costs:
    empty, system, user, assistant = (
        min(cost + after[state] for letter, cost, state, _ in edits if letter != "I")
        for edits in _ALLOWED_EDITS[symbol]
    )
    user = min(user, INSERT_COST + assistant)
    cost_via_insert = INSERT_COST + user
    return (
        min(empty, cost_via_insert),
        min(system, cost_via_insert),
        user,
        min(assistant, cost_via_insert),
    )
