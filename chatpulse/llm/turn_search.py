"""The cheapest edits that make a run of chat turns a well-formed conversation.

A conversation is well-formed when it is empty or has a system turn or none,
then pairs of a user's and an assistant's turn.  Edits are written as
letters: D deletes a turn, I inserts an empty one, K keeps a turn and R gives
it the role that is due.  Of equally cheap edits, the first in letter order
counts.

The search is iterative-deepening A*: depth first in letter order, within a
bound on the cost that grows until a path is found.  A table has what each
failed state needs at least, so no state is searched twice with too little.
"""

from __future__ import annotations

import math
from typing import NamedTuple

#: What came last: nothing, the system's turn, a user's, an assistant's.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
STATES = range(4)
COMPLETE = (NOTHING, ASSISTANT)
DELETE, INSERT, RELABEL = 3, 2, 2
#: Longer runs are searched in halves, between all pairs of states.
SEARCHED_AT_ONCE = 32


class Turn(NamedTuple):
    role: str
    text: str
    fault: str   # "blank", "duplicate", "truncated" or ""

    @property
    def must_go(self) -> bool:
        return self.fault in ("blank", "duplicate")


#: (cost, edits) by first and last state.
Paths = dict[tuple[int, int], tuple[int, str]]


def due(state: int) -> int:
    """Whose turn comes next."""
    return ASSISTANT if state == USER else USER


def after(state: int, role: str) -> int | None:
    """The state once a turn of ``role`` has been kept, or None where it is out of place."""
    if role[:1] == "s":
        return SYSTEM if state == NOTHING else None
    return due(state) if role[:1] == ("a" if state == USER else "u") else None


def _moves(turns: list[Turn], at: int, state: int) -> list[tuple[str, int, int, int]]:
    """Possible edits in letter order: letter, cost, next turn, next state."""
    found = [("I", INSERT, at, due(state))]
    if at < len(turns):
        turn = turns[at]
        found.insert(0, ("D", DELETE, at + 1, state))
        if not turn.must_go:
            flaw = int(turn.fault == "truncated")
            kept = after(state, turn.role)
            if kept is not None:
                found.append(("K", flaw, at + 1, kept))
            found.append(("R", RELABEL + flaw, at + 1, due(state)))
    return found


def _leads_to(state: int, end: int) -> bool:
    return end in (USER, ASSISTANT) or state == end or (state, end) == (NOTHING, SYSTEM)


def _search(turns: list[Turn], start: int, end: int, needs: list[list[float]]) -> tuple[int, str] | None:
    """The first of the cheapest paths.  ``needs`` is the table of failed states, good for all searches to ``end``."""
    while (bound := needs[0][start]) < math.inf:
        letters: list[str] = []
        open_states = [[0, start, bound, iter(_moves(turns, 0, start)), math.inf, 0]]
        while open_states:
            at, state, budget, moves, least, _ = top = open_states[-1]
            if at == len(turns) and state == end:
                return int(bound), "".join(letters)
            for letter, cost, to, reached in moves:
                needed = cost + needs[to][reached]
                if needed <= budget:
                    letters.append(letter)
                    open_states.append([to, reached, budget - cost, iter(_moves(turns, to, reached)), math.inf, cost])
                    break
                top[4] = min(top[4], needed)
            else:
                needs[at][state] = max(needs[at][state], top[4])
                spent = open_states.pop()[5]
                if open_states:
                    letters.pop()
                    open_states[-1][4] = min(open_states[-1][4], spent + needs[at][state])
    return None


def joined(left: Paths, right: Paths) -> Paths:
    """Cheapest paths through two runs that follow each other."""
    found: Paths = {}
    for (start, middle), (cost, edits) in left.items():
        for (begun, end), (more, rest) in right.items():
            if begun == middle:
                path = (cost + more, edits + rest)
                found[start, end] = min(found.get((start, end), path), path)
    return found


def cheapest(turns: list[Turn], starts=STATES, ends=STATES) -> Paths:
    """The cheapest paths through ``turns`` from each of ``starts`` to each of ``ends``, where there is one."""
    if len(turns) > SEARCHED_AT_ONCE:
        half = len(turns) // 2
        return joined(cheapest(turns[:half], starts, STATES), cheapest(turns[half:], STATES, ends))
    least = [0]
    for turn in reversed(turns):
        least.append(least[-1] + (DELETE if turn.must_go else int(turn.fault == "truncated")))
    found: Paths = {}
    for end in ends:
        needs = [[float(cost) if _leads_to(state, end) else math.inf for state in STATES] for cost in reversed(least)]
        for start in starts:
            path = _search(turns, start, end, needs)
            if path:
                found[start, end] = path
    return found


def best(paths: Paths) -> tuple[int, str]:
    """The cheapest path that makes a whole conversation."""
    return min(path for (start, end), path in paths.items() if start == NOTHING and end in COMPLETE)


def edited(turns: list[Turn], edits: str, state: int = NOTHING) -> tuple[list[str], int, int]:
    """``role:text`` of the edited turns, the state after them, and how many edits they used up.

    Inserts that follow the last turn are left to what comes next.
    """
    lines, used = [], 0
    for turn in turns:
        while edits[used] == "I":
            state, used = due(state), used + 1
            lines.append(f"{ROLES[state]}:")
        letter, used = edits[used], used + 1
        if letter != "D":
            state = after(state, turn.role) if letter == "K" else due(state)
            lines.append(f"{turn.role if letter == 'K' else ROLES[state]}:{turn.text}")
    return lines, state, used


def inserted(edits: str, state: int) -> list[str]:
    """The turns that the remaining inserts ``edits`` add."""
    lines = []
    for _ in edits:
        state = due(state)
        lines.append(f"{ROLES[state]}:")
    return lines


ROLES = {USER: "user", ASSISTANT: "assistant"}
