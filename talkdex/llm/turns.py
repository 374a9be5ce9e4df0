"""State machine for valid chat role transitions, and minimum-cost repair of turn sequences."""

from __future__ import annotations

from collections import deque
from collections.abc import Collection, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

START_STATE = "start"


class Edit(NamedTuple):
    """An edit to one turn: the empty turns ``inserted`` before it and its resulting ``role``."""

    inserted: tuple[str, ...]
    role: str
    merged: bool


class Repair(NamedTuple):
    """A sequence of edits, one per turn, and their total cost."""

    cost: int
    edits: tuple[Edit, ...]


def _default_role_transitions() -> dict[str, tuple[str, ...]]:
    return {
        START_STATE: ("user", "system"),
        "user": ("assistant",),
        "assistant": ("user", "tool"),
        "system": ("user",),
        "tool": ("assistant",),
    }


@dataclass(frozen=True)
class TurnRules:
    """Allowed role transitions, valid final roles, and the cost of each kind of repair.

    A state is the role of the last message. Assigning a role to a turn with a null or unknown role
    costs ``label_cost``. Ties between repairs of equal cost are broken by the order of ``follows``.
    """

    follows: Mapping[str, Sequence[str]] = field(
        default_factory=_default_role_transitions
    )
    final: Collection[str] = ("assistant",)
    merge_cost: int = 1
    insert_cost: int = 2
    relabel_cost: int = 3
    label_cost: int = 1

    def repairs(
        self, initial_state: str, roles: Sequence[str | None]
    ) -> dict[str, Repair]:
        """Return the minimum-cost repair from ``initial_state`` to each reachable end state."""
        transitions = {state: list(self._moves(state)) for state in self.follows}
        best = {initial_state: (0, None)}
        for input_role in roles:
            mismatch_cost = (
                self.relabel_cost if input_role in self.follows else self.label_cost
            )
            next_best = {}
            for state, (path_cost, backpointer) in best.items():
                for edit_cost, edit in transitions[state]:
                    cost = (
                        path_cost
                        + edit_cost
                        + (0 if edit.role == input_role else mismatch_cost)
                    )
                    if edit.role not in next_best or cost < next_best[edit.role][0]:
                        next_best[edit.role] = cost, (edit, backpointer)
            best = next_best
        return {
            state: Repair(cost, _backtrack_edits(backpointer))
            for state, (cost, backpointer) in best.items()
        }

    def closing(self, state: str) -> tuple[str, ...]:
        """Return the shortest sequence of empty turns leading from ``state`` to a final state."""
        if state in self.final:
            return ()
        return next(
            (*path, role)
            for role, path in self._ways(state).items()
            if role in self.final
        )

    def _moves(self, state: str) -> Iterator[tuple[int, Edit]]:
        for role, path in self._ways(state).items():
            yield self.insert_cost * len(path), Edit(path, role, merged=False)
        if state != START_STATE:
            yield self.merge_cost, Edit((), state, merged=True)

    def _ways(self, state: str) -> dict[str, tuple[str, ...]]:
        """Map each reachable role to the intermediate roles on its shortest path, in BFS order."""
        paths, queue = {}, deque([(state, ())])
        while queue:
            current, path = queue.popleft()
            for role in self.follows[current]:
                if role not in paths:
                    paths[role] = path
                    queue.append((role, (*path, role)))
        return paths


def _backtrack_edits(backpointer: tuple | None) -> tuple[Edit, ...]:
    edits = []
    while backpointer:
        edit, backpointer = backpointer
        edits.append(edit)
    return tuple(reversed(edits))
