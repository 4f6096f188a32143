"""Minimum-cost repair of a turn sequence into a well-formed conversation, using weighted CYK parsing.

A well-formed conversation is empty, or an optional system turn followed by user/assistant pairs.
The grammar is in Chomsky normal form. Its symbol ``(p, q)`` derives the spans that, once repaired,
move a conversation from state ``p`` to state ``q`` (see ``STAGES``). Its binary rules are
``(p, r) -> (p, q) (q, r)``, and its terminal rules keep, relabel or delete one turn. Insertions derive the
empty span, so their closure under the binary rules is computed once and folded into the terminal rules
and the end of the parse.
See Aho and Peterson, "A minimum distance error-correcting parser for context-free languages", 1972.

A span is encoded with one *kind* character per turn: ``s``, ``u``, ``a`` or ``o`` (other) for its role, in
upper case if it is truncated, or ``x`` if it must be deleted. A chart cell maps each symbol to its minimum
``(cost, edit script)``.
"""

from collections.abc import Iterable, Iterator, Sequence
from itertools import product

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
COSTS = {KEEP: 0, REROLE: 3, DELETE: 4, INSERT: 3}
TRUNCATION_COST = 3
OTHER_ROLE, UNUSABLE = "o", "x"

STAGES = START, BRIEFED, ASKED, ANSWERED = range(4)
# Transition table: state -> (expected role, next state). A system turn can only be kept, and only at the start.
_NEXT_TURN = {
    START: ("user", ASKED),
    BRIEFED: ("user", ASKED),
    ASKED: ("assistant", ANSWERED),
    ANSWERED: ("user", ASKED),
}
_FINAL_STAGES = (START, ANSWERED)
_SYMBOLS = {(p, q) for p, q in product(STAGES, STAGES) if p <= q or q >= ASKED}
_BINARY_RULES = [
    ((p, r), (p, q), (q, r))
    for p, q, r in product(STAGES, repeat=3)
    if {(p, q), (q, r)} <= _SYMBOLS
]

# Maximum span length that gets a full CYK chart. A repair passes through some state between any two turns,
# so every split point yields the optimal parse, and longer spans only need to be split once.
CHART_TURNS = 12
_SPAN_CACHE_SIZE = 20_000

Repair = tuple[int, str]
Cell = dict[tuple[int, int], Repair]


class RepairParser:
    """CYK parser that memoizes chart cells, since most spans recur across conversations."""

    def __init__(self, chart_turns: int = CHART_TURNS):
        self._chart_turns = chart_turns
        self._insertions = _insertion_closure()
        self._chart: dict[str, Cell] = {}

    def repair(
        self, kinds: str, start_state: int = START, end_state: int | None = None
    ) -> Repair:
        """Return the minimum cost and edit script from ``start_state`` to ``end_state`` (default: any final state)."""
        cell = self.parse(kinds)
        return (
            self._finish(cell, start_state)
            if end_state is None
            else cell[start_state, end_state]
        )

    def parse(self, kinds: str) -> Cell:
        """Return a span's chart cell. Insertions attach to the following turn, so edit scripts are prefix-free."""
        starts = range(0, len(kinds), self._chart_turns)
        return _merge_cells(
            [
                self._fill_chart(kinds[start : start + self._chart_turns])
                for start in starts
            ]
        )

    def options(self, kinds: str) -> list[tuple[int, int, int]]:
        """Return ``(start state, end state, cost)`` for each entry in a span's cell, sorted by edit script."""
        ranked = sorted(
            (edits, symbol, cost) for symbol, (cost, edits) in self.parse(kinds).items()
        )
        return [(*symbol, cost) for _, symbol, cost in ranked]

    def choose(
        self, span_options: Sequence[Sequence[Sequence[int]]]
    ) -> list[tuple[int, int | None]]:
        """Select each span's start and end states for :meth:`repair`, given consecutive spans' :meth:`options`."""
        cells = [
            {
                (start, end): (cost, chr(rank))
                for rank, (start, end, cost) in enumerate(options)
            }
            for options in span_options
        ]
        _, ranks = self._finish(_merge_cells(cells), START)
        start_states = [
            options[ord(rank)][0]
            for options, rank in zip(span_options, ranks, strict=False)
        ]
        return list(zip(start_states, [*start_states[1:], None], strict=True))

    def _fill_chart(self, kinds: str) -> Cell:
        if kinds in self._chart:
            return self._chart[kinds]
        chart = self._chart = self._chart if len(self._chart) < _SPAN_CACHE_SIZE else {}
        for kind in set(kinds) - chart.keys():
            chart[kind] = _apply_binary_rules(
                [(self._insertions, _terminal_rules(kind))]
            )
        for length in range(2, len(kinds) + 1):
            for span in (
                kinds[start : start + length]
                for start in range(len(kinds) - length + 1)
            ):
                if span not in chart:
                    chart[span] = _apply_binary_rules(
                        (chart[span[:split]], chart[span[split:]])
                        for split in range(1, length)
                    )
        return chart[kinds]

    def _finish(self, cell: Cell, start_state: int) -> Repair:
        closure = _apply_binary_rules([(cell, self._insertions)])
        return min(
            closure[start_state, end_state]
            for end_state in _FINAL_STAGES
            if (start_state, end_state) in closure
        )


def apply_repair(
    kinds: str, edits: str, state: int = START
) -> Iterator[tuple[int | None, str | None]]:
    """Apply an edit script, yielding each turn's source index (None if inserted) and new role (None if unchanged)."""
    index = 0
    for edit in edits:
        if edit == KEEP:
            state = BRIEFED if kinds[index].lower() == "s" else _NEXT_TURN[state][1]
            yield index, None
        elif edit != DELETE:
            role, state = _NEXT_TURN[state]
            yield index if edit == REROLE else None, role
        index += edit != INSERT


def _terminal_rules(kind: str) -> Cell:
    cell = {(state, state): (COSTS[DELETE], DELETE) for state in STAGES}
    if kind != UNUSABLE:
        truncation_penalty = TRUNCATION_COST * kind.isupper()
        for state, (role, next_state) in _NEXT_TURN.items():
            edit = KEEP if role[0] == kind.lower() else REROLE
            cell[state, next_state] = COSTS[edit] + truncation_penalty, edit
        if kind.lower() == "s":
            cell[START, BRIEFED] = COSTS[KEEP] + truncation_penalty, KEEP
    return cell


def _insertion_closure() -> Cell:
    """Compute the empty span's cell by combining single insertions until a fixed point is reached."""
    cell = _merge_cells([]) | {
        (state, next_state): (COSTS[INSERT], INSERT)
        for state, (_, next_state) in _NEXT_TURN.items()
    }
    while (expanded := _apply_binary_rules([(cell, cell)])) != cell:
        cell = expanded
    return cell


def _apply_binary_rules(splits: Iterable[tuple[Cell, Cell]]) -> Cell:
    """Apply every binary rule at every split, keeping the minimum-cost derivation of each symbol."""
    cell = {}
    for left, right in splits:
        for head, left_symbol, right_symbol in _BINARY_RULES:
            if left_symbol in left and right_symbol in right:
                (left_cost, left_edits), (right_cost, right_edits) = (
                    left[left_symbol],
                    right[right_symbol],
                )
                candidate = left_cost + right_cost, left_edits + right_edits
                cell[head] = min(cell.get(head, candidate), candidate)
    return cell


def _merge_cells(cells: Sequence[Cell]) -> Cell:
    """Merge the cells of consecutive spans with a pairwise tree reduction."""
    while len(cells) > 1:
        merged = [
            _apply_binary_rules([pair])
            for pair in zip(cells[::2], cells[1::2], strict=False)
        ]
        cells = [*merged, *cells[2 * len(merged) :]]
    return cells[0] if cells else {(state, state): (0, "") for state in STAGES}
