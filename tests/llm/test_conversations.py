"""Test that repairs have minimum cost, with ties broken by ASCII order. All chat turns are synthetic."""

import random
import re
from collections import defaultdict
from hashlib import sha256
from heapq import heappop, heappush
from itertools import pairwise, product

import pytest
from hypothesis import given
from hypothesis import strategies as st

from spendsort.llm.conversations import (
    repair_conversations,
    repair_report,
    repaired_turns,
)
from spendsort.llm.repair_grammar import RepairParser
from spendsort.operators.lookup import create_small_table
from tests.llm.corpus import EDGE_CASE_TEXTS, with_clashing_columns
from tests.support import assert_same_rows, physical_plan

SCHEMA = "conv_id long, turn long, role string, text string"


def search(turns):
    """Return the first well-formed repair of (role, text, fault) turns, searching in (cost, audit) order."""
    frontier, visited = [(0, "", 0, ())], set()
    while True:
        cost, audit, position, repaired = heappop(frontier)
        initials = "".join(role[:1] or "?" for role, _ in repaired)
        if position == len(turns) and re.fullmatch("(s?(ua)+)?", initials):
            return cost, audit, repaired
        if (position, initials[-1:]) in visited or not re.fullmatch(
            "s?(ua)*u?", initials
        ):
            continue
        visited.add((position, initials[-1:]))
        edits = [(3, "I", 0, ((role, ""),)) for role in ("user", "assistant")]
        for role, text, fault in turns[position : position + 1]:
            edits.append((4, "D", 1, ()))
            if fault in (None, "truncated"):
                edits.append((3 * bool(fault), "K", 1, ((role, text),)))
                edits += [
                    (3 + 3 * bool(fault), "R", 1, ((new_role, text),))
                    for new_role in ("user", "assistant")
                ]
        for edit_cost, opcode, step, added in edits:
            heappush(
                frontier,
                (cost + edit_cost, audit + opcode, position + step, repaired + added),
            )


def reference_report(rows):
    """Compute the expected report from one conversation's (turn, role, text) rows."""
    filled = (
        (turn, *(" " if value is None else value for value in message))
        for turn, *message in rows
    )
    messages = [
        row[1:]
        for row in sorted(
            filled, key=lambda row: (row[0] is not None, row[0] or 0, row[1:])
        )
    ]
    faults = []
    for position, (role, text) in enumerate(messages):
        non_whitespace = re.findall("[^ \t-\r]", text)
        if not non_whitespace or (role, text) in messages[:position]:
            faults.append("duplicate" if non_whitespace else "blank")
        else:
            faults.append(None if non_whitespace[-1] in ".!?" else "truncated")
    turn_numbers = {turn for turn, _, _ in rows} - {None}
    n_gaps = (
        max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
        if turn_numbers
        else 0
    )
    n_illegal = sum(
        prev[0][:1] + curr[0][:1] not in ("su", "ua", "au")
        for prev, curr in pairwise(messages)
    )
    cost, audit, repaired = search(
        [(*message, fault) for message, fault in zip(messages, faults, strict=True)]
    )
    digest = sha256(
        "\n".join(f"{role}:{text}" for role, text in repaired).encode()
    ).hexdigest()
    return (
        n_gaps,
        *map(faults.count, ("blank", "duplicate", "truncated")),
        n_illegal,
        cost,
        audit,
        digest,
    )


def make_turns(kinds):
    return [
        (
            kind.lower(),
            "",
            "blank" if kind == "x" else "truncated" if kind.isupper() else None,
        )
        for kind in kinds
    ]


def test_repair_is_optimal_for_all_short_sequences():
    parser = RepairParser()
    for kinds in (
        "".join(letters)
        for length in range(5)
        for letters in product("suaoSUAx", repeat=length)
    ):
        assert parser.repair(kinds) == search(make_turns(kinds))[:2]


@given(st.text("suuaaoSUAOx", min_size=1, max_size=30), st.integers(1, 7))
def test_single_chart_multi_chart_and_partitioned_repairs_match(kinds, part_size):
    expected = search(make_turns(kinds))[:2]
    parser = RepairParser(chart_turns=3)
    assert (
        RepairParser(chart_turns=len(kinds)).repair(kinds)
        == parser.repair(kinds)
        == expected
    )
    parts = [
        kinds[start : start + part_size] for start in range(0, len(kinds), part_size)
    ]
    stages = parser.choose([parser.options(part) for part in parts])
    costs, audits = zip(
        *(parser.repair(part, *args) for part, args in zip(parts, stages, strict=True)),
        strict=True,
    )
    assert (sum(costs), "".join(audits)) == expected


@pytest.mark.parametrize(
    "part_turns, joins", [(256, "spark"), (4, "without_broadcasts")]
)
def test_report_matches_reference_on_edge_cases(spark, request, part_turns, joins):
    request.getfixturevalue(joins)
    rng = random.Random(1)
    roles = ["user", "assistant"] * 4 + ["system", "tool", "User", "agent", "", None]
    texts = ["Yes.", "No!\n", "Why? \t", "cut off", "no-break.\xa0", "", " \v", None]
    texts += map("Item {}.".format, range(20))
    rows = [
        (
            conv_id,
            rng.choice([None, *range(-2, size)]),
            rng.choice(roles),
            rng.choice(texts),
        )
        for conv_id, size in [
            *((i, i % 13) for i in range(60)),
            (None, 9),
            (2**62 + 1, 600),
        ]
        for _ in range(size)
    ]
    rows += rows[:9] + [(-1, None, "user", text) for text in EDGE_CASE_TEXTS]
    by_id = defaultdict(list)
    for conv_id, *row in rows:
        by_id[conv_id].append(row)

    repairs = repair_conversations(
        with_clashing_columns(create_small_table(spark, rows, SCHEMA)), part_turns
    )
    assert_same_rows(
        repair_report(repairs),
        [(conv_id, *reference_report(turns)) for conv_id, turns in by_id.items()],
    )
    assert (
        max(
            len(audit.replace("I", ""))
            for (audit,) in repairs.select("audit").collect()
        )
        == part_turns
    )


def test_repairs_turns_with_single_shuffle(spark):
    chat = [
        (0, "system", "Be brief."),
        *[(1, "user", "Hi!")] * 2,
        (2, "user", "Hello."),
        (5, "user", "So"),
    ]
    repairs = repair_conversations(
        create_small_table(spark, [(1, *row) for row in chat], SCHEMA)
    )
    assert repairs.drop("turns").collect() == [(1, 0, True, 2, 0, 1, 1, 3, 11, "KKDRD")]
    turns = repaired_turns(repairs).select("turn", "role", "text").collect()
    assert turns == [
        (0, "system", "Be brief."),
        (1, "user", "Hi!"),
        (2, "assistant", "Hello."),
    ]
    assert physical_plan(repair_report(repairs)).count("Exchange") == 1


def test_empty_input_returns_empty_report(spark):
    assert (
        repair_report(
            repair_conversations(create_small_table(spark, [], SCHEMA))
        ).collect()
        == []
    )
