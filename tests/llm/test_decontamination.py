"""Test suffix-array contamination matching against a brute-force scan."""

import random
import re

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from spendsort.llm import queries, queries_sql
from spendsort.llm.decontamination import decontaminate, find_contamination
from spendsort.llm.suffix_array import SuffixArray
from spendsort.operators.lookup import create_small_table
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose, with_clashing_columns
from tests.support import assert_matches_sql, physical_plan


def benchmark(spark, items):
    return create_small_table(spark, items, "item_id long, text string")


def words(text):
    return re.findall(rb"[a-z0-9\x80-\xff]+", (text or "").encode().lower())


def reference_contamination(text, items, window):
    tokens, matches, hit_ids = words(text), [], set()
    for item_id, item_tokens in ((item_id, words(item)) for item_id, item in items):
        for start, item_start in np.ndindex(len(tokens), len(item_tokens)):
            pairs = list(zip(tokens[start:], item_tokens[item_start:], strict=False))
            length = next(
                (count for count, (a, b) in enumerate(pairs) if a != b), len(pairs)
            )
            if length >= min(window, len(item_tokens)):
                matches.append((start, start + length))
                hit_ids.add(item_id)
    maximal = {
        m
        for m in matches
        if not any(o != m and o[0] <= m[0] and o[1] >= m[1] for o in matches)
    }
    n_hit = len({position for start, end in matches for position in range(start, end)})
    return (
        len(tokens),
        n_hit,
        sorted(map(str, hit_ids - {None})),
        sorted(maximal),
        n_hit > 0 and 20 * n_hit >= len(tokens),
    )


def collect_results(df):
    return [
        (
            row.n_words,
            row.n_hit,
            row["items"],
            [(m.start, m.start + m.length) for m in row.matches],
            row.contaminated,
        )
        for row in sorted(df.collect(), key=lambda row: row.document.doc_id)
    ]


@given(st.lists(st.integers(0, 2), max_size=60))
def test_suffixes_are_sorted(symbols):
    symbols = [*symbols, 3]
    assert SuffixArray.of(np.array(symbols)).order.tolist() == sorted(
        range(len(symbols)), key=lambda i: symbols[i:]
    )


@pytest.mark.parametrize(
    "window, block_bytes", [(1, 10**6), (5, 10**6), (5, 300), (13, 10**6)]
)
def test_contamination_matches_brute_force_scan(spark, window, block_bytes):
    rng = random.Random(window)

    def make_text(n_words):
        return "".join(rng.choice(["a ", "A, ", "b\n", "é-"]) for _ in range(n_words))

    items = [
        (item_id, make_text(rng.choice([3, 4, 9, 16, 20]))) for item_id in range(12)
    ]
    items += [
        items[0],
        (None, "b b b b"),
        (20, None),
        (21, "..."),
        (22, "a " * 18),
        (3, items[5][1]),
    ]
    texts = [
        make_text(rng.randint(0, 15))
        + rng.choice(items[:12])[1][rng.randint(0, 4) :]
        + make_text(9)
        for _ in range(40)
    ]
    texts += [None, "", "a " * 25, "b b", "b b", "É É É É"]
    actual = find_contamination(
        documents(spark, texts),
        benchmark(spark, items),
        window=window,
        block_bytes=block_bytes,
    )
    assert collect_results(actual) == [
        reference_contamination(text, items, window) for text in texts
    ]
    assert physical_plan(actual).count(
        "ArrowEvalPython"
    ) == 1 and "Join" not in physical_plan(actual)


def test_longest_match_reports_document_and_item_offsets(spark):
    item = words(prose(3_000, seed=1))
    text = (
        "Unrelated opening words: "
        + b" ".join(item[40:2_900]).decode().upper()
        + " zzz"
    )
    (row,) = find_contamination(
        documents(spark, [text]), benchmark(spark, [(7, b" ".join(item).decode())])
    ).collect()
    assert [tuple(match) for match in row.matches] == [(3, 2_860, "7", 40)]


def test_finds_all_overlapping_matches_in_long_periodic_text(spark):
    n_periods, n_item_periods = 50_000, 1_000
    df = documents(spark, ["table " + "0 1 " * n_periods])
    (row,) = find_contamination(
        df, benchmark(spark, [(7, "0 1 " * n_item_periods)])
    ).collect()
    starts = range(1, 2 * (n_periods - n_item_periods) + 2, 2)
    assert [tuple(match) for match in row.matches] == [
        (start, 2 * n_item_periods, "7", 0) for start in starts
    ]
    assert row.n_hit == 2 * n_periods


def test_drops_documents_at_five_percent_contamination(spark):
    item = " ".join(f"q{number}" for number in range(13))
    texts = [
        item + " w" * 247,
        item + " w" * 248,
        item.removesuffix(" q12"),
        *EDGE_CASE_TEXTS,
    ]
    df = with_clashing_columns(
        documents(spark, texts, [0, 1, 2, None, *[3] * (len(EDGE_CASE_TEXTS) - 1)])
    )
    clean_df = decontaminate(df, benchmark(spark, [(1, item)]))
    assert clean_df.columns == df.columns and clean_df.collect() == df.collect()[1:]
    assert "Exchange" not in physical_plan(clean_df)


def test_empty_tables(spark):
    assert decontaminate(
        documents(spark, EDGE_CASE_TEXTS), benchmark(spark, [])
    ).count() == len(EDGE_CASE_TEXTS)
    assert (
        find_contamination(
            documents(spark, []), benchmark(spark, [(1, "a b")])
        ).collect()
        == []
    )


def test_benchmark_contamination(spark, larger_dir):
    actual = queries.benchmark_contamination(spark, larger_dir)
    assert actual.where("contaminated AND longest_match >= 13").count() > 0
    assert_matches_sql(
        actual.drop("longest_match", "matches"),
        larger_dir,
        queries_sql.BENCHMARK_CONTAMINATION,
    )
