"""Tests for stemming, approximate and export queries against brute-force reference implementations."""

import csv
import gzip
from collections import Counter, defaultdict
from pathlib import Path
from spendsort.queries import matrices, text
from spendsort.sources.tables import read_table
from tests import brute_force
from tests.brute_force import TextCleaner, frequent, prune_batches
from tests.support import assert_same_rows, load, records


def descriptions(rows):
    return [row["item_description"] for row in rows]


def cells(terms, vocabulary):
    counts = Counter(term for term in terms if term in vocabulary)
    return [(term, vocabulary[term], count) for term, count in counts.items()] or [
        ("", None, 0)
    ]


def test_word_tokens(spark, data_dir):
    expected = [
        (item["item_id"], position, token)
        for item in load(data_dir, "labelled_items")
        for position, token in enumerate(
            brute_force.tokenize_words(item["item_description"]), start=1
        )
    ]
    assert_same_rows(text.word_tokens(spark, data_dir), expected)


def test_stem_dictionary(spark, data_dir):
    cleaner = TextCleaner(data_dir)
    texts = descriptions(load(data_dir, "labelled_items"))
    pair_counts = Counter(
        pair
        for line in texts
        for pair in zip(cleaner.words(line), cleaner.stems(line), strict=True)
    )
    stem_counts = Counter(stem for line in texts for stem in cleaner.stems(line))
    doc_freqs = Counter(stem for line in texts for stem in set(cleaner.stems(line)))
    expected = [
        (word, stem, count, stem_counts[stem], doc_freqs[stem])
        for (word, stem), count in pair_counts.items()
    ]
    assert_same_rows(text.stem_dictionary(spark, data_dir), expected)


def test_stemmed_training_matrix(spark, data_dir):
    items = load(data_dir, "labelled_items")
    stems = list(map(TextCleaner(data_dir).stems, descriptions(items)))
    vocabulary = frequent(stems, by_document=True)
    expected = [
        (item["item_id"], *cell, item["category_l4"], len(vocabulary))
        for item, item_stems in zip(items, stems, strict=True)
        for cell in cells(item_stems, vocabulary)
    ]
    assert_same_rows(
        matrices.prepare_training_matrix_stemmed(spark, data_dir), expected
    )


def test_stemmed_scoring_matrix(spark, data_dir):
    cleaner = TextCleaner(data_dir)
    lines = load(data_dir, "scoring_items")
    vocabulary = frequent(
        map(cleaner.stems, descriptions(load(data_dir, "labelled_items"))),
        by_document=True,
    )
    stems = list(map(cleaner.stems, descriptions(lines)))
    pruned_stems = prune_batches(
        [line["run_id"] for line in lines], stems, by_document=True
    )
    expected = [
        (line["line_id"], *cell, line["run_id"])
        for line, line_stems in zip(lines, pruned_stems, strict=True)
        for cell in cells(line_stems, vocabulary)
    ]
    assert_same_rows(matrices.prepare_scoring_matrix_stemmed(spark, data_dir), expected)


def test_stemmed_vocabulary_drift(spark, data_dir):
    cleaner = TextCleaner(data_dir)
    stems_by_run = defaultdict(list)
    train_vocab = frequent(
        map(cleaner.stems, descriptions(load(data_dir, "labelled_items"))),
        by_document=True,
    ).keys()
    for line in load(data_dir, "scoring_items"):
        stems_by_run[line["run_id"]].append(cleaner.stems(line["item_description"]))
    expected = []
    for run_id, lines in stems_by_run.items():
        run_vocab = frequent(lines, by_document=True).keys()
        expected.append(
            (
                run_id,
                len(lines),
                len(run_vocab & train_vocab),
                len(train_vocab - run_vocab),
                len(run_vocab - train_vocab),
            )
        )
    assert_same_rows(text.vocabulary_drift_stemmed(spark, data_dir), expected)


def test_compare_text_profiles(spark, data_dir):
    cleaner, expected = TextCleaner(data_dir), []
    for name, tokenize in (("whitespace", cleaner.terms), ("stemmed", cleaner.stems)):
        vocabulary = frequent(
            map(tokenize, descriptions(load(data_dir, "labelled_items"))),
            name == "stemmed",
        )
        in_vocab = [
            [term in vocabulary for term in tokenize(line)]
            for line in descriptions(load(data_dir, "scoring_items"))
        ]
        n_unmatched_lines = sum(not any(mask) for mask in in_vocab)
        expected.append(
            (
                name,
                len(vocabulary),
                sum(map(len, in_vocab)),
                sum(map(sum, in_vocab)),
                n_unmatched_lines,
            )
        )
    assert_same_rows(text.compare_text_profiles(spark, data_dir), expected)


def test_approx_distinct_term_counts_are_within_tolerance(spark, data_dir):
    cleaner = TextCleaner(data_dir)
    terms_by_run = defaultdict(list)
    for line in load(data_dir, "scoring_items"):
        terms_by_run[line["run_id"]].append(cleaner.terms(line["item_description"]))
    estimates = {
        row["run_id"]: row
        for row in records(text.distinct_terms_approx(spark, data_dir))
    }
    assert estimates.keys() == terms_by_run.keys()
    for run_id, lines in terms_by_run.items():
        row, n_terms = estimates[run_id], len(set().union(*lines))
        assert (row["n_lines"], row["n_occurrences"]) == (
            len(lines),
            sum(map(len, lines)),
        )
        assert abs(row["approx_terms"] - n_terms) <= 0.05 * n_terms


def test_approx_frequent_terms_are_within_error_bounds(spark, data_dir):
    cleaner = TextCleaner(data_dir)
    counts = Counter(
        term
        for line in descriptions(load(data_dir, "scoring_items"))
        for term in cleaner.terms(line)
    )
    total = counts.total()
    rows = records(text.frequent_terms_approx(spark, data_dir))
    assert {term for term in counts if counts[term] >= 0.0015 * total} <= {
        row["term"] for row in rows
    }
    for row in rows:
        assert row["n_occurrences"] == total
        assert (
            0.001 * total
            <= row["approx_count"]
            <= counts[row["term"]]
            < row["approx_count"] + 0.0005 * total
        )


def read_export(version):
    """Return the shared header and all records from an export's part files, in file order."""
    (export_dir,) = version.paths()
    headers, rows = set(), []
    for path in sorted(Path(export_dir).glob("part-*.csv.gz")):
        with gzip.open(path, "rt", encoding="utf-8", newline="") as file:
            header, *file_rows = csv.reader(file)
        headers.add(tuple(header))
        rows += file_rows
    (header,) = headers
    return list(header), rows


def dense(terms, vocabulary, trailing_value):
    counts = Counter(terms)
    return [*(str(counts[term]) for term in vocabulary), trailing_value or ""]


def test_wide_matrix_queries_summarize_stored_columns(spark, odd_dir):
    training_columns = records(
        matrices.wide_training_matrix(spark, odd_dir).orderBy("column_no")
    )
    scoring_columns = records(
        matrices.wide_scoring_matrix(spark, odd_dir).orderBy("column_no")
    )
    vocabulary = list(brute_force.train_item_model(odd_dir).vocabulary)
    assert [row["column_name"] for row in training_columns] == [
        *vocabulary,
        "Category_L4",
    ]
    assert [row["column_name"] for row in scoring_columns] == [
        *vocabulary,
        "Transaction_ID",
    ]

    cleaner = TextCleaner(odd_dir)
    lines = load(odd_dir, "scoring_items")
    training_docs = [
        terms
        for terms in map(cleaner.terms, descriptions(load(odd_dir, "labelled_items")))
        if terms
    ]
    scoring_docs = prune_batches(
        [line["run_id"] for line in lines],
        list(map(cleaner.terms, descriptions(lines))),
    )
    for columns, documents in (
        (training_columns, training_docs),
        (scoring_columns, scoring_docs),
    ):
        totals = [sum(terms.count(term) for terms in documents) for term in vocabulary]
        assert [(row["n_rows"], row["total"]) for row in columns] == [
            (len(documents), n) for n in [*totals, None]
        ]
