"""Test delivered matrices, arbitrary-schema tables and watched folders against plain Python references."""

import math
import re
from collections import defaultdict

import pyarrow as pa
import pyarrow.parquet as pq

from spendsort.operators.documents import TextProfile
from spendsort.operators.lookup import create_small_table
from spendsort.plans.scoring import load_model
from spendsort.queries import files
from spendsort.sources.tables import SCHEMAS
from spendsort.streaming.folders import WatchedFolder
from tests import brute_force
from tests.brute_force import TextCleaner, prune_batches
from tests.support import assert_same_rows, at, load, records


def parse_valid_tables(input_files):
    """Yield (file, header, numbered records of header width) for each readable file with unique column names."""
    for file in sorted(input_files, key=lambda file: file["file_id"]):
        if file["file_path"].endswith(".csv"):
            _, lines = brute_force.decode_csv_file({"file_encoding": "utf8bom", **file})
        else:
            try:
                table = pq.ParquetFile(pa.BufferReader(file["file_bytes"])).read()
            except (pa.ArrowException, OSError):
                continue
            lines = [
                table.column_names,
                *zip(*(column.to_pylist() for column in table.columns), strict=True),
            ]
        if lines and len(set(lines[0])) == len(lines[0]):
            yield file, lines[0], [
                (n, row)
                for n, row in enumerate(lines)
                if n and len(row) == len(lines[0])
            ]


def read_matrix_tables(data_dir, folder, extensions=(".csv", ".parquet")):
    matrix_files = load(data_dir, "matrix_files")
    return parse_valid_tables(
        f
        for f in matrix_files
        if f["file_path"].startswith(folder) and f["file_path"].endswith(extensions)
    )


def read_matrix_records(data_dir, folder, label_col=None):
    """Return the vocabulary and a (key, label, positive counts, file terms) tuple for each valid record."""
    vocabulary, valid_records = set(), []
    for file, header, rows in read_matrix_tables(data_dir, folder):
        terms = set(header) - {label_col or header[-1]}
        vocabulary |= terms
        for record_no, row in rows:
            fields = dict(zip(header, row, strict=True))
            raw_counts = {
                term: str(fields[term])
                for term in terms
                if fields[term] not in (None, "", "0", 0)
            }
            if all(re.fullmatch(r"\d+(\.0+)?", text) for text in raw_counts.values()):
                counts = {
                    term: int(float(text))
                    for term, text in raw_counts.items()
                    if float(text)
                }
                valid_records.append(
                    (
                        (file["file_id"], record_no),
                        fields.get(label_col or header[-1]) or None,
                        counts,
                        terms,
                    )
                )
    return vocabulary, valid_records


def test_register_tabular_dataset(spark, data_dir):
    current_files = brute_force.get_current_files(data_dir)
    expected = []
    datasets = {"matrix": read_matrix_tables(data_dir, "training/", ".csv")}
    for kind in ("training", "scoring"):
        datasets[kind] = parse_valid_tables(
            [file for file in current_files if brute_force.is_input_csv(file, kind)]
        )
    for dataset, tables in datasets.items():
        columns, n_rows = defaultdict(list), 0
        for _, header, rows in tables:
            n_rows += len(rows)
            for index, name in enumerate(header):
                columns[name] += [row[index] for _, row in rows if row[index]]
        for name, values in columns.items():
            if values and all(
                re.fullmatch(r"-?(0|[1-9][0-9]{0,17})(\.[0-9]+)?", value)
                for value in values
            ):
                kind, total = "double" if "." in "".join(values) else "bigint", sum(
                    map(float, values)
                )
            else:
                kind, total = "string", float(len("".join(values).encode()))
            expected.append((dataset, name, kind, n_rows, len(values), total))
    assert_same_rows(files.register_tabular_dataset(spark, data_dir), expected)


def test_retraining_excludes_removed_training_file(spark, workspace):
    content = b"Item Description,Category L4\npen,%d"
    rows = [
        (number, f"training/{number}.csv", at("2025-01-01"), None, content % number)
        for number in (1, 2)
    ]
    watched_folder = WatchedFolder(workspace, TextProfile.of("whitespace", []))
    for number, current_files in enumerate([rows, rows[:1]], start=1):
        watched_folder.poll(
            create_small_table(spark, current_files, SCHEMAS["landed_files"]), number
        )
    assert [
        load_model(workspace, number=number).classifier.classes for number in (1, 2)
    ] == [["1", "2"], ["1"]]
