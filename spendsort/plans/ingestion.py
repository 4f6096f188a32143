"""Ingest source files as versioned datasets."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendsort.operators.documents import TextProfile
from spendsort.plans.scoring import load_model, predict_batches, write_predictions
from spendsort.plans.training import train_naive_bayes
from spendsort.session import cached, map_concurrently
from spendsort.sources.catalog import PART, Version
from spendsort.sources.filesystem import FileSystem
from spendsort.sources.landed import (
    REQUIRED_COLUMNS,
    get_current_files,
    filter_by_folder,
    parse_csv_files,
)
from spendsort.sources.listing import list_files
from spendsort.sources.records import filter_valid_records, rejects
from spendsort.sources.tabular import CsvTable
from spendsort.sources.workspace import Run

DATASET_KINDS = ("Tabular", "File")
_LINEAGE_COLUMNS = ("_file_path", "_record_no")


def register_dataset(
    run: Run, name: str, files: DataFrame, kind: str, folder: str = ""
) -> Version:
    """Store the current version of every file in ``folder`` as the next version of a dataset.

    A ``'File'`` dataset stores the raw bytes of all files. A ``'Tabular'`` dataset stores parsed CSV
    records: the standard columns for ``'training/'`` and ``'scoring/'``, and all columns for any other
    folder (see :func:`register_table`). Invalid input is written to ``rejects`` with the reason.
    """
    if kind not in DATASET_KINDS:
        raise ValueError(
            f"The dataset kind must be one of {DATASET_KINDS}, not {kind!r}."
        )
    if kind == "Tabular" and folder not in REQUIRED_COLUMNS:
        return register_table(
            run, name, get_current_files(filter_by_folder(files, folder, ".csv"))
        )

    draft = run.workspace.datasets.draft(name)
    current_files = get_current_files(filter_by_folder(files, folder))
    if kind == "File":
        draft.write("rows", current_files)
    else:
        with cached(parse_csv_files(current_files, folder)) as parsed:
            draft.write("rows", filter_valid_records(parsed).drop("file_id")).write(
                "rejects", rejects(parsed)
            )
    return draft.publish({**run.tags, "kind": kind})


def register_table(run: Run, name: str, files: DataFrame) -> Version:
    """Store all records and columns of any CSV files, with inferred types, for :func:`read_registered_table`."""
    return _publish(run, name, CsvTable.read(files))


def ingest_csv(run: Run, name: str, path: str, encoding: str | None = None) -> Version:
    """Ingest one CSV file of any size like :func:`register_table`, but without type inference.

    If the entire file is rejected, raises ``ValueError`` without publishing a new version.
    """
    spark = run.workspace.spark
    if not FileSystem(spark, path).is_file(path):
        raise FileNotFoundError(f"{path} is not a file.")
    table = CsvTable.read(list_files(spark, path, encoding), infer_types=False)
    if not table.types:
        raise ValueError(f"{path} can't be ingested: {table.rejects.first().problem}.")
    return _publish(run, name, table)


def read_registered_table(version: Version) -> DataFrame:
    """Read a table stored by :func:`register_table`, restoring its original column names."""
    return version.read().drop(*_LINEAGE_COLUMNS).toDF(*version.details["columns"])


def audit_records(version: Version) -> DataFrame:
    """Return every source record of a registered table with its ``values`` or its rejection reason (``problem``)."""
    rows = version.read()
    rows = rows.toDF(
        "file_path",
        "record_no",
        *(f"c{index}" for index in range(len(rows.columns) - 2)),
    )
    values = F.struct(
        *(
            F.col(f"c{index}").alias(name)
            for index, name in enumerate(version.details["columns"])
        )
    )
    rejected = (
        version.read("rejects")
        .where(F.col("record_no") > 0)
        .select("file_path", "record_no", "problem")
    )
    return rejected.unionByName(
        rows.select("file_path", "record_no", values.alias("values")), True
    )


def files_to_predictions(run: Run, files: DataFrame, profile: TextProfile) -> Version:
    """Register the training and scoring CSV files, train a model and score each scoring file as a batch."""
    training, scoring = map_concurrently(
        run.workspace.spark,
        lambda name: register_dataset(run, name, files, "Tabular", f"{name}/"),
        ["training", "scoring"],
    )
    train_naive_bayes(run, training.read(), profile)
    predictions = predict_batches(
        load_model(run.workspace), scoring.read(), batch="file_path", key="record_no"
    )
    columns = ["file_path", "record_no", "transaction_id", "probability", "category_l4"]
    return write_predictions(run, predictions.select(columns), "file_predictions")


def _publish(run: Run, name: str, table: CsvTable) -> Version:
    rows = table.rows.toDF(*_sanitize_column_names([*_LINEAGE_COLUMNS, *table.types]))
    draft = (
        run.workspace.datasets.draft(name)
        .write("rows", rows)
        .write("rejects", table.rejects)
    )
    return draft.publish(
        {**run.tags, "kind": "Tabular"}, {"columns": list(table.types)}
    )


def _sanitize_column_names(names: Iterable[str]) -> list[str]:
    """Append underscores to reserved names and to those Spark can't write: empty or duplicate, ignoring case."""
    used_names, sanitized_names = {"", PART}, []
    for name in names:
        while name.lower() in used_names:
            name += "_"
        used_names.add(name.lower())
        sanitized_names.append(name)
    return sanitized_names
