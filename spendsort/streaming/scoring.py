"""Score lines and files as they arrive. Each micro-batch uses the latest stored model.

No threshold is applied within a micro-batch, so predictions don't depend on batch boundaries.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from spendsort.operators.lookup import lookup, measure_table, materialize_and_measure
from spendsort.plans.scoring import (
    LINE_COLUMNS,
    PREDICTION_HEADERS,
    load_model,
    predict_lines,
)
from spendsort.plans.training import MODEL
from spendsort.session import cached, materialize, repartition_small_scan
from spendsort.sources.catalog import Draft, Version
from spendsort.sources.incremental import MergedTable
from spendsort.sources.landed import (
    filter_by_folder,
    get_latest_writes,
    parse_csv_files,
)
from spendsort.sources.records import filter_valid_records
from spendsort.sources.workspace import Workspace, now
from spendsort.streaming.batches import publish_each_batch

LINE_PREDICTIONS = "line_scores"
TRANSACTION_CATEGORIES = "transaction_categories"
FILE_PREDICTIONS = "file_scores"


def _get_latest_lines(lines: DataFrame) -> DataFrame:
    """Return the latest line per transaction. Tasks deduplicate by ID before the shuffle, which avoids key skew."""
    window = Window.partitionBy("transaction_id").orderBy(
        F.desc_nulls_last("entered_at"), F.desc("line_id")
    )
    return (
        lines.withColumn("_age", F.row_number().over(window))
        .where(F.col("_age") == 1)
        .drop("_age")
    )


def _get_latest_files(files: DataFrame) -> DataFrame:
    return get_latest_writes(files).drop("n_versions")


_HISTORY_TABLE = MergedTable("history")
_CATEGORIES_TABLE = MergedTable("rows", _get_latest_lines)
_FILES_TABLE = MergedTable("files", _get_latest_files)


def score_lines(
    lines: DataFrame,
    workspace: Workspace,
    model_name: str = MODEL,
    interval: str | None = None,
) -> StreamingQuery:
    """Append each batch's predictions to a CSV history with batch number and timestamp, and overwrite ``latest``."""

    def process_batch(draft: Draft, batch_df: DataFrame) -> None:
        scored = predict_lines(
            load_model(workspace, model_name),
            repartition_small_scan(batch_df.select(*LINE_COLUMNS), "line_id"),
        )
        predictions = scored.drop("n_known").withColumns(
            {"batch_no": F.lit(draft.number), "scored_at": F.lit(now())}
        )
        with cached(predictions) as df:
            _HISTORY_TABLE.add(
                draft, df, format="csv", titles=PREDICTION_HEADERS
            ).write("latest", df, format="csv", titles=PREDICTION_HEADERS)

    return publish_each_batch(
        lines, workspace, LINE_PREDICTIONS, process_batch, interval
    )


def line_history(workspace: Workspace) -> DataFrame:
    """Return all predictions written by :func:`score_lines`."""
    return _HISTORY_TABLE.read(workspace.outputs.version(LINE_PREDICTIONS))


def latest_lines(workspace: Workspace) -> DataFrame:
    """Return the predictions from the latest micro-batch of :func:`score_lines`."""
    return workspace.outputs.version(LINE_PREDICTIONS).read("latest")


def upsert_categories(
    lines: DataFrame,
    workspace: Workspace,
    model_name: str = MODEL,
    interval: str | None = None,
) -> StreamingQuery:
    """Upsert one category per transaction, predicted from its latest line regardless of arrival order."""

    def process_batch(draft: Draft, batch_df: DataFrame) -> None:
        keyed_lines = batch_df.select(*LINE_COLUMNS, "entered_at").where(
            F.col("transaction_id").isNotNull()
        )
        _CATEGORIES_TABLE.add(
            draft,
            predict_lines(
                load_model(workspace, model_name), _get_latest_lines(keyed_lines)
            ),
        )

    return publish_each_batch(
        lines, workspace, TRANSACTION_CATEGORIES, process_batch, interval
    )


def current_categories(workspace: Workspace) -> DataFrame:
    """Read the table maintained by :func:`upsert_categories`."""
    return _CATEGORIES_TABLE.read(workspace.outputs.version(TRANSACTION_CATEGORIES))


def score_files(
    files: DataFrame,
    workspace: Workspace,
    model_name: str = MODEL,
    interval: str | None = None,
) -> StreamingQuery:
    """Score each transaction file that is new or more recent than the version stored for its path.

    A new version replaces all earlier predictions for the path, even if it is empty or unreadable.
    Late-arriving older versions are skipped without being parsed.
    """

    def process_batch(draft: Draft, batch_df: DataFrame) -> None:
        incoming_files = filter_by_folder(batch_df, "scoring/", ".csv")
        candidates = materialize(_get_latest_files(incoming_files))
        staged = _FILES_TABLE.add(draft, candidates).preview()
        latest_ids = materialize_and_measure(
            _FILES_TABLE.read(staged, only=candidates.select("file_path")).select(
                "file_id"
            )
        )
        files_to_score = repartition_small_scan(incoming_files, "file_id").join(
            latest_ids.for_join, "file_id", "semi"
        )
        records = filter_valid_records(parse_csv_files(files_to_score, "scoring/"))
        _records_table(staged).add(
            draft, predict_lines(load_model(workspace, model_name), records)
        )

    return publish_each_batch(
        files, workspace, FILE_PREDICTIONS, process_batch, interval
    )


def current_file_predictions(workspace: Workspace) -> DataFrame:
    """Return the predictions for the current version of every file processed by :func:`score_files`."""
    version = workspace.outputs.version(FILE_PREDICTIONS)
    return _records_table(version).read(version)


def _records_table(version: Version) -> MergedTable:
    def filter_current_records(records: DataFrame) -> DataFrame:
        current_files = measure_table(_FILES_TABLE.read(version).select("file_id"))
        return lookup(records, current_files, ["file_id"], "semi")

    return MergedTable("records", filter_current_records)
