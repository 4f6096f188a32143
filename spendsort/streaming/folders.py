"""Poll directories of CSV files: retrain when ``training/`` changes, and score changed files in ``scoring/``.

Spark's file source processes each path only once, so it misses files overwritten in place. Instead, each poll
compares the directory with the file manifest stored with each result. The manifest is published together with
the result, so the next poll recovers from a failed one, and repeating a poll is a no-op.
"""

import itertools
import logging
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendsort.models.text_model import TextModel
from spendsort.operators.documents import TextProfile
from spendsort.operators.lookup import (
    SizedTable,
    lookup,
    measure_table,
    create_small_table,
    materialize_and_measure,
)
from spendsort.operators.metrics import N_FEATURES
from spendsort.plans.scoring import PREDICTION_HEADERS, predict_batches
from spendsort.plans.training import MODEL, fit_naive_bayes
from spendsort.session import map_concurrently, materialize
from spendsort.sources.catalog import Draft, Version
from spendsort.sources.incremental import MergedTable
from spendsort.sources.landed import (
    audit,
    filter_by_folder,
    get_latest_writes,
    parse_csv_files,
)
from spendsort.sources.listing import list_files
from spendsort.sources.records import filter_valid_records, rejects
from spendsort.sources.workspace import Run, Workspace

logger = logging.getLogger(__name__)

POLL_SECONDS = 60
_PREDICTIONS = (
    "file_path string, record_no long, transaction_id string, probability double, category_l4 string, "
    "scored_poll int, model_poll int"
)
_CHANGES = "poll_no int, file_path string, change_kind string, size_bytes long, verdict string, n_predictions long"
_HANDLED = "file_path string, file_id long, handled int, verdict string, n_records long"
_LOG = MergedTable("rows")


class WatchedFolder:
    """Workspace state for a watched directory: its training records and its predictions for one model name."""

    def __init__(
        self, workspace: Workspace, profile: TextProfile, model_name: str = MODEL
    ):
        self._workspace = workspace
        self._profile = profile
        self._model_name = model_name
        self.training_name = f"{model_name}_watched_items"
        self.predictions_name = f"{model_name}_watched_predictions"
        self.changes_name = f"{model_name}_watched_changes"

    def follow(
        self,
        folder: str,
        encoding: str | None = None,
        seconds: float = POLL_SECONDS,
        n_polls: int | None = None,
    ) -> None:
        """Poll a filesystem directory indefinitely or ``n_polls`` times, sleeping ``seconds`` between polls.

        Polls that detect a change are numbered consecutively from the last completed one. A file is considered
        rewritten if its modification time or size has changed, regardless of its name and even if it is now empty.
        """
        for iteration in itertools.islice(itertools.count(), n_polls):
            time.sleep(seconds if iteration else 0)
            self.poll_listing(
                list_files(self._workspace.spark, folder, encoding),
                self._last_poll() + 1,
            )

    def poll_listing(self, listing: DataFrame, number: int) -> None:
        """Run :meth:`poll` on a directory listing and, on success, append the changed files to the change log."""
        listing = materialize(listing)
        self.poll(listing, number)

        draft = self._workspace.outputs.draft(self.changes_name)
        processed = _read_processed_files(self._workspace.spark, draft.previous).select(
            "file_path", "file_id"
        )
        joined = listing.join(
            processed.withColumnRenamed("file_id", "known_id"), "file_path", "left"
        )
        changed = materialize_and_measure(
            joined.where(~F.col("file_id").eqNullSafe(F.col("known_id")))
        )
        if changed.n_rows:
            unchanged = processed.join(
                changed.select("file_path").for_join, "file_path", "anti"
            )
            draft.write(
                "files", unchanged.union(changed.rows.select(processed.columns))
            )
            _LOG.add(draft, self._outcomes(changed.rows, number)).publish(
                {"poll": str(number)}
            )

    def poll(self, writes: DataFrame, number: int) -> None:
        """Process the latest version of each file in ``writes``, the write history in ``landed_files`` format.

        If a training file has changed, naive Bayes is retrained on all current training files; no model is saved
        if there are no examples. Each changed scoring file is then scored as one batch, or deferred until a model
        exists. Deleted training files are excluded from training, but deleted scoring files keep their predictions.
        """
        run = self._workspace.start_run({"poll": str(number)})
        models = self._workspace.models
        draft = self._workspace.outputs.draft(self.predictions_name)

        def train() -> None:
            self._store_training_files(
                run, filter_by_folder(writes, "training/", ".csv")
            )
            self._refit(run)

        def parse_scoring_files() -> DataFrame | None:
            return _parse_changed_files(
                draft,
                filter_by_folder(writes, "scoring/", ".csv"),
                "scoring/",
                keeps_removed=True,
            )

        if models.newest(self._model_name):
            _, parsed = map_concurrently(
                self._workspace.spark, lambda step: step(), (train, parse_scoring_files)
            )
        else:
            train()
            parsed = parse_scoring_files() if models.newest(self._model_name) else None
        if parsed is not None:
            _score_records(run, draft, parsed, models.version(self._model_name))

    def predictions(self) -> DataFrame:
        """Return each current record's stored prediction, with the polls that scored it and trained its model."""
        empty_df = create_small_table(self._workspace.spark, [], _PREDICTIONS)
        version = self._workspace.outputs.newest(self.predictions_name)
        return (
            _current_rows_table(version).read(version).select(empty_df.columns)
            if version
            else empty_df
        )

    def changes(self) -> DataFrame:
        """Return the change log: the files ``added`` or ``rewritten`` in each directory poll, with their status.

        ``verdict`` is ``ok``, the rejection reason, or ``ignored`` if the file isn't a watched CSV file.
        ``n_predictions`` is the number of predictions stored for the path after that poll.
        """
        version = self._workspace.outputs.newest(self.changes_name)
        return (
            _LOG.read(version)
            if version
            else create_small_table(self._workspace.spark, [], _CHANGES)
        )

    def _outcomes(self, changed: DataFrame, number: int) -> DataFrame:
        workspace = self._workspace
        training_files = _read_processed_files(
            workspace.spark, workspace.datasets.newest(self.training_name)
        ).drop("n_records")
        scored_files = _read_processed_files(
            workspace.spark, workspace.outputs.newest(self.predictions_name)
        )
        statuses = scored_files.unionByName(training_files, True).select(
            "file_id", "verdict", "n_records"
        )
        if not workspace.models.newest(self._model_name):
            pending_files = audit(parse_csv_files(changed, "scoring/"))
            statuses = statuses.unionByName(
                pending_files.select("file_id", "verdict"), True
            )
        return changed.join(statuses, "file_id", "left").select(
            F.lit(number).alias("poll_no"),
            "file_path",
            F.when(F.isnull("known_id"), "added")
            .otherwise("rewritten")
            .alias("change_kind"),
            "size_bytes",
            F.coalesce("verdict", F.lit("ignored")).alias("verdict"),
            F.coalesce("n_records", F.lit(0)).alias("n_predictions"),
        )

    def _store_training_files(self, run: Run, writes: DataFrame) -> None:
        draft = self._workspace.datasets.draft(self.training_name)
        if (
            parsed := _parse_changed_files(
                draft, writes, "training/", keeps_removed=False
            )
        ) is not None:
            _current_rows_table(draft.preview()).add(
                draft, filter_valid_records(parsed)
            ).publish(run.tags)

    def _refit(self, run: Run) -> None:
        items_version = self._workspace.datasets.newest(self.training_name)
        model_version = self._workspace.models.newest_with(
            self._model_name, "items", self.training_name
        )
        if items_version is None or (
            model_version
            and model_version.tags["items_version"] == str(items_version.number)
        ):
            return
        model = fit_naive_bayes(
            _current_rows_table(items_version).read(items_version), self._profile
        )
        if not model.classifier.n_examples:
            logger.warning(
                "The training files hold no examples, so no model is stored."
            )
            return
        run.log({N_FEATURES: model.classifier.vocabulary.n_rows})
        tags = {
            **run.tags,
            "items": self.training_name,
            "items_version": str(items_version.number),
        }
        model.publish(self._workspace.models.draft(self._model_name), tags)

    def _last_poll(self) -> int:
        log_version = self._workspace.outputs.newest(self.changes_name)
        return int(log_version.tags["poll"]) if log_version else 0


def _score_records(
    run: Run, draft: Draft, parsed: DataFrame, model_version: Version
) -> None:
    scored = predict_batches(
        TextModel.load(model_version),
        filter_valid_records(parsed),
        batch="file_id",
        key="record_no",
    )
    poll_numbers = {
        "scored_poll": run.tags["poll"],
        "model_poll": model_version.tags.get("poll"),
    }
    predictions = scored.drop("n_known").withColumns(
        {name: F.lit(poll).cast("int") for name, poll in poll_numbers.items()}
    )
    _current_rows_table(draft.preview()).add(
        draft, predictions, format="csv", titles=PREDICTION_HEADERS
    ).publish(run.tags)


def _read_processed_files(spark: SparkSession, version: Version | None) -> DataFrame:
    return version.read("files") if version else create_small_table(spark, [], _HANDLED)


def _parse_changed_files(
    draft: Draft, writes: DataFrame, folder: str, keeps_removed: bool
) -> DataFrame | None:
    """Parse any files the previous version hasn't processed, and write ``files`` and ``rejects`` to the draft.

    The ``handled`` column records which version processed each row, since a restored file reuses its old ID.
    """
    processed = _read_processed_files(writes.sparkSession, draft.previous)
    current = get_latest_writes(writes)
    changed = materialize_and_measure(
        current.join(processed, ["file_path", "file_id"], "anti")
    )
    if not changed.n_rows and (
        keeps_removed or processed.join(current, "file_path", "anti").isEmpty()
    ):
        return None
    retained = (
        processed if keeps_removed else processed.join(current, "file_path", "semi")
    )
    version_col = F.lit(draft.number).alias("handled")
    unchanged = retained.join(changed.for_join, "file_path", "anti")
    parsed = materialize(
        parse_csv_files(_read_file_contents(writes, changed), folder).select(
            "*", version_col
        )
    )
    statuses = audit(parsed).withColumn(
        "n_records", F.col("n_records") - F.col("n_malformed")
    )
    draft.write(
        "files",
        unchanged.union(statuses.select("*", version_col).select(unchanged.columns)),
    )
    MergedTable("rejects").add(draft, rejects(parsed))
    return parsed


def _read_file_contents(writes: DataFrame, wanted: SizedTable) -> DataFrame:
    """Read the ``wanted`` files. The ``modified_at`` filter is pushed down to the scan, so older files aren't opened."""
    (min_modified_micros,) = wanted.rows.agg(
        F.unix_micros(F.min("modified_at"))
    ).first()
    recent_writes = writes.where(
        F.col("modified_at") >= F.timestamp_micros(F.lit(min_modified_micros or 0))
    )
    return recent_writes.join(wanted.select("file_id").for_join, "file_id", "semi")


def _current_rows_table(version: Version) -> MergedTable:
    def filter_current_rows(df: DataFrame) -> DataFrame:
        current_files = measure_table(
            version.read("files").select("file_id", "handled")
        )
        return lookup(df, current_files, ["file_id", "handled"], "semi").select(
            df.columns
        )

    return MergedTable("rows", filter_current_rows)
