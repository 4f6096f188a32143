"""Incrementally updated reports on terms, directory listings and job steps."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from spendsort.functions.times import utc_date
from spendsort.operators import listings, steps
from spendsort.operators.documents import TextProfile
from spendsort.operators.vocabulary import (
    MIN_COUNT,
    compute_coverage,
    merge_term_histories,
    term_histories,
)
from spendsort.plans.preparation import VOCABULARY, Features
from spendsort.session import repartition_small_scan
from spendsort.sources.catalog import Draft
from spendsort.sources.incremental import MergedTable
from spendsort.sources.workspace import Workspace
from spendsort.streaming.batches import publish_each_batch

TERM_FREQUENCIES = "terms"
DAILY_COVERAGE = "daily_coverage"
FILE_MANIFEST = "file_manifest"
STEP_STATUS = "step_status"


def _sum_daily_counts(days: DataFrame) -> DataFrame:
    return days.groupBy("entry_date").agg(
        *(F.sum(name).alias(name) for name in days.columns if name != "entry_date")
    )


def _rank_steps(typed: DataFrame) -> DataFrame:
    return steps.mark_reported(steps.leading_steps(typed))


_TERM_HISTORY_TABLE = MergedTable("rows", merge_term_histories)
_DAILY_COUNTS_TABLE = MergedTable("rows", _sum_daily_counts)
_FILE_OBSERVATIONS_TABLE = MergedTable("rows", listings.merge_sightings)
_STEPS_TABLE = MergedTable("rows", _rank_steps)


def track_terms(
    items: DataFrame,
    workspace: Workspace,
    profile: TextProfile,
    interval: str | None = None,
) -> StreamingQuery:
    """Track each term's frequencies and earliest occurrences, ordered by ``added_at``."""

    def process_batch(draft: Draft, batch_df: DataFrame) -> None:
        _TERM_HISTORY_TABLE.add(
            draft,
            term_histories(
                profile.documents(repartition_small_scan(batch_df, "item_id")),
                "added_at",
            ),
        )

    return publish_each_batch(
        items, workspace, TERM_FREQUENCIES, process_batch, interval
    )


def current_vocabulary(workspace: Workspace) -> DataFrame:
    """Return the terms that have reached ``MIN_COUNT``, with the times they first appeared and reached it."""
    terms = _TERM_HISTORY_TABLE.read(workspace.outputs.version(TERM_FREQUENCIES)).where(
        F.col("cf") >= MIN_COUNT
    )
    first_uses = F.col("first_uses")
    return terms.select(
        "term",
        "cf",
        "df",
        first_uses[0].alias("first_seen"),
        first_uses[MIN_COUNT - 1].alias("qualified_at"),
    )


def track_coverage(
    lines: DataFrame,
    workspace: Workspace,
    vocabulary_name: str = VOCABULARY,
    interval: str | None = None,
) -> StreamingQuery:
    """Track a stored vocabulary's coverage of incoming text, grouped by the UTC date of ``entered_at``."""

    def process_batch(draft: Draft, batch_df: DataFrame) -> None:
        features = Features.load(workspace.datasets.version(vocabulary_name))
        entry_date = utc_date("entered_at").alias("entry_date")
        dated_lines = repartition_small_scan(batch_df, "line_id").select(
            "line_id", entry_date, "item_description"
        )
        documents = features.profile.documents(
            dated_lines.where(F.col("entry_date").isNotNull())
        )
        _DAILY_COUNTS_TABLE.add(
            draft, compute_coverage(documents, features.vocabulary, ["entry_date"])
        )

    return publish_each_batch(lines, workspace, DAILY_COVERAGE, process_batch, interval)


def daily_unseen_terms(workspace: Workspace) -> DataFrame:
    """Return daily counts of lines, term occurrences, out-of-vocabulary occurrences and lines with no known term."""
    n_unseen = F.col("n_terms") - F.col("n_known")
    return _DAILY_COUNTS_TABLE.read(workspace.outputs.version(DAILY_COVERAGE)).select(
        "entry_date",
        "n_lines",
        "n_terms",
        n_unseen.alias("n_unseen"),
        "n_blind",
        F.try_divide(n_unseen, "n_terms").alias("unseen_share"),
    )


def track_files(
    polls: DataFrame, workspace: Workspace, interval: str | None = None
) -> StreamingQuery:
    """Merge directory listings into a history of each file's observed states."""

    def process_batch(draft: Draft, batch_df: DataFrame) -> None:
        _FILE_OBSERVATIONS_TABLE.add(
            draft, listings.merge_sightings(listings.to_seen_intervals(batch_df))
        )

    return publish_each_batch(polls, workspace, FILE_MANIFEST, process_batch, interval)


def current_manifest(workspace: Workspace) -> DataFrame:
    """Return one row per file observed by :func:`track_files`."""
    return listings.build_manifest(
        _FILE_OBSERVATIONS_TABLE.read(workspace.outputs.version(FILE_MANIFEST))
    )


def track_steps(
    step_runs: DataFrame, workspace: Workspace, interval: str | None = None
) -> StreamingQuery:
    """Re-rank and upsert the steps of the runs affected by each micro-batch.

    Only the first four steps of a run are retained, since they determine its report.
    """

    def process_batch(draft: Draft, batch_df: DataFrame) -> None:
        records = steps.typed_steps(batch_df)
        if draft.previous:
            existing_records = _STEPS_TABLE.read(
                draft.previous, only=batch_df.select("run_id").distinct()
            )
            records = records.unionByName(existing_records.select(records.columns))
        _STEPS_TABLE.add(draft, _rank_steps(records))

    return publish_each_batch(
        step_runs, workspace, STEP_STATUS, process_batch, interval
    )


def current_step_report(workspace: Workspace, job_runs: DataFrame) -> DataFrame:
    """Return the status log for the runs in ``job_runs``, based on all step records processed so far."""
    return steps.describe_reported(
        _STEPS_TABLE.read(workspace.outputs.version(STEP_STATUS)), job_runs
    )
