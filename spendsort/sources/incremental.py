"""Incremental tables whose write cost scales with the size of the change rather than the table.

Each write appends its rows as a new part. To limit the number of parts, every eighth write compacts the
last eight writes into one part, every 64th the last 64, and so on. This keeps write amplification low.
"""

import math
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from datetime import date
from typing import Any

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendsort.operators.lookup import lookup, measure_table
from spendsort.session import materialize
from spendsort.sources.catalog import PART, Catalog, Draft, Version

FOLD_EVERY = 8
# Compaction doesn't shrink a log, so cap the number of writes that a single compaction rewrites.
LARGEST_LOG_FOLD = 64


@dataclass(frozen=True)
class MergedTable:
    """A merge-on-read table that applies ``merge`` to all appended rows. Without ``merge``, it is append-only.

    ``merge`` must preserve the schema and give the same result when arbitrary subsets of its input are
    merged first (e.g. sum, min, latest row per key), so that the parts can be merged at read time.
    """

    table: str
    merge: Callable[[DataFrame], DataFrame] | None = None

    def add(self, draft: Draft, rows: DataFrame, **write_options: Any) -> Draft:
        """Append ``rows``, which must already be merged, to the previous version's data in a draft."""
        retained_parts, parts_to_compact = _plan_compaction(
            draft, self.table, math.inf if self.merge else LARGEST_LOG_FOLD
        )
        if parts_to_compact:
            existing_df = draft.previous.read(self.table, with_part=True).where(
                F.col(PART).isin(parts_to_compact)
            )
            rows = self._merged(existing_df.drop(PART).unionByName(rows))
        return draft.write(self.table, rows, after=retained_parts, **write_options)

    def read(self, version: Version, only: DataFrame | None = None) -> DataFrame:
        """Read the table at a version, optionally filtering to the merge keys in ``only`` before merging."""
        rows = version.read(self.table)
        if only is not None:
            rows = rows.join(only, only.columns, "semi")
        return self._merged(rows) if len(version.paths(self.table)) > 1 else rows

    def _merged(self, rows: DataFrame) -> DataFrame:
        return self.merge(rows) if self.merge else rows


@dataclass(frozen=True)
class GroupedLog:
    """A CSV log grouped by a non-null ``key``. Rewriting a group replaces only that group's rows.

    Files are partitioned by write and by the ``folder`` column. Many groups can share a partition,
    which avoids the small-files problem. An index of the groups in each write identifies
    superseded rows.
    """

    catalog: Catalog
    name: str
    key: str
    folder: str
    titles: Mapping[str, str] = field(default_factory=dict)

    def draft(self, rows: DataFrame) -> Draft:
        """Write ``rows`` to an unpublished version. They are read twice, so cache or materialize them first."""
        draft = self.catalog.draft(self.name)
        retained_parts, parts_to_compact = _plan_compaction(
            draft, "rows", LARGEST_LOG_FOLD
        )
        if parts_to_compact:
            existing_df = (
                self._current(draft.previous)
                .where(F.col(PART).isin(parts_to_compact))
                .drop(PART)
            )
            unchanged_df = lookup(
                existing_df,
                measure_table(rows.select(self.key).distinct()),
                [self.key],
                "anti",
            )
            rows = materialize(rows.unionByName(unchanged_df))
        rebalanced_df = rows.hint("rebalance", self.folder)
        draft.write(
            "rows",
            rebalanced_df,
            format="csv",
            titles=self.titles,
            partition_by=[self.folder],
            after=retained_parts,
        )
        return draft.write(
            "groups",
            rows.select(self.key, F.col(self.folder).alias("_folder")).distinct(),
            after=retained_parts,
        )

    def read(self) -> DataFrame:
        """Return the current rows of all groups."""
        return self._current(self.catalog.version(self.name)).drop(PART)

    def read_group(self, key: str) -> DataFrame:
        """Return the current rows of one group, scanning only the partition that contains them."""
        version = self.catalog.version(self.name)
        latest = (
            version.read("groups", with_part=True)
            .where(F.col(self.key) == key)
            .orderBy(F.desc(PART))
            .first()
        )
        partition_filter = (
            (F.col(PART) == latest[PART]) & (F.col(self.folder) == latest["_folder"])
            if latest
            else F.lit(False)
        )
        return (
            version.read("rows", with_part=True)
            .where(partition_filter & (F.col(self.key) == key))
            .drop(PART)
        )

    def _current(self, version: Version) -> DataFrame:
        rows = version.read("rows", with_part=True)
        join_keys = [self.key, PART]
        if len(version.paths()) == 1:
            return rows
        is_latest = F.col(PART) == F.max(PART).over(Window.partitionBy(self.key))
        superseded_df = (
            version.read("groups", with_part=True)
            .withColumn("is_last", is_latest)
            .where(~F.col("is_last"))
        )
        return lookup(
            rows, measure_table(superseded_df.select(join_keys)), join_keys, "anti"
        ).select(rows.columns)


class RunHistory:
    """A CSV log of rows tagged with ``run_id`` and ``run_date``, partitioned by month.

    A rerun replaces only the rows with its ``run_id``, even if the run date has changed.
    """

    def __init__(
        self, catalog: Catalog, name: str, titles: Mapping[str, str] | None = None
    ):
        self._log = GroupedLog(catalog, name, "run_id", "run_month", titles or {})

    def draft(self, rows: DataFrame) -> Draft:
        """Write the runs in ``rows`` to a draft version for the caller to publish."""
        month = F.coalesce(
            F.substring(F.col("run_date").cast("string"), 1, 7), F.lit("unknown")
        )
        return self._log.draft(rows.withColumn("run_month", month))

    def read(
        self, run_id: str | None = None, run_date: date | None = None
    ) -> DataFrame:
        """Return the current rows, optionally filtered by run or date. Either filter prunes other months."""
        rows = self._log.read() if run_id is None else self._log.read_group(run_id)
        if run_date is not None:
            rows = rows.where(
                (F.col("run_month") == run_date.isoformat()[:7])
                & (F.col("run_date") == run_date)
            )
        return rows.drop("run_month")


def _plan_compaction(
    draft: Draft, table: str, max_writes: float
) -> tuple[list[str], list[str]]:
    """Split the existing parts into those to retain and those to compact into this write."""
    parts = draft.earlier_parts(table)
    n_compacted = 0
    interval = FOLD_EVERY
    while draft.number % interval == 0 and interval <= max_writes:
        n_compacted = n_compacted + FOLD_EVERY - 1
        interval = interval * FOLD_EVERY
    n_retained = max(len(parts) - n_compacted, 0)
    return parts[:n_retained], parts[n_retained:]
