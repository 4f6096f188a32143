"""Change detection for watched folders, based on polled directory listings.

A listing row is ``folder, polled_at, file_name, modified_at, size_bytes``; there may be duplicates.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendsort.operators.lookup import SizedTable, lookup, measure_table
from spendsort.operators.ordering import number_in_groups
from spendsort.session import materialize

_POLL_KEY = ["folder", "polled_at"]
_FILE_KEY = ["folder", "file_name"]
_STATE_COLUMNS = ["modified_at", "size_bytes"]


def number_polls(listings: DataFrame) -> SizedTable:
    """Return each folder's distinct polls, with a 1-based ``poll_no`` and the folder's ``n_polls``."""
    polls = number_in_groups(
        listings.select(*_POLL_KEY).distinct(),
        ["folder"],
        ["polled_at"],
        "poll_no",
        total="n_polls",
    )
    return measure_table(materialize(polls))


def changes(listings: DataFrame, polls: SizedTable) -> DataFrame:
    """Return the files ``added`` or ``rewritten`` in each poll since the folder's previous poll.

    Each row is assigned to its own poll and, as the previous state, to the next poll. A single
    aggregation then deduplicates and pairs the two states; each group has at most two distinct rows.
    """
    exploded = lookup(listings, polls, _POLL_KEY, "inner").withColumn(
        "ahead", F.explode(F.array(F.lit(0), F.lit(1)))
    )

    def get_lagged_value(name: str, lag: int) -> Column:
        return F.max(F.when(F.col("ahead") == lag, F.col(name)))

    paired_states = exploded.groupBy(*_FILE_KEY, F.col("poll_no") + F.col("ahead")).agg(
        get_lagged_value("polled_at", 0).alias("polled_at"),
        F.struct(
            *(get_lagged_value(name, 0).alias(name) for name in _STATE_COLUMNS)
        ).alias("now"),
        F.struct(
            *(get_lagged_value(name, 1).alias(name) for name in _STATE_COLUMNS)
        ).alias("before"),
    )
    change_kind = F.when(F.col("before.modified_at").isNull(), "added").otherwise(
        "rewritten"
    )
    changed_files = paired_states.where(
        F.col("polled_at").isNotNull() & ~F.col("now").eqNullSafe(F.col("before"))
    )
    return changed_files.select(
        "folder", "polled_at", "file_name", change_kind.alias("change_kind"), "now.*"
    )


def get_latest_listings(listings: DataFrame, polls: SizedTable) -> DataFrame:
    """Return the deduplicated rows of each folder's latest poll."""
    latest = lookup(listings, polls, _POLL_KEY, "inner").where(
        F.col("poll_no") == F.col("n_polls")
    )
    return latest.select(*listings.columns).distinct()


def filter_to_polls(df: DataFrame, listings: DataFrame) -> DataFrame:
    """Filter ``df`` to the polls present in ``listings``."""
    return lookup(
        df, measure_table(listings.select(*_POLL_KEY).distinct()), _POLL_KEY, "semi"
    ).select(df.columns)


def to_seen_intervals(listings: DataFrame) -> DataFrame:
    """Convert listing rows to intervals from ``first_seen`` to ``last_seen``, for :func:`merge_sightings`."""
    polled_at = F.col("polled_at")
    return listings.select(
        *_FILE_KEY,
        *_STATE_COLUMNS,
        polled_at.alias("first_seen"),
        polled_at.alias("last_seen"),
    )


def merge_sightings(spans: DataFrame) -> DataFrame:
    """Merge the intervals into one per file and observed state."""
    return spans.groupBy(*_FILE_KEY, *_STATE_COLUMNS).agg(
        F.min("first_seen").alias("first_seen"), F.max("last_seen").alias("last_seen")
    )


def build_manifest(merged_intervals: DataFrame) -> DataFrame:
    """Return one row per file ever listed, with its latest state and whether it is still present."""
    latest_state = F.max(F.struct("last_seen", *_STATE_COLUMNS))
    files = merged_intervals.groupBy(*_FILE_KEY).agg(
        F.min("first_seen").alias("first_seen"),
        *(latest_state[name].alias(name) for name in ("last_seen", *_STATE_COLUMNS)),
        F.count("*").alias("n_versions"),
    )
    latest_polls = measure_table(
        merged_intervals.groupBy("folder").agg(F.max("last_seen").alias("last_poll"))
    )
    joined = lookup(files, latest_polls, ["folder"], "inner")
    return joined.withColumn(
        "is_present", F.col("last_seen") == F.col("last_poll")
    ).drop("last_poll")
