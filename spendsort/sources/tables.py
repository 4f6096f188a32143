"""Readers for the standard input tables, each stored as ``NAME.parquet`` (file or directory) in one data directory."""

from pyspark.sql import DataFrame, SparkSession

from spendsort.operators.documents import TextProfile
from spendsort.session import repartition_small_scan
from spendsort.sources.filesystem import FileSystem

FEATURES = tuple(f"feat_{index}" for index in range(13))
SCHEMAS = {
    "labelled_items": "item_id long, item_description string, category_l4 string, added_at timestamp",
    "scoring_items": (
        "line_id long, run_id string, transaction_id string, item_description string, entered_at timestamp"
    ),
    "documents": "doc_id long, text string, lang string",
    "stop_words": "word string",
    "landed_files": "file_id long, file_path string, modified_at timestamp, file_encoding string, file_bytes binary",
    "matrix_files": "file_id long, file_path string, file_bytes binary",
    "folder_listings": "folder string, polled_at timestamp, file_name string, modified_at timestamp, size_bytes long",
    "job_runs": "run_id string, workspace string, display_name string, process string, start_time_utc string",
    "step_runs": (
        "step_run_id string, run_id string, start_time_utc string, end_time_utc string, status string, "
        "error struct<error: struct<code: string, message: string>>"
    ),
    "run_metrics": "run_id string, metric_name string, metric_value string, logged_at timestamp",
    "feature_rows": "row_id long, " + ", ".join(f"{name} double" for name in FEATURES),
    "target_rows": "row_id long, label double",
    "feature_vectors": "vector_id long, feats array<double>",
    "vector_labels": "entry_id long, label double",
}

# Stop words are embedded as a literal in every text-cleaning query plan, so their number is capped.
MAX_STOP_WORDS_SETTING = "spark.spendsort.maxStopWords"
DEFAULT_MAX_STOP_WORDS = 50_000
# Process a backlog in micro-batches of this size, so a failure loses at most one batch of work.
MAX_BATCH_BYTES = 1 << 40


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a standard table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_spread(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table of texts or files for per-row processing, repartitioning by key if it is too small to split."""
    df = read_table(spark, data_dir, name)
    return repartition_small_scan(df, df.columns[0])


def read_profile(
    spark: SparkSession, data_dir: str, name: str = "whitespace"
) -> TextProfile:
    """Build a text profile using the stop words in ``data_dir``."""
    return TextProfile.of(
        name, collect_stop_words(read_table(spark, data_dir, "stop_words"))
    )


def collect_stop_words(words_df: DataFrame) -> list[str]:
    """Collect the non-empty words of a single-column DataFrame, raising if it exceeds the configured row limit."""
    limit = int(
        words_df.sparkSession.conf.get(
            MAX_STOP_WORDS_SETTING, str(DEFAULT_MAX_STOP_WORDS)
        )
    )
    rows = words_df.take(limit + 1)
    if len(rows) > limit:
        raise ValueError(
            f"A stop list may hold at most {limit} words, unless {MAX_STOP_WORDS_SETTING} is raised."
        )
    return [word for (word,) in rows if word]


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a standard table as a streaming DataFrame."""
    return stream_files(spark, table_path(data_dir, name), name)


def stream_files(
    spark: SparkSession, path: str, name: str, max_batch_bytes: int = MAX_BATCH_BYTES
) -> DataFrame:
    """Stream the Parquet files at ``path`` using the schema of the standard table ``name``."""
    if FileSystem(spark, path).is_file(path):
        # The file source requires a directory or a glob, so express a single file as a glob.
        parent_dir, separator, file_name = path.rpartition("/")
        path = f"{parent_dir}{separator}{{{file_name}}}"
    # The default maxFileAge skips files over a week older than the newest, but late files must be processed.
    reader = spark.readStream.options(
        maxFileAge="36500d", maxBytesPerTrigger=max_batch_bytes
    )
    return reader.schema(SCHEMAS[name]).parquet(path)


def table_path(data_dir: str, name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"
