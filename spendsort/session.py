"""Spark session setup, shared temporary storage and other execution utilities."""

import gc
import sys
import tempfile
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from typing import TypeVar

from pyspark import TaskContext, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendsort.sources.filesystem import FileSystem, literal_path

DEFAULT_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Clean up unreferenced checkpoints so they don't accumulate in long-running streams.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Jobs build many small plans, which share much of their generated code.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
}
# Over TCP, each Python task ends by waiting for a delayed ACK, which adds up in iterative training.
LOCAL_SETTINGS = {
    "spark.python.unix.domain.socket.enabled": str(sys.platform == "linux").lower()
}
MAX_CONCURRENT_JOBS = 4
# Up to this many objects, a Python GC scan takes only a millisecond or two.
_GC_FREEZE_THRESHOLD = 10_000

T = TypeVar("T")
R = TypeVar("R")


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. The library also works with sessions created elsewhere."""
    defaults = DEFAULT_SETTINGS | (
        LOCAL_SETTINGS if master and _is_local(master) else {}
    )
    builder = SparkSession.builder.appName("spendsort").config(
        map={**defaults, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def shared_folder(spark: SparkSession) -> str:
    """The folder that every machine can reach, as named by ``spark.checkpoint.dir``.

    Only a local session may leave it unset, and then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not _is_local(sc.master):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="spendsort-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared directory, so the result survives executor loss."""
    shared_folder(rows.sparkSession)
    return rows.checkpoint()


def scratch_folder(spark: SparkSession) -> AbstractContextManager[str]:
    """Return a context manager that creates a temporary directory under the shared one."""
    shared_dir = shared_folder(spark)
    return FileSystem(spark, shared_dir).temporary_folder(shared_dir)


@contextmanager
def staged(rows: DataFrame) -> Iterator[DataFrame]:
    """Stage ``rows`` as Parquet, deleted on exit. The files are far smaller than a :func:`materialize` checkpoint."""
    with scratch_folder(rows.sparkSession) as staging_dir:
        rows.write.parquet(f"{staging_dir}/rows")
        yield rows.sparkSession.read.schema(rows.schema).parquet(
            literal_path(f"{staging_dir}/rows")
        )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` on the executors and unpersist on exit; lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def repartition_small_scan(df: DataFrame, *partition_cols: str) -> DataFrame:
    """Repartition a scan across all cores if its input splits would leave cores idle; large scans are unchanged."""
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    n_splits = df.rdd.getNumPartitions()
    needs_repartition = n_splits < n_cores
    if n_cores <= n_splits <= 4 * n_cores and len(df.inputFiles()) < n_cores:
        # Check for skew: a few files are split by size, but all their rows may be in one or two row groups.
        row_counts = [
            count for _, count in df.groupBy(F.spark_partition_id()).count().collect()
        ]
        needs_repartition = max(row_counts, default=0) * n_cores > 2 * sum(row_counts)
    return df.repartition(n_cores, *partition_cols) if needs_repartition else df


def map_concurrently(
    spark: SparkSession, job: Callable[[T], R], inputs: Iterable[T]
) -> list[R]:
    """Run independent Spark jobs concurrently to improve cluster utilization during short stages."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), value)
            for value in inputs
        ]
        return [future.result() for future in futures]


def freeze_worker_gc() -> None:
    """Exclude the worker's live objects, mostly its modules, from garbage collection. No-op outside a task.

    PySpark workers run a full GC after every task, which can take longer than a training iteration.
    """
    if TaskContext.get() and len(gc.get_objects()) > _GC_FREEZE_THRESHOLD:
        gc.collect()
        gc.freeze()


def _is_local(master: str) -> bool:
    return master.partition("[")[0] == "local"
