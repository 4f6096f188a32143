"""Artifact storage and run tracking for jobs."""

import json
import logging
import uuid
from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from spendsort.operators.lookup import create_small_table
from spendsort.session import shared_folder
from spendsort.sources.catalog import Catalog
from spendsort.sources.tables import SCHEMAS

logger = logging.getLogger(__name__)


def now() -> datetime:
    return datetime.now(timezone.utc)


class Workspace:
    """A directory on shared storage with versioned ``datasets``, ``models`` and ``outputs``, and a metric log."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = str(root).rstrip("/")
        self.datasets = Catalog(spark, f"{self.root}/datasets")
        self.models = Catalog(spark, f"{self.root}/models")
        self.outputs = Catalog(spark, f"{self.root}/outputs")
        self._metrics = f"{self.root}/metrics"

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Workspace":
        """Create an empty workspace in the cluster's shared directory."""
        return cls(spark, f"{shared_folder(spark)}/spendsort-{uuid.uuid4().hex}")

    def start_run(self, tags: Mapping[str, str] | None = None) -> "Run":
        return Run(self, extra_tags=tags or {})

    def log_metrics(self, run_id: str, metrics: Mapping[str, object]) -> None:
        """Append metrics to the metric log, storing their values as strings."""
        logger.info("Run %s: %s", run_id, metrics)
        metadata = {"run_id": run_id, "logged_at": now().isoformat()}
        lines = (
            json.dumps(
                {
                    **metadata,
                    "metric_name": name,
                    "metric_value": None if value is None else str(value),
                }
            )
            for name, value in metrics.items()
        )
        self.outputs.files.create_text(
            f"{self._metrics}/{uuid.uuid4().hex}.json", "\n".join(lines)
        )

    def metrics(self) -> DataFrame:
        """Read the metric log with the ``run_metrics`` schema."""
        if not self.outputs.files.exists(self._metrics):
            return create_small_table(self.spark, [], SCHEMAS["run_metrics"])
        return self.spark.read.schema(SCHEMAS["run_metrics"]).json(self._metrics)


@dataclass(frozen=True)
class Run:
    """A single job execution. Every artifact it writes is tagged with its :attr:`tags`."""

    workspace: Workspace
    id: str = field(default_factory=lambda: str(uuid.uuid4()))
    started: datetime = field(default_factory=now)
    extra_tags: Mapping[str, str] = field(default_factory=dict)

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Run":
        """Start a run in a new scratch workspace."""
        return Workspace.scratch(spark).start_run()

    @property
    def tags(self) -> dict[str, str]:
        return {"RunID": self.id, **self.extra_tags}

    def log(self, metrics: Mapping[str, object]) -> None:
        self.workspace.log_metrics(self.id, metrics)
