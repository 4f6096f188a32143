"""Build and store document-term matrices from item descriptions."""

from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame

from spendsort.operators.batches import BatchTerms
from spendsort.operators.documents import TextProfile
from spendsort.operators.lookup import SizedTable
from spendsort.operators.matrix import build_count_matrix
from spendsort.operators.metrics import N_FEATURES
from spendsort.operators.vocabulary import MIN_COUNT, fit_vocabulary
from spendsort.session import staged
from spendsort.sources.catalog import Version
from spendsort.sources.workspace import Run

VOCABULARY = "vocabulary"
TRAINING_MATRIX = "training_matrix"
SCORING_MATRIX = "scoring_matrix"


@dataclass(frozen=True)
class Features:
    """The feature space of a matrix: its text preprocessing profile and indexed vocabulary."""

    profile: TextProfile
    vocabulary: SizedTable

    @classmethod
    def load(cls, version: Version) -> "Features":
        """Load from the output of :func:`store_vocabulary` or :func:`prepare_training`."""
        return cls(
            TextProfile.of(**version.details["profile"]),
            version.read_sized("vocabulary"),
        )


@dataclass(frozen=True)
class TrainingMatrix:
    """Matrix rows with their ``key`` columns and ``category_l4``."""

    rows: DataFrame
    key: Sequence[str]
    features: Features

    @classmethod
    def load(cls, version: Version) -> "TrainingMatrix":
        return cls(
            version.read("matrix"), version.details["key"], Features.load(version)
        )

    def publish(self, run: Run, name: str, rejects: DataFrame | None = None) -> Version:
        """Store the matrix, vocabulary, profile and any rejected input as one version, and log the feature count."""
        vocabulary = self.features.vocabulary
        draft = (
            run.workspace.datasets.draft(name)
            .write("vocabulary", vocabulary)
            .write("matrix", self.rows)
        )
        if rejects is not None:
            draft.write("rejects", rejects)
        run.log({N_FEATURES: vocabulary.n_rows})
        return draft.publish(
            run.tags, {"profile": asdict(self.features.profile), "key": list(self.key)}
        )


def store_vocabulary(
    run: Run, items: DataFrame, profile: TextProfile, name: str = VOCABULARY
) -> Version:
    """Fit a vocabulary on ``item_description`` and store it for later scoring, without building a matrix."""
    vocabulary = fit_vocabulary(
        profile.documents(items.select("item_description")), profile.counted_by
    )
    run.log({N_FEATURES: vocabulary.n_rows})
    draft = run.workspace.datasets.draft(name).write("vocabulary", vocabulary)
    return draft.publish(run.tags, {"profile": asdict(profile)})


def prepare_training(
    run: Run,
    items: DataFrame,
    profile: TextProfile,
    *,
    key: Sequence[str] = ("item_id",),
    min_count: int = MIN_COUNT,
    max_terms: int | None = None,
    name: str = TRAINING_MATRIX,
) -> Version:
    """Build and store the vocabulary and training matrix for ``item_description``, labelled with ``category_l4``."""
    with staged(
        profile.documents(items.select(*key, "category_l4", "item_description"))
    ) as documents:
        vocabulary = fit_vocabulary(documents, profile.counted_by, min_count, max_terms)
        rows = build_count_matrix(documents, vocabulary, profile.keeps_empty)
        return TrainingMatrix(rows, key, Features(profile, vocabulary)).publish(
            run, name
        )


def prepare_scoring(
    run: Run,
    lines: DataFrame,
    features: Features,
    *,
    batch_min_count: int = MIN_COUNT,
    name: str = SCORING_MATRIX,
) -> Version:
    """Store the ``matrix`` of transaction lines in the training feature space, and each batch's vocabulary ``drift``.

    Each ``run_id`` is a batch, and a term must also reach ``batch_min_count`` within it. With a threshold
    of 1, a line's counts are independent of other lines. The matrix has one row per input line.
    """
    profile = features.profile
    vocabulary = features.vocabulary
    with staged(
        profile.documents(
            lines.select("line_id", "run_id", "transaction_id", "item_description")
        )
    ) as cleaned:
        batches = BatchTerms.count(
            cleaned, "run_id", "line_id", profile.counted_by, batch_min_count
        ).materialized()
        draft = run.workspace.datasets.draft(name).write(
            "drift", batches.drift(vocabulary)
        )
        return draft.write(
            "matrix", build_count_matrix(batches.pruned(vocabulary), vocabulary)
        ).publish(run.tags)
