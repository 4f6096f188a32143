"""Save classifiers as Spark ML pipelines, for applications that load a ``PipelineModel`` and call ``transform``."""

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame

from spendsort.models.stages import CountClassifier, TermCleaner, TermVectorizer
from spendsort.operators.documents import TextProfile, filter_non_empty
from spendsort.operators.metrics import N_FEATURES
from spendsort.sources.catalog import Version
from spendsort.sources.workspace import Run, Workspace

PIPELINE = "pipeline"


def train_pipeline(
    run: Run,
    items: DataFrame,
    profile: TextProfile,
    algorithm: str,
    *,
    key: Sequence[str] = ("item_id",),
    settings: Mapping[str, Any] | None = None,
    name: str = PIPELINE,
) -> Version:
    """Fit a pipeline on all items to predict ``category_l4`` from ``item_description``, and store it as a model version.

    As in a training matrix, all items contribute to the vocabulary, and the profile determines whether items without
    terms are used for training. The version's ``paths(PIPELINE)`` gives the directory for ``PipelineModel.load``.
    """
    cleaner = TermCleaner(profile=profile.name, stopWords=list(profile.stop_words))
    documents = profile.documents(
        items.select(*key, "category_l4", "item_description"), reused=True
    )
    vectorizer = TermVectorizer(countedBy=profile.counted_by).fit(documents)
    examples = vectorizer.transform(
        documents if profile.keeps_empty else filter_non_empty(documents)
    )
    classifier = CountClassifier(
        algorithm=algorithm, settings=dict(settings or {}), keyCols=list(key)
    ).fit(examples)

    run.log({N_FEATURES: vectorizer.vocabulary.n_rows})
    draft = run.workspace.models.draft(name)
    PipelineModel([cleaner, vectorizer, classifier]).save(
        draft.reserve(PIPELINE, "spark-ml")
    )
    return draft.publish({**run.tags, "Algorithm": algorithm})


def load_pipeline(
    workspace: Workspace, name: str = PIPELINE, number: int | None = None
) -> PipelineModel:
    """Load a pipeline, the latest by default. It adds ``terms``, ``features``, ``predicted`` and ``probability``."""
    (model_path,) = workspace.models.version(name, number).paths(PIPELINE)
    return PipelineModel.load(model_path)
