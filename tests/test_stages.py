"""Tests that saved Spark ML pipelines produce the same predictions as the library's native models."""

import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler

from spendsort.models.base import TrainingSet
from spendsort.models.stages import CountClassifier, TermCleaner, TermVectorizer
from spendsort.models.text_model import TextModel
from spendsort.operators.documents import PROFILES, TextProfile
from spendsort.operators.lookup import create_small_table
from spendsort.plans.pipelines import load_pipeline, train_pipeline
from spendsort.plans.preparation import TrainingMatrix, prepare_training
from spendsort.plans.training import select_labelled_rows
from tests.support import assert_same_rows, physical_plan
from tests.test_models import (
    PROFILE,
    FAST_TRAINING_PARAMS,
    examples,
    fit,
    items,
    labelled,
)

__all__ = ["examples", "items"]
PREDICTION_COLUMNS = ["id", "predicted", "probability"]


@pytest.fixture
def lines(spark):
    df = labelled(
        spark,
        [
            (None, None),
            ("Bolt, 10 nut's", None),
            ("paper ring rubber unheard", "Seals"),
        ],
    )
    return df.union(df)


def make_text_pipeline(algorithm):
    settings = FAST_TRAINING_PARAMS.get(algorithm, {})
    classifier = CountClassifier(
        labelCol="label", keyCols=["id"], algorithm=algorithm, settings=settings
    )
    return Pipeline(stages=[TermCleaner(), TermVectorizer(), classifier])


@pytest.mark.parametrize("algorithm", ["RF", "SVM", "NB", "XGB"])
def test_reloaded_pipeline_matches_text_model_predictions(
    items, examples, lines, tmp_path, algorithm
):
    make_text_pipeline(algorithm).fit(items).save(str(tmp_path / "fitted"))
    predictions_df = PipelineModel.load(str(tmp_path / "fitted")).transform(lines)
    assert predictions_df.columns == [
        *lines.columns,
        "terms",
        "features",
        "predicted",
        "probability",
    ]
    assert "Exchange" not in physical_plan(predictions_df)
    expected_df = TextModel(PROFILE, fit(algorithm, examples)).predict(lines)
    assert_same_rows(
        predictions_df.select(PREDICTION_COLUMNS),
        expected_df.select(PREDICTION_COLUMNS),
    )


def test_unfitted_pipeline_round_trips_and_joins_preserve_duplicate_rows(
    items, lines, tmp_path, request
):
    make_text_pipeline("NB").save(str(tmp_path / "unfitted"))
    model = Pipeline.load(str(tmp_path / "unfitted")).fit(items)
    expected = model.transform(lines).orderBy("id").collect()
    request.getfixturevalue("without_broadcasts")
    assert model.transform(lines).orderBy("id").collect() == expected


@pytest.mark.parametrize("name", PROFILES)
def test_each_pipeline_version_matches_model_trained_on_same_data(
    spark, run, lines, name
):
    profile = TextProfile.of(name, ["the"])
    expected = []
    pairs = [
        ("bolts bolt the nut", "a"),
        ("nut paper", None),
        ("the", "b"),
        (None, "b"),
        ("paper ring ring", "b"),
    ]
    for training_pairs in (pairs, [*pairs, *[("rubber ring", "c")] * 3]):
        items_df = labelled(spark, training_pairs).withColumnsRenamed(
            {"id": "item_id", "label": "category_l4"}
        )
        train_pipeline(run, items_df, profile, "NB")
        matrix = TrainingMatrix.load(prepare_training(run, items_df, profile))
        model = fit(
            "NB",
            TrainingSet.of(
                select_labelled_rows(matrix), matrix.key, matrix.features.vocabulary
            ),
        )
        expected.append(
            TextModel(profile, model).predict(lines).select(PREDICTION_COLUMNS)
        )
    assert_same_rows(
        load_pipeline(run.workspace, number=1)
        .transform(lines)
        .select(PREDICTION_COLUMNS),
        expected[0],
    )
    assert_same_rows(
        load_pipeline(run.workspace).transform(lines).select(PREDICTION_COLUMNS),
        expected[1],
    )


def test_classifier_fits_assembled_wide_matrix_and_rejects_fractional_counts(spark):
    rows = [(2, 1, 0, 7), (0, 0, 1, 8), (1, 1, 1, None)] * 3
    wide_df = create_small_table(
        spark, rows, "bolt double, nut int, pen int, category_l4 int"
    )
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=wide_df.columns[:-1], outputCol="features"),
            CountClassifier(),
        ]
    )
    predictions_df = pipeline.fit(wide_df).transform(wide_df.dropna())
    assert_same_rows(
        predictions_df.select("category_l4", "predicted"), [(7, "7"), (8, "8")] * 3
    )
    with pytest.raises(ValueError, match="whole"):
        pipeline.fit(wide_df.withColumn("bolt", wide_df.bolt / 4))
