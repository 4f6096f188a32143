"""Persistable Spark ML pipeline stages for text preprocessing and classification.

``TermCleaner`` and ``TermVectorizer`` convert text to sparse count vectors. ``CountClassifier`` trains on
any count vectors, such as those that ``VectorAssembler`` builds from a wide matrix. Every stage preserves
all input rows and columns and appends its output columns.
"""

from collections.abc import Callable
from typing import Any

from pyspark.ml import Estimator, Model, Transformer
from pyspark.ml.linalg import VectorUDT
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import (
    HasFeaturesCol,
    HasInputCol,
    HasLabelCol,
    HasOutputCol,
    HasPredictionCol,
    HasProbabilityCol,
)
from pyspark.ml.util import (
    DefaultParamsReadable,
    DefaultParamsReader,
    DefaultParamsWritable,
    DefaultParamsWriter,
)
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from spendsort.models.base import Classifier, TrainingSet
from spendsort.models.text_model import ALGORITHMS
from spendsort.operators.documents import PROFILES, TextProfile
from spendsort.operators.lookup import SizedTable, materialize_and_measure
from spendsort.operators.matrix import (
    build_count_matrix,
    with_count_vectors,
    collect_ordered_terms,
)
from spendsort.operators.vocabulary import MIN_COUNT, fit_vocabulary
from spendsort.session import materialize
from spendsort.sources.catalog import Catalog, Draft, Version

_FITTED = "fitted"


def _param(name: str, doc: str, converter: Callable = TypeConverters.identity) -> Param:
    return Param(Params._dummy(), name, doc, converter)


class _Stage(Params, DefaultParamsReadable, DefaultParamsWritable):
    """Base class for stages that accept their params as keyword arguments."""

    _defaults: dict[str, Any] = {}

    def __init__(self, **params: Any):
        super().__init__()
        self._setDefault(**self._defaults)._set(**params)


class _FittedStage(_Stage, Model):
    """Base class for models that save their fitted state as a catalog version alongside their params."""

    def write(self) -> DefaultParamsWriter:
        return _Writer(self)

    @classmethod
    def read(cls) -> DefaultParamsReader:
        return _Reader(cls)


class _Writer(DefaultParamsWriter):
    def saveImpl(self, path: str) -> None:
        super().saveImpl(path)
        self.instance._publish(Catalog(self.sparkSession, path).draft(_FITTED))


class _Reader(DefaultParamsReader):
    def load(self, path: str) -> _FittedStage:
        return (
            super()
            .load(path)
            ._restore(Catalog(self.sparkSession, path).version(_FITTED))
        )


class TermCleaner(_Stage, Transformer, HasInputCol, HasOutputCol):
    """Tokenizes text into an array of terms. Null text yields no terms."""

    profile = _param("profile", f"one of {PROFILES}", TypeConverters.toString)
    stopWords = _param("stopWords", "the tokens to drop", TypeConverters.toListString)
    _defaults = {
        "inputCol": "item_description",
        "outputCol": "terms",
        "profile": PROFILES[0],
        "stopWords": [],
    }

    def _transform(self, dataset: DataFrame) -> DataFrame:
        profile = TextProfile.of(
            self.getOrDefault("profile"), self.getOrDefault("stopWords")
        )
        return dataset.withColumn(
            self.getOutputCol(), profile.terms(dataset.sparkSession, self.getInputCol())
        )


class _VectorizerParams(HasInputCol, HasOutputCol):
    minCount = _param(
        "minCount", "the frequency that a term needs", TypeConverters.toInt
    )
    countedBy = _param(
        "countedBy",
        "'cf' to count occurrences, 'df' to count documents",
        TypeConverters.toString,
    )
    _defaults = {
        "inputCol": "terms",
        "outputCol": "features",
        "minCount": MIN_COUNT,
        "countedBy": "cf",
    }


class TermVectorizer(_Stage, _VectorizerParams, Estimator):
    """Fits an alphabetical vocabulary. Unlike ``CountVectorizer``, it uses a table and has no size limit."""

    _defaults = _VectorizerParams._defaults

    def _fit(self, dataset: DataFrame) -> "TermVectorizerModel":
        docs_df = dataset.select(F.col(self.getInputCol()).alias("terms"))
        model = self._copyValues(TermVectorizerModel())
        model.vocabulary = fit_vocabulary(
            docs_df, self.getOrDefault("countedBy"), self.getOrDefault("minCount")
        )
        return model


class TermVectorizerModel(_FittedStage, _VectorizerParams):
    """Converts term arrays to sparse count vectors over the fitted ``vocabulary``."""

    _defaults = _VectorizerParams._defaults
    vocabulary: SizedTable

    def _transform(self, dataset: DataFrame) -> DataFrame:
        if self.vocabulary.n_rows and self.vocabulary.fits_broadcast:
            return with_count_vectors(
                dataset,
                collect_ordered_terms(self.vocabulary),
                self.getInputCol(),
                self.getOutputCol(),
            )
        docs_df = _with_row_key(
            dataset.select(
                F.struct("*").alias("_row"), F.col(self.getInputCol()).alias("terms")
            )
        )
        sparse = F.expr(
            f"struct(0 type, {self.vocabulary.n_rows} size, term_ids indices, term_counts values)"
        )
        # Round-trip through JSON, since Spark only builds a vector from its fields during deserialization.
        vector = F.from_json(
            F.to_json(F.struct(sparse.alias("vector"))),
            StructType().add("vector", VectorUDT()),
        )
        joined_df = build_count_matrix(docs_df.drop("_row"), self.vocabulary).join(
            docs_df, "_id"
        )
        return joined_df.select("_row.*", vector["vector"].alias(self.getOutputCol()))

    def _publish(self, draft: Draft) -> None:
        draft.write("vocabulary", self.vocabulary).publish()

    def _restore(self, version: Version) -> "TermVectorizerModel":
        self.vocabulary = version.read_sized("vocabulary")
        return self


class _ClassifierParams(
    HasFeaturesCol, HasLabelCol, HasPredictionCol, HasProbabilityCol
):
    algorithm = _param(
        "algorithm", f"one of {tuple(ALGORITHMS)}", TypeConverters.toString
    )
    settings = _param("settings", "a dict of arguments for the algorithm's fit")
    keyCols = _param(
        "keyCols",
        "columns that identify a row, which make draws repeatable",
        TypeConverters.toListString,
    )
    _defaults = dict(
        labelCol="category_l4",
        predictionCol="predicted",
        algorithm="NB",
        settings={},
        keyCols=[],
    )


class CountClassifier(_Stage, _ClassifierParams, Estimator):
    """Fits a classifier on integer count vectors. Labels are cast to strings, and unlabelled rows are ignored."""

    _defaults = _ClassifierParams._defaults

    def _fit(self, dataset: DataFrame) -> "CountClassifierModel":
        keys = self.getOrDefault("keyCols")
        label = F.col(self.getLabelCol()).cast("string").alias("label")
        train_df = dataset.select(
            *keys, label, F.unwrap_udt(self.getFeaturesCol()).alias("_vector")
        ).dropna(subset="label")
        train_df = _with_row_key(train_df)
        is_count = F.forall(
            "_vector.values", lambda value: (value >= 0) & (value == F.floor(value))
        )
        size = F.coalesce("_vector.size", F.size("_vector.values"))
        n_features, all_valid = train_df.agg(F.max(size), F.every(is_count)).first()
        if all_valid is False:
            raise ValueError(
                f"The vectors in {self.getFeaturesCol()} must hold whole, non-negative counts."
            )

        vocab_df = dataset.sparkSession.range(n_features or 0).selectExpr(
            "string(id) AS term", "int(id) AS term_id"
        )
        examples = TrainingSet.of(
            _vectors_to_matrix(train_df),
            keys or ["_id"],
            materialize_and_measure(vocab_df),
        )
        model = self._copyValues(CountClassifierModel())
        model.classifier = ALGORITHMS[self.getOrDefault("algorithm")].fit(
            examples, **self.getOrDefault("settings")
        )
        return model


class CountClassifierModel(_FittedStage, _ClassifierParams):
    """Appends the label predicted by the fitted ``classifier`` and its probability."""

    _defaults = _ClassifierParams._defaults
    classifier: Classifier

    def _transform(self, dataset: DataFrame) -> DataFrame:
        vectors_df = dataset.select(
            F.struct("*").alias("_row"),
            F.unwrap_udt(self.getFeaturesCol()).alias("_vector"),
        )
        if self.classifier.predicts_within_rows:
            predictions_df = self.classifier.predict(_vectors_to_matrix(vectors_df))
        else:
            vectors_df = _with_row_key(vectors_df)
            predictions_df = self.classifier.predict(
                _vectors_to_matrix(vectors_df.drop("_row"))
            ).join(vectors_df, "_id")
        aliases = {
            "predicted": self.getPredictionCol(),
            "probability": self.getProbabilityCol(),
        }
        output_cols = (F.col(name).alias(alias) for name, alias in aliases.items())
        return predictions_df.select("_row.*", *output_cols)

    def _publish(self, draft: Draft) -> None:
        draft.publish(
            {"algorithm": self.classifier.algorithm}, self.classifier.save(draft)
        )

    def _restore(self, version: Version) -> "CountClassifierModel":
        self.classifier = ALGORITHMS[version.tags["algorithm"]].load(
            version, version.details
        )
        return self


def _with_row_key(df: DataFrame) -> DataFrame:
    """Add a surrogate key ``_id``, materialized immediately so that task retries can't generate different ids."""
    return materialize(df.withColumn("_id", F.monotonically_increasing_id()))


def _vectors_to_matrix(df: DataFrame) -> DataFrame:
    """Replace an unwrapped sparse or dense ``_vector`` with the ids and counts of its positive entries."""
    entries = F.expr("""filter(
        transform(_vector.values, (tf, place) -> struct(coalesce(_vector.indices[place], place) id, bigint(tf) tf)),
        cell -> cell.tf > 0)""")
    entries_df = df.withColumn("_vector", F.coalesce(entries, F.array()))
    return entries_df.withColumns(
        {"term_ids": F.col("_vector.id"), "term_counts": F.col("_vector.tf")}
    ).drop("_vector")
