"""A classifier and the text preprocessing it was trained with, stored together as one catalog version."""

from collections.abc import Mapping
from dataclasses import asdict, dataclass, replace
from typing import Any

from pyspark.sql import DataFrame

from spendsort.models.base import Classifier
from spendsort.models.boosting import BoostedTrees
from spendsort.models.forest import RandomForest
from spendsort.models.naive_bayes import NaiveBayes
from spendsort.models.pairwise import PairwiseSvm
from spendsort.models.svm import LinearSvm
from spendsort.operators.documents import TextProfile
from spendsort.operators.vocabulary import assign_term_ids
from spendsort.sources.catalog import Draft, Version

ALGORITHMS = {
    cls.algorithm: cls
    for cls in (RandomForest, LinearSvm, NaiveBayes, BoostedTrees, PairwiseSvm)
}


@dataclass(frozen=True)
class TextModel:
    """End-to-end model that predicts a category from raw text."""

    profile: TextProfile
    classifier: Classifier

    def predict(self, df: DataFrame, text_col: str = "item_description") -> DataFrame:
        """Replace ``text_col`` with ``n_known``, ``predicted`` and ``probability`` for each row."""
        return self.classifier.predict(self.profile.documents(df, text_col))

    def numbered(self) -> "TextModel":
        """Return the model with term ids in its vocabulary, assigning them if it was fitted without a matrix."""
        vocab_df = self.classifier.vocabulary.rows
        if "term_id" in vocab_df.columns:
            return self
        return replace(
            self,
            classifier=replace(self.classifier, vocabulary=assign_term_ids(vocab_df)),
        )

    def publish(self, draft: Draft, tags: Mapping[str, str], **details: Any) -> Version:
        """Save the model, vocabulary, profile and any extra details to the draft, and publish it as a version."""
        details |= {
            "profile": asdict(self.profile),
            "algorithm": self.classifier.algorithm,
            "parameters": self.classifier.save(draft),
        }
        return draft.publish({"algorithm": self.classifier.algorithm, **tags}, details)

    @classmethod
    def load(cls, version: Version) -> "TextModel":
        details = version.details
        classifier = ALGORITHMS[details["algorithm"]].load(
            version, details["parameters"]
        )
        return cls(TextProfile.of(**details["profile"]), classifier)
