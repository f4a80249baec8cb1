"""A trained classifier that bundles feature preparation, a predictor and class names for scoring and persistence."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from modelyard import storage
from modelyard.features.levels import collect_levels
from modelyard.features.preparation import Preparation, fit_automatic
from modelyard.features.signature import Signature
from modelyard.functions.sql_text import text_sql
from modelyard.models.boosting import BoostedTrees, RegularizedBoosting
from modelyard.models.examples import Examples
from modelyard.models.grown_forest import GrownForest
from modelyard.models.learners import (
    GradientBoosting,
    NeuralNetwork,
    RandomForest,
    SparkPredictor,
)

Learner = RandomForest | GradientBoosting | NeuralNetwork | RegularizedBoosting

METADATA_FILE = "model.json"
_PREDICTORS = {
    predictor_cls.__name__: predictor_cls
    for predictor_cls in (SparkPredictor, BoostedTrees, GrownForest)
}


@dataclass(frozen=True)
class Classifier:
    """A fitted model that scores raw rows. ``algorithm`` records the learner's name and hyperparameters."""

    label: str
    classes: Sequence[str]
    preparation: Preparation
    predictor: SparkPredictor | BoostedTrees | GrownForest
    algorithm: Mapping[str, object]

    @property
    def signature(self) -> Signature:
        return self.preparation.signature

    def score(self, df: DataFrame, only: Column | None = None) -> DataFrame:
        """Add ``probabilities``, in ``classes`` order, and ``predicted``, the most probable class (the first on ties).

        ``df`` needs the model's input columns but no label, and may be a streaming DataFrame. No rows are
        dropped: both columns are null where a required input is missing or the ``only`` condition is not met.
        """
        self.signature.check(df)
        is_complete = self.preparation.is_complete()
        flagged_df = df.withColumn(
            "_scorable", is_complete if only is None else is_complete & only
        )
        placeholder = F.array_repeat(F.lit(0.0), len(self.preparation.names))
        features = F.when(F.col("_scorable"), self.preparation.vector()).otherwise(
            placeholder
        )
        classes_sql = ", ".join(map(text_sql, self.classes))
        prediction_sql = f"try_element_at(array({classes_sql}), int(array_position(probabilities, array_max(probabilities))))"
        return (
            self.predictor.add_probabilities(flagged_df, features)
            .withColumn("probabilities", F.expr("if(_scorable, probabilities, NULL)"))
            .withColumn("predicted", F.expr(prediction_sql))
            .drop("_scorable")
        )

    def probability_of(self, class_name: str) -> Column:
        """Return the element of ``probabilities`` for ``class_name``, or 0 for a class not seen in training."""
        probabilities = F.col("probabilities")
        return (
            probabilities[list(self.classes).index(class_name)]
            if class_name in self.classes
            else probabilities[0] * 0
        )

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save the model to ``folder``. The metadata file is written last and serves as the completion marker."""
        metadata = {
            "label": self.label,
            "classes": list(self.classes),
            "algorithm": self.algorithm,
            "preparation": self.preparation.to_dict(),
            "predictor_kind": type(self.predictor).__name__,
            "predictor": self.predictor.save(spark, folder),
        }
        storage.write_json(spark, f"{folder}/{METADATA_FILE}", metadata)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Classifier:
        metadata = storage.read_json(spark, f"{folder}/{METADATA_FILE}")
        predictor = _PREDICTORS[metadata["predictor_kind"]].load(
            spark, folder, metadata["predictor"]
        )
        preparation = Preparation.from_dict(metadata["preparation"])
        return cls(
            metadata["label"],
            metadata["classes"],
            preparation,
            predictor,
            metadata["algorithm"],
        )


def train(
    df: DataFrame,
    label: str,
    classes: Sequence[str],
    preparation: Preparation,
    learner: Learner,
) -> Classifier:
    """Fit ``learner`` on the rows of ``df`` that have a label in ``classes`` and all required inputs."""
    predictor = learner.fit(Examples.of(df, label, classes, preparation))
    return Classifier(
        label,
        list(classes),
        preparation,
        predictor,
        {"name": type(learner).__name__, **asdict(learner)},
    )


def train_automatically(
    df: DataFrame, label: str, keys: Sequence[str], learner: Learner
) -> Classifier:
    """Train on a raw DataFrame, inferring features from its schema and classes from the values of ``label``."""
    classes = list(collect_levels(df, [label])[label])
    return train(df, label, classes, fit_automatic(df, label, keys), learner)
