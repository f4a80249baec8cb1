"""Wrappers for MLlib classifiers. Each learner holds hyperparameters, and its ``fit`` returns a predictor."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Estimator, Model, classification
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from modelyard.models.examples import Examples, cached

# Partitions with fewer rows than this do not justify the overhead of a separate task.
_TREE_ROWS_PER_TASK = 5_000
_NETWORK_ROWS_PER_TASK = 25_000
_COLUMNS = {"featuresCol": "_vector", "predictionCol": ""}


@dataclass(frozen=True)
class SparkPredictor:
    """A fitted MLlib classification model that scores batch and streaming DataFrames inside the JVM."""

    model: Model

    def add_probabilities(self, df: DataFrame, features: Column) -> DataFrame:
        """Add ``probabilities``, an array with one entry per class."""
        scored_df = self.model.transform(
            df.withColumn("_vector", array_to_vector(features))
        )
        return scored_df.withColumn("probabilities", vector_to_array("_chances")).drop(
            "_vector", "_chances"
        )

    def save(self, spark: SparkSession, path: str) -> dict:
        """Write the model in MLlib's native format and return the metadata required by :meth:`load`."""
        self.model.write().session(spark).save(f"{path}/predictor")
        return {"mllib_class": type(self.model).__name__}

    @classmethod
    def load(cls, spark: SparkSession, path: str, metadata: dict) -> SparkPredictor:
        reader = getattr(classification, metadata["mllib_class"]).read().session(spark)
        return cls(reader.load(f"{path}/predictor"))


@dataclass(frozen=True)
class RandomForest:
    """Bagged trees with Gini impurity. By default, each split considers sqrt(n) of the n features."""

    trees: int = 20
    depth: int = 5
    bins: int = 32
    inputs_per_split: int | None = None
    seed: int = 0

    def fit(self, examples: Examples) -> SparkPredictor:
        estimator = classification.RandomForestClassifier(
            numTrees=self.trees,
            maxDepth=self.depth,
            maxBins=max(self.bins, *examples.arities),
            featureSubsetStrategy=str(self.inputs_per_split or "sqrt"),
            seed=self.seed,
            **_COLUMNS,
        )
        return _fit(estimator, examples, _TREE_ROWS_PER_TASK)


@dataclass(frozen=True)
class GradientBoosting:
    """First-order gradient-boosted trees with logistic loss, for binary classification."""

    rounds: int = 20
    depth: int = 5
    step: float = 0.1
    bins: int = 32
    seed: int = 0

    def fit(self, examples: Examples) -> SparkPredictor:
        estimator = classification.GBTClassifier(
            maxIter=self.rounds,
            maxDepth=self.depth,
            stepSize=self.step,
            maxBins=max(self.bins, *examples.arities),
            seed=self.seed,
            **_COLUMNS,
        )
        return _fit(estimator, examples, _TREE_ROWS_PER_TASK)


@dataclass(frozen=True)
class NeuralNetwork:
    """A multilayer perceptron with sigmoid hidden units and a softmax output. Inputs should be standardised."""

    hidden: Sequence[int] = (3,)
    iterations: int = 100
    seed: int = 0

    def fit(self, examples: Examples) -> SparkPredictor:
        estimator = classification.MultilayerPerceptronClassifier(
            layers=[examples.width, *self.hidden, examples.classes],
            maxIter=self.iterations,
            seed=self.seed,
            **_COLUMNS,
        )
        return _fit(estimator, examples, _NETWORK_ROWS_PER_TASK)


def _fit(
    estimator: Estimator, examples: Examples, rows_per_task: int
) -> SparkPredictor:
    """Fit on cached rows. Column metadata tells MLlib the number of classes and which features are categorical."""
    nominal = [
        {"idx": i, "num_vals": arity}
        for i, arity in enumerate(examples.arities)
        if arity
    ]
    feature_metadata = (
        {"ml_attr": {"attrs": {"nominal": nominal}, "num_attrs": examples.width}}
        if nominal
        else {}
    )
    label_metadata = {"ml_attr": {"type": "nominal", "num_vals": examples.classes}}
    with cached(examples.rows, rows_per_task) as train_df:
        model = estimator.fit(
            train_df.select(
                array_to_vector("features").alias("_vector", metadata=feature_metadata),
                F.col("label").cast("double").alias("label", metadata=label_metadata),
            )
        )
    return SparkPredictor(model.setRawPredictionCol("").setProbabilityCol("_chances"))
