"""Shared helpers for the tumour jobs: class labels, sample filters and pretrained models."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from modelyard.evaluation.curves import ScoreCurve
from modelyard.features.signature import Signature
from modelyard.functions.numbers import all_finite, round_probability
from modelyard.models.given import PretrainedModel, load_pretrained, score_pretrained
from modelyard.models.lifecycle import ModelRelease
from modelyard.operators.splits import split_exact
from modelyard.sources.tables import TUMOR_FEATURES, TUMOR_INPUTS, read_table

BENIGN, MALIGNANT = DIAGNOSES = ("B", "M")
SIGNATURE = Signature(TUMOR_INPUTS)


def filter_labelled_tumors(tumors: DataFrame) -> DataFrame:
    """Return the samples whose diagnosis exactly matches the benign or malignant label."""
    return tumors.filter(F.col("diagnosis").isin(*DIAGNOSES))


def filter_valid_tumors(tumors: DataFrame) -> DataFrame:
    """Return the labelled samples with finite values for all 30 features."""
    return filter_labelled_tumors(tumors).filter(all_finite(TUMOR_FEATURES))


def load_valid_tumors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the valid samples from the ``tumors`` table."""
    return filter_valid_tumors(read_table(spark, data_dir, "tumors"))


def with_exact_holdout(
    tumors: DataFrame, fraction: float = 0.35, seed: int = 143
) -> DataFrame:
    """Add ``split``: 'test' for exactly ``fraction`` of the samples, rounded up, and 'train' for the rest."""
    return split_exact(tumors, "id", fraction, seed, names=("test", "train"))


def load_pretrained_tumor_models(
    spark: SparkSession, data_dir: str, name: str = "tumor_logit"
) -> list[PretrainedModel]:
    """Load all versions of a tumour model from the ``model_weights`` table."""
    return load_pretrained(
        read_table(spark, data_dir, "model_weights"), name, SIGNATURE, DIAGNOSES
    )


def with_malignancy_probability(
    tumors: DataFrame, models: Sequence[PretrainedModel]
) -> DataFrame:
    """Score each sample with each model and add ``p_malignant``, rounded to six decimal places."""
    probability = F.col("probabilities")[DIAGNOSES.index(MALIGNANT)]
    return score_pretrained(tumors, models).withColumn(
        "p_malignant", round_probability(probability)
    )


def build_malignancy_curve(scored: DataFrame, group_cols: Sequence[str]) -> ScoreCurve:
    """Build the score curve of ``p_malignant`` against the true diagnosis for each group."""
    return ScoreCurve.of(
        scored,
        F.col("diagnosis") == MALIGNANT,
        F.col("p_malignant"),
        group_cols,
        decimals=6,
    )


def get_release_predictions(release: ModelRelease) -> DataFrame:
    """Return the training job output: each sample's diagnosis, split, malignancy probability and prediction."""
    probability = release.model.probability_of(MALIGNANT).alias("p_malignant")
    return release.predictions.select(
        "id", "diagnosis", "split", probability, "predicted"
    )
