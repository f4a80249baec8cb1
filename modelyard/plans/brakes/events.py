"""Class labels, input validation rules and data loaders shared by the brake jobs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from modelyard.features.signature import Signature
from modelyard.functions.numbers import all_finite
from modelyard.models.given import PretrainedModel, load_pretrained
from modelyard.operators.validation import Between, OneOf
from modelyard.sources.tables import BRAKE_FLAGS, BRAKE_INPUTS, read_table

SEED = 22
SIGNATURE = Signature(BRAKE_INPUTS)
DRIVER_TYPES = ("aggressive", "distracted", "quality")

# Allowed road types and value ranges for an event to be classified.
ROAD_TYPES = ("residential", "highway", "main road")
INPUT_RULES = {
    "brake_time_sec": Between(0, 120),
    "brake_distance_ft": Between(0, 120),
    "road_type": OneOf(ROAD_TYPES),
    "braking_score": Between(0, 400),
    **dict.fromkeys(BRAKE_FLAGS, OneOf((0, 1))),
    "travel_speed": Between(0, 1230),
}


def load_labelled_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load historical events with a known class, a known road type and finite values for all numeric features."""
    has_known_categories = F.col("driver_type").isin(*DRIVER_TYPES) & F.col(
        "road_type"
    ).isin(*ROAD_TYPES)
    return read_table(spark, data_dir, "brake_history").filter(
        has_known_categories & all_finite(SIGNATURE.numbers)
    )


def load_new_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load incoming events, deduplicated by ``event_id``. Redelivered events are exact duplicates."""
    return read_table(spark, data_dir, "brake_incoming").dropDuplicates(["event_id"])


def load_pretrained_driver_models(
    spark: SparkSession, data_dir: str
) -> list[PretrainedModel]:
    """Load all versions of the multinomial brake event model from the ``model_weights`` table."""
    return load_pretrained(
        read_table(spark, data_dir, "model_weights"),
        "driver_logit",
        SIGNATURE,
        DRIVER_TYPES,
    )


def class_probability_columns() -> list[Column]:
    """Expand ``probabilities`` into one named column per class."""
    return [
        F.col("probabilities")[index].alias(f"p_{label}")
        for index, label in enumerate(DRIVER_TYPES)
    ]
