"""Evaluation of the pretrained multinomial model on labelled brake events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from modelyard.evaluation.agreement import confusion_matrix
from modelyard.evaluation.curves import approximate_roc_auc
from modelyard.models.given import get_latest_model, score_pretrained
from modelyard.operators.bounded import create_local_dataframe
from modelyard.plans.brakes.events import (
    DRIVER_TYPES,
    load_pretrained_driver_models,
    load_labelled_events,
)
from modelyard.plans.sql_parts import (
    BRAKE_NUMERIC_INPUTS,
    driver_scores_sql,
    expand_template,
)

_LABELLED = f"""(FROM brake_history WHERE driver_type IN ('aggressive', 'distracted', 'quality')
    AND road_type IN ('residential', 'main road', 'highway')
    AND {expand_template("isfinite(@::DOUBLE)", BRAKE_NUMERIC_INPUTS, " AND ")})"""
_SCORED = driver_scores_sql(_LABELLED, "event_id, driver_type")


def driver_confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events by actual and predicted class for each model version, including zero counts."""
    models = load_pretrained_driver_models(spark, data_dir)
    scored_df = score_pretrained(load_labelled_events(spark, data_dir), models)
    matrix = confusion_matrix(
        scored_df,
        "driver_type",
        DRIVER_TYPES,
        {"model_version": [m.version for m in models]},
    )
    return matrix.withColumnRenamed("row_count", "event_count")


DRIVER_CONFUSION_MATRIX_SQL = f"""
WITH versions AS (SELECT DISTINCT model_version, ['aggressive', 'distracted', 'quality'] AS classes
                  FROM model_weights WHERE model_name = 'driver_logit'),
     cells AS (SELECT model_version, actual, unnest(classes) AS predicted
               FROM (SELECT *, unnest(classes) AS actual FROM versions))
SELECT model_version, actual, predicted, count(event_id) AS event_count
FROM cells LEFT JOIN (SELECT *, driver_type AS actual FROM ({_SCORED})) USING (model_version, actual, predicted)
GROUP BY ALL
"""


def confirmed_brake_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the events that the latest model classifies correctly, with the predicted class probability."""
    scored_df = score_pretrained(
        load_labelled_events(spark, data_dir),
        [get_latest_model(load_pretrained_driver_models(spark, data_dir))],
    )
    correct_df = scored_df.filter(F.col("predicted") == F.col("driver_type"))
    return correct_df.select(
        "event_id", "driver_type", F.array_max("probabilities").alias("confidence")
    )


CONFIRMED_BRAKE_EVENTS_SQL = f"""
SELECT event_id, driver_type, greatest(p_aggressive, p_distracted, p_quality) AS confidence FROM ({_SCORED})
WHERE predicted = driver_type
  AND model_version = (SELECT max(model_version) FROM model_weights WHERE model_name = 'driver_logit')
"""


def roc_area_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the one-vs-rest ROC AUC for each class and model version to within 0.002."""
    models = load_pretrained_driver_models(spark, data_dir)
    scored_df = score_pretrained(load_labelled_events(spark, data_dir), models)
    stack_args = ", ".join(
        f"'{name}', probabilities[{index}]" for index, name in enumerate(DRIVER_TYPES)
    )
    class_scores = scored_df.selectExpr(
        "model_version",
        "driver_type",
        f"stack(3, {stack_args}) AS (target_class, chance)",
    )
    is_target = F.col("driver_type") == F.col("target_class")
    group_keys = [(model.version, name) for model in models for name in DRIVER_TYPES]
    keys_df = create_local_dataframe(
        spark, group_keys, "model_version int, target_class string"
    )
    auc_df = approximate_roc_auc(
        class_scores, is_target, F.col("chance"), keys_df.columns
    )
    return keys_df.join(auc_df, keys_df.columns, "left").fillna(
        {"positives": 0, "negatives": 0}
    )
