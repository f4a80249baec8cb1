"""Reproducible splits, samples, folds and resamples of the historical brake events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from modelyard.functions.draws import bootstrap_counts
from modelyard.operators.cleaning import union_with_source
from modelyard.operators.joins import split_by_sample_keys
from modelyard.operators.splits import assign_repeated_folds, sample_exact, split_exact
from modelyard.plans.brakes.events import SEED
from modelyard.plans.sql_parts import keyed_uniform_sql
from modelyard.sources.tables import read_table


def brake_stratified_split(
    spark: SparkSession, data_dir: str, fraction: float = 0.7, seed: int = SEED
) -> DataFrame:
    """Create a stratified train/test split with exactly ``fraction`` of each class, rounded up, in the training set."""
    events = read_table(spark, data_dir, "brake_history").select(
        "event_id", "vin", "driver_type"
    )
    return split_exact(events, "event_id", fraction, seed, strata=["driver_type"])


BRAKE_STRATIFIED_SPLIT_SQL = f"""
SELECT event_id, vin, driver_type,
       if(row_number() OVER (PARTITION BY driver_type ORDER BY {keyed_uniform_sql(SEED, "event_id")}, event_id)
              <= (70 * count(*) OVER (PARTITION BY driver_type) + 99) // 100, 'train', 'test') AS split
FROM brake_history
"""


def brake_fraction_sample(
    spark: SparkSession, data_dir: str, fraction: float = 0.33, seed: int = SEED
) -> DataFrame:
    """Sample exactly ``fraction`` of the events, selecting the columns needed for a scatter plot."""
    history = read_table(spark, data_dir, "brake_history")
    events = history.select(
        "event_id", "driver_type", "road_type", "brake_distance_ft", "braking_score"
    )
    return sample_exact(events, "event_id", fraction, seed)


BRAKE_FRACTION_SAMPLE_SQL = f"""
SELECT event_id, driver_type, road_type, brake_distance_ft, braking_score FROM brake_history
QUALIFY row_number() OVER (ORDER BY {keyed_uniform_sql(SEED, "event_id")}, event_id) <= (33 * count(*) OVER () + 50) // 100
"""


def mark_sampled_events(history: DataFrame, sample_keys: DataFrame) -> DataFrame:
    """Set each event's ``side`` to 'sample' if its ``event_id`` is in ``sample_keys``, otherwise 'rest'."""
    events = history.select("event_id", "vin", "driver_type")
    sampled_df, unsampled_df = split_by_sample_keys(events, sample_keys, "event_id")
    return union_with_source(
        {"sample": sampled_df, "rest": unsampled_df}, "side"
    ).select(*events.columns, "side")


def brake_repeated_folds(
    spark: SparkSession,
    data_dir: str,
    num_folds: int = 10,
    num_repeats: int = 3,
    seed: int = SEED,
) -> DataFrame:
    """Assign each labelled event to one fold per repeat for repeated stratified k-fold cross-validation."""
    events = (
        read_table(spark, data_dir, "brake_history")
        .select("event_id", "driver_type")
        .dropna()
    )
    fold_assignments = assign_repeated_folds(
        events, "event_id", ["driver_type"], num_folds, num_repeats, seed
    )
    return fold_assignments.select("event_id", "repeat_no", "driver_type", "fold_no")


BRAKE_REPEATED_FOLDS_SQL = f"""
SELECT *, ((row_number() OVER (PARTITION BY repeat_no, driver_type
                               ORDER BY {keyed_uniform_sql(SEED, "repeat_no || ':' || event_id")}, event_id) - 1) % 10 + 1)::INT
          AS fold_no
FROM (SELECT event_id, unnest([1, 2, 3]) AS repeat_no, driver_type FROM brake_history WHERE driver_type IS NOT NULL)
"""


def brake_bootstrap_resamples(
    spark: SparkSession, data_dir: str, resamples: int = 25, seed: int = SEED
) -> DataFrame:
    """Return each event's draw count per bootstrap resample and the number of resamples where it is out-of-bag."""
    counts = bootstrap_counts(seed, "event_id", resamples).alias("times_drawn")
    events = read_table(spark, data_dir, "brake_history").select("event_id", counts)
    return events.withColumn(
        "left_out", resamples - F.size(F.array_remove("times_drawn", 0))
    )
