"""Summary statistics and chart data on braking behaviour for the three driver types."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from modelyard.functions.numbers import finite_or_null
from modelyard.operators.binning import histogram_2d
from modelyard.operators.cleaning import union_with_source
from modelyard.operators.joins import salted_join
from modelyard.operators.profiling import unpivot_numeric_columns
from modelyard.operators.quantiles import approximate_quantiles
from modelyard.operators.smoothing import density
from modelyard.operators.summaries import stacked_totals, aggregate_grouping_sets
from modelyard.plans.brakes.events import DRIVER_TYPES, load_new_events
from modelyard.plans.sql_parts import present
from modelyard.sources.tables import read_table

_READINGS = ("brake_time_sec", "brake_distance_ft", "braking_score", "travel_speed")
_MEANS = {
    "avg_braketime": "brake_time_sec",
    "avg_brakedistance": "brake_distance_ft",
    "avg_brakescore": "braking_score",
}


def _braking_aggregates() -> list[Column]:
    means = [
        F.avg(finite_or_null(input_col)).alias(output_col)
        for output_col, input_col in _MEANS.items()
    ]
    return [
        F.count("*").alias("event_count"),
        *means,
        F.sum("abs_event").alias("abs_events"),
    ]


def brake_event_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean braking time, distance and score, and ABS event counts, by class and by class and road type."""
    grouping_sets = {"type": ["driver_type"], "type_road": ["driver_type", "road_type"]}
    return aggregate_grouping_sets(
        read_table(spark, data_dir, "brake_history"),
        grouping_sets,
        *_braking_aggregates(),
    )


BRAKE_EVENT_SUMMARIES_SQL = f"""
SELECT if(grouping(road_type) = 1, 'type', 'type_road') AS summary, driver_type, road_type,
       count(*) AS event_count, avg({present("brake_time_sec")}) AS avg_braketime,
       avg({present("brake_distance_ft")}) AS avg_brakedistance, avg(braking_score) AS avg_brakescore,
       sum(abs_event)::BIGINT AS abs_events
FROM brake_history GROUP BY GROUPING SETS ((driver_type), (driver_type, road_type))
"""


def abs_events_stacked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute stacked bar offsets for ABS event counts, with one bar per road type and one segment per class."""
    history = read_table(spark, data_dir, "brake_history")
    return stacked_totals(
        history, "road_type", "driver_type", "abs_event", "abs_events"
    )


ABS_EVENTS_STACKED_SQL = """
SELECT *, (sum(abs_events) OVER bar - abs_events)::BIGINT AS segment_start,
       (sum(abs_events) OVER bar)::BIGINT AS segment_end
FROM (SELECT road_type, driver_type, coalesce(sum(abs_event), 0)::BIGINT AS abs_events FROM brake_history GROUP BY ALL)
WINDOW bar AS (PARTITION BY road_type ORDER BY driver_type NULLS LAST)
"""


def brake_quartiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the quartiles of the four readings per class in one pass, with at most 0.1% rank error."""
    unpivoted_df = unpivot_numeric_columns(
        read_table(spark, data_dir, "brake_history"), _READINGS, keep=["driver_type"]
    )
    return approximate_quantiles(unpivoted_df, ["driver_type", "column_name"], "value")


def brake_time_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the density of braking time for each class on a shared grid."""
    labelled_df = read_table(spark, data_dir, "brake_history").filter(
        F.col("driver_type").isin(*DRIVER_TYPES)
    )
    return density(labelled_df, "brake_time_sec", "driver_type").withColumnRenamed(
        "position", "brake_time"
    )


def brake_scatter_cells(
    spark: SparkSession,
    data_dir: str,
    x: str = "brake_distance_ft",
    y: str = "braking_score",
) -> DataFrame:
    """Compute a 2D histogram of two readings with 40 x 40 bins, per class and road type."""
    histogram = histogram_2d(
        read_table(spark, data_dir, "brake_history"),
        x,
        y,
        ["driver_type", "road_type"],
        bins=40,
    )
    return histogram.withColumnRenamed("row_count", "event_count")


def _histogram_2d_sql(relation: str, group_cols: str) -> str:
    """Build DuckDB SQL for a 2D histogram of braking distance and score."""
    bin_exprs = (
        f"""CASE WHEN max({name}) OVER () = min({name}) OVER () THEN 0
                 ELSE least(39, floor(40 * ({name}::DOUBLE - min({name}) OVER ())
                                      / (max({name}::DOUBLE) OVER () - min({name}) OVER ()))) END::INT AS {axis}_bin"""
        for axis, name in (("x", "brake_distance_ft"), ("y", "braking_score"))
    )
    return f"""
    SELECT *, count(*) AS event_count
    FROM (SELECT {group_cols}, {", ".join(bin_exprs)} FROM {relation}
          WHERE isfinite(brake_distance_ft) AND braking_score IS NOT NULL)
    GROUP BY ALL"""


BRAKE_SCATTER_CELLS_SQL = _histogram_2d_sql("brake_history", "driver_type, road_type")


def brake_history_overlay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union labelled historical events with unlabelled new events, tagged by ``origin``."""
    incoming_df = read_table(spark, data_dir, "brake_incoming").drop("event_time")
    return union_with_source(
        {"history": read_table(spark, data_dir, "brake_history"), "new": incoming_df}
    )


BRAKE_HISTORY_OVERLAY_SQL = """
SELECT 'history' AS origin, * FROM brake_history
UNION ALL BY NAME SELECT 'new' AS origin, * EXCLUDE (event_time) FROM brake_incoming
"""


def brake_overlay_cells(
    spark: SparkSession,
    data_dir: str,
    x: str = "brake_distance_ft",
    y: str = "braking_score",
) -> DataFrame:
    """Bin deduplicated new events and each historical class on a shared 2D grid to compare their distributions."""
    incoming_df = load_new_events(spark, data_dir).drop("event_time")
    events = union_with_source(
        {"history": read_table(spark, data_dir, "brake_history"), "new": incoming_df}
    )
    histogram = histogram_2d(events, x, y, ["origin", "driver_type"], bins=40)
    return histogram.withColumnRenamed("row_count", "event_count")


BRAKE_OVERLAY_CELLS_SQL = _histogram_2d_sql(
    f"(SELECT DISTINCT * FROM ({BRAKE_HISTORY_OVERLAY_SQL}))", "origin, driver_type"
)


def new_events_with_vehicle_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each new event with its vehicle's historical braking statistics.

    History is aggregated to one row per vehicle before the join. That table grows with the fleet, so it is not
    broadcast; the join key is salted instead to handle skew from vehicles with many new events.
    """
    history = read_table(spark, data_dir, "brake_history").filter("vin != ''")
    vehicle_stats = history.groupBy("vin").agg(*_braking_aggregates())
    events = load_new_events(spark, data_dir).select(
        "event_id", "vin", "brake_time_sec"
    )
    return salted_join(events, vehicle_stats, "vin").selectExpr(
        *events.columns,
        "coalesce(event_count, 0) AS history_events",
        "avg_braketime",
        "avg_brakescore",
        "abs_events",
    )


NEW_EVENTS_WITH_VEHICLE_HISTORY_SQL = f"""
SELECT event_id, vin, brake_time_sec, coalesce(n, 0) AS history_events, avg_braketime, avg_brakescore, abs_events
FROM (SELECT DISTINCT event_id, vin, brake_time_sec FROM brake_incoming)
LEFT JOIN (SELECT vin, count(*) AS n, avg({present("brake_time_sec")}) AS avg_braketime,
                  avg(braking_score) AS avg_brakescore, sum(abs_event)::BIGINT AS abs_events
           FROM brake_history WHERE vin <> '' GROUP BY vin) USING (vin)
"""
