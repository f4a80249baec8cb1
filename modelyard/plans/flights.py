"""Flight analysis: filters, head and tail previews, and delay statistics by aircraft."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from modelyard.functions.numbers import finite_or_null
from modelyard.operators.cleaning import union_with_source
from modelyard.operators.ranking import head, tail
from modelyard.operators.smoothing import local_linear_regression
from modelyard.operators.user_code import map_batches
from modelyard.plans.sql_parts import present
from modelyard.sources.tables import read_table


def flights_by_departure_delay(
    spark: SparkSession, data_dir: str, delay_minutes: float = 2.0
) -> DataFrame:
    """Return flights with a departure delay of exactly ``delay_minutes``."""
    return read_table(spark, data_dir, "flights").filter(
        F.col("dep_delay") == delay_minutes
    )


FLIGHTS_BY_DEPARTURE_DELAY_SQL = "SELECT * FROM flights WHERE dep_delay = 2"


def flights_head_and_tail(
    spark: SparkSession, data_dir: str, head_rows: int = 6, tail_rows: int = 3
) -> DataFrame:
    """Preview the first and last flights, ordered by date and ID."""
    flights = read_table(spark, data_dir, "flights").select(
        "flight_id", "flight_date", "tailnum", "dep_delay"
    )
    sort_cols = ["flight_date", "flight_id"]
    preview_df = union_with_source(
        {
            "head": head(flights, head_rows, sort_cols),
            "tail": tail(flights, tail_rows, sort_cols),
        },
        "side",
    )
    return preview_df.select("side", "row_no", *flights.columns)


FLIGHTS_HEAD_AND_TAIL_SQL = """
SELECT side, row_number() OVER (PARTITION BY side ORDER BY flight_date NULLS FIRST, flight_id)::INT AS row_no,
       flight_id, flight_date, tailnum, dep_delay
FROM ((SELECT 'head' AS side, * FROM flights ORDER BY flight_date NULLS FIRST, flight_id LIMIT 6)
      UNION ALL (SELECT 'tail', * FROM flights ORDER BY flight_date DESC NULLS LAST, flight_id DESC LIMIT 3))
"""


def aircraft_delay_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean distance and arrival delay for aircraft with over 20 flights averaging under 2,000 miles."""
    return (
        read_table(spark, data_dir, "flights")
        .groupBy("tailnum")
        .agg(
            F.count("*").alias("flight_count"),
            F.avg(finite_or_null("distance_miles")).alias("mean_distance"),
            F.avg(finite_or_null("arr_delay")).alias("mean_delay"),
        )
        .filter("flight_count > 20 AND mean_distance < 2000 AND mean_delay IS NOT NULL")
    )


AIRCRAFT_DELAY_SUMMARY_SQL = f"""
SELECT tailnum, count(*) AS flight_count, avg({present("distance_miles")}) AS mean_distance,
       avg({present("arr_delay")}) AS mean_delay
FROM flights GROUP BY tailnum
HAVING flight_count > 20 AND mean_distance < 2000 AND mean_delay IS NOT NULL
"""


def aircraft_delay_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smooth mean delay against mean distance with local linear regression on :func:`aircraft_delay_summary`."""
    trend = local_linear_regression(
        aircraft_delay_summary(spark, data_dir), "mean_distance", "mean_delay"
    )
    return trend.toDF("point_no", "mean_distance", "smooth_delay")


AIRCRAFT_DELAY_TREND_SQL = f"""
WITH points AS (SELECT mean_distance AS x, mean_delay AS y FROM ({AIRCRAFT_DELAY_SUMMARY_SQL})),
     ends AS (SELECT min(x) AS lo, max(x) AS hi, unnest(range(80))::INT AS point_no FROM points HAVING hi > lo),
     grid AS (SELECT point_no, lo + point_no * (hi - lo) / 79 AS g, (hi - lo) / 4 AS h FROM ends),
     weighed AS (SELECT *, (1 - (abs(x - g) / h) ^ 3) ^ 3 AS w FROM grid LEFT JOIN points ON abs(x - g) < h),
     centred AS (SELECT *, sum(w * x) OVER p / sum(w) OVER p AS mx, sum(w * y) OVER p / sum(w) OVER p AS my
                 FROM weighed WINDOW p AS (PARTITION BY point_no))
SELECT point_no, min(g) AS mean_distance,
       CASE WHEN count(DISTINCT x) > 1
            THEN min(my) + min(g - mx) * sum(w * (x - mx) * (y - my)) / sum(w * (x - mx) ^ 2) END AS smooth_delay
FROM centred GROUP BY point_no
"""


def with_flight_year(flights: pa.RecordBatch) -> pa.RecordBatch:
    """Drop flights with a null date and add ``flight_year``. Serves as an example Arrow batch UDF."""
    filtered_batch = flights.filter(flights["flight_date"].is_valid())
    return filtered_batch.append_column(
        "flight_year", pc.year(filtered_batch["flight_date"])
    )


def custom_row_function(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the example UDF :func:`with_flight_year` to all flights."""
    flights = read_table(spark, data_dir, "flights")
    schema = StructType([*flights.schema, StructField("flight_year", IntegerType())])
    return map_batches(flights, with_flight_year, schema)


CUSTOM_ROW_FUNCTION_SQL = "SELECT *, year(flight_date)::INT AS flight_year FROM flights WHERE flight_date IS NOT NULL"
