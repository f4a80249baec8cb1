"""Parsing and aggregation of sighting reports, whose dates and counts are ingested as strings."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from modelyard.functions.dates import iso_text, parse_short_date, year_from_text
from modelyard.functions.numbers import parse_integer
from modelyard.operators.summaries import yearly_totals
from modelyard.operators.user_code import register_function, sql_over_views
from modelyard.plans.sql_parts import DATED_SIGHTINGS, parse_integer_sql
from modelyard.sources.csv_files import read_csv
from modelyard.sources.tables import SCHEMAS, read_table


def total_sightings_by_year(
    spark: SparkSession, csv_path: str, after: int = 1950
) -> DataFrame:
    """Count rows and sum reports per year from CSV files of dates and counts, skipping unparseable dates."""
    sightings = read_csv(spark, csv_path, SCHEMAS["sightings"], short_dates=["reports"])
    totals = yearly_totals(
        sightings, F.col("reports"), parse_integer("report_count", "int"), after
    )
    return totals.toDF("report_year", "row_count", "total_reports")


def sighting_date_parsing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add date, ISO date string and year columns to each row; all are null if the date cannot be parsed."""
    return (
        read_table(spark, data_dir, "sightings")
        .withColumn("report_date", parse_short_date(F.col("reports")))
        .withColumn("iso_date", iso_text(F.col("report_date")))
        .withColumn("report_year", year_from_text(F.col("iso_date")))
    )


SIGHTING_DATE_PARSING_SQL = f"""
SELECT *, report_date::VARCHAR AS iso_date, year(report_date)::INT AS report_year FROM ({DATED_SIGHTINGS})
"""


def times_ten(counts: pa.Array) -> pa.Array:
    """Multiply counts by ten, casting to int64 first to avoid overflow. Serves as an example scalar UDF."""
    return pc.multiply(counts.cast(pa.int64()), 10)


def registered_sql_function(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register :func:`times_ten` as a UDF and call it from SQL on the counts parsed as integers."""
    register_function(spark, "times_ten", times_ten, ["int"], "bigint")
    parsed_df = read_table(spark, data_dir, "sightings").withColumn(
        "count_value", parse_integer("report_count", "int")
    )
    query = "SELECT *, times_ten(count_value) AS times_ten, count_value ^ 2 AS xor_two FROM counted_sightings"
    return sql_over_views(spark, query, counted_sightings=parsed_df)


REGISTERED_SQL_FUNCTION_SQL = f"""
SELECT *, {parse_integer_sql("report_count", "INT")} AS count_value, count_value::BIGINT * 10 AS times_ten,
       xor(count_value, 2) AS xor_two
FROM sightings
"""
