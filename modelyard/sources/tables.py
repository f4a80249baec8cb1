"""Schemas and I/O helpers for the Parquet tables read by the built-in jobs."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from modelyard.functions.sql_text import quoted

# Ten features of a tumor's cell nuclei, each reported as mean, standard error and worst value.
_TUMOR_BASE_FEATURES = (
    "radius",
    "texture",
    "perimeter",
    "area",
    "smoothness",
    "compactness",
    "concavity",
    "concave_points",
    "symmetry",
    "fractal_dimension",
)
TUMOR_FEATURES = tuple(
    f"{feature}_{stat}"
    for stat in ("mean", "se", "worst")
    for feature in _TUMOR_BASE_FEATURES
)
TUMOR_INPUTS = dict.fromkeys(TUMOR_FEATURES, "double")

BRAKE_FLAGS = (
    *(f"brake_pressure{percent}pct" for percent in (20, 40, 60, 80, 100)),
    "abs_event",
)
BRAKE_INPUTS = {
    "brake_time_sec": "double",
    "brake_distance_ft": "double",
    "road_type": "string",
    "braking_score": "int",
    **dict.fromkeys(BRAKE_FLAGS, "int"),
    "travel_speed": "int",
}

PATIENT_INPUTS = {
    "avgheartbeatspermin": "int",
    "palpitationsperday": "int",
    "cholesterol": "int",
    "bmi": "int",
    "age": "int",
    "sex": "string",
    "familyhistory": "string",
    "smokerlast5yrs": "string",
    "exerciseminperweek": "int",
}


def to_ddl(columns: Mapping[str, str]) -> str:
    """Build a DDL schema string from a mapping of column names to types."""
    return ", ".join(
        f"{quoted(name)} {data_type}" for name, data_type in columns.items()
    )


SCHEMAS = {
    "bank_project_lines": "line_id bigint, line_text string",
    "batting": "player_id string, year_id int, stint int, team_id string, g int, ab int, r int, h int, hr int",
    "brake_history": f"event_id bigint, vin string, driver_type string, {to_ddl(BRAKE_INPUTS)}",
    "brake_incoming": f"event_id bigint, event_time timestamp_ntz, vin string, {to_ddl(BRAKE_INPUTS)}",
    "cars": "car_id bigint, car_name string, mpg double, cyl double, hp double, wt double, gear double",
    "flights": (
        "flight_id bigint, flight_date date, tailnum string,"
        " dep_delay double, arr_delay double, distance_miles double"
    ),
    "model_weights": "model_name string, model_version int, layer string, unit string, term string, weight double",
    "patients": f"patient_id bigint, heartfailure string, {to_ddl(PATIENT_INPUTS)}",
    "scoring_calls": (
        "call_id bigint, sent_at timestamp_ntz, model_name string, model_version int,"
        " request_body string, reply_body string"
    ),
    "sightings": "reports string, report_count string",
    "tumor_csv_lines": "file_id bigint, line_no bigint, line_text string",
    "tumors": f"id bigint, diagnosis string, {to_ddl(TUMOR_INPUTS)}",
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of table ``name``, which may be a single Parquet file or a directory."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a known table with its declared schema, avoiding a Spark job to infer it from file footers."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_table_with_inferred_schema(
    spark: SparkSession, data_dir: str, name: str
) -> DataFrame:
    """Read any table, inferring the schema from its Parquet files."""
    return spark.read.parquet(table_path(data_dir, name))


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write a new Parquet table and return a DataFrame that reads it back."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
