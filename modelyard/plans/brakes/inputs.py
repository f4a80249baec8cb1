"""Input validation, encoding and preprocessing for brake events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from modelyard.features.learning_table import TablePreprocessor
from modelyard.features.levels import LevelIndex, declared_code
from modelyard.features.preparation import fit_dummy_coded, fit_imputed
from modelyard.functions.numbers import all_finite
from modelyard.operators.cleaning import drop_columns
from modelyard.operators.splits import part, split_by_weights
from modelyard.operators.validation import validate
from modelyard.plans.brakes.events import (
    INPUT_RULES,
    ROAD_TYPES,
    SIGNATURE,
    load_new_events,
)
from modelyard.plans.sql_parts import (
    BRAKE_CHECKS,
    BRAKE_NUMERIC_INPUTS,
    VALID_BRAKE_EVENT,
    keyed_uniform_sql,
    expand_template,
    present,
)
from modelyard.serving.requests import encode_requests
from modelyard.sources.tables import read_table
from modelyard.storage import unique_run_dir


def brake_input_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each new event is valid for scoring and list the inputs that fail validation."""
    validated_df = validate(read_table(spark, data_dir, "brake_incoming"), INPUT_RULES)
    return validated_df.select("event_id", "is_valid", "failed_inputs")


_FAILURES = ", ".join(
    f"if({name} {check}, NULL, '{name}')" for name, check in BRAKE_CHECKS.items()
)
BRAKE_INPUT_VALIDATION_SQL = f"""
SELECT event_id, {VALID_BRAKE_EVENT} AS is_valid, [n FOR n IN [{_FAILURES}] IF n IS NOT NULL] AS failed_inputs
FROM brake_incoming
"""


def brake_request_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize each new event as a JSON request body for a scoring service."""
    return encode_requests(load_new_events(spark, data_dir), SIGNATURE).select(
        "event_id", "field_count", "request_body"
    )


def road_type_coding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each new event's road type using both the declared categories and those learned from history."""
    indexer = LevelIndex.fit(
        read_table(spark, data_dir, "brake_history"), ["road_type"], order="value"
    )
    events = read_table(spark, data_dir, "brake_incoming").select(
        "event_id", "road_type"
    )
    return indexer.encode(events, {"road_type": "index"}).select(
        *events.columns,
        declared_code("road_type", ROAD_TYPES).alias("declared_code"),
        (F.col("index") + 1).alias("learned_code"),
    )


ROAD_TYPE_CODING_SQL = """
SELECT event_id, road_type, list_position(['residential', 'highway', 'main road'], road_type) AS declared_code,
       learned_code
FROM brake_incoming
LEFT JOIN (SELECT road_type, row_number() OVER (ORDER BY road_type)::INT AS learned_code
           FROM brake_history WHERE road_type IS NOT NULL GROUP BY road_type) USING (road_type)
"""


def brake_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing values in new events, using historical means for numeric inputs and a sentinel for road type."""
    imputer = fit_imputed(
        read_table(spark, data_dir, "brake_history"), SIGNATURE.inputs
    )
    return imputer.fill(read_table(spark, data_dir, "brake_incoming")).select(
        "event_id", *SIGNATURE.inputs
    )


_IMPUTE_TEMPLATE = f"coalesce({present('@')}, (SELECT avg({present('@')}) FROM fitted), 0)::DOUBLE AS @"
BRAKE_IMPUTATION_SQL = f"""
WITH fitted AS (FROM brake_history)
SELECT * EXCLUDE (event_time, vin)
         REPLACE ({expand_template(_IMPUTE_TEMPLATE, BRAKE_NUMERIC_INPUTS)}, coalesce(road_type, '$NNUULL') AS road_type)
FROM brake_incoming
"""


def brake_design_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the design matrix for predicting driver type from all other inputs, with road type dummy-coded.

    Feature names are stored in the column metadata under ``names``.
    """
    history = read_table(spark, data_dir, "brake_history")
    events = history.dropna(subset=["driver_type", "road_type"]).filter(
        all_finite(SIGNATURE.numbers)
    )
    preprocessor = fit_dummy_coded(
        events, drop_columns(events, "event_id", "vin", "driver_type").columns
    )
    predictors = preprocessor.vector().alias(
        "predictors", metadata={"names": preprocessor.names}
    )
    return events.select("event_id", "driver_type", predictors)


BRAKE_DESIGN_MATRIX_SQL = f"""
WITH used AS (FROM brake_history WHERE driver_type IS NOT NULL AND road_type IS NOT NULL
                                   AND {expand_template("isfinite(@::DOUBLE)", BRAKE_NUMERIC_INPUTS, " AND ")})
SELECT event_id, driver_type,
       [brake_time_sec, brake_distance_ft] || [(road_type = road)::DOUBLE FOR road IN roads[2:]]
           || [{expand_template("@::DOUBLE", BRAKE_NUMERIC_INPUTS[2:])}] AS predictors
FROM (SELECT *, (SELECT list(DISTINCT road_type ORDER BY road_type) FROM used) AS roads FROM used)
"""


def brake_auto_preparation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit a preprocessor on a 60% training split, save it to ``output_dir``, and transform all labelled events."""
    labelled_df = read_table(spark, data_dir, "brake_history").dropna(
        subset=["driver_type"]
    )
    events = split_by_weights(
        labelled_df, ["event_id"], {"train": 0.6, "test": 0.4}, seed=9876392
    )
    preprocessor = TablePreprocessor.fit(
        part(events, "train"), "driver_type", ["event_id", "split"]
    )
    preprocessor.save(output_dir or unique_run_dir(spark, "brake-preparation"))
    return preprocessor.transform(events).selectExpr(
        "event_id", "split = 'train' AS is_train", "label_index", "features"
    )


_LEVELS = """(SELECT list({'level': level, 'sd': sqrt(n * (total - n) / total / (total - 1))} ORDER BY n DESC, level)
              FROM (SELECT coalesce(@, '$NNUULL') AS level, count(*) AS n, sum(n) OVER () AS total
                    FROM fitted GROUP BY level)
              WHERE (SELECT count(DISTINCT coalesce(@, '$NNUULL')) FROM fitted) <= 100) AS @_levels"""
_SCALED = "coalesce(@ / nullif(stddev_samp(@) FILTER (is_train) OVER (), 0), 0)"
_INDICATORS = "[if(l.level = coalesce(@, '$NNUULL') AND l.sd > 0, 1 / l.sd, 0) FOR l IN coalesce(@_levels, [])]"
BRAKE_AUTO_PREPARATION_SQL = f"""
WITH used AS (SELECT *, {keyed_uniform_sql(9876392, "event_id")} < 0.6 AS is_train
              FROM brake_history WHERE driver_type IS NOT NULL),
     fitted AS (FROM used WHERE is_train),
     filled AS (SELECT * REPLACE ({expand_template(_IMPUTE_TEMPLATE, BRAKE_NUMERIC_INPUTS)}), {expand_template(_LEVELS, ("vin", "road_type"))} FROM used),
     labels AS (SELECT driver_type, (row_number() OVER (ORDER BY count(*) DESC, driver_type) - 1)::INT AS label_index
                FROM fitted GROUP BY driver_type)
SELECT event_id, is_train, label_index,
       [{expand_template(_SCALED, BRAKE_NUMERIC_INPUTS)}] || {expand_template(_INDICATORS, ("vin", "road_type"), " || ")} AS features
FROM filled JOIN labels USING (driver_type)
"""
