"""Request validation, scoring and response decoding for the scoring service's call log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from modelyard.features.signature import Signature
from modelyard.plans.brakes.events import (
    INPUT_RULES,
    class_probability_columns,
    load_pretrained_driver_models,
)
from modelyard.plans.sql_parts import (
    BRAKE_NUMERIC_INPUTS,
    REQUESTS_CTE,
    driver_scores_sql,
    expand_template,
    is_json_number_sql,
    json_string_sql,
)
from modelyard.serving.requests import count_signature_violations
from modelyard.serving.responses import (
    score_calls,
    format_responses,
    explode_records,
    decode_replies,
)
from modelyard.sources.tables import (
    BRAKE_INPUTS,
    PATIENT_INPUTS,
    TUMOR_INPUTS,
    read_table,
)
from modelyard.storage import materialize, unique_run_dir

# Required input fields and types for each served model.
SIGNATURES = {
    "driver_logit": Signature(BRAKE_INPUTS),
    "heart_forest": Signature(
        {name.upper(): data_type for name, data_type in PATIENT_INPUTS.items()}
    ),
    "tumor_logit": Signature(TUMOR_INPUTS),
}


def get_distinct_model_calls(calls: DataFrame, *model_names: str) -> DataFrame:
    """Return calls to the given models, deduplicated by ``call_id``. Duplicate log entries are exact copies."""
    model_calls = calls.filter(F.col("model_name").isin(*model_names))
    return model_calls.select(
        "call_id", "model_name", "model_version", "request_body"
    ).dropDuplicates(["call_id"])


def request_signature_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing, wrongly typed and unknown request fields per model."""
    return count_signature_violations(
        get_distinct_model_calls(
            read_table(spark, data_dir, "scoring_calls"), *SIGNATURES
        ),
        SIGNATURES,
    )


_EXPECTED_FIELDS = ", ".join(
    f"('{model}', '{name}', {name in signature.texts})"
    for model, signature in SIGNATURES.items()
    for name in signature.inputs
)
REQUEST_SIGNATURE_CHECK_SQL = f"""
WITH {REQUESTS_CTE},
     expected(model_name, field_name, is_text) AS (VALUES {_EXPECTED_FIELDS}),
     sent AS (SELECT *, json_extract(record, '$.' || field_name) AS v
              FROM request_records JOIN expected USING (model_name)),
     findings AS (
         SELECT model_name, field_name,
                CASE WHEN coalesce(json_type(v), 'NULL') = 'NULL' THEN 'missing'
                     WHEN NOT if(is_text, json_type(v) = 'VARCHAR', {is_json_number_sql("v")}) THEN 'wrong_type'
                END AS problem
         FROM sent
         UNION ALL
         SELECT *, 'unknown' FROM (SELECT model_name, unnest(json_keys(record)) AS field_name FROM request_records)
         SEMI JOIN (SELECT model_name FROM expected) USING (model_name)
         ANTI JOIN expected USING (model_name, field_name))
SELECT *, count(*) AS record_count FROM findings WHERE problem IS NOT NULL GROUP BY ALL
"""


def driver_request_scoring(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score each brake event request with the model version it specifies.

    Writes one JSON response per call to ``output_dir`` and returns one row per record.
    """
    calls = get_distinct_model_calls(
        read_table(spark, data_dir, "scoring_calls"), "driver_logit"
    )
    road_type_rules = {"road_type": INPUT_RULES["road_type"]}
    scored_calls = materialize(
        score_calls(
            calls, load_pretrained_driver_models(spark, data_dir), road_type_rules
        )
    )
    format_responses(scored_calls).write.json(
        output_dir or unique_run_dir(spark, "brake-responses")
    )
    return explode_records(scored_calls).select(
        "call_id", "record_no", "status", *class_probability_columns(), "predicted"
    )


_NUMERIC_FIELD_TEMPLATE = f"""CASE WHEN {is_json_number_sql("record -> '$.@'")} THEN (record ->> '$.@')::DOUBLE END AS @"""
DRIVER_REQUEST_SCORING_SQL = f"""
WITH {REQUESTS_CTE},
     asked AS (SELECT *, coalesce(asked_version IN (SELECT model_version FROM model_weights
                                                    WHERE model_name = 'driver_logit'), false) AS is_known
               FROM requests WHERE model_name = 'driver_logit'),
     events AS (SELECT call_id, record_no, asked_version, {expand_template(_NUMERIC_FIELD_TEMPLATE, BRAKE_NUMERIC_INPUTS)},
                       {json_string_sql("record -> '$.road_type'")} AS road_type
                FROM request_records SEMI JOIN (FROM asked WHERE is_known) USING (call_id)),
     fine AS (FROM events WHERE {expand_template("isfinite(@)", BRAKE_NUMERIC_INPUTS, " AND ")}
                            AND road_type IN ('residential', 'main road', 'highway')),
     scored AS (FROM ({driver_scores_sql("fine", "call_id, record_no, asked_version")}) WHERE model_version = asked_version)
SELECT call_id, record_no, if(predicted IS NULL, 'bad_record', 'ok') AS status,
       p_aggressive, p_distracted, p_quality, predicted
FROM events LEFT JOIN scored USING (call_id, record_no)
UNION ALL BY NAME
SELECT call_id, 0 AS record_no, if(is_known, 'bad_request', 'unknown_model') AS status
FROM asked WHERE records IS NULL OR NOT is_known
"""


def service_reply_decoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the service's logged replies into one row per call, record and class."""
    return decode_replies(
        read_table(spark, data_dir, "scoring_calls").dropDuplicates(["call_id"])
    )


SERVICE_REPLY_DECODING_SQL = f"""
WITH replies AS (SELECT DISTINCT call_id, reply_body, try_cast(reply_body AS JSON) -> '$.result' AS result
                 FROM scoring_calls),
     results AS (SELECT *, try_cast({json_string_sql("result")} AS JSON) AS j, j -> '$.classes[*]' AS classes,
                        j -> '$.predictions[*]' AS predictions,
                        [json_extract(r, '$[*]') FOR r IN json_extract(j, '$.probabilities[*]')] AS chances
                 FROM replies),
     good AS (FROM results
              WHERE len(classes) > 0 AND len(predictions) > 0 AND len(chances) = len(predictions)
                AND list_bool_and([json_type(t) = 'VARCHAR' FOR t IN classes || predictions])
                AND list_bool_and([len(r) = len(classes) FOR r IN chances])
                AND list_bool_and([{is_json_number_sql("p")} FOR p IN flatten(chances)])),
     cells AS (SELECT *, generate_subscripts(classes, 1)::INT AS class_no
               FROM (SELECT *, generate_subscripts(predictions, 1)::INT AS record_no FROM good))
SELECT call_id, record_no, class_no, 'ok' AS status, classes[class_no] ->> '$' AS class_name,
       chances[record_no][class_no]::DOUBLE AS probability, predictions[record_no] ->> '$' AS prediction
FROM cells
UNION ALL BY NAME
SELECT call_id, 0 AS record_no, 0 AS class_no, if(reply_body IS NULL, 'no_reply', 'bad_reply') AS status
FROM replies ANTI JOIN good USING (call_id)
"""
