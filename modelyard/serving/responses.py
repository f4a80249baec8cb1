"""Batch-score requests and parse scoring service responses."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from modelyard.features.signature import Signature
from modelyard.functions.binding import bind
from modelyard.functions.json_values import as_type, parse_document
from modelyard.functions.sql_text import quoted, text_sql
from modelyard.models.classifier import Classifier
from modelyard.models.given import PretrainedModel, argmax_class_sql, softmax_sql
from modelyard.operators.validation import Rules
from modelyard.serving.requests import decode_requests

_RESULT_SCHEMA = "classes array<string>, probabilities array<array<double>>, predictions array<string>"
RESPONSE_SCHEMA = f"call_id bigint, {_RESULT_SCHEMA}, error string"


def score_calls(
    calls: DataFrame, models: Sequence[PretrainedModel], rules: Rules | None = None
) -> DataFrame:
    """Score each call with its requested model version.

    Returns ``call_id``, ``status``, ``classes`` and ``answers``. In order of precedence, the status is
    'unknown_model', 'bad_request', 'bad_record' or 'ok'. For the last two, ``answers`` holds
    ``probabilities`` and ``predicted`` for each record, or null for an invalid record.
    Records stay nested in their call's row, so this needs no shuffle and supports streaming DataFrames.
    """
    if not models:
        null_answers_sql = "CAST(NULL AS array<struct<probabilities: array<double>, predicted: string>>) AS answers"
        return calls.selectExpr(
            "call_id",
            "'unknown_model' AS status",
            "array(string(NULL)) AS classes",
            null_answers_sql,
        )

    signature = models[0].signature
    classes = models[0].classes
    numeric_inputs = {
        name: f"record.inputs.{quoted(name)}" for name in signature.numbers
    }
    string_inputs = {name: f"record.inputs.{quoted(name)}" for name in signature.texts}
    cases = []
    for model in models:
        features = model.inputs_sql(numeric_inputs)
        logit_exprs = model.class_sums_sql(
            features | model.hidden_sql(features, string_inputs), string_inputs
        )
        cases.append(f"WHEN {model.version:d} THEN array({', '.join(logit_exprs)})")
    logits_sql = f"transform(records, record -> if(record.is_ok, CASE model_version {' '.join(cases)} END, NULL))"
    logit_refs = [f"sums[{index}]" for index in range(len(classes))]
    prediction_sql = (
        f"struct(array({', '.join(softmax_sql(logit_refs))}) AS probabilities,"
        f" {argmax_class_sql(logit_refs, classes)} AS predicted)"
    )
    is_known_sql = (
        f"model_version IN ({', '.join(str(model.version) for model in models)})"
    )
    scored_calls = decode_requests(calls, signature, rules).selectExpr(
        "call_id",
        f"coalesce({is_known_sql}, false) AS is_known",
        f"if({is_known_sql}, transform({logits_sql}, sums -> if(sums IS NULL, NULL, {prediction_sql})), NULL) AS answers",
    )
    return scored_calls.selectExpr(
        "call_id",
        """CASE WHEN NOT is_known THEN 'unknown_model' WHEN answers IS NULL THEN 'bad_request'
            WHEN exists(answers, answer -> answer IS NULL) THEN 'bad_record' ELSE 'ok' END AS status""",
        f"array({', '.join(map(text_sql, classes))}) AS classes",
        "answers",
    )


def format_responses(scored_calls: DataFrame) -> DataFrame:
    """Build one response per call, ready for JSON serialization, with either the results or an ``error``."""
    return scored_calls.selectExpr(
        "call_id",
        "if(status = 'ok', classes, NULL) AS classes",
        "if(status = 'ok', answers.probabilities, NULL) AS probabilities",
        "if(status = 'ok', answers.predicted, NULL) AS predictions",
        "nullif(status, 'ok') AS error",
    )


def explode_records(scored_calls: DataFrame) -> DataFrame:
    """Explode calls into one row per record, each with a 1-based ``record_no`` and its own ``status``.

    A rejected call produces a single row with ``record_no`` 0.
    """
    return scored_calls.selectExpr(
        "call_id", "status", "posexplode_outer(answers) AS (place, answer)"
    ).selectExpr(
        "call_id",
        "coalesce(place + 1, 0) AS record_no",
        "if(answer IS NULL, status, 'ok') AS status",
        "answer.probabilities",
        "answer.predicted",
    )


def score_requests(
    calls: DataFrame, model: Classifier, input_aliases: Mapping[str, str] | None = None
) -> DataFrame:
    """Validate requests against a trained classifier's signature and score them.

    The output has the same format as :func:`explode_records`. ``input_aliases`` maps model input names
    to request field names where they differ.
    """
    request_names = {
        name: (input_aliases or {}).get(name, name) for name in model.signature.inputs
    }
    signature = Signature(
        {
            request_names[name]: data_type
            for name, data_type in model.signature.inputs.items()
        }
    )
    records = decode_requests(calls, signature).selectExpr(
        "call_id", "posexplode_outer(records) AS (place, r)"
    )
    flattened = records.selectExpr(
        "call_id",
        "coalesce(place + 1, 0) AS record_no",
        "CASE WHEN place IS NULL THEN 'bad_request' WHEN r.is_ok THEN 'ok' ELSE 'bad_record' END AS status",
        *(
            f"r.inputs.{quoted(request_name)} AS {quoted(name)}"
            for name, request_name in request_names.items()
        ),
    )
    scored = model.score(flattened, only=F.col("status") == "ok")
    return scored.select("call_id", "record_no", "status", "probabilities", "predicted")


def group_by_call(records: DataFrame, classes: Sequence[str]) -> DataFrame:
    """Aggregate records into one row per call for :func:`format_responses`, reversing :func:`explode_records`."""
    answers = F.sort_array(
        F.collect_list(F.struct("record_no", "probabilities", "predicted"))
    ).alias("answers")
    status = F.expr("coalesce(max(nullif(status, 'ok')), 'ok') AS status")
    return (
        records.groupBy("call_id")
        .agg(status, answers)
        .withColumn("classes", F.lit(list(classes)))
    )


def decode_replies(calls: DataFrame) -> DataFrame:
    """Parse each ``reply_body`` into one row per record and class. Its ``result`` is double-encoded JSON.

    A reply that is missing, malformed or has mismatched array lengths produces one row with an error status.
    """
    envelope = as_type(
        parse_document(F.col("reply_body")), StructType.fromDDL("result string")
    )
    result = as_type(
        parse_document(envelope["result"]), StructType.fromDDL(_RESULT_SCHEMA)
    )
    exploded = calls.select(
        "call_id",
        F.isnull("reply_body").alias("is_absent"),
        F.inline_outer(bind(result, _flatten_probabilities)),
    )
    return exploded.selectExpr(
        "call_id",
        "coalesce(record_no, 0) AS record_no",
        "coalesce(class_no, 0) AS class_no",
        "CASE WHEN is_absent THEN 'no_reply' WHEN record_no IS NULL THEN 'bad_reply' ELSE 'ok' END AS status",
        "class_name",
        "probability",
        "prediction",
    )


def _flatten_probabilities(result: Column) -> Column:
    """Flatten a result's probability matrix into an array of structs, or null if the result is incomplete."""
    classes = result["classes"]
    matrix = result["probabilities"]
    predictions = result["predictions"]

    def is_populated(values: Column) -> Column:
        return (F.size(values) > 0) & F.forall(values, lambda value: value.isNotNull())

    def row_to_structs(row: Column, record_index: Column) -> Column:
        return F.transform(
            row,
            lambda probability, class_index: F.struct(
                (record_index + 1).alias("record_no"),
                (class_index + 1).alias("class_no"),
                classes[class_index].alias("class_name"),
                probability.alias("probability"),
                predictions[record_index].alias("prediction"),
            ),
        )

    rows_valid = F.forall(
        matrix, lambda row: is_populated(row) & (F.size(row) == F.size(classes))
    )
    is_complete = (
        is_populated(classes)
        & is_populated(predictions)
        & (F.size(matrix) == F.size(predictions))
        & rows_valid
    )
    return F.when(is_complete, F.flatten(F.transform(matrix, row_to_structs)))
