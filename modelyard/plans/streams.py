"""Structured Streaming jobs that score brake events and tumour requests from file sources.

Each ``start_`` function returns active queries; the corresponding readers return the output written so far.
The streaming and batch jobs share their scoring code, so they produce the same results.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from modelyard.functions.numbers import round_probability
from modelyard.models.given import PretrainedModel, score_pretrained
from modelyard.models.store import ModelStore
from modelyard.operators.validation import is_valid, validate
from modelyard.plans.brakes.events import (
    DRIVER_TYPES,
    INPUT_RULES,
    class_probability_columns,
)
from modelyard.plans.brakes.forests import classify_events
from modelyard.plans.scoring_calls import get_distinct_model_calls
from modelyard.serving.responses import RESPONSE_SCHEMA, score_calls, format_responses
from modelyard.sources.tables import SCHEMAS
from modelyard.streaming.keyed_table import KeyedTable
from modelyard.streaming.runner import StreamOutput
from modelyard.streaming.tallies import class_counts

_SCORED_SCHEMA = "event_id bigint, vin string, p_aggressive double, p_distracted double, p_quality double, predicted string"
_VEHICLE_SCHEMA = "vin string, aggressive_events bigint, distracted_events bigint, quality_events bigint, last_class string"


def start_event_scoring(
    events: DataFrame, model: PretrainedModel, output: StreamOutput
) -> list[StreamingQuery]:
    """Validate and score events, deduplicating each sink by ``event_id``.

    Valid events go to 'scored' with their predicted class; the rest go to 'invalid' with their inputs and failures.
    """
    validated_df = validate(events, INPUT_RULES)
    scored_df = score_pretrained(validated_df.filter("is_valid"), [model])
    predictions = scored_df.select(
        "event_id", "vin", *class_probability_columns(), "predicted"
    )
    invalid_df = validated_df.filter("NOT is_valid").drop("is_valid")
    return [
        output.append(predictions.dropDuplicates(["event_id"]), "scored"),
        output.append(invalid_df.dropDuplicates(["event_id"]), "invalid"),
    ]


def scored_events(spark: SparkSession, output: StreamOutput) -> DataFrame:
    """Read the classified events from the 'scored' sink."""
    return spark.read.schema(_SCORED_SCHEMA).parquet(output.path("scored"))


def read_invalid_events(spark: SparkSession, output: StreamOutput) -> DataFrame:
    """Read the events that failed validation."""
    schema = f"{SCHEMAS['brake_incoming']}, failed_inputs array<string>"
    return spark.read.schema(schema).parquet(output.path("invalid"))


def read_processed_events(spark: SparkSession, output: StreamOutput) -> DataFrame:
    """Union the scored and invalid events. Probabilities and predictions are null for invalid events."""
    scored_df = scored_events(spark, output)
    valid_df = scored_df.selectExpr(
        "event_id", "vin", "true AS is_valid", *scored_df.columns[2:]
    )
    invalid_df = read_invalid_events(spark, output).selectExpr(
        "event_id", "vin", "false AS is_valid"
    )
    return valid_df.unionByName(invalid_df, allowMissingColumns=True)


def start_forest_scoring(
    events: DataFrame, store: ModelStore, version: int | None, output: StreamOutput
) -> list[StreamingQuery]:
    """Classify valid events with a stored random forest and append them to 'scored'. The query is stateless."""
    return [
        output.append(
            classify_events(events, store, version).filter("is_valid").drop("is_valid"),
            "scored",
        )
    ]


def start_vehicle_counts(
    events: DataFrame, model: PretrainedModel, output: StreamOutput
) -> list[StreamingQuery]:
    """Upsert each vehicle's running event counts per predicted class, along with its latest class."""
    scored_df = score_pretrained(
        events.filter(is_valid(INPUT_RULES)).filter("vin IS NOT NULL"), [model]
    )
    deduplicated_df = scored_df.select(
        "event_id", "event_time", "vin", "predicted"
    ).dropDuplicates(["event_id"])
    counts = class_counts(
        deduplicated_df, "vin", DRIVER_TYPES, recency=["event_time", "event_id"]
    )
    return [output.update(counts, "vehicles", vehicle_table(output).upsert)]


def vehicle_table(output: StreamOutput) -> KeyedTable:
    """Return the vehicle table maintained by :func:`start_vehicle_counts`."""
    return KeyedTable(output.path("vehicles"), "vin", _VEHICLE_SCHEMA)


def start_tumor_responses(
    calls: DataFrame, versions: Sequence[PretrainedModel], output: StreamOutput
) -> list[StreamingQuery]:
    """Write one JSON response per tumour model call. Bad requests get an error response without failing the query."""
    scored_calls = score_calls(get_distinct_model_calls(calls, "tumor_logit"), versions)
    return [output.append(format_responses(scored_calls), "responses", "json")]


def read_tumor_responses(spark: SparkSession, output: StreamOutput) -> DataFrame:
    """Read each response's ``status`` and its per-record malignancy probabilities and predictions."""
    malignant_pos = F.array_position("classes", "M").cast("int")
    p_malignant = F.transform(
        "probabilities",
        lambda probs: round_probability(F.element_at(probs, malignant_pos)),
    )
    responses = spark.read.json(output.path("responses"), RESPONSE_SCHEMA)
    status = F.coalesce("error", F.lit("ok")).alias("status")
    return responses.select(
        "call_id", status, p_malignant.alias("p_malignant"), "predictions"
    )
