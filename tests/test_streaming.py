"""Tests that streaming output matches batch output after a crash before commit and a restart."""

from __future__ import annotations

from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from modelyard.models.given import get_latest_model, score_pretrained
from modelyard.models.store import ModelStore
from modelyard.operators.bounded import create_local_dataframe
from modelyard.operators.validation import validate
from modelyard.plans import streams
from modelyard.plans.brakes.events import (
    DRIVER_TYPES,
    INPUT_RULES,
    class_probability_columns,
    load_pretrained_driver_models,
    load_new_events,
)
from modelyard.plans.brakes.forests import classify_events, save_driver_forest
from modelyard.plans.scoring_calls import get_distinct_model_calls
from modelyard.plans.tumors.samples import load_pretrained_tumor_models
from modelyard.serving.responses import score_calls
from modelyard.sources.tables import SCHEMAS, read_table, table_path
from modelyard.streaming.keyed_table import KeyedTable
from modelyard.streaming.runner import StreamOutput, await_queries, read_parquet_stream
from tests.support import assert_same_rows


def run_with_restart(spark, data_dir, table, base_dir, start_queries, *args):
    """Stream the table as two files, one per run, with duplicates in both.

    The first run's commit is deleted before the restart to simulate a crash.
    """
    rows = pq.read_table(table_path(data_dir, table))
    source = base_dir / "in"
    output = StreamOutput(f"{base_dir}/out")
    source.mkdir()
    for index, chunk in enumerate([rows[: len(rows) // 2], rows[len(rows) // 2 :]]):
        for commit_file in Path(output.folder).glob("progress/*/commits/*0*"):
            commit_file.unlink()
        pq.write_table(chunk, source / f"{index}.parquet")
        await_queries(
            *start_queries(
                read_parquet_stream(spark, str(source), SCHEMAS[table]), *args, output
            )
        )
    return output


def test_routes_each_event_exactly_once_to_scored_or_invalid_table(
    spark, awkward_data, tmp_path
):
    model = get_latest_model(load_pretrained_driver_models(spark, awkward_data))
    output = run_with_restart(
        spark,
        awkward_data,
        "brake_incoming",
        tmp_path,
        streams.start_event_scoring,
        model,
    )
    events = validate(load_new_events(spark, awkward_data), INPUT_RULES)
    scored = score_pretrained(events.filter("is_valid"), [model])
    assert_same_rows(
        streams.scored_events(spark, output),
        scored.select("event_id", "vin", *class_probability_columns(), "predicted"),
    )
    assert_same_rows(
        streams.read_invalid_events(spark, output),
        events.filter("NOT is_valid").drop("is_valid"),
    )
    assert streams.read_processed_events(spark, output).count() == events.count()


def test_streaming_forest_scores_match_batch_scores(spark, awkward_data, tmp_path):
    store = ModelStore(spark)
    save_driver_forest(spark, awkward_data, store)
    output = run_with_restart(
        spark,
        awkward_data,
        "brake_incoming",
        tmp_path,
        streams.start_forest_scoring,
        store,
        1,
    )
    batch_df = classify_events(read_table(spark, awkward_data, "brake_incoming"), store)
    assert_same_rows(
        streams.scored_events(spark, output),
        batch_df.filter("is_valid").drop("is_valid"),
    )


def test_vehicle_counts_recover_after_restart(spark, awkward_data, tmp_path):
    model = get_latest_model(load_pretrained_driver_models(spark, awkward_data))
    output = run_with_restart(
        spark,
        awkward_data,
        "brake_incoming",
        tmp_path,
        streams.start_vehicle_counts,
        model,
    )
    events = validate(load_new_events(spark, awkward_data), INPUT_RULES).filter(
        "is_valid AND vin IS NOT NULL"
    )
    predictions_by_vin = {}
    for event in (
        score_pretrained(events, [model]).orderBy("event_time", "event_id").collect()
    ):
        predictions_by_vin.setdefault(event.vin, []).append(event.predicted)
    expected = [
        (vin, *map(labels.count, DRIVER_TYPES), labels[-1])
        for vin, labels in predictions_by_vin.items()
    ]
    assert_same_rows(streams.vehicle_table(output).read(spark), expected)


def test_emits_exactly_one_response_per_call(spark, awkward_data, tmp_path):
    models = load_pretrained_tumor_models(spark, awkward_data)
    output = run_with_restart(
        spark,
        awkward_data,
        "scoring_calls",
        tmp_path,
        streams.start_tumor_responses,
        models,
    )
    batch_df = score_calls(
        get_distinct_model_calls(
            read_table(spark, awkward_data, "scoring_calls"), "tumor_logit"
        ),
        models,
    )
    predictions = F.when(F.col("status") == "ok", F.col("answers"))
    probabilities = F.transform(
        predictions, lambda prediction: F.round(prediction["probabilities"][1], 6)
    )
    responses = streams.read_tumor_responses(spark, output).collect()
    assert_same_rows(
        responses,
        batch_df.select("call_id", "status", probabilities, predictions["predicted"]),
    )
    assert {row.status for row in responses} == {
        "ok",
        "unknown_model",
        "bad_request",
        "bad_record",
    }


def test_upserts_are_idempotent_and_compacted_into_snapshots(spark, tmp_path):
    table = KeyedTable(
        str(tmp_path), "key", "key string, value int", changes_per_snapshot=2
    )
    assert table.read(spark).isEmpty()
    batches = [
        (0, [("a", 1), ("b", 1)]),
        (1, [("a", 2)]),
        (1, [("a", 99)]),
        (2, [("c", None)]),
        (3, [("b", 4)]),
    ]
    for batch_id, rows in batches:
        table.upsert(create_local_dataframe(spark, rows, table.schema), batch_id)
    assert_same_rows(table.read(spark), [("a", 2), ("b", 4), ("c", None)])
    assert {Path(path).parent.name for path in table.read(spark).inputFiles()} == {
        "000000000002-snapshot",
        "000000000003-changes",
    }
