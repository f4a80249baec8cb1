"""Small test cases with hand-computed expected results. All rows, requests and responses are synthetic."""

from __future__ import annotations

import json
import math

import pytest
from pyspark.sql import functions as F

from modelyard.evaluation.agreement import summarize_folds
from modelyard.evaluation.lift import lift_table
from modelyard.features.preparation import fit_automatic
from modelyard.features.signature import Signature
from modelyard.models.given import PretrainedModel
from modelyard.models.linear import fit_linear
from modelyard.operators import bounded
from modelyard.operators.bounded import (
    collect_bounded,
    materialize_if_small,
    create_local_dataframe,
)
from modelyard.operators.profiling import describe, profile, quartile_summary
from modelyard.operators.ranking import sort_and_number
from modelyard.operators.summaries import stacked_totals, aggregate_grouping_sets
from modelyard.plans.brakes.events import DRIVER_TYPES, load_pretrained_driver_models
from modelyard.plans.brakes.grading import roc_area_approx
from modelyard.plans.brakes.reports import brake_overlay_cells
from modelyard.plans.tumors.grading import fold_accuracy_and_kappa
from modelyard.plans.tumors.reports import tumor_quartile_summary
from modelyard.plans.tumors.samples import load_pretrained_tumor_models
from modelyard.serving.files import check_files
from modelyard.serving.requests import count_signature_violations
from modelyard.serving.responses import decode_replies
from modelyard.session import temporary_settings
from modelyard.sources.tables import TUMOR_FEATURES, SCHEMAS
from modelyard.sources.uploads import Uploads
from tests.support import assert_same_rows, write_tables

SIGNATURE = Signature({"the_size": "double", "shade": "string"})


@pytest.fixture(scope="module")
def readings(spark):
    rows = [
        ("b", "u", 1),
        ("b", "v", 2),
        ("a", "u", 4),
        ("a", None, 9),
        (None, "u", math.nan),
        ("a", "u", None),
    ]
    return create_local_dataframe(spark, rows, "kind string, road string, x double")


@pytest.fixture(scope="module")
def uploads(spark):
    files = {
        1: ["id,the size,shade,y", "1,2,red,", "2,2.5,NA,", "3,4"],
        2: ["shade,note", "7,x"],
    }
    rows = [
        (file_id, line_no, text)
        for file_id, lines in files.items()
        for line_no, text in enumerate(lines, 1)
    ]
    return Uploads.from_lines(
        create_local_dataframe(spark, rows, SCHEMAS["tumor_csv_lines"])
    )


def test_profile(readings):
    expected = [
        (1, "kind", "string", 6, 3, 1),
        (2, "road", "string", 6, 3, 1),
        (3, "x", "double", 6, 3, 1),
    ]
    assert_same_rows(profile(readings), expected)


def test_describe(readings):
    x_stats = ("x", 4, 4.0, math.sqrt((9 + 4 + 0 + 25) / 3), 1.0, 9.0, None, None)
    assert_same_rows(
        describe(readings.drop("road")),
        [("kind", 5, None, None, None, None, "a", "b"), x_stats],
    )


def test_quartiles_interpolate(readings):
    assert_same_rows(
        quartile_summary(readings, ["x"]), [("x", 2, 1.0, 1.75, 3.0, 4.0, 5.25, 9.0)]
    )


def test_stacked_totals_order_null_segment_last(readings):
    stacked_df = stacked_totals(
        readings.dropna(subset="kind"), "kind", "road", "x", "total"
    )
    expected = [
        ("a", "u", 4, 0, 4),
        ("a", None, 9, 4, 13),
        ("b", "u", 1, 0, 1),
        ("b", "v", 2, 1, 3),
    ]
    assert stacked_df.orderBy("kind", "segment_end").collect() == expected


def test_grouping_sets_distinguish_null_keys_from_subtotals(readings):
    levels = {"coarse": ["kind"], "fine": ["kind", "road"]}
    summary_df = aggregate_grouping_sets(
        readings.filter("kind = 'a'"),
        levels,
        F.count("*").alias("n"),
        F.sum("x").alias("total"),
    )
    assert_same_rows(
        summary_df,
        [
            ("coarse", "a", None, 3, 13.0),
            ("fine", "a", None, 1, 9.0),
            ("fine", "a", "u", 2, 4.0),
        ],
    )


def test_fold_summary(spark):
    # Fold 1 has accuracy 3/4 and chance agreement 1/2. Fold 2 is perfect. Fold 3 has one class, so kappa is undefined.
    rows = [
        (fold, *pair)
        for fold, pairs in enumerate(["MM MB BB BB", "MM BB", "BB"], 1)
        for pair in pairs.split()
    ]
    summary_df = summarize_folds(
        create_local_dataframe(spark, rows, "fold int, y string, predicted string"),
        "y",
        "fold",
    )
    assert_same_rows(
        summary_df, [(3, 11 / 12, math.sqrt(1 / 48), 0.75, math.sqrt(1 / 8))]
    )


def test_lift_breaks_ties_by_key(spark):
    rows = [(1, True, 0.9), (3, False, 0.5), (2, True, 0.5), (4, True, 0.1)]
    scored_df = create_local_dataframe(spark, rows, "id int, y boolean, p double")
    lift_df = lift_table(scored_df, F.col("y"), F.col("p"), "id", buckets=2)
    assert_same_rows(
        lift_df, [(1, 2, 2, 2, 0.5, 0.7, 4 / 3), (2, 1, 4, 3, 0.1, 0.3, 1.0)]
    )


def test_regression_diagnostics(spark):
    # The fit y = 2x + 1 has test residuals -1, 0 and 4. The test labels have mean 6 and total sum of squares 42.
    model = fit_linear(
        create_local_dataframe(spark, [(0, 1), (1, 3), (2, 5)], "x double, y double"),
        "y",
        ["x"],
    )
    test_df = create_local_dataframe(
        spark,
        [("new", 1, 2), ("new", 2, 5), ("new", 3, 11)],
        "part string, x double, y double",
    )
    residual_quantiles = (-1.0, -0.5, 0.0, 2.0, 4.0)
    assert_same_rows(
        model.diagnostics(test_df, ["part"]),
        [("new", 3, math.sqrt(17 / 3), 25 / 42, *residual_quantiles)],
    )


def test_adjusted_propensity(spark):
    layers = {
        "adjust_hidden": {"a1": {"p": 4, "bias": -1}},
        "adjust_output": {"adjusted": {"a1": 0.5, "bias": 0.25}},
    }
    adjusted_model, base_model = (
        PretrainedModel("net", 1, SIGNATURE, ["B", "M"], weights)
        for weights in (layers, {})
    )
    probabilities_df = create_local_dataframe(
        spark, [(0.25,), (0.5,), (None,)], "chance double"
    )
    actual_df = probabilities_df.select(
        adjusted_model.adjusted("chance"), base_model.adjusted("chance")
    )
    assert_same_rows(
        actual_df, [(0.25, None), (0.25 + math.tanh(1) / 2, None), (None, None)]
    )


def test_column_types(uploads):
    file1_columns = [(1, "id", "integer", 2, 0), (2, "the size", "double", 2, 0)]
    file1_columns += [(3, "shade", "string", 1, 1), (4, "y", "string", 0, 2)]
    file2_columns = [(2, 1, "shade", "integer", 1, 0), (2, 2, "note", "string", 1, 0)]
    assert_same_rows(
        uploads.column_types(), [*((1, *row) for row in file1_columns), *file2_columns]
    )


def test_validates_files_against_signature(uploads):
    expected = [(1, [], 0, True, 2, 1), (2, ["the_size"], 1, False, 1, 0)]
    assert_same_rows(check_files(uploads, SIGNATURE, "id", "y"), expected)


def test_counts_signature_violations_in_requests(spark):
    bodies = [
        '[{"the_size": "1", "shade": null}, {"the_size": "x", "hue": 1, "hue": 2, "the_size": 1}]',
        "[{",
        None,
    ]
    rows = [*(("m", body) for body in bodies), ("other", "[{}]")]
    calls_df = create_local_dataframe(
        spark, rows, "model_name string, request_body string"
    )
    expected = [
        ("m", "the_size", "wrong_type", 1),
        ("m", "shade", "missing", 2),
        ("m", "hue", "unknown", 1),
    ]
    assert_same_rows(count_signature_violations(calls_df, {"m": SIGNATURE}), expected)


def test_decode_replies(spark):
    payload = {
        "classes": ["N", "Y"],
        "probabilities": [[0.25, 0.75]],
        "predictions": ["Y"],
    }
    bodies = [
        json.dumps({"result": json.dumps(result)})
        for result in (payload, payload | {"predictions": ["Y", "N"]})
    ]
    duplicate_key_body = bodies[0].replace("{", '{"result": 0, ', 1)
    calls_df = create_local_dataframe(
        spark,
        enumerate([duplicate_key_body, bodies[1], None]),
        "call_id int, reply_body string",
    )
    error_rows = [
        (1, 0, 0, "bad_reply", None, None, None),
        (2, 0, 0, "no_reply", None, None, None),
    ]
    decoded_rows = [(0, 1, 1, "ok", "N", 0.25, "Y"), (0, 1, 2, "ok", "Y", 0.75, "Y")]
    assert_same_rows(decode_replies(calls_df), decoded_rows + error_rows)


@pytest.mark.parametrize(
    ("levels", "nulls", "features"), [(99, 1, 101), (100, 0, 101), (100, 1, 1)]
)
def test_null_category_counts_towards_cardinality_limit(spark, levels, nulls, features):
    df = spark.range(levels + nulls).selectExpr(
        "id AS x", f"if(id < {levels}, string(id), NULL) AS vin", "'a' AS y"
    )
    assert len(fit_automatic(df, "y", []).names) == features


def test_reports_return_zero_count_rows_for_empty_input(spark, empty_data):
    assert_same_rows(
        tumor_quartile_summary(spark, empty_data),
        [(name, 0, *[None] * 6) for name in TUMOR_FEATURES],
    )
    tumor_models = load_pretrained_tumor_models(spark, empty_data)
    driver_models = load_pretrained_driver_models(spark, empty_data)
    assert tumor_models and driver_models
    expected = [(model.version, 0, *[None] * 4) for model in tumor_models]
    assert_same_rows(fold_accuracy_and_kappa(spark, empty_data), expected)
    expected = [
        (model.version, name, 0, 0, None)
        for model in driver_models
        for name in DRIVER_TYPES
    ]
    assert_same_rows(roc_area_approx(spark, empty_data), expected)


def test_overlay_deduplicates_incoming_events(spark, tmp_path):
    short_stop, long_stop = (
        {"brake_distance_ft": distance, "braking_score": 100}
        for distance in (10.0, 50.0)
    )
    history = [
        {"event_id": event_id, "driver_type": "quality", **short_stop}
        for event_id in (1, 2)
    ]
    incoming = [{"event_id": event_id, **long_stop} for event_id in (1, 1, 1, 2)]
    cells_df = brake_overlay_cells(
        spark, write_tables(tmp_path, brake_history=history, brake_incoming=incoming)
    )
    assert_same_rows(
        cells_df.select("origin", "event_count"), [("history", 2), ("new", 2)]
    )


def test_row_numbers_are_consecutive_across_partitions_and_batches(spark):
    player_expr = "if(id % 3 > 0, 5, nullif(id % 10, 0)) AS player"
    df = spark.range(0, 900, numPartitions=6).selectExpr(player_expr, "id % 2 AS year")
    settings = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
    }
    with temporary_settings(spark, settings):
        actual = sort_and_number(df, ["player"], [F.col("year")], "n").collect()
    sorted_rows = df.orderBy("player", "year").collect()
    players = [row.player for row in sorted_rows]
    assert actual == [
        (*row, index + 1 - players.index(row.player))
        for index, row in enumerate(sorted_rows)
    ]


def test_large_values_are_collected_only_within_total_byte_limit(spark, monkeypatch):
    monkeypatch.setattr(bounded, "_SMALL_BYTES", 10**6)
    small_df, large_df = (
        spark.range(count).selectExpr("id", "struct(id)", "repeat('x', 100000)")
        for count in (3, 30)
    )
    assert (
        collect_bounded(small_df, "texts")
        == materialize_if_small(small_df).collect()
        == small_df.collect()
    )
    assert {
        row[1] for row in bounded._limit_rows_and_bytes(large_df, 100).collect()
    } == {None}
    assert materialize_if_small(large_df) is None
    with pytest.raises(ValueError, match="bytes"):
        collect_bounded(large_df, "texts")
