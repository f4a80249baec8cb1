"""Tests for model persistence and for scoring files and requests with saved models."""

from __future__ import annotations

import json
import math

import pytest
from pyspark.sql import functions as F

from modelyard.cli import main
from modelyard.features.signature import SignatureError
from modelyard.models.boosting import RegularizedBoosting
from modelyard.models.classifier import train_automatically
from modelyard.models.learners import GradientBoosting, NeuralNetwork, RandomForest
from modelyard.models.lifecycle import (
    evaluate_saved_model,
    reevaluate_store,
    release_model,
    build_score_curve,
)
from modelyard.models.store import ModelStore
from modelyard.plans.brakes.inputs import brake_request_encoding
from modelyard.plans.scoring_calls import driver_request_scoring
from modelyard.serving.files import evaluate_files, score_files
from modelyard.sources.tables import BRAKE_INPUTS
from tests.support import read_csv_records, run_sql


@pytest.fixture(scope="module")
def samples(spark):
    label_expr = "if(id >= 25, 'big', 'small') AS y"
    return spark.range(60).selectExpr(
        "id", "double(id) AS the_size", "string(id % 3) AS shade", label_expr
    )


@pytest.fixture(scope="module")
def model(samples):
    return train_automatically(
        samples, "y", ["id"], RegularizedBoosting(rounds=2, depth=1, step=1)
    )


@pytest.fixture
def store(spark, tmp_path, model):
    store = ModelStore(spark, f"{tmp_path}/store")
    store.save("sizes", model)
    return store


@pytest.mark.parametrize(
    "learner",
    [
        RandomForest(3),
        GradientBoosting(2),
        NeuralNetwork(iterations=10),
        RegularizedBoosting(2),
    ],
    ids=str,
)
def test_save_and_load_preserves_predictions(spark, samples, learner):
    fitted = train_automatically(samples, "y", ["id"], learner)
    store = ModelStore(spark)
    reloaded = store.save("sizes", fitted).load()
    reordered_df = samples.select("shade", "the_size", "id")
    results = [
        m.score(reordered_df).select("id", "probabilities", "predicted").collect()
        for m in (fitted, reloaded)
    ]
    assert results[0] == results[1]
    assert reloaded.algorithm["name"] == type(learner).__name__


def test_store_increments_versions_and_ignores_incomplete_ones(store, model, tmp_path):
    (tmp_path / "store/sizes/versions/2").mkdir()
    assert store.find("sizes").version == 1
    assert store.save("sizes", model).version == 3
    assert store.versions("sizes") == [1, 3]
    entry = store.entry("sizes")
    assert (entry["latest_version"], entry["label"]) == (3, "y")
    assert entry["inputs"] == {"the_size": "double", "shade": "string"}
    with pytest.raises(LookupError, match="no version 2 of model 'sizes'"):
        store.load("sizes", 2)
    with pytest.raises(ValueError, match="cannot be the name"):
        store.save("../outside", model)


def test_missing_input_column_raises_signature_error(store, samples):
    with pytest.raises(SignatureError, match="shade is missing"):
        store.load("sizes").score(samples.drop("shade"))


def test_evaluate_saved_model_returns_metrics_and_grade(store, samples):
    record = evaluate_saved_model(
        store, "sizes", None, samples, positive="small"
    ).first()
    assert (
        record.model_version,
        record.row_count,
        record.area_under_roc,
        record.performance,
    ) == (1, 60, 1, "good")
    single_class = evaluate_saved_model(
        store, "sizes", 1, samples.filter("y = 'big'"), positive="small"
    ).first()
    assert (
        single_class.accuracy,
        single_class.area_under_roc,
        single_class.performance,
    ) == (1, None, None)


@pytest.fixture
def files(tmp_path):
    input_dir = tmp_path / "files"
    input_dir.mkdir()
    (input_dir / "labelled.csv").write_text(
        "y,shade,the size,id\nbig,0,50,a\nsmall,new,3,b\nsmall,1,40,c\n?,1,40,d\n"
    )
    (input_dir / "unlabelled.csv").write_text("id,the_size,shade\ne,junk,1\n")
    (input_dir / "misfit.csv").write_text("id,shade\nf,1\n")
    return str(input_dir)


def test_score_command_applies_env_overrides_and_overwrites_target(
    spark, store, files, tmp_path, caplog
):
    command = [
        "score",
        "--store",
        store.root,
        "--model",
        "sizes",
        "--source",
        files,
        "--target",
        f"{tmp_path}/unused",
    ]
    for _ in range(2):
        assert (
            main(
                command,
                {"MODELYARD_TARGET": f"{tmp_path}/scored", "MODELYARD_VERSION": "1"},
            )
            == 0
        )
    scored = sorted(
        read_csv_records(tmp_path / "scored"), key=lambda record: record["id"]
    )
    assert list(scored[0]) == [
        "y",
        "shade",
        "the size",
        "id",
        "p_big",
        "p_small",
        "predicted",
    ]
    assert list(scored[4]) == [
        "id",
        "the_size",
        "shade",
        "p_big",
        "p_small",
        "predicted",
    ]
    assert [record["predicted"] for record in scored] == [
        "big",
        "small",
        "big",
        "big",
        "big",
    ]
    (rejected,) = spark.read.parquet(f"{tmp_path}/scored-refused").collect()
    assert (
        rejected.file_id.endswith("misfit.csv") and rejected.reason == "lacks the_size"
    )
    assert "refused 1 file(s)" in caplog.text
    assert not (tmp_path / "unused").exists()


def test_score_files_handles_spaces_and_dots_in_column_names(
    spark, samples, store, tmp_path
):
    renamed_df = samples.toDF("id", "the size", "the.shade", "the class")
    store.save(
        "odd names",
        train_automatically(renamed_df, "the class", ["id"], RandomForest(3)),
    )
    (tmp_path / "new.csv").write_text("id,the_size,the.shade\na,55,1\n")
    scored_df = score_files(
        store, "odd names", None, f"{tmp_path}/new.csv", f"{tmp_path}/scored"
    ).table
    assert scored_df.first().predicted == "big"
    (record,) = read_csv_records(tmp_path / "scored")
    assert (
        record.items()
        >= {"the_size": "55", "the.shade": "1", "predicted": "big"}.items()
    )


def test_score_files_preserves_source_columns(store, tmp_path):
    (tmp_path / "new.csv").write_text(
        'id,lab note,the_size,shade\r\nlab\\7,"said ""é"", twice",5.50e1,NA\r\n'
    )
    score_files(store, "sizes", None, f"{tmp_path}/new.csv", f"{tmp_path}/scored")
    (record,) = read_csv_records(tmp_path / "scored")
    assert list(record.values())[:4] == ["lab\\7", 'said "é", twice', "5.50e1", "NA"]
    assert float(record["p_big"]) + float(record["p_small"]) == pytest.approx(1)


def test_score_curve_preserves_ranking_of_extreme_probabilities(spark, model):
    rows = [
        ("big" if step > 2 else "small", [step * 1e-9, 1 - step * 1e-9])
        for step in (1, 2, 3, 4)
    ]
    scored_df = spark.createDataFrame(rows, "y string, probabilities array<double>")
    assert (
        build_score_curve(model, scored_df, "big").summary().first().area_under_roc == 1
    )


def test_evaluation_does_not_checkpoint_input_data(spark, store, files, monkeypatch):
    df_class = type(spark.range(1))
    checkpointed_columns = []
    checkpoint = df_class.checkpoint
    monkeypatch.setattr(
        df_class,
        "checkpoint",
        lambda df: checkpointed_columns.extend(df.columns) or checkpoint(df),
    )
    assert evaluate_files(store, "sizes", None, files, "big").first().row_count == 3
    assert not {"line_text", "fields", "the_size"} & set(checkpointed_columns)


def test_reevaluate_store_uses_saved_test_rows(store, samples, model):
    # IDs 20 to 29 form the test split, and ID 20 is mislabelled.
    split_df = samples.withColumn("split", F.expr("if(id DIV 10 = 2, 'test', 'train')"))
    release_model(
        store,
        "sizes",
        model,
        split_df.withColumn("y", F.expr("if(id = 20, 'big', y)")),
        ["id"],
    )
    release_model(store, "untested", model, split_df.filter("split = 'train'"), ["id"])
    label_pairs = [
        ("big", "big"),
        ("big", "small"),
        ("small", "big"),
        ("small", "small"),
    ]
    expected = [
        ("sizes", 2, *pair, count, 0.9, 0.9)
        for pair, count in zip(label_pairs, (5, 1, 0, 4), strict=True)
    ]
    expected += [("untested", 1, *pair, 0, None, None) for pair in label_pairs]
    assert sorted(reevaluate_store(store).collect()) == expected
    reevaluate_store(store)
    assert store.evaluations.read().filter("started_at IS NOT NULL").count() == 4


def test_evaluate_command_appends_graded_record(store, files, capsys):
    command = [
        "evaluate",
        "--store",
        store.root,
        "--model",
        "sizes",
        "--dataset",
        files,
        "--positive",
        "big",
    ]
    assert [
        main([*command, *extra], {})
        for extra in ([], ["--mid", "0.8"], ["--version", "9"])
    ] == [0, 0, 1]
    stdout_records = [json.loads(line) for line in capsys.readouterr().out.splitlines()]
    assert [(row["row_count"], row["area_under_roc"]) for row in stdout_records] == [
        (3, 0.75)
    ] * 2
    assert [
        row.performance
        for row in store.evaluations.read().orderBy("started_at").collect()
    ] == ["good", "fair"]


def test_jobs_can_be_listed_and_run_by_name(spark, small_data, tmp_path, capsys):
    assert main(["list"]) == 0 and "aircraft_delay_summary" in capsys.readouterr().out
    assert (
        main(
            [
                "run",
                "powerful_cars_flagged",
                "--data",
                small_data,
                "--output",
                f"{tmp_path}/cars",
            ]
        )
        == 0
    )
    assert "cyl8" in spark.read.parquet(f"{tmp_path}/cars").columns
    assert main(["run", "no_such_job", "--data", small_data]) == 1


def test_request_encoding_round_trips_event_values(spark, awkward_data):
    events = {
        event["event_id"]: event
        for event in run_sql(awkward_data, "FROM brake_incoming").to_pylist()
    }
    encoded = brake_request_encoding(spark, awkward_data).collect()
    assert sorted(row.event_id for row in encoded) == sorted(events)
    for event_id, field_count, body in encoded:
        values = {
            name: events[event_id][name]
            for name in BRAKE_INPUTS
            if events[event_id][name] is not None
        }
        record = {
            name: value
            for name, value in values.items()
            if isinstance(value, str) or math.isfinite(value)
        }
        assert (json.loads(body), field_count) == (
            {"args": {"input_json": [record]}},
            len(record),
        )


def test_writes_one_json_response_per_call(spark, awkward_data, tmp_path):
    records = (
        driver_request_scoring(spark, awkward_data, f"{tmp_path}/out")
        .orderBy("record_no")
        .collect()
    )
    responses = [
        json.loads(line)
        for path in tmp_path.glob("out/part-*")
        for line in path.read_text().splitlines()
    ]
    assert sorted(response["call_id"] for response in responses) == sorted(
        {row.call_id for row in records}
    )
    for response in responses:
        call_records = [row for row in records if row.call_id == response["call_id"]]
        if failures := {row.status for row in call_records} - {"ok"}:
            assert (
                response.keys() == {"call_id", "error"}
                and {response["error"]} == failures
            )
        else:
            assert response["classes"] == ["aggressive", "distracted", "quality"]
            assert response["probabilities"] == [list(row[3:6]) for row in call_records]
            assert response["predictions"] == [row.predicted for row in call_records]
