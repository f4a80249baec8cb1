"""Tests for training jobs: output rows, holdout metrics and artifacts saved to the model store."""

from __future__ import annotations

import json
import math
from dataclasses import replace
from threading import Barrier

import numpy as np
import pandas as pd
import pytest

from modelyard.models.store import ModelStore
from modelyard.operators.splits import part
from modelyard.plans import stored_models
from modelyard.plans.brakes import forests as brakes
from modelyard.plans.brakes.events import (
    DRIVER_TYPES,
    load_labelled_events,
    load_new_events,
)
from modelyard.plans.patients import forests as patients
from modelyard.plans.sql_parts import LABELLED_TUMORS, REQUESTS_CTE
from modelyard.plans.tumors import boosting, training
from modelyard.plans.tumors.samples import load_valid_tumors
from modelyard.plans.uploads import models as uploads
from modelyard.plans.uploads.cleaning import TUMOR_CSV_INGEST_SQL
from modelyard.plans.uploads.inspection import UPLOAD_SIGNATURE_CHECK_SQL
from modelyard.serving.responses import RESPONSE_SCHEMA
from modelyard.sources.csv_files import read_csv
from modelyard.sources.tables import TUMOR_FEATURES
from tests.support import read_csv_records, compute_roc_auc, run_sql, write_tables

DIAGNOSED_TUMORS = "(FROM tumors WHERE diagnosis IN ('B', 'M'))"
CLASS_COLUMNS = [f"p_{name}" for name in DRIVER_TYPES]


@pytest.fixture
def store(spark, tmp_path):
    return ModelStore(spark, f"{tmp_path}/store")


def get_request_records(data_dir, predictions):
    """Return the input record from the request body for each prediction."""
    calls = run_sql(
        data_dir, "SELECT call_id, request_body FROM scoring_calls"
    ).to_pydict()
    bodies_by_call_id = dict(zip(*calls.values(), strict=True))
    records = []
    for prediction in predictions.itertuples():
        body = json.loads(bodies_by_call_id[prediction.call_id])
        records.append(
            (body if isinstance(body, list) else body["args"]["input_json"])[
                prediction.record_no - 1
            ]
        )
    return pd.DataFrame(records, predictions.index)


def assert_predicts_argmax_class(events):
    assert events[CLASS_COLUMNS].sum(axis=1).to_numpy() == pytest.approx(1)
    assert (events[CLASS_COLUMNS].idxmax(axis=1) == "p_" + events.predicted).all()


@pytest.mark.parametrize(
    ("job", "name", "used"),
    [
        (training.tumor_forest_training, "tumor_forest", LABELLED_TUMORS),
        (training.tumor_network_fit, "tumor_network", LABELLED_TUMORS),
        (training.tumor_auto_boosted_training, "tumor_auto_boosted", DIAGNOSED_TUMORS),
        (training.tumor_auto_forest_training, "tumor_auto_forest", DIAGNOSED_TUMORS),
        (boosting.tumor_pca_boosting, "tumor", LABELLED_TUMORS),
        (
            boosting.tumor_early_stopped_boosting,
            "tumor_stopped_boosting",
            LABELLED_TUMORS,
        ),
    ],
    ids=[
        "forest",
        "network",
        "auto_boosted",
        "auto_forest",
        "pca_boosting",
        "early_stopped",
    ],
)
def test_tumor_classifiers_meet_auc_threshold_and_save_reports(
    spark, medium_data, store, job, name, used
):
    scored = job(spark, medium_data, store.root).toPandas()
    test_df = scored[scored.split == "test"]
    assert (
        sorted(scored.id)
        == run_sql(medium_data, f"SELECT id FROM {used} ORDER BY id")["id"].to_pylist()
    )
    assert scored.p_malignant.between(0, 1).all()
    assert ((scored.p_malignant > 0.5) == (scored.predicted == "M")).all()
    auc = compute_roc_auc(test_df.diagnosis == "M", test_df.p_malignant)
    assert auc >= 0.9

    saved_model = store.find(name)
    assert list(store.entry(name)["inputs"]) == list(TUMOR_FEATURES)
    splits = saved_model.read_report("splits")
    assert {
        split: metrics["rows"] for split, metrics in splits.items()
    } == scored.split.value_counts().to_dict()
    assert splits["test"]["accuracy"] == pytest.approx(
        (test_df.diagnosis == test_df.predicted).mean()
    )
    if "auto" in name:
        assert saved_model.read_report("test_metrics")[
            "area_under_roc"
        ] == pytest.approx(auc, abs=1e-12)
        assert (
            saved_model.table("test_curves").count()
            == 2 * saved_model.table("test_thresholds").count() + 3
        )
    if name == "tumor_forest":
        assert {
            row.id
            for row in read_csv(spark, saved_model.table_path("holdout_csv")).collect()
        } == set(test_df.id)


def test_holdout_rows_do_not_leak_into_preprocessing_or_training(
    spark, awkward_data, tmp_path
):
    baseline_rows = (
        training.tumor_auto_forest_training(spark, awkward_data)
        .where("split = 'train'")
        .collect()
    )
    train_ids = {row.id for row in baseline_rows}
    perturbed_rows = [
        row if row["id"] in train_ids else row | dict.fromkeys(TUMOR_FEATURES, 1e6)
        for row in run_sql(awkward_data, "FROM tumors").to_pylist()
    ]
    rerun_df = training.tumor_auto_forest_training(
        spark, write_tables(tmp_path, tumors=perturbed_rows)
    )
    assert sorted(rerun_df.where("split = 'train'").collect()) == sorted(baseline_rows)


def test_boosting_errors_match_learning_curve(spark, small_data, store):
    scored = boosting.tumor_regularized_boosting(
        spark, small_data, store.root
    ).toPandas()
    curve = boosting.boosting_learning_curve(spark, small_data).collect()
    test_df = scored[scored.split == "test"]
    assert [row.round_no for row in curve] == list(range(1, 101))
    assert curve[0].test_rows == len(test_df) == math.ceil(35 * len(scored) / 100)
    for num_trees, probs in ((30, test_df.p_first_30), (100, test_df.p_all)):
        assert compute_roc_auc(test_df.diagnosis == "M", probs) >= 0.7
        assert curve[num_trees - 1].test_error == pytest.approx(
            ((probs > 0.5) != (test_df.diagnosis == "M")).mean()
        )
    assert curve[-1].train_error < curve[0].train_error and curve[-1].test_error <= 0.2
    assert store.find("tumor_boosting").read_report("splits")["test"][
        "error"
    ] == pytest.approx(curve[29].test_error)


def test_penalty_grid_search_refits_with_best_params(spark, small_data, store):
    rows = boosting.boosting_penalty_grid_search(
        spark, small_data, store.root
    ).collect()
    best = min(rows, key=lambda row: (-row.mean_accuracy, row.l1, row.l2))
    assert [(row.l1, row.l2) for row in rows] == [(0, 0), (0, 1), (1, 0), (1, 1)]
    for row in rows:
        assert len(row.fold_accuracies) == 5 and row.mean_accuracy == pytest.approx(
            np.mean(row.fold_accuracies)
        )
        assert row.mean_accuracy >= 0.8
        assert row.chosen == (row is best) == (row.test_accuracy is not None)
    saved_params = store.entry("tumor_tuned_boosting")["algorithm"]
    assert (saved_params["l1"], saved_params["l2"]) == (best.l1, best.l2)


def test_saved_models_are_evaluated_on_exported_holdout(spark, small_data, store):
    rows = training.saved_model_evaluation(spark, small_data, store.root).collect()
    holdout_sql = f"FROM {LABELLED_TUMORS} WHERE ('0x' || md5('6:' || id)[:8])::BIGINT / 2 ^ 32 >= 0.7"
    expected = (1, run_sql(small_data, holdout_sql).num_rows, "good")
    assert {
        row.model_name: (row.model_version, row.row_count, row.performance)
        for row in rows
    } == {
        "boosted": expected,
        "forest": expected,
    }
    assert store.evaluations.read().count() == 2


def test_batch_scoring_skips_uploads_with_missing_feature_columns(spark, small_data):
    scored = uploads.tumor_batch_scoring(spark, small_data).toPandas()
    valid_files_sql = f"SELECT file_id FROM ({UPLOAD_SIGNATURE_CHECK_SQL}) WHERE len(missing_inputs) = 0"
    records = run_sql(
        small_data,
        f"FROM ({TUMOR_CSV_INGEST_SQL}) WHERE file_id IN ({valid_files_sql})",
    ).to_pandas()
    joined = scored.merge(records, on=["file_id", "line_no"])
    assert (
        len(joined) == len(scored) == len(records)
        and joined.p_malignant.between(0, 1).all()
    )
    labelled = joined[joined.diagnosis.isin(["B", "M"])]
    assert (labelled.predicted == labelled.diagnosis).mean() >= 0.75


def test_trains_and_evaluates_model_from_uploads(spark, small_data, store):
    (result,) = uploads.tumor_uploads_to_graded_model(
        spark, small_data, store.root
    ).collect()
    records = (
        run_sql(small_data, TUMOR_CSV_INGEST_SQL)
        .to_pandas()
        .dropna(subset=TUMOR_FEATURES)
    )
    assert (
        result.used_rows
        == result.train_rows + result.test_rows
        == records.diagnosis.isin(["B", "M"]).sum()
    )
    scores = read_csv(
        spark, store.find("upload_forest").table_path("holdout_scores_csv")
    ).toPandas()
    assert len(scores) == result.test_rows
    assert result.area_under_roc == pytest.approx(
        compute_roc_auc(scores.diagnosis == "M", scores.p_M)
    )
    assert result.performance == store.evaluations.read().first().performance == "good"


def test_heart_forest_meets_holdout_auc_threshold(spark, small_data, store):
    scored = patients.heart_failure_forest_training(
        spark, small_data, store.root
    ).toPandas()
    test_df = scored[scored.split == "test"]
    assert len(scored) == patients.load_labelled_patients(spark, small_data).count()
    assert compute_roc_auc(test_df.heartfailure == "Y", test_df.p_failure) >= 0.8
    assert store.find("heart").read_report("splits")["test"]["rows"] == len(test_df)
    assert store.load("heart").preparation.arities[5] >= 2


def test_feature_importance_ranks_pulse_and_palpitations_above_sex_and_cholesterol(
    spark, small_data
):
    rows = patients.forest_feature_importance(spark, small_data).collect()
    ranks = {row.input_name: row.place for row in rows}
    assert sorted(ranks.values()) == list(range(1, 10)) and sum(
        row.importance for row in rows
    ) == pytest.approx(1)
    assert max(ranks["avgheartbeatspermin"], ranks["palpitationsperday"]) < min(
        ranks["sex"], ranks["cholesterol"]
    )


def test_heart_predictions_differ_by_version_and_match_after_reload(spark, small_data):
    scored = patients.heart_model_versioning(spark, small_data).toPandas()
    assert (scored.p_fitted == scored.p_reloaded).all() and (
        scored.is_latest == (scored.model_version == 2)
    ).all()
    by_version = scored.pivot(
        index="patient_id", columns="model_version", values="p_fitted"
    )
    assert (by_version[1] != by_version[2]).any()
    labelled = by_version.join(
        patients.load_labelled_patients(spark, small_data)
        .toPandas()
        .set_index("patient_id")
    )
    assert (
        min(
            compute_roc_auc(labelled.heartfailure == "Y", labelled[version])
            for version in (1, 2)
        )
        >= 0.8
    )


def test_heart_request_risk_correlates_with_palpitations(spark, medium_data):
    predictions = (
        patients.heart_request_scoring(spark, medium_data)
        .where("status = 'ok'")
        .toPandas()
    )
    assert (
        predictions.p_failure.corr(
            get_request_records(medium_data, predictions).PALPITATIONSPERDAY
        )
        > 0.4
    )


def test_request_scoring_uses_models_from_training_jobs(
    spark, medium_data, store, tmp_path
):
    scored = stored_models.trained_model_request_scoring(
        spark, medium_data, store.root, f"{tmp_path}/out"
    ).toPandas()
    cases = [
        ("heart_forest", "heart", "palpitationsperday"),
        ("tumor_logit", "tumor", "radius_worst"),
    ]
    for requested_name, name, predictive_feature in cases:
        group = scored[(scored.model_name == requested_name) & (scored.status == "ok")]
        model = store.load(name)
        inputs = get_request_records(medium_data, group)[
            list(map(str.upper if name == "heart" else str, model.signature.inputs))
        ]
        inputs = inputs.rename(columns=str.lower)
        batch_scores = model.score(spark.createDataFrame(inputs)).collect()
        assert group.p_positive.tolist() == pytest.approx(
            [row.probabilities[1] for row in batch_scores]
        )
        assert group.p_positive.corr(inputs[predictive_feature]) > 0.4

    responses = {
        row.call_id: row
        for row in spark.read.json(f"{tmp_path}/out", RESPONSE_SCHEMA).collect()
    }
    assert len(responses) == scored.call_id.nunique()
    for call_id, group in scored.sort_values("record_no").groupby("call_id"):
        errors = set(group.status) - {"ok"}
        expected = (errors.pop(), None) if errors else (None, group.predicted.tolist())
        assert (responses[call_id].error, responses[call_id].predictions) == expected


def test_reevaluation_reproduces_saved_test_accuracy(spark, small_data, store):
    confusion_df = stored_models.stored_model_reevaluation(
        spark, small_data, store.root
    ).toPandas()
    assert confusion_df.model_name.value_counts().to_dict() == {
        "driver": 9,
        "heart": 4,
        "tumor": 4,
    }
    assert (
        confusion_df.accuracy == confusion_df.saved_accuracy
    ).all() and confusion_df.accuracy.min() >= 0.75
    for name, row_count in confusion_df.groupby("model_name").row_count.sum().items():
        assert store.find(name).table("test_rows").count() == row_count


def test_stored_models_are_trained_concurrently(spark, store, monkeypatch):
    start_barrier = Barrier(3, timeout=10)
    for job in (
        "release_heart_forest",
        "release_pca_boosting",
        "release_driver_forest",
    ):
        monkeypatch.setattr(stored_models, job, lambda *_, **__: start_barrier.wait())
    assert stored_models.stored_model_reevaluation(
        spark, "unread", store.root
    ).isEmpty()


def test_early_stopping_selects_fewest_trees_with_lowest_validation_error(
    spark, medium_data, monkeypatch
):
    monkeypatch.setattr(
        boosting, "LONG_RUN", replace(boosting.LONG_RUN, rounds=12, step=1.0)
    )
    scored = boosting.tumor_early_stopped_boosting(spark, medium_data)
    tumors = load_valid_tumors(spark, medium_data).join(
        scored.select("id", "split"), "id"
    )
    model = training.fit_on_raw_features(part(tumors, "train"), boosting.LONG_RUN)
    scores_by_round = (
        boosting.truncate_ensemble(model, n).score(part(tumors, "validation"))
        for n in range(1, 13)
    )
    errors = [df.where("predicted != diagnosis").count() for df in scores_by_round]
    assert 1 < scored.first().trees == errors.index(min(errors)) + 1


def test_heart_requests_are_validated_against_model_signature(spark, awkward_data):
    rows = patients.heart_request_scoring(spark, awkward_data).collect()
    query = f"WITH {REQUESTS_CTE} SELECT call_id, len(records) AS size FROM requests WHERE model_name = 'heart_forest'"
    for call in run_sql(awkward_data, query).to_pylist():
        statuses = {
            row.record_no: row.status for row in rows if row.call_id == call["call_id"]
        }
        if call["size"] is None:
            assert statuses == {0: "bad_request"}
        elif call["size"] > 2:
            assert statuses == {1: "ok"} | dict.fromkeys(
                range(2, call["size"] + 1), "bad_record"
            )
    assert all(
        (row.status == "ok")
        == (row.p_failure is not None)
        == (row.predicted is not None)
        for row in rows
    )


def test_driver_forest_cross_validation_saves_best_model(spark, small_data, store):
    events = brakes.driver_forest_training(spark, small_data, store.root).toPandas()
    assert len(events) == load_labelled_events(spark, small_data).count()
    assert_predicts_argmax_class(events)
    for _, group in events.groupby("driver_type"):
        assert (group.split == "train").sum() == math.ceil(70 * len(group) / 100)
    test_df = events[events.split == "test"]
    assert (test_df.predicted == test_df.driver_type).mean() >= 0.75

    saved_model = store.find("driver_forest")
    best = max(
        saved_model.read_report("tuning"), key=lambda trial: trial["mean_accuracy"]
    )
    assert (
        best["chosen"]
        and best["settings"].items()
        <= store.entry("driver_forest")["algorithm"].items()
    )
    assert saved_model.table("test_rows").count() == len(test_df)


def test_driver_forest_bootstrap_tuning_selects_best_mean_accuracy(spark, small_data):
    trials = brakes.driver_forest_bootstrap_tuning(spark, small_data).toPandas()
    mean_accuracies = trials.groupby("inputs_per_split").accuracy.mean()
    assert len(trials) == 75 and mean_accuracies.max() >= 0.75
    assert (
        trials.chosen == (trials.inputs_per_split == mean_accuracies.idxmax())
    ).all()
    assert (
        trials.train_rows
        == (70 * load_labelled_events(spark, small_data).count() + 50) // 100
    ).all()
    assert (trials.groupby("resample_no").left_out.nunique() == 1).all()
    assert (trials.left_out / trials.train_rows).mean() == pytest.approx(
        0.368, abs=0.01
    )


def test_new_event_classes_follow_expected_median_braking_time_order(spark, small_data):
    classified = brakes.new_brake_event_classification(spark, small_data).toPandas()
    events = classified.merge(
        load_new_events(spark, small_data).toPandas(),
        on="event_id",
        how="right",
        validate="1:1",
    )
    assert (events.is_valid == events.predicted.notna()).all()
    assert_predicts_argmax_class(events[events.is_valid])
    assert list(
        events.groupby("predicted").brake_time_sec.median().sort_values().index
    ) == list(DRIVER_TYPES)


def test_proximity_search_output_includes_every_new_event(spark, awkward_data):
    neighbours = (
        brakes.forest_proximity_neighbours(spark, awkward_data)
        .toPandas()
        .sort_values("place")
    )
    assert neighbours.event_id.nunique() == load_new_events(spark, awkward_data).count()
    for (_, is_valid), group in neighbours.groupby(["event_id", "is_valid"]):
        assert group.place.dropna().tolist() == ([1, 2, 3, 4, 5] if is_valid else [])
        assert group.shared_trees.dropna().is_monotonic_decreasing


def test_driving_styles_match_mean_exported_scores_per_vehicle(
    spark, small_data, tmp_path
):
    styles = (
        brakes.vehicle_driving_style(spark, small_data, target=f"{tmp_path}/scored")
        .toPandas()
        .set_index("vin")
    )
    events = load_new_events(spark, small_data).toPandas()
    output = pd.DataFrame(read_csv_records(tmp_path / "scored"))
    assert (
        list(output) == [*events, *CLASS_COLUMNS, "predicted"]
        and output.event_id.is_unique
    )
    source = events.set_index("event_id").loc[output.event_id.astype(int)]
    assert pd.to_datetime(output.event_time).tolist() == source.event_time.tolist()
    assert (
        styles.event_count.to_dict()
        == events.vin[events.vin != ""].value_counts().to_dict()
    )

    scored = styles[styles.scored_events > 0].sort_index()
    means = (
        output[output.vin != ""]
        .astype(dict.fromkeys(CLASS_COLUMNS, float))
        .groupby("vin")[CLASS_COLUMNS]
        .mean()
    )
    np.testing.assert_allclose(scored[CLASS_COLUMNS], means)
    assert_predicts_argmax_class(scored.rename(columns={"driving_style": "predicted"}))
    assert (
        styles[styles.scored_events == 0][[*CLASS_COLUMNS, "driving_style"]]
        .isna()
        .all(axis=None)
    )
