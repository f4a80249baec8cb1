"""Tests for evaluation metrics on inputs with known expected values."""

from __future__ import annotations

from math import nan

import numpy as np
import pyarrow as pa
import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from modelyard.evaluation.agreement import compute_agreement_metrics, confusion_matrix
from modelyard.evaluation.curves import ScoreCurve, approximate_roc_auc
from modelyard.evaluation.grading import Thresholds, grade_performance
from modelyard.evaluation.history import EvaluationHistory
from modelyard.models.given import score_pretrained
from modelyard.operators.bounded import create_local_dataframe
from modelyard.plans.brakes.events import (
    DRIVER_TYPES,
    load_pretrained_driver_models,
    load_labelled_events,
)
from modelyard.plans.brakes.grading import roc_area_approx
from modelyard.plans.tumors.grading import logit_model_grading
from modelyard.plans.tumors.samples import load_pretrained_tumor_models
from modelyard.plans.uploads.models import (
    UPLOAD_EVALUATION_HISTORY_SQL,
    evaluate_new_uploads,
    upload_evaluation_history,
)
from modelyard.sources.tables import read_table
from modelyard.sources.uploads import Uploads
from tests.support import assert_matches_sql, compute_roc_auc


def build_score_curve(df, **options):
    return ScoreCurve.of(df, F.col("y"), F.col("p"), **options)


def make_hard_predictions(spark, tp, fp, fn, tn):
    rows = (
        [(True, 1.0)] * tp
        + [(False, 1.0)] * fp
        + [(True, 0.0)] * fn
        + [(False, 0.0)] * tn
    )
    return create_local_dataframe(spark, rows, "y boolean, p double")


@pytest.mark.parametrize(
    ("counts", "roc", "pr"),
    [
        ((38, 8, 6, 65), 0.8770236612702367, 0.8705026857200772),
        ((41, 2, 2, 65), 0.9618188129121832, 0.9625792811839323),
        ((38, 1, 4, 66), 0.9449182658137881, 0.9579090634136507),
    ],
)
def test_auc_for_hard_predictions(spark, counts, roc, pr):
    expected = (sum(counts), (counts[0] + counts[3]) / sum(counts), roc, pr)
    assert tuple(
        build_score_curve(make_hard_predictions(spark, *counts)).summary().first()
    ) == pytest.approx(expected, rel=1e-14)


def test_auc_for_unbounded_scores_matches_mllib(spark):
    rng = np.random.default_rng(2)
    labels = rng.random(3000) < 0.3
    # Truncate to integers to create ties. Rounding would also produce -0.0, which MLlib treats as distinct from 0.0.
    scores = rng.normal(labels * 90, 70).astype(int).astype(float)
    df = spark.createDataFrame(pa.table({"y": labels, "p": scores}))
    summary = build_score_curve(df, decimals=None).summary(anchor="first_point").first()
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="p", numBins=0)
    labelled_df = df.selectExpr("p", "double(y) AS label")
    for metric, auc in (
        ("areaUnderROC", summary.area_under_roc),
        ("areaUnderPR", summary.area_under_pr),
    ):
        assert auc == pytest.approx(
            evaluator.setMetricName(metric).evaluate(labelled_df)
        )


def test_single_class_has_accuracy_but_null_auc_and_ignores_unscored_rows(spark):
    rows = [(True, 0.9), (True, 0.5), (False, None), (False, nan), (None, 0.3)]
    assert build_score_curve(
        create_local_dataframe(spark, rows, "y boolean, p double")
    ).summary().first() == (2, 0.5, None, None)


def test_grade_thresholds_are_inclusive(spark):
    auc_df = create_local_dataframe(
        spark, [(0.3,), (0.5,), (0.7,), (None,)], "area_under_roc double"
    )
    assert [row.performance for row in grade_performance(auc_df).collect()] == [
        "poor",
        "fair",
        "good",
        None,
    ]
    with pytest.raises(ValueError, match="graded metric"):
        Thresholds("precision")


def test_agreement_metrics_and_confusion_matrix(spark):
    confusion_counts = {("B", "B"): 107, ("B", "M"): 2, ("M", "B"): 4, ("M", "M"): 61}
    pairs = [pair for pair, count in confusion_counts.items() for _ in range(count)]
    df = create_local_dataframe(
        spark, [*pairs, ("B", None)], "y string, predicted string"
    )
    chance_agreement = (109 * 111 + 65 * 63) / 174**2
    expected = (
        174,
        168 / 174,
        6 / 174,
        (168 / 174 - chance_agreement) / (1 - chance_agreement),
    )
    assert tuple(compute_agreement_metrics(df, "y").first()) == pytest.approx(expected)
    assert (
        compute_agreement_metrics(df.filter("y = 'B' AND predicted = 'B'"), "y")
        .first()
        .kappa
        is None
    )

    matrix = {
        row[:2]: row.row_count
        for row in confusion_matrix(df, "y", ["B", "M", "X"]).collect()
    }
    assert (
        len(matrix) == 9
        and {pair: count for pair, count in matrix.items() if count} == confusion_counts
    )


def test_approximate_auc_for_brake_models(spark, small_data):
    scored_rows = score_pretrained(
        load_labelled_events(spark, small_data),
        load_pretrained_driver_models(spark, small_data),
    ).collect()
    auc_rows = roc_area_approx(spark, small_data).collect()
    assert len(auc_rows) == 6
    for version, target, positives, negatives, auc in auc_rows:
        version_rows = [row for row in scored_rows if row.model_version == version]
        labels = [row.driver_type == target for row in version_rows]
        assert (positives, negatives) == (sum(labels), len(labels) - sum(labels))
        probabilities = [
            row.probabilities[DRIVER_TYPES.index(target)] for row in version_rows
        ]
        assert auc == pytest.approx(compute_roc_auc(labels, probabilities), abs=0.002)


def test_approximate_auc_is_exact_when_scores_fall_in_one_bin(spark):
    df = spark.range(100).selectExpr("id >= 50 AS y", "0.6D + id * 1e-9 AS p")
    assert approximate_roc_auc(df, F.col("y"), F.col("p"), []).collect() == [
        (50, 50, 1.0)
    ]


def test_each_grading_run_appends_to_evaluation_history(spark, small_data, tmp_path):
    logit_model_grading(spark, small_data, store_dir=str(tmp_path))
    strict_grades_df = logit_model_grading(
        spark, small_data, Thresholds("accuracyScore", 1.0, 1.5), str(tmp_path)
    )
    assert {row.performance for row in strict_grades_df.collect()} == {"poor"}
    records = (
        EvaluationHistory(spark, f"{tmp_path}/evaluations")
        .read()
        .orderBy("started_at")
        .collect()
    )
    assert [row.threshold_mid for row in records] == [0.7] * 5 + [1.5] * 5
    assert {row.model_name for row in records} == {"tumor_logit"}


def test_restart_appends_only_missing_evaluations(spark, small_data, tmp_path):
    history = EvaluationHistory(spark, f"{tmp_path}/history")
    initial_uploads = Uploads.from_lines(
        read_table(spark, small_data, "tumor_csv_lines").filter("file_id <= 2")
    )
    evaluate_new_uploads(
        initial_uploads, load_pretrained_tumor_models(spark, small_data)[:3], history
    )
    initial_rows = history.read().collect()

    completed_df = upload_evaluation_history(spark, small_data, history.path)
    assert_matches_sql(completed_df, small_data, UPLOAD_EVALUATION_HISTORY_SQL)
    assert len(initial_rows) == 6 and set(initial_rows) < set(history.read().collect())
