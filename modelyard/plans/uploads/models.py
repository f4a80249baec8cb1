"""Batch scoring, model training and evaluation history for uploaded files."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from modelyard.evaluation.curves import ScoreCurve
from modelyard.evaluation.grading import (
    DEFAULT_THRESHOLDS,
    Thresholds,
    grade_performance,
)
from modelyard.evaluation.history import EvaluationHistory, now
from modelyard.functions.sql_text import text_sql
from modelyard.models.classifier import train_automatically
from modelyard.models.given import PretrainedModel
from modelyard.models.learners import GradientBoosting, RandomForest
from modelyard.models.lifecycle import record_evaluation
from modelyard.models.store import ModelStore
from modelyard.operators.bounded import collect_bounded, pin
from modelyard.operators.splits import part, split_by_weights
from modelyard.plans.sql_parts import (
    UPLOADED_TUMORS,
    UPLOADS_CTE,
    expand_template,
    graded,
    logit_scores_sql,
    accuracy_and_auc_sql,
)
from modelyard.plans.tumors.samples import (
    MALIGNANT,
    filter_labelled_tumors,
    load_pretrained_tumor_models,
    build_malignancy_curve,
    filter_valid_tumors,
    with_malignancy_probability,
)
from modelyard.plans.tumors.training import (
    TRAIN_TEST_WEIGHTS,
    SEED,
    fit_on_raw_features,
)
from modelyard.plans.uploads.cleaning import parse_uploaded_tumors
from modelyard.plans.uploads.inspection import load_stored_uploads
from modelyard.serving.files import score_files
from modelyard.sources.csv_files import write_csv
from modelyard.sources.tables import read_table, table_path
from modelyard.sources.uploads import Uploads
from modelyard.storage import materialize, unique_run_dir


def tumor_batch_scoring(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    target: str | None = None,
) -> DataFrame:
    """Train and save boosted trees on the stored samples, then reload them to score the uploads into ``target``."""
    model = train_automatically(
        filter_labelled_tumors(read_table(spark, data_dir, "tumors")),
        "diagnosis",
        ["id"],
        GradientBoosting(seed=SEED),
    )
    store = ModelStore(spark, store_dir)
    saved_model = store.save("tumor_auto_boosted", model)
    source = table_path(data_dir, "tumor_csv_lines")
    target = target or unique_run_dir(spark, "scored-uploads")
    scored = score_files(
        store, saved_model.name, saved_model.version, source, target
    ).table
    probability = F.col(f"p_{MALIGNANT}") if MALIGNANT in model.classes else F.lit(0.0)
    return scored.select(
        "file_id", "line_no", probability.alias("p_malignant"), "predicted"
    )


def tumor_uploads_to_graded_model(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Load the uploads, train and save a random forest, export and score the holdout set, and grade the model."""
    records = filter_valid_tumors(
        materialize(parse_uploaded_tumors(load_stored_uploads(spark, data_dir)))
    )
    # Uploaded ids may be duplicated or missing, so use (file_id, line_no) as the split key.
    tumors = split_by_weights(records, ["file_id", "line_no"], TRAIN_TEST_WEIGHTS, SEED)
    split_sizes = dict.fromkeys(TRAIN_TEST_WEIGHTS, 0) | dict(
        collect_bounded(tumors.groupBy("split").count(), "splits")
    )

    store = ModelStore(spark, store_dir)
    saved_model = store.save(
        "upload_forest",
        fit_on_raw_features(part(tumors, "train"), RandomForest(seed=SEED)),
    )
    holdout_path = saved_model.table_path("holdout_csv")
    scores_path = saved_model.table_path("holdout_scores_csv")
    write_csv(part(tumors, "test").drop("split"), holdout_path)
    started_at = now()
    scored = score_files(
        store, saved_model.name, saved_model.version, holdout_path, scores_path
    ).table

    curve = ScoreCurve.of(
        scored, F.col("diagnosis") == MALIGNANT, F.col(f"p_{MALIGNANT}")
    )
    row_counts = {"used": sum(split_sizes.values()), **split_sizes}
    return record_evaluation(store, saved_model, curve, started_at).selectExpr(
        *(f"{count}L AS {name}_rows" for name, count in row_counts.items()),
        "accuracy",
        "area_under_roc",
        "performance",
    )


def evaluate_new_uploads(
    uploads: Uploads,
    models: Sequence[PretrainedModel],
    history: EvaluationHistory,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Evaluate each (file, model) pair not yet in the history; append and return the new records.

    Reruns are incremental: files already evaluated with every model are not parsed again.
    """
    started_at = now()
    key_cols = ["file_id", "model_name", "model_version"]
    model_structs = ", ".join(
        f"struct({text_sql(model.name)}, {model.version:d})" for model in models
    )
    expected_pairs = uploads.headers.selectExpr(
        "file_id",
        f"inline(CAST(array({model_structs}) AS array<struct<model_name: string, model_version: int>>))",
    )
    pending_pairs = pin(
        expected_pairs.join(
            history.recorded(expected_pairs.schema), key_cols, "left_anti"
        )
    )
    pending_uploads = replace(
        uploads, headers=uploads.headers.join(pending_pairs, "file_id", "left_semi")
    )
    scored = with_malignancy_probability(
        filter_valid_tumors(parse_uploaded_tumors(pending_uploads)), models
    )
    metrics = build_malignancy_curve(scored, key_cols).summary()
    return history.append(
        grade_performance(
            metrics.join(pending_pairs, key_cols, "left_semi"), thresholds
        ),
        started_at,
    )


def upload_evaluation_history(
    spark: SparkSession, data_dir: str, history_dir: str | None = None
) -> DataFrame:
    """Update the history in ``history_dir`` and return the metrics per file and logistic model version."""
    history = EvaluationHistory(
        spark, history_dir or unique_run_dir(spark, "upload-evaluations")
    )
    new_records = evaluate_new_uploads(
        load_stored_uploads(spark, data_dir),
        load_pretrained_tumor_models(spark, data_dir),
        history,
    )
    metrics = new_records.select(
        "file_id",
        "model_version",
        "row_count",
        "accuracy",
        "area_under_roc",
        "performance",
    )
    return history.recorded(metrics.schema)


UPLOAD_EVALUATION_HISTORY_SQL = f"""
WITH {UPLOADS_CTE},
     used AS (FROM ({UPLOADED_TUMORS}) WHERE diagnosis IN ('B', 'M') AND {expand_template("@ IS NOT NULL", separator=" AND ")}),
     scores AS ({logit_scores_sql("used", "file_id, line_no, diagnosis")})
SELECT *, {graded("area_under_roc")} AS performance FROM ({accuracy_and_auc_sql("scores", "file_id, model_version")})
"""
