"""Score and evaluate saved models on CSV files. This module does no training."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from modelyard.evaluation.grading import DEFAULT_THRESHOLDS, Thresholds
from modelyard.evaluation.history import now
from modelyard.features.signature import Signature
from modelyard.functions.numbers import all_finite
from modelyard.functions.sql_text import column, text_sql
from modelyard.models.classifier import Classifier
from modelyard.models.lifecycle import record_evaluation, build_score_curve
from modelyard.models.store import ModelStore
from modelyard.sources.uploads import (
    UploadResult,
    Uploads,
    missing_columns,
    lacks,
    read_uploads,
)


def check_files(
    uploads: Uploads, signature: Signature, key: str, label: str
) -> DataFrame:
    """Report each file's missing inputs, extra column count, label presence, and total and complete record counts."""
    expected_cols = [key, label, *signature.inputs]
    aligned_uploads = _align_column_names(uploads, expected_cols)
    expected_cols_sql = ", ".join(map(text_sql, expected_cols))
    is_complete = all_finite(signature.numbers)
    for name in signature.texts:
        is_complete &= column(name).isNotNull()
    counts = (
        aligned_uploads.table(_csv_types(signature))
        .groupBy("file_id")
        .agg(F.count("*").alias("records"), F.count_if(is_complete).alias("complete"))
    )
    return (
        aligned_uploads.lines.select("file_id")
        .distinct()
        .join(aligned_uploads.headers, "file_id", "left")
        .join(counts, "file_id", "left")
        .withColumn("names", F.expr("coalesce(names, array())"))
        .select(
            "file_id",
            missing_columns(list(signature.inputs)).alias("missing_inputs"),
            F.expr(
                f"size(filter(names, name -> name NOT IN ({expected_cols_sql}))) AS extra_columns"
            ),
            F.array_contains("names", label).alias("has_label"),
            F.expr("coalesce(records, 0) AS record_count"),
            F.expr("coalesce(complete, 0) AS complete_records"),
        )
    )


def score_files(
    store: ModelStore, name: str, version: int | None, source: str, target: str
) -> UploadResult:
    """Score the CSV files at ``source`` with a saved model, and overwrite ``target`` with the result.

    Each file keeps its original columns unchanged, and gains one ``p_<class>`` column per class and
    ``predicted``; see :meth:`Uploads.write` for the layout. Files missing an input are rejected and reported.
    The returned table contains each record's file id, line number, label and scores.
    """
    model = store.load(name, version)
    uploads = read_uploads(store.spark, source)
    column_types = _label_and_input_types(model)
    accepted, rejected = _align_column_names(uploads, column_types).refuse(
        lacks(list(model.signature.inputs))
    )
    scored = model.score(accepted.table(column_types, also=["line_text"]))
    score_cols = [
        *(model.probability_of(label).alias(f"p_{label}") for label in model.classes),
        "predicted",
    ]
    raw_uploads = replace(
        uploads, headers=uploads.headers.join(accepted.headers, "file_id", "left_semi")
    )
    raw_uploads.write(
        target,
        overwrite=True,
        extended=scored.select("file_id", "line_no", "line_text", *score_cols),
    )
    return UploadResult(
        scored.select("file_id", "line_no", column(model.label), *score_cols), rejected
    ).reported(target)


def evaluate_files(
    store: ModelStore,
    name: str,
    version: int | None,
    dataset_path: str,
    positive_label: str,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Evaluate and grade a saved model on labelled CSV files, and append the result to the store's history."""
    started_at = now()
    saved_model = store.find(name, version)
    model = saved_model.load()
    column_types = _label_and_input_types(model)
    accepted, rejected = _align_column_names(
        read_uploads(store.spark, dataset_path), column_types
    ).refuse(lacks(list(column_types)))
    records = UploadResult(accepted.table(column_types), rejected).reported(None).table
    return record_evaluation(
        store,
        saved_model,
        build_score_curve(model, model.score(records), positive_label),
        started_at,
        thresholds,
    )


def _label_and_input_types(model: Classifier) -> dict[str, str]:
    return {model.label: "string"} | _csv_types(model.signature)


def _align_column_names(uploads: Uploads, expected_cols: Iterable[str]) -> Uploads:
    """Rename uploaded columns to match ``expected_cols``, treating spaces and underscores as equivalent."""
    return uploads.normalized().renamed(
        {name.replace(" ", "_"): name for name in expected_cols if " " in name}
    )


def _csv_types(signature: Signature) -> dict[str, str]:
    return dict(signature.inputs) | dict.fromkeys(signature.numbers, "double")
