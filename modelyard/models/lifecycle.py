"""Post-training lifecycle: save a model with its evaluation artifacts and re-evaluate it later."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from modelyard.evaluation.agreement import confusion_matrix
from modelyard.evaluation.curves import ScoreCurve
from modelyard.evaluation.grading import (
    DEFAULT_THRESHOLDS,
    Thresholds,
    grade_performance,
)
from modelyard.evaluation.history import now
from modelyard.functions.sql_text import column
from modelyard.models.classifier import Classifier
from modelyard.models.store import ModelStore, SavedVersion
from modelyard.operators.bounded import collect_as_dicts, create_local_dataframe
from modelyard.operators.splits import part
from modelyard.session import spread

_SPLITS = ("train", "validation", "test")


@dataclass(frozen=True)
class ModelRelease:
    """A saved version, the model reloaded from it, and that model's stored predictions."""

    saved: SavedVersion
    model: Classifier
    predictions: DataFrame

    def record_test_areas(self, positive: str, keep_curves: bool = False) -> None:
        """Report both AUC metrics on the test split, optionally saving the curves and per-threshold metrics."""
        curve = build_score_curve(self.model, part(self.predictions, "test"), positive)
        if keep_curves:
            curve = curve.computed()
            self.saved.attach("test_curves", curve.points())
            self.saved.attach("test_thresholds", curve.by_threshold())
        self.saved.report(
            "test_metrics", collect_as_dicts(curve.summary(), "summaries")[0]
        )


def release_model(
    store: ModelStore, name: str, model: Classifier, df: DataFrame, keep: Sequence[str]
) -> ModelRelease:
    """Save ``model``, score ``df`` with the saved copy, and report metrics for each ``split``.

    Scoring with the reloaded model ensures that the reports describe what users of the store will get. The full
    test split is saved as ``test_rows``, so that the version can be re-evaluated without its source table.
    """
    saved = store.save(name, model)
    saved.attach("test_rows", part(df, "test").drop("split"))
    reloaded = saved.load()
    columns = map(column, [*keep, model.label, "split", "probabilities", "predicted"])
    predictions = saved.attach(
        "predictions", reloaded.score(spread(df)).select(*columns)
    )

    cells = collect_as_dicts(
        confusion_matrix(predictions, model.label, model.classes, {"split": _SPLITS}),
        "cells",
    )
    matrices = {split: {actual: {} for actual in model.classes} for split in _SPLITS}
    for cell in cells:
        matrices[cell["split"]][cell["actual"]][cell["predicted"]] = cell["row_count"]
    report = {}
    for split, matrix in matrices.items():
        if row_count := sum(sum(row.values()) for row in matrix.values()):
            accuracy = sum(matrix[actual][actual] for actual in matrix) / row_count
            report[split] = {
                "rows": row_count,
                "accuracy": accuracy,
                "error": 1 - accuracy,
                "confusion": matrix,
            }
    saved.report("splits", report)
    return ModelRelease(saved, reloaded, predictions)


def build_score_curve(
    model: Classifier, scored_df: DataFrame, positive: str
) -> ScoreCurve:
    """Build the one-vs-rest curve for the ``positive`` class from rows scored by ``model``."""
    actual = column(model.label).cast("string")
    valid_df = scored_df.filter(actual.isin(positive, *model.classes))
    return ScoreCurve.of(valid_df, actual == positive, model.probability_of(positive))


def record_evaluation(
    store: ModelStore,
    saved: SavedVersion,
    curve: ScoreCurve,
    started_at: datetime,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Grade a curve, append the result to the evaluation history of ``saved``, and return the new record."""
    id_cols = [
        F.lit(saved.name).alias("model_name"),
        F.lit(saved.version).alias("model_version"),
    ]
    return store.evaluations.append(
        grade_performance(curve.summary().select(*id_cols, "*"), thresholds), started_at
    )


def evaluate_saved_model(
    store: ModelStore,
    name: str,
    version: int | None,
    labelled_df: DataFrame,
    positive: str,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Load a saved model, score labelled rows, and record its accuracy, both AUC metrics and its grade."""
    started_at = now()
    saved = store.find(name, version)
    model = saved.load()
    return record_evaluation(
        store,
        saved,
        build_score_curve(model, model.score(labelled_df), positive),
        started_at,
        thresholds,
    )


def reevaluate_store(store: ModelStore) -> DataFrame:
    """Re-evaluate every version that has stored test rows, and append its accuracy to the history.

    The result has one row per version, ``actual`` and ``predicted`` class, with the current ``accuracy`` and the
    ``saved_accuracy`` recorded at release. A difference means that the store or the scoring code has changed.
    """
    rows = []
    for name in store.names():
        for saved in (store.find(name, version) for version in store.versions(name)):
            if saved.has_table("test_rows"):
                rows += _reevaluate_version(store, saved)
    schema = "model_name string, model_version int, actual string, predicted string, row_count bigint"
    return create_local_dataframe(
        store.spark, rows, f"{schema}, accuracy double, saved_accuracy double"
    )


def _reevaluate_version(store: ModelStore, saved: SavedVersion) -> list[tuple]:
    started_at, model = now(), saved.load()
    scored_df = model.score(spread(saved.table("test_rows")))
    cells = collect_as_dicts(
        confusion_matrix(scored_df, model.label, model.classes), "cells"
    )
    row_count = sum(cell["row_count"] for cell in cells)
    accuracy = (
        sum(cell["row_count"] for cell in cells if cell["actual"] == cell["predicted"])
        / row_count
        if row_count
        else None
    )
    schema = "model_name string, model_version int, row_count bigint, accuracy double"
    store.evaluations.append(
        create_local_dataframe(
            store.spark, [(saved.name, saved.version, row_count, accuracy)], schema
        ),
        started_at,
    )
    accuracies = accuracy, saved.read_report("splits").get("test", {}).get("accuracy")
    counts = ((cell["actual"], cell["predicted"], cell["row_count"]) for cell in cells)
    return [(saved.name, saved.version, *count, *accuracies) for count in counts]
