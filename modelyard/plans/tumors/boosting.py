"""Regularised gradient-boosted trees on the tumour features: training, early stopping, tuning and PCA."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from modelyard.features.preparation import fit_indexed, fit_principal_components
from modelyard.models.boosting import RegularizedBoosting
from modelyard.models.classifier import Classifier, train
from modelyard.models.examples import Examples
from modelyard.models.lifecycle import ModelRelease, release_model
from modelyard.models.store import ModelStore
from modelyard.models.tuning import CrossValidation, build_param_grid, tune
from modelyard.operators.bounded import create_local_dataframe
from modelyard.operators.splits import part, split_by_weights
from modelyard.plans.tumors.samples import (
    DIAGNOSES,
    MALIGNANT,
    get_release_predictions,
    load_valid_tumors,
    with_exact_holdout,
)
from modelyard.plans.tumors.training import (
    SEED,
    TRAIN_VALIDATION_TEST_WEIGHTS,
    fit_on_raw_features,
)
from modelyard.sources.tables import TUMOR_FEATURES

LONG_RUN = RegularizedBoosting(rounds=100)
SHORT_RUN = RegularizedBoosting(rounds=30)


def truncate_ensemble(model: Classifier, count: int) -> Classifier:
    """Return a copy of a boosted classifier truncated to its first ``count`` trees."""
    return replace(
        model,
        predictor=model.predictor.first(count),
        algorithm={**model.algorithm, "rounds": count},
    )


def learning_curve(
    model: Classifier, tumors: DataFrame, splits: tuple[str, ...]
) -> DataFrame:
    """Compute each split's row count (``<split>_rows``) and error rate (``<split>_error``) per ``round_no``."""
    examples = Examples.of(
        tumors, model.label, model.classes, model.preparation, keep=["split"]
    )
    errors = model.predictor.errors_by_round(examples, "split")
    return errors.groupBy("round_no").agg(
        *(
            F.expr(f"sum(if(split = '{split}', row_count, 0)) AS {split}_rows")
            for split in splits
        ),
        *(
            F.expr(f"max(if(split = '{split}', error, NULL)) AS {split}_error")
            for split in splits
        ),
    )


def tumor_regularized_boosting(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Fit 100 trees and score with both the full ensemble and its first 30 trees.

    The 30-tree model provides the predicted class and is saved to the store.
    """
    tumors = with_exact_holdout(load_valid_tumors(spark, data_dir))
    model = fit_on_raw_features(part(tumors, "train"), LONG_RUN)
    p_malignant = model.probability_of(MALIGNANT)
    scored_df = model.score(tumors).withColumn("p_all", p_malignant)
    truncated_model = truncate_ensemble(model, SHORT_RUN.rounds)
    release = release_model(
        ModelStore(spark, store_dir),
        "tumor_boosting",
        truncated_model,
        scored_df,
        ["id", "p_all"],
    )
    return release.predictions.select(
        "id",
        "diagnosis",
        "split",
        p_malignant.alias("p_first_30"),
        "p_all",
        "predicted",
    )


def boosting_learning_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute train and test error after each of 100 boosting rounds. A widening gap indicates overfitting."""
    tumors = with_exact_holdout(load_valid_tumors(spark, data_dir))
    model = fit_on_raw_features(part(tumors, "train"), LONG_RUN)
    return learning_curve(model, tumors, ("train", "test")).orderBy("round_no")


def tumor_early_stopped_boosting(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Truncate the ensemble at the round with the lowest validation error, keeping the test set held out."""
    tumors = split_by_weights(
        load_valid_tumors(spark, data_dir), ["id"], TRAIN_VALIDATION_TEST_WEIGHTS, SEED
    )
    model = fit_on_raw_features(part(tumors, "train"), LONG_RUN)
    curve = learning_curve(model, part(tumors, "validation"), ("validation",))
    best_round = curve.orderBy("validation_error", "round_no").first()
    best_model = truncate_ensemble(model, best_round.round_no) if best_round else model
    release = release_model(
        ModelStore(spark, store_dir),
        "tumor_stopped_boosting",
        best_model,
        tumors,
        ["id"],
    )
    return get_release_predictions(release).withColumn(
        "trees", F.lit(best_model.algorithm["rounds"])
    )


def boosting_penalty_grid_search(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Grid-search L1 and L2 leaf penalties with five-fold cross-validation; refit, test and save the best model."""
    tumors = with_exact_holdout(load_valid_tumors(spark, data_dir))
    train_df = part(tumors, "train")
    param_grid = build_param_grid(SHORT_RUN, l1=(0, 1), l2=(0, 1))
    cv = CrossValidation(folds=5, seed=1337)
    tuning = tune(
        train_df,
        "id",
        "diagnosis",
        DIAGNOSES,
        fit_indexed(train_df, TUMOR_FEATURES),
        param_grid,
        cv,
    )
    saved_model = release_model(
        ModelStore(spark, store_dir),
        "tumor_tuned_boosting",
        tuning.model,
        tumors,
        ["id"],
    ).saved
    saved_model.report("tuning", tuning.summary())

    split_metrics = saved_model.read_report("splits")
    rows = [
        (
            trial.learner.l1,
            trial.learner.l2,
            split_metrics["train"]["rows"],
            trial.figures("accuracy"),
            trial.mean("accuracy"),
            trial is tuning.best,
            split_metrics["test"]["accuracy"] if trial is tuning.best else None,
        )
        for trial in tuning.trials
    ]
    schema = (
        "l1 int, l2 int, train_rows bigint, fold_accuracies array<double>,"
        " mean_accuracy double, chosen boolean, test_accuracy double"
    )
    return create_local_dataframe(spark, rows, schema)


def release_pca_boosting(
    spark: SparkSession, data_dir: str, store: ModelStore
) -> ModelRelease:
    """Fit 30 boosted trees on ten principal components and save both stages as one model that takes raw features."""
    tumors = with_exact_holdout(load_valid_tumors(spark, data_dir))
    train_df = part(tumors, "train")
    model = train(
        train_df,
        "diagnosis",
        DIAGNOSES,
        fit_principal_components(train_df, TUMOR_FEATURES, 10),
        SHORT_RUN,
    )
    return release_model(store, "tumor", model, tumors, ["id"])


def tumor_pca_boosting(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Train and save boosted trees on principal components, and score all samples with them."""
    return get_release_predictions(
        release_pca_boosting(spark, data_dir, ModelStore(spark, store_dir))
    )
