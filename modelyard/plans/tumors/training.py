"""Train tumour classifiers, save them with their evaluation artifacts, and evaluate the saved versions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from modelyard.features.preparation import (
    InsufficientRowsError,
    fit_indexed,
    fit_scaled,
)
from modelyard.models.classifier import Classifier, Learner, train, train_automatically
from modelyard.models.learners import GradientBoosting, NeuralNetwork, RandomForest
from modelyard.models.lifecycle import release_model
from modelyard.models.logistic import fit_logistic
from modelyard.models.store import ModelStore
from modelyard.operators.bounded import create_local_dataframe
from modelyard.operators.splits import part, split_by_weights
from modelyard.plans.tumors.samples import (
    BENIGN,
    DIAGNOSES,
    MALIGNANT,
    filter_labelled_tumors,
    get_release_predictions,
    load_valid_tumors,
)
from modelyard.serving.files import evaluate_files
from modelyard.sources.csv_files import write_csv
from modelyard.sources.tables import TUMOR_FEATURES, read_table, write_table
from modelyard.storage import unique_run_dir

SEED = 6
TRAIN_TEST_WEIGHTS = {"train": 0.7, "test": 0.3}
TRAIN_VALIDATION_TEST_WEIGHTS = {"train": 0.6, "validation": 0.2, "test": 0.2}


def fit_on_raw_features(tumors: DataFrame, learner: Learner) -> Classifier:
    """Fit a classifier on the 30 unscaled features."""
    return train(
        tumors, "diagnosis", DIAGNOSES, fit_indexed(tumors, TUMOR_FEATURES), learner
    )


def tumor_forest_training(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Train a random forest on about 70% of the samples; save it with its test metrics and a CSV of the test set."""
    tumors = split_by_weights(
        load_valid_tumors(spark, data_dir), ["id"], TRAIN_TEST_WEIGHTS, SEED
    )
    model = fit_on_raw_features(part(tumors, "train"), RandomForest(seed=SEED))
    release = release_model(
        ModelStore(spark, store_dir), "tumor_forest", model, tumors, keep=["id"]
    )
    release.record_test_areas(MALIGNANT)
    write_csv(
        part(tumors, "test").drop("split"), release.saved.table_path("holdout_csv")
    )
    return get_release_predictions(release)


def tumor_network_fit(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Train a network with three hidden units on standardised features; save it with its confusion matrices."""
    tumors = split_by_weights(
        load_valid_tumors(spark, data_dir), ["id"], TRAIN_TEST_WEIGHTS, SEED
    )
    train_df = part(tumors, "train")
    scaler = fit_scaled(train_df, TUMOR_FEATURES, center=True)
    model = train(
        train_df, "diagnosis", DIAGNOSES, scaler, NeuralNetwork(hidden=(3,), seed=SEED)
    )
    return get_release_predictions(
        release_model(
            ModelStore(spark, store_dir), "tumor_network", model, tumors, keep=["id"]
        )
    )


def _auto_train_and_release(
    tumors: DataFrame, store: ModelStore, name: str, learner: Learner
) -> DataFrame:
    split_df = split_by_weights(
        filter_labelled_tumors(tumors), ["id"], TRAIN_VALIDATION_TEST_WEIGHTS, SEED
    )
    model = train_automatically(
        part(split_df, "train"), "diagnosis", ["id", "split"], learner
    )
    release = release_model(store, name, model, split_df, keep=["id"])
    release.record_test_areas(MALIGNANT, keep_curves=True)
    return get_release_predictions(release)


def tumor_auto_boosted_training(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Train gradient-boosted trees with automatic feature preparation; save the model with its test curves."""
    tumors = read_table(spark, data_dir, "tumors")
    store = ModelStore(spark, store_dir)
    return _auto_train_and_release(
        tumors, store, "tumor_auto_boosted", GradientBoosting(seed=SEED)
    )


def tumor_auto_forest_training(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Train a random forest with automatic feature preparation; save the model with its test curves."""
    tumors = read_table(spark, data_dir, "tumors")
    store = ModelStore(spark, store_dir)
    return _auto_train_and_release(
        tumors, store, "tumor_auto_forest", RandomForest(seed=SEED)
    )


def tumor_logit_fit(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit a logistic regression on all 30 features and write its weights table to ``output``."""
    try:
        fit = fit_logistic(
            load_valid_tumors(spark, data_dir),
            "diagnosis",
            BENIGN,
            MALIGNANT,
            TUMOR_FEATURES,
        )
    except InsufficientRowsError:
        return create_local_dataframe(
            spark, [], "term string, weight double, log_loss double, row_count bigint"
        )
    weights = fit.as_given(spark, "tumor_logit", version=1).coalesce(1)
    return write_table(weights, output or unique_run_dir(spark, "tumor-logit")).select(
        "term",
        "weight",
        F.lit(fit.log_loss).alias("log_loss"),
        F.lit(fit.rows).cast("bigint").alias("row_count"),
    )


def saved_model_evaluation(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Export the holdout set as CSV, then train, save and evaluate gradient-boosted trees and a random forest."""
    tumors = split_by_weights(
        load_valid_tumors(spark, data_dir), ["id"], TRAIN_TEST_WEIGHTS, SEED
    )
    store = ModelStore(spark, store_dir)
    holdout_path = unique_run_dir(spark, "tumor-holdout")
    write_csv(part(tumors, "test").drop("split"), holdout_path)

    def train_and_evaluate(name: str, learner: Learner) -> DataFrame:
        saved_model = store.save(
            name, fit_on_raw_features(part(tumors, "train"), learner)
        )
        return evaluate_files(store, name, saved_model.version, holdout_path, MALIGNANT)

    boosted_metrics = train_and_evaluate("boosted", GradientBoosting(seed=SEED))
    return boosted_metrics.unionByName(
        train_and_evaluate("forest", RandomForest(seed=SEED))
    )
