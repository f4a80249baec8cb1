"""Random forest for heart failure prediction: training, versioning, feature importance and request scoring."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from modelyard.features.preparation import fit_indexed
from modelyard.models.classifier import Classifier, train
from modelyard.models.importance import impurity_importance
from modelyard.models.learners import RandomForest
from modelyard.models.lifecycle import ModelRelease, release_model
from modelyard.models.store import ModelStore
from modelyard.operators.splits import part, split_by_weights
from modelyard.plans.scoring_calls import get_distinct_model_calls
from modelyard.serving.responses import score_requests
from modelyard.sources.tables import PATIENT_INPUTS, read_table

MODEL_NAME = "heart"
# Model and input field names used by clients of the scoring service.
SERVICE_NAME = "heart_forest"
REQUEST_FIELD_NAMES = {name: name.upper() for name in PATIENT_INPUTS}
OUTCOMES = ("N", "Y")
SEED = 24


def load_labelled_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load patient records that have a valid label and all nine features."""
    return (
        read_table(spark, data_dir, "patients")
        .filter(F.col("heartfailure").isin(*OUTCOMES))
        .dropna()
    )


def fit_heart_forest(patients: DataFrame, seed: int = SEED) -> Classifier:
    """Fit a random forest (20 trees, depth 5) on the nine features, treating string columns as categorical."""
    preprocessor = fit_indexed(patients, list(PATIENT_INPUTS))
    return train(
        patients, "heartfailure", OUTCOMES, preprocessor, RandomForest(seed=seed)
    )


def release_heart_forest(
    spark: SparkSession, data_dir: str, store: ModelStore
) -> ModelRelease:
    """Train on about 80% of the patient records, and save the forest with the test set and test metrics."""
    patients = split_by_weights(
        load_labelled_patients(spark, data_dir),
        ["patient_id"],
        {"train": 0.8, "test": 0.2},
        SEED,
    )
    return release_model(
        store,
        MODEL_NAME,
        fit_heart_forest(part(patients, "train")),
        patients,
        keep=["patient_id"],
    )


def heart_failure_forest_training(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Train and save the heart failure forest, and score all labelled patient records."""
    release = release_heart_forest(spark, data_dir, ModelStore(spark, store_dir))
    failure_prob = release.model.probability_of("Y").alias("p_failure")
    return release.predictions.select(
        "patient_id", "heartfailure", "split", failure_prob, "predicted"
    )


def forest_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the nine features by impurity-based importance in a forest fitted on all labelled patient records."""
    return impurity_importance(
        spark, fit_heart_forest(load_labelled_patients(spark, data_dir))
    )


def heart_model_versioning(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Save two forests as successive versions, and compare their predicted probabilities before and after reloading.

    Each reloaded model receives the feature columns in reverse order and without the label, to simulate new data.
    """
    patients = load_labelled_patients(spark, data_dir)
    store = ModelStore(spark, store_dir)
    forests = [fit_heart_forest(patients, seed) for seed in (SEED, SEED + 1)]
    versions = [store.save(MODEL_NAME, forest).version for forest in forests]
    latest_version = store.entry(MODEL_NAME)["latest_version"]

    def compare_with_reloaded(forest: Classifier, version: int) -> DataFrame:
        fitted_prob = forest.probability_of("Y").alias("p_fitted")
        unlabelled_df = forest.score(patients).select(
            *reversed(PATIENT_INPUTS), "patient_id", fitted_prob
        )
        reloaded_model = store.load(MODEL_NAME, version)
        return reloaded_model.score(unlabelled_df).select(
            "patient_id",
            F.lit(version).alias("model_version"),
            F.lit(version == latest_version).alias("is_latest"),
            "p_fitted",
            reloaded_model.probability_of("Y").alias("p_reloaded"),
        )

    previous_df, latest_df = map(compare_with_reloaded, forests, versions)
    return previous_df.unionByName(latest_df)


def heart_request_scoring(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Save a forest fitted on all labelled patient records, and use it to score the logged requests."""
    store = ModelStore(spark, store_dir)
    saved = store.save(
        MODEL_NAME, fit_heart_forest(load_labelled_patients(spark, data_dir))
    )
    calls = get_distinct_model_calls(
        read_table(spark, data_dir, "scoring_calls"), SERVICE_NAME
    )
    model = store.load(MODEL_NAME, saved.version)
    responses = score_requests(calls, model, REQUEST_FIELD_NAMES)
    return responses.select(
        "call_id",
        "record_no",
        "status",
        model.probability_of("Y").alias("p_failure"),
        "predicted",
    )
