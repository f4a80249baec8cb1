"""Tuning, persistence and batch scoring for the random forest that classifies brake events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from modelyard.features.preparation import fit_dummy_coded
from modelyard.models.classifier import Classifier, train
from modelyard.models.forest_sweep import BinnedForest
from modelyard.models.lifecycle import ModelRelease, release_model
from modelyard.models.proximity import find_nearest_by_proximity
from modelyard.models.store import ModelStore, SavedVersion
from modelyard.models.tuning import (
    Bootstrap,
    CrossValidation,
    TuningResult,
    build_param_grid,
    tune,
)
from modelyard.operators.bounded import create_local_dataframe
from modelyard.operators.splits import part, split_exact
from modelyard.operators.validation import is_valid
from modelyard.plans.brakes.events import (
    DRIVER_TYPES,
    INPUT_RULES,
    SEED,
    SIGNATURE,
    class_probability_columns,
    load_labelled_events,
    load_new_events,
)
from modelyard.sources.csv_files import write_csv
from modelyard.storage import materialize, unique_run_dir

MODEL_NAME = "driver_forest"
# On 200,000 events, held-out accuracy improves up to this depth, plateaus, and degrades beyond 16.
DEPTH = 13
FEATURES_PER_SPLIT = (2, 7, 12)


def forest(depth: int = DEPTH) -> BinnedForest:
    """Return the base random forest configuration for brake events."""
    return BinnedForest(trees=50, depth=depth, seed=SEED)


def tune_and_release(
    events: DataFrame,
    resampling: CrossValidation | Bootstrap,
    store: ModelStore,
    depth: int = DEPTH,
) -> tuple[TuningResult, ModelRelease]:
    """Tune the number of features per split on the training set, refit, and save the model with the test set."""
    train_df = part(events, "train")
    preprocessor = fit_dummy_coded(train_df, SIGNATURE.inputs)
    param_grid = build_param_grid(forest(depth), inputs_per_split=FEATURES_PER_SPLIT)
    tuning = tune(
        train_df,
        "event_id",
        "driver_type",
        DRIVER_TYPES,
        preprocessor,
        param_grid,
        resampling,
    )
    release = release_model(
        store, MODEL_NAME, tuning.model, events, keep=["event_id", "vin"]
    )
    release.saved.report("tuning", tuning.summary())
    return tuning, release


def driver_forest_training(
    spark: SparkSession, data_dir: str, store_dir: str | None = None, depth: int = DEPTH
) -> DataFrame:
    """Tune the forest with 3 repeats of 10-fold cross-validation on a stratified 70% split, and score every event."""
    events = split_exact(
        load_labelled_events(spark, data_dir),
        "event_id",
        0.7,
        SEED,
        strata=["driver_type"],
    )
    cross_validation = CrossValidation(10, repeats=3, seed=SEED)
    _, release = tune_and_release(
        events, cross_validation, ModelStore(spark, store_dir), depth
    )
    return release.predictions.select(
        "event_id",
        "vin",
        "driver_type",
        "split",
        *class_probability_columns(),
        "predicted",
    )


def driver_forest_bootstrap_tuning(
    spark: SparkSession, data_dir: str, store_dir: str | None = None, depth: int = DEPTH
) -> DataFrame:
    """Tune the forest on 25 bootstrap resamples of a random 70% split, and return all out-of-bag metrics."""
    events = split_exact(
        load_labelled_events(spark, data_dir), "event_id", 0.7, SEED, rounding="nearest"
    )
    tuning, release = tune_and_release(
        events, Bootstrap(25, SEED), ModelStore(spark, store_dir), depth
    )
    train_rows = release.saved.read_report("splits")["train"]["rows"]
    rows = [
        (
            trial.learner.inputs_per_split,
            resample_no,
            train_rows,
            score.held_out,
            accuracy,
            kappa,
            trial is tuning.best,
        )
        for trial in tuning.trials
        for resample_no, (score, accuracy, kappa) in enumerate(
            zip(
                trial.scores,
                trial.figures("accuracy"),
                trial.figures("kappa"),
                strict=True,
            ),
            start=1,
        )
    ]
    schema = (
        "inputs_per_split int, resample_no int, train_rows bigint, left_out bigint,"
        " accuracy double, kappa double, chosen boolean"
    )
    return create_local_dataframe(spark, rows, schema)


def load_valid_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the labelled events that pass the input validation rules used for scoring."""
    return load_labelled_events(spark, data_dir).filter(is_valid(INPUT_RULES))


def fit_driver_forest(events: DataFrame, depth: int = DEPTH) -> Classifier:
    """Fit the forest on all the given events with default hyperparameters."""
    return train(
        events,
        "driver_type",
        DRIVER_TYPES,
        fit_dummy_coded(events, SIGNATURE.inputs),
        forest(depth),
    )


def save_driver_forest(
    spark: SparkSession, data_dir: str, store: ModelStore, depth: int = DEPTH
) -> SavedVersion:
    """Fit the forest on all valid historical events and save it to the model store."""
    return store.save(
        MODEL_NAME, fit_driver_forest(load_valid_history(spark, data_dir), depth)
    )


def classify_events(
    events: DataFrame, store: ModelStore, version: int | None = None
) -> DataFrame:
    """Predict classes and probabilities with a saved forest. Invalid events are kept but not scored."""
    validated_df = events.withColumn("is_valid", is_valid(INPUT_RULES))
    scored_df = store.load(MODEL_NAME, version).score(
        validated_df, only=F.col("is_valid")
    )
    return scored_df.select(
        "event_id", "vin", "is_valid", *class_probability_columns(), "predicted"
    )


def new_brake_event_classification(
    spark: SparkSession, data_dir: str, store_dir: str | None = None, depth: int = DEPTH
) -> DataFrame:
    """Save a forest fitted on historical events, then load it to classify each new event."""
    store = ModelStore(spark, store_dir)
    saved = save_driver_forest(spark, data_dir, store, depth)
    return classify_events(load_new_events(spark, data_dir), store, saved.version)


def vehicle_driving_style(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    target: str | None = None,
    depth: int = DEPTH,
) -> DataFrame:
    """Average class probabilities over each vehicle's valid new events and select the most likely driving style.

    The deduplicated, scored events are written to ``target`` as CSV, with all source columns before the scores.
    """
    model = save_driver_forest(
        spark, data_dir, ModelStore(spark, store_dir), depth
    ).load()
    events = load_new_events(spark, data_dir)
    prob_cols = [f"p_{name}" for name in DRIVER_TYPES]
    scored_df = model.score(events, only=is_valid(INPUT_RULES))
    scored_df = materialize(
        scored_df.select(*events.columns, *class_probability_columns(), "predicted")
    )
    write_csv(
        scored_df.filter("predicted IS NOT NULL"),
        target or unique_run_dir(spark, "scored-events"),
    )

    counts = F.count("*").alias("event_count"), F.count("predicted").alias(
        "scored_events"
    )
    vehicle_stats = (
        scored_df.filter("vin != ''")
        .groupBy("vin")
        .agg(*counts, *(F.avg(name).alias(name) for name in prob_cols))
    )
    style_exprs = (
        F.when(F.col(f"p_{name}") == F.greatest(*prob_cols), name)
        for name in DRIVER_TYPES
    )
    return vehicle_stats.withColumn("driving_style", F.coalesce(*style_exprs))


def forest_proximity_neighbours(
    spark: SparkSession, data_dir: str, k: int = 5, depth: int = DEPTH
) -> DataFrame:
    """Find each new event's ``k`` nearest historical events by random forest proximity, to explain its prediction.

    Neighbours are ranked by the number of trees in which they share the event's leaf, with ties broken by ID.
    An invalid event cannot be assigned to a leaf and yields one row with null neighbour columns.
    """
    history = load_valid_history(spark, data_dir)
    events = load_new_events(spark, data_dir).withColumn(
        "is_valid", is_valid(INPUT_RULES)
    )
    model = fit_driver_forest(history, depth)
    valid_df = events.filter("is_valid")
    neighbours = find_nearest_by_proximity(
        model, valid_df, "event_id", history, ["event_id", "driver_type"], k
    )
    return (
        events.select("event_id", "is_valid")
        .join(neighbours, "event_id", "left")
        .selectExpr(
            "event_id",
            "is_valid",
            "place",
            "neighbour.event_id AS neighbour_id",
            "neighbour.driver_type AS neighbour_type",
            "shared_trees",
            "proximity",
        )
    )
