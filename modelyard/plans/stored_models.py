"""Model store jobs: re-evaluating all stored versions and scoring requests with them."""

from __future__ import annotations

from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from modelyard.models.lifecycle import ModelRelease, reevaluate_store, release_model
from modelyard.models.store import ModelStore
from modelyard.operators.splits import part, split_exact
from modelyard.plans.brakes.events import SEED, load_labelled_events
from modelyard.plans.brakes.forests import DEPTH, fit_driver_forest
from modelyard.plans.patients.forests import (
    REQUEST_FIELD_NAMES,
    SERVICE_NAME,
    release_heart_forest,
)
from modelyard.plans.scoring_calls import get_distinct_model_calls
from modelyard.plans.tumors.boosting import release_pca_boosting
from modelyard.plans.tumors.samples import MALIGNANT
from modelyard.serving.responses import format_responses, group_by_call, score_requests
from modelyard.sources.tables import read_table
from modelyard.storage import materialize, write_atomically, unique_run_dir


class ModelRoute(NamedTuple):
    """Routing target for a call: the stored model version, its positive class and the request field name mapping."""

    name: str
    version: int | None
    positive: str
    spelling: Mapping[str, str] | None = None


def release_driver_forest(
    spark: SparkSession, data_dir: str, store: ModelStore, depth: int = DEPTH
) -> ModelRelease:
    """Fit a random forest on a stratified 70% of the brake events and save it with the rest as its test set."""
    events = split_exact(
        load_labelled_events(spark, data_dir),
        "event_id",
        0.7,
        SEED,
        strata=["driver_type"],
    )
    return release_model(
        store,
        "driver",
        fit_driver_forest(part(events, "train"), depth),
        events,
        keep=["event_id", "vin"],
    )


def stored_model_reevaluation(
    spark: SparkSession, data_dir: str, store_dir: str | None = None, depth: int = DEPTH
) -> DataFrame:
    """Save the heart, tumour and brake models with their test sets, then evaluate all versions using only the store."""
    store = ModelStore(spark, store_dir)
    jobs = (
        partial(release_driver_forest, depth=depth),
        release_heart_forest,
        release_pca_boosting,
    )
    # Train concurrently: each fit is a sequence of short Spark jobs with few tasks and would leave most cores idle.
    with ThreadPoolExecutor(len(jobs)) as pool:
        list(pool.map(lambda job: job(spark, data_dir, store), jobs))
    return reevaluate_store(store)


def score_calls_from_store(
    calls: DataFrame, store: ModelStore, routes: Mapping[str, ModelRoute], output: str
) -> DataFrame:
    """Route each call to a stored model by ``model_name``, score it and write one JSON response per call.

    Returns one row per record, or one row with ``record_no`` 0 for a bad request. Calls without a route are skipped.
    """
    record_dfs, response_dfs = [], []
    for model_name, route in routes.items():
        model = store.load(route.name, route.version)
        scored_df = materialize(
            score_requests(
                get_distinct_model_calls(calls, model_name), model, route.spelling
            )
        )
        response_dfs.append(format_responses(group_by_call(scored_df, model.classes)))
        name_col = F.lit(model_name).alias("model_name")
        p_positive = model.probability_of(route.positive).alias("p_positive")
        record_dfs.append(
            scored_df.select(
                "call_id", "record_no", name_col, "status", p_positive, "predicted"
            )
        )
    write_atomically(
        store.spark, output, reduce(DataFrame.union, response_dfs).write.json
    )
    return reduce(DataFrame.union, record_dfs)


def trained_model_request_scoring(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Train and save the heart and tumour models, then score the logged requests with those exact versions."""
    store = ModelStore(spark, store_dir)
    saved_heart, saved_tumor = (
        train(spark, data_dir, store).saved
        for train in (release_heart_forest, release_pca_boosting)
    )
    routes = {
        SERVICE_NAME: ModelRoute(
            saved_heart.name, saved_heart.version, "Y", REQUEST_FIELD_NAMES
        ),
        "tumor_logit": ModelRoute(saved_tumor.name, saved_tumor.version, MALIGNANT),
    }
    calls = read_table(spark, data_dir, "scoring_calls")
    return score_calls_from_store(
        calls, store, routes, output or unique_run_dir(spark, "responses")
    )
