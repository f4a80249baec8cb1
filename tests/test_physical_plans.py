"""Tests for the physical plan properties that determine job cost on large tables."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from modelyard.cli import discover_jobs
from modelyard.functions.json_values import parse_document
from modelyard.models import proximity
from modelyard.operators import joins
from tests.support import get_physical_plan

JOBS = discover_jobs()


def get_final_plan(df):
    df.collect()
    return get_physical_plan(df).split("== Initial Plan ==")[0]


@pytest.mark.parametrize(
    "name",
    [
        "bank_project_sector_names",
        "brake_bootstrap_resamples",
        "brake_imputation",
        "brake_input_validation",
        "brake_stratified_split",
        "patient_feature_vectors",
        "patient_three_way_split",
        "tumor_logit_scoring",
        "tumor_network_scoring",
    ],
)
def test_row_wise_jobs_scan_once_without_shuffle_or_python_udfs(
    spark, small_data, name
):
    plan = get_physical_plan(JOBS[name](spark, small_data))
    assert plan.count("FileScan") == 1
    assert " Exchange " not in plan and "Python" not in plan


@pytest.mark.parametrize(
    "name", ["brake_event_summaries", "metrics_by_threshold", "roc_and_pr_points"]
)
def test_multiple_results_share_one_scan(spark, small_data, name):
    assert get_final_plan(JOBS[name](spark, small_data)).count("FileScan") == 1


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, small_data):
    assert "EqualTo(dep_delay,2.0)" in get_physical_plan(
        JOBS["flights_by_departure_delay"](spark, small_data)
    )
    pruned_schema = (
        "ReadSchema: struct<tailnum:string,arr_delay:double,distance_miles:double>"
    )
    assert pruned_schema in get_physical_plan(
        JOBS["aircraft_delay_summary"](spark, small_data)
    )


@pytest.mark.parametrize("name", ["sector_counts_by_region", "request_signature_check"])
def test_json_is_parsed_once(spark, small_data, name):
    single_parse_plan = get_physical_plan(
        spark.range(1).select(
            parse_document(F.col("id").cast("string")).alias("document")
        )
    )
    assert get_physical_plan(JOBS[name](spark, small_data)).count(
        "parseJson"
    ) == single_parse_plan.count("parseJson")


def test_batting_career_order_scans_and_shuffles_once(spark, small_data):
    lineage = (
        JOBS["batting_career_order"](spark, small_data)
        ._jdf.queryExecution()
        .toRdd()
        .toDebugString()
    )
    assert lineage.count("ShuffledRowRDD") == lineage.count("FileScanRDD") == 1


def test_sample_key_join_avoids_broadcast_and_scales_partition_count(
    spark, monkeypatch
):
    monkeypatch.setattr(joins, "_ROWS_PER_TASK", 15)
    monkeypatch.setattr(joins, "parallelism", lambda spark: 2)
    for num_rows in (30, 120):
        for split_df in joins.split_by_sample_keys(
            spark.range(num_rows), spark.range(0, num_rows, 2), "id"
        ):
            assert "Broadcast" not in get_final_plan(split_df)
            assert (split_df.rdd.getNumPartitions(), split_df.count()) == (
                num_rows // 10,
                num_rows // 2,
            )


def test_proximity_search_salts_skewed_band_join_key(spark):
    routes_df = spark.range(1000).selectExpr(
        "array(2 * id) AS route", "array(id) AS members"
    )
    query_df = routes_df.selectExpr("route AS asked").limit(1)
    joined_df = proximity._find_matches_within_distance(
        query_df,
        routes_df,
        proximity._LeafIndexLayout(trees=2, leaf_bits=1),
        bands=2,
        reach=2,
    )
    assert re.search(
        r"Join \[shared#\d+, _salt#", get_physical_plan(joined_df)
    ) and "SPARK_PARTITION_ID" in get_physical_plan(joined_df)


@pytest.mark.parametrize("name", ["flights_head_and_tail", "top_project_regions"])
def test_top_n_avoids_global_sort(spark, small_data, name):
    plan = get_physical_plan(JOBS[name](spark, small_data))
    assert "TakeOrderedAndProject" in plan and "rangepartitioning" not in plan
