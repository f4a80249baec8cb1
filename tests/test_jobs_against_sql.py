"""Verify that every job with a reference SQL query returns the same result as that query in DuckDB."""

from __future__ import annotations

import inspect
from concurrent.futures import ThreadPoolExecutor

import pytest

from modelyard.cli import discover_jobs
from tests.support import assert_matches_sql, get_physical_plan

JOBS = discover_jobs()
REFERENCE_SQL = {
    name: statement
    for name, job in JOBS.items()
    if (statement := getattr(inspect.getmodule(job), f"{name.upper()}_SQL", None))
}


def check(spark, data_dir, name):
    result = JOBS[name](spark, data_dir)
    assert "Cartesian" not in get_physical_plan(
        result
    ) and "NestedLoop" not in get_physical_plan(result)
    assert_matches_sql(result, data_dir, REFERENCE_SQL[name])


class TestJobs:
    @pytest.fixture(scope="class")
    @classmethod
    def checks(cls, spark, request):
        """Submit all selected checks to a thread pool, since one job leaves most cores idle on these small tables."""
        cases = [
            item.callspec.params for item in request.session.items if item.cls is cls
        ]
        pool = ThreadPoolExecutor(4)
        yield {
            (case["name"], case["data"]): pool.submit(
                check, spark, request.getfixturevalue(case["data"]), case["name"]
            )
            for case in cases
        }
        pool.shutdown(cancel_futures=True)

    @pytest.mark.parametrize("name", REFERENCE_SQL)
    @pytest.mark.parametrize("data", ["small_data", "awkward_data", "empty_data"])
    def test_matches_reference_sql(self, checks, name, data):
        checks[name, data].result()


@pytest.mark.parametrize(
    "name",
    [
        "abs_events_stacked",
        "brake_stratified_split",
        "label_encoding_roundtrip",
        "tumor_area_by_diagnosis",
        "tumor_lift_table",
        "tumor_quartile_summary",
        "upload_text_key_join",
    ],
)
def test_matches_reference_sql_without_auto_broadcast(
    spark, awkward_data, nothing_is_small, name
):
    check(spark, awkward_data, name)
