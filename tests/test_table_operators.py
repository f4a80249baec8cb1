"""Tests for joins, bounded collects, cleaning transforms and user-defined functions."""

from __future__ import annotations

from math import nan

import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from modelyard.operators import cleaning
from modelyard.operators.bounded import collect_bounded, create_local_dataframe
from modelyard.operators.joins import lookup_join, salted_join
from modelyard.operators.user_code import map_rows, register_function
from modelyard.plans.sightings import times_ten
from modelyard.session import temporary_settings
from tests.support import assert_same_rows, get_physical_plan


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame and a lookup table that is missing some of its keys.

    Half of the rows share one join key and a quarter have a null key.
    """
    key_expr = "CASE WHEN id % 2 = 0 THEN 7 WHEN id % 4 = 1 THEN id END AS key"
    lookup_df = spark.range(3000).selectExpr("id AS key", "-id AS found")
    return spark.range(0, 4000, numPartitions=4).selectExpr("id", key_expr), lookup_df


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_unsalted_join(skewed, how):
    skewed_df, lookup_df = skewed
    assert_same_rows(
        salted_join(skewed_df, lookup_df, "key", how),
        skewed_df.join(lookup_df, "key", how),
    )


def test_large_lookup_join_avoids_broadcast_and_partition_skew(
    spark, skewed, nothing_is_small
):
    with temporary_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        joined_df = lookup_join(*skewed, "key")
        partition_sizes = [
            count
            for _, count in joined_df.groupBy(F.spark_partition_id()).count().collect()
        ]
    assert "Broadcast" not in get_physical_plan(joined_df)
    assert sum(partition_sizes) == 4000 and max(partition_sizes) < 4000 / 3


def test_collect_bounded_raises_instead_of_truncating(spark):
    assert len(collect_bounded(spark.range(5), "ids", limit=5)) == 5
    with pytest.raises(ValueError, match="more than 5 ids"):
        collect_bounded(spark.range(6), "ids", limit=5)


def test_normalizes_column_names_and_preserves_values_as_strings(spark):
    df = create_local_dataframe(spark, [(1, 2.5)], "`a b c` int, `d.e` double")
    normalized_df = cleaning.normalize_names(df, ".").transform(cleaning.stringify_all)
    assert normalized_df.first().asDict() == {"a.b.c": "1", "d.e": "2.5"}


def test_renaming_rejects_unknown_columns_and_collisions(spark):
    df = create_local_dataframe(spark, [], "`a b` int, A_B int")
    with pytest.raises(ValueError, match="collide"):
        cleaning.normalize_names(df)
    with pytest.raises(ValueError, match="no such columns: typo"):
        cleaning.rename_columns(df, {"typo": "x"})


def test_column_range_is_inclusive(spark):
    df = create_local_dataframe(spark, [], "a int, b int, c int, d int")
    assert (
        cleaning.column_range(df, "b", "c")
        == cleaning.column_range(df, 1, 2)
        == ["b", "c"]
    )
    with pytest.raises(ValueError, match="not a run"):
        cleaning.column_range(df, "c", "b")


def test_expand_array_to_columns_preserves_element_type(spark):
    df = create_local_dataframe(
        spark, [(1, [5, 6]), (2, [7])], "id int, fields array<bigint>"
    )
    expanded_df = cleaning.expand_array_to_columns(df, "fields", ["a", "b"])
    assert expanded_df.dtypes == [("id", "int"), ("a", "bigint"), ("b", "bigint")]
    assert expanded_df.collect() == [(1, 5, 6), (2, 7, None)]


def test_registered_int_udf_rejects_string_argument(spark):
    register_function(spark, "tenfold", times_ten, ["int"], "bigint")
    assert spark.sql("SELECT tenfold(2147483647)").first()[0] == 21474836470
    with pytest.raises(PythonException, match=r"tenfold takes \(int\)"):
        spark.sql("SELECT tenfold('3')").collect()


def test_map_rows_preserves_large_integers_nans_and_nulls(spark):
    df = create_local_dataframe(
        spark, [(2**53 + 1, nan), (2, None), (3, 1.0)], "id bigint, x double"
    )
    schema = StructType.fromDDL("id bigint, x double, is_null boolean")
    mapped_df = map_rows(
        df,
        lambda row: None if row["id"] == 3 else row | {"is_null": row["x"] is None},
        schema,
    )
    assert_same_rows(mapped_df, [(2**53 + 1, nan, False), (2, None, True)])
