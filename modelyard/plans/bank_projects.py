"""Jobs over a lender's project data, exported as nested JSON with one project per line."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from modelyard.operators.bounded import create_local_dataframe
from modelyard.operators.summaries import count_by, top_groups
from modelyard.operators.user_code import sql_over_views
from modelyard.plans.sql_parts import PROJECTS_CTE
from modelyard.sources.json_lines import (
    infer_json_lines,
    parse_json_lines,
    read_json_lines,
)
from modelyard.sources.tables import read_table

PROJECT_SCHEMA = (
    "id string, title string, borrower string, regionname string, amount bigint,"
    " sector array<struct<Name: string>>, summary struct<body: string>"
)


def describe_export(
    spark: SparkSession, path: str, view: str = "bank_export"
) -> DataFrame:
    """Infer an export's schema, register its records as the temporary view ``view``, and list each field and type."""
    schema = infer_json_lines(spark, path)
    read_json_lines(spark, path, schema).createOrReplaceTempView(view)
    return create_local_dataframe(
        spark,
        schema.listed(),
        "field_path string, inferred_type string, value_count bigint",
    )


def count_export_by_region(spark: SparkSession, export_path: str) -> DataFrame:
    """Register a JSON Lines export as the view ``bank_projects``, and count its projects per region."""
    projects_df = read_json_lines(spark, export_path, PROJECT_SCHEMA)
    regions_df = sql_over_views(
        spark, "SELECT regionname FROM bank_projects", bank_projects=projects_df
    )
    return count_by(regions_df, "regionname", "project_count")


def load_projects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the stored export and return the well-formed records with their ``line_id``."""
    return parse_json_lines(
        read_table(spark, data_dir, "bank_project_lines"), "line_text", PROJECT_SCHEMA
    )


def top_project_regions(
    spark: SparkSession, data_dir: str, count: int = 2
) -> DataFrame:
    """Return the regions with the most projects."""
    top_regions_df = top_groups(
        load_projects(spark, data_dir), "regionname", "project_count", count
    )
    return top_regions_df.select("place", "regionname", "project_count")


TOP_PROJECT_REGIONS_SQL = f"""
WITH {PROJECTS_CTE}
SELECT row_number() OVER (ORDER BY count(*) DESC, regionname NULLS LAST)::INT AS place, regionname,
       count(*) AS project_count
FROM projects GROUP BY regionname QUALIFY place <= 2
"""


def bank_project_sector_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each project's ID, borrower and sector names, preserving sector order."""
    projects_df = load_projects(spark, data_dir)
    return projects_df.selectExpr(
        "line_id", "id AS project_id", "borrower", "sector.Name AS sector_names"
    )


BANK_PROJECT_SECTOR_NAMES_SQL = f"""
WITH {PROJECTS_CTE}
SELECT line_id, id AS project_id, borrower, sector_names FROM projects
"""


def sector_counts_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count projects per region and sector, deduplicating sectors within each project."""
    return (
        load_projects(spark, data_dir)
        .selectExpr(
            "regionname",
            "explode(array_distinct(array_compact(sector.Name))) AS sector_name",
        )
        .groupBy("regionname", "sector_name")
        .agg(F.count("*").alias("project_count"))
    )


SECTOR_COUNTS_BY_REGION_SQL = f"""
WITH {PROJECTS_CTE}
SELECT *, count(*) AS project_count
FROM (SELECT regionname, unnest(list_distinct(sector_names)) AS sector_name FROM projects) GROUP BY ALL
"""
