"""Column profiling and role inference for the modelling tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from modelyard.features.roles import discover_roles
from modelyard.operators.bounded import create_local_dataframe
from modelyard.operators.cleaning import union_with_source
from modelyard.operators.profiling import profile
from modelyard.plans.sql_parts import expand_template
from modelyard.sources.tables import read_table_with_inferred_schema

_MODELLING_TABLES = ("tumors", "patients", "brake_history", "cars")
_KEYS_AND_LABELS = {
    "brake_history": ("event_id", "driver_type"),
    "patients": ("patient_id", "heartfailure"),
}


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each column of the modelling tables, reporting its data type, null count and table dimensions."""
    return union_with_source(
        {
            name: profile(read_table_with_inferred_schema(spark, data_dir, name))
            for name in _MODELLING_TABLES
        },
        "table_name",
    )


_PROFILE = """
SELECT '@' AS table_name, (cid + 1)::INT AS column_no, name AS column_name,
       replace(replace(lower(type), 'varchar', 'string'), 'integer', 'int') AS data_type,
       (SELECT count(*) FROM @) AS row_count, (count(*) OVER ())::INT AS column_count,
       (SELECT count(*) FROM @) - value AS null_count
FROM pragma_table_info('@') JOIN (UNPIVOT (SELECT count(COLUMNS(*)) FROM @) ON COLUMNS(*)) USING (name)
"""
TABLE_PROFILE_SQL = expand_template(_PROFILE, _MODELLING_TABLES, "UNION ALL")


def field_role_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the role that automated training would assign to each column of the brake history and patient tables."""
    rows = [
        (table, *field)
        for table, (key, label) in _KEYS_AND_LABELS.items()
        for field in discover_roles(
            read_table_with_inferred_schema(spark, data_dir, table), label, [key]
        )
    ]
    return create_local_dataframe(
        spark,
        rows,
        "table_name string, column_name string, field_role string, level_count bigint",
    )


_ROLES = """
SELECT '@' AS table_name, name AS column_name,
       CASE WHEN name IN ('event_id', 'patient_id') THEN 'key'
            WHEN name IN ('driver_type', 'heartfailure') THEN 'label'
            WHEN type <> 'VARCHAR' THEN 'numeric' WHEN value <= 100 THEN 'categorical' ELSE 'dropped'
       END AS field_role,
       CASE WHEN field_role IN ('label', 'categorical') THEN value END AS level_count
FROM pragma_table_info('@') JOIN (UNPIVOT (SELECT count(DISTINCT COLUMNS(*)) FROM @) ON COLUMNS(*)) USING (name)
"""
FIELD_ROLE_DISCOVERY_SQL = expand_template(_ROLES, _KEYS_AND_LABELS, "UNION ALL")
