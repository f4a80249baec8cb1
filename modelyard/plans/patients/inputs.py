"""Profiling, splitting and feature encoding for patient records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from modelyard.features.levels import MISSING_TEXT, LevelIndex
from modelyard.operators.profiling import describe
from modelyard.operators.splits import split_by_weights
from modelyard.plans.sql_parts import keyed_uniform_sql, expand_template
from modelyard.sources.tables import PATIENT_INPUTS, read_table

_FLAG_COLUMNS = {
    "sex": "sex_flags",
    "familyhistory": "familyhistory_flags",
    "smokerlast5yrs": "smoker_flags",
}
_STRING_COLUMNS = ("heartfailure", *_FLAG_COLUMNS)
_NUMERIC_COLUMNS = [name for name in PATIENT_INPUTS if name not in _STRING_COLUMNS]


def patient_column_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute count, mean, stddev, min and max for each non-ID column, exposing sentinel values such as age 999."""
    return describe(read_table(spark, data_dir, "patients").drop("patient_id"))


_NUMERIC_STATS_TEMPLATE = """SELECT '@' AS column_name, count(@) AS value_count, avg(@) AS mean_value,
    stddev_samp(@) AS stddev_value, min(@)::DOUBLE AS min_value, max(@)::DOUBLE AS max_value FROM patients"""
_STRING_STATS_TEMPLATE = """SELECT '@' AS column_name, count(@) AS value_count, min(@) AS min_text, max(@) AS max_text
    FROM patients"""
PATIENT_COLUMN_STATISTICS_SQL = f"""
({expand_template(_NUMERIC_STATS_TEMPLATE, _NUMERIC_COLUMNS, " UNION ALL ")}) UNION ALL BY NAME ({expand_template(_STRING_STATS_TEMPLATE, _STRING_COLUMNS, " UNION ALL ")})
"""


def heart_failure_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bar chart data: row count, heart failure count and rate per level of each categorical feature."""
    labelled_df = read_table(spark, data_dir, "patients").filter(
        "heartfailure IN ('Y', 'N')"
    )
    failures = F.count_if(F.col("heartfailure") == "Y")
    return (
        labelled_df.unpivot("heartfailure", list(_FLAG_COLUMNS), "input_name", "level")
        .groupBy("input_name", "level")
        .agg(
            F.count("*").alias("row_count"),
            failures.alias("failures"),
            (failures / F.count("*")).alias("rate"),
        )
    )


HEART_FAILURE_BY_CATEGORY_SQL = expand_template(
    """SELECT '@' AS input_name, @ AS level, count(*) AS row_count, count(*) FILTER (heartfailure = 'Y') AS failures,
              failures / row_count AS rate
       FROM patients WHERE heartfailure IN ('Y', 'N') GROUP BY @""",
    _FLAG_COLUMNS,
    " UNION ALL ",
)


def patient_three_way_split(
    spark: SparkSession,
    data_dir: str,
    weights: tuple[float, ...] = (0.6, 0.2, 0.2),
    seed: int = 24,
) -> DataFrame:
    """Split patients into train, validation and test sets in approximately the proportions of ``weights``.

    Passing two weights omits the validation set.
    """
    split_names = (
        ("train", "test") if len(weights) == 2 else ("train", "validation", "test")
    )
    patients = read_table(spark, data_dir, "patients").select(
        "patient_id", "heartfailure"
    )
    return split_by_weights(
        patients, ["patient_id"], dict(zip(split_names, weights, strict=True)), seed
    )


PATIENT_THREE_WAY_SPLIT_SQL = f"""
SELECT patient_id, heartfailure, CASE WHEN u < 0.6 THEN 'train' WHEN u < 0.8 THEN 'validation' ELSE 'test' END AS split
FROM (SELECT *, {keyed_uniform_sql(24, "patient_id")} AS u FROM patients)
"""


def vectorize_patients(patients: DataFrame, level_index: LevelIndex) -> DataFrame:
    """Encode the label and categorical features with a fitted index and assemble the nine features into a vector."""
    indexed_df = level_index.encode(patients, {name: name for name in _STRING_COLUMNS})
    features_sql = ", ".join(f"double({name})" for name in PATIENT_INPUTS)
    return indexed_df.selectExpr(
        "patient_id",
        "heartfailure AS label_index",
        f"array({features_sql}) AS features",
    )


def patient_feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vectorize patients with no missing values, encoding each string column's most frequent level as 0."""
    complete_df = read_table(spark, data_dir, "patients").dropna()
    return vectorize_patients(complete_df, LevelIndex.fit(complete_df, _STRING_COLUMNS))


_INDEX = """(SELECT place FROM (SELECT @ AS level, row_number() OVER (ORDER BY count(*) DESC, @) - 1 AS place
                                FROM used GROUP BY @) WHERE level = u.@) AS @"""
PATIENT_FEATURE_VECTORS_SQL = f"""
WITH used AS (FROM patients WHERE COLUMNS(*) IS NOT NULL)
SELECT patient_id, heartfailure::INT AS label_index, [{expand_template("@::DOUBLE", PATIENT_INPUTS)}] AS features
FROM (SELECT * REPLACE ({expand_template(_INDEX, _STRING_COLUMNS)}) FROM used u)
"""


def patient_category_indicators(
    spark: SparkSession, data_dir: str, also: tuple[str, ...] = ()
) -> DataFrame:
    """One-hot encode the categorical features and any numeric columns listed in ``also``."""
    output_cols = _FLAG_COLUMNS | {name: f"{name}_flags" for name in also}
    patients = read_table(spark, data_dir, "patients")
    df = patients.select(
        "patient_id", *(patients[name].cast("string") for name in output_cols)
    ).fillna(MISSING_TEXT)
    return (
        LevelIndex.fit(df, list(output_cols))
        .indicators(df, output_cols)
        .select("patient_id", *output_cols.values())
    )


_LEVELS = """coalesce(@, '$NNUULL') AS own_@, (SELECT list(level ORDER BY n DESC, level)
    FROM (SELECT coalesce(@, '$NNUULL') AS level, count(*) AS n FROM patients GROUP BY level)) AS all_@"""
_FLAGS = ", ".join(
    f"[(l = own_{name})::INT FOR l IN all_{name}] AS {flags}"
    for name, flags in _FLAG_COLUMNS.items()
)
PATIENT_CATEGORY_INDICATORS_SQL = f"""
SELECT patient_id, {_FLAGS} FROM (SELECT patient_id, {expand_template(_LEVELS, _FLAG_COLUMNS)} FROM patients)
"""
