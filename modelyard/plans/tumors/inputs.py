"""Export, split, encoding and feature transformation jobs for the tumour table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from modelyard import storage
from modelyard.features.levels import LevelIndex
from modelyard.features.preparation import (
    InsufficientRowsError,
    fit_principal_components,
    fit_scaled,
)
from modelyard.functions.numbers import all_finite
from modelyard.operators.bounded import create_local_dataframe
from modelyard.operators.cleaning import split_labels_and_features
from modelyard.operators.splits import part, split_by_weights
from modelyard.plans.sql_parts import keyed_uniform_sql, expand_template, present
from modelyard.plans.tumors.samples import with_exact_holdout
from modelyard.sources.csv_files import export_csv, import_csv
from modelyard.sources.tables import TUMOR_FEATURES, read_table


def tumor_export_and_rejoin(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export labels and features as separate CSV tables under ``output``, then read them back and join on id.

    The result equals the source table, which shows that the export is lossless.
    """
    output_dir = output or storage.unique_run_dir(spark, "tumor-export")
    labels, features = split_labels_and_features(
        read_table(spark, data_dir, "tumors"), "id", "diagnosis"
    )
    export_csv(labels, f"{output_dir}/labels")
    export_csv(features, f"{output_dir}/features")
    return import_csv(spark, f"{output_dir}/labels", labels.schema).join(
        import_csv(spark, f"{output_dir}/features", features.schema), "id"
    )


TUMOR_EXPORT_AND_REJOIN_SQL = "SELECT * FROM tumors"


def tumor_exact_holdout(
    spark: SparkSession, data_dir: str, fraction: float = 0.35, seed: int = 143
) -> DataFrame:
    """Deterministically assign exactly ``fraction`` of the samples, rounded up, to the test set."""
    return with_exact_holdout(
        read_table(spark, data_dir, "tumors").select("id", "diagnosis"), fraction, seed
    )


TUMOR_EXACT_HOLDOUT_SQL = f"""
SELECT id, diagnosis,
       if(row_number() OVER (ORDER BY {keyed_uniform_sql(143, "id")}, id) <= (35 * count(*) OVER () + 99) // 100, 'test', 'train')
           AS split
FROM tumors
"""


def label_encoding_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index diagnoses by training set frequency, then decode them. Rows with unseen labels are dropped."""
    labels = read_table(spark, data_dir, "tumors").select("id", "diagnosis")
    tumors = split_by_weights(labels, ["id"], {"train": 0.7, "test": 0.3}, seed=6)
    index = LevelIndex.fit(part(tumors, "train"), ["diagnosis"])
    encoded = index.encode(tumors, {"diagnosis": "label_index"}, skip_unseen=True)
    return index.decode(encoded, "diagnosis", "label_index", "decoded").select(
        "id", "split", "label_index", "decoded"
    )


LABEL_ENCODING_ROUNDTRIP_SQL = f"""
WITH used AS (SELECT id, diagnosis, if({keyed_uniform_sql(6, "id")} < 0.7, 'train', 'test') AS split FROM tumors)
SELECT id, split, label_index, diagnosis AS decoded
FROM used JOIN (SELECT diagnosis, (row_number() OVER (ORDER BY count(*) DESC, diagnosis) - 1)::INT AS label_index
                FROM used WHERE split = 'train' AND diagnosis IS NOT NULL GROUP BY diagnosis) USING (diagnosis)
"""


def tumor_unit_scaling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scale each feature to unit standard deviation without centring, so zeros are preserved."""
    tumors = read_table(spark, data_dir, "tumors")
    return fit_scaled(tumors, TUMOR_FEATURES).as_columns(tumors, keep=["id"])


TUMOR_UNIT_SCALING_SQL = f"""
SELECT id, {expand_template("if(min(@) OVER () < max(@) OVER (), @ / stddev_samp(@) OVER (), @ * 0) AS @")}
FROM (SELECT id, {expand_template(present("@") + " AS @")} FROM tumors)
"""


def tumor_principal_components(
    spark: SparkSession,
    data_dir: str,
    num_components: int = 10,
    output: str | None = None,
) -> DataFrame:
    """Project samples with no missing features onto the top ``num_components`` principal components.

    The means and components are saved as JSON to ``output`` and can be loaded with ``Preparation.from_dict``.
    """
    complete_rows = read_table(spark, data_dir, "tumors").filter(
        all_finite(TUMOR_FEATURES)
    )
    try:
        pca = fit_principal_components(complete_rows, TUMOR_FEATURES, num_components)
    except InsufficientRowsError:
        return create_local_dataframe(
            spark,
            [],
            ", ".join(
                ["id bigint", *(f"pc{k + 1} double" for k in range(num_components))]
            ),
        )
    storage.write_json(
        spark,
        output or f"{storage.unique_run_dir(spark, 'components')}.json",
        pca.to_dict(),
    )
    return pca.as_columns(complete_rows, keep=["id"])
