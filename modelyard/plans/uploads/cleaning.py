"""Normalise the column names of uploaded files and ingest the files into a single typed table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from modelyard.plans.sql_parts import (
    UPLOADED_TUMORS,
    UPLOADS_CTE,
    expand_template,
    field,
)
from modelyard.plans.uploads.inspection import load_stored_uploads
from modelyard.sources.tables import TUMOR_INPUTS, table_path, write_table
from modelyard.sources.uploads import (
    UploadResult,
    Uploads,
    lacks,
    read_uploads,
    duplicate_column_check,
)
from modelyard.storage import unique_run_dir

TUMOR_COLUMNS = {"id": "bigint", "diagnosis": "string", **TUMOR_INPUTS}

# The three feature columns whose names contain a space in laboratory files.
RENAMES = {
    "concave points_mean": "concave_points_mean",
    "concave points_se": "concave_points_se",
    "concave points_worst": "concave_points_worst",
}


def parse_uploaded_tumors(uploads: Uploads) -> DataFrame:
    """Parse all records into the tumour schema, matching each file's columns by normalised name in any order."""
    return uploads.normalized().table(TUMOR_COLUMNS)


def ingest_uploads(uploads: Uploads, output: str) -> DataFrame:
    """Write the typed samples to ``output/tumors`` and rejected lines to ``output/rejected_lines``."""
    uploads.rejected_lines().write.parquet(f"{output}/rejected_lines")
    return write_table(parse_uploaded_tumors(uploads), f"{output}/tumors")


def tumor_csv_ingest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest the stored uploads into a single typed table and quarantine malformed lines."""
    return ingest_uploads(
        load_stored_uploads(spark, data_dir),
        output or unique_run_dir(spark, "tumor-ingest"),
    )


TUMOR_CSV_INGEST_SQL = f"WITH {UPLOADS_CTE} {UPLOADED_TUMORS}"


def refine_uploads(
    spark: SparkSession, source: str, output: str | None = None, overwrite: bool = False
) -> UploadResult:
    """Rename the columns in ``RENAMES``, keeping all values as strings. Write CSV if ``output`` is set.

    Files that lack one of those columns, or have duplicate names after renaming, are rejected and reported.
    A missing ``source`` is an error, as is an existing ``output`` unless ``overwrite`` is set.
    """
    complete_uploads, missing_column_rejects = read_uploads(spark, source).refuse(
        lacks(list(RENAMES))
    )
    cleaned_uploads, duplicate_column_rejects = complete_uploads.renamed(
        RENAMES
    ).refuse(duplicate_column_check())
    if output is not None:
        cleaned_uploads.write(output, overwrite)
    records = cleaned_uploads.table(dict.fromkeys(TUMOR_COLUMNS, "string"))
    return UploadResult(
        records, missing_column_rejects.unionByName(duplicate_column_rejects)
    ).reported(output)


def tumor_csv_refine(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run :func:`refine_uploads` on the stored uploads and return their records with string values."""
    source = table_path(data_dir, "tumor_csv_lines")
    return refine_uploads(
        spark, source, output or unique_run_dir(spark, "refined-uploads")
    ).table


TUMOR_CSV_REFINE_SQL = f"""
WITH {UPLOADS_CTE},
     respelled AS (SELECT *, [{expand_template("'@'", RENAMES)}] AS old,
                          [if(list_contains(old, n), replace(n, ' ', '_'), n) FOR n IN names] AS new FROM records)
SELECT file_id, line_no, {expand_template(field("@", "new") + " AS @", TUMOR_COLUMNS)}
FROM respelled WHERE list_has_all(names, old) AND list_unique(new) = len(new)
"""


def csv_header_normalization(
    spark: SparkSession, data_dir: str, separator: str = "_", output: str | None = None
) -> DataFrame:
    """Replace spaces in column names with ``separator`` and flag case-insensitive name collisions.

    Files without a collision are accepted and written to ``output`` with the new column names.
    """
    uploads = load_stored_uploads(spark, data_dir)
    accepted, _ = uploads.normalized(separator).refuse(
        duplicate_column_check(ignore_case=True)
    )
    accepted.write(output or unique_run_dir(spark, "normalized-uploads"))
    return (
        uploads.columns()
        .withColumnRenamed("column_name", "old_name")
        .withColumn("new_name", F.replace("old_name", F.lit(" "), F.lit(separator)))
        .withColumn(
            "collides",
            F.expr("count(*) OVER (PARTITION BY file_id, lower(new_name)) > 1"),
        )
        .withColumn("accepted", F.expr("NOT any(collides) OVER (PARTITION BY file_id)"))
    )


CSV_HEADER_NORMALIZATION_SQL = f"""
WITH {UPLOADS_CTE},
     named AS (SELECT file_id, generate_subscripts(names, 1)::INT AS column_no, unnest(names) AS old_name,
                      unnest(clean) AS new_name, [lower(n) FOR n IN clean] AS folded FROM headers)
SELECT * EXCLUDE (folded), len([n FOR n IN folded IF n = lower(new_name)]) > 1 AS collides,
       list_unique(folded) = len(folded) AS accepted
FROM named
"""
