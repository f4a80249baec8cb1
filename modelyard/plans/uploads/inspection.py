"""Profile and validate uploaded files before ingestion."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from modelyard.functions.binding import select_non_null
from modelyard.operators.joins import join_text_key
from modelyard.plans.sql_parts import (
    UPLOADED_TUMORS,
    UPLOADS_CTE,
    decimal,
    expand_template,
    field,
    parse_integer_sql,
)
from modelyard.plans.tumors.samples import SIGNATURE
from modelyard.serving.files import check_files
from modelyard.sources.tables import read_table
from modelyard.sources.uploads import Uploads


def load_stored_uploads(spark: SparkSession, data_dir: str) -> Uploads:
    """Load uploads from the ``tumor_csv_lines`` table, which stores one row per CSV line."""
    return Uploads.from_lines(read_table(spark, data_dir, "tumor_csv_lines"))


def csv_untyped_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each well-formed line, including headers, into an array of strings. Empty fields become null."""
    lines = load_stored_uploads(spark, data_dir).lines.withColumn(
        "fields", select_non_null(F.col("fields"))
    )
    values_sql = "transform(fields, field -> nullif(field, '')) AS field_values"
    return lines.selectExpr(
        "file_id", "line_no", "size(fields) AS field_count", values_sql
    )


CSV_UNTYPED_READ_SQL = f"""
WITH {UPLOADS_CTE}
SELECT file_id, line_no, len(fields)::INT AS field_count, [nullif(f, '') FOR f IN fields] AS field_values FROM parsed
"""


def csv_type_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the type of each column in each file from all of its values."""
    return load_stored_uploads(spark, data_dir).column_types()


CSV_TYPE_INFERENCE_SQL = f"""
WITH {UPLOADS_CTE},
     named AS (SELECT file_id, generate_subscripts(names, 1)::INT AS column_no, unnest(names) AS column_name
               FROM headers),
     cells AS (SELECT file_id, generate_subscripts(fields, 1) AS column_no, unnest(fields) AS raw FROM records),
     filled AS (SELECT *, nullif(nullif(raw, ''), 'NA') AS v FROM cells)
SELECT file_id, column_no, column_name,
       CASE WHEN count(v) = 0 THEN 'string' WHEN count({parse_integer_sql("v")}) = count(v) THEN 'integer'
            WHEN count({decimal("v")}) = count(v) THEN 'double' ELSE 'string' END AS inferred_type,
       count(v) AS value_count, count(raw) - count(v) AS missing_count
FROM named LEFT JOIN filled USING (file_id, column_no) GROUP BY ALL
"""


def upload_signature_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each file against the tumour model signature and count the records ready for scoring."""
    return check_files(
        load_stored_uploads(spark, data_dir), SIGNATURE, key="id", label="diagnosis"
    )


UPLOAD_SIGNATURE_CHECK_SQL = f"""
WITH {UPLOADS_CTE},
     files AS (SELECT file_id, coalesce(clean, []) AS found, [{expand_template("'@'")}] AS wanted
               FROM (SELECT DISTINCT file_id FROM tumor_csv_lines) LEFT JOIN headers USING (file_id))
SELECT file_id, list_sort([n FOR n IN wanted IF NOT list_contains(found, n)]) AS missing_inputs,
       len([n FOR n IN found IF NOT list_contains(wanted || ['id', 'diagnosis'], n)])::INT AS extra_columns,
       list_contains(found, 'diagnosis') AS has_label, count(line_no) AS record_count,
       count({expand_template("@", separator=" * 0 + ")}) AS complete_records
FROM files LEFT JOIN ({UPLOADED_TUMORS}) USING (file_id) GROUP BY file_id, found, wanted
"""


def upload_text_key_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join uploaded records to stored samples on id, keeping the id and diagnosis from both sides."""
    records = load_stored_uploads(spark, data_dir).table(
        {"id": "string", "diagnosis": "string"}
    )
    uploaded = records.toDF("file_id", "line_no", "upload_id", "upload_diagnosis")
    return join_text_key(
        uploaded,
        "upload_id",
        read_table(spark, data_dir, "tumors").select("id", "diagnosis"),
        "id",
    )


UPLOAD_TEXT_KEY_JOIN_SQL = f"""
WITH {UPLOADS_CTE},
     uploaded AS (SELECT file_id, line_no, {field("id", "names")} AS upload_id,
                         {field("diagnosis", "names")} AS upload_diagnosis FROM records)
SELECT uploaded.*, id, diagnosis FROM uploaded JOIN tumors ON id = {parse_integer_sql("upload_id")}
"""
