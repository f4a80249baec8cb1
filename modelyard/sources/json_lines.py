"""Read plain or compressed JSON Lines files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType, VariantType

from modelyard.functions import json_values
from modelyard.functions.binding import select_non_null
from modelyard.functions.sql_text import column
from modelyard.sources.json_schema import JsonField, infer_fields


def parse_json_lines(
    lines: DataFrame, json_column: str, schema: StructType | str
) -> DataFrame:
    """Replace ``json_column`` with the fields of ``schema``, dropping lines that are not a single JSON object.

    Field names must match exactly. A field with a type mismatch becomes null; the rest of the row is kept.
    """
    other_columns = [column(name) for name in lines.columns if name != json_column]
    members = json_values.members(json_values.parse_document(column(json_column)))
    objects = lines.select(*other_columns, select_non_null(members).alias("_members"))
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return objects.select(
        *other_columns, *json_values.fields(column("_members"), struct_type)
    )


def infer_json_lines(spark: SparkSession, path: str) -> JsonField:
    """Infer the schema from all objects in the JSON Lines files at ``path``."""
    return infer_fields(spark.read.text(path, lineSep="\n"), F.col("value"))


def read_json_lines(
    spark: SparkSession, path: str, schema: str | JsonField | None = None
) -> DataFrame:
    """Read JSON Lines files, dropping malformed lines.

    If ``schema`` is omitted, it is inferred in an extra scan. With an inferred schema, a mixed-type field
    (for example, an object in some rows and an array in others) is returned as a JSON string.
    """
    lines = spark.read.text(path, lineSep="\n")
    if isinstance(schema, str):
        return parse_json_lines(lines, "value", schema)
    inferred_schema = schema or infer_json_lines(spark, path)
    parsed = parse_json_lines(
        lines, "value", inferred_schema.struct(text=VariantType())
    )
    return parsed.select(
        F.struct("*").cast(inferred_schema.struct()).alias("object")
    ).select("object.*")
