"""Apply user-defined SQL and Python to DataFrames. Python code always runs on Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType, StructType


def sql_over_views(spark: SparkSession, query: str, **tables: DataFrame) -> DataFrame:
    """Register each table as a session-scoped temporary view named after its keyword, then run ``query``."""
    for view_name, df in tables.items():
        df.createOrReplaceTempView(view_name)
    return spark.sql(query)


def register_function(
    spark: SparkSession,
    name: str,
    func: Callable[..., pa.Array],
    argument_types: Sequence[str],
    return_type: str,
) -> None:
    """Register ``func`` as an Arrow UDF callable from SQL as ``name``.

    Calls fail if the argument types differ from the declared ones. Without this check, a numeric
    function could silently misbehave on strings, for example by repeating them.
    """
    expected_types = [to_arrow_type(DataType.fromDDL(ddl)) for ddl in argument_types]
    arrow_return_type = to_arrow_type(DataType.fromDDL(return_type))

    def call_with_type_check(*arguments: pa.Array) -> pa.Array:
        actual_types = [argument.type for argument in arguments]
        if actual_types != expected_types:
            raise TypeError(
                f"{name} takes ({', '.join(argument_types)}), not ({', '.join(map(str, actual_types))})"
            )
        return func(*arguments).cast(arrow_return_type)

    spark.udf.register(name, F.arrow_udf(call_with_type_check, return_type))


def map_batches(
    df: DataFrame, func: Callable[[pa.RecordBatch], pa.RecordBatch], schema: StructType
) -> DataFrame:
    """Apply ``func``, which may add columns and drop rows, to each Arrow record batch.

    The result is matched to ``schema`` by column name. Unlike pandas, Arrow distinguishes null from NaN
    and does not coerce large integers to floats.
    """
    arrow_schema = to_arrow_schema(schema)

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield func(batch).select(arrow_schema.names).cast(arrow_schema)

    return df.mapInArrow(map_partition, schema)


def map_rows(
    df: DataFrame, func: Callable[[dict], dict | None], schema: StructType
) -> DataFrame:
    """Apply ``func`` to each row. It returns the new row, or ``None`` to drop the row.

    More convenient than :func:`map_batches`, but much slower.
    """
    arrow_schema = to_arrow_schema(schema)

    def apply_to_rows(batch: pa.RecordBatch) -> pa.RecordBatch:
        output_rows = [row for row in map(func, batch.to_pylist()) if row is not None]
        return pa.RecordBatch.from_pylist(output_rows, arrow_schema)

    return map_batches(df, apply_to_rows, schema)
