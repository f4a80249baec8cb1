"""Size-checked helpers for collecting rows to the driver. All collection of table rows goes through these."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

from modelyard.storage import materialize

SMALL_ROWS_SETTING = "spark.modelyard.smallTableRows"
_SMALL_ROWS = 100_000
_SMALL_BYTES = 64 * 2**20
_OF_ANY_LENGTH = (StringType, BinaryType, ArrayType, MapType, StructType)


def collect_bounded(
    df: DataFrame, description: str, limit: int = _SMALL_ROWS
) -> list[Row]:
    """Collect a small table, such as model weights. Raise ``ValueError`` if it exceeds the row or byte limit."""
    rows = _limit_rows_and_bytes(df, limit).collect()
    row_sizes = [row[-1] for row in rows]
    if len(row_sizes) > limit or sum(row_sizes) > _SMALL_BYTES:
        raise ValueError(
            f"more than {limit} {description}, or more than {_SMALL_BYTES} bytes of them"
        )
    if _has_oversized_rows(row_sizes, limit):
        return df.collect()
    row_factory = Row(*df.columns)
    return [row_factory(*row[:-1]) for row in rows]


def collect_as_dicts(df: DataFrame, description: str) -> list[dict]:
    """Collect a small table as plain dictionaries, for logging or a JSON report."""
    return [row.asDict(recursive=True) for row in collect_bounded(df, description)]


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from a few local rows, such as fitted coefficients. Reading it needs no Python worker."""
    spark_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )


def materialize_if_small(df: DataFrame) -> DataFrame | None:
    """Return a materialized copy of ``df`` that is safe to broadcast, or ``None`` if it is too large."""
    spark = df.sparkSession
    limit = int(spark.conf.get(SMALL_ROWS_SETTING, str(_SMALL_ROWS)))
    head = _limit_rows_and_bytes(df, limit).toArrow()
    row_sizes = head.columns[-1].to_pylist()
    if len(row_sizes) > limit or max(sum(row_sizes), head.nbytes) > _SMALL_BYTES:
        return None
    full_table = (
        df.toArrow()
        if _has_oversized_rows(row_sizes, limit)
        else pa.table(head.columns[:-1], df.columns)
    )
    return spark.createDataFrame(full_table, df.schema)


def pin(summary_df: DataFrame) -> DataFrame:
    """Materialize an aggregated table for reuse: in memory if small, otherwise on disk."""
    local_df = materialize_if_small(summary_df)
    return materialize(summary_df) if local_df is None else local_df


def _limit_rows_and_bytes(df: DataFrame, limit: int) -> DataFrame:
    """Return up to ``limit + 1`` rows with a trailing ``size`` column, staying within the small-table byte limit.

    The executors null out the variable-length values of any row over the per-row byte limit. Callers fetch those
    values only after the sizes confirm that the whole table is small.
    """
    types = {
        f"c{index}": field.dataType
        for index, field in enumerate(df.schema.toNullable())
    }
    var_length_cols = [
        name
        for name, data_type in types.items()
        if isinstance(data_type, _OF_ANY_LENGTH)
    ]
    row_size = F.expr(
        f"octet_length(to_json(struct({', '.join(var_length_cols)})))"
        if var_length_cols
        else "0"
    )
    masked_cols = {
        name: F.expr(f"if(size <= {_max_bytes_per_row(limit)}, {name}, NULL)").cast(
            types[name]
        )
        for name in var_length_cols
    }
    return (
        df.toDF(*types)
        .withColumn("size", row_size)
        .withColumns(masked_cols)
        .limit(limit + 1)
    )


def _has_oversized_rows(row_sizes: Sequence[int], limit: int) -> bool:
    return max(row_sizes, default=0) > _max_bytes_per_row(limit)


def _max_bytes_per_row(limit: int) -> int:
    return _SMALL_BYTES // (limit + 1)
