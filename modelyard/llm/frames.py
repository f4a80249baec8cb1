"""DataFrame helpers for applying functions to texts, materializing results and joining them back to documents."""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from modelyard.llm.arrays import run_start_mask
from modelyard.llm.texts import blocks
from modelyard.session import parallelism, release_freed_memory, temporary_settings
from modelyard.sources.tables import write_table
from modelyard.storage import unique_run_dir

DOCUMENT = ("doc", "variant")
NULL_ID = 2**63 - 1

_WRITE_SETTINGS = {
    # Shuffle files are no longer needed once the table is written, so clean them up to free disk space.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
}

type Results = Callable[[Column], Mapping[str, Column]]


def nulls_last_id(name: str) -> Column:
    """Cast an ID column to long, replacing nulls with ``NULL_ID`` so that they sort last."""
    return F.coalesce(F.col(name).cast("long"), F.lit(NULL_ID))


def document_key() -> list[Column]:
    """Return the ``DOCUMENT`` key columns, which identify and order documents."""
    return [nulls_last_id("doc_id").alias("doc"), F.xxhash64("text").alias("variant")]


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a table in shared storage, so that it is computed once and survives executor loss."""
    with temporary_settings(df.sparkSession, _WRITE_SETTINGS):
        materialized = write_table(df, unique_run_dir(df.sparkSession, name))
    release_freed_memory(df.sparkSession)
    return materialized


def unique_column_name(df: DataFrame, prefix: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing = {name.lower() for name in df.columns}
    return next(
        name
        for suffix in itertools.count()
        if (name := f"_{prefix}_{suffix}") not in existing
    )


def with_derived_columns(
    df: DataFrame, value: Column, derive_columns: Results
) -> DataFrame:
    """Compute ``value`` once per row, and add the columns that ``derive_columns`` builds from it."""
    temp_col = unique_column_name(df, "value")
    return (
        df.withColumn(temp_col, value)
        .withColumns(dict(derive_columns(F.col(temp_col))))
        .drop(temp_col)
    )


def join_derived_columns(
    docs: DataFrame, features: DataFrame, derive_columns: Results
) -> DataFrame:
    """Left join ``features`` on the document key, and add the columns built by ``derive_columns``.

    ``derive_columns`` receives the matching row as a struct, which is null for unmatched documents.
    """
    doc_col, variant_col, struct_col = (
        unique_column_name(docs, prefix) for prefix in (*DOCUMENT, "facts")
    )
    keyed_docs = docs.withColumns(
        dict(zip((doc_col, variant_col), document_key(), strict=True))
    )
    values = F.struct(*(name for name in features.columns if name not in DOCUMENT))
    lookup = features.select(*DOCUMENT, values).toDF(doc_col, variant_col, struct_col)
    return (
        keyed_docs.join(lookup, [doc_col, variant_col], "left")
        .withColumns(dict(derive_columns(F.col(struct_col))))
        .drop(doc_col, variant_col, struct_col)
    )


def skew_join_aggregate(rows: DataFrame, aggregated: DataFrame, key: str) -> DataFrame:
    """Inner join ``rows`` with an aggregate on the integer ``key``, allowing Spark to split skewed partitions.

    Adaptive query execution only splits a skewed join if the join shuffles both sides itself. Joining on the
    bitwise complement of the key prevents Spark from reusing the aggregate's partitioning.
    """
    rekeyed = aggregated.withColumn("_flipped", F.bitwise_not(key)).drop(key)
    return rows.join(rekeyed, F.bitwise_not(key) == F.col("_flipped")).drop("_flipped")


def map_texts(
    text: Column,
    func: Callable[[pa.Array], Mapping],
    schema: str,
    block_bytes: int,
    row_bytes: int = 16,
) -> Column:
    """Return a struct column computed by ``func``, which takes a block of texts and returns one array per field."""
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_batch(texts: pa.Array) -> pa.Array:
        tables = [
            pa.table(func(block)).cast(arrow_schema)
            for block in blocks(texts, block_bytes, row_bytes)
        ]
        return pa.concat_tables(tables).to_struct_array().combine_chunks()

    # Mark the UDF as nondeterministic so that Spark does not evaluate it again for a filter on its result.
    return F.arrow_udf(process_batch, spark_schema).asNondeterministic()(text)


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.RecordBatch], np.ndarray],
    result: str,
) -> DataFrame:
    """Group by the integer ``keys`` and add the integer column ``result``, computed by ``func`` for each group.

    Unlike ``applyInArrow``, this sends many small groups in one batch.
    """

    def process_groups(
        rows: pa.RecordBatch, boundaries: Sequence[int]
    ) -> pa.RecordBatch:
        values = [
            func(rows[start:end]) for start, end in itertools.pairwise(boundaries)
        ]
        return rows[: boundaries[-1]].append_column(
            result, pa.array(np.concatenate(values), pa.int64())
        )

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        pending = []
        for batch in batches:
            rows = pa.concat_batches([*pending, batch])
            boundaries = np.flatnonzero(
                run_start_mask(*(rows[key].to_numpy() for key in keys))
            )
            if len(boundaries) > 1:
                yield process_groups(rows, boundaries)
            pending = [rows[boundaries[-1] :]]
        for rows in pending:
            yield process_groups(rows, [0, len(rows)])

    partitioned = df.repartition(
        parallelism(df.sparkSession), *keys
    ).sortWithinPartitions(*keys)
    return partitioned.mapInArrow(
        process_partition, StructType(list(df.schema)).add(result, "long")
    )
