"""Merge-on-read upserts into plain Parquet. Write cost scales with the changed rows rather than the table size."""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from modelyard import storage
from modelyard.functions.sql_text import column
from modelyard.operators.bounded import create_local_dataframe

_BATCH_DIR_PATTERN = re.compile(r"(?P<batch>\d+)-(?P<kind>changes|snapshot)")


@dataclass(frozen=True)
class KeyedTable:
    """A table with one row per ``key``. Each batch adds a directory of changes; reads return the latest row per key.

    A full snapshot is written every ``changes_per_snapshot`` batches, so readers merge a bounded number
    of directories. Directories older than the latest snapshot are no longer read and may be expired.
    """

    path: str
    key: str
    schema: str
    changes_per_snapshot: int = 20

    def upsert(self, changes: DataFrame, batch_id: int) -> None:
        """Insert or replace rows by key. Replaying an already applied batch leaves the table unchanged."""
        spark = changes.sparkSession
        batch_dirs = self._live_parts(spark)
        if batch_dirs and int(batch_dirs[-1]["batch"]) >= batch_id:
            # A stateful stream commits its state only when the batch is computed.
            changes.write.format("noop").mode("append").save()
            return
        df = changes.withColumn("_batch", F.lit(batch_id).cast("bigint"))
        batch_type = "changes"
        if len(batch_dirs) >= self.changes_per_snapshot:
            df = self._newest(self._stored(spark, batch_dirs).unionByName(df))
            batch_type = "snapshot"
        storage.write_atomically(
            spark, f"{self.path}/{batch_id:012d}-{batch_type}", df.write.parquet
        )

    def read(self, spark: SparkSession) -> DataFrame:
        """Return the latest row for each key."""
        return self._newest(self._stored(spark, self._live_parts(spark))).drop("_batch")

    def _live_parts(self, spark: SparkSession) -> list[re.Match]:
        batch_dirs = list(
            filter(
                None,
                map(_BATCH_DIR_PATTERN.fullmatch, storage.list_dir(spark, self.path)),
            )
        )
        snapshot_indices = [
            index
            for index, batch_dir in enumerate(batch_dirs)
            if batch_dir["kind"] == "snapshot"
        ]
        return batch_dirs[max(snapshot_indices, default=0) :]

    def _stored(self, spark: SparkSession, batch_dirs: list[re.Match]) -> DataFrame:
        schema = f"{self.schema}, _batch bigint"
        paths = [f"{self.path}/{batch_dir[0]}" for batch_dir in batch_dirs]
        return (
            spark.read.schema(schema).parquet(*paths)
            if paths
            else create_local_dataframe(spark, [], schema)
        )

    def _newest(self, df: DataFrame) -> DataFrame:
        return (
            df.groupBy(column(self.key))
            .agg(F.max_by(F.struct("*"), "_batch").alias("row"))
            .select("row.*")
        )
