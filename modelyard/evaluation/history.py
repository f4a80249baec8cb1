"""An append-only Parquet table of evaluation records."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from modelyard import storage
from modelyard.operators.bounded import create_local_dataframe, pin


def now() -> datetime:
    """Return the current UTC time. Call at the start of an evaluation, before loading or reading anything."""
    return datetime.now(UTC)


@dataclass(frozen=True)
class EvaluationHistory:
    """Stored evaluation records, each with a ``model_name``, ``model_version`` and ``started_at`` timestamp."""

    spark: SparkSession
    path: str

    def append(self, records: DataFrame, started_at: datetime) -> DataFrame:
        """Materialize ``records``, append them to the history, and return the materialized records."""
        result = pin(records)
        result.withColumn("started_at", F.lit(started_at)).hint("rebalance").write.mode(
            "append"
        ).parquet(self.path)
        return result

    def read(self) -> DataFrame:
        """Read all records, merging their schemas."""
        return self.spark.read.parquet(self.path, mergeSchema=True)

    def recorded(self, schema: StructType) -> DataFrame:
        """Read the columns in ``schema``, or return an empty DataFrame if the history does not exist yet."""
        if not storage.exists(self.spark, self.path):
            return create_local_dataframe(self.spark, [], schema)
        return self.spark.read.schema(schema).parquet(self.path)
