"""Helpers for reading file streams and running checkpointed streaming queries."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from modelyard.session import temporary_settings

# Duplicates can arrive arbitrarily late, so state retains every ID seen. RocksDB keeps it on disk, off the heap.
_STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def read_parquet_stream(
    spark: SparkSession, input_dir: str, schema: str, files_per_batch: int = 1000
) -> DataFrame:
    """Read the Parquet files arriving in ``input_dir`` as a stream with an explicit schema."""
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(input_dir)
    )


@dataclass(frozen=True)
class StreamOutput:
    """Output and checkpoint location of a streaming job. Restarting with the same folder resumes the job.

    With a trigger ``interval``, such as '1 minute', the job runs indefinitely. Otherwise it stops after
    processing all available data.
    ``state_partitions`` is fixed by the first run and defaults to the session's shuffle partitions. Every
    micro-batch commits each state partition, so the count should not greatly exceed the number of cores.
    """

    folder: str
    interval: str | None = None
    state_partitions: int | None = None

    def path(self, table: str) -> str:
        return f"{self.folder}/{table}"

    def append(
        self, stream: DataFrame, table: str, file_format: str = "parquet"
    ) -> StreamingQuery:
        """Start a query that appends to a table. Spark's file sink commits each micro-batch exactly once."""
        writer = stream.writeStream.format(file_format).option("path", self.path(table))
        return self._start(stream.sparkSession, writer, table)

    def update(
        self, stream: DataFrame, table: str, batch_fn: Callable[[DataFrame, int], None]
    ) -> StreamingQuery:
        """Start a query that passes each micro-batch's updated rows to ``batch_fn``, which must be idempotent."""
        return self._start(
            stream.sparkSession,
            stream.writeStream.outputMode("update").foreachBatch(batch_fn),
            table,
        )

    def _start(
        self, spark: SparkSession, writer: DataStreamWriter, table: str
    ) -> StreamingQuery:
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        settings = {
            name: spark.conf.get(name, value)
            for name, value in _STATE_STORE_DEFAULTS.items()
        }
        if self.state_partitions:
            settings["spark.sql.shuffle.partitions"] = str(self.state_partitions)
        # A query copies the session config when it starts.
        with temporary_settings(spark, settings):
            return (
                writer.option("checkpointLocation", f"{self.folder}/progress/{table}")
                .trigger(**trigger)
                .start()
            )


def await_queries(*queries: StreamingQuery) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    running = list(queries)
    try:
        while running:
            running = [query for query in running if not query.awaitTermination(1)]
    finally:
        for query in queries:
            query.stop()
