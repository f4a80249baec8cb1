"""Prepared training data for learners, and utilities for caching it between passes."""

from __future__ import annotations

import math
import operator
import pickle
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from modelyard.features.levels import declared_code
from modelyard.features.preparation import Preparation, InsufficientRowsError
from modelyard.functions.sql_text import column
from modelyard.storage import get_checkpoint_dir

Block = dict[str, np.ndarray]

# Six Arrow batches of Spark's default size make a block of 60,000 rows.
_BATCHES_PER_BLOCK = 6
# Tree reduction limits: partial results merged per task, and partial results returned to the driver.
_FAN_IN = 64
_MAX_RESULTS = 4
_UPDATES_PER_CHECKPOINT = 10
_MAX_ROWS_PER_TASK = 1_000_000
_BUNDLE_SIZE = 10_000


@dataclass(frozen=True)
class Examples:
    """A training dataset. ``rows`` has the columns ``features`` (array of doubles) and ``label`` (class index)."""

    rows: DataFrame
    arities: Sequence[int]
    classes: int

    @classmethod
    def of(
        cls,
        df: DataFrame,
        label: str,
        classes: Sequence[str],
        preparation: Preparation,
        keep: Sequence[str] = (),
    ) -> Examples:
        """Prepare the rows of ``df`` that have a label in ``classes`` and all required inputs."""
        string_label_df = df.withColumn(label, column(label).cast("string"))
        valid_df = string_label_df.filter(
            column(label).isin(*classes) & preparation.is_complete()
        )
        label_index = (declared_code(label, classes) - 1).alias("label")
        return cls(
            preparation.transform(valid_df).select("features", label_index, *keep),
            preparation.arities,
            len(classes),
        )

    @property
    def width(self) -> int:
        return len(self.arities)


@contextmanager
def cached(rows: DataFrame, rows_per_task: int) -> Iterator[DataFrame]:
    """Cache training rows for the duration of the context, partitioned and sorted deterministically by content.

    Learners draw random numbers per partition, so partitioning must not depend on file layout or core count.
    A task gets at least ``rows_per_task`` rows, because task overhead is incurred on every training pass.
    """
    get_checkpoint_dir(rows.sparkSession)
    distinct_df = rows.groupBy(rows.columns).agg(F.count("*").alias("_copies"))
    # Salt heavily duplicated rows by splitting their copies into chunks, to avoid partition skew.
    salted_df = distinct_df.withColumn(
        "_first", F.expr(f"explode(sequence(0L, _copies - 1, {_BUNDLE_SIZE}L))")
    )
    salted_df = salted_df.withColumn(
        "_place", F.xxhash64(*rows.columns, "_first")
    ).persist()
    persisted_dfs = [salted_df]
    try:
        row_count = salted_df.filter("_first = 0").agg(F.sum("_copies")).first()[0]
        if not row_count:
            raise InsufficientRowsError("there are no rows to train on")
        target_partitions = row_count / rows_per_task
        num_partitions = math.ceil(
            max(
                min(target_partitions, 2 * math.sqrt(target_partitions)),
                row_count / _MAX_ROWS_PER_TASK,
            )
        )
        partitioned_df = salted_df.repartition(
            num_partitions, "_place"
        ).sortWithinPartitions("_place")
        copies = F.expr(
            f"explode(array_repeat(0, int(least({_BUNDLE_SIZE}, _copies - _first))))"
        )
        persisted_dfs.insert(
            0, partitioned_df.withColumn("_copy", copies).select(rows.columns).persist()
        )
        yield persisted_dfs[0]
    finally:
        for df in persisted_dfs:
            df.unpersist()


class Blocks:
    """Rows cached on the executors as blocks of NumPy arrays, for learners that make many short passes.

    This is the library's only use of RDDs, which avoid query planning and row conversion on each pass.
    Lost blocks are recomputed from their lineage, which is periodically truncated by a reliable checkpoint.
    """

    def __init__(self, rdd: RDD):
        self.rdd = rdd.persist(StorageLevel.MEMORY_AND_DISK)
        self._superseded: list[RDD] = []
        self._updates = 0

    @classmethod
    def of(cls, rows: DataFrame, build_block: Callable[[pa.Table], Block]) -> Blocks:
        """Build one block from each chunk of consecutive rows."""
        return cls(unpack_blocks(pack_blocks(rows, build_block)))

    def total(self, func: Callable[[Block], np.ndarray]) -> np.ndarray:
        """Sum ``func`` over all blocks in one pass, using a tree reduction so the driver merges only a few partial sums."""
        partial_sums = self.rdd.map(func)
        while partial_sums.getNumPartitions() > _MAX_RESULTS:
            partial_sums = _reduce_to_partitions(
                partial_sums, math.ceil(partial_sums.getNumPartitions() / _FAN_IN)
            )
        result = partial_sums.reduce(operator.add)
        self._release()
        return result

    def update(self, func: Callable[[Block], Block]) -> None:
        """Replace each block with ``func(block)``, evaluated lazily during the next pass."""
        self._superseded.append(self.rdd)
        self.rdd = self.rdd.map(func).persist(StorageLevel.MEMORY_AND_DISK)
        self._updates += 1
        if self._updates % _UPDATES_PER_CHECKPOINT == 0:
            self.checkpoint()

    def checkpoint(self) -> Blocks:
        """Mark the blocks for checkpointing to shared storage on the next pass, truncating their lineage."""
        self.rdd.checkpoint()
        return self

    def __enter__(self) -> Blocks:
        return self

    def __exit__(self, *_: object) -> None:
        self._superseded.append(self.rdd)
        self._release()

    def _release(self) -> None:
        while self._superseded:
            self._superseded.pop().unpersist()


def pack_blocks(rows: DataFrame, build_block: Callable[[pa.Table], Block]) -> DataFrame:
    """Apply ``build_block`` to each chunk of consecutive rows and return a DataFrame of serialised blocks."""

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in batched(batches, _BATCHES_PER_BLOCK):
            yield pa.record_batch(
                {"block": [pickle.dumps(build_block(pa.Table.from_batches(chunk)))]}
            )

    return rows.mapInArrow(pack_partition, "block binary")


def pack_blocks_by_key(
    rows: DataFrame, key: str, build_block: Callable[[pa.Table], Block]
) -> DataFrame:
    """Build one serialised block per value of the integer column ``key``. Each group must be bounded in size."""

    def pack_group(group: pa.Table) -> pa.Table:
        return pa.table(
            {key: [group[key][0].as_py()], "block": [pickle.dumps(build_block(group))]}
        )

    return rows.groupBy(key).applyInArrow(pack_group, f"{key} long, block binary")


def unpack_blocks(blocks_df: DataFrame) -> RDD:
    """Deserialise the output of :func:`pack_blocks` or :func:`pack_blocks_by_key` into an RDD of blocks."""
    return blocks_df.rdd.map(lambda row: pickle.loads(row.block))


def _reduce_to_partitions(partial_sums: RDD, num_partitions: int) -> RDD:
    """Merge ``partial_sums`` into ``num_partitions`` partitions with one sum each, preserving the total."""
    keyed_rdd = partial_sums.mapPartitionsWithIndex(
        lambda index, partition: (
            (index % num_partitions, value) for value in partition
        )
    )
    return keyed_rdd.reduceByKey(operator.add, num_partitions).values()
