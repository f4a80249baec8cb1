"""Shared storage helpers for the cluster's checkpoint directory and small files on any Hadoop file system.

This module never deletes data. The storage owner is responsible for expiring old run directories.
"""

from __future__ import annotations

import json
import tempfile
import uuid
from collections.abc import Callable
from datetime import UTC, datetime
from typing import Any

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, which every executor can reach.

    Only a single-machine session may go without the setting; it gets a temporary folder.
    """
    sc = spark.sparkContext
    active_dir = sc.getCheckpointDir()
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None) or active_dir
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="modelyard-")
    if not active_dir:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def unique_run_dir(spark: SparkSession, job_name: str) -> str:
    """Return a unique path under the checkpoint directory for the output of one job run."""
    return f"{get_checkpoint_dir(spark)}/modelyard/{job_name}-{_unique_suffix()}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to shared storage so that it survives executor loss."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    filesystem, hadoop_path = _get_filesystem_and_path(spark, path)
    return filesystem.exists(hadoop_path)


def list_dir(spark: SparkSession, path: str) -> list[str]:
    """The sorted names in ``folder``; none if it does not exist."""
    filesystem, hadoop_path = _get_filesystem_and_path(spark, path)
    if not filesystem.exists(hadoop_path):
        return []
    return sorted(
        status.getPath().getName() for status in filesystem.listStatus(hadoop_path)
    )


def try_create_marker(spark: SparkSession, path: str) -> bool:
    """Create an empty marker file. Return True if this call created it, or False if it already exists."""
    filesystem, hadoop_path = _get_filesystem_and_path(spark, path)
    try:
        return filesystem.createNewFile(hadoop_path)
    except Py4JJavaError:
        if filesystem.exists(hadoop_path):
            return False
        raise


def write_json(spark: SparkSession, path: str, content: Any) -> None:
    """Write a small JSON document without starting a Spark job."""
    filesystem, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = filesystem.create(hadoop_path, True)
    try:
        stream.write(json.dumps(content, indent=1).encode())
    finally:
        stream.close()


def read_json(spark: SparkSession, path: str) -> Any:
    """Read a document written by :func:`write_json`."""
    filesystem, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = filesystem.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()


def write_atomically(
    spark: SparkSession,
    target: str,
    write: Callable[[str], None],
    overwrite: bool = False,
) -> None:
    """Call ``write`` with a staging directory, then atomically rename it to ``target``.

    Readers never see partial output, and a failed write leaves the previous output intact. Fails if the target
    exists, unless ``overwrite`` is set, in which case it is backed up as ``<target>.replaced-<time>``.
    """
    filesystem, target_path = _get_filesystem_and_path(spark, target)
    if filesystem.exists(target_path) and not overwrite:
        raise FileExistsError(f"{target} already exists; set overwrite to replace it")
    suffix = _unique_suffix()
    staging_path = target_path.suffix(f".draft-{suffix}")
    write(staging_path.toString())
    if overwrite and filesystem.exists(target_path):
        _rename(filesystem, target_path, target_path.suffix(f".replaced-{suffix}"))
    _rename(filesystem, staging_path, target_path)


def _rename(filesystem, source, destination) -> None:
    if filesystem.exists(destination) or not filesystem.rename(source, destination):
        raise OSError(
            f"could not rename {source.toString()} to {destination.toString()}"
        )


def _unique_suffix() -> str:
    return f"{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:12]}"


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
