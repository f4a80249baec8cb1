"""A file-based registry of named, versioned models. A saved version is never overwritten.

::

    <root>/<name>/entry.json             the latest version, with its signature and algorithm
    <root>/<name>/versions/<n>/          model.json, the predictor, reports/ and tables/
    <root>/evaluations/                  one Parquet record per evaluation of any version
"""

from __future__ import annotations

import json
import logging
import re
from dataclasses import dataclass
from itertools import count
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from modelyard import storage
from modelyard.evaluation.history import EvaluationHistory
from modelyard.models.classifier import METADATA_FILE, Classifier
from modelyard.sources.tables import write_table

log = logging.getLogger(__name__)

_MODEL_NAME = re.compile(r"[^\W_][\w .-]*")


@dataclass(frozen=True)
class SavedVersion:
    """A saved model version and its artifacts."""

    spark: SparkSession
    name: str
    version: int
    folder: str

    def load(self) -> Classifier:
        return Classifier.load(self.spark, self.folder)

    def table_path(self, table_name: str) -> str:
        return f"{self.folder}/tables/{table_name}"

    def attach(self, table_name: str, df: DataFrame) -> DataFrame:
        """Save a table with this version and return a DataFrame that reads it back."""
        return write_table(df, self.table_path(table_name))

    def has_table(self, table_name: str) -> bool:
        return storage.exists(self.spark, self.table_path(table_name))

    def table(self, table_name: str) -> DataFrame:
        """Read a table saved by :meth:`attach`."""
        return self.spark.read.parquet(self.table_path(table_name))

    def report(self, report_name: str, content: Any) -> None:
        """Save a small JSON report with this version and log it."""
        storage.write_json(
            self.spark, f"{self.folder}/reports/{report_name}.json", content
        )
        log.info(
            "%s version %d, %s: %s",
            self.name,
            self.version,
            report_name,
            json.dumps(content),
        )

    def read_report(self, report_name: str) -> Any:
        """Read a report saved by :meth:`report`."""
        return storage.read_json(
            self.spark, f"{self.folder}/reports/{report_name}.json"
        )


class ModelStore:
    """A model registry under ``root``, which defaults to a new, empty directory in shared storage."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = (root or storage.unique_run_dir(spark, "models")).rstrip("/")
        self.evaluations = EvaluationHistory(spark, f"{self.root}/evaluations")

    def save(self, name: str, model: Classifier) -> SavedVersion:
        """Save ``model`` as the next version of ``name``. A marker file reserves the version number first."""
        existing_versions = self._numbers(name)
        version = next(
            candidate
            for candidate in count(max(existing_versions, default=0) + 1)
            if storage.try_create_marker(
                self.spark, f"{self._version(name, candidate).folder}/reserved"
            )
        )
        saved = self._version(name, version)
        model.save(self.spark, saved.folder)
        if self.find(name).version == version:
            entry = {
                "name": name,
                "latest_version": version,
                "label": model.label,
                "inputs": dict(model.signature.inputs),
                "algorithm": model.algorithm,
            }
            storage.write_json(self.spark, f"{self._folder(name)}/entry.json", entry)
        log.info("saved %s version %d in %s", name, version, saved.folder)
        return saved

    def names(self) -> list[str]:
        """Return the sorted names of models that have a fully saved version."""
        folders = storage.list_dir(self.spark, self.root)
        return [
            name
            for name in folders
            if storage.exists(self.spark, f"{self.root}/{name}/entry.json")
        ]

    def versions(self, name: str) -> list[int]:
        """Return the fully saved versions of a model in ascending order."""
        return [
            version
            for version in self._numbers(name)
            if self._is_complete(name, version)
        ]

    def find(self, name: str, version: int | None = None) -> SavedVersion:
        """Look up the given version of a model, defaulting to the latest."""
        for candidate in (
            reversed(self._numbers(name)) if version is None else [version]
        ):
            if self._is_complete(name, candidate):
                return self._version(name, candidate)
        version_prefix = "" if version is None else f"version {version} of "
        raise LookupError(f"{self.root} has no {version_prefix}model {name!r}")

    def load(self, name: str, version: int | None = None) -> Classifier:
        """Load the given version of a model for scoring, defaulting to the latest."""
        return self.find(name, version).load()

    def entry(self, name: str) -> dict:
        """Return the registry metadata for a model's latest version."""
        return storage.read_json(self.spark, f"{self._folder(name)}/entry.json")

    def _folder(self, name: str) -> str:
        if name == "evaluations" or not _MODEL_NAME.fullmatch(name):
            raise ValueError(f"{name!r} cannot be the name of a model")
        return f"{self.root}/{name}"

    def _version(self, name: str, version: int) -> SavedVersion:
        return SavedVersion(
            self.spark, name, version, f"{self._folder(name)}/versions/{version:d}"
        )

    def _numbers(self, name: str) -> list[int]:
        entries = storage.list_dir(self.spark, f"{self._folder(name)}/versions")
        return sorted(int(entry) for entry in entries if entry.isdecimal())

    def _is_complete(self, name: str, version: int) -> bool:
        return storage.exists(
            self.spark, f"{self._version(name, version).folder}/{METADATA_FILE}"
        )
