"""One-step preprocessing of a raw table for any estimator, given only its label and key columns."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from modelyard import storage
from modelyard.features.levels import LevelIndex
from modelyard.features.preparation import Preparation, fit_automatic


@dataclass(frozen=True)
class TablePreprocessor:
    """Automatic feature preprocessing combined with label indexing."""

    label: str
    labels: LevelIndex
    preparation: Preparation

    @classmethod
    def fit(cls, df: DataFrame, label: str, keys: Sequence[str]) -> TablePreprocessor:
        """Fit on training data. Every column except the label and keys is a candidate input."""
        return cls(label, LevelIndex.fit(df, [label]), fit_automatic(df, label, keys))

    def transform(self, df: DataFrame) -> DataFrame:
        """Add ``features``. If there is a label column, also add ``label_index`` and drop rows with unseen labels."""
        if self.label in df.columns:
            df = self.labels.encode(df, {self.label: "label_index"}, skip_unseen=True)
        return self.preparation.transform(df)

    def save(self, path: str) -> None:
        """Save the fitted preparation, its input schema and the label index to a new directory."""
        self.labels.table.write.parquet(f"{path}/labels")
        metadata = {"label": self.label, "preparation": self.preparation.to_dict()}
        storage.write_json(
            self.labels.table.sparkSession, f"{path}/preparation.json", metadata
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> TablePreprocessor:
        metadata = storage.read_json(spark, f"{path}/preparation.json")
        labels = LevelIndex(spark.read.parquet(f"{path}/labels"))
        return cls(
            metadata["label"], labels, Preparation.from_dict(metadata["preparation"])
        )
