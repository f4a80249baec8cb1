"""Count and encode categorical levels. Values are compared as exact strings, in code point order."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from modelyard.functions.sql_text import column, quoted, text_sql
from modelyard.operators.bounded import collect_bounded, pin
from modelyard.operators.joins import lookup_join
from modelyard.operators.ranking import with_summary_running_total

# Sentinel level for missing string values.
MISSING_TEXT = "$NNUULL"


def count_levels(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count each non-null value of ``columns`` in one scan, returning ``column_name``, ``level`` and ``copies``."""
    pairs = ", ".join(f"{text_sql(name)}, string({quoted(name)})" for name in columns)
    unpivoted = df.selectExpr(f"stack({len(columns)}, {pairs}) AS (column_name, level)")
    return (
        unpivoted.filter("level IS NOT NULL")
        .groupBy("column_name", "level")
        .agg(F.count("*").alias("copies"))
    )


def collect_levels(df: DataFrame, columns: Sequence[str]) -> dict[str, dict[str, int]]:
    """Collect each column's level counts to the driver, most frequent first, for storage in a model."""
    levels: dict[str, dict[str, int]] = {name: {} for name in columns}
    rows = (
        collect_bounded(count_levels(df, columns), "category levels") if columns else []
    )
    for name, level, count in sorted(rows, key=lambda row: (-row.copies, row.level)):
        levels[name][level] = count
    return levels


def declared_code(input_col: str, levels: Sequence[str]) -> Column:
    """Return the 1-based position of the column's value in ``levels``, or null if it is not listed."""
    return F.nullif(
        F.array_position(F.lit(list(levels)), column(input_col)), F.lit(0)
    ).cast("int")


def one_hot_encode(input_col: str, outputs: Mapping[str, str]) -> list[Column]:
    """Return one 0/1 column per entry of ``outputs`` (output column to level). All are null for a null input."""
    return [
        (column(input_col) == level).cast("int").alias(output_col)
        for output_col, level in outputs.items()
    ]


@dataclass(frozen=True)
class LevelIndex:
    """A zero-based index of categorical levels, stored as a lookup table of ``column_name``, ``level``, ``index``.

    Using a DataFrame supports free text and other columns whose cardinality grows with the data.
    """

    table: DataFrame

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        columns: Sequence[str],
        order: Literal["frequency", "value"] = "frequency",
    ) -> LevelIndex:
        """Index the levels in ``df`` by descending frequency with ties broken by value, or by value alone."""
        sort_keys = {
            "frequency": [F.col("copies").desc(), F.col("level")],
            "value": [F.col("level")],
        }[order]
        ranked = with_summary_running_total(
            count_levels(df, columns), ["column_name"], sort_keys, "place", F.lit(1)
        )
        return cls(
            pin(ranked.selectExpr("column_name", "level", "int(place - 1) AS index"))
        )

    def encode(
        self, df: DataFrame, outputs: Mapping[str, str], skip_unseen: bool = False
    ) -> DataFrame:
        """Add an index column for each entry of ``outputs`` (input column to output column).

        Null and unseen values get a null index, or their rows are dropped if ``skip_unseen`` is set.
        """
        for input_col, output_col in outputs.items():
            lookup = self._levels_of(input_col).selectExpr(
                "level AS _level", "index AS _index"
            )
            keyed = df.withColumn("_level", column(input_col).cast("string"))
            joined = lookup_join(
                keyed, lookup, "_level", "inner" if skip_unseen else "left"
            )
            df = joined.withColumn(output_col, F.col("_index")).drop("_level", "_index")
        return df

    def decode(
        self, df: DataFrame, fitted_col: str, index_col: str, output_col: str
    ) -> DataFrame:
        """Map the indices in ``index_col`` back to the levels of ``fitted_col`` and add them as ``output_col``."""
        lookup = self._levels_of(fitted_col).select(
            F.col("index").alias(index_col), F.col("level").alias(output_col)
        )
        return lookup_join(df, lookup, index_col)

    def indicators(self, df: DataFrame, outputs: Mapping[str, str]) -> DataFrame:
        """Like :meth:`encode`, but add one-hot arrays. Unseen values are encoded as all zeros."""
        cardinalities = dict(
            collect_bounded(
                self.table.groupBy("column_name").count(), "indexed columns"
            )
        )
        one_hot_cols = {}
        for input_col, output_col in outputs.items():
            index = quoted(output_col)
            size = cardinalities.get(input_col, 0)
            one_hot_cols[output_col] = F.expr(
                f"coalesce(concat(array_repeat(0, {index}), array(1), array_repeat(0, {size} - {index} - 1)),"
                f" array_repeat(0, {size}))"
            )
        return self.encode(df, outputs).withColumns(one_hot_cols)

    def _levels_of(self, column_name: str) -> DataFrame:
        return self.table.filter(F.col("column_name") == column_name)
