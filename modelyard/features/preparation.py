"""Preprocessing steps that turn input columns into features, and the functions that fit them.

Imputation, encoding and scaling run as one projection. Their statistics take one scan for all numeric columns
and one for all categorical columns. MLlib's stages would scan once each and fail on nulls or infinities.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from dataclasses import asdict, dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from modelyard.features.levels import MISSING_TEXT, collect_levels
from modelyard.features.roles import MAX_LEVELS, infer_input_roles
from modelyard.features.signature import Signature
from modelyard.functions.matrices import map_matrix
from modelyard.functions.numbers import finite_or_null_sql
from modelyard.functions.sql_text import column, double_sql, quoted, text_sql
from modelyard.operators.cleaning import expand_array_to_columns, drop_columns
from modelyard.operators.moments import column_moments, compute_comoments


class InsufficientRowsError(ValueError):
    """Raised when there are too few usable rows to fit."""


@dataclass(frozen=True)
class Number:
    """A numeric input, imputed with ``fill`` and scaled to ``(x - center) / spread``, or 0 if ``spread`` is 0."""

    name: str
    fill: float | None = None
    center: float = 0.0
    spread: float = 1.0

    def value_sql(self) -> str:
        """Return SQL for the imputed input. Missing values are null if ``fill`` is not set."""
        value = f"double({finite_or_null_sql(quoted(self.name))})"
        return (
            value
            if self.fill is None
            else f"coalesce({value}, {double_sql(self.fill)})"
        )

    def features_sql(self) -> dict[str, str]:
        """Return SQL for the scaled feature, keyed by feature name."""
        value = self.value_sql()
        if self.center:
            value = f"({value} - {double_sql(self.center)})"
        if self.spread != 1:
            value = (
                f"{value} / {double_sql(self.spread)}"
                if self.spread
                else f"abs({value}) * 0"
            )
        return {self.name: value}


@dataclass(frozen=True)
class Category:
    """A categorical input. Nulls are imputed with the level ``fill``.

    With ``heights``, the input is one-hot encoded and each indicator is scaled by its entry in ``heights``.
    Otherwise it is encoded as a single level index, and unseen levels map to index 0.
    """

    name: str
    levels: Sequence[str]
    heights: Sequence[float] | None = None
    fill: str | None = None
    data_type: str = "string"

    def value_sql(self) -> str:
        # Cast to the fitted type first, so that an input of 3.0 still matches level 3.
        """Return SQL for the imputed input as a string."""
        value = f"string(try_cast({quoted(self.name)} AS {self.data_type}))"
        return (
            value if self.fill is None else f"coalesce({value}, {text_sql(self.fill)})"
        )

    def features_sql(self) -> dict[str, str]:
        """Return SQL for the index or indicators, keyed by feature name. A missing input yields null."""
        value = self.value_sql()
        if self.heights is None:
            position = f"array_position(array({', '.join(map(text_sql, self.levels))}), {value})"
            return {self.name: f"double({position} - sign({position}))"}
        return {
            f"{self.name}={level}": f"double({value} = {text_sql(level)}) * {double_sql(scale)}"
            for level, scale in zip(self.levels, self.heights, strict=True)
        }


@dataclass(frozen=True)
class Preparation:
    """A fitted pipeline with one step per signature input and an optional projection onto ``components``."""

    signature: Signature
    steps: Sequence[Number | Category]
    components: Sequence[Sequence[float]] = ()

    @property
    def names(self) -> list[str]:
        """Feature names, in vector order."""
        return [f"pc{i + 1}" for i in range(len(self.components))] or list(
            self._features_sql()
        )

    @property
    def arities(self) -> list[int]:
        """The number of levels of each index-encoded feature, and 0 for every other feature."""
        indexed_steps = [
            step
            for step in self.steps
            if isinstance(step, Category) and step.heights is None
        ]
        cardinalities = {step.name: len(step.levels) for step in indexed_steps}
        return [cardinalities.get(name, 0) for name in self.names]

    def is_complete(self) -> Column:
        """Return a predicate that is true when every input without a fill value is present."""
        conditions = [
            f"{step.value_sql()} IS NOT NULL"
            for step in self.steps
            if step.fill is None
        ]
        return F.expr(" AND ".join(conditions) or "true")

    def vector(self) -> Column:
        """Return the features as an array of doubles. Only valid for rows that satisfy :meth:`is_complete`."""
        features = self._features_sql()
        vector = F.expr(f"array({', '.join(features.values())})")
        if not self.components:
            return vector
        loadings = np.array(self.components)
        return map_matrix(
            vector, len(features), lambda batch: np.einsum("ij,kj->ik", batch, loadings)
        )

    def transform(self, df: DataFrame, output_col: str = "features") -> DataFrame:
        """Validate ``df`` against the signature and add the feature vector."""
        self.signature.check(df)
        return df.withColumn(output_col, self.vector())

    def as_columns(self, df: DataFrame, keep: Sequence[str]) -> DataFrame:
        """Return the columns in ``keep``, followed by one named column per feature."""
        vectors = self.transform(df, "_vector").select(*map(quoted, keep), "_vector")
        return expand_array_to_columns(vectors, "_vector", self.names)

    def fill(self, df: DataFrame) -> DataFrame:
        """Impute missing values in the input columns without encoding or scaling. Numeric inputs become doubles."""
        self.signature.check(df)
        return df.withColumns(
            {step.name: F.expr(step.value_sql()) for step in self.steps}
        )

    def to_dict(self) -> dict:
        """Return the fitted state as a JSON-serializable dict."""
        return asdict(self)

    @classmethod
    def from_dict(cls, state: dict) -> Preparation:
        steps = [
            Category(**step) if "levels" in step else Number(**step)
            for step in state["steps"]
        ]
        return cls(Signature(**state["signature"]), steps, state["components"] or ())

    def _features_sql(self) -> dict[str, str]:
        return {
            name: sql
            for step in self.steps
            for name, sql in step.features_sql().items()
        }


def fit_indexed(df: DataFrame, input_cols: Iterable[str]) -> Preparation:
    """Fit string indexing, most frequent level first, passing numeric inputs through. Suitable for tree models."""
    signature = Signature.of(df, input_cols)
    levels = collect_levels(df, signature.texts)
    return _build_preparation(
        signature, [Category(name, list(counts)) for name, counts in levels.items()]
    )


def fit_dummy_coded(df: DataFrame, input_cols: Iterable[str]) -> Preparation:
    """Fit dummy coding for a design matrix, dropping the first sorted level and passing numeric inputs through."""
    signature = Signature.of(df, input_cols)
    dummies = {
        name: sorted(counts)[1:]
        for name, counts in collect_levels(df, signature.texts).items()
    }
    return _build_preparation(
        signature,
        [
            Category(name, levels, [1.0] * len(levels))
            for name, levels in dummies.items()
        ],
    )


def fit_imputed(df: DataFrame, input_cols: Iterable[str]) -> Preparation:
    """Fit imputation for :meth:`Preparation.fill`: the mean for numeric inputs and a sentinel for strings."""
    signature = Signature.of(df, input_cols)
    numeric_steps = [
        Number(name, fill=stats.mean)
        for name, stats in column_moments(df, signature.numbers).items()
    ]
    return _build_preparation(
        signature,
        [
            *numeric_steps,
            *(Category(name, [], [], MISSING_TEXT) for name in signature.texts),
        ],
    )


def fit_scaled(
    df: DataFrame, input_cols: Sequence[str], center: bool = False
) -> Preparation:
    """Fit scaling to unit sample standard deviation, subtracting the mean first if ``center`` is set."""
    signature = Signature.of(df, input_cols)
    steps = [
        Number(name, center=stats.mean if center else 0.0, spread=stats.deviation)
        for name, stats in column_moments(df, input_cols).items()
    ]
    return Preparation(signature, steps)


def fit_principal_components(
    df: DataFrame, input_cols: Sequence[str], num_components: int
) -> Preparation:
    """Fit PCA on centred, unscaled numeric inputs, keeping the top ``num_components`` components.

    Each component's sign is chosen so that its largest-magnitude entry is positive, which makes results reproducible.
    """
    signature = Signature.of(df, input_cols)
    stats = compute_comoments(df, input_cols)
    if stats.rows < 2:
        raise InsufficientRowsError(
            "principal components need at least two complete rows"
        )
    top_eigenvectors = np.linalg.eigh(stats.products).eigenvectors.T[::-1][
        :num_components
    ]
    components = [
        (vector * np.sign(vector[np.abs(vector).argmax()])).tolist()
        for vector in top_eigenvectors
    ]
    steps = [
        Number(name, center=mean)
        for name, mean in zip(input_cols, stats.means.tolist(), strict=True)
    ]
    return Preparation(signature, steps, components)


def fit_automatic(
    df: DataFrame,
    label: str,
    keys: Sequence[str],
    max_levels: int = MAX_LEVELS,
    categorical: Sequence[str] = (),
) -> Preparation:
    """Infer the input columns of a raw table and fit imputation, one-hot encoding and scaling.

    Numeric features come first in the vector, then the indicators. Every feature is divided by its sample standard
    deviation after imputation, without centring. The missing-value sentinel counts towards ``max_levels``.
    """
    roles = infer_input_roles(drop_columns(df, label, *keys), max_levels, categorical)
    numeric_cols = [field.name for field in roles if field.role == "numeric"]
    cat_cols = [field.name for field in roles if field.role == "categorical"]
    imputed = df.withColumns(
        {
            name: F.coalesce(column(name).cast("string"), F.lit(MISSING_TEXT))
            for name in cat_cols
        }
    )
    levels = {
        name: counts
        for name, counts in collect_levels(imputed, cat_cols).items()
        if len(counts) <= max_levels
    }
    signature = Signature.of(df, [*numeric_cols, *levels])

    steps: list[Number | Category] = [
        Number(name, fill=stats.mean, spread=stats.filled_deviation)
        for name, stats in column_moments(df, numeric_cols).items()
    ]
    for name, counts in levels.items():
        scales = [
            _indicator_scale(count, sum(counts.values())) for count in counts.values()
        ]
        steps.append(
            Category(name, list(counts), scales, MISSING_TEXT, signature.inputs[name])
        )
    return Preparation(signature, steps)


def _indicator_scale(num_ones: int, num_rows: int) -> float:
    """Return the factor that scales a 0/1 indicator to unit sample standard deviation, or 0 if it is constant."""
    return (
        math.sqrt(num_rows * (num_rows - 1) / (num_ones * (num_rows - num_ones)))
        if num_ones < num_rows
        else 0.0
    )


def _build_preparation(
    signature: Signature, steps: Iterable[Number | Category]
) -> Preparation:
    """Build a preparation with steps in signature order. Inputs without a step are passed through."""
    steps_by_name = {step.name: step for step in steps}
    return Preparation(
        signature, [steps_by_name.get(name, Number(name)) for name in signature.inputs]
    )
