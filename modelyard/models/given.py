"""Load pretrained models from a weights table and score them in plain SQL.

Each row of the table has ``model_name``, ``model_version``, ``layer``, ``unit``, ``term`` and ``weight``.
A unit computes the weighted sum of its terms. The term ``bias`` is 1, ``column=level`` is an indicator,
and any other term is the input or earlier unit of that name, or 0 if there is none. The layers, in order:

``knots``           optional; two points per input, (orig0, norm0) and (orig1, norm1), that normalise it
``hidden``          optional; tanh units
``output``          one logit per class, passed to a softmax; a class without a unit is the baseline, with logit 0
``adjust_hidden``   optional; tanh units over ``p``, the probability of one class
``adjust_output``   a linear unit over those, giving the adjusted propensity

Intermediate expressions represent a missing input as NaN rather than null. This avoids a null check per term and
keeps the generated code small enough for the JVM to compile.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from modelyard.features.signature import Signature
from modelyard.functions.numbers import finite_or_null_sql, piecewise_linear_sql
from modelyard.functions.sql_text import double_sql, quoted, text_sql
from modelyard.operators.bounded import collect_bounded

_NAN = "double('NaN')"
_KNOT_TERMS = (("orig0", "norm0"), ("orig1", "norm1"))


@dataclass(frozen=True)
class PretrainedModel:
    """One model version: its input signature, its classes, and its weights by layer, unit and term."""

    name: str
    version: int
    signature: Signature
    classes: Sequence[str]
    layers: Mapping[str, Mapping[str, Mapping[str, float]]]

    def sums_sql(
        self, layer: str, numeric: Mapping[str, str], categorical: Mapping[str, str]
    ) -> dict[str, str]:
        """Build SQL for each unit's weighted sum in ``layer``, given SQL for the numeric and categorical inputs."""

        def term_sql(term: str) -> str:
            name, _, level = term.partition("=")
            if "=" in term and name in categorical:
                return f"if({categorical[name]} <=> {text_sql(level)}, 1D, 0D)"
            return "1D" if term == "bias" else numeric.get(term, "0D")

        return {
            unit: f"({' + '.join(f'{double_sql(weight)} * {term_sql(term)}' for term, weight in terms.items())})"
            for unit, terms in self.layers.get(layer, {}).items()
        }

    def normalized_sql(self, name: str, expr: str) -> str:
        """Build SQL that linearly normalises an input using its knots; null if they are incomplete or coincide."""
        terms = self.layers.get("knots", {}).get(name, {})
        knots = {
            terms[orig]: terms[norm]
            for orig, norm in _KNOT_TERMS
            if orig in terms and norm in terms
        }
        return piecewise_linear_sql(expr, knots) if len(knots) == 2 else "double(NULL)"

    def inputs_sql(self, numeric: Mapping[str, str]) -> dict[str, str]:
        """Build SQL for the numeric inputs, normalised if the model has knots, with NaN for missing values."""
        exprs = {
            name: finite_or_null_sql(f"double({expr})")
            for name, expr in numeric.items()
        }
        if "knots" in self.layers:
            exprs = {
                name: self.normalized_sql(name, expr) for name, expr in exprs.items()
            }
        return {name: f"coalesce({expr}, {_NAN})" for name, expr in exprs.items()}

    def hidden_sql(
        self, numeric: Mapping[str, str], categorical: Mapping[str, str]
    ) -> dict[str, str]:
        """Build SQL for each hidden unit's activation. The result is empty for a linear model."""
        return {
            unit: f"tanh{expr}"
            for unit, expr in self.sums_sql("hidden", numeric, categorical).items()
        }

    def class_sums_sql(
        self, numeric: Mapping[str, str], categorical: Mapping[str, str]
    ) -> list[str]:
        """Build SQL for the output logits, in the order of ``classes``."""
        logits = self.sums_sql("output", numeric, categorical)
        return [logits.get(name, "0D") for name in self.classes]

    def adjusted(self, probability_col: str) -> Column:
        """Return the adjusted propensity for ``probability_col``, or null if the model has no adjustment."""
        inputs = {"p": quoted(probability_col)}
        hidden = {
            unit: f"tanh{expr}"
            for unit, expr in self.sums_sql("adjust_hidden", inputs, {}).items()
        }
        return F.expr(
            next(
                iter(self.sums_sql("adjust_output", inputs | hidden, {}).values()),
                "double(NULL)",
            )
        )


def load_pretrained(
    weights: DataFrame, name: str, signature: Signature, classes: Sequence[str]
) -> list[PretrainedModel]:
    """Load all versions of a model in ascending order. Classes are sorted, which determines tie-breaking."""
    model_df = weights.filter(F.col("model_name") == name).select(
        "model_version", "layer", "unit", "term", "weight"
    )
    versions: dict[int, dict] = {}
    for version, layer, unit, term, weight in sorted(
        collect_bounded(model_df, f"weights of {name}")
    ):
        versions.setdefault(version, {}).setdefault(layer, {}).setdefault(unit, {})[
            term
        ] = weight
    return [
        PretrainedModel(name, version, signature, sorted(classes), layers)
        for version, layers in versions.items()
    ]


def get_latest_model(models: Sequence[PretrainedModel]) -> PretrainedModel:
    """Return the model with the highest version."""
    if not models:
        raise LookupError("the table of weights does not hold this model")
    return max(models, key=lambda model: model.version)


def softmax_sql(logits: Sequence[str]) -> list[str]:
    """Build SQL for a numerically stable softmax: logits in the thousands give 0 or 1, never NaN."""
    return [
        f"1D / ({' + '.join('1D' if j == i else f'exp({other} - {logit})' for j, other in enumerate(logits))})"
        for i, logit in enumerate(logits)
    ]


def argmax_class_sql(logits: Sequence[str], classes: Sequence[str]) -> str:
    """Build SQL that selects the class with the largest logit, taking the first on a tie."""
    cases = " ".join(
        f"WHEN {logit} THEN {text_sql(name)}"
        for logit, name in zip(logits, classes, strict=True)
    )
    return f"CASE greatest({', '.join(logits)}) {cases} END"


class LayeredProjection:
    """Adds SQL expressions to a DataFrame one projection at a time, so that each is computed once per row."""

    def __init__(self, df: DataFrame):
        self.df = df
        self._names: dict[str, str] = {}

    def add(self, expressions: Mapping[str, str]) -> dict[str, str]:
        """Add a column for each new expression and return a mapping from each key to its column name."""
        new_exprs = [
            expr
            for expr in dict.fromkeys(expressions.values())
            if expr not in self._names
        ]
        self._names |= {
            expr: f"_stage{len(self.df.columns) + i}"
            for i, expr in enumerate(new_exprs)
        }
        if new_exprs:
            self.df = self.df.selectExpr(
                "*", *(f"{expr} AS {self._names[expr]}" for expr in new_exprs)
            )
        return {key: self._names[expr] for key, expr in expressions.items()}


def score_pretrained(df: DataFrame, models: Sequence[PretrainedModel]) -> DataFrame:
    """Score ``df`` with each model, returning one row per input row and model.

    Adds ``model_name``, ``model_version``, ``probabilities`` and ``predicted``. All models share one scan and
    must have the same classes. Predictions are null where an input that the model uses is missing.
    """
    input_cols = list(map(quoted, df.columns))
    if not models:
        model_cols = ["string(NULL) AS model_name", "int(NULL) AS model_version"]
        prediction_cols = [
            "CAST(NULL AS array<double>) AS probabilities",
            "string(NULL) AS predicted",
        ]
        return df.filter("false").selectExpr(*input_cols, *model_cols, *prediction_cols)

    projection = LayeredProjection(df)
    classes = models[0].classes
    structs = []
    logits = [f"_sum{i}" for i in range(len(classes))]
    for model in models:
        model.signature.check(df)
        categorical = {name: quoted(name) for name in model.signature.texts}
        numeric = projection.add(
            model.inputs_sql({name: quoted(name) for name in model.signature.numbers})
        )
        numeric |= projection.add(model.hidden_sql(numeric, categorical))
        fields = [
            f"{sql} AS {col}"
            for col, sql in zip(
                logits, model.class_sums_sql(numeric, categorical), strict=True
            )
        ]
        id_fields = (
            f"{text_sql(model.name)} AS model_name, {model.version:d} AS model_version"
        )
        structs.append(f"struct({id_fields}, {', '.join(fields)})")

    # The inline generator also prevents a downstream filter on the predictions from recomputing all logits.
    logits_df = projection.df.selectExpr(
        *input_cols, f"inline(array({', '.join(structs)}))"
    )
    is_missing = " OR ".join(f"isnan({col})" for col in logits)
    return logits_df.selectExpr(
        *input_cols,
        "model_name",
        "model_version",
        f"if({is_missing}, NULL, array({', '.join(softmax_sql(logits))})) AS probabilities",
        f"if({is_missing}, NULL, {argmax_class_sql(logits, classes)}) AS predicted",
    )
