"""Feature importance based on impurity decrease or mean substitution."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from modelyard.functions.numbers import all_finite
from modelyard.functions.sql_text import column, double_sql, quoted, text_sql
from modelyard.models.classifier import Classifier
from modelyard.models.given import PretrainedModel, LayeredProjection
from modelyard.operators.bounded import create_local_dataframe
from modelyard.operators.moments import column_moments


def impurity_importance(spark: SparkSession, model: Classifier) -> DataFrame:
    """Rank the features of an MLlib tree ensemble by normalised mean decrease in impurity."""
    importances = model.predictor.model.featureImportances.toArray().tolist()
    ranked = sorted(
        zip(model.preparation.names, importances, strict=True),
        key=lambda pair: (-pair[1], pair[0]),
    )
    rows = [
        (name, importance, rank)
        for rank, (name, importance) in enumerate(ranked, start=1)
    ]
    return create_local_dataframe(
        spark, rows, "input_name string, importance double, place int"
    )


def substitution_importance(
    df: DataFrame, label: str, model: PretrainedModel
) -> DataFrame:
    """Compute each numeric input's ``loss_increase`` under mean substitution, and its share of the total increase.

    The loss is the mean negative log-likelihood of the true class. Replacing one input shifts each weighted sum
    by the input's weight times its change in value, so all inputs are evaluated in a single scan.
    """
    names = model.signature.numbers
    valid_df = df.filter(column(label).isin(*model.classes) & all_finite(names))
    means = model.inputs_sql(
        {
            name: double_sql(stats.mean)
            for name, stats in column_moments(valid_df, names).items()
        }
    )

    projection = LayeredProjection(valid_df)
    categorical = {name: quoted(name) for name in model.signature.texts}
    inputs = projection.add(model.inputs_sql({name: quoted(name) for name in names}))
    hidden_sums = projection.add(model.sums_sql("hidden", inputs, categorical))
    direct_sums = projection.add(model.sums_sql("output", inputs, categorical))

    # Variant 0 is the unchanged baseline; variant k replaces the k-th input with its mean.
    shifts = ", ".join(["0D", *(f"{means[name]} - {inputs[name]}" for name in names)])
    variants = LayeredProjection(
        projection.df.selectExpr(
            "*", f"posexplode(array({shifts})) AS (_variant, _shift)"
        )
    )

    def shifted_sql(layer: str, unit: str, sum_col: str) -> str:
        weights = [0.0, *(model.layers[layer][unit].get(name, 0.0) for name in names)]
        return f"{sum_col} + _shift * array({', '.join(map(double_sql, weights))})[_variant]"

    hidden = variants.add(
        {
            unit: f"tanh({shifted_sql('hidden', unit, col)})"
            for unit, col in hidden_sums.items()
        }
    )
    logits = dict.fromkeys(model.classes, "0D")
    for name in direct_sums.keys() & logits.keys():
        terms = model.layers["output"][name]
        hidden_terms = (
            f"{double_sql(terms[unit])} * {col}"
            for unit, col in hidden.items()
            if unit in terms
        )
        logits[name] = " + ".join(
            [shifted_sql("output", name, direct_sums[name]), *hidden_terms]
        )
    logits = variants.add(logits)

    z_max = f"greatest({', '.join(logits.values())})"
    cases = " ".join(
        f"WHEN {text_sql(name)} THEN {logit}" for name, logit in logits.items()
    )
    loss = f"{z_max} - CASE {quoted(label)} {cases} END + ln({' + '.join(f'exp({z} - {z_max})' for z in logits.values())})"
    return (
        variants.df.groupBy("_variant")
        .agg(F.expr(f"avg({loss}) AS loss"))
        .withColumn(
            "loss_increase", F.expr("loss - first(loss) OVER (ORDER BY _variant)")
        )
        .filter("_variant > 0")
        .selectExpr(
            f"array({', '.join(map(text_sql, names))})[_variant - 1] AS input_name",
            "loss_increase",
            "coalesce(try_divide(greatest(loss_increase, 0), sum(greatest(loss_increase, 0)) OVER ()), 0)"
            " AS importance",
        )
    )
