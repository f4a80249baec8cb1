"""Unpenalised logistic regression by Newton's method.

On strongly correlated inputs, MLlib's quasi-Newton solver needs hundreds of passes over the data to come
close to the optimum. Newton's method is insensitive to such correlation and needs about a dozen.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from modelyard.features.preparation import InsufficientRowsError, fit_scaled
from modelyard.functions.matrices import sigmoid, to_matrix
from modelyard.models.examples import Block, Blocks, Examples, cached
from modelyard.operators.bounded import create_local_dataframe
from modelyard.sources.tables import SCHEMAS

_ROWS_PER_TASK = 50_000
_MAX_PASSES = 300
# Stop when the expected loss decrease is below this. Separable classes have no optimum, but stop here too.
_CONVERGENCE_TOLERANCE = 1e-10


@dataclass(frozen=True)
class LogisticFit:
    """Coefficients for the log-odds of ``target``: ``bias`` plus one weight per input, on the original scale."""

    target: str
    weights: Mapping[str, float]
    log_loss: float
    rows: int

    def as_given(self, spark: SparkSession, name: str, version: int) -> DataFrame:
        """Return the fit as a model weights table that ``models.given`` can use for scoring."""
        rows = [
            (name, version, "output", self.target, term, weight)
            for term, weight in self.weights.items()
        ]
        return create_local_dataframe(spark, rows, SCHEMAS["model_weights"])


def fit_logistic(
    df: DataFrame, label: str, baseline: str, target: str, inputs: Sequence[str]
) -> LogisticFit:
    """Fit by maximum likelihood on the complete rows of the two classes, both of which must be present."""
    preparation = fit_scaled(df, inputs, center=True)
    examples = Examples.of(df, label, [baseline, target], preparation)
    num_features = len(inputs)

    def to_block(table: pa.Table) -> Block:
        design = np.column_stack(
            [np.ones(table.num_rows), to_matrix(table["features"], num_features)]
        )
        return {"design": design, "label": table["label"].to_numpy()}

    with cached(examples.rows, _ROWS_PER_TASK) as train_df, Blocks.of(
        train_df, to_block
    ) as blocks:
        class_counts = blocks.total(
            lambda block: np.bincount(block["label"], minlength=2)
        )
        if not class_counts.all():
            raise InsufficientRowsError(
                "logistic regression needs rows of both classes"
            )
        row_count = int(class_counts.sum())
        (bias, *scaled_weights), loss = _minimize_loss(
            blocks, num_features + 1, row_count
        )

    weights = {
        s.name: w / s.spread if s.spread else 0.0
        for s, w in zip(preparation.steps, scaled_weights, strict=True)
    }
    bias -= sum(weights[step.name] * step.center for step in preparation.steps)
    return LogisticFit(target, {"bias": bias, **weights}, loss, row_count)


def _minimize_loss(
    blocks: Blocks, num_terms: int, row_count: int
) -> tuple[list[float], float]:
    """Minimise the mean log loss with Newton's method, halving each step until it lowers the loss."""
    weights = np.zeros(num_terms)
    step = np.zeros(num_terms)
    best_loss = np.inf
    expected_decrease = np.inf
    for _ in range(_MAX_PASSES):
        means = (
            blocks.total(partial(_compute_loss_and_derivatives, weights=weights + step))
            / row_count
        )
        loss = means[0]
        gradient = means[1 : num_terms + 1]
        hessian = means[num_terms + 1 :].reshape(num_terms, num_terms)
        if loss < best_loss:
            weights, best_loss = weights + step, loss
            # Least squares on the equilibrated system also handles constant and collinear inputs.
            scale = np.sqrt(np.where(hessian.diagonal() > 0, hessian.diagonal(), 1))
            step = (
                -np.linalg.lstsq(hessian / np.outer(scale, scale), gradient / scale)[0]
                / scale
            )
            expected_decrease = -gradient @ step
        else:
            step = step / 2
            expected_decrease = expected_decrease / 2
        if expected_decrease < _CONVERGENCE_TOLERANCE:
            return weights.tolist(), float(best_loss)
    raise ArithmeticError(
        f"logistic regression did not converge in {_MAX_PASSES} passes"
    )


def _compute_loss_and_derivatives(block: Block, weights: np.ndarray) -> np.ndarray:
    """Return a block's summed loss, gradient and Hessian as one flat vector."""
    design = block["design"]
    sign = 1 - 2 * block["label"]
    neg_margin = sign * (design @ weights)
    error_prob = sigmoid(neg_margin)
    hessian = (design.T * (error_prob * (1 - error_prob))) @ design
    return np.concatenate(
        [
            [np.logaddexp(0, neg_margin).sum()],
            design.T @ (sign * error_prob),
            hessian.ravel(),
        ]
    )
