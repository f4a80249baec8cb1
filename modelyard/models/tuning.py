"""Hyperparameter tuning by held-out accuracy across resamples.

A resampling scheme adds the column ``uses`` with one entry per resample: how many times the row appears in
the training set, or 0 if it is held out.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import asdict, dataclass, replace
from fractions import Fraction
from itertools import product
from statistics import mean
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from modelyard.features.preparation import Preparation
from modelyard.functions.draws import bootstrap_counts
from modelyard.functions.sql_text import column
from modelyard.models import boosting, forest_sweep
from modelyard.models.classifier import Classifier, Learner, train
from modelyard.models.examples import Examples
from modelyard.operators.bounded import collect_bounded
from modelyard.operators.splits import assign_repeated_folds
from modelyard.storage import materialize

_MAX_PARALLEL_FITS = 4


@dataclass(frozen=True)
class CrossValidation:
    """Stratified k-fold cross-validation with ``folds`` folds, repeated ``repeats`` times."""

    folds: int = 10
    repeats: int = 1
    seed: int = 0

    @property
    def resamples(self) -> int:
        return self.folds * self.repeats

    def assign(self, df: DataFrame, key: str, label: str) -> DataFrame:
        """Add the ``uses`` column. Only the keys, which must be unique, and the labels are ranked."""
        assignments = assign_repeated_folds(
            df.select(column(key), column(label)),
            key,
            [label],
            self.folds,
            self.repeats,
            self.seed,
        )
        folds_sql = ", ".join(
            f"max(if(repeat_no = {repeat + 1}, fold_no, 0))"
            for repeat in range(self.repeats)
        )
        folds_df = assignments.groupBy(column(key)).agg(
            F.expr(f"array({folds_sql}) AS _folds")
        )
        pairs = product(range(self.repeats), range(self.folds))
        uses_sql = ", ".join(
            f"int(_folds[{repeat}] != {fold + 1})" for repeat, fold in pairs
        )
        return (
            df.join(folds_df, key)
            .withColumn("uses", F.expr(f"array({uses_sql})"))
            .drop("_folds")
        )


@dataclass(frozen=True)
class Bootstrap:
    """Resampling with replacement. Each resample is evaluated on its out-of-bag rows."""

    resamples: int = 25
    seed: int = 0

    def assign(self, df: DataFrame, key: str, label: str) -> DataFrame:
        """Add the ``uses`` column. Sampling is uniform, not stratified by label."""
        return df.withColumn("uses", bootstrap_counts(self.seed, key, self.resamples))


class Score(NamedTuple):
    """Metrics for one candidate on one resample, stored as exact fractions so that rounding cannot affect ties."""

    held_out: int
    accuracy: Fraction | None
    kappa: Fraction | None

    @classmethod
    def of(cls, confusion: np.ndarray) -> Score:
        """Compute the metrics from a confusion matrix indexed by actual and predicted class."""
        counts = confusion.astype(object)
        total, correct = counts.sum(), counts.trace()
        chance_agreement = counts.sum(axis=0) @ counts.sum(axis=1)
        kappa = (
            Fraction(total * correct - chance_agreement, total**2 - chance_agreement)
            if chance_agreement < total**2
            else None
        )
        return cls(total, Fraction(correct, total) if total else None, kappa)


@dataclass(frozen=True)
class Trial:
    """One candidate with its score on every resample."""

    learner: Learner
    scores: Sequence[Score]

    def figures(self, metric: str) -> list[float | None]:
        """Return ``metric`` ('accuracy' or 'kappa') for each resample."""
        values = (getattr(score, metric) for score in self.scores)
        return [None if value is None else float(value) for value in values]

    def mean(self, metric: str) -> float | None:
        """Return the mean of ``metric`` ('accuracy' or 'kappa') over the resamples where it is defined."""
        values = [
            getattr(score, metric)
            for score in self.scores
            if getattr(score, metric) is not None
        ]
        return float(mean(values)) if values else None


@dataclass(frozen=True)
class TuningResult:
    """All trials, the best trial, and its candidate refitted on all rows."""

    trials: Sequence[Trial]
    best: Trial
    model: Classifier

    def summary(self) -> list[dict]:
        """Return each candidate's hyperparameters, mean metrics and whether it was chosen, for a JSON report."""
        return [
            {
                "settings": asdict(trial.learner),
                "mean_accuracy": trial.mean("accuracy"),
                "mean_kappa": trial.mean("kappa"),
                "chosen": trial is self.best,
            }
            for trial in self.trials
        ]


def build_param_grid(learner: Learner, **param_values: Sequence) -> list[Learner]:
    """Return a copy of ``learner`` for each hyperparameter combination; the last parameter varies fastest."""
    return [
        replace(learner, **dict(zip(param_values, values, strict=True)))
        for values in product(*param_values.values())
    ]


def tune(
    df: DataFrame,
    key: str,
    label: str,
    classes: Sequence[str],
    preparation: Preparation,
    candidates: Sequence[Learner],
    resampling: CrossValidation | Bootstrap,
) -> TuningResult:
    """Evaluate all candidates on the same resamples of ``df`` and refit the most accurate (the first, if tied)."""
    examples = Examples.of(
        resampling.assign(df, key, label), label, classes, preparation, keep=["uses"]
    )
    if boosting.can_sweep(candidates):
        evaluate = boosting.sweep
    elif forest_sweep.can_sweep(candidates, examples):
        evaluate = forest_sweep.sweep
    else:
        evaluate = fit_one_by_one
    confusions = evaluate(examples, candidates, resampling.resamples)
    trials = [
        Trial(learner, list(map(Score.of, matrices)))
        for learner, matrices in zip(candidates, confusions, strict=True)
    ]
    best = max(trials, key=lambda trial: trial.mean("accuracy") or 0)
    return TuningResult(
        trials, best, train(df, label, classes, preparation, best.learner)
    )


def fit_one_by_one(
    examples: Examples, candidates: Sequence[Learner], resamples: int
) -> np.ndarray:
    """Return held-out confusion matrices by candidate and resample, for learners that cannot share data passes."""
    examples_df = materialize(examples.rows)
    confusions = np.zeros(
        (len(candidates), resamples, examples.classes, examples.classes), np.int64
    )

    def fit_and_evaluate(index: tuple[int, int]) -> None:
        candidate, resample = index
        # Repeating the candidate index also gives each fit a distinct query plan, and so its own cache entry.
        train_df = examples_df.selectExpr(
            "features", "label", f"explode(array_repeat({candidate}, uses[{resample}]))"
        )
        predictor = candidates[candidate].fit(replace(examples, rows=train_df))
        scored_df = predictor.add_probabilities(
            examples_df.filter(f"uses[{resample}] = 0"), F.col("features")
        )
        cells = scored_df.groupBy(
            "label",
            F.expr("array_position(probabilities, array_max(probabilities)) - 1"),
        )
        for actual, predicted, count in collect_bounded(
            cells.count(), "pairs of classes"
        ):
            confusions[candidate, resample, actual, predicted] = count

    with ThreadPoolExecutor(_MAX_PARALLEL_FITS) as pool:
        list(pool.map(fit_and_evaluate, np.ndindex(confusions.shape[:2])))
    return confusions
