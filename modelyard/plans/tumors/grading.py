"""Evaluation of the pretrained tumour models on valid samples. All model versions are scored in the same scan."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from modelyard.evaluation.agreement import summarize_folds
from modelyard.evaluation.grading import (
    DEFAULT_THRESHOLDS,
    Thresholds,
    grade_performance,
)
from modelyard.evaluation.history import now
from modelyard.evaluation.lift import lift_table
from modelyard.functions.draws import draw
from modelyard.models.store import ModelStore
from modelyard.operators.bounded import create_local_dataframe
from modelyard.operators.ranking import with_rank
from modelyard.plans.sql_parts import (
    LABELLED_TUMORS,
    keyed_uniform_sql,
    graded,
    logit_scores_sql,
    network_scores_sql,
    normalized,
    accuracy_and_auc_sql,
)
from modelyard.plans.tumors.samples import (
    load_pretrained_tumor_models,
    build_malignancy_curve,
    load_valid_tumors,
    with_malignancy_probability,
)

_SCORES_CTE = f"scores AS ({logit_scores_sql(LABELLED_TUMORS, 'id, diagnosis')})"
_CURVE_POINTS_CTE = f"""{_SCORES_CTE},
     points AS (SELECT model_version, p, (row_number() OVER down)::INT AS point_no,
                       (sum(count_if(diagnosis = 'M')) OVER down)::BIGINT AS tp,
                       (sum(count_if(diagnosis = 'B')) OVER down)::BIGINT AS fp,
                       sum(count_if(diagnosis = 'M')) OVER (PARTITION BY model_version) AS m,
                       sum(count_if(diagnosis = 'B')) OVER (PARTITION BY model_version) AS b
                FROM scores GROUP BY model_version, p WINDOW down AS (PARTITION BY model_version ORDER BY p DESC))"""


def _score_valid_tumors(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_malignancy_probability(
        load_valid_tumors(spark, data_dir),
        load_pretrained_tumor_models(spark, data_dir),
    )


def logit_model_grading(
    spark: SparkSession,
    data_dir: str,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
    store_dir: str | None = None,
) -> DataFrame:
    """Compute accuracy, ROC AUC, PR AUC and a grade per version, and append them to the store's evaluation history."""
    started_at = now()
    models = load_pretrained_tumor_models(spark, data_dir)
    metrics = build_malignancy_curve(
        with_malignancy_probability(load_valid_tumors(spark, data_dir), models),
        ["model_version"],
    ).summary()
    versions = create_local_dataframe(
        spark,
        [(m.name, m.version) for m in models],
        "model_name string, model_version int",
    )
    graded_df = grade_performance(
        versions.join(metrics, "model_version", "left").fillna({"row_count": 0}),
        thresholds,
    )
    appended_df = ModelStore(spark, store_dir).evaluations.append(graded_df, started_at)
    return appended_df.select(*metrics.columns, "performance")


LOGIT_MODEL_GRADING_SQL = f"""
WITH {_CURVE_POINTS_CTE},
     strips AS (SELECT model_version,
                       (tp - lag(tp, 1, 0) OVER w) / m * (tp / (tp + fp) + lag(tp / (tp + fp), 1, 1) OVER w) / 2 AS area
                FROM points WHERE m > 0 AND b > 0 WINDOW w AS (PARTITION BY model_version ORDER BY point_no))
SELECT * REPLACE (coalesce(row_count, 0) AS row_count), {graded("area_under_roc")} AS performance
FROM (SELECT DISTINCT model_version FROM model_weights WHERE model_name = 'tumor_logit')
LEFT JOIN ({accuracy_and_auc_sql("scores", "model_version")}) USING (model_version)
LEFT JOIN (SELECT model_version, sum(area) AS area_under_pr FROM strips GROUP BY ALL) USING (model_version)
"""


def metrics_by_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision, recall and F1 at each distinct score per version, for choosing a decision threshold."""
    return build_malignancy_curve(
        _score_valid_tumors(spark, data_dir), ["model_version"]
    ).by_threshold()


METRICS_BY_THRESHOLD_SQL = f"""
WITH {_CURVE_POINTS_CTE}
SELECT model_version, point_no, p AS threshold, tp AS true_positives, fp AS false_positives,
       tp / (tp + fp) AS precision_value, tp / nullif(m, 0) AS recall_value, 2 * tp / (tp + fp + m) AS f1_value
FROM points
"""


def roc_and_pr_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all ROC and precision-recall curve points for each model version."""
    return build_malignancy_curve(
        _score_valid_tumors(spark, data_dir), ["model_version"]
    ).points()


ROC_AND_PR_POINTS_SQL = f"""
WITH {_CURVE_POINTS_CTE}, mixed AS (FROM points WHERE m > 0 AND b > 0)
SELECT model_version, 'roc' AS curve, point_no, fp / b AS x, tp / m AS y FROM mixed
UNION ALL SELECT model_version, 'pr', point_no, tp / m, tp / (tp + fp) FROM mixed
UNION ALL SELECT DISTINCT model_version, 'roc', 0, 0, 0 FROM mixed
UNION ALL SELECT DISTINCT model_version, 'pr', 0, 0, 1 FROM mixed
UNION ALL SELECT model_version, 'roc', max(point_no) + 1, 1, 1 FROM mixed GROUP BY model_version
"""


def tumor_lift_table(
    spark: SparkSession, data_dir: str, num_buckets: int = 20
) -> DataFrame:
    """Build a lift table per model version and diagnosis, counting the positives in each score quantile."""
    class_scores = _score_valid_tumors(spark, data_dir).selectExpr(
        "id",
        "diagnosis",
        "model_version",
        "stack(2, 'M', p_malignant, 'B', 1 - p_malignant) AS (target_class, chance)",
    )
    is_positive = F.col("diagnosis") == F.col("target_class")
    return lift_table(
        class_scores,
        is_positive,
        F.col("chance"),
        "id",
        ["model_version", "target_class"],
        num_buckets,
    )


TUMOR_LIFT_TABLE_SQL = f"""
WITH {_SCORES_CTE},
     by_class AS (SELECT *, unnest(['M', 'B']) AS target_class, unnest([p, 1 - p]) AS score FROM scores),
     ranked AS (SELECT *, ceil(20 * row_number() OVER (g ORDER BY score DESC, id) / count(*) OVER g)::INT AS bucket_no
                FROM by_class WINDOW g AS (PARTITION BY model_version, target_class)),
     buckets AS (SELECT model_version, target_class, bucket_no, count_if(diagnosis = target_class)::BIGINT AS hits,
                        count(*) AS n, min(score) AS boundary_score, avg(score) AS mean_score
                 FROM ranked GROUP BY ALL)
SELECT model_version, target_class, bucket_no, hits,
       (sum(n) OVER (g ORDER BY bucket_no))::BIGINT AS cumulative_rows,
       (sum(hits) OVER (g ORDER BY bucket_no))::BIGINT AS cumulative_hits, boundary_score, mean_score,
       cumulative_hits / cumulative_rows / nullif(sum(hits) OVER g / sum(n) OVER g, 0) AS lift
FROM buckets WINDOW g AS (PARTITION BY model_version, target_class)
"""


def fold_accuracy_and_kappa(
    spark: SparkSession, data_dir: str, num_folds: int = 10, seed: int = 22
) -> DataFrame:
    """Measure each version's stability: mean and standard deviation of accuracy and kappa across random folds."""
    models = load_pretrained_tumor_models(spark, data_dir)
    scored_df = with_malignancy_probability(
        load_valid_tumors(spark, data_dir), models
    ).withColumns(
        {
            "fold": F.floor(draw(seed, "id") * num_folds),
            "predicted": F.expr("if(p_malignant > 0.5, 'M', 'B')"),
        }
    )
    versions = create_local_dataframe(
        spark, [(model.version,) for model in models], "model_version int"
    )
    summary = summarize_folds(scored_df, "diagnosis", "fold", ["model_version"])
    return versions.join(summary, "model_version", "left").fillna({"fold_count": 0})


FOLD_ACCURACY_AND_KAPPA_SQL = f"""
WITH {_SCORES_CTE},
     folds AS (SELECT model_version, avg(((p > 0.5) = (diagnosis = 'M'))::INT) AS accuracy,
                      avg((diagnosis = 'M')::INT) AS actual, avg((p > 0.5)::INT) AS called,
                      actual * called + (1 - actual) * (1 - called) AS e, (accuracy - e) / nullif(1 - e, 0) AS kappa
               FROM scores GROUP BY model_version, floor(10 * {keyed_uniform_sql(22, "id")}))
SELECT model_version, count(accuracy)::INT AS fold_count, avg(accuracy) AS mean_accuracy,
       stddev_samp(accuracy) AS sd_accuracy, avg(kappa) AS mean_kappa, stddev_samp(kappa) AS sd_kappa
FROM (SELECT DISTINCT model_version FROM model_weights WHERE model_name = 'tumor_logit')
     LEFT JOIN folds USING (model_version)
GROUP BY model_version
"""


def model_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate all logistic regression and neural network versions on the same samples and rank them by ROC AUC."""
    models = [
        model
        for name in ("tumor_logit", "tumor_network")
        for model in load_pretrained_tumor_models(spark, data_dir, name)
    ]
    key_cols = ["model_name", "model_version"]
    metrics = build_malignancy_curve(
        with_malignancy_probability(load_valid_tumors(spark, data_dir), models),
        key_cols,
    ).summary()
    graded_df = (
        grade_performance(metrics)
        .select(*key_cols, "accuracy", "area_under_roc", "performance")
        .dropna()
    )
    return with_rank(graded_df, [F.desc("area_under_roc"), *map(F.col, key_cols)])


MODEL_LEADERBOARD_SQL = f"""
WITH {_SCORES_CTE},
     entrants AS (SELECT 'tumor_logit' AS model_name, model_version, diagnosis, p FROM scores
                  UNION ALL SELECT 'tumor_network', model_version, diagnosis, round(p, 6)
                  FROM ({network_scores_sql(normalized(LABELLED_TUMORS), "id, diagnosis")}))
SELECT * EXCLUDE (row_count), {graded("area_under_roc")} AS performance,
       row_number() OVER (ORDER BY area_under_roc DESC, model_name, model_version)::INT AS place
FROM ({accuracy_and_auc_sql("entrants", "model_name, model_version")}) WHERE area_under_roc IS NOT NULL
"""
