"""Score tumour samples with pretrained models loaded from stored weights."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from modelyard.features.levels import one_hot_encode
from modelyard.functions.numbers import all_finite, finite_or_null_sql
from modelyard.models.given import PretrainedModel, get_latest_model, score_pretrained
from modelyard.models.importance import substitution_importance
from modelyard.plans.sql_parts import (
    LABELLED_TUMORS,
    expand_template,
    logit_scores_sql,
    network_scores_sql,
    normalized,
)
from modelyard.plans.tumors.samples import (
    BENIGN,
    MALIGNANT,
    load_pretrained_tumor_models,
    with_malignancy_probability,
)
from modelyard.sources.tables import TUMOR_FEATURES, read_table


def _load_latest_network(spark: SparkSession, data_dir: str) -> PretrainedModel:
    return get_latest_model(
        load_pretrained_tumor_models(spark, data_dir, "tumor_network")
    )


def tumor_logit_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each sample with each logistic model version. Scores are null if a feature it needs is missing."""
    scored = with_malignancy_probability(
        read_table(spark, data_dir, "tumors"),
        load_pretrained_tumor_models(spark, data_dir),
    )
    return scored.select("id", "model_version", "p_malignant", "predicted")


TUMOR_LOGIT_SCORING_SQL = f"""
SELECT id, model_version, p AS p_malignant, CASE WHEN s > 0 THEN 'M' WHEN s <= 0 THEN 'B' END AS predicted
FROM ({logit_scores_sql("tumors", "id")})
"""

_LATEST_VERSION_FILTER = "model_version = (SELECT max(model_version) FROM model_weights WHERE model_name = 'tumor_network')"


def network_input_normalization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the network's input normalisation to the features and one-hot encode the diagnosis."""
    network = _load_latest_network(spark, data_dir)
    return read_table(spark, data_dir, "tumors").select(
        "id",
        *one_hot_encode("diagnosis", {"is_b": BENIGN, "is_m": MALIGNANT}),
        *(
            F.expr(
                f"{network.normalized_sql(name, finite_or_null_sql(name))} AS {name}"
            )
            for name in TUMOR_FEATURES
        ),
    )


NETWORK_INPUT_NORMALIZATION_SQL = f"""
SELECT id, (diagnosis = 'B')::INT AS is_b, (diagnosis = 'M')::INT AS is_m, {expand_template("max(z) FILTER (term = '@') AS @")}
FROM ({normalized("tumors")}) WHERE {_LATEST_VERSION_FILTER} GROUP BY id, diagnosis
"""


def tumor_network_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score samples with the latest network, returning both class probabilities and the adjusted propensity."""
    network = _load_latest_network(spark, data_dir)
    tumors = read_table(spark, data_dir, "tumors").withColumn(
        "is_complete", all_finite(TUMOR_FEATURES)
    )
    scored = score_pretrained(tumors, [network]).selectExpr(
        "id",
        "if(is_complete, probabilities[0], NULL) AS p_benign",
        "if(is_complete, probabilities[1], NULL) AS p_malignant",
        "if(is_complete, predicted, NULL) AS predicted",
    )
    return scored.withColumn("adjusted_propensity", network.adjusted("p_malignant"))


TUMOR_NETWORK_SCORING_SQL = f"""
WITH scored AS (FROM ({network_scores_sql(normalized("tumors"), "id")}) WHERE {_LATEST_VERSION_FILTER}),
     w AS (FROM model_weights WHERE model_name = 'tumor_network' AND {_LATEST_VERSION_FILTER}),
     inner_units AS (SELECT id, unit AS term, tanh(sum(weight * if(term = 'bias', 1, p))) AS a
                     FROM scored JOIN w ON layer = 'adjust_hidden' WHERE p IS NOT NULL GROUP BY id, unit),
     adjusted AS (SELECT id, sum(weight * a) + (SELECT sum(weight) FROM w WHERE layer = 'adjust_output'
                                                                            AND term = 'bias') AS adjusted_propensity
                  FROM inner_units JOIN w USING (term) WHERE layer = 'adjust_output' GROUP BY id)
SELECT id, 1 - p AS p_benign, p AS p_malignant, CASE WHEN p > 0.5 THEN 'M' WHEN p <= 0.5 THEN 'B' END AS predicted,
       adjusted_propensity
FROM scored LEFT JOIN adjusted USING (id)
"""


def network_input_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute feature importance as the latest network's loss increase when each feature is replaced by its mean."""
    return substitution_importance(
        read_table(spark, data_dir, "tumors"),
        "diagnosis",
        _load_latest_network(spark, data_dir),
    )


NETWORK_INPUT_IMPORTANCE_SQL = f"""
WITH inputs AS (SELECT *, avg(z) OVER (PARTITION BY term) AS typical, ['', {expand_template("'@'")}] AS names
                FROM ({normalized(LABELLED_TUMORS)}) WHERE {_LATEST_VERSION_FILTER}),
     variants AS (SELECT * REPLACE (if(term = input_name, typical, z) AS z)
                  FROM (SELECT * EXCLUDE (names), unnest(names) AS input_name FROM inputs)),
     losses AS (SELECT input_name, avg(-ln(if(diagnosis = 'M', p, 1 - p))) AS loss
                FROM ({network_scores_sql("FROM variants", "id, diagnosis, input_name")}) GROUP BY input_name),
     increases AS (SELECT input_name, loss - (SELECT loss FROM losses WHERE input_name = '') AS loss_increase
                   FROM losses WHERE input_name <> '')
SELECT *, coalesce(greatest(loss_increase, 0) / nullif(sum(greatest(loss_increase, 0)) OVER (), 0), 0) AS importance
FROM increases
"""
