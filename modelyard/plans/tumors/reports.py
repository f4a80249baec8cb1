"""Summary statistics and chart data for the tumour features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from modelyard.functions.numbers import finite_or_null
from modelyard.operators.binning import histogram
from modelyard.operators.profiling import quartile_summary
from modelyard.operators.summaries import count_by
from modelyard.plans.sql_parts import expand_template, present
from modelyard.sources.tables import TUMOR_FEATURES, read_table


def tumor_quartile_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the missing count, minimum, exact quartiles, mean and maximum of each of the 30 features."""
    return quartile_summary(read_table(spark, data_dir, "tumors"), TUMOR_FEATURES)


TUMOR_QUARTILE_SUMMARY_SQL = f"""
SELECT column_name, count(id) - count(x) AS missing_count, min(x) AS min_value, quantile_cont(x, 0.25) AS q1,
       quantile_cont(x, 0.5) AS q2, avg(x) AS mean_value, quantile_cont(x, 0.75) AS q3, max(x) AS max_value
FROM (SELECT id, unnest([{expand_template("'@'")}]) AS column_name, unnest([{expand_template(present("@"))}]) AS x FROM tumors)
     RIGHT JOIN (SELECT unnest([{expand_template("'@'")}]) AS column_name) USING (column_name)
GROUP BY column_name
"""


def tumor_area_histogram(
    spark: SparkSession, data_dir: str, bins: int = 20
) -> DataFrame:
    """Count samples per diagnosis in equal-width bins of mean cell area."""
    return histogram(
        read_table(spark, data_dir, "tumors"), "area_mean", ["diagnosis"], bins
    )


TUMOR_AREA_HISTOGRAM_SQL = """
SELECT diagnosis, if(hi = lo, 0, least(19, floor(20 * (x - lo) / (hi - lo))))::INT AS bin_no,
       lo + bin_no * (hi - lo) / 20 AS bin_start, lo + (bin_no + 1) * (hi - lo) / 20 AS bin_end,
       count(*) AS row_count
FROM (SELECT diagnosis, area_mean AS x, min(x) OVER () AS lo, max(x) OVER () AS hi FROM tumors WHERE isfinite(x))
GROUP BY diagnosis, bin_no, lo, hi
"""


def tumor_area_by_diagnosis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count samples and sum ``area_worst`` per diagnosis, ranked by descending count."""
    total_area = F.sum(finite_or_null("area_worst")).alias("total_area")
    counts = count_by(
        read_table(spark, data_dir, "tumors"), "diagnosis", "row_count", total_area
    )
    return counts.select("place", "diagnosis", "row_count", "total_area")


TUMOR_AREA_BY_DIAGNOSIS_SQL = f"""
SELECT row_number() OVER (ORDER BY count(*) DESC, diagnosis NULLS LAST)::INT AS place, diagnosis,
       count(*) AS row_count, sum({present("area_worst")}) AS total_area
FROM tumors GROUP BY diagnosis
"""
