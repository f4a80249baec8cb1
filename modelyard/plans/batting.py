"""Batting statistics by player and season."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from modelyard.operators.cleaning import column_range
from modelyard.operators.ranking import sort_and_number
from modelyard.sources.tables import read_table


def batting_career_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's seasons, numbered and sorted by year and team, with games, at bats, runs and hits."""
    batting_df = read_table(spark, data_dir, "batting")
    season_cols = ["year_id", "team_id", "g", *column_range(batting_df, "ab", "h")]
    seasons_df = batting_df.select("player_id", *season_cols)
    numbered_df = sort_and_number(
        seasons_df, ["player_id"], list(map(F.col, season_cols)), "row_no"
    )
    return numbered_df.select("player_id", F.col("row_no").cast("int"), *season_cols)


BATTING_CAREER_ORDER_SQL = """
SELECT player_id,
       row_number() OVER (PARTITION BY player_id ORDER BY year_id NULLS FIRST, team_id NULLS FIRST,
                          g NULLS FIRST, ab NULLS FIRST, r NULLS FIRST, h NULLS FIRST)::INT AS row_no,
       year_id, team_id, g, ab, r, h
FROM batting ORDER BY player_id, row_no
"""
