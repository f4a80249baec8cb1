"""Predefined jobs over the tables in ``sources.tables``.

Each job takes a SparkSession and the data directory, and returns a DataFrame. Where the result can be expressed
exactly in SQL, an adjacent ``*_SQL`` constant holds the DuckDB reference query, and tests compare the two.
"""
