"""Predefined queries over a data directory, each a function of ``(spark, data_dir)``.

Each module ``x`` holds the queries for one subject area. The matching ``x_sql`` module holds DuckDB
SQL reference implementations, written for clarity rather than scale; the tests compare the two.
"""
