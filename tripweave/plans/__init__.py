"""Predefined jobs, grouped by topic. Each takes `(spark, data_dir, settings)` and returns a DataFrame.

Each topic has equivalent DuckDB queries next to its `jobs.py`, which the tests use as a reference.
"""
