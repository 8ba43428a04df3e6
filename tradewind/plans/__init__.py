"""Batch jobs and reports.

Each provides a function over DataFrames or a deployment, and a query `name(spark, data_dir)` that runs it on a
dataset. Queries expressible in SQL have a DuckDB equivalent in an adjacent `name.sql`, and tests compare the results.
"""
