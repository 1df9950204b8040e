"""Predefined queries over a data folder: each takes ``(spark, data_dir)`` and returns a DataFrame.

The folder holds the tables listed in :mod:`ledgerwind.plans.inputs`. A query that runs a stream or writes output
uses a new folder under ``spark.checkpoint.dir``, processes all available input, and returns the written data.
Each ``*_sql`` module holds DuckDB reference queries that give the tests exact results for the matching Spark module.
"""
