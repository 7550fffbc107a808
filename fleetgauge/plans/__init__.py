"""Batch jobs. Nearly all take a SparkSession and the directory of landed tables, and return their result.

Each ``*_sql`` module holds DuckDB reference queries that the tests compare with the matching job module's results.
"""
