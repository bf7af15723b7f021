"""Batch jobs. Each takes a session and a source, and returns a DataFrame.

Each module has a companion ``_sql`` module with equivalent DuckDB reference queries for the tests.
"""
