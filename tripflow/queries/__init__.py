"""Predefined reports and loads over a directory of trip tables.

Each query is a function of ``(spark, data_dir)``; ``inputs`` describes the directory. Queries that
write data use a scratch workspace. Queries that can be expressed in SQL are paired with an
equivalent DuckDB statement, which the tests use to compute the expected result.
"""
