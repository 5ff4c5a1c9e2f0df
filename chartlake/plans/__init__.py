"""Batch jobs, grouped by subject area.

Each module defines DataFrame transformations, followed by jobs with the signature
``job(spark, data_dir)`` that run them on a directory of input tables. A ``.sql`` file named after
a job contains the equivalent DuckDB query.
"""
