"""Batch jobs and reports.

Each job is a function of DataFrames, paired with a ``(spark, data_dir)`` query that runs it on a directory of input
tables. If the result can be expressed in SQL, a ``.sql`` file of the same name serves as the reference for tests.
"""
