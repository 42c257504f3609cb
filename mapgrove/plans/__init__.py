"""Batch jobs: functions that take a SparkSession and a directory of input tables and return a DataFrame.

Jobs that write data take an ``output`` directory, which defaults to a new directory in the cluster's shared storage.
Each ``*_sql`` module is a DuckDB SQL reference implementation of its sibling module, used by tests to verify results.
"""
