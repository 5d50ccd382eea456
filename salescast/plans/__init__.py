"""Batch jobs.

A job that takes ``(spark, data_dir)`` reads its inputs from ``<data_dir>/<table>.parquet`` and returns its
result. If it also writes, ``store_dir`` specifies the table store, which defaults to a new store in the
cluster's shared directory. Each ``*_sql`` module contains the equivalent DuckDB SQL for its sibling module.
"""
