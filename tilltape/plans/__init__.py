"""Batch jobs and reports over full tables.

Each provides a DataFrame transformation and a ``(spark, data_dir)`` query that applies it to the
tables in a data directory. ``sql/`` contains equivalent plain SQL queries used by the tests.
"""
