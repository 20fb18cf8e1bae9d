"""Predefined queries over a data directory that contains the standard tables.

Each takes `(spark, data_dir)` and returns a DataFrame. Queries that run a job write its tables to a
new directory in the session's scratch space; call the job directly to choose the output path.
"""
