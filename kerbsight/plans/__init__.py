"""Predefined queries over a data directory, each a function of `(spark, data_dir)`.

A data directory holds one `<name>.parquet` per table. Queries that run a job write to scratch
space; call the job directly to persist its output. `sql/` holds independent reference queries.
"""
