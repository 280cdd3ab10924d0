"""Predefined queries over a snapshot: a folder with one Parquet table per service table.

Every query takes ``(spark, data_dir)`` and returns a DataFrame. The snapshot is read-only: a query
that runs a job points it at new locations in the shared work folder and returns the job's output.

The ``*_SQL`` constants are the equivalent queries in DuckDB SQL, over views named after the tables.
"""
