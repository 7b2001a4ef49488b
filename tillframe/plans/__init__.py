"""Named queries over a data directory.

Each query takes ``(spark, data_dir)``, reads the ``<table>.parquet`` files or directories in
``data_dir`` and returns a DataFrame. Queries that run a job write to a new scratch directory on
shared storage and return the job's output. Each module has a companion ``<module>_sql`` with
equivalent DuckDB SQL, which the tests use as the reference implementation.
"""
