"""Predefined queries with the signature ``query(spark, data_dir)``.

Each binds an operator or a job to a directory of ``<table>.parquet`` inputs and to the reporting
calendar. Queries that write tables use a new scratch directory; call the underlying job to keep
the output. The ``*_sql`` modules provide equivalent DuckDB SQL for independent validation.
"""
