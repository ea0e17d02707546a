"""Named queries. Each takes ``(spark, tables_dir)`` and returns a DataFrame.

``tables_dir`` is a folder holding one Parquet table per name (for example
``device_readings.parquet``). Constants ending in ``_SQL`` state what a query
returns in DuckDB SQL over the same tables, registered as views under their
table names; the tests compare each query with its statement.
"""
