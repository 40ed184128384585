"""Predefined queries over a data directory. Each takes ``(spark, data_dir)`` and returns a DataFrame.

Queries that write data also accept ``output_dir``, which defaults to a new directory under the shared
checkpoint directory. Where a query can be expressed in SQL, the matching ``*_sql`` module has its DuckDB equivalent.
"""
