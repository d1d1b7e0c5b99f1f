"""Predefined queries that run the library's jobs against a directory of the store's tables.

Each query takes ``(spark, data_dir)`` and returns a DataFrame. Queries that write data use the
`output` folder, by default a new one in the shared workspace, and return the written data.
Each module has a companion ``_sql`` module with equivalent DuckDB SQL, which the tests use to
compute expected results.
"""
