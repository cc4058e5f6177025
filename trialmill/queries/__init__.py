"""Jobs and reports exposed as functions of ``(spark, data_dir)`` over a folder of Parquet tables.

The folder is treated as read-only. Jobs that modify tables run on copies in a new scratch warehouse.
Each ``*_sql`` module provides equivalent DuckDB SQL for its companion module, used as a reference in tests.
"""
