"""Predefined jobs over a directory of Parquet tables, each taking ``(spark, data_dir)``.

Jobs write only to scratch directories and never modify their input. The ``*_sql`` modules define
the expected results independently in DuckDB SQL.
"""
