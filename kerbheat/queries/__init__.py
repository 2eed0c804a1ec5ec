"""Predefined reports over a folder of Parquet tables.

Each report is a function of ``(spark, data_dir)``. The ``*_SQL`` constant next to it is an equivalent reference
query in plain DuckDB SQL, written for clarity rather than speed; the tests compare their results.
"""
