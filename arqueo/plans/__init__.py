"""The bank's batch pipelines, one package per domain.

Each package contains plain DataFrame transformations, the jobs that write their results, and a
``queries`` module whose functions take ``(spark, data_dir)`` and run on a directory of Parquet tables.
``duckdb_sql`` reimplements those queries in SQL for the differential tests.
"""
