"""Predefined queries. Each takes ``(spark, data_dir)``, where ``data_dir`` holds the declared Parquet tables.

Each query module has a matching ``<module>_sql`` with reference implementations in plain DuckDB
SQL, written for clarity rather than scale. The tests compare their results.
"""
