"""Batch jobs.

Each module has pure ``DataFrame -> DataFrame`` transformations plus job
functions taking ``(spark, tables_dir)`` that read the input tables from
``tables_dir`` and return the result.  Where a result can be stated in plain
SQL, the module also holds that SQL as a constant; the test suite runs it in
DuckDB over the same Parquet files and compares.
"""
