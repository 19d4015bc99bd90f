"""Reports, one module per domain.

Each report has a DataFrame function (tables in, DataFrame out) and a job
function ``<report>_job(spark, root)`` that reads the input tables from the
Parquet folder ``root`` and runs it. Where a report is a maintained table, the
job also writes it under the session's shared folder and returns the written
rows. Reference SQL constants (``*_SQL``) state the same result for DuckDB over
views named like the input tables; the tests compare the two.
"""
