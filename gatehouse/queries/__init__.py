"""Entry points for all jobs and reports, each taking a SparkSession and a data directory.

Each function applies the library to the tables described in
:mod:`gatehouse.sources.tables` and returns a DataFrame. Any output is written to
a new directory under ``spark.checkpoint.dir``. Each module has a companion ``_sql``
module with DuckDB reference queries that the tests compare the results against.
"""
