"""Complete reports.  Each public report is a function ``(spark, folder)`` that
reads the named Parquet tables under ``folder`` and returns a lazy DataFrame;
writers that store a report in a required layout are separate functions.
Where a report can be stated in SQL, the module carries that SQL as a
constant named after the report (``<REPORT>_SQL``, DuckDB dialect), used by
the tests as an independent check.
"""
