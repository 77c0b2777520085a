"""tablekit: DataFrame-to-DataFrame building blocks and reports on Spark.

Sub-packages:

* ``sources``   -- readers and writers for tables, text, CSV, TSV, JSON lines.
* ``functions`` -- column expressions (tokenisers, lenient casts, JSON sums ...).
* ``operators`` -- reusable relational operators (reshape, joins, aggregates,
  windows, ordering, text statistics, HTML extraction, distributions,
  clustering and regression).
* ``plans``     -- complete reports over named tables, one function per report,
  each taking ``(spark, folder)`` and returning a lazy DataFrame.
* ``streaming`` -- incremental versions of reports over record streams.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
