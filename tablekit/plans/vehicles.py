"""Reports over fuel-economy records.  Every report uses only rows with no
missing field."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tablekit.operators.aggregate import describe, describe_levels
from tablekit.operators.regress import fit_levels, fitted_sums, regressor_entries
from tablekit.operators.windows import filter_group_size
from tablekit.sources.files import table

VEHICLE_SCHEMA = (
    "id bigint, year int, make string, model string, VClass string, cylinders double, displ double, "
    "trany string, drive string, fuelType string, comb08 bigint"
)
NUMERIC = ["year", "cylinders", "displ", "comb08"]
CATEGORICAL = ["make", "VClass", "cylinders", "trany"]
LARGE_CLASS = 41  # classes need more than 40 complete rows


def complete_vehicles(spark: SparkSession, folder: str) -> DataFrame:
    return table(spark, folder, "vehicles", VEHICLE_SCHEMA).na.drop()


def number_text(col: str):
    """A number as level text: whole values without a fractional part (``4``, not ``4.0``)."""
    c = F.col(col)
    return F.when(c == F.floor(c), F.floor(c).cast("long").cast("string")).otherwise(c.cast("string"))


def vehicle_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Count, mean, sample sd, min, quartiles and max of each numeric column."""
    return describe(complete_vehicles(spark, folder), NUMERIC)


VEHICLE_SUMMARY_SQL = " UNION ALL ".join(
    f"""SELECT '{c}' AS column_name, count({c})::BIGINT AS n, avg({c}) AS mean, stddev_samp({c}) AS sd,
  min({c})::DOUBLE AS min, quantile_cont({c}, 0.25) AS q1, quantile_cont({c}, 0.5) AS median,
  quantile_cont({c}, 0.75) AS q3, max({c})::DOUBLE AS max FROM (SELECT * FROM vehicles
  WHERE COLUMNS(*) IS NOT NULL)"""
    for c in NUMERIC
)


def vehicle_level_summary(spark: SparkSession, folder: str, top: int = 6) -> DataFrame:
    """The ``top`` commonest levels of make, class, cylinders and transmission, plus an ``(Other)`` row."""
    v = complete_vehicles(spark, folder)
    exprs = {
        "make": F.col("make"),
        "VClass": F.col("VClass"),
        "cylinders": number_text("cylinders"),
        "trany": F.col("trany"),
    }
    return describe_levels(v, exprs, top=top)


VEHICLE_LEVEL_SUMMARY_SQL = """
WITH v AS (SELECT * FROM vehicles WHERE COLUMNS(*) IS NOT NULL),
l AS (
  SELECT 'make' AS c, make AS lv FROM v
  UNION ALL SELECT 'VClass', VClass FROM v
  UNION ALL SELECT 'cylinders', CASE WHEN cylinders = floor(cylinders) THEN CAST(CAST(cylinders AS BIGINT) AS VARCHAR)
                                     ELSE CAST(cylinders AS VARCHAR) END FROM v
  UNION ALL SELECT 'trany', trany FROM v
),
cnt AS (SELECT c, lv, count(*) AS n FROM l GROUP BY c, lv),
r AS (SELECT *, row_number() OVER (PARTITION BY c ORDER BY n DESC, lv) AS rk, count(*) OVER (PARTITION BY c) AS nl FROM cnt)
SELECT c AS column_name, least(rk, 7)::INT AS rank, CASE WHEN rk > 6 AND nl > 7 THEN '(Other)' ELSE lv END AS level,
       sum(n)::BIGINT AS n
FROM r GROUP BY 1, 2, 3
"""


def vehicle_factor_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Integer codes of the categorical columns in sorted level order (numeric order for cylinders).

    Each column's distinct levels are ranked in a small table and joined back;
    the level tables are bounded by the number of levels, not rows.
    """
    v = complete_vehicles(spark, folder).select("id", *CATEGORICAL)
    out = v
    for col, name in [("make", "make_code"), ("VClass", "vclass_code"), ("cylinders", "cylinders_code"), ("trany", "trany_code")]:
        levels = v.select(col).distinct().withColumn(
            name, F.dense_rank().over(Window.orderBy(F.col(col).asc())).cast("int")
        )
        out = out.join(levels, col)
    return out.select("id", "make_code", "vclass_code", "cylinders_code", "trany_code")


VEHICLE_FACTOR_CODES_SQL = """
WITH v AS (SELECT * FROM vehicles WHERE COLUMNS(*) IS NOT NULL)
SELECT id, dense_rank() OVER (ORDER BY make)::INT AS make_code, dense_rank() OVER (ORDER BY VClass)::INT AS vclass_code,
       dense_rank() OVER (ORDER BY cylinders)::INT AS cylinders_code, dense_rank() OVER (ORDER BY trany)::INT AS trany_code
FROM v
"""


def _large_classes(spark: SparkSession, folder: str) -> DataFrame:
    return filter_group_size(complete_vehicles(spark, folder), ["VClass"], LARGE_CLASS)


def vclass_make_year_mpg(spark: SparkSession, folder: str) -> DataFrame:
    """Mean combined MPG per make and year within each class of more than 40 rows."""
    return _large_classes(spark, folder).groupBy("VClass", "make", "year").agg(
        F.count(F.lit(1)).alias("n"), F.avg("comb08").alias("mean_combined_mpg")
    )


_LARGE_SQL = """
v AS (SELECT * FROM vehicles WHERE COLUMNS(*) IS NOT NULL),
k AS (SELECT * FROM v WHERE VClass IN (SELECT VClass FROM v GROUP BY VClass HAVING count(*) > 40))
"""

VCLASS_MAKE_YEAR_MPG_SQL = f"""WITH {_LARGE_SQL}
SELECT VClass, make, year, count(*)::BIGINT AS n, avg(comb08) AS mean_combined_mpg FROM k GROUP BY VClass, make, year
"""


def vclass_make_rankings(spark: SparkSession, folder: str) -> DataFrame:
    """Makes ranked within each large class by mean combined MPG over all their rows."""
    means = _large_classes(spark, folder).groupBy("VClass", "make").agg(F.avg("comb08").alias("avg_combined_mpg"))
    w = Window.partitionBy("VClass").orderBy(F.col("avg_combined_mpg").desc(), F.col("make").asc())
    return means.withColumn("rank", F.row_number().over(w).cast("int")).orderBy("VClass", "rank")


VCLASS_MAKE_RANKINGS_SQL = f"""WITH {_LARGE_SQL}
SELECT VClass, make, avg(comb08) AS avg_combined_mpg,
       (row_number() OVER (PARTITION BY VClass ORDER BY avg(comb08) DESC, make))::INT AS rank
FROM k GROUP BY VClass, make
"""


def make_mpg_advantage(spark: SparkSession, folder: str) -> DataFrame:
    """Each make's mean economy beside what class, engine, transmission and year lead one to expect, best first.

    The expectation is a least-squares fit without the make, in which year and
    displacement are numbers and every class, cylinder count and transmission has its
    own effect.
    """
    rows = complete_vehicles(spark, folder)
    means = rows.agg(F.avg("year").alias("year"), F.avg("displ").alias("displ")).first().asDict()
    prepared = rows.select("make", "comb08", regressor_entries({k: v or 0.0 for k, v in means.items()}, ["VClass", "cylinders", "trany"]).alias("x"))
    expected = fitted_sums(prepared, ["make"], "x", fit_levels(prepared, "comb08", "x"))
    found = prepared.groupBy("make").agg(F.count(F.lit(1)).alias("n"), F.avg("comb08").alias("mean_mpg")).join(expected, "make")
    return found.select("make", "n", "mean_mpg", (F.col("fitted") / F.col("n")).alias("mean_expected")).orderBy((F.col("mean_mpg") - F.col("mean_expected")).desc(), "make")
