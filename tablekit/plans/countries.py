"""Reports over country facts read from a tab-separated file (region names
keep their padding; short rows leave the area missing)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablekit.functions.scalars import log_scale, ratio
from tablekit.sources.files import read_tsv, table

COUNTRY_SCHEMA = "Country string, Region string, Population double, Area double"


def countries(spark: SparkSession, folder: str) -> DataFrame:
    return table(spark, folder, "countries", COUNTRY_SCHEMA)


def read_countries_tsv(spark: SparkSession, path: str) -> DataFrame:
    """The raw tab-separated file: header, quoting off, short rows padded with nulls."""
    return read_tsv(spark, path, COUNTRY_SCHEMA)


def _strict_sum(col: str):
    """Sum that is null as soon as one input is null."""
    return F.when(F.count_if(F.col(col).isNull()) == 0, F.sum(col))


def _region_totals(df: DataFrame) -> DataFrame:
    return df.groupBy(F.col("Region").alias("region")).agg(
        _strict_sum("Area").alias("total_area"), _strict_sum("Population").alias("total_population")
    )


def region_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Total area and population per region and each region's share of the world totals.

    A region total is null when any of its countries lacks the value; shares
    divide by the sum of the non-null region totals (a one-row aggregate over
    the small region table).
    """
    totals = _region_totals(countries(spark, folder))
    world = totals.agg(F.sum("total_area").alias("__area"), F.sum("total_population").alias("__pop"))
    return totals.crossJoin(F.broadcast(world)).select(
        "region",
        "total_area",
        "total_population",
        ratio("total_area", "__area").alias("area_share"),
        ratio("total_population", "__pop").alias("population_share"),
    )


_TOTALS_SQL = """
t AS (
  SELECT Region AS region,
         CASE WHEN count(*) FILTER (WHERE Area IS NULL) = 0 THEN sum(Area) END AS total_area,
         CASE WHEN count(*) FILTER (WHERE Population IS NULL) = 0 THEN sum(Population) END AS total_population
  FROM countries GROUP BY Region
)"""

REGION_TOTALS_SQL = f"""WITH {_TOTALS_SQL}
SELECT region, total_area, total_population,
       total_area / (SELECT sum(total_area) FROM t) AS area_share,
       total_population / (SELECT sum(total_population) FROM t) AS population_share
FROM t
"""


def region_population_density(spark: SparkSession, folder: str) -> DataFrame:
    """Population per unit area of each region, densest first (null when a total is missing or the area is 0)."""
    totals = _region_totals(countries(spark, folder))
    return totals.select("region", ratio("total_population", "total_area").alias("density")).orderBy(
        F.col("density").desc_nulls_last(), "region"
    )


REGION_POPULATION_DENSITY_SQL = f"""WITH {_TOTALS_SQL}
SELECT region, CASE WHEN total_area <> 0 THEN total_population / total_area END AS density FROM t
ORDER BY density DESC NULLS LAST
"""


def country_log_sizes(spark: SparkSession, folder: str) -> DataFrame:
    """Base-2 logs of area and population for countries where both are positive."""
    c = countries(spark, folder).where((F.col("Area") > 0) & (F.col("Population") > 0))
    return c.select(
        F.col("Country").alias("country"),
        log_scale("Area", 2).alias("log2_area"),
        log_scale("Population", 2).alias("log2_population"),
    )


COUNTRY_LOG_SIZES_SQL = """
SELECT Country AS country, log2(Area) AS log2_area, log2(Population) AS log2_population
FROM countries WHERE Area > 0 AND Population > 0
"""
