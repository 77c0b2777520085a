"""Reports over the canned-beer list and the brewery list.

Bitterness (IBU) and alcohol (ABV) arrive as text in which ``''``, ``'-'``
and ``'NA'`` (after trimming) mean missing.  A *complete* beer has all seven
fields present after parsing; a *complete* brewery has all four.  *Merged*
rows are complete beers joined to their complete brewery.  Text values are
compared exactly as stored (states keep their leading space).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tablekit.functions.scalars import decimal_or_null
from tablekit.operators.distributions import box_stats, smooth
from tablekit.operators.regress import (
    coefficient_table,
    compare_models,
    cross_validate_ols,
    fit_ols,
    fold_metrics,
    forest_model,
    levels_model,
    mean_model,
    predict,
    random_forest,
)
from tablekit.operators.trend_band import smooth_band
from tablekit.operators.windows import filter_group_size, group_argmax, with_sorted_position
from tablekit.session import materialize
from tablekit.sources.drops import latest_records, load_drops, parse_csv_drops
from tablekit.sources.files import csv_to_jsonl, table, write_lines

BEER_SCHEMA = "id bigint, name string, style string, abv string, ibu string, ounces double, brewery_id bigint"
BREWERY_SCHEMA = "brewery_id bigint, name string, city string, state string"
BEER_FIELDS = ["id", "name", "style", "abv", "ibu", "ounces", "brewery_id"]
NULL_TOKENS = ("", "-", "NA")
STRONG_ABV = 0.10


def parsed_beers(spark: SparkSession, folder: str) -> DataFrame:
    """Every beer with ``abv`` and ``ibu`` as doubles (null tokens and unreadable text as null)."""
    raw = table(spark, folder, "beers", BEER_SCHEMA)
    return raw.select(
        "id",
        "name",
        "style",
        decimal_or_null("abv", NULL_TOKENS).alias("abv"),
        decimal_or_null("ibu", NULL_TOKENS).alias("ibu"),
        "ounces",
        "brewery_id",
    )


def complete_beers(spark: SparkSession, folder: str) -> DataFrame:
    return parsed_beers(spark, folder).na.drop(subset=BEER_FIELDS)


def complete_breweries(spark: SparkSession, folder: str) -> DataFrame:
    """Breweries with all four fields present (``brewery_id`` is unique in the table)."""
    return table(spark, folder, "breweries", BREWERY_SCHEMA).na.drop()


def merged_beers(spark: SparkSession, folder: str) -> DataFrame:
    """Complete beers with their complete brewery's name, city and state (unmatched beers dropped)."""
    brew = complete_breweries(spark, folder).withColumnRenamed("name", "brewery_name")
    return complete_beers(spark, folder).join(brew, "brewery_id", "inner")


def matched_or_null(spark: SparkSession, folder: str) -> DataFrame:
    """Complete beers left-joined to complete breweries (brewery columns null when unmatched)."""
    brew = complete_breweries(spark, folder).withColumnRenamed("name", "brewery_name")
    return complete_beers(spark, folder).join(brew, "brewery_id", "left")


_PARSE = """
CASE WHEN trim({c}) IN ('', '-', 'NA') THEN NULL ELSE TRY_CAST(trim({c}) AS DOUBLE) END
"""
_COMPLETE_SQL = f"""
complete AS (
  SELECT id, name, style, {_PARSE.format(c='abv')} AS abv, {_PARSE.format(c='ibu')} AS ibu, ounces, brewery_id
  FROM beers
),
cb AS (
  SELECT * FROM complete WHERE id IS NOT NULL AND name IS NOT NULL AND style IS NOT NULL AND abv IS NOT NULL
    AND ibu IS NOT NULL AND ounces IS NOT NULL AND brewery_id IS NOT NULL
),
br AS (
  SELECT brewery_id, name AS brewery_name, city, state FROM breweries
  WHERE brewery_id IS NOT NULL AND name IS NOT NULL AND city IS NOT NULL AND state IS NOT NULL
),
merged AS (SELECT * FROM cb JOIN br USING (brewery_id))
"""


# -- per-state and per-style means ------------------------------------------

def state_mean_ibu_abv(spark: SparkSession, folder: str) -> DataFrame:
    """Mean IBU and ABV of complete beers per brewery state; unmatched beers form the null state."""
    return (
        matched_or_null(spark, folder)
        .groupBy("state")
        .agg(F.avg("ibu").alias("mean_ibu"), F.avg("abv").alias("mean_abv"))
        .orderBy(F.col("state").asc_nulls_last())
    )


STATE_MEAN_IBU_ABV_SQL = f"""WITH {_COMPLETE_SQL}
SELECT br.state, avg(cb.ibu) AS mean_ibu, avg(cb.abv) AS mean_abv
FROM cb LEFT JOIN br USING (brewery_id) GROUP BY br.state ORDER BY br.state
"""


def style_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Merged beers per style with mean ABV and IBU, commonest style first."""
    return (
        merged_beers(spark, folder)
        .groupBy("style")
        .agg(F.count(F.lit(1)).alias("style_count"), F.avg("abv").alias("mean_abv"), F.avg("ibu").alias("mean_ibu"))
        .orderBy(F.col("style_count").desc(), F.col("style").asc())
    )


STYLE_PROFILE_SQL = f"""WITH {_COMPLETE_SQL}
SELECT style, count(*)::BIGINT AS style_count, avg(abv) AS mean_abv, avg(ibu) AS mean_ibu
FROM merged GROUP BY style ORDER BY style_count DESC
"""


def state_brewery_count(spark: SparkSession, folder: str) -> DataFrame:
    """Per state: distinct brewery names with merged beers, and their mean ABV and IBU."""
    return (
        merged_beers(spark, folder)
        .groupBy("state")
        .agg(
            F.count_distinct("brewery_name").alias("brewery_number"),
            F.avg("abv").alias("mean_abv"),
            F.avg("ibu").alias("mean_ibu"),
        )
        .orderBy(F.col("brewery_number").desc(), F.col("state").asc())
    )


STATE_BREWERY_COUNT_SQL = f"""WITH {_COMPLETE_SQL}
SELECT state, count(DISTINCT brewery_name)::BIGINT AS brewery_number, avg(abv) AS mean_abv, avg(ibu) AS mean_ibu
FROM merged GROUP BY state ORDER BY brewery_number DESC
"""


def style_abv_box_stats(spark: SparkSession, folder: str, min_rows: int = 10) -> DataFrame:
    """Box statistics of ABV for styles with at least ``min_rows`` merged beers, ranked by median."""
    kept = filter_group_size(merged_beers(spark, folder).select("style", "abv"), ["style"], min_rows)
    stats = box_stats(kept, ["style"], "abv")
    ranked = stats.withColumn(
        "rank", F.row_number().over(Window.orderBy(F.col("median").desc(), F.col("style").asc())).cast("int")
    )
    return ranked.select(
        "style", "rank", "n", "q1", "median", "q3", "lower_whisker", "upper_whisker", "n_outliers"
    ).orderBy("rank")


STYLE_ABV_BOX_STATS_SQL = f"""WITH {_COMPLETE_SQL},
k AS (SELECT style, abv FROM merged WHERE style IN (SELECT style FROM merged GROUP BY style HAVING count(*) >= 10)),
q AS (
  SELECT style, count(*) AS n, quantile_cont(abv, 0.25) AS q1, quantile_cont(abv, 0.5) AS median,
         quantile_cont(abv, 0.75) AS q3 FROM k GROUP BY style
),
b AS (
  SELECT q.style, q.n, q.q1, q.median, q.q3,
         min(k.abv) FILTER (WHERE k.abv >= q.q1 - 1.5 * (q.q3 - q.q1)) AS lower_whisker,
         max(k.abv) FILTER (WHERE k.abv <= q.q3 + 1.5 * (q.q3 - q.q1)) AS upper_whisker,
         count(*) FILTER (WHERE k.abv < q.q1 - 1.5 * (q.q3 - q.q1) OR k.abv > q.q3 + 1.5 * (q.q3 - q.q1)) AS n_outliers
  FROM q JOIN k USING (style) GROUP BY q.style, q.n, q.q1, q.median, q.q3
)
SELECT style, (row_number() OVER (ORDER BY median DESC, style))::INT AS rank, n::BIGINT AS n, q1, median, q3,
       lower_whisker, upper_whisker, n_outliers::BIGINT AS n_outliers
FROM b ORDER BY rank
"""


def abv_ibu_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Local quadratic (tricube-weighted) trend of ABV against IBU at 80 grid points."""
    return smooth(merged_beers(spark, folder), "ibu", "abv", span=0.75, points=80).orderBy("grid_index")


def abv_ibu_trend_band(spark: SparkSession, folder: str) -> DataFrame:
    """The trend of ABV against IBU with its 95% confidence band."""
    return smooth_band(merged_beers(spark, folder), "ibu", "abv", span=0.75, points=80)


# -- models -------------------------------------------------------------------

def _model_rows(spark: SparkSession, folder: str) -> DataFrame:
    return merged_beers(spark, folder).select("id", "abv", "ibu", "ounces")


def abv_linear_model(spark: SparkSession, folder: str) -> DataFrame:
    """Least squares of ABV on IBU and can size (a factor, smallest size as baseline), with tests."""
    rows = _model_rows(spark, folder)
    fit = fit_ols(rows, "abv", ["ibu"], ["ounces"])
    return coefficient_table(spark, fit)


def abv_predictions_flagged(spark: SparkSession, folder: str) -> DataFrame:
    """In-sample fitted ABV per merged beer, its residual, and whether ABV is above 0.10."""
    rows = _model_rows(spark, folder)
    fit = fit_ols(rows, "abv", ["ibu"], ["ounces"])
    return predict(rows, fit, "abv", flag_above=STRONG_ABV, flag="strong").select(
        "id", "abv", "ibu", "ounces", "prediction", "residual", "strong"
    )


def abv_cross_validation(spark: SparkSession, folder: str, folds: int = 10) -> DataFrame:
    """Held-out least-squares predictions of ABV by ten-fold cross-validation."""
    rows = _model_rows(spark, folder)
    cv = cross_validate_ols(rows, "id", "abv", ["ibu"], ["ounces"], folds=folds)
    return cv.select("id", "fold", "abv", "cv_prediction")


def abv_cross_validation_report(cv: DataFrame) -> DataFrame:
    """RMSE, MAE and squared correlation of held-out predictions per fold and over all folds."""
    return fold_metrics(cv, "abv", "cv_prediction")


def abv_cross_validation_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Held-out RMSE, MAE and squared correlation of the linear ABV model per fold and overall."""
    return abv_cross_validation_report(abv_cross_validation(spark, folder))


def abv_random_forest_fit(spark: SparkSession, folder: str, seed: int = 42, report: bool = True):
    """Forest on IBU and can size (categorical) tuned by ten-fold cross-validation.

    Returns ``(predictions, report)``: per merged beer its ABV, the final
    forest's prediction and a strong-beer flag; and per grid setting the
    cross-validated RMSE, MAE and R squared with the chosen one marked.
    """
    rows = _model_rows(spark, folder)
    _model, pred, tuning = random_forest(rows, "id", "abv", ["ibu"], ["ounces"], seed=seed, report=report)
    pred = pred.withColumn("strong", F.col("abv") > F.lit(STRONG_ABV))
    return pred, tuning


def abv_random_forest_tuning(spark: SparkSession, folder: str) -> DataFrame:
    """Each forest setting tried, with its cross-validated RMSE, MAE and R squared; the chosen one marked."""
    _pred, report = abv_random_forest_fit(spark, folder)
    return report


def abv_random_forest(spark: SparkSession, folder: str) -> DataFrame:
    """Per merged beer: ABV and the tuned, seeded forest's prediction."""
    pred, _report = abv_random_forest_fit(spark, folder, report=False)
    return pred.select("id", "abv", "prediction")


def _ibu_models(spark: SparkSession, folder: str, folds: int = 10):
    """Beers with style, strength and can size, their held-out bitterness, the models' errors, and the chosen model."""
    rows = parsed_beers(spark, folder).select("id", "style", "abv", "ounces", "ibu").where("style is not null and abv is not null and ounces is not null")
    rows = materialize(rows, "beers")
    known = with_sorted_position(rows.where("ibu is not null"), ["id"]).withColumn("fold", F.col("position") % folds)
    shape = ("id", "ibu", ["abv"], ["style", "ounces"])
    models = {"mean": mean_model("id", "ibu"), "least squares": levels_model(*shape), "random forest": forest_model(*shape)}
    held, report, best = compare_models(known, "id", "ibu", "fold", models)
    return rows, held.where(F.col("model") == best), report, models[best]


def beer_ibu_imputed(spark: SparkSession, folder: str) -> DataFrame:
    """Bitterness of every beer with a style, strength and can size, missing values estimated from these.

    The mean, least squares and a random forest compete in ten-fold cross-validation;
    ``held_out`` is what the best one predicts for a known beer from the other folds.
    """
    rows, held, _report, model = _ibu_models(spark, folder)
    known = rows.where("ibu is not null")
    missing = rows.where("ibu is null")
    if known.isEmpty() or missing.isEmpty():
        guesses = missing.select("id", F.lit(None).cast("double").alias("guess"))
    else:
        guesses = model(known, missing).withColumnRenamed("prediction", "guess")
    found = rows.join(held.select("id", F.col("prediction").alias("held_out")), "id", "left").join(guesses, "id", "left")
    return found.select("id", "ibu", "held_out", F.coalesce("ibu", "guess").alias("ibu_filled"))


def beer_ibu_models(spark: SparkSession, folder: str) -> DataFrame:
    """Held-out RMSE, MAE and squared correlation of each model of bitterness, the chosen one marked."""
    return _ibu_models(spark, folder)[2]


# -- conversion and listings ---------------------------------------------------

def beer_clean_convert(spark: SparkSession, folder: str) -> DataFrame:
    """Every beer with ABV and IBU converted to numbers; no row dropped."""
    return parsed_beers(spark, folder)


BEER_CLEAN_CONVERT_SQL = f"""WITH {_COMPLETE_SQL}
SELECT id, name, style, abv, ibu, ounces, brewery_id FROM complete
"""


def convert_beer_files(spark: SparkSession, beers_csv: str, breweries_csv: str, out_folder: str) -> tuple[DataFrame, DataFrame]:
    """Convert the raw beer and brewery CSV files into typed JSON lines with explicit nulls."""
    beers_df = csv_to_jsonl(spark, beers_csv, f"{out_folder}/beers", schema=BEER_SCHEMA.replace(
        "abv string, ibu string", "abv double, ibu double"), null_tokens=NULL_TOKENS)
    brew_df = csv_to_jsonl(spark, breweries_csv, f"{out_folder}/breweries", schema=BREWERY_SCHEMA)
    return beers_df, brew_df


def style_mean_ibu(spark: SparkSession, folder: str) -> DataFrame:
    """Mean IBU of complete beers per style, highest first."""
    return (
        complete_beers(spark, folder).groupBy("style").agg(F.avg("ibu").alias("mean_ibu"))
        .orderBy(F.col("mean_ibu").desc(), F.col("style").asc())
    )


STYLE_MEAN_IBU_SQL = f"""WITH {_COMPLETE_SQL}
SELECT style, avg(ibu) AS mean_ibu FROM cb GROUP BY style ORDER BY mean_ibu DESC
"""


def style_mean_abv(spark: SparkSession, folder: str) -> DataFrame:
    """Mean ABV of complete beers per style, highest first."""
    return (
        complete_beers(spark, folder).groupBy("style").agg(F.avg("abv").alias("mean_abv"))
        .orderBy(F.col("mean_abv").desc(), F.col("style").asc())
    )


STYLE_MEAN_ABV_SQL = f"""WITH {_COMPLETE_SQL}
SELECT style, avg(abv) AS mean_abv FROM cb GROUP BY style ORDER BY mean_abv DESC
"""


def write_style_means(df: DataFrame, path: str) -> None:
    """Tab-separated ``style<TAB>mean`` lines, highest mean first, in one file."""
    mean_col = [c for c in df.columns if c != "style"][0]
    write_lines(df.select("style", mean_col), path, order_by=[F.col(mean_col).desc(), F.col("style")], single_file=True)


def style_beer_listing(spark: SparkSession, folder: str) -> DataFrame:
    """Every complete beer with style, IBU and ABV."""
    return complete_beers(spark, folder).select("id", "name", "style", "ibu", "abv")


STYLE_BEER_LISTING_SQL = f"""WITH {_COMPLETE_SQL}
SELECT id, name, style, ibu, abv FROM cb
"""


def write_style_listings(df: DataFrame, folder: str) -> None:
    """The listing three times: by style, by IBU descending, by ABV descending (ids break ties)."""
    write_lines(df, f"{folder}/by_style", order_by=[F.col("style"), F.col("id")], single_file=True)
    write_lines(df, f"{folder}/by_ibu", order_by=[F.col("ibu").desc(), F.col("id")], single_file=True)
    write_lines(df, f"{folder}/by_abv", order_by=[F.col("abv").desc(), F.col("id")], single_file=True)


def beers_by_combo_frequency(spark: SparkSession, folder: str) -> DataFrame:
    """Every complete beer with how many complete beers share its exact (IBU, ABV) pair.

    Pairs are grouped as typed numbers.  The pair counts are aggregated and
    joined back rather than computed by a window, so a very common pair never
    has to be buffered in one task.
    """
    beers_df = complete_beers(spark, folder).select("id", "name", "ibu", "abv")
    combos = beers_df.groupBy("ibu", "abv").agg(F.count(F.lit(1)).alias("combo_count"))
    return (
        beers_df.join(combos, ["ibu", "abv"])
        .select("id", "name", "ibu", "abv", "combo_count")
        .orderBy(F.col("combo_count").desc(), "ibu", "abv", "id")
    )


BEERS_BY_COMBO_FREQUENCY_SQL = f"""WITH {_COMPLETE_SQL}
SELECT id, name, ibu, abv, (count(*) OVER (PARTITION BY ibu, abv))::BIGINT AS combo_count FROM cb
"""


def beers_per_brewery_name(spark: SparkSession, folder: str) -> DataFrame:
    """Complete beers per brewery name (namesakes merged); unmatched beers under a null name."""
    return (
        matched_or_null(spark, folder)
        .groupBy("brewery_name")
        .agg(F.count(F.lit(1)).alias("n_beers"))
        .orderBy(F.col("n_beers").desc(), F.col("brewery_name").asc_nulls_last())
    )


BEERS_PER_BREWERY_NAME_SQL = f"""WITH {_COMPLETE_SQL}
SELECT br.brewery_name, count(*)::BIGINT AS n_beers FROM cb LEFT JOIN br USING (brewery_id) GROUP BY br.brewery_name
"""


def matched_beers_per_style(spark: SparkSession, folder: str) -> DataFrame:
    """Complete beers of a known complete brewery, per style."""
    return (
        merged_beers(spark, folder).groupBy("style").agg(F.count(F.lit(1)).alias("n_beers"))
        .orderBy(F.col("n_beers").desc(), "style")
    )


MATCHED_BEERS_PER_STYLE_SQL = f"""WITH {_COMPLETE_SQL}
SELECT style, count(*)::BIGINT AS n_beers FROM merged GROUP BY style
"""


def style_leading_breweries(spark: SparkSession, folder: str) -> DataFrame:
    """For each style, the brewery names with the most matched beers of that style, ties kept."""
    counts = merged_beers(spark, folder).groupBy("style", "brewery_name").agg(F.count(F.lit(1)).alias("n_beers"))
    return (
        group_argmax(counts, ["style"], "n_beers")
        .select("style", "brewery_name", "n_beers")
        .orderBy(F.col("n_beers").desc(), "style", "brewery_name")
    )


STYLE_LEADING_BREWERIES_SQL = f"""WITH {_COMPLETE_SQL},
c AS (SELECT style, brewery_name, count(*) AS n FROM merged GROUP BY style, brewery_name)
SELECT style, brewery_name, n::BIGINT AS n_beers FROM c
WHERE n = (SELECT max(n) FROM c c2 WHERE c2.style = c.style)
"""


def breweries_per_state(spark: SparkSession, folder: str) -> DataFrame:
    """Complete breweries per state as stored (leading space kept), largest first."""
    return (
        complete_breweries(spark, folder)
        .groupBy("state").agg(F.count(F.lit(1)).alias("n_breweries"))
        .orderBy(F.col("n_breweries").desc(), "state")
    )


BREWERIES_PER_STATE_SQL = """
SELECT state, count(DISTINCT brewery_id)::BIGINT AS n_breweries FROM breweries
WHERE brewery_id IS NOT NULL AND name IS NOT NULL AND city IS NOT NULL AND state IS NOT NULL GROUP BY state
"""


def breweries_per_city(spark: SparkSession, folder: str) -> DataFrame:
    """Complete breweries per city name (same-named cities in different states merged), largest first."""
    return (
        complete_breweries(spark, folder)
        .groupBy("city").agg(F.count(F.lit(1)).alias("n_breweries"))
        .orderBy(F.col("n_breweries").desc(), "city")
    )


BREWERIES_PER_CITY_SQL = """
SELECT city, count(DISTINCT brewery_id)::BIGINT AS n_breweries FROM breweries
WHERE brewery_id IS NOT NULL AND name IS NOT NULL AND city IS NOT NULL AND state IS NOT NULL GROUP BY city
"""


# -- daily drops ---------------------------------------------------------------

BEER_DROP_SCHEMA = "id bigint, name string, style string, abv double, ibu double, ounces double, brewery_id bigint"


def beer_drops(spark: SparkSession, folder: str) -> DataFrame:
    """Every record of the delivered CSV files, typed or with the reason why it or its file is set aside."""
    files = table(spark, folder, "beer_files", "file_id bigint, content string")
    return parse_csv_drops(files, BEER_DROP_SCHEMA, "id", null_tokens=NULL_TOKENS)


def beer_file_load(spark: SparkSession, folder: str) -> DataFrame:
    """The current beer table: each beer's last good record in the latest file that holds one."""
    return latest_records(beer_drops(spark, folder), "id")


def write_beer_drops(spark: SparkSession, folder: str, name: str, rejects: str) -> None:
    """Replace the beer table ``name`` and the table of rejected files and records."""
    load_drops(beer_drops(spark, folder), "id", name, rejects)
