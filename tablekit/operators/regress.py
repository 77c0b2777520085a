"""Regression: least squares with factor dummies, cross-validation, random forests.

Least squares is fitted from sufficient statistics: one aggregation sums
``x_i * x_j``, ``x_i * y`` and ``y`` (per fold when cross-validating), and only
that p x p summary reaches the driver, where the small system is solved.  A
second pass with the coefficients as literals gives exact residual sums.  The
training statistics of a cross-validation fold are "all rows minus the fold",
so ten folds cost one pass instead of ten fits.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablekit.session import materialize


# -- Student's t tail probability --------------------------------------------

_NODES, _WEIGHTS = np.polynomial.legendre.leggauss(200)


def t_two_sided_p(t: float, dof: float) -> float:
    """Two-sided p-value of Student's t statistic with ``dof`` degrees of freedom.

    With ``t = sqrt(dof) tan(angle)`` the density becomes a power of the cosine, which is
    integrated from the statistic's angle to where it has fallen below ``exp(-45)`` of
    its first value.
    """
    if t is None or math.isnan(t) or dof <= 0:
        return float("nan")
    slope, power = abs(t) / math.sqrt(dof), dof - 1
    start = math.atan(slope)
    width = math.atan2(1, slope)  # up to a right angle
    if power > 0:
        fall = 90 / power
        width = min(width, fall / (slope + math.sqrt(slope * slope + fall)))
    angles = start + width * (_NODES + 1) / 2
    scale = math.lgamma((dof + 1) / 2) - math.lgamma(dof / 2) - math.log(math.pi) / 2
    return float(min(1.0, width * (_WEIGHTS @ np.exp(scale + power * np.log(np.cos(angles))))))


# -- design and sufficient statistics ----------------------------------------

@dataclass
class Design:
    """Regressors as Spark columns: an intercept, numeric columns and factor indicators."""

    names: list[str]
    columns: list[Column]
    terms: list[tuple[str, object]] = field(default_factory=list)  # (term, level) per column


def factor_levels(df: DataFrame, col: str) -> list:
    """Sorted distinct non-null levels of a factor (model dimension, collected to the driver)."""
    return [r[0] for r in df.select(col).where(F.col(col).isNotNull()).distinct().orderBy(col).collect()]


def design(numeric: Sequence[str], factors: dict[str, list]) -> Design:
    """Intercept, numeric regressors, then one indicator per factor level except the first (baseline)."""
    names = ["intercept"]
    cols = [F.lit(1.0)]
    terms: list[tuple[str, object]] = [("intercept", None)]
    for c in numeric:
        names.append(c)
        cols.append(F.col(c).cast("double"))
        terms.append((c, None))
    for fac, levels in factors.items():
        for lv in levels[1:]:
            names.append(f"{fac}={lv}")
            cols.append(F.when(F.col(fac) == F.lit(lv), F.lit(1.0)).otherwise(F.lit(0.0)))
            terms.append((fac, lv))
    return Design(names, cols, terms)


def sufficient_stats(df: DataFrame, d: Design, label: str, group: str | None = None) -> dict:
    """``{group: (XtX, Xty, yty, sum_y, n)}`` from one aggregation over the rows."""
    p = len(d.columns)
    y = F.col(label).cast("double")
    aggs = [F.count(F.lit(1)).alias("n"), F.sum(y).alias("sy"), F.sum(y * y).alias("syy")]
    for i in range(p):
        aggs.append(F.sum(d.columns[i] * y).alias(f"xy{i}"))
        for j in range(i, p):
            aggs.append(F.sum(d.columns[i] * d.columns[j]).alias(f"xx{i}_{j}"))
    grouped = df.groupBy(group) if group else df.groupBy()
    out = {}
    for r in grouped.agg(*aggs).collect():
        xtx = np.zeros((p, p))
        xty = np.zeros(p)
        for i in range(p):
            xty[i] = r[f"xy{i}"] or 0.0
            for j in range(i, p):
                xtx[i, j] = xtx[j, i] = r[f"xx{i}_{j}"] or 0.0
        out[r[group] if group else None] = (xtx, xty, r["syy"] or 0.0, r["sy"] or 0.0, r["n"])
    return out


def usable_regressors(xtx: np.ndarray, d: Design | None = None, n: float | None = None) -> list[int]:
    """Regressors that get a coefficient; those that are always zero do not.

    With the design ``d`` and row count ``n``, a factor whose baseline level
    is absent is re-based on its smallest present level (whose indicator is
    then dropped), so the fit stays unique and rows of absent levels are
    predicted at the baseline.
    """
    active = [i for i in range(len(xtx)) if xtx[i, i] > 0]
    if d is not None and n is not None:
        by_factor: dict[str, list[int]] = {}
        for i, (term, level) in enumerate(d.terms):
            if level is not None:
                by_factor.setdefault(term, []).append(i)
        for cols in by_factor.values():
            baseline_rows = n - sum(xtx[i, i] for i in cols)
            present = [i for i in cols if xtx[i, i] > 0]
            if baseline_rows <= 0 and present:
                active.remove(present[0])
    return active


def solve(xtx: np.ndarray, xty: np.ndarray, active: Sequence[int] | None = None) -> np.ndarray:
    """Least-squares coefficients of the ``active`` regressors (without it: of all usable ones); the others get 0."""
    active = usable_regressors(xtx) if active is None else active
    beta = np.zeros(len(xty))
    sub = xtx[np.ix_(active, active)]
    try:
        beta[active] = np.linalg.solve(sub, xty[active])
    except np.linalg.LinAlgError:
        beta[active] = np.linalg.lstsq(sub, xty[active], rcond=None)[0]
    return beta


def undetermined_directions(xtx: np.ndarray, active: Sequence[int]) -> list[np.ndarray]:
    """Changes of the ``active`` coefficients that leave every fitted value as it is.

    A row's prediction is unique if its regressors are orthogonal to all of them.
    """
    size = np.sqrt(np.diag(xtx)[active])
    values, vectors = np.linalg.eigh(xtx[np.ix_(active, active)] / np.outer(size, size))
    out = []
    for k in np.flatnonzero(values < 1e-11):
        direction = np.zeros(len(xtx))
        direction[active] = vectors[:, k] / size
        out.append(direction / np.abs(direction).max())
    return out


def linear_predictor(d: Design, beta: Sequence[float]) -> Column:
    """The fitted value as a column expression with literal coefficients."""
    expr = None
    for c, b in zip(d.columns, beta):
        term = c * F.lit(float(b))
        expr = term if expr is None else expr + term
    return expr


@dataclass
class LinearFit:
    design: Design
    beta: np.ndarray
    std_error: np.ndarray
    t_value: np.ndarray
    p_value: np.ndarray
    n: int
    r_squared: float
    rss: float


def fit_ols(df: DataFrame, label: str, numeric: Sequence[str], factors: Sequence[str] = ()) -> LinearFit:
    """Ordinary least squares of ``label`` on an intercept, numeric columns and factors.

    Each factor's smallest level is the baseline.  Standard errors use the
    residual variance with ``n - p`` degrees of freedom; p-values are two-sided
    from Student's t.
    """
    levels = {f: factor_levels(df, f) for f in factors}
    d = design(numeric, levels)
    (xtx, xty, _syy, sy, n), = sufficient_stats(df, d, label).values()
    beta = solve(xtx, xty)
    ybar = sy / n if n else 0.0
    y = F.col(label).cast("double")
    resid = df.agg(
        F.sum(F.pow(y - linear_predictor(d, beta), 2)).alias("rss"),
        F.sum(F.pow(y - F.lit(ybar), 2)).alias("tss"),
    ).first()
    rss, tss = float(resid["rss"] or 0.0), float(resid["tss"] or 0.0)
    p = len(beta)
    dof = n - p
    sigma2 = rss / dof if dof > 0 else float("nan")
    try:
        cov = sigma2 * np.linalg.inv(xtx)
        se = np.sqrt(np.clip(np.diag(cov), 0, None))
    except np.linalg.LinAlgError:
        se = np.full(p, float("nan"))
    with np.errstate(divide="ignore", invalid="ignore"):
        tv = beta / se
    pv = np.array([t_two_sided_p(float(t), dof) for t in tv])
    r2 = 1.0 - rss / tss if tss > 0 else float("nan")
    return LinearFit(d, beta, se, tv, pv, int(n), r2, rss)


def coefficient_table(spark, fit: LinearFit, level_type: str = "double") -> DataFrame:
    """One row per coefficient: term, level, estimate, std_error, t_value, p_value, n_obs, r_squared."""
    rows = []
    for (term, level), b, se, tv, pv in zip(fit.design.terms, fit.beta, fit.std_error, fit.t_value, fit.p_value):
        rows.append(
            (term, None if level is None else level if level_type == "string" else float(level), float(b), _f(se), _f(tv), _f(pv), fit.n, _f(fit.r_squared))
        )
    schema = (
        f"term string, level {level_type}, estimate double, std_error double, t_value double, "
        "p_value double, n_obs bigint, r_squared double"
    )
    return spark.createDataFrame(rows, schema)


def _f(x) -> float | None:
    x = float(x)
    return None if math.isnan(x) else x


def predict(df: DataFrame, fit: LinearFit, label: str, flag_above: float | None = None, flag: str = "flag") -> DataFrame:
    """Append the fitted value, the residual and optionally a flag ``label > flag_above``."""
    out = df.withColumn("prediction", linear_predictor(fit.design, fit.beta)).withColumn(
        "residual", F.col(label) - F.col("prediction")
    )
    if flag_above is not None:
        out = out.withColumn(flag, F.col(label) > F.lit(flag_above))
    return out


def assign_folds(df: DataFrame, id_col: str, folds: int = 10, name: str = "fold") -> DataFrame:
    """Deal rows into ``folds`` folds numbered 1..folds whose sizes differ by at most one.

    Rows are numbered in a reproducible hashed order (see
    ``windows.hash_position``) and dealt round-robin.
    """
    from tablekit.operators.windows import hash_position

    numbered = hash_position(df, id_col, name="__pos")
    return numbered.withColumn(name, (F.pmod(F.col("__pos"), F.lit(folds)) + 1).cast("int")).drop("__pos")


def cross_validate_ols(
    df: DataFrame,
    id_col: str,
    label: str,
    numeric: Sequence[str],
    factors: Sequence[str] = (),
    folds: int = 10,
) -> DataFrame:
    """Held-out predictions of least squares by ``folds``-fold cross-validation.

    Returns the input with ``fold`` and ``cv_prediction``.  Per-fold sufficient
    statistics come from one aggregation; each fold's training statistics are
    the total minus the fold.  Factor levels are those present in the
    training set, the smallest being its baseline; rows of a level absent
    from the training set are predicted at that baseline.  The prediction is
    null where the training set allows several.
    """
    spark = df.sparkSession
    levels = {f: factor_levels(df, f) for f in factors}
    d = design(numeric, levels)
    folded = assign_folds(df, id_col, folds)
    stats = sufficient_stats(folded, d, label, group="fold")
    total_xtx = sum(s[0] for s in stats.values())
    total_xty = sum(s[1] for s in stats.values())
    total_n = sum(s[4] for s in stats.values())
    rows = []
    for fold, (xtx, xty, _syy, _sy, n) in stats.items():
        train = total_xtx - xtx
        active = usable_regressors(train, d, total_n - n)
        beta = solve(train, total_xty - xty, active)
        loose = [v.tolist() for v in undetermined_directions(train, active)] if total_n > n else None
        rows.append((int(fold), beta.tolist(), loose))
    coefs = spark.createDataFrame(rows, "fold int, beta array<double>, loose array<array<double>>")
    regressors = F.array(*d.columns)
    product = "aggregate(zip_with(__x, {}, (a, b) -> a * b), 0D, (s, v) -> s + v)"
    unique = F.expr(f"not exists(loose, d -> abs({product.format('d')}) > 1e-7)")
    found = folded.join(F.broadcast(coefs), "fold").withColumn("__x", regressors)
    return found.withColumn("cv_prediction", F.when(unique, F.expr(product.format("beta")))).drop("beta", "loose", "__x")


def error_metrics(label: str, prediction: str) -> list[Column]:
    """RMSE, MAE, squared correlation (null if either side is constant) and number of predictions that are not null."""
    y, p = F.col(label).cast("double"), F.col(prediction).cast("double")
    known = F.when(p.isNotNull(), y)
    return [
        F.sqrt(F.avg(F.pow(y - p, 2))).alias("rmse"),
        F.avg(F.abs(y - p)).alias("mae"),
        F.try_divide(F.pow(F.covar_pop(y, p), 2), F.var_pop(known) * F.var_pop(p)).alias("r_squared"),
        F.count(p).alias("n"),
    ]


def fold_metrics(pred: DataFrame, label: str, prediction: str, fold: str = "fold") -> DataFrame:
    """RMSE, MAE and squared correlation per fold, plus an ``all`` row over every held-out prediction."""
    aggs = error_metrics(label, prediction)
    per_fold = pred.groupBy(F.col(fold).cast("string").alias("fold")).agg(*aggs)
    overall = pred.agg(*aggs).select(F.lit("all").alias("fold"), "*")
    return per_fold.unionByName(overall)


def random_forest(
    df: DataFrame,
    id_col: str,
    label: str,
    numeric: Sequence[str],
    factors: Sequence[str] = (),
    grid: dict | None = None,
    folds: int = 10,
    seed: int = 42,
    num_trees: int = 50,
    report: bool = True,
):
    """Seeded random-forest regression tuned by cross-validation over a small grid.

    Factors are indexed and marked categorical so trees split on level sets.
    Folds are the balanced hashed folds of :func:`assign_folds`.  Returns
    ``(model, predictions, report)``: the forest refitted on all rows with the
    chosen settings, the input with ``prediction``, and (when ``report``) one
    row per grid setting with its cross-validated RMSE; the chosen setting
    also gets its cross-validated MAE and R squared, from the held-out
    predictions of its fold models.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.evaluation import RegressionEvaluator
    from pyspark.ml.feature import StringIndexer, VectorAssembler
    from pyspark.ml.regression import RandomForestRegressor
    from pyspark.ml.tuning import CrossValidator, ParamGridBuilder

    grid = grid or {"maxDepth": [4, 8]}
    folded = assign_folds(df, id_col, folds).withColumn("__fold0", F.col("fold") - 1)
    stages = []
    feats = list(numeric)
    for f in factors:
        stages.append(StringIndexer(inputCol=f, outputCol=f"{f}__idx", stringOrderType="alphabetAsc", handleInvalid="keep"))
        feats.append(f"{f}__idx")
    stages.append(VectorAssembler(inputCols=feats, outputCol="__features", handleInvalid="keep"))
    levels = df.agg(*[F.countDistinct(f) for f in factors]).first() if factors else ()
    bins = max([64, *(n + 1 for n in levels)])  # a factor needs a bin per level and one for unseen levels
    rf = RandomForestRegressor(featuresCol="__features", labelCol=label, seed=seed, numTrees=num_trees, maxBins=bins)
    stages.append(rf)
    pipe = Pipeline(stages=stages)
    builder = ParamGridBuilder()
    for name, values in grid.items():
        builder = builder.addGrid(rf.getParam(name), values)
    maps = builder.build()
    prepared = materialize(folded.withColumn(label, F.col(label).cast("double")), "forest")
    cv = CrossValidator(
        estimator=pipe,
        estimatorParamMaps=maps,
        evaluator=RegressionEvaluator(labelCol=label, predictionCol="prediction", metricName="rmse"),
        numFolds=folds,
        foldCol="__fold0",
        seed=seed,
        parallelism=4,
        collectSubModels=report,
    ).fit(prepared)
    best = int(np.argmin(cv.avgMetrics))
    spark = df.sparkSession
    report_df = None
    if report:
        held = None
        for k in range(folds):
            part = cv.subModels[k][best].transform(prepared.where(F.col("__fold0") == k)).select(label, "prediction")
            held = part if held is None else held.unionByName(part)
        y, p = F.col(label), F.col("prediction")
        m = held.agg(
            F.avg(F.abs(y - p)).alias("mae"), F.pow(F.corr(y, p), 2).alias("r2")
        ).first()
        rows = []
        for i, pm in enumerate(maps):
            settings = ", ".join(f"{prm.name}={v}" for prm, v in pm.items())
            chosen = i == best
            rows.append(
                (settings, float(cv.avgMetrics[i]), _f(m["mae"]) if chosen else None, _f(m["r2"]) if chosen and m["r2"] is not None else None, chosen)
            )
        report_df = spark.createDataFrame(
            rows, "settings string, cv_rmse double, cv_mae double, cv_r_squared double, chosen boolean"
        )
    predictions = cv.bestModel.transform(prepared).drop("__features", "__fold0", *[f"{f}__idx" for f in factors])
    return cv.bestModel, predictions, report_df


def linear_regression(df: DataFrame, label: str, numeric: Sequence[str], categorical: Sequence[str] = ()) -> DataFrame:
    """Least squares with dummy-coded factors as a coefficient table (estimates, errors, t, p, R squared)."""
    is_text = any(df.schema[c].dataType.simpleString() == "string" for c in categorical)
    fit = fit_ols(df, label, numeric, categorical)
    if is_text:
        fit.design.terms = [(term, None if level is None else str(level)) for term, level in fit.design.terms]
    return coefficient_table(df.sparkSession, fit, "string" if is_text else "double")


def cross_validate(
    df: DataFrame, id_col: str, label: str, numeric: Sequence[str], categorical: Sequence[str] = (), folds: int = 10
) -> tuple[DataFrame, DataFrame]:
    """Held-out least-squares predictions and their per-fold and overall RMSE, MAE and R squared."""
    pred = cross_validate_ols(df, id_col, label, numeric, categorical, folds)
    return pred, fold_metrics(pred, label, "cv_prediction")


# -- many factor levels ----------------------------------------------------------

def regressor_entries(means: dict[str, float], factors: Sequence[str]) -> Column:
    """A row's regressors that are not zero, as ``key`` and ``value``: the intercept, centred numbers, factor levels."""
    entries = [F.struct(F.lit("").alias("key"), F.lit(1.0).alias("value"))]
    entries += [F.struct(F.lit(name).alias("key"), (F.col(name) - mean).cast("double").alias("value")) for name, mean in means.items()]
    entries += [F.struct(F.concat(F.lit(f"{name}="), F.col(name).cast("string")).alias("key"), F.lit(1.0).alias("value")) for name in factors]
    return F.array(*entries)


def fit_levels(df: DataFrame, label: str, entries: str) -> DataFrame:
    """Least squares on rows of :func:`regressor_entries`: the effect ``beta`` of every ``key``.

    Only products of regressors that meet in a row are summed, so factors may have many
    levels.  The driver receives one sum per such pair, never rows.  Where the effects
    are not unique, the smallest ones are taken; fitted values are unique all the same.
    """
    pairs = df.select(F.explode(entries).alias("a"), entries).select("a", F.explode(entries).alias("b"))
    sums = pairs.groupBy(F.col("a.key").alias("a"), F.col("b.key").alias("b")).agg(F.sum(F.col("a.value") * F.col("b.value")).alias("s")).collect()
    target = {r["key"]: r["s"] for r in df.select(F.col(label).alias("y"), F.inline(entries)).groupBy("key").agg(F.sum(F.col("y") * F.col("value")).alias("s")).collect()}
    keys = sorted(target)
    at = {key: i for i, key in enumerate(keys)}
    xtx = np.zeros((len(keys), len(keys)))
    for r in sums:
        xtx[at[r["a"]], at[r["b"]]] = r["s"]
    size = np.sqrt(np.maximum(np.diag(xtx), 1e-300))
    beta = np.linalg.lstsq(xtx / np.outer(size, size), np.array([target[key] for key in keys]) / size, rcond=1e-11)[0] / size if keys else []
    return df.sparkSession.createDataFrame([(key, float(b)) for key, b in zip(keys, beta)], "key string, beta double")


def fitted_sums(df: DataFrame, by: Sequence[str], entries: str, effects: DataFrame) -> DataFrame:
    """Fitted values summed over the rows of each group ``by``; levels without an effect add nothing."""
    sums = df.select(*by, F.inline(entries)).groupBy(*by, "key").agg(F.sum("value").alias("x"))
    return sums.join(effects, "key", "left").groupBy(*by).agg(F.sum(F.col("x") * F.coalesce("beta", F.lit(0.0))).alias("fitted"))


# -- choice among unlike models --------------------------------------------------

#: Learns from the first table and returns the id and ``prediction`` of every row of the second.
Model = Callable[[DataFrame, DataFrame], DataFrame]


def mean_model(id_col: str, label: str) -> Model:
    """Predicts the mean of the known labels."""

    def predict_mean(known: DataFrame, rows: DataFrame) -> DataFrame:
        return rows.select(id_col, F.lit(known.agg(F.avg(label)).first()[0]).cast("double").alias("prediction"))

    return predict_mean


def levels_model(id_col: str, label: str, numeric: Sequence[str], factors: Sequence[str]) -> Model:
    """Least squares; a level that was never seen has no effect of its own."""

    def predict_levels(known: DataFrame, rows: DataFrame) -> DataFrame:
        means = known.agg(*(F.avg(name).alias(name) for name in numeric)).first().asDict()
        entries = regressor_entries(means, factors).alias("x")
        effects = fit_levels(known.select(label, entries), label, "x")
        return fitted_sums(rows.select(id_col, entries), [id_col], "x", effects).withColumnRenamed("fitted", "prediction")

    return predict_levels


def forest_model(id_col: str, label: str, numeric: Sequence[str], factors: Sequence[str], trees: int = 30, depth: int = 6, seed: int = 42) -> Model:
    """A seeded random forest; all levels that were never seen count as one more."""
    from pyspark.ml import Pipeline
    from pyspark.ml.feature import StringIndexer, VectorAssembler
    from pyspark.ml.regression import RandomForestRegressor

    def predict_forest(known: DataFrame, rows: DataFrame) -> DataFrame:
        codes = [f"{name}__code" for name in factors]
        most = max(known.agg(*(F.count_distinct(name) for name in factors)).first()) if factors else 0
        stages = [
            StringIndexer(inputCols=list(factors), outputCols=codes, stringOrderType="alphabetAsc", handleInvalid="keep"),
            VectorAssembler(inputCols=[*numeric, *codes], outputCol="__features"),
            RandomForestRegressor(featuresCol="__features", labelCol=label, seed=seed, numTrees=trees, maxDepth=depth, maxBins=max(32, most + 1)),
        ]
        return Pipeline(stages=stages).fit(known).transform(rows).select(id_col, "prediction")

    return predict_forest


def compare_models(df: DataFrame, id_col: str, label: str, fold: str, models: Mapping[str, Model], at_once: int = 4) -> tuple[DataFrame, DataFrame, str]:
    """Cross-validate unlike models on the same folds and choose the one with the lowest held-out RMSE.

    Returns the held-out predictions (``id_col``, ``model``, ``prediction``), a report of
    each model's errors with the chosen one marked, and its name.  A row without other
    folds to learn from has no prediction; without any prediction the first model is
    chosen.  A few fits run at a time, so that their small jobs share the cores.
    """
    spark = df.sparkSession
    folds = [row[0] for row in df.select(fold).distinct().orderBy(fold).collect()]

    def held_out(name: str, k: int) -> DataFrame:
        found = models[name](df.where(F.col(fold) != k), df.where(F.col(fold) == k))
        return materialize(found.select(id_col, F.lit(name).alias("model"), "prediction"), "held-out")

    with ThreadPoolExecutor(at_once) as pool:
        parts = list(pool.map(lambda pair: held_out(*pair), [(name, k) for name in models for k in folds])) if len(folds) > 1 else []
    empty = spark.createDataFrame([], df.select(id_col, F.lit("").alias("model"), F.lit(0.0).alias("prediction")).schema)
    held = reduce(DataFrame.unionByName, parts, empty)
    errors = {r["model"]: r for r in held.join(df.select(id_col, label), id_col).groupBy("model").agg(*error_metrics(label, "prediction")).collect()}
    order = list(models)
    best = min(order, key=lambda name: (errors[name]["rmse"] if name in errors else math.inf, order.index(name)))
    rows = [(name, *(errors[name][c] if name in errors else None for c in ("rmse", "mae", "r_squared")), name == best) for name in order]
    return held, spark.createDataFrame(rows, "model string, rmse double, mae double, r_squared double, chosen boolean"), best
