"""Backtest forecasts: cleaning, alignment, accuracy and model ranking.

A forecast set is long: one row per (product, model, date) with the actual
and the prediction.  Everything here groups by product or by (product,
model); a product holds at most a hold-out's worth of dates per model, so
no group grows with the number of series.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockcast import settings
from stockcast.functions.numeric import clip_nonnegative, nan_to_null, round_half_even

KEYS = ("product", "model", "date")


def model_order(model_col="model", order=settings.MODEL_ORDER):
    """Position of a model name in training order; unknown names sort after."""
    m = F.col(model_col) if isinstance(model_col, str) else model_col
    expr = F.lit(len(order))
    for i, name in reversed(list(enumerate(order))):
        expr = F.when(m == name, F.lit(i)).otherwise(expr)
    return expr


def clean_forecasts(forecasts: DataFrame) -> DataFrame:
    """One row per (product, model, date) with a usable, non-negative prediction.

    NaN counts as null.  The prediction is the largest non-null one of the
    key's rows, floored at 0; the actual is the largest actual; interval
    bounds are the largest non-null values, unclipped.
    """
    rows = forecasts.select(
        "product", "model", "date", "actual",
        nan_to_null("prediction").alias("prediction"),
        nan_to_null("lower").alias("lower"),
        nan_to_null("upper").alias("upper"))
    out = rows.groupBy(*KEYS).agg(
        F.max("actual").alias("actual"),
        F.max("prediction").alias("prediction"),
        F.max("lower").alias("lower"),
        F.max("upper").alias("upper"))
    out = out.filter(F.col("prediction").isNotNull())
    return out.select("product", "model", "date", "actual",
                      clip_nonnegative("prediction").alias("prediction"), "lower", "upper")


def align_forecasts(clean: DataFrame) -> DataFrame:
    """Each model's predictions on its product's dates, late starts padded.

    A product's dates are the union of its models' dates.  Dates before a
    model's first date take that model's first prediction (``padded`` = 1);
    a missing date after the first one stays missing.  The padded dates are
    generated per model from a date range and equi-joined to the product's
    dates, so no model meets all dates of its product.
    """
    dates = clean.groupBy("product", "date").agg(F.max("actual").alias("actual"))
    firsts = clean.groupBy("product", "model").agg(
        F.min("date").alias("first_date"),
        F.min_by("prediction", "date").alias("first_prediction"))
    starts = dates.groupBy("product").agg(F.min("date").alias("product_start"))
    late = firsts.join(starts, "product").filter(F.col("first_date") > F.col("product_start"))
    pad_dates = late.select(
        "product", "model", "first_prediction",
        F.explode(F.sequence("product_start", F.date_sub("first_date", 1))).alias("date"))
    padded = pad_dates.join(dates, ["product", "date"]).select(
        "product", "model", "date", "actual",
        F.col("first_prediction").alias("prediction"), F.lit(1).alias("padded"))
    own = clean.select("product", "model", "date", "prediction").join(
        dates, ["product", "date"]).select(
        "product", "model", "date", "actual", "prediction", F.lit(0).alias("padded"))
    return own.unionByName(padded)


def forecast_metrics(clean: DataFrame, keys=("product", "model")) -> DataFrame:
    """MAE, RMSE, MAPE % (2 places) and R-squared (4 places) per product and model.

    MAPE skips zero actuals and is 0 when all are zero.  R-squared is
    1 - SSE / total sum of squares, with the total taken as n times the
    population variance (a numerically stable one-pass aggregate); with
    constant actuals it is 1 for a perfect fit, else 0; null below 2 rows.
    """
    e = F.col("actual") - F.col("prediction")
    ape = F.when(F.col("actual") != 0, F.abs(e) / F.abs(F.col("actual")))
    agg = clean.groupBy(*keys).agg(
        F.count(F.lit(1)).cast("long").alias("n"),
        F.avg(F.abs(e)).alias("mae"),
        F.avg(e * e).alias("mse"),
        F.sum(e * e).alias("sse"),
        F.avg(ape).alias("mape"),
        F.var_pop("actual").alias("var_actual"))
    sst = F.col("var_actual") * F.col("n")
    r2 = (F.when(F.col("n") < 2, F.lit(None).cast("double"))
          .when(sst == 0, F.when(F.col("sse") == 0, F.lit(1.0)).otherwise(F.lit(0.0)))
          .otherwise(1 - F.col("sse") / sst))
    return agg.select(
        *keys, "n",
        round_half_even("mae", 2).alias("mae"),
        round_half_even(F.sqrt("mse"), 2).alias("rmse"),
        round_half_even(F.coalesce(100 * F.col("mape"), F.lit(0.0)), 2).alias("mape"),
        round_half_even(r2, 4).alias("r2"))


def residuals(clean: DataFrame) -> DataFrame:
    """Actual minus prediction, and the absolute percent error, per row."""
    res = F.col("actual") - F.col("prediction")
    return clean.select(
        "product", "model", "date", res.alias("residual"),
        F.when(F.col("actual") != 0, 100 * F.abs(res) / F.abs(F.col("actual")))
        .alias("abs_pct_error"))


def normalized_scores(metrics: DataFrame) -> DataFrame:
    """0-1 scores per model within a product (products with two or more models)."""
    g = Window.partitionBy("product")
    out = metrics.withColumn("_n_models", F.count(F.lit(1)).over(g))
    scores = {}
    for m in ("mae", "rmse", "mape"):
        top = F.max(m).over(g)
        scores[f"{m}_score"] = F.when(top == 0, F.lit(1.0)).otherwise(1 - F.col(m) / top)
    scores["r2_score"] = F.when(F.col("r2").isNotNull(), F.greatest("r2", F.lit(0.0)))
    return (out.filter(F.col("_n_models") >= 2)
            .select("product", "model", *[v.alias(k) for k, v in scores.items()]))


def model_leaderboard(metrics: DataFrame) -> DataFrame:
    """Rank models within each product by rounded RMSE, ties in training order."""
    w = Window.partitionBy("product").orderBy(
        F.col("rmse").asc_nulls_last(), model_order("model"), F.col("model"))
    return metrics.select("product", "model", F.row_number().over(w).cast("int").alias("rank"),
                          "mae", "rmse", "mape", "r2")


def best_model(leaderboard: DataFrame) -> DataFrame:
    """The rank-1 model of each product with its metrics."""
    return (leaderboard.filter(F.col("rank") == 1)
            .select("product", "model", "mae", "rmse", "mape", "r2"))


def best_model_forecast(clean: DataFrame, best: DataFrame, override: str = None) -> DataFrame:
    """Each product's forecast rows from its chosen model.

    The chosen model is the winner, or ``override`` for every product that
    has it.
    """
    chosen = best.select("product", F.col("model").alias("winner"))
    if override is not None:
        has = (clean.filter(F.col("model") == override).select("product").distinct()
               .withColumn("forced", F.lit(override)))
        chosen = (chosen.join(has, "product", "left")
                  .select("product", F.coalesce("forced", "winner").alias("winner")))
    picked = clean.join(chosen, (clean["product"] == chosen["product"])
                        & (clean["model"] == chosen["winner"]), "left_semi")
    return picked.select("product", "model", "date", "actual", "prediction")


def predictions_wide(clean: DataFrame, models=settings.MODEL_ORDER) -> DataFrame:
    """One row per (product, date): the actual and one prediction column per model."""
    cols = [F.max(F.when(F.col("model") == m, F.col("prediction"))).alias(m) for m in models]
    return clean.groupBy("product", "date").agg(F.max("actual").alias("actual"), *cols)


def forecast_totals(clean: DataFrame) -> DataFrame:
    """Total prediction and number of days per product and model."""
    return clean.groupBy("product", "model").agg(
        F.sum("prediction").alias("total_prediction"),
        F.count(F.lit(1)).cast("long").alias("n_days"))


def model_win_counts(leaderboard: DataFrame) -> DataFrame:
    """Per model: products scored, wins, win share and mean accuracy."""
    n_products = leaderboard.agg(F.countDistinct("product")).scalar()
    per_model = leaderboard.groupBy("model").agg(
        F.count(F.lit(1)).cast("long").alias("n_products"),
        F.count_if(F.col("rank") == 1).cast("long").alias("wins"),
        F.avg("rmse").alias("avg_rmse"),
        F.avg("mae").alias("avg_mae"),
        F.avg("r2").alias("avg_r2"))
    share = round_half_even(100 * F.col("wins") / n_products, 2)
    return per_model.select("model", "n_products", "wins", share.alias("win_share"),
                            "avg_rmse", "avg_mae", "avg_r2")


def predictions_long(wide: DataFrame, keys=("product", "date")) -> DataFrame:
    """Inverse of ``predictions_wide``: every other column but ``actual`` is a model."""
    models = [c for c in wide.columns if c not in (*keys, "actual")]
    long = wide.unpivot([*keys, "actual"], models, "model", "prediction")
    return long.filter(F.col("prediction").isNotNull()).select(
        "product", "model", "date", "actual", "prediction")


def interval_coverage(clean: DataFrame) -> DataFrame:
    """How well each model's 95% intervals cover the actuals, per product.

    Rows without both bounds are ignored; coverage is the percent of actuals
    inside [lower, upper] and width the mean interval width.
    """
    rows = clean.filter(F.col("lower").isNotNull() & F.col("upper").isNotNull())
    inside = (F.col("actual") >= F.col("lower")) & (F.col("actual") <= F.col("upper"))
    out = rows.groupBy("product", "model").agg(
        F.count(F.lit(1)).cast("long").alias("n"),
        F.count_if(inside).cast("long").alias("n_inside"),
        F.avg(F.col("upper") - F.col("lower")).alias("mean_width"))
    return out.select("product", "model", "n", "n_inside",
                      round_half_even(100 * F.col("n_inside") / F.col("n"), 2).alias("coverage_pct"),
                      "mean_width")


def forecast_bias(clean: DataFrame) -> DataFrame:
    """Systematic over- or under-forecasting per product and model.

    bias = mean of actual - prediction (positive: the model forecasts too
    low); tracking_signal = sum of errors / mean absolute error, null when
    every error is 0.
    """
    e = F.col("actual") - F.col("prediction")
    agg = clean.groupBy("product", "model").agg(
        F.count(F.lit(1)).cast("long").alias("n"),
        F.avg(e).alias("bias"), F.sum(e).alias("_sum"), F.avg(F.abs(e)).alias("_mae"))
    return agg.select("product", "model", "n", "bias",
                      F.when(F.col("_mae") > 0, F.col("_sum") / F.col("_mae"))
                      .alias("tracking_signal"))


def forecast_value_added(clean: DataFrame, panel: DataFrame, days_back: int = 7) -> DataFrame:
    """Each model's error beside that of repeating the demand of ``days_back`` days earlier.

    ``skill`` is above 0 exactly when the model beats that naive forecast, and
    null when the naive forecast makes no error.  Dates without a known demand
    that much earlier take no part in either error.
    """
    earlier = panel.filter(F.col("demand").isNotNull()).select(
        "product", F.date_add("date", days_back).alias("date"), F.greatest("demand", F.lit(0)).alias("naive"))
    errors = clean.join(earlier, ["product", "date"]).groupBy("product", "model").agg(
        F.count(F.lit(1)).alias("n"),
        F.sqrt(F.avg((F.col("actual") - F.col("prediction")) ** 2)).alias("rmse"),
        F.sqrt(F.avg((F.col("actual") - F.col("naive")) ** 2)).alias("naive_rmse"))
    skill = F.when(F.col("naive_rmse") != 0, 1 - F.col("rmse") / F.col("naive_rmse"))
    return errors.withColumn("skill", skill)
