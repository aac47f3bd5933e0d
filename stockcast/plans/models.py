"""Model jobs over a data folder: fit, store and score.

The fitted models of an input folder live at a fixed place below the work
root.  A fit job stores a new version there; forecast jobs read the newest
one, and first fit the products that are new or whose train rows have changed.
"""

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockcast import schemas
from stockcast.forecasting import additive, backtest, pooled_trees, sarima
from stockcast.operators.feed import time_split
from stockcast.plans import batch
from stockcast.plans.stores import store_root
from stockcast.sources.storage import VersionedTable, materialize, new_run_dir, store_columns

#: Columns besides the date that a model learns from.
SARIMA_INPUTS = ("demand",)
ADDITIVE_INPUTS = ("demand", "promotion")


def model_store(spark: SparkSession, data_dir: str, name: str) -> VersionedTable:
    """Where the fitted models called ``name`` of an input folder are kept."""
    return VersionedTable(spark, os.path.join(store_root(spark, data_dir), "models", name), schemas.MODELS)


def _train_digests(panel: DataFrame, inputs: tuple) -> DataFrame:
    """A digest of each product's train rows that doesn't depend on their order; a changed day changes it."""
    return (time_split(panel).filter(F.col("split") == "train").groupBy("product").agg(
        F.concat_ws(":", F.max("cutoff"), F.count("*"), F.bit_xor(F.xxhash64("date", *inputs))).alias("digest")))


def _fitted(panel: DataFrame, fit: Callable[[DataFrame], DataFrame], inputs: tuple) -> DataFrame:
    """Models of all products of ``panel``, each with the digest of the rows that it was fitted on."""
    models = fit(panel).join(_train_digests(panel, inputs), "product")
    params = F.map_concat("params", F.create_map(F.lit("train_digest"), "digest"))
    return models.withColumn("params", params).select(*schemas.MODELS.fieldNames())


def _up_to_date(spark: SparkSession, data_dir: str, name: str, panel: DataFrame,
                fit: Callable[[DataFrame], DataFrame], inputs: tuple) -> DataFrame:
    """Stored models of all products, after fitting those whose train rows are not the model's any more."""
    store = model_store(spark, data_dir, name)
    panel = store_columns(panel, "model_panel")
    now = _train_digests(panel, inputs)
    same = F.coalesce(F.col("params")["train_digest"] == F.col("digest"), F.lit(False))
    state = materialize(now.join(store.read(), "product", "left").withColumn("current", same))
    changed = state.filter("not current").select("product")
    if not changed.isEmpty():
        kept = state.filter("current").select(*schemas.MODELS.fieldNames())
        store.write(kept.unionByName(_fitted(panel.join(changed, "product", "left_semi"), fit, inputs)))
    return store.read().join(state.select("product"), "product", "left_semi")


def _sarima_models(spark: SparkSession, data_dir: str, panel: DataFrame) -> DataFrame:
    return _up_to_date(spark, data_dir, "sarima", panel, sarima.sarima_fit, SARIMA_INPUTS)


def sarima_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and store a seasonal ARIMA per product on its regularized train series."""
    store = model_store(spark, data_dir, "sarima")
    store.write(_fitted(batch.current_panel(spark, data_dir), sarima.sarima_fit, SARIMA_INPUTS))
    return store.read()


def sarima_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seasonal ARIMA forecasts of each product's 90 hold-out days, from stored models."""
    return sarima.sarima_forecast(_sarima_models(spark, data_dir, batch.current_panel(spark, data_dir)))


def sarima_predict_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored seasonal ARIMA models scored on each product's test dates."""
    panel = batch.current_panel(spark, data_dir)
    requests = time_split(panel).filter(F.col("split") == "test").select("product", "date")
    return sarima.sarima_predict_range(_sarima_models(spark, data_dir, panel), requests)


def additive_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and store the additive trend-and-seasons model per product."""
    store = model_store(spark, data_dir, "additive")
    store.write(_fitted(batch.current_panel(spark, data_dir), additive.additive_fit, ADDITIVE_INPUTS))
    return store.read()


def additive_forecast(spark: SparkSession, data_dir: str, mode: str = "test") -> DataFrame:
    """Additive-model forecasts with 95% intervals (hold-out by default), from stored models."""
    panel = batch.current_panel(spark, data_dir)
    stored = _up_to_date(spark, data_dir, "additive", panel, additive.additive_fit, ADDITIVE_INPUTS)
    return additive.additive_forecast(panel, stored, mode)


def next_month_forecast(spark: SparkSession, data_dir: str, output_root: str = None) -> DataFrame:
    """Demand of the next 30 days per product, from the models that earlier runs stored.

    A stored model is used as it is, however much the feed has grown since;
    only products without one are fitted, on all their days, and stored.
    Products that get no forecast are written with the reason to the folder
    ``without_forecast`` below ``output_root``.
    """
    panel = materialize(batch.current_panel(spark, data_dir))
    products = panel.select("product").distinct()
    store = model_store(spark, data_dir, "next_month")
    usable = store.read().filter("status = 'ok'")
    new = materialize(products.join(usable, "product", "left_anti"))
    if not new.isEmpty():
        store.write(usable.unionByName(additive.additive_fit(panel.join(new, "product", "left_semi"), holdout_days=0)))
    models = store.read()
    missing = products.join(models.filter("status = 'ok'"), "product", "left_anti").join(
        models.select("product", "error"), "product", "left")
    root = output_root or new_run_dir(spark, "next_month_forecast")
    missing.select("product", F.coalesce("error", F.lit("no day with known demand")).alias("reason")).write.mode(
        "overwrite").parquet(os.path.join(root, "without_forecast"))
    return additive.additive_forecast(panel, models, "future").join(
        models.select("product", "model", "trained_through"), "product").select(
        "product", "date", "model", "trained_through", "prediction")


def sku_forecasts(spark: SparkSession, data_dir: str, output_root: str = None) -> DataFrame:
    """Backtest on every stock code over its last 90 days; writes the forecasts and each model's status."""
    root = output_root or new_run_dir(spark, "sku_forecasts")
    forecasts, status = backtest.backtest_skus(materialize(batch.sku_daily_panel(spark, data_dir)))
    status.write.mode("overwrite").parquet(os.path.join(root, "status"))
    forecasts.write.mode("overwrite").parquet(os.path.join(root, "forecasts"))
    return spark.read.parquet(os.path.join(root, "forecasts"))


def pooled_trees_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold-out predictions of boosted trees that learn from all products together."""
    features = materialize(batch.build_features(spark, data_dir))
    return pooled_trees.pooled_trees_forecast(features, pooled_trees.pooled_trees_fit(features))


def pooled_trees_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the shared boosted trees rely on: importance and rank of the 24 features."""
    features = materialize(batch.build_features(spark, data_dir))
    return pooled_trees.pooled_trees_importance(features, pooled_trees.pooled_trees_fit(features))


def backtest_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold-out forecasts of the three forecasters and the blend for every product."""
    root = new_run_dir(spark, "backtest")
    forecasts, status = backtest.backtest_models(batch.current_panel(spark, data_dir))
    forecasts.write.mode("overwrite").parquet(os.path.join(root, "forecasts"))
    status.write.mode("overwrite").parquet(os.path.join(root, "status"))
    return spark.read.schema(schemas.FORECASTS).parquet(os.path.join(root, "forecasts"))


def forecast_to_plan(spark: SparkSession, data_dir: str, output_root: str = None) -> DataFrame:
    """End-to-end run from the daily feed to inventory and logistics plans.

    Merges the feed into the stored panel, builds features, backtests all
    forecasters, ranks them, keeps each product's winning forecast and
    derives its inventory policy, warehouse allocation, route priorities and
    cost totals.  Every result table is written below ``output_root`` (a
    fresh folder below the work root by default); the returned table lists
    them with their row counts.
    """
    from stockcast.operators import evaluation, inventory
    from stockcast.plans.reports import logistics_tables
    from stockcast.plans.stores import upsert_panel
    root = output_root or new_run_dir(spark, "forecast_to_plan")
    panel = upsert_panel(spark, batch.feed_table(spark, data_dir), os.path.join(root, "panel_store"))
    forecasts, status = backtest.backtest_models(panel)
    tables = {"forecasts": forecasts, "model_status": status}
    written = {}
    for name, df in tables.items():
        df.write.mode("overwrite").parquet(os.path.join(root, name))
        written[name] = spark.read.parquet(os.path.join(root, name))
    clean = evaluation.clean_forecasts(written["forecasts"])
    board = evaluation.model_leaderboard(evaluation.forecast_metrics(clean))
    best_fc = evaluation.best_model_forecast(clean, evaluation.best_model(board))
    results = {"daily_panel": panel, "leaderboard": board, "best_forecasts": best_fc,
               "inventory": inventory.inventory_policy(best_fc)}
    results.update(logistics_tables(best_fc, batch.warehouses(spark, data_dir)))
    for name, df in results.items():
        df.write.mode("overwrite").parquet(os.path.join(root, name))
        written[name] = spark.read.parquet(os.path.join(root, name))
    counts = [(name, os.path.join(root, name), df.count()) for name, df in written.items()]
    return spark.createDataFrame(counts, "table string, path string, rows bigint")
