"""Stream jobs over a data folder: each replays a table of the folder as a stream.

Every run gets its own sink and checkpoint folder below the work root, and
processes everything that has arrived (``availableNow``) before returning
the result table.
"""

import os

from pyspark.sql import DataFrame, SparkSession

from stockcast.plans import batch
from stockcast.sources.storage import new_run_dir
from stockcast.sources.tables import table_path
from stockcast.streaming import feed_streams
from stockcast.streaming.refresh import refresh_changed_series as refresh


def _dirs(spark, name):
    root = new_run_dir(spark, name)
    return os.path.join(root, "out"), os.path.join(root, "checkpoint")


def stream_append_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the feed, as it arrives, to a panel table with calendar columns."""
    sink, ck = _dirs(spark, "stream_append_daily")
    return feed_streams.stream_append_daily(spark, table_path(data_dir, "daily_demand"), sink, ck).finish()


def stream_upsert_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the current panel up to date from the feed stream."""
    sink, ck = _dirs(spark, "stream_upsert_daily")
    return feed_streams.stream_upsert_daily(spark, table_path(data_dir, "daily_demand"), sink, ck).finish()


def stream_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running per-product baselines from the feed stream."""
    sink, ck = _dirs(spark, "stream_baselines")
    return feed_streams.stream_baselines(spark, table_path(data_dir, "daily_demand"), sink, ck).finish()


def stream_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products that received rows, per micro-batch of the feed stream."""
    sink, ck = _dirs(spark, "stream_change_log")
    return feed_streams.stream_change_log(spark, table_path(data_dir, "daily_demand"), sink, ck).finish()


def stream_category_daily_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event-time daily demand per category from the invoice-line stream."""
    sink, ck = _dirs(spark, "stream_category_daily_demand")
    return feed_streams.stream_category_daily_demand(
        spark, table_path(data_dir, "retail_lines"), batch.rules(spark, data_dir), sink, ck).finish()


def stream_category_daily_demand_watermarked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily demand per category from the tills' lines, forgetting days that can no longer change."""
    sink, ck = _dirs(spark, "stream_category_daily_demand_watermarked")
    return feed_streams.stream_category_daily_demand_watermarked(
        spark, table_path(data_dir, "line_feed"), batch.rules(spark, data_dir), sink, ck).finish()


def live_forecast_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Errors of the stored forecasts, kept up to date while demand arrives in the feed."""
    sink, ck = _dirs(spark, "live_forecast_accuracy")
    return feed_streams.live_forecast_accuracy(
        spark, table_path(data_dir, "daily_demand"), batch.clean_forecasts(spark, data_dir), sink, ck).finish()


def refresh_changed_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute stored features of the products the feed's change log names."""
    log = stream_change_log(spark, data_dir)
    store = os.path.join(new_run_dir(spark, "feature_store"), "features")
    return refresh(spark, batch.current_panel(spark, data_dir), log, store)
