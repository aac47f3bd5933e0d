"""Streams equal their batch counterparts for any batch split, and survive restarts."""

import os
import shutil
import tempfile

import pytest

from pyspark.sql import Window
from pyspark.sql import functions as F
from stockcast.operators import evaluation, feed, retail
from stockcast.sources.tables import load_table
from stockcast.streaming import feed_streams
from tests.compare import assert_same_rows


def _split_files(spark, df, parts, order=None):
    """Write ``df`` as ``parts`` files in a fresh folder, so a stream sees several batches."""
    root = tempfile.mkdtemp(prefix="feed-")
    part = F.ntile(parts).over(Window.orderBy(order)) - 1 if order else F.pmod(F.xxhash64(*df.columns), F.lit(parts))
    ranked = df.withColumn("_part", part)
    for k in range(parts):
        (ranked.filter(F.col("_part") == k).drop("_part").coalesce(1)
         .write.mode("overwrite").parquet(os.path.join(root, f"part{k:03d}")))
    src = os.path.join(root, "src")
    os.makedirs(src)
    for k in range(parts):
        d = os.path.join(root, f"part{k:03d}")
        for name in os.listdir(d):
            if name.endswith(".parquet"):
                os.link(os.path.join(d, name), os.path.join(src, f"{k:03d}-{name}"))
    return src


def _dirs():
    root = tempfile.mkdtemp(prefix="stream-")
    return os.path.join(root, "out"), os.path.join(root, "ck")


def test_append_stream_restart_adds_no_duplicates(spark, sf0001):
    feed_df = load_table(spark, sf0001, "daily_demand")
    src = _split_files(spark, feed_df, 3)
    out, ck = _dirs()
    feed_streams.stream_append_daily(spark, src, out, ck, max_files_per_trigger=1).finish()
    again = feed_streams.stream_append_daily(spark, src, out, ck, max_files_per_trigger=1).finish()
    assert again.count() == feed_df.count()


def test_baselines_state_survives_restart(spark, sf0001):
    feed_df = load_table(spark, sf0001, "daily_demand")
    src = _split_files(spark, feed_df, 3)
    out, ck = _dirs()
    feed_streams.stream_baselines(spark, src, out, ck, max_files_per_trigger=1).finish()
    got = feed_streams.stream_baselines(spark, src, out, ck, max_files_per_trigger=1).finish()
    want = feed_df.groupBy("product").agg(
        F.avg("demand").alias("avg_demand"),
        F.avg(F.when(~F.isnan("price"), F.col("price"))).alias("avg_price"),
        F.max("date").alias("last_date"), F.count(F.lit(1)).alias("n_rows"))
    assert_same_rows(got.toPandas(), want.toPandas())


def test_change_log_laws(spark, sf0001):
    feed_df = load_table(spark, sf0001, "daily_demand")
    src = _split_files(spark, feed_df, 3)
    out, ck = _dirs()
    log = feed_streams.stream_change_log(spark, src, out, ck, max_files_per_trigger=1).finish()
    per = log.groupBy("product").agg(F.sum("rows").alias("rows"), F.max("last_date").alias("d"),
                                     F.max("last_loaded_at").alias("t"))
    want = feed_df.groupBy("product").agg(F.count(F.lit(1)).alias("rows"), F.max("date").alias("d"),
                                          F.max("loaded_at").alias("t"))
    assert_same_rows(per.toPandas(), want.toPandas())


def test_category_stream_counts_every_line_once(spark, sf0001):
    lines = load_table(spark, sf0001, "retail_lines")
    rules = load_table(spark, sf0001, "category_rules")
    src = _split_files(spark, lines, 3)
    out, ck = _dirs()
    got = feed_streams.stream_category_daily_demand(spark, src, rules, out, ck,
                                                    max_files_per_trigger=1).finish()
    want = retail.categorized_daily(lines, rules)
    assert_same_rows(got.toPandas(), want.toPandas())


def test_compaction_keeps_results(spark, sf0001):
    feed_df = load_table(spark, sf0001, "daily_demand")
    src = _split_files(spark, feed_df, 4)
    b_out, b_ck = _dirs()
    base = feed_streams.stream_baselines(spark, src, b_out, b_ck, max_files_per_trigger=2).finish()
    before = base.toPandas()
    assert feed_streams.compact(spark, b_out, feed_streams.baseline_state) >= 0
    assert_same_rows(feed_streams.read_baselines(spark, b_out).toPandas(), before)


@pytest.mark.parametrize("parts", [1, 20])
def test_watermarked_stream_counts_lines_that_come_in_time(spark, sf001, parts):
    lines = load_table(spark, sf001, "line_feed")
    rules = load_table(spark, sf001, "category_rules")
    src = _split_files(spark, lines, parts, "arrived_at")
    out, ck = _dirs()
    job = feed_streams.stream_category_daily_demand_watermarked(spark, src, rules, out, ck, max_files_per_trigger=1)
    got = job.finish()
    in_time = lines.filter("invoice_ts <= arrived_at and arrived_at <= invoice_ts + interval 7 days")
    assert in_time.count() < lines.count()
    assert_same_rows(got.toPandas(), retail.categorized_daily(in_time, rules).toPandas())
    state = job.query.lastProgress.stateOperators[0]
    assert state.numRowsDroppedByWatermark == 0
    if parts > 1:
        days = in_time.select(F.to_date("invoice_ts")).distinct().count()
        held = spark.read.format("statestore").load(ck).select("key.window.start").distinct().count()
        assert held <= 9 < days
    again = feed_streams.stream_category_daily_demand_watermarked(spark, src, rules, out, ck).finish()
    assert_same_rows(again.toPandas(), got.toPandas())


def test_accuracy_follows_corrections_in_any_order(spark, sf0001):
    rows = load_table(spark, sf0001, "daily_demand")
    late = rows.filter("date > '2025-11-01' and day(date) % 5 = 0")
    later = F.col("loaded_at") + F.expr("interval 90 days")
    fixed = late.withColumns({"demand": F.when(F.day("date") == 10, None).otherwise(F.col("demand") + 7), "loaded_at": later})
    rows = rows.unionByName(fixed)
    clean = evaluation.clean_forecasts(load_table(spark, sf0001, "forecasts"))
    panel = feed.merge_daily_feed(rows).select("product", "date", "demand").filter("demand is not null")
    want = clean.join(panel, ["product", "date"]).withColumn("e", F.col("demand") - F.col("prediction")).groupBy("product", "model").agg(
        F.count("*").alias("n"), F.avg(F.abs("e")).alias("mae"), F.sqrt(F.avg(F.col("e") ** 2)).alias("rmse"),
        F.avg("e").alias("bias"), F.max("date").alias("last_date")).toPandas()
    for order in (None, "loaded_at"):
        out, ck = _dirs()
        src = _split_files(spark, rows, 3, order)
        job = feed_streams.live_forecast_accuracy(spark, src, clean, out, ck, max_files_per_trigger=1)
        assert_same_rows(job.finish().toPandas(), want)


def test_a_running_job_takes_new_files_and_resumes_after_a_stop(spark, sf0001):
    rows = load_table(spark, sf0001, "daily_demand")
    made = _split_files(spark, rows, 3)
    files = sorted(os.listdir(made))
    src = tempfile.mkdtemp(prefix="arriving-")
    out, ck = _dirs()

    def arrive(name):
        shutil.copy(os.path.join(made, name), os.path.join(src, f".{name}"))
        os.rename(os.path.join(src, f".{name}"), os.path.join(src, name))
        return spark.read.parquet(os.path.join(src, name)).count()

    job = feed_streams.stream_append_daily(spark, src, out, ck, interval="1 second")
    assert job.read().count() == 0
    seen = 0
    for name in files[:2]:
        seen += arrive(name)
        assert job.catch_up().count() == seen
    assert job.status()["active"] and job.status()["error"] is None
    job.stop()
    assert not job.status()["active"]
    seen += arrive(files[2])
    job = feed_streams.stream_append_daily(spark, src, out, ck, interval="1 second")
    assert job.catch_up().count() == seen == rows.count()
    job.stop()
