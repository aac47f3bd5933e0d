"""Per-series forecasters: planted signals, repeatability and failure isolation."""

import datetime as dt

import numpy as np
from pyspark.sql import functions as F

from stockcast import schemas
from stockcast.plans import batch, models
from tests.compare import assert_same_rows

START = dt.date(2023, 1, 1)


def synthetic_panel(spark, n_days=500, products=("A", "B"), seed=7, constant=None):
    """Daily series with a trend, weekly and yearly seasons and noise (made up for the test)."""
    rng = np.random.default_rng(seed)
    rows = []
    for k, p in enumerate(products):
        base = 100 + 50 * k
        for i in range(n_days):
            d = START + dt.timedelta(days=i)
            if constant is not None:
                v = constant
            else:
                v = (base * (1 + 0.0005 * i) + 20 * np.sin(2 * np.pi * i / 7)
                     + 10 * np.sin(2 * np.pi * i / 365.25) + rng.normal(0, 3))
            rows.append((p, d, int(round(v)), 5.0, 0, d.weekday(), d.month,
                         int(d.weekday() >= 5), dt.datetime(2025, 1, 1)))
    return spark.createDataFrame(rows, schemas.DAILY_FEED)


def test_forecasts_follow_a_grown_table(spark, tmp_path):
    data_dir, table = str(tmp_path), f"{tmp_path}/daily_demand.parquet"
    synthetic_panel(spark, n_days=200, products=("A", "B")).write.parquet(table)
    for job in (models.sarima_forecast, models.additive_forecast):
        job(spark, data_dir).count()
    synthetic_panel(spark, n_days=220, products=("A", "C")).write.mode("append").parquet(table)
    last = batch.current_panel(spark, data_dir).groupBy("product").agg({"date": "max"}).collect()
    for job in (models.sarima_forecast, models.sarima_predict_range, models.additive_forecast):
        got = job(spark, data_dir).groupBy("product").agg({"date": "max"}).collect()
        assert sorted(got) == sorted(last) and len(got) == 3


def stored_feed(panel, folder):
    panel.write.mode("overwrite").parquet(f"{folder}/daily_demand.parquet")
    return str(folder)


def test_next_month_comes_from_stored_models(spark, tmp_path):
    panel = synthetic_panel(spark, n_days=60, constant=40)
    none = panel.filter("product = 'A'").limit(3).withColumns({"product": F.lit("none"), "demand": F.lit(None).cast("long")})
    data, out = stored_feed(panel.union(none), tmp_path), str(tmp_path / "out")
    first = models.next_month_forecast(spark, data, out).toPandas()
    assert len(first) == 60 and np.allclose(first.prediction, 40, rtol=0.01)
    assert [r.product for r in spark.read.parquet(f"{out}/without_forecast").collect()] == ["none"]
    assert_same_rows(models.next_month_forecast(spark, data).toPandas(), first)
    longer = synthetic_panel(spark, n_days=70, constant=40, products=("A", "B", "C"))
    later = models.next_month_forecast(spark, stored_feed(longer, tmp_path)).toPandas()
    through = later.groupby("product").trained_through.first()
    assert through["A"] == first.trained_through[0] < through["C"] and len(later) == 90
