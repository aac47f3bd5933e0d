"""Small hand-computed cases for the operators' semantic corners."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from stockcast import schemas
from stockcast.operators import (categorize, cleaning, evaluation, feed,
                                  retail)
from stockcast.operators.ordering import average_percent_ranks
from stockcast.functions.numeric import round_half_even

D0 = dt.date(2024, 1, 1)


def day(i):
    return D0 + dt.timedelta(days=i)


def lines_df(spark, rows):
    return spark.createDataFrame(rows, schemas.RETAIL_LINES)


def line(invoice="1", code="A1", desc="RED MUG", qty=1, ts=dt.datetime(2024, 1, 1, 9), price=1.0):
    return (invoice, code, desc, qty, ts, price, None, "Northland", "FY2024")


RULES = [(1, "Home & Living", "wall"), (1, "Home & Living", "frame"),
         (2, "Kitchen & Dining", "mug"), (3, "Gifts & Party", "heart"),
         (2, "Accessories", "wallet"), (2, "Zeta", "mug")]


def test_cancellation_is_case_sensitive(spark):
    df = lines_df(spark, [line(invoice=i) for i in ("C1", "c1", "1", None)])
    kept = [r.invoice for r in cleaning.drop_cancellations(df).collect()]
    assert sorted(kept, key=str) == sorted(["c1", "1", None], key=str)


def test_positive_filter_drops_nan_and_null(spark):
    df = lines_df(spark, [line(price=float("nan")), line(price=None), line(qty=0),
                          line(price=-1.0), line(qty=2, price=0.5)])
    assert cleaning.filter_positive(df).count() == 1


def test_incomplete_keeps_empty_text(spark):
    df = lines_df(spark, [line(desc=None), line(desc=""), line(desc="  "), line(ts=None)])
    assert cleaning.drop_incomplete(df).count() == 2


def test_netting_of_missing_codes_missing_customers_and_repeated_lines(spark):
    ts, later = dt.datetime(2024, 1, 1, 9), dt.datetime(2024, 1, 2, 9)
    rows = [("1", None, "MUG", 5, ts, 1.0, 7), ("C2", None, None, -2, later, None, 7),
            ("1", "A", "MUG", 4, ts, 1.0, None), ("C3", "A", "MUG", -4, later, 1.0, None),
            ("4", "B", "MUG", 3, ts, 1.0, 7), ("4", "B", "MUG", 3, ts, 1.0, 7), ("4", "B", "MUG", 2, ts, 1.0, 8),
            ("C5", "B", "MUG", -2, later, 1.0, 7), ("C5", "B", "MUG", -2, later, 1.0, 7),
            (None, "B", "MUG", 1, later, 1.0, 7), ("6", "B", "MUG", 9, None, 1.0, 7), ("C7", "D", "MUG", -1, ts, 1.0, 7)]
    df = spark.createDataFrame([(*r, "Northland", "FY2024") for r in rows], schemas.RETAIL_LINES)
    got = {tuple(r) for r in retail.net_sku_demand(df).collect()}
    assert got == {(None, ts.date(), 5, 2, 3), ("A", ts.date(), 4, 0, 4), ("B", ts.date(), 8, 3, 5), ("B", later.date(), 1, 1, 0)}
    assert retail.net_sku_demand(df.limit(0)).collect() == []


def test_categories_match_inside_words_and_first_priority_wins(spark):
    rules = spark.createDataFrame(RULES, schemas.CATEGORY_RULES)
    texts = spark.createDataFrame([("LEATHER WALLET",), ("HEART MUG",), ("XYZ",), (None,)],
                                  "description string")
    got = {r.description: r.category
           for r in categorize.categorize_descriptions(texts, rules).collect()}
    # "wallet" contains "wall" (priority 1); "mug" ties Kitchen & Dining and Zeta at 2.
    assert got == {"LEATHER WALLET": "Home & Living", "HEART MUG": "Kitchen & Dining"}


def test_keywords_match_inside_words(spark):
    rules = spark.createDataFrame(RULES, schemas.CATEGORY_RULES)
    texts = spark.createDataFrame([("LEATHER WALLET",), ("HEART MUG",), ("XYZ",),
                                   ("Framed WALL art",), ("mugwallet",)], "description string")
    got = {r.description: r.category for r in categorize.categorize_descriptions(texts, rules).collect()}
    assert got == {"LEATHER WALLET": "Home & Living", "HEART MUG": "Kitchen & Dining",
                   "Framed WALL art": "Home & Living", "mugwallet": "Home & Living"}


def test_daily_price_is_unweighted_mean(spark):
    rules = spark.createDataFrame(RULES, schemas.CATEGORY_RULES)
    df = lines_df(spark, [line(qty=1, price=10.0), line(qty=9, price=20.0)])
    row = retail.build_category_panel(df, rules).collect()[0]
    assert (row.demand, row.price) == (10, 15.0)


def _panel(spark, rows):
    return spark.createDataFrame(
        [(p, d, v, pr, 0, 0, 1, 0, dt.datetime(2024, 6, 1)) for p, d, v, pr in rows],
        schemas.DAILY_FEED)


def test_densify_and_regularize_fill_gaps_differently(spark):
    panel = _panel(spark, [("P", day(0), 5, 1.0), ("P", day(2), 7, 1.0)])
    dense = [r.demand for r in feed.densify_calendar(panel).orderBy("date").collect()]
    reg = [(r.demand, r.filled) for r in feed.regularize_series(panel).orderBy("date").collect()]
    assert dense == [5, 0, 7]
    assert reg == [(5, 0), (5, 1), (7, 0)]


def test_every_product_gets_the_whole_date_range(spark):
    panel = _panel(spark, [("P", day(1), 5, None), ("P", day(3), None, 2.0), ("Q", day(0), 1, 1.0), ("Q", day(4), 2, 3.0), ("R", day(2), 9, None)])
    rows = feed.densify_calendar(panel).orderBy("product", "date").collect()
    assert [r.date for r in rows] == [day(i) for i in range(5)] * 3
    assert [r.demand for r in rows] == [0, 5, 0, 0, 0, 1, 0, 0, 0, 2, 0, 0, 9, 0, 0]
    assert [r.price for r in rows] == [2.0] * 5 + [1.0] * 4 + [3.0] + [None] * 5
    own = feed.regularize_series(panel).where("product = 'P'").orderBy("date").collect()
    assert [(r.date, r.demand, r.filled) for r in own] == [(day(1), 5, 0), (day(2), 5, 1), (day(3), 5, 1)]
    assert feed.densify_calendar(panel.limit(0)).count() == 0


def test_price_fill_forward_then_backward(spark):
    panel = _panel(spark, [("P", day(i), 1, p) for i, p in enumerate([None, 2.0, None, 3.0, None])])
    got = [r.price for r in feed.densify_calendar(panel).orderBy("date").collect()]
    assert got == [2.0, 2.0, 2.0, 3.0, 3.0]


def test_round_half_even(spark):
    df = spark.createDataFrame([(0.5,), (1.5,), (2.5,)], "x double")
    assert [r.y for r in df.select(round_half_even("x").alias("y")).collect()] == [0.0, 2.0, 2.0]


def test_average_percent_rank(spark):
    df = spark.createDataFrame([("a", 1.0), ("b", 2.0), ("c", 2.0), ("d", 3.0)], "product string, v double")
    got = {r.product: r.r for r in average_percent_ranks(df, {"v": "r"}, "product").collect()}
    assert got == {"a": 0.25, "b": 0.625, "c": 0.625, "d": 1.0}


def test_metrics_worked_example(spark):
    fc = spark.createDataFrame(
        [("P", "m", day(i), a, p) for i, (a, p) in enumerate([(0.0, 5.0), (10.0, 10.0), (20.0, 10.0)])],
        "product string, model string, date date, actual double, prediction double")
    r = evaluation.forecast_metrics(fc).collect()[0]
    assert (r.mae, r.rmse, r.mape, r.r2) == (5.0, 6.45, 25.0, 0.375)


def test_metrics_constant_actuals(spark):
    fc = spark.createDataFrame(
        [("P", "perfect", day(i), 3.0, 3.0) for i in range(3)]
        + [("P", "off", day(i), 3.0, 4.0) for i in range(3)]
        + [("Q", "one", day(0), 3.0, 4.0)],
        "product string, model string, date date, actual double, prediction double")
    got = {(r.product, r.model): r.r2 for r in evaluation.forecast_metrics(fc).collect()}
    assert got == {("P", "perfect"): 1.0, ("P", "off"): 0.0, ("Q", "one"): None}


def _forecast(spark, values, product="P"):
    return spark.createDataFrame([(product, day(i), float(v)) for i, v in enumerate(values)],
                                 "product string, date date, prediction double")


def _warehouses(spark):
    return spark.createDataFrame([("A", 10000.0, 150.0), ("B", 8000.0, 280.0), ("C", 12000.0, 90.0)],
                                 schemas.WAREHOUSES)


def _demand(spark, totals):
    return spark.createDataFrame([(p, float(t), 0.0, 0.0, 0.0) for p, t in totals],
                                 "product string, total_demand double, mean_demand double, "
                                 "peak double, std double")


def test_percent_ranks_of_many_rows_equal_pandas(spark):
    df = spark.range(20_000).selectExpr("id as k", "pmod(xxhash64(id), 5000) / 7 as v", "-id / 3 as w")
    got = average_percent_ranks(df, {"v": "rv", "w": "rw"}, "k").toPandas()
    for value, rank in (("v", "rv"), ("w", "rw")):
        assert (got[rank] - got[value].rank(pct=True)).abs().max() < 1e-12


def test_merge_latest_upload_wins_and_is_idempotent(spark):
    t1, t2 = dt.datetime(2024, 1, 2), dt.datetime(2024, 1, 5)
    rows = [("P", day(0), 5, 1.0, 0, 0, 1, 0, t1),
            ("P", day(0), 9, None, None, 0, 1, 0, t2),   # later correction without price
            ("P", day(0), 7, 2.0, 1, 0, 1, 0, t2),       # same upload time, other values
            ("P", day(1), -3, float("nan"), 0, 9, 9, 9, t1)]
    df = spark.createDataFrame(rows, schemas.DAILY_FEED)
    merged = feed.merge_daily_feed(df)
    got = {r.date: (r.demand, r.price, r.promotion, r.day_of_week, r.loaded_at)
           for r in merged.collect()}
    assert got[day(0)] == (9, 2.0, 1, 0, t2)
    assert got[day(1)] == (-3, None, 0, 1, t1)
    again = feed.merge_daily_feed(merged.unionByName(df))
    assert sorted(again.collect()) == sorted(merged.collect())


def test_validate_requires_columns(spark):
    df = spark.createDataFrame([("P", day(0))], "product string, date date")
    with pytest.raises(ValueError):
        feed.validate_daily(df)


def test_display_labels(spark):
    from stockcast.functions import labels
    df = spark.createDataFrame([(dt.date(2024, 3, 4), 2654199.0, 23.72)], "d date, v double, p double")
    r = df.select(labels.month_label("d").alias("m"), labels.day_label("d").alias("w"),
                  labels.grouped_number("v").alias("g"), labels.money("v").alias("c"),
                  labels.percent("p").alias("pc")).collect()[0]
    assert (r.m, r.w, r.g, r.c, r.pc) == ("Mar", "Mon", "2,654,199", "$2,654,199.00", "23.7%")


def test_wide_predictions_round_trip(spark, sf0001):
    from stockcast.sources.tables import load_table
    clean = evaluation.clean_forecasts(load_table(spark, sf0001, "forecasts"))
    back = evaluation.predictions_long(evaluation.predictions_wide(clean))
    want = clean.select("product", "model", "date", "actual", "prediction")
    # The wide table keeps one actual per date: compare on the largest one.
    per_date = clean.groupBy("product", "date").agg(F.max("actual").alias("actual"))
    want = want.drop("actual").join(per_date, ["product", "date"]).select(
        "product", "model", "date", "actual", "prediction")
    assert sorted(back.collect()) == sorted(want.collect())


def test_value_added_of_a_forecast(spark):
    clean = spark.createDataFrame([("P", "m", day(i), 10.0, p) for i, p in ((7, 9.0), (8, 11.0), (9, 50.0), (20, 50.0))],
                                  "product string, model string, date date, actual double, prediction double")
    panel = spark.createDataFrame([("P", day(0), -3), ("P", day(1), 10), ("P", day(2), None), ("Q", day(13), 1)],
                                  "product string, date date, demand long")
    r = evaluation.forecast_value_added(clean, panel).collect()[0]
    assert (r.n, r.rmse, r.naive_rmse) == (2, 1.0, pytest.approx(50 ** 0.5)) and r.skill == pytest.approx(1 - 1 / 50 ** 0.5)
