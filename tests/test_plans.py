"""Composite jobs agree with the single jobs they are built from."""

import datetime

from pyspark.sql import functions as F

from stockcast import schemas
from stockcast.plans import batch, reports
from tests.compare import assert_same_rows


def test_logistics_plan_parts_equal_single_jobs(spark, sf001):
    plan = reports.logistics_plan(spark, sf001)
    alloc = plan.filter(F.col("result") == "allocation").select(
        "product", "warehouse", "allocated_units", "warehouse_distance_km", "shipping_cost",
        "capacity_utilization")
    routes = plan.filter(F.col("result") == "route").select(
        "product", "avg_daily_demand", "peak_demand", "demand_volatility", "priority_score",
        "priority_level")
    costs = plan.filter(F.col("result") == "cost").select(
        "warehouse", "shipping_cost", "total_units", "avg_cost_per_unit")
    assert_same_rows(alloc.toPandas(), batch.allocate_warehouses(spark, sf001).toPandas())
    assert_same_rows(routes.toPandas(),
                     batch.route_priority(spark, sf001).drop("route_rank").toPandas())
    assert_same_rows(costs.toPandas(), batch.logistics_costs(spark, sf001).toPandas())


def test_report_sections(spark, sf001):
    rep = reports.report_tables(spark, sf001).cache()
    sizes = {r.section: r["count"] for r in rep.groupBy("section").count().collect()}
    board = batch.model_leaderboard(spark, sf001)
    assert sizes["overview"] == 5
    assert sizes["leaderboard"] == board.count() * 5
    assert sizes["top_features"] == batch.top_features(spark, sf001).count() * 3
    assert sizes["inventory"] == batch.inventory_plan_from_best_model(spark, sf001).count() * 13
    winners = rep.filter((F.col("section") == "leaderboard") & (F.col("is_best") == 1)
                         & (F.col("value_name") == "rank"))
    assert winners.filter(F.col("value") != 1).count() == 0
    assert winners.count() == board.filter("rank = 1").count()
    marks = {r.section: (r.items, r.marks) for r in rep.groupBy("section").agg(
        F.collect_set("item").alias("items"), F.sort_array(F.collect_set("is_best")).alias("marks")).collect()}
    models = {r.model for r in board.select("model").distinct().collect()}
    assert marks["overview"] == (["dataset"], [0])
    assert set(marks["leaderboard"][0]) == models and marks["leaderboard"][1] == [0, 1]
    assert "gbt/lag_7" in marks["top_features"][0] and marks["top_features"][1] == [0]
    assert set(marks["inventory"][0]) <= models and marks["inventory"][1] == [0]
    some = [r.product for r in board.select("product").distinct().limit(2).collect()]
    filtered = reports.report_tables(spark, sf001, products=some)
    assert filtered.filter((F.col("section") == "leaderboard")
                           & ~F.col("product").isin(some)).count() == 0
    assert filtered.filter(F.col("section") == "inventory").count() == sizes["inventory"]


def test_sink_results_counts_match_jobs(spark, sf001):
    counts = {r.dataset: r.rows for r in reports.sink_results(spark, sf001).collect()}
    assert counts["comparison"] == batch.model_leaderboard(spark, sf001).count()
    assert counts["predictions"] == batch.predictions_wide(spark, sf001).count()
    assert counts["importance"] == batch.importance_ranking(spark, sf001).count()
    assert counts["inventory"] == batch.inventory_plan_from_best_model(spark, sf001).count()
    assert counts["allocation"] == batch.allocate_warehouses(spark, sf001).count()
    assert counts["routes"] == batch.route_priority(spark, sf001).count()


def test_sink_results_reads_back_the_rows_written(spark, sf0001, tmp_path):
    for _ in range(2):
        reports.sink_results(spark, sf0001, str(tmp_path))
    for name, job in (("comparison", batch.model_leaderboard), ("predictions", batch.predictions_wide)):
        assert_same_rows(spark.read.parquet(f"{tmp_path}/{name}").toPandas(), job(spark, sf0001).toPandas())


def test_sink_results_of_odd_forecasts_equal_single_jobs(spark, sf0001, tmp_path):
    day, nan = datetime.date(2024, 1, 1), float("nan")
    rows = [("a", "sarima", day, 5.0, 4.0), ("a", "sarima", day, 5.0, 4.0), ("a", "gbt", day, 5.0, nan),
            ("a", "gbt", day, 5.0, 9.0), ("b", None, day, 3.0, 2.0), ("b", "gbt", day, 3.0, None),
            (None, "gbt", day, 1.0, 1.0), ("c", "gbt", day, 0.0, -2.0), ("d", "new", day, 7.0, 6.0)]
    for name in ("feature_importance", "warehouses"):
        spark.read.parquet(f"{sf0001}/{name}.parquet").write.parquet(f"{tmp_path}/in/{name}.parquet")
    for found, folder in ((rows, "in"), ([], "none")):
        forecasts = spark.createDataFrame([(*r, None, None) for r in found], schemas.FORECASTS)
        forecasts.write.mode("overwrite").parquet(f"{tmp_path}/in/forecasts.parquet")
        reports.sink_results(spark, f"{tmp_path}/in", f"{tmp_path}/{folder}_out")
        for name, job in (("comparison", batch.model_leaderboard), ("predictions", batch.predictions_wide),
                          ("inventory", batch.inventory_plan_from_best_model), ("allocation", batch.allocate_warehouses),
                          ("routes", batch.route_priority)):
            written = spark.read.parquet(f"{tmp_path}/{folder}_out/{name}")
            assert_same_rows(written.toPandas(), job(spark, f"{tmp_path}/in").toPandas())


def test_daily_panel_job_writes_what_the_operator_computes(spark, sf0001):
    from stockcast.operators import retail
    written = batch.build_daily_panel(spark, sf0001)
    direct = retail.build_category_panel(batch.lines(spark, sf0001), batch.rules(spark, sf0001))
    assert_same_rows(written.toPandas(), direct.toPandas())
