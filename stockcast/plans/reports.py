"""Composite results: the logistics plan, the report tables and the result sink."""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel

from stockcast.operators import evaluation, importance, inventory, logistics, profiles
from stockcast.plans import batch
from stockcast.sources.storage import new_run_dir

LOGISTICS_COLUMNS = {
    "result": "string", "product": "string", "warehouse": "string",
    "allocated_units": "bigint", "warehouse_distance_km": "double", "shipping_cost": "double",
    "capacity_utilization": "double", "avg_daily_demand": "double", "peak_demand": "double",
    "demand_volatility": "double", "priority_score": "double", "priority_level": "string",
    "total_units": "bigint", "avg_cost_per_unit": "double",
}


def _conform(df: DataFrame, result: str) -> DataFrame:
    cols = []
    for name, typ in LOGISTICS_COLUMNS.items():
        if name == "result":
            cols.append(F.lit(result).alias("result"))
        elif name in df.columns:
            cols.append(F.col(name).cast(typ).alias(name))
        else:
            cols.append(F.lit(None).cast(typ).alias(name))
    return df.select(*cols)


def logistics_tables(forecast: DataFrame, warehouses: DataFrame) -> dict:
    """Allocation, routes and costs from one persisted per-product aggregate."""
    demand = logistics.product_demand(forecast).persist()
    allocation = logistics.allocate_warehouses(demand, warehouses)
    return {
        "allocation": allocation,
        "routes": logistics.route_priority(demand),
        "costs": logistics.logistics_costs(allocation),
    }


def logistics_plan(spark: SparkSession, data_dir: str, output_root: str = None) -> DataFrame:
    """Allocation, route and cost rows of the best-model forecasts, tagged by result.

    The three tables are also written (replacing earlier output) below
    ``output_root``, by default a fresh folder below the work root.
    """
    tables = logistics_tables(batch.best_model_forecast(spark, data_dir),
                              batch.warehouses(spark, data_dir))
    root = output_root or new_run_dir(spark, "logistics_plan")
    for name, df in tables.items():
        df.write.mode("overwrite").parquet(os.path.join(root, name))
    read = {n: spark.read.parquet(os.path.join(root, n)) for n in tables}
    return (_conform(read["allocation"], "allocation")
            .unionByName(_conform(read["routes"], "route"))
            .unionByName(_conform(read["costs"], "cost")))


def _long(df: DataFrame, section: str, product, item, values: list, is_best=None) -> DataFrame:
    stack = ", ".join(f"'{v}', cast(`{v}` as double)" for v in values)
    base = df.select(
        F.lit(section).alias("section"),
        (product if product is not None else F.lit(None).cast("string")).alias("product"),
        item.alias("item"),
        (is_best if is_best is not None else F.lit(0)).alias("is_best"),
        *[F.col(v) for v in values])
    return base.selectExpr("section", "product", "item", "is_best",
                           f"stack({len(values)}, {stack}) as (value_name, value)").select(
        "section", "product", "item", "value_name", "value", "is_best")


def report_tables(spark: SparkSession, data_dir: str, products=None) -> DataFrame:
    """The report's tables in long form, one row per (section, product, item, value).

    Sections: ``overview`` (whole panel; dates as yyyymmdd numbers),
    ``leaderboard``, ``top_features`` (ten per product model, named
    model/feature) and ``inventory`` (best-model policy of every product).
    ``is_best`` is 1 on the leaderboard rows of each product's winner, else 0.
    ``products`` filters only the leaderboard and top features.
    """
    panel = batch.current_panel(spark, data_dir)
    ov = profiles.dataset_overview(panel).select(
        "n_rows", "n_products", "total_demand",
        F.date_format("first_date", "yyyyMMdd").cast("double").alias("first_date"),
        F.date_format("last_date", "yyyyMMdd").cast("double").alias("last_date"))
    overview = _long(ov, "overview", None, F.lit("dataset"),
                     ["n_rows", "n_products", "total_demand", "first_date", "last_date"])
    clean = batch.clean_forecasts(spark, data_dir)
    board = evaluation.model_leaderboard(evaluation.forecast_metrics(clean))
    ranking = importance.importance_ranking(batch.importance_table(spark, data_dir))
    top = importance.top_features(ranking)
    if products is not None:
        board = board.filter(F.col("product").isin(list(products)))
        top = top.filter(F.col("product").isin(list(products)))
    leaderboard = _long(board, "leaderboard", F.col("product"), F.col("model"),
                        ["rank", "mae", "rmse", "mape", "r2"],
                        is_best=(F.col("rank") == 1).cast("int"))
    top_rows = _long(top, "top_features", F.col("product"), F.concat_ws("/", "model", "feature"),
                     ["rank", "importance", "pct_of_max"])
    best = evaluation.best_model(board if products is None else
                                 evaluation.model_leaderboard(evaluation.forecast_metrics(clean)))
    policy = inventory.inventory_policy(evaluation.best_model_forecast(clean, best))
    inv = _long(policy, "inventory", F.col("product"), F.col("model"),
                list(inventory.POLICY_COLUMNS))
    return overview.unionByName(leaderboard).unionByName(top_rows).unionByName(inv)


def sink_results(spark: SparkSession, data_dir: str, output_root: str = None) -> DataFrame:
    """Write the six result datasets and return each one's name and row count.

    Datasets: comparison (leaderboard), predictions (wide), importance
    (ranking), inventory (best-model policy), allocation and routes; each
    keeps the product as a column and replaces earlier output.

    Five of them come from the cleaned forecasts and group these by product,
    so they are cleaned and dealt by product once.  Cleaning comes first: it
    leaves a product one row per model and date, however often it was delivered.
    """
    root = output_root or new_run_dir(spark, "results")
    clean = (batch.clean_forecasts(spark, data_dir).select("product", "model", "date", "actual", "prediction")
             .repartition("product").persist(StorageLevel.DISK_ONLY))
    board = evaluation.model_leaderboard(evaluation.forecast_metrics(clean))
    best_fc = (evaluation.best_model_forecast(clean, evaluation.best_model(board)).select("product", "model", "prediction")
               .persist(StorageLevel.DISK_ONLY))
    tables = logistics_tables(best_fc, batch.warehouses(spark, data_dir))
    datasets = {
        "comparison": board,
        "predictions": evaluation.predictions_wide(clean),
        "importance": importance.importance_ranking(batch.importance_table(spark, data_dir)),
        "inventory": inventory.inventory_policy(best_fc),
        "allocation": tables["allocation"],
        "routes": tables["routes"],
    }
    counts = []
    for name, df in datasets.items():
        path = os.path.join(root, name)
        df.write.mode("overwrite").parquet(path)
        counts.append((name, spark.read.parquet(path).count()))
    best_fc.unpersist()
    clean.unpersist()
    return spark.createDataFrame(counts, "dataset string, rows bigint")
