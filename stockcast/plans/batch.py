"""Batch jobs over a data folder.

Each job takes a SparkSession and the folder holding the input tables
(``retail_lines``, ``category_rules``, ``daily_demand``, ``forecasts``,
``feature_importance``, ``blend_weights``, ``warehouses``, one Parquet
dataset each) and returns a lazy DataFrame.  Jobs that store results write
them below the session's shared work folder (``spark.checkpoint.dir``).
"""

import os

from pyspark.sql import DataFrame, SparkSession

from stockcast import settings
from stockcast.operators import (blend, categorize, cleaning, evaluation, features, feed,
                                 importance, inventory, logistics, profiles, retail)
from stockcast.sources.tables import load_table, table_path


# -- invoice lines ---------------------------------------------------------

def lines(spark, data_dir):
    return load_table(spark, data_dir, "retail_lines")


def rules(spark, data_dir):
    return load_table(spark, data_dir, "category_rules")


def drop_cancellations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invoice lines without cancellations (invoice starting with upper-case C)."""
    return cleaning.drop_cancellations(lines(spark, data_dir))


def filter_positive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invoice lines with positive quantity and price."""
    return cleaning.filter_positive(lines(spark, data_dir))


def drop_incomplete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invoice lines that have a description and an invoice time."""
    return cleaning.drop_incomplete(lines(spark, data_dir))


def categorize_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category of each distinct line description by ordered keyword rules."""
    return categorize.categorize_products(lines(spark, data_dir), rules(spark, data_dir))


def cleaning_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines surviving each cleaning stage."""
    return retail.cleaning_funnel(lines(spark, data_dir), rules(spark, data_dir))


def category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned, categorized lines per category."""
    return retail.category_counts(lines(spark, data_dir), rules(spark, data_dir))


def sku_daily_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily demand per stock code over each code's own date range."""
    return retail.build_sku_panel(lines(spark, data_dir))


def merge_overlapping_exports(spark: SparkSession, data_dir: str, output_root: str = None) -> DataFrame:
    """Write the lines of all yearly exports as one table in which overlaps count once, and return it."""
    from stockcast.sources.storage import new_run_dir
    path = os.path.join(output_root or new_run_dir(spark, "merged_exports"), "transactions")
    retail.merge_overlapping_exports(lines(spark, data_dir)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def net_sku_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily demand per stock code, less the units of each day's sales that were cancelled later."""
    return retail.net_sku_demand(lines(spark, data_dir))


# -- daily feed and panel --------------------------------------------------

def feed_table(spark, data_dir):
    return load_table(spark, data_dir, "daily_demand")


def current_panel(spark, data_dir):
    """The current panel: the feed merged to one row per (product, date)."""
    return feed.merge_daily_feed(feed_table(spark, data_dir))


def merge_daily_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the feed into the stored current panel and return that panel.

    The store lives below the session's work folder, one per input folder;
    running the job again with the same feed leaves the panel unchanged.
    """
    from stockcast.plans.stores import store_root, upsert_panel
    path = os.path.join(store_root(spark, data_dir), "panel")
    return upsert_panel(spark, feed_table(spark, data_dir), path)


def select_series(spark: SparkSession, data_dir: str, products=None) -> DataFrame:
    """Current panel rows of the listed products (every product when none are listed)."""
    panel = current_panel(spark, data_dir)
    if products is None:
        return panel
    return feed.select_series(panel, products)


def validate_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule violations of the daily feed as delivered; fails when the file lacks a required column."""
    return feed.validate_daily(spark.read.parquet(table_path(data_dir, "daily_demand")))


def distinct_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products of the feed with row counts and date ranges."""
    return profiles.distinct_products(feed_table(spark, data_dir))


def time_split(spark: SparkSession, data_dir: str, holdout_days: int = settings.HOLDOUT_DAYS,
               scope: str = "product") -> DataFrame:
    """Train/test split of every series at its last date minus the hold-out."""
    split = feed.time_split(current_panel(spark, data_dir), holdout_days, scope)
    return split.select("product", "date", "demand", "cutoff", "split")


def densify_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every product on every day of the global date range."""
    return feed.densify_calendar(current_panel(spark, data_dir))


def regularize_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each series daily over its own range, gaps filled forward."""
    return feed.regularize_series(current_panel(spark, data_dir))


def moving_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trailing 30-row moving average of demand."""
    return feed.moving_average(current_panel(spark, data_dir))


def dataset_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-row overview of the current panel."""
    return profiles.dataset_overview(current_panel(spark, data_dir))


def demand_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-product demand KPIs."""
    return profiles.demand_kpis(current_panel(spark, data_dir))


def monthly_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and deviation of demand per product and month of year."""
    return profiles.monthly_profile(current_panel(spark, data_dir))


def weekday_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean demand per product and weekday."""
    return profiles.weekday_profile(current_panel(spark, data_dir))


def product_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean demand, mean price and last date per product."""
    return profiles.product_baselines(current_panel(spark, data_dir))


def product_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total demand, first price and total value per product."""
    return profiles.product_value(current_panel(spark, data_dir))


def abc_classification(spark: SparkSession, data_dir: str) -> DataFrame:
    """ABC class of every product by share of total demand value."""
    return inventory.abc_classification(product_value(spark, data_dir))


def promotion_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each past promotion raised a product's sales above normal."""
    return profiles.promotion_lift(current_panel(spark, data_dir))


def factor_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """30-day seasonal baseline projection per product."""
    return profiles.factor_projection(product_baselines(spark, data_dir))


def build_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 24-column feature table with the hold-out flag, for every series."""
    return features.build_features(current_panel(spark, data_dir))


def leak_free_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feature table without same-day price and promotion."""
    return features.leak_free_features(build_features(spark, data_dir))


def split_panel(spark, data_dir):
    return feed.time_split(current_panel(spark, data_dir))


def minmax_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Demand scaled to each product's train range."""
    return features.minmax_scale(split_panel(spark, data_dir))


def sliding_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """30-step scaled demand windows with the next value as label."""
    return features.sliding_sequences(minmax_scale(spark, data_dir))


# -- forecasts -------------------------------------------------------------

def clean_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """One clean, non-negative prediction per product, model and date."""
    return evaluation.clean_forecasts(load_table(spark, data_dir, "forecasts"))


def align_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predictions aligned to each product's hold-out dates."""
    return evaluation.align_forecasts(clean_forecasts(spark, data_dir))


def forecast_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """MAE, RMSE, MAPE and R-squared per product and model."""
    return evaluation.forecast_metrics(clean_forecasts(spark, data_dir))


def residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Actual minus prediction per row."""
    return evaluation.residuals(clean_forecasts(spark, data_dir))


def normalized_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """0-1 model scores within each product."""
    return evaluation.normalized_scores(forecast_metrics(spark, data_dir))


def model_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Models ranked by hold-out RMSE within each product."""
    return evaluation.model_leaderboard(forecast_metrics(spark, data_dir))


def best_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """The winning model of each product."""
    return evaluation.best_model(model_leaderboard(spark, data_dir))


def model_win_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each model wins, with its mean accuracy."""
    return evaluation.model_win_counts(model_leaderboard(spark, data_dir))


def best_model_forecast(spark: SparkSession, data_dir: str, override: str = None) -> DataFrame:
    """Forecast rows of each product's winning model (or an override)."""
    clean = clean_forecasts(spark, data_dir)
    best = evaluation.best_model(evaluation.model_leaderboard(evaluation.forecast_metrics(clean)))
    return evaluation.best_model_forecast(clean, best, override)


def forecast_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean signed error and tracking signal per product and model."""
    return evaluation.forecast_bias(clean_forecasts(spark, data_dir))


def demand_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days of unusually high demand per product in the current panel."""
    return profiles.demand_spikes(current_panel(spark, data_dir))


def interval_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of hold-out actuals inside each model's 95% interval."""
    return evaluation.interval_coverage(clean_forecasts(spark, data_dir))


def forecast_value_added(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much better each model forecasts than the demand of a week earlier."""
    return evaluation.forecast_value_added(clean_forecasts(spark, data_dir), current_panel(spark, data_dir))


def predictions_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per product and date with one prediction column per model."""
    return evaluation.predictions_wide(clean_forecasts(spark, data_dir))


def forecast_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total prediction per product and model."""
    return evaluation.forecast_totals(clean_forecasts(spark, data_dir))


def current_blend_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest saved blend weight per product, upserted into the stored weights."""
    from stockcast.plans.stores import store_root, upsert_blend_weights
    path = os.path.join(store_root(spark, data_dir), "blend_weights")
    return upsert_blend_weights(spark, load_table(spark, data_dir, "blend_weights"), path)


def latest_blend_weights(spark, data_dir):
    return blend.current_blend_weights(load_table(spark, data_dir, "blend_weights"))


def blend_weights_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grid-fitted blend weight per product."""
    return blend.blend_weights_fit(clean_forecasts(spark, data_dir))


def blend_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tree and additive forecasts blended with the stored weights."""
    return blend.blend_forecast(clean_forecasts(spark, data_dir),
                                latest_blend_weights(spark, data_dir))


# -- feature importance ----------------------------------------------------

def importance_table(spark, data_dir):
    return load_table(spark, data_dir, "feature_importance")


def importance_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Features ranked by importance with percent of total."""
    return importance.importance_ranking(importance_table(spark, data_dir))


def importance_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top-3 and top-10 shares of importance per product model."""
    return importance.importance_concentration(importance_ranking(spark, data_dir))


def importance_by_family(spark: SparkSession, data_dir: str) -> DataFrame:
    """Importance per feature family."""
    return importance.importance_by_family(importance_table(spark, data_dir))


def top_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten most important features per product model."""
    return importance.top_features(importance_ranking(spark, data_dir))


def top_feature_per_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most important feature per product model."""
    return importance.top_feature_per_product(importance_ranking(spark, data_dir))


def importance_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature-by-product importance, scaled per product."""
    return importance.importance_matrix(importance_table(spark, data_dir))


# -- planning --------------------------------------------------------------

def inventory_policy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inventory policy per product and model."""
    return inventory.inventory_policy(clean_forecasts(spark, data_dir))


def inventory_plan_from_best_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inventory policy from each product's winning model."""
    return inventory.inventory_policy(best_model_forecast(spark, data_dir))


def inventory_display(spark: SparkSession, data_dir: str) -> DataFrame:
    """The winning models' inventory policy as labelled text for reports."""
    return inventory.inventory_display(inventory_plan_from_best_model(spark, data_dir))


def abc_inventory_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Winning-model inventory policy joined with the ABC class."""
    policy = inventory_plan_from_best_model(spark, data_dir).select(
        "product", "model", "eoq", "safety_stock", "reorder_point", "total_annual_cost")
    abc = abc_classification(spark, data_dir).select("product", "abc_class")
    out = policy.join(abc, "product", "full")
    return out.select("product", "abc_class", "model", "eoq", "safety_stock",
                      "reorder_point", "total_annual_cost")


def warehouses(spark, data_dir):
    return load_table(spark, data_dir, "warehouses")


def demand_per_product(spark, data_dir):
    """Per-product forecast aggregate, kept in memory for the plans derived from it."""
    return logistics.product_demand(best_model_forecast(spark, data_dir)).persist()


def plan_shipments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shipment schedule per product from its best-model forecast."""
    return logistics.plan_shipments(best_model_forecast(spark, data_dir))


def shipment_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shipment counts and units per product."""
    return logistics.shipment_kpis(plan_shipments(spark, data_dir))


def allocate_warehouses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Greedy warehouse allocation of each product's forecast demand."""
    return logistics.allocate_warehouses(demand_per_product(spark, data_dir),
                                         warehouses(spark, data_dir))


def unmet_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast demand the allocation could not place."""
    return logistics.unmet_demand(demand_per_product(spark, data_dir),
                                  warehouses(spark, data_dir))


def route_priority(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route priority score and label per product."""
    return logistics.route_priority(demand_per_product(spark, data_dir))


def logistics_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shipping cost totals per warehouse and overall."""
    return logistics.logistics_costs(allocate_warehouses(spark, data_dir))


def warehouse_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units, cost and share per warehouse."""
    return logistics.warehouse_summary(allocate_warehouses(spark, data_dir),
                                       warehouses(spark, data_dir))


def build_daily_panel(spark: SparkSession, data_dir: str, output_root: str = None) -> DataFrame:
    """Gap-free daily demand panel per product category from raw invoice lines.

    Writes the panel and the cleaning-stage row counts below ``output_root``
    (a fresh folder below the work root by default), replacing earlier
    output, and returns the written panel.
    """
    from stockcast.sources.storage import new_run_dir
    root = output_root or new_run_dir(spark, "daily_panel")
    from stockcast.sources.storage import materialize
    lines_df, rules_df = lines(spark, data_dir), rules(spark, data_dir)
    # The per-description counts serve both the stage counts and the
    # categorization, so the lines are scanned once for them.
    per_text = materialize(retail.stage_counts_by_description(lines_df))
    cats = retail.categories_of_clean_lines(per_text, rules_df)
    retail.cleaning_funnel(lines_df, rules_df, per_text=per_text, categories=cats).write.mode(
        "overwrite").parquet(os.path.join(root, "stage_counts"))
    retail.build_category_panel(lines_df, rules_df, categories=cats).write.mode(
        "overwrite").parquet(os.path.join(root, "panel"))
    return spark.read.parquet(os.path.join(root, "panel"))


def ingest_retail_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the invoice-line exports of a folder into a typed transactions table.

    Writes the table (and a load report) below the work root, replacing
    earlier output, and returns the written rows.
    """
    from stockcast.sources.ingest import ingest_retail_lines as ingest
    from stockcast.sources.storage import new_run_dir
    root = new_run_dir(spark, "ingest")
    return ingest(spark, [table_path(data_dir, "retail_lines")],
                  os.path.join(root, "transactions"), os.path.join(root, "load_report"))
