"""Descriptive statistics of the demand panel, per product and overall.

All of these are single aggregations with map-side partial aggregation;
none needs more than one shuffle.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockcast import settings
from stockcast.functions.numeric import nan_to_null


def dataset_overview(panel: DataFrame) -> DataFrame:
    """Rows, products, total demand and date range of the panel, in one row."""
    return panel.agg(
        F.count(F.lit(1)).cast("long").alias("n_rows"),
        F.countDistinct("product").cast("long").alias("n_products"),
        F.sum("demand").cast("long").alias("total_demand"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"))


def demand_kpis(panel: DataFrame) -> DataFrame:
    """Mean, maximum, sample deviation and total of daily demand per product."""
    return panel.groupBy("product").agg(
        F.avg("demand").alias("avg_demand"),
        F.max("demand").cast("long").alias("max_demand"),
        F.stddev_samp("demand").alias("std_demand"),
        F.sum("demand").cast("long").alias("total_demand"),
        F.count(F.lit(1)).cast("long").alias("n_days"))


def monthly_profile(panel: DataFrame) -> DataFrame:
    """Mean and sample deviation of daily demand per product and month of year."""
    return (panel.filter(F.col("demand").isNotNull())
            .groupBy("product", F.month("date").cast("int").alias("month"))
            .agg(F.avg("demand").alias("avg_demand"),
                 F.stddev_samp("demand").alias("std_demand"),
                 F.count(F.lit(1)).cast("long").alias("n_days")))


def weekday_profile(panel: DataFrame) -> DataFrame:
    """Mean daily demand per product and day of week (Monday 0)."""
    return (panel.filter(F.col("demand").isNotNull())
            .groupBy("product", F.weekday("date").cast("int").alias("day_of_week"))
            .agg(F.avg("demand").alias("avg_demand"),
                 F.count(F.lit(1)).cast("long").alias("n_days")))


def product_baselines(panel: DataFrame) -> DataFrame:
    """Mean demand, mean price (NaN ignored) and latest date per product."""
    return panel.groupBy("product").agg(
        F.avg("demand").alias("avg_demand"),
        F.avg(nan_to_null("price")).alias("avg_price"),
        F.max("date").alias("last_date"))


def product_value(panel: DataFrame) -> DataFrame:
    """Total demand and the first known price per product, and their product."""
    price = nan_to_null("price")
    first_price = F.min_by(price, F.when(price.isNotNull(), F.col("date")))
    out = panel.groupBy("product").agg(
        F.sum("demand").cast("long").alias("total_demand"),
        first_price.alias("price"))
    return out.withColumn("total_value", F.col("total_demand") * F.col("price"))


def distinct_products(feed: DataFrame) -> DataFrame:
    """Products of the feed with their row count and date range."""
    return feed.groupBy("product").agg(
        F.count(F.lit(1)).cast("long").alias("n_rows"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"))


def factor_projection(baselines: DataFrame,
                      horizon: int = settings.FUTURE_HORIZON_DAYS,
                      trend_origin: str = settings.TREND_ORIGIN,
                      month_factors=settings.MONTH_FACTORS,
                      weekday_factors=settings.WEEKDAY_FACTORS,
                      weekend_multiplier: float = settings.WEEKEND_MULTIPLIER,
                      daily_trend: float = settings.DAILY_TREND) -> DataFrame:
    """Baseline projection for the ``horizon`` days after each product's last date.

    projected = mean demand x month factor x weekday factor x weekend
    multiplier x (1 + trend x days since the origin), truncated toward
    zero and at least 1.  Factor tables are array literals indexed by the
    date, so the projection is a generate plus a projection, no join.
    """
    base = baselines.filter(F.col("avg_demand").isNotNull())
    dates = base.select(
        "product", "avg_demand",
        F.explode(F.sequence(F.date_add("last_date", 1),
                             F.date_add("last_date", horizon))).alias("date"))
    months = F.array(*[F.lit(float(x)) for x in month_factors])
    weekdays = F.array(*[F.lit(float(x)) for x in weekday_factors])
    dow = F.weekday("date")
    weekend = F.when(dow >= 5, F.lit(float(weekend_multiplier))).otherwise(F.lit(1.0))
    trend = 1 + F.lit(float(daily_trend)) * F.datediff("date", F.to_date(F.lit(trend_origin)))
    raw = (F.col("avg_demand") * F.element_at(months, F.month("date"))
           * F.element_at(weekdays, dow + 1) * weekend * trend)
    return dates.select("product", "date",
                        F.greatest(raw.cast("long"), F.lit(1).cast("long")).alias("projected"))


def demand_spikes(panel: DataFrame, sigmas: float = 2.0) -> DataFrame:
    """Days whose demand is above the product's mean plus ``sigmas`` sample deviations.

    The same rule that flags promotion days in the category panel, applied
    to the current panel as an anomaly report; mean and deviation are over the
    product's non-null demand.
    """
    whole = Window.partitionBy("product")
    mean = F.avg("demand").over(whole)
    std = F.stddev_samp("demand").over(whole)
    out = panel.select("product", "date", "demand", mean.alias("mean_demand"),
                       std.alias("std_demand"))
    limit = F.col("mean_demand") + F.lit(float(sigmas)) * F.col("std_demand")
    return out.filter(F.col("demand") > limit).withColumn(
        "excess", F.col("demand") - F.col("mean_demand"))


def promotion_lift(panel: DataFrame, weeks: int = 8) -> DataFrame:
    """Each past promotion's sales beside normal ones: ``lift`` is their ratio.

    A promotion is a run of successive rows with the flag set; rows without
    flag or demand are left out before.  A day's normal demand is the mean of the
    same weekday without promotion in the ``weeks`` before the promotion began.
    Days without such rows are left out, and so are promotions without any day left.
    """
    known = panel.filter("promotion is not null and demand is not null").select("product", "date", "demand", "promotion")
    by_date = Window.partitionBy("product").orderBy("date")
    usual_before = F.sum(F.when(F.col("promotion") == 1, 0).otherwise(1)).over(by_date)
    run = Window.partitionBy("product", "run")
    days = (known.withColumn("run", usual_before).filter("promotion = 1")
            .withColumns({"first_date": F.min("date").over(run), "last_date": F.max("date").over(run)}))
    weekday = F.pmod(F.datediff("date", "first_date"), F.lit(7))
    earlier = F.transform(F.sequence(F.lit(1), F.lit(weeks)), lambda k: F.date_add("first_date", (weekday - 7 * k).cast("int")))
    usual = known.filter("promotion = 0").select("product", F.col("date").alias("earlier"), F.col("demand").alias("usual"))
    normal = (days.withColumn("earlier", F.explode(earlier)).join(usual, ["product", "earlier"])
              .groupBy("product", "first_date", "last_date", "date", "demand").agg(F.avg("usual").alias("normal")))
    totals = normal.groupBy("product", "first_date", "last_date").agg(
        F.count("*").alias("n_days"), F.sum("demand").alias("demand"), F.sum("normal").alias("normal_demand"))
    return totals.withColumn("lift", F.when(F.col("normal_demand") != 0, F.col("demand") / F.col("normal_demand")))
