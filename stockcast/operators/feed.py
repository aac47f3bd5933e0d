"""The daily demand feed and the current panel built from it.

The feed holds one row per store upload: days can arrive late, twice, or
be corrected by a later upload.  ``merge_daily_feed`` turns it into the
current panel, one row per (product, date), with the latest upload
winning.  The merge is a plain associative aggregate, so it gives the same
panel for any order of rows, any partitioning and any split into batches,
and merging a panel with rows it already holds changes nothing.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockcast import settings
from stockcast.functions.calendar import basic_calendar
from stockcast.functions.numeric import nan_to_null

PANEL_COLUMNS = ("product", "date", "demand", "price", "promotion",
                 "day_of_week", "month", "is_weekend", "loaded_at")
REQUIRED_COLUMNS = PANEL_COLUMNS


def latest_nonnull(col: str):
    """Value of ``col`` among the latest-loaded rows, preferring non-null, then largest.

    ``max(struct(loaded_at, is_not_null, value))`` orders first by upload
    time, then puts non-null before null, then takes the largest value.
    """
    v = F.col(col)
    return F.max(F.struct(F.col("loaded_at"), v.isNotNull(), v))[col]


def merge_daily_feed(feed: DataFrame) -> DataFrame:
    """Current panel: one row per (product, date), latest upload winning.

    Among the rows with the greatest ``loaded_at`` each field takes its
    non-null value, the largest when they disagree; NaN prices count as
    null.  Calendar columns are recomputed from the date.
    """
    # The aggregate keeps its map-side partial step, so repeated copies of a
    # row collapse before the shuffle even if one key carries a large share
    # of the feed; later per-product windows reshuffle only the merged rows.
    rows = feed.select("product", "date", "loaded_at", "demand",
                       nan_to_null("price").alias("price"), "promotion")
    merged = rows.groupBy("product", "date").agg(
        F.max("loaded_at").alias("loaded_at"),
        latest_nonnull("demand").alias("demand"),
        latest_nonnull("price").alias("price"),
        latest_nonnull("promotion").alias("promotion"))
    return with_calendar(merged).select(*PANEL_COLUMNS)


def with_calendar(df: DataFrame) -> DataFrame:
    cal = basic_calendar("date")
    return df.withColumns({k: v for k, v in cal.items()})


def validate_daily(feed: DataFrame) -> DataFrame:
    """Audit the feed: rows breaking each panel rule, with the total row count.

    Raises ``ValueError`` when a required column is missing.
    """
    missing = [c for c in REQUIRED_COLUMNS if c not in feed.columns]
    if missing:
        raise ValueError(f"daily feed lacks required columns: {missing}")
    d = F.col("date")
    dow = F.weekday(d)
    bad_cal = (~F.col("day_of_week").eqNullSafe(dow)
               | ~F.col("month").eqNullSafe(F.month(d))
               | ~F.col("is_weekend").eqNullSafe((dow >= 5).cast("int")))
    per_key = feed.groupBy("product", "date").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("product").isNull()).alias("null_product"),
        F.count_if(d.isNull()).alias("null_date"),
        F.count_if(F.col("demand").isNull()).alias("null_demand"),
        F.count_if(F.col("price").isNull() | F.isnan("price")).alias("null_price"),
        F.count_if(F.col("promotion").isNull()).alias("null_promotion"),
        F.count_if(F.col("demand") < 0).alias("negative_demand"),
        F.count_if((F.col("price") <= 0) & ~F.isnan("price")).alias("nonpositive_price"),
        F.count_if(F.col("promotion").isNotNull() & ~F.col("promotion").isin(0, 1))
        .alias("bad_promotion"),
        F.count_if(bad_cal).alias("bad_calendar"))
    rules = ["null_product", "null_date", "null_demand", "null_price", "null_promotion",
             "negative_demand", "nonpositive_price", "bad_promotion", "bad_calendar"]
    totals = per_key.agg(
        *[F.coalesce(F.sum(r), F.lit(0)).alias(r) for r in rules],
        F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).alias("duplicate_key"),
        F.coalesce(F.sum("n"), F.lit(0)).alias("total_rows"))
    all_rules = rules + ["duplicate_key"]
    stack = ", ".join(f"'{r}', {r}" for r in all_rules)
    return totals.selectExpr(
        f"stack({len(all_rules)}, {stack}) as (rule, violations)", "total_rows").select(
        "rule", F.col("violations").cast("long"), F.col("total_rows").cast("long"))


def select_series(panel: DataFrame, products) -> DataFrame:
    """Panel rows of the listed products (exact names)."""
    return panel.filter(F.col("product").isin(list(products)))


def time_split(panel: DataFrame, holdout_days: int = settings.HOLDOUT_DAYS,
               scope: str = "product") -> DataFrame:
    """Train/test split at the last date minus ``holdout_days`` calendar days.

    ``scope='product'`` uses each product's last date (one window shuffle
    by product); ``scope='global'`` uses the table's last date, taken as a
    scalar subquery.
    """
    if scope == "product":
        last = F.max("date").over(Window.partitionBy("product"))
    elif scope == "global":
        last = panel.agg(F.max("date")).scalar()
    else:
        raise ValueError("scope must be 'product' or 'global'")
    cutoff = F.date_sub(last, holdout_days)
    out = panel.withColumn("cutoff", cutoff)
    return out.withColumn("split", F.when(F.col("date") <= F.col("cutoff"), "train")
                          .otherwise("test"))


def densify_calendar(panel: DataFrame) -> DataFrame:
    """Every product on every day of the global range; missing demand is 0.

    Price is filled forward, then backward, within the product.
    """
    from stockcast.operators.retail import densify_global, _fill_price
    base = panel.select("product", "date", "demand", nan_to_null("price").alias("price"))
    dense = densify_global(base, "product")
    dense = dense.withColumn("demand", F.coalesce("demand", F.lit(0)).cast("long"))
    return _fill_price(dense, "product").select("product", "date", "demand", "price")


def regularize_series(panel: DataFrame) -> DataFrame:
    """Each series daily over its own range; gaps take the previous demand, then 0."""
    from stockcast.operators.retail import densify_own_range
    base = panel.select("product", "date", "demand")
    dense = densify_own_range(base, "product")
    w = (Window.partitionBy("product").orderBy("date")
         .rowsBetween(Window.unboundedPreceding, 0))
    prev = F.last("demand", ignorenulls=True).over(w)
    return dense.select(
        "product", "date",
        F.coalesce(prev, F.lit(0)).cast("long").alias("demand"),
        F.col("demand").isNull().cast("int").alias("filled"))


def moving_average(panel: DataFrame, window: int = 30) -> DataFrame:
    """Trailing ``window``-row mean including the current row.

    Null unless all ``window`` rows exist and have demand.
    """
    w = Window.partitionBy("product").orderBy("date").rowsBetween(-(window - 1), 0)
    ma = F.when(F.count("demand").over(w) == window, F.avg("demand").over(w))
    return panel.select("product", "date", "demand", ma.alias(f"ma_{window}"))


def sort_series(df: DataFrame, keys=("product",)) -> DataFrame:
    """Rows ordered by series key, then date; for output only (a global sort)."""
    return df.orderBy(*keys, "date")


def union_batches(*frames: DataFrame) -> DataFrame:
    """Concatenate batches by column name, keeping repeats; missing columns become null."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out
