"""From raw invoice lines to daily demand series.

Lines are cleaned, pre-aggregated per (description, day) or (stock code,
day) before any join or wide shuffle, and only then mapped to their series.
A stock code that carries a large share of all lines therefore reaches the
shuffle as one partial row per map task and day, never as raw lines.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockcast import settings
from stockcast.functions.calendar import basic_calendar
from stockcast.functions.numeric import round_half_even
from stockcast.operators import cleaning
from stockcast.operators.categorize import categorize_descriptions
from stockcast.sources.storage import materialize

# Line prices are summed as decimals: their sum, and so the rounded mean, does
# not depend on the order in which Spark adds them.
_PRICE_SUM_TYPE = "decimal(18,6)"

STAGES = ("raw", "no_cancellation", "positive", "complete", "categorized")


def line_sums() -> list[Column]:
    """Aggregates of cleaned lines that can be added up further."""
    return [F.sum("quantity").alias("demand"), F.sum(F.col("price").cast(_PRICE_SUM_TYPE)).alias("price_sum"),
            F.count(F.lit(1)).alias("n_lines")]


def _daily_partials(lines: DataFrame, key: str) -> DataFrame:
    """Cleaned lines summed per (key, calendar day)."""
    return cleaning.clean_lines(lines).groupBy(F.col(key), F.to_date("invoice_ts").alias("date")).agg(*line_sums())


def categorized_sums(lines: DataFrame, rules: DataFrame, categories: DataFrame = None) -> DataFrame:
    """Per category and day: demand, sum of line prices and line count.

    Lines are summed per (description, day) before the join to their
    category, so a hot description meets it as one row per day.
    """
    if categories is None:
        categories = materialize(categorize_descriptions(
            cleaning.clean_lines(lines).select("description"), rules))
    rows = _daily_partials(lines, "description").join(
        categories.select("description", "category"), "description").withColumnRenamed("category", "product")
    return rows.groupBy("product", "date").agg(*(F.sum(c).alias(c) for c in ("demand", "price_sum", "n_lines")))


def with_mean_price(sums: DataFrame) -> DataFrame:
    """Demand, unrounded mean line price and line count from sums per series and day."""
    return sums.select("product", "date", "demand",
                       (F.col("price_sum").cast("double") / F.col("n_lines")).alias("price"), "n_lines")


def categorized_daily(lines: DataFrame, rules: DataFrame, categories: DataFrame = None) -> DataFrame:
    """Per category and day: demand, unrounded mean line price and line count."""
    return with_mean_price(categorized_sums(lines, rules, categories))


def stage_counts_by_description(lines: DataFrame) -> DataFrame:
    """Per description: lines surviving each cleaning stage, in one scan.

    Map-side partial aggregation collapses each description's lines (also a
    hot one) before the shuffle; the result has one row per distinct text.
    """
    nc = cleaning.not_cancelled() if "invoice" in lines.columns else F.lit(True)
    pos = nc & cleaning.is_positive()
    comp = pos & cleaning.is_complete()
    return lines.groupBy("description").agg(
        F.count(F.lit(1)).alias("raw"),
        F.count_if(nc).alias("no_cancellation"),
        F.count_if(pos).alias("positive"),
        F.count_if(comp).alias("complete"))


def _complete_by_category(per_text: DataFrame, rules: DataFrame) -> DataFrame:
    texts = per_text.filter(F.col("complete") > 0)
    cats = categorize_descriptions(texts.select("description"), rules)
    return texts.join(cats, "description").select("description", "category", "complete")


def categories_of_clean_lines(per_text: DataFrame, rules: DataFrame) -> DataFrame:
    """Category of every description that survives cleaning, from the per-text counts."""
    texts = per_text.filter(F.col("complete") > 0).select("description")
    return materialize(categorize_descriptions(texts, rules))


def cleaning_funnel(lines: DataFrame, rules: DataFrame, per_text: DataFrame = None,
                    categories: DataFrame = None) -> DataFrame:
    """Rows surviving each cleaning stage, from one scan of the lines.

    Stages: raw, no_cancellation, positive, complete, categorized.  A caller
    that already holds the per-description counts or their categories
    passes them in to skip recomputing them.
    """
    if per_text is None:
        per_text = materialize(stage_counts_by_description(lines))
    counts = per_text.agg(*[F.coalesce(F.sum(s), F.lit(0)).alias(s) for s in STAGES[:4]])
    if categories is None:
        categories = categories_of_clean_lines(per_text, rules)
    with_cat = per_text.filter(F.col("complete") > 0).join(
        categories.select("description", "category"), "description")
    categorized = with_cat.agg(
        F.coalesce(F.sum("complete"), F.lit(0)).alias("categorized"))
    wide = counts.select("*", categorized.scalar().alias("categorized"))
    stack = ", ".join(f"{i + 1}, '{s}', {s}" for i, s in enumerate(STAGES))
    long = wide.selectExpr(f"stack({len(STAGES)}, {stack}) as (stage_order, stage, rows)")
    # Five rows: the ordered window over them is trivially small.
    prev = F.lag("rows").over(Window.orderBy("stage_order"))
    return long.select(
        F.col("stage_order").cast("int"), "stage", F.col("rows").cast("long"),
        F.coalesce(prev - F.col("rows"), F.lit(0)).cast("long").alias("dropped"))


def category_counts(lines: DataFrame, rules: DataFrame) -> DataFrame:
    """Cleaned, categorized lines per category and the number of categories."""
    per_text = materialize(stage_counts_by_description(lines))
    per_cat = (_complete_by_category(per_text, rules).groupBy("category")
               .agg(F.sum("complete").cast("long").alias("transactions")))
    # One row per category: the whole-table window sees only those rows.
    return per_cat.select("category", "transactions",
                          F.count(F.lit(1)).over(Window.partitionBy()).cast("long")
                          .alias("n_categories"))


def _fill_price(df: DataFrame, key: str) -> DataFrame:
    w = Window.partitionBy(key).orderBy("date")
    fwd = F.last("price", ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, 0))
    bwd = F.first("price", ignorenulls=True).over(w.rowsBetween(0, Window.unboundedFollowing))
    return df.withColumn("price", F.coalesce(fwd, bwd))


def _fill_days(series: DataFrame, key: str, first: Column | None = None, last: Column | None = None) -> DataFrame:
    """Each row, followed by empty rows for the days up to the next one of its key.

    ``first`` and ``last`` stretch every key to these dates.  The rows are dealt
    and sorted by key once, which also serves the windows that follow.
    """
    in_order = Window.partitionBy(key).orderBy("date")
    start = F.col("date") if first is None else F.when(F.lag("date").over(in_order).isNull(), first).otherwise(F.col("date"))
    end = F.coalesce(F.date_sub(F.lead("date").over(in_order), 1), "date" if last is None else last)
    # A repeated date gives no gap, and a missing one has no days to fill.
    days = F.when(F.col("date").isNotNull(), F.sequence("_start", F.greatest("_end", "date")))
    spread = (series.select("*", start.alias("_start"), end.alias("_end"))
              .select("*", F.explode_outer(days).alias("_day")))
    own_day = F.col("_day").eqNullSafe(F.col("date"))
    return spread.select(key, F.col("_day").alias("date"), *(
        F.when(own_day, F.col(c)).alias(c) for c in series.columns if c not in (key, "date")))


def densify_global(series: DataFrame, key: str) -> DataFrame:
    """Every date from the global first to last date, for every key.

    ``series`` has one row per key and day.  It is read twice, the first time
    for its dates only.
    """
    bounds = series.agg(F.struct(F.min("date").alias("first"), F.max("date").alias("last"))).scalar()
    return _fill_days(series, key, bounds["first"], bounds["last"])


def densify_own_range(series: DataFrame, key: str) -> DataFrame:
    """Every date from each key's own first to its own last date; ``series`` has one row per key and day."""
    return _fill_days(series, key)


def build_category_panel(lines: DataFrame, rules: DataFrame,
                         categories: DataFrame = None) -> DataFrame:
    """Gap-free daily panel per category with price, calendar and spike flag.

    Demand is the daily sum of quantities (0 on days without sales); price
    is the unweighted mean of line prices, filled forward then backward
    within the category and rounded to 2 places; ``promotion`` marks days
    whose demand is above the category's mean plus two sample deviations.
    """
    # Small next to the lines, which are thus scanned once.
    daily = materialize(categorized_daily(lines, rules, categories=categories).drop("n_lines"))
    dense = densify_global(daily, "product")
    dense = dense.withColumn("demand", F.coalesce("demand", F.lit(0)).cast("long"))
    dense = _fill_price(dense, "product")
    whole = Window.partitionBy("product")
    limit = F.avg("demand").over(whole) + 2 * F.stddev_samp("demand").over(whole)
    promotion = F.coalesce((F.col("demand") > limit).cast("int"), F.lit(0))
    cal = basic_calendar("date")
    return dense.select(
        "date", "product", "demand",
        round_half_even("price", 2).alias("price"),
        promotion.alias("promotion"),
        cal["day_of_week"].alias("day_of_week"),
        cal["month"].alias("month"),
        cal["is_weekend"].alias("is_weekend"))


def build_sku_panel(lines: DataFrame) -> DataFrame:
    """Daily panel per stock code over each code's own date range.

    Same cleaning as the category panel, no categorization: the stock code
    is the series key exactly as written.
    """
    partials = _daily_partials(lines, "stock_code")
    daily = partials.select(
        "stock_code", "date", "demand",
        (F.col("price_sum").cast("double") / F.col("n_lines")).alias("price"))
    dense = densify_own_range(daily, "stock_code")
    dense = dense.withColumn("demand", F.coalesce("demand", F.lit(0)).cast("long"))
    dense = _fill_price(dense, "stock_code")
    cal = basic_calendar("date")
    return dense.select(
        "stock_code", "date", "demand",
        round_half_even("price", 2).alias("price"),
        cal["day_of_week"].alias("day_of_week"),
        cal["month"].alias("month"),
        cal["is_weekend"].alias("is_weekend"))


def net_sku_demand(lines: DataFrame) -> DataFrame:
    """Daily demand per stock code, less the units that customers sent back.

    A cancellation takes units back out of the same customer's newest sales of
    the stock code, its own day first, then older ones.  Units that find no
    sale are ignored, and so are cancellations without a customer.  Returns one
    row per stock code and day with a sale: ``gross``, ``cancelled``, ``demand``.

    A customer's open units form a stack, and its height after each day is a
    running sum that never falls below 0.  Units sold on a day lie above the
    height of the day before; what the stack later falls below is cancelled.
    All of that is windows over one row per customer, stock code and day.

    Few customers send a stock code back, and only their sales of it go through
    these windows.  All other sales are summed per stock code and day right away.
    """
    sold = cleaning.not_cancelled() & cleaning.is_positive() & cleaning.is_complete()
    back = F.col("invoice").startswith("C") & (F.col("quantity") < 0) & F.col("customer_id").isNotNull()
    dated = lines.filter(F.col("invoice_ts").isNotNull())
    date = F.to_date("invoice_ts").alias("date")
    returned = dated.filter(back).select(F.col("customer_id").alias("_customer"), F.col("stock_code").alias("_code")).distinct()
    # A missing stock code counts as one of its own.  The many sales pass by a hash table of the few returns unsorted.
    touched = dated.filter(sold | back).select("customer_id", "stock_code", date, "quantity").join(
        returned.hint("shuffle_hash"), (F.col("customer_id") == F.col("_customer")) & F.col("stock_code").eqNullSafe(F.col("_code")), "left_semi")
    days = touched.groupBy("customer_id", "stock_code", "date").agg(
        F.sum(F.greatest("quantity", F.lit(0))).alias("sold"), F.sum("quantity").alias("change"))
    series = Window.partitionBy("customer_id", "stock_code")
    onwards = series.orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    backwards = series.orderBy(F.desc("date")).rowsBetween(Window.unboundedPreceding, 0)
    height = F.col("total") - F.least(F.lit(0), F.min("total").over(onwards))
    stacked = (days.withColumn("total", F.sum("change").over(onwards)).withColumn("height", height)
               .withColumn("before", F.coalesce(F.lag("height").over(series.orderBy("date")), F.lit(0)))
               .withColumn("lowest", F.min("height").over(backwards)))
    left = F.greatest(F.lit(0), F.least(F.col("lowest") - F.col("before"), F.col("sold")))
    taken = stacked.select("stock_code", "date", F.lit(0).alias("gross"), (F.col("sold") - left).alias("cancelled"))
    gross = dated.filter(sold).select("stock_code", date, F.col("quantity").alias("gross"), F.lit(0).alias("cancelled"))
    return (gross.union(taken.filter("cancelled > 0")).groupBy("stock_code", "date")
            .agg(F.sum("gross").alias("gross"), F.sum("cancelled").alias("cancelled"))
            .withColumn("demand", F.col("gross") - F.col("cancelled")))


def merge_overlapping_exports(lines: DataFrame, export: str = "sheet") -> DataFrame:
    """Lines of several exports together, where a line found in more than one counts once.

    A line is kept as often as it occurs in the export that has it most often,
    so repeats within an export stay.  Lines are equal when all their other
    columns are; null equals null and NaN equals NaN.

    Equal lines share their invoice and its time, so one shuffle by these serves
    both counts.  It keeps the lines of an invoice together, which compress well.
    """
    columns = [c for c in lines.columns if c != export]
    by_invoice = lines.repartition("invoice", "invoice_ts")
    in_export = by_invoice.groupBy(*columns, export).agg(F.count(F.lit(1)).alias("_copies"))
    most = in_export.groupBy(*columns).agg(F.max("_copies").cast("int").alias("_copies"))
    return most.withColumn("_copies", F.explode(F.array_repeat(F.lit(1), F.col("_copies")))).drop("_copies")
