"""Forecasts of sparse demand: how often something sells, times how much then.

Both are smoothed over the train days, the chance of a sale every day and its
size on days with one, so the forecast fades when an item stops selling.
The recursion runs inside Spark as a fold over a series' days.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockcast import settings

MODEL = "intermittent"


def intermittent_forecast(train: DataFrame, dates: DataFrame, size_weight: float = settings.SIZE_WEIGHT,
                          chance_weight: float = settings.CHANCE_WEIGHT) -> DataFrame:
    """The smoothed daily demand at the end of ``train`` for all ``dates`` of the same product.

    ``train`` has one row per product and day (``product``, ``date``, ``demand``);
    null and negative demand counts as none.  Products without train rows are left out.
    """
    demand = F.greatest(F.coalesce("demand", F.lit(0)), F.lit(0)).cast("double")
    series = train.groupBy("product").agg(
        F.array_sort(F.collect_list(F.struct("date", demand.alias("demand")))).alias("days"),
        F.avg((demand > 0).cast("double")).alias("chance"), F.avg(F.when(demand > 0, demand)).alias("size"))
    start = F.struct("chance", F.coalesce("size", F.lit(0.0)).alias("size"))

    def next_day(state, day):
        sold = day["demand"] > 0
        return F.struct(
            (state["chance"] + chance_weight * (sold.cast("double") - state["chance"])).alias("chance"),
            F.when(sold, state["size"] + size_weight * (day["demand"] - state["size"])).otherwise(state["size"]).alias("size"))

    level = series.select("product", F.aggregate("days", start, next_day, lambda s: s["chance"] * s["size"]).alias("prediction"))
    return dates.select("product", "date").join(level, "product")
