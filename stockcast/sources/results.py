"""Result datasets: written with the product as a column, read back by kind.

Products are dealt to a fixed number of folders by a hash of their name, so
that any number of them can be stored, and reading a few opens only their
folders.  A kind
that was never written reads as an empty table with its declared schema.
"""

import os
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stockcast import schemas
from stockcast.sources.storage import path_exists

PRODUCT_BUCKETS = 64
BUCKET = "product_bucket"

RESULT_SCHEMAS = {
    "predictions": schemas.FORECASTS,
    "comparison": T.StructType([
        T.StructField("product", T.StringType()), T.StructField("model", T.StringType()),
        T.StructField("rank", T.IntegerType()), T.StructField("mae", T.DoubleType()),
        T.StructField("rmse", T.DoubleType()), T.StructField("mape", T.DoubleType()),
        T.StructField("r2", T.DoubleType())]),
    "importance": T.StructType([
        T.StructField("product", T.StringType()), T.StructField("model", T.StringType()),
        T.StructField("feature", T.StringType()), T.StructField("importance", T.DoubleType()),
        T.StructField("rank", T.IntegerType()), T.StructField("pct_of_total", T.DoubleType())]),
    "inventory": T.StructType([
        T.StructField("product", T.StringType()), T.StructField("model", T.StringType()),
        T.StructField("avg_daily_demand", T.DoubleType()), T.StructField("demand_std", T.DoubleType()),
        T.StructField("annual_demand", T.LongType()), T.StructField("eoq", T.LongType()),
        T.StructField("safety_stock", T.LongType()), T.StructField("reorder_point", T.LongType()),
        T.StructField("orders_per_year", T.LongType()), T.StructField("days_of_supply", T.LongType()),
        T.StructField("annual_ordering_cost", T.DoubleType()),
        T.StructField("annual_holding_cost", T.DoubleType()),
        T.StructField("total_annual_cost", T.DoubleType()),
        T.StructField("lead_time_days", T.IntegerType()), T.StructField("service_level", T.DoubleType())]),
}


def _bucket(product: Column) -> Column:
    return F.pmod(F.xxhash64(product), F.lit(PRODUCT_BUCKETS)).cast("int")


def write_result(df: DataFrame, root: str, kind: str) -> str:
    """Write one result kind below ``root``, replacing earlier output.

    Small buckets share a task, and large ones are split over several.
    """
    path = os.path.join(root, kind)
    if "product" in df.columns:
        (df.withColumn(BUCKET, _bucket(F.col("product"))).hint("rebalance", BUCKET)
         .sortWithinPartitions(BUCKET, "product").write.mode("overwrite").partitionBy(BUCKET).parquet(path))
    else:
        df.write.mode("overwrite").parquet(path)
    return path


def scan_results(spark: SparkSession, root: str, kind: str, products: Iterable[str] | None = None) -> DataFrame:
    """Stored rows of ``kind`` for the listed products (all when none are listed)."""
    schema = RESULT_SCHEMAS.get(kind)
    path = os.path.join(root, kind)
    if not path_exists(spark, path):
        if schema is None:
            raise ValueError(f"unknown result kind {kind!r}")
        return spark.createDataFrame([], schema)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(T.StructType([*schema.fields, T.StructField(BUCKET, T.IntegerType())]))
    df = reader.parquet(path)
    if products is not None:
        names = [F.lit(p) for p in products]
        df = df.where(F.col(BUCKET).isin([_bucket(p) for p in names]) & F.col("product").isin(names))
    return df.drop(BUCKET)
