"""Refresh stored features for the series that changed.

Whole-series features (lags, rolling and expanding statistics, the
hold-out flag) change when any day of a series changes, so a refresh
recomputes each changed product over its whole current series.  The
feature store is partitioned by a hash bucket of the product; a refresh
recomputes every product of the touched buckets and overwrites only those
bucket folders, leaving the rest of the store untouched.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockcast.operators.features import FEATURE_TABLE_COLUMNS, build_features

BUCKETS = 64


def product_bucket(col="product", buckets: int = BUCKETS):
    return F.pmod(F.xxhash64(F.col(col)), F.lit(buckets)).cast("int")


def refresh_changed_series(spark: SparkSession, panel: DataFrame, changed: DataFrame,
                           store: str, buckets: int = BUCKETS) -> DataFrame:
    """Recompute and store the feature rows of the changed products; return them.

    ``changed`` has a ``product`` column (for example the change log);
    unknown names are ignored.  The returned rows equal ``build_features``
    of the whole panel restricted to the changed products.
    """
    names = changed.select("product").distinct()
    touched = names.select(product_bucket(buckets=buckets).alias("bucket")).distinct()
    tagged = panel.withColumn("bucket", product_bucket(buckets=buckets))
    scope = tagged.join(F.broadcast(touched), "bucket", "left_semi").drop("bucket")
    feats = build_features(scope).withColumn("bucket", product_bucket(buckets=buckets))
    # The rows are already spread over tasks by product (the feature windows);
    # sorting each task's rows by bucket lets it write one bucket at a time
    # instead of funnelling a whole bucket through a single task.
    (feats.sortWithinPartitions("bucket").write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("bucket").parquet(store))
    stored = spark.read.parquet(store)
    return (stored.join(names, "product", "left_semi").select(*FEATURE_TABLE_COLUMNS))
