"""Analytics over per-product feature importance of the tree models.

Repeated (product, model, feature) rows are copies and count once.  Every
result groups by (product, model), which holds one row per feature.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockcast.functions.numeric import round_half_even

GROUP = ("product", "model")

# Calendar column names that make up the Temporal family.
TEMPORAL_FEATURES = ("day_of_week", "month", "is_weekend", "year", "quarter", "day_of_month",
                     "week_of_year", "is_month_start", "is_month_end", "is_holiday")
BUSINESS_FEATURES = ("price", "promotion")


def dedupe_importance(importance: DataFrame) -> DataFrame:
    return (importance.groupBy("product", "model", "feature")
            .agg(F.max("importance").alias("importance")))


def importance_ranking(importance: DataFrame) -> DataFrame:
    """Rank (importance descending, feature ascending) and percent of the group total."""
    imp = dedupe_importance(importance)
    g = Window.partitionBy(*GROUP)
    w = g.orderBy(F.col("importance").desc(), F.col("feature").asc())
    total = F.sum("importance").over(g)
    pct = F.when(total == 0, F.lit(0.0)).otherwise(
        round_half_even(100 * F.col("importance") / total, 2))
    return imp.select("product", "model", "feature", "importance",
                      F.row_number().over(w).cast("int").alias("rank"), pct.alias("pct_of_total"))


def _share(top, total):
    return F.when(total > 0, round_half_even(100 * top / total, 2)).otherwise(F.lit(0.0))


def importance_concentration(ranking: DataFrame) -> DataFrame:
    """Feature count, top feature and top-3 / top-10 shares per product model."""
    agg = ranking.groupBy(*GROUP).agg(
        F.count(F.lit(1)).cast("long").alias("n_features"),
        F.max_by("feature", F.when(F.col("rank") == 1, F.lit(1))).alias("top_feature"),
        F.sum("importance").alias("total"),
        F.sum(F.when(F.col("rank") <= 3, F.col("importance"))).alias("top3"),
        F.sum(F.when(F.col("rank") <= 10, F.col("importance"))).alias("top10"))
    top10 = _share(F.coalesce("top10", F.lit(0.0)), F.col("total"))
    return agg.select(
        "product", "model", "n_features", "top_feature",
        _share(F.coalesce("top3", F.lit(0.0)), F.col("total")).alias("top3_share"),
        top10.alias("top10_share"),
        F.when(F.col("total") > 0, 100 - top10).otherwise(F.lit(0.0)).alias("remainder_share"))


def feature_family(feature_col="feature"):
    """Family of a feature name; the first matching rule wins, case-sensitive."""
    f = F.col(feature_col)
    return (F.when(f.contains("lag"), "Lag Features")
            .when(f.contains("rolling") | f.contains("expanding"), "Rolling Stats")
            .when(f.isin(*TEMPORAL_FEATURES), "Temporal")
            .when(f.isin(*BUSINESS_FEATURES), "Business")
            .otherwise("Other"))


def importance_by_family(importance: DataFrame) -> DataFrame:
    """Total importance and feature count per feature family."""
    imp = dedupe_importance(importance)
    return (imp.groupBy("product", "model", feature_family().alias("family"))
            .agg(F.sum("importance").alias("importance"),
                 F.count(F.lit(1)).cast("long").alias("n_features")))


def top_features(ranking: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most important features per product model, relative to the largest."""
    g = Window.partitionBy(*GROUP)
    top = F.max("importance").over(g)
    pct = F.when(top == 0, F.lit(0.0)).otherwise(
        round_half_even(100 * F.col("importance") / top, 2))
    return (ranking.select("product", "model", "feature", "rank", "importance",
                           pct.alias("pct_of_max"))
            .filter(F.col("rank") <= k))


def top_feature_per_product(ranking: DataFrame) -> DataFrame:
    """The rank-1 feature of each product model."""
    return ranking.filter(F.col("rank") == 1).select("product", "model", "feature", "importance")


def importance_matrix(importance: DataFrame, model: str = "gbt") -> DataFrame:
    """Long feature-by-product matrix, each product scaled by its own maximum.

    Empty when fewer than two products have rows for ``model``.
    """
    imp = dedupe_importance(importance.filter(F.col("model") == model))
    n_products = imp.agg(F.countDistinct("product")).scalar()
    top = F.max("importance").over(Window.partitionBy("product"))
    rel = F.when(top != 0, F.col("importance") / top)
    return (imp.select("feature", "product", rel.alias("relative"))
            .filter(n_products >= 2))
