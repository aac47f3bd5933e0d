"""Declared schemas of the tables the jobs read and write."""

from pyspark.sql import types as T

RETAIL_LINES = T.StructType([
    T.StructField("invoice", T.StringType()),
    T.StructField("stock_code", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("quantity", T.LongType()),
    T.StructField("invoice_ts", T.TimestampNTZType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("customer_id", T.LongType()),
    T.StructField("country", T.StringType()),
    T.StructField("sheet", T.StringType()),
])

CATEGORY_RULES = T.StructType([
    T.StructField("priority", T.IntegerType()),
    T.StructField("category", T.StringType()),
    T.StructField("keyword", T.StringType()),
])

WAREHOUSES = T.StructType([
    T.StructField("warehouse", T.StringType()),
    T.StructField("capacity", T.DoubleType()),
    T.StructField("distance_km", T.DoubleType()),
])

DAILY_FEED = T.StructType([
    T.StructField("product", T.StringType()),
    T.StructField("date", T.DateType()),
    T.StructField("demand", T.LongType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("promotion", T.IntegerType()),
    T.StructField("day_of_week", T.IntegerType()),
    T.StructField("month", T.IntegerType()),
    T.StructField("is_weekend", T.IntegerType()),
    T.StructField("loaded_at", T.TimestampNTZType()),
])

# Invoice lines as the shops' tills deliver them.
LINE_FEED = T.StructType([
    *[f for f in RETAIL_LINES if f.name not in ("customer_id", "country", "sheet")],
    T.StructField("arrived_at", T.TimestampNTZType()),
])

FORECASTS = T.StructType([
    T.StructField("product", T.StringType()),
    T.StructField("model", T.StringType()),
    T.StructField("date", T.DateType()),
    T.StructField("actual", T.DoubleType()),
    T.StructField("prediction", T.DoubleType()),
    T.StructField("lower", T.DoubleType()),
    T.StructField("upper", T.DoubleType()),
])

FEATURE_IMPORTANCE = T.StructType([
    T.StructField("product", T.StringType()),
    T.StructField("model", T.StringType()),
    T.StructField("feature", T.StringType()),
    T.StructField("importance", T.DoubleType()),
])

BLEND_WEIGHTS = T.StructType([
    T.StructField("product", T.StringType()),
    T.StructField("alpha", T.DoubleType()),
    T.StructField("trained_through", T.DateType()),
    T.StructField("saved_at", T.TimestampNTZType()),
])

# Fitted forecasting models, one row per series and model kind.
MODELS = T.StructType([
    T.StructField("product", T.StringType()),
    T.StructField("model", T.StringType()),
    T.StructField("trained_through", T.DateType()),
    T.StructField("params", T.MapType(T.StringType(), T.StringType())),
    T.StructField("state", T.ArrayType(T.DoubleType())),
    T.StructField("status", T.StringType()),
    T.StructField("error", T.StringType()),
])

TABLES = {
    "retail_lines": RETAIL_LINES,
    "category_rules": CATEGORY_RULES,
    "warehouses": WAREHOUSES,
    "daily_demand": DAILY_FEED,
    "line_feed": LINE_FEED,
    "forecasts": FORECASTS,
    "feature_importance": FEATURE_IMPORTANCE,
    "blend_weights": BLEND_WEIGHTS,
}
