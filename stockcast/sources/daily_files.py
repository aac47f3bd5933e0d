"""Store and read a daily demand panel as CSV (with a header) or Parquet."""

from pyspark.sql import DataFrame, SparkSession

from stockcast import schemas

CSV_OPTIONS = {"header": "true", "dateFormat": "yyyy-MM-dd",
               "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS", "nullValue": ""}


def write_daily(panel: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Write a panel, replacing earlier output."""
    writer = panel.write.mode("overwrite")
    if fmt == "csv":
        writer.options(**CSV_OPTIONS).csv(path)
    elif fmt == "parquet":
        writer.parquet(path)
    else:
        raise ValueError("fmt must be 'csv' or 'parquet'")


def scan_daily(spark: SparkSession, path: str, fmt: str = "parquet",
               schema=schemas.DAILY_FEED) -> DataFrame:
    """Read a stored panel with the declared schema; dates are parsed, not inferred."""
    if fmt == "csv":
        return spark.read.schema(schema).options(**CSV_OPTIONS).option("mode", "FAILFAST").csv(path)
    if fmt == "parquet":
        return spark.read.schema(schema).parquet(path)
    raise ValueError("fmt must be 'csv' or 'parquet'")
