"""Streaming jobs that keep the panel and its summaries current.

Every job reads its source with ``readStream`` and a declared schema and
keeps its progress in a checkpoint folder, so a stopped job resumes where
it left off.  Sinks are exactly-once:

* the append job uses Spark's file sink, whose commit log lists exactly
  the files of committed batches;
* the upsert job merges each micro-batch into a stored table, and merging it
  again changes nothing;
* other ``foreachBatch`` jobs write each micro-batch to a folder named by its
  batch id and overwrite it, so a batch replayed after a restart replaces
  its own earlier attempt instead of adding a second copy.

Every function starts its job and returns a ``StreamJob``, through which the
caller watches and stops it and reads its result.  Jobs process what has
arrived and end; with an ``interval`` they go on until they are stopped.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stockcast import schemas, settings
from stockcast.functions.calendar import basic_calendar
from stockcast.functions.numeric import nan_to_null
from stockcast.operators import cleaning, retail
from stockcast.operators.categorize import categorize_descriptions
from stockcast.operators.feed import latest_nonnull, merge_daily_feed
from stockcast.sources.bucketed import BucketedTable
from stockcast.sources.storage import list_dirs, materialize, path_exists
from stockcast.streaming.jobs import StreamJob, start


def stream_path(path: str) -> str:
    """A file-stream path for ``path``: a folder as is, a single file as a glob.

    The file source watches folders; a one-file glob lets an existing
    export be replayed as a stream.
    """
    if os.path.isfile(path):
        return path[:-1] + "[" + path[-1] + "]"
    return path


def read_stream(spark: SparkSession, path: str, schema, max_files_per_trigger: int = None):
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(stream_path(path))


def _committed_batches(spark: SparkSession, root: str) -> list:
    out = []
    for name in list_dirs(spark, root):
        if name.startswith("batch_id=") and path_exists(spark, f"{root}/{name}/_SUCCESS"):
            out.append(f"{root}/{name}")
    return out


def _batch_id(path: str) -> int:
    return int(path.rstrip("/").rsplit("batch_id=", 1)[1])


def _latest_snapshot(spark: SparkSession, root: str):
    """(batch id, folder) of the newest committed snapshot of ``root``, if any."""
    snaps = root.rstrip("/") + "_snapshots"
    found = [int(n.split("=", 1)[1]) for n in list_dirs(spark, snaps)
             if n.startswith("through=") and path_exists(spark, f"{snaps}/{n}/_SUCCESS")]
    if not found:
        return None, None
    n = max(found)
    return n, f"{snaps}/through={n}"


def _read_batches(spark: SparkSession, root: str, schema) -> DataFrame:
    """Rows of the latest snapshot (tagged with its batch id) and of every later batch."""
    with_id = T.StructType(list(schema.fields) + [T.StructField("batch_id", T.LongType())])
    through, snap = _latest_snapshot(spark, root)
    dirs = [d for d in _committed_batches(spark, root)
            if through is None or _batch_id(d) > through]
    frames = []
    if snap is not None:
        frames.append(spark.read.schema(with_id).parquet(snap))
    if dirs:
        frames.append(spark.read.option("basePath", root).parquet(*dirs)
                      .select(*with_id.fieldNames()))
    if not frames:
        return spark.createDataFrame([], with_id)
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def compact(spark: SparkSession, root: str, reader) -> int:
    """Fold the stored micro-batches of ``root`` into a snapshot; returns its batch id.

    ``reader`` returns the job's rows in its stored layout (``baseline_state`` or
    ``category_state``); its result is stored once, tagged with the newest batch id it covers, and
    later reads start from it and add only newer batches.  Nothing is
    deleted, and a read gives the same rows before and after compaction.
    """
    dirs = _committed_batches(spark, root)
    if not dirs:
        return -1
    newest = max(_batch_id(d) for d in dirs)
    current = reader(spark, root).withColumn("batch_id", F.lit(newest).cast("long"))
    current.write.mode("overwrite").parquet(root.rstrip("/") + f"_snapshots/through={newest}")
    return newest


def _batch_writer(root: str, transform):
    def write(batch: DataFrame, batch_id: int):
        transform(batch).write.mode("overwrite").parquet(f"{root}/batch_id={batch_id}")
    return write


def feed_rows(stream: DataFrame) -> DataFrame:
    """Feed rows with NaN prices as null and calendar columns from the date."""
    cal = basic_calendar("date")
    return stream.select(
        "product", "date", "demand", nan_to_null("price").alias("price"), "promotion",
        cal["day_of_week"].alias("day_of_week"), cal["month"].alias("month"),
        cal["is_weekend"].alias("is_weekend"), "loaded_at")


# -- append ----------------------------------------------------------------

def stream_append_daily(spark: SparkSession, source: str, sink: str, checkpoint: str,
                        interval: str = None, max_files_per_trigger: int = None) -> StreamJob:
    """Append arriving feed rows, with calendar columns, to the panel at ``sink``."""
    rows = feed_rows(read_stream(spark, source, schemas.DAILY_FEED, max_files_per_trigger))
    writer = (rows.writeStream.format("parquet").option("checkpointLocation", checkpoint)
              .option("path", sink).outputMode("append"))

    def read() -> DataFrame:
        # The sink lists its files in a log, which is there once a batch has ended.
        if not path_exists(spark, f"{sink}/_spark_metadata"):
            return spark.createDataFrame([], schemas.DAILY_FEED)
        return spark.read.schema(schemas.DAILY_FEED).parquet(sink)

    return start(writer, read, interval)


# -- upsert ----------------------------------------------------------------

def stream_upsert_daily(spark: SparkSession, source: str, root: str, checkpoint: str,
                        interval: str = None, max_files_per_trigger: int = None) -> StreamJob:
    """Keep the current panel up to date from the feed stream, latest upload winning.

    Each micro-batch is merged into the panel stored at ``root``, of which it
    rewrites only the buckets of products that it has rows for.  The merge is
    associative and idempotent, so the result does not depend on batch
    boundaries, row order or replays.
    """
    rows = read_stream(spark, source, schemas.DAILY_FEED, max_files_per_trigger)

    def merge(batch: DataFrame, batch_id: int) -> None:
        BucketedTable(batch.sparkSession, root, schemas.DAILY_FEED).merge(batch, merge_daily_feed)

    writer = rows.writeStream.option("checkpointLocation", checkpoint).foreachBatch(merge)
    return start(writer, BucketedTable(spark, root, schemas.DAILY_FEED).read, interval)


# -- running baselines ------------------------------------------------------

BASELINE_STATE = "product string, demand_sum bigint, demand_n bigint, price_sum double, " \
                 "price_n bigint, last_date date, n_rows bigint"


def stream_baselines(spark: SparkSession, source: str, root: str, checkpoint: str,
                     interval: str = None, max_files_per_trigger: int = None) -> StreamJob:
    """Running mean demand, mean price, latest date and row count per product.

    A stateful aggregation in update mode: Spark keeps the running sums in
    its checkpointed state store and emits the changed products each batch.
    """
    rows = read_stream(spark, source, schemas.DAILY_FEED, max_files_per_trigger)
    price = nan_to_null("price")
    state = rows.groupBy("product").agg(
        F.sum("demand").alias("demand_sum"), F.count("demand").alias("demand_n"),
        F.sum(price).alias("price_sum"), F.count(price).alias("price_n"),
        F.max("date").alias("last_date"), F.count(F.lit(1)).alias("n_rows"))
    writer = (state.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
              .foreachBatch(_batch_writer(root, lambda b: b)))
    return start(writer, lambda: read_baselines(spark, root), interval)


def baseline_state(spark: SparkSession, root: str) -> DataFrame:
    """The newest running sums per product, in the stored state layout."""
    schema = T._parse_datatype_string(BASELINE_STATE)
    updates = _read_batches(spark, root, schema)
    cols = [c for c in schema.fieldNames() if c != "product"]
    latest = updates.groupBy("product").agg(F.max_by(F.struct(*cols), "batch_id").alias("s"))
    return latest.select("product", *[F.col(f"s.{c}").alias(c) for c in cols])


def read_baselines(spark: SparkSession, root: str) -> DataFrame:
    """Mean demand, mean price, latest date and row count per product."""
    st = baseline_state(spark, root)
    return st.select(
        "product",
        F.when(F.col("demand_n") > 0, F.col("demand_sum") / F.col("demand_n")).alias("avg_demand"),
        F.when(F.col("price_n") > 0, F.col("price_sum") / F.col("price_n")).alias("avg_price"),
        "last_date", F.col("n_rows").cast("long").alias("n_rows"))


# -- change log ------------------------------------------------------------

def _changes(batch: DataFrame) -> DataFrame:
    return batch.groupBy("product").agg(
        F.count(F.lit(1)).cast("long").alias("rows"),
        F.max("date").alias("last_date"),
        F.max("loaded_at").alias("last_loaded_at"))


def stream_change_log(spark: SparkSession, source: str, root: str, checkpoint: str,
                      interval: str = None, max_files_per_trigger: int = None) -> StreamJob:
    """Per micro-batch: which products got rows, how many, their latest date and upload."""
    rows = read_stream(spark, source, schemas.DAILY_FEED, max_files_per_trigger)
    writer = (rows.writeStream.option("checkpointLocation", checkpoint)
              .foreachBatch(_batch_writer(root, _changes)))
    return start(writer, lambda: read_change_log(spark, root), interval)


def read_change_log(spark: SparkSession, root: str) -> DataFrame:
    schema = "product string, rows bigint, last_date date, last_loaded_at timestamp_ntz"
    log = _read_batches(spark, root, T._parse_datatype_string(schema))
    return log.select(F.col("batch_id").cast("long"), "product", "rows", "last_date",
                      "last_loaded_at")


# -- event-time category demand ---------------------------------------------

CATEGORY_SUMS = "product string, date date, demand bigint, price_sum decimal(38,6), n_lines bigint"


def stream_category_daily_demand(spark: SparkSession, source: str, rules: DataFrame, root: str,
                                 checkpoint: str, interval: str = None,
                                 max_files_per_trigger: int = None) -> StreamJob:
    """Daily demand per category from invoice lines read as a stream.

    Each micro-batch is cleaned, categorized and summed like a batch of its own,
    and its sums are stored under its id; a day's result is the total over all
    batches.  A line thus updates its own day however late it comes.
    """
    lines = read_stream(spark, source, schemas.RETAIL_LINES, max_files_per_trigger)
    writer = (lines.writeStream.option("checkpointLocation", checkpoint)
              .foreachBatch(_batch_writer(root, lambda batch: retail.categorized_sums(batch, rules))))
    return start(writer, lambda: read_category_daily(spark, root), interval)


def category_state(spark: SparkSession, root: str) -> DataFrame:
    """The sums per (category, day) over all batches, in the stored layout."""
    sums = _read_batches(spark, root, T._parse_datatype_string(CATEGORY_SUMS)).groupBy("product", "date").agg(
        *(F.sum(c).alias(c) for c in ("demand", "price_sum", "n_lines")))
    return sums.withColumn("price_sum", F.col("price_sum").cast("decimal(38,6)"))


def read_category_daily(spark: SparkSession, root: str) -> DataFrame:
    """Demand, unrounded mean line price and line count per category and day."""
    return retail.with_mean_price(category_state(spark, root))


# -- category demand with state that expires ---------------------------------

TEXT_SUMS = "product string, description string, date date, demand bigint, price_sum decimal(38,6), n_lines bigint"


def _as_utc(column: str) -> Column:
    """The instant at which a clock in UTC shows a local wall time, so that days begin at local midnight."""
    return F.timestamp_micros(F.timestamp_diff("MICROSECOND", F.lit("1970-01-01").cast("timestamp_ntz"), F.col(column)))


def stream_category_daily_demand_watermarked(spark: SparkSession, source: str, rules: DataFrame, root: str,
                                             checkpoint: str, delay_days: int = settings.TILL_DELAY_DAYS,
                                             interval: str = None, max_files_per_trigger: int = None) -> StreamJob:
    """Daily demand per category from the tills' lines, with state only for days that can still change.

    Lines are read in order of arrival.  One is taken if its invoice is not
    later than its arrival and at most ``delay_days`` earlier; a taken line is
    thus never behind the watermark, which follows the newest invoice by the
    same delay.  The state holds sums per description and day, and those of a
    day go when the watermark has passed it.  The categories are looked up for
    the descriptions that a batch has changed.
    """
    lines = read_stream(spark, source, schemas.LINE_FEED, max_files_per_trigger)
    delay = F.make_dt_interval(F.lit(delay_days))
    taken = (F.col("invoice_ts") <= F.col("arrived_at")) & (F.col("invoice_ts") >= F.col("arrived_at") - delay)
    day = F.window("invoice_at", "1 day")
    sums = (cleaning.clean_lines(lines.filter(taken)).withColumn("invoice_at", _as_utc("invoice_ts"))
            .withWatermark("invoice_at", f"{delay_days} days")
            .groupBy(day, "description").agg(*retail.line_sums()))

    def categorized(batch: DataFrame) -> DataFrame:
        date = F.date_from_unix_date(F.floor(F.unix_seconds("window.start") / 86_400).cast("int"))
        categories = categorize_descriptions(batch.select("description"), rules)
        return batch.join(categories, "description").select(
            F.col("category").alias("product"), "description", date.alias("date"), "demand",
            F.col("price_sum").cast("decimal(38,6)").alias("price_sum"), "n_lines")

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            _batch_writer(root, categorized)(batch, batch_id)
        finally:
            batch.unpersist()

    writer = sums.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(write)
    return start(writer, lambda: read_watermarked_daily(spark, root), interval)


def watermarked_state(spark: SparkSession, root: str) -> DataFrame:
    """The newest sums per (description, day), in the stored layout."""
    values = ("product", "demand", "price_sum", "n_lines")
    latest = _read_batches(spark, root, T._parse_datatype_string(TEXT_SUMS)).groupBy("description", "date").agg(
        F.max_by(F.struct(*values), "batch_id").alias("s"))
    return latest.select("s.product", "description", "date", "s.demand", "s.price_sum", "s.n_lines")


def read_watermarked_daily(spark: SparkSession, root: str) -> DataFrame:
    """Demand, unrounded mean line price and line count per category and day."""
    return retail.with_mean_price(watermarked_state(spark, root).groupBy("product", "date").agg(
        *(F.sum(c).alias(c) for c in ("demand", "price_sum", "n_lines"))))


# -- running accuracy ---------------------------------------------------------

SCORES = "product string, model string, n bigint, mae double, rmse double, bias double, last_date date"


def live_forecast_accuracy(spark: SparkSession, source: str, forecasts: DataFrame, root: str, checkpoint: str,
                           interval: str = None, max_files_per_trigger: int = None) -> StreamJob:
    """Score stored forecasts while the demand they foretold arrives in the feed.

    ``forecasts`` holds clean predictions, one row per product, model and date.
    The state keeps each product's uploads for the dates of its forecasts.
    When one arrives, the product's demand is merged anew from them and its
    models are scored again, so a correction takes the place of the value before
    it, and the order of rows and the split into batches don't matter.
    """
    forecasts = materialize(forecasts.select("product", "model", "date", "prediction"))
    feed = read_stream(spark, source, schemas.DAILY_FEED, max_files_per_trigger)
    upload = F.struct("date", "loaded_at", "demand")
    uploads = (feed.join(forecasts.select("product", "date").distinct(), ["product", "date"], "left_semi")
               .groupBy("product").agg(F.collect_set(upload).alias("uploads")))

    def scored(batch: DataFrame) -> DataFrame:
        demand = (batch.select("product", F.inline("uploads")).groupBy("product", "date")
                  .agg(latest_nonnull("demand").alias("demand")))
        # Every forecast of a changed product takes part, so a model that has lost its last demand is scored with n = 0.
        pairs = demand.join(forecasts, ["product", "date"])
        error = F.col("demand") - F.col("prediction")
        return pairs.groupBy("product", "model").agg(
            F.count("demand").alias("n"), F.avg(F.abs(error)).alias("mae"), F.sqrt(F.avg(error * error)).alias("rmse"),
            F.avg(error).alias("bias"), F.max(F.when(F.col("demand").isNotNull(), F.col("date"))).alias("last_date"))

    writer = (uploads.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
              .foreachBatch(_batch_writer(root, scored)))
    return start(writer, lambda: read_accuracy(spark, root), interval)


def read_accuracy(spark: SparkSession, root: str) -> DataFrame:
    """The newest scores per product and model, of those with any demand to score."""
    values = ("n", "mae", "rmse", "bias", "last_date")
    latest = _read_batches(spark, root, T._parse_datatype_string(SCORES)).groupBy("product", "model").agg(
        F.max_by(F.struct(*values), "batch_id").alias("s"))
    return latest.select("product", "model", "s.*").filter("n > 0")
