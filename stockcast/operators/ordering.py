"""Running sums and positions over a global order, without a one-task window.

A window with ``orderBy`` but no ``partitionBy`` sorts every row in one
task.  Instead the rows are range-partitioned on the sort key, each range
takes its own running sum, and each range adds the totals of the ranges
before it.  Those totals are one row per range, so the broadcast that
carries them back is bounded by the partition count, not by the data.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockcast.sources.storage import materialize


def _partitions(df: DataFrame, parts) -> int:
    if parts:
        return int(parts)
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def global_running(df: DataFrame, order: list, value, parts: int = None,
                   running_name: str = "_running", position_name: str = "_position",
                   total_name: str = None, count_name: str = None) -> DataFrame:
    """Add the inclusive running sum of ``value`` and the 1-based position in ``order``.

    ``order`` is a list of sort Columns whose combination is unique per row
    (add a key column to break ties), so the result does not depend on the
    partitioning.  ``total_name`` and ``count_name`` optionally add the grand
    total of ``value`` and the row count, taken from the per-range table.
    """
    value = F.col(value) if isinstance(value, str) else value
    n = _partitions(df, parts)
    # Range bounds are sampled anew each time a plan runs, so the ranges are stored
    # before their totals and their rows are read from them.
    ranged = materialize(df.withColumn("_value", value).repartitionByRange(n, *order)
                         .withColumn("_part", F.spark_partition_id()))
    totals = ranged.groupBy("_part").agg(F.sum("_value").alias("_psum"),
                                         F.count(F.lit(1)).alias("_pcnt"))
    # One row per range: the ordered window over it is bounded by the partition count.
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    offsets = totals.select(
        "_part",
        F.coalesce(F.sum("_psum").over(before), F.lit(0)).alias("_sum_before"),
        F.coalesce(F.sum("_pcnt").over(before), F.lit(0)).alias("_cnt_before"),
        F.sum("_psum").over(everything).alias("_grand_total"),
        F.sum("_pcnt").over(everything).alias("_grand_count"))
    w = Window.partitionBy("_part").orderBy(*order)
    local = ranged.withColumns({
        "_lsum": F.sum("_value").over(w.rowsBetween(Window.unboundedPreceding, 0)),
        "_lpos": F.row_number().over(w),
    })
    out = local.join(F.broadcast(offsets), "_part")
    extra = {}
    if total_name:
        extra[total_name] = F.col("_grand_total")
    if count_name:
        extra[count_name] = F.col("_grand_count").cast("long")
    return out.withColumns({
        running_name: F.col("_sum_before") + F.col("_lsum"),
        position_name: (F.col("_cnt_before") + F.col("_lpos")).cast("long"),
        **extra,
    }).drop("_part", "_value", "_lsum", "_lpos", "_sum_before", "_cnt_before",
            "_grand_total", "_grand_count")


def average_percent_ranks(df: DataFrame, columns: dict, key: str, parts: int = None) -> DataFrame:
    """Ascending percentile rank of several columns, ties at their average rank.

    ``columns`` maps a value column to the name of its rank column.  A value
    seen ``E`` times after ``L`` smaller rows has average rank
    ``L + (E + 1) / 2``; the rank is that over the row count.  All columns
    are ranked in one global order over (column index, value) of the
    distinct values and their counts; each column's ranks then restart
    after the row counts of the columns before it.
    """
    names = list(columns)
    stacked = df.select(key, F.explode(F.array(*[
        F.struct(F.lit(i).alias("_idx"), F.col(c).cast("double").alias("_v"))
        for i, c in enumerate(names)])).alias("_s")).select(key, "_s._idx", "_s._v")
    counts = stacked.groupBy("_idx", "_v").agg(F.count(F.lit(1)).alias("_cnt"))
    ranked = global_running(counts, [F.col("_idx").asc(), F.col("_v").asc_nulls_first()],
                            "_cnt", parts, running_name="_through", total_name="_all")
    # Every column contributes one count per row, so the row count is the
    # grand total over the number of columns.
    n = F.col("_all") / len(names)
    avg_rank = (F.col("_through") - F.col("_cnt") - F.col("_idx") * n) + (F.col("_cnt") + 1) / 2.0
    lookup = ranked.select(F.col("_idx").alias("_lidx"), F.col("_v").alias("_lv"),
                           (avg_rank / n).alias("_pct"))
    joined = stacked.join(lookup, (F.col("_idx") == F.col("_lidx"))
                          & F.col("_v").eqNullSafe(F.col("_lv")))
    wide = joined.groupBy(key).agg(*[
        F.max(F.when(F.col("_idx") == i, F.col("_pct"))).alias(columns[c])
        for i, c in enumerate(names)])
    return df.join(wide, key)
