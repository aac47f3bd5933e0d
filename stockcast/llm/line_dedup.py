"""Removal of repeated runs of lines, in DataFrame operations only.

The lines of all texts are sorted as a suffix array, by prefix doubling: lines
get a rank, then runs of 2, 4, 8 ... lines get one from the ranks of their
halves.  Runs that occur once leave the sort.  Equal runs are an interval of
that array with a common prefix, and all but the first of an interval are later
copies.

A run counts from a least number of characters on, so intervals are formed where
the common prefix reaches that number, and the sort needs no runs beyond it.  A
longer repeated run is made up of shortest runs of that size, from each of its
lines on or up to it, which repeat too.  Their later copies, put together, are
thus the later copies of the longest runs.
"""

from pyspark.sql import Column, DataFrame, Window, functions as F

from stockcast.operators.ordering import global_running
from stockcast.sources.storage import store_columns

MIN_CHARS = 100
MAX_FREQUENT = 1000
_BLANKS = " \t\x0b\f\r"


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def _filled_lines(docs: DataFrame) -> DataFrame:
    """Every line with a word, its place among those of its text and the characters of those before it.

    It takes the blank lines after it.  Repeated rows of a document give one set of lines.
    """
    lines = _lines(F.col("text"))
    named = F.transform(lines, lambda line, i: F.struct(
        i.alias("line"), F.xxhash64(line).alias("name"), F.hash(line).alias("name_check"),
        F.length(line).cast("long").alias("chars"), (F.length(F.btrim(line, F.lit(_BLANKS))) > 0).alias("filled")))
    filled = docs.where("doc_id is not null").select(
        "doc_id", F.size(lines).alias("n_lines"), F.filter(named, lambda x: x["filled"]).alias("filled"))
    with_next = F.arrays_zip("filled", F.slice("filled", F.lit(2), F.size("filled")).alias("next"))
    rows = (filled.select("doc_id", "n_lines", F.posexplode(with_next).alias("place", "at"))
            .select("doc_id", "place", "at.filled.name", "at.filled.name_check", "at.filled.chars",
                    F.col("at.filled.line").alias("from_line"),
                    F.coalesce(F.col("at.next.line"), "n_lines").alias("to_line")))
    before = Window.partitionBy("doc_id").orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    return (rows.repartition("doc_id").distinct().withColumn("end", F.sum("chars").over(before))
            .withColumn("start", F.col("end") - F.col("chars")))


def _tied(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Rows that share their keys with others, with their ``rank`` by the keys and the ``first`` of their group.

    Groups are counted before they are sorted.  At most ``MAX_FREQUENT`` groups
    hold a thousandth of the rows each; these reach their rows by broadcast, so
    that no task gets all rows of a frequent group.
    """
    groups = rows.groupBy(*keys).agg(F.count("*").alias("n"), F.min(F.struct("doc_id", "place")).alias("first"))
    ranked = global_running(groups.where("n > 1"), [F.col(k) for k in keys], "n",
                            running_name="through", total_name="total")
    ranked = ranked.select(*keys, F.struct((F.col("through") - F.col("n")).alias("rank"), "first").alias("group"),
                           (F.col("n") * MAX_FREQUENT >= F.col("total")).cast("long").alias("deal"))
    frequent = ranked.where("deal = 1").select(*keys, F.col("group").alias("frequent"))
    # Rows of frequent groups are dealt by numbers that no group has.
    dealt = rows.join(F.broadcast(frequent), keys, "left").withColumn("deal", F.when(
        F.col("frequent").isNotNull(), F.pmod(F.xxhash64("doc_id", "place"), F.lit(1 << 30)) + 2).otherwise(F.lit(0)))
    return (dealt.join(ranked, [*keys, "deal"], "left")
            .withColumn("group", F.coalesce("frequent", "group")).where("group is not null")
            .select(*(c for c in rows.columns if c not in ("rank", "first")), "group.rank", "group.first"))


def _shortest_runs(lines: DataFrame, min_chars: int) -> DataFrame:
    """Shortest runs of ``min_chars`` characters or more, of several lines, from each line on and up to it."""
    in_text = Window.partitionBy("doc_id")
    from_here = in_text.orderBy("start").rangeBetween(0, min_chars - 1)
    up_to_here = in_text.orderBy("end").rangeBetween(1 - min_chars, 0)
    shortest = [F.struct(F.min("place").over(w).alias("place"), F.count("*").over(w).alias("n_lines"),
                         F.sum("chars").over(w).alias("chars"), F.min("from_line").over(w).alias("from_line"),
                         F.max("to_line").over(w).alias("to_line"))
                for w in (from_here, up_to_here)]
    return (lines.select("doc_id", F.array(*shortest).alias("runs")).select("doc_id", F.inline("runs"))
            .where((F.col("chars") >= min_chars) & (F.col("n_lines") > 1)).drop("chars").distinct())


def _doubled(blocks: DataFrame, width: int, min_chars: int) -> DataFrame:
    """Blocks of twice ``width`` lines that occur more than once, ranked by the ranks of their halves.

    Only blocks that fit into a shortest run are kept: without their first or
    their last line they have too few characters.
    """
    ahead = Window.partitionBy("doc_id").orderBy("place").rangeBetween(width, width)
    pairs = (blocks.withColumn("half", F.max(F.struct("rank", "last_start", "end")).over(ahead))
             .where("half is not null")
             .select("doc_id", "place", F.col("rank").alias("head"), F.col("half.rank").alias("tail"),
                     "start", "first_end", "half.last_start", "half.end"))
    inner = F.least(F.col("last_start") - F.col("start"), F.col("end") - F.col("first_end"))
    return _tied(pairs.where(inner < min_chars), ["head", "tail"]).drop("head", "tail", "first")


def repeated_line_runs(docs: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """Line ranges that repeat an earlier run: ``doc_id``, ``from_line``, ``to_line`` (exclusive).

    Earlier means a smaller ``doc_id``, or the same one and an earlier line.
    Ranges of a text do not touch.  Runs count from ``min_chars`` characters
    on, those of all their lines with a word together.
    """
    min_chars = max(min_chars, 1)
    later = F.struct("doc_id", "place") != F.col("first")
    lines = store_columns(_filled_lines(docs), "line_dedup")
    repeated = store_columns(_tied(lines, ["name", "name_check"]).drop("name", "name_check"), "line_dedup")
    ranges = repeated.where(F.col("chars") >= min_chars).where(later).select("doc_id", "from_line", "to_line")

    runs = store_columns(_shortest_runs(lines, min_chars), "line_dedup")
    blocks = repeated.select("doc_id", "place", "rank", "start", F.col("end").alias("first_end"),
                             F.col("start").alias("last_start"), "end")
    named, width = None, 1
    while 2 * width <= min_chars:
        blocks = store_columns(_doubled(blocks, width, min_chars), "line_dedup")
        if blocks.isEmpty():
            break
        width *= 2
        # Two blocks, which may overlap, make up each run of up to twice their lines.
        heads = blocks.select("doc_id", "place", F.col("rank").alias("head"))
        tails = blocks.select("doc_id", F.col("place").alias("tail_place"), F.col("rank").alias("tail"))
        both = (runs.where(F.col("n_lines").between(width, 2 * width - 1))
                .withColumn("tail_place", F.col("place") + F.col("n_lines") - width)
                .join(heads, ["doc_id", "place"]).join(tails, ["doc_id", "tail_place"]).drop("tail_place"))
        named = both if named is None else named.unionByName(both)
    if named is not None:
        copies = _tied(named, ["n_lines", "head", "tail"]).where(later)
        ranges = ranges.union(copies.select("doc_id", "from_line", "to_line"))
    return _joined(ranges)


def _joined(ranges: DataFrame) -> DataFrame:
    """Unions of ranges that touch or overlap, per document."""
    longest = ranges.groupBy("doc_id", "from_line").agg(F.max("to_line").alias("to_line"))
    in_order = Window.partitionBy("doc_id").orderBy("from_line")
    reached = F.max("to_line").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.when(F.col("from_line") <= F.col("reached"), 0).otherwise(1)
    return (longest.withColumn("reached", reached)
            .withColumn("run", F.sum(begins).over(in_order))
            .groupBy("doc_id", "run").agg(F.min("from_line").alias("from_line"), F.max("to_line").alias("to_line"))
            .drop("run"))


def delete_repeated_lines(docs: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """The rows of ``docs`` with later copies of repeated line runs taken out of ``text``.

    All columns stay, and so does every row: a text whose lines all repeat
    earlier ones becomes empty.  Rows with the same ``doc_id`` must have the same
    text; they count as one document and are all cut alike.  Rows without ``doc_id``
    stay whole and are no earlier copy of others.  Null and empty texts stay as
    they are, and blank lines go only with the line before them.
    """
    removed = repeated_line_runs(docs, min_chars).groupBy("doc_id").agg(
        F.array_sort(F.collect_list(F.struct("from_line", "to_line"))).alias("ranges"))
    lines, ranges = _lines(F.col("d.text")), F.col("r.ranges")

    def between(i: Column) -> Column:
        """Lines after range number i (from 1; 0 for the start of the text) and before the next one."""
        start = F.coalesce(F.try_element_at(ranges, F.when(i > 0, i))["to_line"], F.lit(0))
        end = F.coalesce(F.try_element_at(ranges, i + 1)["from_line"], F.size("lines"))
        return F.slice("lines", start + 1, end - start)

    rest = F.array_join(F.flatten(F.transform(F.sequence(F.lit(0), F.size(ranges)), between)), "\n")
    joined = docs.alias("d").join(removed.alias("r"), F.col("d.doc_id") == F.col("r.doc_id"), "left")
    columns = [F.col(f"d.`{c}`") for c in docs.columns]
    cut = joined.select(F.struct(*columns).alias("d"), F.struct("r.ranges").alias("r"),
                        F.when(ranges.isNotNull(), lines).alias("lines"))
    text = F.when(ranges.isNull(), F.col("d.text")).otherwise(rest)
    return cut.select(*(text.alias(c) if c == "text" else F.col(f"d.`{c}`") for c in docs.columns))
