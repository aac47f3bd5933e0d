"""Document fingerprints that can be compared and merged, in DataFrame operations only.

A text's shingles are hashed, and the smallest hashes form its sketch.  Two
sketches tell how alike the sets of shingles are and how much of one lies in
the other; one alone tells how many different shingles there are.  The sketch
of several texts together follows from their sketches, so a folder, a source
or a part of a long text can be described without reading it again.
"""

from pyspark.sql import Column, DataFrame, Window, functions as F

SHINGLE_WORDS = 5
SKETCH_SIZE = 128

_SPACES = r"[\x20\x09-\x0D]+"


def add_sketch(docs: DataFrame, text: str = "text", name: str = "sketch",
               shingle_words: int = SHINGLE_WORDS, size: int = SKETCH_SIZE) -> DataFrame:
    """Add the sketch of a text column: its ``size`` smallest shingle hashes, ascending.

    Every word gives the shingle of that word and up to ``shingle_words - 1``
    words before it, so that short texts can be compared too.  Upper and lower
    case count as the same.  A null, empty or blank text has an empty sketch.
    A column called ``name`` is replaced; others stay, as do repeated rows.
    """
    words, keys = f"{name} words", f"{name} keys"
    split = F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), _SPACES), "")
    # Places before the first word give null, which the hash skips.
    before = [lambda i, back=back: F.get(F.col(f"`{words}`"), i - back) for back in range(shingle_words - 1, 0, -1)]
    shingles = F.transform(F.col(f"`{words}`"), lambda word, i: F.xxhash64(*(b(i) for b in before), word))
    return (docs.withColumn(words, F.transform(split, lambda word: F.xxhash64(word)))
            .withColumn(keys, F.array_distinct(shingles))
            .withColumn(name, F.slice(F.sort_array(f"`{keys}`"), 1, size))
            .drop(words, keys))


def resemblance(a: Column, b: Column, size: int = SKETCH_SIZE) -> Column:
    """Estimated share of the shingles of two texts that both have, 0 to 1; 1 for equal sketches."""
    lowest = _merged(a, b, size)
    common = F.size(F.array_intersect(F.array_intersect(a, b), lowest))
    return F.when(a == b, 1.0).otherwise(common / F.size(lowest))


def containment(a: Column, b: Column, size: int = SKETCH_SIZE) -> Column:
    """Estimated share of the shingles of ``a`` that ``b`` has too, 0 to 1; 1 if ``a`` has none."""
    common = resemblance(a, b, size) * distinct_shingles(_merged(a, b, size), size)
    return F.when(F.size(a) == 0, 1.0).otherwise(F.least(F.lit(1.0), common / distinct_shingles(a, size)))


def distinct_shingles(sketch: Column, size: int = SKETCH_SIZE) -> Column:
    """Estimated number of different shingles; exact below ``size``."""
    share = F.try_element_at(sketch, F.lit(-1)) / float(1 << 64) + 0.5
    return F.when(F.size(sketch) < size, F.size(sketch).cast("double")).otherwise((size - 1) / share)


def merge_sketches(sketches: DataFrame, by: list[str], name: str = "sketch", size: int = SKETCH_SIZE) -> DataFrame:
    """One sketch for each group of rows, equal to that of all their texts together.

    Returns the columns ``by`` and ``name``.  Each task keeps only the smallest
    hashes of a group before rows are moved, so a group of any size ends as at
    most ``size`` rows a task.  Groups without any shingle have an empty sketch.
    """
    hashes = sketches.select(*by, F.explode_outer(name).alias("hash")).distinct()
    lowest = Window.partitionBy(*by).orderBy(F.col("hash").asc_nulls_last())
    return (hashes.withColumn("place", F.row_number().over(lowest)).where(F.col("place") <= size)
            .groupBy(*by).agg(F.sort_array(F.collect_list("hash")).alias(name)))


def as_text(sketch: Column) -> Column:
    """A sketch as a short string, equal for equal sketches."""
    return F.base64(F.unhex(F.array_join(F.transform(sketch, lambda x: F.lpad(F.hex(x), 16, "0")), "")))


def _merged(a: Column, b: Column, size: int) -> Column:
    return F.slice(F.sort_array(F.array_union(a, b)), 1, size)
