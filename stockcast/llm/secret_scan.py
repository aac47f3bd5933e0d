"""Secrets in texts, told apart by who owns them, in DataFrame operations only.

Patterns find candidates.  The hash of each candidate's value is then counted
over the whole corpus by distinct repositories and owners: a value that many
owners have is a copied example, and one that a single owner has looks live.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window, functions as F

MAX_OWNERS = 1

#: Kind of secret: its pattern, the group that holds the value, and the least length of that group.
BASE_KINDS = {
    "assign": (r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"[0-9a-f]{24,}", 0, 24),
}
#: Long tokens of mixed case with digits, which need no keyword beside them.
MORE_KINDS = {
    "mixed": (r"(?<![A-Za-z0-9+/_-])(?=[a-z0-9+/_-]*[A-Z])(?=[A-Z0-9+/_-]*[a-z])(?=[A-Za-z+/_-]*[0-9])"
              r"[A-Za-z0-9+/_-]{32,}", 0, 32),
}


def _matches(docs: DataFrame, order: int, kind: str, pattern: str, group: int, least: int) -> DataFrame:
    """Places (code points, end exclusive) and value hashes of one kind's matches.

    Splitting at the pattern gives the lengths of what lies before each match,
    so places are running sums.
    """
    found = docs.where(F.col("text").rlike(pattern)).select("doc_id", "owner", "repository", F.posexplode(F.arrays_zip(
        F.regexp_extract_all("text", F.lit(pattern), F.lit(0)).alias("match"),
        F.regexp_extract_all("text", F.lit(pattern), F.lit(group)).alias("value"),
        F.split("text", pattern, -1).alias("before"))).alias("number", "m")).where("m.match is not null")
    length = F.length("m.match").cast("long")
    # Repeated rows of a document give each match once.
    matches = found.select("doc_id", "owner", "repository", "number", length.alias("length"),
                           (F.length("m.before") + length).alias("step"), F.length("m.value").alias("chars"),
                           F.sha2("m.value", 256).alias("value")).distinct()
    so_far = Window.partitionBy("doc_id").orderBy("number").rowsBetween(Window.unboundedPreceding, 0)
    return (matches.withColumn("end", F.sum("step").over(so_far)).where(F.col("chars") >= least)
            .select("doc_id", "owner", "repository", F.lit(order).alias("kind_order"), F.lit(kind).alias("kind"),
                    (F.col("end") - F.col("length")).alias("start"), "end", "value"))


def find_secrets(docs: DataFrame, owner: str = "source", repository: str = "doc_id",
                 max_owners: int = MAX_OWNERS) -> DataFrame:
    """One row per secret: where it is, how many share its value, and whether it looks live.

    Columns: ``doc_id``, ``kind_order``, ``kind``, ``start``, ``end``,
    ``repositories``, ``owners``, ``live``.  A value is live when at most
    ``max_owners`` owners have it.  ``owner`` and ``repository`` name columns
    of ``docs``; a null counts as an owner or repository of its own.  Null and
    empty texts have no secrets.  Repeated rows of a document count once.
    """
    named = docs.select("doc_id", "text", F.coalesce(F.col(owner).cast("string"), F.lit("")).alias("owner"),
                        F.coalesce(F.col(repository).cast("string"), F.lit("")).alias("repository"))
    secrets = reduce(DataFrame.union, (
        _matches(named, i, kind, *spec) for i, (kind, spec) in enumerate((BASE_KINDS | MORE_KINDS).items())))
    by_owner = secrets.groupBy("value", "owner", "repository").agg(F.count("*").alias("n"))
    owned = (by_owner.groupBy("value", "owner").agg(F.count("*").alias("repositories"))
             .groupBy("value").agg(F.sum("repositories").alias("repositories"), F.count("*").alias("owners")))
    return (secrets.join(owned, "value")
            .select("doc_id", "kind_order", "kind", "start", "end", "repositories", "owners",
                    (F.col("owners") <= max_owners).alias("live")))


def _spelled(spans: Column) -> Column:
    """Spans as ``kind:start:end``, by start and kind, joined by commas."""
    return F.array_join(F.transform(F.array_sort(spans), lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def secret_report(docs: DataFrame, owner: str = "source", repository: str = "doc_id",
                  max_owners: int = MAX_OWNERS) -> DataFrame:
    """Secrets per text; one row per row of ``docs``.

    ``n_assign``, ``n_access`` and ``n_hex`` count the base kinds, and
    ``base_sha256`` is the digest of their spans.  ``spans`` lists the spans of
    all kinds, and ``n_live`` counts those whose value looks live.
    """
    span = F.struct("start", "kind_order", "kind", "end")
    is_base = F.col("kind").isin(*BASE_KINDS)
    found = find_secrets(docs, owner, repository, max_owners).groupBy("doc_id").agg(
        *(F.count_if(F.col("kind") == k).alias(f"n_{k}") for k in BASE_KINDS),
        F.sha2(_spelled(F.collect_list(F.when(is_base, span))), 256).alias("base_sha256"),
        _spelled(F.collect_list(span)).alias("spans"),
        F.count_if("live").alias("n_live"))
    none = {f"n_{k}": F.lit(0) for k in BASE_KINDS} | {
        "base_sha256": F.sha2(F.lit(""), 256), "spans": F.lit(""), "n_live": F.lit(0)}
    return docs.select("doc_id").join(found, "doc_id", "left").select(
        "doc_id", *(F.coalesce(c, value).alias(c) for c, value in none.items()))
