"""Keyword categorization of product descriptions.

A description belongs to the category of the first rule (smallest
priority) whose keyword occurs anywhere in its lower-cased text, also
inside words (``wall`` matches ``wallet``).  Two categories of one
priority resolve to the alphabetically first.

The work runs on distinct descriptions, never on lines: a hot product's
lines collapse to one description before any matching, and lines reach
their category through an equi-join.

Keywords are found by their first letters, as many as the shortest one has:
every description emits each of its runs of that many letters once, those are
joined to the keywords that begin with them, and the few pairs that meet are
checked in full.  The number of keywords does not change the plan.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _normalized_rules(rules: DataFrame) -> DataFrame:
    return (rules.filter(F.col("keyword").isNotNull() & F.col("category").isNotNull()
                         & F.col("priority").isNotNull())
            .select("priority", "category", "keyword").distinct())


def _matches(texts: DataFrame, rules: DataFrame) -> DataFrame:
    size = rules.agg(F.coalesce(F.min(F.length("keyword")), F.lit(1)))
    # One row, which every description and every keyword meets.
    texts, rules = (df.withColumn("size", size.scalar()) for df in (texts, rules))
    places = F.sequence(F.lit(1), F.greatest(F.length("lowered") - F.col("size") + 1, F.lit(1)))
    beginnings = F.array_distinct(F.transform(places, lambda i: F.substring("lowered", i, F.col("size"))))
    return (texts.select("description", "lowered", F.explode(beginnings).alias("beginning"))
            .join(rules.withColumn("beginning", F.substring("keyword", F.lit(1), F.col("size"))), "beginning")
            .filter(F.col("lowered").contains(F.col("keyword")))
            .select("description", "priority", "category"))


def categorize_descriptions(descriptions: DataFrame, rules: DataFrame) -> DataFrame:
    """Map each distinct non-null description to its category.

    ``descriptions`` has a ``description`` column (repeats allowed).  Returns
    ``description, category, priority`` for descriptions matching a rule.
    """
    rules = _normalized_rules(rules)
    texts = (descriptions.select("description").filter(F.col("description").isNotNull())
             .distinct().withColumn("lowered", F.lower("description")))
    best = _matches(texts, rules).groupBy("description").agg(
        F.min(F.struct("priority", "category")).alias("best"))
    return best.select(
        "description",
        F.col("best.category").alias("category"),
        F.col("best.priority").cast("int").alias("priority"))


def categorize_products(lines: DataFrame, rules: DataFrame) -> DataFrame:
    """Category of every distinct line description; unmatched ones are absent."""
    return categorize_descriptions(lines.select("description"), rules)
