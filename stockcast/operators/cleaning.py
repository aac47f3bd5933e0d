"""Cleaning steps for raw invoice lines.

Each step is a filter that keeps repeated lines as often as they occur:
repeats across the two workbook sheets and exact repeats both count, and
cancellations are dropped rather than netted against their sale.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def not_cancelled(invoice_col: str = "invoice") -> Column:
    """True unless the invoice starts with an upper-case C (null invoices pass)."""
    inv = F.col(invoice_col)
    return inv.isNull() | ~inv.startswith("C")


def is_positive() -> Column:
    """quantity > 0 and price > 0; null fails (a filter drops null), NaN fails.

    Written without null-coalescing wrappers so that the comparisons reach
    the Parquet scan as pushed filters.
    """
    q, p = F.col("quantity"), F.col("price")
    return (q > 0) & (p > 0) & ~F.isnan(p)


def is_complete() -> Column:
    """A description and an invoice time are present (an empty text is present)."""
    return F.col("description").isNotNull() & F.col("invoice_ts").isNotNull()


def drop_cancellations(lines: DataFrame) -> DataFrame:
    """Remove lines whose invoice number starts with an upper-case C.

    Case matters: lower-case ``c`` and ``A`` (bad-debt) prefixes are kept,
    and so are lines without an invoice number.  A table without an invoice
    column is returned unchanged.
    """
    if "invoice" not in lines.columns:
        return lines
    return lines.filter(not_cancelled())


def filter_positive(lines: DataFrame) -> DataFrame:
    """Keep lines with a positive quantity and a positive unit price."""
    return lines.filter(is_positive())


def drop_incomplete(lines: DataFrame) -> DataFrame:
    """Drop lines without a description or without an invoice time."""
    return lines.filter(is_complete())


def clean_lines(lines: DataFrame) -> DataFrame:
    """All three cleaning filters, fused into one predicate."""
    cond = is_positive() & is_complete()
    if "invoice" in lines.columns:
        cond = not_cancelled() & cond
    return lines.filter(cond)
