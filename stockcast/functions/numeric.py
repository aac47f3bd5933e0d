"""Rounding, flooring and missing-value helpers.

Rounding is half to even at a fixed number of places, computed as
``rint(x * 10**n) / 10**n``.  Spark's ``round`` rounds half up and ``bround``
works on the decimal expansion of the double, so both differ from the
binary half-to-even rounding that the planning formulas are specified with.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c):
    return F.col(c) if isinstance(c, str) else c


def round_half_even(c, places: int = 0) -> Column:
    """Round a double to ``places`` decimals, ties to even."""
    c = _col(c)
    if places == 0:
        return F.rint(c)
    scale = float(10 ** places)
    return F.rint(c * F.lit(scale)) / F.lit(scale)


def round_to_long(c) -> Column:
    """Round half to even and return a bigint."""
    return F.rint(_col(c)).cast("long")


def nan_to_null(c) -> Column:
    """Turn NaN into SQL NULL; Spark orders NaN above every number."""
    c = _col(c)
    return F.when(~F.isnan(c), c)


def clip_nonnegative(c) -> Column:
    """Floor at zero, keeping NULL as NULL (``greatest`` would not)."""
    c = _col(c)
    return F.when(c < 0, F.lit(0.0)).otherwise(c)
