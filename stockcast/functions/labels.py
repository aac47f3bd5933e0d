"""Display text for reports: short month and day names, grouped numbers, money, percent."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c):
    return F.col(c) if isinstance(c, str) else c


def month_label(date_col) -> Column:
    """Three-letter month name (Jan ... Dec)."""
    return F.date_format(_col(date_col), "MMM")


def day_label(date_col) -> Column:
    """Three-letter day name (Mon ... Sun)."""
    return F.date_format(_col(date_col), "EEE")


def grouped_number(value, places: int = 0) -> Column:
    """Number with thousands separators, e.g. 2,654,199."""
    return F.format_number(_col(value), places)


def money(value, symbol: str = "$", places: int = 2) -> Column:
    """Currency text, e.g. $25,780.00."""
    return F.concat(F.lit(symbol), F.format_number(_col(value), places))


def percent(value, places: int = 1) -> Column:
    """Percent text of a value already in percent, e.g. 23.7%."""
    return F.concat(F.format_number(_col(value), places), F.lit("%"))
