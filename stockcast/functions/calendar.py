"""Calendar columns derived from a date column."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def weekday_monday0(date_col="date") -> Column:
    """Day of week with Monday 0 and Sunday 6."""
    d = F.col(date_col) if isinstance(date_col, str) else date_col
    return F.weekday(d)


def holiday_flag(date_col="date") -> Column:
    """1 on Dec 15-31, Nov 24-30 and Jan 1-3, else 0."""
    d = F.col(date_col) if isinstance(date_col, str) else date_col
    m, day = F.month(d), F.dayofmonth(d)
    hit = ((m == 12) & (day >= 15)) | ((m == 11) & (day >= 24)) | ((m == 1) & (day <= 3))
    return hit.cast("int")


def basic_calendar(date_col="date") -> dict:
    """day_of_week (Monday 0), month and is_weekend of a date."""
    d = F.col(date_col)
    dow = weekday_monday0(d)
    return {
        "day_of_week": dow.cast("int"),
        "month": F.month(d).cast("int"),
        "is_weekend": (dow >= 5).cast("int"),
    }


def calendar_columns(date_col="date") -> dict:
    """Model calendar features: year, quarter, day of month, ISO week and flags."""
    d = F.col(date_col)
    return {
        "year": F.year(d).cast("int"),
        "quarter": F.quarter(d).cast("int"),
        "day_of_month": F.dayofmonth(d).cast("int"),
        "week_of_year": F.weekofyear(d).cast("int"),
        "is_month_start": (F.dayofmonth(d) == 1).cast("int"),
        "is_month_end": (d == F.last_day(d)).cast("int"),
        "is_holiday": holiday_flag(d),
    }
