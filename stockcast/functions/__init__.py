"""Column expressions shared by the operators (all JVM-side built-ins)."""

from stockcast.functions.numeric import (
    clip_nonnegative, nan_to_null, round_half_even, round_to_long,
)
from stockcast.functions.calendar import (
    calendar_columns, holiday_flag, weekday_monday0,
)
