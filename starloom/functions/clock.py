"""Arithmetic on `timestamp_ntz` values that is independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import expr, trunc

from starloom.functions.sql_text import identifier

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND


def elapsed_micros(start: str, end: str) -> Column:
    """Return the microseconds from `start` to `end` as an integer-valued double.

    The timestamps are subtracted directly because `timestampdiff` uses the session time zone.
    """
    seconds = f"CAST({identifier(end)} - {identifier(start)} AS decimal(18, 6))"
    return expr(f"rint(double({seconds}) * {MICROS_PER_SECOND})")


def is_weekend(timestamp_col: str) -> Column:
    """Return true for Saturday and Sunday, and false for other days or a null timestamp."""
    return expr(f"coalesce(weekday({identifier(timestamp_col)}) >= 5, false)")


def period_start(timestamp_col: str, period: str) -> Column:
    """Return the start date of the timestamp's `day`, `week` (from Monday), `month` or `year`."""
    day = expr(f"CAST({identifier(timestamp_col)} AS date)")
    if period == "day":
        return day
    if period not in ("week", "month", "year"):
        raise ValueError(f"Unknown period {period!r}")
    return trunc(day, period)


def truncate_to_hour(timestamp_col: str) -> Column:
    """Truncate to the hour. Unlike `date_trunc`, this preserves hours that fall in a DST gap."""
    quoted_col = identifier(timestamp_col)
    return expr(
        f"CAST(date({quoted_col}) AS timestamp_ntz) + make_dt_interval(0, hour({quoted_col}))"
    )
