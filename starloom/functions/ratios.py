"""Ratios that explicitly handle division by zero, which would raise in Spark's ANSI mode."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

from starloom.functions.sql_text import identifier


def per_million(count: str, population: str) -> Column:
    """Return the count per million people, or null unless the population is positive."""
    return _scaled_ratio(count, population, 1_000_000)


def percentage(part: str, total: str) -> Column:
    """Return `part` as a percentage of `total`, or null unless `total` is positive."""
    return _scaled_ratio(part, total, 100)


def per_hour(amount: str, minutes: str, infinite: bool = True) -> Column:
    """Return the hourly rate. A zero duration gives infinity, or null if `infinite` is false.

    A zero amount over a zero duration is always null.
    """
    amount = identifier(amount)
    minutes = identifier(minutes)
    zero_duration_rate = f"{amount} * double('inf')" if infinite else "NULL"
    return expr(
        f"CASE WHEN {minutes} <> 0 THEN {amount} / ({minutes} / 60) "
        f"WHEN {minutes} = 0 AND {amount} <> 0 THEN {zero_duration_rate} END"
    )


def per_unit(amount: str, units: str) -> Column:
    """Return the amount per unit, using a divisor of 1 unless `units` is positive."""
    units = identifier(units)
    return expr(f"{identifier(amount)} / if({units} > 0, {units}, 1)")


def min_max_scaled(value: str, low: str, high: str) -> Column:
    """Min-max scale a value so `low` maps to 0 and `high` to 1; null if the bounds are equal."""
    value = identifier(value)
    low = identifier(low)
    high = identifier(high)
    return expr(
        f"CASE WHEN {high} > {low} THEN ({value} - {low}) / ({high} - {low}) END"
    )


def _scaled_ratio(numerator: str, denominator: str, scale: int) -> Column:
    denominator = identifier(denominator)
    return expr(
        f"CASE WHEN {denominator} > 0 THEN {identifier(numerator)} * {scale}D / {denominator} END"
    )
