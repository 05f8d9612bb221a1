"""Ordered cleaning rules, and the funnel that shows how many rows each one removes."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import lit, when

from starloom.functions.sql_text import literal


def first_failed_rule(rules: Mapping[str, Column]) -> Column:
    """Return the name of the first rule whose condition is not true, or null if all rules pass."""
    failed_rule = lit(None).cast("string")
    for name, condition in reversed(list(rules.items())):
        failed_rule = when(condition, failed_rule).otherwise(name)
    return failed_rule


def funnel_steps_sql(rules: Sequence[str]) -> str:
    """Build a SQL aggregate over a `rule` column produced by `first_failed_rule`.

    It can be used in a query or an observation, and yields an array of before, removed and after
    row counts for each rule, followed by a `total` entry.
    """
    steps, remaining = [], "count(*)"
    for name in rules:
        removed = f"count_if(rule = {literal(name)})"
        steps.append((name, remaining, removed))
        remaining = f"({remaining} - {removed})"
    steps.append(("total", "count(*)", "count(rule)"))
    structs = (
        f"""struct(
            {step} AS step, {literal(name)} AS rule, {before} AS rows_before,
            {removed} AS rows_removed, {before} - {removed} AS rows_after,
            coalesce(try_divide(100 * {removed}, {before}), 0) AS removed_pct)"""
        for step, (name, before, removed) in enumerate(steps, start=1)
    )
    return f"array({', '.join(structs)})"
