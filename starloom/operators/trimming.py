"""Iterative outlier removal based on the interquartile range (IQR)."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from starloom.operators.joins import join_null_safe
from starloom.operators.order_statistics import (
    QUARTILES,
    Distribution,
    outlier_side,
    placed_quantile,
)
from starloom.workspace import IterationState, materialize


def trim_outliers_iteratively(
    df: DataFrame, group_col: str, value_col: str
) -> DataFrame:
    """Remove IQR outliers until none remain, and summarize each group.

    Returns `observations`, the number of `passes` that removed values, the number of values `kept`,
    and their `lowest`, `highest` and `mean`.

    Distinct values are counted and ranked once. A group's remaining values always form a contiguous
    range of ranks, so iterations never sort or rewrite them. Each one aggregates the ranges that are
    still shrinking twice: once for the quartiles and once for the values within the IQR fences.
    """
    values = df.select(group_col, col(value_col).cast("double").alias("value"))
    ranked, _ = materialize(
        Distribution(values, [group_col], "value").placed.drop("weight_total")
    )
    summary_aggs = [
        expr("min(weight_before) AS below"),
        expr("sum(_ties) AS kept"),
        expr("min(value) AS lowest"),
        expr("max(value) AS highest"),
        expr("sum(value * _ties) / sum(_ties) AS mean"),
    ]
    state_cols = [group_col, "observations", "passes", "weight_total"]

    def filter_to_ranges(ranges: DataFrame) -> DataFrame:
        return join_null_safe(ranked, ranges, [group_col]).filter(
            "value BETWEEN lowest AND highest"
        )

    initial_stats = ranked.groupBy(group_col).agg(*summary_aggs)
    ranges = initial_stats.selectExpr(
        "*", "kept AS observations", "0 AS passes", "true AS shrank"
    )
    state = IterationState(df.sparkSession)
    while True:
        ranges, metrics = state.save(ranges, shrank="count_if(shrank)")
        if not metrics["shrank"]:
            return ranges.drop("below", "shrank")
        quartiles = (
            filter_to_ranges(
                ranges.filter("shrank").withColumnRenamed("kept", "weight_total")
            )
            .withColumn("weight_before", expr("weight_before - below"))
            .groupBy(*state_cols, "lowest", "highest")
            .agg(
                *(
                    placed_quantile("value", p).alias(name)
                    for name, p in QUARTILES.items()
                )
            )
        )
        trimmed = (
            filter_to_ranges(quartiles)
            .filter(outlier_side("value", tolerance=0) == "inside")
            .groupBy(*state_cols)
            .agg(*summary_aggs)
            .withColumn("shrank", expr("kept < weight_total"))
            .withColumn("passes", expr("passes + int(shrank)"))
        )
        ranges = ranges.filter("NOT shrank").unionByName(trimmed.drop("weight_total"))
