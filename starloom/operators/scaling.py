"""Scaling that makes measures with different units comparable."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.ratios import min_max_scaled
from starloom.operators.joins import lookup


def with_min_max_scaled(
    df: DataFrame, group_by: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Add `value_col` min-max scaled to [0, 1] within each group; null for constant groups."""
    ranges = df.groupBy(*group_by).agg(
        F.min(value_col).alias("_low"), F.max(value_col).alias("_high")
    )
    scaled = lookup(df, ranges, group_by).withColumn(
        output_col, min_max_scaled(value_col, "_low", "_high")
    )
    return scaled.drop("_low", "_high")
