"""Deterministic deduplication that, unlike `dropDuplicates`, picks each key's row by sort order.

All operators are aggregations, so skewed keys are partially aggregated before the shuffle.
"""

from collections.abc import Sequence
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, expr, xxhash64

from starloom.functions.sql_text import identifier, identifiers
from starloom.sizing import get_max_rows_per_task

_SAMPLED_ROWS_PER_TASK = 1000


def keep_first(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    count_col: str | None = None,
) -> DataFrame:
    """Keep the entire first row per key, sorted by `order_by`. Tied rows must be exact duplicates.

    If `count_col` is given, add a column of that name with the number of input rows per key.
    """
    counts = [count("*").alias(count_col)] if count_col else []
    return df.groupBy(*keys).agg(
        *_build_column_aggregates("min_by", df, keys, order_by), *counts
    )


def keep_last(df: DataFrame, keys: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """Keep the entire last row per key, sorted by `order_by`. Tied rows must be exact duplicates."""
    return df.groupBy(*keys).agg(
        *_build_column_aggregates("max_by", df, keys, order_by)
    )


def aggregate_duplicates(
    df: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Aggregate by mostly unique keys, keeping task size bounded as the table grows.

    A plain `groupBy` would hold nearly all of a task's input in memory for very little reduction,
    so a large table is first repartitioned by key, with the partition count scaled to its rows.
    Skewed keys skip the repartition and use map-side partial aggregation instead. They are detected
    by sampling, which only affects the path a key takes; both paths give the same result.
    """
    key_cols = [col(identifier(name)) for name in keys]
    max_rows_per_task = get_max_rows_per_task(df)

    def aggregate_by_key(subset_df: DataFrame) -> DataFrame:
        return subset_df.groupBy(*key_cols).agg(*aggregates)

    min_partitions = ceil(df.count() / max_rows_per_task)
    if min_partitions <= 1:
        return aggregate_by_key(df)
    num_partitions = max(
        min_partitions, df.sparkSession.sparkContext.defaultParallelism
    )
    key_hash = xxhash64(*key_cols)
    is_skewed = key_hash.isin(_find_skewed_values(df, key_hash, max_rows_per_task))
    non_skewed_df = df.filter(~is_skewed).repartition(num_partitions, *key_cols)
    return aggregate_by_key(non_skewed_df).unionByName(
        aggregate_by_key(df.filter(is_skewed))
    )


def _find_skewed_values(df: DataFrame, column: Column, max_rows_per_task: int) -> list:
    """Return values whose estimated count exceeds half of `max_rows_per_task` (at most two per task)."""
    fraction = min(1.0, _SAMPLED_ROWS_PER_TASK / max_rows_per_task)
    counts_df = df.sample(fraction, seed=0).groupBy(column).count()
    return [
        row[0]
        for row in counts_df.filter(
            col("count") > fraction * max_rows_per_task / 2
        ).collect()
    ]


def _build_column_aggregates(
    agg_func: str, df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> list[Column]:
    """Build one aggregate per non-key column, rather than one struct, to preserve column pruning."""
    order_sql = identifiers(order_by)
    value_cols = [identifier(name) for name in df.columns if name not in keys]
    return [expr(f"{agg_func}({name}, ({order_sql})) AS {name}") for name in value_cols]
