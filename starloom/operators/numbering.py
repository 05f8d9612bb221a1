"""Running totals and gapless ids that avoid processing a large table or group in a single task.

The shared approach is to split rows into ordered partitions, total each one independently, and add
the sum of the preceding partitions as an offset. The running totals add two columns:
`weight_before`, the sum over preceding rows, and `weight_total`, the sum over all rows.
"""

from collections.abc import Sequence
from itertools import accumulate
from math import ceil, inf

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    expr,
    shiftright,
    spark_partition_id,
    struct,
)

from starloom.functions.sql_text import identifier, identifiers
from starloom.sizing import get_max_rows_per_task
from starloom.workspace import checkpoint_with_metrics

# `monotonically_increasing_id` stores the row position in these low bits and the partition id above.
POSITION_BITS = 33

_ID_BUCKET_BITS = 16


def add_row_numbers(
    rows: DataFrame, order_by: Sequence[str], name: str, after: int = 0
) -> DataFrame:
    """Number rows from `after + 1`, ordered by columns of any type that form a unique key.

    This sorts and checkpoints the rows, which suits dimension tables. For fact tables, see
    `add_row_numbers_by_id`.
    """
    return add_row_numbers_with_metrics(rows, order_by, name, after)[0]


def add_row_numbers_with_metrics(
    rows: DataFrame,
    order_by: Sequence[str],
    name: str,
    after: int = 0,
    /,
    **metrics: str,
) -> tuple[DataFrame, dict]:
    """Number rows like `add_row_numbers`, and compute named SQL aggregates in the same pass."""
    partitioned, observed = _range_partition_with_offsets(
        rows, order_by, "1", **metrics
    )
    row_number = f"{after + 1} + _offset + _position AS {identifier(name)}"
    return partitioned.selectExpr(row_number, *map(identifier, rows.columns)), observed


def add_row_numbers_by_id(
    rows: DataFrame, key: str, name: str, after: int = 0, stretch: str | None = None
) -> DataFrame:
    """Number rows from `after + 1`, ordered by a unique bigint key, shuffling them only once.

    A bucket of 2^16 consecutive keys holds at most that many rows, whatever the key distribution.
    Bucket counts are computed from the key column alone, and only those counts are sorted.

    If `stretch` is set, the buckets are key quantiles, each in its own partition of up to about
    `spark.starloom.taskRows` rows. The bucket id is added as a column named by `stretch`, and
    grouping by it needs no shuffle.
    """
    if stretch:
        cores = rows.sparkSession.sparkContext.defaultParallelism
        bucket_col = stretch
        num_partitions = max(2, cores, ceil(rows.count() / get_max_rows_per_task(rows)))
        bucketed = rows = _with_quantile_bucket(rows, key, bucket_col, num_partitions)
    else:
        bucket_col = "_band"
        bucketed = rows.withColumn("_band", shiftright(key, _ID_BUCKET_BITS))
    counts = bucketed.groupBy(bucket_col).count()
    offsets = with_running_total(counts, bucket_col, "count").select(
        bucket_col, "weight_before"
    )
    if stretch:
        bucketed = bucketed.repartitionById(num_partitions, bucket_col)
        offsets = broadcast(offsets)
    position = f"row_number() OVER (PARTITION BY {identifier(bucket_col)} ORDER BY {identifier(key)})"
    row_number = f"{after} + weight_before + _place AS {identifier(name)}"
    return (
        bucketed.withColumn("_place", expr(position))
        .join(offsets, bucket_col)
        .selectExpr(row_number, *map(identifier, rows.columns))
    )


def with_running_total(rows: DataFrame, order_by: str, weight: str) -> DataFrame:
    """Add a global running total of an integer `weight`, ordered by the unique column `order_by`."""
    partitioned, observed = _range_partition_with_offsets(
        rows, [order_by], identifier(weight)
    )
    return partitioned.selectExpr(
        *map(identifier, rows.columns),
        f"_offset + {_preceding_sum_sql(weight, ['_part'], order_by)} AS weight_before",
        f"{observed['total']}L AS weight_total",
    )


def with_running_totals_by_group(
    rows: DataFrame,
    group_by: Sequence[str],
    order_by: str,
    weight: str,
    buckets: Sequence[Column] = (),
) -> DataFrame:
    """Add a running total of `weight` per group. `order_by` must be unique within each group.

    `buckets` are non-decreasing functions of `order_by`, listed from fine to coarse. Only as many
    are used as needed for the largest measured bucket of any group to fit in one task.
    """
    rows, observed = checkpoint_with_metrics(rows, rows="count(*)")

    def fits_in_task(keys: list) -> bool:
        if observed["rows"] <= get_max_rows_per_task(rows):
            return True
        return rows.groupBy(*keys).count().agg(F.max("count")).first()[
            0
        ] <= get_max_rows_per_task(rows)

    selected, remaining = [], list(buckets)
    while remaining and not fits_in_task([*group_by, *selected[:1]]):
        selected.insert(0, remaining.pop())
    return _with_bucketed_running_totals(rows, group_by, order_by, weight, selected)


def log_scale_buckets(value_col: str) -> list[Column]:
    """Return log-scale bucket expressions for a double column, from fine to coarse.

    The coarsest buckets span 0.4% of their magnitude. Each contains 2^16 buckets of the next finer
    level, and the finest contain only a few thousand distinct doubles.
    """
    name = identifier(value_col)
    # Adding 750 makes the logarithm of every double positive, so applying the sign preserves order.
    signed_log = f"signum({name}) * (ln(abs({name})) + 750)"
    return [
        expr(f"coalesce(floor({signed_log} * {1 << bits}), 0)") for bits in (40, 24, 8)
    ]


def position_in_partition() -> Column:
    """Return each row's 0-based position within its partition."""
    return expr(f"monotonically_increasing_id() & {(1 << POSITION_BITS) - 1}")


def _with_quantile_bucket(
    rows: DataFrame, key: str, name: str, num_buckets: int
) -> DataFrame:
    """Add a 0-based bucket id, using up to `num_buckets` key ranges with similar row counts."""
    quantiles = rows.approxQuantile(
        key, [n / num_buckets for n in range(1, num_buckets)], 0.1 / num_buckets
    ) or [0.0]
    bucketizer = Bucketizer(
        splits=[-inf, *sorted(set(quantiles)), inf], inputCol=key, outputCol=name
    )
    return bucketizer.transform(rows).withColumn(name, col(name).cast("int"))


def _range_partition_with_offsets(
    rows: DataFrame, order_by: Sequence[str], weight: str, /, **metrics: str
) -> tuple[DataFrame, dict]:
    """Range-partition and sort rows, adding `_part`, `_position` and the partition's `_offset`.

    Range boundaries are sampled, so the checkpoint is needed to fix each row's partition. It also
    computes the `total` weight and the other `metrics`.
    """
    partitioned, observed = checkpoint_with_metrics(
        rows.orderBy(*order_by).withColumns(
            {"_part": spark_partition_id(), "_position": position_in_partition()}
        ),
        last_part="coalesce(max(_part), 0)",
        total=f"coalesce(sum({weight}), 0)",
        **metrics,
    )
    sums = {}
    if observed["last_part"]:
        sums = dict(partitioned.groupBy("_part").agg(expr(f"sum({weight})")).collect())
    offsets = accumulate(
        (sums.get(partition, 0) for partition in range(observed["last_part"])),
        initial=0,
    )
    offsets_sql = ", ".join(f"{offset}L" for offset in offsets)
    return (
        partitioned.selectExpr("*", f"array({offsets_sql})[_part] AS _offset"),
        observed,
    )


def _with_bucketed_running_totals(
    rows: DataFrame,
    group_by: Sequence[str],
    order_by: str,
    weight: str,
    buckets: Sequence[Column],
) -> DataFrame:
    if not buckets:
        total = f"sum({identifier(weight)}) OVER (PARTITION BY {identifiers(group_by)})"
        return rows.selectExpr(
            "*",
            f"{_preceding_sum_sql(weight, group_by, order_by)} AS weight_before",
            f"{total} AS weight_total",
        )
    # A struct key is never null, so null groups match, and the join reuses the window's partitioning.
    bucket_col = f"_band_{len(buckets)}"
    rows = rows.withColumn(bucket_col, struct(*group_by, buckets[0]))
    sums = rows.groupBy(bucket_col).agg(
        F.min(order_by).alias(order_by), F.sum(weight).alias(weight)
    )
    sums = sums.selectExpr(
        "*", *(f"{bucket_col}.{identifier(name)}" for name in group_by)
    )
    offsets = _with_bucketed_running_totals(
        sums, group_by, order_by, weight, buckets[1:]
    )
    return (
        rows.selectExpr(
            "*", f"{_preceding_sum_sql(weight, [bucket_col], order_by)} AS _within"
        )
        .join(
            offsets.selectExpr(bucket_col, "weight_before AS _offset", "weight_total"),
            bucket_col,
        )
        .selectExpr(
            f"* EXCEPT ({bucket_col}, _offset, _within)",
            "_offset + _within AS weight_before",
        )
    )


def _preceding_sum_sql(weight: str, partition_by: Sequence[str], order_by: str) -> str:
    return (
        f"coalesce(sum({identifier(weight)}) OVER (PARTITION BY {identifiers(partition_by)} "
        f"ORDER BY {identifier(order_by)} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)"
    )
