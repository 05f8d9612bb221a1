"""Null-safe joins that handle skewed keys."""

from collections.abc import Mapping, Sequence
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, desc, expr

from starloom.functions.sql_text import identifier
from starloom.sizing import (
    get_broadcast_threshold,
    size_in_bytes_sql,
    get_shuffle_partitions,
)
from starloom.workspace import checkpoint_with_metrics, observe_metrics

# At most this many keys can each account for more than 0.1% of the rows.
MAX_SALTED_KEYS = 1000


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on shared key columns using null-safe equality, keeping the left side's keys."""
    aliases = {key: f"_right_{key}" for key in keys}
    condition = " AND ".join(
        f"{identifier(a)} <=> {identifier(b)}" for a, b in aliases.items()
    )
    return left.join(right.withColumnsRenamed(aliases), expr(condition), how).drop(
        *aliases.values()
    )


class LookupTable:
    """The smaller side of a join, materialized and measured once for reuse across joins.

    The table is broadcast if its size is within `spark.starloom.broadcastBytes`, which avoids
    shuffling the large side. Larger tables use a shuffle join with hot keys salted.

    If the table is already materialized, pass its `lookup_metrics` as `metrics` to avoid a copy.
    """

    def __init__(
        self, table: DataFrame, keys: Sequence[str], metrics: Mapping | None = None
    ):
        if metrics is None:
            table, metrics = checkpoint_with_metrics(
                table, **lookup_metrics(table.columns)
            )
        self.table = table
        self.keys = list(keys)
        self.size = metrics["rows"]
        self.fits_broadcast = metrics["bytes"] <= get_broadcast_threshold(table)

    def join(self, df: DataFrame, how: str = "left", skewed: bool = True) -> DataFrame:
        """Join `df` to the table; `how` is `left`, `inner`, `left_semi` or `left_anti`.

        If the join keys are unique in `df`, pass `skewed=False` to skip counting key frequencies.
        """
        if self.fits_broadcast:
            return join_null_safe(df, broadcast(self.table), self.keys, how)
        salt_count = skewed and self._ways_to_split(df)
        if not salt_count:
            return join_null_safe(df, self.table, self.keys, how)
        return join_null_safe(
            df.withColumn("_salt", expr(f"pmod(spark_partition_id(), {salt_count})")),
            self.table.withColumn(
                "_salt", expr(f"explode(sequence(0, {salt_count} - 1))")
            ),
            [*self.keys, "_salt"],
            how,
        ).drop("_salt")

    def _ways_to_split(self, df: DataFrame) -> str | None:
        """Return SQL for each key's salt count, based on its frequency, or None if no key is hot."""
        types = {field.name: field.dataType.simpleString() for field in df.schema}
        typed_keys = ", ".join(
            f"try_cast({identifier(key)} AS {types[key]})" for key in self.keys
        )
        key_hash = f"xxhash64({typed_keys})"
        counts, observation = observe_metrics(
            df.groupBy(expr(key_hash)).count(), rows="sum(count)"
        )
        top_keys = counts.orderBy(desc("count")).limit(MAX_SALTED_KEYS).collect()
        num_partitions = get_shuffle_partitions(df)
        salt_counts = {
            key: ceil(count * num_partitions / observation.get["rows"])
            for key, count in top_keys
        }
        hot_key_entries = ", ".join(
            f"{key}L, {n}" for key, n in salt_counts.items() if n > 1
        )
        return (
            f"coalesce(map({hot_key_entries})[{key_hash}], 1)"
            if hot_key_entries
            else None
        )


def lookup_metrics(columns: Sequence[str]) -> dict[str, str]:
    """Return the SQL aggregates a `LookupTable` with these columns uses to pick a join strategy."""
    return {"rows": "count(*)", "bytes": size_in_bytes_sql(columns)}


def lookup(
    df: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Enrich `df` with the non-key columns of `table`, broadcasting the table if small enough."""
    return LookupTable(table, keys).join(df, how)
