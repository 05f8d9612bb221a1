"""A Parquet table with partition-level incremental updates."""

from collections.abc import Collection, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, lit
from pyspark.sql.types import StructType

from starloom.operators.joins import join_null_safe
from starloom.sizing import get_broadcast_threshold, size_in_bytes_sql
from starloom.sources import filesystem
from starloom.workspace import materialize

NULL_PARTITION_VALUE = "__HIVE_DEFAULT_PARTITION__"

# Filters on up to this many values are pushed down so Parquet can skip non-matching pages.
_MAX_PUSHDOWN_VALUES = 64


@dataclass(frozen=True)
class StagedBatch:
    """Materialized incoming rows, their partitions and whether their keys can be broadcast."""

    rows: DataFrame
    folders: list[str]
    keys_fit_broadcast: bool


@dataclass(frozen=True)
class PartitionedTable:
    """A table with one directory per `partition` value: a date, number or simple string.

    Updates read and write only the affected partitions. If files are `sorted_by` a key column, a
    small update reads only a few Parquet pages. Concurrent writes are not supported.
    """

    spark: SparkSession
    path: str
    schema: StructType | str
    partition: str
    sorted_by: str | None = None

    def exists(self) -> bool:
        """Return whether the table path exists."""
        return filesystem.exists(self.spark, self.path)

    def read(self, partitions: Collection | None = None) -> DataFrame:
        """Read all partitions, or list and read only the given ones. Missing ones yield no rows."""
        pattern = self.path
        if partitions is not None:
            names = (
                NULL_PARTITION_VALUE if value is None else str(value)
                for value in partitions
            )
            pattern += f"/{self.partition}={{{','.join(names)}}}"
        reader = self.spark.read.schema(self.schema)
        if not filesystem.glob_exists(self.spark, pattern):
            return reader.parquet().limit(0)
        return reader.option("basePath", self.path).parquet(pattern)

    def read_around(self, batch: StagedBatch) -> DataFrame:
        """Read a pruned subset of the table that includes every row matching a key in `batch`."""
        existing_df = self.read(batch.folders)
        if not self.sorted_by:
            return existing_df
        key_values = (
            batch.rows.select(self.sorted_by).distinct().take(_MAX_PUSHDOWN_VALUES + 1)
        )
        if len(key_values) > _MAX_PUSHDOWN_VALUES:
            return existing_df
        predicates = (
            col(self.sorted_by).eqNullSafe(lit(value)) for (value,) in key_values
        )
        return existing_df.filter(reduce(or_, predicates, lit(False)))

    def stage(self, df: DataFrame, keys: Sequence[str]) -> StagedBatch:
        """Materialize incoming rows, collecting their partitions and the size of their `keys`."""
        partitions_sql = (
            f"collect_set(coalesce(string({self.partition}), '{NULL_PARTITION_VALUE}'))"
        )
        df, metrics = materialize(
            df, folders=partitions_sql, key_bytes=size_in_bytes_sql(keys)
        )
        return StagedBatch(
            df, metrics["folders"], metrics["key_bytes"] <= get_broadcast_threshold(df)
        )

    def append(self, df: DataFrame) -> None:
        """Append `df` to its partitions without modifying existing files."""
        self._writer(df).mode("append").parquet(self.path)

    def replace_partitions(self, df: DataFrame) -> None:
        """Overwrite the partitions present in `df`, which may itself read from those partitions."""
        writer = self._writer(df).option("partitionOverwriteMode", "dynamic")
        writer.mode("overwrite").parquet(self.path)

    def matching(self, batch: StagedBatch, keys: Sequence[str]) -> DataFrame:
        """Return existing rows with a key in `batch`. A key must always map to the same partition.

        If the batch keys can be broadcast, the existing rows are scanned but not shuffled.
        """
        keys_df = batch.rows.select(*keys)
        keys_df = broadcast(keys_df) if batch.keys_fit_broadcast else keys_df
        return join_null_safe(self.read_around(batch), keys_df, keys, "left_semi")

    def unseen(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Return the rows of `df` whose key is not yet in the table."""
        if not self.exists():
            return df
        batch = self.stage(df, keys)
        existing_keys_df = self.matching(batch, keys).select(*keys)
        return join_null_safe(batch.rows, existing_keys_df, keys, "left_anti")

    def insert_new(self, df: DataFrame, keys: Sequence[str]) -> None:
        """Append only rows with new keys, so reloading a batch is idempotent."""
        self.append(self.unseen(df, keys))

    def upsert(self, df: DataFrame, keys: Sequence[str]) -> None:
        """Insert or replace rows by `keys`. A key must always map to the same partition."""
        batch = self.stage(df, keys)
        if batch.folders:
            keys_df = batch.rows.select(*keys)
            keys_df = broadcast(keys_df) if batch.keys_fit_broadcast else keys_df
            unchanged_df = join_null_safe(
                self.read(batch.folders), keys_df, keys, "left_anti"
            )
            self.replace_partitions(unchanged_df.unionByName(batch.rows))

    def _writer(self, df: DataFrame):
        filesystem.claim_table_path(self.spark, self.path)
        # Rebalancing writes a small partition as one file and splits a large one across tasks.
        df = df.hint("rebalance", self.partition)
        if self.sorted_by:
            df = df.sortWithinPartitions(self.partition, self.sorted_by)
        return df.write.partitionBy(self.partition)
