"""An append-only Parquet table with small-file compaction."""

from collections.abc import Collection, Mapping
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    create_map,
    isnull,
    lit,
    pmod,
    regexp_extract,
    xxhash64,
)
from pyspark.sql.types import StructType

from starloom.sources import filesystem
from starloom.sources.stored import write_table

TARGET_FILE_BYTES = 32 * 1024 * 1024


class FolderSize(NamedTuple):
    """The count and total size of a partition's data files."""

    files: int
    bytes: int

    def is_compact(self, target_file_bytes: int) -> bool:
        return self.files <= 1 + self.bytes // target_file_bytes


@dataclass(frozen=True)
class AppendOnlyTable:
    """A table with a unique `key` and one directory per `partition` value, read recursively.

    Partition values must be dates, numbers or simple strings. Concurrent writes are not supported.
    """

    spark: SparkSession
    path: str
    schema: StructType
    partition: str
    key: str

    def folder(self) -> Column:
        """Return an expression for each row's partition directory name."""
        return coalesce(col(self.partition).cast("string"), lit("unknown"))

    def read(self, partitions: Collection[str] = ("*",)) -> DataFrame:
        """Read all partitions, or list and read only the given ones."""
        reader = self.spark.read.schema(self.schema)
        return reader.parquet(*self._paths(partitions), recursiveFileLookup=True)

    def sizes(self) -> dict[str, FolderSize]:
        """Return each partition's file count and total size, using only the file listing."""
        if not (paths := self._paths(["*"])):
            return {}
        files_df = self.spark.read.load(paths, "binaryFile", recursiveFileLookup=True)
        by_partition = files_df.groupBy(regexp_extract("path", ".*/folder=([^/]+)", 1))
        totals = by_partition.agg(count("*"), F.sum("length")).collect()
        return {partition: FolderSize(*size) for partition, *size in totals}

    def replace(self, rows: DataFrame, delivery: Column) -> None:
        """Overwrite the table with `rows`, writing each `delivery` batch to separate files."""
        partitioned_df = rows.withColumns(
            {"folder": self.folder(), "delivery": delivery}
        )
        partition_cols = ["folder", "delivery"]
        write_table(
            partitioned_df.hint("rebalance", *partition_cols),
            self.path,
            partition_by=partition_cols,
        )

    def compact(
        self, target_file_bytes: int = TARGET_FILE_BYTES
    ) -> dict[str, FolderSize]:
        """Compact partitions that have too many files and return the sizes before compaction.

        Those partitions are written to a staging table and verified by checksum. Only then are they
        recorded in a journal and overwritten from staging. If the overwrite is interrupted, the next
        call retries it, preserving rows appended in the meantime. Other partitions are not modified.
        """
        staging = replace(self, path=f"{self.path}/_copy")
        journal_path = f"{self.path}/_compacting.json"

        def commit_compaction(rows: DataFrame) -> None:
            self._write(rows, staging.sizes(), target_file_bytes, "dynamic")
            filesystem.write_json(self.spark, journal_path, [])

        initial_sizes = sizes = self.sizes()
        if pending_partitions := filesystem.read_json(self.spark, journal_path):
            appended_df = self.read(pending_partitions).join(
                staging.read(), self.key, "left_anti"
            )
            commit_compaction(staging.read().unionByName(appended_df))
            sizes = self.sizes()
        # Compaction reduces the total size, so a large partition may need a second pass.
        while to_compact := {
            name: s for name, s in sizes.items() if not s.is_compact(target_file_bytes)
        }:
            rows = self.read(to_compact)
            staging._write(rows, to_compact, target_file_bytes, "static")
            if self._checksums(rows) != self._checksums(staging.read()):
                raise RuntimeError(
                    f"The merged files of {self.path} differ from the old ones"
                )
            filesystem.write_json(self.spark, journal_path, list(to_compact))
            commit_compaction(staging.read())
            write_table(self.spark.range(0), staging.path)
            sizes = self.sizes()
        return initial_sizes

    def _write(
        self,
        rows: DataFrame,
        sizes: Mapping[str, FolderSize],
        target_file_bytes: int,
        overwrite_mode: str,
    ) -> None:
        """Write each partition with a file count based on its size; one task writes each file."""
        file_counts = (
            (name, max(size.bytes // target_file_bytes, 1))
            for name, size in sizes.items()
        )
        num_files = create_map(*(lit(item) for pair in file_counts for item in pair))[
            col("folder")
        ]
        partitioned_df = rows.withColumn("folder", self.folder())
        partitioned_df = partitioned_df.repartition(
            "folder", pmod(xxhash64(self.key), num_files)
        )
        filesystem.claim_table_path(self.spark, self.path)
        writer = partitioned_df.sortWithinPartitions(
            "folder", self.key
        ).write.partitionBy("folder")
        writer.option("partitionOverwriteMode", overwrite_mode).parquet(
            self.path, mode="overwrite"
        )

    def _checksums(self, rows: DataFrame) -> set:
        row_hash = xxhash64(*rows.columns, *map(isnull, rows.columns))
        checksums_df = rows.groupBy(self.folder()).agg(
            count("*"), F.sum(row_hash.cast("decimal(20)"))
        )
        return set(map(tuple, checksums_df.collect()))

    def _paths(self, partitions: Collection[str]) -> list[str]:
        pattern = f"{self.path}/folder={{{','.join(partitions)}}}"
        return [pattern] if filesystem.glob_exists(self.spark, pattern) else []
