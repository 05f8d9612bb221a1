"""Full-overwrite table writers and the metadata that jobs use to reference their output."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, when
from pyspark.sql.types import StructType

from starloom.concurrency import run_concurrently
from starloom.operators.columns import with_pushdown_barrier
from starloom.sources import filesystem
from starloom.sources.csv_files import read_typed_csv, write_csv
from starloom.workspace import observe_metrics

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class StoredTable:
    """Path, file format, schema and row count of a written table."""

    path: str
    file_format: str
    schema: StructType
    rows: int

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the table using the schema it was written with."""
        if self.file_format == "csv":
            return read_typed_csv(spark, self.path, self.schema)
        return spark.read.schema(self.schema).format(self.file_format).load(self.path)

    def to_json(self) -> dict:
        return {**vars(self), "schema": self.schema.jsonValue()}

    @classmethod
    def from_json(cls, data: dict) -> "StoredTable":
        return cls(**{**data, "schema": StructType.fromJson(data["schema"])})


def write_table(
    rows: DataFrame,
    path: str,
    file_format: str = "parquet",
    partition_by: Sequence[str] = (),
    compression: str | None = None,
) -> StoredTable:
    """Overwrite the table at `path`, collecting the row count during the write.

    `compression` overrides the session's codec. CSV is always written uncompressed.
    """
    filesystem.claim_table_path(rows.sparkSession, path)
    return _replace(rows, path, file_format, partition_by, compression)


def write_accepted_and_rejected(
    rows: DataFrame, is_valid: Column, path: str, partition_by: Sequence[str] = ()
) -> tuple[StoredTable, StoredTable]:
    """Split on `is_valid` and overwrite the accepted and rejected Parquet tables under `path`.

    Each table is written in a separate pass, so `rows` must be deterministic. A single write would
    force every task to buffer and sort its rows by verdict. If `partition_by` is set, that sort is
    required anyway, so both tables are written in one pass.
    """
    spark = rows.sparkSession
    filesystem.claim_table_path(spark, path)
    paths = {
        verdict: f"{path}/verdict={verdict}" for verdict in ("accepted", "rejected")
    }
    labeled_df = rows.withColumn(
        "verdict", when(is_valid, "accepted").otherwise("rejected")
    )
    if partition_by:
        labeled_df, observation = observe_metrics(
            labeled_df, **{v: f"count_if(verdict = '{v}')" for v in paths}
        )
        _replace(labeled_df, path, "parquet", ["verdict", *partition_by])
        for verdict_path in paths.values():
            filesystem.make_folder(spark, verdict_path)
        row_counts = observation.get
        return tuple(
            StoredTable(paths[v], "parquet", rows.schema, row_counts[v]) for v in paths
        )

    def write_split(verdict: str) -> StoredTable:
        split_df = with_pushdown_barrier(labeled_df, "verdict").filter(
            col("verdict") == verdict
        )
        return _replace(split_df.drop("verdict"), paths[verdict], "parquet")

    return tuple(
        run_concurrently(spark, {v: partial(write_split, v) for v in paths}).values()
    )


def _replace(
    rows: DataFrame,
    path: str,
    file_format: str,
    partition_by: Sequence[str] = (),
    compression: str | None = None,
) -> StoredTable:
    observed_df, observation = observe_metrics(rows, rows="count(*)")
    if file_format == "csv":
        write_csv(observed_df, path, partition_by)
    else:
        writer = observed_df.write.mode("overwrite").option(
            "partitionOverwriteMode", "static"
        )
        if compression:
            writer = writer.option("compression", compression)
        writer.partitionBy(*partition_by).format(file_format).save(path)
    table = StoredTable(path, file_format, rows.schema, observation.get["rows"])
    log.info("Wrote %d rows and %d columns to %s", table.rows, len(table.schema), path)
    return table
