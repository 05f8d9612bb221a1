"""Streaming ingestion of published feed files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit
from pyspark.sql.streaming import DataStreamWriter

from starloom.feeds.rules import with_validation_result
from starloom.operators.joins import lookup
from starloom.sources.partitioned import PartitionedTable
from starloom.sources.stored import write_accepted_and_rejected
from starloom.streaming.runner import StreamingLoad
from starloom.workspace import checkpoint

_FILE_DEDUP_KEY = ["feed", "digest"]
_LEDGER_SCHEMA = (
    "feed string, digest binary, file_id bigint, copies bigint, records bigint, "
    "accepted boolean, batch bigint"
)


class FileIngestionLoad(StreamingLoad):
    """Validates each distinct file per feed once, lands or quarantines it, and counts its copies.

    Files are written to `files/batch=N/verdict=accepted|rejected/feed=...`. Deduplication uses the
    SHA-256 digest of the body to avoid shuffling file contents, and only new files are parsed.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._ledger = PartitionedTable(
            spark, f"{folder}/ledger", _LEDGER_SCHEMA, "batch"
        )

    def writers(self, stream_df: DataFrame) -> dict[str, DataStreamWriter]:
        return {"intake": stream_df.writeStream.foreachBatch(self.load_batch)}

    def load_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Overwrite this batch's files and ledger entries, using only prior batches as history."""
        spark = batch_df.sparkSession
        distinct_files = checkpoint(
            batch_df.groupBy(
                "feed", expr("unhex(sha2(coalesce(body, ''), 256)) AS digest")
            ).agg(expr("min(file_id) AS file_id"), expr("count(*) AS copies"))
        )
        seen_files = self._ledger.read().filter(col("batch") < batch_id)
        new_ids = distinct_files.join(seen_files, _FILE_DEDUP_KEY, "left_anti").select(
            "file_id"
        )
        accepted_table, rejected_table = write_accepted_and_rejected(
            with_validation_result(lookup(batch_df, new_ids, ["file_id"], "left_semi")),
            col("accepted"),
            f"{self.folder}/files/batch={batch_id}",
            ["feed"],
        )
        validated_files = accepted_table.read(spark).unionByName(
            rejected_table.read(spark)
        )
        validation_results = validated_files.select("file_id", "records", "accepted")
        ledger_entries = distinct_files.join(validation_results, "file_id", "left")
        self._ledger.replace_partitions(
            ledger_entries.withColumn("batch", lit(batch_id))
        )

    def result(self) -> DataFrame:
        """Return each distinct file's lowest ID, copy count, record count and validation result."""
        return (
            self._ledger.read()
            .groupBy(*_FILE_DEDUP_KEY)
            .agg(
                expr("min(file_id) AS file_id"),
                expr("sum(copies) AS copies"),
                expr("max(records) AS records"),
                expr("max(accepted) AS accepted"),
            )
            .select("file_id", "feed", "copies", "records", "accepted")
        )
