"""Run streaming loads over an inbox of Parquet files, live or replayed from an archived table."""

import uuid
from abc import ABC, abstractmethod
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from threading import Lock
from types import MappingProxyType

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, lit, percentile_approx
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from starloom.sources import filesystem

DEFAULT_REPLAY_BATCHES = 3

_MIN_ROWS_PER_FILE = 20_000
_QUERY_START_LOCK = Lock()


class StreamingLoad(ABC):
    """Base class for streaming loads that store their tables and checkpoints under `folder`.

    `columns` lists the raw input columns. `settings` holds the Spark config applied at query start.
    """

    columns: Sequence[str] = ("*",)
    settings: Mapping[str, str] = MappingProxyType({})

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder

    @abstractmethod
    def writers(self, stream_df: DataFrame) -> Mapping[str, DataStreamWriter]:
        """Return the load's stream writers, keyed by name, without starting them."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output written so far."""


def read_inbox(
    spark: SparkSession, inbox_dir: str, schema: StructType | str
) -> DataFrame:
    """Stream Parquet files recursively from `inbox_dir` using an explicit schema."""
    return (
        spark.readStream.schema(schema)
        .option("recursiveFileLookup", True)
        .parquet(inbox_dir)
    )


def start(load: StreamingLoad, stream_df: DataFrame, **trigger) -> list[StreamingQuery]:
    """Start a load from its checkpoints, with a trigger such as `processingTime="1 minute"`."""
    writers = load.writers(stream_df)
    with _temporary_settings(stream_df.sparkSession, load.settings):
        return [
            writer.trigger(**trigger).start(
                checkpointLocation=f"{load.folder}/progress/{name}"
            )
            for name, writer in writers.items()
        ]


def process_available(load: StreamingLoad, stream_df: DataFrame) -> None:
    """Process all available data, then stop the queries."""
    queries = start(load, stream_df, availableNow=True)
    try:
        for query in queries:
            query.awaitTermination()
    finally:
        for query in queries:
            query.stop()


def replay(
    load: StreamingLoad,
    df: DataFrame,
    key_col: str,
    arrival_col: str,
    num_batches: int = DEFAULT_REPLAY_BATCHES,
) -> DataFrame:
    """Backfill a load with the rows of `df` whose `key_col` value is not yet in its inbox.

    The rows are split in one pass into similarly sized batches, ordered by `arrival_col`. Batches
    are moved into the inbox one at a time, and the load is started and stopped for each, as in a
    scheduled run. Rerunning therefore resumes where the last replay ended and picks up any rows
    added since. Returns the load's result.
    """
    df = pending_df = df.select(*load.columns)
    spark = df.sparkSession
    staging_dir = f"{load.folder}/waiting"
    inbox_dir = f"{load.folder}/inbox"
    if filesystem.exists(spark, inbox_dir):
        inbox_df = spark.read.schema(df.schema).parquet(
            inbox_dir, recursiveFileLookup=True
        )
        pending_df = df.join(inbox_df.select(key_col), key_col, "left_anti")
    _write_replay_batches(pending_df, arrival_col, num_batches, staging_dir)
    filesystem.make_folder(spark, inbox_dir)
    for batch_index in range(num_batches):
        if filesystem.exists(
            spark, batch_dir := f"{staging_dir}/delivery={batch_index}"
        ):
            filesystem.move(
                spark, batch_dir, f"{inbox_dir}/delivery-{uuid.uuid4().hex}"
            )
        process_available(load, read_inbox(spark, inbox_dir, df.schema))
    return load.result()


@contextmanager
def _temporary_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override the session config, which streaming queries copy at startup."""
    with _QUERY_START_LOCK:
        original_settings = {name: spark.conf.get(name) for name in settings}
        try:
            for name, value in settings.items():
                spark.conf.set(name, value)
            yield
        finally:
            for name, value in original_settings.items():
                spark.conf.set(name, value)


def _write_replay_batches(
    df: DataFrame, arrival_col: str, num_batches: int, path: str
) -> None:
    """Write each replay batch to its own partition, with enough files to use every core."""
    fractions = [i / num_batches for i in range(1, num_batches + 1)]
    quantiles = percentile_approx(arrival_col, fractions, 100).cast("array<string>")
    row_count, bounds = df.select(count("*"), quantiles).first()
    dtype = df.schema[arrival_col].dataType
    exceeded = (
        (col(arrival_col) > lit(b).cast(dtype)).cast("int") for b in (bounds or [])[:-1]
    )
    filesystem.claim_table_path(df.sparkSession, path)
    num_files = num_batches * df.sparkSession.sparkContext.defaultParallelism
    writer = df.withColumn("delivery", coalesce(sum(exceeded, lit(0)), lit(0))).write
    writer.option(
        "maxRecordsPerFile", max(row_count // num_files + 1, _MIN_ROWS_PER_FILE)
    ).parquet(path, mode="overwrite", partitionBy="delivery")
