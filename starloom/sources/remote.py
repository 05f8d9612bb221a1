"""Download remote files in parallel on the executors, with timeouts and retries."""

import logging
import re
import sys
import time
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from http.client import HTTPException, IncompleteRead
from io import TextIOWrapper
from typing import TextIO
from urllib.error import HTTPError
from urllib.request import urlopen

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, when

from starloom.functions import csv_text
from starloom.operators.dedup import keep_first
from starloom.operators.joins import LookupTable, lookup
from starloom.sources.stored import StoredTable, write_table
from starloom.workspace import materialize, observe_metrics

# Pickle this module's task functions by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

log = logging.getLogger(__name__)

DEFAULT_TIMEOUT_SECONDS = 120
PART_CHARS = 4 * 1024 * 1024

# Takes requests (`file_id`, `url`, `timeout_seconds`) and the attempt number. Returns one row per
# `part` of each response `body`, with the request columns, `wait_seconds` and `http_status`, which
# is null if there was no response or it was truncated.
Transport = Callable[[DataFrame, int], DataFrame]

# Raw CSV bodies do not benefit from Parquet's encodings, so their size depends only on the codec.
_BODY_CODEC = "zstd"
_SUCCESS_CONDITION = (
    "(http_status < 400) IS TRUE AND (wait_seconds > timeout_seconds) IS NOT TRUE"
)
_RESPONSE_SCHEMA = pa.schema(
    {
        "http_status": "int32",
        "wait_seconds": "double",
        "part": "int32",
        "body": "string",
    }
)

# A quote opens a quoted field only at the start of a line or after a comma.
_CSV_RECORD_PATTERN = r'(?:[^"\n]++|(?<![^,\n])"(?:[^"]++|"")*+"|(?<=[^,\n])")*+\n'
_HEADER_REGEX = re.compile(rf"(?:\r?\n)*+{_CSV_RECORD_PATTERN}")
_COMPLETE_RECORDS_REGEX = re.compile(f"(?:{_CSV_RECORD_PATTERN})*+")


@dataclass(frozen=True)
class FetchOptions:
    """The maximum attempts per file, the request timeout and the delay between retries."""

    attempts: int = 3
    timeout_seconds: float = DEFAULT_TIMEOUT_SECONDS
    pause_seconds: float = 0.0


@dataclass(frozen=True)
class FetchResult:
    """The stored responses of each attempt, and the last response of each failed download."""

    answers: list[StoredTable]
    failures: list[StoredTable]

    def parts(self, spark: SparkSession) -> DataFrame:
        """Return each fetched file once, in parts. Each `body` has the header and complete records."""
        return _read_tables(spark, self.answers).filter("fetched")

    def given_up(self, spark: SparkSession) -> DataFrame:
        """Return the last response for each file that exhausted its retries."""
        return _read_tables(spark, self.failures)

    def outcomes(self, spark: SparkSession) -> DataFrame:
        """Return each file's last `attempt`, response metadata, `fetched` flag and record count."""
        responses_df = (
            self.parts(spark).unionByName(self.given_up(spark)).drop("part", "body")
        )
        by_file = responses_df.groupBy(
            *(name for name in responses_df.columns if name != "records")
        )
        return by_file.agg(F.sum("records").alias("records"))


def over_network(
    requests: DataFrame, attempt: int, part_chars: int = PART_CHARS
) -> DataFrame:
    """Download each `url`, distributing the requests across all cores of the cluster.

    Each download is streamed in parts of about `part_chars` characters, split on record boundaries.
    """

    def download_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for index, request in enumerate(
                batch.select(["url", "timeout_seconds"]).to_pylist()
            ):
                for response in _download(*request.values(), part_chars):
                    arrays = [
                        pa.array([value], dtype)
                        for value, dtype in zip(response, _RESPONSE_SCHEMA.types)
                    ]
                    columns = [*batch.slice(index, 1).columns, *arrays]
                    yield pa.record_batch(
                        columns, [*batch.schema.names, *_RESPONSE_SCHEMA.names]
                    )

    num_partitions = requests.sparkSession.sparkContext.defaultParallelism
    response_ddl = "http_status int, wait_seconds double, part int, body string"
    partitioned_df = requests.repartition(num_partitions, "file_id")
    return partitioned_df.mapInArrow(
        download_partition, f"{requests.schema.toDDL()}, {response_ddl}"
    )


def fetch(
    requests: DataFrame,
    folder: str,
    options: FetchOptions = FetchOptions(),
    transport: Transport = over_network,
) -> FetchResult:
    """Download every requested file, retrying failures as configured in `options`.

    An attempt fails on a missing or incomplete response, a status of 400 or above, or a timeout,
    which an optional `timeout_seconds` column sets per request. Each attempt is one Spark job that
    commits its responses under `folder`, so losing an executor repeats only that executor's
    requests. The bodies of failed responses are discarded.
    """
    if options.attempts < 1:
        raise ValueError("At least one attempt is needed")
    spark, response_tables = requests.sparkSession, []
    if "timeout_seconds" not in requests.columns:
        requests = requests.withColumn(
            "timeout_seconds", lit(float(options.timeout_seconds))
        )
    for attempt in range(1, options.attempts + 1):
        if attempt > 1:
            time.sleep(options.pause_seconds)
        responses_df = transport(requests, attempt).withColumn("attempt", lit(attempt))
        response_table, failure_table = _write_responses(
            responses_df, f"{folder}/attempt-{attempt}"
        )
        response_tables.append(response_table)
        if not failure_table.rows:
            break
        requests = failure_table.read(spark).select(*requests.columns)
    else:
        log.warning(
            "%d files failed %d times; see %s",
            failure_table.rows,
            options.attempts,
            failure_table.path,
        )
    return FetchResult(response_tables, [failure_table])


def fetch_from_log(
    files: DataFrame,
    response_log_df: DataFrame,
    folder: str,
    options: FetchOptions = FetchOptions(),
) -> FetchResult:
    """Replay `fetch` offline. `files` contains the requests along with their `body`.

    All attempts are first resolved from `response_log_df`, keeping the lowest `response_id` among
    duplicates. The bodies are then scanned once to write those whose request succeeded.
    """

    def replay_responses(requests: DataFrame, attempt: int) -> DataFrame:
        attempt_df = response_log_df.filter(F.col("attempt") == attempt)
        deduplicated_df = keep_first(attempt_df, ["file_id"], ["response_id"])
        responses_df = deduplicated_df.select("file_id", "http_status", "wait_seconds")
        return requests.join(responses_df, "file_id", "left").selectExpr(
            "*", "0 AS part", "'' AS body"
        )

    result = fetch(files.drop("body"), folder, options, replay_responses)
    fetched_lookup = LookupTable(
        result.parts(files.sparkSession).drop("body"), ["file_id"]
    )
    bodies_df = fetched_lookup.join(
        files.select("file_id", "body"), "inner", skewed=False
    )
    with_counts_df = bodies_df.withColumn("records", csv_text.record_count("body"))
    return FetchResult(
        [write_table(with_counts_df, f"{folder}/bodies")], result.failures
    )


def _write_responses(
    responses_df: DataFrame, path: str
) -> tuple[StoredTable, StoredTable]:
    """Write the responses with a `fetched` flag, then write the failures to a separate table."""
    spark = responses_df.sparkSession
    is_success = expr(_SUCCESS_CONDITION)
    payload_cols = {"body": F.col("body"), "records": csv_text.record_count("body")}
    responses_df = responses_df.withColumns(
        {name: when(is_success, col) for name, col in payload_cols.items()}
    )
    responses_df, observation = observe_metrics(
        responses_df.withColumn("fetched", is_success),
        broke_off="count_if(NOT fetched AND part > 0)",
    )
    response_table = write_table(
        responses_df, f"{path}/answers", compression=_BODY_CODEC
    )
    failure_table = write_table(
        response_table.read(spark).filter("NOT fetched"), f"{path}/failures"
    )
    if observation.get["broke_off"]:
        failed_ids_df = failure_table.read(spark).select("file_id")
        complete_df = lookup(
            response_table.read(spark), failed_ids_df, ["file_id"], "left_anti"
        )
        response_table = write_table(
            materialize(complete_df)[0], response_table.path, compression=_BODY_CODEC
        )
    return response_table, failure_table


def _read_tables(spark: SparkSession, tables: list[StoredTable]) -> DataFrame:
    return spark.read.schema(tables[0].schema).parquet(
        *(table.path for table in tables)
    )


def _download(url: str, timeout: float, part_chars: int) -> Iterator[tuple]:
    """Yield a `_RESPONSE_SCHEMA` row per part. On failure, yield a final row with a null body."""
    start_time, part_index = time.monotonic(), 0
    try:
        with urlopen(url, timeout=timeout) as response:
            wait_seconds = time.monotonic() - start_time
            stream = TextIOWrapper(response, "utf-8-sig", errors="replace", newline="")
            for body in _split_csv_stream(stream, part_chars):
                yield response.status or 200, wait_seconds, part_index, body
                part_index += 1
            if getattr(response, "length", None):
                raise IncompleteRead(b"", response.length)
    except HTTPError as error:
        yield error.code, time.monotonic() - start_time, part_index, None
    except (OSError, HTTPException, ValueError):
        yield None, None, part_index, None


def _split_csv_stream(stream: TextIO, part_chars: int) -> Iterator[str]:
    """Split a CSV stream on record boundaries, starting every part with the header."""
    header, buffer = "", stream.read(part_chars)
    while chunk := stream.read(part_chars):
        end = _COMPLETE_RECORDS_REGEX.match(buffer).end()
        if end and (header_match := _HEADER_REGEX.match(header or buffer)):
            yield header + buffer[:end]
            header, buffer = header_match[0], buffer[end:]
        buffer += chunk
    yield header + buffer
