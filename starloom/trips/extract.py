"""Full extraction from a paginated trip source that does not report a total record count."""

import logging

from pyspark.sql import SparkSession
from pyspark.sql.functions import expr

from starloom.operators.gates import MIN_ROWS
from starloom.plans.stages import StageResult
from starloom.sources.remote import FetchOptions, Transport, over_network
from starloom.sources.remote_csv import PAGE_ROWS, fetch_pages, read_records
from starloom.trips.etl import ingest_stage

log = logging.getLogger(__name__)

RETRY_DELAY_SECONDS = 5


def extract_paginated(
    spark: SparkSession,
    url: str,
    folder: str,
    options: FetchOptions = FetchOptions(pause_seconds=RETRY_DELAY_SECONDS),
    transport: Transport = over_network,
    page_size: int = PAGE_ROWS,
    min_rows: int = MIN_ROWS,
) -> StageResult:
    """Ingest all records and columns into `raw`, adding `page_no` and a per-page `record_no`.

    Existing data is overwritten only after all pages are fetched and total at least `min_rows`.
    """
    parts = fetch_pages(
        spark, url, f"{folder}/downloads", options, transport, page_size
    )
    pagination_cols = {
        "page_no": expr(f"(_position - 1) div {page_size} + 1"),
        "record_no": expr(f"(_position - 1) % {page_size} + 1"),
    }
    records = (
        read_records(parts, "_position").withColumns(pagination_cols).drop("_position")
    )
    raw = ingest_stage(records, folder, "parquet", min_rows=min_rows).tables["raw"]
    report = {
        "pages": raw.rows // page_size + 1,
        "records": raw.rows,
        "landing_path": raw.path,
    }
    log.info("Extracted trips: %s", report)
    return StageResult({"raw": raw}, report)
