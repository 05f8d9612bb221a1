"""Fetch a remote CSV table as a single download or through offset pagination."""

from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, format_string, least, lit, struct

from starloom.functions.sql_text import identifier
from starloom.operators.columns import literal_table
from starloom.operators.gates import GateError, exact_headers
from starloom.operators.joins import lookup
from starloom.operators.numbering import with_running_total
from starloom.sources.bodies import parse_csv_records, with_header
from starloom.sources.remote import (
    FetchResult,
    FetchOptions,
    Transport,
    fetch,
    over_network,
)
from starloom.sources.tables import ROW_ID

PAGE_ROWS = 50_000

# Pages are requested in batches that start small and grow, limiting requests past the last page.
_PAGE_BATCH_GROWTH_FACTOR = 6
_MAX_PAGES_PER_BATCH = 4096


def fetch_file(
    spark: SparkSession,
    url: str,
    folder: str,
    options: FetchOptions = FetchOptions(),
    transport: Transport = over_network,
) -> DataFrame:
    """Download one file to `folder` and return its parts; raise if every attempt fails."""
    request_df = literal_table(spark, [(0, url)], "file_id bigint, url string")
    result = fetch(request_df, folder, options, transport)
    _raise_on_failed_downloads(result.given_up(spark))
    return result.parts(spark)


def build_page_requests(
    spark: SparkSession, url: str, offsets: range, order_by: str = ":id"
) -> DataFrame:
    """Build a `url` per page, with its offset as `file_id`. The step of `offsets` is the page size.

    The endpoint must support `$limit` and `$offset`, plus `$order` to prevent overlapping pages.
    """
    offset = F.col("id")
    base_url = f"{url}{'&' if '?' in url else '?'}$order={quote(order_by, safe=':')}"
    limit = least(lit(offsets.step), offsets.stop - offset)
    page_url = concat(
        lit(base_url), format_string("&$limit=%d&$offset=%d", limit, offset)
    )
    offsets_df = spark.range(offsets.start, offsets.stop, offsets.step)
    return offsets_df.select(offset.alias("file_id"), page_url.alias("url"))


def fetch_pages(
    spark: SparkSession,
    url: str,
    folder: str,
    options: FetchOptions = FetchOptions(),
    transport: Transport = over_network,
    page_rows: int = PAGE_ROWS,
    row_limit: int | None = None,
) -> DataFrame:
    """Download pages up to the last page or `row_limit` and return their parts.

    The last page is the first whose row count differs from `page_rows`, which also handles sources
    that ignore pagination. A page that exhausts its retries raises instead of ending pagination.
    """
    result = FetchResult([], [])
    start = 0
    batch_size = 1
    while True:
        stop = start + batch_size * page_rows
        offsets = range(start, min(stop, row_limit or stop), page_rows)
        batch = fetch(
            build_page_requests(spark, url, offsets),
            f"{folder}/from-{start}",
            options,
            transport,
        )
        result.answers.extend(batch.answers)
        outcomes_df = batch.outcomes(spark)
        last_offset = (
            outcomes_df.filter(F.col("records") != page_rows)
            .agg(F.min("file_id"))
            .first()[0]
        )
        is_in_range = F.col("file_id") <= (stop if last_offset is None else last_offset)
        _raise_on_failed_downloads(batch.given_up(spark).filter(is_in_range))
        if last_offset is not None or offsets.stop == row_limit:
            return result.parts(spark).filter(is_in_range)
        if len(offsets) > 1 and _are_pages_identical(batch.parts(spark)):
            raise GateError(f"{url} sends the same page for every offset")
        start = stop
        batch_size = min(batch_size * _PAGE_BATCH_GROWTH_FACTOR, _MAX_PAGES_PER_BATCH)


def read_records(parts_df: DataFrame, position_col: str = ROW_ID) -> DataFrame:
    """Parse fetched parts into string columns, with a global 1-based row number in `position_col`.

    Column names come from the first part. Existing row IDs are kept; otherwise row numbers are used.
    """
    parts_df = parts_df.select(
        struct("file_id", "part").alias("_place"), "records", "body"
    )
    header_df = with_header(
        parts_df.filter("_place.file_id = 0 AND _place.part = 0")
    ).select("header")
    if not (header := header_df.first()["header"]):
        raise GateError("The source sent no header")
    offsets_df = with_running_total(parts_df.drop("body"), "_place", "records").drop(
        "records", "weight_total"
    )
    column_names = list(dict.fromkeys(name for name in header if name))
    parsed_df = parse_csv_records(
        lookup(parts_df.drop("records"), offsets_df, ["_place"]),
        exact_headers(column_names),
    )
    row_number = F.col("weight_before") + F.col("record_no")
    id_cols = {
        position_col: row_number,
        ROW_ID: F.col(ROW_ID).cast("bigint") if ROW_ID in column_names else row_number,
    }
    data_cols = (
        F.col(identifier(name)) for name in column_names if name not in id_cols
    )
    return parsed_df.select(
        *(col.alias(name) for name, col in id_cols.items()), *data_cols
    )


def _raise_on_failed_downloads(failures_df: DataFrame) -> None:
    if failure := failures_df.first():
        raise ConnectionError(
            f"Gave up on {failure.url} after {failure.attempt} attempts"
        )


def _are_pages_identical(parts_df: DataFrame) -> bool:
    return (
        parts_df.filter("part = 0")
        .selectExpr("min(hash(body)) = max(hash(body))")
        .first()[0]
    )
