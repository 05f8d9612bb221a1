"""Jobs that process the source files in the `feed_files` table in `data_dir`.

Output is written under `out_dir`, or by default under a new subdirectory of the shared directory.
"""

from pyspark.sql import DataFrame, SparkSession

from starloom.feeds import etl, intake, profiling, rules, trip_report
from starloom.operators.gates import exact_headers
from starloom.sources import remote
from starloom.sources.bodies import parse_csv_records
from starloom.sources.tables import read_table
from starloom.trips.cleaning import CORE_COLUMNS
from starloom.workspace import resolve_output_folder


def remote_csv_fetch(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    attempts: int = 3,
    timeout_seconds: float | None = None,
    pause_seconds: float = 0.0,
) -> DataFrame:
    """Fetch each file with retries, replaying responses from the `fetch_responses` log.

    Only successful responses are landed. Returns one row per file with its attempt count and last
    status. If `timeout_seconds` is not set, per-feed timeouts apply.
    """
    files = _files(spark, data_dir).select("file_id", "feed", "url", "body")
    options = remote.FetchOptions(
        attempts, timeout_seconds or remote.DEFAULT_TIMEOUT_SECONDS, pause_seconds
    )
    downloads = remote.fetch_from_log(
        files if timeout_seconds else intake.with_timeouts(files),
        read_table(spark, data_dir, "fetch_responses"),
        f"{resolve_output_folder(spark, out_dir)}/downloads",
        options,
    )
    return downloads.outcomes(spark).selectExpr(
        "file_id",
        "feed",
        "attempt AS attempts",
        "fetched",
        "http_status AS last_status",
        "records",
    )


def trips_ingest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Land trip files that meet the minimum row count and return their records' core columns.

    A file with fewer than 100 records is treated as a broken download and is reported, not landed.
    """
    landing = intake.land_files(
        _files(spark, data_dir), "trips", resolve_output_folder(spark, out_dir)
    )
    landed = landing.tables["landed"].read(spark).select("file_id", "body")
    return parse_csv_records(landed, exact_headers(CORE_COLUMNS))


def trip_files_etl(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build one star schema from all valid trip files, in file and record order.

    Each file is parsed using its own header. Fact rows keep their `file_id` for lineage.
    """
    load_result = etl.trip_star(
        _files(spark, data_dir), resolve_output_folder(spark, out_dir)
    )
    return load_result.tables["fact_trips"].read(spark)


def trip_files_run_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Transform all valid trip files and report per-file and overall metrics.

    The report includes counts of repaired durations and payment codes, the exact median duration,
    and each file's missing columns, so a source change can be traced to its `file_id`.
    """
    result = trip_report.transform_files(
        _files(spark, data_dir), resolve_output_folder(spark, out_dir)
    )
    return result.tables["run_report"].read(spark).drop("output_path")


def epidemic_files_etl(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build one star schema from all valid epidemic files and return its fact table."""
    load_result = etl.epidemic_star(
        _files(spark, data_dir), resolve_output_folder(spark, out_dir)
    )
    return load_result.tables["fact_epidemic"].read(spark)


def happiness_files_etl(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build one star schema from all valid happiness files and return its fact table.

    Fails without changing the existing star schema if any year has no file with usable headers.
    """
    load_result = etl.build_happiness_star(
        _files(spark, data_dir), resolve_output_folder(spark, out_dir)
    )
    return load_result.tables["fact_happiness"].read(spark)


def epidemic_ingest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Land the epidemic files that have every required column, and profile each file.

    Reports row count, country count and date range for valid files, and missing columns otherwise.
    """
    tables = intake.land_files(
        _files(spark, data_dir), "epidemic", resolve_output_folder(spark, out_dir)
    ).tables
    return intake.profile_epidemic_files(
        tables["landed"].read(spark), tables["rejected"].read(spark)
    )


def happiness_ingest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Land happiness files with enough rows, partitioned by year, and report each file's header.

    Paths are published only when every year has a file, since downstream stages compare years.
    """
    tables = intake.land_files_by_year(
        _files(spark, data_dir), resolve_output_folder(spark, out_dir)
    ).tables
    return intake.profile_happiness_files(
        tables["landed"].read(spark), tables["rejected"].read(spark)
    )


def file_row_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that every file is non-empty and meets its feed's minimum row count.

    Failures are returned instead of raised, so one run reports all broken downloads.
    """
    return rules.check_row_counts(_files(spark, data_dir))


def file_column_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check every file for the columns that its feed requires.

    Returns one row per file and required column, with the matching header, if any.
    """
    return rules.check_required_columns(_files(spark, data_dir))


def csv_type_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the type of every column of every file.

    All records are scanned, so one non-numeric value makes an otherwise numeric column text.
    """
    return profiling.infer_column_types(_files(spark, data_dir))


def csv_header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how column names and positions vary across each feed's files.

    A column present in only some files usually indicates schema drift at the source.
    """
    return profiling.detect_header_drift(_files(spark, data_dir))


def trip_header_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which renames and casts apply to each trip file.

    The transform silently skips missing columns; this report lists them.
    """
    return profiling.trip_header_mapping(_files(spark, data_dir))


def _files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "feed_files")
