"""Land source files that pass their feed's validation and report the rejected ones."""

import logging
from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_join, col, expr, lit, when

from starloom.epidemic import panel
from starloom.feeds.rules import missing_epidemic_columns, with_validation_result
from starloom.functions import cells
from starloom.happiness.scores import YEARS
from starloom.operators.gates import exact_headers
from starloom.plans.stages import StageResult
from starloom.sources import filesystem
from starloom.sources.bodies import parse_csv_records
from starloom.sources.remote import DEFAULT_TIMEOUT_SECONDS
from starloom.sources.stored import write_accepted_and_rejected

log = logging.getLogger(__name__)

# Overrides for feeds that use a shorter request timeout than the default.
TIMEOUT_SECONDS = {"happiness": 30}


def with_timeouts(
    files: DataFrame, timeouts: dict[str, float] = TIMEOUT_SECONDS
) -> DataFrame:
    """Add a `timeout_seconds` column with the request timeout for each file's feed."""
    timeout = lit(float(DEFAULT_TIMEOUT_SECONDS))
    for feed, seconds in timeouts.items():
        timeout = when(col("feed") == feed, float(seconds)).otherwise(timeout)
    return files.withColumn("timeout_seconds", timeout)


def land_files(
    files: DataFrame,
    feed: str,
    folder: str,
    partition_by: Sequence[str] = (),
    also_required: Column | bool = True,
) -> StageResult:
    """Validate a feed's files and overwrite its landing tables.

    `landed` contains the valid files in full. `rejected` lists the others without their bodies.
    Both include each file's `header` and record count (`records`).
    """
    validated = with_validation_result(files.filter(col("feed") == feed))
    validated = validated.withColumn("accepted", col("accepted") & also_required)
    validated = validated.withColumn("body", expr("if(accepted, body, NULL)"))
    landed, rejected = write_accepted_and_rejected(
        validated, col("accepted"), f"{folder}/{feed}_files", partition_by
    )
    if rejected.rows:
        log.warning(
            "%d %s files failed; they are listed in %s",
            rejected.rows,
            feed,
            rejected.path,
        )
    report = {
        "landing_path": landed.path,
        "landed": landed.rows,
        "rejected": rejected.rows,
    }
    return StageResult({"landed": landed, "rejected": rejected}, report)


def land_files_by_year(
    files: DataFrame,
    folder: str,
    years: Collection[int] = YEARS,
    also_required: Column | bool = True,
) -> StageResult:
    """Land the happiness files by year, and publish each year's path in `happiness_years.json`.

    The map is left empty unless every one of `years` has a passing file.
    """
    spark = files.sparkSession
    landing = land_files(files, "happiness", folder, ["report_year"], also_required)
    landed = landing.tables["landed"]
    matching_files = landed.read(spark).filter(col("report_year").isin(*years))
    has_all_years = matching_files.select("report_year").distinct().count() == len(
        years
    )
    paths = (
        {year: f"{landed.path}/report_year={year}" for year in years}
        if has_all_years
        else {}
    )
    if not has_all_years:
        log.warning(
            "No year is published, because not all of %s have a passing file", years
        )
    if has_all_years or filesystem.exists(spark, f"{folder}/happiness_years.json"):
        filesystem.write_json(spark, f"{folder}/happiness_years.json", paths)
    return StageResult(landing.tables, {**landing.report, "years": paths})


def profile_epidemic_files(landed: DataFrame, rejected: DataFrame) -> DataFrame:
    """Profile each epidemic file: row count, countries and dates if valid, else missing columns."""
    profiles = (
        parse_csv_records(
            landed.select("file_id", "body"),
            exact_headers(panel.KEY),
            keep_empty_files=True,
        )
        .withColumn("date", cells.date("date"))
        .groupBy("file_id", expr("true AS passed"), expr("'' AS missing_columns"))
        .agg(
            expr("count(record_no) AS row_count"),
            expr("count(DISTINCT iso_code) AS countries"),
            expr("min(date) AS first_date"),
            expr("max(date) AS last_date"),
        )
    )
    missing_columns = array_join(missing_epidemic_columns(), ",").alias(
        "missing_columns"
    )
    failures = rejected.select("file_id", expr("false AS passed"), missing_columns)
    return profiles.unionByName(failures, allowMissingColumns=True)


def profile_happiness_files(landed: DataFrame, rejected: DataFrame) -> DataFrame:
    """Return the year, column names, row count and validation result of each happiness file."""
    return landed.unionByName(rejected).selectExpr(
        "file_id",
        "report_year",
        "if(size(header) > 0, array_join(header, '|'), NULL) AS column_names",
        "size(header) AS column_count",
        "records AS row_count",
        "accepted AS passed",
    )
