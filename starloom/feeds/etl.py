"""Build star schemas directly from multiple source files with differing headers.

Input is ordered by `file_id`, then by record position within the file. A column absent from a file
is treated as missing in all of that file's records.
"""

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import isnotnull

from starloom.epidemic import etl as epidemic
from starloom.epidemic.panel import REQUIRED_COLUMNS
from starloom.feeds import intake
from starloom.feeds.rules import has_required_headers
from starloom.happiness import etl as happiness
from starloom.happiness import scores
from starloom.operators.gates import AcceptedHeaders, GateError, exact_headers
from starloom.plans.stages import StageResult
from starloom.sources import filesystem
from starloom.sources.bodies import parse_csv_records_with_ids
from starloom.sources.stored import write_table
from starloom.trips import etl as trips
from starloom.trips.cleaning import CORE_COLUMNS, clean
from starloom.trips.transform import transform

log = logging.getLogger(__name__)


def trip_star(files: DataFrame, folder: str) -> StageResult:
    """Land valid trip files and overwrite the trip star schema; facts keep their `file_id`."""
    landing = intake.land_files(files, "trips", folder)
    raw = _parse_landed_records(
        files, landing, exact_headers(CORE_COLUMNS), f"{folder}/fact_trips"
    )
    transformed = write_table(transform(clean(raw)), f"{folder}/transformed")
    load_result = trips.load_stage(
        transformed.read(files.sparkSession), folder, carried=("file_id",)
    )
    return _with_rejected_files(load_result, landing)


def epidemic_star(files: DataFrame, folder: str) -> StageResult:
    """Land valid epidemic files and overwrite the epidemic star schema."""
    spark = files.sparkSession
    landing = intake.land_files(files, "epidemic", folder)
    raw = _parse_landed_records(
        files, landing, exact_headers(REQUIRED_COLUMNS), f"{folder}/fact_epidemic"
    )
    cleaned = epidemic.clean_stage(raw, folder).tables["cleaned"]
    transformed = epidemic.transform_stage(cleaned.read(spark), folder).tables[
        "transformed"
    ]
    return _with_rejected_files(
        epidemic.load_stage(transformed.read(spark), folder), landing
    )


def build_happiness_star(files: DataFrame, folder: str) -> StageResult:
    """Land valid happiness files and overwrite the happiness star schema.

    A valid file meets the minimum row count and has a year and accepted name and score columns. If
    any year has no valid file, the run fails and the existing star schema is left unchanged.
    """
    spark = files.sparkSession
    is_usable = has_required_headers("happiness") & isnotnull("report_year")
    landing = intake.land_files_by_year(files, folder, also_required=is_usable)
    if not landing.report["years"]:
        rejected_path = landing.tables["rejected"].path
        raise GateError(
            f"Not all of {scores.YEARS} have a usable happiness file; see {rejected_path}"
        )
    headers = scores.PUBLISHED_HEADERS | scores.OPTIONAL_HEADERS
    raw = _parse_landed_records(
        files, landing, headers, f"{folder}/fact_happiness", "report_year AS year"
    )
    typed_df = scores.typed(raw.drop("file_id"))
    cleaned = write_table(
        scores.first_scores(typed_df.filter(scores.IS_USABLE)), f"{folder}/cleaned"
    )
    transformed = happiness.transform_stage(cleaned.read(spark), folder).tables[
        "transformed"
    ]
    return _with_rejected_files(
        happiness.load_stage(transformed.read(spark), folder), landing
    )


def _parse_landed_records(
    files: DataFrame,
    landing: StageResult,
    columns: AcceptedHeaders,
    fact_path: str,
    *passthrough_exprs: str,
) -> DataFrame:
    """Parse the landed files. If none landed and `fact_path` exists, raise to preserve its data."""
    if not landing.report["landed"]:
        message = f"No file passed its gate; see {landing.tables['rejected'].path}"
        if filesystem.exists(files.sparkSession, fact_path):
            raise GateError(f"{message}. The star stays as it is")
        log.error("%s. The star will be empty", message)
    landed = landing.tables["landed"].read(files.sparkSession)
    return parse_csv_records_with_ids(
        landed.selectExpr("file_id", "records", "body", *passthrough_exprs), columns
    )


def _with_rejected_files(load_result: StageResult, landing: StageResult) -> StageResult:
    """Add the rejected files table and the landing report to the load result."""
    tables = {**load_result.tables, "rejected": landing.tables["rejected"]}
    return StageResult(tables, {**load_result.report, "files": landing.report})
