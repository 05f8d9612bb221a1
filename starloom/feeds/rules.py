"""Per-feed validation rules for source files, with result tables that list every failure."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, size, when

from starloom.epidemic import panel
from starloom.functions import csv_text
from starloom.functions.sql_text import literal, literals
from starloom.happiness import scores
from starloom.operators.gates import MIN_ROWS, AcceptedHeaders, exact_headers
from starloom.sources.bodies import with_header
from starloom.trips.cleaning import PICKUP

REQUIRED_HEADERS: dict[str, AcceptedHeaders] = {
    "trips": exact_headers(
        (PICKUP, "fare_amount", "trip_distance", "payment_type", "passenger_count")
    ),
    "epidemic": exact_headers(panel.REQUIRED_COLUMNS),
    "happiness": scores.PUBLISHED_HEADERS,
}
# Feeds validated by row count; epidemic files are validated by their header instead.
SIZE_GATED_FEEDS = ("trips", "happiness")


def missing_epidemic_columns() -> Column:
    """Return the required epidemic columns missing from `header`, in their declared order."""
    return expr(f"array_except(array({literals(panel.REQUIRED_COLUMNS)}), header)")


def has_required_headers(feed: str) -> Column:
    """Check whether `header` has an accepted name for every column that the feed requires."""
    column_aliases = REQUIRED_HEADERS[feed].values()
    return expr(
        " AND ".join(
            f"arrays_overlap(header, array({literals(aliases)}))"
            for aliases in column_aliases
        )
    )


def with_validation_result(files: DataFrame, min_rows: int = MIN_ROWS) -> DataFrame:
    """Add each file's `header`, record count (`records`) and validation result (`accepted`)."""
    is_accepted = (
        when(
            expr(f"feed IN ({literals(SIZE_GATED_FEEDS)})"), col("records") >= min_rows
        )
        .when(expr("feed = 'epidemic'"), size(missing_epidemic_columns()) == 0)
        .otherwise(False)
    )
    files_with_counts = with_header(files).withColumn(
        "records", csv_text.record_count("body")
    )
    return files_with_counts.withColumn("accepted", is_accepted)


def check_row_counts(files: DataFrame, min_rows: int = MIN_ROWS) -> DataFrame:
    """Run the `non_empty` check on every file, and `min_rows` where the feed requires it."""
    min_rows_sql = f"if(feed IN ({literals(SIZE_GATED_FEEDS)}), {min_rows}L, NULL)"
    return (
        files.select("file_id", "feed", csv_text.record_count("body").alias("observed"))
        .selectExpr(
            "*",
            f"stack(2, 'non_empty', 1L, 'min_rows', {min_rows_sql}) AS (check_name, expected)",
        )
        .filter("expected IS NOT NULL")
        .select("file_id", "check_name", "feed", "observed", "expected")
        .withColumn("passed", expr("observed >= expected"))
    )


def check_required_columns(files: DataFrame) -> DataFrame:
    """Return the leftmost matching header, if any, for each file and required column."""

    def build_structs_sql(required: AcceptedHeaders) -> str:
        return ", ".join(
            f"({literal(name)} AS required_column, array({literals(headers)}) AS accepted)"
            for name, headers in required.items()
        )

    when_clauses = " ".join(
        f"WHEN {literal(feed)} THEN array({build_structs_sql(required)})"
        for feed, required in REQUIRED_HEADERS.items()
    )
    return (
        with_header(files)
        .selectExpr(
            "file_id", "feed", "header", f"inline(CASE feed {when_clauses} END)"
        )
        .withColumn("matched_header", expr("get(array_intersect(header, accepted), 0)"))
        .selectExpr(
            "file_id",
            "required_column",
            "feed",
            "matched_header",
            "int(array_position(header, matched_header)) AS position",
            "matched_header IS NOT NULL AS passed",
        )
    )
