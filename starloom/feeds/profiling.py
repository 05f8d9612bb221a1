"""Source file profiling: column type inference and header drift detection."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from starloom.functions.sql_text import literals
from starloom.operators.joins import lookup
from starloom.operators.profiling import infer_types
from starloom.sources.bodies import records, with_header
from starloom.trips.cleaning import DROPOFF, PICKUP
from starloom.trips.transform import MEASURE_COLUMNS, PUBLISHED_RENAMES
from starloom.workspace import checkpoint


def infer_column_types(files: DataFrame) -> DataFrame:
    """Infer each file's column types from all of its records."""
    cells_df = (
        records(with_header(files.select("file_id", "body")), keep_empty_files=True)
        .selectExpr(
            "file_id",
            "record_no",
            "cells",
            "posexplode(header) AS (place, column_name)",
        )
        .selectExpr("*", "place + 1 AS position", "get(cells, place) AS cell")
    )
    return infer_types(
        cells_df, ["file_id", "position", "column_name"], "count(record_no)"
    )


def detect_header_drift(files: DataFrame) -> DataFrame:
    """Return each column's frequency and position range per feed, ignoring headerless files."""
    column_stats = checkpoint(
        with_header(files)
        .selectExpr(
            "file_id",
            "feed",
            "header",
            "explode(array_distinct(header)) AS column_name",
        )
        .withColumn("position", expr("int(array_position(header, column_name))"))
        .groupBy("feed", "column_name")
        .agg(
            expr("count(*) AS files"),
            expr("count_if(position = 1) AS files_led"),
            expr("min(position) AS min_position"),
            expr("max(position) AS max_position"),
            expr("min(file_id) AS first_file_id"),
        )
    )
    # Every header has exactly one first column, so `files_led` sums to the feed's header count.
    header_counts = column_stats.groupBy("feed").agg(expr("sum(files_led) AS headers"))
    return lookup(column_stats, header_counts, ["feed"]).selectExpr(
        "feed",
        "column_name",
        "files",
        "files / headers AS file_share",
        "min_position",
        "max_position",
        "first_file_id",
    )


def trip_header_mapping(files: DataFrame) -> DataFrame:
    """Report the renames and measure casts that the transform applies or skips per trip file."""

    def count_present_sql(names: Iterable[str]) -> str:
        return f"size(array_intersect(header, array({literals(names)})))"

    def list_missing_sql(names: Iterable[str]) -> str:
        return (
            f"array_join(array_except(array({literals(sorted(names))}), header), ',')"
        )

    return with_header(files.filter("feed = 'trips'")).selectExpr(
        "file_id",
        f"{count_present_sql(PUBLISHED_RENAMES)} AS columns_renamed",
        f"{list_missing_sql(PUBLISHED_RENAMES)} AS skipped_renames",
        f"{count_present_sql(MEASURE_COLUMNS)} AS measures_cast",
        f"{list_missing_sql(MEASURE_COLUMNS)} AS skipped_measures",
        f"{count_present_sql((PICKUP, DROPOFF))} = 2 AS has_duration",
    )
