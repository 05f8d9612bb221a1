"""Parse CSV files with per-file headers, stored as one row per file with its content in `body`."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, expr, lit

from starloom.functions import cells, csv_text
from starloom.functions.sql_text import identifier, literals
from starloom.operators.columns import literal_table
from starloom.operators.gates import AcceptedHeaders
from starloom.operators.joins import lookup
from starloom.operators.numbering import add_row_numbers, with_running_total
from starloom.sources.tables import ROW_ID


def read_whole_files(spark: SparkSession, path: str) -> DataFrame:
    """Read the files under `path` as `file_id`, `url` and `body`, with IDs in file name order.

    Each file is loaded as one value, so this suits many small files; `read_csv` splits large ones.
    Spark's scan skips zero-byte files, so they are added back from the file listing.
    """
    files_df = spark.read.format("binaryFile").load(path)
    urls_df = literal_table(spark, zip(files_df.inputFiles()), "url string")
    file_ids_df = add_row_numbers(urls_df, ["url"], "file_id")
    non_empty_df = files_df.selectExpr(
        "input_file_name() AS url", "CAST(content AS string) AS body"
    )
    empty_df = file_ids_df.join(
        non_empty_df.select("url"), "url", "left_anti"
    ).withColumn("body", lit(""))
    return (
        lookup(non_empty_df, file_ids_df, ["url"])
        .unionByName(empty_df)
        .select("file_id", "url", "body")
    )


def with_header(files_df: DataFrame) -> DataFrame:
    """Add a `header` array of each file's column names in order, empty if it has no header."""
    files_df = files_df.withColumn("header", csv_text.header_line("body"))
    return files_df.withColumn(
        "header", coalesce(csv_text.split_fields("header"), array())
    )


def records(files_df: DataFrame, keep_empty_files: bool = False) -> DataFrame:
    """Explode `body` into one row per record, with a 1-based `record_no` and a `cells` array.

    With `keep_empty_files`, a file without records produces one row in which both are null.
    """
    explode_fn = "posexplode_outer" if keep_empty_files else "posexplode"
    return (
        files_df.withColumn("body", csv_text.lines("body"))
        .selectExpr(
            "*", f"{explode_fn}(slice(body, 2, size(body))) AS (record_no, cells)"
        )
        .drop("body")
        .withColumns(
            {
                "record_no": expr("record_no + 1L"),
                "cells": csv_text.split_fields("cells"),
            }
        )
    )


def parse_csv_records(
    files_df: DataFrame, columns: AcceptedHeaders, keep_empty_files: bool = False
) -> DataFrame:
    """Parse `body` into one row per record, with `record_no` and the requested `columns`.

    Each column is read from the leftmost header that exactly matches one of its accepted names.
    A value is null if it is missing or the file has no such column.
    """
    positions_sql = ", ".join(
        f"int(array_position(header, get(array_intersect(header, array({literals(aliases)})), 0)))"
        for aliases in columns.values()
    )
    indexed_df = with_header(files_df).selectExpr(
        "* EXCEPT (header)", f"array({positions_sql}) AS _places"
    )
    select_exprs = (
        f"get(cells, _places[{i}] - 1) AS {identifier(c)}"
        for i, c in enumerate(columns)
    )
    parsed_df = records(indexed_df, keep_empty_files).selectExpr(
        "* EXCEPT (_places, cells)", *select_exprs
    )
    return parsed_df.withColumns({name: cells.present(name) for name in columns})


def parse_csv_records_with_ids(
    files_df: DataFrame, columns: AcceptedHeaders
) -> DataFrame:
    """Apply `parse_csv_records` and add a row ID ordered by `file_id`, then by record number.

    `files_df` must have each file's record count in `records`. Offsets are computed from those
    counts alone, so the records themselves are not shuffled.
    """
    offsets_df = with_running_total(
        files_df.select("file_id", "records"), "file_id", "records"
    )
    joined_df = lookup(
        files_df.drop("records"),
        offsets_df.select("file_id", "weight_before"),
        ["file_id"],
    )
    return parse_csv_records(joined_df, columns).selectExpr(
        f"weight_before + record_no AS {ROW_ID}", "* EXCEPT (weight_before, record_no)"
    )
