"""Lossless readers and writers for CSV files that share a header."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from starloom.functions.sql_text import identifier, literal
from starloom.operators.gates import GateError
from starloom.operators.joins import lookup
from starloom.operators.numbering import (
    POSITION_BITS,
    position_in_partition,
    with_running_total,
)
from starloom.sources.tables import ROW_ID

# A file with quoted line breaks cannot be split, so part files are kept small enough for one task.
MAX_RECORDS_PER_FILE = 1_000_000

# Quotes are escaped by doubling. The last option stops the reader from dropping quoted NULs.
_CSV_OPTIONS = {"header": True, "escape": '"', "charToEscapeQuoteEscaping": '"'}


def read_csv(spark: SparkSession, path: str, multiline: bool = True) -> DataFrame:
    """Read all columns as strings named by the header; raise if headers differ between files.

    LF and CRLF line endings can be mixed within a file. A trailing CR in a record's last non-empty
    field is treated as part of the line ending. For duplicate column names, only the first is read.
    Spark cannot distinguish names that differ only in case, so all but the lowercase or first one
    get a position suffix. If no field has a line break, disable `multiline` to split large files.
    """
    header, has_leading_crlf = _read_common_header(spark, path)
    raw_cols = [f"_c{index}" for index in range(len(header))]
    reader = spark.read.options(**_CSV_OPTIONS, multiLine=multiline, lineSep="\n")
    df = reader.schema(", ".join(f"{column} string" for column in raw_cols)).csv(path)

    def strip_trailing_cr(column: str, next_col: str) -> str:
        stripped = f"nullif(left({column}, length({column}) - 1), '')"
        return f"if(endswith({column}, '\\r') AND {next_col} IS NULL, {stripped}, {column})"

    next_cols = [*raw_cols[1:], "NULL"]
    value_exprs = list(map(strip_trailing_cr, raw_cols, next_cols))
    df = df.filter(f"NOT (_c0 <=> '\\r' AND {next_cols[0]} IS NULL)")
    if has_leading_crlf:
        # Spark parsed a blank CRLF line as the header and the actual header as a data row.
        header_matches = [
            f"coalesce({expr}, '') = {literal(name)}"
            for expr, name in zip(value_exprs, header)
        ]
        df = df.filter(f"NOT ({' AND '.join(header_matches)})")
    names = _column_names(header)
    return df.selectExpr(
        *(f"{value_exprs[i]} AS {identifier(name)}" for i, name in names.items())
    )


def read_written_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read `write_csv` output as string columns, preserving every character."""
    return spark.read.options(**_CSV_OPTIONS, multiLine=True, enforceSchema=False).csv(
        path
    )


def read_typed_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read `write_csv` output, selecting columns by name and casting them to `schema`."""
    columns = [
        (identifier(field.name), field.dataType.simpleString()) for field in schema
    ]
    return read_written_csv(spark, path).selectExpr(
        *(f"CAST({name} AS {dtype}) AS {name}" for name, dtype in columns)
    )


def fingerprint_files(spark: SparkSession, path: str) -> str:
    """Hash the path, size and modification time of all files under `path`."""
    files_df = spark.read.format("binaryFile").load(path)
    return str(
        files_df.selectExpr(
            "bit_xor(xxhash64(path, length, modificationTime))"
        ).first()[0]
    )


def read_ordered_csv(
    spark: SparkSession, path: str, multiline: bool = True
) -> DataFrame:
    """Read string columns with a row ID ordered by file name, then by position in the file.

    Existing row IDs are preserved. Otherwise the ID combines the offset of the row's split, derived
    from file sizes alone, with its position in the scan, which avoids a shuffle. ID order is
    deterministic but the values depend on the splits, so write the result once and reuse that table.
    """
    df = read_csv(spark, path, multiline)
    if ROW_ID in df.columns:
        return df.withColumn(ROW_ID, col(ROW_ID).cast("bigint"))
    # No two splits of a file start within the same block of this size.
    conf = spark._jsparkSession.sessionState().conf()
    block_bytes = max(
        min(conf.filesMaxPartitionBytes(), conf.filesOpenCostInBytes()), 1
    )
    file_expr = "_metadata.file_path AS _file"
    files_df = spark.read.format("binaryFile").load(path)
    sizes_df = files_df.selectExpr(file_expr, f"length div {block_bytes} + 1 AS blocks")
    offsets_df = with_running_total(sizes_df, "_file", "blocks").selectExpr(
        "_file", "weight_before AS _start"
    )

    df = df.selectExpr(
        "*", file_expr, f"_metadata.file_block_start div {block_bytes} AS _block"
    )
    joined_df = lookup(
        df.withColumn("_position", position_in_partition()), offsets_df, ["_file"]
    )
    return joined_df.selectExpr(
        f"(_start + _block) * {1 << POSITION_BITS} + _position AS {ROW_ID}",
        "* EXCEPT (_file, _start, _block, _position)",
    )


def write_csv(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Overwrite `path` with CSV files with headers, preserving whitespace and microseconds."""
    df.write.mode("overwrite").partitionBy(*partition_by).options(
        **_CSV_OPTIONS,
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        timestampNTZFormat="yyyy-MM-dd HH:mm:ss.SSSSSS",
        timestampFormat="yyyy-MM-dd HH:mm:ss.SSSSSSXXXXX",
        maxRecordsPerFile=MAX_RECORDS_PER_FILE,
        partitionOverwriteMode="static",
    ).csv(path)


def _read_common_header(spark: SparkSession, path: str) -> tuple[list[str], bool]:
    """Return the header shared by all files and whether any has a blank CRLF line before it."""
    first_row = (
        spark.read.options(**{**_CSV_OPTIONS, "header": False}, multiLine=True)
        .csv(path)
        .first()
    )
    if not first_row:
        raise GateError(f"{path} has no header")
    header = [name or "" for name in first_row]
    expected_header = ",".join(header).split("\n")[0].replace('"', "").replace("\r", "")
    is_header = (
        f"replace(replace(value, '\"', ''), '\\r', '') = {literal(expected_header)}"
    )
    lines_df = spark.read.text(path, lineSep="\n").filter(
        "_metadata.file_block_start = 0"
    )
    header_positions_df = (
        lines_df.selectExpr(
            "_metadata.file_path", "value", "monotonically_increasing_id() AS place"
        )
        .groupBy("file_path")
        .agg(
            F.expr("min(if(value = '', NULL, place)) AS skipped"),
            F.expr("min(if(value IN ('', '\\r'), NULL, place)) AS first"),
            F.expr(f"min(if({is_header}, place, NULL)) AS header"),
        )
    )
    mismatched_file, has_leading_crlf = header_positions_df.selectExpr(
        "min(if(first <=> header, NULL, file_path))", "bool_or(skipped < first)"
    ).first()
    if mismatched_file:
        raise GateError(
            f"The header of {mismatched_file} does not conform to {expected_header}"
        )
    return header, bool(has_leading_crlf)


def _column_names(header: Sequence[str]) -> dict[int, str]:
    """Map the header index of each selected column to its output name."""
    names, seen = {}, set()
    for name in sorted(dict.fromkeys(header), key=lambda name: name != name.lower()):
        index = header.index(name)
        names[index] = (
            name if name and name.lower() not in seen else f"{name}_{index + 1}"
        )
        seen.add(name.lower())
    return dict(sorted(names.items()))
