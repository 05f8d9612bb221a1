"""Profiling and type inference for the string columns of a raw table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, when

from starloom.functions import cells
from starloom.functions.sql_text import identifier
from starloom.operators.columns import literal_table

# Cell types, ordered from narrowest to widest.
_INTEGER, _NUMBER, _TEXT = range(3)


def profile_text_columns(raw_df: DataFrame) -> DataFrame:
    """Return missing, present, numeric and distinct counts and the top value per string column.

    A single scan counts the values in every column, so each distinct value is parsed only once.
    """
    string_cols = [name for name, dtype in raw_df.dtypes if dtype == "string"]
    value_counts = (
        raw_df.unpivot(
            [], [identifier(name) for name in string_cols], "column_name", "cell"
        )
        .groupBy("column_name", "cell")
        .agg(expr("count(*) AS cells"))
    )
    placeholders = literal_table(
        raw_df.sparkSession,
        [(name, "", 0) for name in string_cols],
        "column_name string, cell string, cells bigint",
    )
    return (
        value_counts.unionByName(placeholders)
        .withColumns({"cell": cells.present("cell"), "number": cells.number("cell")})
        .groupBy("column_name")
        .agg(
            expr("sum(if(cell IS NULL, cells, 0)) AS missing_cells"),
            expr("sum(if(cell IS NULL, 0, cells)) AS present_cells"),
            expr("sum(if(number IS NULL, 0, cells)) AS number_cells"),
            expr("count(cell) AS distinct_values"),
            expr("max(length(cell)) AS max_length"),
            expr("min_by(cell, if(cell IS NULL, NULL, (-cells, cell))) AS top_value"),
            expr("max(if(cell IS NULL, NULL, cells)) AS top_count"),
        )
    )


def infer_types(
    df: DataFrame, group_by: Sequence[str], count_sql: str = "count(*)"
) -> DataFrame:
    """Return `inferred_type`, `present_cells` and `missing_cells` for each group of `cell` values.

    The type is `bigint` if every cell is an integer, `double` if every present cell is numeric,
    and `string` otherwise or if there are no records. `count_sql` is the SQL that counts records.
    """
    cell_type = (
        when(cells.is_missing("cell"), None)
        .when(cells.number("cell").isNull(), _TEXT)
        .when(expr("contains(cell, '.')") | cells.integer("cell").isNull(), _NUMBER)
        .otherwise(_INTEGER)
    )
    inferred_type = f"""
        CASE WHEN max(kind) = {_TEXT} OR {count_sql} = 0 THEN 'string'
        WHEN max(kind) = {_INTEGER} AND count(kind) = {count_sql} THEN 'bigint'
        ELSE 'double' END"""
    return (
        df.withColumn("kind", cell_type)
        .groupBy(*group_by)
        .agg(
            expr(f"{inferred_type} AS inferred_type"),
            expr("count(kind) AS present_cells"),
            expr(f"{count_sql} - count(kind) AS missing_cells"),
        )
    )


def with_inferred_types(raw_df: DataFrame) -> DataFrame:
    """Cast each string column to its inferred type, converting missing cells to null."""
    string_cols = [
        identifier(name) for name, dtype in raw_df.dtypes if dtype == "string"
    ]
    types = infer_types(
        raw_df.unpivot([], string_cols, "name", "cell"), ["name"]
    ).collect()
    parsers = {"bigint": cells.integer, "double": cells.number, "string": cells.present}
    return raw_df.withColumns(
        {row.name: parsers[row.inferred_type](row.name) for row in types}
    )
