"""Helpers for reshaping DataFrame columns."""

from collections.abc import Iterable, Mapping
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starloom.functions.sql_text import identifiers


def with_pushdown_barrier(df: DataFrame, *columns: str) -> DataFrame:
    """Block predicate pushdown on `columns` to avoid recomputing them. They move to the end.

    Catalyst pushes a filter below a projection by inlining the column's expression, so a range
    check on a parsed value would parse it three times. It cannot push a filter below the generator
    that produces the column, and a single-row generator stays within whole-stage codegen.
    """
    if not columns:
        return df
    columns_sql = identifiers(columns)
    return df.selectExpr(
        f"* EXCEPT ({columns_sql})", f"inline(array(struct({columns_sql})))"
    )


def applicable_renames(
    columns: Iterable[str], renames: Mapping[str, str]
) -> dict[str, str]:
    """Return the renames whose source name is in `columns`, matched case-sensitively.

    If several columns map to the same target name, only the leftmost is renamed.
    """
    applicable: dict[str, str] = {}
    for name in columns:
        if name in renames and renames[name] not in applicable.values():
            applicable[name] = renames[name]
    return applicable


def rename_exact(df: DataFrame, renames: Mapping[str, str]) -> DataFrame:
    """Rename columns case-sensitively (unlike `withColumnsRenamed`), ignoring missing columns."""
    applicable = applicable_renames(df.columns, renames)
    return df.toDF(*(applicable.get(name, name) for name in df.columns))


def union_with_label(tables: Mapping[object, DataFrame], label_col: str) -> DataFrame:
    """Union tables by column name, adding each one's key as `label_col`. Missing columns are null."""
    labelled_dfs = [
        df.select(lit(key).alias(label_col), "*") for key, df in tables.items()
    ]
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), labelled_dfs
    )


def literal_table(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    """Create a small DataFrame from `rows`, using Arrow so that reading it needs no Python worker."""
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )
