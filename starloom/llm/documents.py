"""Helpers for joining results back to documents with any schema and null or duplicate ids."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, nullif, struct, xxhash64

# Document join key and corpus sort order: by id (nulls last), then by a hash of the text.
KEY = ["doc", "version"]

_NULL_ID_SENTINEL = 2**63 - 1


def key_columns() -> list[Column]:
    """Return the `KEY` columns. Rows share a key only if they have the same id and text."""
    doc_key = coalesce(col("doc_id").cast("long"), lit(_NULL_ID_SENTINEL))
    return [doc_key.alias("doc"), xxhash64("text").alias("version")]


def doc_id_from_key(doc_key: Column) -> Column:
    """Recover `doc_id` from a key's `doc` column, mapping the sentinel back to null."""
    return nullif(doc_key, lit(_NULL_ID_SENTINEL))


def seeded_hash(seed: int) -> Column:
    """Return a pseudorandom bigint per document, deterministic across runs and partitionings."""
    return xxhash64(lit(seed), col("doc_id").cast("long"), "text")


def nest_row(docs: DataFrame, *columns: Column | str) -> DataFrame:
    """Select `columns` and nest the original columns in a `row` struct to avoid name collisions."""
    return docs.select(*columns, struct("*").alias("row"))


def unnest_row(df: DataFrame, *extra_cols: str) -> DataFrame:
    """Restore the columns nested by `nest_row`, then add `extra_cols`, which win name conflicts."""
    original_cols = [
        name
        for name in df.schema["row"].dataType.names
        if name.lower() not in extra_cols
    ]
    return df.select(
        *(col("row")[name].alias(name) for name in original_cols), *extra_cols
    )
