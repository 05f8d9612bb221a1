"""Dimension tables built from distinct column values, with a surrogate key for each member."""

from collections.abc import Callable, Mapping, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.concurrency import run_concurrently
from starloom.operators.joins import LookupTable, lookup_metrics
from starloom.operators.numbering import add_row_numbers_with_metrics


class Dimension(NamedTuple):
    """A `table` whose first column is its surrogate key, with optional size metrics in `measured`."""

    table: DataFrame
    measured: Mapping | None = None


def assign_surrogate_keys(
    members_df: DataFrame, order_by: Sequence[str], id_col: str, id_offset: int = 0
) -> Dimension:
    """Number distinct members from `id_offset + 1`, collecting size metrics in the same pass."""
    metrics = lookup_metrics(members_df.columns)
    return Dimension(
        *add_row_numbers_with_metrics(
            members_df, order_by, id_col, id_offset, **metrics
        )
    )


def build_dimension_by_appearance(
    df: DataFrame, keys: Sequence[str], order_col: str, id_col: str, id_offset: int = 0
) -> Dimension:
    """Build a dimension, nulls included, numbered from `id_offset + 1` by minimum `order_col`."""
    first_seen_df = df.groupBy(*keys).agg(F.min(order_col).alias(order_col))
    dim_df, metrics = assign_surrogate_keys(
        first_seen_df, [order_col], id_col, id_offset
    )
    return Dimension(dim_df.drop(order_col), metrics)


def build_dimension_by_key(
    df: DataFrame, keys: Sequence[str], id_col: str
) -> Dimension:
    """Build a dimension numbered from 1 in ascending key order. Strings sort by code point."""
    return assign_surrogate_keys(df.select(*keys).distinct(), keys, id_col)


class Dimensions:
    """The dimension `tables` of a star schema, built concurrently and ready to join to its facts.

    `builders` maps each table name to its natural key columns and a function that builds it.
    """

    def __init__(
        self,
        spark: SparkSession,
        builders: Mapping[str, tuple[Sequence[str], Callable[[], Dimension]]],
    ):
        def build_with_lookup(keys: Sequence[str], build: Callable[[], Dimension]):
            dim_df, metrics = build()
            return dim_df, LookupTable(
                dim_df.select(dim_df.columns[0], *keys), keys, metrics
            )

        results = run_concurrently(
            spark,
            {
                name: partial(build_with_lookup, *spec)
                for name, spec in builders.items()
            },
        )
        self.tables = {name: dim_df for name, (dim_df, _) in results.items()}
        self._ids = [id_lookup for _, id_lookup in results.values()]

    def link(self, fact_df: DataFrame) -> DataFrame:
        """Join each dimension's surrogate key onto the fact table."""
        for id_lookup in self._ids:
            fact_df = id_lookup.join(fact_df)
        return fact_df
