"""Timestamp parsing and format inference for trip exports."""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    get,
    lit,
    min_by,
    when,
)

from starloom.functions import cells
from starloom.operators.joins import lookup
from starloom.sources.tables import ROW_ID
from starloom.trips.cleaning import DROPOFF, PICKUP

# Parses the named column as a timestamp.
TimestampParser = Callable[[str], Column]

INFER = "infer"

# Supported formats, identified by zero-based index in this order. No value matches more than one.
FORMATS: dict[str, TimestampParser] = {
    "iso": cells.time,
    "us": partial(
        cells.time_like,
        pattern="MM/dd/yyyy hh:mm:ss a",
        shape=r"\d\d/\d\d/(?!0000)\d{4} \d\d:\d\d:\d\d [AP]M",
    ),
    "slashes": partial(
        cells.time_like,
        pattern="yyyy/MM/dd HH:mm:ss",
        shape=r"(?!0000)\d{4}/\d\d/\d\d \d\d:\d\d:\d\d",
    ),
}
_TIMESTAMP_COLUMNS = {"pickup": PICKUP, "dropoff": DROPOFF}


def get_timestamp_parser(time_format: str) -> TimestampParser:
    """Return the parser for a format name, Spark datetime pattern or `INFER` (needs `with_formats`)."""
    if time_format == INFER:
        return _parse_with_inferred_format
    return FORMATS.get(time_format) or partial(cells.time_like, pattern=time_format)


def infer_formats(trips_df: DataFrame, export_keys: Sequence[str] = ()) -> DataFrame:
    """Infer each export's pickup and dropoff timestamp formats in a single aggregation.

    `*_format` is the format of the first value that matches any, even if most values use another.
    `*_unreadable` counts the non-missing values that fail to parse in that format. The `export_keys`
    columns identify an export; without them, all trips are treated as one export.
    """
    columns = {
        prefix: name
        for prefix, name in _TIMESTAMP_COLUMNS.items()
        if name in trips_df.columns
    }
    format_matches = {
        f"_{prefix}_fit": coalesce(
            *(
                when(parse(name).isNotNull(), i)
                for i, parse in enumerate(FORMATS.values())
            )
        )
        for prefix, name in columns.items()
    }
    agg_exprs = []
    for prefix, name in columns.items():
        matched = col(f"_{prefix}_fit")
        inferred_format = min_by(matched, when(matched.isNotNull(), col(ROW_ID)))
        parsed_count = get(
            array(*(count_if(matched == i) for i in range(len(FORMATS)))),
            inferred_format,
        )
        failed_count = count(cells.present(name)) - coalesce(parsed_count, lit(0))
        agg_exprs += [
            inferred_format.alias(f"{prefix}_format"),
            failed_count.alias(f"{prefix}_unreadable"),
        ]
    return trips_df.withColumns(format_matches).groupBy(*export_keys).agg(*agg_exprs)


def with_formats(
    trips_df: DataFrame, formats_df: DataFrame, export_keys: Sequence[str] = ()
) -> DataFrame:
    """Add each export's `pickup_format` and `dropoff_format` from `infer_formats` to its trips."""
    format_columns = [name for name in formats_df.columns if name.endswith("_format")]
    if export_keys:
        return lookup(
            trips_df, formats_df.select(*export_keys, *format_columns), export_keys
        )
    format_row = formats_df.first()
    return trips_df.withColumns(
        {name: lit(format_row[name]).cast("int") for name in format_columns}
    )


def _parse_with_inferred_format(name: str) -> Column:
    inferred_format = col(name.replace("_datetime", "_format"))
    parse_exprs = (
        when(inferred_format == i, parse(name))
        for i, parse in enumerate(FORMATS.values())
    )
    return coalesce(*parse_exprs)
