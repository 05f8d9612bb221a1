"""Map cleaned trips to the warehouse schema, normalize payment codes and repair durations."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, lit, struct
from pyspark.sql.internal import InternalFunction

from starloom.functions import cells
from starloom.functions.clock import MICROS_PER_MINUTE, elapsed_micros
from starloom.operators.columns import (
    applicable_renames,
    with_pushdown_barrier,
    rename_exact,
)
from starloom.sources.tables import ROW_ID
from starloom.trips.cleaning import DROPOFF, PICKUP, clean
from starloom.trips.time_formats import get_timestamp_parser

# Maps the headers of the published files to warehouse column names.
PUBLISHED_RENAMES = {
    PICKUP: "pickup_datetime",
    DROPOFF: "dropoff_datetime",
    "PULocationID": "pickup_location_id",
    "DOLocationID": "dropoff_location_id",
    "RatecodeID": "rate_code_id",
    "VendorID": "vendor_id",
}
# Landing tables use the same headers in lowercase.
RENAMES = PUBLISHED_RENAMES | {
    old.lower(): new for old, new in PUBLISHED_RENAMES.items()
}

# Distance and dollar amounts. Missing or unparseable values default to 0.
MEASURE_COLUMNS = (
    "fare_amount",
    "trip_distance",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
    "total_amount",
    "congestion_surcharge",
)
TIMESTAMP_COLUMNS = ("pickup_datetime", "dropoff_datetime")
PICKUP_ZONE = "pickup_location_id"
ROUTE_COLUMNS = (PICKUP_ZONE, "dropoff_location_id")
DURATION = "trip_duration_minutes"
PREVIEW_COLUMNS = (
    *TIMESTAMP_COLUMNS,
    DURATION,
    "fare_amount",
    "trip_distance",
    "payment_type",
)
PREVIEW_ROWS = 3

MAX_MINUTES = 240
STRATEGIES = ("zero", "drop")

_MAX_MICROS = MAX_MINUTES * MICROS_PER_MINUTE
_DURATION_STEPS_PER_MINUTE = 10_000

DURATION_ANOMALIES = {
    "null_duration_rows": "count_if(elapsed_micros IS NULL)",
    "negative_duration_rows": "count_if(elapsed_micros < 0)",
    "excessive_duration_rows": f"count_if(elapsed_micros > {_MAX_MICROS})",
}


class TripTransformer:
    """Transforms a cleaned trips table, skipping steps whose column is absent.

    Strategy `zero` sets negative durations to 0, and `drop` removes those trips.
    Both set null durations to 0. For `time_format`, see `time_formats.get_timestamp_parser`.
    """

    def __init__(
        self,
        cleaned_df: DataFrame,
        strategy: str = "zero",
        time_format: str = "iso",
        renames: Mapping[str, str] = RENAMES,
    ):
        if strategy not in STRATEGIES:
            raise ValueError(
                f"The duration strategy must be one of {STRATEGIES}, not {strategy!r}"
            )
        self.strategy = strategy
        self._read_time = get_timestamp_parser(time_format)
        self.columns_renamed = applicable_renames(cleaned_df.columns, renames)
        self._renamed = rename_exact(cleaned_df, renames)
        self.measures_cast = [
            name for name in MEASURE_COLUMNS if name in self._renamed.columns
        ]
        self.columns_skipped = [
            name
            for name in (*PUBLISHED_RENAMES, *MEASURE_COLUMNS)
            if PUBLISHED_RENAMES.get(name, name) not in self._renamed.columns
        ]
        self._has_duration = all(
            name in self._renamed.columns for name in TIMESTAMP_COLUMNS
        )
        self._text = [name for name, dtype in self._renamed.dtypes if dtype == "string"]
        self._fallible = [
            name
            for name in (*TIMESTAMP_COLUMNS, *MEASURE_COLUMNS)
            if name in self._text
        ]

    def typed(self, keep_raw: bool = False) -> DataFrame:
        """Parse string columns and add `elapsed_micros`, without filling nulls or repairing values.

        With `keep_raw`, also retain the raw string of each timestamp and measure for `metrics`.
        """
        parsers = dict.fromkeys(TIMESTAMP_COLUMNS, self._read_time) | dict.fromkeys(
            MEASURE_COLUMNS, cells.number
        )
        parsers["payment_type"] = cells.code
        columns = {name: parsers.get(name, cells.present)(name) for name in self._text}
        if keep_raw:
            columns |= {f"_{name}": cells.present(name) for name in self._fallible}
        elapsed = elapsed_micros(*TIMESTAMP_COLUMNS) if self._has_duration else lit(0.0)
        return self._renamed.withColumns(columns).withColumn("elapsed_micros", elapsed)

    def metrics(self) -> dict[str, str]:
        """Return SQL aggregates counting rows, anomalies and parse failures in `typed(keep_raw=True)`."""
        parse_failures = {
            f"unreadable_{name}": f"count_if(_{name} IS NOT NULL AND {name} IS NULL)"
            for name in self._fallible
        }
        return {"input_rows": "count(*)", **DURATION_ANOMALIES, **parse_failures}

    def repaired(self, typed_df: DataFrame) -> DataFrame:
        """Apply the strategy to `typed_df`, fill null measures with 0 and add the duration."""
        typed_df = typed_df.drop(*(f"_{name}" for name in self._fallible))
        if self.strategy == "drop":
            typed_df = typed_df.filter("coalesce(elapsed_micros, 0) >= 0")
        filled_measures = {
            name: expr(f"coalesce(double({name}), 0)") for name in self.measures_cast
        }
        return typed_df.withColumns({**filled_measures, DURATION: _repaired_minutes()})


def transform(cleaned_df: DataFrame, strategy: str = "zero") -> DataFrame:
    """Rename and cast the columns of cleaned trips and add `trip_duration_minutes`."""
    transformer = TripTransformer(cleaned_df, strategy)
    return transformer.repaired(transformer.typed()).drop("elapsed_micros")


def compute_retention(input_rows: int, final_rows: int) -> dict:
    """Return the removed and final row counts and the percentage of rows retained."""
    return {
        "rows_removed": input_rows - final_rows,
        "final_rows": final_rows,
        "retention_pct": round(100 * final_rows / input_rows, 2) if input_rows else 0.0,
    }


def preview(transformed_df: DataFrame, num_rows: int = PREVIEW_ROWS) -> DataFrame:
    """Return the preview columns of the first `num_rows` trips for manual inspection."""
    columns = [name for name in PREVIEW_COLUMNS if name in transformed_df.columns]
    return transformed_df.orderBy(ROW_ID).limit(num_rows).select(ROW_ID, *columns)


def preview_aggregate(transformed_df: DataFrame) -> Column:
    """Return an aggregate that collects the `preview` rows and can be observed during a write."""
    columns = [name for name in PREVIEW_COLUMNS if name in transformed_df.columns]
    return InternalFunction.collect_top_k(struct(ROW_ID, *columns), PREVIEW_ROWS, True)


def clean_trips(raw_df: DataFrame) -> DataFrame:
    """Clean and transform raw trips, keeping the unrepaired `elapsed_micros` for analysis."""
    transformer = TripTransformer(clean(raw_df))
    return transformer.repaired(transformer.typed())


def get_trips_with_valid_pickup(raw_df: DataFrame) -> DataFrame:
    """Return clean trips with a valid pickup timestamp."""
    return with_pushdown_barrier(clean_trips(raw_df), "pickup_datetime").filter(
        "pickup_datetime IS NOT NULL"
    )


def get_trips_with_valid_duration(raw_df: DataFrame) -> DataFrame:
    """Return clean trips with a valid duration, adding its unrounded value as `minutes`."""
    trips_df = with_minutes(
        with_pushdown_barrier(clean_trips(raw_df), *TIMESTAMP_COLUMNS, "elapsed_micros")
    )
    return trips_df.filter("minutes IS NOT NULL")


def with_minutes(trips_df: DataFrame) -> DataFrame:
    """Add the unrounded duration of clean trips as `minutes`; null outside (0, `MAX_MINUTES`]."""
    is_valid = f"elapsed_micros > 0 AND elapsed_micros <= {_MAX_MICROS}"
    return trips_df.selectExpr(
        "*", f"if({is_valid}, elapsed_micros / {MICROS_PER_MINUTE}, NULL) AS minutes"
    )


def filter_known_routes(trips_df: DataFrame) -> DataFrame:
    """Keep trips with non-null pickup and dropoff location IDs."""
    return trips_df.filter(
        "pickup_location_id IS NOT NULL AND dropoff_location_id IS NOT NULL"
    )


def _repaired_minutes() -> Column:
    """Clamp to [0, `MAX_MINUTES`] and round half to even at four decimals; `greatest` maps null to 0."""
    clamped_micros = f"least(greatest(elapsed_micros, 0), {_MAX_MICROS})"
    step_micros = MICROS_PER_MINUTE // _DURATION_STEPS_PER_MINUTE
    return expr(
        f"rint({clamped_micros} / {step_micros}) / {_DURATION_STEPS_PER_MINUTE}"
    )
