"""Validation rules for cleaning raw trips."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, greatest, inline, lit

from starloom.functions import cells
from starloom.functions.geo import BoundingBox
from starloom.operators.columns import with_pushdown_barrier
from starloom.operators.gates import exact_headers, require_columns
from starloom.operators.rules import first_failed_rule, funnel_steps_sql

PICKUP = "tpep_pickup_datetime"
DROPOFF = "tpep_dropoff_datetime"
CRITICAL_COLUMNS = ("fare_amount", "trip_distance", PICKUP)
# Raw columns used to build the star schema.
CORE_COLUMNS = (
    PICKUP,
    DROPOFF,
    "passenger_count",
    "trip_distance",
    "payment_type",
    "fare_amount",
)
COORDINATE_COLUMNS = (
    "pickup_latitude",
    "pickup_longitude",
    "dropoff_latitude",
    "dropoff_longitude",
)

CITY_BOUNDS = BoundingBox(
    south=40.4,
    north=41.0,
    west=-74.3,
    east=-73.5,
    miles_per_latitude=69,
    miles_per_longitude=52.4,
)


@dataclass(frozen=True)
class Limits:
    """Valid ranges for fare (dollars) and distance (miles), plus an optional service area.

    Lower bounds are exclusive. Upper bounds are exclusive unless `keep_upper_ends` is set.
    """

    fare: tuple[float, float] = (0, 500)
    distance: tuple[float, float] = (0, 100)
    keep_upper_ends: bool = False
    area: BoundingBox | None = None


class TripCleaner:
    """Applies the cleaning rules to a raw table in order: `nulls`, `fare`, `distance`, `area`.

    Each rejected row is attributed to the first rule it fails. The pickup timestamp must be present
    but need not be parseable. The pickup column is required; fare and distance checks are skipped
    if their columns are missing.
    """

    def __init__(self, raw: DataFrame, limits: Limits = Limits()):
        coordinate_cols = COORDINATE_COLUMNS if limits.area else ()
        require_columns({"trips": raw}, exact_headers((PICKUP, *coordinate_cols)))
        self._numbers = {
            name: f"_{name}"
            for name in ("fare_amount", "trip_distance", *coordinate_cols)
            if name in raw.columns
        }
        parsed_df = raw.withColumns(
            {alias: cells.number(name) for name, alias in self._numbers.items()}
        )
        self._parsed = with_pushdown_barrier(parsed_df, *self._numbers.values())
        self._rules = _rules(raw.columns, limits)

    @property
    def rule_names(self) -> list[str]:
        return list(self._rules)

    def judged(self) -> DataFrame:
        """Return all rows with the parsed numeric columns and the first failed `rule`, if any."""
        return self._parsed.withColumn("rule", first_failed_rule(self._rules))

    def accepted(self, labeled_df: DataFrame | None = None) -> DataFrame:
        """Return valid rows with the checked numeric columns parsed and the rest unchanged."""
        valid_df = (self.judged() if labeled_df is None else labeled_df).filter(
            "rule IS NULL"
        )
        typed_df = valid_df.withColumns(
            {name: col(alias) for name, alias in self._numbers.items()}
        )
        return typed_df.drop("rule", *self._numbers.values())

    def as_received(self) -> DataFrame:
        """Return all rows with their raw values and the first failed `rule`, if any."""
        return self.judged().drop(*self._numbers.values())

    def funnel(self) -> DataFrame:
        """Return the input, removed and remaining row counts per rule and overall."""
        counts = self.judged().selectExpr(
            f"{funnel_steps_sql(self.rule_names)} AS steps"
        )
        return counts.select(inline("steps"))


def clean(raw: DataFrame, limits: Limits = Limits()) -> DataFrame:
    """Return the raw trips that pass every rule. Duplicates are not removed."""
    return TripCleaner(raw, limits).accepted()


def _rules(columns: list[str], limits: Limits) -> dict[str, Column]:
    def is_in_range(name: str, low: float, high: float) -> Column:
        upper_op = "<=" if limits.keep_upper_ends else "<"
        return expr(
            f"_{name} > double('{low}') AND _{name} {upper_op} double('{high}')"
        )

    missing_flags = [
        cells.is_missing(name) for name in CRITICAL_COLUMNS if name in columns
    ]
    rules = {"nulls": ~greatest(lit(False), *missing_flags)}
    if "fare_amount" in columns:
        rules["fare"] = is_in_range("fare_amount", *limits.fare)
    if "trip_distance" in columns:
        rules["distance"] = is_in_range("trip_distance", *limits.distance)
    if limits.area:
        pickup_in_area = limits.area.contains("_pickup_latitude", "_pickup_longitude")
        dropoff_in_area = limits.area.contains(
            "_dropoff_latitude", "_dropoff_longitude"
        )
        rules["area"] = pickup_in_area & dropoff_in_area
    return rules
