"""Sketches, samples and robust ranges for statistics that are too expensive to compute exactly."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    expr,
    hll_sketch_agg,
    lit,
    percentile_approx,
    xxhash64,
)

from starloom.functions.clock import MICROS_PER_SECOND, period_start
from starloom.operators.columns import with_pushdown_barrier
from starloom.operators.sampling import stratified_sample
from starloom.operators.trimming import trim_outliers_iteratively
from starloom.sources.tables import ROW_ID
from starloom.trips.analysis import RAW_ROUTE_ALIASES
from starloom.trips.transform import (
    DURATION,
    ROUTE_COLUMNS,
    PICKUP_ZONE,
    clean_trips,
    get_trips_with_valid_pickup,
    filter_known_routes,
)
from starloom.workspace import checkpoint_with_metrics

# Limits the rank error to 0.1 percentage points.
QUANTILE_ACCURACY = 1000
# 2^14 registers: at most 16 KiB per sketch and a standard error of 0.8%.
HLL_PRECISION_BITS = 14


def estimate_duration_quantiles(
    raw_df: DataFrame, percentiles: Sequence[int] = (25, 50, 75, 95, 99)
) -> DataFrame:
    """Estimate quantiles of the cleaned trip duration per pickup zone using mergeable sketches."""
    fractions = [percentile / 100 for percentile in percentiles]
    return (
        clean_trips(raw_df)
        .groupBy(PICKUP_ZONE)
        .agg(
            expr("count(*) AS trips"),
            lit(list(percentiles)).alias("percent"),
            percentile_approx(DURATION, fractions, QUANTILE_ACCURACY).alias("minutes"),
        )
        .selectExpr(PICKUP_ZONE, "trips", "inline(arrays_zip(percent, minutes))")
        .select(PICKUP_ZONE, "percent", "trips", "minutes")
    )


def build_daily_route_sketches(raw_df: DataFrame) -> DataFrame:
    """Compute the trip count and a HyperLogLog sketch of routes for each pickup date."""
    return (
        filter_known_routes(get_trips_with_valid_pickup(raw_df))
        .groupBy(period_start("pickup_datetime", "day").alias("day"))
        .agg(
            expr("count(*) AS trips"),
            hll_sketch_agg(xxhash64(*ROUTE_COLUMNS), HLL_PRECISION_BITS).alias(
                "sketch"
            ),
        )
    )


def estimate_distinct_routes(daily_sketches: DataFrame) -> DataFrame:
    """Roll up trips and estimated distinct routes by day, week and month without a trip rescan."""
    return (
        daily_sketches.withColumns(
            {name: period_start("day", name) for name in ("week", "month")}
        )
        .unpivot(
            ["trips", "sketch"], ["day", "week", "month"], "period", "period_start"
        )
        .groupBy("period", "period_start")
        .agg(
            expr("sum(trips) AS trips"),
            expr("hll_sketch_estimate(hll_union_agg(sketch)) AS routes"),
        )
    )


def find_frequent_routes(raw_df: DataFrame, min_share: float = 0.0015) -> DataFrame:
    """Return routes that account for at least `min_share` of all trips with a known route.

    Each task keeps one counter per route it sees. For zone pairs, this is as compact as a frequency
    sketch and needs no second scan, so the reported counts are exact.
    """
    counts = (
        filter_known_routes(clean_trips(raw_df))
        .groupBy(*ROUTE_COLUMNS)
        .agg(expr("count(*) AS trips"))
    )
    counts, totals = checkpoint_with_metrics(counts, trips="coalesce(sum(trips), 0)")
    return counts.filter(col("trips") >= min_share * totals["trips"]).selectExpr(
        *RAW_ROUTE_ALIASES,
        "trips AS estimated_trips",
        f"{totals['trips']}L AS total_trips",
    )


def sample_stratified_by_zone(
    raw_df: DataFrame, one_in_n: int = 100, seed: int = 0
) -> DataFrame:
    """Draw a reproducible sample of cleaned trips, stratified by pickup zone."""
    trips = clean_trips(raw_df).select(PICKUP_ZONE, ROW_ID, "fare_amount")
    return stratified_sample(trips, [PICKUP_ZONE], ROW_ID, one_in_n, seed).selectExpr(
        PICKUP_ZONE,
        "draw_no",
        ROW_ID,
        "fare_amount",
        "stratum_rows AS zone_trips",
        "weight",
    )


def compute_trimmed_duration_ranges(raw_df: DataFrame) -> DataFrame:
    """Compute the range of uncapped durations per pickup zone after iterative outlier removal."""
    trips = with_pushdown_barrier(clean_trips(raw_df), "elapsed_micros").filter(
        "elapsed_micros > 0"
    )
    output_cols = {
        "min_seconds": "lowest",
        "max_seconds": "highest",
        "mean_seconds": "mean",
    }
    return trim_outliers_iteratively(trips, PICKUP_ZONE, "elapsed_micros").selectExpr(
        PICKUP_ZONE,
        "observations AS trips",
        "kept",
        "passes AS rounds",
        *(
            f"{micros} / {MICROS_PER_SECOND} AS {name}"
            for name, micros in output_cols.items()
        ),
    )
