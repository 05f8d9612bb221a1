"""Graph analysis of trips, with zones as nodes and observed routes as edges."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from starloom.functions.clock import MICROS_PER_SECOND
from starloom.operators.graphs import page_rank, shortest_paths
from starloom.operators.order_statistics import exact_quantiles
from starloom.trips.transform import (
    ROUTE_COLUMNS,
    clean_trips,
    get_trips_with_valid_duration,
    filter_known_routes,
)
from starloom.workspace import checkpoint


def compute_zone_page_rank(raw_trips: DataFrame) -> DataFrame:
    """Compute each zone's PageRank, weighting edges by trip count."""
    route_counts = (
        filter_known_routes(clean_trips(raw_trips)).groupBy(*ROUTE_COLUMNS).count()
    )
    ranks = page_rank(route_counts.toDF("source", "target", "weight"))
    return ranks.toDF("location_id", "trips_out", "trips_in", "score")


def find_fastest_paths(raw_trips: DataFrame, min_trips: int = 3) -> DataFrame:
    """Find shortest paths between zones by median duration, using routes with at least `min_trips`.

    Costs are summed in microseconds, where doubles are exact, so rounding cannot break ties.
    """
    trips = filter_known_routes(get_trips_with_valid_duration(raw_trips)).filter(
        "pickup_location_id <> dropoff_location_id"
    )
    medians = exact_quantiles(trips, ROUTE_COLUMNS, "elapsed_micros", {"cost": 0.5})
    edges = medians.filter(col("observations") >= min_trips).select(
        *ROUTE_COLUMNS, "cost"
    )
    edges = checkpoint(edges.toDF("source", "target", "cost"))
    return (
        shortest_paths(edges)
        .join(
            edges.withColumnRenamed("cost", "direct_cost"), ["source", "target"], "left"
        )
        .selectExpr(
            "source AS from_location_id",
            "target AS to_location_id",
            f"cost / {MICROS_PER_SECOND} AS seconds",
            "hops AS links",
            f"direct_cost / {MICROS_PER_SECOND} AS direct_seconds",
        )
    )
