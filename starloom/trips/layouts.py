"""Support for the legacy trip layout, which has coordinates instead of zone ids."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, expr

from starloom.functions import cells
from starloom.functions.geo import BoundingBox
from starloom.operators.columns import (
    with_pushdown_barrier,
    literal_table,
    union_with_label,
)
from starloom.operators.joins import lookup
from starloom.operators.kmeans import fit_k_means
from starloom.operators.nearest import NearestSiteIndex
from starloom.sources.stored import write_table
from starloom.sources.tables import ROW_ID
from starloom.trips.cleaning import CITY_BOUNDS, COORDINATE_COLUMNS, clean
from starloom.trips.transform import transform


def with_coordinates(trips: DataFrame) -> DataFrame:
    """Parse any coordinate columns present in `trips` as numbers."""
    return trips.withColumns(
        {c: cells.number(c) for c in COORDINATE_COLUMNS if c in trips.columns}
    )


def union_layouts(raw_by_layout: Mapping[str, DataFrame]) -> DataFrame:
    """Clean, transform and union raw tables. Columns missing from a `layout` are null, never 0."""
    transformed = {
        name: transform(with_coordinates(clean(df)))
        for name, df in raw_by_layout.items()
    }
    return union_with_label(transformed, "layout")


def assign_nearest_zones(
    raw_trips: DataFrame, zones: DataFrame, bounds: BoundingBox = CITY_BOUNDS
) -> DataFrame:
    """Add the zone with the nearest centre, and its distance in miles, for pickup and dropoff."""
    centres = zones.select("location_id", "center_latitude", "center_longitude")
    index = NearestSiteIndex(centres.toDF("site", "latitude", "longitude"), bounds)
    trips = with_coordinates(raw_trips.select(ROW_ID, *COORDINATE_COLUMNS))
    for prefix in ("pickup", "dropoff"):
        trips = index.locate(
            trips,
            f"{prefix}_latitude",
            f"{prefix}_longitude",
            f"{prefix}_location_id",
            f"{prefix}_miles",
        )
    return trips.drop(*COORDINATE_COLUMNS)


def cluster_pickup_hotspots(
    raw_trips: DataFrame,
    folder: str,
    num_clusters: int = 20,
    bounds: BoundingBox = CITY_BOUNDS,
) -> DataFrame:
    """Cluster the pickups within `bounds` using k-means, and write the centroids under `folder`."""
    point_columns = ["pickup_latitude", "pickup_longitude"]
    pickups = (
        with_pushdown_barrier(
            with_coordinates(raw_trips.select(ROW_ID, *point_columns)), *point_columns
        )
        .filter(bounds.contains(*point_columns))
        .withColumns(
            {
                "axes": expr("array(0, 1)"),
                "values": array(
                    bounds.miles_north(point_columns[0]),
                    bounds.miles_east(point_columns[1]),
                ),
            }
        )
    )
    model = fit_k_means(pickups, num_clusters)
    centroids = literal_table(
        raw_trips.sparkSession,
        [
            (cluster_id, *bounds.degrees(*mean))
            for cluster_id, mean in enumerate(model.means.tolist(), start=1)
        ],
        "hotspot int, center_latitude double, center_longitude double",
    )
    centroid_table = write_table(centroids, f"{folder}/hotspot_centres")
    labelled = pickups.select(
        ROW_ID, *point_columns, model.membership()["group"].alias("hotspot")
    )
    return lookup(labelled, centroid_table.read(raw_trips.sparkSession), ["hotspot"])
