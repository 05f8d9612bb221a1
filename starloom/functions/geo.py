"""Planar approximation of geographic coordinates within a city-sized area."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import col


@dataclass(frozen=True)
class BoundingBox:
    """A bounding box in degrees, with local miles-per-degree scale factors."""

    south: float
    north: float
    west: float
    east: float
    miles_per_latitude: float
    miles_per_longitude: float

    @property
    def width_miles(self) -> float:
        return (self.east - self.west) * self.miles_per_longitude

    @property
    def height_miles(self) -> float:
        return (self.north - self.south) * self.miles_per_latitude

    def contains(self, latitude: str, longitude: str) -> Column:
        """Return true for points inside the box or on its edge, and null for null coordinates."""
        return col(latitude).between(self.south, self.north) & col(longitude).between(
            self.west, self.east
        )

    def miles_east(self, longitude: str) -> Column:
        """Return the distance in miles east of the western edge."""
        return (col(longitude) - self.west) * self.miles_per_longitude

    def miles_north(self, latitude: str) -> Column:
        """Return the distance in miles north of the southern edge."""
        return (col(latitude) - self.south) * self.miles_per_latitude

    def degrees(self, miles_north: float, miles_east: float) -> tuple[float, float]:
        """Convert offsets in miles from the southwest corner to latitude and longitude."""
        return (
            self.south + miles_north / self.miles_per_latitude,
            self.west + miles_east / self.miles_per_longitude,
        )
