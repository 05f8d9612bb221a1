"""Exact nearest-neighbor search within a bounding box, using an equi-join on grid cells."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, greatest, hypot, lit, when

from starloom.functions.geo import BoundingBox
from starloom.operators.joins import LookupTable

TIE_TOLERANCE_MILES = 1e-9

_CELL_COLUMNS = ("_across", "_up")
_GRID_SPLIT_FACTOR = 4
_MARGIN_MILES = 1e-6


class NearestSiteIndex:
    """A grid index over `area` that stores the candidate nearest sites for each cell.

    `sites` has `site`, `latitude` and `longitude`; sites without finite coordinates are excluded.
    Starting from the whole area, each of `levels` steps splits every cell 4 by 4. A site is pruned
    from a cell if its minimum distance to the cell exceeds another site's maximum distance.
    """

    def __init__(self, sites: DataFrame, area: BoundingBox, levels: int = 4):
        self._area = area
        self._side = _GRID_SPLIT_FACTOR**levels
        candidates = (
            sites.filter(
                "abs(latitude) < double('inf') AND abs(longitude) < double('inf')"
            )
            .groupBy(
                area.miles_east("longitude").alias("x"),
                area.miles_north("latitude").alias("y"),
            )
            .agg(expr("min(site) AS site"))
            .withColumns({"_across": lit(0), "_up": lit(0)})
        )
        for level in range(1, levels + 1):
            candidates = self._refined(candidates, _GRID_SPLIT_FACTOR**level)
        sites_by_cell = candidates.groupBy(*_CELL_COLUMNS).agg(
            expr("collect_list((site, x, y)) AS _near")
        )
        self._cells = LookupTable(sites_by_cell, _CELL_COLUMNS)

    def locate(
        self,
        points: DataFrame,
        lat_col: str,
        lon_col: str,
        site_col: str,
        miles_col: str,
    ) -> DataFrame:
        """Add each point's nearest site as `site_col` and the distance to it as `miles_col`.

        Ties go to the lowest site id. Both columns are null for points outside the area.
        """
        area, grid_size = self._area, self._side
        in_bounds = area.contains(lat_col, lon_col)
        points_with_cells = points.withColumns(
            {
                "_x": when(in_bounds, area.miles_east(lon_col)),
                "_y": when(in_bounds, area.miles_north(lat_col)),
            }
        ).selectExpr(
            "*",
            f"greatest(int(ceil(_x / {area.width_miles}D * {grid_size})) - 1, 0) AS _across",
            f"greatest(int(ceil(_y / {area.height_miles}D * {grid_size})) - 1, 0) AS _up",
        )
        distance = "sqrt((s.x - _x) * (s.x - _x) + (s.y - _y) * (s.y - _y))"
        site_distances = f"transform(_near, s -> (s.site AS site, {distance} AS miles))"
        tied_sites = f"filter(_near, s -> s.miles <= _least + {TIE_TOLERANCE_MILES}D)"
        return (
            self._cells.join(points_with_cells)
            .withColumn("_near", expr(site_distances))
            .withColumn("_least", expr("array_min(_near.miles)"))
            .withColumn(
                "_best", expr(f"if(_least IS NULL, NULL, array_min({tied_sites}))")
            )
            .withColumns({site_col: col("_best.site"), miles_col: col("_best.miles")})
            .select(*points.columns, site_col, miles_col)
        )

    def _refined(self, candidates: DataFrame, grid_size: int) -> DataFrame:
        width = self._area.width_miles / grid_size
        height = self._area.height_miles / grid_size
        children = candidates.withColumn(
            "_child", expr(f"explode(sequence(0, {_GRID_SPLIT_FACTOR**2 - 1}))")
        )
        children = children.selectExpr(
            "site",
            "x",
            "y",
            f"_across * {_GRID_SPLIT_FACTOR} + _child % {_GRID_SPLIT_FACTOR} AS _across",
            f"_up * {_GRID_SPLIT_FACTOR} + int(_child div {_GRID_SPLIT_FACTOR}) AS _up",
        )
        dx = expr(f"abs(x - (_across + 0.5D) * {width}D)")
        dy = expr(f"abs(y - (_up + 0.5D) * {height}D)")
        zero = lit(0.0)
        min_distance = hypot(
            greatest(dx - width / 2, zero), greatest(dy - height / 2, zero)
        )
        max_distance = hypot(dx + width / 2, dy + height / 2)
        upper_bound = F.min(max_distance).over(Window.partitionBy(*_CELL_COLUMNS))
        flagged = children.withColumn(
            "_contends", min_distance <= upper_bound + _MARGIN_MILES
        )
        return flagged.filter("_contends").drop("_contends")
