"""Point-in-polygon time-zone assignment over a grid of cells.

A point lies in a polygon when a line from it to the outside crosses the
polygon's rings an odd number of times, so later rings act as holes. The line
taken here runs north or south to the middle of the point's grid row and then
east. Beyond the point's own cell its crossings are the same for all points of
the cell, so they are counted once per cell. What is left for a point are the
edges that touch its cell; a cell wholly inside a polygon has none.

Edges are half-open, so a line through a corner of a ring is counted once;
points exactly on an edge may fall either way.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEFAULT_CELL_DEGREES = 0.5


def polygon_edges(zones: DataFrame) -> DataFrame:
    """(timezone, polygon_id, x1, y1, x2, y2): one row per edge.

    A ring that is not closed gets its closing edge; a closed ring's extra
    closing edge has no length and is never crossed.
    """
    rings = zones.select("timezone", "polygon_id", F.explode("rings").alias("ring")).filter(F.size("ring") > 0)
    return rings.select(
        "timezone", "polygon_id",
        F.explode(F.expr(
            "transform(sequence(0, size(ring) - 1), i -> "
            "struct(ring[i].lon AS x1, ring[i].lat AS y1, "
            "ring[(i + 1) % size(ring)].lon AS x2, ring[(i + 1) % size(ring)].lat AS y2))"
        )).alias("e"),
    ).select("timezone", "polygon_id", "e.*")


def _cell(degrees: Column, size: float) -> Column:
    return F.floor(degrees / size)


def _middle(row: Column, size: float) -> Column:
    """A latitude near the middle of a grid row on which no round coordinate lies."""
    return (row + 0.4871236598) * size


def _crossing(a1: str, b1: str, a2: str, b2: str, b: Column) -> Column:
    """Where the edge (a1, b1)-(a2, b2) crosses the line at `b`; NULL if it doesn't."""
    return F.when((F.col(b1) > b) != (F.col(b2) > b),
                  F.try_divide((F.col(a2) - F.col(a1)) * (b - F.col(b1)), F.col(b2) - F.col(b1)) + F.col(a1))


def edge_cells(edges: DataFrame, size: float) -> DataFrame:
    """Each edge with every grid cell (row, col) that it touches."""
    slack = 1e-9 * size
    rows = edges.withColumn("row", F.explode(F.sequence(
        _cell(F.least("y1", "y2") - slack, size), _cell(F.greatest("y1", "y2") + slack, size))))
    # The stretch of the edge within the row, as far as the edge has a slope.
    slope = (F.col("x2") - F.col("x1")) / F.nullif(F.col("y2") - F.col("y1"), F.lit(0.0))

    def at(y: Column) -> Column:
        inside = F.least(F.greatest(y, F.least("y1", "y2")), F.greatest("y1", "y2"))
        return F.col("x1") + slope * (inside - F.col("y1"))
    low, high = at(F.col("row") * size - slack), at((F.col("row") + 1) * size + slack)
    west, east = F.coalesce(F.least(low, high), F.least("x1", "x2")), F.coalesce(F.greatest(low, high), F.greatest("x1", "x2"))
    # An almost level edge runs far within the slack, so its whole length counts.
    level = F.abs(F.col("y2") - F.col("y1")) < 1e-6 * size
    west, east = F.when(level, F.least("x1", "x2")).otherwise(west), F.when(level, F.greatest("x1", "x2")).otherwise(east)
    return rows.withColumn("col", F.explode(F.sequence(_cell(west - slack, size), _cell(east + slack, size))))


def odd_cells(edges: DataFrame, size: float) -> DataFrame:
    """(timezone, polygon_id, row, col) of cells with an odd number of crossings
    further east in the middle of their row: inside, if no edge touches the cell."""
    rows = edges.withColumn("row", F.explode(F.sequence(_cell(F.least("y1", "y2"), size), _cell(F.greatest("y1", "y2"), size))))
    crossed = rows.withColumn("col", _cell(_crossing("x1", "y1", "x2", "y2", _middle(F.col("row"), size)), size))
    cells = crossed.where("col is not null").groupBy("timezone", "polygon_id", "row").agg(
        F.array_sort(F.collect_list("col")).alias("cols"))
    # Crossings come in pairs; between the cells of a pair the number to the east is odd.
    pairs = F.expr("filter(transform(sequence(0, size(cols) - 2, 2), i -> struct(cols[i] AS west, cols[i + 1] - 1 AS east)), "
                   "p -> p.east >= p.west)")
    return cells.select("timezone", "polygon_id", "row", F.explode(pairs).alias("p")).select(
        "timezone", "polygon_id", "row", F.explode(F.sequence("p.west", "p.east")).alias("col"))


def assign_timezone(points: DataFrame, zones: DataFrame, id_col: str,
                    lon_col: str = "longitude_deg", lat_col: str = "latitude_deg",
                    cell_degrees: float = DEFAULT_CELL_DEGREES) -> DataFrame:
    """(id_col, timezone) for every point with both coordinates.

    When several zones contain a point the smallest zone name wins; NULL when
    none does. Coordinates are plain degrees and polygons must not cross the
    antimeridian.
    """
    pts = (points.select(F.col(id_col).alias("_id"), F.col(lon_col).alias("px"), F.col(lat_col).alias("py"))
           .filter(F.col("px").isNotNull() & F.col("py").isNotNull()))
    # Distinct coordinates first: many ids may share a point.
    coords = pts.select("px", "py").distinct().select(
        "*", _cell(F.col("py"), cell_degrees).alias("row"), _cell(F.col("px"), cell_degrees).alias("col"))
    edges = polygon_edges(zones)
    polygon = ("px", "py", "timezone", "polygon_id")

    middle = _middle(F.col("row"), cell_degrees)
    east = _crossing("x1", "y1", "x2", "y2", middle)
    north = _crossing("y1", "x1", "y2", "x2", F.col("px"))
    crossed = (F.coalesce((east > F.col("px")) & (_cell(east, cell_degrees) == F.col("col")), F.lit(False)).cast("int")
               + F.coalesce((north > F.col("py")) != (north > middle), F.lit(False)).cast("int"))
    own = coords.join(edge_cells(edges, cell_degrees), ["row", "col"]).select(*polygon, crossed.alias("crossed"))
    beyond = coords.join(odd_cells(edges, cell_degrees), ["row", "col"]).select(*polygon, F.lit(1).alias("crossed"))
    hits = (own.union(beyond).groupBy(*polygon).agg(F.sum("crossed").alias("crossed")).filter("crossed % 2 = 1")
            .groupBy("px", "py").agg(F.min("timezone").alias("timezone")))
    return (pts.join(hits, ["px", "py"], "left")
            .select(F.col("_id").alias(id_col), "timezone"))
