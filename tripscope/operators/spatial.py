"""Radius joins on a degree grid, so distance predicates never plan as nested loops.

A point within ``r`` km of a centre lies inside the centre's bounding box in
degrees. Cells of that box are enumerated per centre, points are keyed by
their one cell, and the exact haversine test runs only on pairs sharing a
cell key. Each (centre, cell) pair is emitted once, so no pair is counted
twice.

For radii that differ per row (a user's distance to a restaurant), a
multi-level grid picks, per probe, the smallest level whose cells are at
least an eighth as wide as the radius, so each probe touches at most 17 x 17
cells. Even if many probes reach across the whole city, their pairs are dealt
over all these cells.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripscope.functions.geo import (
    KM_PER_DEGREE, grid_cell, haversine_km, lon_half_width, radius_in_degrees,
)

# Finest cell of the multi-level grid, in degrees; each level doubles it.
BASE_CELL_DEG = 0.005
# Cells from a probe's position to the edge of its box, at most.
CELLS_PER_RADIUS = 8
# Levels up to one cell covering every longitude.
MAX_LEVEL = math.ceil(math.log2(360.0 / BASE_CELL_DEG))
# Relative slack on box half-widths so rounding never drops a boundary point.
_SLACK = 1e-9


def disc_box(lat: Column, lon: Column, radius_km: Column) -> tuple[Column, Column]:
    """Half-widths (dlat, dlon) in degrees of the box holding every point within radius."""
    dlat = radius_in_degrees(radius_km) * (1 + _SLACK) + F.lit(1e-12)
    return dlat, lon_half_width(lat, dlat) * (1 + _SLACK)


def box_cells(lat: Column, lon: Column, dlat: Column, dlon: Column, cell_deg: Column | float) -> Column:
    """Array of struct(cell_lat, cell_lon) of every cell the box touches, also beyond longitude 180."""
    c = F.lit(float(cell_deg)) if isinstance(cell_deg, (int, float)) else cell_deg
    y0, y1 = F.floor((lat - dlat) / c), F.floor((lat + dlat) / c)

    def columns(turn: float) -> Column:
        return F.sequence(F.floor((lon - dlon + turn) / c), F.floor((lon + dlon + turn) / c))

    none = F.array().cast("array<bigint>")
    xs = F.when((lon - dlon >= -180) & (lon + dlon <= 180), columns(0)).otherwise(F.array_distinct(F.concat(
        columns(0), F.when(lon + dlon > 180, columns(-360)).otherwise(none),
        F.when(lon - dlon < -180, columns(360)).otherwise(none))))
    return F.flatten(
        F.transform(
            F.sequence(y0, y1),
            lambda y: F.transform(
                xs,
                lambda x: F.struct(y.cast("bigint").alias("cell_lat"), x.cast("bigint").alias("cell_lon")),
            ),
        )
    )


def centres_by_cell(centres: DataFrame, radius_km: float, cell_deg: float,
                    keys: tuple[str, ...] = ()) -> DataFrame:
    """Distinct centres with their ``copies``, once for each cell that their radius-disc box touches."""
    dlat, dlon = disc_box(F.col("lat"), F.col("lon"), F.lit(radius_km))
    counted = centres.groupBy(*keys, "lat", "lon").agg(F.count(F.lit(1)).alias("copies"))
    return counted.select(
        *keys, F.explode(box_cells(F.col("lat"), F.col("lon"), dlat, dlon, cell_deg)).alias("cell"),
        F.col("lat").alias("centre_lat"), F.col("lon").alias("centre_lon"), "copies",
    ).select(*keys, "cell.*", "centre_lat", "centre_lon", "copies")


def count_within(points: DataFrame, centres: DataFrame, radius_km: float,
                 out: str = "density", keys: tuple[str, ...] = ()) -> DataFrame:
    """Add ``out`` = number of centres strictly within ``radius_km`` of each point.

    ``points`` need ``lat`` and ``lon``; every point keeps its row, zeros
    included. Each distinct place meets the centres of its grid cell row by row,
    and their copies are summed up. With ``keys`` a point only counts centres with
    the same key values (for example the same hour).
    """
    cell_deg = float(radius_in_degrees_value(radius_km))
    place = [*keys, "lat", "lon"]
    places = points.select(*place).distinct().withColumn("cell_lat", grid_cell("lat", cell_deg)).withColumn(
        "cell_lon", grid_cell("lon", cell_deg)
    )
    distance = haversine_km(F.col("lat"), F.col("lon"), F.col("centre_lat"), F.col("centre_lon"))
    near = (
        places.join(centres_by_cell(centres, radius_km, cell_deg, keys), [*keys, "cell_lat", "cell_lon"])
        .filter(distance < F.lit(radius_km)).groupBy(*place).agg(F.sum("copies").alias("near"))
    )
    return points.join(near, place, "left").withColumn(out, F.coalesce("near", F.lit(0)).cast("bigint")).drop("near")


def radius_in_degrees_value(radius_km: float) -> float:
    return radius_km / KM_PER_DEGREE


def level_cell(level: Column) -> Column:
    return F.lit(BASE_CELL_DEG) * F.pow(F.lit(2.0), level.cast("double"))


def probe_cells(lat: Column, lon: Column, radius_km: Column) -> tuple[Column, Column]:
    """(level, cells) a variable-radius probe must visit in the multi-level grid."""
    dlat, dlon = disc_box(lat, lon, radius_km)
    width = F.greatest(dlat, dlon)
    raw = F.ceil(F.log2(width / F.lit(BASE_CELL_DEG * CELLS_PER_RADIUS)))
    level = F.least(F.greatest(F.coalesce(raw, F.lit(0)), F.lit(0)), F.lit(MAX_LEVEL)).cast("int")
    return level, box_cells(lat, lon, dlat, dlon, level_cell(level))


def point_levels(lat: Column, lon: Column, levels: Column) -> Column:
    """Array of struct(level, cell_lat, cell_lon) of a point at the given levels."""
    return F.transform(
        levels,
        lambda lv: F.struct(
            lv.alias("level"),
            F.floor(lat / level_cell(lv)).cast("bigint").alias("cell_lat"),
            F.floor(lon / level_cell(lv)).cast("bigint").alias("cell_lon"),
        ),
    )


def within_variable_radius(probes: DataFrame, points: DataFrame, keys: list[str]) -> DataFrame:
    """All (probe, point) pairs with equal ``keys`` and distance <= the probe's radius.

    ``probes`` need ``probe_lat``, ``probe_lon`` and ``radius_km``; ``points``
    need ``lat`` and ``lon``. Points are indexed only at the levels some probe
    uses, found from the probes with a tiny aggregate. Few probes can make very many
    pairs, so they are dealt over all shuffle partitions, whatever their size.
    """
    level, cells = probe_cells(F.col("probe_lat"), F.col("probe_lon"), F.col("radius_km"))
    keyed = probes.filter(
        F.col("probe_lat").isNotNull() & F.col("probe_lon").isNotNull() & F.col("radius_km").isNotNull()
    ).withColumn("level", level).withColumn("cells", cells)
    # The levels in use, as a scalar subquery: at most MAX_LEVEL + 1 small ints.
    used_levels = keyed.agg(F.array_sort(F.collect_set("level"))).scalar()
    probe_rows = keyed.select("*", F.explode("cells").alias("cell")).select(
        *[c for c in keyed.columns if c != "cells"],
        F.col("cell.cell_lat").alias("cell_lat"), F.col("cell.cell_lon").alias("cell_lon"),
    )
    point_rows = points.withColumn("levels", used_levels).select(
        *points.columns, F.explode(point_levels(F.col("lat"), F.col("lon"), F.col("levels"))).alias("pl")
    ).select(
        *points.columns,
        F.col("pl.level").alias("level"), F.col("pl.cell_lat").alias("cell_lat"),
        F.col("pl.cell_lon").alias("cell_lon"),
    )
    cell = [*keys, "level", "cell_lat", "cell_lon"]
    parts = int(probes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    pairs = probe_rows.repartition(parts, *cell).join(point_rows, cell, "inner")
    dist = haversine_km(F.col("probe_lat"), F.col("probe_lon"), F.col("lat"), F.col("lon"))
    return pairs.withColumn("distance_km", dist).filter(F.col("distance_km") <= F.col("radius_km")).drop(
        "level", "cell_lat", "cell_lon"
    )
