"""Exact nearest centre of many points, by Euclidean distance in raw degrees.

Comparing all points with all centres grows with both. Instead the few centres
that can be nearest to any place of a grid cell are found once per cell, and a
point only meets those of its own cell. Cells are searched outwards: the
smallest square around a cell that holds a centre bounds the distance, and only
centres within that bound are looked at.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CELL_DEG = 0.001
# Squares double in size up to one that holds every longitude and latitude.
LEVELS = math.ceil(math.log2(720 / CELL_DEG))
_MIDDLE = 2 ** (LEVELS - 1)
_SLACK = 1e-9  # degrees, above any rounding of cell edges


def _cell(value: Column) -> Column:
    """Number of the smallest cell, counted from the corner of the largest square."""
    return F.floor(value / CELL_DEG).cast("bigint") + _MIDDLE


def _at(cell: Column, level: Column) -> Column:
    return F.floor(cell / F.pow(F.lit(2.0), level)).cast("bigint")


def _offsets(cell: Column, value: Column) -> tuple[Column, Column]:
    """Least and greatest distance from a value to the places of a cell, along one axis."""
    low = (cell - _MIDDLE) * CELL_DEG
    high = low + CELL_DEG
    least = F.greatest(low - value, value - high, F.lit(0.0))
    return least, F.greatest(F.abs(value - low), F.abs(value - high))


def _far(cell_x: Column, cell_y: Column, lon: Column, lat: Column) -> Column:
    return F.hypot(_offsets(cell_x, lon)[1], _offsets(cell_y, lat)[1])


def cell_choices(cells: DataFrame, centres: DataFrame) -> DataFrame:
    """For each of the distinct cells ``x, y``: ``choices``, the centres that may be nearest to a place in it."""
    levels = F.explode(F.sequence(F.lit(0), F.lit(LEVELS))).alias("level")
    distinct = centres.dropna(subset=["cluster_id", "lon", "lat"]).groupBy("lon", "lat").agg(F.min("cluster_id").alias("cluster_id"))
    level = F.col("level")
    placed = distinct.select("*", levels).withColumn("cx", _at(_cell(F.col("lon")), level)).withColumn("cy", _at(_cell(F.col("lat")), level))

    # One centre of each square bounds the distance from the cells inside it.
    some = placed.groupBy("level", "cx", "cy").agg(F.min(F.struct("lon", "lat")).alias("c"))
    bounds = (
        cells.select("x", "y", levels).withColumn("cx", _at(F.col("x"), level)).withColumn("cy", _at(F.col("y"), level))
        .join(some, ["level", "cx", "cy"])
        .groupBy("x", "y").agg(F.min(_far(F.col("x"), F.col("y"), F.col("c.lon"), F.col("c.lat"))).alias("reach"))
    )

    # Squares at least as wide as the reach: each cell looks at three by three of them at most.
    wide = F.greatest(F.ceil(F.log2(F.col("reach") / CELL_DEG)), F.lit(0)).cast("int")
    steps = F.ceil(F.col("reach") / CELL_DEG) + 1

    def squares(cell: str) -> Column:
        return F.sequence(_at(F.col(cell) - steps, F.col("level")), _at(F.col(cell) + steps, F.col("level")))

    probes = (bounds.withColumn("level", F.least(wide, F.lit(LEVELS))).withColumn("cx", F.explode(squares("x")))
              .withColumn("cy", F.explode(squares("y"))))
    x, y, lon, lat = (F.col(c) for c in ("x", "y", "lon", "lat"))
    near = (
        probes.join(placed, ["level", "cx", "cy"])
        .withColumn("near", F.hypot(_offsets(x, lon)[0], _offsets(y, lat)[0])).filter(F.col("near") <= F.col("reach") + _SLACK)
        .select("x", "y", "near", _far(x, y, lon, lat).alias("far"), F.struct("cluster_id", "lon", "lat").alias("centre"))
    )
    least = near.groupBy("x", "y").agg(F.min("far").alias("least"))
    return (near.join(least, ["x", "y"]).filter(F.col("near") <= F.col("least") + _SLACK)
            .groupBy("x", "y").agg(F.collect_list("centre").alias("choices")))


def _nearest(lon: Column, lat: Column) -> Column:
    """The cluster_id among ``choices`` with the smallest sum of squared differences, as in the clustering."""
    def ranked(c: Column) -> Column:
        x, y = lon - c["lon"], lat - c["lat"]
        return F.struct((x * x + y * y).alias("square"), c["cluster_id"].alias("cluster_id"))

    return F.array_min(F.transform("choices", ranked))["cluster_id"]


def with_nearest_centres(points: DataFrame, centres: DataFrame, ends: dict[str, tuple[str, str]]) -> DataFrame:
    """Add one column for each of ``ends`` (name: (lon, lat)): the cluster_id of that position's nearest centre.

    Ties go to the smaller cluster_id. Without centres, no points are returned.
    """
    columns = points.columns
    keyed = points.select("*", *[_cell(F.col(c)).alias(f"{name} {axis}") for name, pair in ends.items() for axis, c in zip("xy", pair)])
    cells = keyed.select(F.inline(F.array(*[
        F.struct(F.col(f"{name} x").alias("x"), F.col(f"{name} y").alias("y")) for name in ends]))).distinct()
    choices = cell_choices(cells, centres)
    for name, (lon, lat) in ends.items():
        keyed = keyed.join(choices.select(F.col("x").alias(f"{name} x"), F.col("y").alias(f"{name} y"), "choices"), [f"{name} x", f"{name} y"])
        keyed = keyed.withColumn(name, _nearest(F.col(lon), F.col(lat))).drop("choices")
    return keyed.select(*columns, *ends)
