"""Trip endpoints as points, and the grids and groups built on them.

Both ends of a trip come from one scan: each clean trip emits an array of two
structs that ``inline`` turns into rows, so pickups and drop-offs never need
a union of two scans. Grid counts are hash aggregates with map-side partial
aggregation, which absorbs hot cells such as an airport rank.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripscope.config import DEFAULT_CELL_DEG
from tripscope.functions import temporal
from tripscope.functions.geo import grid_cell
from tripscope.operators.cleaning import CLEAN_TRIPS_SQL
from tripscope.sqltext import with_views


def trip_endpoints(clean: DataFrame) -> DataFrame:
    """Two rows per trip, kind 'pickup' and 'dropoff', each with its own time keys."""
    ends = F.array(
        F.struct(F.lit("pickup").alias("kind"), F.col("pickup_ts").alias("ts"),
                 F.col("pickup_lon").alias("lon"), F.col("pickup_lat").alias("lat")),
        F.struct(F.lit("dropoff").alias("kind"), F.col("dropoff_ts").alias("ts"),
                 F.col("dropoff_lon").alias("lon"), F.col("dropoff_lat").alias("lat")),
    )
    points = clean.select("trip_id", "passenger_count", F.inline(ends))
    return points.select(
        "trip_id", "kind", "ts",
        temporal.weekday_name("ts").alias("weekday"),
        temporal.slot("ts").alias("slot"),
        temporal.hour_of("ts").alias("hour"),
        "passenger_count", "lon", "lat",
    )


def passenger_endpoints(endpoints: DataFrame) -> DataFrame:
    """Each endpoint repeated once per passenger, numbered 1..passenger_count."""
    return endpoints.select(
        "trip_id", "kind",
        F.explode(F.sequence(F.lit(1), F.col("passenger_count"))).alias("copy"),
        "hour", "lon", "lat",
    )


def endpoint_groups(endpoints: DataFrame) -> DataFrame:
    """Endpoints and riders per (weekday, slot): the groups hotspot clustering uses."""
    g = endpoints.groupBy("weekday", "slot").agg(
        F.count(F.lit(1)).alias("endpoints"),
        F.sum("passenger_count").cast("bigint").alias("passengers"),
    )
    label = temporal.slot_label("slot")
    return g.select(
        "weekday", "slot", label.alias("slot_label"),
        F.concat_ws(" ", F.col("weekday"), label).alias("group_key"),
        "endpoints", "passengers",
    )


def dropoffs_by_hour(clean: DataFrame) -> DataFrame:
    """Every drop-off with its hour; sorted by (hour, trip_id).

    The composite sort key lets range partitioning split a busy hour across
    tasks instead of sending each hour to one task.
    """
    return clean.select(
        "trip_id", temporal.hour_of("dropoff_ts").alias("hour"),
        F.col("dropoff_lon").alias("lon"), F.col("dropoff_lat").alias("lat"),
    ).orderBy("hour", "trip_id")


def endpoint_heat_grid(endpoints: DataFrame, cell_deg: float = DEFAULT_CELL_DEG) -> DataFrame:
    """Pickups, drop-offs, endpoints and riders per grid cell."""
    return (
        endpoints.select(
            grid_cell("lat", cell_deg).alias("cell_lat"),
            grid_cell("lon", cell_deg).alias("cell_lon"),
            "kind", "passenger_count",
        )
        .groupBy("cell_lat", "cell_lon")
        .agg(
            F.count(F.when(F.col("kind") == "pickup", 1)).alias("pickups"),
            F.count(F.when(F.col("kind") == "dropoff", 1)).alias("dropoffs"),
            F.count(F.lit(1)).alias("endpoints"),
            F.sum("passenger_count").cast("bigint").alias("passengers"),
        )
    )


def hourly_heat_grid(endpoints: DataFrame, cell_deg: float = DEFAULT_CELL_DEG) -> DataFrame:
    """Endpoints and riders per (hour of the endpoint's own time, cell)."""
    return (
        endpoints.select(
            "hour",
            grid_cell("lat", cell_deg).alias("cell_lat"),
            grid_cell("lon", cell_deg).alias("cell_lon"),
            "passenger_count",
        )
        .groupBy("hour", "cell_lat", "cell_lon")
        .agg(
            F.count(F.lit(1)).alias("endpoints"),
            F.sum("passenger_count").cast("bigint").alias("passengers"),
        )
    )


def centre_heat_grid(centres: DataFrame, cell_deg: float = DEFAULT_CELL_DEG) -> DataFrame:
    """Hotspot centres per cell: all rows, and distinct (lon, lat) pairs."""
    return (
        centres.select(
            grid_cell("lat", cell_deg).alias("cell_lat"),
            grid_cell("lon", cell_deg).alias("cell_lon"),
            "lon", "lat",
        )
        .groupBy("cell_lat", "cell_lon")
        .agg(
            F.count(F.lit(1)).alias("centres"),
            F.count_distinct("lon", "lat").alias("distinct_points"),
        )
    )


def smoothed_heat_map(endpoints: DataFrame, cell_deg: float = 0.001, reach: int = 3, levels: int = 5) -> DataFrame:
    """Intensity per cell and zoom level, each endpoint spread over its surroundings.

    An endpoint gives the cells around its own up to ``reach`` away a share that falls
    with the distance in rows and in columns. Cells are counted first and then spread
    along columns and rows in turn, so a cell sends two short lists rather than a square.
    Whole numbers are added up until the last step, so the order of rows changes nothing.
    On each further level a cell covers two by two cells of the one before.
    """
    offsets = F.array(*[F.struct(F.lit(i).alias("by"), F.lit(reach + 1 - abs(i)).alias("weight")) for i in range(-reach, reach + 1)])

    def spread(cells: DataFrame, axis: str) -> DataFrame:
        other = "cell_lon" if axis == "cell_lat" else "cell_lat"
        return (cells.select(other, axis, "n", F.inline(offsets))
                .groupBy((F.col(axis) + F.col("by")).alias(axis), other).agg(F.sum(F.col("n") * F.col("weight")).alias("n")))

    counted = endpoints.groupBy(grid_cell("lat", cell_deg).alias("cell_lat"), grid_cell("lon", cell_deg).alias("cell_lon")).agg(
        F.count(F.lit(1)).alias("n"))
    level = F.explode(F.sequence(F.lit(0), F.lit(levels))).alias("level")
    zoomed = spread(spread(counted, "cell_lat"), "cell_lon").select(level, "cell_lat", "cell_lon", "n")
    halved = [F.expr(f"shiftright({c}, level)").alias(c) for c in ("cell_lat", "cell_lon")]
    return zoomed.groupBy("level", *halved).agg((F.sum("n") / float((reach + 1) ** 4)).alias("intensity"))


# Reference SQL (DuckDB) for trip endpoints, given a CTE named clean.
_TRIP_ENDPOINTS_BODY = """
SELECT trip_id, kind, ts, upper(dayname(ts)) AS weekday,
       CAST(floor((hour(ts) * 60 + minute(ts)) / 15e0) AS INTEGER) AS slot,
       CAST(hour(ts) AS INTEGER) AS hour, passenger_count, lon, lat
FROM (
  SELECT trip_id, 'pickup' AS kind, pickup_ts AS ts, passenger_count, pickup_lon AS lon, pickup_lat AS lat FROM clean
  UNION ALL
  SELECT trip_id, 'dropoff', dropoff_ts, passenger_count, dropoff_lon, dropoff_lat FROM clean
)
"""

# Reference SQL (DuckDB) for per-passenger endpoints, given a CTE named endpoints.
_PASSENGER_ENDPOINTS_BODY = """
SELECT trip_id, kind, CAST(c.copy AS INTEGER) AS copy, hour, lon, lat
FROM endpoints, LATERAL (SELECT unnest(range(1, passenger_count + 1)) AS copy) c
"""

# Reference SQL (DuckDB) for endpoint groups, given a CTE named endpoints.
_ENDPOINT_GROUPS_BODY = """
SELECT weekday, slot, label AS slot_label, weekday || ' ' || label AS group_key, endpoints, passengers FROM (
  SELECT weekday, slot, CAST(slot // 4 AS VARCHAR) || ':' || CAST((slot % 4) * 15 AS VARCHAR) AS label,
         CAST(count(*) AS BIGINT) AS endpoints, CAST(sum(passenger_count) AS BIGINT) AS passengers
  FROM endpoints GROUP BY weekday, slot
)
"""

# Reference SQL (DuckDB) for drop-offs by hour, given a CTE named clean.
_DROPOFFS_BY_HOUR_BODY = """
SELECT trip_id, CAST(hour(dropoff_ts) AS INTEGER) AS hour, dropoff_lon AS lon, dropoff_lat AS lat
FROM clean ORDER BY hour, trip_id
"""

# Reference SQL (DuckDB) for the endpoint heat grid (cell 0.005), given endpoints.
_ENDPOINT_HEAT_GRID_BODY = """
SELECT CAST(floor(lat / 0.005e0) AS BIGINT) AS cell_lat, CAST(floor(lon / 0.005e0) AS BIGINT) AS cell_lon,
       CAST(count(*) FILTER (WHERE kind = 'pickup') AS BIGINT) AS pickups,
       CAST(count(*) FILTER (WHERE kind = 'dropoff') AS BIGINT) AS dropoffs,
       CAST(count(*) AS BIGINT) AS endpoints, CAST(sum(passenger_count) AS BIGINT) AS passengers
FROM endpoints GROUP BY 1, 2
"""

# Reference SQL (DuckDB) for the hourly heat grid (cell 0.005), given endpoints.
_HOURLY_HEAT_GRID_BODY = """
SELECT hour, CAST(floor(lat / 0.005e0) AS BIGINT) AS cell_lat, CAST(floor(lon / 0.005e0) AS BIGINT) AS cell_lon,
       CAST(count(*) AS BIGINT) AS endpoints, CAST(sum(passenger_count) AS BIGINT) AS passengers
FROM endpoints GROUP BY 1, 2, 3
"""

# Reference SQL (DuckDB) for the smoothed heat map (cells of 0.001 degrees, levels 0 to 5), given endpoints.
_SMOOTHED_HEAT_MAP_BODY = """
WITH RECURSIVE maps AS (
  SELECT 0 AS level, CAST(floor(lat / 0.001e0) AS BIGINT) + i AS cell_lat, CAST(floor(lon / 0.001e0) AS BIGINT) + j AS cell_lon,
         sum((4 - abs(i)) * (4 - abs(j)) / 256e0) AS intensity
  FROM endpoints, range(-3, 4) a(i), range(-3, 4) b(j) GROUP BY 1, 2, 3
  UNION ALL
  SELECT level + 1, CAST(floor(cell_lat / 2e0) AS BIGINT), CAST(floor(cell_lon / 2e0) AS BIGINT), sum(intensity)
  FROM maps WHERE level < 5 GROUP BY 1, 2, 3
)
SELECT level, cell_lat, cell_lon, intensity FROM maps
"""

# Reference SQL (DuckDB) for the hotspot centre grid (cell 0.005).
CENTRE_HEAT_GRID_SQL = """
SELECT CAST(floor(lat / 0.005e0) AS BIGINT) AS cell_lat, CAST(floor(lon / 0.005e0) AS BIGINT) AS cell_lon,
       CAST(count(*) AS BIGINT) AS centres, CAST(count(DISTINCT (lon, lat)) AS BIGINT) AS distinct_points
FROM hotspot_centres GROUP BY 1, 2
"""

# Reference SQL (DuckDB) over the raw trips, one self-contained text per job.
TRIP_ENDPOINTS_SQL = with_views(_TRIP_ENDPOINTS_BODY, clean=CLEAN_TRIPS_SQL)
_ENDPOINT_VIEWS = {"clean": CLEAN_TRIPS_SQL, "endpoints": _TRIP_ENDPOINTS_BODY}
PASSENGER_ENDPOINTS_SQL = with_views(_PASSENGER_ENDPOINTS_BODY, **_ENDPOINT_VIEWS)
ENDPOINT_GROUPS_SQL = with_views(_ENDPOINT_GROUPS_BODY, **_ENDPOINT_VIEWS)
DROPOFFS_BY_HOUR_SQL = with_views(_DROPOFFS_BY_HOUR_BODY, clean=CLEAN_TRIPS_SQL)
ENDPOINT_HEAT_GRID_SQL = with_views(_ENDPOINT_HEAT_GRID_BODY, **_ENDPOINT_VIEWS)
HOURLY_HEAT_GRID_SQL = with_views(_HOURLY_HEAT_GRID_BODY, **_ENDPOINT_VIEWS)
SMOOTHED_HEAT_MAP_SQL = with_views(_SMOOTHED_HEAT_MAP_BODY, **_ENDPOINT_VIEWS)
