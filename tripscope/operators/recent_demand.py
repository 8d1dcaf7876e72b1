"""How busy taxis were around a user just before a request: an as-of join on place and time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripscope.config import DEFAULT_CELL_DEG
from tripscope.functions.geo import grid_cell
from tripscope.operators.cleaning import CLEAN_TRIPS_SQL
from tripscope.sqltext import with_views

_CELL = ["cell_lat", "cell_lon"]
_FOUND = "struct<window_start: timestamp_ntz, trips: bigint, avg_fare: double>"


def pickups_before(requests: DataFrame, clean: DataFrame, cell_deg: float = DEFAULT_CELL_DEG) -> DataFrame:
    """For each request, the latest quarter-hour with a pickup in the user's grid cell that had ended by then.

    Pickups are summed up per cell and quarter-hour first. Quarter-hours and requests of a
    cell and day are put in order of time, and each request takes the last quarter-hour
    before it. If its day has none yet, it takes the last one of the latest earlier day.
    So a crowded cell is split by days, and only one row per day is ordered as a whole.
    """
    quarters = (
        clean.groupBy(grid_cell("pickup_lat", cell_deg).alias("cell_lat"), grid_cell("pickup_lon", cell_deg).alias("cell_lon"),
                      F.window("pickup_ts", "15 minutes").alias("w"))
        .agg(F.count(F.lit(1)).alias("trips"), F.avg("fare").alias("avg_fare"))
        .select(*_CELL, F.col("w.end").alias("ts"), F.to_date("w.end").alias("day"),
                F.struct(F.col("w.start").alias("window_start"), "trips", "avg_fare").alias("quarter"))
    )
    asked = requests.dropDuplicates(["request_id"]).select(
        "request_id", F.col("requested_ts").alias("ts"), F.to_date("requested_ts").alias("day"),
        grid_cell("user_lat", cell_deg).alias("cell_lat"), grid_cell("user_lon", cell_deg).alias("cell_lon"))
    placed = asked.dropna(subset=_CELL)

    # A quarter-hour that ends exactly at a request comes before it.
    so_far = Window.partitionBy(*_CELL, "day").orderBy("ts", F.col("request_id").isNotNull())
    same_day = (
        placed.unionByName(quarters, allowMissingColumns=True)
        .withColumn("quarter", F.last("quarter", ignorenulls=True).over(so_far.rowsBetween(Window.unboundedPreceding, 0)))
        .filter(F.col("request_id").isNotNull())
    )
    by_day = quarters.groupBy(*_CELL, "day").agg(F.max_by("quarter", "ts").alias("last"))
    days = placed.select(*_CELL, "day").distinct().join(by_day, [*_CELL, "day"], "full")
    before = Window.partitionBy(*_CELL).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    earlier = days.withColumn("earlier", F.last("last", ignorenulls=True).over(before)).drop("last")
    found = same_day.join(earlier, [*_CELL, "day"], "left").select("request_id", F.coalesce("quarter", "earlier").alias("q"))
    return found.unionByName(asked.filter(F.col("cell_lat").isNull() | F.col("cell_lon").isNull()).select(
        "request_id", F.lit(None).cast(_FOUND).alias("q"))).select("request_id", "q.window_start", "q.trips", "q.avg_fare")


# Reference SQL (DuckDB) for pickups before requests (cells of 0.005 degrees), given a CTE named clean.
_PICKUPS_BEFORE_BODY = """
WITH quarters AS (
  SELECT floor(pickup_lat / 0.005e0) AS y, floor(pickup_lon / 0.005e0) AS x,
         time_bucket(INTERVAL 15 MINUTE, pickup_ts) AS window_start, count(*) AS trips, avg(fare) AS avg_fare
  FROM clean GROUP BY 1, 2, 3
), asked AS (
  SELECT DISTINCT request_id, requested_ts, floor(user_lat / 0.005e0) AS y, floor(user_lon / 0.005e0) AS x FROM user_requests
)
SELECT request_id, q.window_start, CAST(q.trips AS BIGINT) AS trips, q.avg_fare
FROM asked a ASOF LEFT JOIN quarters q ON a.x = q.x AND a.y = q.y AND a.requested_ts >= q.window_start + INTERVAL 15 MINUTE
"""
PICKUPS_BEFORE_SQL = with_views(_PICKUPS_BEFORE_BODY, clean=CLEAN_TRIPS_SQL)
