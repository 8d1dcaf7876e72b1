"""Hourly demand forecasts per pickup zone from the same hour of past weeks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripscope.functions.temporal import wall_clock_seconds
from tripscope.operators.cleaning import CLEAN_TRIPS_SQL, clean_trips
from tripscope.sqltext import with_views

WEEK = 168  # hours
PAST_WEEKS = 12


def hourly_pickups(raw: DataFrame) -> DataFrame:
    """Clean trips per ``pickup_zone`` (NULL is one) and ``hour``, counted from 1970."""
    hour = F.floor(wall_clock_seconds("pickup_ts") / 3600).cast("bigint")
    return clean_trips(raw, extra=("pickup_zone",)).groupBy("pickup_zone", hour.alias("hour")).agg(F.count(F.lit(1)).alias("n"))


def week_forecast(pickups: DataFrame, start: int) -> DataFrame:
    """Every zone and hour of the week from ``start``: trips, those of the week before, and the forecast.

    The forecast is the mean of the same hour in the past weeks, of which those without any
    trip at all, as before the first delivery, don't count. It knows nothing after ``start``.
    """
    ahead = F.col("hour") - start
    past = (ahead < 0) & (ahead >= -PAST_WEEKS * WEEK)
    weeks = pickups.filter(past).agg(F.count_distinct(F.floor(ahead / WEEK))).first()[0]
    slots = F.explode(F.sequence(F.lit(0), F.lit(WEEK - 1)).cast("array<bigint>")).alias("slot")
    grid = pickups.select("pickup_zone").distinct().select("pickup_zone", slots, F.lit(start).cast("bigint").alias("hour"), F.lit(0).cast("bigint").alias("n"))
    counted = pickups.filter((ahead < WEEK) & (ahead >= -PAST_WEEKS * WEEK)).select(
        "pickup_zone", F.pmod(ahead, F.lit(WEEK)).alias("slot"), "hour", "n")

    def total(condition) -> F.Column:
        return F.sum(F.when(condition, F.col("n")).otherwise(0))

    start_time = F.timestamp_add("HOUR", (F.col("slot") + start).cast("int"), F.lit("1970-01-01").cast("timestamp_ntz"))
    return grid.union(counted).groupBy("pickup_zone", "slot").agg(
        total(ahead >= 0).alias("trips"), total((ahead < 0) & (ahead >= -WEEK)).alias("last_week"),
        (total(past) / max(weeks, 1)).alias("predicted"),
    ).select("pickup_zone", start_time.alias("hour_start"), "trips", "last_week", "predicted")


# Reference SQL (DuckDB) for the forecast of the last week, given clean trips with their zone.
_FORECAST_BODY = """
WITH t AS (SELECT z.pickup_zone, c.pickup_ts FROM clean c JOIN (SELECT DISTINCT trip_id, pickup_zone FROM taxi_trips) z USING (trip_id)),
w AS (SELECT CAST(max(pickup_ts) AS DATE)::TIMESTAMP - INTERVAL 6 DAY AS start FROM t),
g AS (SELECT pickup_zone, start + INTERVAL 1 HOUR * h AS hour_start, start FROM (SELECT DISTINCT pickup_zone FROM t), w, range(168) r(h)),
n AS (SELECT pickup_zone, date_trunc('hour', pickup_ts) AS hour, count(*) AS n FROM t GROUP BY 1, 2),
k AS (SELECT greatest(count(DISTINCT floor((epoch(hour) - epoch(start)) / 604800)), 1) AS weeks
      FROM n, w WHERE hour < start AND hour >= start - INTERVAL 84 DAY)
SELECT g.pickup_zone, hour_start, CAST(coalesce(sum(n) FILTER (WHERE hour = hour_start), 0) AS BIGINT) AS trips,
       CAST(coalesce(sum(n) FILTER (WHERE hour = hour_start - INTERVAL 7 DAY), 0) AS BIGINT) AS last_week,
       coalesce(sum(n) FILTER (WHERE hour < start), 0) / any_value(weeks) AS predicted
FROM g CROSS JOIN k LEFT JOIN n ON n.pickup_zone IS NOT DISTINCT FROM g.pickup_zone AND hour <= hour_start
     AND hour >= start - INTERVAL 84 DAY AND (epoch(hour_start) - epoch(hour)) % 604800 = 0
GROUP BY g.pickup_zone, hour_start
"""
DEMAND_FORECAST_SQL = with_views(_FORECAST_BODY, clean=CLEAN_TRIPS_SQL)
