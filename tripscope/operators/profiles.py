"""Demand, fare and speed profiles over the day and the week.

Each profile is one scan of the clean trips and one aggregate whose partial
step runs map-side, so the exchange carries at most a few hundred rows per
task whatever the trip count. Speed is the mean of per-trip speeds, not total
distance over total time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripscope.functions import geo, temporal
from tripscope.functions.text import unit_hash
from tripscope.operators.cleaning import CLEAN_TRIPS_SQL
from tripscope.sqltext import with_views


def with_time_keys(trips: DataFrame, ts: str = "pickup_ts") -> DataFrame:
    """Add slot, slot_label, weekday, day_number and hour of ``ts``."""
    return (
        trips.withColumn("slot", temporal.slot(ts))
        .withColumn("slot_label", temporal.slot_label("slot"))
        .withColumn("weekday", temporal.weekday_name(ts))
        .withColumn("day_number", temporal.day_number(ts))
        .withColumn("hour", temporal.hour_of(ts))
    )


def with_speed(trips: DataFrame, clock_only: bool = False) -> DataFrame:
    """Add duration_h and speed; clock_only uses times of day, dates ignored."""
    dur = (
        temporal.clock_duration_hours("pickup_ts", "dropoff_ts")
        if clock_only
        else temporal.duration_hours("pickup_ts", "dropoff_ts")
    )
    return trips.withColumn("duration_h", dur).withColumn(
        "speed", temporal.speed("distance", "duration_h")
    )


def time_profile(clean: DataFrame, clock_only: bool = False) -> DataFrame:
    """Per quarter-hour of the day: mean fare, mean speed and trip count."""
    t = with_speed(clean.select("pickup_ts", "dropoff_ts", "distance", "fare"), clock_only)
    t = t.withColumn("slot", temporal.slot("pickup_ts"))
    return (
        t.groupBy("slot")
        .agg(
            F.avg("fare").alias("avg_fare"),
            F.avg("speed").alias("avg_speed"),
            F.count(F.lit(1)).alias("trip_count"),
        )
        .select("slot", temporal.slot_label("slot").alias("slot_label"),
                "avg_fare", "avg_speed", "trip_count")
        .orderBy("slot")
    )


def weekday_profile(clean: DataFrame) -> DataFrame:
    """Per day of the week: mean fare and trip count, Monday first."""
    t = clean.select(
        temporal.weekday_name("pickup_ts").alias("weekday"),
        temporal.day_number("pickup_ts").alias("day_number"),
        "fare",
    )
    return (
        t.groupBy("weekday", "day_number")
        .agg(F.avg("fare").alias("avg_fare"), F.count(F.lit(1)).alias("trip_count"))
        .select("weekday", "day_number", "avg_fare", "trip_count")
        .orderBy("day_number")
    )


def weekday_slot_profile(clean: DataFrame) -> DataFrame:
    """The 672-cell weekly matrix: count, mean fare and mean speed per weekday and slot."""
    t = with_speed(clean.select("pickup_ts", "dropoff_ts", "distance", "fare"))
    t = t.select(
        temporal.weekday_name("pickup_ts").alias("weekday"),
        temporal.day_number("pickup_ts").alias("day_number"),
        temporal.slot("pickup_ts").alias("slot"),
        "fare", "speed",
    )
    return (
        t.groupBy("weekday", "day_number", "slot")
        .agg(
            F.count(F.lit(1)).alias("trip_count"),
            F.avg("fare").alias("avg_fare"),
            F.avg("speed").alias("avg_speed"),
        )
        .select("weekday", "day_number", "slot", temporal.slot_label("slot").alias("slot_label"),
                "trip_count", "avg_fare", "avg_speed")
        .orderBy("day_number", "slot")
    )


def zone_demand_profile(clean: DataFrame) -> DataFrame:
    """Trips and mean fare per meter pickup zone and quarter-hour; unknown zones form a group.

    ``clean`` carries the raw ``pickup_zone``.
    """
    return (
        clean.groupBy("pickup_zone", temporal.slot("pickup_ts").alias("slot"))
        .agg(F.count(F.lit(1)).alias("trip_count"), F.avg("fare").alias("avg_fare"))
        .select("pickup_zone", "slot", temporal.slot_label("slot").alias("slot_label"), "trip_count", "avg_fare")
    )


def quarter_hour_demand(clean: DataFrame) -> DataFrame:
    """Trips and mean fare per calendar quarter-hour of pickup, date kept."""
    w = F.window("pickup_ts", "15 minutes")
    return (
        clean.groupBy(w.alias("w"))
        .agg(F.count(F.lit(1)).alias("trips"), F.avg("fare").alias("avg_fare"))
        .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                "trips", "avg_fare")
    )


def trip_measures(clean: DataFrame) -> DataFrame:
    """Per trip: time keys, duration, speed, haversine and grid distances."""
    t = with_speed(with_time_keys(clean))
    return t.select(
        "trip_id", "slot", "slot_label", "hour", "weekday", "duration_h", "speed",
        geo.haversine_km("pickup_lat", "pickup_lon", "dropoff_lat", "dropoff_lon").alias("haversine_km"),
        geo.manhattan_km("pickup_lat", "pickup_lon", "dropoff_lat", "dropoff_lon").alias("manhattan_km"),
    )


def trip_efficiency_by_slot(clean: DataFrame) -> DataFrame:
    """Per quarter-hour: how direct and how fast trips are on the street grid.

    avg_grid_speed is the mean of grid distance (manhattan_km) over duration;
    avg_detour is the mean ratio of the cleaned distance to the grid
    distance, over trips whose endpoints differ on the grid. Together with
    avg_speed they separate slow traffic from roundabout routes.
    """
    t = with_speed(clean.select("pickup_ts", "dropoff_ts", "distance", "pickup_lat", "pickup_lon",
                                "dropoff_lat", "dropoff_lon"))
    grid_km = geo.manhattan_km("pickup_lat", "pickup_lon", "dropoff_lat", "dropoff_lon")
    t = t.select(temporal.slot("pickup_ts").alias("slot"), "speed", "duration_h", "distance",
                 grid_km.alias("manhattan_km"))
    grid_speed = temporal.speed("manhattan_km", "duration_h")
    detour = F.when(F.col("manhattan_km") > 0, F.col("distance") / F.col("manhattan_km"))
    return (
        t.groupBy("slot")
        .agg(
            F.count(F.lit(1)).alias("trips"),
            F.avg("speed").alias("avg_speed"),
            F.avg(grid_speed).alias("avg_grid_speed"),
            F.avg(detour).alias("avg_detour"),
        )
        .select("slot", temporal.slot_label("slot").alias("slot_label"), "trips", "avg_speed",
                "avg_grid_speed", "avg_detour")
        .orderBy("slot")
    )


def fare_quantiles_by_slot(clean: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate fare quartiles per slot from mergeable sketches.

    ``percentile_approx`` returns values that occur in the data with a rank
    error of about n / accuracy, and merges partial sketches map-side.
    """
    t = clean.select(temporal.slot("pickup_ts").alias("slot"), "fare")
    q = F.percentile_approx("fare", [0.25, 0.5, 0.75], accuracy)
    return (
        t.groupBy("slot")
        .agg(F.count(F.lit(1)).alias("trips"), q.alias("q"))
        .select("slot", temporal.slot_label("slot").alias("slot_label"), "trips",
                F.col("q")[0].alias("fare_p25"), F.col("q")[1].alias("fare_median"),
                F.col("q")[2].alias("fare_p75"))
        .orderBy("slot")
    )


def speed_quantiles_by_slot(clean: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of per-trip speed per slot."""
    t = with_speed(clean.select("pickup_ts", "dropoff_ts", "distance")).select(
        temporal.slot("pickup_ts").alias("slot"), "speed"
    )
    q = F.percentile_approx("speed", [0.5, 0.9], accuracy)
    return (
        t.groupBy("slot")
        .agg(F.count(F.lit(1)).alias("trips"), q.alias("q"))
        .select("slot", temporal.slot_label("slot").alias("slot_label"), "trips",
                F.col("q")[0].alias("speed_median"), F.col("q")[1].alias("speed_p90"))
        .orderBy("slot")
    )


def sample_trips(df: DataFrame, fraction: float, seed: int, key: str = "trip_id") -> DataFrame:
    """Keep each trip with probability ``fraction``, decided by a hash of (seed, key).

    Unlike ``DataFrame.sample`` the choice ignores partitioning, so one seed
    always keeps the same trips, and copies of a trip are kept together.
    """
    return df.filter(unit_hash(seed, key) < F.lit(float(fraction)))


def sampled_time_profile(raw_or_clean: DataFrame, fraction: float = 0.01, seed: int = 42,
                         cleaner=None) -> DataFrame:
    """Quarter-hour profile of a Bernoulli sample of clean trips, counts scaled up.

    When ``cleaner`` is given it is applied after sampling, so sampling prunes
    the raw rows before the deduplication shuffle.
    """
    sample = sample_trips(raw_or_clean, fraction, seed)
    if cleaner is not None:
        sample = cleaner(sample)
    t = with_speed(sample.select("pickup_ts", "dropoff_ts", "distance", "fare")).withColumn(
        "slot", temporal.slot("pickup_ts")
    )
    return (
        t.groupBy("slot")
        .agg(
            F.count(F.lit(1)).alias("sampled"),
            F.avg("fare").alias("avg_fare"),
            F.avg("speed").alias("avg_speed"),
        )
        .select("slot", temporal.slot_label("slot").alias("slot_label"), "sampled",
                (F.col("sampled") / F.lit(float(fraction))).alias("est_trips"),
                "avg_fare", "avg_speed")
        .orderBy("slot")
    )


# Reference SQL (DuckDB) fragments over a CTE named clean.
_SLOT = "CAST(floor((hour(pickup_ts) * 60 + minute(pickup_ts)) / 15e0) AS INTEGER)"
_LABEL = "CAST(slot // 4 AS VARCHAR) || ':' || CAST((slot % 4) * 15 AS VARCHAR)"
_DURATION = "((epoch_us(dropoff_ts) - epoch_us(pickup_ts)) / 3600000000e0)"
_SPEED = f"CASE WHEN {_DURATION} <> 0 THEN distance / {_DURATION} END"
_CLOCK = ("((hour(dropoff_ts) * 3600 + minute(dropoff_ts) * 60 + second(dropoff_ts))"
          " - (hour(pickup_ts) * 3600 + minute(pickup_ts) * 60 + second(pickup_ts))) / 3600e0")
_CLOCK_SPEED = f"CASE WHEN {_CLOCK} <> 0 THEN distance / ({_CLOCK}) END"

# Reference SQL (DuckDB) for the quarter-hour profile, given a CTE named clean.
_TIME_PROFILE_BODY = f"""
SELECT slot, {_LABEL} AS slot_label, avg_fare, avg_speed, trip_count FROM (
  SELECT {_SLOT} AS slot, avg(fare) AS avg_fare, avg({_SPEED}) AS avg_speed,
         CAST(count(*) AS BIGINT) AS trip_count
  FROM clean GROUP BY 1
) ORDER BY slot
"""

# Reference SQL (DuckDB) for demand per pickup zone, given a CTE named clean.
_ZONE_DEMAND_BODY = f"""
SELECT pickup_zone, slot, {_LABEL} AS slot_label, trip_count, avg_fare FROM (
  SELECT pickup_zone, {_SLOT} AS slot, CAST(count(*) AS BIGINT) AS trip_count, avg(fare) AS avg_fare
  FROM clean JOIN (SELECT DISTINCT trip_id, pickup_zone FROM taxi_trips) USING (trip_id) GROUP BY 1, 2
)
"""

# Reference SQL (DuckDB) for the clock-only quarter-hour profile.
_TIME_PROFILE_CLOCK_ONLY_BODY = f"""
SELECT slot, {_LABEL} AS slot_label, avg_fare, avg_speed, trip_count FROM (
  SELECT {_SLOT} AS slot, avg(fare) AS avg_fare, avg({_CLOCK_SPEED}) AS avg_speed,
         CAST(count(*) AS BIGINT) AS trip_count
  FROM clean GROUP BY 1
) ORDER BY slot
"""

# Reference SQL (DuckDB) for the weekday profile.
_WEEKDAY_PROFILE_BODY = """
SELECT upper(dayname(pickup_ts)) AS weekday, CAST(isodow(pickup_ts) AS INTEGER) AS day_number,
       avg(fare) AS avg_fare, CAST(count(*) AS BIGINT) AS trip_count
FROM clean GROUP BY 1, 2 ORDER BY day_number
"""

# Reference SQL (DuckDB) for the weekday by quarter-hour matrix.
_WEEKDAY_SLOT_PROFILE_BODY = f"""
SELECT weekday, day_number, slot, {_LABEL} AS slot_label, trip_count, avg_fare, avg_speed FROM (
  SELECT upper(dayname(pickup_ts)) AS weekday, CAST(isodow(pickup_ts) AS INTEGER) AS day_number,
         {_SLOT} AS slot, CAST(count(*) AS BIGINT) AS trip_count,
         avg(fare) AS avg_fare, avg({_SPEED}) AS avg_speed
  FROM clean GROUP BY 1, 2, 3
) ORDER BY day_number, slot
"""

# Reference SQL (DuckDB) for per-trip measures.
_TRIP_MEASURES_BODY = f"""
SELECT trip_id, slot, {_LABEL} AS slot_label, hour, weekday, duration_h, speed,
       2 * 6371e0 * atan2(sqrt(a), sqrt(1 - a)) AS haversine_km,
       6371e0 * (abs(radians(dropoff_lat) - radians(pickup_lat))
                 + abs(radians(dropoff_lon) - radians(pickup_lon))
                   * cos((radians(pickup_lat) + radians(dropoff_lat)) / 2)) AS manhattan_km
FROM (
  SELECT *, {_SLOT} AS slot, CAST(hour(pickup_ts) AS INTEGER) AS hour,
         upper(dayname(pickup_ts)) AS weekday, {_DURATION} AS duration_h, {_SPEED} AS speed,
         least(1e0, pow(sin((radians(dropoff_lat) - radians(pickup_lat)) / 2), 2)
           + cos(radians(pickup_lat)) * cos(radians(dropoff_lat))
             * pow(sin((radians(dropoff_lon) - radians(pickup_lon)) / 2), 2)) AS a
  FROM clean
)
"""

# Reference SQL (DuckDB) for trips per calendar quarter-hour, given a CTE named clean.
_QUARTER_HOUR_DEMAND_BODY = """
SELECT time_bucket(INTERVAL 15 MINUTE, pickup_ts) AS window_start,
       time_bucket(INTERVAL 15 MINUTE, pickup_ts) + INTERVAL 15 MINUTE AS window_end,
       CAST(count(*) AS BIGINT) AS trips, avg(fare) AS avg_fare
FROM clean GROUP BY 1, 2
"""

# Reference SQL (DuckDB) for grid efficiency per slot, given a CTE named measures (with distance).
_TRIP_EFFICIENCY_BODY = """
SELECT slot, CAST(slot // 4 AS VARCHAR) || ':' || CAST((slot % 4) * 15 AS VARCHAR) AS slot_label,
       CAST(count(*) AS BIGINT) AS trips, avg(speed) AS avg_speed,
       avg(CASE WHEN duration_h <> 0 THEN manhattan_km / duration_h END) AS avg_grid_speed,
       avg(CASE WHEN manhattan_km > 0 THEN distance / manhattan_km END) AS avg_detour
FROM measures GROUP BY slot ORDER BY slot
"""

# Reference SQL (DuckDB) over the raw trips, one self-contained text per job.
TIME_PROFILE_SQL = with_views(_TIME_PROFILE_BODY, clean=CLEAN_TRIPS_SQL)
TIME_PROFILE_CLOCK_ONLY_SQL = with_views(_TIME_PROFILE_CLOCK_ONLY_BODY, clean=CLEAN_TRIPS_SQL)
WEEKDAY_PROFILE_SQL = with_views(_WEEKDAY_PROFILE_BODY, clean=CLEAN_TRIPS_SQL)
WEEKDAY_SLOT_PROFILE_SQL = with_views(_WEEKDAY_SLOT_PROFILE_BODY, clean=CLEAN_TRIPS_SQL)
TRIP_MEASURES_SQL = with_views(_TRIP_MEASURES_BODY, clean=CLEAN_TRIPS_SQL)
TRIP_EFFICIENCY_SQL = with_views(
    _TRIP_EFFICIENCY_BODY, clean=CLEAN_TRIPS_SQL,
    measures=f"SELECT m.*, c.distance FROM ({_TRIP_MEASURES_BODY}) m JOIN clean c USING (trip_id)",
)
QUARTER_HOUR_DEMAND_SQL = with_views(_QUARTER_HOUR_DEMAND_BODY, clean=CLEAN_TRIPS_SQL)
ZONE_DEMAND_SQL = with_views(_ZONE_DEMAND_BODY, clean=CLEAN_TRIPS_SQL)
