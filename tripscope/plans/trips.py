"""Trip jobs over the tables folder: cleaning, profiles, measures and reports.

Each ``run_*`` function takes a session and the folder holding the input
tables, writes its outputs below a fresh run folder, and returns the result
as a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripscope.config import CleaningRules
from tripscope.operators import cleaning, deliveries, endpoints, forecast, profiles, recent_demand
from tripscope.session import run_folder
from tripscope.sqltext import with_views
from tripscope.sources import places, text
from tripscope.sources.sinks import write_csv, write_parquet
from tripscope.sources.tables import HOTSPOT_CENTRES, TAXI_TRIPS, USER_REQUESTS, load_table


def load_clean_trips(spark: SparkSession, tables_dir: str,
                     rules: CleaningRules = CleaningRules()) -> DataFrame:
    """Clean trips computed from the raw taxi_trips table (lazy)."""
    return cleaning.clean_trips(load_table(spark, tables_dir, TAXI_TRIPS), rules)


def run_clean_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean the raw trips and write them as a Parquet table, one row per trip_id."""
    out = run_folder(spark, "clean_trips")
    return write_parquet(load_clean_trips(spark, tables_dir), f"{out}/clean_trips")


def run_clean_trips_by_place(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the clean trips laid out by pickup place, and tell which file holds each; see ``places.read_area``."""
    stored = places.write_by_place(load_clean_trips(spark, tables_dir), run_folder(spark, "clean_trips_by_place"),
                                   "pickup_lon", "pickup_lat", "trip_id")
    return stored.select("trip_id", "pickup_lon", "pickup_lat", F.element_at(F.split(F.input_file_name(), "/"), -1).alias("file"))


def run_pickups_before_request(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pickups around each user in the latest quarter-hour before the request that had any."""
    return recent_demand.pickups_before(load_table(spark, tables_dir, USER_REQUESTS), load_clean_trips(spark, tables_dir))


def run_trip_rejections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips removed by each cleaning rule, in rule order, plus the kept count."""
    return cleaning.trip_rejections(load_table(spark, tables_dir, TAXI_TRIPS))


def run_time_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarter-hour profile of the clean trips, written as a CSV folder."""
    out = run_folder(spark, "time_profile")
    prof = profiles.time_profile(load_clean_trips(spark, tables_dir))
    return write_csv(prof.coalesce(1), f"{out}/time_profile").orderBy("slot")


def run_weekday_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekday profile of the clean trips, written as a CSV folder."""
    out = run_folder(spark, "weekday_profile")
    prof = profiles.weekday_profile(load_clean_trips(spark, tables_dir))
    return write_csv(prof.coalesce(1), f"{out}/weekday_profile").orderBy("day_number")


def run_weekday_slot_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiles.weekday_slot_profile(load_clean_trips(spark, tables_dir))


def run_time_profile_clock_only(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quarter-hour profile with legacy clock-time durations."""
    return profiles.time_profile(load_clean_trips(spark, tables_dir), clock_only=True)


def run_trip_measures(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiles.trip_measures(load_clean_trips(spark, tables_dir))


def run_trip_efficiency_by_slot(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiles.trip_efficiency_by_slot(load_clean_trips(spark, tables_dir))


def run_approx_fare_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiles.fare_quantiles_by_slot(load_clean_trips(spark, tables_dir))


def run_approx_speed_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiles.speed_quantiles_by_slot(load_clean_trips(spark, tables_dir))


def run_sampled_time_profile(spark: SparkSession, tables_dir: str,
                             fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Profile of a seeded 1 % sample; sampling happens on the raw rows by trip_id."""
    raw = load_table(spark, tables_dir, TAXI_TRIPS)
    return profiles.sampled_time_profile(raw, fraction, seed, cleaner=cleaning.clean_trips)


def run_late_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per delivery file: trips delivered after or before their pickup month."""
    return deliveries.late_arrivals(load_table(spark, tables_dir, TAXI_TRIPS))


def run_refund_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per delivery file: refunds and their totals."""
    return deliveries.refund_report(load_table(spark, tables_dir, TAXI_TRIPS))


def run_zone_demand_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Demand and mean fare per pickup zone and quarter-hour."""
    raw = load_table(spark, tables_dir, TAXI_TRIPS)
    return profiles.zone_demand_profile(cleaning.clean_trips(raw, extra=("pickup_zone",)))


def run_demand_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forecast of the last seven days beside what came; the forecast of the next seven days is written."""
    out = run_folder(spark, "demand_forecast")
    pickups = write_parquet(forecast.hourly_pickups(load_table(spark, tables_dir, TAXI_TRIPS)), f"{out}/pickups")
    latest = pickups.agg(F.max("hour")).first()[0] or 0
    end = (latest // 24 + 1) * 24
    write_parquet(forecast.week_forecast(pickups, end).select("pickup_zone", "hour_start", "predicted"), f"{out}/next_week")
    return forecast.week_forecast(pickups, end - forecast.WEEK)


def load_trip_endpoints(spark: SparkSession, tables_dir: str) -> DataFrame:
    return endpoints.trip_endpoints(load_clean_trips(spark, tables_dir))


def run_trip_endpoints(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_trip_endpoints(spark, tables_dir)


def run_passenger_endpoints(spark: SparkSession, tables_dir: str) -> DataFrame:
    return endpoints.passenger_endpoints(load_trip_endpoints(spark, tables_dir))


def run_endpoint_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    return endpoints.endpoint_groups(load_trip_endpoints(spark, tables_dir))


def run_dropoffs_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drop-offs with their hour, written as a CSV folder sorted by hour, then trip_id."""
    out = run_folder(spark, "dropoffs_by_hour")
    rows = endpoints.dropoffs_by_hour(load_clean_trips(spark, tables_dir))
    return write_csv(rows, f"{out}/dropoffs_by_hour").orderBy("hour", "trip_id")


def run_endpoint_heat_grid(spark: SparkSession, tables_dir: str) -> DataFrame:
    return endpoints.endpoint_heat_grid(load_trip_endpoints(spark, tables_dir))


def run_hourly_heat_grid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly heat grid, written with one folder per hour for hour-by-hour maps."""
    out = run_folder(spark, "hourly_heat_grid")
    grid = endpoints.hourly_heat_grid(load_trip_endpoints(spark, tables_dir))
    stored = write_parquet(grid.repartition("hour"), f"{out}/hourly_heat_grid", partition_by=["hour"])
    return stored.select("hour", "cell_lat", "cell_lon", "endpoints", "passengers")


def run_smoothed_heat_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Heat map of trip endpoints for zoom levels 0 to 5, spread over neighbouring cells."""
    return endpoints.smoothed_heat_map(load_trip_endpoints(spark, tables_dir))


def run_centre_heat_grid(spark: SparkSession, tables_dir: str) -> DataFrame:
    return endpoints.centre_heat_grid(load_table(spark, tables_dir, HOTSPOT_CENTRES))


def run_clean_trips_text_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write clean trips as plain and bracketed nine-field text; read both folders back."""
    out = run_folder(spark, "clean_trips_text")
    clean = write_parquet(load_clean_trips(spark, tables_dir), f"{out}/clean_trips")
    text.write_clean_trips_text(clean, f"{out}/plain")
    text.write_clean_trips_text(clean, f"{out}/wrapped", wrapped=True)
    plain = text.read_clean_trips_text(spark, f"{out}/plain").select(F.lit("plain").alias("form"), "*")
    wrapped = text.read_clean_trips_text(spark, f"{out}/wrapped").select(F.lit("wrapped").alias("form"), "*")
    return plain.unionByName(wrapped)


# Reference SQL (DuckDB) for the text round trip: every clean trip once per form.
_CLEAN_TRIPS_TEXT_BODY = """
SELECT f.form, pickup_ts, dropoff_ts, passenger_count, distance, pickup_lon, pickup_lat,
       dropoff_lon, dropoff_lat, fare
FROM clean, (VALUES ('plain'), ('wrapped')) f(form)
"""

# Reference SQL (DuckDB) for the text round trip over the raw trips.
CLEAN_TRIPS_TEXT_ROUNDTRIP_SQL = with_views(_CLEAN_TRIPS_TEXT_BODY, clean=cleaning.CLEAN_TRIPS_SQL)
