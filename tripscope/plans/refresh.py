"""The whole chain in one run: ingest, clean, profiles, catalogue, density, model, answers.

Every stage reads the stored output of the stage before it, so each input is
scanned once per run and a failed run can be inspected stage by stage. The
result lists every table written with its row count.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripscope.operators import catalogue as cat
from tripscope.operators import cleaning, endpoints, fares, ingest, profiles
from tripscope.operators import hotspots as hs
from tripscope.operators import recommend as rec
from tripscope.plans.fares import train_main_model
from tripscope.plans.hotspots import SEED
from tripscope.plans.trips import load_clean_trips
from tripscope.plans.venues import stored_catalogue
from tripscope.session import run_folder
from tripscope.sources import text
from tripscope.sources.sinks import write_csv, write_parquet
from tripscope.sources.tables import (
    GEOCODES, INSPECTION_LINES, INSPECTIONS, TAXI_TRIPS, TRIP_LINES,
    USER_REQUESTS, load_table,
)


def run_recommend_from_current_trips(spark: SparkSession, tables_dir: str, k: int = 1000,
                                     max_iter: int = 10) -> DataFrame:
    """Ten cheapest quieter alternatives per request, by hotspots and fares learned from the current trips."""
    out = run_folder(spark, "recommend_from_current_trips")
    clean = write_parquet(load_clean_trips(spark, tables_dir), f"{out}/clean_trips")
    centres = write_parquet(hs.pooled_kmeans(endpoints.trip_endpoints(clean), k, max_iter, SEED), f"{out}/hotspot_centres")
    catalogue = stored_catalogue(spark, tables_dir, out)
    density = write_parquet(rec.restaurant_density(catalogue, centres), f"{out}/density")
    alternatives = write_parquet(
        rec.suggest_alternatives(load_table(spark, tables_dir, USER_REQUESTS), catalogue, density, keep_user=True),
        f"{out}/alternatives")
    model = PipelineModel.load(train_main_model(spark, tables_dir, out, clean=clean).path)
    scored = fares.predict(model, rec.candidate_fare_requests(alternatives, ("name", "distance_km", "target_id", "density")))
    ranked = rec.rank_alternatives(scored, extra=("target_id", "density"))
    targets = density.select(F.col("restaurant_id").alias("target_id"), F.col("density").alias("target_density"))
    return write_parquet(ranked.join(targets, "target_id").select(
        "request_id", "rank", "target_id", "target_density", "restaurant_id", "name", "density", "distance_km",
        "predicted_fare"), f"{out}/ranked")


def run_full_refresh(spark: SparkSession, tables_dir: str, k: int = 1000, max_iter: int = 10) -> DataFrame:
    """Write every output table; busyness comes from ``k`` hotspots fitted to the trips of this run."""
    out = run_folder(spark, "full_refresh")
    written: dict[str, DataFrame] = {}

    def keep(name: str, df: DataFrame) -> DataFrame:
        written[name] = df
        return df

    def stored(name: str, df: DataFrame, **kw) -> DataFrame:
        return keep(name, write_parquet(df, f"{out}/{name}", **kw))

    # Raw feeds.
    judged = write_parquet(ingest.classify_trip_lines(load_table(spark, tables_dir, TRIP_LINES)),
                           f"{out}/trip_lines_judged")
    stored("feed_trips", ingest.accepted_trip_rows(judged))
    stored("feed_quarantine", ingest.rejected_lines(judged))
    stored("trip_lines_audit", ingest.trip_lines_audit(judged))
    lines = load_table(spark, tables_dir, INSPECTION_LINES)
    stored("register_export", ingest.accepted_inspection_rows(ingest.classify_inspection_tsv(lines)))
    stored("register_ragged", ingest.accepted_inspection_rows(ingest.classify_ragged_csv(lines)))

    # Trips and profiles: one scan judges every trip; clean trips and the rule report follow.
    judged_trips = write_parquet(cleaning.judge_trips(load_table(spark, tables_dir, TAXI_TRIPS)),
                                 f"{out}/judged_trips")
    clean = stored("clean_trips", cleaning.clean_from_judged(judged_trips))
    stored("trip_rejections", cleaning.rejections_from_judged(judged_trips))
    keep("time_profile", write_csv(profiles.time_profile(clean).coalesce(1), f"{out}/time_profile"))
    keep("weekday_profile", write_csv(profiles.weekday_profile(clean).coalesce(1), f"{out}/weekday_profile"))
    stored("weekday_slot_profile", profiles.weekday_slot_profile(clean))
    ends = endpoints.trip_endpoints(clean)
    stored("endpoint_heat_grid", endpoints.endpoint_heat_grid(ends))
    stored("hourly_heat_grid", endpoints.hourly_heat_grid(ends), partition_by=["hour"])

    centres = stored("hotspot_centres", hs.pooled_kmeans(ends, k, max_iter, SEED))

    # Catalogue, density and cuisine index.
    restaurants = write_parquet(
        cat.restaurant_rows(cat.current_records(load_table(spark, tables_dir, INSPECTIONS))),
        f"{out}/restaurants")
    addresses = stored("geocode_addresses", cat.geocode_addresses(restaurants))
    text.write_address_text(addresses, f"{out}/addresses_text")
    catalogue = stored("catalogue", cat.attach_coordinates(restaurants, load_table(spark, tables_dir, GEOCODES)))
    text.write_cuisine_index_text(cat.cuisine_index(catalogue), f"{out}/cuisine_index")
    density = stored("restaurant_density", rec.restaurant_density(catalogue, centres))
    stored("cuisine_busyness", rec.cuisine_busyness(density))

    # Fare model and recommendations.
    fitted = train_main_model(spark, tables_dir, f"{out}/fare_model", clean=clean)
    model = PipelineModel.load(fitted.path)
    requests = load_table(spark, tables_dir, USER_REQUESTS)
    alternatives = stored("alternatives", rec.suggest_alternatives(requests, catalogue, density, keep_user=True))
    candidates = rec.candidate_fare_requests(alternatives, ("name", "distance_km"))
    scored = stored("scored_candidates", fares.predict(model, candidates).select(
        "request_id", "restaurant_id", "predicted_fare", "name", "distance_km"))
    stored("ranked_alternatives", rec.rank_alternatives(scored))

    rows = [(name, f"{out}/{name}", df.count()) for name, df in written.items()]
    return spark.createDataFrame(rows, "table string, path string, rows bigint")
