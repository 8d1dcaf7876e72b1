"""Restaurant jobs over the tables folder: catalogue, density and alternatives.

Each ``run_*`` function takes a session and the folder holding the input
tables, writes its outputs below a fresh run folder, and returns the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripscope.operators import address_match
from tripscope.operators import catalogue as cat
from tripscope.operators import recommend as rec
from tripscope.session import run_folder
from tripscope.sources import text
from tripscope.sources.sinks import write_parquet
from tripscope.sources.tables import (
    GEOCODES, HOTSPOT_CENTRES, INSPECTIONS, USER_REQUESTS, load_table,
)


def load_catalogue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The geocoded catalogue computed from inspections and geocodes (lazy)."""
    return cat.build_catalogue(
        load_table(spark, tables_dir, INSPECTIONS), load_table(spark, tables_dir, GEOCODES)
    )


def stored_catalogue(spark: SparkSession, tables_dir: str, out: str) -> DataFrame:
    """Write the catalogue once and return the stored copy for reuse."""
    return write_parquet(load_catalogue(spark, tables_dir), f"{out}/catalogue")


def run_build_catalogue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the catalogue; also write the cuisine index and the geocoder address list."""
    out = run_folder(spark, "build_catalogue")
    inspections = load_table(spark, tables_dir, INSPECTIONS)
    restaurants = write_parquet(
        cat.restaurant_rows(cat.current_records(inspections)), f"{out}/restaurants"
    )
    catalogue = write_parquet(
        cat.attach_coordinates(restaurants, load_table(spark, tables_dir, GEOCODES)), f"{out}/catalogue"
    )
    text.write_cuisine_index_text(cat.cuisine_index(catalogue), f"{out}/cuisine_index")
    text.write_address_text(cat.geocode_addresses(restaurants), f"{out}/addresses")
    return catalogue


def run_export_geocode_addresses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct register addresses with their restaurant counts, also written as text."""
    out = run_folder(spark, "export_geocode_addresses")
    restaurants = cat.restaurant_rows(cat.current_records(load_table(spark, tables_dir, INSPECTIONS)))
    addresses = write_parquet(cat.geocode_addresses(restaurants), f"{out}/addresses")
    text.write_address_text(addresses, f"{out}/addresses_text")
    return addresses


def run_catalogue_rejections(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cat.catalogue_rejections(
        load_table(spark, tables_dir, INSPECTIONS), load_table(spark, tables_dir, GEOCODES)
    )


def run_geocode_addresses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Match exported addresses to the geocode table; write the misses for another round."""
    out = run_folder(spark, "geocode_addresses")
    restaurants = cat.restaurant_rows(cat.current_records(load_table(spark, tables_dir, INSPECTIONS)))
    addresses = cat.geocode_addresses(restaurants)
    matched = write_parquet(
        cat.match_addresses(addresses, load_table(spark, tables_dir, GEOCODES)), f"{out}/matches"
    )
    text.write_address_text(matched.filter(~F.col("matched")), f"{out}/misses")
    return matched


def run_locate_unmatched_restaurants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nearest known address of every restaurant without a geocode; write those still without for another round."""
    out = run_folder(spark, "locate_unmatched_restaurants")
    located = write_parquet(address_match.locate_unmatched(
        cat.current_records(load_table(spark, tables_dir, INSPECTIONS)), load_table(spark, tables_dir, GEOCODES)), f"{out}/located")
    text.write_address_text(located.filter(F.col("lat").isNull()), f"{out}/still_unlocated")
    return located


def run_cuisine_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per cuisine members; also written as one text line per cuisine."""
    out = run_folder(spark, "cuisine_index")
    index = write_parquet(cat.cuisine_index(load_catalogue(spark, tables_dir)), f"{out}/cuisine_index")
    text.write_cuisine_index_text(index, f"{out}/cuisine_index_text")
    return index


def run_cuisine_name_lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cat.cuisine_name_lists(load_catalogue(spark, tables_dir))


def load_density(spark: SparkSession, tables_dir: str, catalogue: DataFrame) -> DataFrame:
    return rec.restaurant_density(catalogue, load_table(spark, tables_dir, HOTSPOT_CENTRES))


def run_restaurant_density(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_density(spark, tables_dir, load_catalogue(spark, tables_dir))


def run_cuisine_busyness(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rec.cuisine_busyness(run_restaurant_density(spark, tables_dir))


def run_lookup_requested_restaurants(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rec.lookup_restaurants(
        load_table(spark, tables_dir, USER_REQUESTS), load_catalogue(spark, tables_dir)
    )


def alternatives_with_user(spark: SparkSession, tables_dir: str, out: str) -> DataFrame:
    """Alternatives for all requests, with user positions, from a stored catalogue and density."""
    catalogue = stored_catalogue(spark, tables_dir, out)
    density = write_parquet(load_density(spark, tables_dir, catalogue), f"{out}/density")
    requests = load_table(spark, tables_dir, USER_REQUESTS)
    return rec.suggest_alternatives(requests, catalogue, density, keep_user=True)


def run_suggest_alternatives(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = run_folder(spark, "suggest_alternatives")
    return alternatives_with_user(spark, tables_dir, out).select(*rec.ALTERNATIVE_COLUMNS)


def run_request_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Why each user request got its alternatives, or none."""
    out = run_folder(spark, "request_outcomes")
    catalogue = stored_catalogue(spark, tables_dir, out)
    density = write_parquet(load_density(spark, tables_dir, catalogue), f"{out}/density")
    return rec.request_outcomes(load_table(spark, tables_dir, USER_REQUESTS), catalogue, density)


def run_candidate_fare_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = run_folder(spark, "candidate_fare_requests")
    return rec.candidate_fare_requests(alternatives_with_user(spark, tables_dir, out))


def run_catalogue_text_roundtrip(spark: SparkSession, tables_dir: str, parts: int = 4) -> DataFrame:
    """Write the catalogue as TSV in several parts and read every part back."""
    out = run_folder(spark, "catalogue_text")
    text.write_catalogue_text(load_catalogue(spark, tables_dir), f"{out}/catalogue_tsv", parts=parts)
    return text.read_catalogue_text(spark, f"{out}/catalogue_tsv")


def run_cuisine_index_text_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the cuisine index text and read it back as member rows."""
    out = run_folder(spark, "cuisine_index_text")
    index = cat.cuisine_index(load_catalogue(spark, tables_dir))
    text.write_cuisine_index_text(index.repartition(4), f"{out}/cuisine_index_text")
    return text.read_cuisine_index_text(spark, f"{out}/cuisine_index_text")


def run_hotspot_text_roundtrip(spark: SparkSession, tables_dir: str, parts: int = 4) -> DataFrame:
    """Write centres as '[lon,lat]' lines in several parts and read them back."""
    out = run_folder(spark, "hotspot_text")
    text.write_hotspots_text(load_table(spark, tables_dir, HOTSPOT_CENTRES), f"{out}/centres", parts=parts)
    return text.read_hotspots_text(spark, f"{out}/centres")


# Reference SQL (DuckDB) for centres read back from '[lon,lat]' text.
HOTSPOT_TEXT_ROUNDTRIP_SQL = "SELECT lon, lat FROM hotspot_centres"
