"""Catalogue, density and alternatives against reference SQL and brute force."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows, rows_of_spark
from tests.conftest import duck_for, tables_dir
from tripscope.operators import catalogue as cat
from tripscope.operators import recommend as rec
from tripscope.plans import venues

CASES = [
    (venues.run_build_catalogue, cat.CATALOGUE_SQL),
    (venues.run_export_geocode_addresses, cat.EXPORT_ADDRESSES_SQL),
    (venues.run_geocode_addresses, cat.GEOCODE_MATCH_SQL),
    (venues.run_catalogue_rejections, cat.CATALOGUE_REJECTIONS_SQL),
    (venues.run_cuisine_name_lists, cat.CUISINE_NAME_LISTS_SQL),
    (venues.run_restaurant_density, rec.RESTAURANT_DENSITY_SQL),
    (venues.run_cuisine_busyness, rec.CUISINE_BUSYNESS_SQL),
    (venues.run_lookup_requested_restaurants, rec.LOOKUP_SQL),
    (venues.run_suggest_alternatives, rec.SUGGEST_SQL),
    (venues.run_request_outcomes, rec.REQUEST_OUTCOMES_SQL),
    (venues.run_candidate_fare_requests, rec.CANDIDATE_REQUESTS_SQL),
    (venues.run_cuisine_index, cat.CUISINE_INDEX_SQL),
    (venues.run_cuisine_index_text_roundtrip, cat.CUISINE_MEMBERS_SQL),
    (venues.run_catalogue_text_roundtrip, cat.CATALOGUE_TEXT_SQL),
    (venues.run_hotspot_text_roundtrip, venues.HOTSPOT_TEXT_ROUNDTRIP_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_venue_jobs_match_sql(spark, scale, job, sql):
    got = job(spark, tables_dir(scale))
    ref = duck_for(scale).execute(sql).fetchall()
    assert_same_rows(rows_of_spark(got), ref)


def test_cuisine_index_members_sorted_and_complete(spark, sf001):
    idx = venues.run_cuisine_index(spark, sf001).collect()
    total = 0
    for r in idx:
        keys = [(m.name, m.lat, m.lon) for m in r.members]
        assert keys == sorted(keys)
        assert r.restaurant_count == len(keys)
        total += len(keys)
    assert total == venues.load_catalogue(spark, sf001).count()


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_text_roundtrips_keep_rows(spark, scale):
    d = tables_dir(scale)
    catalogue = venues.load_catalogue(spark, d)
    cols = ["restaurant_id", "name", "address", "lat", "lon", "phone", "cuisine", "grade"]
    assert_same_rows(rows_of_spark(venues.run_catalogue_text_roundtrip(spark, d)),
                     rows_of_spark(catalogue.select(*cols)), digits=12)
    assert_same_rows(rows_of_spark(venues.run_cuisine_index_text_roundtrip(spark, d)),
                     rows_of_spark(catalogue.select("cuisine", "name", "lat", "lon")), digits=12)
    centres = spark.read.parquet(f"{d}/hotspot_centres.parquet").select("lon", "lat")
    assert_same_rows(rows_of_spark(venues.run_hotspot_text_roundtrip(spark, d)),
                     rows_of_spark(centres), digits=12)


def test_density_join_has_no_nested_loop(spark, sf001):
    plan = venues.run_restaurant_density(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "NestedLoop" not in plan and "CartesianProduct" not in plan


def test_alternatives_have_no_cartesian_pairs(spark, sf001):
    df = venues.run_suggest_alternatives(spark, sf001)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "NestedLoop" not in plan and "CartesianProduct" not in plan


def test_density_by_hour_equals_brute_force(spark):
    import math

    # Made-up restaurants and per-hour centres, some near a cell border and some repeated.
    shops = [("r1", 40.7500, -73.9800), ("r2", 40.7545, -73.9855), ("r3", 40.6000, -73.8000)]
    centres = [(0, 40.7510, -73.9810), (0, 40.7510, -73.9810), (0, 40.7540, -73.9860),
               (5, 40.7500, -73.9741), (5, 40.6020, -73.8010), (5, 40.7600, -73.9900)]
    cat_df = spark.createDataFrame(shops, "restaurant_id string, lat double, lon double")
    cen_df = spark.createDataFrame(centres, "hour int, lat double, lon double")
    got = {(r.restaurant_id, r.hour): r.density for r in rec.density_by_hour(cat_df, cen_df).collect()}

    def hav(a, b, c, d):
        p1, p2 = math.radians(a), math.radians(c)
        h = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(math.radians(d - b) / 2) ** 2
        return 2 * 6371 * math.atan2(math.sqrt(h), math.sqrt(1 - h))

    want = {(rid, hour): sum(1 for h, la, lo in centres if h == hour and hav(lat, lon, la, lo) < 0.5)
            for rid, lat, lon in shops for hour in (0, 5)}
    assert got == want


def test_address_matching_ignores_case_and_spacing(spark):
    # Made-up addresses and geocoder answers.
    addresses = spark.createDataFrame([("12 MAIN ST BRONX 10451",), ("12  main st bronx 10451 ",), ("9 ELM ST",)],
                                      "address string")
    geocodes = spark.createDataFrame(
        [(" 12 Main St  Bronx 10451", 40.81, -73.92), ("12 MAIN ST BRONX 10451", 40.80, -73.93),
         ("9 ELM ST", None, None)],
        "address string, lat double, lon double")
    got = {r.address: (r.lat, r.lon, r.answers, r.matched) for r in cat.match_addresses(addresses, geocodes).collect()}
    assert got["12 MAIN ST BRONX 10451"] == got["12  main st bronx 10451 "] == (40.80, -73.93, 2, True)
    assert got["9 ELM ST"] == (None, None, 0, False)


def test_lookup_edge_cases(spark):
    # Made-up catalogue rows and requests.
    catalogue = spark.createDataFrame(
        [("2", "CHAIN DELI"), ("1", "CHAIN DELI"), ("3", "JOE'S, INC"), ("4", "Café Ñ")],
        "restaurant_id string, name string")
    requests = spark.createDataFrame(
        [(10, "CHAIN DELI"), (10, "CHAIN DELI"), (11, "JOE'S, INC"), (12, "chain deli"), (13, None),
         (14, "Café Ñ ")],
        "request_id long, restaurant_name string")
    got = {r.request_id: (r.restaurant_id, r.matched, r.candidates)
           for r in rec.lookup_restaurants(requests, catalogue).collect()}
    assert got == {10: ("1", True, 2), 11: ("3", True, 1), 12: (None, False, 0), 13: (None, False, 0),
                   14: (None, False, 0)}


def test_alternatives_alone_equal_together(spark):
    d = tables_dir("sf0.01")
    catalogue = venues.load_catalogue(spark, d).persist()
    density = venues.load_density(spark, d, catalogue).persist()
    requests = spark.read.parquet(f"{d}/user_requests.parquet")
    together = rows_of_spark(rec.suggest_alternatives(requests, catalogue, density))
    busy_ids = sorted({r[0] for r in together})[:4]
    alone = []
    for rid in busy_ids:
        alone += rows_of_spark(rec.suggest_alternatives(requests.filter(f"request_id = {rid}"), catalogue, density))
    assert_same_rows(alone, [r for r in together if r[0] in busy_ids])


def test_centres_beyond_longitude_180_count(spark):
    # Made-up places on both sides of the date line, less than half a kilometre apart.
    places = spark.createDataFrame([("east", 10.0, 179.999), ("west", 10.0, -179.999), ("far", 10.0, 179.9)],
                                   "restaurant_id string, lat double, lon double").withColumn("cuisine", F.lit("Thai"))
    found = rec.restaurant_density(places, places.select("lat", "lon")).collect()
    assert {r.restaurant_id: r.density for r in found} == {"east": 2, "west": 2, "far": 1}
