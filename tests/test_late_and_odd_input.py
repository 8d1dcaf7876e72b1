"""Late files, replays, backfills and odd values: nothing is lost, and resumed jobs equal fresh ones."""

from __future__ import annotations

import os
import time

import pytest
from pyspark.sql import functions as F

from tripscope.functions.temporal import parse_trip_time
from tripscope.operators import catalogue as cat
from tripscope.operators import deliveries, fares, hotspots, ingest
from tripscope.operators.cleaning import clean_trips
from tripscope.plans import fares as fare_jobs
from tripscope.plans import incremental
from tripscope.sources import text
from tripscope.sources.tables import load_table
from tripscope.streaming import jobs


def test_stream_takes_files_with_old_time_stamps(spark, tmp_path):
    landing, out = f"{tmp_path}/landing", f"{tmp_path}/out"
    os.mkdir(landing)
    for day, age in ((0, 0), (1, 30)):
        spark.range(day * 10, day * 10 + 10).coalesce(1).write.parquet(f"{tmp_path}/made-{day}")
        part = next(f for f in os.listdir(f"{tmp_path}/made-{day}") if f.endswith(".parquet"))
        with open(f"{tmp_path}/made-{day}/{part}", "rb") as source, open(f"{landing}/{day}.parquet", "wb") as copy:
            copy.write(source.read())
        stamp = time.time() - age * 86_400
        os.utime(f"{landing}/{day}.parquet", (stamp, stamp))
        stream = jobs.file_stream(spark, landing, spark.range(0).schema)
        stream.writeStream.format("parquet").option("path", out).option("checkpointLocation", f"{tmp_path}/state").trigger(
            availableNow=True).start().awaitTermination()
    assert spark.read.parquet(out).count() == 20


def test_replayed_batch_replaces_its_first_attempt(spark, tmp_path):
    sink = jobs._snapshot_sink(f"{tmp_path}/out")
    sink(spark.createDataFrame([("a", 1.0)], "slot string, mean double"), 0)
    sink(spark.createDataFrame([("a", 1.0000000000000002)], "slot string, mean double"), 0)
    assert jobs.latest_snapshot(spark, f"{tmp_path}/out").count() == 1


def test_text_forms_keep_tabs_and_line_breaks(spark, tmp_path):
    # Made-up names with characters that end a field or a line.
    names = ["A\tB", "two\nlines", "back\\slash\\n", "plain, with comma", 'quoted "x"']
    rows = [(str(i), n, "1 X ST", 40.7, -74.0, "555", "Thai", "A") for i, n in enumerate(names)]
    catalogue = spark.createDataFrame(rows, "restaurant_id string, name string, address string, lat double, lon double, "
                                            "phone string, cuisine string, grade string")
    text.write_catalogue_text(catalogue, f"{tmp_path}/catalogue")
    assert sorted(map(tuple, text.read_catalogue_text(spark, f"{tmp_path}/catalogue").collect())) == sorted(rows)
    text.write_cuisine_index_text(cat.cuisine_index(catalogue), f"{tmp_path}/index")
    assert {r["name"] for r in text.read_cuisine_index_text(spark, f"{tmp_path}/index").collect()} == set(names)


def test_geocoder_answers_from_text(spark, tmp_path):
    spark.createDataFrame([("12 A ST, APT 3,40.5,-73.9",), ("no match,,",), ("short",)], "value string").write.text(f"{tmp_path}/answers")
    found = text.read_geocodes_text(spark, f"{tmp_path}/answers").collect()
    assert sorted(map(tuple, found), key=str) == [("12 A ST, APT 3", 40.5, -73.9), ("no match", None, None)]


def test_values_that_only_a_cast_accepts_are_rejected(spark):
    times = spark.createDataFrame([("2025-01-01 08:07:60",), ("1/2/2025 8:07:60",), ("2025-01-01 08:07:59",)], "t string")
    assert [r[0] is None for r in times.select(parse_trip_time("t")).collect()] == [True, True, False]
    numbers = spark.createDataFrame([("11.0f",), ("NaN",), ("Infinity",), ("-1.5e1",), (".5",), ("",)], "v string")
    value, failed = ingest._parse_trip_field(F.col("v"), "double")
    assert [tuple(r) for r in numbers.select(value, failed).collect()] == [
        (None, True), (None, True), (None, True), (-15.0, False), (0.5, False), (None, False)]


def test_trip_without_a_fare_number_is_not_clean(spark, sf001):
    trips = load_table(spark, sf001, "taxi_trips")
    assert clean_trips(trips.withColumn("fare_amount", F.lit(float("nan"))).withColumn("total_amount", F.lit(float("nan")))).count() == 0


def test_one_group_clustered_alone_keeps_its_centres(spark, sf001):
    points = clean_trips(load_table(spark, sf001, "taxi_trips")).select(
        F.hour("pickup_ts").alias("hour"), F.col("pickup_lon").alias("lon"), F.col("pickup_lat").alias("lat")).filter("hour < 5")
    together = hotspots.grouped_kmeans(points, ["hour"], 6, 12, 42).filter("hour = 3")
    alone = hotspots.grouped_kmeans(points.filter("hour = 3"), ["hour"], 6, 12, 42)
    assert [r["size"] for r in together.orderBy("cluster_id").collect()] == [r["size"] for r in alone.orderBy("cluster_id").collect()]


def test_many_groups_are_fitted_in_parts(spark, sf001, monkeypatch):
    points = clean_trips(load_table(spark, sf001, "taxi_trips")).select(
        F.hour("pickup_ts").alias("hour"), F.col("pickup_lon").alias("lon"), F.col("pickup_lat").alias("lat")).filter("hour < 4")
    whole = hotspots.grouped_kmeans(points, ["hour"], 3, 2, 1).count()
    monkeypatch.setattr(hotspots, "MAX_CENTRES", 7)
    assert hotspots.grouped_kmeans(points, ["hour"], 3, 2, 1).count() == whole == 12


def test_upsert_takes_backfilled_and_changed_years(spark, sf001, tmp_path):
    inspections = load_table(spark, sf001, "inspections")
    latest = inspections.agg(F.max(F.year("inspection_date"))).first()[0]
    early = inspections.filter((F.year("inspection_date") != latest - 1) & (F.crc32("restaurant_id") % 3 != 0))
    incremental.upsert_by_year(spark, early, f"{tmp_path}/state")
    resumed = incremental.upsert_by_year(spark, inspections, f"{tmp_path}/state")
    fresh = cat.current_records(inspections)
    assert resumed.count() == fresh.count()
    assert resumed.select(*fresh.columns).exceptAll(fresh).count() == 0


def test_undated_inspections_come_last(spark, sf001, tmp_path):
    dated = load_table(spark, sf001, "inspections").filter("grade IS NOT NULL AND phone IS NOT NULL AND cuisine IS NOT NULL").limit(50)
    undated = dated.withColumn("inspection_date", F.lit(None).cast("date")).withColumn("name", F.lit("undated"))
    alone = undated.limit(1).withColumn("restaurant_id", F.lit("new"))
    rows = dated.union(undated).union(alone)
    found = incremental.upsert_by_year(spark, rows, f"{tmp_path}/state").select("restaurant_id", "best.name").collect()
    assert {r.restaurant_id for r in found if r.name == "undated"} == {"new"} and len(found) > 1
    assert sorted(found) == sorted(cat.current_records(rows).select("restaurant_id", "best.name").collect())


def test_a_file_of_resent_trips_has_a_row(spark, sf001):
    trips = load_table(spark, sf001, "taxi_trips").limit(20)
    resent = trips.withColumn("source_file", F.lit("yellow_2099_01.csv"))
    found = {r.source_file: r.trips for r in deliveries.late_arrivals(trips.union(resent)).collect()}
    assert found.pop("yellow_2099_01.csv") == 0 and sum(found.values()) == trips.select("trip_id").distinct().count()


def test_similar_file_names_stay_apart():
    assert len({incremental._safe(n) for n in ("trips 1.csv", "trips_1.csv", "trips_20_1.csv", "trips/1.csv")}) == 4


@pytest.mark.parametrize("slots, days", [(["1:00"], ["MONDAY"]), (["1:00", "2:00"], ["MONDAY"])])
def test_features_of_a_short_period(spark, slots, days):
    numeric = {c: 1.0 for c in fares.BASE_NUMERIC}
    rows = [(i, slot, day, 5.0, *numeric.values()) for i, (slot, day) in enumerate((s, d) for s in slots for d in days)]
    examples = spark.createDataFrame(rows, ["trip_id", "slot_label", "weekday", "label", *numeric])
    layout = fares.learn_layout(examples)
    assert {len(r.features) for r in fares.feature_vectors(examples, layout).collect()} == {layout.size}


def test_half_saved_model_is_never_chosen(spark, tmp_path):
    tables = str(tmp_path)
    root = fare_jobs.model_root(spark, tables)
    for name in ("model-1", "model-2"):
        spark.range(1).write.parquet(f"{root}/{name}/metadata")
    assert fare_jobs.latest_saved_model(spark, tables) is None
    fare_jobs._mark_complete(spark, f"{root}/model-1")
    assert fare_jobs.latest_saved_model(spark, tables).endswith("model-1")
