"""Boundary cases of the column rules, on small made-up rows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tripscope.config import CleaningRules
from tripscope.functions import geo, temporal
from tripscope.functions.text import normalize_cuisine, seeded_bucket
from tripscope.operators import cleaning, profiles

RAW_SCHEMA = (
    "trip_id long, vendor_id string, pickup_ts timestamp_ntz, dropoff_ts timestamp_ntz, "
    "passenger_count int, trip_distance double, pickup_lon double, pickup_lat double, "
    "rate_code string, store_and_fwd string, dropoff_lon double, dropoff_lat double, "
    "payment_type string, fare_amount double, extra double, mta_tax double, tip_amount double, "
    "tolls_amount double, improvement_surcharge double, total_amount double, source_file string"
)


def _trip(trip_id, **over):
    # A made-up meter record; keyword overrides create the edge cases.
    base = dict(
        trip_id=trip_id, vendor_id="2", pickup_ts=dt.datetime(2016, 1, 1, 8, 7),
        dropoff_ts=dt.datetime(2016, 1, 1, 8, 22), passenger_count=1, trip_distance=2.0,
        pickup_lon=-73.98, pickup_lat=40.75, rate_code="1", store_and_fwd="N",
        dropoff_lon=-73.96, dropoff_lat=40.77, payment_type="1", fare_amount=11.0, extra=0.0,
        mta_tax=0.5, tip_amount=2.0, tolls_amount=0.0, improvement_surcharge=0.3,
        total_amount=13.8, source_file="yellow_2016_01.csv",
    )
    base.update(over)
    return base


def _raw(spark, rows):
    return spark.createDataFrame([tuple(r.values()) for r in rows], RAW_SCHEMA)


def test_sample_row_measures(spark):
    clean = cleaning.clean_trips(_raw(spark, [_trip(1)]))
    r = profiles.trip_measures(clean).join(clean, "trip_id").collect()[0]
    assert r.distance == pytest.approx(2.321868)
    assert r.fare == pytest.approx(11.8)
    assert (r.weekday, r.slot, r.slot_label) == ("FRIDAY", 32, "8:0")
    assert r.speed == pytest.approx(9.287472)


@pytest.mark.parametrize("over,kept", [
    ({"tip_amount": None}, False),
    ({"passenger_count": 0}, False),
    ({"trip_distance": 0.5 / 1.160934}, False),
    ({"trip_distance": 100 / 1.160934}, False),
    ({"pickup_lon": -74.257159}, False),
    ({"dropoff_lat": 40.915568}, False),
    ({"dropoff_ts": dt.datetime(2016, 1, 1, 8, 7)}, False),
    ({"dropoff_ts": dt.datetime(2016, 1, 1, 8, 0)}, False),
    ({"dropoff_lon": -73.98, "dropoff_lat": 40.75}, False),
    ({"dropoff_lon": -73.98}, True),
    ({"total_amount": 4.5, "tip_amount": 2.0}, True),
    ({"total_amount": 4.49, "tip_amount": 2.0}, False),
])
def test_cleaning_bounds(spark, over, kept):
    clean = cleaning.clean_trips(_raw(spark, [_trip(1, **over)]))
    assert (clean.count() == 1) == kept


def test_copies_count_once_and_rules_in_order(spark):
    rows = [_trip(1), _trip(1), _trip(2, passenger_count=0, tip_amount=None), _trip(3, passenger_count=0)]
    raw = _raw(spark, rows)
    assert cleaning.clean_trips(raw).count() == 1
    got = {r.rule: r.removed for r in cleaning.trip_rejections(raw).collect()}
    assert got["missing_field"] == 1 and got["passengers"] == 1 and got["kept"] == 1
    assert sum(got.values()) == 3


def test_slots_floor_and_durations(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2025, 1, 1, 0, 14, 59), dt.datetime(2025, 1, 2, 0, 10)),
         (dt.datetime(2025, 1, 1, 0, 15), dt.datetime(2025, 1, 1, 0, 15)),
         (dt.datetime(2025, 1, 1, 23, 59, 59), dt.datetime(2025, 1, 2, 0, 19, 59))],
        "a timestamp_ntz, b timestamp_ntz",
    )
    rows = df.select(
        temporal.slot("a").alias("s"), temporal.slot_label(temporal.slot("a")).alias("l"),
        temporal.duration_hours("a", "b").alias("d"),
        temporal.clock_duration_hours("a", "b").alias("c"),
    ).collect()
    assert [r.s for r in rows] == [0, 1, 95]
    assert [r.l for r in rows] == ["0:0", "0:15", "23:45"]
    assert rows[2].d == pytest.approx(1 / 3)
    assert rows[2].c == pytest.approx(-(23 + 2 / 3))
    assert rows[1].d == 0


def test_distances(spark):
    df = spark.createDataFrame([(40.638431, -74.034668, 40.751, -73.984), (None, -74.0, 40.7, -73.9)],
                               "a double, b double, c double, d double")
    rows = df.select(
        geo.haversine_km("a", "b", "c", "d").alias("h"),
        geo.manhattan_km("a", "b", "c", "d").alias("m"),
        geo.manhattan_km("a", "b", "c", "d", scale_lon=False).alias("u"),
    ).collect()
    assert rows[0].h == pytest.approx(13.225926, abs=1e-6)
    assert rows[0].m == pytest.approx(16.788788, abs=1e-6)
    assert rows[0].u == pytest.approx(18.151126, abs=1e-6)
    assert rows[1].h is None


def test_cuisine_and_grade_rules(spark):
    df = spark.createDataFrame([("Latin (Cuban, Dominican)", "1"), ("Juice, Smoothies", "2")], "c string, i string")
    rows = df.select(normalize_cuisine("c").alias("n"), seeded_bucket(42, "i").alias("b")).collect()
    assert [r.n for r in rows] == ["Latin", "Juice/Smoothies"]
    again = df.select(seeded_bucket(42, "i").alias("b")).collect()
    assert [r.b for r in rows] == [r.b for r in again]
    assert all(0 <= r.b < 100 for r in rows)


def test_trip_time_formats(spark):
    df = spark.createDataFrame([("2025-5-20 16:57:50",), ("1/16/2025 17:26",), ("1/16/2025 17:26:32",),
                                ("2025-02-30 10:00:00",), ("N/A",)], "t string")
    got = [r.p for r in df.select(temporal.parse_trip_time("t").alias("p")).collect()]
    assert got[:3] == [dt.datetime(2025, 5, 20, 16, 57, 50), dt.datetime(2025, 1, 16, 17, 26),
                       dt.datetime(2025, 1, 16, 17, 26, 32)]
    assert got[3] is None and got[4] is None


def test_distance_factor_is_a_parameter(spark):
    rules = CleaningRules(distance_factor=1.60934)
    clean = cleaning.clean_trips(_raw(spark, [_trip(1)]), rules)
    assert clean.select(F.col("distance")).first()[0] == pytest.approx(3.21868)


def test_trip_times_of_any_padding_parse_alike(spark):
    # Made-up times; the last two name no day and no second of the clock.
    texts = ["2016-01-05 01:02:03", "2016-1-5 1:2:3", "2016-02-29 23:59:59", "2015-02-29 00:00:00", "2016-01-05 01:02:60"]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = [r[0] for r in df.orderBy("i").select(temporal.parse_trip_time("t").cast("string")).collect()]
    assert got == ["2016-01-05 01:02:03", "2016-01-05 01:02:03", "2016-02-29 23:59:59", None, None]
