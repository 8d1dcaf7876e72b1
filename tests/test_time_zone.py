"""Results do not depend on the session time zone: all times are zone-less wall-clock values."""

from __future__ import annotations

import pytest

from tests.compare import assert_same_rows, rows_of_spark
from tripscope.operators.profiles import quarter_hour_demand
from tripscope.plans import ingest, trips


def run_quarter_hour_demand(spark, tables_dir):
    return quarter_hour_demand(trips.load_clean_trips(spark, tables_dir))


@pytest.mark.parametrize("job", [
    trips.run_time_profile, trips.run_weekday_profile, trips.run_late_arrivals,
    trips.run_trip_measures, trips.run_clean_trips_text_roundtrip, ingest.run_ingest_trip_lines,
    trips.run_endpoint_groups, run_quarter_hour_demand,
])
def test_same_rows_in_any_session_zone(spark, sf001, job):
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    in_utc = rows_of_spark(job(spark, sf001))
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        elsewhere = rows_of_spark(job(spark, sf001))
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert_same_rows(elsewhere, in_utc)
