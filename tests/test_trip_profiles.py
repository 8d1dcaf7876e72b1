"""Clean trips and profiles against reference SQL, plus their invariants."""

from __future__ import annotations

import pytest

from tests.compare import assert_same_rows, rows_of_spark
from tests.conftest import duck_for, tables_dir
from tripscope.operators.cleaning import CLEAN_TRIPS_SQL, CLEAN_COLUMNS, TRIP_REJECTIONS_SQL
from tripscope.operators.deliveries import LATE_ARRIVALS_SQL, REFUND_REPORT_SQL
from tripscope.operators.profiles import (
    TIME_PROFILE_CLOCK_ONLY_SQL, TIME_PROFILE_SQL, TRIP_MEASURES_SQL,
    WEEKDAY_PROFILE_SQL, WEEKDAY_SLOT_PROFILE_SQL, ZONE_DEMAND_SQL,
)
from tripscope.plans import trips




@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_clean_trips_match_sql(spark, scale):
    got = trips.run_clean_trips(spark, tables_dir(scale)).select(*CLEAN_COLUMNS)
    ref = duck_for(scale).execute(CLEAN_TRIPS_SQL).fetchall()
    assert_same_rows(rows_of_spark(got), ref)
    assert got.count() == got.select("trip_id").distinct().count()


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", [
    (trips.run_time_profile, TIME_PROFILE_SQL),
    (trips.run_time_profile_clock_only, TIME_PROFILE_CLOCK_ONLY_SQL),
    (trips.run_weekday_profile, WEEKDAY_PROFILE_SQL),
    (trips.run_weekday_slot_profile, WEEKDAY_SLOT_PROFILE_SQL),
    (trips.run_trip_measures, TRIP_MEASURES_SQL),
    (trips.run_trip_rejections, TRIP_REJECTIONS_SQL),
    (trips.run_late_arrivals, LATE_ARRIVALS_SQL),
    (trips.run_refund_report, REFUND_REPORT_SQL),
    (trips.run_zone_demand_profile, ZONE_DEMAND_SQL),
])
def test_trip_jobs_match_sql(spark, scale, job, sql):
    got = job(spark, tables_dir(scale))
    ref = duck_for(scale).execute(sql).fetchall()
    assert_same_rows(rows_of_spark(got), ref)


def test_profiles_sum_to_clean_trips(spark, sf001):
    n = trips.load_clean_trips(spark, sf001).count()
    tp = trips.run_time_profile(spark, sf001)
    wp = trips.run_weekday_profile(spark, sf001)
    assert tp.count() <= 96
    assert sum(r.trip_count for r in tp.collect()) == n
    assert sum(r.trip_count for r in wp.collect()) == n
    rej = trips.run_trip_rejections(spark, sf001).collect()
    assert [r.position for r in rej] == list(range(1, 9))
    kept = [r.removed for r in rej if r.rule == "kept"][0]
    assert kept == n


def test_clean_trips_plan_is_one_scan_without_python(spark, sf001):
    plan = trips.load_clean_trips(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan") == 1
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan
    assert "PushedFilters" in plan


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_endpoint_jobs_match_sql(spark, scale):
    from tripscope.operators import endpoints as ep

    cases = [
        (trips.run_trip_endpoints, ep.TRIP_ENDPOINTS_SQL),
        (trips.run_passenger_endpoints, ep.PASSENGER_ENDPOINTS_SQL),
        (trips.run_endpoint_groups, ep.ENDPOINT_GROUPS_SQL),
        (trips.run_dropoffs_by_hour, ep.DROPOFFS_BY_HOUR_SQL),
        (trips.run_endpoint_heat_grid, ep.ENDPOINT_HEAT_GRID_SQL),
        (trips.run_hourly_heat_grid, ep.HOURLY_HEAT_GRID_SQL),
        (trips.run_centre_heat_grid, ep.CENTRE_HEAT_GRID_SQL),
    ]
    con = duck_for(scale)
    for job, sql in cases:
        assert_same_rows(rows_of_spark(job(spark, tables_dir(scale))), con.execute(sql).fetchall())


def test_dropoffs_are_sorted(spark, sf001):
    rows = trips.run_dropoffs_by_hour(spark, sf001).collect()
    keys = [(r.hour, r.trip_id) for r in rows]
    assert keys == sorted(keys)


def test_approx_quantiles_within_rank_error(spark, sf001):
    clean = trips.load_clean_trips(spark, sf001)
    fares = {}
    for r in clean.select(trips.profiles.temporal.slot("pickup_ts").alias("slot"), "fare").collect():
        fares.setdefault(r.slot, []).append(r.fare)
    got = trips.run_approx_fare_quantiles(spark, sf001).collect()
    assert sum(r.trips for r in got) == clean.count()
    for r in got:
        xs = sorted(fares[r.slot])
        n = len(xs)
        assert r.fare_p25 <= r.fare_median <= r.fare_p75
        for q, v in ((0.25, r.fare_p25), (0.5, r.fare_median), (0.75, r.fare_p75)):
            assert v in xs
            lo, hi = xs.index(v), n - 1 - xs[::-1].index(v)
            assert lo - 0.01 * n - 1 <= q * n <= hi + 0.01 * n + 1


def test_approx_speed_quantiles_within_rank_error(spark, sf001):
    speeds = {}
    for r in trips.run_trip_measures(spark, sf001).select("slot", "speed").collect():
        speeds.setdefault(r.slot, []).append(r.speed)
    got = trips.run_approx_speed_quantiles(spark, sf001).collect()
    assert {r.slot: r.trips for r in got} == {slot: len(xs) for slot, xs in speeds.items()}
    for r in got:
        xs, slack = speeds[r.slot], 0.01 * r.trips + 1
        for q, v in ((0.5, r.speed_median), (0.9, r.speed_p90)):
            assert v in xs
            assert sum(x < v for x in xs) - slack <= q * len(xs) <= sum(x <= v for x in xs) + slack


def test_sampled_profile_is_repeatable_and_bounded(spark):
    scale = tables_dir("sf0.1")
    a = trips.run_sampled_time_profile(spark, scale, fraction=0.05, seed=7).collect()
    b = trips.run_sampled_time_profile(spark, scale, fraction=0.05, seed=7).collect()
    assert a == b
    full = {r.slot: r.trip_count for r in trips.profiles.time_profile(trips.load_clean_trips(spark, scale)).collect()}
    for r in a:
        n = full[r.slot]
        assert abs(r.est_trips - n) <= 4 * (n * 0.95 / 0.05) ** 0.5


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_judged_trips_give_clean_trips_and_report(spark, scale):
    from tripscope.operators import cleaning as c

    raw = spark.read.parquet(f"{tables_dir(scale)}/taxi_trips.parquet")
    judged = c.judge_trips(raw)
    assert_same_rows(rows_of_spark(c.clean_from_judged(judged)), rows_of_spark(c.clean_trips(raw)))
    assert_same_rows(rows_of_spark(c.rejections_from_judged(judged)), rows_of_spark(c.trip_rejections(raw)))
