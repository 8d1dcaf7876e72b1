"""Best trade-offs, demand before requests, fare ranges and tables laid out by place."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows, rows_of_spark
from tests.conftest import duck_for, tables_dir
from tripscope.operators import recent_demand
from tripscope.operators.forecast import DEMAND_FORECAST_SQL
from tripscope.operators.grades import GRADE_HISTORY_SQL
from tripscope.plans import fares, ingest, trips
from tripscope.sources import places


def test_tradeoffs_of_requests(spark, sf001):
    found = fares.run_best_tradeoff_alternatives(spark, sf001).toPandas()
    ranked = fares.run_rank_alternatives(spark, sf001).toPandas()
    assert len(found) and set(found.request_id) == set(ranked.request_id)
    cheapest = ranked.groupby("request_id").predicted_fare.min()
    np.testing.assert_allclose(found.groupby("request_id").predicted_fare.min(), cheapest)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_pickups_before_requests_match_sql(spark, scale):
    found = rows_of_spark(trips.run_pickups_before_request(spark, tables_dir(scale)))
    assert_same_rows(found, duck_for(scale).execute(recent_demand.PICKUPS_BEFORE_SQL).fetchall())


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job, sql", [(trips.run_demand_forecast, DEMAND_FORECAST_SQL), (ingest.run_restaurant_grade_history, GRADE_HISTORY_SQL)])
def test_forecasts_and_grades_match_sql(spark, scale, job, sql):
    assert_same_rows(rows_of_spark(job(spark, tables_dir(scale))), duck_for(scale).execute(sql).fetchall())


def test_forecast_is_closer_than_last_week(spark):
    found = trips.run_demand_forecast(spark, tables_dir("sf0.1")).toPandas()
    errors = [((found[c] - found.trips) ** 2).mean() for c in ("predicted", "last_week")]
    assert len(found) % 168 == 0 and (found.predicted >= 0).all() and errors[0] < errors[1]


def test_fare_ranges_hold_four_times_out_of_five(spark):
    found = fares.run_fare_intervals(spark, tables_dir("sf0.1")).toPandas()
    examples = fares.run_fare_train_test_split(spark, tables_dir("sf0.1")).filter("side = 'train'").join(
        fares.load_fare_examples(spark, tables_dir("sf0.1")), "trip_id").select(F.percentile("label", [0.1, 0.9])).first()[0]
    assert (found.low <= found.high).all() and found.trip_id.is_unique and len(found) > 10_000
    assert ((found.fare >= found.low) & (found.fare <= found.high)).mean() >= 0.78
    assert ((found.fare > found.low) & (found.fare < found.high)).mean() <= 0.82
    assert (found.high - found.low).mean() < examples[1] - examples[0]


def test_small_areas_read_few_files(spark, tmp_path):
    clean = trips.load_clean_trips(spark, tables_dir("sf0.1"))
    stored = places.write_by_place(clean, str(tmp_path), "pickup_lon", "pickup_lat", "trip_id")
    assert stored.count() == clean.count() and stored.select(*clean.columns).exceptAll(clean).count() == 0
    points = stored.select("pickup_lon", "pickup_lat").toPandas().to_numpy()
    boxes = spark.read.parquet(f"{tmp_path}/boxes").toPandas()
    rng = np.random.default_rng(2)
    for lon, lat in points[rng.integers(0, len(points), 400)] - rng.uniform(0, 0.01, (400, 2)):
        met = boxes[(boxes.min_lon <= lon + 0.01) & (boxes.max_lon >= lon) & (boxes.min_lat <= lat + 0.01) & (boxes.max_lat >= lat)]
        inside = ((points >= (lon, lat)) & (points <= (lon + 0.01, lat + 0.01))).all(1).sum()
        assert met.rows.sum() - inside < 0.1 * len(points)
    area = (float(lon), float(lon) + 0.01, float(lat), float(lat) + 0.01)
    assert len(places.files_in_area(spark, str(tmp_path), area)) == len(met)
    assert places.read_area(spark, str(tmp_path), "pickup_lon", "pickup_lat", area).count() == inside
    assert places.read_area(spark, str(tmp_path), "pickup_lon", "pickup_lat", (0.0, 1.0, 0.0, 1.0)).count() == 0
