"""Resumable jobs: a stopped and resumed run equals one full run."""

from __future__ import annotations

import uuid

from tests.compare import assert_same_rows, rows_of_spark
from tripscope.operators import catalogue as cat
from tripscope.operators.cleaning import CLEAN_COLUMNS, clean_trips
from tripscope.plans import incremental
from tripscope.session import output_root


def _state(spark, name):
    return f"{output_root(spark)}/{name}/{uuid.uuid4().hex[:8]}"


def test_clean_file_by_file_resumes(spark, sf001):
    raw = spark.read.parquet(f"{sf001}/taxi_trips.parquet")
    state = _state(spark, "incremental-test")
    partial = incremental.clean_file_by_file(spark, raw, state, stop_after=2)
    full = clean_trips(raw).select(*CLEAN_COLUMNS)
    assert partial.count() < full.count()
    progress = incremental.finished_files(spark, raw, state).collect()
    assert sum(r.committed_path is not None for r in progress) == 2
    resumed = incremental.clean_file_by_file(spark, raw, state)
    assert_same_rows(rows_of_spark(resumed), rows_of_spark(full))
    again = incremental.clean_file_by_file(spark, raw, state)
    assert again.count() == full.count()
    assert again.select("trip_id").distinct().count() == again.count()


def test_catalogue_upsert_equals_rebuild(spark, odd):
    insp = spark.read.parquet(f"{odd}/inspections.parquet")
    geo = spark.read.parquet(f"{odd}/geocodes.parquet")
    state = _state(spark, "upsert-test")
    incremental.upsert_by_year(spark, insp, state, stop_after=3)
    records = incremental.upsert_by_year(spark, insp, state)
    upserted = cat.attach_coordinates(cat.restaurant_rows(records), geo)
    assert_same_rows(rows_of_spark(upserted), rows_of_spark(cat.build_catalogue(insp, geo)))
    twice = cat.merge_current_records(records, cat.current_records(insp))
    assert_same_rows(rows_of_spark(twice), rows_of_spark(records))
