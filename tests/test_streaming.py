"""Stream jobs end equal to the batch jobs, across a stop and restart."""

from __future__ import annotations

import os
import uuid

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows, rows_of_spark
from tests.conftest import tables_dir
from tripscope.operators import cleaning, endpoints, ingest, profiles
from tripscope.operators import recommend as rec
from tripscope.session import output_root
from tripscope.streaming import jobs


def _folders(spark):
    base = f"{output_root(spark)}/stream-tests/{uuid.uuid4().hex[:8]}"
    return {k: os.path.join(base, k) for k in ("landing", "out", "ckpt", "table")}


def _land(df, landing, units):
    for u in units:
        df.filter(F.col("source_file") == u).coalesce(1).write.mode("append").parquet(landing)


def _files(df):
    return sorted(r[0] for r in df.select("source_file").distinct().collect())


def test_stream_clean_and_profile_match_batch_after_restart(spark):
    raw = spark.read.parquet(f"{tables_dir('sf0.001')}/taxi_trips.parquet")
    files = _files(raw)
    f = _folders(spark)
    agg_out = f["out"] + "_profile"
    for part in (files[:3], files[3:]):
        _land(raw, f["landing"], part)
        jobs.stream_clean_trips(spark, f["landing"], raw.schema, f["table"], f["ckpt"])
        jobs.stream_aggregate(spark, f["landing"], raw.schema, agg_out, f["ckpt"] + "_profile",
                              jobs.time_profile_state)
    # Landing the same files again under new names must add nothing.
    _land(raw, f["landing"], files[:1])
    jobs.stream_clean_trips(spark, f["landing"], raw.schema, f["table"], f["ckpt"])
    clean = cleaning.clean_trips(raw)
    streamed = spark.read.parquet(f["table"])
    assert streamed.count() == streamed.select("trip_id").distinct().count()
    assert_same_rows(rows_of_spark(streamed.select(*cleaning.CLEAN_COLUMNS)),
                     rows_of_spark(clean.select(*cleaning.CLEAN_COLUMNS)))
    assert_same_rows(rows_of_spark(jobs.latest_snapshot(spark, agg_out)),
                     rows_of_spark(profiles.time_profile(clean)))


def test_replayed_answers_replace_the_first(spark):
    out = _folders(spark)["out"]
    answer = spark.range(2).select(*[F.col("id").alias(c) for c in rec.ALTERNATIVE_COLUMNS])  # made up
    for folder in ("batch=0/attempt=1", "batch=0/attempt=2", "batch=1/attempt=3"):
        answer.withColumn("request_id", F.col("request_id") + int(folder[6]) * 10).write.parquet(f"{out}/{folder}")
    answers = jobs.answered_alternatives(spark, out)
    assert "Exchange hashpartitioning(request_id" not in answers._jdf.queryExecution().executedPlan().toString()
    assert sorted(r.request_id for r in answers.collect()) == [0, 1, 10, 11]


def test_stream_heat_grid_and_demand(spark):
    raw = spark.read.parquet(f"{tables_dir('sf0.001')}/taxi_trips.parquet")
    f = _folders(spark)
    _land(raw, f["landing"], _files(raw))
    jobs.stream_aggregate(spark, f["landing"], raw.schema, f["out"] + "_g", f["ckpt"] + "_g", jobs.heat_grid_state)
    jobs.stream_aggregate(spark, f["landing"], raw.schema, f["out"] + "_q", f["ckpt"] + "_q",
                          jobs.quarter_hour_state)
    clean = cleaning.clean_trips(raw)
    assert_same_rows(rows_of_spark(jobs.latest_snapshot(spark, f["out"] + "_g")),
                     rows_of_spark(endpoints.endpoint_heat_grid(endpoints.trip_endpoints(clean))))
    demand = jobs.latest_snapshot(spark, f["out"] + "_q")
    assert demand.agg(F.sum("trips")).first()[0] == clean.count()


def test_stream_ingest_matches_batch(spark):
    lines = spark.read.parquet(f"{tables_dir('sf0.01')}/trip_lines.parquet")
    f = _folders(spark)
    files = _files(lines)
    for part in (files[:1], files[1:]):
        _land(lines, f["landing"], part)
        jobs.stream_ingest_lines(spark, f["landing"], lines.schema, f["out"], f["ckpt"])
    batch = ingest.accepted_trip_rows(ingest.classify_trip_lines(lines))
    assert_same_rows(rows_of_spark(jobs.ingested_rows(spark, f["out"])), rows_of_spark(batch))


def test_waiting_files_are_taken_in_bounded_batches(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(jobs, "BATCH_BYTES", 1)
    spark.range(30).repartition(3).write.parquet(str(tmp_path / "landing"))
    sizes = []
    stream = jobs.file_stream(spark, str(tmp_path / "landing"), spark.range(0).schema)
    jobs._run(stream.writeStream.foreachBatch(lambda batch, _: sizes.append(batch.count())), str(tmp_path / "checkpoint"), True)
    assert len(sizes) == 3 and sum(sizes) == 30
