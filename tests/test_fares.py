"""Fare examples, encoding, splits and models: the stated laws."""

from __future__ import annotations

import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import functions as F

from tripscope.operators import deliveries, fares
from tripscope.operators import recommend as rec
from tripscope.plans import fares as jobs
from tripscope.plans import refresh
from tripscope.plans.trips import load_clean_trips
from tripscope.plans.venues import run_candidate_fare_requests
from tripscope.session import run_folder
from tripscope.sources.tables import load_table


def test_split_is_repeatable_and_balanced(spark, sf001):
    ex = jobs.load_fare_examples(spark, sf001)
    a = fares.split_sides(ex, 0.7).select("trip_id", "side")
    b = fares.split_sides(ex.repartition(5), 0.7).select("trip_id", "side")
    assert a.exceptAll(b).count() == 0
    share = a.agg(F.avg((F.col("side") == "train").cast("double"))).first()[0]
    assert abs(share - 0.7) <= 0.03


def test_feature_vectors_layout(spark, sf001):
    vecs = jobs.run_fare_feature_vectors(spark, sf001)
    sizes = vecs.select(F.size("features").alias("n")).distinct().collect()
    assert len(sizes) == 1
    ex = jobs.load_fare_examples(spark, sf001)
    slots = ex.select("slot_label").distinct().count()
    days = ex.select("weekday").distinct().count()
    assert sizes[0].n == 5 + (slots - 1) + (days - 1)
    ones = vecs.select(F.aggregate(F.slice("features", 6, 200), F.lit(0.0), lambda a, x: a + x).alias("s"))
    assert ones.agg(F.max("s")).first()[0] <= 2


def test_unseen_level_encodes_as_zeros(spark):
    layout = fares.FeatureLayout(("0:0", "0:15", "0:30"), ("MONDAY", "FRIDAY"))
    # Made-up requests: a known slot, the last level, and a slot never seen in training.
    df = spark.createDataFrame(
        [(1, "MONDAY", "0:0"), (2, "FRIDAY", "0:30"), (3, "SUNDAY", "23:45")],
        "trip_id long, weekday string, slot_label string",
    ).select("*", *[F.lit(1.0).alias(c) for c in fares.BASE_NUMERIC], F.lit(0.0).alias("label"))
    got = {r.trip_id: r.features for r in fares.feature_vectors(df, layout).collect()}
    assert got[1][5:] == [1.0, 0.0, 1.0]
    assert got[2][5:] == [0.0, 0.0, 0.0]
    assert got[3][5:] == [0.0, 0.0, 0.0]


def test_main_model_beats_mean_and_reloads_identically(spark, sf001):
    out = run_folder(spark, "fare-test")
    fitted = jobs.train_main_model(spark, sf001, out)
    assert fitted.metrics["rmse"] < fitted.metrics["baseline_rmse"]
    ex = spark.read.parquet(f"{out}/examples").filter("side = 'test'").limit(200)
    a = fares.predict(fitted.model, ex).select("trip_id", "predicted_fare")
    b = fares.predict(PipelineModel.load(fitted.path), ex.repartition(3)).select("trip_id", "predicted_fare")
    assert a.exceptAll(b).count() == 0
    one = ex.orderBy("trip_id").limit(1)
    alone = fares.predict(fitted.model, one).first().predicted_fare
    batch = a.filter(F.col("trip_id") == one.first().trip_id).first().predicted_fare
    assert alone == batch


def _made_up_trips(spark, n=600):
    """Trips with made-up fares; all start at one of two latitudes, which makes that feature a category."""
    i = F.col("id")
    return spark.range(n).select(
        i.alias("trip_id"), F.element_at(F.array(*map(F.lit, ("MONDAY", "FRIDAY", "SUNDAY"))), (i % 3 + 1).cast("int")).alias("weekday"),
        F.concat((i % 5).cast("string"), F.lit(":0")).alias("slot_label"),
        (i * 37 % 101 / 10 + 0.5).alias("distance"), (40.7 + i % 2 / 10).alias("pickup_lat"), (-74.0 + i * 13 % 97 / 500).alias("pickup_lon"),
        (-74.0 + i * 29 % 89 / 500).alias("dropoff_lon"), (40.6 + i * 7 % 83 / 500).alias("dropoff_lat"),
        (3 + i * 37 % 101 / 4 + i % 5 + i % 2 * 4 + i % 3).alias("label"))


def test_forest_scores_batches_as_its_pipeline_scores_rows(spark):
    trips = _made_up_trips(spark)
    model = fares.fit_model(trips, fares.learn_layout(trips), "random_forest")
    odd = trips.limit(30).select(  # levels and places that training never saw, and missing values
        (F.col("trip_id") + 1000).alias("trip_id"), F.lit(None).cast("string").alias("weekday"), F.lit("23:45").alias("slot_label"),
        F.when(F.col("trip_id") % 2 == 0, F.col("distance")).alias("distance"), F.lit(40.9).alias("pickup_lat"),
        "pickup_lon", "dropoff_lon", "dropoff_lat", "label")
    rows = trips.unionByName(odd)
    batches = fares.predict(model, rows).select("trip_id", "predicted_fare")
    assert "ArrowEvalPython" in batches._jdf.queryExecution().executedPlan().toString()
    one_by_one = model.transform(rows).select("trip_id", "prediction")
    assert dict(map(tuple, batches.collect())) == dict(map(tuple, one_by_one.collect()))


def test_few_rows_tell_categories_as_all_rows_do(spark):
    trips = _made_up_trips(spark)
    layout = fares.learn_layout(trips)
    encoded = Pipeline(stages=fares.encoding_stages(layout)).fit(trips.limit(0)).transform(trips)
    wanted = fares.category_indexer(encoded, encoded, len(layout.numeric)).categoryMaps
    found = fares.category_indexer(encoded, encoded.dropDuplicates(["slot_label", "weekday"]), len(layout.numeric)).categoryMaps
    assert {f: dict(v) for f, v in found.items()} == {f: dict(v) for f, v in wanted.items()}
    assert set(found) == {1, *range(5, layout.size)}


def _assert_ranked(rows, candidates):
    """Ranks follow (fare, id), and each request has all of its candidates or ten."""
    by_request = {}
    for r in rows:
        by_request.setdefault(r.request_id, []).append(r)
    assert {i: len(found) for i, found in by_request.items()} == {i: min(10, n) for i, n in candidates.items()}
    for found in by_request.values():
        found.sort(key=lambda r: r.rank)
        assert [r.rank for r in found] == list(range(1, len(found) + 1))
        keys = [(r.predicted_fare, r.restaurant_id) for r in found]
        assert keys == sorted(keys)


def test_ranked_alternatives_follow_fares(spark, sf001):
    candidates = {r.request_id: r["count"] for r in run_candidate_fare_requests(spark, sf001).groupBy("request_id").count().collect()}
    _assert_ranked(jobs.run_rank_alternatives(spark, sf001).collect(), candidates)


def test_candidates_with_their_fares_are_ranked_as_they_are(spark):
    rows = [(1, "b", "B", 2.0, 7.0), (1, "a", "A", 1.0, 7.0), (1, "c", "C", 3.0, 5.0), (2, "a", "A", 4.0, 9.0)]  # made up
    found = spark.createDataFrame(
        rows, "request_id bigint, restaurant_id string, name string, distance_km double, predicted_fare double")
    ranked = rec.rank_alternatives(found, k=2)
    assert "Join" not in ranked._jdf.queryExecution().optimizedPlan().toString()
    assert sorted((r.request_id, r.rank, r.restaurant_id) for r in ranked.collect()) == [(1, 1, "c"), (1, 2, "a"), (2, 1, "a")]


def test_recommendations_from_current_trips(spark, sf001):
    rows = refresh.run_recommend_from_current_trips(spark, sf001).collect()
    assert rows and all(r.target_density > 3 > r.density for r in rows)
    assert len({(r.request_id, r.rank) for r in rows}) == len(rows)


def test_full_refresh_writes_every_table(spark, sf001):
    written = {r.table: r for r in refresh.run_full_refresh(spark, sf001, k=300, max_iter=3).collect()}
    assert written["hotspot_centres"].rows == 300
    assert written["clean_trips"].rows == load_clean_trips(spark, sf001).count()
    fitted = spark.read.parquet(written["hotspot_centres"].path)
    catalogue = spark.read.parquet(written["catalogue"].path)
    want = rec.restaurant_density(catalogue, fitted)
    assert want.exceptAll(spark.read.parquet(written["restaurant_density"].path)).count() == 0


def test_backtest_ignores_later_files(spark, sf001):
    raw = load_table(spark, sf001, "taxi_trips")
    files = deliveries.delivery_files(raw)
    examples = jobs.load_fare_examples(spark, sf001).join(deliveries.first_deliveries(raw, files), "trip_id").persist()
    all_files = jobs.backtest_file(examples, 2)
    assert all_files[2] < all_files[3]
    assert jobs.backtest_file(examples.filter("file_no <= 2"), 2) == pytest.approx(all_files, rel=1e-9)
    assert jobs.backtest_file(examples, 1)[2:] == (None, None)
    examples.unpersist()


def test_stored_and_new_requests_score_alike(spark, sf001):
    both = jobs.run_score_stored_and_new_requests(spark, sf001)
    assert both.filter("origin = 'stored'").count() == jobs.load_fare_examples(spark, sf001).count()
    new = both.filter("origin = 'new'").select("request_id", "restaurant_id", "predicted_fare")
    alone = jobs.run_score_fares(spark, sf001)
    assert new.count() == alone.count() and new.exceptAll(alone).count() == 0
    # Alternatives are searched before, not within the tasks that score them.
    assert "Join" not in both._jdf.queryExecution().optimizedPlan().toString()


def test_errors_by_vendor_add_up(spark, sf001):
    rows = jobs.run_fare_model_by_vendor(spark, sf001).collect()
    assert sum(r.examples for r in rows) == jobs.load_fare_examples(spark, sf001).count()
    tested = [r for r in rows if r.test_rows]
    assert sum(r.test_rows for r in rows) == jobs.run_fare_train_test_split(spark, sf001).filter("side = 'test'").count()
    assert all(r.rmse + 1e-9 >= r.mae >= abs(r.mean_prediction - r.mean_label) - 1e-9 for r in tested)


def test_all_models_are_compared_on_one_side(spark, sf001):
    rows = {r.model: r for r in jobs.run_fare_model_comparison(spark, sf001).collect()}
    assert sorted(r.rank for r in rows.values()) == list(range(1, 8))
    assert all(rows[m].rmse < rows["mean"].rmse for m in ("random_forest", "gbt", "linear_displacement"))
    assert rows["forest_no_distance"].features == rows["random_forest"].features - 1


def test_tree_nodes_form_trees(spark, sf001):
    nodes = jobs.run_fare_model_trees(spark, sf001).collect()
    children = {(n.tree_id, c) for n in nodes if not n.is_leaf for c in (n.left_child, n.right_child)}
    assert children | {(t, 0) for t in range(20)} == {(n.tree_id, n.node_id) for n in nodes}


@pytest.mark.parametrize("job", [jobs.run_fare_linear, jobs.run_fare_linear_displacement, jobs.run_fare_gbt,
                                 jobs.run_fare_forest_no_distance, jobs.run_fare_ridge])
def test_trial_models_report_one_row(spark, sf001, job):
    rows = job(spark, sf001).collect()
    assert len(rows) == 1 and rows[0].rmse > 0
    if job not in (jobs.run_fare_linear, jobs.run_fare_ridge):
        assert rows[0].rmse < rows[0].baseline_rmse


def test_error_by_slot_adds_up_to_overall_error(spark, sf001):
    per_slot = jobs.run_fare_error_by_slot(spark, sf001).collect()
    out = run_folder(spark, "fare-test")
    fitted = jobs.train_main_model(spark, sf001, out)
    n = sum(r.rows for r in per_slot)
    assert n == fitted.metrics["test_rows"]
    pooled = (sum(r.rows * r.rmse ** 2 for r in per_slot) / n) ** 0.5
    assert pooled == pytest.approx(fitted.metrics["rmse"], rel=1e-9)
    assert [r.slot for r in per_slot] == sorted(r.slot for r in per_slot)
