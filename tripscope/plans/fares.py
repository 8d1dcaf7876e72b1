"""Fare model jobs: examples, encoding, splits, training, scoring and ranking.

Examples are written once per run with their split side, so every model fit
and evaluation reads the stored table instead of re-cleaning the raw trips.
"""

from __future__ import annotations

import hashlib
import logging
import time
import uuid
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripscope.config import FARE_SPLIT_SEED, FARE_TRAIN_FRACTION, TRIAL_TRAIN_FRACTION
from tripscope.operators import deliveries, fares
from tripscope.operators import recommend as rec
from tripscope.operators import tradeoffs
from tripscope.operators.cleaning import clean_trips
from tripscope.plans.trips import load_clean_trips
from tripscope.plans.venues import alternatives_with_user
from tripscope.session import output_root, run_folder
from tripscope.sources.sinks import write_parquet
from tripscope.sources.tables import TAXI_TRIPS, load_table

LOG = logging.getLogger(__name__)

METRIC_SCHEMA = "model string, train_rows bigint, test_rows bigint, rmse double, baseline_rmse double"

# Model name -> (estimator kind, leading numeric features).
MODEL_SPECS = {
    "random_forest": ("random_forest", fares.BASE_NUMERIC),
    "forest_no_distance": ("random_forest", fares.COORDINATES),
    "gbt": ("gbt", fares.BASE_NUMERIC),
    "linear": ("linear", fares.COORDINATES),
    "linear_displacement": ("linear", ["haversine_km", "day_index"] + fares.COORDINATES),
    "ridge": ("ridge", fares.COORDINATES),
}


def load_fare_examples(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fares.fare_examples(load_clean_trips(spark, tables_dir))


def stored_examples(spark: SparkSession, tables_dir: str, out: str, train_fraction: float,
                    displacement: bool = False, clean: DataFrame | None = None) -> DataFrame:
    """Examples with their split side, written once and read back.

    ``clean`` reuses a stored clean-trip table instead of cleaning the raw trips again.
    """
    clean = clean if clean is not None else load_clean_trips(spark, tables_dir)
    ex = fares.displacement_examples(clean) if displacement else fares.fare_examples(clean)
    return write_parquet(fares.split_sides(ex, train_fraction), f"{out}/examples")


def run_fare_examples(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_fare_examples(spark, tables_dir)


def run_fare_feature_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encoded feature arrays; the level orderings are saved with the encoder model."""
    out = run_folder(spark, "fare_feature_vectors")
    ex = write_parquet(load_fare_examples(spark, tables_dir), f"{out}/examples")
    layout = fares.learn_layout(ex)
    encoder = Pipeline(stages=fares.encoding_stages(layout)).fit(ex.limit(0))
    encoder.write().save(f"{out}/encoder")
    return encoder.transform(ex).select(
        "trip_id", "label", vector_to_array("features").alias("features")
    )


def run_fare_train_test_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    ex = load_fare_examples(spark, tables_dir)
    return fares.split_sides(ex, FARE_TRAIN_FRACTION, FARE_SPLIT_SEED).select("trip_id", "side")


@dataclass
class FittedModel:
    name: str
    model: PipelineModel
    path: str | None
    layout: fares.FeatureLayout
    metrics: dict


def fit_and_evaluate(examples: DataFrame, name: str, save_to: str | None = None,
                     reg: float = 0.01) -> FittedModel:
    """Fit one named model on the train side and measure it on the test side.

    With ``save_to`` the model is saved, reloaded, and the reloaded copy is
    the one evaluated, so the reported error is that of the stored model.
    """
    kind, numeric = MODEL_SPECS[name]
    layout = fares.learn_layout(examples, numeric)
    train = examples.filter(F.col("side") == "train")
    test = examples.filter(F.col("side") == "test")
    model = fares.fit_model(train, layout, kind, reg)
    if save_to:
        model.write().save(save_to)
        model = PipelineModel.load(save_to)
    train_stats = train.agg(F.count(F.lit(1)).alias("n"), F.avg("label").alias("mean")).first()
    mean = float(train_stats["mean"])
    summary = fares.error_summary(fares.predict(model, test), mean)
    summary.update(train_rows=int(train_stats["n"]), test_rows=int(summary["n"]), mean_label=mean)
    return FittedModel(name, model, save_to, layout, summary)


def _metrics_row(spark: SparkSession, fitted: FittedModel) -> DataFrame:
    m = fitted.metrics
    return spark.createDataFrame(
        [(fitted.name, int(m["train_rows"]), int(m["test_rows"]), float(m["rmse"]), float(m["baseline_rmse"]))],
        METRIC_SCHEMA,
    )


# Marks a model whose stages are all saved; Spark's own marker appears before the stages.
COMPLETE = "_COMPLETE"


def _mark_complete(spark: SparkSession, path: str) -> None:
    marker = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{path}/{COMPLETE}")
    marker.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(marker, False).close()


def model_root(spark: SparkSession, tables_dir: str) -> str:
    """Folder of the main fare models trained on one table set, newest name last."""
    key = hashlib.sha1(tables_dir.rstrip("/").encode()).hexdigest()[:12]
    return f"{output_root(spark)}/fare_models/{key}"


def latest_saved_model(spark: SparkSession, tables_dir: str) -> str | None:
    """Path of the newest completely saved main model for these tables, if any."""
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(model_root(spark, tables_dir))
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(root):
        return None
    done = [st.getPath() for st in fs.listStatus(root)
            if st.isDirectory() and fs.exists(st.getPath().suffix(f"/{COMPLETE}"))]
    return max(done, key=lambda p: p.getName()).toString() if done else None


def train_main_model(spark: SparkSession, tables_dir: str, out: str,
                     clean: DataFrame | None = None) -> FittedModel:
    """The main random forest, 70/30, saved with its encoders for scoring jobs to load."""
    ex = stored_examples(spark, tables_dir, out, FARE_TRAIN_FRACTION, clean=clean)
    path = f"{model_root(spark, tables_dir)}/model-{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    fitted = fit_and_evaluate(ex, "random_forest", save_to=path)
    _mark_complete(spark, path)
    first = ex.filter(F.col("side") == "test").orderBy("trip_id").limit(5)  # chosen before any prediction
    preview = write_parquet(fares.preview_predictions(fares.predict(fitted.model, first)), f"{out}/preview")
    for row in preview.orderBy("trip_id").collect():
        LOG.info("trip %s: predicted %.2f, label %.2f, features %s",
                 row.trip_id, row.predicted_fare, row.label, row.features)
    return fitted


def run_train_fare_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = run_folder(spark, "train_fare_model")
    return _metrics_row(spark, train_main_model(spark, tables_dir, out))


def run_fare_intervals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every test trip, the range that four out of five fares of such trips fall into."""
    ex = stored_examples(spark, tables_dir, run_folder(spark, "fare_intervals"), FARE_TRAIN_FRACTION)
    ranges = fares.fare_ranges(ex.filter("side = 'train'"), ex.filter("side = 'test'"), fares.learn_layout(ex))
    return ranges.withColumnRenamed("label", "fare")


def _trial(spark: SparkSession, tables_dir: str, name: str, fraction: float,
           save: bool = False) -> FittedModel:
    out = run_folder(spark, f"fare_{name}")
    ex = stored_examples(spark, tables_dir, out, fraction, displacement=name == "linear_displacement")
    return fit_and_evaluate(ex, name, save_to=f"{out}/model" if save else None)


def run_fare_forest_no_distance(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _metrics_row(spark, _trial(spark, tables_dir, "forest_no_distance", TRIAL_TRAIN_FRACTION))


def run_fare_gbt(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _metrics_row(spark, _trial(spark, tables_dir, "gbt", FARE_TRAIN_FRACTION, save=True))


def run_fare_linear(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _metrics_row(spark, _trial(spark, tables_dir, "linear", TRIAL_TRAIN_FRACTION))


def run_fare_linear_displacement(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _metrics_row(spark, _trial(spark, tables_dir, "linear_displacement", TRIAL_TRAIN_FRACTION))


def run_fare_ridge(spark: SparkSession, tables_dir: str, reg: float = 0.01) -> DataFrame:
    out = run_folder(spark, "fare_ridge")
    ex = stored_examples(spark, tables_dir, out, TRIAL_TRAIN_FRACTION)
    m = fit_and_evaluate(ex, "ridge", reg=reg).metrics
    return spark.createDataFrame(
        [("ridge", float(reg), int(m["train_rows"]), int(m["test_rows"]), float(m["rmse"]),
          float(m["baseline_rmse"]))],
        "model string, reg double, train_rows bigint, test_rows bigint, rmse double, baseline_rmse double",
    )


def run_fare_model_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All fare models on one shared 70/30 split, ranked by test RMSE."""
    out = run_folder(spark, "fare_model_comparison")
    ex = stored_examples(spark, tables_dir, out, FARE_TRAIN_FRACTION, displacement=True)
    rows = []
    baseline = None
    for name in MODEL_SPECS:
        fitted = fit_and_evaluate(ex, name)
        m = fitted.metrics
        rows.append((name, fitted.layout.size, float(m["rmse"]), float(m["mae"])))
        baseline = (float(m["baseline_rmse"]), float(m["baseline_mae"]))
    rows.append(("mean", 0, baseline[0], baseline[1]))
    ranked = sorted(rows, key=lambda r: (r[2], r[0]))
    return spark.createDataFrame(
        [(n, f, rmse, mae, i + 1) for i, (n, f, rmse, mae) in enumerate(ranked)],
        "model string, features int, rmse double, mae double, rank int",
    )


def run_fare_model_trees(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The saved forest's trees as a table of nodes, read from the model's own files."""
    out = run_folder(spark, "fare_model_trees")
    path = latest_saved_model(spark, tables_dir) or train_main_model(spark, tables_dir, out).path
    stages = PipelineModel.load(path).stages
    idx = len(stages) - 1
    nodes = spark.read.parquet(f"{path}/stages/{idx}_{stages[idx].uid}/data")
    return fares.tree_nodes(nodes)


def main_model(spark: SparkSession, tables_dir: str, out: str) -> PipelineModel:
    """The newest saved main model for these tables; trained and saved first if there is none."""
    path = latest_saved_model(spark, tables_dir) or train_main_model(spark, tables_dir, out).path
    return PipelineModel.load(path)


def run_fare_error_by_slot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Test-side error of the saved main model per quarter-hour of pickup."""
    out = run_folder(spark, "fare_error_by_slot")
    model = main_model(spark, tables_dir, f"{out}/model")
    ex = stored_examples(spark, tables_dir, f"{out}/evaluation", FARE_TRAIN_FRACTION)
    scored = fares.predict(model, ex.filter(F.col("side") == "test"))
    slot = F.split("slot_label", ":")
    return fares.error_by(scored, "slot_label").withColumn(
        "slot", (slot[0].cast("int") * 4 + slot[1].cast("int") / 15).cast("int")
    ).select("slot", "slot_label", "rows", "rmse", "mae", "mean_label", "mean_prediction").orderBy("slot")


def run_fare_model_by_vendor(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Test-side error of the saved main model per vendor and rate code, an unknown code being a group."""
    out = run_folder(spark, "fare_model_by_vendor")
    model = main_model(spark, tables_dir, f"{out}/model")
    clean = clean_trips(load_table(spark, tables_dir, TAXI_TRIPS), extra=("vendor_id", "rate_code"))
    ex = stored_examples(spark, tables_dir, out, FARE_TRAIN_FRACTION, clean=clean)
    groups = ex.groupBy("vendor_id", "rate_code").agg(F.count(F.lit(1)).alias("examples"))
    errors = fares.error_by(fares.predict(model, ex.filter(F.col("side") == "test")), "vendor_id", "rate_code")
    same = groups["vendor_id"].eqNullSafe(errors["vendor_id"]) & groups["rate_code"].eqNullSafe(errors["rate_code"])
    return groups.join(errors, same, "left").select(
        groups["vendor_id"], groups["rate_code"], "examples",
        F.coalesce("rows", F.lit(0)).cast("bigint").alias("test_rows"), "rmse", "mae", "mean_label", "mean_prediction")


def backtest_file(examples: DataFrame, file_no: int) -> tuple[int, int, float | None, float | None]:
    """(train rows, test rows, RMSE, RMSE of the mean) of a model that knows only the files before ``file_no``."""
    train = examples.filter(F.col("file_no") < file_no)
    test = examples.filter(F.col("file_no") == file_no)
    known = train.agg(F.count(F.lit(1)).alias("n"), F.avg("label").alias("mean")).first()
    tests = test.count()
    if not known["n"] or not tests:
        return known["n"], tests, None, None
    model = fares.fit_model(train, fares.learn_layout(train), "random_forest")
    errors = fares.error_summary(fares.predict(model, test), known["mean"])
    return known["n"], tests, errors["rmse"], errors["baseline_rmse"]


def run_fare_model_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main model trained on all earlier deliveries and tested on the next, for each delivery file."""
    out = run_folder(spark, "fare_model_backtest")
    raw = load_table(spark, tables_dir, TAXI_TRIPS)
    files = deliveries.delivery_files(raw)
    ex = write_parquet(load_fare_examples(spark, tables_dir).join(deliveries.first_deliveries(raw, files), "trip_id"),
                       f"{out}/examples")
    rows = [(f["source_file"], *backtest_file(ex, f["file_no"])) for f in files.orderBy("file_no").collect()[1:]]
    return spark.createDataFrame(
        rows, "source_file string, train_rows bigint, test_rows bigint, rmse double, baseline_rmse double")


def run_score_stored_and_new_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Past trips as stored requests and the candidates of user requests, scored in one pass."""
    out = run_folder(spark, "score_stored_and_new_requests")
    model = main_model(spark, tables_dir, f"{out}/model")
    stored = load_fare_examples(spark, tables_dir).withColumnRenamed("trip_id", "request_id").withColumn(
        "restaurant_id", F.lit(None).cast("string"))
    # Stored first, so that scoring is dealt out by rows and not by the places where many alternatives lie.
    alternatives = write_parquet(alternatives_with_user(spark, tables_dir, out), f"{out}/alternatives")
    new = rec.candidate_fare_requests(alternatives)
    columns = ["request_id", "restaurant_id", "weekday", "slot_label", *fares.BASE_NUMERIC]
    pooled = stored.select(F.lit("stored").alias("origin"), *columns).unionByName(
        new.select(F.lit("new").alias("origin"), *columns)).filter(F.col("distance") > 0)
    return fares.predict(model, pooled).select(
        "origin", "request_id", "restaurant_id", "weekday", "slot_label", "distance", "predicted_fare")


def scored_candidates(spark: SparkSession, tables_dir: str, out: str, extra: tuple[str, ...] = ()) -> DataFrame:
    """Predicted fare of each candidate from the saved model, beside the ``extra`` columns of its alternative."""
    model = main_model(spark, tables_dir, out)
    alternatives = write_parquet(alternatives_with_user(spark, tables_dir, out), f"{out}/alternatives")
    requests = rec.candidate_fare_requests(alternatives, extra)
    return fares.predict(model, requests).select("request_id", "restaurant_id", "predicted_fare", *extra)


def run_score_fares(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = run_folder(spark, "score_fares")
    return scored_candidates(spark, tables_dir, out)


def run_rank_alternatives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten cheapest alternatives per request by predicted fare, written as a table."""
    out = run_folder(spark, "rank_alternatives")
    scored = scored_candidates(spark, tables_dir, out, ("name", "distance_km"))
    return write_parquet(rec.rank_alternatives(scored), f"{out}/ranked")


def run_best_tradeoff_alternatives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each request's alternatives that no other beats in predicted fare, distance and density together."""
    out = run_folder(spark, "best_tradeoff_alternatives")
    scored = scored_candidates(spark, tables_dir, out, ("name", "distance_km", "density"))
    columns = ["request_id", "restaurant_id", "name", "predicted_fare", "distance_km", "density"]
    return tradeoffs.best_tradeoffs(write_parquet(scored.select(*columns), f"{out}/scored")).select(*columns)
