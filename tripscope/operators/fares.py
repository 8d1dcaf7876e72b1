"""Fare examples, feature encoding, repeatable splits and Spark ML fare models.

The encoders live inside the saved ``PipelineModel``: quarter-hour and
weekday vocabularies are learned from the examples (most frequent first,
ties by code point) and frozen with ``StringIndexerModel.from_labels``.
Dropping the last level from the vocabulary and indexing unseen values as
the extra 'unknown' index makes ``OneHotEncoder(dropLast=True)`` encode both
the last level and any unseen level as all zeros, so scoring uses exactly the
training layout.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder, StringIndexerModel, VectorAssembler, VectorIndexer, VectorIndexerModel
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import (
    DecisionTreeRegressor, GBTRegressor, LinearRegression, RandomForestRegressionModel, RandomForestRegressor,
)
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripscope.config import FARE_SPLIT_SEED, MAX_CATEGORIES
from tripscope.functions import geo, temporal
from tripscope.functions.text import unit_hash
from tripscope.operators.cleaning import CLEAN_TRIPS_SQL
from tripscope.operators.forest import forest_prediction
from tripscope.sqltext import with_views

# Numeric leading features in vector order.
BASE_NUMERIC = ["distance", "pickup_lat", "pickup_lon", "dropoff_lon", "dropoff_lat"]
COORDINATES = BASE_NUMERIC[1:]
_TRIP_COLUMNS = {
    "trip_id", "pickup_ts", "dropoff_ts", "passenger_count", "distance",
    "pickup_lon", "pickup_lat", "dropoff_lon", "dropoff_lat", "fare",
}


def fare_examples(clean: DataFrame) -> DataFrame:
    """Labelled examples: pickup weekday and slot label, endpoints, distance, fare.

    Extra columns of ``clean`` beyond the trip columns (such as a day index)
    are carried along.
    """
    extra = [c for c in clean.columns if c not in _TRIP_COLUMNS]
    return clean.select(
        "trip_id",
        temporal.weekday_name("pickup_ts").alias("weekday"),
        temporal.slot_label(temporal.slot("pickup_ts")).alias("slot_label"),
        "pickup_lat", "pickup_lon", "dropoff_lat", "dropoff_lon", "distance",
        F.col("fare").alias("label"),
        *extra,
    )


def with_displacement(examples: DataFrame) -> DataFrame:
    """Add haversine_km of the trip; examples must carry pickup_ts for day_index."""
    return examples.withColumn(
        "haversine_km", geo.haversine_km("pickup_lat", "pickup_lon", "dropoff_lat", "dropoff_lon")
    )


def displacement_examples(clean: DataFrame) -> DataFrame:
    """Fare examples plus straight-line distance and the pickup day index, from one projection."""
    ex = fare_examples(clean.withColumn("day_index", temporal.day_index("pickup_ts")))
    return with_displacement(ex)


def split_sides(examples: DataFrame, train_fraction: float, seed: int = FARE_SPLIT_SEED) -> DataFrame:
    """Add side 'train' or 'test' from a hash of (seed, trip_id).

    A trip's side depends on nothing but its id and the seed, so it is the
    same on any partitioning, in any run, and when scored alone.
    """
    return examples.withColumn(
        "side",
        F.when(unit_hash(seed, "trip_id") < F.lit(float(train_fraction)), F.lit("train")).otherwise(
            F.lit("test")
        ),
    )


def level_order(train: DataFrame, column: str) -> list[str]:
    """Levels of a category, most frequent first, ties by code point.

    The result has one entry per level (96 slots, 7 weekdays at most), so it
    is a bounded, tiny collect.
    """
    rows = (
        train.groupBy(column).count()
        .filter(F.col(column).isNotNull())
        .orderBy(F.col("count").desc(), F.col(column).asc())
        .collect()
    )
    return [r[column] for r in rows]


@dataclass(frozen=True)
class FeatureLayout:
    """What goes into the feature vector, in order."""

    slot_levels: tuple[str, ...]
    day_levels: tuple[str, ...]
    numeric: tuple[str, ...] = tuple(BASE_NUMERIC)

    @property
    def size(self) -> int:
        return len(self.numeric) + max(len(self.slot_levels) - 1, 0) + max(len(self.day_levels) - 1, 0)


def learn_layout(train: DataFrame, numeric: list[str] | None = None) -> FeatureLayout:
    return FeatureLayout(
        tuple(level_order(train, "slot_label")),
        tuple(level_order(train, "weekday")),
        tuple(numeric or BASE_NUMERIC),
    )


def encoding_stages(layout: FeatureLayout, output: str = "features") -> list:
    """Frozen indexers, one-hot encoder and assembler for a layout.

    A category with a single level tells nothing and has no place in the vector.
    """
    categories = [
        (column, levels, f"{name}_code", f"{name}_vec")
        for column, levels, name in (("slot_label", layout.slot_levels, "slot"), ("weekday", layout.day_levels, "day"))
        if len(levels) > 1
    ]
    stages = [
        StringIndexerModel.from_labels(list(levels[:-1]), inputCol=column, outputCol=index, handleInvalid="keep")
        for column, levels, index, _ in categories
    ]
    if categories:
        stages.append(OneHotEncoder(inputCols=[c[2] for c in categories], outputCols=[c[3] for c in categories], dropLast=True))
    return [*stages, VectorAssembler(
        inputCols=[*layout.numeric, *(c[3] for c in categories)], outputCol=output, handleInvalid="keep")]


def feature_vectors(examples: DataFrame, layout: FeatureLayout) -> DataFrame:
    """trip_id, label and the encoded features as an array of doubles."""
    model = Pipeline(stages=encoding_stages(layout)).fit(examples.limit(0))
    return model.transform(examples).select(
        "trip_id", "label", vector_to_array("features").alias("features")
    )


def regressor(kind: str, reg: float = 0.01, seed: int = FARE_SPLIT_SEED):
    """The estimator of each fare model; tree models read indexed features."""
    if kind == "random_forest":
        return RandomForestRegressor(featuresCol="indexed", labelCol="label", numTrees=20,
                                     maxDepth=5, maxBins=32, seed=seed)
    if kind == "gbt":
        return GBTRegressor(featuresCol="indexed", labelCol="label", maxIter=10, stepSize=0.1,
                            maxDepth=5, lossType="squared", seed=seed)
    if kind == "linear":
        return LinearRegression(featuresCol="features", labelCol="label", regParam=0.01,
                                elasticNetParam=0.0, fitIntercept=True)
    if kind == "ridge":
        return LinearRegression(featuresCol="features", labelCol="label", regParam=reg,
                                elasticNetParam=0.0, fitIntercept=True, standardization=False)
    raise ValueError(f"unknown fare model {kind!r}")


def category_indexer(encoded: DataFrame, few: DataFrame, numeric: int) -> VectorIndexerModel:
    """Tells which features have so few values that they are categories.

    ``few`` rows hold every pair of levels, which settles the one-hot features. They mostly settle
    the leading ``numeric`` ones as well, by having too many values; else all rows are looked at.
    """
    indexer = VectorIndexer(inputCol="features", outputCol="indexed", maxCategories=MAX_CATEGORIES, handleInvalid="keep")
    model = indexer.fit(few)
    return indexer.fit(encoded) if any(feature < numeric for feature in model.categoryMaps) else model


def fit_model(train: DataFrame, layout: FeatureLayout, kind: str, reg: float = 0.01) -> PipelineModel:
    """Fit one fare pipeline on training rows, which are encoded once and cached.

    Rows are put in one order by trip, since forests draw their samples by place; so the
    same trips give the same model however they arrive.
    """
    parts = int(train.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = train.select("trip_id", "slot_label", "weekday", *layout.numeric, "label")
    encoder = Pipeline(stages=encoding_stages(layout)).fit(rows.limit(0))
    stages = list(encoder.stages)
    encoded = encoder.transform(rows.repartition(parts, "trip_id").sortWithinPartitions("trip_id"))
    estimator = regressor(kind, reg)
    if kind in ("random_forest", "gbt"):
        few = encoder.transform(rows.drop("trip_id", "label").dropDuplicates(["slot_label", "weekday"]))
        stages.append(category_indexer(encoded, few, len(layout.numeric)))
        encoded = stages[-1].transform(encoded)
    cached = encoded.select(estimator.getFeaturesCol(), "label").persist()
    try:
        return PipelineModel([*stages, estimator.fit(cached)])
    finally:
        cached.unpersist()


def fare_ranges(train: DataFrame, examples: DataFrame, layout: FeatureLayout, outside: float = 0.1) -> DataFrame:
    """``low`` and ``high`` for each example: fares fall below, and above, with a chance of ``outside`` each.

    A tree sorts trips into leaves of similar fares. It grows on one half of the training
    trips, and each leaf's quantiles come from the other half, so they are not narrowed by
    the fares that the tree was fitted to.
    """
    grows = F.pmod(F.xxhash64(F.lit("grows"), "trip_id"), F.lit(2)) == 0
    tree = DecisionTreeRegressor(featuresCol="indexed", labelCol="label", predictionCol="leaf_mean", leafCol="leaf",
                                 maxDepth=8, maxBins=MAX_CATEGORIES, minInstancesPerNode=100, seed=FARE_SPLIT_SEED)
    indexer = VectorIndexer(inputCol="features", outputCol="indexed", maxCategories=MAX_CATEGORIES, handleInvalid="keep")
    growing = train.filter(grows).persist()
    try:
        model = Pipeline(stages=[*encoding_stages(layout), indexer, tree]).fit(growing)
    finally:
        growing.unpersist()
    bounds = F.percentile_approx("label", [outside, 1 - outside], 10_000)
    others = model.transform(train.filter(~grows)).select("leaf", "label")
    every = train.agg(bounds.alias("b")).scalar()  # for a leaf that none of the other half falls into
    return model.transform(examples).join(others.groupBy("leaf").agg(bounds.alias("b")), "leaf", "left").withColumn(
        "b", F.coalesce("b", every)).select("trip_id", "label", F.col("b")[0].alias("low"), F.col("b")[1].alias("high"))


def predict(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Add ``predicted_fare`` and the encoders' columns, which cost nothing unless they are used."""
    if isinstance(model.stages[-1], RandomForestRegressionModel):
        return PipelineModel(model.stages[:-1]).transform(df).withColumn("predicted_fare", forest_prediction(model))
    return model.transform(df).withColumnRenamed("prediction", "predicted_fare")


def error_summary(scored: DataFrame, mean_label: float) -> dict:
    """RMSE and MAE of predictions, and the RMSE of predicting ``mean_label``."""
    err = F.col("predicted_fare") - F.col("label")
    row = scored.agg(
        F.count(F.lit(1)).alias("n"),
        F.sqrt(F.avg(err * err)).alias("rmse"),
        F.avg(F.abs(err)).alias("mae"),
        F.sqrt(F.avg(F.pow(F.lit(mean_label) - F.col("label"), 2))).alias("baseline_rmse"),
        F.avg(F.abs(F.lit(mean_label) - F.col("label"))).alias("baseline_mae"),
    ).first()
    return row.asDict()


def error_by(scored: DataFrame, *keys: str) -> DataFrame:
    """Error per group: rows, RMSE, MAE, mean label and mean prediction."""
    err = F.col("predicted_fare") - F.col("label")
    return scored.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("rows"),
        F.sqrt(F.avg(err * err)).alias("rmse"),
        F.avg(F.abs(err)).alias("mae"),
        F.avg("label").alias("mean_label"),
        F.avg("predicted_fare").alias("mean_prediction"),
    )


def preview_predictions(scored: DataFrame, n: int = 5) -> DataFrame:
    """A few predictions with their label and features, lowest trip_id first."""
    return scored.select("trip_id", "predicted_fare", "label",
                         vector_to_array("features").alias("features")).orderBy("trip_id").limit(n)


def tree_nodes(nodes: DataFrame) -> DataFrame:
    """Flatten saved tree-ensemble node data into one row per node."""
    d = F.col("nodeData")
    split = d["split"]
    continuous = split["numCategories"] < 0
    return nodes.select(
        F.col("treeID").cast("int").alias("tree_id"),
        d["id"].cast("int").alias("node_id"),
        (d["leftChild"] < 0).alias("is_leaf"),
        d["prediction"].alias("prediction"),
        d["impurity"].alias("impurity"),
        F.when(d["leftChild"] >= 0, d["gain"]).alias("gain"),
        F.when(d["leftChild"] >= 0, d["leftChild"]).cast("int").alias("left_child"),
        F.when(d["rightChild"] >= 0, d["rightChild"]).cast("int").alias("right_child"),
        F.when(d["leftChild"] >= 0, split["featureIndex"]).cast("int").alias("feature"),
        F.when((d["leftChild"] >= 0) & continuous, F.get(split["leftCategoriesOrThreshold"], 0)).alias(
            "threshold"),
        F.when((d["leftChild"] >= 0) & ~continuous, split["leftCategoriesOrThreshold"]).alias(
            "left_categories"),
    )


# Reference SQL (DuckDB) for labelled fare examples, given a CTE named clean.
_FARE_EXAMPLES_BODY = """
SELECT trip_id, upper(dayname(pickup_ts)) AS weekday,
       CAST(floor((hour(pickup_ts) * 60 + minute(pickup_ts)) / 60e0) AS INTEGER) || ':'
         || CAST(floor(minute(pickup_ts) / 15e0) * 15 AS INTEGER) AS slot_label,
       pickup_lat, pickup_lon, dropoff_lat, dropoff_lon, distance, fare AS label
FROM clean
"""

# Reference SQL (DuckDB) for encoded feature vectors, given a CTE named examples.
_FARE_FEATURE_VECTORS_BODY = """
WITH sl AS (
  SELECT slot_label, CAST(row_number() OVER (ORDER BY count(*) DESC, slot_label) - 1 AS INTEGER) AS i
  FROM examples GROUP BY slot_label
), dl AS (
  SELECT weekday, CAST(row_number() OVER (ORDER BY count(*) DESC, weekday) - 1 AS INTEGER) AS i
  FROM examples GROUP BY weekday
), n AS (SELECT (SELECT count(*) FROM sl) AS ns, (SELECT count(*) FROM dl) AS nd)
SELECT e.trip_id, e.label,
       list_concat(
         [e.distance, e.pickup_lat, e.pickup_lon, e.dropoff_lon, e.dropoff_lat],
         [CASE WHEN x = sl.i THEN 1e0 ELSE 0e0 END FOR x IN range(n.ns - 1)],
         [CASE WHEN x = dl.i THEN 1e0 ELSE 0e0 END FOR x IN range(n.nd - 1)]) AS features
FROM examples e JOIN sl USING (slot_label) JOIN dl USING (weekday), n
"""

# Reference SQL (DuckDB) over the raw trips, one self-contained text per job.
FARE_EXAMPLES_SQL = with_views(_FARE_EXAMPLES_BODY, clean=CLEAN_TRIPS_SQL)
FARE_FEATURE_VECTORS_SQL = with_views(
    _FARE_FEATURE_VECTORS_BODY, clean=CLEAN_TRIPS_SQL, examples=_FARE_EXAMPLES_BODY
)
