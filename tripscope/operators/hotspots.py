"""Traffic hotspots by k-means over trip endpoints, in raw degrees.

Two engines:

* ``pooled_kmeans`` fits one model over one point set, from the first centres
  of Spark ML ``KMeans`` (k-means|| start, seeded), with an optional weight column.
* ``grouped_kmeans`` fits an independent model per group (per weekday and
  quarter-hour, or per hour) with all groups advancing together.

Both share the Lloyd iterations. Each is one Spark job whose tasks assign their
points to the nearest centre of the point's group (numpy inside ``mapInPandas``)
and emit partial sums per (group, centre); a hash aggregate merges them into new
centres. Each task first packs its points into blocks of neighbours, so that a
block only meets the few centres that can be nearest to a place in its box.
No group is ever gathered into one task, so a hot group costs no more
memory than any other. Only the centres (at most groups x k rows) travel
between driver and executors, as they do in Spark ML.

Sizes are always recomputed against the final centres, with ties going to
the smaller cluster_id.
"""

from __future__ import annotations

from functools import reduce
import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripscope.functions.temporal import wall_clock_seconds
from tripscope.operators.cleaning import CLEAN_TRIPS_SQL
from tripscope.operators.nearest_centre import with_nearest_centres
from tripscope.sqltext import with_views

# Points of one block of neighbours; bounds the distance matrix to block x k doubles.
_BLOCK = 512
# Points that a task sorts into blocks together.
_GATHERED = 1 << 19

# Most centres (groups x k) the driver holds and broadcasts per iteration.
MAX_CENTRES = 2_000_000

# Centres that move less than this, in degrees, stand still.
_TOLERANCE = 1e-4

# Ship this module's task code by value, so executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def pooled_kmeans(points: DataFrame, k: int, max_iter: int, seed: int,
                  weight_col: str | None = None) -> DataFrame:
    """One Spark ML k-means over (lon, lat); returns cluster_id, lon, lat, size, weight.

    The first centres are drawn by the place of a row, so rows are put in one order first:
    the same points give the same centres however they arrive.
    """
    columns = ["lon", "lat", *([weight_col] if weight_col else [])]
    parts = int(points.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = points.select(*columns).repartition(parts, *columns).sortWithinPartitions(*columns)
    assembled = VectorAssembler(inputCols=["lon", "lat"], outputCol="features").transform(ordered).persist()
    try:
        km = KMeans(k=k, maxIter=0, seed=seed, featuresCol="features")  # only draws the first centres
        if weight_col:
            km = km.setWeightCol(weight_col)
        first = pd.DataFrame(np.array(km.fit(assembled).clusterCenters()), columns=["lon", "lat"])
        first.insert(0, "cluster_id", np.arange(len(first)))
        blocks = _packed(assembled.select(F.lit(0).alias("pool"), *columns), ["pool"], weight_col)
    finally:
        assembled.unpersist()
    try:
        return _lloyd(blocks, ["pool"], first.assign(pool=np.int32(0)), max_iter, _TOLERANCE).drop("pool")
    finally:
        blocks.unpersist()


def hotspot_flows(clean: DataFrame, centres: DataFrame) -> DataFrame:
    """Trips, mean fare and mean duration from each centre to each other; no centres, no flows."""
    ends = {"pickup_cluster": ("pickup_lon", "pickup_lat"), "dropoff_cluster": ("dropoff_lon", "dropoff_lat")}
    trips = clean.select(
        *[c for pair in ends.values() for c in pair], "fare",
        (wall_clock_seconds("dropoff_ts") - wall_clock_seconds("pickup_ts")).alias("seconds"))
    return (
        with_nearest_centres(trips, centres, ends)
        .groupBy("pickup_cluster", "dropoff_cluster")
        .agg(F.count(F.lit(1)).alias("trip_count"), F.avg("fare").alias("avg_fare"),
             (F.avg("seconds") / 3600).alias("avg_duration_h"))
    )


# Reference SQL (DuckDB) for flows between hotspots by brute force, given a CTE named clean.
_HOTSPOT_FLOWS_BODY = """
WITH ends AS (
  SELECT trip_id, 'p' AS kind, pickup_lon AS x, pickup_lat AS y FROM clean
  UNION ALL SELECT trip_id, 'd', dropoff_lon, dropoff_lat FROM clean
), near AS (
  SELECT trip_id, kind, min({'d': (x - lon) * (x - lon) + (y - lat) * (y - lat), 'id': cluster_id}).id AS id
  FROM ends, hotspot_centres GROUP BY trip_id, kind
)
SELECT p.id AS pickup_cluster, d.id AS dropoff_cluster, CAST(count(*) AS BIGINT) AS trip_count, avg(fare) AS avg_fare,
       avg(epoch(dropoff_ts) - epoch(pickup_ts)) / 3600e0 AS avg_duration_h
FROM clean JOIN near p ON p.trip_id = clean.trip_id AND p.kind = 'p'
JOIN near d ON d.trip_id = clean.trip_id AND d.kind = 'd' GROUP BY 1, 2
"""
HOTSPOT_FLOWS_SQL = with_views(_HOTSPOT_FLOWS_BODY, clean=CLEAN_TRIPS_SQL)


def initial_centres(points: DataFrame, keys: list[str], k: int, seed: int) -> DataFrame:
    """Up to k distinct points per group, chosen by a seeded hash of the coordinates.

    ``dense_rank() <= k`` plans as a WindowGroupLimit, so each task keeps at
    most k candidates per group before the exchange.
    """
    h = F.xxhash64(F.lit(seed), F.col("lon"), F.col("lat"))
    w = Window.partitionBy(*keys).orderBy("h", "lon", "lat")
    ranked = (
        points.select(*keys, "lon", "lat").distinct().select("*", h.alias("h"))  # copies merge before the exchange
        .withColumn("r", F.dense_rank().over(w))
        .filter(F.col("r") <= k)
    )
    return ranked.dropDuplicates([*keys, "r"]).select(
        *keys, (F.col("r") - 1).cast("int").alias("cluster_id"), "lon", "lat"
    )


def _centre_table(rows: pd.DataFrame, keys: list[str]) -> dict:
    """Centres as padded arrays: group index per key, ids [G, K] and coordinates [G, K, 2].

    Missing slots of groups with fewer than K centres hold id -1 and a far
    coordinate, so they are never nearest.
    """
    if rows.empty:
        return {"keys": pd.DataFrame(columns=[*keys, "_g"]), "ids": np.empty((0, 0), np.int64),
                "xy": np.empty((0, 0, 2))}
    rows = rows.sort_values([*keys, "cluster_id"])
    key_frame = rows[keys].drop_duplicates().reset_index(drop=True)
    key_frame["_g"] = np.arange(len(key_frame))
    rows = rows.merge(key_frame, on=keys)
    rows["_slot"] = rows.groupby("_g").cumcount()
    g, kk = len(key_frame), int(rows["_slot"].max()) + 1
    ids = np.full((g, kk), -1, dtype=np.int64)
    xy = np.full((g, kk, 2), 1e150)
    gi, si = rows["_g"].to_numpy(), rows["_slot"].to_numpy()
    ids[gi, si] = rows["cluster_id"].to_numpy()
    xy[gi, si, 0] = rows["lon"].to_numpy()
    xy[gi, si, 1] = rows["lat"].to_numpy()
    return {"keys": key_frame, "ids": ids, "xy": xy}


def _gathered(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    held, rows = [], 0
    for pdf in batches:
        held.append(pdf)
        rows += len(pdf)
        if rows >= _GATHERED:
            yield pd.concat(held, ignore_index=True)
            held, rows = [], 0
    if rows:
        yield pd.concat(held, ignore_index=True)


def _neighbours(lon: np.ndarray, lat: np.ndarray) -> Iterator[np.ndarray]:
    """Row numbers of at most ``_BLOCK`` points each: strips by longitude, cut by latitude."""
    strips = int(np.ceil(np.sqrt(len(lon) / _BLOCK)))
    for strip in np.array_split(np.argsort(lon, kind="stable"), strips):
        strip = strip[np.argsort(lat[strip], kind="stable")]
        yield from np.array_split(strip, -(-len(strip) // _BLOCK))


def _packed(points: DataFrame, keys: list[str], weight_col: str | None) -> DataFrame:
    """The points as persisted rows of neighbours within one group: doubles ``lon``, ``lat`` and ``w`` as bytes."""
    weight = F.col(weight_col) if weight_col else F.lit(1)
    rows = points.select(*keys, "lon", "lat", weight.cast("double").alias("w"))
    schema = T.StructType([f for f in rows.schema.fields if f.name in keys] + [
        T.StructField(c, T.BinaryType()) for c in ("lon", "lat", "w")])

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in _gathered(batches):
            numbers = pdf.groupby(keys, dropna=False, sort=False).ngroup().to_numpy()
            order = np.argsort(numbers, kind="stable")
            xyw = [pdf[c].to_numpy(np.float64) for c in ("lon", "lat", "w")]
            blocks = [group[part] for group in np.split(order, np.nonzero(np.diff(numbers[order]))[0] + 1)
                      for part in _neighbours(xyw[0][group], xyw[1][group])]
            out = pdf[keys].iloc[[b[0] for b in blocks]].reset_index(drop=True)
            for name, values in zip(("lon", "lat", "w"), xyw):
                out[name] = [values[b].tobytes() for b in blocks]
            yield out

    blocks = rows.mapInPandas(run, schema).persist()
    blocks.count()  # so that the points themselves need not be kept
    return blocks


def _nearest(lon: np.ndarray, lat: np.ndarray, xy: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(slots of the centres that can be nearest to a place in the points' box, each point's nearest among them).

    Ties go to the lower slot (smaller id).
    """
    x, y = xy[:, 0], xy[:, 1]
    west, east, south, north = lon.min(), lon.max(), lat.min(), lat.max()
    least = np.maximum(np.maximum(west - x, x - east), 0) ** 2 + np.maximum(np.maximum(south - y, y - north), 0) ** 2
    most = np.maximum(x - west, east - x) ** 2 + np.maximum(y - south, north - y) ** 2
    slots = np.flatnonzero(~(least > most.min() * (1 + 1e-9)))  # above any rounding
    d = (lon[:, None] - x[slots]) ** 2 + (lat[:, None] - y[slots]) ** 2
    return slots, d.argmin(axis=1)


def _assign_sums(keys: list[str], table_bc):
    """mapInPandas body: per task, partial sums per (group, nearest centre) of its blocks."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        table = table_bc.value
        key_frame, ids, xy = table["keys"], table["ids"], table["xy"]
        sums = np.zeros((4, *ids.shape))
        for pdf in batches:
            pdf = pdf.merge(key_frame, on=keys, how="inner")
            for g, *packed in zip(pdf["_g"], pdf["lon"], pdf["lat"], pdf["w"]):
                lon, lat, w = (np.frombuffer(values) for values in packed)
                slots, at = _nearest(lon, lat, xy[g])
                for total, values in zip(sums, (None, w, w * lon, w * lat)):
                    total[g, slots] += np.bincount(at, weights=values, minlength=len(slots))
        g, slot = np.nonzero(sums[0])
        out = key_frame.iloc[g][keys].reset_index(drop=True)
        out["cluster_id"] = ids[g, slot]
        out["n"] = sums[0, g, slot].astype(np.int64)
        for name, total in zip(("sw", "slon", "slat"), sums[1:]):
            out[name] = total[g, slot]
        yield out

    return run


def grouped_kmeans(points: DataFrame, keys: list[str], k: int, max_iter: int, seed: int,
                   weight_col: str | None = None, tol: float = _TOLERANCE) -> DataFrame:
    """Independent k-means per group over (lon, lat); all groups iterate together.

    Returns keys, cluster_id, lon, lat, size (points whose nearest centre it
    is) and weight (their summed weight).
    """
    cols = [*keys, "lon", "lat", *([weight_col] if weight_col else [])]
    pts = points.select(*cols).persist()
    try:
        seeds = initial_centres(pts, keys, k, seed)
        parts = -(-seeds.count() // MAX_CENTRES)
        if parts > 1:  # groups don't depend on each other, so any number of them is fitted in parts
            part = F.pmod(F.xxhash64(F.lit(parts), *keys), F.lit(parts))
            return reduce(DataFrame.unionByName, (
                grouped_kmeans(points.filter(part == i), keys, k, max_iter, seed, weight_col, tol) for i in range(parts)))
        first = seeds.toPandas()
        blocks = _packed(pts, keys, weight_col)
    finally:
        pts.unpersist()
    try:
        return _lloyd(blocks, keys, first, max_iter, tol)
    finally:
        blocks.unpersist()


def _lloyd(blocks: DataFrame, keys: list[str], centres: pd.DataFrame, max_iter: int, tol: float) -> DataFrame:
    """Move each group's centres to the means of their points, until they stand still or ``max_iter`` is reached."""
    spark = blocks.sparkSession
    key_fields = [f for f in blocks.schema.fields if f.name in keys]
    sums_schema = T.StructType(
        [T.StructField("cluster_id", T.LongType()), T.StructField("n", T.LongType()),
         T.StructField("sw", T.DoubleType()), T.StructField("slon", T.DoubleType()),
         T.StructField("slat", T.DoubleType())] + key_fields
    )

    def nearest_sums() -> pd.DataFrame:
        table_bc = spark.sparkContext.broadcast(_centre_table(centres, keys))
        sums = (
            blocks.mapInPandas(_assign_sums(keys, table_bc), sums_schema)
            .groupBy(*keys, "cluster_id")
            .agg(*[F.sum(c).alias(c) for c in ("n", "sw", "slon", "slat")])
            .toPandas()
        )
        table_bc.unpersist()
        return sums

    moving = centres[keys].drop_duplicates().assign(moving=True)
    for _ in range(max_iter):
        sums = nearest_sums()
        moved = sums[sums["sw"] > 0].assign(
            nlon=lambda d: d["slon"] / d["sw"], nlat=lambda d: d["slat"] / d["sw"]
        )[[*keys, "cluster_id", "nlon", "nlat"]]
        # Each group stops on its own shift, so its centres don't depend on the other groups.
        merged = centres.merge(moved, on=[*keys, "cluster_id"], how="left").merge(moving, on=keys)
        merged.loc[~merged["moving"], ["nlon", "nlat"]] = np.nan
        merged["shift"] = np.hypot(merged["nlon"] - merged["lon"], merged["nlat"] - merged["lat"]).fillna(0.0)
        moving = (merged.groupby(keys)["shift"].max() > tol).rename("moving").reset_index()
        merged["lon"] = merged["nlon"].fillna(merged["lon"])
        merged["lat"] = merged["nlat"].fillna(merged["lat"])
        centres = merged[[*keys, "cluster_id", "lon", "lat"]]
        if not moving["moving"].any():
            break
    out = centres.merge(nearest_sums()[[*keys, "cluster_id", "n", "sw"]], on=[*keys, "cluster_id"], how="left")
    out["size"] = out["n"].fillna(0).astype("int64")
    out["weight"] = out["sw"].fillna(0).round().astype("int64")
    out["cluster_id"] = out["cluster_id"].astype("int32")
    schema = T.StructType(key_fields + [
        T.StructField("cluster_id", T.IntegerType()), T.StructField("lon", T.DoubleType()),
        T.StructField("lat", T.DoubleType()), T.StructField("size", T.LongType()),
        T.StructField("weight", T.LongType()),
    ])
    return spark.createDataFrame(out[[*keys, "cluster_id", "lon", "lat", "size", "weight"]], schema)
