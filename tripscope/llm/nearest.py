"""Exact top-k search by inner product: a Voronoi kNN join.

With one more component that makes all candidates equally long, the highest inner
product is the smallest distance. Queries and candidates are grouped by their nearest
pivot. From the size and width of the groups follows how far the k best of any query
of a group can be, so a candidate is copied only to the groups of queries that it may
matter to. Every group of queries is then solved on its own, split into blocks.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripscope.llm.vectors import cell_visits, lengths, matrix, pivots, usable
from tripscope.session import run_folder
from tripscope.sources.sinks import write_parquet
from tripscope.sources.tables import load_table

_ROW = "vec_id bigint, vector array<bigint>, copies bigint"


def _distances(vectors: np.ndarray, centres: np.ndarray, reach: float, queries: bool) -> np.ndarray:
    """Distances to the pivots when candidates are lengthened to ``reach`` and queries are not."""
    def lift(x: np.ndarray) -> np.ndarray:
        return np.sqrt(np.maximum(reach**2 - (x**2).sum(1), 0))

    above = lift(centres) - (np.zeros(len(vectors)) if queries else lift(vectors))[:, None]
    square = (vectors**2).sum(1)[:, None] + (centres**2).sum(1) - 2 * vectors @ centres.T + above**2
    return np.sqrt(np.maximum(square, 0))


def _grouped(rows: DataFrame, centres: np.ndarray, reach: float, queries: bool) -> DataFrame:
    """Rows with the number of their nearest pivot and the distance to it."""
    def assign(batches):
        for batch in batches:
            distance = _distances(matrix(batch.column("vector")), centres, reach, queries)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(distance.argmin(1)), pa.array(distance.min(1))],
                                             [*batch.schema.names, "pivot", "distance"])

    return rows.mapInArrow(assign, f"{_ROW}, pivot bigint, distance double")


def _farthest(asked: list, groups: list, centres: np.ndarray, reach: float, k: int) -> np.ndarray:
    """For each group of queries, how far from its pivot a candidate can be and still be one of a query's k best.

    A group of candidates counts one id less than it has, as one may be the query's own.
    """
    others = np.array([group["pivot"] for group in groups])
    high, size = (np.array([group[c] for group in groups]) for c in ("widest", "ids"))
    apart = _distances(centres, centres, reach, queries=False)
    bounds = []
    for group in asked:
        within = group["widest"] + apart[group["pivot"], others] + high
        order = np.argsort(within)
        enough = np.flatnonzero(np.cumsum(size[order] - 1) >= k)
        bounds.append(group["widest"] + within[order[enough[0]]] if len(enough) else np.inf)
    return np.array(bounds) * (1 + 1e-9) + 1e-6 * (reach + 1)


def _best(asking: np.ndarray, vectors: np.ndarray, asking_ids: np.ndarray, ids: np.ndarray, copies: np.ndarray, k: int):
    """Number of the query, number of the candidate, and score of all candidates that may be among a query's k best."""
    whole = max((vectors**2).sum(1).max(), (asking**2).sum(1).max()) < 2**53  # then doubles are exact
    scores = (asking @ vectors.T if whole else asking.astype(np.int64) @ vectors.astype(np.int64).T).astype(np.int64)
    none = np.iinfo(np.int64).min
    scores[asking_ids[:, None] == ids] = none
    bar = np.partition(scores, -k, axis=1)[:, -k] if len(ids) > k else np.full(len(scores), none)
    query, found = np.nonzero(scores >= np.maximum(bar, none + 1)[:, None])
    order = np.lexsort((ids[found], -scores[query, found], query))
    query, found = query[order], found[order]
    top = np.arange(len(query)) - np.searchsorted(query, query) < k
    query, found = query[top], found[top]
    return query, found, scores[query, found]


def _search(data: DataFrame, asked: DataFrame, k: int, block_rows: int, folder: str) -> DataFrame:
    """``query, query_id, vec_id, score, copies``: each query's best candidates, all vectors being equally long."""
    centres = pivots(data, "vector")
    square = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)
    number, reach = data.agg(F.count("*"), F.sqrt(F.max(square))).first()
    queries = asked.count()
    summary = F.max("distance").alias("widest")
    groups = (_grouped(data, centres, reach, queries=False).groupBy("pivot")
              .agg(summary, F.count_distinct("vec_id").alias("ids")).orderBy("pivot").collect())
    # Few groups of many queries each: every group gets copies of the candidates that matter to it.
    leads = centres[:math.ceil(queries / block_rows)]
    grouped = write_parquet(_grouped(asked, leads, reach, queries=True), f"{folder}/queries")
    asking = grouped.groupBy("pivot").agg(summary, F.count("*").alias("size")).orderBy("pivot").collect()
    bounds = _farthest(asking, groups, centres, reach, k)
    pivot, parts = np.array([g["pivot"] for g in asking]), np.array([-(-g["size"] // block_rows) for g in asking])
    blocks = -(-number // block_rows)

    def replicate(batches):
        """Each candidate once for every part of every group of queries that it may matter to."""
        for batch in batches:
            distance = _distances(matrix(batch.column("vector")), leads[pivot], reach, queries=False)
            row, group = np.nonzero(distance <= bounds)
            times = parts[group]
            take = np.repeat(row, times)
            part = np.arange(len(take)) - np.repeat(np.cumsum(times) - times, times)
            yield pa.RecordBatch.from_arrays(
                [*batch.take(pa.array(take)).columns, pa.array(np.repeat(pivot[group], times)), pa.array(part)],
                [*batch.schema.names, "pivot", "part"])

    def solve(batches):
        for own, visitors in cell_visits(batches):
            if visitors is None:
                vectors, ids = matrix(own.column("vector").combine_chunks()), own.column("vec_id").to_numpy()
                continue
            found_ids, copies = visitors.column("vec_id").to_numpy(), visitors.column("copies").to_numpy()
            query, found, score = _best(vectors, matrix(visitors.column("vector")), ids, found_ids, copies, k)
            yield pa.RecordBatch.from_arrays(
                [own.column("query").take(pa.array(query)).combine_chunks(), pa.array(ids[query]), pa.array(found_ids[found]),
                 pa.array(score), pa.array(copies[found])], ["query", "query_id", "vec_id", "score", "copies"])

    part = F.element_at(F.lit([int(n) for n in np.bincount(pivot, parts, len(leads))]), F.col("pivot").cast("int") + 1)
    homes = (grouped.drop("distance").withColumn("part", F.pmod(F.xxhash64(F.lit(9), "vec_id", "vector"), part))
             .withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))))
    guests = data.mapInArrow(replicate, f"{_ROW}, pivot bigint, part bigint").withColumn(
        "block", F.pmod(F.xxhash64(F.lit(7), "vec_id", "vector"), F.lit(blocks)).cast("int"))
    cells = (homes.withColumn("visits", F.lit(False)).union(guests.withColumn("visits", F.lit(True)))
             .withColumn("cell", F.xxhash64("pivot", "part", "block")).withColumn("query", F.xxhash64("vec_id", "vector"))
             .drop("pivot", "part", "block").repartition("cell").sortWithinPartitions("cell", "visits"))
    return cells.mapInArrow(solve, "query bigint, query_id bigint, vec_id bigint, score bigint, copies bigint")


def top_inner_products(candidates: DataFrame, queries: DataFrame, k: int = 10, scale: int = 1024,
                       block_rows: int = 4096) -> DataFrame:
    """The k candidates with the highest inner product for each query: ``query_id, rank, vec_id, score``.

    Both tables hold ``vec_id, embedding``; other columns are ignored. Components become
    floor(scale x component), so scores are whole numbers and exact. Equal scores rank by
    smaller id. Rows with the query's own id are left out, as they are the query itself;
    other repeated rows count as often as they occur, and repeated queries are answered
    once. Vectors that are null, or hold null or non-finite components, and rows without
    an id take no part. A query is compared with the candidates of its own length.
    """
    spark = candidates.sparkSession
    folder = run_folder(spark, "nearest")

    def whole(rows: DataFrame) -> DataFrame:
        """Different rows and their number."""
        return rows.where(usable() & F.col("vec_id").isNotNull()).select(
            "vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * scale)).alias("vector")).groupBy(
            "vec_id", "vector").agg(F.count("*").alias("copies"))

    data, asked = write_parquet(whole(candidates), f"{folder}/candidates"), write_parquet(whole(queries), f"{folder}/asked")
    found = spark.createDataFrame([], "query bigint, query_id bigint, vec_id bigint, score bigint, copies bigint")
    for length in sorted(set(lengths(data, "vector")) & set(lengths(asked, "vector"))):
        alike = F.size("vector") == length
        found = found.union(_search(data.where(alike), asked.where(alike), k, block_rows, f"{folder}/length-{length}"))
    ranked = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
    every = found.withColumn("copy", F.explode(F.sequence(F.lit(1), F.least("copies", F.lit(k)))))
    return (every.withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def run_nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest of every hundredth vector of the ``embeddings`` table, among all of them."""
    rows = load_table(spark, tables_dir, "embeddings")
    return top_inner_products(rows, rows.where("vec_id % 100 = 0"))
