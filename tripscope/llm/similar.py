"""Near-duplicate vectors: an exact metric range join.

Equal vectors form one class. Pivots partition the classes' unit vectors. By the
triangle inequality, a vector can only have partners in a cell whose border it is
close enough to, so it visits just these cells, and every cell is joined on its own.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripscope.llm.links import components
from tripscope.llm.vectors import cell_visits, lengths, matrix, pivots, usable
from tripscope.session import run_folder
from tripscope.sources.sinks import write_parquet
from tripscope.sources.tables import load_table

_ROW = "node bigint, copies bigint, vector array<float>"


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _visits(unit: np.ndarray, home: np.ndarray, centres: np.ndarray, widest: np.ndarray, cosine: float) -> np.ndarray:
    """Which later cells each vector has to visit.

    A partner y in cell j is nearer to pivot j than to the vector x's own pivot i, so
    x.p_i - x.p_j is at most |x - y| |p_i - p_j|; and the angle from x to pivot j is at
    most the cell's widest angle plus the angle between partners.
    """
    near = unit @ centres.T
    apart = np.sqrt(np.maximum(2 - 2 * centres @ centres.T, 0))[home]
    border = near[np.arange(len(unit)), home][:, None] - near <= np.sqrt(2 - 2 * cosine) * apart + 1e-9
    inside = np.arccos(near.clip(-1, 1)) <= widest + np.arccos(cosine) + 1e-9
    return border & inside & (np.arange(len(centres)) > home[:, None])


def _links(left: np.ndarray, right: np.ndarray, cosine: float, same: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rows and columns that have links, and the links between them, decided in double precision."""
    close = left.astype(np.float32) @ right.astype(np.float32).T >= cosine - 1e-4
    if same:
        np.fill_diagonal(close, False)
    rows, columns = np.flatnonzero(close.any(1)), np.flatnonzero(close.any(0))
    linked = (left[rows] @ right[columns].T >= cosine) & close[np.ix_(rows, columns)]
    return rows, columns, linked


def _roots(linked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each row and column, the first column that links lead to (or none: the number of columns)."""
    none = linked.shape[1]
    column = np.arange(none)
    while True:
        row = np.where(linked, column, none).min(1, initial=none)
        lower = np.minimum(column, np.where(linked, row[:, None], none).min(0, initial=none))
        if (lower == column).all():
            return row, column
        column = lower


def _linked(classes: DataFrame, cosine: float, block_rows: int, folder: str) -> DataFrame:
    """Links ``a, b, links`` between classes of vectors of one length."""
    centres = _unit(pivots(classes, "vector"))

    def assign(batches):
        for batch in batches:
            near = _unit(matrix(batch.column("vector"))) @ centres.T
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(near.argmax(1)), pa.array(np.arccos(near.max(1).clip(-1, 1)))],
                ["node", "copies", "vector", "home", "angle"])

    homes = write_parquet(classes.select("node", "copies", "vector").mapInArrow(
        assign, f"{_ROW}, home bigint, angle double"), f"{folder}/homes")
    summary = homes.groupBy("home").agg(F.count("*").alias("size"), F.max("angle").alias("widest")).collect()
    blocks, widest = np.zeros(len(centres), np.int64), np.full(len(centres), -np.inf)
    for cell in summary:
        blocks[cell["home"]], widest[cell["home"]] = -(-cell["size"] // block_rows), cell["widest"]

    def deal(batches):
        """Each vector once in a block of its own cell, and once in each block that it visits."""
        for batch in batches:
            home, number = batch.column("home").to_numpy(), np.arange(batch.num_rows)
            own = batch.column("node").to_numpy() % blocks[home]
            row, cell = np.nonzero(_visits(_unit(matrix(batch.column("vector"))), home, centres, widest, cosine))
            # Within its own cell, a vector visits the blocks after its own.
            row, cell, first = np.r_[row, number], np.r_[cell, home], np.r_[np.zeros(len(row), np.int64), own + 1]
            times = blocks[cell] - first
            visit = np.repeat(np.arange(len(row)), times)
            block = np.arange(len(visit)) - np.repeat(np.cumsum(times) - times, times) + first[visit]
            take = np.r_[number, row[visit]]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c).take(pa.array(take)) for c in ("node", "copies", "vector")),
                 pa.array(np.r_[home, cell[visit]] * (1 << 32) + np.r_[own, block]), pa.array(np.arange(len(take)) >= len(number))],
                ["node", "copies", "vector", "cell", "visits"])

    def join(batches):
        for own, visitors in cell_visits(batches):
            same = visitors is None
            if same:
                node, copies = own.column("node").to_numpy(), own.column("copies").to_numpy()
                unit = _unit(matrix(own.column("vector").combine_chunks()))
                other, times, guests = node, copies, unit
            else:
                other, times = visitors.column("node").to_numpy(), visitors.column("copies").to_numpy()
                guests = _unit(matrix(visitors.column("vector")))
            row, column, linked = _links(guests, unit, cosine, same)
            row_root, column_root = _roots(linked)
            some, met = np.flatnonzero(linked.any(1)), np.flatnonzero(linked.any(0))
            found = [(other[row[some]], node[column[row_root[some]]], linked[some] @ copies[column])]
            if not same:
                found.append((node[column[met]], node[column[column_root[met]]], linked.T[met] @ times[row]))
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*found)], ["a", "b", "links"])

    cells = homes.mapInArrow(deal, f"{_ROW}, cell bigint, visits boolean").repartition("cell").sortWithinPartitions("cell", "visits")
    return write_parquet(cells.mapInArrow(join, "a bigint, b bigint, links bigint"), f"{folder}/links")

def similar_vectors(rows: DataFrame, cosine: float = 0.9, block_rows: int = 4096) -> DataFrame:
    """Components of vectors linked by a cosine of at least ``cosine``.

    Returns one row per row of ``vec_id, embedding``: ``vec_id, n_links, component_id,
    kept``. Repeated rows count as vectors of their own. Vectors link within their
    length. Those that are null, zero, or hold null or non-finite components link with
    nothing. Other columns are ignored.
    """
    spark, folder = rows.sparkSession, run_folder(rows.sparkSession, "similar")
    node = F.when(usable() & F.exists("embedding", lambda x: x != 0), F.xxhash64(F.size("embedding"), "embedding"))
    nodes = rows.select("vec_id", node.alias("node"), F.col("embedding").alias("vector"))
    classes = write_parquet(nodes.where("node IS NOT NULL").groupBy("node").agg(
        F.count("*").alias("copies"), F.min("vec_id").alias("least_id"), F.any_value("vector").alias("vector")), f"{folder}/classes")
    links = spark.createDataFrame([], "a bigint, b bigint, links bigint")
    for length in lengths(classes, "vector"):
        links = links.union(_linked(classes.where(F.size("vector") == length), cosine, block_rows, f"{folder}/length-{length}"))
    found = components(links.select("a", "b"), f"{folder}/linked").join(
        links.groupBy(F.col("a").alias("node")).agg(F.sum("links").alias("links")), "node", "left")
    found = classes.drop("vector").join(found, "node", "left").withColumn("component", F.coalesce("component", "node"))
    least = found.groupBy("component").agg(F.min("least_id").alias("component_id"))
    answer = found.join(least, "component").select(
        "node", "component_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    return nodes.select("vec_id", "node").join(answer, "node", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id")).withColumn(
        "kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def run_similar_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and components of all vectors of the ``embeddings`` table."""
    return similar_vectors(load_table(spark, tables_dir, "embeddings"))
