"""Links between rows of large groups: split groups into blocks, and join links to components."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import count, groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripscope.sources.sinks import write_parquet


def block_pairs(rows: DataFrame, group: str, size: str, key: str, block_rows: int) -> DataFrame:
    """Deal the rows of each group into blocks, and give every pair of blocks a group of its own.

    A group of ``size`` rows has about size / block_rows blocks. Each row gets a
    ``block`` by its ``key`` and appears once for each block that it meets, so two
    rows of a group always meet, in exactly one ``pair``: (group, lower block, higher
    block). The result is partitioned and sorted by pair, for ``sorted_groups``.
    """
    blocks = F.ceil(F.col(size) / block_rows).cast("int")
    block = F.pmod(F.xxhash64(F.lit(5), key), blocks).cast("int")
    met = (rows.withColumn("block", block).withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
           .withColumn("alone", F.col("block") == F.col("other"))
           .withColumn("pair", F.xxhash64(group, F.least("block", "other"), F.greatest("block", "other")))
           .drop("other"))
    return met.repartition("pair").sortWithinPartitions("pair")


def sorted_slices(batches: Iterable[pa.RecordBatch], key: str = "pair") -> Iterator[tuple[int, pa.RecordBatch]]:
    """Slices that hold one group each, from batches sorted by it; a group may come in several slices."""
    for batch in batches:
        keys = batch.column(key).to_numpy()
        cuts = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1).tolist(), len(keys)]
        for start, end in zip(cuts, cuts[1:]):
            if end > start:
                yield keys[start], batch.slice(start, end - start)


def sorted_groups(batches: Iterable[pa.RecordBatch], key: str = "pair") -> Iterator[pa.Table]:
    """The rows of each group, from batches that are sorted by it."""
    for _, slices in groupby(sorted_slices(batches, key), key=lambda found: found[0]):
        yield pa.Table.from_batches([part for _, part in slices])


def across(linked: np.ndarray, group: pa.Table) -> np.ndarray:
    """Keep the links that belong to this pair of blocks: all within one block, or those between two."""
    np.fill_diagonal(linked, False)
    alone = group.column("alone").to_numpy()
    if not alone.all():
        block = group.column("block").to_numpy()
        linked &= block[:, None] != block
    return linked


def roots(linked: np.ndarray) -> np.ndarray:
    """For each row of a symmetric link matrix, the first row that links lead to."""
    label = np.arange(len(linked))
    while True:
        lower = np.minimum(label, np.where(linked, label, len(label)).min(1, initial=len(label)))
        lower = lower[lower]
        if (lower == label).all():
            return label
        label = lower


def components(edges: DataFrame, folder: str) -> DataFrame:
    """``node, component`` for every node of the links ``a, b``: the smallest node that links lead to.

    Alternating large-star and small-star steps turn every component into a star
    around its smallest node. Each round is written below ``folder``, which cuts the
    lineage. Self-links are allowed and keep a node in the result.
    """
    own = edges.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    tree = edges.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("parent")).distinct()
    before = None
    for step in count():
        tree = write_parquet(tree, f"{folder}/links-{step}")
        now = tree.agg(F.count("*"), F.sum(F.xxhash64("node", "parent").cast("decimal(38,0)"))).first()
        if now == before or not now[0]:
            return own.join(tree, "node", "left").select("node", F.coalesce("parent", "node").alias("component"))
        before = now
        both = tree.union(tree.select("parent", "node"))
        least = both.groupBy("node").agg(F.min("parent").alias("least")).withColumn("least", F.least("node", "least"))
        large = both.where("parent > node").join(least, "node").select(F.col("parent").alias("node"), F.col("least").alias("parent"))
        least = large.groupBy("node").agg(F.min("parent").alias("least"))
        tree = (large.join(least, "node").where("parent <> least").select(F.col("parent").alias("node"), F.col("least").alias("parent"))
                .union(least).distinct())
