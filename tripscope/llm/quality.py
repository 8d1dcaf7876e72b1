"""Document quality: histogram gradient-boosted trees over statistics of the text.

The statistics come from one pass over the whole texts. Spark ML grows the
trees on binned statistics of the labelled documents; the trees are then laid
out as flat arrays, and every document walks all trees at once in numpy.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripscope.llm import textblocks as tb
from tripscope.session import run_folder
from tripscope.sources.sinks import write_parquet
from tripscope.sources.tables import load_table

# Byte classes counted in each text.
CLASSES = ["lower", "upper", "digit", "space", "newline", "stop", "quote", "other"]
STATISTICS = [
    *(f"{c}_share" for c in CLASSES), "log_words", "word_length", "distinct_words", "top_word",
    "repeated_next", "line_words", "distinct_lines", "marked_words", "bare_words",
]


def _byte_classes() -> np.ndarray:
    kind = np.full(256, CLASSES.index("other"), np.uint8)
    for name, chars in {"digit": b"0123456789", "space": b" \t\r\v\f", "newline": b"\n",
                        "stop": b".,;:?", "quote": b"'\"-()"}.items():
        kind[list(chars)] = CLASSES.index(name)
    kind[65:91] = CLASSES.index("upper")
    kind[97:123] = kind[128:] = CLASSES.index("lower")
    return kind


_KIND = _byte_classes()


def _runs(owner: np.ndarray, hashes: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct items of each document and how often its most frequent one occurs."""
    distinct, top = np.zeros(n), np.zeros(n)
    if len(hashes):
        keys = np.sort((owner.astype(np.uint64) << np.uint64(40)) | (hashes >> np.uint64(24)))
        starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
        doc = (keys[starts] >> np.uint64(40)).astype(np.int64)
        distinct = np.bincount(doc, minlength=n).astype(float)
        np.maximum.at(top, doc, np.diff(np.r_[starts, len(keys)]))
    return distinct, top


def text_statistics(texts: pa.Array) -> np.ndarray:
    """One row of ``STATISTICS`` for each text."""
    data, offsets = tb.text_bytes(texts)
    n, size = len(offsets) - 1, np.maximum(np.diff(offsets), 1)
    kind = _KIND[data]
    counts = [np.bincount(kind[a:b], minlength=len(CLASSES)) for a, b in zip(offsets, offsets[1:])]
    shares = np.reshape(counts, (n, len(CLASSES))) / size[:, None]

    starts, ends, first = tb.spans(~tb.IS_SPACE[data], offsets)
    hashes, owner = tb.span_hashes(tb.TO_LOWER[data], starts, ends), tb.owners(first)
    words = np.maximum(np.diff(first), 1)
    distinct, top = _runs(owner, hashes, n)
    again = np.bincount(owner[1:][(hashes[1:] == hashes[:-1]) & (owner[1:] == owner[:-1])], minlength=n)
    other = CLASSES.index("other")
    marked = np.bincount(owner[kind[ends - 1] == other], minlength=n)
    bare = np.bincount(owner[(ends - starts == 1) & (kind[starts] == other)], minlength=n)

    line_start, line_end, line_first = tb.spans(data != 10, offsets)
    lines = np.maximum(np.diff(line_first), 1)
    distinct_lines, _ = _runs(tb.owners(line_first), tb.span_hashes(data, line_start, line_end), n)
    return np.column_stack([
        shares, np.log1p(np.diff(first)), np.diff(offsets) / words, distinct / words, top / words,
        again / words, np.log1p(np.diff(first) / lines), distinct_lines / lines, marked / words, bare / words,
    ])


def with_statistics(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the array ``statistics`` of every document."""
    def measure(batches):
        for block in tb.blocks(batches):
            rows = text_statistics(block.column("text"))
            yield pa.RecordBatch.from_arrays(
                [block.column("doc_id"), pa.FixedSizeListArray.from_arrays(rows.ravel(), rows.shape[1]).cast(
                    pa.list_(pa.float64()))], ["doc_id", "statistics"])

    return docs.select("doc_id", "text").mapInArrow(measure, "doc_id bigint, statistics array<double>")


@dataclass(frozen=True)
class FlatTrees:
    """All trees of a boosted model side by side, one array for each property of a node."""

    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray
    roots: np.ndarray
    depth: int

    @classmethod
    def of(cls, model) -> FlatTrees:
        """Lay out a Spark ML tree ensemble; leaves point to themselves."""
        nodes: list[list[float]] = []

        def add(node, weight: float) -> int:
            at = len(nodes)
            nodes.append([0, np.inf, at, at, weight * node.prediction()])
            if node.subtreeDepth():
                split = node.split()
                nodes[at][:2] = split.featureIndex(), split.threshold()
                nodes[at][2] = add(node.leftChild(), weight)
                nodes[at][3] = add(node.rightChild(), weight)
            return at

        roots = [add(tree._java_obj.rootNode(), weight) for tree, weight in zip(model.trees, model.treeWeights)]
        feature, threshold, left, right, value = np.array(nodes).T
        return cls(feature.astype(int), threshold, left.astype(int), right.astype(int), value,
                   np.array(roots), max(tree.depth for tree in model.trees))

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row: all rows go down all trees, one level at a time."""
        at = np.broadcast_to(self.roots, (len(rows), len(self.roots)))
        row = np.arange(len(rows))[:, None]
        for _ in range(self.depth):
            at = np.where(rows[row, self.feature[at]] <= self.threshold[at], self.left[at], self.right[at])
        return 1 / (1 + np.exp(-2 * self.value[at].sum(1)))


def held_out(folds: int = 3, fold: int = 1):
    """True for documents that no label is learned from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % folds == fold, F.lit(False))


def train(statistics: DataFrame, labels: DataFrame, trees: int = 20, depth: int = 4, bins: int = 64,
          seed: int = 7) -> FlatTrees | None:
    """Boost trees on the labelled documents outside the held-out fold.

    Documents whose labels are null or contradict each other teach nothing.
    With labels of fewer than two kinds there is no model (None).
    """
    clear = (labels.where(F.col("quality").isin(0, 1)).groupBy("doc_id")
             .agg(F.min("quality").alias("label"), F.max("quality").alias("other"))
             .where("label = other").drop("other"))
    examples = (statistics.where(~held_out()).join(clear, "doc_id")
                .select(array_to_vector("statistics").alias("features"), F.col("label").cast("double")).persist())
    try:
        if examples.select("label").distinct().count() < 2:
            return None
        return FlatTrees.of(GBTClassifier(maxIter=trees, maxDepth=depth, maxBins=bins, stepSize=0.3,
                                          minInstancesPerNode=5, seed=seed).fit(examples))
    finally:
        examples.unpersist()


def score_quality(docs: DataFrame, labels: DataFrame, **options) -> DataFrame:
    """Score every document: ``doc_id, held_out, score, predicted``.

    Null and empty texts are scored as texts without any character. Repeated
    rows get equal scores. Without labels of both kinds every score is 0.5,
    which keeps a document. Columns other than ``doc_id`` and ``text`` are
    never read.
    """
    spark = docs.sparkSession
    statistics = write_parquet(with_statistics(docs), f"{run_folder(spark, 'quality')}/statistics")
    model = spark.sparkContext.broadcast(train(statistics, labels, **options))

    def score(batches):
        for batch in batches:
            values = batch.column("statistics").flatten().to_numpy().reshape(batch.num_rows, -1)
            found = model.value.score(values) if model.value else np.full(batch.num_rows, 0.5)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("held_out"), pa.array(found),
                 pa.array((found >= 0.5).astype(np.int32))], ["doc_id", "held_out", "score", "predicted"])

    return statistics.select("doc_id", held_out().alias("held_out"), "statistics").mapInArrow(
        score, "doc_id bigint, held_out boolean, score double, predicted int")


def good_documents(docs: DataFrame, labels: DataFrame, **options) -> DataFrame:
    """The rows of ``docs`` that the classifier predicts label 1 for, unchanged."""
    spark = docs.sparkSession
    statistics = write_parquet(with_statistics(docs), f"{run_folder(spark, 'quality')}/statistics")
    model = spark.sparkContext.broadcast(train(statistics, labels, **options))

    def keep(batches):
        for block in tb.blocks(batches):
            if model.value:
                block = block.filter(pa.array(model.value.score(text_statistics(block.column("text"))) >= 0.5))
            yield block

    return docs.mapInArrow(keep, docs.schema)


def run_document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document of the ``documents`` table, learned from ``labels``."""
    return score_quality(load_table(spark, tables_dir, "documents"), load_table(spark, tables_dir, "labels"))
