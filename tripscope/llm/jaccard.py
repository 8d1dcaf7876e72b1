"""Near-duplicate documents: a chosen-path join of word shingle sets.

Documents with equal shingle sets form one class. The classes' sets are split
recursively: in every run, all sets that agree on a sampled shingle (the minimum
under a random order) stay together, large groups are split again by further
samples, and small ones are compared in full. Runs repeat until pairs at the
threshold are found with the target recall. Sketches nominate links; the sets
themselves, gathered once for each connected group of nominees, decide.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripscope.llm import textblocks as tb
from tripscope.llm.links import across, block_pairs, components, roots, sorted_groups
from tripscope.session import run_folder
from tripscope.sources.sinks import write_parquet
from tripscope.sources.tables import load_table

DEPTH = 3
SKETCH = 64
_PLACES = np.random.default_rng(5).integers(1, 2**62, 32, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_ORDERS = np.random.default_rng(6).integers(1, 2**62, SKETCH, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_sets(texts: pa.Array, words: int) -> list[np.ndarray]:
    """Sorted distinct hashes of each text's runs of ``words`` words; of all words, if it has fewer."""
    data, offsets = tb.text_bytes(texts)
    hashes, first = tb.word_hashes(data, offsets)
    runs = np.zeros(max(len(hashes) - words + 1, 0), np.uint64)
    for place in range(words):
        runs += hashes[place:place + len(runs)] * _PLACES[place]
    runs = tb.mix(runs)
    out = []
    for start, end in zip(first.tolist(), first[1:].tolist()):
        if end - start >= words:
            out.append(np.unique(runs[start:end - words + 1]))
        else:
            few = (hashes[start:end] * _PLACES[:end - start]).sum(dtype=np.uint64, keepdims=True)
            out.append(tb.mix(few + np.uint64(1)) if end > start else few[:0])
    return out


def set_digests(sets: list[np.ndarray]) -> pa.Array:
    """A digest of each shingle set; null for an empty one."""
    size = np.fromiter(map(len, sets), np.int64, len(sets))
    full, digest = np.flatnonzero(size), np.zeros(len(sets), np.int64)
    if len(full):
        sums = np.add.reduceat(tb.mix(np.concatenate(sets)), (np.cumsum(size) - size)[full])
        digest[full] = tb.mix(sums + size[full].astype(np.uint64)).view(np.int64)
    return pa.array(digest, mask=size == 0)


def _id() -> Column:
    return F.coalesce("doc_id", F.lit(-1))


def _text_key() -> Column:
    """Tells apart texts that share an id or have none."""
    return F.xxhash64("text")


def _sketches(docs: DataFrame, words: int) -> DataFrame:
    """``doc_id, text_key``, a digest of the document's shingle set (null if it has none) and the set's sketch."""
    def sketch(batches):
        for block in tb.blocks(batches):
            sets = shingle_sets(block.column("text"), words)
            size = np.fromiter(map(len, sets), np.int64, len(sets))
            full = np.flatnonzero(size)
            least = np.zeros((len(sets), SKETCH), np.uint32)
            if len(full):
                flat, heads = np.concatenate(sets), (np.cumsum(size) - size)[full]
                for k, order in enumerate(_ORDERS):
                    least[full, k] = np.minimum.reduceat(flat * order, heads) >> np.uint64(32)
            values = pa.array(least.view(np.int32).ravel())
            yield pa.RecordBatch.from_arrays(
                [block.column("doc_id"), block.column("text_key"), set_digests(sets),
                 pa.ListArray.from_arrays(np.arange(len(sets) + 1, dtype=np.int32) * SKETCH, values)],
                ["doc_id", "text_key", "node", "sketch"])

    return docs.select("doc_id", "text", _text_key().alias("text_key")).mapInArrow(
        sketch, "doc_id bigint, text_key bigint, node bigint, sketch array<int>")


def _buckets(classes: DataFrame, runs: int, small: int) -> DataFrame:
    """``bucket, size`` and the class of every set, for each run in which others share its path."""
    paths = classes.select("node", F.posexplode(F.array(*(
        F.slice("sketch", run * DEPTH + 1, DEPTH) for run in range(runs)))).alias("run", "samples")).select(
        "node", "samples", F.xxhash64("run", F.element_at("samples", 1)).alias("bucket"))
    found = []
    for depth in range(1, DEPTH + 1):
        shared = paths.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1")
        sized = paths.join(shared, "bucket")
        done = sized if depth == DEPTH else sized.where(F.col("size") <= small)
        found.append(done.select("bucket", "size", "node"))
        if depth < DEPTH:
            paths = sized.where(F.col("size") > small).select(
                "node", "samples", F.xxhash64("bucket", F.element_at("samples", depth + 1)).alias("bucket"))
    return found[0].union(found[1]).union(found[2])


def _nominate(members: DataFrame, least: float) -> DataFrame:
    """Links ``a, b`` that join all sets of a bucket whose sketches agree in ``least`` of their places."""
    def compare(batches):
        for group in sorted_groups(batches):
            rows = group.column("sketch").combine_chunks().flatten().to_numpy().reshape(group.num_rows, -1)
            alike = np.zeros((len(rows), len(rows)), np.uint8)
            for column in rows.T:
                alike += column[:, None] == column
            root = roots(across(alike >= least * SKETCH, group))
            node = group.column("node").to_numpy()
            moved = np.flatnonzero(root != np.arange(len(root)))
            yield pa.RecordBatch.from_arrays([pa.array(node[moved]), pa.array(node[root[moved]])], ["a", "b"])

    return members.mapInArrow(compare, "a bigint, b bigint").distinct()


def _verify(members: DataFrame, words: int, threshold: float) -> DataFrame:
    """Exact similarity within groups of nominees: ``node``, a node that links lead to, and its linked documents."""
    def intersections(sets: list[np.ndarray]) -> np.ndarray:
        owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
        _, item, uses = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        shared = uses[item] > 1
        column = (np.cumsum(uses > 1) - 1)[item[shared]]
        owner, order = owner[shared], np.argsort(column, kind="stable")
        owner, column = owner[order], column[order]
        common = np.zeros((len(sets), len(sets)), np.float32)
        width = 1 << 12
        for low in range(0, int(column[-1]) + 1 if len(column) else 0, width):
            part = slice(*np.searchsorted(column, [low, low + width]))
            matrix = np.zeros((len(sets), min(width, int(column[-1]) + 1 - low)), np.float32)
            matrix[owner[part], column[part] - low] = 1
            common += matrix @ matrix.T
        return common

    def compare(batches):
        for group in sorted_groups(batches):
            _, once = np.unique(group.column("node").to_numpy(), return_index=True)  # repeated rows
            group = group.take(once)
            sets = [np.frombuffer(s, np.uint64) for s in group.column("shingles").to_pylist()]
            size = np.fromiter(map(len, sets), np.float64, len(sets))
            common = intersections(sets)
            linked = across(common >= threshold * (size[:, None] + size - common) - 1e-6, group)
            some = np.flatnonzero(linked.any(1))
            node, copies = group.column("node").to_numpy(), group.column("copies").to_numpy()
            yield pa.RecordBatch.from_arrays(
                [pa.array(node[some]), pa.array(node[roots(linked)[some]]), pa.array((linked @ copies)[some])],
                ["a", "b", "links"])

    return members.mapInArrow(compare, "a bigint, b bigint, links bigint")


def _with_node(docs: DataFrame, words: int, shingles: bool = False) -> DataFrame:
    """Add ``text_node``, the digest of the text's shingle set; put ``shingles`` in the place of ``text`` if asked."""
    kept = [c for c in docs.columns if c != "text"] if shingles else docs.columns
    schema = docs.select(*kept).schema.add("text_node", "long")
    if shingles:
        schema = schema.add("shingles", "binary")

    def add(batches):
        for block in tb.blocks(batches):
            sets = shingle_sets(block.column("text"), words)
            more = [pa.array([s.tobytes() for s in sets], pa.binary())] if shingles else []
            yield pa.RecordBatch.from_arrays([*map(block.column, kept), set_digests(sets), *more], schema.names)

    return docs.mapInArrow(add, schema)


def _join(docs: DataFrame, words: int = 5, threshold: float = 0.8, recall: float = 0.999, small: int = 128,
          block_rows: int = 512) -> tuple[DataFrame, DataFrame]:
    """``doc_id, node`` of every document, and ``node, component, least_id, class_id, n_links`` of every distinct shingle set."""
    folder = run_folder(docs.sparkSession, "near-duplicates")
    sketched = write_parquet(_sketches(docs, words), f"{folder}/sketches")
    filled = sketched.where("node IS NOT NULL")
    classes = write_parquet(filled.groupBy("node").agg(
        F.min("doc_id").alias("least_id"), F.count("*").alias("copies"), F.any_value("sketch").alias("sketch")), f"{folder}/classes")

    runs = math.ceil(math.log(1 - recall) / math.log(1 - threshold**DEPTH))
    if runs * DEPTH > SKETCH:
        raise ValueError(f"a recall of {recall} at {threshold} takes {runs} runs; sketches allow {SKETCH // DEPTH}")
    buckets = _buckets(classes, runs, small).join(classes.select("node", "sketch"), "node")
    nominated = _nominate(block_pairs(buckets, "bucket", "size", "node", block_rows), least=threshold - 0.2)
    groups = write_parquet(components(nominated, f"{folder}/nominated"), f"{folder}/groups")

    sizes = groups.groupBy("component").agg(F.count("*").alias("size"))
    chosen = groups.join(sizes, "component").join(classes.drop("sketch"), "node")
    # One document stands for each class; its text is read again for its set.
    first = filled.join(chosen, "node").where(F.col("doc_id").eqNullSafe(F.col("least_id"))).select(
        "doc_id", "text_key", "node", "component", "size", "copies").dropDuplicates(["node"])
    texts = docs.select(_id().alias("id"), _text_key().alias("text_key"), "text").join(
        first.withColumn("id", _id()).drop("doc_id"), ["id", "text_key"])
    texts = _with_node(texts, words, shingles=True).where("text_node = node")
    members = block_pairs(texts, "component", "size", "node", block_rows)
    links = write_parquet(_verify(members, words, threshold), f"{folder}/links")

    found = components(links.select("a", "b"), f"{folder}/linked").join(
        links.groupBy(F.col("a").alias("node")).agg(F.sum("links").alias("links")), "node", "left")
    found = classes.select("node", "least_id", "copies").join(found, "node", "left").withColumn(
        "component", F.coalesce("component", "node"))
    ids = found.groupBy("component").agg(F.min("least_id").alias("class_id"))
    return sketched.select("doc_id", "node"), found.join(ids, "component").select(
        "node", "component", "least_id", "class_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))


def near_duplicates(docs: DataFrame, words: int = 5, **options) -> DataFrame:
    """Classes of documents whose sets of ``words``-word shingles have a Jaccard similarity of 0.8 or more.

    Returns one row per document: ``doc_id, class_id, n_links``. ``class_id`` is the
    smallest id among all documents that links lead to; ``n_links`` counts the other
    documents linked directly, copies included. Words are compared without regard to
    the case of A-Z. A text of fewer words is one shingle; texts without words, and
    null, link with nothing. Repeated rows count as copies. Options are ``threshold``,
    the target ``recall``, the size of ``small`` groups that are not split further, and
    ``block_rows``, how many sets a task compares with as many others.
    """
    rows, sets = _join(docs, words, **options)
    return rows.join(sets, "node", "left").select(
        "doc_id", F.when(F.col("node").isNull(), F.col("doc_id")).otherwise(F.col("class_id")).alias("class_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"))


def one_of_each(docs: DataFrame, words: int = 5, **options) -> DataFrame:
    """The rows of ``docs`` without near duplicates: of each class the document with the smallest id stays.

    Different texts stay even if they share an id or have none. Texts without words all stay.
    """
    _, sets = _join(docs, words, **options)
    first = sets.where(F.col("least_id").eqNullSafe(F.col("class_id"))).groupBy("component", "class_id").agg(
        F.min("node").alias("text_node"))
    first = first.select(F.coalesce("class_id", F.lit(-1)).alias("id"), "text_node")
    rows = _with_node(docs.select(_id().alias("id"), "text", F.struct(*docs.columns).alias("document")), words)
    stay = rows.join(first, ["id", "text_node"]).dropDuplicates(["id", "text_node"])
    return stay.select("document.*").union(rows.where("text_node IS NULL").select("document.*"))


def run_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate class and number of links of every document of the ``documents`` table."""
    return near_duplicates(load_table(spark, tables_dir, "documents"))
