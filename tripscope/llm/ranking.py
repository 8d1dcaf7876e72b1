"""Ranked lexical search for many queries at once, which share the work on terms they have in common.

Items are queries. Sets of terms that several items share are found first. A document's
score of a term, and the sums over shared sets, are then worked out once for the
document, and each item adds up the few sums that it consists of.
"""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripscope.llm import textblocks as tb
from tripscope.session import run_folder
from tripscope.sources.sinks import write_parquet
from tripscope.sources.tables import load_table

ITEMS_AT_ONCE = 1024
BYTES_AT_ONCE = 4 << 20
_CELLS = 4 << 20  # of a task's table of sums and documents
_NO_ID = 2**63 - 1  # sorts documents without an id last

_BYTES = np.arange(256)
_IN_TERM = (_BYTES >= 128) | ((_BYTES >= 48) & (_BYTES <= 57)) | ((tb.TO_LOWER >= 97) & (tb.TO_LOWER <= 122))


def _terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the terms of all texts in order, and the first term of each text."""
    data, offsets = tb.text_bytes(texts)
    starts, ends, first = tb.spans(_IN_TERM[data], offsets)
    return tb.span_hashes(tb.TO_LOWER[data], starts, ends), first


def shared_sums(items: list[list[int]], terms: int) -> tuple[list[tuple[list[int], list[int]]], list[list[int]]]:
    """Sums of terms that several items share, and what each item then still has to add up.

    Numbers below ``terms`` are terms. Each step of the first result lists pairs of
    earlier numbers; their sums get the next numbers. Terms of many items stand first in
    every item, so items that share them have the same neighbours, which become a pair.
    """
    uses = Counter(term for item in items for term in item)
    items = [sorted(item, key=lambda term: (-uses[term], term)) for item in items]
    steps, known = [], terms
    while True:
        pairs = Counter(pair for item in items for pair in zip(item, item[1:]))
        made: dict[tuple[int, int], int] = {}
        for place, item in enumerate(items):
            left, at = [], 0
            while at < len(item):
                pair = tuple(item[at:at + 2])
                if pairs.get(pair, 0) > 1:
                    left.append(made.setdefault(pair, known + len(made)))
                    at += 2
                else:
                    left.append(item[at])
                    at += 1
            items[place] = left
        if not made:
            return steps, items
        steps.append(tuple(map(list, zip(*made))))
        known += len(made)


def _count_terms(docs: DataFrame, terms: np.ndarray) -> DataFrame:
    """Each document's length in terms, and how often it holds the given terms."""
    def count(batches):
        for block in tb.blocks(batches):
            hashes, first = _terms(block.column("text"))
            at = np.minimum(np.searchsorted(terms, hashes), len(terms) - 1)
            hit = terms[at] == hashes
            found, times = np.unique(tb.owners(first)[hit] * len(terms) + at[hit], return_counts=True)
            ends = pa.array(np.searchsorted(found, np.arange(block.num_rows + 1) * len(terms)), pa.int32())
            yield pa.RecordBatch.from_arrays(
                [block.column("doc_id"), pa.array(np.diff(first)), pa.ListArray.from_arrays(ends, pa.array(found % len(terms), pa.int32())),
                 pa.ListArray.from_arrays(ends, pa.array(times, pa.int32()))], ["doc_id", "length", "terms", "times"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        count, "doc_id bigint, length bigint, terms array<int>, times array<int>")


def _best(item: np.ndarray, doc: np.ndarray, score: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The k highest scores of each item, equal ones by smaller document id."""
    order = np.lexsort((doc, -score, item))
    item, doc, score = item[order], doc[order], score[order]
    top = np.arange(len(item)) - np.searchsorted(item, item) < k
    return item[top], doc[top], score[top]


def _rank_block(docs: DataFrame, items: list, k: int, folder: str) -> DataFrame:
    """``item, doc_id, score``: each item's k best documents, where ``item`` numbers the given texts."""
    hashes, first = _terms(pa.array([item["text"] for item in items], pa.string()))
    terms, at = np.unique(hashes, return_inverse=True)
    if not len(terms):
        return docs.sparkSession.createDataFrame([], "item bigint, doc_id bigint, score bigint")
    steps, sums = shared_sums([np.unique(at[a:b]).tolist() for a, b in zip(first, first[1:])], len(terms))
    asked = np.flatnonzero([len(s) for s in sums])
    parts = np.concatenate([sums[i] for i in asked])
    begin = np.cumsum([0, *(len(sums[i]) for i in asked[:-1])])
    known = len(terms) + sum(len(left) for left, _ in steps)

    counted = write_parquet(_count_terms(docs, terms), f"{folder}/terms")
    total, length = counted.where("length > 0").agg(F.count("*"), F.coalesce(F.sum("length"), F.lit(0))).first()
    held = np.zeros(len(terms), np.int64)
    for term, number in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        held[term] = number
    weight = np.array([math.floor(1000 * math.log((2 * total + 2) / (2 * n + 1))) for n in held.tolist()])

    def score(batches):
        best = tuple(np.zeros(0, np.int64) for _ in range(3))
        bar = np.ones(len(asked), np.int64)
        step_rows = max(1, _CELLS // known)
        for batch in batches:
            for start in range(0, batch.num_rows, step_rows):
                part = batch.slice(start, step_rows)
                lists = part.column("terms")
                times = part.column("times").flatten().to_numpy().astype(np.int64)
                size = 10 + 90 * part.column("length").to_numpy() * total // max(length, 1)
                owner, term = lists.value_parent_indices().to_numpy(), lists.flatten().to_numpy()
                table = np.zeros((known, part.num_rows), np.int64)
                table[term, owner] = weight[term] * (10**9 * times // (1000 * times + 8 * size[owner]))
                done = len(terms)
                for left, right in steps:
                    table[done:done + len(left)] = table[left] + table[right]
                    done += len(left)
                scores = np.add.reduceat(table[parts], begin, axis=0)
                item, row = np.nonzero(scores >= bar[:, None])
                ids = part.column("doc_id").fill_null(_NO_ID).to_numpy()
                best = _best(*(np.r_[old, new] for old, new in zip(best, (item, ids[row], scores[item, row]))), k)
                full = np.flatnonzero(np.bincount(best[0], minlength=len(asked)) == k)
                bar[full] = best[2][np.searchsorted(best[0], full, side="right") - 1]
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in (asked[best[0]], *best[1:])], ["item", "doc_id", "score"])

    return counted.where("size(terms) > 0").mapInArrow(score, "item bigint, doc_id bigint, score bigint")


def rank_documents(docs: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """The k documents that score highest for each item: ``item_id, rank, doc_id, score``.

    ``docs`` hold ``doc_id, text`` and ``items`` hold ``item_id, text``; other columns are
    ignored. Terms are runs of ASCII letters and digits and of all other characters
    beyond ASCII, with A-Z in lower case; texts are read whole, and null has no terms.
    A term counts for more the fewer documents hold it, and for less in long documents.
    Scores are whole numbers, and equal ones rank by smaller ``doc_id``, rows without an
    id last. Repeated documents count and rank as often as they occur; repeated items are
    answered once. Items without terms, and tables without rows, get no answer. Items are
    taken in blocks of bounded size, and each block reads the documents anew.
    """
    spark = docs.sparkSession
    folder = run_folder(spark, "ranking")
    items = items.select(F.col("item_id").cast("long"), "text").distinct()
    number, size = items.agg(F.count("*"), F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()
    blocks = max(1, -(-number // ITEMS_AT_ONCE), -(-size // BYTES_AT_ONCE))
    answers = []
    for block in range(blocks):
        asked = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).orderBy("item_id", "text").collect()
        ranked = Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")
        best = (_rank_block(docs, asked, k, f"{folder}/block-{block}").withColumn("rank", F.row_number().over(ranked))
                .where(F.col("rank") <= k))
        ids = spark.createDataFrame([(i, item["item_id"]) for i, item in enumerate(asked)], "item bigint, item_id bigint")
        answers.append(f"{folder}/answers-{block}")
        write_parquet(best.join(F.broadcast(ids), "item").select(
            "item_id", "rank", F.nullif("doc_id", F.lit(_NO_ID)).alias("doc_id"), "score"), answers[-1])
    return spark.read.parquet(*answers)


def run_ranked_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten best documents of ``documents`` for each item of ``benchmark``."""
    return rank_documents(load_table(spark, tables_dir, "documents"), load_table(spark, tables_dir, "benchmark"))
