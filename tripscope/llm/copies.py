"""Exact copies of texts: one document of each text stays.

Rows are grouped by a 128-bit hash of their text together with the text itself, so
rows whose hashes agree by chance are told apart by their bytes. Copies are counted
before the shuffle, which carries each text about once for each task that reads it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripscope.session import run_folder
from tripscope.sources.sinks import write_parquet
from tripscope.sources.tables import load_table

# Texts with more than this part of all rows are looked up in a broadcast table, which holds fewer rows than this.
MOST_COMMON = 10_000


def content_hash(text: Column) -> Column:
    """128 bits that depend on the text alone."""
    return F.unhex(F.md5(text))


def mark_copies(docs: DataFrame, hashed: Callable[[Column], Column] = content_hash) -> DataFrame:
    """Which document of each text stays: ``doc_id, keep_id, group_size, kept, text_sha256`` for every row.

    The largest ``doc_id`` of equal texts stays. Texts are equal if all their bytes are;
    null counts as empty, and texts of any length are compared whole. Rows without an id
    stay only if no copy has one. Rows that repeat the id that stays are all marked as
    kept; ``distinct_documents`` keeps one of them. Other columns are ignored.
    """
    folder = run_folder(docs.sparkSession, "copies")
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("hash", hashed(F.col("text")))
    digest, same = F.unhex(F.sha2("text", 256)).alias("digest"), ["hash", "digest"]
    groups = texts.groupBy("hash", "text").agg(F.count("*").alias("group_size"), F.max("doc_id").alias("keep_id"))
    groups = write_parquet(groups.select("hash", digest, "group_size", "keep_id"), f"{folder}/groups")
    rows = write_parquet(texts.select("doc_id", "hash", digest), f"{folder}/rows")

    # A text that fills a large part of the table would gather in one task of a join by hash.
    common = groups.where(F.col("group_size") * MOST_COMMON > groups.agg(F.sum("group_size")).scalar())
    found = rows.join(F.broadcast(common), same).unionByName(
        rows.join(F.broadcast(common.select(*same)), same, "left_anti").join(groups, same))
    return found.select("doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
                        F.lower(F.hex("digest")).alias("text_sha256"))


def distinct_documents(docs: DataFrame) -> DataFrame:
    """One whole row of each text, that with the largest ``doc_id``; a null text counts as empty and returns so."""
    others = F.struct(*(F.col(f"`{c}`") for c in docs.columns if c != "text"))
    text = F.coalesce("text", F.lit(""))
    best = docs.groupBy(content_hash(text).alias("hash"), text.alias("text")).agg(
        F.max_by(others, F.coalesce("doc_id", F.lit(-2**63))).alias("row"))
    return best.select(*(F.col("text") if c == "text" else F.col("row")[c].alias(c) for c in docs.columns))


def run_exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Copies among the texts of the ``documents`` table."""
    return mark_copies(load_table(spark, tables_dir, "documents"))
