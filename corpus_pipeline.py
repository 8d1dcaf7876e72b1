"""Prepare a text corpus for training: filter, deduplicate, mix and encode the ``documents`` table.

Each stage takes (spark, docs, tables_dir) and returns a DataFrame. ``run`` writes
what a stage returns as Parquet and hands the stored copy to the next one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripscope.llm import jaccard, languages, mixing, pieces, quality
from tripscope.session import run_folder
from tripscope.sources.sinks import write_parquet
from tripscope.sources.tables import load_table


def keep_good_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    return quality.good_documents(docs, load_table(spark, tables_dir, "labels"))


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents in no known language and set ``lang`` to the language found."""
    return languages.identified_documents(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each class of near duplicates."""
    return jaccard.one_of_each(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Take documents of each source, repeatedly if needed, up to the source's word budget."""
    return mixing.mixed_documents(docs)


def encode_pieces(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Encode every document into sampled SentencePiece ids."""
    return pieces.encode_documents(docs)


STAGES = [
    ("quality classifier", keep_good_quality),
    ("language identification", keep_known_languages),
    ("near-duplicate removal", drop_near_duplicates),
    ("source mixing", mix_sources),
    ("piece encoding", encode_pieces),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table and return the last one's stored result."""
    folder = run_folder(spark, "corpus")
    docs = load_table(spark, tables_dir, "documents")
    for place, (_, stage) in enumerate(STAGES, 1):
        docs = write_parquet(stage(spark, docs, tables_dir), f"{folder}/stage-{place}")
    return docs
