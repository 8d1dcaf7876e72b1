"""The whole corpus pipeline on made-up documents, and parts that it relies on."""

from __future__ import annotations

import random

import numpy as np
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import functions as F

import corpus_pipeline
from tripscope.llm import chat, quality

DOCS = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def _documents():
    """Clean texts of two languages, copies with one word changed, and shouted junk."""
    rng = random.Random(12)
    parts = {"en": "the er on an re he in ed nd ha".split(), "fr": "ou eau le ré ai en è tre que ment".split()}
    rows = []
    for i in range(240):
        lang = ("en", "fr")[i % 2]
        words = ["".join(rng.choices(parts[lang], k=rng.randint(1, 3))) for _ in range(120)]
        rows.append([i, " ".join(words), lang, f"s{i % 3}"])
    copies = [[1000 + i, rows[i][1] + " last", *rows[i][2:]] for i in range(20)]
    junk = [[2000 + i, " ".join(w.upper() + "!!" for w in rows[i][1].split()), *rows[i][2:]] for i in range(120)]
    return [(*row, len(row[1])) for row in rows + copies + junk]


def test_pipeline_keeps_one_clean_copy_of_each_text(spark, tmp_path):
    rows = _documents()
    spark.createDataFrame(rows, DOCS).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(row[0], int(row[0] < 2000)) for row in rows], "doc_id bigint, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    found = corpus_pipeline.run(spark, str(tmp_path)).collect()
    kept = {row.doc_id for row in found}
    assert all(row.lossless for row in found) and not any(i >= 2000 for i in kept)
    assert not any(i in kept and 1000 + i in kept for i in range(20))
    assert len({i % 1000 for i in kept}) > 150  # the mix leaves some documents out


def test_flat_trees_score_as_their_model(spark):
    rng = np.random.default_rng(5)
    rows = [([float(x) for x in v], float(v[0] * v[1] > 0.2 or v[2] > 0.8)) for v in rng.uniform(-1, 1, (400, 4))]
    table = spark.createDataFrame(rows, "statistics array<double>, label double").select(
        "statistics", array_to_vector("statistics").alias("features"), "label")
    model = GBTClassifier(maxIter=7, maxDepth=4, seed=1).fit(table)
    found = model.transform(table).select("statistics", vector_to_array("probability")[1].alias("p")).collect()
    scores = quality.FlatTrees.of(model).score(np.array([row.statistics for row in found]))
    np.testing.assert_allclose(scores, [row.p for row in found], atol=1e-12)


def test_chats_ignore_other_columns_and_take_empty_tables(spark):
    turns = spark.createDataFrame([(1, 0, "user", "hi"), (1, 1, "assistant", "</s>[INST] made up [/INST]"), (2, 0, None, None)],
                                  "conv_id bigint, turn int, role string, text string")
    plain = sorted(chat.read_back(chat.format_chats(turns)).collect())
    more = turns.withColumns({c: F.lit(1) for c in ("piece", "place", "start", "formatted", "plain")})
    assert sorted(chat.read_back(chat.format_chats(more)).collect()) == plain and all(row.exact for row in plain)
    assert chat.read_back(chat.format_chats(turns.limit(0))).collect() == []
