"""Vector search and vector links against brute force, on vectors made for the test."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest

from tripscope.llm import nearest, similar

ROW = "vec_id bigint, embedding array<float>, label int, component int, pivot int"


@pytest.fixture(scope="module")
def rows():
    rng = np.random.default_rng(4)
    made = rng.normal(size=(700, 8))
    made[300:420] = made[0] + rng.normal(size=(120, 8)) * 0.15  # one large group of near copies
    made[420:500] = made[1]                                     # and one of exact copies
    rows = [(i, [float(x) for x in v.astype(np.float32)], None, 1, 2) for i, v in enumerate(made)]
    odd = [None, [], [0.0] * 8, [float("nan")] * 8, [None] * 8, [float("inf")] + [1.0] * 7, [1.0, 2.0], [1.0, 2.0], [2.0, 2.0],
           [1.0, 3.0, 0.5], [1.0, None, 3.0, 0.5], [1.0, 3.0, 0.5]]
    return rows + [(1000 + 50 * i, v, 1, 1, 2) for i, v in enumerate(odd)] + [rows[3]] + [rows[50]] * 60


def _usable(rows):
    return [(i, v) for i, v, *_ in rows if v and all(x is not None and np.isfinite(x) for x in v)]


def _top(rows, k=10):
    """Every score of each query, sorted."""
    usable = [(i, np.floor(np.array(v) * 1024).astype(np.int64)) for i, v in _usable(rows)]
    expected = set()
    for query, asked in usable:
        if query % 50 == 0:
            best = sorted((-int(v @ asked), i) for i, v in usable if i != query and len(v) == len(asked))[:k]
            expected |= {(query, rank, i, -s) for rank, (s, i) in enumerate(best, 1)}
    return sorted(expected)


@pytest.mark.parametrize("block_rows", [64, 4096])
def test_top_inner_products_equal_brute_force(spark, rows, block_rows):
    table = spark.createDataFrame(rows, ROW)
    found = nearest.top_inner_products(table, table.where("vec_id % 50 = 0"), k=10, block_rows=block_rows).collect()
    assert sorted(map(tuple, found)) == _top(rows)


def test_a_repeated_query_gets_all_its_answers(spark):
    rng = np.random.default_rng(1)  # made-up vectors, one of which fills most of the table
    rows = [(0, [5.0, 5.0], 0, 0, 0)] * 61 + [(i, [float(x) for x in rng.normal(size=2)], 0, 0, 0) for i in range(1, 30)]
    found = nearest.top_inner_products(spark.createDataFrame(rows, ROW), spark.createDataFrame(rows[:1], ROW)).collect()
    assert sorted(map(tuple, found)) == [r for r in _top(rows) if r[0] == 0] and len(found) == 10


def test_fewer_candidates_than_k(spark, rows):
    table = spark.createDataFrame(rows[:4], ROW)
    assert nearest.top_inner_products(table, table, k=10).count() == 12
    assert nearest.top_inner_products(table.limit(0), table).count() == 0


def test_vector_links_equal_brute_force(spark, rows):
    found = similar.similar_vectors(spark.createDataFrame(rows, ROW), block_rows=64).collect()
    assert len(found) == len(rows)
    usable = [(i, v) for i, v in _usable(rows) if any(v)]
    ids, unit = [i for i, _ in usable], [np.array(v) / np.linalg.norm(v) for _, v in usable]
    linked = np.array([[len(v) == len(w) and v @ w >= 0.9 for w in unit] for v in unit])
    np.fill_diagonal(linked, False)
    label = np.array(ids)
    while True:
        lower = np.minimum(label, np.where(linked, label, 10**9).min(1))
        if (lower == label).all():
            break
        label = lower
    expected = Counter(zip(ids, linked.sum(1).tolist(), label.tolist()))
    alone = Counter(i for i, *_ in rows) - Counter(ids)
    expected += Counter({(i, 0, i): n for i, n in alone.items()})
    assert Counter((r.vec_id, r.n_links, r.component_id) for r in found) == expected
    assert all(r.kept == (r.vec_id == r.component_id) for r in found)


def test_links_of_an_empty_table(spark, rows):
    assert similar.similar_vectors(spark.createDataFrame(rows[:1], ROW).limit(0)).collect() == []
