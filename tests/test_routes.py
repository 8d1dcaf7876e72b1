"""Quickest routes against a plain shortest-path search from each centre."""

import heapq
import random

import pytest

from tripscope.operators.routes import quickest_routes

LINKS = "from_cluster int, to_cluster int, hours double"


def plain_search(links, start):
    best, queue = {}, [(0.0, start)]
    while queue:
        hours, at = heapq.heappop(queue)
        if at not in best:
            best[at] = hours
            for (a, b), hop in links.items():
                if a == at:
                    heapq.heappush(queue, (hours + hop, b))
    return {to: hours for to, hours in best.items() if to != start}


def check(spark, links, folder):
    rows = quickest_routes(spark.createDataFrame([(a, b, h) for (a, b), h in links.items()], LINKS), str(folder)).collect()
    found = {(r.from_cluster, r.to_cluster): r for r in rows}
    assert len(found) == len(rows)
    links = {pair: h for pair, h in links.items() if pair[0] != pair[1]}
    expected = {(a, b): h for a in {a for a, _ in links} for b, h in plain_search(links, a).items()}
    assert {pair: r.travel_h for pair, r in found.items()} == pytest.approx(expected)
    for pair, r in found.items():
        assert r.direct_h == links.get(pair)
        assert (r.path[0], r.path[-1]) == pair
        assert sum(links[hop] for hop in zip(r.path, r.path[1:])) == pytest.approx(r.travel_h)


def test_routes_equal_a_plain_search(spark, tmp_path):
    rng = random.Random(3)
    check(spark, {(rng.randrange(40), rng.randrange(40)): rng.random() + 0.01 for _ in range(240)}, tmp_path)


def test_one_way_chain_detour_and_ties(spark, tmp_path):
    chain = {(n, n + 1): 0.1 for n in range(9)}
    check(spark, chain | {(0, 9): 2.0, (20, 21): 0.5, (20, 22): 0.25, (22, 21): 0.25, (21, 21): 0.1}, tmp_path)


def test_repeated_links_without_duration_and_no_links(spark, tmp_path):
    rows = [(1, 2, 0.5), (1, 2, 0.3), (1, 2, None), (2, 3, None)]
    found = quickest_routes(spark.createDataFrame(rows, LINKS), f"{tmp_path}/some").collect()
    assert [tuple(r) for r in found] == [(1, 2, 0.3, 0.3, [1, 2])]
    assert quickest_routes(spark.createDataFrame([], LINKS), f"{tmp_path}/none").count() == 0
