"""Hotspot clustering against a brute-force Lloyd loop and the stated laws."""

from __future__ import annotations

import numpy as np
import pytest
from tripscope.operators import hotspots as hs
from tripscope.operators.recommend import RESTAURANT_DENSITY_SQL


def _planted(seed=7, n=60):
    # Made-up points around three planted centres in two groups, plus repeats.
    rng = np.random.default_rng(seed)
    centres = {"A": [(-73.98, 40.75), (-73.80, 40.65), (-73.95, 40.80)], "B": [(-74.0, 40.70)]}
    rows = []
    for g, cs in centres.items():
        for cx, cy in cs:
            for _ in range(n):
                rows.append((g, float(cx + rng.normal(0, 0.002)), float(cy + rng.normal(0, 0.002)),
                             int(rng.integers(1, 4))))
    rows += [("A", -73.98, 40.75, 2)] * 5
    return rows


def _lloyd(points: np.ndarray, init: np.ndarray, iters: int, w: np.ndarray) -> np.ndarray:
    c = init.copy()
    for _ in range(iters):
        d = ((points[:, None, :] - c[None, :, :]) ** 2).sum(axis=2)
        a = d.argmin(axis=1)
        for j in range(len(c)):
            m = a == j
            if m.any():
                c[j] = (points[m] * w[m, None]).sum(axis=0) / w[m].sum()
    return c


@pytest.mark.parametrize("weighted", [False, True])
def test_grouped_kmeans_equals_brute_force(spark, weighted):
    rows = _planted()
    df = spark.createDataFrame(rows, "g string, lon double, lat double, w int")
    k, iters = 4, 6
    got = hs.grouped_kmeans(df, ["g"], k, iters, seed=3, weight_col="w" if weighted else None,
                            tol=0.0).toPandas()
    init = hs.initial_centres(df, ["g"], k, 3).toPandas()
    for g in ["A", "B"]:
        pts = np.array([(r[1], r[2]) for r in rows if r[0] == g])
        w = np.array([r[3] if weighted else 1 for r in rows if r[0] == g], dtype=float)
        start = init[init.g == g].sort_values("cluster_id")[["lon", "lat"]].to_numpy()
        want = _lloyd(pts, start, iters, w)
        have = got[got.g == g].sort_values("cluster_id")
        np.testing.assert_allclose(have[["lon", "lat"]].to_numpy(), want, atol=1e-9)
        assert have["size"].sum() == len(pts)
        assert have["weight"].sum() == int(w.sum())
        assert (have.lon >= pts[:, 0].min()).all() and (have.lon <= pts[:, 0].max()).all()
        assert (have.lat >= pts[:, 1].min()).all() and (have.lat <= pts[:, 1].max()).all()


def test_fewer_centres_than_k_for_few_distinct_points(spark):
    # Made-up group with three distinct points, repeated.
    df = spark.createDataFrame([("A", -73.9, 40.7)] * 4 + [("A", -73.8, 40.6)] * 3 + [("A", -73.7, 40.8)],
                               "g string, lon double, lat double")
    got = hs.grouped_kmeans(df, ["g"], 20, 5, seed=1).toPandas()
    assert len(got) == 3
    assert sorted(got["size"]) == [1, 3, 4]


def test_init_is_repeatable(spark):
    df = spark.createDataFrame(_planted(), "g string, lon double, lat double, w int")
    a = hs.initial_centres(df, ["g"], 5, 11).toPandas().sort_values(["g", "cluster_id"])
    b = hs.initial_centres(df.repartition(7), ["g"], 5, 11).toPandas().sort_values(["g", "cluster_id"])
    np.testing.assert_array_equal(a[["lon", "lat"]].to_numpy(), b[["lon", "lat"]].to_numpy())


def test_pooled_kmeans_recovers_planted_clusters(spark):
    rows = [r for r in _planted() if r[0] == "A"]
    df = spark.createDataFrame(rows, "g string, lon double, lat double, w int")
    got = hs.pooled_kmeans(df, 3, 20, seed=5, weight_col="w").toPandas()
    assert got["size"].sum() == len(rows)
    assert got["weight"].sum() == sum(r[3] for r in rows)
    for cx, cy in [(-73.98, 40.75), (-73.80, 40.65), (-73.95, 40.80)]:
        assert np.hypot(got.lon - cx, got.lat - cy).min() < 0.005


def test_pooled_kmeans_ignores_the_order_of_points(spark):
    df = spark.createDataFrame(_planted(), "g string, lon double, lat double, w int")
    found = [hs.pooled_kmeans(points, 12, 3, seed=5).toPandas().sort_values("cluster_id")
             for points in (df, df.repartition(7, "w"), df.orderBy("lat").coalesce(1))]
    for other in found[1:]:
        np.testing.assert_allclose(other[["lon", "lat", "size"]], found[0][["lon", "lat", "size"]], atol=1e-9)


def test_blocks_only_meet_centres_that_can_be_nearest():
    rng = np.random.default_rng(4)
    points, centres = rng.normal(size=(20_000, 2)), rng.normal(size=(300, 2))
    met = []
    for rows in hs._neighbours(points[:, 0], points[:, 1]):
        lon, lat = points[rows].T
        slots, at = hs._nearest(lon, lat, centres)
        every = ((points[rows][:, None] - centres) ** 2).sum(axis=2)
        assert (slots[at] == every.argmin(axis=1)).all()
        met.append(len(slots) * len(rows))
    assert sum(met) < 0.5 * len(points) * len(centres)
