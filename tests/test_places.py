"""Density hotspots, nearest centres and smoothed heat maps against brute force."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows, rows_of_spark
from tests.conftest import duck_for, tables_dir
from tripscope.operators import nearest_centre
from tripscope.operators.endpoints import SMOOTHED_HEAT_MAP_SQL
from tripscope.plans import trips


def _haversine(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    p, q = np.radians(a)[:, None], np.radians(b)[None]
    h = np.sin((q[..., 0] - p[..., 0]) / 2) ** 2 + np.cos(p[..., 0]) * np.cos(q[..., 0]) * np.sin((q[..., 1] - p[..., 1]) / 2) ** 2
    return 2 * 6371.0 * np.arctan2(np.sqrt(h), np.sqrt(1 - h))


def _plain_hotspots(points: np.ndarray, at_least=10, share=0.0002, radius=0.1) -> list:
    """Dense points and their chains, from all distances."""
    counts = np.concatenate([(_haversine(points[i:i + 500], points) < radius).sum(1) for i in range(0, len(points), 500)])
    dense = points[counts >= max(at_least, share * len(points))]
    label, queue, spots = np.full(len(dense), -1), [], []
    for start in range(len(dense)):
        if label[start] < 0:
            label[start], queue = start, [start]
            while queue:
                found = np.flatnonzero((_haversine(dense[queue], dense) < radius).any(0) & (label < 0))
                label[found], queue = start, found.tolist()
            own = dense[label == start]
            spots.append((len(own), own[:, 1].mean(), own[:, 0].mean(), own[:, 1].min(), own[:, 1].max(), own[:, 0].min(), own[:, 0].max()))
    return sorted(spots, key=lambda s: (-s[0], s[3], s[5]))


def _same_hotspots(found, expected):
    found = found.orderBy("hotspot_id").collect()
    assert [r.hotspot_id for r in found] == list(range(1, len(found) + 1))
    assert [r.endpoints for r in found] == [s[0] for s in expected]
    np.testing.assert_allclose([tuple(r)[2:] for r in found], [s[1:] for s in expected], atol=1e-9)


def test_nearest_centres_equal_brute_force(spark):
    rng = np.random.default_rng(9)
    centres = np.concatenate([rng.normal((-73.9, 40.7), 0.02, (300, 2)), rng.normal((-73.9, 40.7), 0.0001, (50, 2)), [[179.9, -89.0], [-0.01, 0.0]]])
    centres = np.concatenate([centres, centres[:20]])
    points = np.concatenate([rng.normal((-73.9, 40.7), 0.05, (500, 2)), centres[:30], rng.uniform((-180, -90), (180, 90), (200, 2)), [[0.0, 0.0]]])
    table = spark.createDataFrame([(i, *map(float, p)) for i, p in enumerate(points)], "cluster_id int, x double, y double")
    rows = spark.createDataFrame([(i, *map(float, c)) for i, c in enumerate(centres)] + [(999, None, 1.0)], "cluster_id int, lon double, lat double")
    found = nearest_centre.with_nearest_centres(table, rows, {"nearest": ("x", "y")}).collect()
    expected = ((points[:, None] - centres) ** 2).sum(2).argmin(1)
    assert sorted((r.cluster_id, r.nearest) for r in found) == list(enumerate(expected.tolist()))
    assert nearest_centre.with_nearest_centres(table, rows.limit(0), {"nearest": ("x", "y")}).collect() == []


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_smoothed_heat_map_matches_sql(spark, scale):
    found = trips.run_smoothed_heat_map(spark, tables_dir(scale))
    assert_same_rows(rows_of_spark(found), duck_for(scale).execute(SMOOTHED_HEAT_MAP_SQL).fetchall())
    weights = {r.level: r.total for r in found.groupBy("level").agg(F.sum("intensity").alias("total")).collect()}
    clean = trips.load_clean_trips(spark, tables_dir(scale)).count()
    assert weights == {level: 2 * clean for level in range(6)}
