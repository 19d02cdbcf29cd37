"""Delaunay cells of many points at once, and which points wide circles need."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from terrafoot.functions.stars import near, stars
from terrafoot.operators.cells import unfinished


def grid(side: int, step: float) -> np.ndarray:
    """A dense, slightly uneven grid of points."""
    at = np.stack(np.meshgrid(np.arange(side), np.arange(side)), axis=-1).reshape(-1, 2) * step
    return at + np.random.default_rng(3).uniform(-step / 5, step / 5, at.shape)


def test_cells_are_empty_circles_all_round_each_point():
    points = np.r_[grid(6, 10.0), [[200.0, 200.0], [210.0, 200.0], [210.0, 210.0], [200.0, 210.0]]]
    x, y = points.T
    for some, row, other in near(x, y, np.arange(len(x)), np.inf):
        found = stars(x[other] - x[some[row]], y[other] - y[some[row]], row, len(some))
        for k, radius in enumerate(found.radius):
            ring = points[[some[found.row[k]], *other[found.ring(k)]]]
            (bx, by), (cx, cy) = ring[1] - ring[0], ring[2] - ring[0]
            d = 2 * (bx * cy - by * cx)
            centre = ring[0] + np.array([cy * (bx**2 + by**2) - by * (cx**2 + cy**2), bx * (cx**2 + cy**2) - cx * (bx**2 + by**2)]) / d
            away = np.hypot(*(points - centre).T)
            assert d > 0 and abs(away.min() - radius) < 1e-6 * radius
            assert (away < radius * (1 + 1e-9)).sum() == len(ring)
        hull = {int(some[p]): int(other[q]) for p, q in enumerate(found.after) if q >= 0}
        assert set(hull) == set(hull.values())


def test_wide_circles_need_only_the_rim_of_a_dense_group(spark):
    points = spark.createDataFrame([(1, *map(float, p)) for p in grid(50, 5.0)], "g int, x double, y double")
    left = unfinished(points.withColumn("open", F.lit(True)), 16.0)
    assert left.count() < 600 and left.where("open").count() < 300  # of 2500
