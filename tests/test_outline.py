"""The tightest outline against a brute force over all triangles of small point sets."""

from __future__ import annotations

import itertools
import math

import numpy as np
import pytest

from terrafoot.operators.outline import tightest_outline


def circle(a, b, c):
    (bx, by), (cx, cy) = b - a, c - a
    d = 2 * (bx * cy - by * cx)
    if abs(d) < 1e-9:
        return None
    ux, uy = (cy * (bx**2 + by**2) - by * (cx**2 + cy**2)) / d, (bx * (cx**2 + cy**2) - cx * (bx**2 + by**2)) / d
    return a + (ux, uy), math.hypot(ux, uy)


def brute_force(points):
    """(radius, area): every radius is tried on the whole set of empty triangles."""
    triangles = []
    for ring in itertools.combinations(range(len(points)), 3):
        found = circle(*points[list(ring)])
        if found and not (np.hypot(*(points - found[0]).T) < found[1] * (1 - 1e-9)).any():
            triangles.append((found[1], ring))
    edges = {}
    for number, (_, ring) in enumerate(triangles):
        for edge in itertools.combinations(ring, 2):
            edges.setdefault(edge, []).append(number)

    def groups(members, outside=False):
        """Sets of triangles connected over edges; with the outside as one more, numbered -1."""
        name = {m: m for m in members} | ({-1: -1} if outside else {})

        def root(m):
            while name[m] != m:
                m = name[m]
            return m

        for sides in edges.values():
            sides = [s for s in (sides if len(sides) > 1 else [*sides, -1]) if s in name]
            for a, b in itertools.pairwise(sides):
                name[root(a)] = root(b)
        return {m: root(m) for m in name}

    for radius in sorted(r for r, _ in triangles):
        reached = groups([n for n, (r, _) in enumerate(triangles) if r > radius + 1e-9], outside=True)
        filled = [n for n in range(len(triangles)) if n not in reached or reached[n] != reached[-1]]
        covered = {p for n in filled for p in triangles[n][1]}
        if len(covered) == len(points) and len(set(groups(filled).values())) == 1:
            area = sum(abs(np.linalg.det(points[list(triangles[n][1][1:])] - points[triangles[n][1][0]])) / 2 for n in filled)
            return radius, area


def shapes(rng):
    """Clusters, rings with and without a point in their middle, and plain scatter."""
    turn = np.linspace(0, 2 * np.pi, 14)[:-1]
    ring = np.c_[np.cos(turn), np.sin(turn)] * 60
    yield rng.uniform(0, 100, (12, 2))
    yield np.r_[rng.uniform(0, 10, (8, 2)), rng.uniform(50, 60, (8, 2)), [[200.0, 30.0]]]
    yield ring + rng.normal(0, 2, ring.shape)
    yield np.r_[ring + rng.normal(0, 2, ring.shape), [[1.0, 2.0]]]
    yield np.r_[ring + rng.normal(0, 2, ring.shape), rng.uniform(-5, 5, (5, 2)), [[300.0, 0.0]]]


@pytest.mark.parametrize("few", [1000, 6])
def test_outline_equals_brute_force(spark, few):
    rng = np.random.default_rng(5)
    sets = [points for _ in range(3) for points in shapes(rng)]
    rows = [(g, *map(float, p)) for g, points in enumerate(sets) for p in np.r_[points, points[:2]]]
    got = {r.g: r for r in tightest_outline(spark.createDataFrame(rows, "g int, x double, y double"), "g", few).collect()}
    assert len(got) == len(sets)
    for g, points in enumerate(sets):
        radius, area = brute_force(points)
        assert (got[g].radius_m, got[g].area_m2) == (pytest.approx(radius), pytest.approx(area)), g
        ring = list(zip(got[g].xs, got[g].ys, strict=True))
        assert ring[0] == ring[-1] and len(set(ring)) == len(ring) - 1
        assert got[g].perimeter_m == pytest.approx(sum(math.dist(a, b) for a, b in itertools.pairwise(ring)))


def test_points_on_one_circle_or_line(spark):
    square = [(1, x, y) for x in (0.0, 10.0, 20.0) for y in (0.0, 10.0)]
    line = [(2, float(i), 2.0 * i) for i in range(4)] + [(3, 1.0, 1.0)]
    got = {r.g: r for r in tightest_outline(spark.createDataFrame(square + line, "g int, x double, y double"), "g").collect()}
    assert (got[1].radius_m, got[1].area_m2, got[1].perimeter_m) == (pytest.approx(math.hypot(5, 5)), 200.0, 60.0)
    assert [(got[g].radius_m, got[g].area_m2, got[g].xs) for g in (2, 3)] == [(None, 0.0, None)] * 2
