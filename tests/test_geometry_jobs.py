"""Roads within a distance and the alpha-shape outline, against brute force
on small tables built here (coordinates are made up for the test)."""

from __future__ import annotations

import math
import random
import tempfile

import numpy as np
import pytest
from terrafoot.operators import roads as R
from terrafoot.sources import osm as O
from terrafoot.sources import poi as P

EARTH_R = 6378137.0


def merc(lon, lat):
    return EARTH_R * math.radians(lon), EARTH_R * math.log(math.tan(math.pi / 4 + math.radians(lat) / 2))


def seg_dist(p, a, b):
    p, a, b = map(np.asarray, (p, a, b))
    d = b - a
    t = 0.0 if not d.any() else min(1.0, max(0.0, float(np.dot(p - a, d) / np.dot(d, d))))
    return float(np.linalg.norm(p - (a + t * d)))


def segs_cross(a, b, c, d):
    def o(p, q, r):
        return (q[0] - p[0]) * (r[1] - p[1]) - (q[1] - p[1]) * (r[0] - p[0])
    return o(a, b, c) * o(a, b, d) < 0 and o(c, d, a) * o(c, d, b) < 0


def inside(p, ring):
    n = 0
    for (x1, y1), (x2, y2) in zip(ring, ring[1:]):
        if (y1 > p[1]) != (y2 > p[1]) and p[0] < x1 + (p[1] - y1) * (x2 - x1) / (y2 - y1):
            n += 1
    return n % 2 == 1


def brute_distance(poly, lines):
    ring = [merc(*q) for q in poly]
    best = math.inf
    for line in lines:
        pts = [merc(*q) for q in line]
        if inside(pts[0], ring):
            return 0.0
        segs = list(zip(pts, pts[1:])) or [(pts[0], pts[0])]
        for a, b in zip(ring, ring[1:]):
            for c, d in segs:
                if segs_cross(a, b, c, d):
                    return 0.0
                best = min(best, seg_dist(a, c, d), seg_dist(b, c, d), seg_dist(c, a, b), seg_dist(d, a, b))
    return best


def test_roads_within_match_brute_force(spark):
    rnd = random.Random(5)
    polys, lines = [], []
    for i in range(12):
        x, y = 77 + rnd.uniform(0, 0.002), 28 + rnd.uniform(0, 0.002)
        s = rnd.uniform(0.0001, 0.0003)
        polys.append((i, [(x, y), (x + s, y), (x + s, y + s), (x, y + s), (x, y)]))
    for j in range(30):
        x, y = 77 + rnd.uniform(-0.0005, 0.0025), 28 + rnd.uniform(-0.0005, 0.0025)
        pts = [(x + rnd.uniform(-0.0003, 0.0003), y + rnd.uniform(-0.0003, 0.0003)) for _ in range(rnd.randint(1, 4))]
        lines.append((j, pts))
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    line_rows = [(j, "service", None, None, "LINESTRING (" + ", ".join(f"{a!r} {b!r}" for a, b in pts) + ")") for j, pts in lines]
    line_rows.append((-5, "route", None, None, line_rows[0][4]))  # a route relation: dropped
    spark.createDataFrame(line_rows, O.SCHEMAS["osm_line"]).write.parquet(f"{folder}/osm_line.parquet")
    rows = [(i, "POLYGON ((" + ", ".join(f"{a!r} {b!r}" for a, b in ring) + "))") for i, ring in polys]
    from pyspark.sql import functions as F

    pois = P.valid_pois(spark.createDataFrame(
        [(i, g, None, None, 1, None, None) for i, g in rows], P.POI_SCHEMA).withColumn("received_at", F.current_timestamp()))
    got = {(r.poi_id, r.osm_id): r.distance_m for r in R.roads_within(pois, R.line_pieces(O.OsmTables(spark, folder)), 25.0).collect()}
    want = {}
    for i, ring in polys:
        for j, pts in lines:
            d = brute_distance(ring, [pts])
            if d <= 25.0:
                want[(i, j)] = d
    assert set(got) == set(want)
    for k, d in want.items():
        assert got[k] == pytest.approx(d, abs=1e-6)


def brute_edges(points, r):
    out = []
    for i, p in enumerate(points):
        for q in points[i + 1:]:
            d = math.dist(p, q)
            if d > 2 * r or d == 0:
                continue
            h = math.sqrt(max(r * r - (d / 2) ** 2, 0.0))
            m = ((p[0] + q[0]) / 2, (p[1] + q[1]) / 2)
            n = (-(q[1] - p[1]) / d, (q[0] - p[0]) / d)
            empty = []
            for sgn in (1, -1):
                c = (m[0] + sgn * h * n[0], m[1] + sgn * h * n[1])
                empty.append(not any(math.dist(c, s) < r * (1 - 1e-9) and s not in (p, q) for s in points))
            if (empty[0] if h == 0 else empty[0] != empty[1]):
                out.append(tuple(sorted((p, q))))
    return sorted(out)
