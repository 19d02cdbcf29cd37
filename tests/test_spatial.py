"""Grid join against a brute-force box test; exact overlap areas against the
planar kernel and hand values; the rotated rectangle and the diameter."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from terrafoot.functions import measures as M
from terrafoot.functions import rect, wkt
from terrafoot.operators import spatial as S


@pytest.mark.parametrize("huge", [False, True])
def test_grid_pairs_equal_brute_force(spark, huge):
    rnd = random.Random(7)

    def box(i):
        x, y = rnd.uniform(0, 1), rnd.uniform(0, 1)
        w, h = rnd.choice([0.0, 0.01, 0.05, 0.3]), rnd.choice([0.0, 0.02, 0.2])
        return (i, x, y, x + w, y + h)

    left = [box(i) for i in range(150)]
    right = [box(i) for i in range(150)]
    # a box sharing an edge exactly with another: closed boxes meet
    left.append((999, 0.5, 0.5, 0.6, 0.6))
    right.append((999, 0.6, 0.5, 0.7, 0.6))
    if huge:  # boxes of every size, up to ones with a wrong corner far away
        left += [(1000 + k, -(3.0**k), 0.2, 0.3, 0.2 + 4.0**k) for k in range(6)]
        right += [(1000 + k, 0.4, 0.9 - 5.0**k, 0.4 + 2.0**k, 0.9) for k in range(6)]
    ldf = spark.createDataFrame(left, "lid int, l_minx double, l_miny double, l_maxx double, l_maxy double")
    rdf = spark.createDataFrame(right, "rid int, r_minx double, r_miny double, r_maxx double, r_maxy double")
    want = sorted(
        (a[0], b[0]) for a in left for b in right
        if a[1] <= b[3] and b[1] <= a[3] and a[2] <= b[4] and b[2] <= a[4]
    )
    got = sorted((r.lid, r.rid) for r in S.grid_pairs(ldf, rdf, 0.07).select("lid", "rid").collect())
    assert got == want


def test_a_box_of_any_size_covers_few_cells(spark):
    """A PoI whose first corner was typed as (0, 0)."""
    boxes = spark.createDataFrame([(0.0, 0.0, 77.0, 28.0), (77.0, 28.0, 77.001, 28.001)], "l_minx double, l_miny double, l_maxx double, l_maxy double")
    assert S._cells(boxes, "l_", S.CELL_DEG, [0, 5]).count() < 100


def _star(rnd, cx, cy, n, r0, r1):
    """A simple star-shaped (often concave) ring around (cx, cy): one vertex
    per sector of 2π/n, so no angular gap reaches π when n >= 5."""
    angs = [2 * math.pi * (k + rnd.uniform(0, 1)) / n for k in range(n)]
    radii = [rnd.uniform(r0, r1) for _ in angs]
    pts = [(cx + r * math.cos(a), cy + r * math.sin(a)) for r, a in zip(radii, angs)]
    return pts + [pts[0]]


def _wkt(ring):
    return "POLYGON ((" + ", ".join(f"{x!r} {y!r}" for x, y in ring) + "))"


def _measure(spark, pairs):
    df = spark.createDataFrame([(i, a, b) for i, (a, b) in enumerate(pairs)], "i int, a string, b string")
    geo = df.select(
        "i",
        M.oriented(wkt.parse_parts(wkt.trimmed(F.col("a")))).alias("ga"),
        M.oriented(wkt.parse_parts(wkt.trimmed(F.col("b")))).alias("gb"),
    )
    return {r.i: r for r in S.overlap_measures(geo, ["i"], "ga", "gb").collect()}


def test_min_rotated_rect(spark):
    c, s = math.cos(0.5), math.sin(0.5)
    turned = [(2 * c * u - 1 * s * v, 2 * s * u + 1 * c * v) for u, v in [(0, 0), (1, 0), (1, 1), (0.4, 0.7), (0, 1), (0, 0)]]
    line = [(0.0, 0.0), (3.0, 4.0), (0.0, 0.0)]
    df = spark.createDataFrame([(1, _wkt(turned)), (2, _wkt(line))], "i int, g string")
    pts = F.flatten(F.flatten(wkt.parse_parts(wkt.trimmed(F.col("g")))))
    r = {r.i: r.r for r in df.select("i", rect.min_rotated_rect(pts).alias("r")).collect()}
    assert r[1].area == pytest.approx(2.0)
    assert (r[1].short_side, r[1].long_side) == (pytest.approx(1.0), pytest.approx(2.0))
    assert (r[2].area, r[2].long_side) == (0.0, pytest.approx(5.0))


def test_diameter_raw_and_radians(spark):
    df = spark.createDataFrame([(_wkt([(0.0, 0.0), (3.0, 0.0), (3.0, 4.0), (0.0, 0.0)]),)], "g string")
    pts = F.flatten(F.flatten(wkt.parse_parts(wkt.trimmed(F.col("g")))))
    r = df.select(M.diameter(pts).alias("raw"), M.diameter(pts, radians=True).alias("rad")).first()

    def hav(la1, lo1, la2, lo2):
        h = math.sin((la2 - la1) / 2) ** 2 + math.cos(la1) * math.cos(la2) * math.sin((lo2 - lo1) / 2) ** 2
        return 2 * math.asin(math.sqrt(h))

    pts_py = [(0.0, 0.0), (3.0, 0.0), (3.0, 4.0)]
    raw = max(hav(a[1], a[0], b[1], b[0]) for a in pts_py for b in pts_py)
    rad = max(hav(*map(math.radians, (a[1], a[0], b[1], b[0]))) for a in pts_py for b in pts_py)
    assert r.raw == pytest.approx(raw) and r.rad == pytest.approx(rad)
