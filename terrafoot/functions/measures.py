"""Planar and geodesic measures of ``GEOM`` columns, all JVM-side.

Areas are shoelace sums recentred on each ring's first vertex (coordinates
near 80 degrees, shapes near 1e-3 degrees: recentring keeps the digits).
Distances use the haversine formula; projections are the closed forms of
Web Mercator and of the Albers equal-area conic on the WGS84 ellipsoid.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from terrafoot.functions.expr import let

# --- areas and orientation --------------------------------------------------


def ring_signed_area(r: Column) -> Column:
    """Signed shoelace area of a closed ring (> 0: counter-clockwise)."""
    x0 = r.getItem(0).getField("x")
    y0 = r.getItem(0).getField("y")
    n = F.size(r)
    terms = F.aggregate(
        F.sequence(F.lit(0), F.greatest(n - 2, F.lit(0))),
        F.lit(0.0).cast("double"),
        lambda acc, i: acc + F.when(
            i < n - 1,
            (r[i].getField("x") - x0) * (r[i + 1].getField("y") - y0)
            - (r[i + 1].getField("x") - x0) * (r[i].getField("y") - y0),
        ).otherwise(F.lit(0.0)),
    )
    return F.when(n >= 2, terms / 2.0).otherwise(F.lit(0.0))


def part_area(p: Column) -> Column:
    """|shell| minus the |holes| of one polygon part."""
    return F.aggregate(
        F.transform(p, lambda r, k: F.when(k == 0, F.abs(ring_signed_area(r))).otherwise(-F.abs(ring_signed_area(r)))),
        F.lit(0.0).cast("double"),
        lambda a, b: a + b,
    )


def geom_area(g: Column) -> Column:
    """Sum over parts of |shell shoelace| minus |hole shoelace| (degrees²)."""
    return F.aggregate(F.transform(g, part_area), F.lit(0.0).cast("double"), lambda a, b: a + b)


def shell_area(g: Column) -> Column:
    return F.aggregate(F.transform(g, lambda p: F.abs(ring_signed_area(p.getItem(0)))), F.lit(0.0).cast("double"), lambda a, b: a + b)


def hole_area(g: Column) -> Column:
    holes = F.flatten(F.transform(g, lambda p: F.slice(p, 2, F.greatest(F.size(p) - 1, F.lit(0)))))
    return F.aggregate(F.transform(holes, lambda r: F.abs(ring_signed_area(r))), F.lit(0.0).cast("double"), lambda a, b: a + b)


def n_holes(g: Column) -> Column:
    return F.aggregate(F.transform(g, lambda p: F.size(p) - 1), F.lit(0), lambda a, b: a + b)


def n_vertices(g: Column) -> Column:
    return F.size(F.flatten(F.flatten(g)))


def oriented(g: Column) -> Column:
    """Shells counter-clockwise, holes clockwise: interior always on the left."""
    return F.transform(
        g,
        lambda p: F.transform(
            p,
            lambda r, k: F.when((ring_signed_area(r) < 0) == (k == 0), F.reverse(r)).otherwise(r),
        ),
    )


def bbox(g: Column) -> Column:
    """struct(min_x, min_y, max_x, max_y) over every vertex."""
    pts = F.flatten(F.flatten(g))
    xs = F.transform(pts, lambda q: q.getField("x"))
    ys = F.transform(pts, lambda q: q.getField("y"))
    return F.struct(
        F.array_min(xs).alias("min_x"), F.array_min(ys).alias("min_y"),
        F.array_max(xs).alias("max_x"), F.array_max(ys).alias("max_y"),
    )


# --- distances --------------------------------------------------------------


def haversine(lat_a: Column, lon_a: Column, lat_b: Column, lon_b: Column) -> Column:
    """Great-circle angle between two points whose coordinates are radians."""
    s = F.pow(F.sin((lat_b - lat_a) / 2), 2) + F.cos(lat_a) * F.cos(lat_b) * F.pow(F.sin((lon_b - lon_a) / 2), 2)
    return 2 * F.asin(F.sqrt(F.least(F.lit(1.0), s)))


def diameter(pts: Column, radians: bool = False) -> Column:
    """Largest haversine angle over all vertex pairs of an array of (x, y).

    With ``radians=False`` the degree numbers go in unchanged, as if they were
    radians: the form the road-length rule compares (only ratios are used).
    """

    def coord(q: Column, f: str) -> Column:
        v = q.getField(f)
        return F.radians(v) if radians else v

    def over(p: Column) -> Column:
        n = F.size(p)

        def far(i):
            return let(
                p[i],
                lambda a: F.aggregate(
                    F.sequence(i, n - 1),
                    F.lit(0.0).cast("double"),
                    lambda acc, j: F.greatest(
                        acc, haversine(coord(a, "y"), coord(a, "x"), coord(p[j], "y"), coord(p[j], "x"))
                    ),
                ),
            )

        return F.when(n == 0, F.lit(None).cast("double")).otherwise(
            F.aggregate(F.sequence(F.lit(0), F.greatest(n - 1, F.lit(0))), F.lit(0.0).cast("double"), lambda acc, i: F.greatest(acc, far(i)))
        )

    return let(pts, over)


# --- projections ------------------------------------------------------------

EARTH_RADIUS_M = 6378137.0  # Web Mercator sphere radius and WGS84 semi-major axis
WGS84_INV_F = 298.257223563  # WGS84 inverse flattening


def mercator_xy(lon: Column, lat: Column) -> tuple[Column, Column]:
    x = F.lit(EARTH_RADIUS_M) * F.radians(lon)
    y = F.lit(EARTH_RADIUS_M) * F.log(F.tan(F.lit(math.pi / 4) + F.radians(lat) / 2))
    return x, y


def mercator_lonlat(x: Column, y: Column) -> tuple[Column, Column]:
    lon = F.degrees(x / F.lit(EARTH_RADIUS_M))
    lat = F.degrees(2 * F.atan(F.exp(y / F.lit(EARTH_RADIUS_M))) - F.lit(math.pi / 2))
    return lon, lat


class Albers:
    """Albers equal-area conic on WGS84 (Snyder, Map Projections, eq. 14-1..14-21).

    Standard parallels 20° and 50° N, origin latitude 0°, central meridian 0°,
    no false easting or northing.
    """

    def __init__(self, lat1: float = 20.0, lat2: float = 50.0, lat0: float = 0.0, lon0: float = 0.0):
        a = EARTH_RADIUS_M
        f = 1.0 / WGS84_INV_F
        e2 = f * (2 - f)
        e = math.sqrt(e2)
        self.a, self.e, self.e2, self.lon0 = a, e, e2, lon0

        def m(phi):
            return math.cos(phi) / math.sqrt(1 - e2 * math.sin(phi) ** 2)

        def q(phi):
            s = math.sin(phi)
            return (1 - e2) * (s / (1 - e2 * s * s) - (1 / (2 * e)) * math.log((1 - e * s) / (1 + e * s)))

        p1, p2, p0 = (math.radians(v) for v in (lat1, lat2, lat0))
        m1, m2 = m(p1), m(p2)
        q1, q2, q0 = q(p1), q(p2), q(p0)
        self.n = (m1 * m1 - m2 * m2) / (q2 - q1)
        self.C = m1 * m1 + self.n * q1
        self.rho0 = a * math.sqrt(self.C - self.n * q0) / self.n
        self.qp = q(math.pi / 2)

    def _q(self, phi: Column) -> Column:
        e, e2 = self.e, self.e2
        s = F.sin(phi)
        return (1 - e2) * (s / (1 - e2 * s * s) - (1 / (2 * e)) * F.log((1 - e * s) / (1 + e * s)))

    def forward(self, lon: Column, lat: Column) -> tuple[Column, Column]:
        rho = F.lit(self.a) * F.sqrt(F.lit(self.C) - F.lit(self.n) * self._q(F.radians(lat))) / F.lit(self.n)
        theta = F.lit(self.n) * (F.radians(lon) - F.lit(math.radians(self.lon0)))
        return rho * F.sin(theta), F.lit(self.rho0) - rho * F.cos(theta)

    def inverse(self, x: Column, y: Column) -> tuple[Column, Column]:
        n, a, e, e2 = self.n, self.a, self.e, self.e2
        dy = F.lit(self.rho0) - y
        rho = F.sqrt(x * x + dy * dy)
        theta = F.atan2(x * F.lit(math.copysign(1.0, n)), dy * F.lit(math.copysign(1.0, n)))
        q = (F.lit(self.C) - rho * rho * F.lit(n * n) / F.lit(a * a)) / F.lit(n)
        phi = F.asin(q / 2)

        def step(p: Column) -> Column:
            s = F.sin(p)
            return p + F.pow(1 - e2 * s * s, 2) / (2 * F.cos(p)) * (
                q / (1 - e2) - s / (1 - e2 * s * s) + (1 / (2 * e)) * F.log((1 - e * s) / (1 + e * s))
            )

        for _ in range(8):  # Snyder eq. 3-16; each step bound once to keep the tree linear
            phi = let(phi, step)
        lon = F.degrees(theta / F.lit(n)) + F.lit(self.lon0)
        return lon, F.degrees(phi)


ALBERS = Albers()
