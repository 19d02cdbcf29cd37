"""One concave outline around all points of a group, as tight as it can be.

The Delaunay cells of the points (triangles, or polygons where more points lie on one
circle) are carved away from outside, those with the largest circles first, for as
long as what is left stays in one piece and holds every point. The radius at which
carving has to stop is the outline's radius: cells with larger circles that can be
reached from outside are open, everything else is filled, enclosed gaps included.

Carving needs the points at the edge and the wide cells only, which ``operators.cells``
finds with circles four times as wide each time. When few points are left in every group,
one task per group carves it. Narrower cells are looked for only in groups that need them.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Callable, Iterable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from terrafoot.functions.stars import near, stars
from terrafoot.operators.cells import START_M, STEP, cells_between, unfinished
from terrafoot.session import cut_lineage

Cell = tuple[float, list[int]]  # radius of the circle; its points, counter-clockwise


def carve(hull: dict[int, int], cells: Iterable[Cell], least: float = 0.0) -> tuple[float, dict[int, int]] | None:
    """The radius at which carving stops, and the outline as the point after each point.

    ``hull`` is the convex hull in the same form, counter-clockwise. ``cells`` are those of a
    radius over ``least``; None means that the answer is not above it.
    """
    cells = list(cells)
    inside = {edge: number for number, (_, ring) in enumerate(cells) for edge in zip(ring, ring[1:] + ring[:1], strict=True)}
    after, opened = dict(hull), []
    heap: list[tuple[float, int, int]] = []

    def reach(a: int, b: int, level: float) -> None:
        if (a, b) in inside:
            heapq.heappush(heap, (-min(level, cells[inside[a, b]][0]), a, b))

    for a, b in hull.items():
        reach(a, b, math.inf)
    while heap:
        level, a, b = heapq.heappop(heap)
        ring = cells[inside[a, b]][1]
        first = ring.index(a)
        others = (ring[first:] + ring[:first])[:1:-1]  # from a to b, the other way round
        if any(point in after for point in others):  # it would cut the rest in two, or leave a point behind
            while opened and opened[-1][0] == level:
                _, a, b, others = opened.pop()
                after[a] = b
                for point in others:
                    del after[point]
            return -level, after
        opened.append((level, a, b, others))
        path = [a, *others, b]
        for edge in zip(path, path[1:]):
            after[edge[0]] = edge[1]
            reach(*edge, -level)
    return None


def _outline(rows: pd.DataFrame, least: float) -> tuple | None:
    """radius, area, perimeter, xs, ys of one group, or None if the radius is not above ``least``."""
    single = rows["radius"].isna().to_numpy()
    x, y = (np.array([v[0] for v in rows.loc[single, c]]) for c in ("xs", "ys"))
    number = {p: i for i, p in enumerate(zip(x.tolist(), y.tolist(), strict=True))}
    cells = {}
    for r, xs, ys in rows.loc[~single, ["radius", "xs", "ys"]].itertuples(index=False):
        ring = [number.setdefault(p, len(number)) for p in zip(xs.tolist(), ys.tolist(), strict=True)]
        cells[frozenset(ring)] = (r, ring)
    hull = {}
    if len(x) > 2:
        for some, row, other in near(x, y, np.flatnonzero(rows.loc[single, "open"].to_numpy()), math.inf):
            found = stars(x[other] - x[some[row]], y[other] - y[some[row]], row, len(some))
            edge = found.after >= 0
            hull.update(zip(some[edge].tolist(), other[found.after[edge]].tolist(), strict=True))
            for k in np.flatnonzero(found.radius > least):
                ring = [int(some[found.row[k]]), *other[found.ring(k)].tolist()]
                cells.setdefault(frozenset(ring), (float(found.radius[k]), ring))
        if not cells and not least:
            return None, 0.0, 0.0, None, None  # all points on one line
    elif not least:
        return None, 0.0, 0.0, None, None
    carved = carve(hull, cells.values(), least)
    if carved is None:
        return None
    radius, after = carved
    ring = [min(after)]
    while after[ring[-1]] != ring[0]:
        ring.append(after[ring[-1]])
    at = np.array(list(number))[ring + ring[:1]]
    (px, py), (ox, oy) = at.T, at[0]
    area = np.sum((px[:-1] - ox) * (py[1:] - oy) - (px[1:] - ox) * (py[:-1] - oy)) / 2
    return radius, area, np.hypot(np.diff(px), np.diff(py)).sum(), px, py


def _carver(least: float) -> Callable[[tuple, pd.DataFrame], pd.DataFrame]:
    def carved(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        found = _outline(rows, least)
        return pd.DataFrame([(key[0], *found)] if found else [], columns=["g", "radius_m", "area_m2", "perimeter_m", "xs", "ys"])

    return carved


def tightest_outline(points: DataFrame, group: str, few: int = 4096) -> DataFrame:
    """``group``, radius_m, area_m2, perimeter_m, and the closed ring as ``xs`` and ``ys``.

    ``points``: group, x, y in metres; repeated points count once. Points that all lie on
    one line have no outline: area 0, the rest null. ``few`` is the number of points at the
    edge of a group from which on one task carves it.
    """
    left = cut_lineage(points.select(F.col(group).alias("g"), "x", "y").distinct().withColumn("open", F.lit(True)))
    span = left.groupBy("g").agg(F.greatest(F.max("x") - F.min("x"), F.max("y") - F.min("y")).alias("m")).agg(F.max("m")).first()[0] or 0.0
    radius, levels = 0.0, []
    # the convex hull's points are never finished, so the tiles end with the widest group
    while radius < span and left.groupBy("g").count().agg(F.max("count")).first()[0] > few:
        before, radius = radius, radius * STEP or START_M
        levels.append((before, radius, left))
        left = cut_lineage(unfinished(left, radius))

    kind = left.schema["g"].dataType.simpleString()
    known = left.select("g", F.lit(None).cast("double").alias("radius"), F.array("x").alias("xs"), F.array("y").alias("ys"), "open")
    schema = f"g {kind}, radius_m double, area_m2 double, perimeter_m double, xs array<double>, ys array<double>"
    done = cut_lineage(known.groupBy("g").applyInPandas(_carver(radius), schema))
    for before, upto, points in reversed(levels):
        # a group whose radius is smaller than the widest tiles looked for needs narrower cells, too
        known = cut_lineage(known.join(done.select("g"), "g", "left_anti"))
        if known.isEmpty():
            break
        cells = cells_between(points.join(known.select("g").distinct(), "g", "left_semi"), before, upto)
        known = cut_lineage(known.unionByName(cells.withColumn("open", F.lit(False))))
        done = done.unionByName(cut_lineage(known.groupBy("g").applyInPandas(_carver(before), schema)))
    return done.withColumnRenamed("g", group)
