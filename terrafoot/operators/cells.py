"""Which points of a group lie on wide empty circles, and the Delaunay cells of a given size.

Cells are found in tiles, up to a radius R, from all points within 2R. A point surrounded by
such cells is finished: it lies on no wider circle. What wider circles need are just the
unfinished points and their neighbours, which are enough to tell whether a circle is empty.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from terrafoot.functions.stars import near, stars
from terrafoot.session import spread

START_M, STEP = 16.0, 4
_TILE_M = 16384.0  # wide enough that few tiles hold only a handful of points


def in_tiles(points: DataFrame, reach: float, work: Callable[[np.ndarray, np.ndarray, np.ndarray], pd.DataFrame], schema: str) -> DataFrame:
    """``work`` on all points (g, x, y, open) tile by tile; ``g`` is put before its columns.

    It gets x and y of every point in the tile or within ``reach`` of it, and which ones are open
    points of the tile itself."""
    side = max(_TILE_M, 2 * reach)

    def run(key: tuple, tile: pd.DataFrame) -> pd.DataFrame:
        x, y = tile["x"].to_numpy(), tile["y"].to_numpy()
        own = tile["open"].to_numpy() & (np.floor(x / side) == key[1]) & (np.floor(y / side) == key[2])
        found = work(x, y, np.flatnonzero(own))
        found.insert(0, "g", key[0])
        return found

    def reached(axis: str):
        return F.explode(F.sequence(F.floor((F.col(axis) - reach) / side), F.floor((F.col(axis) + reach) / side)))

    tiles = points.select("g", "x", "y", "open").withColumn("tx", reached("x")).withColumn("ty", reached("y"))
    # few bytes but much work: adaptive execution would pack the tiles into one or two tasks
    return spread(tiles, "g", "tx", "ty").groupBy("g", "tx", "ty").applyInPandas(run, f"g {points.schema['g'].dataType.simpleString()}, {schema}")


def _stars(x: np.ndarray, y: np.ndarray, own: np.ndarray, reach: float) -> Iterator[tuple]:
    for some, row, other in near(x, y, own, reach):
        yield some, other, stars(x[other] - x[some[row]], y[other] - y[some[row]], row, len(some))


def unfinished(points: DataFrame, radius: float) -> DataFrame:
    """The open points that may lie on circles wider than ``radius``, and their neighbours (not ``open``)."""

    def left(x: np.ndarray, y: np.ndarray, own: np.ndarray) -> pd.DataFrame:
        kept, still = np.zeros(len(x), dtype=bool), np.zeros(len(x), dtype=bool)
        for some, other, found in _stars(x, y, own, 2 * radius):
            small = found.radius <= radius
            wide = (found.after >= 0) | (np.bincount(found.row[small], minlength=len(some)) == 0)
            wide[found.row[~small]] = True
            still[some[wide]] = True
            kept[other[found.members[np.repeat(small & wide[found.row], np.diff(found.rings))]]] = True
        at = np.flatnonzero(kept | still)
        return pd.DataFrame({"x": x[at], "y": y[at], "open": still[at]})

    return in_tiles(points, 2 * radius, left, "x double, y double, open boolean").groupBy("g", "x", "y").agg(F.max("open").alias("open"))


def cells_between(points: DataFrame, least: float, most: float) -> DataFrame:
    """Cells (g, radius, xs, ys) with a radius over ``least``, up to ``most``."""

    def cells(x: np.ndarray, y: np.ndarray, own: np.ndarray) -> pd.DataFrame:
        rows = []
        for some, other, found in _stars(x, y, own, 2 * most):
            for k in np.flatnonzero((found.radius > least) & (found.radius <= most)):
                ring = np.append(some[found.row[k]], other[found.ring(k)])
                if np.lexsort((y[ring], x[ring]))[0] == 0:  # every point of the cell finds it
                    rows.append((found.radius[k], x[ring], y[ring]))
        return pd.DataFrame(rows, columns=["radius", "xs", "ys"])

    return in_tiles(points, 2 * most, cells, "radius double, xs array<double>, ys array<double>")
