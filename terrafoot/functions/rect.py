"""Minimum rotated rectangle as an Arrow UDF.

The least-area enclosing rectangle has one side on a convex hull edge. It is
computed inside each task: hulls by the monotone chain, then every edge direction
of all hulls with equally many points at once.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

POINT = T.StructType([T.StructField("x", T.DoubleType()), T.StructField("y", T.DoubleType())])
RECT = T.StructType([
    T.StructField("area", T.DoubleType()),
    T.StructField("short_side", T.DoubleType()),
    T.StructField("long_side", T.DoubleType()),
    T.StructField("corners", T.ArrayType(POINT)),
])
_CELLS = 1 << 20  # edge directions x points projected at once


def hull(pts: list[tuple[float, float]]) -> list[tuple[float, float]]:
    """Convex hull, counter-clockwise, not closed (monotone chain)."""
    p = sorted(set(pts))
    if len(p) <= 2:
        return p

    def half(seq):
        out: list[tuple[float, float]] = []
        for x, y in seq:
            while len(out) >= 2:
                (ax, ay), (bx, by) = out[-2:]
                if (bx - ax) * (y - ay) - (by - ay) * (x - ax) > 0:
                    break
                out.pop()
            out.append((x, y))
        return out

    return half(p)[:-1] + half(p[::-1])[:-1]


def _least_rects(h: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """area, short side, long side and closed corners for hulls of equally many points: (hull, point, axis)."""
    o = h[:, :1]
    e = np.roll(h, -1, axis=1) - h
    c, s = np.moveaxis(e / np.sqrt(e[..., 0] * e[..., 0] + e[..., 1] * e[..., 1])[..., None], -1, 0)
    x, y = np.moveaxis(h - o, -1, 0)
    along = x[:, None, :] * c[:, :, None] + y[:, None, :] * s[:, :, None]
    across = y[:, None, :] * c[:, :, None] - x[:, None, :] * s[:, :, None]
    u0, u1, v0, v1 = along.min(2), along.max(2), across.min(2), across.max(2)
    areas = (u1 - u0) * (v1 - v0)
    k = np.argmin(areas, axis=1)[:, None]  # first of the least, in hull edge order
    area, u0, u1, v0, v1, c, s = (np.take_along_axis(a, k, axis=1) for a in (areas, u0, u1, v0, v1, c, s))
    u, v = np.hstack([u0, u1, u1, u0, u0]), np.hstack([v0, v0, v1, v1, v0])
    sides = np.hstack([u1 - u0, v1 - v0])
    return area[:, 0], sides.min(1), sides.max(1), np.stack([o[..., 0] + u * c - v * s, o[..., 1] + u * s + v * c], axis=-1)


def rects(points: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """(area, short side, long side) and the closed corners of each point set."""
    sides, corners = np.zeros((len(offsets) - 1, 3)), [np.empty((0, 2))] * (len(offsets) - 1)
    xy = list(zip(*points.T.tolist(), strict=True))
    by_size: dict[int, tuple[list[int], list]] = {}
    for k, (a, b) in enumerate(zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True)):
        h = hull(xy[a:b])
        if len(h) >= 3:
            rows, hulls = by_size.setdefault(len(h), ([], []))
            rows.append(k)
            hulls.append(h)
        elif h:
            sides[k, 2] = np.hypot(h[-1][0] - h[0][0], h[-1][1] - h[0][1])
            corners[k] = np.array([*h, h[0]])
    for size, (rows, hulls) in by_size.items():
        block = max(1, _CELLS // size**2)
        for at in range(0, len(rows), block):
            some = rows[at : at + block]
            *measures, found = _least_rects(np.array(hulls[at : at + block]))
            sides[some] = np.stack(measures, axis=1)
            for k, c in zip(some, found, strict=True):
                corners[k] = c
    return sides, corners


@F.arrow_udf(RECT)
def _rect_udf(points: pa.Array) -> pa.Array:
    count = np.nan_to_num(points.value_lengths().to_numpy(zero_copy_only=False)).astype(int)
    flat = points.flatten()
    xy = np.stack([flat.field(axis).to_numpy(zero_copy_only=False) for axis in ("x", "y")], axis=1)
    sides, corners = rects(xy, np.append(0, np.cumsum(count)))
    none = pa.array(count == 0)
    x, y = np.vstack([np.empty((0, 2)), *corners]).T
    rings = pa.ListArray.from_arrays(
        pa.array(np.append(0, np.cumsum([len(c) for c in corners])), pa.int32()), pa.StructArray.from_arrays([pa.array(x), pa.array(y)], ["x", "y"]), mask=none)
    return pa.StructArray.from_arrays([*[pa.array(side, mask=count == 0) for side in sides.T], rings], RECT.names)


def min_rotated_rect(pts: Column) -> Column:
    """struct(area, short_side, long_side, corners) of an array of (x, y)."""
    return _rect_udf(pts)
