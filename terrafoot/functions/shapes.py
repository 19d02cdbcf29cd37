"""Many shapes held as flat arrays, so that a task measures a whole batch at once.

The same nesting as a ``GEOM`` column: rows -> parts -> rings -> points, each level
as offsets into the next one.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa


def _sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum of the values between each offset and the next; 0 where there are none."""
    out = np.zeros(len(offsets) - 1)
    some = np.flatnonzero(np.diff(offsets))
    if len(some):
        out[some] = np.add.reduceat(values, offsets[some])
    return out


def _picked(offsets: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of all elements of the ranges ``at``, one range after another, and their new offsets."""
    size = np.diff(offsets)[at]
    out = np.append(0, np.cumsum(size))
    return np.repeat(offsets[:-1][at] - out[:-1], size) + np.arange(out[-1]), out


class Shapes(NamedTuple):
    points: np.ndarray  # (n, 2)
    rings: np.ndarray  # offsets in points
    parts: np.ndarray  # offsets in rings
    rows: np.ndarray  # offsets in parts

    @classmethod
    def of(cls, column: pa.Array) -> Shapes:
        """The shapes of a ``GEOM`` column; a null has no parts."""
        levels = []
        for _ in range(3):
            levels.append(np.append(0, np.cumsum(np.nan_to_num(column.value_lengths().to_numpy(zero_copy_only=False)).astype(int))))
            column = column.flatten()
        points = np.stack([column.field(axis).to_numpy(zero_copy_only=False) for axis in ("x", "y")], axis=1)
        return cls(points, levels[2], levels[1], levels[0])

    def take(self, at: np.ndarray) -> Shapes:
        """The rows at these places, in this order."""
        parts, rows = _picked(self.rows, at)
        rings, part_ends = _picked(self.parts, parts)
        points, ring_ends = _picked(self.rings, rings)
        return Shapes(self.points[points], ring_ends, part_ends, rows)

    def followed_by(self, other: Shapes) -> Shapes:
        """The rows of both, one after another."""
        offsets = [np.append(a, b[1:] + a[-1]) for a, b in zip(self[1:], other[1:])]
        return Shapes(np.vstack([self.points, other.points]), *offsets)

    def replaced(self, at: np.ndarray, other: Shapes) -> Shapes:
        """With the rows of ``other`` at these places."""
        order = np.arange(len(self.rows) - 1)
        order[at] = len(order) + np.arange(len(at))
        return self.followed_by(other).take(order)

    def each_part(self) -> Shapes:
        """Every part as a row of its own."""
        return self._replace(rows=np.arange(len(self.parts)))

    def without_holes(self) -> Shapes:
        points, rings = _picked(self.rings, np.flatnonzero(self.shells()))
        return Shapes(self.points[points], rings, np.append(0, np.cumsum(np.diff(self.parts) > 0)), self.rows)

    def boxes(self) -> tuple[np.ndarray, np.ndarray]:
        """Lower left and upper right corner of each row; a row without points has none (NaN)."""
        offsets = self.rings[self.parts[self.rows]]
        low, high = np.full((2, len(offsets) - 1, 2), np.nan)
        some = np.flatnonzero(np.diff(offsets))
        if len(some):
            low[some], high[some] = (f.reduceat(self.points, offsets[some]) for f in (np.minimum, np.maximum))
        return low, high

    def column(self, missing: np.ndarray | None = None) -> pa.Array:
        """As a ``GEOM`` column, null where ``missing``."""
        out = pa.StructArray.from_arrays([pa.array(self.points[:, 0]), pa.array(self.points[:, 1])], ["x", "y"])
        for offsets in (self.rings, self.parts):
            out = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), out)
        return pa.ListArray.from_arrays(pa.array(self.rows, pa.int32()), out, mask=None if missing is None else pa.array(missing))

    def shells(self) -> np.ndarray:
        """Which rings are the first of their part."""
        first = np.zeros(len(self.rings) - 1, dtype=bool)
        first[self.parts[:-1][np.diff(self.parts) > 0]] = True
        return first

    def ring_areas(self) -> np.ndarray:
        """Signed areas, heights and widths taken from each ring's first point."""
        size = np.diff(self.rings)
        x, y = (self.points - np.repeat(self.points[self.rings[:-1][size > 0]], size[size > 0], axis=0)).T
        cross = np.append(x[:-1] * y[1:] - x[1:] * y[:-1], 0.0)[: len(x)]
        cross[self.rings[1:][size > 0] - 1] = 0.0  # no edge leads from one ring to the next
        return _sums(cross, self.rings) / 2

    def part_areas(self) -> np.ndarray:
        """Area of each part: its shell without its holes."""
        rings = np.abs(self.ring_areas())
        return _sums(np.where(self.shells(), rings, -rings), self.parts)

    def areas(self) -> np.ndarray:
        """Area of each row: its shells without their holes."""
        rings = np.abs(self.ring_areas())
        return _sums(np.where(self.shells(), rings, -rings), self.parts[self.rows])

    def oriented(self) -> Shapes:
        """Shells counter-clockwise, holes clockwise."""
        turn = np.repeat((self.ring_areas() < 0) == self.shells(), np.diff(self.rings))
        at = np.arange(len(self.points))
        back = np.repeat(self.rings[:-1] + self.rings[1:] - 1, np.diff(self.rings)) - at
        return self._replace(points=self.points[np.where(turn, back, at)])


def grown_outlines(points: np.ndarray, rings: np.ndarray, dist: np.ndarray, quad_segs: int = 16) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The raw offset curve of each closed ring, as points and offsets, and whether the ring is convex.

    ``dist`` is the distance of each ring. Curves go round convex corners on an arc drawn as chords
    (inscribed, so never outside the true buffer) and through the vertex at concave corners.
    The curve around a convex counter-clockwise ring is its buffer.
    """
    ring = np.repeat(np.arange(len(rings) - 1), np.diff(rings))
    # an edge of no length has no direction: its end is left out, and so is the point that closes the ring
    keep = np.ones(len(points), dtype=bool)
    keep[1:] = (ring[1:] != ring[:-1]) | (points[1:] != points[:-1]).any(axis=1)
    last = rings[1:][np.diff(rings) > 0] - 1
    first = rings[:-1][np.diff(rings) > 0]
    keep[last[(points[last] == points[first]).all(axis=1) & (last > first)]] = False
    v, ring = points[keep], ring[keep]
    count = np.bincount(ring, minlength=len(rings) - 1)
    start = np.cumsum(count) - count
    at = np.arange(len(v))
    before = np.where(at == start[ring], start[ring] + count[ring] - 1, at - 1)
    after = np.where(at == start[ring] + count[ring] - 1, start[ring], at + 1)
    d1, d2, far = v - v[before], v[after] - v, dist[ring][:, None]
    with np.errstate(divide="ignore", invalid="ignore"):
        n1 = np.stack([d1[:, 1], -d1[:, 0]], axis=1) / np.hypot(*d1.T)[:, None]  # right of travel = outside
        n2 = np.stack([d2[:, 1], -d2[:, 0]], axis=1) / np.hypot(*d2.T)[:, None]
    turn = d1[:, 0] * d2[:, 1] - d1[:, 1] * d2[:, 0]
    step = math.pi / (2 * quad_segs)
    begin = np.arctan2(n1[:, 1], n1[:, 0])
    sweep = (np.arctan2(n2[:, 1], n2[:, 0]) - begin) % (2 * math.pi)
    inner = np.where(turn > 0, np.maximum(np.ceil((sweep - 1e-12) / step) - 1, 0), turn < 0).astype(int)
    size = np.where(turn == 0, 1, inner + 2)
    size[count[ring] < 2] = 0
    corner = np.repeat(at, size)
    place = np.arange(len(corner)) - np.repeat(np.cumsum(size) - size, size)
    angle = begin[corner] + place * step
    out = v[corner] + far[corner] * np.stack([np.cos(angle), np.sin(angle)], axis=1)
    for which, value in (
        (place == 0, v + far * n1),
        ((place > 0) & (place == size[corner] - 1), v + far * n2),
        ((turn[corner] < 0) & (place == 1), v),
    ):
        out[which] = value[corner[which]]

    # close each curve with its first point
    length = np.bincount(ring[corner], minlength=len(rings) - 1)
    begins = np.cumsum(length) - length
    some = length > 0
    offsets = np.append(0, np.cumsum(length + some))
    closed = np.empty((offsets[-1], 2))
    closed[np.arange(len(out)) + np.repeat(np.cumsum(some) - some, length)] = out
    closed[offsets[1:][some] - 1] = out[begins[some]]
    bent = np.bincount(ring, weights=turn < 0, minlength=len(rings) - 1) > 0
    round_once = np.abs(np.bincount(ring, weights=np.where(turn > 0, sweep, 0), minlength=len(rings) - 1) - 2 * math.pi) < 1e-6
    return closed, offsets, ~bent & round_once & (count >= 3)
