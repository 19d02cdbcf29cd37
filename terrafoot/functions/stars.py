"""The Delaunay cells around many points at once.

Inversion at a point turns the circles through it into lines, and the cells at the point
into the edges of a convex hull. The hulls of all points of a block are walked together,
one edge of each at a time.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

# Directions closer than this are equal: the points lie on one circle, or on one line.
ANGLE_EPS = 1e-9
_PAIRS = 1 << 18  # pairs of a block


def near(x: np.ndarray, y: np.ndarray, own: np.ndarray, reach: float) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """The points within ``reach`` of each point of ``own`` on both axes, in blocks: some of
    ``own``, and pairs of a place among these and another point, in order of the place."""
    if len(own) == 0:
        return
    wide = min(reach, max(np.ptp(x), np.ptp(y)) + 1.0)
    cx, cy = (np.floor((v - v.min()) / wide).astype(int) + 1 for v in (x, y))
    line = cy.max() + 2
    code = cx * line + cy
    order = np.argsort(code, kind="stable")
    cells = code[own][:, None] + line * np.array([-1, 0, 1])
    first, last = np.searchsorted(code[order], cells - 1), np.searchsorted(code[order], cells + 1, "right")
    total = np.append(0, np.cumsum((last - first).sum(axis=1)))
    at = 0
    while at < len(own):
        to = max(at + 1, int(np.searchsorted(total, total[at] + _PAIRS, "right")) - 1)
        begin, count = first[at:to].ravel(), (last - first)[at:to].ravel()
        row = np.repeat(np.arange(len(count)) // 3, count)
        other = order[np.arange(len(row)) + np.repeat(begin - np.cumsum(count) + count, count)]
        point = own[at:to][row]
        kept = (np.abs(x[other] - x[point]) <= reach) & (np.abs(y[other] - y[point]) <= reach) & (other != point)
        yield own[at:to], row[kept], other[kept]
        at = to


class Stars(NamedTuple):
    row: np.ndarray  # the point of each cell
    radius: np.ndarray  # of its circle
    rings: np.ndarray  # offsets in members
    members: np.ndarray  # the cell's other points counter-clockwise, as places among the pairs
    after: np.ndarray  # per point, the one that follows it on the convex hull if it is on it, else -1

    def ring(self, cell: int) -> np.ndarray:
        return self.members[self.rings[cell] : self.rings[cell + 1]]


def stars(dx: np.ndarray, dy: np.ndarray, row: np.ndarray, n: int) -> Stars:
    """The cells at each of ``n`` points. A pair is a point ``row``, ascending, and another one relative to it."""
    u = (dx + 1j * dy) / (dx * dx + dy * dy)
    size = np.abs(u)
    after = np.full(n, -1)
    pair = np.arange(len(u))
    rows, first, of = np.unique(row, return_index=True, return_inverse=True)
    start = np.empty(0, dtype=int)
    if len(rows):
        largest = np.flatnonzero(size == np.maximum.reduceat(size, first)[of])
        start = largest[np.unique(of[largest], return_index=True)[1]]
    at, heading, turned = start, u[start] * 1j, np.zeros(len(start))
    cells = [(np.empty(0, dtype=int), np.empty(0), np.empty(0, dtype=int), np.empty(0, dtype=int))]
    while len(rows):
        here = pair == at[of]
        way = u[pair] - u[at][of]
        way[here] = 1
        turn = np.angle(way / heading[of]) % (2 * np.pi)
        turn[turn > 2 * np.pi - ANGLE_EPS] = 0
        turn[here] = np.inf
        least = np.minimum.reduceat(turn, first)
        line = np.flatnonzero(turn <= (least + ANGLE_EPS)[of])
        line = line[np.lexsort((np.abs(way[line]), of[line]))]
        last = line[np.append(np.diff(of[line]) != 0, True)]
        end, heading = pair[last], way[last]
        cross = (u[at].conjugate() * u[end]).imag
        closed = cross > ANGLE_EPS * size[at] * size[end]
        after[rows[~closed]] = end[~closed]  # no circle on this side: it is outside
        of_member, member = np.append(np.arange(len(rows)), of[line]), np.append(at, pair[line])
        order = np.argsort(of_member, kind="stable")
        order = order[closed[of_member[order]]]
        cells.append((rows[closed], np.abs(heading[closed]) / (2 * cross[closed]), np.bincount(of_member[order], minlength=len(rows))[closed], member[order]))

        # a hull turns round once, also if its first point was passed over as one of a line
        at, turned = end, turned + least
        on = (at != start) & (turned < 2 * math.pi + 1e-6)
        pair, of = pair[on[of]], (np.cumsum(on) - 1)[of[on[of]]]
        rows, start, at, heading, turned = rows[on], start[on], at[on], heading[on], turned[on]
        first = np.flatnonzero(np.append(True, np.diff(of) != 0)) if len(of) else of
    of_cell, radius, count, members = (np.concatenate(part) for part in zip(*cells, strict=True))
    return Stars(of_cell, radius, np.append(0, np.cumsum(count)), members, after)
