"""What the edges of two shapes say about their overlap, for a whole batch of pairs at once."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql import types as T

_BLOCK = 1 << 18  # edge pairs compared at once


def _edges(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(ax, ay, bx, by) of all edges, and how many each row has."""
    flat = column.flatten()
    count = np.nan_to_num(column.value_lengths().to_numpy(zero_copy_only=False)).astype(int)
    return np.stack([flat.field(c).to_numpy(zero_copy_only=False) for c in ("ax", "ay", "bx", "by")]), count


def side(ax, ay, bx, by, cx, cy) -> np.ndarray:
    """Twice the signed area of triangle a, b, c (> 0: counter-clockwise)."""
    return (bx - ax) * (cy - ay) - (by - ay) * (cx - ax)


def _in_box(ax, ay, bx, by, px, py) -> np.ndarray:
    return (px >= np.minimum(ax, bx)) & (px <= np.maximum(ax, bx)) & (py >= np.minimum(ay, by)) & (py <= np.maximum(ay, by))


def segments_meet(e: tuple[np.ndarray, ...], f: tuple[np.ndarray, ...]) -> np.ndarray:
    """Whether closed segments e = (ax, ay, bx, by) and f share at least one point."""
    o1, o2, o3, o4 = side(*e, *f[:2]), side(*e, *f[2:]), side(*f, *e[:2]), side(*f, *e[2:])
    crosses = (((o1 > 0) & (o2 < 0)) | ((o1 < 0) & (o2 > 0))) & (((o3 > 0) & (o4 < 0)) | ((o3 < 0) & (o4 > 0)))
    return (
        crosses | ((o1 == 0) & _in_box(*e, *f[:2])) | ((o2 == 0) & _in_box(*e, *f[2:]))
        | ((o3 == 0) & _in_box(*f, *e[:2])) | ((o4 == 0) & _in_box(*f, *e[2:])))


def _terms(e: np.ndarray, f: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """s_e s_f ∫ min(y_e, y_f) dx between ``low`` and ``high``, which both edges span."""
    width = high - low

    def height(edge: np.ndarray, x: np.ndarray) -> np.ndarray:
        ax, ay, bx, by = edge
        return ay + (x - ax) * (by - ay) / (bx - ax)

    e_low, e_high, f_low, f_high = height(e, low), height(e, high), height(f, low), height(f, high)
    left, right = e_low - f_low, e_high - f_high
    both = np.abs(left) + np.abs(right)
    apart = np.where(left * right >= 0, both, (left * left + right * right) / np.where(both > 0, both, 1)) * width / 2
    sign = np.where((e[0] < e[2]) == (f[0] < f[2]), 1.0, -1.0)
    return sign * (width * (e_low + e_high + f_low + f_high) / 4 - apart / 2)


def overlaps(a: pa.Array, b: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Per row of two edge columns: the area both shapes share, and whether their edges meet."""
    return shared(*_edges(a), *_edges(b))


def shared(ea: np.ndarray, na: np.ndarray, eb: np.ndarray, nb: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``overlaps`` of edges (ax, ay, bx, by) row after row, and how many each row has."""
    first_a, first_b = np.cumsum(na) - na, np.cumsum(nb) - nb
    total = np.append(0, np.cumsum(na * nb))
    area, meet = np.zeros(len(na)), np.zeros(len(na), dtype=bool)
    for at in range(0, int(total[-1]), _BLOCK):
        pair = np.arange(at, min(at + _BLOCK, total[-1]))
        row = np.searchsorted(total, pair, "right") - 1
        i, j = np.divmod(pair - total[row], nb[row])
        i, j = i + first_a[row], j + first_b[row]
        low = np.maximum(np.minimum(ea[0], ea[2])[i], np.minimum(eb[0], eb[2])[j])
        high = np.minimum(np.maximum(ea[0], ea[2])[i], np.maximum(eb[0], eb[2])[j])
        near = low <= high
        row, low, high = row[near], low[near], high[near]
        e, f = ea[:, i[near]], eb[:, j[near]]
        origin = ea[1][first_a[row]]  # heights are taken from near the shapes, which keeps the digits of small areas
        for edge in (e, f):
            edge[1] -= origin
            edge[3] -= origin
        wide = low < high
        area += np.bincount(row[wide], _terms(e[:, wide], f[:, wide], low[wide], high[wide]), minlength=len(na))
        level = np.flatnonzero(
            np.maximum(np.minimum(e[1], e[3]), np.minimum(f[1], f[3])) <= np.minimum(np.maximum(e[1], e[3]), np.maximum(f[1], f[3])))
        meet[row[level][segments_meet(tuple(e[:, level]), tuple(f[:, level]))]] = True
    return np.abs(area), meet


@F.arrow_udf(T.StructType([T.StructField("area", T.DoubleType()), T.StructField("meet", T.BooleanType())]))
def _overlap_udf(a: pa.Array, b: pa.Array) -> pa.Array:
    return pa.StructArray.from_arrays([pa.array(c) for c in overlaps(a, b)], ["area", "meet"])


# struct(area, meet) of two edge columns. Called non-deterministic so that filters on it do not have it computed once more.
edge_overlap = _overlap_udf.asNondeterministic()
