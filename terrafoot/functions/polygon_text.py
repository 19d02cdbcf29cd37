"""Polygon WKT checked and parsed a whole batch at a time.

Gives the same shapes and reasons as ``wkt.parse_columns`` and ``wkt.reason_of``,
for tables where every row has a polygon to read: all numbers of an Arrow batch
are read at once, and all edge pairs of its rings are compared as arrays.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import functions as F
from pyspark.sql import types as T

from terrafoot.functions import wkt
from terrafoot.functions.edge_pairs import segments_meet, side
from terrafoot.functions.rect import POINT
from terrafoot.functions.shapes import Shapes

# Java's white space, and the grammar of ``wkt`` for an engine that never backtracks
_SPACE = r"[ \t\n\x0B\f\r]"


def _linear(pattern: str) -> str:
    return pattern.replace("++", "+").replace("*+", "*").replace("?+", "?").replace(r"\s", _SPACE)


_SYNTAX = f"(?:{_linear(wkt.POLYGON_RE)})|(?:{_linear(wkt.MULTIPOLYGON_RE)})"
_EMPTY = _linear(wkt.EMPTY_RE)
_PAIRS = 1 << 18  # edge pairs compared at once

_NUMBER_BYTES = np.zeros(256, dtype=bool)
_NUMBER_BYTES[list(b"0123456789+-.eE")] = True


def _read(texts: pa.Array) -> Shapes:
    """The shapes of texts without nulls that all parse."""
    if len(texts) == 0:
        return Shapes(np.empty((0, 2)), *[np.zeros(1, dtype=int)] * 3)
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int32)[: len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2], dtype=np.uint8)[: offsets[-1]]
    digit = _NUMBER_BYTES[data]
    points = np.fromstring(np.where(digit, data, np.uint8(32)).tobytes(), dtype=float, sep=" ").reshape(-1, 2)
    begins = digit & ~np.append(False, digit[:-1])
    close = data == ord(")")
    at = np.flatnonzero(begins | close | (data == ord("(")))
    number, closing = begins[at], close[at]
    # one bracket closes the ring, the next its part
    ring_end = closing & np.append(False, number[:-1])
    part_end = closing & np.append(False, ring_end[:-1])
    rings = np.append(0, np.cumsum(number)[ring_end] // 2)
    parts = np.append(0, np.cumsum(ring_end)[part_end])
    return Shapes(points, rings, parts, np.searchsorted(at[part_end], offsets))


def _placed(shapes: Shapes, ok: np.ndarray) -> Shapes:
    """The shapes as the rows where ``ok``; other rows have no parts."""
    count = np.zeros(len(ok), dtype=int)
    count[ok] = np.diff(shapes.rows)
    return shapes._replace(rows=np.append(0, np.cumsum(count)))


def _edge_pairs(rings: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(ring, i, j) of all edges i < j of the same ring, in blocks; edges are named by their first point."""
    count = np.maximum(np.diff(rings) - 1, 0)
    ring = np.repeat(np.arange(len(count)), count)
    edge = np.arange(len(ring)) - np.repeat(np.cumsum(count) - count, count) + rings[ring]
    later = rings[ring + 1] - 2 - edge
    total = np.append(0, np.cumsum(later))
    at = 0
    while at < len(edge):
        to = max(at + 1, int(np.searchsorted(total, total[at] + _PAIRS, "right")) - 1)
        first = np.repeat(np.arange(at, to), later[at:to])
        step = 1 + np.arange(len(first)) - np.repeat(total[at:to] - total[at], later[at:to])
        yield ring[first], edge[first], edge[first] + step
        at = to


def self_crossing(points: np.ndarray, rings: np.ndarray) -> np.ndarray:
    """Per closed ring: two edges cross or touch, other than neighbours at their
    common point, or neighbours run back over each other."""
    local = points - np.repeat(points[rings[:-1]], np.diff(rings), axis=0)  # keeps the digits of small shapes
    x, y = local.T
    found = np.zeros(len(rings) - 1, dtype=bool)
    for ring, i, j in _edge_pairs(rings):
        meet = (
            (np.minimum(x[i], x[i + 1]) <= np.maximum(x[j], x[j + 1])) & (np.minimum(x[j], x[j + 1]) <= np.maximum(x[i], x[i + 1]))
            & (np.minimum(y[i], y[i + 1]) <= np.maximum(y[j], y[j + 1])) & (np.minimum(y[j], y[j + 1]) <= np.maximum(y[i], y[i + 1])))
        ring, i, j = ring[meet], i[meet], j[meet]
        following = j == i + 1
        around = ~following & (i == rings[ring]) & (j == rings[ring + 1] - 2)
        beside = following | around
        # of neighbours a-b and b-c, in the order they are passed
        a, c = np.where(following, i, j)[beside], np.where(following, j, i)[beside]
        ax, ay, bx, by, cx, cy = x[a], y[a], x[a + 1], y[a + 1], x[c + 1], y[c + 1]
        back = (side(ax, ay, bx, by, cx, cy) == 0) & ((ax - bx) * (cx - bx) + (ay - by) * (cy - by) > 0)
        found[ring[beside][back]] = True
        ring, i, j = ring[~beside], i[~beside], j[~beside]
        e, f = (x[i], y[i], x[i + 1], y[i + 1]), (x[j], y[j], x[j + 1], y[j + 1])
        found[ring[segments_meet(e, f)]] = True
    return found


def checked(texts: pa.Array) -> pa.Array:
    """struct(parts, reason) of each text; ``parts`` is null unless the text parses."""
    texts = pc.utf8_trim(texts.cast(pa.string()), " \t\n\x0b\f\r")
    parses = pc.fill_null(pc.match_substring_regex(texts, _SYNTAX), False)
    reason = np.full(len(texts), "unparsable", dtype=object)
    reason[pc.fill_null(pc.match_substring_regex(texts, _EMPTY), False).to_numpy(zero_copy_only=False)] = "empty"
    reason[pc.fill_null(pc.equal(texts, ""), False).to_numpy(zero_copy_only=False)] = "blank"
    reason[texts.is_null().to_numpy(zero_copy_only=False)] = "null"
    ok = parses.to_numpy(zero_copy_only=False)
    shapes = _read(texts.filter(parses))
    points, rings = shapes.points, shapes.rings
    if ok.any():
        of_text = np.repeat(np.flatnonzero(ok), np.diff(shapes.parts[shapes.rows]))
        open_ring = (points[rings[:-1]] != points[rings[1:] - 1]).any(axis=1)
        reason[ok] = None
        for fails, why in ((self_crossing(points, rings), "self_crossing"), (np.diff(rings) < 4, "too_few_points"), (open_ring, "unclosed")):
            reason[of_text[fails]] = why  # the last to be set is the first to be tested
    return pa.StructArray.from_arrays([_placed(shapes, ok).column(~ok), pa.array(reason, pa.string())], ["parts", "reason"])


GEOM = T.ArrayType(T.ArrayType(T.ArrayType(POINT)))
CHECKED = T.StructType([
    T.StructField("parts", GEOM), T.StructField("reason", T.StringType()),
])


@F.arrow_udf(CHECKED)
def _checked_udf(texts: pa.Array) -> pa.Array:
    return checked(texts)


# Called non-deterministic so that a filter on the reason does not have every text parsed once more.
checked_polygon = _checked_udf.asNondeterministic()


MEASURED = T.StructType([T.StructField("n_parts", T.IntegerType()), T.StructField("area", T.DoubleType())])


@F.arrow_udf(MEASURED)
def measured(parts: pa.Array) -> pa.Array:
    """struct(n_parts, area) of a ``GEOM`` column."""
    shapes = Shapes.of(parts)
    return pa.StructArray.from_arrays([pa.array(np.diff(shapes.rows), pa.int32()), pa.array(shapes.areas())], MEASURED.names)


def written(shapes: Shapes) -> list[str | None]:
    """Each row as text: POLYGON for one part, MULTIPOLYGON for several, None for none."""
    numbers = list(map(repr, shapes.points.ravel().tolist()))
    points = list(map(" ".join, zip(numbers[::2], numbers[1::2])))

    def groups(texts: list[str], offsets: np.ndarray) -> list[str]:
        at = offsets.tolist()
        return ["(" + ", ".join(texts[a:b]) + ")" for a, b in zip(at, at[1:])]

    parts = groups(groups(points, shapes.rings), shapes.parts)
    at = shapes.rows.tolist()
    return [None if a == b else "POLYGON " + parts[a] if b == a + 1 else "MULTIPOLYGON (" + ", ".join(parts[a:b]) + ")" for a, b in zip(at, at[1:])]


@F.arrow_udf(T.StringType())
def polygon_text(parts: pa.Array) -> pa.Array:
    """WKT of a ``GEOM`` column."""
    return pa.array(written(Shapes.of(parts)), pa.string())
