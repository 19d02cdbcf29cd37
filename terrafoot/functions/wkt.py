"""WKT in and out as Spark column expressions (no Python worker).

Geometry inside a DataFrame is a plain column of type ``GEOM`` below:
parts -> rings -> closed vertex list of (x, y) = (lon, lat) structs. Ring 0
of a part is its shell, further rings are holes. Parsing accepts POLYGON and
MULTIPOLYGON in any keyword case, with any blanks around brackets and commas,
and numbers written as decimal text. Everything else gives NULL and a reason.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from terrafoot.functions.expr import let

GEOM = "array<array<array<struct<x:double,y:double>>>>"
RING = "array<struct<x:double,y:double>>"

# Grammar of accepted text, written with possessive quantifiers so that the
# Java regex engine never backtracks on long or truncated strings.
NUMBER = r"[-+]?+(?:\d++(?:\.\d*+)?+|\.\d++)(?:[eE][-+]?+\d++)?+"
_PT = rf"{NUMBER}\s++{NUMBER}"
_RING = rf"\(\s*+{_PT}(?:\s*+,\s*+{_PT})*+\s*+\)"
_POLY = rf"\(\s*+{_RING}(?:\s*+,\s*+{_RING})*+\s*+\)"
POLYGON_RE = rf"(?i)^POLYGON\s*+{_POLY}$"
MULTIPOLYGON_RE = rf"(?i)^MULTIPOLYGON\s*+\(\s*+{_POLY}(?:\s*+,\s*+{_POLY})*+\s*+\)$"
LINES_RE = rf"(?i)^(?:LINESTRING\s*+{_RING}|MULTILINESTRING\s*+{_POLY})$"
EMPTY_RE = r"(?i)^(?:MULTI)?POLYGON\s*+(?:EMPTY|\(\s*+EMPTY\s*+\))$"

# Order in which validity reasons are tested; the first that applies is kept.
REASONS = ["null", "blank", "empty", "unparsable", "unclosed", "too_few_points", "self_crossing"]


def trimmed(c: Column) -> Column:
    """Text with leading and trailing white space (blanks, tabs) removed."""
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def _compact(t: Column) -> Column:
    no_pad = F.regexp_replace(t, r"\s*([(),])\s*", "$1")
    return F.upper(F.regexp_replace(no_pad, r"\s+", " "))


def _point(s: Column) -> Column:
    xy = F.split(s, " ")
    return F.struct(xy.getItem(0).try_cast("double").alias("x"), xy.getItem(1).try_cast("double").alias("y"))


def parse_parts(t: Column) -> Column:
    """Parse trimmed WKT text into ``GEOM``; call only on syntactically valid text."""
    c = _compact(t)
    core = F.regexp_extract(c, r"^(?:MULTI)?POLYGON\(\(\(?(.*?)\)?\)\)$", 1)

    def ring(s: Column) -> Column:
        return F.transform(F.split(s, ","), _point)

    def part(s: Column) -> Column:
        return F.transform(F.split(s, r"\),\("), ring)

    return F.transform(F.split(core, r"\)\),\(\("), part)


def parse_lines(text: Column) -> Column:
    """LINESTRING / MULTILINESTRING text -> array of polylines of (x, y);
    NULL when the text is not such WKT."""
    t = trimmed(text)
    core = F.regexp_extract(_compact(t), r"^(?:MULTI)?LINESTRING\(\(?(.*?)\)?\)$", 1)
    lines = F.transform(F.split(core, r"\),\("), lambda part: F.transform(F.split(part, ","), _point))
    return F.when(t.rlike(LINES_RE), lines)


def syntax_ok(t: Column) -> Column:
    return t.rlike(POLYGON_RE) | t.rlike(MULTIPOLYGON_RE)


# --- ring predicates --------------------------------------------------------

def ring_edges(r: Column) -> Column:
    """Edges of a closed ring, recentred on its first vertex for precision."""
    x0 = r.getItem(0).getField("x")
    y0 = r.getItem(0).getField("y")
    return F.transform(
        F.sequence(F.lit(0), F.size(r) - 2),
        lambda i: F.struct(
            (r[i].getField("x") - x0).alias("ax"),
            (r[i].getField("y") - y0).alias("ay"),
            (r[i + 1].getField("x") - x0).alias("bx"),
            (r[i + 1].getField("y") - y0).alias("by"),
        ),
    )


def orient(ax, ay, bx, by, cx, cy) -> Column:
    """Twice the signed area of triangle a, b, c (> 0: counter-clockwise)."""
    return (bx - ax) * (cy - ay) - (by - ay) * (cx - ax)


def _on_box(ax, ay, bx, by, px, py) -> Column:
    return (
        (px >= F.least(ax, bx)) & (px <= F.greatest(ax, bx))
        & (py >= F.least(ay, by)) & (py <= F.greatest(ay, by))
    )


def segments_meet(e: Column, f: Column) -> Column:
    """Closed segments e = (a, b) and f = (c, d) share at least one point.

    The four orientations are bound once (``let``) so the test stays a small
    expression tree when evaluated inside higher-order functions.
    """
    ax, ay, bx, by = (e.getField(k) for k in ("ax", "ay", "bx", "by"))
    cx, cy, dx, dy = (f.getField(k) for k in ("ax", "ay", "bx", "by"))
    o = F.struct(
        orient(ax, ay, bx, by, cx, cy).alias("o1"), orient(ax, ay, bx, by, dx, dy).alias("o2"),
        orient(cx, cy, dx, dy, ax, ay).alias("o3"), orient(cx, cy, dx, dy, bx, by).alias("o4"),
    )

    def test(v: Column) -> Column:
        o1, o2, o3, o4 = (v.getField(k) for k in ("o1", "o2", "o3", "o4"))
        proper = (((o1 > 0) & (o2 < 0)) | ((o1 < 0) & (o2 > 0))) & (((o3 > 0) & (o4 < 0)) | ((o3 < 0) & (o4 > 0)))
        touch = (
            ((o1 == 0) & _on_box(ax, ay, bx, by, cx, cy))
            | ((o2 == 0) & _on_box(ax, ay, bx, by, dx, dy))
            | ((o3 == 0) & _on_box(cx, cy, dx, dy, ax, ay))
            | ((o4 == 0) & _on_box(cx, cy, dx, dy, bx, by))
        )
        return proper | touch

    return let(o, test)


def _folds_back(e: Column, f: Column) -> Column:
    """Consecutive edges e = (a, b), f = (b, c) overlap beyond b (a spike)."""
    ax, ay, bx, by = (e.getField(k) for k in ("ax", "ay", "bx", "by"))
    cx, cy = f.getField("bx"), f.getField("by")
    return (orient(ax, ay, bx, by, cx, cy) == 0) & ((ax - bx) * (cx - bx) + (ay - by) * (cy - by) > 0)


def _boxes_meet(e: Column, f: Column) -> Column:
    return (
        (F.least(e.getField("ax"), e.getField("bx")) <= F.greatest(f.getField("ax"), f.getField("bx")))
        & (F.least(f.getField("ax"), f.getField("bx")) <= F.greatest(e.getField("ax"), e.getField("bx")))
        & (F.least(e.getField("ay"), e.getField("by")) <= F.greatest(f.getField("ay"), f.getField("by")))
        & (F.least(f.getField("ay"), f.getField("by")) <= F.greatest(e.getField("ay"), e.getField("by")))
    )


def ring_self_crossing(r: Column, spikes: bool = True) -> Column:
    """Two edges of the closed ring cross or touch, other than neighbours at
    their shared vertex. The ring must be closed with at least four points.
    With ``spikes`` neighbours that run back over each other count too.
    A bounding-box test runs first so most pairs cost a few comparisons."""

    def with_edges(e: Column) -> Column:
        m = F.size(e)
        idx = F.sequence(F.lit(0), m - 1)

        def pair(i, j):
            a, b = e[i], e[j]
            spike_ab = _folds_back(a, b) if spikes else F.lit(False)
            spike_ba = _folds_back(b, a) if spikes else F.lit(False)
            return (
                (j > i)
                & _boxes_meet(a, b)
                & F.when(j == i + 1, spike_ab)
                .when((i == 0) & (j == m - 1), spike_ba)
                .otherwise(segments_meet(a, b))
            )

        return F.exists(idx, lambda i: F.exists(idx, lambda j: pair(i, j)))

    return let(ring_edges(r), with_edges)


def ring_closed(r: Column) -> Column:
    first, last = r.getItem(0), r.getItem(F.size(r) - 1)
    return (first.getField("x") == last.getField("x")) & (first.getField("y") == last.getField("y"))


def parse_columns(raw: Column) -> tuple[Column, Column]:
    """(trimmed text, parts): parts is NULL unless the text parses."""
    t = trimmed(raw)
    return t, F.when(syntax_ok(t), parse_parts(t))


def reason_of(raw: Column, t: Column, parts: Column) -> Column:
    """NULL for a valid polygon, else the first failing test of ``REASONS``.
    ``t`` and ``parts`` must be plain column references (see ``parse_columns``)."""
    return (
        F.when(raw.isNull(), F.lit("null"))
        .when(t == "", F.lit("blank"))
        .when(t.rlike(EMPTY_RE), F.lit("empty"))
        .when(parts.isNull(), F.lit("unparsable"))
        .otherwise(
            let(
                F.flatten(parts),
                lambda rings: F.when(F.exists(rings, lambda r: ~ring_closed(r)), F.lit("unclosed"))
                .when(F.exists(rings, lambda r: F.size(r) < 4), F.lit("too_few_points"))
                .when(F.exists(rings, lambda r: ring_self_crossing(r)), F.lit("self_crossing")),
            )
        )
    )


# --- output -----------------------------------------------------------------

def _num(c: Column) -> Column:
    # Java's shortest repr: parsing the text gives back the same double.
    return c.cast("string")


def ring_text(r: Column) -> Column:
    pts = F.transform(r, lambda q: F.concat(_num(q.getField("x")), F.lit(" "), _num(q.getField("y"))))
    return F.concat(F.lit("("), F.array_join(pts, ", "), F.lit(")"))


def polygon_text(p: Column) -> Column:
    return F.concat(F.lit("("), F.array_join(F.transform(p, ring_text), ", "), F.lit(")"))


def to_wkt(parts: Column) -> Column:
    """``GEOM`` as WKT: POLYGON for one part, MULTIPOLYGON otherwise."""
    return (
        F.when(parts.isNull(), F.lit(None).cast("string"))
        .when(F.size(parts) == 1, F.concat(F.lit("POLYGON "), polygon_text(parts.getItem(0))))
        .otherwise(F.concat(F.lit("MULTIPOLYGON ("), F.array_join(F.transform(parts, polygon_text), ", "), F.lit(")")))
    )
