"""Distributed spatial primitives: candidate pairs and overlap areas.

* ``grid_pairs``: theta spatial join as one equi-join on grid cells. Each side
  explodes its bounding box into the cells it covers, of a size that suits the
  larger of the two boxes; a pair is kept only in the one cell that holds the
  lower-left corner of the two boxes' common box, so no pair is produced twice
  and no ``distinct`` is needed.
* ``overlap_measures``: exact area of A ∩ B for many pairs at once, with no
  polygon clipping. With every ring oriented interior-left, the indicator of
  a polygon along a vertical line is a signed sum of steps at its edges, so
  area(A ∩ B) = |Σ_a Σ_b s_a s_b ∫ min(y_a(x), y_b(x)) dx| over edge pairs
  whose x-ranges overlap (s = -1 for edges drawn left to right). The same
  edge pairs also tell whether the two boundaries touch or cross. Each task
  takes the edge pairs of many shape pairs at once, as arrays.

Shapes are turned into edges once and stored (``outlined``); pairs only refer
to them, so a building near many PoIs is not written once per pair.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from terrafoot.functions import measures as M
from terrafoot.functions.edge_pairs import edge_overlap
from terrafoot.session import cut_lineage, spread

# Grid cell of the spatial joins, in degrees (about 200 m: a few PoIs wide).
CELL_DEG = 0.002

# A box that covers more cells than this in one direction uses cells this many times wider.
GROWTH = 8

# Relative tolerance below which an intersection area counts as zero.
AREA_EPS = 1e-9


def bbox_columns(prefix: str, geom: Column) -> list[Column]:
    pts = F.flatten(F.flatten(geom))
    xs = F.transform(pts, lambda q: q.getField("x"))
    ys = F.transform(pts, lambda q: q.getField("y"))
    return [
        F.array_min(xs).alias(f"{prefix}minx"), F.array_min(ys).alias(f"{prefix}miny"),
        F.array_max(xs).alias(f"{prefix}maxx"), F.array_max(ys).alias(f"{prefix}maxy"),
    ]


def _level(prefix: str, cell: float) -> Column:
    """How often the cell has to grow before the box spans at most ``GROWTH`` of them."""
    span = F.greatest(F.col(f"{prefix}maxx") - F.col(f"{prefix}minx"), F.col(f"{prefix}maxy") - F.col(f"{prefix}miny"))
    return F.greatest(F.lit(0), F.ceil(F.log(F.greatest(span / cell, F.lit(1.0))) / math.log(GROWTH)) - 1).cast("int")


def _cells(df: DataFrame, prefix: str, cell: float, others: list[int]) -> DataFrame:
    """One row per cell covered: cells of the box's own level, and of each larger
    level that boxes of the other side have."""
    level, own = F.col("_level"), f"{prefix}level"
    size = F.lit(cell) * F.pow(F.lit(float(GROWTH)), level)
    larger = F.filter(F.array(*[F.lit(k) for k in others]).cast("array<int>"), lambda k: k > F.col(own))
    out = df.withColumn(own, _level(prefix, cell)).withColumn("_level", F.explode(F.concat(F.array(own), larger)))
    for axis in "xy":
        first, last = (F.floor(F.col(f"{prefix}{end}{axis}") / size) for end in ("min", "max"))
        out = out.withColumn(f"_c{axis}", F.explode(F.sequence(first, last)))
    return out


def grid_pairs(left: DataFrame, right: DataFrame, cell: float = CELL_DEG, margin: float = 0.0) -> DataFrame:
    """Pairs of rows whose bounding boxes meet (closed boxes).

    ``left`` carries ``l_minx, l_miny, l_maxx, l_maxy``; ``right`` carries
    ``r_...`` likewise. ``margin`` grows the left boxes first (a search
    distance in the boxes' unit). Column names of the two sides must differ.
    Both sides are read twice, so they should be stored.

    Two boxes meet in cells of the larger one's level. A box of any size covers at
    most ``GROWTH + 1`` cells in each direction, so one wrong coordinate costs a few
    rows, not millions. Lines should still come as single segments: the box of a
    whole road meets far more than the road does.
    """
    if margin:
        left = left.withColumns({
            "l_minx": F.col("l_minx") - margin, "l_miny": F.col("l_miny") - margin,
            "l_maxx": F.col("l_maxx") + margin, "l_maxy": F.col("l_maxy") + margin,
        })
    # a handful of small numbers: each level is eight times as wide as the one before
    used = left.select(F.lit("l").alias("side"), _level("l_", cell).alias("level")).union(right.select(F.lit("r"), _level("r_", cell)))
    levels = sorted((r.side, r.level) for r in used.distinct().collect() if r.level is not None)
    lc = _cells(left, "l_", cell, [k for side, k in levels if side == "r"])
    rc = _cells(right, "r_", cell, [k for side, k in levels if side == "l"])
    rc = rc.withColumnsRenamed({"_level": "_rlevel", "_cx": "_rcx", "_cy": "_rcy"})
    meet = (
        (F.col("l_minx") <= F.col("r_maxx")) & (F.col("r_minx") <= F.col("l_maxx"))
        & (F.col("l_miny") <= F.col("r_maxy")) & (F.col("r_miny") <= F.col("l_maxy"))
    )
    size = F.lit(cell) * F.pow(F.lit(float(GROWTH)), F.col("_level"))
    home = (
        (F.floor(F.greatest("l_minx", "r_minx") / size) == F.col("_cx"))
        & (F.floor(F.greatest("l_miny", "r_miny") / size) == F.col("_cy"))
        & (F.greatest("l_level", "r_level") == F.col("_level"))
    )
    joined = lc.join(rc, (F.col("_level") == F.col("_rlevel")) & (F.col("_cx") == F.col("_rcx")) & (F.col("_cy") == F.col("_rcy")))
    return joined.where(meet & home).drop("_level", "_cx", "_cy", "_rlevel", "_rcx", "_rcy", "l_level", "r_level")


def edge_list(rings: Column) -> Column:
    """All consecutive-vertex edges of an array of vertex lists, as
    array<struct<ax, ay, bx, by>>; lists of fewer than two vertices have none."""

    def edges(r: Column) -> Column:
        n = F.greatest(F.size(r) - 1, F.lit(0))
        return F.zip_with(F.slice(r, 1, n), F.slice(r, 2, n), lambda a, b: F.struct(
            a.getField("x").alias("ax"), a.getField("y").alias("ay"), b.getField("x").alias("bx"), b.getField("y").alias("by")))

    return F.flatten(F.transform(rings, edges))


def outlined(df: DataFrame, name: str, geom: str, *columns: str | Column) -> DataFrame:
    """``columns`` and what joins need of the oriented ``GEOM`` column ``geom``:
    its edges and area as ``{name}_edges`` and ``{name}_area``, and its box
    as ``{name}_minx`` ... Stored, so that every join reads them ready-made."""
    g = F.col(geom)
    return cut_lineage(df.select(
        *columns, edge_list(F.flatten(g)).alias(f"{name}_edges"), M.geom_area(g).alias(f"{name}_area"), *bbox_columns(f"{name}_", g)))


def edge_overlaps(pairs: DataFrame, keys: list[str], a: str = "l", b: str = "r") -> DataFrame:
    """Per pair of outlined shapes ``a`` and ``b``: area_a, area_b, inter_area
    (clamped to 0 below a relative tolerance) and ``boundaries_meet`` (some edge
    of A touches some edge of B).

    ``keys`` must identify a pair; further columns named there are carried
    along. Work grows with Σ |edges A| · |edges B| over pairs.
    """
    kept = [*keys, F.col(f"{a}_area").alias("area_a"), F.col(f"{b}_area").alias("area_b")]
    # few bytes but much work: adaptive execution would pack the pairs into one or two tasks
    pairs = spread(pairs.select(*kept, f"{a}_edges", f"{b}_edges"), *keys)
    summed = pairs.withColumn("_both", edge_overlap(f"{a}_edges", f"{b}_edges")).select(
        *keys, "area_a", "area_b", F.col("_both.area").alias("_raw"), F.col("_both.meet").alias("boundaries_meet"))
    raw = F.col("_raw")
    small = F.least("area_a", "area_b")
    inter = F.when(raw <= F.lit(AREA_EPS) * small, F.lit(0.0)).otherwise(F.least(raw, small))
    return summed.select(*keys, "area_a", "area_b", inter.alias("inter_area"), "boundaries_meet")


def overlap_measures(pairs: DataFrame, keys: list[str], geom_a: str, geom_b: str) -> DataFrame:
    """``edge_overlaps`` for rows that hold both shapes, as oriented ``GEOM``
    columns (shells counter-clockwise, holes clockwise)."""
    staged = cut_lineage(pairs.select(*keys, *[
        c for name, g in (("l", F.col(geom_a)), ("r", F.col(geom_b)))
        for c in (edge_list(F.flatten(g)).alias(f"{name}_edges"), M.geom_area(g).alias(f"{name}_area"))
    ]))
    return edge_overlaps(staged, keys)
