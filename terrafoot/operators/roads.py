"""Roads around a PoI and what the road rules would do with them.

* ``join_roads``: roads whose line meets the PoI (grid join + exact test).
* ``closed_road_relations``: containment and overlap shares of each PoI with
  each closed road ring near it (a ring around the PoI counts).
* ``closed_road_decisions``: the first matching closed-road rule per pair.
* ``open_road_decisions``: which open segments are long or public enough to
  cut a PoI.

Every decision is taken against the PoI as given; the folds in ``folds``
replay them road by road against the changing polygon.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from terrafoot.functions import measures as M
from terrafoot.functions import wkt
from terrafoot.operators import spatial as S
from terrafoot.session import cut_lineage, spread
from terrafoot.sources import osm as O

CONTAIN_EPS = 1e-6


@dataclass
class RoadMap:
    """What the road stages look up, prepared once and stored.

    ``lines``: every straight piece of every road line (r_osm_id, piece, its
    box). ``segments``: closed loops and open pieces of the road ways.
    ``closed``: the closed loops without self-crossing as outlined polygons,
    with their tags.
    """

    lines: DataFrame
    segments: DataFrame
    closed: DataFrame


def road_map(osm: O.OsmTables) -> RoadMap:
    segments = cut_lineage(O.road_segments(osm))
    # ring tests run once over spread partitions and are stored before the filter
    rings = cut_lineage(O.closed_road_polygons(spread(segments, "osm_id"))).where(~F.col("self_crossing"))
    closed = S.outlined(
        rings.withColumn("road_geom", M.oriented(F.array(F.array("ring")))), "r", "road_geom", "osm_id", "seg_no", "highway", "access", "ring")
    return RoadMap(line_pieces(osm), segments, closed)


def _whole(line: Column) -> Column:
    """A line of one vertex as a piece of no length, so that it still has a place."""
    return F.when(F.size(line) == 1, F.array(line[0], line[0])).otherwise(line)


def line_pieces(osm: O.OsmTables) -> DataFrame:
    """Straight pieces of road lines (osm_id >= 0) whose WKT parses."""
    rows = spread(O.road_lines(osm), "osm_id").select("osm_id", wkt.parse_lines(F.col("way")).alias("lines"))
    pieces = rows.select(F.col("osm_id").alias("r_osm_id"), F.explode(S.edge_list(F.transform("lines", _whole))).alias("piece"))
    return cut_lineage(pieces.select(
        "r_osm_id", F.monotonically_increasing_id().alias("piece_no"), "piece",
        F.least("piece.ax", "piece.bx").alias("r_minx"), F.least("piece.ay", "piece.by").alias("r_miny"),
        F.greatest("piece.ax", "piece.bx").alias("r_maxx"), F.greatest("piece.ay", "piece.by").alias("r_maxy"),
    ))


def point_in(px: Column, py: Column, edges: Column) -> Column:
    """Even-odd test of (px, py) against polygon edges (array of ax, ay, bx, by)."""
    crossed = F.filter(
        edges,
        lambda e: ((e.getField("ay") > py) != (e.getField("by") > py))
        & (px < e.getField("ax") + (py - e.getField("ay")) * (e.getField("bx") - e.getField("ax")) / (e.getField("by") - e.getField("ay"))),
    )
    return F.size(crossed) % 2 == 1


def join_roads(pois: DataFrame, roads: RoadMap) -> DataFrame:
    """(poi_id, osm_id, n_open, n_closed) of roads whose line meets the PoI: a
    straight piece of it touches an edge of the PoI or begins inside."""
    piece = F.col("piece")
    touches = F.exists("l_edges", lambda e: wkt._boxes_meet(e, piece) & wkt.segments_meet(e, piece))
    pairs = S.grid_pairs(S.outlined(pois, "l", "geom", "poi_id"), roads.lines)
    hits = pairs.where(touches | point_in(piece["ax"], piece["ay"], F.col("l_edges")))
    counts = roads.segments.groupBy("osm_id").agg(
        F.count_if(~F.col("is_closed")).cast("int").alias("n_open"),
        F.count_if("is_closed").cast("int").alias("n_closed"),
    )
    found = hits.select("poi_id", F.col("r_osm_id").alias("osm_id")).distinct()
    return found.join(counts, "osm_id", "left").select(
        "poi_id", "osm_id", F.coalesce("n_open", F.lit(0)).alias("n_open"), F.coalesce("n_closed", F.lit(0)).alias("n_closed"),
    )


def closed_road_relations(pois: DataFrame, roads: RoadMap) -> DataFrame:
    """Per PoI × closed road ring sharing a point: containment and shares.

    Columns: poi_id, osm_id, seg_no, road_contains, poi_contains,
    overlap_road, overlap_poi, touching_only, plus area_poi, area_road,
    inter_area, highway, access.
    """
    keys = ["poi_id", "osm_id", "seg_no"]
    pairs = S.grid_pairs(S.outlined(pois, "l", "geom", "poi_id"), roads.closed)
    m = S.edge_overlaps(pairs, [*keys, "highway", "access"])
    m = m.where((F.col("inter_area") > 0) | F.col("boundaries_meet"))
    a_p, a_r, inter = F.col("area_a"), F.col("area_b"), F.col("inter_area")
    return m.select(
        *keys,
        ((a_p > 0) & (F.abs(inter - a_p) <= CONTAIN_EPS * a_p)).alias("road_contains"),
        ((a_r > 0) & (F.abs(inter - a_r) <= CONTAIN_EPS * a_r)).alias("poi_contains"),
        F.when(a_r > 0, inter / a_r).alias("overlap_road"),
        F.when(a_p > 0, inter / a_p).alias("overlap_poi"),
        (F.col("boundaries_meet") & (inter == 0)).alias("touching_only"),
        a_p.alias("area_poi"), a_r.alias("area_road"), inter.alias("inter_area"), "highway", "access",
    )


CHANGING = ["expand", "expand_small", "merge", "clip_in", "clip_out"]


def decision(road_contains: Column, poi_contains: Column, closed_private: Column, closed_public: Column,
             area_road: Column, area_poi: Column, overlap_road: Column, overlap_poi: Column) -> Column:
    """The first closed-road rule that matches one road against one polygon."""
    return (
        F.when(road_contains & closed_private, F.lit("expand"))
        .when(road_contains & ~closed_public & (area_road < 1.5 * area_poi), F.lit("expand_small"))
        .when(road_contains, F.lit("contains_none"))
        .when(poi_contains, F.lit("inside"))
        .when(closed_private & F.coalesce(overlap_road > 0.2, F.lit(False)), F.lit("merge"))
        .when(closed_public & F.coalesce(overlap_poi > 0.5, F.lit(False)), F.lit("clip_in"))
        .when(closed_public, F.lit("clip_out"))
        .otherwise(F.lit("none"))
    )


def closed_road_decisions(relations: DataFrame) -> DataFrame:
    """poi_id, osm_id, seg_no, decision, changes."""
    classes = O.tag_classes(F.col("highway"), F.col("access"))
    r = relations.select("*", *classes)
    d = decision(
        F.col("road_contains"), F.col("poi_contains"), F.col("closed_private"), F.col("closed_public"),
        F.col("area_road"), F.col("area_poi"), F.col("overlap_road"), F.col("overlap_poi"),
    )
    return r.select("poi_id", "osm_id", "seg_no", d.alias("decision")).withColumn("changes", F.col("decision").isin(CHANGING))


def with_diameter(pois: DataFrame) -> DataFrame:
    """Single-part PoIs with ``diameter_raw`` over their outer ring."""
    return pois.where(F.col("n_parts") == 1).withColumn("diameter_raw", M.diameter(F.col("parts")[0][0]))


def open_road_decisions(pois: DataFrame, roads: DataFrame, segments: DataFrame) -> DataFrame:
    """Per single-part PoI × open segment of its roads: the cut tests.

    Columns: poi_id, osm_id, seg_no, not_private, long_enough, public, cuts,
    plus verts (the segment polyline) for the cutting step.
    """
    p = with_diameter(pois).select("poi_id", "diameter_raw")
    opens = segments.where(~F.col("is_closed")).select("osm_id", "seg_no", "highway", "diameter", "verts")
    pairs = roads.select("poi_id", "osm_id").join(p, "poi_id").join(opens, "osm_id")
    not_private = ~F.coalesce(F.col("highway").isin(O.PRIVATE_HIGHWAYS), F.lit(False))
    long_enough = F.col("diameter") > 2 * F.col("diameter_raw")
    public = F.coalesce(F.col("highway").isin(O.PUBLIC_HIGHWAYS), F.lit(False))
    return pairs.select(
        "poi_id", "osm_id", "seg_no",
        not_private.alias("not_private"), long_enough.alias("long_enough"), public.alias("public"),
        (not_private & (long_enough | public)).alias("cuts"),
        "verts",
    )


def road_candidates_per_poi(pois: DataFrame, roads: DataFrame, opens: DataFrame, relations: DataFrame, decisions: DataFrame) -> DataFrame:
    """Per PoI: n_roads, n_open, n_cutters, n_closed, n_changing (zeros when none)."""
    parts = [
        roads.groupBy("poi_id").agg(F.count(F.lit(1)).cast("int").alias("n_roads")),
        opens.groupBy("poi_id").agg(F.count(F.lit(1)).cast("int").alias("n_open"), F.count_if("cuts").cast("int").alias("n_cutters")),
        relations.groupBy("poi_id").agg(F.count(F.lit(1)).cast("int").alias("n_closed")),
        decisions.groupBy("poi_id").agg(F.count_if("changes").cast("int").alias("n_changing")),
    ]
    out = pois.select("poi_id")
    for p in parts:
        out = out.join(p, "poi_id", "left")
    cols = ["n_roads", "n_open", "n_cutters", "n_closed", "n_changing"]
    return out.select("poi_id", *[F.coalesce(c, F.lit(0)).alias(c) for c in cols])


def closed_road_decision_counts(decisions: DataFrame, pois: DataFrame) -> DataFrame:
    """Per (city_id, decision): n_pairs, n_pois (NULL city its own group)."""
    d = decisions.join(pois.select("poi_id", "city_id"), "poi_id")
    return d.groupBy("city_id", "decision").agg(
        F.count(F.lit(1)).alias("n_pairs"), F.count_distinct("poi_id").alias("n_pois"),
    )


def mercator_edge(e: Column) -> Column:
    """An edge or piece (ax, ay, bx, by) in Web Mercator metres."""
    ax, ay = M.mercator_xy(e["ax"], e["ay"])
    bx, by = M.mercator_xy(e["bx"], e["by"])
    return F.struct(ax.alias("ax"), ay.alias("ay"), bx.alias("bx"), by.alias("by"))


def point_segment_d2(px: Column, py: Column, ax: Column, ay: Column, bx: Column, by: Column) -> Column:
    dx, dy = bx - ax, by - ay
    l2 = dx * dx + dy * dy
    t = F.when(l2 > 0, F.least(F.lit(1.0), F.greatest(F.lit(0.0), ((px - ax) * dx + (py - ay) * dy) / F.when(l2 > 0, l2)))).otherwise(F.lit(0.0))
    qx, qy = ax + t * dx, ay + t * dy
    return (px - qx) * (px - qx) + (py - qy) * (py - qy)


def roads_within(pois: DataFrame, lines: DataFrame, metres: float = 10.0) -> DataFrame:
    """(poi_id, osm_id, distance_m) of roads within ``metres`` of each PoI,
    distances in Web Mercator metres between the filled polygon and the lines.

    ``lines`` are the straight pieces of ``line_pieces``. Candidates come from
    the grid join with the PoI boxes grown by the largest number of degrees
    ``metres`` can span (a Mercator metre is at most 180 / (π R) degrees on
    either axis). Each candidate is then expanded in place into the PoI's
    edges: the least distance between edge and piece, 0 where they meet; a
    piece that begins inside the PoI is at distance 0 too (parity of crossings
    of a ray from there).
    """
    margin = metres / M.EARTH_RADIUS_M * 180.0 / math.pi * 1.000001
    left = S.outlined(pois, "l", "geom", "poi_id")
    left = cut_lineage(left.withColumn("l_edges", F.transform("l_edges", mercator_edge)))
    right = cut_lineage(lines.withColumn("piece", mercator_edge(F.col("piece"))))
    pairs = S.grid_pairs(left, right, margin=margin).select(
        "poi_id", F.col("r_osm_id").alias("osm_id"), "piece_no", F.explode("l_edges").alias("a"), F.col("piece").alias("b"))
    a = [F.col(f"a.{k}") for k in ("ax", "ay", "bx", "by")]
    b = [F.col(f"b.{k}") for k in ("ax", "ay", "bx", "by")]
    o1, o2 = wkt.orient(*a, b[0], b[1]), wkt.orient(*a, b[2], b[3])
    o3, o4 = wkt.orient(*b, a[0], a[1]), wkt.orient(*b, a[2], a[3])
    proper = (((o1 > 0) & (o2 < 0)) | ((o1 < 0) & (o2 > 0))) & (((o3 > 0) & (o4 < 0)) | ((o3 < 0) & (o4 > 0)))
    d2 = F.least(
        point_segment_d2(a[0], a[1], *b), point_segment_d2(a[2], a[3], *b),
        point_segment_d2(b[0], b[1], *a), point_segment_d2(b[2], b[3], *a),
    )
    crossed = ((a[1] > b[1]) != (a[3] > b[1])) & (b[0] < a[0] + (b[1] - a[1]) * (a[2] - a[0]) / F.when(a[3] != a[1], a[3] - a[1]))
    each = pairs.groupBy("poi_id", "osm_id", "piece_no").agg(
        F.min(F.when(proper, F.lit(0.0)).otherwise(F.sqrt(d2))).alias("d"), (F.count_if(crossed) % 2 == 1).alias("inside"))
    nearest = F.min(F.when(F.col("inside"), F.lit(0.0)).otherwise(F.col("d")))
    return each.groupBy("poi_id", "osm_id").agg(nearest.alias("distance_m")).where(F.col("distance_m") <= F.lit(metres))
