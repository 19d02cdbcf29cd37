"""The map extract: nodes, ways, relations, building outlines and roads.

Everything the footprint job looks up per PoI is prepared here once for the
whole table, as joins and aggregates:

* building rings: outline id -> member ways -> ordered node coordinates;
* road segments: road way -> ordered node coordinates -> closed loops and open
  pieces split at revisited nodes, with their tags.

Records that cannot be assembled are not errors: they go to anomaly outputs
with a reason, and the rest of the job carries on without them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from terrafoot.functions import measures as M
from terrafoot.functions import wkt
from terrafoot.functions.expr import let
from terrafoot.session import spread

NODE_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()), T.StructField("lat", T.LongType()), T.StructField("lon", T.LongType()),
])
WAY_SCHEMA = T.StructType([T.StructField("id", T.LongType()), T.StructField("nodes", T.ArrayType(T.LongType()))])
REL_SCHEMA = T.StructType([T.StructField("id", T.LongType()), T.StructField("parts", T.ArrayType(T.LongType()))])
POLYGON_SCHEMA = T.StructType([
    T.StructField("osm_id", T.LongType()), T.StructField("building", T.StringType()),
    T.StructField("name", T.StringType()), T.StructField("way", T.StringType()),
])
LINE_SCHEMA = T.StructType([
    T.StructField("osm_id", T.LongType()), T.StructField("highway", T.StringType()),
    T.StructField("access", T.StringType()), T.StructField("name", T.StringType()),
    T.StructField("way", T.StringType()),
])

SCHEMAS = {
    "osm_nodes": NODE_SCHEMA, "osm_ways": WAY_SCHEMA, "osm_rels": REL_SCHEMA,
    "osm_polygon": POLYGON_SCHEMA, "osm_line": LINE_SCHEMA,
}

# Stored node coordinates are degrees times ten million.
COORD_SCALE = 10_000_000.0


class OsmTables:
    """The five map tables read with fixed schemas from one folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def table(self, name: str) -> DataFrame:
        return self.spark.read.schema(SCHEMAS[name]).parquet(f"{self.folder}/{name}.parquet")

    @property
    def nodes(self) -> DataFrame:
        return self.table("osm_nodes")

    @property
    def ways(self) -> DataFrame:
        return self.table("osm_ways")

    @property
    def rels(self) -> DataFrame:
        return self.table("osm_rels")

    @property
    def polygons(self) -> DataFrame:
        return self.table("osm_polygon")

    @property
    def lines(self) -> DataFrame:
        return self.table("osm_line")


# --- nodes ------------------------------------------------------------------


# DuckDB statement of node_degrees, for tests.
NODE_DEGREES_SQL = """
SELECT id, CAST(lat AS DOUBLE) / 10000000.0 AS lat, CAST(lon AS DOUBLE) / 10000000.0 AS lon FROM osm_nodes
"""


def node_degrees(nodes: DataFrame) -> DataFrame:
    """id, lat, lon in degrees (the nearest double to stored / 1e7)."""
    return nodes.select(
        "id",
        (F.col("lat").cast("double") / F.lit(COORD_SCALE)).alias("lat"),
        (F.col("lon").cast("double") / F.lit(COORD_SCALE)).alias("lon"),
    )


# --- load report ------------------------------------------------------------

def usable_rows(osm: OsmTables) -> dict[str, tuple[DataFrame, Column]]:
    """Per table: (frame, usable flag) with the tests of the load report."""
    polygon_ok = F.col("way").isNotNull() & wkt.syntax_ok(wkt.trimmed(F.col("way")))
    line_ok = F.col("way").isNotNull() & wkt.trimmed(F.col("way")).rlike(wkt.LINES_RE)
    return {
        "osm_nodes": (osm.nodes, F.lit(True)),
        "osm_ways": (osm.ways, F.size("nodes") >= 2),
        "osm_rels": (osm.rels, F.size("parts") > 0),
        "osm_polygon": (osm.polygons, polygon_ok),
        "osm_line": (osm.lines, line_ok),
    }


# DuckDB statement of load_report, for tests (a looser WKT test by regex).
LOAD_REPORT_SQL = r"""
SELECT 'osm_nodes' AS table_name, count(*) AS n_rows, count(DISTINCT id) AS n_ids,
       CAST(0 AS BIGINT) AS n_bad, CAST(0 AS BIGINT) AS n_relations FROM osm_nodes
UNION ALL
SELECT 'osm_ways', count(*), count(DISTINCT id), CAST(count_if(len(nodes) < 2) AS BIGINT), CAST(0 AS BIGINT) FROM osm_ways
UNION ALL
SELECT 'osm_rels', count(*), count(DISTINCT id), CAST(count_if(len(parts) = 0) AS BIGINT), CAST(0 AS BIGINT) FROM osm_rels
UNION ALL
SELECT 'osm_polygon', count(*), count(DISTINCT osm_id),
       CAST(count_if(way IS NULL OR NOT regexp_matches(trim(way), '^(?i)(MULTI)?POLYGON\s*\(.*\)$')) AS BIGINT),
       CAST(count_if(osm_id < 0) AS BIGINT) FROM osm_polygon
UNION ALL
SELECT 'osm_line', count(*), count(DISTINCT osm_id),
       CAST(count_if(way IS NULL OR NOT regexp_matches(trim(way), '^(?i)(MULTI)?LINESTRING\s*\(.*\)$')) AS BIGINT),
       CAST(count_if(osm_id < 0) AS BIGINT) FROM osm_line
"""


def load_report(osm: OsmTables, out_dir: str | None = None) -> DataFrame:
    """One row per table: n_rows, n_ids, n_bad, n_relations. With ``out_dir``
    the usable rows of each table are written there as prepared tables."""
    frames = []
    for name, (df, ok) in usable_rows(osm).items():
        first = df.columns[0]
        if out_dir is not None:
            df.where(ok).write.mode("overwrite").parquet(f"{out_dir}/{name}")
        rel = F.col(first) < 0 if name in ("osm_polygon", "osm_line") else F.lit(False)
        frames.append(
            df.agg(
                F.count(F.lit(1)).alias("n_rows"),
                F.count_distinct(F.col(first)).alias("n_ids"),
                F.count_if(~ok).alias("n_bad"),
                F.count_if(rel).alias("n_relations"),
            ).select(F.lit(name).alias("table_name"), "*")
        )
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


# --- buildings --------------------------------------------------------------


def building_members(osm: OsmTables) -> DataFrame:
    """(osm_id, way_id, member_no, way_exists) for every outline id, relations
    expanded to their members (repeats collapsed to the first position)."""
    ids = osm.polygons.select("osm_id").distinct()
    positive = ids.where(F.col("osm_id") >= 0).select("osm_id", F.col("osm_id").alias("way_id"), F.lit(0).alias("member_no"))
    rels = ids.where(F.col("osm_id") < 0).join(osm.rels, F.col("id") == -F.col("osm_id"), "inner")
    members = (
        rels.select("osm_id", F.posexplode("parts").alias("pos", "way_id"))
        .groupBy("osm_id", "way_id").agg(F.min("pos").cast("int").alias("member_no"))
    )
    way_ids = osm.ways.select(F.col("id").alias("way_id"), F.lit(True).alias("way_exists"))
    return (
        positive.unionByName(members)
        .join(way_ids, "way_id", "left")
        .select("osm_id", "way_id", "member_no", F.coalesce("way_exists", F.lit(False)).alias("way_exists"))
    )


# DuckDB statement of expand_relations, for tests: the member position comes
# from list_position (first occurrence) instead of a grouped minimum.
EXPAND_RELATIONS_SQL = """
WITH ids AS (SELECT DISTINCT osm_id FROM osm_polygon),
members AS (
    SELECT osm_id, osm_id AS way_id, 0 AS member_no FROM ids WHERE osm_id >= 0
    UNION ALL
    SELECT DISTINCT i.osm_id, w.way_id, CAST(list_position(r.parts, w.way_id) - 1 AS INTEGER) AS member_no
    FROM ids i JOIN osm_rels r ON r.id = -i.osm_id, unnest(r.parts) AS w(way_id)
    WHERE i.osm_id < 0
)
SELECT m.osm_id, m.way_id, CAST(m.member_no AS INTEGER) AS member_no
FROM members m WHERE m.way_id IN (SELECT id FROM osm_ways)
"""


def expand_relations(osm: OsmTables) -> DataFrame:
    """osm_id -> way_id, member_no: only ways present in osm_ways."""
    return building_members(osm).where("way_exists").select("osm_id", "way_id", "member_no")


def _ring_from_nodes(ways: DataFrame, nodes: DataFrame, id_col: str) -> DataFrame:
    """Ordered, de-duplicated vertex list per way from its node ids.

    Nodes are exploded with their position, joined to coordinates (inner:
    missing nodes drop out), and gathered back in position order.
    """
    exploded = ways.select(id_col, F.posexplode("ring_ids").alias("pos", "node_id"))
    coords = node_degrees(nodes).withColumnRenamed("id", "node_id")
    joined = exploded.join(coords, "node_id", "inner")
    return joined.groupBy(id_col).agg(
        F.transform(
            F.array_sort(F.collect_list(F.struct("pos", F.col("lon").alias("x"), F.col("lat").alias("y")))),
            lambda q: F.struct(q.getField("x").alias("x"), q.getField("y").alias("y")),
        ).alias("verts")
    )


def closed_ring(verts: Column) -> Column:
    """The vertex list closed by repeating its first vertex."""
    return F.when(F.size(verts) > 0, F.concat(verts, F.slice(verts, 1, 1))).otherwise(verts)


def building_ways(osm: OsmTables) -> DataFrame:
    """Per building member way: closed flag, kept vertices, missing-node count."""
    members = expand_relations(osm).select("way_id").distinct()
    ways = members.join(osm.ways.withColumnRenamed("id", "way_id"), "way_id", "inner")
    n = F.size("nodes")
    closed = (n >= 1) & (F.col("nodes")[0] == F.element_at("nodes", -1))
    ways = ways.select(
        "way_id",
        closed.alias("is_closed"),
        F.when(closed, F.array_distinct(F.slice("nodes", 1, F.greatest(n - 1, F.lit(0))))).alias("ring_ids"),
    )
    closed_ways = ways.where("is_closed")
    rings = _ring_from_nodes(closed_ways, osm.nodes, "way_id")
    return (
        ways.join(rings, "way_id", "left")
        .select(
            "way_id", "is_closed",
            F.coalesce("verts", F.array().cast(wkt.RING)).alias("verts"),
            (F.size("ring_ids") - F.coalesce(F.size("verts"), F.lit(0))).alias("n_missing"),
        )
    )


def ring_nonadjacent_crossing(verts: Column) -> Column:
    """Two non-neighbouring edges of the ring closed over ``verts`` meet."""
    return F.when(F.size(verts) >= 3, wkt.ring_self_crossing(closed_ring(verts), spikes=False)).otherwise(F.lit(False))


def building_rings(osm: OsmTables) -> DataFrame:
    """One filled ring per (osm_id, way_id) of closed member ways.

    Columns: osm_id, way_id, n_vertices, area, min/max lon/lat, self_crossing,
    ring (closed vertex list in stored direction).
    """
    ways = spread(building_ways(osm).where("is_closed"), "way_id")
    ring = closed_ring(F.col("verts"))
    shaped = ways.select(
        "way_id",
        F.size("verts").cast("int").alias("n_vertices"),
        F.when(F.size("verts") >= 3, F.abs(M.ring_signed_area(ring))).otherwise(F.lit(0.0)).alias("area"),
        M.bbox(F.array(F.array(F.col("verts")))).alias("bb"),
        ring_nonadjacent_crossing(F.col("verts")).alias("self_crossing"),
        ring.alias("ring"),
    )
    return (
        expand_relations(osm).join(shaped, "way_id", "inner")
        .select(
            "osm_id", "way_id", "n_vertices", "area",
            F.col("bb.min_x").alias("min_lon"), F.col("bb.min_y").alias("min_lat"),
            F.col("bb.max_x").alias("max_lon"), F.col("bb.max_y").alias("max_lat"),
            "self_crossing", "ring",
        )
    )


def building_anomalies(osm: OsmTables) -> DataFrame:
    """(osm_id, way_id, reason) of outlines that cannot be assembled."""
    ids = osm.polygons.select("osm_id").distinct()
    rel_ids = ids.where(F.col("osm_id") < 0).join(
        osm.rels.select(F.col("id"), F.size("parts").alias("n_parts")), F.col("id") == -F.col("osm_id"), "left"
    )
    null_way = F.lit(None).cast("long")
    missing_rel = rel_ids.where(F.col("id").isNull()).select("osm_id", null_way.alias("way_id"), F.lit("relation_missing").alias("reason"))
    empty_rel = rel_ids.where(F.col("n_parts") == 0).select("osm_id", null_way.alias("way_id"), F.lit("relation_empty").alias("reason"))
    members = building_members(osm)
    missing_way = members.where(~F.col("way_exists")).select("osm_id", "way_id", F.lit("way_missing").alias("reason"))
    ways = building_ways(osm)
    pairs = members.where("way_exists").select("osm_id", "way_id").join(ways, "way_id")
    unclosed = pairs.where(~F.col("is_closed")).select("osm_id", "way_id", F.lit("unclosed").alias("reason"))
    node_missing = pairs.where(F.col("is_closed") & (F.col("n_missing") > 0)).select("osm_id", "way_id", F.lit("node_missing").alias("reason"))
    crossing = (
        pairs.where(F.col("is_closed") & ring_nonadjacent_crossing(F.col("verts")))
        .select("osm_id", "way_id", F.lit("self_crossing").alias("reason"))
    )
    out = missing_rel
    for f in (empty_rel, missing_way, unclosed, node_missing, crossing):
        out = out.unionByName(f)
    return out.distinct()


def write_buildings(osm: OsmTables, out_dir: str) -> tuple[str, str]:
    """Write the prepared building rings and the building anomalies."""
    rings_path, anomalies_path = f"{out_dir}/building_rings", f"{out_dir}/building_anomalies"
    building_rings(osm).write.mode("overwrite").parquet(rings_path)
    building_anomalies(osm).write.mode("overwrite").parquet(anomalies_path)
    return rings_path, anomalies_path


# --- roads ------------------------------------------------------------------

# Tag sets of the road rules (highway values compared exactly as stored).
PRIVATE_HIGHWAYS = ["service", "track", "footway", "path", "pedestrian"]
PUBLIC_HIGHWAYS = [
    "motorway", "trunk", "primary", "secondary", "tertiary",
    "motorway_link", "trunk_link", "primary_link", "secondary_link", "tertiary_link",
]


def road_lines(osm: OsmTables) -> DataFrame:
    """Line rows of roads; route relations (negative ids) are dropped."""
    return osm.lines.where(F.col("osm_id") >= 0)


def road_tags(osm: OsmTables) -> DataFrame:
    """One tag record per road: highway and access taken together from one row."""
    return (
        road_lines(osm).groupBy("osm_id")
        .agg(
            F.min_by(F.struct("highway", "access"), F.struct("way", "highway", "access")).alias("t"),
            F.count(F.lit(1)).cast("int").alias("n_rows"),
        )
        .select("osm_id", "t.highway", "t.access", "n_rows")
    )


def tag_classes(highway: Column, access: Column) -> list[Column]:
    """open_private, closed_private, closed_public; NULL tags test false."""
    private = F.coalesce(highway.isin(PRIVATE_HIGHWAYS), F.lit(False))
    residential = F.coalesce(highway == "residential", F.lit(False))
    return [
        private.alias("open_private"),
        (private | residential | F.coalesce(access == "private", F.lit(False))).alias("closed_private"),
        (F.coalesce(highway.isin(PUBLIC_HIGHWAYS), F.lit(False)) | F.coalesce(access == "public", F.lit(False))).alias("closed_public"),
    ]


def road_tag_classes(osm: OsmTables) -> DataFrame:
    tags = road_tags(osm)
    return tags.select("osm_id", "highway", "access", *tag_classes(F.col("highway"), F.col("access")))


def _road_way_rows(osm: OsmTables) -> DataFrame:
    roads = road_lines(osm).select("osm_id").distinct()
    return roads.join(osm.ways.withColumnRenamed("id", "osm_id"), "osm_id", "left")


def _road_coords(osm: OsmTables) -> DataFrame:
    """Per road way with a way row: positional coordinates and missing count."""
    ways = _road_way_rows(osm).where(F.col("nodes").isNotNull())
    exploded = ways.select("osm_id", F.posexplode("nodes").alias("pos", "node_id"))
    coords = node_degrees(osm.nodes).withColumnRenamed("id", "node_id")
    joined = exploded.join(coords, "node_id", "left")
    return joined.groupBy("osm_id").agg(
        F.array_sort(F.collect_list(F.struct("pos", "node_id", "lon", "lat"))).alias("pts"),
        F.count_if(F.col("lat").isNull()).cast("int").alias("n_missing"),
    )


def road_ways(osm: OsmTables) -> DataFrame:
    """Roads whose way row exists and whose every node is known: ordered
    coordinates in list order, repeats kept."""
    coords = _road_coords(osm).where(F.col("n_missing") == 0)
    ids = F.transform("pts", lambda q: q.getField("node_id"))
    n = F.size("pts")
    return coords.select(
        "osm_id",
        n.cast("int").alias("n_nodes"),
        F.size(F.array_distinct(ids)).cast("int").alias("n_distinct"),
        ((n > 1) & (ids[0] == F.element_at(ids, -1))).alias("is_closed"),
        ids.alias("node_ids"),
        F.transform("pts", lambda q: q.getField("lon")).alias("lons"),
        F.transform("pts", lambda q: q.getField("lat")).alias("lats"),
    )


_SEG_STATE = "struct<run:array<int>,segs:array<struct<is_closed:boolean,idx:array<int>>>>"


def split_at_revisits(ids: Column) -> Column:
    """Split a node id list into closed loops and open pieces.

    Scan the ids keeping a current run of positions. When the next id is
    already in the run at p: emit closed run[p:] + [it]; if p > 0 also emit
    open run[:p+1]; restart the run at it. At the end a run of more than one
    id is emitted open. Returns array<struct<is_closed, idx>> of positions in
    emission order. Runs as one ``aggregate`` in the JVM.
    """
    n = F.size(ids)
    empty_segs = F.array().cast("array<struct<is_closed:boolean,idx:array<int>>>")
    init = F.struct(F.array().cast("array<int>").alias("run"), empty_segs.alias("segs"))

    def step(state: Column, i: Column) -> Column:
        run, segs = state.getField("run"), state.getField("segs")
        run_ids = F.transform(run, lambda k: ids[k])
        p = F.array_position(run_ids, ids[i]).cast("int")  # 1-based, 0 when absent
        closed = F.struct(F.lit(True).alias("is_closed"), F.concat(F.slice(run, p, F.size(run)), F.array(i)).alias("idx"))
        opened = F.struct(F.lit(False).alias("is_closed"), F.slice(run, 1, p).alias("idx"))
        emitted = F.when(p > 1, F.concat(segs, F.array(closed, opened))).otherwise(F.concat(segs, F.array(closed)))
        return F.when(
            p > 0, F.struct(F.array(i).alias("run"), emitted.alias("segs"))
        ).otherwise(F.struct(F.concat(run, F.array(i)).alias("run"), segs.alias("segs")))

    def finish(state: Column) -> Column:
        run, segs = state.getField("run"), state.getField("segs")
        tail = F.struct(F.lit(False).alias("is_closed"), run.alias("idx"))
        return F.when(F.size(run) > 1, F.concat(segs, F.array(tail))).otherwise(segs)

    return F.aggregate(F.sequence(F.lit(0), F.greatest(n - 1, F.lit(0))), init, step, finish)


def road_segments(osm: OsmTables) -> DataFrame:
    """Closed loops and open pieces of every assembled road, with tags.

    Columns: osm_id, seg_no, is_closed, node_ids, n_nodes, highway, access,
    diameter (raw haversine, degrees used as radians), verts (array of x, y).
    """
    ways = spread(road_ways(osm).where(F.col("n_nodes") >= 1), "osm_id")
    segs = ways.select(
        "osm_id", "node_ids", "lons", "lats",
        F.posexplode(split_at_revisits(F.col("node_ids"))).alias("seg_no", "seg"),
    )
    idx = F.col("seg.idx")
    verts = F.transform(idx, lambda k: F.struct(F.col("lons")[k].alias("x"), F.col("lats")[k].alias("y")))
    shaped = segs.select(
        "osm_id",
        F.col("seg_no").cast("int").alias("seg_no"),
        F.col("seg.is_closed").alias("is_closed"),
        F.transform(idx, lambda k: F.col("node_ids")[k]).alias("node_ids"),
        F.size(idx).cast("int").alias("n_nodes"),
        verts.alias("verts"),
    )
    tags = road_tags(osm).select("osm_id", "highway", "access")
    return shaped.join(tags, "osm_id", "left").select(
        "osm_id", "seg_no", "is_closed", "node_ids", "n_nodes", "highway", "access",
        M.diameter(F.col("verts")).alias("diameter"), "verts",
    )


def closed_road_polygons(segments: DataFrame) -> DataFrame:
    """Closed segments of at least four entries as filled polygons.

    Columns: osm_id, seg_no, area, min/max lon/lat, clockwise, self_crossing,
    highway, access, ring (closed vertex list as listed).
    """
    closed = segments.where(F.col("is_closed") & (F.col("n_nodes") >= 4))
    ring = F.col("verts")
    signed = M.ring_signed_area(ring)
    return closed.select(
        "osm_id", "seg_no",
        F.abs(signed).alias("area"),
        M.bbox(F.array(F.array(ring))).alias("bb"),
        (signed < 0).alias("clockwise"),
        wkt.ring_self_crossing(ring, spikes=False).alias("self_crossing"),
        "highway", "access", ring.alias("ring"),
    ).select(
        "osm_id", "seg_no", "area",
        F.col("bb.min_x").alias("min_lon"), F.col("bb.min_y").alias("min_lat"),
        F.col("bb.max_x").alias("max_lon"), F.col("bb.max_y").alias("max_lat"),
        "clockwise", "self_crossing", "highway", "access", "ring",
    )


def road_anomalies(osm: OsmTables, segments: DataFrame | None = None) -> DataFrame:
    """(osm_id, reason, n_missing) of roads the road rules must skip."""
    rows = _road_way_rows(osm)
    way_missing = rows.where(F.col("nodes").isNull()).select("osm_id", F.lit("way_missing").alias("reason"), F.lit(0).alias("n_missing"))
    single = rows.where(F.col("nodes").isNotNull() & (F.size("nodes") < 2)).select(
        "osm_id", F.lit("single_node").alias("reason"), F.lit(0).alias("n_missing"))
    coords = _road_coords(osm)
    node_missing = coords.where(F.col("n_missing") > 0).select("osm_id", F.lit("node_missing").alias("reason"), "n_missing")
    segs = segments if segments is not None else road_segments(osm)
    crossing = (
        closed_road_polygons(segs).where("self_crossing")
        .select("osm_id", F.lit("self_crossing").alias("reason"), F.lit(0).alias("n_missing")).distinct()
    )
    return way_missing.unionByName(single).unionByName(node_missing).unionByName(crossing)


def write_road_segments(osm: OsmTables, out_dir: str) -> str:
    """Write the prepared segment table, reused by every road stage."""
    path = f"{out_dir}/road_segments"
    road_segments(osm).write.mode("overwrite").parquet(path)
    return path
