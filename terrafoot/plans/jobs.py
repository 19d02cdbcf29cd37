"""Runnable jobs: each takes a SparkSession and the folder holding the six
input tables (poi_polygons, osm_nodes, osm_ways, osm_rels, osm_polygon,
osm_line as parquet) and returns a DataFrame. Jobs that publish tables write
them below a fresh folder of ``spark.checkpoint.dir`` and return what they
wrote, read back.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from terrafoot.functions import measures as M
from terrafoot.functions import wkt
from terrafoot.functions.polygon_text import polygon_text
from terrafoot.operators import buildings as B
from terrafoot.operators import overlay as Ov
from terrafoot.operators import places as Pl
from terrafoot.operators import roads as R
from terrafoot.operators import spatial as S
from terrafoot.plans import footprint as FP
from terrafoot.plans import poi_reports as PR
from terrafoot.plans import thresholds as Th
from terrafoot.session import cut_lineage, job_dir
from terrafoot.sources import osm as O
from terrafoot.sources import poi as P


def _raw(spark: SparkSession, folder: str) -> DataFrame:
    return P.read_raw(spark, f"{folder.rstrip('/')}/poi_polygons.parquet")


def pois(spark: SparkSession, folder: str) -> DataFrame:
    """Validated latest PoI versions with parsed shapes, checkpointed so the
    parse and validation run once however often the shapes are used."""
    return cut_lineage(P.valid_pois(_raw(spark, folder)))


def _osm(spark: SparkSession, folder: str) -> O.OsmTables:
    return O.OsmTables(spark, folder)


# --- PoI input ----------------------------------------------------------------


def read_poi_polygons(spark: SparkSession, folder: str) -> DataFrame:
    """Validate the latest PoI versions; write the PoI table and quarantine."""
    valid_path, _ = P.write_poi_tables(_raw(spark, folder), job_dir(spark, "poi_tables"))
    return spark.read.parquet(valid_path).select(*P.READ_POI_COLUMNS)


def poi_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Latest versions that fail validation, with the first failing reason."""
    return P.quarantine(_raw(spark, folder))


def repair_quarantined_pois(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Quarantined PoIs after repairs that need no guess. Written to ``target``: the
    repaired ones as ``pois_csv``, the input form of the footprint job, and
    ``quarantine`` with what is still wrong with the others."""
    target = target or job_dir(spark, "repaired")
    tried = cut_lineage(P.repaired(_raw(spark, folder)))
    good = F.col("remaining_reason").isNull()
    P.write_input_csv(tried.where(good), f"{target}/pois_csv")
    tried.where(~good).select("poi_id", F.col("remaining_reason").alias("reason"), "received_at").write.parquet(f"{target}/quarantine")
    shape = [F.when(good, c).alias(n) for c, n in zip(P.shape_columns(F.col("parts")), ("n_parts", "n_rings", "n_vertices", "area"))]
    return tried.select("poi_id", "reason", good.alias("repaired"), "remaining_reason", *shape)


def read_input_csv(spark: SparkSession, path: str, target: str | None = None, **columns: str | int | None) -> DataFrame:
    """PoIs of a CSV file with named columns (see ``poi.read_input_csv``) whose polygon
    is valid; the others go to ``quarantine`` below ``target``, with the reason.
    ``poi_id`` to ``area`` and the shapes feed the footprint job in place of the table."""
    checked = cut_lineage(P.with_updated(P.with_geometry(P.read_input_csv(spark, path, **columns))))
    unusable = checked.where(F.col("reason").isNotNull()).select("poi_id", "reason")
    unusable.write.parquet(f"{target or job_dir(spark, 'input_csv')}/quarantine")
    updated = F.when(P.has_text(F.col("updated_polygon")) & F.col("ureason").isNull(), M.geom_area(F.col("uparts")))
    return P.usable(checked, updated.alias("updated_area"))


def read_updated_polygons(spark: SparkSession, folder: str) -> DataFrame:
    return P.updated_polygons(_raw(spark, folder)).select(
        "poi_id", "valid", "n_parts", "n_vertices", "area", "geometry_valid")


def poi_exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    return PR.exact_duplicates(_raw(spark, folder))


def poi_late_rows(spark: SparkSession, folder: str) -> DataFrame:
    return PR.late_rows(_raw(spark, folder))


def poi_batch_summary(spark: SparkSession, folder: str) -> DataFrame:
    return PR.batch_summary(_raw(spark, folder))


def filter_city(spark: SparkSession, folder: str, city: int | None = 7) -> DataFrame:
    return P.filter_city(pois(spark, folder), city).select("poi_id", "city_id", "ngram", "area")


def ngram_normalize(spark: SparkSession, folder: str) -> DataFrame:
    return PR.ngram_groups(pois(spark, folder))


def export_input_csv(spark: SparkSession, folder: str) -> DataFrame:
    return P.export_input_csv(pois(spark, folder), f"{job_dir(spark, 'input_csv')}/pois_csv")


def poi_city_summary(spark: SparkSession, folder: str) -> DataFrame:
    return PR.city_summary(pois(spark, folder))


def exterior_only(spark: SparkSession, folder: str) -> DataFrame:
    return PR.exterior_report(pois(spark, folder))


def poi_area_m2(spark: SparkSession, folder: str) -> DataFrame:
    return PR.area_m2(pois(spark, folder))


def max_distance(spark: SparkSession, folder: str) -> DataFrame:
    return PR.diameters(pois(spark, folder))


def min_rotated_rect(spark: SparkSession, folder: str) -> DataFrame:
    return PR.rotated_rects(pois(spark, folder))


def poi_vs_updated_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Shared area of each PoI with its valid hand-corrected polygon."""
    upd = P.updated_polygons(_raw(spark, folder)).where("valid AND geometry_valid")
    m = S.overlap_measures(upd, ["poi_id"], "ggeom", "ugeom")
    a, b, i = F.col("area_a"), F.col("area_b"), F.col("inter_area")
    return m.select(
        "poi_id", i.alias("inter_area"),
        F.when(a > 0, i / a).alias("overlap_input"),
        F.when(b > 0, i / b).alias("overlap_updated"),
        F.when(a + b - i > 0, i / (a + b - i)).alias("iou"),
    )


# --- map input ----------------------------------------------------------------


def osm_node_degrees(spark: SparkSession, folder: str) -> DataFrame:
    return O.node_degrees(_osm(spark, folder).nodes)


def mercator_nodes(spark: SparkSession, folder: str) -> DataFrame:
    n = O.node_degrees(_osm(spark, folder).nodes)
    x, y = M.mercator_xy(F.col("lon"), F.col("lat"))
    m = n.select("id", x.alias("x"), y.alias("y"))
    lon, lat = M.mercator_lonlat(F.col("x"), F.col("y"))
    return m.select("id", "x", "y", lat.alias("lat_back"), lon.alias("lon_back"))


def albers_nodes(spark: SparkSession, folder: str) -> DataFrame:
    n = O.node_degrees(_osm(spark, folder).nodes)
    x, y = M.ALBERS.forward(F.col("lon"), F.col("lat"))
    m = n.select("id", x.alias("x"), y.alias("y"))
    lon, lat = M.ALBERS.inverse(F.col("x"), F.col("y"))
    return m.select("id", "x", "y", lat.alias("lat_back"), lon.alias("lon_back"))


def load_osm_extract(spark: SparkSession, folder: str) -> DataFrame:
    return O.load_report(_osm(spark, folder), job_dir(spark, "osm_extract"))


def expand_relations(spark: SparkSession, folder: str) -> DataFrame:
    return O.expand_relations(_osm(spark, folder))


def building_rings(spark: SparkSession, folder: str) -> DataFrame:
    rings_path, _ = O.write_buildings(_osm(spark, folder), job_dir(spark, "buildings"))
    return spark.read.parquet(rings_path).drop("ring")


def building_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    return O.building_anomalies(_osm(spark, folder))


def road_tags(spark: SparkSession, folder: str) -> DataFrame:
    return O.road_tags(_osm(spark, folder))


def road_tag_classes(spark: SparkSession, folder: str) -> DataFrame:
    return O.road_tag_classes(_osm(spark, folder))


def road_ways(spark: SparkSession, folder: str) -> DataFrame:
    return O.road_ways(_osm(spark, folder)).drop("node_ids")


def road_segments(spark: SparkSession, folder: str) -> DataFrame:
    path = O.write_road_segments(_osm(spark, folder), job_dir(spark, "roads"))
    return spark.read.parquet(path).drop("verts")


def road_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    return O.road_anomalies(_osm(spark, folder))


def closed_road_polygons(spark: SparkSession, folder: str) -> DataFrame:
    return O.closed_road_polygons(O.road_segments(_osm(spark, folder))).drop("highway", "access", "ring")


def anomaly_report(spark: SparkSession, folder: str) -> DataFrame:
    """Every record set aside, counted by source and reason."""
    osm = _osm(spark, folder)
    q = P.quarantine(_raw(spark, folder)).select(F.lit("poi").alias("source"), "reason", F.col("poi_id").cast("string").alias("rid"))
    b = O.building_anomalies(osm).select(
        F.lit("building").alias("source"), "reason", F.concat_ws(":", F.col("osm_id").cast("string"), F.coalesce(F.col("way_id").cast("string"), F.lit("")))
        .alias("rid"))
    r = O.road_anomalies(osm).select(F.lit("road").alias("source"), "reason", F.col("osm_id").cast("string").alias("rid"))
    return q.unionByName(b).unionByName(r).groupBy("source", "reason").agg(F.count_distinct("rid").alias("n_records"))


# --- buildings ----------------------------------------------------------------


def join_buildings(spark: SparkSession, folder: str) -> DataFrame:
    return B.join_buildings(pois(spark, folder), _osm(spark, folder))


def polygon_overlap(spark: SparkSession, folder: str) -> DataFrame:
    return B.polygon_overlap(pois(spark, folder), _osm(spark, folder))


def select_buildings(spark: SparkSession, folder: str) -> DataFrame:
    p = pois(spark, folder)
    return B.select_buildings(p, B.polygon_overlap(p, _osm(spark, folder)))


def building_poi_counts(spark: SparkSession, folder: str) -> DataFrame:
    p = pois(spark, folder)
    return B.building_poi_counts(B.polygon_overlap(p, _osm(spark, folder)), p)


def city_building_match_rate(spark: SparkSession, folder: str) -> DataFrame:
    p = pois(spark, folder)
    return B.city_building_match_rate(B.select_buildings(p, B.polygon_overlap(p, _osm(spark, folder))), p)


def poi_complexes(spark: SparkSession, folder: str) -> DataFrame:
    """PoIs that share buildings, grouped into one place each."""
    p = pois(spark, folder)
    overlaps = B.polygon_overlap(p, _osm(spark, folder))
    return Pl.complexes(p, overlaps.where(F.col("overlap") > B.OVERLAP_THRESHOLD))


def tune_overlap_threshold(spark: SparkSession, folder: str, thresholds: Sequence[float] = (0.02, 0.1, 0.25, 0.5, 0.75)) -> DataFrame:
    """The building-overlap thresholds compared by the hand-corrected polygons."""
    osm = _osm(spark, folder)
    upd = cut_lineage(P.updated_polygons(_raw(spark, folder)).where("valid AND geometry_valid").select("poi_id", "ugeom"))
    p = cut_lineage(pois(spark, folder).join(upd.select("poi_id"), "poi_id", "left_semi"))
    rings = cut_lineage(O.building_rings(osm))
    return Th.compare(p, cut_lineage(B.polygon_overlap(p, osm, rings)), rings, upd, thresholds)


def locate_points(spark: SparkSession, folder: str, metres: float = 10.0) -> DataFrame:
    """The PoI that every map node lies in, or within ``metres`` of."""
    return Pl.locate(O.node_degrees(_osm(spark, folder).nodes), pois(spark, folder), metres)


# --- roads --------------------------------------------------------------------


def _pois_and_roads(spark: SparkSession, folder: str) -> tuple[DataFrame, R.RoadMap]:
    return pois(spark, folder), R.road_map(_osm(spark, folder))


def join_roads(spark: SparkSession, folder: str) -> DataFrame:
    return R.join_roads(*_pois_and_roads(spark, folder))


def closed_road_relations(spark: SparkSession, folder: str) -> DataFrame:
    rel = R.closed_road_relations(*_pois_and_roads(spark, folder))
    return rel.select("poi_id", "osm_id", "seg_no", "road_contains", "poi_contains", "overlap_road", "overlap_poi", "touching_only")


def closed_road_decisions(spark: SparkSession, folder: str) -> DataFrame:
    return R.closed_road_decisions(R.closed_road_relations(*_pois_and_roads(spark, folder)))


def closed_road_decision_counts(spark: SparkSession, folder: str) -> DataFrame:
    p, roads = _pois_and_roads(spark, folder)
    return R.closed_road_decision_counts(R.closed_road_decisions(R.closed_road_relations(p, roads)), p)


def open_road_decisions(spark: SparkSession, folder: str) -> DataFrame:
    p, roads = _pois_and_roads(spark, folder)
    return R.open_road_decisions(p, R.join_roads(p, roads), roads.segments).drop("verts")


def road_candidates_per_poi(spark: SparkSession, folder: str) -> DataFrame:
    p, roads = _pois_and_roads(spark, folder)
    met, rel = cut_lineage(R.join_roads(p, roads)), cut_lineage(R.closed_road_relations(p, roads))
    return R.road_candidates_per_poi(p, met, R.open_road_decisions(p, met, roads.segments), rel, R.closed_road_decisions(rel))


# --- overlays, folds and the footprint ---------------------------------------------


def _closed_pairs(spark: SparkSession, folder: str, kind: str) -> DataFrame:
    p, roads = _pois_and_roads(spark, folder)
    return Ov.poi_road_overlays(R.closed_road_relations(p, roads), p, roads.closed, kind)


def geom_intersection(spark: SparkSession, folder: str) -> DataFrame:
    return _closed_pairs(spark, folder, "and").select("poi_id", "osm_id", "seg_no", F.col("area").alias("inter_area"), "n_parts")


def geom_difference(spark: SparkSession, folder: str) -> DataFrame:
    return _closed_pairs(spark, folder, "sub").select("poi_id", "osm_id", "seg_no", F.col("area").alias("diff_area"), "n_parts", "largest_part_area")


def geom_union(spark: SparkSession, folder: str) -> DataFrame:
    return _closed_pairs(spark, folder, "or").select("poi_id", "osm_id", "seg_no", F.col("area").alias("union_area"), "n_parts", "n_holes")


def split_by_line(spark: SparkSession, folder: str) -> DataFrame:
    p, roads = _pois_and_roads(spark, folder)
    cut = R.open_road_decisions(p, R.join_roads(p, roads), roads.segments).where("cuts")
    return Ov.split_measures(cut, p)


def _published(result: DataFrame, anomalies: DataFrame, path: str) -> DataFrame:
    """``result`` written to ``path`` beside the PoIs set aside, and read back."""
    result.write.parquet(f"{path}/result")
    anomalies.write.parquet(f"{path}/anomalies")
    return result.sparkSession.read.parquet(f"{path}/result")


def union_footprint(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """PoIs merged with their buildings. Written to ``target`` with the PoIs whose
    union has several parts, which have no areas."""
    osm = _osm(spark, folder)
    p = pois(spark, folder)
    rings = cut_lineage(O.building_rings(osm))
    chosen = B.selected_rings(B.polygon_overlap(p, osm, rings), rings)
    u = cut_lineage(Ov.union_footprints(p, chosen))
    out = u.select("poi_id", "n_parts", "footprint_area", "hole_area_dropped")
    return _published(out, FP.set_aside(p, u), target or job_dir(spark, "union_footprint"))


def poi_buffer(spark: SparkSession, folder: str, metres: float = 10.0) -> DataFrame:
    return Ov.buffers(pois(spark, folder).withColumn("metres", F.lit(metres))).select("poi_id", "area_m", "buffer_area_m", "n_parts")


def prune_polygon_via_highway(spark: SparkSession, folder: str) -> DataFrame:
    p, roads = _pois_and_roads(spark, folder)
    out = FP.prune_stage(p.where(F.col("n_parts") == 1), roads)
    return out.select("poi_id", "area_before", "area_after", F.col("n_steps").alias("n_cutters"), "corrected")


def correct_polygon_via_highway(spark: SparkSession, folder: str) -> DataFrame:
    p, roads = _pois_and_roads(spark, folder)
    return FP.correct_stage(p, roads).select("poi_id", "area_after", "n_parts", "n_applied", "corrected")


def get_road_correction(spark: SparkSession, folder: str, metres: float = 10.0, ignore_buffer: bool = True) -> DataFrame:
    """Road correction of every PoI with a ``metres`` buffer."""
    p, roads = _pois_and_roads(spark, folder)
    after = FP.state_of(FP.road_correction(p.withColumn("metres", F.lit(metres)), ignore_buffer, roads))
    return p.select("poi_id", F.col("area").alias("area_before")).join(
        after.select("poi_id", F.col("area").alias("area_after"), "n_parts", polygon_text("parts").alias("corrected_wkt")), "poi_id", "left")


def footprint_building_stage(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Single-part PoIs cut by roads and merged with their buildings. Written to
    ``target`` with the PoIs whose union has several parts."""
    p = pois(spark, folder)
    osm = _osm(spark, folder)
    out = FP.building_stage(p, osm, R.road_map(osm))
    return _published(out.drop("exterior"), FP.set_aside(p, out), target or job_dir(spark, "building_stage"))


def footprints_of(p: DataFrame, osm: O.OsmTables, target: str) -> DataFrame:
    """Derive the footprint of every PoI of ``p`` and write them to ``target``: a
    CSV folder ``osm_polygons_csv``, and ``anomalies`` with the PoIs that have none."""
    found, anomalies = FP.footprints(p, osm)
    out = p.select("poi_id", wkt.to_wkt(F.col("parts")).alias("input_polygon"), "ngram").join(found, "poi_id")
    out = out.select("poi_id", "input_polygon", "ngram", "osm_polygon", "osm_way")
    path = f"{target}/osm_polygons_csv"
    out.write.options(**P.CSV_OPTIONS).csv(path)
    anomalies.write.parquet(f"{target}/anomalies")
    return p.sparkSession.read.schema(out.schema).options(**P.CSV_OPTIONS).csv(path)


def poi_footprint(spark: SparkSession, folder: str, city: int | None = None) -> DataFrame:
    """Whole job: corrected footprint per PoI, written as a CSV folder."""
    return footprints_of(P.filter_city(pois(spark, folder), city), _osm(spark, folder), job_dir(spark, "footprints"))


def poi_footprint_city(spark: SparkSession, folder: str, city: int = 7) -> DataFrame:
    return poi_footprint(spark, folder, city)


def _shared(m: DataFrame) -> Column:
    """Intersection over union of the pairs of ``overlap_measures``."""
    both = F.col("area_a") + F.col("area_b") - F.col("inter_area")
    return F.when(both > 0, F.col("inter_area") / both)


def footprint_vs_updated(spark: SparkSession, folder: str) -> DataFrame:
    """Footprint and rough polygon against the hand-corrected one: shared area and IoU."""
    upd = cut_lineage(P.updated_polygons(_raw(spark, folder)).where("valid AND geometry_valid").select("poi_id", "ugeom", "ggeom", "area"))
    # A footprint depends only on its own PoI and the map, so only PoIs with
    # a usable hand-corrected polygon need one.
    p = pois(spark, folder).join(upd.select("poi_id"), "poi_id", "left_semi")
    found, _ = FP.footprints(p, _osm(spark, folder))
    fgeom = found.where(F.col("osm_polygon").isNotNull()).select("poi_id", M.oriented(wkt.parse_parts(F.col("osm_polygon"))).alias("fgeom"))
    m = S.overlap_measures(fgeom.join(upd, "poi_id"), ["poi_id"], "fgeom", "ugeom")
    rough = S.overlap_measures(upd, ["poi_id"], "ggeom", "ugeom")
    out = (
        upd.select("poi_id", F.col("area").alias("updated_area"))
        .join(m.select("poi_id", F.col("area_a").alias("footprint_area"), "inter_area", _shared(m).alias("iou")), "poi_id", "left")
        .join(rough.select("poi_id", _shared(rough).alias("iou_input")), "poi_id")
    )
    return out.withColumn("improved", F.col("iou") > F.col("iou_input"))


# --- incremental loads ----------------------------------------------------------


def poi_latest_upsert(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Daily batches upserted one batch_date at a time into a poi_id-keyed table.
    A run on the ``target`` of an earlier one skips the batches it finished."""
    from terrafoot.plans import upserts as U

    target = target or job_dir(spark, "poi_latest")
    return U.read_table(spark, U.upsert_batches(spark, _raw(spark, folder), target))


def poi_footprint_incremental(spark: SparkSession, folder: str, target: str | None = None, days: int | None = None) -> DataFrame:
    """Footprint of every PoI's newest version, kept in ``target``: a run derives
    only the PoIs that batches not yet finished there have changed."""
    from terrafoot.plans import incremental

    osm = _osm(spark, folder)
    return incremental.update(_raw(spark, folder), lambda p: FP.footprints(p, osm), target or job_dir(spark, "footprints"), days)


def poi_stream_latest(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """The PoI table read as a stream; newest version per poi_id. A run on the
    ``target`` of an earlier one reads only files that are new since."""
    from terrafoot.streaming import latest as L

    base = target or job_dir(spark, "poi_stream")
    # A glob, so the table may be one file or a folder of part files.
    source = f"{folder.rstrip('/')}/poi_polygons.parquet*"
    path = L.run(spark, source, f"{base}/table", f"{base}/checkpoint")
    return L.read_latest(spark, path)


# --- search sets and outlines ---------------------------------------------------


def roads_within_buffer(spark: SparkSession, folder: str, metres: float = 10.0) -> DataFrame:
    """Roads within ``metres`` (Web Mercator) of each valid PoI."""
    return R.roads_within(pois(spark, folder), R.line_pieces(_osm(spark, folder)), metres)


def _outline_points(valid: DataFrame) -> DataFrame:
    """Distinct outer-ring vertices of all parts of PoIs per city, on the
    Albers plane in metres."""
    rings = F.flatten(F.transform("parts", lambda part: part[0]))
    v = valid.where(F.col("city_id").isNotNull()).select("city_id", F.explode(rings).alias("q")).distinct()
    x, y = M.ALBERS.forward(F.col("q.x"), F.col("q.y"))
    return v.select("city_id", x.alias("x"), y.alias("y"))


def boundary_edges_fixed_alpha(spark: SparkSession, folder: str, r: float = 500.0) -> DataFrame:
    """Per city: points, boundary edges and their length for radius ``r`` metres."""
    from terrafoot.operators import boundary as Bd

    # only the points are stored, not the shapes, which are read once
    return Bd.boundary_summary(_outline_points(P.valid_pois(_raw(spark, folder)).where("n_parts = 1")), "city_id", r)


def boundary_polygon(spark: SparkSession, folder: str) -> DataFrame:
    """Per city: one concave outline around all its PoIs, with the smallest radius that
    keeps it in one piece around every point."""
    from terrafoot.operators.outline import tightest_outline

    points = cut_lineage(_outline_points(pois(spark, folder)))
    lon, lat = M.ALBERS.inverse(F.col("p.x"), F.col("p.y"))
    found = tightest_outline(points, "city_id").join(points.groupBy("city_id").agg(F.count(F.lit(1)).alias("n_points")), "city_id")
    corners = found.select("*", F.posexplode_outer(F.arrays_zip(F.col("xs").alias("x"), F.col("ys").alias("y"))).alias("at", "p"))
    # corner by corner, because the inverse projection is a long expression
    corner = F.struct("at", lon.alias("x"), lat.alias("y"))
    keys = ["city_id", "n_points", "radius_m", "area_m2", "perimeter_m"]
    rings = corners.groupBy(*keys).agg(F.array_sort(F.collect_list(corner)).alias("ring"))
    shape = F.array(F.array(F.transform("ring", lambda c: F.struct(c["x"].alias("x"), c["y"].alias("y")))))
    return rings.select(*keys, F.when(F.col("radius_m").isNotNull(), wkt.to_wkt(shape)).alias("outline"))
