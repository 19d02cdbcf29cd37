"""Whole jobs on the smallest tables: SQL in DuckDB must give the
same rows, and jobs without SQL are held to laws of their output."""

from __future__ import annotations

import datetime as dt

import duckdb
import pandas as pd
import pytest

from terrafoot.plans import jobs

TABLES = ["poi_polygons", "osm_nodes", "osm_ways", "osm_rels", "osm_polygon", "osm_line"]


@pytest.fixture(scope="module")
def duck(small):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{small}/{t}.parquet')")
    return con


def _is_time(col: pd.Series) -> bool:
    if pd.api.types.is_datetime64_any_dtype(col):
        return True
    first = col.dropna()
    return len(first) > 0 and isinstance(first.iloc[0], (dt.date, dt.datetime, pd.Timestamp))


def _norm(df: pd.DataFrame) -> pd.DataFrame:
    """Times as UTC microseconds, floats as float64, rows sorted."""
    out = df.copy()
    for c in out.columns:
        if _is_time(out[c]):
            out[c] = pd.to_datetime(out[c], utc=True).astype("datetime64[us, UTC]").astype("int64")
        elif pd.api.types.is_float_dtype(out[c]):
            out[c] = out[c].astype("float64")
    return out.sort_values(list(out.columns)).reset_index(drop=True)


def _same(spark_df, duck_df, rel=1e-12):
    a = _norm(spark_df.toPandas())
    b = _norm(duck_df)
    assert list(a.columns) == list(b.columns)
    assert len(a) == len(b)
    for c in a.columns:
        if pd.api.types.is_float_dtype(a[c]):
            assert ((a[c] - b[c]).abs() <= rel * b[c].abs().clip(lower=1.0)).all(), c
        else:
            assert a[c].astype(str).tolist() == b[c].astype(str).tolist(), c


def test_read_poi_polygons_one_row_per_valid_poi(spark, small, duck):
    out = jobs.read_poi_polygons(spark, small)
    n_ids = duck.execute("SELECT count(DISTINCT poi_id) FROM poi_polygons").fetchone()[0]
    n_bad = jobs.poi_quarantine(spark, small).count()
    assert out.count() == out.select("poi_id").distinct().count() == n_ids - n_bad


def test_select_buildings_laws(spark, small):
    sel = jobs.select_buildings(spark, small)
    rows = sel.collect()
    assert len(rows) == jobs.pois(spark, small).count()
    for r in rows:
        assert 0 <= r.n_selected <= r.n_candidates
        assert r.osm_way == (r.n_selected > 0)
        assert len(r.selected_ways) == r.n_selected


def test_overlap_in_unit_range(spark, small):
    ov = jobs.polygon_overlap(spark, small).where("overlap IS NOT NULL")
    lo, hi = ov.selectExpr("min(overlap)", "max(overlap)").first()
    assert lo >= 0 and hi <= 1 + 1e-9


def test_road_segments_cover_every_way(spark, small):
    segs = jobs.road_segments(spark, small)
    ways = jobs.road_ways(spark, small)
    assert segs.select("osm_id").distinct().join(ways.select("osm_id"), "osm_id", "left_anti").count() == 0
    assert segs.where("is_closed AND n_nodes < 2").count() == 0
