"""PoI input: latest version per poi_id, copies, re-sends, late rows and
quarantine, on small rows built here (odd rows included)."""

from __future__ import annotations

import datetime as dt

import pytest
from terrafoot.sources import poi as P

SQ = "POLYGON ((77.0 28.0, 77.001 28.0, 77.001 28.001, 77.0 28.001, 77.0 28.0))"
SQ_BIG = "POLYGON ((77.0 28.0, 77.002 28.0, 77.002 28.002, 77.0 28.002, 77.0 28.0))"
BOWTIE = "POLYGON ((0 0, 2 2, 2 0, 0 2, 0 0))"
D1, D2 = dt.date(2026, 10, 1), dt.date(2026, 10, 2)


def ts(day: dt.date, hour: int, minute: int = 0) -> dt.datetime:
    return dt.datetime(day.year, day.month, day.day, hour, minute)


ROWS = [
    # poi_id, geometry, updated_polygon, ngram, city_id, batch_date, received_at
    (1, SQ, None, "Cafe  Roma", 7, D1, ts(D1, 10)),
    (1, SQ, None, "Cafe  Roma", 7, D1, ts(D1, 10)),  # exact copy
    (1, SQ_BIG, "", "Cafe Roma", 7, D2, ts(D2, 9)),  # re-sent, later: wins
    (2, SQ, None, None, None, D1, ts(D2, 0)),  # late by exactly midnight
    (3, BOWTIE, None, "x", 3, D1, ts(D1, 5)),  # invalid: self-crossing
    (4, None, None, "y", 3, D1, ts(dt.date(2026, 10, 4), 1)),  # NULL geometry, 3 days late
    (5, "polygon((77 28,77.001 28,77 28))", "  ", "z", 1, D2, ts(D2, 1)),  # too few points
]


@pytest.fixture(scope="module")
def raw(spark):
    return spark.createDataFrame(ROWS, P.POI_SCHEMA)


def test_latest_version_wins(raw):
    v = {r.poi_id: r for r in P.valid_pois(raw).collect()}
    assert sorted(v) == [1, 2]
    assert v[1].area == pytest.approx(4e-6, rel=1e-9)
    assert v[1].batch_date == D2 and v[1].has_update is False
    assert v[2].city_id is None


def test_quarantine_reasons(raw):
    q = {r.poi_id: r.reason for r in P.quarantine(raw).collect()}
    assert q == {3: "self_crossing", 4: "null", 5: "too_few_points"}
