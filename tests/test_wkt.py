"""WKT parsing, validation reasons, areas and the text round trip."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from terrafoot.functions import measures as M
from terrafoot.functions import wkt

SQUARE = "POLYGON ((0 0, 2 0, 2 2, 0 2, 0 0))"

CASES = [
    # text, reason, area
    (SQUARE, None, 4.0),
    ("  polygon((0 0,2 0,2 2,0 2,0 0))  ", None, 4.0),
    ("POLYGON((0 0, 0 2, 2 2, 2 0, 0 0))", None, 4.0),  # clockwise shell
    ("POLYGON ((0 0, 4 0, 4 4, 0 4, 0 0), (1 1, 1 2, 2 2, 2 1, 1 1))", None, 15.0),
    ("MULTIPOLYGON (((0 0, 1 0, 1 1, 0 1, 0 0)), ((5 5, 7 5, 7 7, 5 7, 5 5)))", None, 5.0),
    ("POLYGON ((0.1234567890123456 0, 1 0, 1 1, 0.1234567890123456 0))", None, None),
    (None, "null", None),
    ("   ", "blank", None),
    ("POLYGON EMPTY", "empty", None),
    ("POLYGON ((0 0, 2 0, 2 2, 0 2", "unparsable", None),
    ("POLYGON ((np.float64(1.5) np.float64(2.5), 1 1, 2 2, 1.5 2.5))", "unparsable", None),
    ("POLYGON ((0 0, 2 0, 2 2, 0 2))", "unclosed", None),
    ("POLYGON ((0 0, 2 0, 0 0))", "too_few_points", None),
    ("POLYGON ((0 0, 2 2, 2 0, 0 2, 0 0))", "self_crossing", None),  # bow-tie
]


@pytest.fixture(scope="module")
def parsed(spark):
    df = spark.createDataFrame([(i, c[0]) for i, c in enumerate(CASES)], "i int, g string")
    t, parts = wkt.parse_columns(F.col("g"))
    staged = df.select("i", "g", t.alias("t"), parts.alias("parts"))
    out = staged.select(
        "i", wkt.reason_of(F.col("g"), F.col("t"), F.col("parts")).alias("reason"),
        M.geom_area(F.col("parts")).alias("area"), wkt.to_wkt(F.col("parts")).alias("back"), "parts",
    )
    return {r.i: r for r in out.collect()}


@pytest.mark.parametrize("i", range(len(CASES)))
def test_reason(parsed, i):
    assert parsed[i].reason == CASES[i][1]


@pytest.mark.parametrize("i", [k for k, c in enumerate(CASES) if c[2] is not None])
def test_area(parsed, i):
    assert parsed[i].area == pytest.approx(CASES[i][2], rel=1e-12)


def test_round_trip_is_exact(spark, parsed):
    """Writing and re-parsing gives the same doubles (shortest repr)."""
    rows = [(i, r.back) for i, r in parsed.items() if r.reason is None]
    df = spark.createDataFrame(rows, "i int, g string")
    again = {r.i: r.parts for r in df.select("i", wkt.parse_parts(wkt.trimmed(F.col("g"))).alias("parts")).collect()}
    for i, parts in again.items():
        assert parts == parsed[i].parts


def test_oriented_shell_ccw_hole_cw(spark):
    df = spark.createDataFrame([(CASES[3][0],)], "g string")
    g = df.select(M.oriented(wkt.parse_parts(wkt.trimmed(F.col("g")))).alias("g")).first().g
    def signed(r):
        return sum(a.x * b.y - b.x * a.y for a, b in zip(r, r[1:])) / 2
    assert signed(g[0][0]) > 0 and signed(g[0][1]) < 0
