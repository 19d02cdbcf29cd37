"""Splitting road node lists at revisited nodes."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from terrafoot.sources.osm import split_at_revisits

CASES = [
    ([1, 2, 3, 4, 2, 5, 6], [(True, [2, 3, 4, 2]), (False, [1, 2]), (False, [2, 5, 6])]),
    ([1, 2, 2, 1], [(True, [2, 2]), (False, [1, 2]), (False, [2, 1])]),
    ([1, 2, 3, 1], [(True, [1, 2, 3, 1])]),
    ([7], []),
    ([1, 2], [(False, [1, 2])]),
    ([1, 2, 3, 1, 4, 5, 4], [(True, [1, 2, 3, 1]), (True, [4, 5, 4]), (False, [1, 4])]),
]


def brute(ids):
    """Direct scan of the rule, written as plain Python for comparison."""
    out, run = [], []
    for node in ids:
        if node in run:
            p = run.index(node)
            out.append((True, run[p:] + [node]))
            if p:
                out.append((False, run[: p + 1]))
            run = [node]
        else:
            run.append(node)
    if len(run) > 1:
        out.append((False, run))
    return out


@pytest.mark.parametrize("ids,expected", CASES)
def test_brute_matches_cases(ids, expected):
    assert sorted(brute(ids)) == sorted(expected)


def test_spark_matches_brute(spark):
    import random

    rnd = random.Random(3)
    lists = [c[0] for c in CASES] + [[rnd.randint(1, 6) for _ in range(rnd.randint(1, 12))] for _ in range(200)]
    df = spark.createDataFrame([(i, ids) for i, ids in enumerate(lists)], "i int, ids array<bigint>")
    segs = df.select("i", "ids", split_at_revisits(F.col("ids")).alias("s")).collect()
    for r in segs:
        got = [(s.is_closed, [r.ids[k] for k in s.idx]) for s in r.s]
        assert got == brute(list(r.ids)), r.ids
