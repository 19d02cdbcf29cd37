"""Bucket bounds against every possible choice, and the laws of batches."""

import itertools
import random

import pytest

from terrafoot.llm.length_buckets import optimal_bounds, pack, word_tokens


def padded(histogram, bounds):
    return sum(n * min(b for b in bounds if b >= x) for x, n in histogram.items())


@pytest.mark.parametrize("seed", range(20))
def test_bounds_are_optimal(seed):
    rng = random.Random(seed)
    histogram = {rng.randint(1, 60): rng.randint(1, 50) for _ in range(rng.randint(1, 9))}
    for buckets in (1, 2, 3, 12):
        bounds = optimal_bounds(histogram, buckets)
        assert len(bounds) <= buckets and bounds[-1] == max(histogram)
        choices = [c for k in range(1, buckets + 1) for c in itertools.combinations(sorted(histogram), k) if c[-1] == max(histogram)]
        assert padded(histogram, bounds) == min(padded(histogram, c) for c in choices)


def test_batches(spark):
    rng = random.Random(1)
    lengths = [int(rng.lognormvariate(5, 1.2)) for _ in range(4000)] + [None, -3, 0, 200_000, 70_000] + [100] * 2000
    rows = spark.createDataFrame([(i if i % 9 else None, n, "x") for i, n in enumerate(lengths)], "id long, n int, batch string")
    got = pack(rows, "n", "id", token_budget=8192, buckets=8).toPandas()
    assert len(got) == len(lengths) and got.padded_length.nunique() <= 8
    assert (got.padded_length >= got.n.fillna(0)).all()
    for bound, bucket in got.groupby("padded_length"):
        room = max(1, 8192 // max(1, bound))
        sizes = bucket.groupby("batch").size().sort_index()
        assert sizes.index.tolist() == list(range(len(sizes)))
        assert (sizes.iloc[:-1] == room).all() and sizes.iloc[-1] <= room
        assert (bucket.groupby("batch")["position"].agg(lambda p: sorted(p) == list(range(len(p))))).all()
    assert pack(rows.limit(0), "n", "id").count() == 0


def test_word_tokens(spark):
    texts = spark.createDataFrame([(None,), ("",), (" a\tb\x0b\x0cc\xa0d\n",)], "text string")
    assert [r.n for r in texts.select(word_tokens(texts.text).alias("n")).collect()] == [1, 1, 4]
