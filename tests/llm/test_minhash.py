"""Fingerprints against exact Jaccard similarity, and rows of following documents."""

import hashlib
import random

import numpy as np
import pytest

from terrafoot.llm.minhash import fingerprint, likeness, with_neighbours


def shingles(text):
    words = ["", "", "", "", *text.lower().split()]
    return {tuple(words[i : i + 5]) for i in range(len(words) - 4)}


@pytest.mark.parametrize("kept", [0, 50, 200, 350, 400])
def test_estimates_jaccard(kept):
    rng = random.Random(kept)
    gaps = []
    for _ in range(20):
        a = [f"w{rng.randrange(10**6)}" for _ in range(400)]
        b = a[:kept] + [f"w{rng.randrange(10**6)}" for _ in range(400 - kept)]
        x, y = shingles(" ".join(a)), shingles(" ".join(b))
        gaps.append(likeness(fingerprint(" ".join(a)), fingerprint(" ".join(b))) - len(x & y) / len(x | y))
    assert abs(np.mean(gaps)) < 0.03 and max(map(abs, gaps)) < 0.2


@pytest.mark.parametrize("partitions", [1, 3, 40])
def test_rows_follow_each_other(spark, partitions):
    rng = random.Random(2)
    texts = [" ".join(rng.choices(["Ab", "çé", "d e", "f\n", "日本"], k=rng.choice([0, 1, 3, 40, 300]))) for _ in range(60)]
    rows = [(i * i * 7 - 900, t) for i, t in enumerate(texts)] + [(5, None), (6, "x" * 300_000), (None, "first of all"), (8, "b"), (8, "a")]
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    got = with_neighbours(spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, part string").repartition(7)).collect()
    spark.conf.set("spark.sql.shuffle.partitions", before)
    ordered = sorted(((i if i is not None else -(2**63), t or "") for i, t in rows))
    want = {}
    for (i, text), (_, following) in zip(ordered, ordered[1:] + ordered[:1]):
        take = len(text) // 4
        edited = text[: len(text) - take] + following[:take]
        prints = [fingerprint(t) for t in (text, edited, following)]
        want[i, prints[0].tobytes().hex()] = (
            len(text), hashlib.sha256(edited.encode()).hexdigest(), prints[1].tobytes().hex(),
            likeness(prints[0], prints[1]), likeness(prints[0], prints[2]),
        )
    assert len(got) == len(rows)
    for r in got:
        key = (r.doc_id if r.doc_id is not None else -(2**63), r.fingerprint)
        assert want[key] == (r.n_chars, r.edited_sha256, r.edited_fingerprint, r.near_edited, r.near_next)


def test_one_and_no_document(spark):
    one = spark.createDataFrame([(3, "a b c d")], "doc_id long, text string")
    assert with_neighbours(one).first().near_next == 1.0
    assert with_neighbours(one.limit(0)).count() == 0
