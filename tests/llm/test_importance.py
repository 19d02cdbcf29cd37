"""Importance resampling against a plain computation with strings."""

import hashlib
import math
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from terrafoot.llm import importance

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def features(text, longest=2):
    w = words(text)
    return [" ".join(w[i : i + k]) for k in range(1, longest + 1) for i in range(len(w) - k + 1)]


TEXTS = st.text(alphabet=st.one_of(st.sampled_from("aB1 -\n\1é日"), st.characters(codec="utf-8")), max_size=60)


@settings(max_examples=300, deadline=None)
@given(st.lists(st.none() | TEXTS, min_size=1, max_size=5), st.integers(1, 3))
def test_composed_checksums_equal_those_of_strings(texts, longest):
    counts, runs = importance.run_checksums(texts, longest)
    got = Counter((t, s) for text_of, sums in runs for t, s in zip(text_of.tolist(), sums.tolist(), strict=True))
    assert counts.tolist() == [len(words(t)) for t in texts]
    assert got == Counter((i, zlib.crc32(f.encode())) for i, t in enumerate(texts) for f in features(t, longest))


def test_very_long_words():
    texts = ["x" * 5000 + " y " + "x" * 5000 + " " + "é" * 3000, "y " + "x" * 5001]
    _, runs = importance.run_checksums(texts)
    got = Counter(s for _, sums in runs for s in sums.tolist())
    assert got == Counter(zlib.crc32(f.encode()) for t in texts for f in features(t))


def sample(docs, target, percent, least, buckets=10_000):
    """``n_features``, ``weight``, ``score`` and ``rank`` by id."""
    def bucket(f):
        return zlib.crc32(f.encode()) % buckets

    s, t = (Counter(bucket(f) for text in texts for f in features(text)) for texts in (docs.values(), target))
    size_s, size_t = s.total() + buckets, t.total() + buckets
    rows = {}
    for doc_id, text in docs.items():
        gains = [math.floor(1000 * math.log((t[b] + 1) * size_s / ((s[b] + 1) * size_t))) for b in map(bucket, features(text))]
        weight = sum(gains) // len(gains) if gains else 0
        h = int(hashlib.sha256(f"7:{doc_id}".encode()).hexdigest()[:8], 16)
        rows[doc_id] = [len(gains), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), None]
    order = sorted((i for i in docs if len(words(docs[i])) >= least), key=lambda i: (-rows[i][2], i))
    for rank, i in enumerate(order[: percent * len(order) // 100], 1):
        rows[i][3] = rank
    return {i: tuple(r) for i, r in rows.items()}


@pytest.mark.parametrize(("percent", "least"), [(25, 3), (100, 0)])
def test_sample_equals_plain_computation(spark, percent, least):
    rng = np.random.default_rng(1)
    vocabulary = ["Alpha", "beta", "gamma-ray", "ñandú", "x1", "of", "the"]
    docs = {i: " ".join(rng.choice(vocabulary, rng.integers(0, 12))) for i in range(400)}
    docs |= {400: None, 401: "", 402: "the of " * 50_000, 403: "!!", 404: docs[7]}
    target = ["alpha beta", "x1 x1 Alpha", None]
    table = spark.createDataFrame([(i, t, 1, 2) for i, t in docs.items()], "doc_id long, text string, score int, before int")
    found = importance.feature_buckets(table)
    wanted = importance.feature_buckets(spark.createDataFrame([(1, t) for t in target], "doc_id long, text string"))
    gains = importance.bucket_gains(importance.bucket_counts(found), importance.bucket_counts(wanted))
    drawn = importance.draw(importance.weigh(found, gains), percent, least)
    assert {r.doc_id: (r.n_features, r.weight, r.score, r["rank"]) for r in drawn.collect()} == sample(docs, target, percent, least)


def test_empty_and_repeated_rows(spark):
    docs = spark.createDataFrame([(1, "a b c"), (1, "a b c"), (None, "a b"), (None, None)], "doc_id long, text string")
    found, none = importance.feature_buckets(docs), importance.feature_buckets(docs.limit(0))
    gains = importance.bucket_gains(importance.bucket_counts(found), importance.bucket_counts(none))
    drawn = importance.draw(importance.weigh(found, gains), 100, least_words=0).collect()
    assert sorted(r["rank"] for r in drawn) == [1, 2, 3, 4]
    assert importance.draw(importance.weigh(none, gains), 100).count() == 0
