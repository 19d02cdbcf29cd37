"""The source audit against a plain computation over all terms."""

import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from terrafoot.llm.source_divergence import audit, count_terms, divergence

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")


def plain_audit(docs, least, top=10):
    found, texts, groups = defaultdict(Counter), defaultdict(Counter), set()
    for lang, source, text in docs:
        lang, source = lang or "", source or ""
        terms = TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        found[lang, source].update(terms)
        texts[lang].update(set(terms))
        groups.add((lang, source))
    rows = set()
    for lang in {g[0] for g in groups}:
        kept = [t for t, n in texts[lang].items() if n >= least]
        sources = [s for g, s in groups if g == lang]
        counts = {s: found[lang, s] for s in sources}
        counts[None] = sum(counts.values(), Counter())
        total = {s: sum(c[t] for t in kept) + 2 * len(kept) for s, c in counts.items()}
        p = {s: {t: 1 + 10**9 * (c[t] + 2) // total[s] for t in kept} for s, c in counts.items()}

        def f(a, b):
            return (a - b) ** 2 // (a + b)

        for s in sources:
            pair = [(-sum(f(p[s][t], p[o][t]) for t in kept), o) for o in sources if o != s]
            term = [(-f(p[s][t], p[None][t]), t) for t in kept if counts[s][t] and p[s][t] > p[None][t]]
            for part, items, limit in (("pair", pair, None), ("term", term, top)):
                rows |= {(lang, s, part, i, -v, rank) for rank, (v, i) in enumerate(sorted(items)[:limit], 1)}
    return rows


@pytest.fixture(scope="module")
def docs():
    rng = np.random.default_rng(3)
    vocabulary = np.array(["The", "of", "wörter", "x", "día-logo", "a1b", "日本", *(f"{a}{b}" for a in "bcdfg" for b in "aeiou")])
    rows = [
        (str(rng.choice(["en", "de"])), f"s{rng.integers(5)}", " ".join(vocabulary[rng.zipf(1.4, rng.integers(0, 15)) % len(vocabulary)]))
        for _ in range(300)
    ]
    rows += [("en", "quiet", "12 !"), ("en", "quiet", None), (None, None, "lone words"), ("fr", None, "un"), ("fr", "b", ""), ("en", "s1", "of " * 20_000)]
    return rows + rows[:20]


def table(spark, docs):
    return spark.createDataFrame(docs, "lang string, source string, text string").withColumn("digest", F.lit(1))


def test_equals_plain_computation(spark, docs):
    got = divergence(table(spark, docs), least_texts=3).collect()
    assert len(got) == len(set(got))
    assert set(map(tuple, got)) == plain_audit(docs, 3)


@pytest.mark.parametrize("digests", [1, 7])
def test_terms_that_share_a_digest_are_told_apart(spark, docs, digests):
    found, groups = count_terms(table(spark, docs)), table(spark, docs).select("lang", "source").na.fill("")
    assert set(map(tuple, audit(found, groups, F.xxhash64("term") % digests, least_texts=5).collect())) == plain_audit(docs, 5)


def test_empty_table_and_no_frequent_term(spark, docs):
    assert divergence(table(spark, docs).limit(0)).count() == 0
    few = [("en", "a", "x"), ("en", "b", "y")]
    assert set(map(tuple, divergence(table(spark, few)).collect())) == {("en", "a", "pair", "b", 0, 1), ("en", "b", "pair", "a", 0, 1)}
