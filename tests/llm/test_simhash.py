"""SimHash links and components against all pairs compared one by one."""

import random

import pytest
import xxhash

from terrafoot.operators.components import connected_components
from terrafoot.llm.simhash import fingerprint_links, near_duplicates, simhash


def plain_simhash(text, width=3):
    words = [w for w in "".join(c.lower() if "A" <= c <= "Z" else c for c in text).replace("\t", " ").split(" ") if w]
    shingles = [" ".join(words[i : i + width]) for i in range(max(1, len(words) - width + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def reachable(values, distance):
    """Smallest value reachable from each, by comparing all pairs."""
    low = {v: v for v in values}
    changed = True
    while changed:
        changed = False
        for a in values:
            for b in values:
                if ((a ^ b) & (2**64 - 1)).bit_count() <= distance and low[b] > low[a]:
                    low[b], changed = low[a], True
    return low


@pytest.mark.parametrize("text", ["", "one", "One two", "a b c", "a b c d\ta b c", "É À b ç d", "x " * 500])
def test_fingerprint_follows_the_definition(text):
    assert simhash(text) % (1 << 64) == plain_simhash(text)


@pytest.mark.parametrize("crowd", [1, 64])
@pytest.mark.parametrize("distance", [1, 2, 3])
def test_links_connect_what_all_pairs_connect(spark, crowd, distance):
    rng = random.Random(distance)
    seeds = [rng.getrandbits(64) for _ in range(12)]
    values = {0, 1, 2**63, 2**64 - 1}
    for seed in seeds:
        for _ in range(12):
            values.add(seed ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, 3))))
    signed = sorted(v - (1 << 64) if v >> 63 else v for v in values)
    links = fingerprint_links(
        spark.createDataFrame([(v,) for v in signed], "fingerprint long"), distance, segments=2 * distance + 1, crowd=crowd
    )
    got = {r.node: r.component for r in connected_components(links).collect()}
    assert {v: got.get(v, v) for v in signed} == reachable(signed, distance)


def test_long_path_is_one_component(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(200)] + [(500, 501)], "a long, b long")
    got = {r.node: r.component for r in connected_components(links).collect()}
    assert got == {i: 0 for i in range(1, 201)} | {501: 500}


def test_documents(spark):
    base = " ".join(f"w{i}" for i in range(400))
    rows = [
        (5, base, "x"), (3, base.upper(), "x"), (9, base + " tail", None), (7, "other words entirely here", "x"),
        (1, None, "x"), (2, "", "x"), (8, " \n\t ", None), (9, base + " tail", None), (None, base, "x"),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fingerprint string")
    got = near_duplicates(docs).collect()
    assert len(got) == len(rows)
    component = {r.doc_id: r.component_id for r in got}
    near = (simhash(base) ^ simhash(base + " tail")) & (2**64 - 1)
    assert near.bit_count() <= 2
    assert component == {5: 3, 3: 3, 9: 3, 7: 7, 1: 1, 2: 1, 8: 1, None: 3}
    assert {r.fingerprint for r in got if r.doc_id in (1, 2, 8)} == {"0" * 16}
    assert near_duplicates(docs.limit(0)).count() == 0
