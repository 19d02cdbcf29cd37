"""Near-duplicate documents by SimHash, candidates pruned on a pigeonring.

Every text gets a 64-bit fingerprint of its word shingles; two texts are linked
when their fingerprints differ in at most ``distance`` bits, and linked texts
form components.

Finding the links: the 64 bits are cut into ``segments`` laid out as a ring. If
two fingerprints differ in at most ``distance`` bits in all, some segment starts
a chain whose first l segments together differ in at most
floor(l * distance / segments) bits, for every l. The first links of that chain
have a budget of zero, so they are an equality join key; the longer chains then
discard pairs before the full Hamming check.

Groups of near copies can crowd one key with any number of fingerprints.
Such keys are not compared pair by pair: their members meet in the values one
bit away from each, which connects the same fingerprints with work in
proportion to the members (see ``_crowded_links``).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from terrafoot.operators.components import connected_components
from terrafoot.session import cut_lineage

BITS = 64
_BLOCK = 1 << 16


def simhash(text: str | None, shingle_words: int = 3) -> int:
    """64-bit SimHash of one text as a signed integer.

    A-Z are lower-cased and words are runs of anything but ASCII white space. A
    bit is set when more than half of the shingle hashes (XXH64, seed 42) have
    it. Fewer words than a shingle holds: the whole sequence is the one shingle.
    No words, or a null text: zero.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    lengths = np.fromiter(map(len, words), np.int64, len(words)) + 1
    ends = lengths.cumsum() - 1
    starts = ends + 1 - lengths
    width = min(shingle_words, len(words))
    starts, ends = starts[: len(words) - width + 1], ends[width - 1 :]
    counts = np.zeros(BITS, np.int64)
    digest = xxhash.xxh64_intdigest
    for at in range(0, len(starts), _BLOCK):  # bounds the memory that a very long text takes
        spans = zip(starts[at : at + _BLOCK].tolist(), ends[at : at + _BLOCK].tolist(), strict=True)
        hashes = np.array([digest(line[a:b], 42) for a, b in spans], dtype="<u8")
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        counts += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(counts * 2 > len(starts), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, id_col: str, text_col: str, shingle_words: int = 3) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (long) of every row; other columns are ignored."""

    @F.pandas_udf("long")
    def of(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([simhash(t, shingle_words) for t in texts], dtype="int64")

    return docs.select(F.col(id_col).alias("doc_id"), of(F.col(text_col)).alias("fingerprint"))


def _mask(segments: int, start: int, length: int) -> int:
    """Signed mask of ``length`` ring segments from segment ``start`` on."""
    edges = [round(BITS * i / segments) for i in range(segments + 1)]
    bits = sum(((1 << edges[i + 1]) - (1 << edges[i])) for i in {(start + k) % segments for k in range(length)})
    return bits - (1 << BITS) if bits >> (BITS - 1) else bits


def _by_start(start: Column, values: list[int]) -> Column:
    return F.element_at(F.array(*[F.lit(v).cast("long") for v in values]), start + 1)


def fingerprint_links(prints: DataFrame, distance: int = 2, segments: int = 5, crowd: int = 64) -> DataFrame:
    """Links ``(a, b)``, a < b, whose components are those of all pairs of the
    distinct ``fingerprint`` values at ``distance`` or fewer bits.

    Keys shared by up to ``crowd`` fingerprints yield every such pair; fuller
    keys yield enough of them to connect the same fingerprints.
    """
    if segments <= distance:
        raise ValueError("segments must exceed distance: otherwise no chain starts with equal segments")
    budget = [length * distance // segments for length in range(segments + 1)]
    free = max(length for length in range(1, segments + 1) if budget[length] == 0)
    keys = F.array(*[
        F.struct(F.lit(i).alias("start"), F.col("fingerprint").bitwiseAND(F.lit(_mask(segments, i, free))).alias("key"))
        for i in range(segments)
    ])
    posts = prints.select("fingerprint", F.explode(keys).alias("k")).select("fingerprint", "k.start", "k.key")
    sizes = posts.groupBy("start", "key").agg(F.count(F.lit(1)).alias("members")).where("members > 1")
    shared = cut_lineage(posts.join(sizes, ["start", "key"]))

    # the meeting points of crowded keys exist for two bits only; other distances compare every pair
    few = shared.where(F.col("members") <= crowd) if distance == 2 else shared
    left = few.select("start", "key", F.col("fingerprint").alias("a"))
    right = few.select("start", "key", F.col("fingerprint").alias("b"))
    differ = F.col("a").bitwiseXOR(F.col("b"))
    pairs = left.join(right, ["start", "key"]).where(F.col("a") < F.col("b"))
    for length in range(free + 1, segments + 1):
        chain = _by_start(F.col("start"), [_mask(segments, i, length) for i in range(segments)])
        pairs = pairs.where(F.bit_count(differ.bitwiseAND(chain)) <= budget[length])
    pairs = pairs.select("a", "b")
    return (pairs.union(_crowded_links(shared.where(F.col("members") > crowd))) if distance == 2 else pairs).distinct()


def _crowded_links(crowded: DataFrame) -> DataFrame:
    """Links at two bits or fewer among the fingerprints of crowded keys without comparing pairs.

    Two fingerprints are at most two bits apart exactly when some value is within
    one bit of both. Each fingerprint is therefore listed under itself and its 64
    one-bit neighbours. A list holds at most 65 members, all within two bits
    of each other, and links them to its smallest.
    """
    members = crowded.select("fingerprint").distinct()
    near = F.array(F.col("fingerprint"), *[
        F.col("fingerprint").bitwiseXOR(F.lit((1 << i) - ((1 << BITS) if i == BITS - 1 else 0))) for i in range(BITS)
    ])
    lists = members.select("fingerprint", F.explode(near).alias("value")).groupBy("value").agg(
        F.min("fingerprint").alias("a"), F.collect_set("fingerprint").alias("all")
    )
    return lists.where(F.size("all") > 1).select("a", F.explode("all").alias("b")).where("a < b")


def near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = 3,
    distance: int = 2,
) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id`` of every
    row: the smallest id reachable over links, its own included.

    Equal fingerprints are one node of the graph, so any number of exact copies
    costs one row there. Texts without words share the fingerprint zero and
    are linked like any others. Repeated rows are all returned; a row with a
    null id is returned with the component of its fingerprint. An empty table
    gives an empty result.
    """
    prints = cut_lineage(fingerprints(docs, id_col, text_col, shingle_words))
    nodes = cut_lineage(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")))
    links = fingerprint_links(nodes.select("fingerprint"), distance)
    linked = connected_components(links)
    first = (
        nodes.join(linked, F.col("fingerprint") == F.col("node"), "left")
        .select("fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component"))
    )
    smallest = first.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = first.join(smallest, "component").select("fingerprint", "component_id")
    return prints.join(named, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), BITS // 4, "0")).alias("fingerprint"), "component_id"
    )
