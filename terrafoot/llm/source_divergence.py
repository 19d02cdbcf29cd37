"""How the sources of a language differ in their words.

Terms are counted for every language and source, and smoothed into shares. The audit
says how far each pair of sources lies apart and which terms mark a source against
its whole language.

Text is brought in late. Tasks count their terms and write them down; all counting
then shuffles 64-bit digests alone. Spelling is looked up for terms that are frequent
enough to matter: where the smallest and the largest spelling of a digest differ, it
stands for several terms, and those are counted again by their text. The text of all
others is joined only to the rows that are returned.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from terrafoot.session import cut_lineage, job_dir

_CHARS = 1 << 24  # characters whose terms are counted together, so that memory is bounded by one long text
_BROADCAST = 1_000_000  # rows of a table that is sent to every task rather than shuffled
#: A-Z lower-cased; ASCII letters and everything beyond ASCII make terms, the rest is space.
_PLAIN = bytes(b if b > 127 or chr(b).isalpha() else 32 for b in range(256)).lower()
_TERM = ["lang", "digest", "spelling"]


def _sized(table: DataFrame) -> DataFrame:
    """A stored table, marked for broadcast if it is small enough."""
    return F.broadcast(table) if table.count() <= _BROADCAST else table


def _named(docs: DataFrame, *columns: str) -> DataFrame:
    """The columns as strings, null as ''."""
    return docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in columns])


def _counted(langs: list[str], sources: list[str], texts: list[str]) -> pa.RecordBatch:
    """One row for each language and term of these texts."""
    names, group_of = np.unique(np.array([f"{x}\0{y}" for x, y in zip(langs, sources, strict=True)], object), return_inverse=True)
    names = [name.split("\0", 1) for name in names]
    _, lang_of = np.unique(np.array([lang for lang, _ in names], object), return_inverse=True)

    lines = pa.array([text.encode("utf-8").translate(_PLAIN) for text in texts], pa.binary()).cast(pa.string())
    split = pc.ascii_split_whitespace(lines)
    terms = split.flatten().dictionary_encode()
    size = len(terms.dictionary)
    text_of = np.repeat(np.arange(len(texts)), split.value_lengths())
    in_text, times = np.unique(text_of * size + terms.indices.to_numpy(), return_counts=True)
    text_of, term = np.divmod(in_text, max(size, 1))

    in_group, at = np.unique(term * len(names) + group_of[text_of], return_inverse=True)
    term, group = np.divmod(in_group, len(names))
    occurrences, held = np.bincount(at, times).astype(np.int64), np.bincount(at)
    # groups are numbered by language, so the rows of one language and term stand together
    first = np.flatnonzero(np.diff(term * len(names) + lang_of[group], prepend=-1))
    ends = pa.array(np.append(first, len(term)), pa.int32())
    columns = [
        pa.array([lang for lang, _ in names]).take(pa.array(group[first])),
        terms.dictionary.take(pa.array(term[first])),
        pa.array(np.add.reduceat(held, first) if len(first) else held),
        pa.array(np.add.reduceat(occurrences, first) if len(first) else occurrences),
        pa.ListArray.from_arrays(ends, pa.array([source for _, source in names]).take(pa.array(group))),
        pa.ListArray.from_arrays(ends, pa.array(occurrences)),
    ]
    found = pa.RecordBatch.from_arrays(columns, ["lang", "term", "texts", "total", "sources", "occurrences"])
    return found.filter(pc.not_equal(found.column("term"), ""))  # white space at the ends of a text leaves empty terms


def count_terms(docs: DataFrame) -> DataFrame:
    """``lang``, ``term``, ``texts`` (that hold it), ``total`` (occurrences), and of these
    ``occurrences`` in each of ``sources``, as counted within tasks; a term can have
    several rows. Null languages, sources and texts count as ''."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = [c.to_pylist() for c in batch.columns]
            start = held = 0
            for end, text in enumerate(columns[2], 1):
                held += len(text)
                if held >= _CHARS or end == len(columns[2]):
                    yield _counted(*(c[start:end] for c in columns))
                    start, held = end, 0

    schema = "lang string, term string, texts long, total long, sources array<string>, occurrences array<long>"
    return _named(docs, "lang", "source", "text").mapInArrow(run, schema)


def kept_terms(found: DataFrame, digest: Column, least_texts: int) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The terms in at least ``least_texts`` texts of their language, with their
    occurrences there; their occurrences in each source; and the spelling of each digest.

    A term is a ``digest`` with ``spelling`` '', or with its text where the digest is shared.
    """
    found = found.withColumn("digest", digest)

    def frequent(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
        terms = rows.groupBy(*_TERM).agg(F.sum("texts").alias("texts"), F.sum("total").alias("total"))
        terms = cut_lineage(terms.where(F.col("texts") >= least_texts).drop("texts"))
        listed = rows.drop("total").join(_sized(terms), _TERM)
        single = listed.select(*_TERM, "total", F.explode(F.arrays_zip("sources", "occurrences")).alias("s"))
        return terms, single.groupBy(*_TERM, "total", F.col("s.sources").alias("source")).agg(F.sum("s.occurrences").alias("occurrences"))

    terms, by_source = frequent(found.withColumn("spelling", F.lit("")))
    spelled = found.join(_sized(terms), ["lang", "digest"], "left_semi").groupBy("digest")
    spelled = cut_lineage(spelled.agg(F.min("term").alias("first"), F.max("term").alias("last")))
    shared = cut_lineage(spelled.where("first <> last").select("digest"))
    if not shared.isEmpty():
        split_terms, split_sources = frequent(found.join(_sized(shared), "digest", "left_semi").withColumnRenamed("term", "spelling"))
        terms = terms.join(shared, "digest", "left_anti").unionByName(split_terms)
        by_source = by_source.join(shared, "digest", "left_anti").unionByName(split_sources)
    return terms, cut_lineage(by_source), spelled.select("digest", F.col("first").alias("term"))


def share(count: Column, total: Column, terms: Column) -> Column:
    """A term's smoothed share in billionths, at least 1; whole numbers of any size, rounded down."""
    whole = total + 2 * terms
    wide = F.call_function("div", (count + 2).cast("decimal(28,0)") * F.lit(10**9).cast("decimal(10,0)"), whole.cast("decimal(28,0)"))
    return F.when(count < 9 * 10**9, F.call_function("div", (count + 2) * 10**9, whole)).otherwise(wide) + 1


def distance(p: Column, q: Column) -> Column:
    """(p - q)² / (p + q), rounded down."""
    return F.call_function("div", (p - q) * (p - q), p + q)


def _pairs(kept: DataFrame, groups: DataFrame) -> DataFrame:
    """``lang``, ``source``, ``item`` (another source) and ``value``: the distance summed over all terms.

    Terms that a source lacks all have one share there. So most of the sum needs only how
    many terms of a source have which share; terms that both have correct it.
    """
    names = ["lang", "source", "rare", "held", "terms"]
    one = groups.select(*names)
    # sources of one language are few, but may hold most rows: they go to the rows, not the rows to one task
    other = _sized(groups.select("lang", *[F.col(c).alias(f"other_{c}") for c in names[1:]]))
    levels = kept.groupBy("lang", "source", "share").agg(F.count(F.lit(1)).alias("n"))
    one_sided = (
        levels.join(other, "lang").where("source <> other_source").groupBy("lang", "source", "other_source")
        .agg(F.sum(F.col("n") * distance(F.col("share"), F.col("other_rare"))).alias("one_sided"))
    )
    mine = kept.select(*_TERM, "source", "share", "rare")
    theirs = kept.select(*_TERM, *[F.col(c).alias(f"other_{c}") for c in ("source", "share", "rare")])
    p, q, p0, q0 = (F.col(c) for c in ("share", "other_share", "rare", "other_rare"))
    both = (
        mine.join(theirs, _TERM).where("source < other_source").groupBy("lang", "source", "other_source")
        .agg(F.sum(distance(p, q) - distance(p, q0) - distance(p0, q)).alias("shared"), F.count(F.lit(1)).alias("both_held"))
    )
    lacking = (F.col("terms") - F.col("held") - F.col("other_held") + F.coalesce("both_held", F.lit(0))) * distance(p0, q0)
    keys = ["lang", "source", "other_source"]
    back = one_sided.select("lang", F.col("source").alias("other_source"), F.col("other_source").alias("source"), F.col("one_sided").alias("back"))
    value = F.when(F.col("terms") == 0, F.lit(0)).otherwise(
        lacking + F.coalesce("one_sided", F.lit(0)) + F.coalesce("back", F.lit(0)) + F.coalesce("shared", F.lit(0))
    )
    half = (
        one.join(other, "lang").where("source < other_source")
        .join(one_sided, keys, "left").join(back, keys, "left").join(both, keys, "left")
        .select(*keys, value.cast("long").alias("value"))
    )
    ways = F.explode(F.array(*[F.struct(F.col(a).alias("source"), F.col(b).alias("item")) for a, b in (keys[1:], keys[:0:-1])]))
    return half.select("lang", ways.alias("way"), "value").select("lang", "way.source", "way.item", "value")


def audit(found: DataFrame, groups: DataFrame, digest: Column, least_texts: int = 10, top: int = 10) -> DataFrame:
    """``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``.

    Part 'pair' lists every other source of the language by its distance, part 'term' the
    ``top`` terms that the source uses more than its whole language does. Ranks go by
    value, largest first, then by item.

    ``found`` comes from ``count_terms``, ``groups`` holds every ``lang`` and ``source``, and
    ``digest`` is a whole number made from ``term``. Groups without terms take part; an
    empty table gives an empty result.
    """
    terms, kept, spelled = kept_terms(found, digest, least_texts)
    langs = terms.groupBy("lang").agg(F.count(F.lit(1)).alias("terms"), F.sum("total").alias("lang_total"))
    totals = kept.groupBy("lang", "source").agg(F.sum("occurrences").alias("source_total"), F.count(F.lit(1)).alias("held"))
    groups = groups.distinct().join(totals, ["lang", "source"], "left").join(langs, "lang", "left").na.fill(0)
    rare = F.when(F.col("terms") > 0, share(F.lit(0), F.col("source_total"), F.col("terms")))
    groups = cut_lineage(groups.withColumn("rare", rare))

    kept = kept.join(_sized(groups), ["lang", "source"])
    kept = cut_lineage(kept.select(
        *_TERM, "source", "rare",
        share(F.col("occurrences"), F.col("source_total"), F.col("terms")).alias("share"),
        share(F.col("total"), F.col("lang_total"), F.col("terms")).alias("lang_share"),
    ))
    by_value = Window.partitionBy("lang", "source").orderBy(F.desc("value"))
    marking = kept.where("share > lang_share").withColumn("value", distance(F.col("share"), F.col("lang_share")))
    marking = marking.withColumn("place", F.rank().over(by_value)).where(F.col("place") <= top)
    item = F.when(F.col("spelling") == "", F.col("term")).otherwise(F.col("spelling"))
    marking = marking.join(spelled, "digest").select("lang", "source", F.lit("term").alias("part"), item.alias("item"), "value")

    pairs = _pairs(kept, groups).select("lang", "source", F.lit("pair").alias("part"), "item", "value")
    place = F.row_number().over(Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item"))
    return pairs.union(marking).withColumn("rank", place).where((F.col("part") == "pair") | (F.col("rank") <= top))


def divergence(docs: DataFrame, least_texts: int = 10, top: int = 10) -> DataFrame:
    """``audit`` of a table with ``lang``, ``source`` and ``text``. The terms found are written
    below the checkpoint folder, so that later steps read only the columns they need."""
    folder = job_dir(docs.sparkSession, "terms")
    count_terms(docs).write.option("compression", "zstd").parquet(folder)
    return audit(docs.sparkSession.read.parquet(folder), _named(docs, "lang", "source"), F.xxhash64("term"), least_texts, top)
