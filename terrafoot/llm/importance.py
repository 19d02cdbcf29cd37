"""Importance resampling: draw the documents whose words look most like a target's.

A text's features are its runs of one or two words. Each falls into a bucket by its
CRC-32, and a document's weight is the mean log ratio of its buckets' frequencies in
the target and in the corpus. Gumbel noise on the weights turns the highest scores
into a sample without replacement.

No feature is ever built as a string. An Aho-Corasick automaton holds the distinct
words of a slice of text, each with a space on either side, and carries their checksum
and length. One scan yields these in order, and the checksum of a run of words is
composed from those of its words.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from terrafoot.session import cut_lineage

_SLICE = 1 << 22
_LONG = 1 << 10
#: A-Z lower-cased; ASCII letters, digits and everything beyond ASCII make words, the rest is space.
_PLAIN = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()


def _append_zeros(sums: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Checksums after ``counts`` further zero bytes, without the initial and final inversion.

    The step is linear over bits: for each count, the images of the 32 bits give four
    tables, one for each byte of a checksum.
    """
    distinct, which = np.unique(counts, return_inverse=True)
    tables = np.zeros((len(distinct), 4, 256), np.uint32)
    for table, count in zip(tables, distinct.tolist(), strict=True):
        zeros = bytes(count)
        base = zlib.crc32(zeros)
        for bit in range(32):
            part, size = table[bit // 8], 1 << bit % 8
            part[size : 2 * size] = part[:size] ^ np.uint32(zlib.crc32(zeros, 1 << bit) ^ base)
    out = np.zeros(len(sums), np.uint32)
    for byte in range(4):
        out ^= tables[which, byte, (sums >> np.uint32(8 * byte)) & np.uint32(255)]
    return out


def run_checksums(texts: list[str | None], longest: int = 2) -> tuple[np.ndarray, Iterator[tuple[np.ndarray, np.ndarray]]]:
    """The number of words of each text, and for runs of 1, 2, ... ``longest`` words
    the text and the CRC-32 of every run, its words joined by one space."""
    plain = [(text or "").encode("utf-8").translate(_PLAIN) for text in texts]
    stored: list[bytes] = []

    def stand_in(word: re.Match) -> bytes:
        stored.append(word[0])
        return b"\1%d" % (len(stored) - 1)

    # a very long word is scanned as a short stand-in, which keeps the automaton small
    lines = [b" %b " % re.sub(rb"[^ ]{%d,}" % _LONG, stand_in, line) for line in plain]
    words = sorted(set().union(*map(bytes.split, lines)))
    if not words:
        return np.zeros(len(texts), np.int64), iter(())
    full = [stored[int(w[1:])] if w[0] == 1 else w for w in words]
    alone = np.array([zlib.crc32(w) for w in full], np.uint32)
    after_space = np.array([zlib.crc32(b" " + w) for w in full], np.uint32)
    length = np.array([len(w) for w in full]) + 1

    automaton = ahocorasick.Automaton()
    for number, word in enumerate(words):
        automaton.add_word(f" {word.decode('latin-1')} ", number)  # one character for each byte
    automaton.make_automaton()
    found = np.fromiter(automaton.iter(b"".join(lines).decode("latin-1")), np.dtype([("end", np.int64), ("word", np.int64)]))
    text_of = np.searchsorted(np.cumsum([len(line) for line in lines]), found["end"], "right")

    def runs() -> Iterator[tuple[np.ndarray, np.ndarray]]:
        sums = alone[found["word"]]
        yield text_of, sums
        for extra in range(1, longest):
            inside = text_of[extra:] == text_of[:-extra]
            last = found["word"][extra:]
            sums = _append_zeros(sums[: len(last)], length[last]) ^ after_space[last]
            yield text_of[extra:][inside], sums[inside]

    return np.bincount(text_of, minlength=len(texts)), runs()


def feature_buckets(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", buckets: int = 10_000, longest: int = 2
) -> DataFrame:
    """``doc_id``, ``n_words`` and the ``buckets`` of all runs of words (two bytes each) of every
    row, stored, so that counting and weighing do not scan the texts twice.

    Null texts count as empty. Other columns are ignored and repeated rows are kept.
    """
    if buckets > 1 << 16:
        raise ValueError("bucket numbers have two bytes")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1).to_pylist()
            start = size = 0
            for end, text in enumerate(texts, 1):
                size += len(text or "")
                if size < _SLICE and end < len(texts):
                    continue
                words, runs = run_checksums(texts[start:end], longest)
                found = [(text_of, (sums % buckets).astype(np.uint16)) for text_of, sums in runs]
                text_of = np.concatenate([t for t, _ in found] or [np.empty(0, np.int64)])
                by_text = np.concatenate([b for _, b in found] or [np.empty(0, np.uint16)])[np.argsort(text_of, kind="stable")]
                ends = np.bincount(text_of, minlength=end - start).cumsum()
                listed = [part.tobytes() for part in np.split(by_text, ends[:-1])]
                columns = [batch.column(0).slice(start, end - start), pa.array(words), pa.array(listed, pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_words", "buckets"])
                start, size = end, 0

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return cut_lineage(rows.mapInArrow(run, "doc_id long, n_words long, buckets binary"))


def bucket_counts(features: DataFrame, buckets: int = 10_000) -> np.ndarray:
    """How many runs of words of all rows of ``feature_buckets`` fall into each bucket.

    Every task adds up its own, so the driver gets one row for each bucket.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(buckets, np.int64)
        for batch in batches:
            for listed in batch.column(0).to_pylist():
                counts += np.bincount(np.frombuffer(listed, np.uint16), minlength=buckets)
        held = counts.nonzero()[0]
        yield pa.RecordBatch.from_arrays([pa.array(held.astype(np.int32)), pa.array(counts[held])], ["bucket", "n"])

    counts = np.zeros(buckets, np.int64)
    for row in features.select("buckets").mapInArrow(run, "bucket int, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        counts[row.bucket] = row.n
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """1000 times the log ratio of each bucket's frequency in the target and in the
    corpus, one added to every count, rounded down."""
    size = len(corpus)
    ratio = (target + 1.0) * float(corpus.sum() + size) / ((corpus + 1.0) * float(target.sum() + size))
    return np.floor(1000 * np.log(ratio)).astype(np.int64)


def weigh(features: DataFrame, gains: np.ndarray) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_features`` and ``weight`` of every row of ``feature_buckets``:
    the mean gain of its runs of words, rounded down, or 0 without any."""

    @F.pandas_udf("long")
    def weight(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for lists in batches:
            found = (gains[np.frombuffer(listed, np.uint16)] for listed in lists)
            yield pd.Series([g.sum() // max(len(g), 1) for g in found], dtype="int64")

    size = (F.octet_length("buckets") / 2).cast("long")
    return features.select("doc_id", "n_words", size.alias("n_features"), weight("buckets").alias("weight"))


def gumbel_noise(key: Column, seed: int) -> Column:
    """1000 times standard Gumbel noise, rounded down; it depends on ``key`` and ``seed`` alone."""
    digits = F.substring(F.sha2(F.concat_ws(":", F.lit(str(seed)), key.cast("string")), 256), 1, 8)
    uniform = (F.conv(digits, 16, 10).cast("double") + 0.5) / F.lit(float(1 << 32))
    return F.floor(-1000 * F.log(-F.log(uniform)))


def draw(weighted: DataFrame, percent: int, least_words: int = 20, seed: int = 7) -> DataFrame:
    """``weighted`` with ``score`` and ``rank``: 1, 2, 3 ... for the ``percent`` of the rows of at
    least ``least_words`` words that score highest, null for all others.

    Scores are whole numbers in a range that only the noise and the logarithm of the
    counts set, so a small table of them tells how many rows stand before each score, and a
    row needs its place among equal scores only. Noise spreads the rows over the scores,
    also where all weights are equal; rows that share an id share their noise. Ties go to
    the smaller id, and null ids come last.
    """
    scored = cut_lineage(weighted.withColumn("score", F.col("weight") + gumbel_noise(F.col("doc_id"), seed)))
    eligible = scored.where(F.col("n_words") >= least_words)
    levels = eligible.groupBy("score").agg(F.count(F.lit(1)).alias("level_rows"))
    up_to = F.sum("level_rows").over(Window.orderBy(F.desc("score")))
    total = F.sum("level_rows").over(Window.partitionBy())
    levels = levels.select("score", (up_to - F.col("level_rows")).alias("before"), total.alias("all_rows"))
    # tens of thousands of levels at most
    placed = scored.join(F.broadcast(levels), "score", "left")
    takes_part = F.col("n_words") >= least_words
    place = F.col("before") + F.row_number().over(Window.partitionBy("score", takes_part).orderBy(F.asc_nulls_last("doc_id")))
    drawn = takes_part & (place <= F.floor(F.col("all_rows") * percent / 100))
    return placed.select(*weighted.columns, "score", F.when(drawn, place).alias("rank"))
