"""MinHash fingerprints of documents, and how like two of them are.

A text's shingles of five words are hashed, 128 universal hash functions reorder
the hashes, and the fingerprint keeps one byte of each function's minimum. The
share of equal bytes estimates the Jaccard similarity of two texts' shingles.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SHINGLE = 5
FUNCTIONS = 128
_rng = np.random.default_rng(42)
_FACTORS = _rng.integers(0, 1 << 63, FUNCTIONS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_OFFSETS = _rng.integers(0, 1 << 63, FUNCTIONS, dtype=np.uint64)
_ROLL = _rng.integers(0, 1 << 63, SHINGLE, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_NONE = np.full(FUNCTIONS, np.iinfo(np.uint64).max)
_BLOCK = 1024


def _hashed(words: list[bytes]) -> np.ndarray:
    return np.array(list(map(xxhash.xxh64_intdigest, words)), np.uint64)


def _minima(words: np.ndarray, start: int = 0) -> np.ndarray:
    """Minimum of each hash function over the shingles that end at word ``start`` or later.

    ``words`` holds word hashes. Four empty words stand before the first, so that
    a text has as many shingles as words.
    """
    padded = np.append(np.zeros(SHINGLE - 1, np.uint64), words)[start:]
    count = len(words) - start
    if count <= 0:
        return _NONE
    shingles = sum(padded[i : i + count] * _ROLL[i] for i in range(SHINGLE))
    shingles ^= shingles >> np.uint64(29)
    low = _NONE
    for at in range(0, count, _BLOCK):  # the table of functions x shingles stays small for any text
        part = np.multiply.outer(_FACTORS, shingles[at : at + _BLOCK])
        part += _OFFSETS[:, None]
        low = np.minimum(low, part.min(axis=1))
    return low


def _bytes(minima: np.ndarray) -> np.ndarray:
    """One well-mixed byte of each minimum."""
    return ((minima * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(56)).astype(np.uint8)


def fingerprint(text: str | None) -> np.ndarray:
    """The fingerprint (128 bytes) of a text; A-Z are lower-cased. Texts without words share one."""
    return _bytes(_minima(_hashed(_words(text or ""))))


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Estimated Jaccard similarity: the share of equal bytes, less those equal by chance."""
    return float(max(0.0, (np.mean(a == b) - 1 / 256) / (1 - 1 / 256)))


def _words(text: str) -> list[bytes]:
    return text.encode("utf-8", "surrogatepass").lower().split()


class _Document:
    def __init__(self, doc_id: int | None, text: str | None):
        self.doc_id, self.text = doc_id, text or ""
        self.words = _hashed(_words(self.text))
        self.kept = self.text[: len(self.text) - len(self.text) // 4]
        # the last kept word may be cut, so only shingles that end before it remain after the edit
        self.same = max(0, len(_words(self.kept)) - 1)
        self.head = _minima(self.words[: self.same])
        self.print = _bytes(np.minimum(self.head, _minima(self.words, self.same)))

    def compared(self, following: _Document) -> tuple:
        """The document's row, given the one that follows it."""
        edited = self.kept + following.text[: len(self.text) // 4]
        words = np.append(self.words[: self.same], _hashed(_words(edited)[self.same :]))
        changed = _bytes(np.minimum(self.head, _minima(words, self.same)))
        return (
            self.doc_id,
            len(self.text),
            hashlib.sha256(edited.encode("utf-8", "surrogatepass")).hexdigest(),
            self.print.tobytes().hex(),
            changed.tobytes().hex(),
            likeness(self.print, changed),
            likeness(self.print, following.print),
        )


def with_neighbours(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprint of every document, of an edited text, and their likeness.

    The edited text has the last quarter of the code points replaced by the first as
    many of the document that follows by id; the first one follows the last. This
    measures how a fingerprint answers to a known change and to another text.
    Null texts count as empty. Rows with equal ids follow each other by text, null ids
    come first, other columns are ignored, and an empty table gives an empty result.

    Ids are dealt into ranges, one for each shuffle partition. The first document of a
    range is also sent to the range before it, where it follows the last; so each
    text moves once, and no task sees more than its range.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    rank = F.coalesce("doc_id", F.lit(-(1 << 63))).alias("rank")
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranges = docs.select(rank).repartitionByRange(parts, "rank").groupBy(F.spark_partition_id()).agg(F.min("rank").alias("first"))
    firsts = np.array(sorted(r["first"] for r in ranges.collect()), np.int64)  # one number per partition

    @F.pandas_udf("part int, first boolean")
    def placed(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for ranks in batches:
            part = np.searchsorted(firsts, ranks.to_numpy(), "right") - 1
            yield pd.DataFrame({"part": part.astype(np.int32), "first": firsts[part] == ranks.to_numpy()})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last: _Document | None = None
        names = ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]
        for batch in batches:
            rows = []
            for doc_id, text, guest in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if guest and last is None:
                    continue  # a further row with the id of the range's first
                here = _Document(doc_id, text)
                if last:
                    rows.append(last.compared(here))
                last = None if guest else here
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows, strict=True)], names)

    own = F.struct(F.col("at.part").alias("part"), F.lit(False).alias("guest"))
    before = F.struct(F.pmod(F.col("at.part") - 1, F.lit(max(1, len(firsts)))).alias("part"), F.lit(True).alias("guest"))
    places = F.when(F.col("at.first"), F.array(own, before)).otherwise(F.array(own))
    dealt = docs.withColumn("at", placed(rank)).select("doc_id", "text", F.explode(places).alias("at"))
    dealt = dealt.select("doc_id", "text", "at.guest", "at.part").repartitionById(parts, "part")
    ordered = dealt.sortWithinPartitions("part", "guest", F.asc_nulls_first("doc_id"), "text").drop("part")
    return ordered.mapInArrow(
        run,
        "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double",
    )
