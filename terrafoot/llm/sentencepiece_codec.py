"""Encoding and decoding with a SentencePiece model over a distinct-chunk table.

No piece of these models reaches over a white-space marker into the next word,
so a text falls into marked words (a run of markers and what follows it) that
are segmented independently. Each task segments every distinct marked word
once, keeps its ids in a table, and joins them back by position with array
lookups. The library itself does the segmentation, so ids equal its own.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

MARKER = "▁"
_CHARS = 1 << 21


class ChunkTable:
    """Ids and decoded text of every distinct marked word met so far.

    A word stands for the marked word with one marker before it. ``entries``
    bounds the table: a full one is emptied and filled anew.
    """

    def __init__(self, model: bytes, entries: int = 500_000):
        self.library = SentencePieceProcessor(model_proto=model)
        pieces = (self.library.id_to_piece(i) for i in range(self.library.get_piece_size()))
        if any(re.search(f"[^{MARKER}]{MARKER}", piece) for piece in pieces):
            raise ValueError("the model has pieces that cross a white-space marker")
        self.entries = entries
        self._clear()

    def _clear(self) -> None:
        self.rows: dict[str, int] = {}
        self.decoded: list[str] = []
        self.starts = self.lengths = np.empty(0, np.int64)
        self.ids = np.empty(0, np.int32)

    def _add(self, words: list[str]) -> None:
        ids = self.library.encode(words, num_threads=1)
        # an empty word is a lone marker, which the library drops when it stands alone
        ids = [i if w else [self.library.piece_to_id(MARKER)] for i, w in zip(ids, words, strict=True)]
        lengths = np.fromiter(map(len, ids), np.int64, len(ids))
        self.rows.update(zip(words, range(len(self.rows), len(self.rows) + len(words)), strict=True))
        self.decoded += self.library.decode(ids)
        self.starts = np.append(self.starts, len(self.ids) + lengths.cumsum() - lengths)
        self.lengths = np.append(self.lengths, lengths)
        self.ids = np.append(self.ids, np.fromiter((i for x in ids for i in x), np.int32, lengths.sum()))

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, list[str]]:
        """All ids end to end, the number of ids of each text, and each text decoded again."""
        words = [_marked_words(t) for t in texts]
        new = set().union(*words) - self.rows.keys()
        if len(self.rows) + len(new) > self.entries:
            self._clear()
            new = set().union(*words)
        if new:
            self._add(sorted(new))
        at = np.fromiter((self.rows[w] for ws in words for w in ws), np.int64, sum(map(len, words)))
        lengths = self.lengths[at]
        ends = np.append(0, lengths.cumsum())
        ids = self.ids[np.repeat(self.starts[at] - ends[:-1], lengths) + np.arange(ends[-1])]
        texts_end = np.append(0, np.cumsum([len(ws) for ws in words], dtype=np.int64))
        return ids, np.diff(ends[texts_end]), [" ".join([self.decoded[self.rows[w]] for w in ws]) for ws in words]


def _marked_words(text: str) -> list[str]:
    """The marked words of a text, each without its last leading marker."""
    if not text:
        return []
    text = text.replace(MARKER, " ")
    if "  " not in text and text[0] != " ":
        return text.split(" ")
    return re.split("(?<=[^ ]) ", text)  # of a run of spaces, all but the first belong to the word after it


def _slices(texts: list[str]) -> Iterator[tuple[int, int]]:
    """Ranges of about ``_CHARS`` characters, so that memory is bounded by one long text."""
    start = size = 0
    for i, text in enumerate(texts):
        size += len(text)
        if size >= _CHARS:
            yield start, i + 1
            start, size = i + 1, 0
    if start < len(texts):
        yield start, len(texts)


def encode(docs: DataFrame, model_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``ids`` (with the end id) and ``decoded`` of every row.

    The ids equal the library's for the whole text; ``decoded`` equals its
    decoding of them. A null text counts as empty: the end id alone. Other
    columns are ignored, repeated rows are kept, and an empty table gives an
    empty result. The model file is read here and sent to the tasks.
    """
    with open(model_file, "rb") as file:
        model = file.read()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = ChunkTable(model)
        end = table.library.eos_id()
        for batch in batches:
            texts = [t or "" for t in batch.column(1).to_pylist()]
            for a, b in _slices(texts):
                ids, counts, decoded = table.encode(texts[a:b])
                ids = np.insert(ids, counts.cumsum(), end)
                offsets = np.append(0, (counts + 1).cumsum()).astype(np.int32)
                lists = pa.ListArray.from_arrays(pa.array(offsets), pa.array(ids, pa.int32()))
                columns = [batch.column(0).slice(a, b - a), lists, pa.array(decoded, pa.string())]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "ids", "decoded"])

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(run, "doc_id long, ids array<int>, decoded string")
