"""Byte-level BPE with a segment tree over the byte positions of each piece.

A text is split into pieces by a pattern, and each piece is encoded on its own:
the adjacent pair of lowest rank, leftmost among equals, is merged until no pair
has a rank. A segment tree keeps the minimum over all pairs. A merge changes
three of its leaves, so a piece of n bytes takes n log n steps, however long it is.
Short pieces stand side by side in one array of trees and are merged in step. Each
task keeps the ids of the pieces it has met.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: English contractions; runs of letters, of digits or of other marks with the space before them; white space.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

_NO_PAIR = 1 << 62
_SHORT = 64  # bytes of the pieces that are merged side by side
_TREES = 1 << 12
_CHARS = 1 << 21  # characters encoded at once, so that memory is bounded by one long text


def read_ranks(file: str) -> dict[bytes, int]:
    """The ranks of a vocabulary file: a token in base64 and its rank on each line."""
    with open(file, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def merge(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """The ids of one piece. Every single byte must have a rank."""
    if piece in ranks:
        return [ranks[piece]]
    n = len(piece)
    size = 1 << (n - 1).bit_length()
    following = list(range(1, n + 2))  # start of the token after the one that starts here
    before = list(range(-1, n))

    def pair(at: int) -> int:
        """Rank and position in one number, so that a minimum is also the leftmost."""
        middle = following[at]
        rank = ranks.get(piece[at : following[middle]]) if middle < n else None
        return _NO_PAIR if rank is None else rank * size + at

    tree = [_NO_PAIR] * size + [pair(at) for at in range(n)] + [_NO_PAIR] * (size - n)
    for node in range(size - 1, 0, -1):
        tree[node] = min(tree[2 * node], tree[2 * node + 1])

    def update(at: int, value: int) -> None:
        node = at + size
        tree[node] = value
        while node > 1:
            value = min(value, tree[node ^ 1])
            node >>= 1
            if tree[node] == value:
                return
            tree[node] = value

    while tree[1] != _NO_PAIR:
        at = tree[1] % size
        gone = following[at]
        following[at] = following[gone]
        before[following[gone]] = at
        update(gone, _NO_PAIR)
        update(at, pair(at))
        if at:
            update(before[at], pair(before[at]))

    ids, at = [], 0
    while at < n:
        ids.append(ranks[piece[at : following[at]]])
        at = following[at]
    return ids


class Merger:
    """Merges many short pieces at once: one tree for each, a merge in all of them at a time."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.single = np.array([ranks[bytes([b])] for b in range(256)])
        pairs = {}
        for token, rank in ranks.items():
            for middle in range(1, len(token)):
                left, right = ranks.get(token[:middle]), ranks.get(token[middle:])
                if left is not None and right is not None:
                    pairs[left << 32 | right] = rank
        self.pairs = np.array([*sorted(pairs), 1 << 62])
        self.merged = np.array([*(pairs[p] for p in self.pairs[:-1].tolist()), 0])

    def _pair(self, left: np.ndarray, right: np.ndarray, none: int) -> np.ndarray:
        """Rank of each pair of neighbouring tokens; no token is -1."""
        pair = left << 32 | right
        at = np.searchsorted(self.pairs, pair)
        return np.where((self.pairs[at] == pair) & (left >= 0) & (right >= 0), self.merged[at], none)

    def merge(self, pieces: list[bytes]) -> list[list[int]]:
        """The ids of each piece."""
        ids = [[self.ranks[p]] if p in self.ranks else None if len(p) <= _SHORT else merge(p, self.ranks) for p in pieces]
        open_ = [i for i, found in enumerate(ids) if found is None]
        for start in range(0, len(open_), _TREES):
            part = open_[start : start + _TREES]
            for i, found in zip(part, self._short([pieces[i] for i in part]), strict=True):
                ids[i] = found
        return ids

    def _short(self, pieces: list[bytes]) -> Iterator[list[int]]:
        size = 1 << (max(map(len, pieces)) - 1).bit_length()
        wide = size + 2  # a row is a piece; one place behind it and one before it (the last) hold no token
        lengths = np.fromiter(map(len, pieces), np.int64, len(pieces))
        padded = np.frombuffer(b"".join(p.ljust(wide, b"\0") for p in pieces), np.uint8).reshape(-1, wide)
        place = np.arange(wide)
        tokens = np.where(place < lengths[:, None], self.single[padded], -1)
        following = np.tile(np.minimum(place + 1, size), (len(pieces), 1))
        before = np.tile(place - 1, (len(pieces), 1))
        none = 1 << 31
        tree = np.empty((len(pieces), 2 * size), np.int64)
        tree[:, size:] = self._pair(tokens[:, :size], tokens[:, 1 : size + 1], none) * size + place[:size]
        for node in range(size - 1, 0, -1):
            tree[:, node] = np.minimum(tree[:, 2 * node], tree[:, 2 * node + 1])

        row = np.arange(len(pieces))
        while len(row := row[tree[row, 1] < none * size]):
            rank, at = np.divmod(tree[row, 1], size)
            gone = following[row, at]
            after, left = following[row, gone], before[row, at]
            tokens[row, at], tokens[row, gone] = rank, -1
            following[row, at], before[row, after] = after, at
            tree[row, size + gone] = none * size
            tree[row, size + at] = self._pair(rank, tokens[row, after], none) * size + at
            first = left < 0
            beside = np.where(first, at, left)
            pair = self._pair(tokens[row, left], rank, none) * size + left
            tree[row, size + beside] = np.where(first, tree[row, size + at], pair)
            for node in (size + gone, size + at, size + beside):
                while node[0] > 1:
                    node = node >> 1
                    tree[row, node] = np.minimum(tree[row, 2 * node], tree[row, 2 * node + 1])
        live = tokens >= 0
        ends = live.sum(axis=1).cumsum().tolist()
        flat = tokens[live].tolist()
        return (flat[a:b] for a, b in zip([0, *ends], ends, strict=False))


class PieceIds(dict[str, list[int]]):
    """The ids of the pieces met so far; emptied when they exceed ``room`` characters."""

    def __init__(self, merger: Merger, room: int = 1 << 23):
        super().__init__()
        self.merger, self.room, self.held = merger, room, 0

    def encode(self, texts: list[list[str]]) -> Iterator[list[int]]:
        """The ids of each text, given as its pieces."""
        new = set().union(*texts).difference(self)
        self.held += sum(map(len, new))
        if self.held > self.room:
            self.clear()
            new = set().union(*texts)
            self.held = sum(map(len, new))
        new = sorted(new, key=len)  # pieces merged together should be of like lengths
        self.update(zip(new, self.merger.merge([p.encode("utf-8") for p in new]), strict=True))
        return (list(chain.from_iterable(map(self.__getitem__, pieces))) for pieces in texts)


def _batch(doc_ids: list[int | None], ids: list[list[int]], decoded: list[bytes]) -> pa.RecordBatch:
    ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
    flat = np.fromiter(chain.from_iterable(ids), np.int32, ends[-1])
    columns = [pa.array(doc_ids, pa.int64()), pa.ListArray.from_arrays(ends, flat), pa.array(decoded, pa.binary())]
    return pa.RecordBatch.from_arrays(columns, ["doc_id", "ids", "decoded"])


def encode(docs: DataFrame, ranks_file: str, pattern: str = PATTERN, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``ids`` and ``decoded`` (binary) of every row.

    ``decoded`` is made from the ids alone. Special tokens in a text are ordinary
    text. A null text counts as empty and has no ids. Other columns are ignored,
    repeated rows are kept, and an empty table gives an empty result. The ranks are
    read here and sent to the tasks.
    """
    ranks = docs.sparkSession.sparkContext.broadcast(read_ranks(ranks_file))  # a vocabulary: a few MB

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        split = regex.compile(pattern).findall
        table = PieceIds(Merger(ranks.value))
        tokens = {rank: token for token, rank in ranks.value.items()}
        for batch in batches:
            doc_ids, texts = (c.to_pylist() for c in batch.columns)
            start = held = 0
            for end, text in enumerate(texts, 1):
                held += len(text or "")
                if held >= _CHARS or end == len(texts):
                    ids = list(table.encode([split(t or "") for t in texts[start:end]]))
                    decoded = [b"".join(map(tokens.__getitem__, i)) for i in ids]
                    yield _batch(doc_ids[start:end], ids, decoded)
                    start, held = end, 0

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(run, "doc_id long, ids array<int>, decoded binary")
