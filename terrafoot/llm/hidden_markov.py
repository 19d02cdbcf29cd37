"""Language-model scores from a hidden Markov model over words.

Hidden states emit the most frequent words one by one and all other words as one
class, within which a word's share follows its count. Baum-Welch trains the states:
every task computes the expected transition and emission counts of its own
texts, and Spark adds them up. A text's likelihood is computed exactly by the
scaled forward recursion over its whole length.

Word counts cover all training texts and stay in a table; only the frequent
words, whose number is fixed, travel to the tasks. The counts of all other words
meet the texts in a join.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from terrafoot.llm.frequency import most_frequent
from terrafoot.session import cut_lineage

_BLOCK = 64
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_SLICE = 1 << 21
_TOKENS = 1 << 18


@dataclass
class Counts:
    """Word counts of the training texts. ``table`` holds ``word`` and ``n`` of every
    word, ``frequent`` the counts of the most frequent ones in order."""

    table: DataFrame
    frequent: dict[bytes, int]
    texts: int
    words: int
    tokens: int
    types: int


@dataclass
class Model:
    """``start`` (states), ``move`` (states x states) and ``emit`` (states x symbols).
    Symbols are the most frequent words in order, any other word, and the end."""

    start: np.ndarray
    move: np.ndarray
    emit: np.ndarray


def _words(text: Column) -> Column:
    return F.split(F.translate(text, _UPPER, _LOWER), r"[ \t-\r]+")


def count_words(texts: DataFrame, text_col: str = "text", frequent: int = 1 << 17) -> Counts:
    """Counts of all words of ``texts``, and up to ``frequent`` of the most frequent. A null text is a text without words."""
    words = texts.select(F.explode(_words(F.col(text_col))).alias("word")).where("word != ''")
    table = cut_lineage(words.groupBy("word").agg(F.count(F.lit(1)).alias("n")))
    totals = table.agg(F.count("n").alias("types"), F.coalesce(F.sum("n"), F.lit(0)).alias("words")).first()
    top = most_frequent(table, "n", frequent)
    n = texts.count()
    return Counts(table, {r.word.encode(): r.n for r in top}, n, totals.words, totals.words + n, totals.types + (n > 0))


def _symbols(text: str | None, index: dict[bytes, int]) -> tuple[list[bytes], np.ndarray]:
    """Words of a text and their symbols, the end included."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    other = len(index)
    return words, np.array([*[index.get(w, other) for w in words], other + 1], np.int64)


def _emitted(symbols: np.ndarray, frequent: int, own: int) -> np.ndarray:
    """The model's symbols: the first ``own`` of the ``frequent`` words, any other word, the end."""
    return np.where(symbols > frequent, own + 1, np.minimum(symbols, own))


def _blocks(symbols: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The sequences cut into blocks: symbols (blocks x ``_BLOCK``), lengths, and the
    number of each block within its sequence."""
    sizes = np.array([len(s) for s in symbols])
    per_text = -(-sizes // _BLOCK)
    number = np.arange(per_text.sum()) - np.repeat(per_text.cumsum() - per_text, per_text)
    lengths = np.minimum(_BLOCK, np.repeat(sizes, per_text) - number * _BLOCK)
    out = np.zeros((len(number), _BLOCK), np.int64)
    out[np.arange(_BLOCK) < lengths[:, None]] = np.concatenate(symbols)
    return out, lengths, number


def log_likelihood(model: Model, symbols: list[np.ndarray]) -> np.ndarray:
    """log10 probability of each symbol sequence, summed over all state paths.

    The forward recursion is linear in the state probabilities, so every block's
    matrix is computed side by side with the others' and the matrices are then applied in order.
    """
    blocks, lengths, number = _blocks(symbols)
    order = np.argsort(-lengths, kind="stable")
    blocks, states = blocks[order], len(model.start)
    matrix, scale = np.tile(np.eye(states), (len(blocks), 1, 1)), np.zeros(len(blocks))
    emit = np.ascontiguousarray(model.emit.T)
    for t in range(lengths.max()):
        n = np.count_nonzero(lengths > t)  # the blocks are ordered by length
        step = (matrix[:n].reshape(-1, states) @ model.move).reshape(n, states, states)
        matrix[:n] = step * emit[blocks[:n, t]][:, None, :]
        if t % 8 == 7 or t == lengths.max() - 1:
            top = matrix.max(axis=(1, 2))
            matrix /= top[:, None, None]
            scale += np.log10(top)
    back = np.argsort(order)
    matrix, scale = matrix[back], scale[back]
    first = np.flatnonzero(number == 0)
    count = np.diff(np.append(first, len(number)))
    state, total = np.tile(model.start, (len(first), 1)), np.zeros(len(first))
    for j in range(count.max()):
        on = np.flatnonzero(count > j)
        state[on] = np.einsum("ni,nij->nj", state[on], matrix[first[on] + j])
        share = state[on].sum(axis=1)
        state[on] /= share[:, None]
        total[on] += np.log10(share) + scale[first[on] + j]
    return total


def _expected(model: Model, symbols: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray, float]:
    """Expected start, transition and emission counts, and the log10 probability of all
    symbols; each block of a text counts as a sequence."""
    blocks, lengths, _ = _blocks(symbols)
    order = np.argsort(-lengths, kind="stable")
    blocks, lengths = blocks[order], lengths[order]
    active = [int(np.count_nonzero(lengths > t)) for t in range(lengths[0])]
    # arrays hold a row per state, so that every step runs along the blocks
    begin, states = model.start[:, None], len(model.start)
    symbol = np.concatenate([blocks[:n, t] for t, n in enumerate(active)])
    seen = np.split(np.take(model.emit, symbol, axis=1), np.cumsum(active)[:-1], axis=1)
    forward, before, likely = [], np.repeat(begin, len(blocks), axis=1), 0.0
    for n, e in zip(active, seen, strict=True):
        here = (model.move.T @ before[:, :n]) * e
        share = here.sum(axis=0)
        likely += np.log10(share).sum()
        here /= share
        forward.append(here)
        before = here
    move, held = np.zeros((states, states)), []
    after = np.ones((states, len(blocks)))
    for t in reversed(range(len(active))):
        n = active[t]
        last = forward[t - 1][:, :n] if t else np.repeat(begin, n, axis=1)
        here = forward[t] * after[:, :n]
        held.append(here / here.sum(axis=0))
        ahead = seen[t] * after[:, :n]
        back = model.move @ ahead
        move += (last / (last * back).sum(axis=0)) @ ahead.T
        after[:, :n] = back / back.sum(axis=0)
    # one pass over the symbols for each state, because every pass also costs the size of the vocabulary
    weight = np.concatenate(held[::-1], axis=1)
    emitted = np.array([np.bincount(symbol, w, model.emit.shape[1]) for w in weight])
    start = begin * after
    return (start / start.sum(axis=0)).sum(axis=1), model.move * move, emitted, likely


def _slices(texts: Iterable, most: int = _SLICE) -> Iterator[list]:
    """Texts, or symbol sequences, in groups of about ``most`` characters or symbols, to bound memory."""
    held, size = [], 0
    for text in texts:
        held.append(text)
        size += (0 if text is None else len(text)) + 1
        if size >= most:
            yield held
            held, size = [], 0
    if held:
        yield held


def _coded(texts: DataFrame, counts: Counts, own: int) -> DataFrame:
    """The model's symbols of every text as 16-bit numbers, stored for all rounds of training."""
    index = {w: i for i, w in enumerate(counts.frequent)}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in _slices(batch.column(0).to_pylist()):
                found = (_emitted(_symbols(t, index)[1], len(index), own) for t in part)
                yield pa.RecordBatch.from_pydict({"symbols": pa.array([s.astype("<u2").tobytes() for s in found], pa.binary())})

    return cut_lineage(texts.mapInArrow(run, "symbols binary"))


def _improved(model: Model, coded: DataFrame, prior: np.ndarray) -> tuple[Model, float]:
    """One round of Baum-Welch over all texts: tasks count, Spark adds up. Also the log10
    probability of all symbols under the model before it."""
    states = len(model.start)
    columns = [f"w{k}" for k in range(states)]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        start, move, emit, likely = np.zeros(states), np.zeros((states, states)), np.zeros(model.emit.shape), 0.0
        for batch in batches:
            for part in _slices((np.frombuffer(b, "<u2").astype(np.int64) for b in batch["symbols"]), _TOKENS):
                found = _expected(model, part)
                start, move, emit, likely = start + found[0], move + found[1], emit + found[2], likely + found[3]
        used = np.flatnonzero(emit.sum(axis=0))
        row = np.concatenate([used, -1 - np.arange(states + 2)])
        yield pd.DataFrame(np.vstack([emit[:, used].T, move, start, np.full(states, likely)]), columns=columns).assign(symbol=row)

    sums = (
        coded.mapInPandas(run, ", ".join(f"{c} double" for c in columns) + ", symbol long")
        .groupBy("symbol").agg(*[F.sum(c).alias(c) for c in columns])
        .toArrow()  # one row per symbol and state
    )
    table = np.zeros((model.emit.shape[1] + states + 2, states))
    table[sums["symbol"].to_numpy()] = np.column_stack([sums[c].to_numpy() for c in columns])
    emit = table[: -states - 2].T + 10 * prior
    move, start = table[[-1 - k for k in range(states)]] + 1, table[-1 - states] + 1
    improved = Model(start / start.sum(), move / move.sum(axis=1, keepdims=True), emit / emit.sum(axis=1, keepdims=True))
    return improved, float(table[-states - 2, 0])


def train(
    texts: DataFrame, counts: Counts, text_col: str = "text", states: int = 8, own: int = 1 << 15, rounds: int = 13, rise: float = 5e-4
) -> Model:
    """Trains the hidden states. Every round counts over all of ``texts``; after ``rounds``, or
    once the log10 probability of a token rises by less than ``rise``, training ends.

    The ``own`` most frequent words are emitted one by one, all others as a class. Words
    never leave a state without probability: each keeps a small share of its overall frequency.
    """
    if own > (1 << 16) - 2:
        raise ValueError("symbols have two bytes")
    single = list(counts.frequent.values())[:own]
    prior = np.array([*single, counts.words - sum(single), counts.texts], float) + 1
    prior /= prior.sum()
    noise = np.random.default_rng(0).gamma(2.0, size=(states, len(prior)))
    emit = prior * noise / (prior * noise).sum(axis=1, keepdims=True)
    model = Model(np.full(states, 1 / states), 0.9 * np.eye(states) + 0.1 / states, emit)
    if not counts.texts:
        return model
    coded, before = _coded(texts.select(text_col), counts, len(single)), -math.inf
    for _ in range(rounds):
        model, likely = _improved(model, coded, prior)
        if likely - before < rise * counts.tokens:
            break
        before = likely
    return model


def score(docs: DataFrame, counts: Counts, model: Model, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score`` (word
    frequencies alone, one added to each count) and ``score`` (the model), both as log10
    probabilities of the whole text and its end.

    A null text counts as empty: its end alone. Other columns are ignored,
    repeated rows are kept, and an empty table gives an empty result.
    """
    index = {w: i for i, w in enumerate(counts.frequent)}
    add_one = np.log10(np.array([*counts.frequent.values(), 0, counts.texts], float) + 1)
    all_base = math.log10(counts.tokens + counts.types + 1)
    # a word of the class has the class's probability times its own share of the class
    own = model.emit.shape[1] - 2
    class_types = counts.types - own - (counts.texts > 0)
    class_base = math.log10(counts.words - sum(list(counts.frequent.values())[:own]) + class_types + 1)
    class_share = np.where(np.arange(len(add_one)) < own, 0.0, add_one - class_base)
    class_share[-1] = 0.0  # the end
    other, end_unknown = len(index), int(counts.texts == 0)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, at = batch.column(1).to_pylist(), 0
            for part in _slices(texts):
                found = [_symbols(t, index) for t in part]
                likely = log_likelihood(model, [_emitted(s, other, own) for _, s in found])
                rare = [[words[i] for i in np.flatnonzero(s == other)] for words, s in found]
                n_rare = np.array([len(r) for r in rare])
                words = pa.array(rare, pa.list_(pa.binary())).cast(pa.list_(pa.string()))
                columns = {
                    "doc_id": batch.column(0).slice(at, len(part)),
                    "digest": pa.array([xxhash.xxh3_128_digest((t or "").encode("utf-8", "surrogatepass")) for t in part]),
                    "n_tokens": pa.array([len(s) for _, s in found], pa.int64()),
                    "n_frequent": pa.array([len(s) for _, s in found] - n_rare - end_unknown, pa.int64()),
                    "base": pa.array([add_one[s].sum() - len(s) * all_base for _, s in found]),
                    "model": pa.array(likely + [class_share[s].sum() for _, s in found]),
                    "rare": words,
                }
                at += len(part)
                yield pa.RecordBatch.from_pydict(columns)

    schema = "doc_id long, digest binary, n_tokens long, n_frequent long, base double, model double, rare array<string>"
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).mapInArrow(run, schema)

    # one row without a word carries a text's own figures; the others look their word's count up
    own = F.array(F.lit(None).cast("string"))
    rows = texts.select("doc_id", "digest", F.struct("n_tokens", "n_frequent", "base", "model").alias("own"), F.explode(F.concat(own, "rare")).alias("word"))
    rows = rows.withColumn("own", F.when(F.col("word").isNull(), F.col("own")))
    known = rows.join(counts.table, "word", "left")
    lifted = F.sum(F.when(F.col("n").isNotNull(), F.log10(F.col("n") + 1)).otherwise(0.0))
    summed = known.groupBy("doc_id", "digest").agg(
        F.max("own").alias("own"), F.count("own").alias("copies"), F.count("n").alias("found"), lifted.alias("lift")
    )
    each = summed.select("*", F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy"))  # repeated rows
    return each.select(
        "doc_id",
        "own.n_tokens",
        (F.col("own.n_frequent") + F.col("found") / F.col("copies")).cast("long").alias("n_known"),
        F.lit(counts.tokens).cast("long").alias("train_tokens"),
        (F.col("own.base") + F.col("lift") / F.col("copies")).alias("base_score"),
        (F.col("own.model") + F.col("lift") / F.col("copies")).alias("score"),
    )
