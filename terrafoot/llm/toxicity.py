"""Toxic documents and the sentences that make them so, learned from document
labels alone (multiple-instance learning).

A document is a bag of sentences. A sentence is toxic with a probability given by
the word beginnings it holds; the document is toxic if any sentence is
(noisy-or), or with a small probability when nothing speaks for it. Training
fits that document probability to the labels, and the fitted sentence
probabilities then tell where the offence lies.

Word beginnings of four to seven letters, and whole words, are the evidence: they
match inflected and compound forms that no single word list holds.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from terrafoot.llm.frequency import most_frequent
from terrafoot.session import cut_lineage

_WORD = re.compile(r"[^\W\d_]+")
_SENTENCE_END = re.compile(r"[.!?\n]+")
_STEMS = (4, 5, 6, 7)
_WHOLE = "$"  # ends evidence that must be a whole word
_FLUSH = 300_000


def _lower(text: str | None) -> str:
    """Lower case that keeps every character's position."""
    low = (text or "").lower()
    return low if len(low) == len(text or "") else "".join(c.lower() if len(c.lower()) == 1 else c for c in text)


def _evidence(text: str | None) -> set[str]:
    words = set(_WORD.findall(_lower(text)))
    return {w[:n] for w in words for n in _STEMS if len(w) >= n} | {w + _WHOLE for w in words}


@dataclass
class ToxicityModel:
    """Weight of each piece of evidence, the bias of a sentence that holds any,
    and the probability of a document that holds none."""

    weights: dict[str, float]
    bias: float
    leak: float


class _Finder:
    """Finds evidence in a text and the sentences it stands in."""

    def __init__(self, evidence: list[str]):
        self.machine = ahocorasick.Automaton()
        by_key: dict[str, list[tuple[int, bool]]] = {}
        for i, e in enumerate(evidence):
            by_key.setdefault(e.removesuffix(_WHOLE), []).append((i, e.endswith(_WHOLE)))
        for key, found in by_key.items():
            self.machine.add_word(key, (len(key), found))
        if by_key:
            self.machine.make_automaton()
        self.any = bool(by_key)

    def sentences(self, text: str | None) -> list[tuple[int, int, set[int]]]:
        """Start, end and evidence of every sentence with evidence."""
        low = _lower(text)
        hits = []
        for last, (length, found) in self.machine.iter(low) if self.any and low else ():
            start, end = last + 1 - length, last + 1
            if start and _WORD.match(low[start - 1]):
                continue
            ends = end == len(low) or not _WORD.match(low[end])
            hits += [(start, i) for i, whole in found if ends or not whole]
        if not hits:
            return []
        cuts = [0, *(m.end() for m in _SENTENCE_END.finditer(low)), len(low)]
        held: dict[int, set[int]] = {}
        for at, (_, i) in zip(np.searchsorted(cuts, [h[0] for h in hits], "right").tolist(), hits, strict=True):
            held.setdefault(at, set()).add(i)
        return [(cuts[at - 1], cuts[at], found) for at, found in sorted(held.items())]


def _counts(rows: DataFrame, only: set[str] | None = None) -> DataFrame:
    """In how many texts each piece of evidence occurs; partial counts leave the tasks."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: Counter[str] = Counter()
        for batch in batches:
            for text in batch["text"]:
                found = _evidence(text)
                seen.update(found if only is None else found & only)
                if len(seen) > _FLUSH:
                    yield pd.DataFrame(list(seen.items()), columns=["evidence", "texts"])
                    seen.clear()
        yield pd.DataFrame(list(seen.items()), columns=["evidence", "texts"]).astype({"texts": "int64"})

    return rows.select("text").mapInPandas(run, "evidence string, texts long").groupBy("evidence").agg(F.sum("texts").alias("texts"))


def _fit(bags: list[tuple[int, list[list[int]]]], evidence: int, rounds: int = 400) -> tuple[np.ndarray, float]:
    """Weights and bias that maximise the noisy-or likelihood of the labels."""
    label = np.array([y for y, _ in bags], float)
    doc = np.array([d for d, (_, sentences) in enumerate(bags) for _ in sentences], np.int64)
    sizes = [len(s) for _, sentences in bags for s in sentences]
    sentence = np.repeat(np.arange(len(sizes)), sizes)
    item = np.array([i for _, sentences in bags for s in sentences for i in s], np.int64)
    params, first, second = np.append(np.ones(evidence), -1.0), np.zeros(evidence + 1), np.zeros(evidence + 1)
    for step in range(1, rounds + 1):
        p = 1 / (1 + np.exp(-np.clip(params[-1] + np.bincount(sentence, params[item], len(sizes)), -30, 30)))
        clean = np.exp(np.bincount(doc, np.log1p(-np.minimum(p, 1 - 1e-12)), len(bags)))
        pull = np.where(label == 1, clean / np.maximum(1 - clean, 1e-9), -1.0)[doc] * p
        slope = np.append(np.bincount(item, pull[sentence], evidence), pull.sum()) - 0.05 * params
        first, second = 0.9 * first + 0.1 * slope, 0.99 * second + 0.01 * slope**2
        params = params + 0.1 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-9)
    return params[:-1], float(params[-1])


def learn(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
    sample_rows: int = 100_000,
    max_evidence: int = 50_000,
    chance_finds: float = 0.01,
) -> ToxicityModel:
    """Fits the model on at most about ``sample_rows`` labelled documents, taken
    evenly from ``labels`` (``id_col``, ``label_col`` 0 or 1; other rows are left out).

    Evidence is kept when more than half of its documents are toxic, and so clearly
    that among all candidates about ``chance_finds`` would be by chance. ``max_evidence`` bounds what is sent to the driver and the tasks.
    Without toxic or without clean documents the model scores all texts alike.
    """
    rows = labels.select(F.col(id_col).alias("_id"), F.col(label_col).cast("int").alias("_label")).where("_label in (0, 1)")
    n = rows.count()
    if n > sample_rows:
        rows = rows.where(F.pmod(F.xxhash64("_id"), F.lit(1 << 30)) < int(sample_rows / n * (1 << 30)))
    # at most sample_rows ids and labels are broadcast, so no text has to move
    known = docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("text")).join(F.broadcast(rows.distinct()), "_id")
    totals = {r["_label"]: r["n"] for r in known.groupBy("_label").agg(F.count(F.lit(1)).alias("n")).collect()}
    toxic, clean = totals.get(1, 0), totals.get(0, 0)
    base = toxic / max(1, toxic + clean)
    if not toxic or not clean:
        return ToxicityModel({}, 0.0, base)

    frequent = most_frequent(cut_lineage(_counts(known.where("_label = 1")).where("texts >= 3")), "texts", max_evidence)
    with_toxic = {r.evidence: r.texts for r in frequent}
    with_clean = {r.evidence: r.texts for r in _counts(known.where("_label = 0"), set(with_toxic)).collect()}

    def bits(t: int, c: int) -> float:
        share = t / (t + c)
        other = c * np.log2((1 - share) / (1 - base)) if c else 0.0
        return float(t * np.log2(share / base) + other) if share > max(base, 0.5) else 0.0

    min_bits = np.log2(max(1, len(with_toxic)) / chance_finds)
    evidence = sorted(e for e, t in with_toxic.items() if bits(t, with_clean.get(e, 0)) > min_bits)
    if not evidence:
        return ToxicityModel({}, 0.0, base)

    def bags(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        finder = _Finder(evidence)
        for batch in batches:
            found = [[sorted(s) for _, _, s in finder.sentences(t)] for t in batch["text"]]
            out = pd.DataFrame({"label": batch["_label"], "sentences": found})
            yield out[out["sentences"].map(len) > 0]

    held = [(r.label, r.sentences) for r in known.mapInPandas(bags, "label int, sentences array<array<int>>").collect()]
    weights, bias = _fit(held, len(evidence))
    silent_toxic = toxic - sum(y for y, _ in held)
    leak = silent_toxic / max(1, toxic + clean - len(held))
    return ToxicityModel(dict(zip(evidence, weights.tolist(), strict=True)), bias, leak)


def scorer(model: ToxicityModel) -> Callable[[Column], Column]:
    """Column function from a text to a struct ``(score, sentences)``.

    ``score`` is the probability that the whole text is toxic; ``sentences`` holds
    start, end (character positions) and probability of every sentence with
    evidence, most toxic first. Null and empty texts hold none and get
    the score of any text without evidence.
    """
    evidence = sorted(model.weights)

    @F.pandas_udf("score double, sentences array<struct<start int, end int, score double>>")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        finder, weight = _Finder(evidence), np.array([model.weights[e] for e in evidence])

        def one(text: str | None) -> tuple[float, list[dict]]:
            found, clean = [], 1 - model.leak
            for start, end, held in finder.sentences(text):
                p = 1 / (1 + np.exp(-np.clip(model.bias + weight[sorted(held)].sum(), -30, 30)))
                found.append({"start": start, "end": end, "score": float(p)})
                clean *= 1 - p
            return float(1 - clean), sorted(found, key=lambda s: (-s["score"], s["start"]))

        for texts in batches:
            yield pd.DataFrame([one(t) for t in texts], columns=["score", "sentences"])

    return score
