"""The hidden Markov model against sums over all state paths, expected counts by
enumeration, and held-out likelihood."""

import itertools
import math
import random
from collections import Counter

import numpy as np
import pytest

from terrafoot.llm.hidden_markov import Model, _expected, _symbols, count_words, log_likelihood, score, train


def random_model(states, symbols):
    rng = np.random.default_rng(states)
    start, move, emit = rng.random(states), rng.random((states, states)), rng.random((states, symbols))
    return Model(start / start.sum(), move / move.sum(1, keepdims=True), emit / emit.sum(1, keepdims=True))


def paths(model, symbols):
    """Every state path (the state before the first symbol included) and its probability."""
    for path in itertools.product(range(len(model.start)), repeat=len(symbols) + 1):
        p = model.start[path[0]]
        for before, here, x in zip(path, path[1:], symbols):
            p *= model.move[before, here] * model.emit[here, x]
        yield path, p


def test_likelihood_and_counts_by_enumeration():
    model = random_model(3, 5)
    rng = np.random.default_rng(1)
    sequences = [rng.integers(0, 5, n) for n in (1, 4, 6, 2)]
    want = [math.log10(sum(p for _, p in paths(model, s))) for s in sequences]
    assert np.allclose(log_likelihood(model, sequences), want)

    start, move, emit = np.zeros(3), np.zeros((3, 3)), np.zeros((3, 5))
    for s in sequences:
        total = sum(p for _, p in paths(model, s))
        for path, p in paths(model, s):
            start[path[0]] += p / total
            for before, here, x in zip(path, path[1:], s):
                move[before, here] += p / total
                emit[here, x] += p / total
    for got, expected in zip(_expected(model, sequences), (start, move, emit)):
        assert np.allclose(got, expected)


def test_long_sequences_do_not_underflow():
    model = random_model(4, 50)
    symbols = np.random.default_rng(2).integers(0, 50, 20_000)
    state, total = model.start, 0.0
    for x in symbols:
        state = (state @ model.move) * model.emit[:, x]
        total += math.log10(state.sum())
        state = state / state.sum()
    assert log_likelihood(model, [symbols, symbols[:1]])[0] == pytest.approx(total)


def test_scores(spark):
    rng = random.Random(4)
    topics = [[f"{t}{i}" for i in range(40)] for t in "abc"]
    texts = [" ".join(rng.choices(rng.choice(topics), k=30)) for _ in range(300)] + [None, "A0 \x0b a1\n"]
    learned = spark.createDataFrame([(t, "x") for t in texts], "text string, score string")
    counts = count_words(learned, frequent=60)
    model = train(learned, counts, states=4)
    held_out = [" ".join(rng.choices(rng.choice(topics), k=30)) for _ in range(40)] + ["", None, "unseen a1 UNSEEN É"]
    rows = [(i, t, "x") for i, t in enumerate(held_out)] + [(0, held_out[0], "x"), (None, "b1", "x")]
    got = score(spark.createDataFrame(rows, "doc_id long, text string, rare string"), counts, model).collect()
    assert len(got) == len(rows)

    c = Counter(w for t in texts for w in [*(t or "").lower().split(), None])
    by_id = {i: t for i, t, _ in rows}
    for r in got:
        tokens = [*(by_id[r.doc_id] or "").replace("UNSEEN", "unseen").replace("A", "a").split(), None]
        assert (r.n_tokens, r.n_known) == (len(tokens), sum(c[w] > 0 for w in tokens))
        assert r.train_tokens == sum(c.values())
        assert r.base_score == pytest.approx(sum(math.log10((c[w] + 1) / (sum(c.values()) + len(c) + 1)) for w in tokens))
    known = [r for r in got if r.doc_id is not None and r.doc_id < 40]
    assert sum(r.score for r in known) > sum(r.base_score for r in known) + 5 * len(known)


@pytest.mark.parametrize("own", [0, 1, 3])
def test_every_word_has_one_share(spark, own):
    """Probabilities of all one-word texts, an unseen word and the empty text add up
    to that of ending within one word."""
    learned = spark.createDataFrame([("a b c d a b a",), ("c d e",)], "text string")
    counts = count_words(learned, frequent=3)
    model = train(learned, counts, states=2, own=own, rounds=2)
    docs = spark.createDataFrame(list(enumerate("abcde?")), "doc_id long, text string")
    total = sum(10**r.score for r in score(docs, counts, model).collect())
    end, words = model.emit[:, -1], model.emit[:, :-1].sum(axis=1)
    assert total == pytest.approx(float((model.start @ model.move * words) @ model.move @ end))


def test_nothing_learned_and_nothing_to_score(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    counts = count_words(none)
    model = train(none, counts)
    got = score(spark.createDataFrame([(1, "a")], "doc_id long, text string"), counts, model).first()
    assert (got.n_tokens, got.n_known, got.train_tokens, got.base_score) == (2, 0, 0, 0.0)
    assert score(none, counts, model).count() == 0


def test_every_round_counts_all_texts(spark):
    rng = random.Random(7)
    texts = [" ".join(rng.choices("abcd" if i % 50 else "wxyz", k=6)) for i in range(5000)]
    learned = spark.createDataFrame([(t,) for t in texts], "text string")
    counts = count_words(learned)
    before, after = (train(learned, counts, states=3, rounds=n) for n in (2, 3))
    index = {w: i for i, w in enumerate(counts.frequent)}
    start, move, *_ = _expected(before, [_symbols(t, index)[1] for t in texts])
    assert np.allclose(after.start, (start + 1) / (start + 1).sum())
    assert np.allclose(after.move, (move + 1) / (move + 1).sum(axis=1, keepdims=True))
