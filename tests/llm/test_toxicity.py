"""Toxicity learned from document labels: held-out accuracy and located sentences.
All texts are made up for the test; "grub" and "vexo" stand in for insults."""

import random

from terrafoot.llm.toxicity import learn, scorer

WORDS = [a + b for a in "ka lo mi tu re sa".split() for b in "bel dor fin gan hus jet".split()]


def document(rng, insults):
    sentences = [" ".join(rng.choices(WORDS, k=8)).capitalize() for _ in range(rng.randint(1, 12))]
    for word in insults:
        at = rng.randrange(len(sentences))
        sentences[at] += f" {word}{rng.choice(['', 'en', 'ish', 'ado'])}"
    return ". ".join(sentences) + "."


def test_finds_toxic_documents_and_sentences(spark):
    rng = random.Random(3)
    rows = [(i, document(rng, rng.sample(["grub", "Vexo"], rng.randint(1, 2)) if i % 5 == 0 else []), "x") for i in range(600)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score string")
    labels = spark.createDataFrame([(i, int(i % 5 == 0), 1) for i in range(300)] + [(0, 1, 1), (1, None, 1), (9999, 1, 0)], "doc_id long, toxic int, text int")
    model = learn(docs, labels)
    got = docs.select("doc_id", "text", scorer(model)("text").alias("s")).collect()
    for r in got:
        assert (r.s.score >= 0.7) == (r.doc_id % 5 == 0)
        if r.doc_id % 5 == 0:
            worst = r.text[r.s.sentences[0].start : r.s.sentences[0].end].lower()
            assert "grub" in worst or "vexo" in worst

    odd = spark.createDataFrame([(None,), ("",), ("İ " * 5000 + "grubby",), ("begrub",)], "text string")
    scores = [r.s.score for r in odd.select(scorer(model)("text").alias("s")).collect()]
    assert scores[0] == scores[1] == scores[3] < 0.1 and scores[2] >= 0.7


def test_one_sided_or_missing_labels(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string")
    for rows, score in (([], 0.0), ([(1, 1)], 1.0), ([(1, 0), (2, 0)], 0.0)):
        model = learn(docs, spark.createDataFrame(rows, "doc_id long, toxic int"))
        assert {r.s.score for r in docs.select(scorer(model)("text").alias("s")).collect()} == {score}
