"""Language ID on invented languages: held-out accuracy and odd texts."""

import random

import pytest

from terrafoot.llm.language_id import classifier, learn

SYLLABLES = {"aa": "ka lo mi tu".split(), "bb": "ström ach ung ein".split(), "cc": "xo zy qui vu".split()}


def sentence(rng, lang, words=12):
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 3))) for _ in range(words)).capitalize() + "."


def test_held_out_accuracy_and_odd_rows(spark):
    rng = random.Random(5)
    train = [(sentence(rng, lang, 40), lang, "x") for lang in SYLLABLES for _ in range(60)]
    train += [(train[0][0], "aa", "x")] * 200 + [(None, "aa", "x"), ("text of no language", None, "x"), ("123 !", "dd", "x")]
    dictionaries = learn(spark.createDataFrame(train, "text string, lang string, score string"))
    assert set(dictionaries) == set(SYLLABLES)
    assert all(len(d) <= 8192 for d in dictionaries.values())

    held_out = [(lang, sentence(rng, lang, n)) for lang in SYLLABLES for n in (6, 12, 5000) for _ in range(10)]
    docs = spark.createDataFrame(held_out, "lang string, text string")
    got = docs.select("lang", classifier(dictionaries)("text").alias("p")).collect()
    assert sum(r.lang == r.p.lang for r in got) >= 0.97 * len(got)
    assert all(0 <= r.p.score <= 1 for r in got)

    odd = spark.createDataFrame([(None,), ("",), (" 12 ½ ?! ",)], "text string")
    for row in odd.select(classifier(dictionaries)("text").alias("p")).collect():
        assert tuple(row.p) == ("und", 0.0, True)
    mixed = spark.createDataFrame([("o",)], "text string").select(classifier({"a": b"xyz", "b": b"xyz"})("text").alias("p")).first()
    assert tuple(mixed.p) == ("a", 0.5, True)


def test_nothing_to_learn(spark):
    empty = spark.createDataFrame([], "text string, lang string")
    assert learn(empty) == {}
    assert spark.createDataFrame([("hello",)], "text string").select(classifier({})("text").alias("p")).first().p.lang == "und"


@pytest.mark.parametrize(("words", "mixed_found"), [(60, 0), (400, 0.5), (4000, 0.9)])
def test_mixed_and_unlearned_languages_are_rejected(spark, words, mixed_found):
    rng = random.Random(9)
    train = [(sentence(rng, lang, 40), lang) for lang in SYLLABLES for _ in range(60)]
    predict = classifier(learn(spark.createDataFrame(train, "text string, lang string")))
    letters = [" ".join("".join(rng.choices("bdfghjknprsw", k=6)) for _ in range(words)) for _ in range(10)]
    mixed = [" ".join(sentence(rng, lang, 10) for _ in range(words // 20) for lang in ("aa", "cc")) for _ in range(10)]
    clean = [sentence(rng, lang, words) for lang in SYLLABLES for _ in range(10)]
    rows = [("letters", t) for t in letters] + [("mixed", t) for t in mixed] + [("clean", t) for t in clean]
    got = spark.createDataFrame(rows, "kind string, text string").select("kind", predict("text")["rejected"].alias("rejected")).collect()
    share = {kind: sum(r.rejected for r in got if r.kind == kind) / sum(r.kind == kind for r in got) for kind in ("letters", "mixed", "clean")}
    assert share["letters"] >= 0.9 and share["mixed"] >= mixed_found and share["clean"] == 0, share
