"""The pipeline on a small corpus made up for the test, stage by stage."""

import random

from corpus_pipeline import STAGES, drop_near_duplicates, run

WORDS = {"aa": [a + b for a in "kalomitu" for b in ("bel", "dor", "fin")], "bb": [a + b for a in "xyzqwv" for b in ("ström", "ach", "ung")]}


def text(rng, lang, n=60):
    return " ".join(rng.choices(WORDS[lang], k=n)) + "."


def test_each_stage_decides_on_all_rows(spark, tmp_path):
    rng = random.Random(6)
    clean = [(i, text(rng, ("aa", "bb")[i % 2]), ("aa", "bb")[i % 2]) for i in range(100)]
    toxic = [(i, text(rng, "aa") + " grubling " + text(rng, "aa"), "aa") for i in range(100, 140)]
    copies = [(200 + i, *clean[i][1:]) for i in range(10)] + [(210, clean[0][1] + "!", None)]
    odd = [(300, None, None), (301, "", "aa"), (302, "12 34", "aa"), (303, text(rng, "aa", 20_000), None)]
    rows = [(i, t, lang, "made up", len(t or "")) for i, t, lang in clean + toxic + copies + odd]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    labels = [(i, 1, 0) for i in range(0, 80)] + [(i, 0, 1) for i in range(100, 130)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")

    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    columns, kept = docs.columns, []
    for _, stage in STAGES[:-1]:
        docs = spark.createDataFrame(stage(spark, docs, str(tmp_path)).collect(), docs.schema)
        assert docs.columns == columns
        kept.append({r.doc_id for r in docs.collect()})
    all_ids = {r[0] for r in rows}
    assert all_ids - kept[0] == {300, 301, 302}
    assert kept[0] - kept[1] == set(range(100, 140))
    assert kept[1] - kept[2] >= set(range(200, 210)) and kept[2] >= {*range(100), 303}
    assert {r.doc_id for r in run(spark, str(tmp_path)).collect()} == kept[2]


def test_one_row_stays_of_each_group_of_copies(spark):
    rng = random.Random(8)
    loaded_twice, unnamed, copied, unique, mixed = (text(rng, "aa") for _ in range(5))
    rows = [(1, loaded_twice), (1, loaded_twice), (None, unnamed), (None, unnamed), (None, unnamed)]
    rows += [(2, copied), (3, copied), (3, unique), (None, mixed), (9, mixed)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = [tuple(r) for r in drop_near_duplicates(spark, docs, "").collect()]
    assert sorted(kept, key=str) == sorted([(1, loaded_twice), (None, unnamed), (2, copied), (3, unique), (9, mixed)], key=str)
