"""The chunk table against the library's own encode and decode of whole texts."""

import os

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from terrafoot.llm.sentencepiece_codec import ChunkTable, encode

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
LIBRARY = SentencePieceProcessor(model_file=MODEL)
with open(MODEL, "rb") as file:
    TABLE = ChunkTable(file.read(), entries=50)

ODD = ["", " ", "   ", "a", "a ", " a", "a  b", "▁", "x▁▁y", "a\nb\t c", "é  ç 日本 テ", "</s> <s> <unk>", "\0 \x85 ", "1234 " * 9]


@settings(max_examples=300, deadline=None)
@given(st.lists(st.text(alphabet=st.one_of(st.sampled_from(" ▁ab\n.<"), st.characters(codec="utf-8"))), min_size=1, max_size=4))
def test_equals_library(texts):
    ids, counts, decoded = TABLE.encode(texts)
    want = LIBRARY.encode(texts)
    assert counts.tolist() == [len(w) for w in want]
    assert ids.tolist() == [i for w in want for i in w]
    assert decoded == [LIBRARY.decode(w) for w in want]


def test_documents(spark):
    rows = [(i, t, "x") for i, t in enumerate([*ODD, None, ODD[5], "long text " * 30_000])] + [(None, "a", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string")
    got = {r.doc_id: r for r in encode(docs, MODEL).collect()}
    assert len(got) == len(rows)
    for doc_id, text, _ in rows:
        want = LIBRARY.encode(text or "", add_eos=True)
        assert got[doc_id].ids == want
        assert got[doc_id].decoded == LIBRARY.decode(want)
    assert encode(docs.limit(0), MODEL).count() == 0


def test_model_whose_pieces_cross_words_is_refused(monkeypatch):
    monkeypatch.setattr(SentencePieceProcessor, "id_to_piece", lambda self, i: "of▁the")
    with open(MODEL, "rb") as model, pytest.raises(ValueError, match="cross"):
        ChunkTable(model.read())
