"""Byte-level BPE against the public library's encoding of whole texts."""

import os

import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from terrafoot.llm.byte_bpe import PATTERN, Merger, PieceIds, encode, merge, read_ranks

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
RANKS = read_ranks(FILE)
MERGER = Merger(RANKS)
LIBRARY = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=RANKS, special_tokens={})

ODD = ["", " ", "  \n ", "it's  a 12345 test!? ", "\0\x85\x1c x y", "é日本テ🙂‍↔️", "<|endoftext|>", "á" * 7, " 've'll"]


def leftmost_minimum(piece, ranks):
    """The ids by looking through all pairs before each merge."""
    if piece in ranks:
        return [ranks[piece]]
    parts = [piece[i : i + 1] for i in range(len(piece))]
    while True:
        known = [(ranks[a + b], i) for i, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in ranks]
        if not known:
            return [ranks[p] for p in parts]
        _, i = min(known)
        parts[i : i + 2] = [parts[i] + parts[i + 1]]


@settings(max_examples=300, deadline=None)
@given(st.binary(max_size=40) | st.text(alphabet="aehnst", max_size=60).map(str.encode))
def test_merge_equals_search_through_all_pairs(piece):
    assert merge(piece, RANKS) == leftmost_minimum(piece, RANKS) if piece else True


@settings(max_examples=300, deadline=None)
@given(st.lists(st.binary(min_size=1, max_size=70) | st.text(alphabet="aehnst", min_size=1, max_size=70).map(str.encode), max_size=8))
def test_pieces_merged_side_by_side(pieces):
    assert MERGER.merge(pieces) == [merge(p, RANKS) for p in pieces]


def test_ties_merge_from_the_left():
    ranks = {b"a": 0, b"b": 1, b"aa": 2, b"ab": 3}
    assert merge(b"aaa", ranks) == [2, 0]
    assert merge(b"aaab", ranks) == [2, 3]


@settings(max_examples=200, deadline=None)
@given(st.lists(st.text(alphabet=st.one_of(st.sampled_from(" 's1\n."), st.characters(codec="utf-8"))), min_size=1, max_size=4))
def test_table_that_is_emptied_keeps_ids_right(texts):
    table = PieceIds(MERGER, room=5)
    for part in (texts, texts[::-1]):
        assert list(table.encode([regex.findall(PATTERN, t) for t in part])) == LIBRARY.encode_ordinary_batch(part)


@pytest.mark.parametrize("extra", [[], ["long text " * 30_000, "z" * 50_000]])
def test_documents(spark, extra):
    rows = [(i, t, "x") for i, t in enumerate([*ODD, *extra, None, ODD[3]])] + [(None, "a", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string")
    got = {r.doc_id: r for r in encode(docs, FILE).collect()}
    assert len(got) == len(rows)
    for doc_id, text, _ in rows:
        assert got[doc_id].ids == LIBRARY.encode_ordinary(text or "")
        assert bytes(got[doc_id].decoded) == (text or "").encode()
    assert encode(docs.limit(0), FILE).count() == 0
