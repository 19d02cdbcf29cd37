import numpy as np
import pyarrow as pa
import pytest

from terrafoot.functions import edge_pairs


def _edges(ring):
    return [dict(zip(("ax", "ay", "bx", "by"), (*a, *b), strict=True)) for a, b in zip(ring, ring[1:])]


def _column(rings):
    kind = pa.list_(pa.struct([(c, pa.float64()) for c in ("ax", "ay", "bx", "by")]))
    return pa.array([None if r is None else _edges(r) for r in rings], kind)


def _square(x, y, side):
    return [(x, y), (x + side, y), (x + side, y + side), (x, y + side), (x, y)]


def test_pairs_of_a_batch_are_measured_each_on_its_own(monkeypatch):
    monkeypatch.setattr(edge_pairs, "_BLOCK", 7)  # blocks that end within a pair
    a = _column([_square(0.0, 0.0, 4.0)] * 5 + [None])
    b = _column([_square(2.0, 2.0, 4.0), _square(4.0, 0.0, 1.0), _square(1.0, 1.0, 1.0), _square(9.0, 9.0, 1.0), None, _square(0.0, 0.0, 1.0)])
    area, meet = edge_pairs.overlaps(a, b)
    assert area == pytest.approx([4, 0, 1, 0, 0, 0])
    assert meet.tolist() == [True, True, False, False, False, False]
