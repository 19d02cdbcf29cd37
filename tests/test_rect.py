import numpy as np
import pytest

from terrafoot.functions.rect import rects


def test_rectangles_of_a_batch():
    sets = [
        [(0, 1), (1, 0), (2, 1), (1, 2), (1, 1)],  # a square on its corner
        [(0, 0), (4, 0), (4, 1), (0, 0)],
        [(0, 0), (3, 4), (0, 0)],
        [(5, 5)],
        [],
    ]
    points = np.array([p for s in sets for p in s], dtype=float)
    sides, corners = rects(points, np.append(0, np.cumsum([len(s) for s in sets])))
    assert sides == pytest.approx(np.array([[2, 2**0.5, 2**0.5], [4, 1, 4], [0, 0, 5], [0, 0, 0], [0, 0, 0]]))
    assert [len(c) for c in corners] == [5, 5, 3, 2, 0]
