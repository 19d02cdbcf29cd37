"""Most frequent rows: bounded, and all rows of a count together."""

import pytest

from terrafoot.llm.frequency import most_frequent

COUNTS = {"a": 12345, "b": 12301, "c": 900, "d": 7, "e": 7, "f": 7, "g": 1}


@pytest.mark.parametrize(("most", "found"), [(0, ""), (1, ""), (2, "ab"), (4, "abc"), (5, "abc"), (6, "abcdef"), (9, "abcdefg")])
def test_bounded(spark, most, found):
    table = spark.createDataFrame(list(COUNTS.items()), "word string, n long")
    assert [r.word for r in most_frequent(table, "n", most)] == list(found)
