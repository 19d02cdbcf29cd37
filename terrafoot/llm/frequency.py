"""The most frequent entries of a large table of counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F


def most_frequent(table: DataFrame, count: str, most: int) -> list[Row]:
    """All rows whose ``count`` reaches a threshold that at most ``most`` rows reach.

    The threshold comes from a histogram of the counts, rounded down to three digits,
    so only that and the rows themselves are sent to the driver. Rows with equal counts are
    taken or left together. The order is by count, then by the other columns.
    """
    digits = F.pow(F.lit(10.0), F.greatest(F.lit(0), F.floor(F.log10(F.col(count))).cast("int") - 2))
    rounded = (F.floor(F.col(count) / digits) * digits).cast("long")
    least, taken = None, 0
    for level in sorted(table.groupBy(rounded.alias("level")).agg(F.count(F.lit(1)).alias("rows")).collect(), reverse=True):
        taken += level.rows
        if taken > most:
            break
        least = level.level
    if least is None:
        return []
    return sorted(table.where(F.col(count) >= least).collect(), key=lambda r: (-r[count], r))
