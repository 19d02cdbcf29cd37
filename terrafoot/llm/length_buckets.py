"""Packing texts into padded batches with optimal length buckets.

A batch is padded to the upper length of its bucket. Dynamic programming over
the histogram of all lengths chooses the buckets that need the least padding;
inside each bucket, rows form batches that fill a token budget.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_CELLS = 4096


def word_tokens(text: Column) -> Column:
    """Number of words of a text (runs of anything but ASCII white space) and one end token."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^ \t-\r]+")), F.lit(0)).cast("long") + 1


def _rounded(length: Column) -> Column:
    """Length rounded up to its seven leading binary digits: exact up to 128, and
    within 1.6 % above, so that a histogram has about 64 bins per doubling."""
    step = F.pow(F.lit(2.0), F.greatest(F.lit(0), F.ceil(F.log2(length + F.lit(0.5))) - 7)).cast("long")
    return F.ceil(length / step).cast("long") * step


def optimal_bounds(histogram: dict[int, int], buckets: int) -> list[int]:
    """Upper lengths of at most ``buckets`` buckets that minimise the padded total."""
    if not histogram:
        return []
    lengths = np.array(sorted(histogram), np.int64)
    rows = np.append(0, np.cumsum([histogram[x] for x in lengths.tolist()], dtype=np.int64)).astype(float)
    # cost[i, j]: padded total of one bucket holding lengths i to j
    cost = np.where(np.tri(len(lengths), dtype=bool).T, lengths * (rows[None, 1:] - rows[:-1, None]), np.inf)
    best, choices = cost[0], []
    for _ in range(min(buckets, len(lengths)) - 1):
        split = np.vstack([cost[0], best[:-1, None] + cost[1:]])  # row i: the last bucket starts at length i
        choices.append(split.argmin(axis=0))
        best = split.min(axis=0)
    bounds, end = [], len(lengths) - 1
    for choice in [*reversed(choices), np.zeros(len(lengths), int)]:
        bounds.append(int(lengths[end]))
        end = int(choice[end]) - 1
        if end < 0:
            break
    return bounds[::-1]


def pack(rows: DataFrame, length: Column | str, key: Column | str, token_budget: int = 65_536, buckets: int = 16) -> DataFrame:
    """``rows`` with their place in a batch.

    Added columns, replacing any of the same name: ``padded_length`` (names the
    bucket), ``batch`` (numbered from 0 within the bucket) and ``position`` within the
    batch. A batch holds as many rows as ``token_budget`` has room for at the padded
    length, and one row where a single row exceeds it; only the last batch of a
    bucket may hold fewer. ``key`` tells rows apart and shuffles them over
    the batches; equal keys are allowed. Null and negative lengths count as 0.
    """
    column = F.col(length) if isinstance(length, str) else length
    size = _rounded(F.greatest(F.coalesce(column.cast("long"), F.lit(0)), F.lit(0)))
    rows = rows.drop("padded_length", "batch", "position").withColumn("_size", size)
    histogram = {r["_size"]: r["count"] for r in rows.groupBy("_size").count().collect()}  # some hundred bins
    bounds = optimal_bounds(histogram, buckets)
    bound = F.coalesce(*[F.when(F.col("_size") <= b, b) for b in bounds], F.lit(0)).cast("long")
    point = F.xxhash64(key)
    rows = rows.withColumns({"padded_length": bound, "_point": point, "_cell": F.pmod(point, F.lit(_CELLS))}).drop("_size")

    # rows are numbered within small cells, and each cell's first number comes from the cells' counts
    group = Window.partitionBy("padded_length")
    before = F.sum("count").over(group.orderBy("_cell").rowsBetween(Window.unboundedPreceding, -1))
    cells = rows.groupBy("padded_length", "_cell").count()
    offsets = cells.select("padded_length", "_cell", F.coalesce(before, F.lit(0)).alias("_before"))
    rank = F.row_number().over(Window.partitionBy("padded_length", "_cell").orderBy("_point")) - 1
    numbered = rows.withColumn("_rank", rank).join(F.broadcast(offsets), ["padded_length", "_cell"])  # buckets x cells at most

    number = F.col("_before") + F.col("_rank")
    per_batch = F.greatest(F.lit(1), F.floor(F.lit(token_budget) / F.greatest(F.col("padded_length"), F.lit(1))))
    return numbered.withColumns(
        {"batch": F.floor(number / per_batch), "position": (number % per_batch).cast("int")}
    ).drop("_point", "_cell", "_before", "_rank")
