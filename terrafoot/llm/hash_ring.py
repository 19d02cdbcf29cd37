"""Sharding on a consistent-hash ring with virtual nodes and bounded loads.

Every shard stands at many places of a ring, and a row belongs to the first
shard clockwise from its key's hash. A shard takes rows up to its bound; the rest
continue clockwise to the next shard with room. Shards therefore stay balanced
whatever the arcs' lengths, and a changed number of shards moves few rows.

The ring has a fixed number of cells. Only the count of each cell is brought
together, which is enough to decide how many of its rows go where; each row
then finds its place by its rank within its cell. All row-wise work is column
expressions, one narrow shuffle and a join with the table of cells.
"""

from __future__ import annotations

from collections.abc import Sequence

import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

CELLS = 1 << 14

Span = tuple[int, int, int, int, int]  # cell, first rank, end rank, shard, first slot


def _nodes(shards: int, virtual_nodes: int) -> list[tuple[int, int]]:
    """Cell and shard of every virtual node, clockwise."""
    hashes = sorted((xxhash.xxh64_intdigest(f"{s}/{r}"), s) for s in range(shards) for r in range(virtual_nodes))
    return [(h * CELLS >> 64, s) for h, s in hashes]


def spans(counts: dict[int, int], shards: int, virtual_nodes: int = 64, slack: float = 0.0) -> list[Span]:
    """Where the rows of each cell go, given the number of rows in each.

    Without ``slack`` the bounds add up to the number of rows, so that the shards'
    counts differ by at most one; with it, each bound is that much larger and
    fewer rows leave their home shard. Rows at home go before rows that come by.
    """
    total = sum(counts.values())
    room = [int((total // shards + (s < total % shards)) * (1 + slack)) for s in range(shards)]
    filled = [0] * shards
    nodes = _nodes(shards, virtual_nodes)
    onward = [(i + 1) % len(nodes) for i in range(len(nodes))]
    placed: list[Span] = []
    passing = []

    def put(cell: int, rank: int, rows: int, shard: int) -> int:
        taken = min(rows, room[shard] - filled[shard])
        if taken:
            placed.append((cell, rank, rank + taken, shard, filled[shard]))
            filled[shard] += taken
        return taken

    at = 0
    for cell in sorted(counts):
        while at < len(nodes) and nodes[at][0] < cell:
            at += 1
        home = at % len(nodes)
        taken = put(cell, 0, counts[cell], nodes[home][1])
        if taken < counts[cell]:
            passing.append((cell, taken, home))
    for cell, rank, node in passing:
        while rank < counts[cell]:
            trail = []
            while filled[nodes[node][1]] == room[nodes[node][1]]:
                trail.append(node)
                node = onward[node]
            for full in trail:  # a full shard never has room again: skip it from now on
                onward[full] = node
            rank += put(cell, rank, counts[cell] - rank, nodes[node][1])
    return placed


def place(
    rows: DataFrame, key: Column | str, shards: int, order: Sequence[str] = (), virtual_nodes: int = 64, slack: float = 0.0
) -> DataFrame:
    """``rows`` with ``shard`` (0 to ``shards`` - 1) and ``slot``, the row's gapless
    number within its shard; columns of these names are replaced.

    ``key`` should tell rows apart, as a document id does. Repeated and null keys
    are placed like any others. Rows of one cell are ranked by key hash, then by ``order``.
    An empty table stays empty.
    """
    if shards < 1:
        raise ValueError("at least one shard is needed")
    point = F.xxhash64(key)
    cell = F.shiftrightunsigned(point, 64 - (CELLS - 1).bit_length()).cast("int")
    counts = {r["_cell"]: r["count"] for r in rows.groupBy(cell.alias("_cell")).count().collect()}  # CELLS rows at most
    plan = rows.sparkSession.createDataFrame(
        spans(counts, shards, virtual_nodes, slack), "_cell int, _first int, _end int, shard int, _slot long"
    )
    ranked = rows.drop("shard", "slot").withColumns({"_cell": cell, "_point": point})
    ranked = ranked.withColumn("_rank", F.row_number().over(Window.partitionBy("_cell").orderBy("_point", *order)) - 1)
    within = (F.col("_rank") >= F.col("_first")) & (F.col("_rank") < F.col("_end"))
    # the plan has a few rows for each of the CELLS cells, whatever the size of the table
    placed = ranked.join(F.broadcast(plan), "_cell").where(within)
    return placed.withColumn("slot", F.col("_slot") + F.col("_rank") - F.col("_first")).drop(
        "_cell", "_point", "_rank", "_first", "_end", "_slot"
    )
