"""Shards of the bounded-load ring: balance, gapless slots, little movement."""

from collections import Counter

import pytest

from terrafoot.llm.hash_ring import CELLS, _nodes, place, spans


def walked(counts, shards, virtual_nodes):
    """Rows per (cell, shard) when each overflowing row walks the ring on its own."""
    total = sum(counts.values())
    room = [total // shards + (s < total % shards) for s in range(shards)]
    nodes, out, rest = _nodes(shards, virtual_nodes), Counter(), []
    for cell in sorted(counts):
        home = next((i for i, (c, _) in enumerate(nodes) if c >= cell), 0)
        for _ in range(counts[cell]):
            if room[nodes[home][1]]:
                room[nodes[home][1]] -= 1
                out[cell, nodes[home][1]] += 1
            else:
                rest.append((cell, home))
    for cell, node in rest:
        while not room[nodes[node % len(nodes)][1]]:
            node += 1
        room[nodes[node % len(nodes)][1]] -= 1
        out[cell, nodes[node % len(nodes)][1]] += 1
    return out


@pytest.mark.parametrize("counts", [{}, {0: 1}, {5: 1000}, {i * 37 % CELLS: i % 7 + 1 for i in range(900)}])
@pytest.mark.parametrize("shards", [1, 2, 7])
def test_plan_equals_walking_row_by_row(counts, shards):
    got = Counter()
    for cell, first, end, shard, _ in spans(counts, shards, 8):
        got[cell, shard] += end - first
    assert got == walked(counts, shards, 8)


def test_balanced_gapless_and_stable(spark):
    rows = spark.range(20_000).selectExpr("id", "'x' shard", "id % 3 extra").union(
        spark.createDataFrame([(None, "y", 1), (7, "y", 1), (7, "y", 1)], "id long, shard string, extra long")
    )
    before = place(rows, "id", 10, order=["extra"]).toPandas()
    assert len(before) == 20_003 and set(before.columns) == {"id", "extra", "shard", "slot"}
    sizes = before.groupby("shard").size()
    assert len(sizes) == 10 and sizes.max() - sizes.min() <= 1
    for _, slots in before.groupby("shard")["slot"]:
        assert sorted(slots) == list(range(len(slots)))
    after = place(rows, "id", 11, order=["extra"]).toPandas()
    both = before.drop_duplicates("id").merge(after.drop_duplicates("id"), on="id")
    assert (both.shard_x != both.shard_y).mean() < 0.35  # a new placement by remainder would move ten in eleven

    loose = place(rows, "id", 10, slack=0.25).groupBy("shard").count().toPandas()["count"]
    assert loose.sum() == 20_003 and loose.max() <= 1.25 * 2001


def test_empty_table_and_no_shards(spark):
    assert place(spark.range(0), "id", 3).count() == 0
    with pytest.raises(ValueError, match="shard"):
        place(spark.range(1), "id", 0)
