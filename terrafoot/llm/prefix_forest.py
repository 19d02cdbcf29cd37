"""Nearest neighbours by cosine with a forest of hash prefixes.

Each tree gives every vector a string of 32 bits, the sides of random
hyperplanes it lies on, and keeps the strings sorted: vectors that share a prefix
stand together. A query descends to its longest matches in all trees and then
ascends in all of them at once. How far follows from what it has found: the
nearer its k-th neighbour so far, the longer the prefix that nearly every nearer vector
would share with it in some tree.

Rows are dealt into blocks of bounded size, each with a forest of its own, and every
block answers every query; only a block's best few leave it. All vectors
are indexed, and recall does not depend on the size of the table.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BITS = 32


class Forest:
    """Sorted hash strings of a block of vectors (rows of ``vectors``)."""

    def __init__(self, vectors: np.ndarray, trees: int = 32, seed: int = 7):
        self.planes = np.random.default_rng(seed).standard_normal((vectors.shape[1], trees * BITS)).astype(np.float32)
        self.vectors = vectors
        self.norms = np.sqrt((vectors * vectors).sum(axis=1))
        self.unit = (vectors / self.norms[:, None]).astype(np.float32)
        hashes = self._hashes(self.unit)
        self.order = np.argsort(hashes, axis=1, kind="stable")
        self.sorted = np.take_along_axis(hashes, self.order, axis=1)

    def _hashes(self, unit: np.ndarray) -> np.ndarray:
        """Trees x vectors."""
        sides = np.packbits(unit @ self.planes > 0, axis=1).view(">u4")
        return np.ascontiguousarray(sides.T.astype(np.uint64))

    def _ranges(self, hashes: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
        """Where the vectors that share ``depth`` bits with each query stand in each tree."""
        rest = np.uint64((1 << (BITS - depth)) - 1)
        ends = [
            (np.searchsorted(tree, h & ~rest), np.searchsorted(tree, h | rest, "right"))
            for tree, h in zip(self.sorted, hashes, strict=True)
        ]
        return np.array([e[0] for e in ends]), np.array([e[1] for e in ends])

    def search(self, queries: np.ndarray, wanted: np.ndarray, miss: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each query the rows that can be among its k nearest, and their cosines; ``wanted`` holds each query's k.

        A vector nearer than the k-th found shares the final prefix in no tree with
        probability ``miss`` at most. Rows as near as the k-th are all given, so that the
        caller can settle ties.
        """
        unit = (queries / np.sqrt((queries * queries).sum(axis=1))[:, None]).astype(np.float32)
        hashes = self._hashes(unit)
        ranges = [self._ranges(hashes, depth) for depth in range(BITS + 1)]
        sizes = np.array([(high - low).sum(axis=0) for low, high in ranges])
        share = math.log(1 - miss ** (1 / len(self.sorted)))
        for i, (query, k) in enumerate(zip(unit, wanted.tolist(), strict=True)):

            def scored(depth: int) -> tuple[np.ndarray, np.ndarray]:
                low, high = ranges[depth]
                near = np.zeros(len(self.unit), bool)
                for tree in range(len(self.order)):
                    near[self.order[tree, low[tree, i] : high[tree, i]]] = True
                rows = np.flatnonzero(near)
                return rows, self.unit[rows] @ query

            def kth(cosines: np.ndarray) -> float:
                return float(np.partition(cosines, -k)[-k]) if len(cosines) >= k else -1.0

            depth = int(np.flatnonzero(sizes[:, i] >= min(20 * k, sizes[0, i]))[-1])
            rows, cosines = scored(depth)
            same = 1 - math.acos(max(-1.0, min(1.0, kth(cosines)))) / math.pi  # chance of equal bits at that angle
            needed = BITS if same >= 1 else int(share / math.log(same)) if same > 0 else 0
            if needed < depth:
                rows, cosines = scored(needed)
            rows = rows[cosines >= kth(cosines) - 1e-5]
            exact = (self.vectors[rows] * queries[i]).sum(axis=1)
            yield rows, exact / (self.norms[rows] * math.sqrt((queries[i] * queries[i]).sum()))


def usable(vector: Column) -> Column:
    """Whether a vector has a direction: finite components, not all of them zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest(
    rows: DataFrame,
    queries: DataFrame,
    k: int = 5,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    block_rows: int = 8192,
    miss: float = 0.03,
) -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``vec_id`` and ``score`` (cosine) of the ``k`` rows
    found nearest to each query, ties to the smaller id.

    A row with the query's own id is no neighbour, and repeated rows count once. Vectors that are null, zero or hold null or
    non-finite components take no part, and vectors are compared with
    those of their own length only. With fewer than ``k`` candidates, all are returned.
    """

    def dealt(df: DataFrame, size: int, name: str) -> tuple[DataFrame, int]:
        df = df.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
        df = df.where(F.col("id").isNotNull() & usable(F.col("vector"))).distinct()
        parts = max(1, math.ceil(df.count() / size))
        return df.withColumns({"width": F.size("vector"), name: F.pmod(F.xxhash64("id", "vector"), F.lit(parts)).cast("int")}), parts

    (left, blocks), (right, chunks) = dealt(rows, block_rows, "block"), dealt(queries, block_rows, "chunk")
    left = left.withColumn("chunk", F.explode(F.sequence(F.lit(0), F.lit(chunks - 1))))
    right = right.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))

    def run(block: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(block) and len(asked):
            ids = block["id"].to_numpy()
            forest = Forest(np.stack(block["vector"].to_list()))
            # rows with the query's own id may be found too, so each of them adds one to k
            wanted = k + asked["id"].map(block["id"].value_counts()).fillna(0).to_numpy(np.int64)
            for query, (near, cosine) in zip(asked["id"], forest.search(np.stack(asked["vector"].to_list()), wanted, miss), strict=True):
                other = ids[near] != query
                near, cosine = ids[near][other], cosine[other]
                best = np.lexsort((near, -cosine))[:k]
                found.append(pd.DataFrame({"query_id": query, "vec_id": near[best], "score": cosine[best]}))
        return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})

    keys = ["width", "block", "chunk"]
    best = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInPandas(run, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = best.distinct().withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
