"""Nearest vectors by a forest of hash prefixes.

Each tree gives every vector a long hash string, one bit per random hyperplane,
and keeps the strings in a sorted array. Vectors that share a prefix are then a
contiguous run, found by binary search. A query starts at its longest prefix
matches and goes up level by level, in all trees at once, until the runs hold
enough distinct candidates; these are compared exactly.

Vectors are dealt into blocks with a forest each, and queries into groups. Every
group visits every block in a task of its own, so memory is bounded by one block
and one group, and the best of all blocks are merged per query.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

TREES, BITS = 24, 32
#: Vectors in a block and queries in a group, about.
BLOCK_ROWS, GROUP_ROWS = 4096, 4096
#: Share of a block's distinct vectors that the runs must hold before a query
#: stops going up. Neighbours that are hardly nearer than the rest need a large one.
CANDIDATE_SHARE = 0.5

_FOUND = "query_id long, vec_id long, score double"


def cosines(vectors: np.ndarray, query: np.ndarray) -> np.ndarray:
    """Cosine of each row with the query. Each row is summed by itself, so equal
    rows score equally wherever they stand."""
    return (vectors * query).sum(axis=1) / (
        np.sqrt((vectors * vectors).sum(axis=1)) * np.sqrt((query * query).sum()))


class PrefixForest:
    """Sorted hash strings of a block's distinct vectors, per tree."""

    def __init__(self, vectors: np.ndarray, seed: int = 5):
        planes = np.random.default_rng(seed).standard_normal((TREES, BITS, vectors.shape[1]))
        self.planes = planes
        self.size = len(vectors)
        hashes = self.hash(vectors)
        self.order = np.argsort(hashes, axis=1, kind="stable")
        self.sorted = np.take_along_axis(hashes, self.order, axis=1)

    def hash(self, vectors: np.ndarray) -> np.ndarray:
        """Trees x vectors: the bits of each hash string as a number."""
        weights = 1 << np.arange(BITS - 1, -1, -1, dtype=np.int64)
        return np.stack([((vectors @ p.T) > 0) @ weights for p in self.planes])

    def candidates(self, queries: np.ndarray, least: int) -> list[np.ndarray]:
        """For each query, the vectors that share its longest prefixes: at least
        ``least`` distinct ones, or all."""
        hashes = self.hash(queries)
        found: list[np.ndarray | None] = [None] * len(queries)
        open_ = np.arange(len(queries))
        for level in range(BITS, -1, -1):
            low = hashes[:, open_] >> (BITS - level) << (BITS - level)
            high = low + (1 << (BITS - level))
            a = np.stack([np.searchsorted(s, x) for s, x in zip(self.sorted, low)])
            b = np.stack([np.searchsorted(s, x) for s, x in zip(self.sorted, high)])
            still = []
            for i, q in enumerate(open_):
                if (b[:, i] - a[:, i]).sum() >= least:
                    held = np.zeros(self.size, dtype=bool)
                    for order, x, y in zip(self.order, a[:, i], b[:, i]):
                        held[order[x:y]] = True
                    members = np.flatnonzero(held)
                    if len(members) >= least or not level:
                        found[q] = members
                        continue
                still.append(q)
            open_ = np.array(still, dtype=np.int64)
            if not len(open_):
                break
        return found


def _search(share: float, k: int):
    def run(queries: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        if not len(queries) or not len(rows):
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        rows = rows.sort_values("vec_id", kind="stable")
        ids = rows["vec_id"].to_numpy()
        vectors, which = np.unique(np.stack(rows["vector"].to_list()), axis=0, return_inverse=True)
        # Of equal vectors only the lowest k + 1 ids can be among a query's k nearest.
        by_vector = np.argsort(which, kind="stable")
        starts = np.searchsorted(which[by_vector], np.arange(len(vectors) + 1))
        forest = PrefixForest(vectors)
        wanted = np.stack(queries["vector"].to_list())
        least = min(len(vectors), max(int(share * len(vectors)), 20 * k))
        out = []
        for query_id, query, near in zip(queries["vec_id"], wanted, forest.candidates(wanted, least)):
            scores = cosines(vectors[near], query)
            if len(near) > k + 1:
                top = np.flatnonzero(scores >= np.partition(scores, -(k + 1))[-(k + 1)])
                near, scores = near[top], scores[top]
            held = [(-s, i) for v, s in zip(near.tolist(), scores.tolist())
                    for i in ids[by_vector[starts[v]:starts[v + 1]][:k + 1]].tolist() if i != query_id]
            out += [(query_id, i, -s) for s, i in sorted(held)[:k]]
        return pd.DataFrame(out, columns=["query_id", "vec_id", "score"])
    return run


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = 5, share: float = CANDIDATE_SHARE) -> DataFrame:
    """The ``k`` nearest vectors of each query by cosine, the query's own id left out.

    Both tables have ``vec_id`` and ``embedding``; other columns are ignored.
    Returns ``query_id, rank, vec_id, score``; equal scores go by lower id. Null
    and zero vectors, vectors with null or non-finite components and rows without
    an id take no part; neither do vectors of another length than the most common.
    Rows that repeat an id and vector count once.
    """
    def usable(rows: DataFrame) -> DataFrame:
        vector = F.col("embedding").cast("array<double>")
        whole = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        return (rows.select(F.col("vec_id").cast("long").alias("vec_id"), vector.alias("vector"))
                .filter(F.col("vec_id").isNotNull() & whole.eqNullSafe(True)
                        & F.exists(vector, lambda x: x != 0).eqNullSafe(True)))

    rows, asked = usable(vectors), usable(queries)
    lengths = rows.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), "length").collect()
    length = lengths[0]["length"] if lengths else 0
    n_blocks = sum(r["count"] for r in lengths) // BLOCK_ROWS + 1
    n_groups = asked.count() // GROUP_ROWS + 1
    rows, asked = (t.filter(F.size("vector") == length).dropDuplicates(["vec_id"]) for t in (rows, asked))
    place = F.xxhash64("vec_id")
    rows = rows.select("*", F.pmod(place, F.lit(n_blocks)).alias("block"),
                       F.explode(F.expr(f"sequence(0L, {n_groups - 1}L)")).alias("group"))
    asked = asked.select("*", F.explode(F.expr(f"sequence(0L, {n_blocks - 1}L)")).alias("block"),
                         F.pmod(place, F.lit(n_groups)).alias("group"))
    found = asked.groupBy("block", "group").cogroup(rows.groupBy("block", "group")).applyInPandas(
        _search(share, k), _FOUND)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
