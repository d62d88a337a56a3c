"""All pairs of vectors above a cosine threshold, by traversing two cover trees at once.

Vectors of one label are dealt to balls around pivots and each ball into blocks of
bounded size. Two blocks meet in one task, and a vector goes there only if it is close
enough to the other block's ball to have a partner in it.

A task builds a cover tree of each block: nested centres with halving radii. Two nodes
whose centres are too far apart for their radii are dropped with all below them; two
that are close enough are linked whole. Only pairs of small nodes in between are
compared vector by vector, so the result is exact, and a dense group of near copies
costs far less than its number of pairs.

Distances are those between unit vectors. Equal vectors meet in one representative
first.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changeloom.llm.components import connected_components
from changeloom.sources.sinks import materialize

#: Distinct vectors in a block, about.
BLOCK_ROWS = 6000
#: Pivots of all labels together, about; they are sent to every task.
MAX_PIVOTS = 4096
#: Nodes of up to this many vectors are not divided.
LEAF = 32
#: Distances are rounded; nodes are only dropped or linked whole beyond this margin.
MARGIN = 1e-6
#: Links that a task holds before it reduces them to one per vector.
HELD_LINKS = 1 << 20


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Distances between unit vectors."""
    return np.sqrt(np.maximum(2 - 2 * (a @ b.T), 0))


class CoverTree:
    """Nested centres with halving radii over unit vectors.

    The vectors are put in an order in which every node is a range, its centre first.
    """

    def __init__(self, vectors: np.ndarray):
        self.vectors, self.order = vectors, np.arange(len(vectors))
        self.first: list[int] = []
        self.end: list[int] = []
        self.radius: list[float] = []
        self.children: list[np.ndarray | None] = []
        todo = [self._add(0, len(vectors), distances(vectors[:1], vectors))]
        while todo:
            node = todo.pop()
            if self.end[node] - self.first[node] > LEAF and self.radius[node] > MARGIN:
                self.children[node] = self._divide(node)
                todo += self.children[node].tolist()
        self.vectors = vectors[self.order]
        self.centres, self.radii = self.vectors[self.first], np.array(self.radius)

    def _add(self, first: int, end: int, from_centre: np.ndarray) -> int:
        self.first.append(first)
        self.end.append(end)
        self.radius.append(float(from_centre.max()))
        self.children.append(None)
        return len(self.first) - 1

    def _divide(self, node: int) -> np.ndarray:
        """Nodes that cover the range with the next smaller power of two as radius.
        The first one keeps its centre."""
        first, left, nodes = self.first[node], self.order[self.first[node]:self.end[node]].copy(), []
        scale = 2.0 ** (np.ceil(np.log2(self.radius[node])) - 1)
        while len(left):
            away = distances(self.vectors[left[:LEAF]], self.vectors[left])
            free = np.ones(len(left), dtype=bool)
            for centre, row in enumerate(away):
                if free[centre]:
                    near = free & (row <= scale)
                    near[centre] = True
                    size = int(near.sum())
                    self.order[first:first + size] = left[near]
                    nodes.append(self._add(first, first + size, row[near]))
                    first += size
                    free &= ~near
            left = left[free]
        return np.array(nodes)


def lowest_linked(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of ``n`` nodes, the lowest one that the edges connect it with."""
    low = np.arange(n)
    while True:
        least = np.minimum(low[a], low[b])
        new = low.copy()
        for side in (a, b):
            np.minimum.at(new, side, least)
            np.minimum.at(new, low[side], least)
        new = new[new]
        if (new == low).all():
            return low
        low = new


class Links:
    """Counts the links of the vectors in one or two trees, and how they connect."""

    def __init__(self, trees: list[CoverTree], weights: list[np.ndarray]):
        self.weights = np.concatenate([w[t.order] for t, w in zip(trees, weights)])
        self.totals = np.append(0, np.cumsum(self.weights))
        self.n = len(self.weights)
        self.counts = np.zeros(self.n, dtype=np.int64)
        self.steps = np.zeros(self.n + 1, dtype=np.int64)  # changes of a count from one vector to the next
        self.joined = np.zeros(self.n, dtype=np.int64)  # end of the longest connected range from here
        self.edges: list[tuple[np.ndarray, np.ndarray]] = []
        self.held = 0

    def link_ranges(self, a: tuple[int, int], b: tuple[int, int]) -> None:
        """Link every vector of one range with every one of another, or all of one
        range with each other."""
        for (first, end), (x, y) in ((a, b), (b, a))[:1 if a == b else 2]:
            self.steps[first] += self.totals[y] - self.totals[x]
            self.steps[end] -= self.totals[y] - self.totals[x]
            self.joined[first] = max(self.joined[first], end)
        if a == b:
            self.counts[slice(*a)] -= self.weights[slice(*a)]
        else:
            self._connect(np.array([a[0]]), np.array([b[0]]))

    def link_vectors(self, a: np.ndarray, b: np.ndarray) -> None:
        np.add.at(self.counts, a, self.weights[b])
        np.add.at(self.counts, b, self.weights[a])
        self._connect(a, b)

    def _connect(self, a: np.ndarray, b: np.ndarray) -> None:
        self.edges.append((a, b))
        self.held += len(a)
        if self.held > HELD_LINKS:
            self.edges, self.held = [(np.arange(self.n), self._lowest())], 0

    def _lowest(self) -> np.ndarray:
        a, b = (np.concatenate(x) for x in zip(*self.edges))
        return lowest_linked(self.n, a, b)

    def result(self) -> tuple[np.ndarray, np.ndarray]:
        """The number of links of every vector, and the first vector it connects with."""
        first = np.flatnonzero(self.joined)
        sizes = self.joined[first] - first
        start = np.repeat(first, sizes)
        self.edges.append((start, start + np.arange(len(start)) - np.repeat(np.cumsum(sizes) - sizes, sizes)))
        return self.counts + np.cumsum(self.steps)[:-1], self._lowest()


def traverse(trees: list[CoverTree], weights: list[np.ndarray], cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """Find all links between two trees, or within one: see :meth:`Links.result`.
    Vectors are numbered in the trees' order, those of a second tree after the first's."""
    links, reach = Links(trees, weights), np.sqrt(2 - 2 * cosine)
    left, right = trees[0], trees[-1]
    shift = 0 if left is right else len(left.order)
    root = np.array([0])
    todo = [(root, root, left is right)]
    while todo:
        a_nodes, b_nodes, within = todo.pop()
        step = max(1, (1 << 22) // len(b_nodes))
        for k in range(0, len(a_nodes), step):
            part = a_nodes[k:k + step]
            away = distances(left.centres[part], right.centres[b_nodes])
            radii = left.radii[part][:, None] + right.radii[b_nodes]
            for i, j in np.argwhere(away <= reach + radii + MARGIN).tolist():
                if within and i + k > j:
                    continue
                a, b, same = int(part[i]), int(b_nodes[j]), within and i + k == j
                a_range, b_range = (left.first[a], left.end[a]), (right.first[b] + shift, right.end[b] + shift)
                if (0 if same else away[i, j]) + radii[i, j] <= reach - MARGIN:
                    links.link_ranges(a_range, b_range)
                elif left.children[a] is None and right.children[b] is None:
                    near = left.vectors[slice(*a_range)] @ right.vectors[right.first[b]:right.end[b]].T >= cosine
                    x, y = np.nonzero(np.triu(near, 1) if same else near)
                    if len(x):
                        links.link_vectors(x + a_range[0], y + b_range[0])
                else:
                    todo.append((np.array([a]) if left.children[a] is None else left.children[a],
                                 np.array([b]) if right.children[b] is None else right.children[b], same))
    return links.result()


def unit_vectors(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """The vectors of a list column, all of one length, scaled to length one."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    vectors = column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.sqrt((vectors * vectors).sum(axis=1, keepdims=True))


def _to_balls(pivots: dict[str, np.ndarray]) -> Callable:
    """Adds the nearest pivot of a vector's group and the distance from it."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ball, away = np.full(len(batch), -1, dtype=np.int64), np.zeros(len(batch))
            names = np.array(batch["kind"].to_pylist(), dtype=object)
            for kind in set(names) & pivots.keys():
                at = np.flatnonzero(names == kind)
                found = distances(unit_vectors(batch["vector"].take(pa.array(at))), pivots[kind])
                ball[at], away[at] = found.argmin(axis=1), found.min(axis=1)
            yield pa.record_batch({"kind": batch["kind"], "id": batch["id"], "ball": pa.array(ball), "away": pa.array(away)})
    return run


def _to_blocks(pivots: dict[str, np.ndarray], balls: dict[str, np.ndarray], reach: float) -> Callable:
    """Sends each vector to every pair of blocks in which it may have a partner.
    ``balls`` has each ball's radius and number of blocks."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names = np.array(batch["kind"].to_pylist(), dtype=object)
            spread = np.array([xxhash.xxh3_64_intdigest(i.to_bytes(8, "little", signed=True)) >> 1
                               for i in batch["id"].to_pylist()], dtype=np.int64)
            for kind in sorted(set(names)):
                at = np.flatnonzero(names == kind)
                radius, blocks = balls.get(kind, np.array([[2.0], [1.0]]))
                blocks = blocks.astype(np.int64)
                if kind in pivots:
                    away = distances(unit_vectors(batch["vector"].take(pa.array(at))), pivots[kind])
                else:
                    away = np.zeros((len(at), 1))
                ball, first = away.argmin(axis=1), np.cumsum(blocks) - blocks
                own = first[ball] + spread[at] % blocks[ball]
                row, to = np.nonzero(away <= radius + reach + MARGIN)
                times = blocks[to]
                other = np.repeat(first[to], times) + np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
                row = np.repeat(row, times)
                sent = batch.select(["kind", "id", "copies", "vector"]).take(pa.array(at[row]))
                yield pa.record_batch([*sent.columns, pa.array(np.minimum(own[row], other)), pa.array(np.maximum(own[row], other)),
                                       pa.array(own[row])], names=[*sent.schema.names, "low", "high", "own"])
    return run


def _links(cosine: float) -> Callable:
    """All links within a block, or between two."""
    def run(table: pa.Table) -> pa.Table:
        own = table["own"].to_numpy()
        sides = [np.flatnonzero(own == block) for block in np.unique([table["low"][0].as_py(), table["high"][0].as_py()])]
        if not all(map(len, sides)):
            return table.select(["id", "copies", "id"]).slice(0, 0).rename_columns(["id", "links", "partner"])
        vectors, copies = unit_vectors(table["vector"]), table["copies"].to_numpy()
        trees = [CoverTree(vectors[side]) for side in sides]
        counts, partner = traverse(trees, [copies[side] for side in sides], cosine)
        ids = np.concatenate([table["id"].to_numpy()[side][tree.order] for side, tree in zip(sides, trees)])
        linked = counts > 0
        return pa.table({"id": ids[linked], "links": counts[linked], "partner": ids[partner][linked]})
    return run


def linked_vectors(vectors: DataFrame, cosine: float = 0.93) -> DataFrame:
    """Link all vectors of equal label whose cosine is at least ``cosine``.

    ``vectors`` needs ``vec_id``, ``embedding`` and ``label``; other columns are
    ignored. Returns one row per input row: ``vec_id``, ``n_links`` (other rows linked
    with it), ``component_id`` (the lowest id that links lead to) and ``kept`` (whether
    that is its own id). Vectors that are null, empty or zero or hold null or non-finite
    components, and those without an id or a label, link with nothing and are kept;
    so do vectors of different lengths. Rows that repeat an id link with each other.
    """
    spark = vectors.sparkSession
    vector = F.col("embedding").cast("array<double>")
    usable = (F.col("vec_id").isNotNull() & F.col("label").isNotNull()
              & F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
              & F.exists(vector, lambda x: x != 0)).eqNullSafe(True)
    kind = F.when(usable, F.concat_ws(" ", F.size(vector), F.col("label").cast("string")))
    key = ["kind", "digest", "check"]
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), kind.alias("kind"), vector.alias("vector"),
                          F.xxhash64(vector).alias("digest"), F.xxhash64(F.lit(1), vector).alias("check"))
    distinct = materialize(spark, rows.filter("kind is not null").groupBy(*key).agg(
        F.min("vec_id").alias("id"), F.count("*").alias("copies"), F.first("vector").alias("vector")), "distinct-vectors")

    every = max(BLOCK_ROWS, distinct.count() // MAX_PIVOTS)
    drawn = distinct.filter(F.pmod(F.xxhash64("id"), F.lit(every)) == 0).select("kind", "vector").toArrow()
    names = np.array(drawn["kind"].to_pylist(), dtype=object)
    pivots = {k: unit_vectors(drawn["vector"].combine_chunks().take(pa.array(np.flatnonzero(names == k)))) for k in set(names)}
    sizes = (distinct.select("kind", "id", "vector").mapInArrow(_to_balls(pivots), "kind string, id long, ball long, away double")
             .groupBy("kind", "ball").agg(F.count("*").alias("n"), F.max("away").alias("radius"))
             .filter((F.col("ball") >= 0) | (F.col("n") > BLOCK_ROWS)).collect())  # about one row per pivot
    balls = {k: np.tile([[-1.0], [1.0]], len(p)) for k, p in pivots.items()}  # a ball without vectors gets none
    for r in sizes:
        if r.ball < 0:
            balls[r.kind] = np.array([[2.0], [1.0]])
        balls[r.kind][:, max(r.ball, 0)] = r.radius if r.ball >= 0 else 2.0, -(-r.n // BLOCK_ROWS)

    reach = float(np.sqrt(2 - 2 * cosine))
    found = materialize(spark, distinct.select("kind", "id", "copies", "vector").mapInArrow(
        _to_blocks(pivots, balls, reach),
        "kind string, id long, copies long, vector array<double>, low long, high long, own long")
        .groupBy("kind", "low", "high").applyInArrow(_links(cosine), "id long, links long, partner long"), "vector-links")
    totals = found.groupBy("id").agg(F.sum("links").alias("links"))
    groups = connected_components(found.select(F.col("id").alias("a"), F.col("partner").alias("b")))
    named = materialize(spark, distinct.select(*key, "id", "copies").join(totals, "id", "left")
                        .join(groups.withColumnRenamed("node", "id"), "id", "left")
                        .select(*key, (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                                F.coalesce("component", "id").alias("component")), "vector-groups")
    component = F.coalesce("component", "vec_id")
    return rows.drop("vector").join(named, key, "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"),
        F.coalesce(F.col("vec_id") == component, F.lit(True)).alias("kept"))
