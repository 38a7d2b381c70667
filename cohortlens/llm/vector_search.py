"""Exact search for the vectors with the highest inner product, joined by Voronoi cells.

Every vector belongs to the cell of its nearest pivot. One pass summarises the
cells: how far their members lie from the pivot, and how far the queries of each
cell are from being satisfied by what another cell can hold. Those summaries
bound the score between a vector and all queries of a cell, so that a vector is
sent only to the groups of cells in which it may be among the best. Each group is
then solved by plain matrix products, block by block.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortlens.sources.tables import read_table

SCALE = 256
RESULTS = 5
QUERY_EVERY = 50
#: Vectors drawn by a hash of their id: all serve as first answers to every query, the first ones as pivots.
SEEDS, PIVOTS = 4096, 256
#: Queries that are solved together, and vectors that they are compared with in one task.
GROUP_QUERIES, BLOCK_ROWS = 16_384, 65_536
TILE = 1 << 22
EXACT = 2.0**53
ROW = "query boolean, vec_id long, embedding array<double>"


def scaled(vectors: pa.Array, dim: int) -> np.ndarray:
    """Vectors as rows of ``floor(256 * x)``; shorter ones end in zeros."""
    flat, sizes = vectors.flatten().to_numpy(zero_copy_only=False), pc.list_value_length(vectors).to_numpy()
    if (sizes == dim).all():
        return np.floor(SCALE * flat.reshape(-1, dim).astype(np.float64))
    out = np.zeros((len(vectors), dim))
    row = np.repeat(np.arange(len(sizes)), sizes)
    out[row, np.arange(len(flat)) - np.repeat(np.cumsum(sizes) - sizes, sizes)] = flat
    return np.floor(SCALE * out)


def inner_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``a @ b.T`` of whole numbers, exact; results beyond 64 bits stop at the largest such number."""
    if len(a) and len(b) and np.abs(a).max() * np.abs(b).max() * a.shape[1] >= EXACT:
        whole = [np.array([[int(x) for x in row] for row in m], dtype=object).reshape(m.shape) for m in (a, b)]
        return np.clip(whole[0] @ whole[1].T, -2**63 + 1, 2**63 - 1).astype(np.int64)
    return a @ b.T


def best_columns(scores: np.ndarray, k: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Up to ``k`` times the highest entry of every row, the first one on ties; entries taken are lost."""
    lowest = -np.inf if scores.dtype == np.float64 else np.iinfo(np.int64).min
    rows = np.arange(len(scores))
    for _ in range(min(k, scores.shape[1])):
        at = scores.argmax(axis=1)
        value = scores[rows, at]
        yield np.where(value > lowest, at, -1), value
        scores[rows, at] = lowest


@dataclass
class Cells:
    """Pivots, and of the queries in each cell: group numbers, radius, and room towards every other cell."""

    pivots: np.ndarray
    groups: list[list[int]]
    radius: np.ndarray
    room: np.ndarray

    def nearest(self, x: np.ndarray) -> np.ndarray:
        return ((self.pivots**2).sum(axis=1) / 2 - x @ self.pivots.T).argmin(axis=1)

    def wanted(self, x: np.ndarray) -> np.ndarray:
        """For every vector, the cells (columns) with a query that it may satisfy."""
        cell = self.nearest(x)
        rest = x - self.pivots[cell]
        reach = self.room[:, cell].T + rest @ self.pivots.T + np.linalg.norm(rest, axis=1)[:, None] * self.radius
        # Room for rounding; a bound that overflowed excludes nothing.
        longest = np.linalg.norm(self.pivots, axis=1).max() + self.radius.max() + 1
        return ~(reach < -1e-12 * longest * (1 + np.linalg.norm(x, axis=1)[:, None]))


def _summarise(cells: Cells, seeds: np.ndarray, seed_ids: np.ndarray, k: int, dim: int):
    """Per cell with queries: their number, their radius, and their room towards every cell."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n = len(cells.pivots)
        number, radius, room = np.zeros(n, np.int64), np.zeros(n), np.full((n, n), -np.inf)
        for batch in batches:
            x, ids = scaled(batch.column("embedding"), dim), batch.column("vec_id").to_numpy()
            for i in range(0, len(x), 1024):
                q = x[i:i + 1024]
                scores = (q @ seeds.T).astype(np.float64)
                scores[ids[i:i + 1024, None] == seed_ids] = -np.inf
                known = np.full(len(q), -np.inf) if len(seeds) <= k else -np.partition(-scores, k - 1, axis=1)[:, k - 1]
                own = cells.nearest(q)
                np.add.at(number, own, 1)
                np.maximum.at(radius, own, np.linalg.norm(q - cells.pivots[own], axis=1))
                np.maximum.at(room, own, q @ cells.pivots.T - known[:, None])
        some = np.flatnonzero(number)
        yield pa.RecordBatch.from_arrays(
            [pa.array(some), pa.array(number[some]), pa.array(radius[some]), pa.array(list(room[some]), pa.list_(pa.float64()))],
            names=["cell", "n", "radius", "room"])
    return run


def _with_groups(cells: Cells, number: np.ndarray) -> int:
    """Deal the cells with queries to groups of bounded size; returns the number of groups."""
    used, filled = 0, 0
    for cell in np.flatnonzero(number):
        if filled and filled + number[cell] > GROUP_QUERIES:
            used, filled = used + 1, 0
        parts = math.ceil(number[cell] / GROUP_QUERIES)
        cells.groups[cell] = list(range(used, used + parts))
        used, filled = used + parts - 1, filled + number[cell] if parts == 1 else GROUP_QUERIES
    return used + 1


def _deal(number: int, parts: int) -> int:
    """One of ``parts`` for an id, also when ids share a step."""
    return (number * 0x9E3779B97F4A7C15 >> 40) % parts


def _spread(targets: list[list[int]], kind: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every row once per target of its kind: place of the row, and the target."""
    sizes = np.array([len(t) for t in targets], np.int64)
    flat, start = np.array([g for t in targets for g in t], np.int64), np.cumsum(sizes) - sizes
    at = np.repeat(np.arange(len(kind)), sizes[kind])
    within = np.arange(len(at)) - np.repeat(np.cumsum(sizes[kind]) - sizes[kind], sizes[kind])
    return at, flat[start[kind][at] + within]


def _send(cells: Cells, blocks: int, dim: int):
    """Copies of every vector for the groups that need it, and of every query for all blocks of its group."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x, ids = scaled(batch.column("embedding"), dim), batch.column("vec_id").to_numpy()
            wanted, cell = cells.wanted(x), cells.nearest(x)
            is_query = batch.column("query").to_numpy(zero_copy_only=False)
            # Each different set of cells is turned into groups once.
            kinds, kind = np.unique(np.packbits(wanted, axis=1), axis=0, return_inverse=True)
            targets = [sorted({g for c in np.flatnonzero(np.unpackbits(row)[:wanted.shape[1]]) for g in cells.groups[c]})
                       for row in kinds]
            at, group = _spread(targets, kind.ravel())
            asked = np.flatnonzero(is_query)
            own = np.array([cells.groups[cell[i]][_deal(int(ids[i]), len(cells.groups[cell[i]]))] for i in asked], np.int64)
            block = np.concatenate([ids[at] % blocks, np.tile(np.arange(blocks), len(asked))])
            query = np.arange(len(block)) >= len(at)
            at = np.concatenate([at, np.repeat(asked, blocks)])
            group = np.concatenate([group, np.repeat(own, blocks)])
            yield pa.RecordBatch.from_arrays(
                [pa.array(group), pa.array(block), pa.array(query),
                 pa.array(ids[at]), batch.column("embedding").take(pa.array(at))],
                names=["group", "block", "query", "vec_id", "embedding"])
    return run


def _solve(k: int, dim: int):
    def run(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        is_query = table.column("query").to_numpy()
        sides = []
        for rows in (table.filter(pa.array(is_query)), table.filter(pa.array(~is_query))):
            ids, first = np.unique(rows.column("vec_id").to_numpy(), return_index=True)
            vectors = rows.column("embedding").take(pa.array(first)).combine_chunks()
            sides.append((ids, scaled(vectors.chunk(0) if isinstance(vectors, pa.ChunkedArray) else vectors, dim)))
        (query_ids, queries), (ids, x) = sides
        found = [np.zeros((3, 0), np.int64)]
        width = min(len(ids), 4096)
        for j in range(0, len(ids), max(1, width)):
            for i in range(0, len(query_ids), TILE // max(1, width)):
                own = query_ids[i:i + TILE // width]
                scores = inner_products(queries[i:i + TILE // width], x[j:j + width])
                scores[own[:, None] == ids[j:j + width]] = -np.inf if scores.dtype == np.float64 else np.iinfo(np.int64).min
                for at, value in best_columns(scores, k):
                    some = at >= 0
                    found.append(np.stack([own[some], ids[j + at[some]], value[some].astype(np.int64)]))
        query_id, vec_id, score = np.concatenate(found, axis=1)
        order = np.lexsort((vec_id, -score, query_id))
        rank = np.arange(len(order)) - np.searchsorted(query_id[order], query_id[order])
        order = order[rank < k]
        return pa.table({"query_id": query_id[order], "vec_id": vec_id[order], "score": score[order]})
    return run


def search(vectors: DataFrame, is_query: Column, k: int = RESULTS) -> DataFrame:
    """The ``k`` vectors with the highest inner product for each query: ``query_id, rank, vec_id, score``.

    ``vectors`` has ``vec_id, embedding``; rows for which ``is_query`` holds are
    queries and candidates, the others candidates. Components count as
    ``floor(256 * x)`` and scores are whole numbers; equal scores go to the
    smaller id. A query is never its own result. Vectors that are null or hold
    null or non-finite components take no part, nor do rows without an id. A
    shorter vector counts as if it ended in zeros. Rows that repeat an id count
    once.
    """
    spark = vectors.sparkSession
    number = F.transform("embedding", lambda c: c.cast("double"))
    valid = F.forall("embedding", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    data = vectors.where(valid & F.col("vec_id").isNotNull()).select(
        F.coalesce(is_query, F.lit(False)).alias("query"), F.col("vec_id").cast("long").alias("vec_id"), number.alias("embedding"))
    rows, dim = data.agg(F.count(F.lit(1)), F.max(F.size("embedding"))).first()
    if not rows or not dim:
        dim = 1
    drawn = data.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SEEDS).select("vec_id", "embedding").collect()
    drawn = list({r.vec_id: r.embedding for r in drawn}.items())
    seeds = scaled(pa.array([v for _, v in drawn], pa.list_(pa.float64())), dim)
    if not len(seeds):
        seeds, drawn = np.zeros((1, dim)), [(None, [])]
    n = min(PIVOTS, len(seeds))
    cells = Cells(seeds[:n], [[] for _ in range(n)], np.zeros(n), np.full((n, n), -np.inf))
    seed_ids = np.array([i if i is not None else -1 for i, _ in drawn])

    each = data.where("query").mapInArrow(_summarise(cells, seeds, seed_ids, k, dim),
                                          "cell long, n long, radius double, room array<double>")
    whole = each.select("cell", "n", "radius", F.posexplode("room").alias("other", "room")).groupBy("cell", "other").agg(
        F.sum("n").alias("n"), F.max("radius").alias("radius"), F.max("room").alias("room"))
    queries = np.zeros(n, np.int64)
    for r in whole.toLocalIterator():
        queries[r.cell], cells.radius[r.cell], cells.room[r.cell, r.other] = r.n, r.radius, r.room
    groups = _with_groups(cells, queries)
    blocks = max(1, math.ceil(rows / BLOCK_ROWS))
    sent = data.mapInArrow(_send(cells, blocks, dim), f"group long, block long, {ROW}")
    tasks = min(groups * blocks, 100_000)
    solved = sent.repartition(tasks, "group", "block").groupBy("group", "block").applyInArrow(
        _solve(k, dim), "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return solved.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def closest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The embeddings closest to every fiftieth one, by whole-number inner product."""
    return search(read_table(spark, root, "embeddings"), F.col("vec_id") % QUERY_EVERY == 0)
