"""Exact nearest neighbours without comparing all pairs.

Data rows are dealt to cells by a tree of cuts, so that a cell has about
``CELL_ROWS`` of them however many there are. A query first meets the rows of its
own cell. The farthest of the nearest there is a limit, and only cells whose box
of rows begins within it can hold a nearer one.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

CELL_ROWS = 4_000
MOST_CUTS = 12
#: About so many rows, chosen by their id, place the cuts; any place gives the same neighbours.
PIVOTS = 50_000
BLOCK_ROWS = 20_000
DECIMALS = 6
TILE = 1 << 21


def _points(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def cut_tree(points: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Column and value of each cut; those of cell ``i`` are cut again by ``2i + 1`` and ``2i + 2``."""
    column, value, nodes = np.zeros(2 ** depth - 1, np.int64), np.full(2 ** depth - 1, np.inf), [points]
    for i in range(2 ** depth - 1):
        own = nodes[i]
        if len(own):
            column[i] = np.ptp(np.quantile(own, [0.1, 0.9], axis=0), axis=0).argmax()
            if np.ptp(own[:, column[i]]) == 0:
                column[i] = np.ptp(own, axis=0).argmax()
            x = own[:, column[i]]
            value[i] = np.median(x) if np.median(x) < x.max() else x[x < x.max()].max(initial=-np.inf)
        right = own[:, column[i]] > value[i]
        nodes += [own[~right], own[right]]
    return column, value


def cells(points: np.ndarray, column: np.ndarray, value: np.ndarray) -> np.ndarray:
    at, every = np.zeros(len(points), np.int64), np.arange(len(points))
    while len(column) and len(at) and at[0] < len(column):
        at = 2 * at + 1 + (points[every, column[at]] > value[at])
    return at - len(column)


def _dealt(width: int, column: np.ndarray, value: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cell = cells(_points(batch.column("point"), width), column, value)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(cell)], names=["id", "point", "cell"])
    return run


def _visits(low: np.ndarray, high: np.ndarray):
    """Cells, by their boxes, that can hold a row as near to a query as its limit."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points, limit = _points(batch.column("point"), low.shape[1]), batch.column("limit").to_numpy()
            away = np.zeros((len(points), len(low)))
            for d in range(low.shape[1]):
                x = points[:, d, None]
                away += np.maximum(np.maximum(low[:, d] - x, x - high[:, d]), 0) ** 2
            row, cell = np.nonzero(np.sqrt(away) <= (limit * (1 + 1e-9) + 10.0**-DECIMALS)[:, None])
            yield pa.RecordBatch.from_arrays([*[c.take(pa.array(row)) for c in batch.columns], pa.array(cell)],
                                             names=["id", "point", "limit", "cell"])
    return run


def _nearest_pairs(a: np.ndarray, b: np.ndarray, limit: np.ndarray, same: np.ndarray, k: int):
    """The ``k`` nearest rows of ``b`` within each row's limit, on ties the first ones: row of a, row of b, distance.

    Products of whole tables leave out the far rows; distances are then taken one by one.
    """
    size, own = (a * a).sum(axis=1)[:, None] + (b * b).sum(axis=1), (limit + 2 * 10.0**-DECIMALS) ** 2
    row, at = np.nonzero((size - 2 * (a @ b.T) <= own[:, None] + 1e-12 * size) & ~same)
    total = np.zeros(len(row))
    for d in range(a.shape[1]):
        total += (a[row, d] - b[at, d]) ** 2
    away = np.round(np.sqrt(total), DECIMALS)
    order = np.lexsort((at, away, row))
    row, at, away = row[order], at[order], away[order]
    first = np.arange(len(row)) - np.searchsorted(row, row) < k
    return row[first], at[first], away[first]


def _compare(width: int, k: int, limits: bool):
    """Nearest rows of one cell for its queries, or with ``limits`` only the distance of the last of them."""
    def run(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        query, limit = table.column("query").to_numpy(), table.column("limit").to_numpy()
        ids = np.array(table.column("id").to_pylist(), dtype=object)
        points = _points(table.column("point").combine_chunks(), width)
        rows, asked = np.flatnonzero(~query), np.flatnonzero(query)
        rows = rows[np.argsort(ids[rows], kind="stable")]
        place, found = {name: i for i, name in enumerate(ids[rows])}, []
        itself = np.array([place.get(name, -1) for name in ids[asked]], np.int64)
        step = max(1, TILE // max(1, len(rows)))
        last = np.full(len(asked), np.inf)
        for i in range(0, len(asked) if len(rows) else 0, step):
            own = asked[i:i + step]
            if limits:      # distances of the k nearest, without names
                size = (points[own] ** 2).sum(axis=1)[:, None] + (points[rows] ** 2).sum(axis=1)
                away = size - 2 * (points[own] @ points[rows].T) + 1e-12 * size
                away[itself[i:i + step, None] == np.arange(len(rows))] = np.inf
                if len(rows) >= k:
                    last[i:i + step] = np.sqrt(np.maximum(np.partition(away, k - 1, axis=1)[:, k - 1], 0))
                continue
            row, at, away = _nearest_pairs(points[own], points[rows], limit[own], itself[i:i + step, None] == np.arange(len(rows)), k)
            found.append((own[row], rows[at], away))
        if limits:
            return pa.table({"id": table.column("id").take(pa.array(asked)), "point": table.column("point").take(pa.array(asked)), "limit": pa.array(last)})
        one, other, away = (np.concatenate(c) for c in zip(*found)) if found else (np.zeros(0, np.int64),) * 2 + (np.zeros(0),)
        return pa.table({"id": table.column("id").take(pa.array(one)), "neighbour_id": table.column("id").take(pa.array(other)), "distance": pa.array(away)})
    return run


def nearest(queries: DataFrame, data: DataFrame, k: int) -> DataFrame:
    """The ``k`` nearest rows of ``data`` for each query: ``id, neighbour_rank, neighbour_id, distance``.

    Both tables hold ``id`` (string, once) and ``point`` (array of numbers, one
    length, no nulls). Distances are Euclidean, rounded to six decimals; ties go
    to the smaller id. A row is never its own neighbour.
    """
    schema, placed = "id string, neighbour_id string, distance double", "id string, point array<double>, cell long"
    queries, data = (t.select("id", F.col("point").cast("array<double>").alias("point")) for t in (queries, data))
    n = data.count()
    if not n:
        return data.sparkSession.createDataFrame([], schema).select("id", F.lit(1).alias("neighbour_rank"), "neighbour_id", "distance")
    some = data.where(F.pmod(F.xxhash64("id"), F.lit(max(1, n // PIVOTS))) == 0).select("point").toArrow().column("point").combine_chunks()
    width = len(data.select("point").first()[0])
    column, value = cut_tree(_points(some, width), min(MOST_CUTS, max(0, math.ceil(math.log2(n / CELL_ROWS)))))
    dealt = data.mapInArrow(_dealt(width, column, value), placed)
    low, high, number = np.full((len(column) + 1, width), np.inf), np.full((len(column) + 1, width), -np.inf), np.zeros(len(column) + 1, np.int64)
    ends = [f(F.col("point")[d]) for f in (F.min, F.max) for d in range(width)]
    for r in dealt.groupBy("cell").agg(F.count(F.lit(1)).alias("n"), F.array(*ends).alias("ends")).collect():
        number[r.cell], low[r.cell], high[r.cell] = r.n, r.ends[:width], r.ends[width:]
    blocks = F.element_at(F.lit([max(1, math.ceil(int(c) / BLOCK_ROWS)) for c in number]), F.col("cell").cast("int") + 1)
    rows = dealt.select("id", "point", F.lit(0.0).alias("limit"), "cell", F.pmod(F.hash("id"), blocks).alias("block"), F.lit(False).alias("query"))

    def met(asked: DataFrame, block: F.Column) -> DataFrame:
        return asked.select("id", "point", "limit", "cell", block.alias("block"), F.lit(True).alias("query")).unionByName(rows).groupBy("cell", "block")

    own = queries.mapInArrow(_dealt(width, column, value), placed).withColumn("limit", F.lit(0.0))
    limited = met(own, F.pmod(F.hash("id"), blocks)).applyInArrow(_compare(width, k, True), "id string, point array<double>, limit double")
    visits = limited.mapInArrow(_visits(low, high), "id string, point array<double>, limit double, cell long")
    found = met(visits, F.explode(F.sequence(F.lit(0), blocks - 1))).applyInArrow(_compare(width, k, False), schema)
    rank = F.row_number().over(Window.partitionBy("id").orderBy("distance", "neighbour_id"))
    return found.withColumn("neighbour_rank", rank).where(F.col("neighbour_rank") <= k).select(
        "id", "neighbour_rank", "neighbour_id", "distance")
