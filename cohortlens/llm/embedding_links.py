"""Near-duplicate embeddings through an inverted multi-index.

Each half of a vector has its own codebook; pairs of codewords form a grid of
cells, and every vector lies in one cell. A vector visits cells from the nearest
on, by the sum of its distances to both codewords, until the wanted share of
partners at the similarity limit is reached. All pairs met are checked exactly.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.llm.components import connected_components
from cohortlens.llm.staging import stage
from cohortlens.sources.tables import read_table

LIMIT = 0.9
#: Vectors that train the codebooks, and the fewest codewords of each half.
TRAIN_ROWS, CODEWORDS = 20_000, 12
#: Share of pairs exactly at the limit that the traversal has to meet.
RECALL = 0.995
#: Members of a cell, and vectors that visit it, that one task compares.
BLOCK, VISITORS = 2048, 8192


@dataclass
class MultiIndex:
    """Codebooks of both halves, and how far beyond the nearest cell a search goes."""

    codebooks: list[np.ndarray]
    reach: float

    def distances(self, vectors: np.ndarray) -> list[np.ndarray]:
        """Squared distances of both halves to their codewords."""
        half = -(-vectors.shape[1] // 2)
        return [np.maximum(0, (v * v).sum(1)[:, None] - 2 * v @ c.T + (c * c).sum(1))
                for v, c in zip((vectors[:, :half], vectors[:, half:]), self.codebooks)]

    def visits(self, vectors: np.ndarray) -> list[list[int]]:
        """Cells of each vector in the order of the multi-sequence traversal; its own comes first."""
        first, second = self.distances(vectors)
        width = second.shape[1]
        orders = np.argsort(first, axis=1, kind="stable"), np.argsort(second, axis=1, kind="stable")
        found = []
        for a, b, oa, ob in zip(first, second, *orders):
            a, b, oa, ob = a[oa].tolist(), b[ob].tolist(), oa.tolist(), ob.tolist()
            heap, limit, cells = [(a[0] + b[0], 0, 0)], a[0] + b[0] + self.reach, []
            while heap and heap[0][0] <= limit:
                _, i, j = heapq.heappop(heap)
                cells.append(oa[i] * width + ob[j])
                if j + 1 < len(b):
                    heapq.heappush(heap, (a[i] + b[j + 1], i, j + 1))
                if j == 0 and i + 1 < len(a):
                    heapq.heappush(heap, (a[i + 1] + b[0], i + 1, 0))
            found.append(cells)
        return found


def _codebook(points: np.ndarray, size: int, rng: np.random.Generator) -> np.ndarray:
    centres = points[rng.choice(len(points), min(size, len(points)), replace=False)]
    for _ in range(12):
        near = ((centres * centres).sum(1) - 2 * points @ centres.T).argmin(axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, near, points)
        count = np.bincount(near, minlength=len(centres))[:, None]
        centres = np.where(count > 0, sums / np.maximum(count, 1), centres)
    return centres


def codewords(vectors: int) -> int:
    """Codewords of each half for which a cell has about ``BLOCK`` vectors at most."""
    return max(CODEWORDS, math.ceil(math.sqrt(vectors / BLOCK)))


def fit_index(sample: np.ndarray, limit: float = LIMIT, recall: float = RECALL, seed: int = 3,
              size: int = CODEWORDS) -> MultiIndex:
    """Codebooks from unit vectors, and the reach from partners drawn exactly at the limit.

    Either vector of a pair may find the other, so the easier way counts.
    """
    rng = np.random.default_rng(seed)
    half = -(-sample.shape[1] // 2)
    index = MultiIndex([_codebook(part, size, rng) for part in (sample[:, :half], sample[:, half:])], 0.0)
    own = sample[rng.choice(len(sample), min(len(sample), 4000), replace=False)]
    side = rng.normal(size=own.shape)
    side -= (side * own).sum(1)[:, None] * own
    side /= np.maximum(np.linalg.norm(side, axis=1), 1e-12)[:, None]
    other = limit * own + np.sqrt(1 - limit * limit) * side

    def beyond(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return sum(np.take_along_axis(x, y.argmin(1)[:, None], 1)[:, 0] - x.min(axis=1)
                   for x, y in zip(index.distances(a), index.distances(b)))

    index.reach = float(np.quantile(np.minimum(beyond(own, other), beyond(other, own)), recall)) + 1e-9
    return index


def unit_vectors(vectors: pd.Series) -> np.ndarray:
    rows = np.array(vectors.tolist(), dtype=np.float64)
    # Scaling first keeps very large and very small components in range.
    rows /= np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _spanning(linked: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Edges that connect whatever a table of links between two id lists connects."""
    low = left.copy()
    while True:
        over = np.where(linked, low[:, None], np.iinfo(np.int64).max).min(axis=0)
        over = np.minimum(over, right)
        new = np.minimum(low, np.where(linked, over[None, :], np.iinfo(np.int64).max).min(axis=1))
        if (new == low).all():
            break
        low = new
    return np.concatenate([np.stack([left, low], 1), np.stack([right, over], 1)])


def _compare(limit: float):
    def compare(x: pd.DataFrame) -> pd.DataFrame:
        vectors = unit_vectors(x.vector)
        ids, weight, home = (x[c].to_numpy() for c in ("vec_id", "copies", "home"))
        members, visitors = np.flatnonzero(x.member), np.flatnonzero(~x.member)
        cell = x.cell.iat[0]
        links, edges = np.zeros(len(x), np.int64), [np.zeros((0, 2), np.int64)]
        for start in range(0, len(visitors), BLOCK):
            asking = visitors[start:start + BLOCK]
            near = vectors[asking] @ vectors[members].T >= limit
            near &= ids[asking][:, None] != ids[members][None, :]
            if not near.any():
                continue
            rows, cols = near.any(axis=1), near.any(axis=0)
            edges.append(_spanning(near[rows][:, cols], ids[asking][rows], ids[members][cols]))
            # A pair whose members visit each other's cells is met twice; the smaller id counts it.
            a, b = np.nonzero(near)
            a, b = asking[a], members[b]
            mutual = np.fromiter((home[i] in v for i, v in zip(a, x.cells.to_numpy()[b])), bool, len(a)) \
                if (home[a] != cell).any() else np.ones(len(a), bool)
            counts = ~mutual | (ids[a] < ids[b])
            np.add.at(links, a[counts], weight[b[counts]])
            np.add.at(links, b[counts], weight[a[counts]])
        edges = np.concatenate(edges)
        edges = edges[edges[:, 0] != edges[:, 1]]
        some = np.flatnonzero(links)
        return pd.DataFrame({"a": np.concatenate([ids[some], edges[:, 0]]),
                             "b": np.concatenate([np.full(len(some), -1), edges[:, 1]]),
                             "links": np.concatenate([links[some], np.zeros(len(edges), np.int64)]),
                             "edge": np.repeat([False, True], [len(some), len(edges)])})
    return compare


def link_vectors(vectors: DataFrame, limit: float = LIMIT) -> DataFrame:
    """Groups of similar vectors over ``vec_id, embedding``: ``vec_id, n_links, component_id, kept``.

    One row per input row. Vectors that are null, empty or zero, or hold null or
    non-finite components, link with nothing; a shorter vector counts as ending
    in zeros. Equal vectors are compared once and counted each. Ids must be
    unique; rows without an id link with nothing and are kept.
    """
    vectors = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding")
    bad = F.exists("embedding", lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf")))
    usable = F.coalesce(~bad & F.exists("embedding", lambda v: v != 0), F.lit(False)) & F.col("vec_id").isNotNull()
    classes = stage(vectors.where(usable).groupBy("embedding").agg(
        F.min("vec_id").alias("vec_id"), F.count(F.lit(1)).alias("copies")), "vectors")
    width, number = classes.agg(F.max(F.size("embedding")), F.count(F.lit(1))).first()
    if width is None:
        return vectors.select("vec_id", F.lit(0).cast("long").alias("n_links"),
                              F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    padded = F.concat("embedding", F.array_repeat(F.lit(0.0).cast("double"), F.lit(width) - F.size("embedding")))
    classes = classes.select("vec_id", "copies", "embedding", padded.cast("array<double>").alias("vector"))
    sample = classes.orderBy(F.xxhash64("vec_id"), "vec_id").limit(TRAIN_ROWS).select("vector").toPandas()
    index = classes.sparkSession.sparkContext.broadcast(fit_index(unit_vectors(sample.vector), limit, size=codewords(number)))

    def visit(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for x in frames:
            if len(x):
                cells = index.value.visits(unit_vectors(x.vector))
                yield x.assign(cells=cells, home=[c[0] for c in cells])

    placed = stage(classes.select("vec_id", "copies", "vector").mapInPandas(
        visit, "vec_id long, copies long, vector array<double>, cells array<int>, home int"), "cells")
    # Members of a cell and its visitors, members too, are dealt to blocks; every pair of blocks is one group.
    visits = placed.withColumn("cell", F.explode("cells"))
    dealt = lambda size: F.ceil(F.count(F.lit(1)) / size).cast("int")
    blocks = placed.groupBy(F.col("home").alias("cell")).agg(dealt(BLOCK).alias("member_blocks")).join(
        visits.groupBy("cell").agg(dealt(VISITORS).alias("visitor_blocks")), "cell")
    own = lambda count: F.pmod(F.xxhash64("vec_id"), F.col(count)).cast("int")
    every = lambda count: F.explode(F.sequence(F.lit(0), F.col(count) - 1))
    members = (placed.withColumn("cell", F.col("home")).join(blocks, "cell").withColumn("member", F.lit(True))
               .withColumn("block", own("member_blocks")).withColumn("visitors", every("visitor_blocks")))
    visitors = (visits.join(blocks, "cell").withColumn("member", F.lit(False))
                .withColumn("visitors", own("visitor_blocks")).withColumn("block", every("member_blocks")))
    met = stage(members.unionByName(visitors).drop("member_blocks", "visitor_blocks")
                .groupBy("cell", "block", "visitors").applyInPandas(
        _compare(limit), "a long, b long, links long, edge boolean"), "met")

    links = met.where(~F.col("edge")).groupBy(F.col("a").alias("class_id")).agg(F.sum("links").alias("others"))
    component = connected_components(met.where("edge").select("a", "b")).withColumnRenamed("node", "class_id")
    of_class = (classes.select(F.col("vec_id").alias("class_id"), "copies", "embedding")
                .join(links, "class_id", "left").join(component, "class_id", "left")
                .select(F.col("embedding").alias("same"), (F.coalesce("others", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                        F.coalesce("component", "class_id").alias("component_id")))
    return (vectors.withColumn("same", F.when(usable, F.col("embedding"))).join(of_class, "same", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("component_id", "vec_id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True))))


def linked_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Links and group of every stored embedding."""
    return link_vectors(read_table(spark, root, "embeddings"))
