"""Ranked lexical search: the best documents for each query text, exact.

Every document is indexed once as a sketch: its terms are hashed onto a few
coordinates per distinct term, and a coordinate keeps the highest number of
occurrences among its terms. A look-up of a query's terms in a sketch can only
overstate the document's score. The documents with the highest bounds are scored
on their texts first; their scores give the threshold that a bound has to reach
for its document to be scored too.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortlens.llm import words
from cohortlens.llm.staging import short_lived, stage
from cohortlens.sources.tables import read_table

RESULTS = 20
#: Coordinates of a sketch per distinct term, rounded up to a power of two.
SPREAD = 16
#: Documents per query that are scored before the threshold is known.
FIRST = 5 * RESULTS
#: Queries are answered in batches of about this much text, so that what is broadcast stays small.
BATCH_CHARACTERS = 1_000_000
CELLS = 1 << 21
#: A count this high stands for itself and everything above.
MOST = 255

BETWEEN = np.ones(256, dtype=bool)
BETWEEN[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = False


@dataclass
class Queries:
    """Query terms by hash, and the entries (query, term, times its weight counts) in order of query."""

    ids: list
    terms: np.ndarray
    term: np.ndarray
    query: np.ndarray
    times: np.ndarray
    weight: np.ndarray | None = None
    documents: int = 0
    length: int = 0

    @property
    def first(self) -> np.ndarray:
        """Place of the first entry of every query."""
        return np.searchsorted(self.query, np.arange(len(self.ids)))

    def document_weight(self, n: np.ndarray) -> np.ndarray:
        """How much a document of ``n`` terms dampens repeats."""
        return 75 + (25 * n * self.documents) // max(1, self.length)


def term_counts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Distinct terms of each text: number of the text, term hash, occurrences; and the terms of every text."""
    found = words.scan(texts, BETWEEN)
    hashes, owner = found.hashes(lower=True), np.repeat(np.arange(len(texts)), found.counts)
    order = np.lexsort((hashes, owner))
    hashes, owner = hashes[order], owner[order]
    new = np.ones(len(hashes), dtype=bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
    at = np.flatnonzero(new)
    return owner[at], hashes[at], np.diff(np.append(at, len(hashes))), found.counts


def read_queries(rows: list[tuple]) -> Queries | None:
    """Queries from ``(id, text)`` rows; those without a term are left out, and None means that none is left."""
    query, hashes, times, counts = term_counts(pa.array([t for _, t in rows], pa.string()))
    live = np.flatnonzero(counts)
    if not len(live):
        return None
    terms, term = np.unique(hashes, return_inverse=True)
    return Queries([rows[i][0] for i in live], terms, term, np.searchsorted(live, query), times)


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in words.groups(batch):
            owner, hashes, times, counts = term_counts(part.column("text"))
            distinct = np.bincount(owner, minlength=part.num_rows)
            bits = np.ceil(np.log2(np.maximum(distinct, 1) * SPREAD)).astype(np.uint64)
            ends = np.cumsum(np.where(distinct, 1 << bits.astype(np.int64), 0))
            starts = np.concatenate([[0], ends[:-1]])
            cells = np.zeros(ends[-1], np.uint8)
            place = starts[owner] + (hashes >> (np.uint64(64) - bits[owner])).astype(np.int64)
            np.maximum.at(cells, place, np.minimum(times, MOST).astype(np.uint8))
            offsets = np.concatenate([[0], ends]).astype(np.int64)
            sketch = pa.Array.from_buffers(pa.large_binary(), part.num_rows,
                                           [None, pa.py_buffer(offsets), pa.py_buffer(cells)])
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(counts, pa.int64()), sketch.cast(pa.binary())],
                names=["doc_id", "n_terms", "sketch"])


def sketch_documents(docs: DataFrame) -> DataFrame:
    """The index: ``doc_id, n_terms, sketch`` for every row of ``doc_id, text`` that has an id and a term."""
    return _texts(docs).mapInArrow(_pack, "doc_id long, n_terms long, sketch binary").where("n_terms > 0")


def _texts(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("doc_id is not null and text is not null")


def _with_weights(docs: DataFrame, index: DataFrame, queries: Queries) -> Queries:
    """Count in how many documents each query term occurs, and weigh the terms by it."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(queries.terms), np.int64)
        for batch in batches:
            for part in words.groups(batch):
                found = words.scan(part.column("text"), BETWEEN)
                hashes = found.hashes(lower=True)
                term = np.minimum(np.searchsorted(queries.terms, hashes), len(queries.terms) - 1)
                hit = np.flatnonzero(queries.terms[term] == hashes)
                owner = np.searchsorted(found.first, hit, side="right") - 1
                total += np.bincount(np.unique(owner * len(total) + term[hit]) % len(total), minlength=len(total))
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(some, pa.int64()), pa.array(total[some])], names=["term", "n"])

    holders = np.zeros(len(queries.terms), np.int64)
    for row in _texts(docs).mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).collect():
        holders[row.term] = row.n
    size = index.agg(F.count(F.lit(1)), F.coalesce(F.sum("n_terms"), F.lit(0))).first()
    queries.documents, queries.length = size
    queries.weight = np.floor(1000 * np.log((2 * size[0] + 2) / (2 * holders + 1))).astype(np.int64)
    return queries


def score_bounds(queries: Queries, sketches: list[bytes], n_terms: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Highest possible score of documents (rows) for every query (columns), with the places of the documents."""
    level = np.arange(MOST + 1, dtype=np.float64)
    worth = np.maximum(queries.weight, 0)[queries.term] * queries.times.astype(np.float64)
    sizes = np.array([len(s) for s in sketches])
    for size in np.unique(sizes):
        cell = (queries.terms >> np.uint64(64 - int(size).bit_length() + 1)).astype(np.int64)[queries.term]
        same = np.flatnonzero(sizes == size)
        for i in range(0, len(same), max(1, CELLS // len(cell))):
            at = same[i:i + max(1, CELLS // len(cell))]
            held = np.frombuffer(b"".join([sketches[j] for j in at]), np.uint8).reshape(len(at), -1)[:, cell]
            damped = 12.0 * queries.document_weight(n_terms[at])[:, None]
            impact = 1e9 * level / (1000 * level + damped)
            impact[:, MOST] = 1e6
            yield at, np.add.reduceat(np.take_along_axis(impact, held.astype(np.int64), 1) * worth, queries.first, axis=1) + 1


def exact_scores(queries: Queries, texts: pa.Array, wanted: list[np.ndarray]) -> list[np.ndarray]:
    """Score of each text for each of its ``wanted`` queries, in whole numbers."""
    owner, hashes, times, counts = term_counts(texts)
    term = np.minimum(np.searchsorted(queries.terms, hashes), len(queries.terms) - 1)
    hit = queries.terms[term] == hashes
    owner, term, times = owner[hit], term[hit], times[hit]
    damped = 12 * queries.document_weight(counts)[owner]
    impact = queries.weight[term] * ((1_000_000_000 * times) // (1000 * times + damped))
    borders = np.searchsorted(owner, np.arange(len(texts) + 1))
    scores = []
    for i, own in enumerate(wanted):
        held = np.zeros(len(queries.terms), np.int64)
        held[term[borders[i]:borders[i + 1]]] = impact[borders[i]:borders[i + 1]]
        scores.append(np.add.reduceat(held[queries.term] * queries.times, queries.first)[own])
    return scores


def _highest_bounds(index: DataFrame, queries: Queries, first: int) -> DataFrame:
    """The ``first`` documents of the highest bounds of every query: ``query, doc_id``."""
    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [np.zeros(0), np.zeros(0, np.int64), np.zeros(0, np.int64)]
        least = np.ones(len(queries.ids))
        for batch in batches:
            ids = batch.column("doc_id").to_numpy()
            for at, bounds in score_bounds(queries, batch.column("sketch").to_pylist(), batch.column("n_terms").to_numpy()):
                doc, query = np.nonzero(bounds > least)
                best = [np.concatenate(x) for x in zip(best, (bounds[doc, query], query, ids[at[doc]]))]
                order = np.lexsort((best[2], -best[0], best[1]))
                rank = np.arange(len(order)) - np.searchsorted(best[1][order], best[1][order])
                full = order[rank == first - 1]
                least[best[1][full]] = best[0][full]
                best = [x[order[rank < first]] for x in best]
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in best], names=["bound", "query", "doc_id"])

    rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("bound"), "doc_id"))
    return index.mapInArrow(pick, "bound double, query long, doc_id long").withColumn("rank", rank).where(
        F.col("rank") <= first).select("query", "doc_id")


def _reaching(index: DataFrame, queries: Queries, threshold: np.ndarray) -> DataFrame:
    """Documents with a bound that reaches the query's threshold: ``doc_id, queries``."""
    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("doc_id").to_numpy()
            for at, bounds in score_bounds(queries, batch.column("sketch").to_pylist(), batch.column("n_terms").to_numpy()):
                doc, query = np.nonzero((bounds >= threshold) & (bounds > 1))
                some, start = np.unique(doc, return_index=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids[at[some]]), pa.ListArray.from_arrays(
                        pa.array(np.append(start, len(doc)), pa.int32()), pa.array(query, pa.int64()))],
                    names=["doc_id", "queries"])
    return index.mapInArrow(pick, "doc_id long, queries array<long>")


def _scored(docs: DataFrame, wanted: DataFrame, queries: Queries) -> DataFrame:
    """Exact scores above 0 of ``wanted`` (``doc_id, queries``): ``query, doc_id, score``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in words.groups(batch):
                own = [q.values.to_numpy() for q in part.column("queries")]
                scores = exact_scores(queries, part.column("text"), own)
                ids = np.repeat(part.column("doc_id").to_numpy(), [len(q) for q in own])
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(own)), pa.array(ids), pa.array(np.concatenate(scores))],
                                                 names=["query", "doc_id", "score"])
    return _texts(docs).join(wanted, "doc_id").mapInArrow(run, "query long, doc_id long, score long").where(
        "score > 0").groupBy("query", "doc_id").agg(F.max("score").alias("score"))


def _best(scored: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "doc_id"))
    return scored.withColumn("rank", rank).where(F.col("rank") <= k)


def search(docs: DataFrame, items: DataFrame, k: int = RESULTS) -> DataFrame:
    """The ``k`` documents of the highest scores for each query: ``item_id, rank, doc_id, score``.

    ``docs`` has ``doc_id, text``, ``items`` has ``item_id, text``. Terms are runs
    of letters, digits and characters beyond ASCII, with A-Z as a-z. Equal scores
    go to the smaller id; documents without a common term are no result. Null and
    empty texts have no terms, and a document without an id takes no part. Rows
    that repeat a document's id count each in the statistics, and once, with their
    best score, among the results. Repeated queries are answered once per row.
    """
    spark = docs.sparkSession
    items = items.select("item_id", "text").where("text is not null")
    batches = 1 + (items.agg(F.sum(F.length("text"))).first()[0] or 0) // BATCH_CHARACTERS
    index, answers = stage(sketch_documents(docs), "sketches"), None
    schema = f"query long, item_id {items.schema['item_id'].dataType.simpleString()}"
    for b in range(batches):
        own = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(batches)) == b) if batches > 1 else items
        queries = read_queries([tuple(r) for r in own.collect()])
        if queries is None:
            continue
        queries = _with_weights(docs, index, queries)
        first = _highest_bounds(index, queries, max(k, FIRST)).groupBy("doc_id").agg(F.collect_set("query").alias("queries"))
        threshold = np.zeros(len(queries.ids))
        for row in _best(_scored(docs, first, queries), k).where(F.col("rank") == k).collect():
            threshold[row.query] = row.score
        with short_lived(_reaching(index, queries, threshold), "reaching") as reaching:
            best = stage(_best(_scored(docs, reaching, queries), k), "found")
        names = spark.createDataFrame(list(enumerate(queries.ids)), schema)
        found = best.join(names, "query").select("item_id", "rank", "doc_id", "score")
        answers = found if answers is None else answers.unionByName(found)
    if answers is None:
        return items.select("item_id", F.lit(0).alias("rank"), F.lit(0).cast("long").alias("doc_id"),
                            F.lit(0).cast("long").alias("score")).limit(0)
    return answers


def benchmark_matches(spark: SparkSession, root: str) -> DataFrame:
    """The documents closest to each benchmark question by their words."""
    return search(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
