"""Removal of word passages that an earlier document already holds.

Windows grow by doubling: a long window can only repeat if the shorter windows
inside it do. Short windows are therefore compared first, one chosen in every
stretch of a document; those that occur in several documents are extended to
twice their length and compared again, up to the wanted length.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortlens.llm import words
from cohortlens.llm.staging import short_lived, stage
from cohortlens.sources.tables import read_table

WINDOW = 13
SHORTEST = 5
_CHECK_SEED = 97
#: One document in SAMPLE shows which keys are common: those with at least COMMON rows there, MOST_COMMON at most.
SAMPLE, COMMON, MOST_COMMON = 64, 1000, 10_000


def doubling_lengths(window: int) -> list[int]:
    """Window lengths from the first to the wanted one, each at most twice the one before."""
    lengths = [window]
    while (lengths[0] + 1) // 2 >= SHORTEST:
        lengths.insert(0, (lengths[0] + 1) // 2)
    return lengths


def _sliding(values: np.ndarray, size: int, pick: Callable) -> np.ndarray:
    """``pick`` over every run of ``size`` values."""
    n = max(0, len(values) - size + 1)
    out = values[:n].copy()
    for j in range(1, size):
        pick(out, values[j:j + n], out=out)
    return out


def anchors(hashes: np.ndarray, short: int, long: int) -> np.ndarray:
    """For every window of ``long`` words, the smallest hash of the ``short`` windows inside it."""
    return _sliding(words.window_hashes(hashes, short), long - short + 1, np.minimum)


def _choose_anchors(short: int, long: int) -> Callable:
    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in words.groups(batch):
                found = words.scan(part.column("text"))
                lowest = anchors(found.hashes(), short, long)
                starts = words.window_starts(found, long)
                owner = np.searchsorted(found.first, starts, side="right") - 1
                lowest = lowest[starts]
                # Neighbouring windows mostly share their anchor.
                new = np.ones(len(starts), dtype=bool)
                new[1:] = (lowest[1:] != lowest[:-1]) | (owner[1:] != owner[:-1])
                ids = part.column("doc_id").to_numpy(zero_copy_only=False)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(lowest[new].view(np.int64)), pa.array(ids[owner[new]].astype(np.int64))],
                    names=["key", "doc_id"])
    return choose


def _candidates(hashes: np.ndarray, keys: np.ndarray, lengths: list[int], level: int) -> np.ndarray:
    """Starts of the windows of this level whose shorter windows repeat, by their ``keys``."""
    before, now = lengths[level - 1], lengths[level]
    if level == 1:
        return np.flatnonzero(np.isin(anchors(hashes, before, now), keys))
    repeated = np.isin(words.window_hashes(hashes, before), keys)
    n = max(0, len(hashes) - now + 1)
    return np.flatnonzero(repeated[:n] & repeated[now - before:now - before + n])


def _extend(lengths: list[int], level: int) -> Callable:
    def extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in words.groups(batch):
                found = words.scan(part.column("text"))
                hashes = found.hashes()
                keys, checks, owners = [], [], []
                for i, own in enumerate(part.column("keys")):
                    mine = hashes[found.first[i]:found.first[i + 1]]
                    starts = _candidates(mine, own.values.to_numpy().view(np.uint64), lengths, level)
                    _, once = np.unique(words.window_hashes(mine, lengths[level])[starts], return_index=True)
                    keys.append(words.window_hashes(mine, lengths[level])[starts[once]])
                    checks.append(words.window_hashes(mine, lengths[level], _CHECK_SEED)[starts[once]])
                    owners.append(np.full(len(once), part.column("doc_id")[i].as_py()))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(keys).view(np.int64)), pa.array(np.concatenate(checks).view(np.int64)),
                     pa.array(np.concatenate(owners).astype(np.int64))], names=["key", "check", "doc_id"])
    return extend


def _repeated(docs: DataFrame, windows: Callable[[DataFrame], DataFrame], by: list[str], earlier: bool) -> DataFrame:
    """Per document, the keys of its ``windows`` that another document has too: ``doc_id, keys``.

    ``earlier`` asks for a document with a smaller id. Rows meet by key in one
    shuffle; keys that a sample of the documents shows to be very common are
    looked up in a small table instead.
    """
    rows, spans = windows(docs), [F.min("doc_id"), F.max("doc_id")]
    drawn = windows(docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(SAMPLE)) == 0)).groupBy(*by).agg(F.count(F.lit(1)).alias("n"))
    # More than one row in MOST_COMMON each, so there are no more than that many.
    total = F.sum("n").over(Window.partitionBy())
    with short_lived(drawn.where(F.col("n") >= COMMON), "common-keys") as common:
        common = common.withColumn("total", total).where(F.col("n") * MOST_COMMON > F.col("total")).select(*by)
        low, high = (s.over(Window.partitionBy(*by)) for s in spans)
        if common.isEmpty():
            hits = rows.withColumn("low", low).withColumn("high", high)
        else:
            bounds = rows.join(F.broadcast(common), by).groupBy(*by).agg(spans[0].alias("low"), spans[1].alias("high"))
            rare = rows.join(F.broadcast(common), by, "left_anti").withColumn("low", low).withColumn("high", high)
            hits = rare.unionByName(rows.join(F.broadcast(stage(bounds, "common-bounds")), by))
        hits = hits.where("doc_id > low" if earlier else "low < high")
        return stage(hits.groupBy("doc_id").agg(F.collect_set("key").alias("keys")), "repeats")


def repeated_windows(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Hashes of each document's windows that also start in a document with a smaller id.

    ``doc_id, keys``; documents without such a window have no row.
    """
    lengths = doubling_lengths(window)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where(
        "doc_id is not null and text is not null")
    first = _choose_anchors(*(lengths * 2)[:2])
    hits = _repeated(docs, lambda d: d.mapInArrow(first, "key long, doc_id long"), ["key"], len(lengths) == 1)
    for level in range(1, len(lengths)):
        def longer(d: DataFrame, level: int = level, hits: DataFrame = hits) -> DataFrame:
            return d.join(hits, "doc_id").mapInArrow(_extend(lengths, level), "key long, check long, doc_id long")
        hits = _repeated(docs, longer, ["key", "check"], level == len(lengths) - 1)
    return hits


def remove_repeats(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Drop each word covered by a window that also starts in a document with a smaller id.

    Returns ``doc_id, n_words, n_removed, kept_text`` for every row of
    ``doc_id, text``; the kept words are joined by one space. A null text has no
    words. A row without an id loses nothing and takes nothing from others; rows
    that repeat an id count as one document.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in words.groups(batch):
                total, removed, kept = [], [], []
                for text, keys in zip(part.column("text"), part.column("keys")):
                    own = (text.as_py() or "").encode().split()
                    total.append(len(own))
                    if keys.is_valid:
                        hashes = words.scan(pa.array([text.as_py()])).hashes()
                        hit = np.isin(words.window_hashes(hashes, window), keys.values.to_numpy().view(np.uint64))
                        change = np.zeros(len(own) + 1, dtype=np.int64)
                        change[:len(hit)] += hit
                        change[window:window + len(hit)] -= hit
                        own = list(compress(own, np.cumsum(change[:-1]) == 0))
                    removed.append(total[-1] - len(own))
                    kept.append(b" ".join(own))
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(total, pa.int64()), pa.array(removed, pa.int64()),
                     pa.array(kept, pa.binary()).cast(pa.string())],
                    names=["doc_id", "n_words", "n_removed", "kept_text"])

    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return docs.join(repeated_windows(docs, window), "doc_id", "left").mapInArrow(
        cut, "doc_id long, n_words long, n_removed long, kept_text string")


def document_passages(spark: SparkSession, root: str) -> DataFrame:
    """Words that repeated passages cost each document, and a digest of what is left."""
    return remove_repeats(read_table(spark, root, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2(F.col("kept_text").cast("binary"), 256).alias("kept_sha256"))
