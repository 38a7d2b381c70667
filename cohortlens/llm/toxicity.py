"""Toxicity of documents by a bidirectional gated recurrent network.

The network reads windows of words. Each word comes with the evidence of its
spelling as a whole and of its character sequences: how much more often toxic
than clean training documents hold them. Attention weighs the words of a window,
and a document is as toxic as its worst window. Windows overlap by half and
cover the whole text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.llm import words
from cohortlens.llm.recurrent import Adam, Bidirectional, Parameters, sigmoid
from cohortlens.sources.tables import read_table

#: Labelled documents of each class that training reads, drawn by a hash of the id.
TRAIN_ROWS = 3000
WINDOW, STEP, HIDDEN = 32, 16, 8
EPOCHS, BATCH, RATE = 25, 256, 0.01
#: Windows of each training document: those with the strongest single word.
TRAIN_WINDOWS = 2
BUCKETS, CHARACTERS = 1 << 20, 5
THRESHOLD = 0.7


@dataclass
class ToxicityModel:
    """``word_odds`` and ``char_odds`` by hash bucket, the network and its head."""

    word_odds: np.ndarray
    char_odds: np.ndarray
    network: Bidirectional
    head: Parameters
    base_rate: float


def _buckets(found: words.Words) -> tuple[np.ndarray, np.ndarray]:
    """Bucket of every word, and of the character sequence that ends at every byte."""
    lower = words.LOWER.astype(np.uint64)[found.data]
    # Zeros in front of every text keep its sequences apart from those of the text before.
    gap = CHARACTERS - 1
    place = np.arange(len(lower)) + np.repeat(np.arange(len(found.first) - 1), np.diff(found.offsets)) * gap
    padded = np.zeros(len(lower) + gap * len(found.first), np.uint64)
    padded[place + gap] = lower
    chars = words.window_hashes(padded, CHARACTERS)[place]
    return ((found.hashes(lower=True) >> np.uint64(44)).astype(np.int64), (chars >> np.uint64(44)).astype(np.int64))


def word_inputs(found: words.Words, word_odds: np.ndarray, char_odds: np.ndarray) -> np.ndarray:
    """Per word: odds of the word, highest and mean odds of its character sequences."""
    if not len(found.start):
        return np.zeros((0, 3), np.float32)
    by_word, by_char = _buckets(found)
    odds = char_odds[by_char]
    odds[words.SPACE[found.data]] = 0
    highest = np.maximum.reduceat(odds, found.start)
    mean = np.add.reduceat(odds, found.start) / (found.end - found.start)
    return np.stack([word_odds[by_word], highest, mean], axis=1).astype(np.float32)


def _odds(toxic: np.ndarray, clean: np.ndarray, n_toxic: int, n_clean: int) -> np.ndarray:
    odds = np.log((toxic + 0.5) / (n_toxic + 1)) - np.log((clean + 0.5) / (n_clean + 1))
    return np.where(toxic + clean > 0, odds, 0).astype(np.float32)


def window_inputs(inputs: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All windows of all texts: word places ``(window, WINDOW)``, their mask, and the text of each."""
    counts = np.diff(first)
    number = np.where(counts > 0, np.maximum(0, -(-(counts - WINDOW) // STEP)) + 1, 0)
    owner = np.repeat(np.arange(len(counts)), number)
    nth = np.arange(len(owner)) - np.repeat(np.cumsum(number) - number, number)
    place = (first[owner] + nth * STEP)[:, None] + np.arange(WINDOW)
    inside = place < first[owner + 1][:, None]
    return np.where(inside, place, 0), inside.astype(np.float32), owner


def _pool(model_out: np.ndarray, mask: np.ndarray, head: Parameters) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    weight = model_out @ head["attention"] + np.where(mask > 0, 0, -1e9).astype(np.float32)
    weight = np.exp(weight - weight.max(axis=1, keepdims=True))
    weight /= weight.sum(axis=1, keepdims=True)
    pooled = np.einsum("bt,bth->bh", weight, model_out)
    return pooled @ head["out"] + head["bias"][0], weight, pooled


def fit_step(network: Bidirectional, head: Parameters, x: np.ndarray, mask: np.ndarray,
             label: np.ndarray) -> tuple[float, list[Parameters]]:
    """Mean cross-entropy of a batch, and the gradients of both cells and of the head."""
    out, kept = network.forward(x, mask, keep=True)
    logit, weight, pooled = _pool(out, mask, head)
    chance = sigmoid(logit)
    loss = -np.mean(np.where(label > 0, np.log(chance + 1e-9), np.log(1 - chance + 1e-9)))
    d = ((chance - label) / len(label)).astype(x.dtype)
    dpooled = d[:, None] * head["out"]
    dweight = np.einsum("bth,bh->bt", out, dpooled)
    dscore = weight * (dweight - (weight * dweight).sum(axis=1, keepdims=True))
    dout = weight[:, :, None] * dpooled[:, None] + dscore[:, :, None] * head["attention"]
    grads = {"attention": np.einsum("bt,bth->h", dscore, out), "out": pooled.T @ d, "bias": np.array([d.sum()])}
    return float(loss), [*network.backward(x, mask, kept, dout), grads]


def fit(texts: list[str | None], labels: np.ndarray, base_rate: float, seed: int = 5) -> ToxicityModel:
    """Train on whole texts. With one class only, every text scores ``base_rate``."""
    rng = np.random.default_rng(seed)
    network = Bidirectional("gru", 3, HIDDEN, rng)
    head = {"attention": np.zeros(2 * HIDDEN, np.float32), "bias": np.zeros(1, np.float32),
            "out": (rng.normal(size=2 * HIDDEN) / HIDDEN).astype(np.float32)}
    model = ToxicityModel(np.zeros(BUCKETS, np.float32), np.zeros(BUCKETS, np.float32), network, head, base_rate)
    n = np.bincount(labels, minlength=2)
    if not n.all():
        return model
    seen = [[np.unique(b) for b in _buckets(words.scan(pa.array([t], pa.string())))] for t in texts]
    counts = np.zeros((2, 2, BUCKETS), np.int32)  # kind, label, bucket
    for own, label in zip(seen, labels):
        for kind in range(2):
            counts[kind, label, own[kind]] += 1
    tables = [_odds(counts[k, 1], counts[k, 0], n[1], n[0]) for k in range(2)]

    xs, masks, ys = [], [], []
    for text, own, label in zip(texts, seen, labels):
        # Evidence from the other documents alone, as a new text has it.
        for kind in range(2):
            less = [counts[kind, c, own[kind]] - (label == c) for c in range(2)]
            tables[kind][own[kind]] = _odds(less[1], less[0], n[1] - label, n[0] - 1 + label)
        found = words.scan(pa.array([text], pa.string()))
        inputs = word_inputs(found, *tables)
        for kind in range(2):
            tables[kind][own[kind]] = _odds(counts[kind, 1, own[kind]], counts[kind, 0, own[kind]], n[1], n[0])
        place, mask, _ = window_inputs(inputs, found.first)
        if len(place):
            top = np.argsort(-(inputs[place].sum(axis=2) * mask).max(axis=1), kind="stable")[:TRAIN_WINDOWS if not label else 1]
            xs.append(inputs[place[top]] * mask[top, :, None])
            masks.append(mask[top])
            ys.append(np.full(len(top), label, np.float32))
    x, mask, y = map(np.concatenate, (xs, masks, ys))
    adam = Adam(RATE)
    for _ in range(EPOCHS):
        order = rng.permutation(len(y))
        for i in range(0, len(y), BATCH):
            b = order[i:i + BATCH]
            _, grads = fit_step(network, head, x[b], mask[b], y[b])
            adam.update(list(zip([*network.ways, head], grads)))
    model.word_odds, model.char_odds = tables
    return model


def score_texts(model: ToxicityModel, texts: pa.Array) -> np.ndarray:
    """Highest window score of each text; texts without words get the base rate."""
    found = words.scan(texts)
    inputs = word_inputs(found, model.word_odds, model.char_odds)
    scores = np.full(len(texts), -1.0)
    place, mask, owner = window_inputs(inputs, found.first)
    if model.word_odds.any():
        for i in range(0, len(place), 4096):
            m = mask[i:i + 4096]
            x = inputs[place[i:i + 4096]] * m[:, :, None]
            logit, _, _ = _pool(model.network.forward(x, m)[0], m, model.head)
            np.maximum.at(scores, owner[i:i + 4096], sigmoid(logit.astype(np.float64)))
    return np.where(scores < 0, model.base_rate, scores)


def train(labelled: DataFrame, rows: int = TRAIN_ROWS) -> ToxicityModel:
    """Fit on at most ``rows`` documents of each class of ``doc_id, text, toxic`` (0 or 1).

    The bias then makes up for the class that was sampled more thinly, so scores
    mean the same for tables of every size.
    """
    labelled = labelled.where(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull())
    ids = labelled.select("doc_id", "toxic")
    number = {r["toxic"]: r["count"] for r in ids.groupBy("toxic").count().collect()}
    chosen = [ids.where(F.col("toxic") == c).orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows) for c in (0, 1)]
    sample = labelled.join(chosen[0].unionByName(chosen[1]).select("doc_id").distinct(), "doc_id", "left_semi").select(
        "doc_id", "text", "toxic").toPandas().sort_values(["doc_id", "toxic"], kind="stable")
    texts = [None if pd.isna(t) else t for t in sample["text"]]
    model = fit(texts, sample["toxic"].to_numpy(int), number.get(1, 0) / max(1, sum(number.values())))
    if len(number) == 2:
        clean, toxic = (min(1.0, rows / number[c]) for c in (0, 1))
        model.head["bias"] = model.head["bias"] + np.float32(np.log(clean / toxic))
    return model


def score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id, score`` for every row of ``doc_id, text``; only the text counts."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in words.groups(batch):
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(score_texts(shared.value, part.column("text")))],
                    names=["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, "doc_id long, score double")


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document; a third, by a checksum of the id, is held out from training."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    labels = read_table(spark, root, "labels").select("doc_id", "toxic").where(~held_out)
    return score(docs, train(docs.join(labels, "doc_id"))).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
