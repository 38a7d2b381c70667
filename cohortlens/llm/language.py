"""Language identification by mixture inference over character n-grams.

Training counts letter trigrams per language over all labelled texts. A new
text is taken as a mixture of languages: expectation-maximisation estimates the
share of each language from the n-gram likelihoods of the text's words, and a
penalised likelihood decides how many languages the text really holds.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.llm import words
from cohortlens.sources.tables import read_table

UNDETERMINED = "und"
BUCKETS = 1 << 16
EM_STEPS = 8
#: Languages that one text may mix.
MAX_LANGUAGES = 3
#: Log-likelihood that each further language must gain, per log of the word count.
PENALTY = 3.0
RESULT = "lang_pred string, score double, languages array<struct<lang:string,share:double>>"


def _letter_codes() -> np.ndarray:
    """Code of each byte: letters alone differ (A-Z as a-z), all else is a word border."""
    codes = np.zeros(256, dtype=np.uint32)
    codes[97:123] = np.arange(1, 27)
    codes[65:91] = np.arange(1, 27)
    codes[128:] = np.arange(27, 155)
    return codes


_CODES = _letter_codes()


@dataclass
class LanguageModel:
    """Log probability of every n-gram bucket (rows) in every language (columns)."""

    names: list[str]
    log_prob: np.ndarray


def ngram_buckets(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Bucket of the trigram that ends at each byte of its text; 0 where the byte is no letter."""
    code = _CODES[data]
    before, two_before = np.roll(code, 1), np.roll(code, 2)
    first = offsets[:-1][offsets[:-1] < len(data)]
    before[first] = two_before[first] = 0
    two_before[np.minimum(first + 1, len(data) - 1)] = 0
    gram = (two_before * np.uint32(155) + before) * np.uint32(155) + code
    bucket = (gram * np.uint32(2654435761)) >> np.uint32(16)
    return np.where(code == 0, np.uint32(0), np.maximum(bucket, np.uint32(1)))


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals: dict[str, np.ndarray] = {}
    for batch in batches:
        for part in words.groups(batch):
            data, offsets = words.text_bytes(part.column("text"))
            buckets = ngram_buckets(data, offsets)
            langs = part.column("lang").to_pylist()
            for lang in set(langs):
                mine = np.repeat([x == lang for x in langs], np.diff(offsets))
                totals[lang] = totals.get(lang, 0) + np.bincount(buckets[mine], minlength=BUCKETS)
    for lang, counts in totals.items():
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays(
            [pa.array([lang] * len(used), pa.string()), pa.array(used, pa.int32()),
             pa.array(counts[used], pa.int64())], names=["lang", "bucket", "n"])


def train(labelled: DataFrame) -> LanguageModel:
    """Fit on every row of ``text, lang``; rows whose language is null are ignored.

    Only the summed counts reach the driver: at most 65,536 per language.
    """
    counts = (labelled.where(F.col("lang").isNotNull()).select("text", "lang")
              .mapInArrow(_count_ngrams, "lang string, bucket int, n long")
              .groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas())
    names = sorted(counts["lang"].unique())
    table = np.zeros((BUCKETS, len(names)))
    for i, lang in enumerate(names):
        own = counts[counts["lang"] == lang]
        table[own["bucket"].to_numpy(), i] = own["n"].to_numpy()
    table[0] = 0
    table += 0.5
    log_prob = np.log(table / table.sum(axis=0, keepdims=True))
    log_prob[0] = 0
    return LanguageModel(names, log_prob.astype(np.float32))


def has_letter(data: np.ndarray) -> bool:
    """Whether UTF-8 bytes hold a letter of any script."""
    if ((data | 32) - 97 < 26).any():
        return True
    return bool((data >= 128).any()) and any(map(str.isalpha, data.tobytes().decode("utf-8", "replace")))


def _mix(likelihood: np.ndarray, peak: np.ndarray, first: np.ndarray, allowed: np.ndarray,
         ) -> tuple[np.ndarray, np.ndarray]:
    """Shares of the allowed languages in each text, and the log-likelihood of that mixture."""
    counts = np.diff(first)
    share = allowed / allowed.sum(axis=1, keepdims=True)
    for _ in range(EM_STEPS):
        part = likelihood * np.repeat(share, counts, axis=0)
        part /= part.sum(axis=1, keepdims=True)
        share = np.add.reduceat(part, first[:-1], axis=0) / counts[:, None]
    total = np.einsum("ij,ij->i", likelihood, np.repeat(share, counts, axis=0))
    return share, np.add.reduceat(np.log(total) + peak, first[:-1])


def infer_shares(model: LanguageModel, texts: pa.Array) -> np.ndarray:
    """Share of each language in each text; all zero for texts without a letter."""
    data, offsets = words.text_bytes(texts)
    shares = np.zeros((len(texts), len(model.names)))
    found = words.scan(texts)
    live = np.array([has_letter(data[a:b]) for a, b in zip(offsets[:-1], offsets[1:])], dtype=bool)
    if not live.any() or not model.names:
        return shares
    by_word = np.add.reduceat(model.log_prob[ngram_buckets(data, offsets)], found.start, axis=0)
    keep = np.repeat(live, found.counts)
    by_word = by_word[keep].astype(np.float64)
    first = np.concatenate([[0], np.cumsum(found.counts[live])])
    peak = by_word.max(axis=1)
    likelihood = np.exp(np.maximum(by_word - peak[:, None], -30))

    share, _ = _mix(likelihood, peak, first, np.ones((live.sum(), len(model.names))))
    order = np.argsort(-share, axis=1, kind="stable")
    best, best_value = None, None
    for size in range(1, min(MAX_LANGUAGES, len(model.names)) + 1):
        allowed = np.zeros_like(share)
        np.put_along_axis(allowed, order[:, :size], 1.0, axis=1)
        fitted, value = _mix(likelihood, peak, first, allowed)
        value -= PENALTY * (size - 1) * np.log(np.diff(first) + 1)
        better = np.ones(len(value), dtype=bool) if best is None else value > best_value
        best = np.where(better[:, None], fitted, 0 if best is None else best)
        best_value = np.where(better, value, 0 if best_value is None else best_value)
    shares[live] = best
    return shares


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``languages`` to the whole ``text`` of every row.

    ``lang_pred`` is the language with the largest share (ties: the first name)
    and ``score`` that share. Null texts, texts without a letter and any text
    under an empty model give ``und``, 0 and an empty list. Columns of ``docs``
    with those three names are replaced.
    """
    docs = docs.drop("lang_pred", "score", "languages")
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array(shared.value.names, dtype=object)
        for batch in batches:
            for part in words.groups(batch):
                shares = infer_shares(shared.value, part.column("text"))
                known = shares.sum(axis=1) > 0 if len(names) else np.zeros(len(shares), dtype=bool)
                lang = [names[s.argmax()] if k else UNDETERMINED for s, k in zip(shares, known)]
                score = np.minimum(shares.max(axis=1), 1.0) if len(names) else np.zeros(len(shares))
                mixed = [[{"lang": names[i], "share": float(s[i])} for i in np.flatnonzero(s)]
                         for s in shares]
                kind = pa.list_(pa.struct([("lang", pa.string()), ("share", pa.float64())]))
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.array(lang, pa.string()), pa.array(score, pa.float64()),
                     pa.array(mixed, kind)],
                    names=[*part.schema.names, "lang_pred", "score", "languages"])

    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    return docs.mapInArrow(run, f"{columns}, {RESULT}")


def held_out(docs: DataFrame) -> F.Column:
    """Documents kept from training: a quarter, by a checksum of the id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))


def identify_documents(docs: DataFrame) -> DataFrame:
    """Train on the labelled documents outside the held-out quarter, then identify all of them."""
    model = train(docs.where(~held_out(docs)))
    return identify(docs, model)


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of every document, with the held-out quarter marked."""
    docs = read_table(spark, root, "documents").select("doc_id", "text", "lang")
    model = train(docs.where(~held_out(docs)))
    return identify(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out(docs).alias("held_out"), "lang_pred", "score", "languages")
