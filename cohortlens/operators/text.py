"""Counsellor-notes operators: documents, lexicon hits, text statistics,
sentiment, n-gram terms, TF-IDF and latent semantic analysis.

A student's *document* is its notes in ``note_id`` order (a missing text as
the empty string) joined by one space. Per-document statistics are built-in
string, regex and array expressions evaluated row by row in the JVM. Lexicons
are fixed lists: they are read once, checked against a size bound, and
inlined as literal arrays and maps.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortlens.functions.columns import EPS, WORD_RUN, WS_CLASS

KEY = "student_id"
MAX_LEXICON = 100_000
SENTIMENT_TOKEN = r"[\p{L}\p{N}']+"
TERM_TOKEN = r"[\p{L}\p{N}_]{2,}"
SENTENCE_BREAK = r"[.!?]"
NON_BLANK = r"(?U)[^" + WS_CLASS + r"]"
COMPOUND_ALPHA = 15.0
VOCAB_MIN_DF = 2
VOCAB_MAX_TERMS = 500
LSA_COMPONENTS = 60
GRAM_PARTS = 16
#: Characters of text whose terms one task counts; longer tables are dealt to as many tasks as that takes.
TASK_CHARS = 5_000_000


# --------------------------------------------------------------- documents

def distinct_notes(notes: DataFrame) -> DataFrame:
    """Each note once (redelivered notes are identical copies)."""
    return notes.dropDuplicates(["note_id"])


def documents(notes: DataFrame, key: str = KEY, text: str = "note_text",
              order: str = "note_id") -> DataFrame:
    """One document per student: texts in ``order``, NULL as '', joined by one space.

    ``collect_set`` of ``(order, text)`` also drops redelivered copies, so
    this needs one shuffle on the key and no separate de-duplication.
    """
    return _note_texts(notes, key, text, order).select(key, F.array_join("_n", " ").alias("notes"))


def _note_texts(notes: DataFrame, key: str = KEY, text: str = "note_text", order: str = "note_id") -> DataFrame:
    """Each student's texts in ``order`` as the array ``_n``."""
    each = F.collect_set(F.struct(F.col(order).alias("o"), F.coalesce(F.col(text), F.lit("")).alias("t")))
    return notes.groupBy(key).agg(F.array_sort(each).alias("_n")).select(key, F.transform("_n", lambda x: x["t"]).alias("_n"))


def note_stats(notes: DataFrame, key: str = KEY, text: str = "note_text") -> DataFrame:
    """Notes per student and mean and longest note length in code points."""
    ln = F.length(F.coalesce(F.col(text), F.lit("")))
    return (distinct_notes(notes).groupBy(key)
            .agg(F.count(F.lit(1)).alias("note_count"), F.avg(ln).alias("mean_note_len"),
                 F.max(ln).cast("long").alias("max_note_len")))


# ----------------------------------------------------------------- lexicons

def _bounded_collect(df: DataFrame, what: str) -> list:
    rows = df.limit(MAX_LEXICON + 1).collect()
    if len(rows) > MAX_LEXICON:
        raise ValueError(f"{what} has more than {MAX_LEXICON} entries; it is meant to be a fixed list")
    return rows


def keyword_terms(lexicon: DataFrame) -> dict[str, list[str]]:
    """Keyword terms per polarity, from the fixed keyword lexicon."""
    out: dict[str, list[str]] = {}
    for r in _bounded_collect(lexicon.select("term", "polarity"), "keyword lexicon"):
        out.setdefault(r["polarity"], []).append(r["term"])
    return {k: sorted(v) for k, v in out.items()}


def valence_table(lexicon: DataFrame) -> dict[str, dict[str, float]]:
    out: dict[str, dict[str, float]] = {"word": {}, "negation": {}, "booster": {}}
    for r in _bounded_collect(lexicon.select("term", "valence", "role"), "valence lexicon"):
        out.setdefault(r["role"], {})[r["term"]] = float(r["valence"])
    return out


def stop_word_list(stop_words: DataFrame) -> list[str]:
    return sorted(r["word"] for r in _bounded_collect(stop_words.select("word"), "stop-word list"))


def _str_array(values) -> Column:
    if not values:
        return F.array().cast("array<string>")
    return F.array(*[F.lit(v) for v in values])


def _map(d: dict[str, float]) -> Column:
    if not d:
        return F.create_map().cast("map<string,double>")
    items = []
    for k in sorted(d):
        items += [F.lit(k), F.lit(float(d[k]))]
    return F.create_map(*items)


# ----------------------------------------------------------- per-document

def found_terms(doc_lower: Column, terms: list[str]) -> Column:
    """Those of ``terms`` that occur in the text as substrings."""
    return F.filter(_str_array(terms), lambda t: F.instr(doc_lower, t) > 0)


def count_hits(doc_lower: Column, terms: list[str]) -> Column:
    """How many of ``terms`` occur in the text as substrings, each counted once."""
    return F.size(found_terms(doc_lower, terms)).cast("int")


def keyword_hits(docs: DataFrame, terms: dict[str, list[str]], key: str = KEY,
                 col: str = "notes") -> DataFrame:
    low = F.lower(F.col(col))
    hits = docs.select(key, *[count_hits(low, terms.get(p, [])).alias(f"{p}_hits") for p in ("risk", "positive")])
    return hits.select(key, *hit_columns())


def hit_columns() -> list[Column]:
    """The hits and what they say together, from ``risk_hits`` and ``positive_hits``."""
    risk, pos = F.col("risk_hits"), F.col("positive_hits")
    return [risk, pos, (risk / (pos + EPS)).alias("risk_pos_ratio"), (pos - risk).cast("int").alias("net_sentiment")]


def words(col: Column) -> Column:
    return F.regexp_extract_all(col, F.lit(WORD_RUN), 0)


def text_lengths(docs: DataFrame, key: str = KEY, col: str = "notes") -> DataFrame:
    return docs.select(key, *length_columns(F.col(col), words(F.col(col))))


def length_columns(text: Column, w: Column) -> list[Column]:
    n = F.size(w)
    chars = F.aggregate(w, F.lit(0), lambda a, x: a + F.length(x))
    pieces = F.split(text, SENTENCE_BREAK, -1)
    sent = F.size(F.filter(pieces, lambda p: p.rlike(NON_BLANK)))
    return [n.cast("int").alias("word_count"), F.length(text).cast("int").alias("char_count"), sent.cast("int").alias("sent_count"),
            F.when(n > 0, chars / n).otherwise(F.lit(0.0)).alias("avg_word_len")]


def lexical_diversity(docs: DataFrame, key: str = KEY, col: str = "notes") -> DataFrame:
    return docs.select(key, *diversity_columns(words(F.col(col))))


def diversity_columns(w: Column) -> list[Column]:
    uniq = F.size(F.array_distinct(w))
    return [uniq.cast("int").alias("unique_words"), (uniq / (F.size(w) + EPS)).alias("lexical_diversity")]


def text_emphasis(docs: DataFrame, key: str = KEY, col: str = "notes") -> DataFrame:
    return docs.select(key, *emphasis_columns(F.col(col)))


def emphasis_columns(c: Column) -> list[Column]:
    return [F.regexp_count(c, F.lit("!")).cast("int").alias("exclamations"),
            F.regexp_count(c, F.lit(r"\?")).cast("int").alias("questions"),
            (F.regexp_count(c, F.lit(r"\p{IsUppercase}")) / (F.length(c) + EPS)).alias("uppercase_ratio")]


def sentiment(docs: DataFrame, valence: dict[str, dict[str, float]], key: str = KEY,
              col: str = "notes", window: int = 3) -> DataFrame:
    """Lexicon sentiment: valence per word, boosted and negated by the three previous tokens.

    Scores are computed with array lambdas over the token array of each
    document, so each document is scored where it lies, with no explode and
    no shuffle.
    """
    scored = docs.select(key, sentiment_tokens(F.col(col)).alias("_t")).select(key, token_scores(valence, window).alias("_s"))
    return scored.select(key, *sentiment_columns())


def sentiment_tokens(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(SENTIMENT_TOKEN), 0)


def token_scores(valence: dict[str, dict[str, float]], window: int = 3) -> Column:
    """Score of each token of the array ``_t``."""
    words_m, neg_m, boost_m = _map(valence.get("word", {})), _map(valence.get("negation", {})), \
        _map(valence.get("booster", {}))

    def score(t, i):
        prev = F.slice(F.col("_t"), F.greatest(i - (window - 1), F.lit(1)), F.least(i, F.lit(window)))
        val = F.element_at(words_m, t)
        boost = F.aggregate(prev, F.lit(0.0), lambda a, p: a + F.coalesce(F.element_at(boost_m, p), F.lit(0.0)))
        neg = F.aggregate(prev, F.lit(1.0), lambda a, p: a * F.coalesce(F.element_at(neg_m, p), F.lit(1.0)))
        boosted = val + F.when(val > 0, boost).when(val < 0, -boost).otherwise(F.lit(0.0))
        return F.when(val.isNull(), F.lit(0.0)).otherwise(boosted * neg)

    return F.transform("_t", lambda t, i: score(t, i))


def sentiment_columns() -> list[Column]:
    """Sentiment of a text from its tokens' scores ``_s``."""
    s = F.aggregate("_s", F.lit(0.0), lambda a, x: a + x)
    p = F.aggregate("_s", F.lit(0.0), lambda a, x: a + F.when(x > 0, x + 1).otherwise(F.lit(0.0)))
    q = F.aggregate("_s", F.lit(0.0), lambda a, x: a + F.when(x < 0, 1 - x).otherwise(F.lit(0.0)))
    z = F.size(F.filter("_s", lambda x: x == 0))
    tot = p + q + z
    pos = F.when(tot > 0, p / tot).otherwise(F.lit(0.0))
    neg = F.when(tot > 0, q / tot).otherwise(F.lit(0.0))
    neu = F.when(tot > 0, z / tot).otherwise(F.lit(0.0))
    return [(s / F.sqrt(s * s + COMPOUND_ALPHA)).alias("compound"), pos.alias("pos"), neg.alias("neg"), neu.alias("neu"),
            (neg / (pos + EPS)).alias("neg_pos_ratio")]


def described_notes(notes: DataFrame, terms: dict[str, list[str]], valence: dict[str, dict[str, float]], key: str = KEY) -> DataFrame:
    """Sentiment, lexicon hits, lengths, diversity, emphasis and note sizes per student, in one pass over the notes."""
    lengths = F.transform("_n", F.length)
    own = [F.size("_n").cast("long").alias("note_count"),
           (F.aggregate(lengths, F.lit(0).cast("long"), lambda a, x: a + x) / F.size("_n")).alias("mean_note_len"),
           F.array_max(lengths).cast("long").alias("max_note_len")]
    docs = _note_texts(notes, key).select(key, F.array_join("_n", " ").alias("notes"), *own)
    text, sizes = F.col("notes"), ("note_count", "mean_note_len", "max_note_len")
    split = docs.select(key, "notes", *sizes, sentiment_tokens(text).alias("_t"), words(text).alias("_w"), F.lower(text).alias("_l"))
    counted = split.select(key, "notes", *sizes, "_w", token_scores(valence).alias("_s"),
                           *[count_hits(F.col("_l"), terms.get(p, [])).alias(f"{p}_hits") for p in ("risk", "positive")])
    return counted.select(key, *sentiment_columns(), *hit_columns(), *length_columns(text, F.col("_w")),
                          *diversity_columns(F.col("_w")), *emphasis_columns(text), *sizes)


# ------------------------------------------------------------------- terms

def term_tokens(col: Column, stop_words: list[str]) -> Column:
    toks = F.regexp_extract_all(F.lower(col), F.lit(TERM_TOKEN), 0)
    stops = _str_array(stop_words)
    return F.filter(toks, lambda t: ~F.array_contains(stops, t))


def grams(toks: Column, n: int) -> Column:
    if n == 1:
        return toks
    size = F.size(toks)
    idx = F.sequence(F.lit(0), size - n)
    gram = F.transform(idx, lambda i: F.array_join(F.slice(toks, i + 1, n), " "))
    return F.when(size >= n, gram).otherwise(F.array().cast("array<string>"))


def all_grams(col: Column, stop_words: list[str], n_max: int = 3) -> Column:
    """The 1- to ``n_max``-grams of the filtered tokens, with repeats."""
    one = F.array(term_tokens(col, stop_words))
    return F.flatten(F.transform(one, lambda t: F.concat(*[grams(t, n) for n in range(1, n_max + 1)])))


def ngram_terms(docs: DataFrame, stop_words: list[str], key: str = KEY, col: str = "notes",
                n_max: int = 3, task_chars: int = TASK_CHARS) -> DataFrame:
    """``(key, term, tf)`` for the 1- to ``n_max``-grams of the filtered tokens.

    The terms of a text take many times its size. So the texts are measured first,
    and the number of tasks follows from that.
    """
    tasks = math.ceil((docs.agg(F.sum(F.length(col))).first()[0] or 0) / task_chars)
    docs = docs.repartition(tasks, key) if tasks > 1 else docs
    return (docs.select(key, F.explode(all_grams(F.col(col), stop_words, n_max)).alias("term"))
            .groupBy(key, "term").agg(F.count(F.lit(1)).alias("tf")))


def term_vocabulary(terms: DataFrame, min_df: int = VOCAB_MIN_DF, max_terms: int = VOCAB_MAX_TERMS) -> DataFrame:
    """Terms in at least ``min_df`` documents; the ``max_terms`` most frequent overall.

    The top-k is the feature here (a capped vocabulary), so ``limit`` is used
    after a total order by count and then term.
    """
    stats = terms.groupBy("term").agg(F.count(F.lit(1)).alias("doc_freq"), F.sum("tf").alias("total_count"))
    kept = (stats.where(F.col("doc_freq") >= min_df)
            .orderBy(F.desc("total_count"), F.asc("term")).limit(max_terms))
    w = Window.orderBy("term")
    return kept.select("term", "doc_freq", "total_count", (F.row_number().over(w) - 1).cast("int").alias("term_index"))


def tfidf(terms: DataFrame, vocab: DataFrame, n_docs: Column | int, key: str = KEY) -> DataFrame:
    """Sublinear TF-IDF over the vocabulary, L2-normalised per document.

    The vocabulary is capped at ``max_terms`` rows, so it is broadcast; the
    per-document norm is a window over at most that many rows per key.
    """
    v = F.broadcast(vocab.select("term", "doc_freq", "term_index"))
    raw = (1 + F.log(F.col("tf"))) * (F.log((1 + n_docs) / (1 + F.col("doc_freq"))) + 1)
    j = terms.join(v, "term", "inner").withColumn("raw", raw)
    norm = F.sqrt(F.sum(F.col("raw") * F.col("raw")).over(Window.partitionBy(key)))
    return j.select(key, "term", "term_index", (F.col("raw") / norm).alias("weight"))


def lsa_components(spark: SparkSession, weights: DataFrame, n_terms: int, n_docs: int,
                   k: int = LSA_COMPONENTS, key: str = KEY) -> tuple[np.ndarray, int]:
    """Leading right singular vectors of the (uncentred) document-term matrix.

    The terms x terms Gramian is summed on the executors, batch by batch with
    numpy; at most ``GRAM_PARTS`` such matrices, each ``max_terms`` squared,
    reach the driver, where their sum is decomposed. Each component is signed so
    that its largest-magnitude loading is positive.
    """
    k = int(min(k, n_terms, n_docs))
    if k <= 0:
        return np.zeros((n_terms, 0)), 0

    def gram_of_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gram = np.zeros((n_terms, n_terms))
        for batch in batches:
            rows = np.zeros((batch.num_rows, n_terms))
            sizes = pc.list_value_length(batch.column("at")).to_numpy()
            rows[np.repeat(np.arange(batch.num_rows), sizes), batch.column("at").flatten()] = batch.column("weights").flatten()
            gram += rows.T @ rows
        yield pa.RecordBatch.from_arrays([pa.array([gram.tobytes()], pa.binary())], names=["gram"])

    def total(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [np.frombuffer(g.as_py()) for batch in batches for g in batch.column("gram")]
        if parts:
            yield pa.RecordBatch.from_arrays([pa.array([sum(parts).tobytes()], pa.binary())], names=["gram"])

    rows = weights.groupBy(key).agg(F.collect_list("term_index").alias("at"), F.collect_list("weight").alias("weights"))
    grams = rows.select("at", "weights").mapInArrow(gram_of_rows, "gram binary").repartition(GRAM_PARTS).mapInArrow(
        total, "gram binary").collect()
    gram = sum(np.frombuffer(g.gram) for g in grams).reshape(n_terms, n_terms)
    vals, vecs = np.linalg.eigh(gram)
    order = np.argsort(-vals, kind="stable")[:k]
    comps = vecs[:, order]
    for j in range(comps.shape[1]):
        col = comps[:, j]
        if col[np.argmax(np.abs(col))] < 0:
            comps[:, j] = -col
    return comps, k


def lsa_project(spark: SparkSession, weights: DataFrame, docs: DataFrame, comps: np.ndarray,
                key: str = KEY) -> DataFrame:
    """One row per document with ``lsa_0``, ``lsa_1``, ...; zeros for a document without vocabulary terms.

    ``comps`` has at most ``max_terms`` rows, so the loadings are broadcast and
    each document needs one aggregate with a sum per component.
    """
    names = [f"lsa_{c}" for c in range(comps.shape[1])]
    if not names:
        return docs.select(key)
    loadings = spark.createDataFrame([(t, row.tolist()) for t, row in enumerate(comps)],
                                     "term_index int, loading array<double>")
    sums = [F.sum(F.col("weight") * F.col("loading")[c]).alias(name) for c, name in enumerate(names)]
    projected = weights.join(F.broadcast(loadings), "term_index").groupBy(key).agg(*sums)
    return docs.select(key).join(projected, key, "left").na.fill(0.0, names)
