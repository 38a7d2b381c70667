"""Counsellor-notes jobs over a table folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortlens.functions.columns import strip_ws
from cohortlens.operators import text as X
from cohortlens.plans.record_jobs import output_dir
from cohortlens.sources.tables import read_table


def _notes(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "counsellor_notes")


def _docs(spark: SparkSession, root: str) -> DataFrame:
    return X.documents(_notes(spark, root))


def _stops(spark: SparkSession, root: str) -> list[str]:
    return X.stop_word_list(read_table(spark, root, "stop_words"))


DOCS_SQL = """
WITH docs AS (
  SELECT student_id, string_agg(coalesce(note_text, ''), ' ' ORDER BY note_id) AS d
  FROM (SELECT DISTINCT * FROM counsellor_notes) GROUP BY student_id
)
"""


def notes_concat(spark: SparkSession, root: str) -> DataFrame:
    """Each student's notes joined into one document in writing order."""
    return _docs(spark, root)


NOTES_CONCAT_SQL = DOCS_SQL + "SELECT student_id, d AS notes FROM docs"


def keyword_hits(spark: SparkSession, root: str) -> DataFrame:
    """Risk and positive lexicon entries present in each student's notes."""
    terms = X.keyword_terms(read_table(spark, root, "keyword_lexicon"))
    return X.keyword_hits(_docs(spark, root), terms)


KEYWORD_HITS_SQL = DOCS_SQL + """
, h AS (
  SELECT student_id,
         count(*) FILTER (WHERE polarity = 'risk' AND contains(lower(d), term))::INTEGER AS r,
         count(*) FILTER (WHERE polarity = 'positive' AND contains(lower(d), term))::INTEGER AS p
  FROM docs, keyword_lexicon GROUP BY student_id
)
SELECT student_id, r AS risk_hits, p AS positive_hits, r / (p + 1e-6) AS risk_pos_ratio,
       (p - r)::INTEGER AS net_sentiment FROM h
"""


def text_lengths(spark: SparkSession, root: str) -> DataFrame:
    """Word, character and sentence counts and mean word length per student."""
    return X.text_lengths(_docs(spark, root))


TEXT_LENGTHS_SQL = DOCS_SQL + """
, w AS (SELECT student_id, d, regexp_extract_all(d, '[^\\s]+') AS ws FROM docs)
SELECT student_id, len(ws)::INTEGER AS word_count, length(d)::INTEGER AS char_count,
       len(list_filter(string_split_regex(d, '[.!?]'), lambda x: regexp_matches(x, '[^\\s]')))::INTEGER AS sent_count,
       CASE WHEN len(ws) = 0 THEN 0.0 ELSE list_sum(list_transform(ws, lambda x: length(x))) / len(ws) END AS avg_word_len
FROM w
"""


def lexical_diversity(spark: SparkSession, root: str) -> DataFrame:
    """Distinct words and their share of all words per student."""
    return X.lexical_diversity(_docs(spark, root))


LEXICAL_DIVERSITY_SQL = DOCS_SQL + """
, w AS (SELECT student_id, regexp_extract_all(d, '[^\\s]+') AS ws FROM docs)
SELECT student_id, len(list_distinct(ws))::INTEGER AS unique_words,
       len(list_distinct(ws)) / (len(ws) + 1e-6) AS lexical_diversity FROM w
"""


def text_emphasis(spark: SparkSession, root: str) -> DataFrame:
    """Exclamation and question marks and the share of upper-case letters."""
    return X.text_emphasis(_docs(spark, root))


TEXT_EMPHASIS_SQL = DOCS_SQL + """
SELECT student_id, (length(d) - length(replace(d, '!', '')))::INTEGER AS exclamations,
       (length(d) - length(replace(d, '?', '')))::INTEGER AS questions,
       len(regexp_extract_all(d, '\\p{Lu}')) / (length(d) + 1e-6) AS uppercase_ratio
FROM docs
"""


def note_stats(spark: SparkSession, root: str) -> DataFrame:
    """Note count and mean and longest note length per student."""
    return X.note_stats(_notes(spark, root))


NOTE_STATS_SQL = """
SELECT student_id, count(*) AS note_count, avg(length(coalesce(note_text, ''))) AS mean_note_len,
       max(length(coalesce(note_text, ''))) AS max_note_len
FROM (SELECT DISTINCT * FROM counsellor_notes) GROUP BY student_id
"""


def notes_sentiment(spark: SparkSession, root: str) -> DataFrame:
    """Lexicon sentiment of each student's notes."""
    val = X.valence_table(read_table(spark, root, "valence_lexicon"))
    return X.sentiment(_docs(spark, root), val)


NOTES_SENTIMENT_SQL = DOCS_SQL + """
, t AS (SELECT student_id, regexp_extract_all(lower(d), '[\\p{L}\\p{N}'']+') AS ts FROM docs),
toks AS (SELECT student_id, unnest(ts) AS tok, unnest(range(len(ts))) AS i FROM t),
lg AS (
  SELECT student_id, i, tok, lag(tok, 1) OVER w AS p1, lag(tok, 2) OVER w AS p2, lag(tok, 3) OVER w AS p3
  FROM toks WINDOW w AS (PARTITION BY student_id ORDER BY i)
), vw AS (SELECT term, valence FROM valence_lexicon WHERE role = 'word'),
vb AS (SELECT term, valence FROM valence_lexicon WHERE role = 'booster'),
vn AS (SELECT term, valence FROM valence_lexicon WHERE role = 'negation'),
sc AS (
  SELECT lg.student_id,
         CASE WHEN vw.valence IS NULL THEN 0.0 ELSE
           (vw.valence + (CASE WHEN vw.valence > 0 THEN 1 WHEN vw.valence < 0 THEN -1 ELSE 0 END) *
              (coalesce(b1.valence, 0) + coalesce(b2.valence, 0) + coalesce(b3.valence, 0)))
           * coalesce(n1.valence, 1) * coalesce(n2.valence, 1) * coalesce(n3.valence, 1) END AS a
  FROM lg LEFT JOIN vw ON vw.term = lg.tok
  LEFT JOIN vb b1 ON b1.term = lg.p1 LEFT JOIN vb b2 ON b2.term = lg.p2 LEFT JOIN vb b3 ON b3.term = lg.p3
  LEFT JOIN vn n1 ON n1.term = lg.p1 LEFT JOIN vn n2 ON n2.term = lg.p2 LEFT JOIN vn n3 ON n3.term = lg.p3
), agg AS (
  SELECT student_id, sum(a) AS s, sum(CASE WHEN a > 0 THEN a + 1 ELSE 0 END) AS p,
         sum(CASE WHEN a < 0 THEN 1 - a ELSE 0 END) AS q, count(*) FILTER (WHERE a = 0) AS z
  FROM sc GROUP BY student_id
), f AS (
  SELECT docs.student_id, coalesce(s, 0.0) AS s,
         CASE WHEN coalesce(p + q + z, 0) = 0 THEN 0.0 ELSE p / (p + q + z) END AS pos,
         CASE WHEN coalesce(p + q + z, 0) = 0 THEN 0.0 ELSE q / (p + q + z) END AS neg,
         CASE WHEN coalesce(p + q + z, 0) = 0 THEN 0.0 ELSE z / (p + q + z) END AS neu
  FROM docs LEFT JOIN agg USING (student_id)
)
SELECT student_id, s / sqrt(s * s + 15) AS compound, pos, neg, neu, neg / (pos + 1e-6) AS neg_pos_ratio FROM f
"""


def ngram_terms(spark: SparkSession, root: str) -> DataFrame:
    """Word 1- to 3-grams with counts per student, stop words removed."""
    return X.ngram_terms(_docs(spark, root), _stops(spark, root))


NGRAM_TERMS_SQL = DOCS_SQL + """
, t AS (
  SELECT student_id, list_filter(regexp_extract_all(lower(d), '[\\p{L}\\p{N}_]{2,}'),
                                 lambda x: NOT list_contains(sw, x)) AS ts
  FROM docs, (SELECT list(word) AS sw FROM stop_words)
), toks AS (SELECT student_id, unnest(ts) AS tok, unnest(range(len(ts))) AS i FROM t),
g AS (
  SELECT student_id, tok AS term FROM toks
  UNION ALL
  SELECT a.student_id, a.tok || ' ' || b.tok FROM toks a JOIN toks b ON a.student_id = b.student_id AND b.i = a.i + 1
  UNION ALL
  SELECT a.student_id, a.tok || ' ' || b.tok || ' ' || c.tok FROM toks a
  JOIN toks b ON a.student_id = b.student_id AND b.i = a.i + 1
  JOIN toks c ON a.student_id = c.student_id AND c.i = a.i + 2
)
SELECT student_id, term, count(*) AS tf FROM g GROUP BY 1, 2
"""


def _vocab(spark: SparkSession, root: str):
    terms = ngram_terms(spark, root)
    return terms, X.term_vocabulary(terms)


def term_vocabulary(spark: SparkSession, root: str) -> DataFrame:
    """The capped term vocabulary: frequent terms found in two or more documents."""
    return _vocab(spark, root)[1]


TERM_VOCABULARY_SQL = NGRAM_TERMS_SQL.replace(
    "SELECT student_id, term, count(*) AS tf FROM g GROUP BY 1, 2",
    """, tf AS (SELECT student_id, term, count(*) AS tf FROM g GROUP BY 1, 2),
st AS (SELECT term, count(*) AS doc_freq, sum(tf)::BIGINT AS total_count FROM tf GROUP BY term),
kept AS (SELECT * FROM st WHERE doc_freq >= 2 ORDER BY total_count DESC, term COLLATE "C" LIMIT 500)
SELECT term, doc_freq, total_count, (row_number() OVER (ORDER BY term COLLATE "C") - 1)::INTEGER AS term_index
FROM kept""")


def _weights(spark: SparkSession, root: str):
    docs = _docs(spark, root)
    terms = X.ngram_terms(docs, _stops(spark, root))
    # At most VOCAB_MAX_TERMS rows: kept, so that the terms aren't counted again for every use.
    chosen = X.term_vocabulary(terms)
    vocab = spark.createDataFrame(chosen.collect(), chosen.schema)
    n_docs = _notes(spark, root).select("student_id").distinct().count()
    return docs, vocab, X.tfidf(terms, vocab, F.lit(n_docs)), n_docs


def tfidf_weights(spark: SparkSession, root: str) -> DataFrame:
    """Sublinear TF-IDF weights over the vocabulary, normalised per student."""
    return _weights(spark, root)[2].select("student_id", "term", "weight")


TFIDF_WEIGHTS_SQL = TERM_VOCABULARY_SQL.replace(
    """SELECT term, doc_freq, total_count, (row_number() OVER (ORDER BY term COLLATE "C") - 1)::INTEGER AS term_index
FROM kept""",
    """, raw AS (
  SELECT tf.student_id, tf.term,
         (1 + ln(tf.tf)) * (ln((1 + (SELECT count(*) FROM docs)) / (1 + kept.doc_freq)) + 1) AS r
  FROM tf JOIN kept USING (term)
)
SELECT student_id, term, r / sqrt(sum(r * r) OVER (PARTITION BY student_id)) AS weight FROM raw""")


def latent_features(spark: SparkSession, root: str) -> DataFrame:
    """Each student's TF-IDF vector on the leading latent components, one column per component."""
    docs, vocab, weights, n_docs = _weights(spark, root)
    n_terms = vocab.count()
    weights = weights.persist()
    comps, _ = X.lsa_components(spark, weights, n_terms, n_docs)
    return X.lsa_project(spark, weights, docs, comps)


def notes_lsa(spark: SparkSession, root: str) -> DataFrame:
    """As ``latent_features``, with one row per student and component."""
    wide = latent_features(spark, root)
    values = F.array(*wide.columns[1:]).cast("array<double>")
    return wide.select("student_id", F.posexplode(values).alias("component", "value"))


def notes_features(spark: SparkSession, root: str) -> DataFrame:
    """The whole notes block: sentiment, lexicon hits, text statistics and LSA columns."""
    terms = X.keyword_terms(read_table(spark, root, "keyword_lexicon"))
    val = X.valence_table(read_table(spark, root, "valence_lexicon"))
    return X.described_notes(_notes(spark, root), terms, val).join(latent_features(spark, root), "student_id", "left")


def validate_notes(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Each note once, with blank and known-student flags; unknown students quarantined."""
    base = output_dir(spark, "validate_notes", out)
    notes = X.distinct_notes(_notes(spark, root))
    known = (read_table(spark, root, "labelled_students").select("student_id")
             .unionByName(read_table(spark, root, "unlabelled_students").select("student_id"))
             .distinct().withColumn("known_student", F.lit(True)))
    blank = F.coalesce(strip_ws(F.col("note_text")) == "", F.lit(True))
    clean = (notes.join(known, "student_id", "left")
             .select("note_id", "student_id", "note_text", "written_at", blank.alias("is_blank"),
                     F.coalesce("known_student", F.lit(False)).alias("known_student")))
    clean.write.mode("overwrite").parquet(os.path.join(base, "notes"))
    stored = spark.read.parquet(os.path.join(base, "notes"))
    stored.where(~F.col("known_student")).write.mode("overwrite").parquet(os.path.join(base, "quarantine"))
    return stored


VALIDATE_NOTES_SQL = """
SELECT n.note_id, n.student_id, n.note_text, n.written_at,
       coalesce(regexp_replace(n.note_text, '^\\s+|\\s+$', '', 'g') = '', true) AS is_blank,
       n.student_id IN (SELECT student_id FROM labelled_students UNION SELECT student_id FROM unlabelled_students)
         AS known_student
FROM (SELECT DISTINCT * FROM counsellor_notes) n
"""
