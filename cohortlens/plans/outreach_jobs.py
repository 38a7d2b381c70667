"""Help for counsellors: whom a given capacity reaches, and words the lexicon should know."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortlens.operators import decisions as D
from cohortlens.operators import text as X
from cohortlens.operators.ranking import with_places
from cohortlens.plans.decision_jobs import HAVE_ALL_SQL, WIDE_SQL, blend_weighted
from cohortlens.plans.notes_jobs import NGRAM_TERMS_SQL
from cohortlens.plans.record_jobs import output_dir
from cohortlens.sources.tables import read_table

KEY, LABEL = D.KEY, D.LABEL
HIGH = 2
LEAST_STUDENTS, LEAST_Z = 2, 3.0


def capacity_gains(scored: DataFrame, path: str) -> DataFrame:
    """For 1 to 100 percent of the students in ``student_id, dropout_risk, prob_high``: how many at high risk are reached.

    The most endangered come first, equal probabilities by ``student_id``. Each
    student counts at the least capacity that reaches it; the rest is a running
    sum over a hundred rows.
    """
    rows = scored.select(KEY, (F.col(LABEL) == HIGH).alias("high"), F.round("prob_high", 9).alias("p"))
    placed = with_places(rows, [F.desc("p"), F.asc(KEY)], path)
    n, high = placed.agg(F.count(F.lit(1)), F.count_if("high")).first()
    least = F.expr(f"cast((place - 1) * 100 div {max(n, 1)} + 1 as int)")
    steps = placed.groupBy(least.alias("capacity_percent")).agg(
        F.count(F.lit(1)).alias("n"), F.min("p").alias("p"), F.count_if("high").alias("high"))
    upto = Window.orderBy("capacity_percent").rowsBetween(Window.unboundedPreceding, 0)
    all_steps = scored.sparkSession.range(1, 101 if n else 1).select(F.col("id").cast("int").alias("capacity_percent"))
    gains = all_steps.join(steps, "capacity_percent", "left").select(
        "capacity_percent", F.sum("n").over(upto).alias("students"), F.min("p").over(upto).alias("lowest_prob_high"),
        F.sum("high").over(upto).alias("reached"))
    return gains.select("*", F.try_divide("reached", F.lit(high)).alias("recall"), (F.col("reached") / F.col("students")).alias("precision"))


def outreach_gains(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """How many truly high-risk students are met when only the most endangered can be seen."""
    labels = D.labelled_keys(read_table(spark, root, "labelled_students"))
    scored = blend_weighted(spark, root).where("is_labelled").select(KEY, "prob_high").join(labels, KEY)
    return capacity_gains(scored, os.path.join(output_dir(spark, "outreach_gains", out), "ranked"))


OUTREACH_GAINS_SQL = WIDE_SQL + f""", ranked AS (
  SELECT dropout_risk = 2 AS high, round(final__prob_high, 9) AS p, count(*) OVER () AS n,
         row_number() OVER (ORDER BY round(final__prob_high, 9) DESC, student_id COLLATE "C") AS place
  FROM fin WHERE is_labelled AND {HAVE_ALL_SQL}
)
SELECT c::INTEGER AS capacity_percent, count(*) AS students, min(p) AS lowest_prob_high, count(*) FILTER (high) AS reached,
       count(*) FILTER (high) / (SELECT nullif(count(*), 0) FROM ranked WHERE high) AS recall, count(*) FILTER (high) / count(*) AS precision
FROM range(1, 101) r(c) JOIN ranked ON place <= (n * c + 99) // 100 GROUP BY c
"""


def telling_terms(docs: DataFrame, labels: DataFrame, stop_words: list[str], lexicon: DataFrame) -> DataFrame:
    """Terms whose share of high-risk students differs from that of the others by ``LEAST_Z`` standard errors or more.

    The difference is that of the log odds, with half a student added to each
    count. Terms that ``lexicon`` has already are left out.
    """
    terms = docs.join(labels, KEY).select((F.col(LABEL) == HIGH).alias("high"),
                                          F.array_distinct(X.all_grams(F.col("notes"), stop_words)).alias("terms"))
    all_high, all_other = terms.where(F.size("terms") > 0).agg(F.count_if("high"), F.count_if(~F.col("high"))).first()
    held = terms.select("high", F.explode("terms").alias("term")).groupBy("term").agg(
        F.count_if("high").alias("high_students"), F.count_if(~F.col("high")).alias("other_students"))
    counts = [F.col("high_students") + 0.5, F.lit(all_high) - F.col("high_students") + 0.5,
              F.col("other_students") + 0.5, F.lit(all_other) - F.col("other_students") + 0.5]
    h, not_h, o, not_o = counts
    z = F.round((F.log(h / not_h) - F.log(o / not_o)) / F.sqrt(sum(1 / c for c in counts)), 6)
    known = lexicon.select(F.array_join(X.term_tokens(F.col("term"), stop_words), " ").alias("term")).distinct()
    return (held.where(F.col("high_students") + F.col("other_students") >= LEAST_STUDENTS).withColumn("z", z)
            .where(F.abs("z") >= LEAST_Z).join(known, "term", "left_anti")
            .select("term", F.when(F.col("z") > 0, "risk").otherwise("positive").alias("polarity"), "high_students", "other_students", "z"))


def keyword_candidates(spark: SparkSession, root: str) -> DataFrame:
    """Words and phrases that set notes about high-risk students apart and are not in the keyword lexicon."""
    labels = D.labelled_keys(read_table(spark, root, "labelled_students"))
    docs = X.documents(read_table(spark, root, "counsellor_notes").join(labels, KEY, "left_semi"))
    return telling_terms(docs, labels, X.stop_word_list(read_table(spark, root, "stop_words")), read_table(spark, root, "keyword_lexicon"))


KEYWORD_CANDIDATES_SQL = NGRAM_TERMS_SQL.replace("SELECT student_id, term, count(*) AS tf FROM g GROUP BY 1, 2", "") + """
, lab AS (SELECT DISTINCT student_id, dropout_risk = 2 AS high FROM labelled_students),
held AS (SELECT DISTINCT student_id, term, high FROM g JOIN lab USING (student_id)),
sizes AS (SELECT count(DISTINCT student_id) FILTER (high) AS hs, count(DISTINCT student_id) FILTER (NOT high) AS os FROM held),
n AS (SELECT term, count(*) FILTER (high) AS h, count(*) FILTER (NOT high) AS o FROM held GROUP BY term HAVING count(*) >= 2),
scored AS (
  SELECT term, h, o, round((ln((h + 0.5) / (hs - h + 0.5)) - ln((o + 0.5) / (os - o + 0.5)))
         / sqrt(1 / (h + 0.5) + 1 / (hs - h + 0.5) + 1 / (o + 0.5) + 1 / (os - o + 0.5)), 6) AS z FROM n, sizes
), known AS (
  SELECT array_to_string(list_filter(regexp_extract_all(lower(term), '[\\p{L}\\p{N}_]{2,}'), lambda x: NOT list_contains(sw, x)), ' ') AS term
  FROM keyword_lexicon, (SELECT list(word) AS sw FROM stop_words)
)
SELECT term, CASE WHEN z > 0 THEN 'risk' ELSE 'positive' END AS polarity, h AS high_students, o AS other_students, z
FROM scored WHERE abs(z) >= 3 AND term NOT IN (SELECT term FROM known)
"""
