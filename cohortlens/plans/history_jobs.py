"""Every student month by month, as it was known at the time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortlens.functions.columns import unit_fraction
from cohortlens.operators import series as S
from cohortlens.operators import text as X
from cohortlens.sources.tables import read_table

KEY = "student_id"
COUNTS = ("attendance_rows", "total", "low", "notes", "risk_terms")


def utc_month(time: Column) -> Column:
    """First day of the UTC month, whatever the session's time zone."""
    return F.trunc(F.date_from_unix_date(F.floor(F.unix_micros(time) / F.lit(86_400_000_000)).cast("int")), "month").alias("month")


def monthly_history(log: DataFrame, notes: DataFrame, risk_terms: list[str]) -> DataFrame:
    """One row per student and month with an entry, over all entries up to the end of that month.

    Entries count from the month they were recorded or written in. They are summed
    per month first, and only months are added up in order, so that a student with
    very many entries is no more work than its months. A risk term counts in the
    month of the first note that holds it.
    """
    v = unit_fraction(F.col("attendance_pct"))
    attendance = (log.where(F.col(KEY).isNotNull()).select("log_id", KEY, utc_month(F.col("recorded_at")), v.alias("v"))
                  .dropDuplicates(["log_id", KEY]).groupBy(KEY, "month")
                  .agg(F.count("v").alias("attendance_rows"), F.sum("v").alias("total"), F.count_if(F.col("v") < S.LOW).alias("low")))
    notes = notes.select("note_id", KEY, utc_month(F.col("written_at")), "note_text").dropDuplicates(["note_id"])
    written = notes.groupBy(KEY, "month").agg(F.count(F.lit(1)).alias("notes"))
    found = notes.select(KEY, "month", F.explode(X.found_terms(F.lower("note_text"), risk_terms)).alias("term"))
    new = found.groupBy(KEY, "term").agg(F.min("month").alias("month")).groupBy(KEY, "month").agg(F.count(F.lit(1)).alias("risk_terms"))
    months = attendance.unionByName(written, True).unionByName(new, True).groupBy(KEY, "month").agg(
        *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in COUNTS])
    past = Window.partitionBy(KEY).orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    known = months.select(KEY, "month", *[F.sum(c).over(past).alias(c) for c in COUNTS])
    share = {c: F.try_divide(c, "attendance_rows") for c in ("total", "low")}
    return known.select(KEY, "month", "attendance_rows", share["total"].alias("attendance_mean"), share["low"].alias("low_share"),
                        "notes", "risk_terms")


def student_history(spark: SparkSession, root: str) -> DataFrame:
    """What was known about each student at the end of every month with news."""
    terms = X.keyword_terms(read_table(spark, root, "keyword_lexicon"))
    return monthly_history(read_table(spark, root, "attendance_log"), read_table(spark, root, "counsellor_notes"), terms.get("risk", []))


STUDENT_HISTORY_SQL = """
WITH log AS (
  SELECT DISTINCT log_id, student_id, date_trunc('month', recorded_at)::DATE AS month,
         CASE WHEN isnan(attendance_pct) OR attendance_pct < 0 OR attendance_pct > 1 THEN NULL ELSE attendance_pct END AS v
  FROM attendance_log WHERE student_id IS NOT NULL
), notes AS (
  SELECT DISTINCT note_id, student_id, date_trunc('month', written_at)::DATE AS month, lower(note_text) AS t FROM counsellor_notes
), months AS (SELECT student_id, month FROM log UNION SELECT student_id, month FROM notes),
att AS (
  SELECT m.student_id, m.month, count(v) AS n, avg(v) AS mean, avg((v < 0.75)::INTEGER) AS low
  FROM months m LEFT JOIN log l ON l.student_id = m.student_id AND l.month <= m.month GROUP BY 1, 2
), written AS (
  SELECT m.student_id, m.month, count(note_id) AS notes
  FROM months m LEFT JOIN notes n ON n.student_id = m.student_id AND n.month <= m.month GROUP BY 1, 2
), first_seen AS (
  SELECT student_id, term, min(month) AS since FROM notes, keyword_lexicon WHERE polarity = 'risk' AND contains(t, term) GROUP BY 1, 2
), terms AS (
  SELECT m.student_id, m.month, count(term) AS terms
  FROM months m LEFT JOIN first_seen f ON f.student_id = m.student_id AND f.since <= m.month GROUP BY 1, 2
)
SELECT student_id, month, n AS attendance_rows, mean AS attendance_mean, low AS low_share, notes, terms AS risk_terms
FROM att JOIN written USING (student_id, month) JOIN terms USING (student_id, month)
"""
