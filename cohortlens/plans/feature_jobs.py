"""Jobs that join the per-student blocks: attendance, notes and records.

Every block has one row per student, so the joins are key-to-key joins of
student-sized tables (AQE picks broadcast or sort-merge at run time); no raw
series or note row takes part in a join.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.functions.columns import norm_category, round9, unit_fraction
from cohortlens.operators import preprocess as P
from cohortlens.operators import records as R
from cohortlens.operators import series as S
from cohortlens.operators import text as X
from cohortlens.plans.notes_jobs import NOTES_SENTIMENT_SQL, notes_features
from cohortlens.plans.record_jobs import STUDENTS_SQL, output_dir
from cohortlens.sources.tables import read_table

MAX_SUBJECTS = 1000


def _students(spark: SparkSession, root: str) -> DataFrame:
    return R.all_students(read_table(spark, root, "labelled_students"),
                          read_table(spark, root, "unlabelled_students"))


def _rows(spark: SparkSession, root: str) -> DataFrame:
    return S.distinct_rows(read_table(spark, root, "attendance_log"))


def attach_features(spark: SparkSession, root: str) -> DataFrame:
    """Attendance mean and count, note count and risk hits joined onto every student."""
    st = _students(spark, root).select("student_id", "is_labelled")
    att = S.attendance_summary(_rows(spark, root)).select("student_id", "att_mean", "att_count")
    notes = read_table(spark, root, "counsellor_notes")
    ns = X.note_stats(notes).select("student_id", "note_count")
    terms = X.keyword_terms(read_table(spark, root, "keyword_lexicon"))
    hits = X.keyword_hits(X.documents(notes), terms).select("student_id", "risk_hits")
    return (st.join(att, "student_id", "left").join(ns, "student_id", "left").join(hits, "student_id", "left")
            .select("student_id", "is_labelled", "att_mean", "att_count", "note_count", "risk_hits"))


ATTACH_FEATURES_SQL = """
WITH st0 AS (
  SELECT DISTINCT student_id, true AS is_labelled FROM labelled_students
  UNION ALL
  SELECT DISTINCT student_id, false FROM unlabelled_students
  WHERE student_id NOT IN (SELECT student_id FROM labelled_students)
), s AS (
  SELECT DISTINCT log_id, student_id,
         CASE WHEN isnan(attendance_pct) OR attendance_pct < 0 OR attendance_pct > 1 THEN NULL ELSE attendance_pct END AS v
  FROM attendance_log WHERE student_id IS NOT NULL
), docs AS (
  SELECT student_id, string_agg(coalesce(note_text, ''), ' ' ORDER BY note_id) AS d, count(*) AS note_count
  FROM (SELECT DISTINCT * FROM counsellor_notes) GROUP BY student_id
), hits AS (
  SELECT student_id, count(*) FILTER (WHERE polarity = 'risk' AND contains(lower(d), term))::INTEGER AS risk_hits
  FROM docs, keyword_lexicon GROUP BY student_id
), att AS (SELECT student_id, avg(v) AS att_mean, count(v) AS att_count FROM s GROUP BY student_id)
SELECT st0.student_id, st0.is_labelled, att.att_mean, att.att_count, docs.note_count, hits.risk_hits
FROM st0 LEFT JOIN att USING (student_id) LEFT JOIN docs USING (student_id) LEFT JOIN hits USING (student_id)
"""


def cross_features(spark: SparkSession, root: str) -> DataFrame:
    """Grades times note sentiment, attendance times risk words and a combined decline flag."""
    st = _students(spark, root)
    g = st.select("student_id", R.row_mean(R.present(R.GRADE_COLUMNS)).alias("g"),
                  R.row_trend(R.present(R.GRADE_COLUMNS)).alias("grade_trend"))
    terms = X.keyword_terms(read_table(spark, root, "keyword_lexicon"))
    valence = X.valence_table(read_table(spark, root, "valence_lexicon"))
    notes = X.described_notes(read_table(spark, root, "counsellor_notes"), terms, valence).select("student_id", "compound", "risk_hits")
    j = g.join(notes, "student_id", "left").join(S.mean_and_decline(_rows(spark, root)), "student_id", "left")
    combined = F.when((F.col("is_declining") == 1) & (round9(F.col("grade_trend")) < 0), 1).otherwise(0)
    return j.select("student_id", (F.col("g") * F.col("compound")).alias("grade_x_sentiment"),
                    (F.col("att_mean") * F.col("risk_hits")).alias("att_x_risk"),
                    combined.alias("combined_decline"))


CROSS_FEATURES_SQL = NOTES_SENTIMENT_SQL.replace(
    "SELECT student_id, s / sqrt(s * s + 15) AS compound, pos, neg, neu, neg / (pos + 1e-6) AS neg_pos_ratio FROM f",
    "").rstrip() + """
, sent AS (SELECT student_id, s / sqrt(s * s + 15) AS compound FROM f),
hits AS (
  SELECT student_id, count(*) FILTER (WHERE polarity = 'risk' AND contains(lower(d), term))::INTEGER AS risk_hits
  FROM docs, keyword_lexicon GROUP BY student_id
), ser AS (
  SELECT DISTINCT log_id, student_id, semester,
         CASE WHEN isnan(attendance_pct) OR attendance_pct < 0 OR attendance_pct > 1 THEN NULL ELSE attendance_pct END AS v
  FROM attendance_log WHERE student_id IS NOT NULL
), att AS (SELECT student_id, avg(v) AS att_mean FROM ser GROUP BY 1),
sm AS (SELECT student_id, semester, avg(v) AS m FROM ser GROUP BY 1, 2),
dec AS (
  SELECT student_id, arg_min(m, semester) - arg_max(m, semester) AS d
  FROM sm GROUP BY 1
), """ + STUDENTS_SQL.replace("WITH st AS (", "st AS (", 1).strip() + """
SELECT rf.student_id, rf.gm * sent.compound AS grade_x_sentiment, att.att_mean * hits.risk_hits AS att_x_risk,
       CASE WHEN round(dec.d, 9) > 0 AND round(rf.trend, 9) < 0 THEN 1 ELSE 0 END AS combined_decline
FROM rf LEFT JOIN sent USING (student_id) LEFT JOIN hits USING (student_id) LEFT JOIN att USING (student_id)
LEFT JOIN dec USING (student_id)
"""


def fit_subjects(rows: DataFrame) -> list[str]:
    """Normalised subject names, fixed at fit time for the subject pivot (bounded list)."""
    subj = rows.select(norm_category(F.col("subject")).alias("s")).where(F.col("s").isNotNull()).distinct()
    vals = [r["s"] for r in subj.limit(MAX_SUBJECTS + 1).collect()]
    if len(vals) > MAX_SUBJECTS:
        raise ValueError(f"more than {MAX_SUBJECTS} subjects; pass the pivot values explicitly")
    return sorted(vals)


def feature_table(spark: SparkSession, root: str) -> DataFrame:
    """Record, category, attendance and notes features per student, keyed and labelled."""
    lab = R.distinct_labelled(read_table(spark, root, "labelled_students"))
    st = _students(spark, root)
    codes = R.apply_category_codes(st, R.category_dictionary(lab))
    rec = R.record_features(st).drop("is_labelled")
    rows = S.series_rows(read_table(spark, root, "attendance_log"))
    indexed = S.index_series(rows)
    att = S.attendance_features(rows, indexed, subjects=fit_subjects(rows))
    notes = notes_features(spark, root)
    base = codes.select("student_id", "is_labelled", "dropout_risk", *R.NUMERIC_COLUMNS,
                        *[f"{c}_code" for c in R.CATEGORY_COLUMNS])
    out = (base.join(rec, "student_id", "left")
           .join(att.withColumnsRenamed({"att_mean": "series_att_mean", "att_min": "series_att_min",
                                         "att_std": "series_att_std"}), "student_id", "left")
           .join(notes, "student_id", "left"))
    return out


def feature_matrix(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Model matrix per student: all blocks joined, gaps filled with training medians.

    The joined table is written once (it feeds several fits), medians are
    fitted on labelled rows only, and ``features`` holds the values in a
    fixed column order.
    """
    base = output_dir(spark, "feature_matrix", out)
    table_path = os.path.join(base, "features_raw")
    feature_table(spark, root).write.mode("overwrite").parquet(table_path)
    table = spark.read.parquet(table_path)
    cols = [c for c in table.columns if c not in ("student_id", "is_labelled", "dropout_risk")]
    fills = P.fit_medians(table.where("is_labelled"), cols)
    imputed = P.impute(table, fills)
    return imputed.select("student_id", "is_labelled", "dropout_risk", P.assemble_array(cols))


def validate_attendance(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Clean attendance rows; quarantine unusable rows; count redelivered rows dropped.

    Writes ``attendance`` (clean), ``quarantine`` (log_id, original value,
    reason) and ``redelivered`` (count of dropped copies) below the output
    folder and returns the clean table read back.
    """
    base = output_dir(spark, "validate_attendance", out)
    log = read_table(spark, root, "attendance_log")
    distinct = log.dropDuplicates(["log_id"])
    v = unit_fraction(F.col("attendance_pct"))
    clean = distinct.where(F.col("student_id").isNotNull()).select(
        "log_id", "student_id", "semester", "week", norm_category(F.col("subject")).alias("subject"),
        v.alias("attendance_pct"), "recorded_at")
    bad_value = F.col("attendance_pct").isNotNull() & v.isNull()
    quarantine = distinct.where(F.col("student_id").isNull() | bad_value).select(
        "log_id", F.col("attendance_pct").cast("string").alias("original_value"),
        F.when(F.col("student_id").isNull(), F.lit("null_student_id"))
        .when(F.isnan("attendance_pct"), F.lit("nan_attendance"))
        .otherwise(F.lit("attendance_out_of_range")).alias("reason"))
    clean.write.mode("overwrite").parquet(os.path.join(base, "attendance"))
    quarantine.write.mode("overwrite").parquet(os.path.join(base, "quarantine"))
    log.agg((F.count(F.lit(1)) - F.count_distinct("log_id")).alias("redelivered_rows_dropped")) \
        .write.mode("overwrite").parquet(os.path.join(base, "redelivered"))
    return spark.read.parquet(os.path.join(base, "attendance"))


VALIDATE_ATTENDANCE_SQL = """
SELECT DISTINCT log_id, student_id, semester, week,
       nullif(lower(regexp_replace(subject, '^\\s+|\\s+$', '', 'g')), '') AS subject,
       CASE WHEN isnan(attendance_pct) OR attendance_pct < 0 OR attendance_pct > 1 THEN NULL ELSE attendance_pct END
         AS attendance_pct,
       recorded_at
FROM attendance_log WHERE student_id IS NOT NULL
"""
