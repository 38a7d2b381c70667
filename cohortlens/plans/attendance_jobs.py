"""Attendance jobs: each takes ``(spark, root)`` where ``root`` holds the tables.

Beside each job stands SQL (DuckDB dialect, over views named like the
tables) that states the same result row by row; the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.functions.columns import norm_category, round9
from cohortlens.operators import series as S
from cohortlens.sources.tables import read_table


def _rows(spark: SparkSession, root: str) -> DataFrame:
    return S.distinct_rows(read_table(spark, root, "attendance_log"))


def _indexed(spark: SparkSession, root: str) -> DataFrame:
    return S.index_series(S.series_rows(read_table(spark, root, "attendance_log")))


# Shared prefix of the reference SQL: clean series rows and their positions.
SERIES_SQL = """
WITH s AS (
  SELECT DISTINCT log_id, student_id, semester, week, subject,
         CASE WHEN isnan(attendance_pct) OR attendance_pct < 0 OR attendance_pct > 1
              THEN NULL ELSE attendance_pct END AS v
  FROM attendance_log WHERE student_id IS NOT NULL
), p AS (
  SELECT *, row_number() OVER (PARTITION BY student_id ORDER BY semester, week, log_id) - 1 AS i,
         count(*) OVER (PARTITION BY student_id) AS n
  FROM s
)
"""


def attendance_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per-student mean, sample spread, extremes and count of weekly attendance."""
    return S.attendance_summary(_rows(spark, root))


ATTENDANCE_SUMMARY_SQL = SERIES_SQL + """
SELECT student_id, avg(v) AS att_mean, stddev_samp(v) AS att_std, min(v) AS att_min,
       max(v) AS att_max, count(v) AS att_count
FROM s GROUP BY student_id
"""


def attendance_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Exact per-student 10/25/50/75/90 % quantiles of weekly attendance."""
    return S.attendance_quantiles(_rows(spark, root))


ATTENDANCE_QUANTILES_SQL = SERIES_SQL + """
SELECT student_id,
       quantile_cont(v, 0.10) AS att_q10, quantile_cont(v, 0.25) AS att_q25,
       quantile_cont(v, 0.5) AS att_median, quantile_cont(v, 0.75) AS att_q75,
       quantile_cont(v, 0.90) AS att_q90
FROM s GROUP BY student_id
"""


def approx_attendance_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Per-student quantiles from bounded-memory sketches, for very long series."""
    return S.approx_attendance_quantiles(_rows(spark, root))


def attendance_moments(spark: SparkSession, root: str) -> DataFrame:
    """Per-student population skewness and excess kurtosis."""
    return S.attendance_moments(_rows(spark, root))


ATTENDANCE_MOMENTS_SQL = SERIES_SQL + """
, m AS (
  SELECT s.student_id, s.v, avg(s.v) OVER (PARTITION BY s.student_id) AS u,
         count(s.v) OVER (PARTITION BY s.student_id) AS k
  FROM s
), c AS (
  SELECT student_id, max(k) AS k, avg(power(v - u, 2)) AS m2, avg(power(v - u, 3)) AS m3,
         avg(power(v - u, 4)) AS m4
  FROM m WHERE v IS NOT NULL GROUP BY student_id
)
SELECT s2.student_id,
       CASE WHEN coalesce(c.k, 0) <= 2 THEN 0.0 WHEN c.m2 = 0 THEN NULL ELSE c.m3 / power(c.m2, 1.5) END AS att_skew,
       CASE WHEN coalesce(c.k, 0) <= 2 THEN 0.0 WHEN c.m2 = 0 THEN NULL ELSE c.m4 / (c.m2 * c.m2) - 3 END AS att_kurt
FROM (SELECT DISTINCT student_id FROM s) s2 LEFT JOIN c USING (student_id)
"""


def attendance_threshold_shares(spark: SparkSession, root: str) -> DataFrame:
    """Per-student shares of weeks under 75/60/50/40 % and at or above 100/90 %."""
    return S.attendance_threshold_shares(_rows(spark, root))


ATTENDANCE_THRESHOLD_SHARES_SQL = SERIES_SQL + """
SELECT student_id,
       count(*) FILTER (WHERE v < 0.75) / count(*) AS below_75,
       count(*) FILTER (WHERE v < 0.60) / count(*) AS below_60,
       count(*) FILTER (WHERE v < 0.50) / count(*) AS below_50,
       count(*) FILTER (WHERE v < 0.40) / count(*) AS below_40,
       count(*) FILTER (WHERE v >= 1.0) / count(*) AS at_least_100,
       count(*) FILTER (WHERE v >= 0.90) / count(*) AS at_least_90
FROM s GROUP BY student_id
"""


def semester_means(spark: SparkSession, root: str) -> DataFrame:
    """Mean weekly attendance per student and semester."""
    return S.semester_means(_rows(spark, root))


SEMESTER_MEANS_SQL = SERIES_SQL + """
SELECT student_id, semester, avg(v) AS sem_mean, count(*) AS rows
FROM s GROUP BY student_id, semester
"""


def semester_decline(spark: SparkSession, root: str) -> DataFrame:
    """First versus last semester attendance, decline flags and semester count."""
    return S.semester_decline(_rows(spark, root))


SEMESTER_DECLINE_SQL = SERIES_SQL + """
, sm AS (SELECT student_id, semester, avg(v) AS m FROM s GROUP BY student_id, semester),
agg AS (
  SELECT student_id, arg_min(m, semester) AS first_sem, arg_max(m, semester) AS last_sem,
         count(*) AS num_semesters
  FROM sm GROUP BY student_id
), d AS (
  SELECT *, first_sem - last_sem AS sem_decline FROM agg
)
SELECT student_id, first_sem, last_sem, sem_decline,
       CASE WHEN round(sem_decline, 9) > 0 THEN 1 ELSE 0 END AS is_declining,
       CASE WHEN round(sem_decline, 9) > 0.15 THEN 1 ELSE 0 END AS decline_severe,
       num_semesters
FROM d
"""


def subject_means(spark: SparkSession, root: str) -> DataFrame:
    """Mean weekly attendance per student and normalised subject."""
    return S.subject_means(_rows(spark, root))


SUBJECT_NORM_SQL = "nullif(lower(regexp_replace(subject, '^\\s+|\\s+$', '', 'g')), '')"

SUBJECT_MEANS_SQL = SERIES_SQL + f"""
SELECT student_id, {SUBJECT_NORM_SQL} AS subject, avg(v) AS subj_mean
FROM s WHERE {SUBJECT_NORM_SQL} IS NOT NULL GROUP BY 1, 2
"""


def subject_spread(spark: SparkSession, root: str) -> DataFrame:
    """Worst and best subject attendance per student and their gap."""
    return S.subject_spread(_rows(spark, root))


SUBJECT_SPREAD_SQL = SERIES_SQL + f"""
, sm AS (
  SELECT student_id, {SUBJECT_NORM_SQL} AS subj, avg(v) AS m
  FROM s WHERE {SUBJECT_NORM_SQL} IS NOT NULL GROUP BY 1, 2
), agg AS (SELECT student_id, min(m) AS worst_subject, max(m) AS best_subject FROM sm GROUP BY 1)
SELECT k.student_id, worst_subject, best_subject, best_subject - worst_subject AS subject_spread
FROM (SELECT DISTINCT student_id FROM s) k LEFT JOIN agg USING (student_id)
"""


def semester_volatility(spark: SparkSession, root: str) -> DataFrame:
    """Mean, maximum and spread of per-semester standard deviations."""
    return S.semester_volatility(_rows(spark, root))


SEMESTER_VOLATILITY_SQL = SERIES_SQL + """
, sd AS (SELECT student_id, semester, stddev_samp(v) AS sd FROM s GROUP BY 1, 2)
SELECT student_id, avg(sd) AS vol_mean, max(sd) AS vol_max, stddev_samp(sd) AS vol_std
FROM sd GROUP BY 1
"""


def series_positions(spark: SparkSession, root: str) -> DataFrame:
    """Position of every attendance row in its student's ordered series."""
    return S.series_positions(_indexed(spark, root))


SERIES_POSITIONS_SQL = SERIES_SQL + """
SELECT log_id, student_id, i AS position, n AS series_length FROM p
"""


def attendance_trend(spark: SparkSession, root: str) -> DataFrame:
    """Least-squares slope of attendance against series position."""
    return S.attendance_trend(_indexed(spark, root))


TREND_SQL = "CASE WHEN count(v) < 2 THEN 0.0 ELSE regr_slope(v, i) END"

ATTENDANCE_TREND_SQL = SERIES_SQL + f"""
SELECT student_id, {TREND_SQL} AS att_trend FROM p GROUP BY student_id
"""

RUNS_SQL = """
, runs AS (
  SELECT student_id, g, count(*) AS len FROM (
    SELECT student_id, v,
           i - coalesce(sum(CASE WHEN v < 0.75 THEN 1 ELSE 0 END)
                 OVER (PARTITION BY student_id ORDER BY i ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS g
    FROM p
  ) WHERE v < 0.75 GROUP BY student_id, g
), rk AS (
  SELECT student_id, max(len) AS att_max_streak, count(*) AS low_runs, arg_max(len, g) AS latest_run
  FROM runs GROUP BY student_id
), keys AS (SELECT DISTINCT student_id FROM s)
"""


def low_attendance_streak(spark: SparkSession, root: str) -> DataFrame:
    """Longest run of consecutive weeks under 75 % attendance."""
    return S.low_attendance_streak(_indexed(spark, root))


LOW_ATTENDANCE_STREAK_SQL = SERIES_SQL + RUNS_SQL + """
SELECT keys.student_id, coalesce(att_max_streak, 0) AS att_max_streak
FROM keys LEFT JOIN rk USING (student_id)
"""


def low_streak_runs(spark: SparkSession, root: str) -> DataFrame:
    """Number of low-attendance runs and the length of the latest one."""
    return S.low_streak_runs(_indexed(spark, root))


LOW_STREAK_RUNS_SQL = SERIES_SQL + RUNS_SQL + """
SELECT keys.student_id, coalesce(low_runs, 0) AS low_runs, coalesce(latest_run, 0) AS latest_run
FROM keys LEFT JOIN rk USING (student_id)
"""


def early_vs_recent(spark: SparkSession, root: str) -> DataFrame:
    """Mean attendance of the first four against the last four weeks."""
    return (S.position_features(_indexed(spark, root))
            .select("student_id", "early", "recent", "recent_minus_early"))


EARLY_VS_RECENT_SQL = SERIES_SQL + """
, e AS (
  SELECT student_id,
         CASE WHEN max(n) >= 4 THEN avg(v) FILTER (WHERE i < 4) ELSE avg(v) END AS early,
         CASE WHEN max(n) >= 4 THEN avg(v) FILTER (WHERE i >= n - 4) ELSE avg(v) END AS recent
  FROM p GROUP BY student_id
)
SELECT student_id, early, recent, recent - early AS recent_minus_early FROM e
"""


def rolling_drop(spark: SparkSession, root: str) -> DataFrame:
    """Smallest step between successive two-week rolling means."""
    return S.position_features(_indexed(spark, root)).select("student_id", "roll_drop")


ROLLING_DROP_SQL = SERIES_SQL + """
, r AS (
  SELECT student_id, i, n,
         (lag(v) OVER (PARTITION BY student_id ORDER BY i) + v) / 2 AS r
  FROM p
), d AS (
  SELECT student_id, n, r - lag(r) OVER (PARTITION BY student_id ORDER BY i) AS diff
  FROM r WHERE r IS NOT NULL
), k AS (SELECT student_id, max(n) AS n FROM p GROUP BY 1),
m AS (SELECT student_id, min(diff) AS md FROM d GROUP BY 1)
SELECT k.student_id, CASE WHEN k.n < 4 THEN 0.0 ELSE coalesce(m.md, 0.0) END AS roll_drop
FROM k LEFT JOIN m USING (student_id)
"""


def mid_series_dip(spark: SparkSession, root: str) -> DataFrame:
    """Overall attendance minus attendance in the middle half of the series."""
    return S.position_features(_indexed(spark, root)).select("student_id", "mid_dip")


MID_SERIES_DIP_SQL = SERIES_SQL + """
SELECT student_id,
       CASE WHEN max(n) < 6 THEN 0.0
            ELSE avg(v) - avg(v) FILTER (WHERE i >= floor(n / 4) AND i < floor(3 * n / 4)) END AS mid_dip
FROM p GROUP BY student_id
"""


def disengaging_students(spark: SparkSession, root: str) -> DataFrame:
    """Students with a falling attendance trend and a low streak of 3+ weeks.

    The indexed series feeds one fused per-student aggregate and the run
    table; the student records only contribute the programme, joined last on
    the small per-student result.
    """
    indexed = _indexed(spark, root)
    base = indexed.groupBy("student_id").agg(
        F.avg("v").alias("att_mean"),
        (F.count_if(F.col("v") < 0.75) / F.count(F.lit(1))).alias("below_75"),
        S.position_aggs()[0])
    base = S.with_runs(base, indexed)
    flagged = base.where((round9(F.col("att_trend")) < 0) & (F.col("att_max_streak") >= 3))
    students = student_programmes(spark, root)
    return (flagged.join(students, "student_id", "left")
            .select("student_id", "program", "is_labelled", "att_mean", "below_75",
                    "att_trend", "att_max_streak"))


def student_programmes(spark: SparkSession, root: str) -> DataFrame:
    lab = read_table(spark, root, "labelled_students").select(
        "student_id", "program", F.lit(True).alias("is_labelled"))
    unl = read_table(spark, root, "unlabelled_students").select(
        "student_id", "program", F.lit(False).alias("is_labelled"))
    both = lab.unionByName(unl)
    # Copies are identical; a student in both tables is taken as labelled.
    return (both.groupBy("student_id")
            .agg(F.max_by(norm_category(F.col("program")), F.col("is_labelled").cast("int")).alias("program"),
                 F.max("is_labelled").alias("is_labelled")))


DISENGAGING_STUDENTS_SQL = SERIES_SQL + RUNS_SQL + """
, base AS (
  SELECT student_id, avg(v) AS att_mean,
         count(*) FILTER (WHERE v < 0.75) / count(*) AS below_75,
         CASE WHEN count(v) < 2 THEN 0.0 ELSE regr_slope(v, i) END AS att_trend
  FROM p GROUP BY student_id
), st AS (
  SELECT student_id, arg_max(nullif(lower(regexp_replace(program, '^\\s+|\\s+$', '', 'g')), ''), lab) AS program,
         max(lab) = 1 AS is_labelled
  FROM (SELECT student_id, program, 1 AS lab FROM labelled_students
        UNION ALL SELECT student_id, program, 0 AS lab FROM unlabelled_students)
  GROUP BY student_id
)
SELECT base.student_id, st.program, st.is_labelled, att_mean, below_75, att_trend,
       coalesce(rk.att_max_streak, 0) AS att_max_streak
FROM base LEFT JOIN rk USING (student_id) LEFT JOIN st USING (student_id)
WHERE round(att_trend, 9) < 0 AND coalesce(rk.att_max_streak, 0) >= 3
"""


def attendance_features(spark: SparkSession, root: str) -> DataFrame:
    """The whole attendance block, one wide row per student."""
    rows = S.series_rows(read_table(spark, root, "attendance_log"))
    indexed = S.index_series(rows)
    return S.attendance_features(rows, indexed)
