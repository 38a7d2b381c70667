"""Student-record jobs over a table folder: validation, row statistics, fitted preprocessing."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortlens.functions.columns import in_range, norm_category
from cohortlens.operators import preprocess as P
from cohortlens.operators import records as R
from cohortlens.session import checkpoint_dir
from cohortlens.sources.tables import read_table, table_shapes


def _students(spark: SparkSession, root: str) -> DataFrame:
    return R.all_students(read_table(spark, root, "labelled_students"),
                          read_table(spark, root, "unlabelled_students"))


def _labelled(spark: SparkSession, root: str) -> DataFrame:
    return R.distinct_labelled(read_table(spark, root, "labelled_students"))


def output_dir(spark: SparkSession, name: str, out: str | None = None) -> str:
    """Where a job writes its tables: ``out`` if given, else a new folder below the checkpoint folder."""
    return out if out else os.path.join(checkpoint_dir(spark), "cohortlens", f"{name}-{uuid.uuid4().hex}")


# Distinct students of both tables; a student in both is taken from the labelled table.
STUDENTS_SQL = """
WITH st AS (
  SELECT *, true AS is_labelled FROM (SELECT DISTINCT * FROM labelled_students)
  UNION ALL BY NAME
  SELECT *, false AS is_labelled, NULL::INTEGER AS dropout_risk FROM (SELECT DISTINCT * FROM unlabelled_students)
  WHERE student_id NOT IN (SELECT student_id FROM labelled_students)
), g AS (
  SELECT student_id, is_labelled, x, k FROM (
    SELECT student_id, is_labelled,
           unnest([entrance_score, sem1_score, sem2_score, sem3_score, cgpa, assignment_mark]) AS x,
           unnest(range(6)) AS k
    FROM st)
  WHERE x IS NOT NULL
), a AS (
  SELECT student_id, x FROM (
    SELECT student_id, unnest([attendance_sem1, attendance_sem2]) AS x FROM st)
  WHERE x IS NOT NULL
), gs AS (
  SELECT student_id, avg(x) AS gm, coalesce(stddev_samp(x), 0.0) AS gsd, min(x) AS gmin, max(x) AS gmax,
         median(x) AS gmed, count(*) AS m,
         count(*) FILTER (WHERE x < 40) AS fail, count(*) FILTER (WHERE x >= 40 AND x < 50) AS warn
  FROM g GROUP BY 1
), gt AS (
  SELECT student_id, CASE WHEN count(*) < 2 THEN 0.0 ELSE regr_slope(x, kk) END AS trend FROM (
    SELECT student_id, x, row_number() OVER (PARTITION BY student_id ORDER BY k) - 1 AS kk FROM g)
  GROUP BY 1
), ats AS (
  SELECT student_id, avg(x) AS am, min(x) AS amin, coalesce(stddev_samp(x), 0.0) AS asd FROM a GROUP BY 1
), rf AS (
  SELECT st.student_id, st.is_labelled, gs.gm, coalesce(gs.gsd, 0.0) AS gsd, gs.gmin, gs.gmax, gs.gmed,
         coalesce(gt.trend, 0.0) AS trend, coalesce(gs.fail, 0) AS fail, coalesce(gs.warn, 0) AS warn,
         ats.am, ats.amin, coalesce(ats.asd, 0.0) AS asd
  FROM st LEFT JOIN gs USING (student_id) LEFT JOIN gt USING (student_id) LEFT JOIN ats USING (student_id)
)
"""


def input_shapes(spark: SparkSession, root: str) -> DataFrame:
    """Row and column count of each input table as stored."""
    return table_shapes(spark, root)


INPUT_SHAPES_SQL = """
SELECT 'labelled_students' AS table_name, count(*) AS rows, 18 AS columns FROM labelled_students
UNION ALL SELECT 'unlabelled_students', count(*), 17 FROM unlabelled_students
UNION ALL SELECT 'attendance_log', count(*), 7 FROM attendance_log
UNION ALL SELECT 'counsellor_notes', count(*), 4 FROM counsellor_notes
"""


def grade_row_stats(spark: SparkSession, root: str) -> DataFrame:
    """Mean, spread, extremes, median and variation of each student's grades."""
    return _students(spark, root).select("student_id", "is_labelled", *R.grade_stats())


GRADE_ROW_STATS_SQL = STUDENTS_SQL + """
SELECT student_id, is_labelled, gm AS grade_mean, gsd AS grade_std, gmin AS grade_min, gmax AS grade_max,
       gmax - gmin AS grade_range, gmed AS grade_median, gsd / (gm + 1e-6) AS grade_cv
FROM rf
"""


def grade_trend(spark: SparkSession, root: str) -> DataFrame:
    """Slope across each student's grade columns and whether grades improve."""
    return _students(spark, root).select("student_id", "is_labelled", *R.grade_trend())


GRADE_TREND_SQL = STUDENTS_SQL + """
SELECT student_id, is_labelled, trend AS grade_trend,
       CASE WHEN round(trend, 9) > 0 THEN 1 ELSE 0 END AS grade_improving
FROM rf
"""


def failing_grade_count(spark: SparkSession, root: str) -> DataFrame:
    """Number of grade columns under the failing mark of 40."""
    g = R.present(R.GRADE_COLUMNS)
    return _students(spark, root).select("student_id", "is_labelled",
                                         R.row_count(g, hi=40).alias("grade_failing_count"))


FAILING_GRADE_COUNT_SQL = STUDENTS_SQL + """
SELECT student_id, is_labelled, fail::INTEGER AS grade_failing_count FROM rf
"""


def warning_band_count(spark: SparkSession, root: str) -> DataFrame:
    """Number of grade columns in the 40-to-50 warning band."""
    g = R.present(R.GRADE_COLUMNS)
    return _students(spark, root).select("student_id", "is_labelled",
                                         R.row_count(g, lo=40, hi=50).alias("grade_warning_count"))


WARNING_BAND_COUNT_SQL = STUDENTS_SQL + """
SELECT student_id, is_labelled, warn::INTEGER AS grade_warning_count FROM rf
"""


def attendance_row_stats(spark: SparkSession, root: str) -> DataFrame:
    """Mean, minimum and spread of the record's semester attendance columns."""
    return _students(spark, root).select("student_id", "is_labelled", *R.attendance_stats())


ATTENDANCE_ROW_STATS_SQL = STUDENTS_SQL + """
SELECT student_id, is_labelled, am AS tab_att_mean, amin AS tab_att_min, asd AS tab_att_std FROM rf
"""


def grade_attendance_interactions(spark: SparkSession, root: str) -> DataFrame:
    """Grade-attendance product, ratio and combined risk score."""
    return _students(spark, root).select("student_id", "is_labelled", *R.interactions())


GRADE_ATTENDANCE_INTERACTIONS_SQL = STUDENTS_SQL + """
SELECT student_id, is_labelled, gm * am AS grade_x_att, gm / (am + 1e-6) AS grade_div_att,
       (1 - am) + (1 - gm / 100) AS risk_score
FROM rf
"""


def record_features(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The tabular feature block, written as a table and read back."""
    feats = R.record_features(_students(spark, root))
    path = os.path.join(output_dir(spark, "record_features", out), "record_features")
    feats.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


RECORD_FEATURES_SQL = STUDENTS_SQL + """
SELECT student_id, is_labelled, gm AS grade_mean, gsd AS grade_std, gmin AS grade_min, gmax AS grade_max,
       gmax - gmin AS grade_range, gmed AS grade_median, trend AS grade_trend,
       CASE WHEN round(trend, 9) > 0 THEN 1 ELSE 0 END AS grade_improving,
       fail::INTEGER AS grade_failing_count, gsd / (gm + 1e-6) AS grade_cv,
       am AS att_mean, amin AS att_min, asd AS att_std,
       gm * am AS grade_x_att, gm / (am + 1e-6) AS grade_div_att, (1 - am) + (1 - gm / 100) AS risk_score
FROM rf
"""


def category_codes(spark: SparkSession, root: str) -> DataFrame:
    """Integer codes per category column, fitted on labelled students."""
    dictionary = R.category_dictionary(_labelled(spark, root))
    coded = R.apply_category_codes(_students(spark, root), dictionary)
    return coded.select("student_id", "is_labelled", *[f"{c}_code" for c in R.CATEGORY_COLUMNS])


def _code_sql(c: str) -> str:
    return f"""coalesce((SELECT d.code FROM (
      SELECT v, (dense_rank() OVER (ORDER BY v COLLATE "C")) - 1 AS code
      FROM (SELECT DISTINCT coalesce({c}, 'Unknown') AS v FROM labelled_students)) d
      WHERE d.v = coalesce(st.{c}, 'Unknown')),
      (SELECT count(DISTINCT coalesce({c}, 'Unknown')) FROM labelled_students))::INTEGER AS {c}_code"""


CATEGORY_CODES_SQL = STUDENTS_SQL + "SELECT student_id, is_labelled, " + ", ".join(
    _code_sql(c) for c in R.CATEGORY_COLUMNS) + " FROM st"


def select_by_role(spark: SparkSession, root: str) -> DataFrame:
    """Role of each record column from its type and name (schema only)."""
    schema = read_table(spark, root, "labelled_students").schema
    rows = R.column_roles(schema)
    out_schema = T.StructType([T.StructField("column_name", T.StringType()),
                               T.StructField("position", T.IntegerType()),
                               T.StructField("role", T.StringType())])
    return spark.createDataFrame(rows, out_schema)


def align_columns(spark: SparkSession, root: str) -> DataFrame:
    """Unlabelled students with exactly the training feature columns, in order."""
    lab = read_table(spark, root, "labelled_students")
    cols = [c for c in lab.columns if c != R.LABEL]
    unl = read_table(spark, root, "unlabelled_students").dropDuplicates(["student_id"])
    return R.align_columns(unl, cols)


ALIGN_COLUMNS_SQL = """
SELECT DISTINCT student_id, program, campus, scholarship, residence, parent_education, age, entrance_score,
       sem1_score, sem2_score, sem3_score, cgpa, assignment_mark, attendance_sem1, attendance_sem2,
       backlogs, distance_km
FROM unlabelled_students
"""


def _imputed(spark: SparkSession, root: str, approx: bool) -> DataFrame:
    fills = P.fit_medians(_labelled(spark, root), R.NUMERIC_COLUMNS, approx=approx)
    st = _students(spark, root)
    return P.impute(st.select("student_id", "is_labelled", *R.NUMERIC_COLUMNS), fills)


def median_impute(spark: SparkSession, root: str) -> DataFrame:
    """Fill numeric gaps with exact medians of labelled students."""
    return _imputed(spark, root, approx=False)


MEDIAN_IMPUTE_SQL = STUDENTS_SQL + ", med AS (SELECT " + ", ".join(
    f"median({c}) AS {c}" for c in R.NUMERIC_COLUMNS) + """ FROM (SELECT DISTINCT * FROM labelled_students))
SELECT st.student_id, st.is_labelled, """ + ", ".join(
    f"coalesce(st.{c}::DOUBLE, med.{c}::DOUBLE, 0.0) AS {c}" for c in R.NUMERIC_COLUMNS) + " FROM st, med"


def approx_median_impute(spark: SparkSession, root: str) -> DataFrame:
    """Median imputation with sketch-based medians for very large training tables."""
    return _imputed(spark, root, approx=True)


def _scaled(spark: SparkSession, root: str, approx: bool) -> DataFrame:
    stats = P.fit_robust(_labelled(spark, root), R.NUMERIC_COLUMNS, approx=approx)
    st = _students(spark, root)
    return P.robust_scale(st.select("student_id", "is_labelled", *R.NUMERIC_COLUMNS), stats)


def robust_scale(spark: SparkSession, root: str) -> DataFrame:
    """Centre on the training median and divide by the training IQR."""
    return _scaled(spark, root, approx=False)


ROBUST_SCALE_SQL = STUDENTS_SQL + ", q AS (SELECT " + ", ".join(
    f"quantile_cont({c}, 0.5) AS {c}_c, "
    f"CASE WHEN quantile_cont({c}, 0.75) - quantile_cont({c}, 0.25) = 0 THEN 1.0 "
    f"ELSE quantile_cont({c}, 0.75) - quantile_cont({c}, 0.25) END AS {c}_s"
    for c in R.NUMERIC_COLUMNS) + """ FROM (SELECT DISTINCT * FROM labelled_students))
SELECT st.student_id, st.is_labelled, """ + ", ".join(
    f"CASE WHEN q.{c}_c IS NULL THEN st.{c}::DOUBLE ELSE (st.{c} - q.{c}_c) / q.{c}_s END AS {c}"
    for c in R.NUMERIC_COLUMNS) + " FROM st, q"


def approx_robust_scale(spark: SparkSession, root: str) -> DataFrame:
    """Robust scaling with sketch-based quartiles for very large training tables."""
    return _scaled(spark, root, approx=True)


def assemble_features(spark: SparkSession, root: str) -> DataFrame:
    """Imputed numeric record columns as one array per student, with the label."""
    fills = P.fit_medians(_labelled(spark, root), R.NUMERIC_COLUMNS)
    st = _students(spark, root)
    imp = P.impute(st.select("student_id", "is_labelled", "dropout_risk", *R.NUMERIC_COLUMNS), fills)
    return imp.select("student_id", "is_labelled", "dropout_risk", P.assemble_array(R.NUMERIC_COLUMNS))


def class_weights(spark: SparkSession, root: str) -> DataFrame:
    """Class counts and balanced weights N / (K * n_c)."""
    counts = _labelled(spark, root).groupBy("dropout_risk").agg(F.count(F.lit(1)).alias("students"))
    return class_weight_table(counts)


def class_weight_table(counts: DataFrame, label: str = "dropout_risk") -> DataFrame:
    """From ``(label, students)`` rows (one per class, a handful) to balanced weights."""
    whole = Window.partitionBy()
    return counts.select(label, "students",
                         (F.sum("students").over(whole) /
                          (F.count(F.lit(1)).over(whole) * F.col("students"))).alias("weight"))


CLASS_WEIGHTS_SQL = """
WITH l AS (SELECT DISTINCT student_id, dropout_risk FROM labelled_students),
c AS (SELECT dropout_risk, count(*) AS students FROM l GROUP BY 1)
SELECT dropout_risk, students, (SELECT count(*) FROM l) / ((SELECT count(*) FROM c) * students) AS weight FROM c
"""


def stratified_folds(spark: SparkSession, root: str, k: int = 10, seed: int = 42) -> DataFrame:
    """Ten shuffled folds of labelled students that keep class proportions."""
    lab = _labelled(spark, root).select("student_id", "dropout_risk")
    return assign_folds(lab, k=k, seed=seed)


def class_ranks(df: DataFrame, seed: int = 42, key: str = "student_id", label: str = "dropout_risk",
                buckets: int = 1024) -> DataFrame:
    """Add ``rank``, each row's place within its class, from 0, in an order drawn by ``seed``.

    Ranks follow a seeded hash of the key, so they depend only on seed, key
    and label. To avoid one task per class, rows are ranked inside
    ``(label, hash bucket)`` groups and shifted by the sizes of the earlier
    buckets of the class, taken from a small count table.
    """
    h = F.xxhash64(F.lit(seed), F.col(key))
    rows = df.withColumn("_h", h).withColumn("_b", F.pmod(F.col("_h"), F.lit(buckets)))
    local = rows.withColumn("_lr", F.row_number().over(
        Window.partitionBy(label, "_b").orderBy("_h", key)) - 1)
    sizes = rows.groupBy(label, "_b").agg(F.count(F.lit(1)).alias("_n"))
    sizes = sizes.withColumn("_off", F.coalesce(F.sum("_n").over(
        Window.partitionBy(label).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    ranked = local.join(sizes.select(label, "_b", "_off"), [label, "_b"], "inner")
    return ranked.select(*df.columns, (F.col("_off") + F.col("_lr")).alias("rank"))


def assign_folds(df: DataFrame, k: int = 10, seed: int = 42, key: str = "student_id",
                 label: str = "dropout_risk", buckets: int = 1024) -> DataFrame:
    """Stratified fold per row: the row's rank within its class, modulo ``k``."""
    return class_ranks(df, seed, key, label, buckets).select(*df.columns, F.pmod("rank", F.lit(k)).cast("int").alias("fold"))


#: Valid range of each numeric record column; None is no upper limit.
BOUNDS = {"entrance_score": (0, 100), "sem1_score": (0, 100), "sem2_score": (0, 100),
          "sem3_score": (0, 100), "assignment_mark": (0, 100), "cgpa": (0, 10),
          "attendance_sem1": (0, 1), "attendance_sem2": (0, 1),
          "age": (0, None), "backlogs": (0, None), "distance_km": (0, None)}


def clean_students(students: DataFrame) -> DataFrame:
    """Categories trimmed and in lower case; numbers that are NaN or out of range become NULL."""
    def clean(c: str) -> F.Column:
        if c in R.CATEGORY_COLUMNS:
            return norm_category(F.col(c))
        if c not in BOUNDS:
            return F.col(c)
        lo, hi = BOUNDS[c]
        if isinstance(students.schema[c].dataType, (T.DoubleType, T.FloatType)):
            return in_range(F.col(c), lo, float("inf") if hi is None else hi)
        return F.when(F.col(c) >= lo, F.col(c))
    return students.select(*[clean(c).alias(c) for c in students.columns])


def validate_students(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Merge both student tables into one clean table and quarantine invalid values.

    Writes ``students`` (clean), ``quarantine`` (table, student_id, column,
    original value, reason) and ``overlap`` (ids found in both tables) below
    the output folder, and returns the clean table read back.
    """
    base = out_dir = output_dir(spark, "validate_students", out)
    lab = read_table(spark, root, "labelled_students")
    unl = read_table(spark, root, "unlabelled_students")
    tagged = (lab.withColumn("_table", F.lit("labelled_students"))
              .unionByName(unl.withColumn("_table", F.lit("unlabelled_students")), allowMissingColumns=True))
    problems = []
    for c, (lo, hi) in BOUNDS.items():
        x = F.col(c)
        bad = (x < lo) if hi is None else (x < lo) | (x > hi)
        if isinstance(tagged.schema[c].dataType, (T.DoubleType, T.FloatType)):
            bad = bad | F.isnan(x)
        reason = F.when(F.isnan(x.cast("double")), F.lit("nan")).otherwise(F.lit("out_of_range"))
        problems.append(F.when(bad, F.struct(F.lit(c).alias("column"), x.cast("string").alias("original_value"),
                                             reason.alias("reason"))))
    flagged = tagged.withColumn("_problems", F.filter(F.array(*problems), lambda p: p.isNotNull()))
    quarantine = (flagged.select("_table", "student_id", F.explode("_problems").alias("p"))
                  .select(F.col("_table").alias("table"), "student_id", "p.column", "p.original_value", "p.reason")
                  .distinct())
    cleaned = clean_students(tagged)
    both = R.all_students(cleaned.where(F.col("_table") == "labelled_students").drop("_table"),
                          cleaned.where(F.col("_table") == "unlabelled_students").drop("_table", "dropout_risk"))
    ordered = both.select("student_id", "is_labelled", *[c for c in lab.columns if c not in ("student_id",)])
    overlap = (lab.select("student_id").distinct()
               .join(unl.select("student_id").distinct(), "student_id", "inner"))
    ordered.write.mode("overwrite").parquet(os.path.join(base, "students"))
    quarantine.write.mode("overwrite").parquet(os.path.join(base, "quarantine"))
    overlap.write.mode("overwrite").parquet(os.path.join(base, "overlap"))
    return spark.read.parquet(os.path.join(out_dir, "students"))


_CLEAN_CAT = "nullif(lower(regexp_replace({c}, '^\\s+|\\s+$', '', 'g')), '') AS {c}"


def _clean_num(c: str, lo, hi) -> str:
    if hi is None:
        return f"CASE WHEN {c} < {lo} OR isnan({c}::DOUBLE) THEN NULL ELSE {c} END AS {c}"
    return f"CASE WHEN {c} < {lo} OR {c} > {hi} OR isnan({c}::DOUBLE) THEN NULL ELSE {c} END AS {c}"


_BOUNDS = [("age", 0, None), ("entrance_score", 0, 100), ("sem1_score", 0, 100), ("sem2_score", 0, 100),
           ("sem3_score", 0, 100), ("cgpa", 0, 10), ("assignment_mark", 0, 100),
           ("attendance_sem1", 0, 1), ("attendance_sem2", 0, 1), ("backlogs", 0, None),
           ("distance_km", 0, None)]

VALIDATE_STUDENTS_SQL = STUDENTS_SQL + "SELECT student_id, is_labelled, " + ", ".join(
    _CLEAN_CAT.format(c=c) for c in R.CATEGORY_COLUMNS) + ", " + ", ".join(
    _clean_num(c, lo, hi) for c, lo, hi in _BOUNDS) + ", dropout_risk FROM st"
