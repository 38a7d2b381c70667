"""How far the students to be scored differ from the students of the training data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.functions.columns import norm_category
from cohortlens.operators import records as R
from cohortlens.operators.distributions import largest_gaps
from cohortlens.plans.feature_jobs import attach_features
from cohortlens.sources.tables import read_table

KEY = "student_id"
BLOCKS = ("att_mean", "att_count", "note_count", "risk_hits")


def _category_gaps(first: DataFrame, second: DataFrame) -> DataFrame:
    """Half the sum of the differences of all values' shares, per category column with values in both tables."""
    pairs = F.explode(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).alias("value")) for c in R.CATEGORY_COLUMNS]))
    both = first.select(pairs.alias("p"), F.lit(1).alias("a")).unionByName(second.select(pairs.alias("p"), F.lit(0).alias("a")))
    n = both.where("p.value is not null").groupBy("p.column", "p.value").agg(
        F.sum("a").alias("a"), F.sum(1 - F.col("a")).alias("b"))
    sizes = n.groupBy("column").agg(F.sum("a").alias("all_a"), F.sum("b").alias("all_b")).where("all_a > 0 and all_b > 0")
    gap = F.abs(F.col("a") / F.col("all_a") - F.col("b") / F.col("all_b"))
    return n.join(F.broadcast(sizes), "column").groupBy("column").agg((F.sum(gap) / 2).alias("distance"))


def compare_students(first: DataFrame, second: DataFrame) -> DataFrame:
    """``column_name, missing_labelled, missing_unlabelled, distance`` of two tables of one row per student."""
    numbers = [*R.NUMERIC_COLUMNS, *BLOCKS]
    columns = [*R.CATEGORY_COLUMNS, *numbers]

    def missing(df: DataFrame, name: str) -> DataFrame:
        gone = [F.avg((F.col(c).isNull() | F.isnan(F.col(c).cast("double")) if c in numbers else F.col(c).isNull()).cast("int"))
                for c in columns]
        return df.agg(F.array(*[F.struct(F.lit(c).alias("column"), g.alias(name)) for c, g in zip(columns, gone)]).alias("m")).select(
            F.explode("m").alias("m")).select("m.*")

    distance = largest_gaps(first, second, numbers).unionByName(_category_gaps(first, second))
    return (missing(first, "missing_labelled").join(missing(second, "missing_unlabelled"), "column").join(distance, "column", "left")
            .select(F.col("column").alias("column_name"), "missing_labelled", "missing_unlabelled", "distance"))


def compared_columns(spark: SparkSession, root: str, table: str) -> DataFrame:
    """Each student of ``table`` once, with its record columns and the main figures of attendance and notes."""
    blocks = attach_features(spark, root).select(KEY, *[F.round(c, 9).alias(c) if c == "att_mean" else F.col(c) for c in BLOCKS])
    rows = read_table(spark, root, table).dropDuplicates([KEY])
    label = [R.LABEL] if R.LABEL in rows.columns else []
    return rows.select(KEY, *label, *[norm_category(F.col(c)).alias(c) for c in R.CATEGORY_COLUMNS], *R.NUMERIC_COLUMNS).join(blocks, KEY, "left")


def training_drift(spark: SparkSession, root: str) -> DataFrame:
    """Missing shares and the distance of the distributions, per record, attendance and notes column."""
    return compare_students(*[compared_columns(spark, root, t) for t in ("labelled_students", "unlabelled_students")])


def _sql() -> str:
    number, text = [*R.NUMERIC_COLUMNS, *BLOCKS], R.CATEGORY_COLUMNS
    values = " UNION ALL ".join(
        [f"SELECT t, '{c}' AS c, CASE WHEN isnan({c}::DOUBLE) THEN NULL ELSE {c}::DOUBLE END AS x, NULL AS s FROM st" for c in number]
        + [f"SELECT t, '{c}', NULL, nullif(lower(regexp_replace({c}, '^\\s+|\\s+$', '', 'g')), '') FROM st" for c in text])
    return f"""
WITH att AS (
  SELECT student_id, round(avg(v), 9) AS att_mean, count(v) AS att_count FROM (
    SELECT DISTINCT log_id, student_id, CASE WHEN isnan(attendance_pct) OR attendance_pct < 0 OR attendance_pct > 1
      THEN NULL ELSE attendance_pct END AS v FROM attendance_log WHERE student_id IS NOT NULL) GROUP BY 1
), docs AS (
  SELECT student_id, string_agg(coalesce(note_text, ''), ' ' ORDER BY note_id) AS d, count(*) AS note_count
  FROM (SELECT DISTINCT * FROM counsellor_notes) GROUP BY 1
), hits AS (
  SELECT student_id, count(*) FILTER (WHERE polarity = 'risk' AND contains(lower(d), term)) AS risk_hits
  FROM docs, keyword_lexicon GROUP BY 1
), st AS (
  SELECT * FROM (SELECT DISTINCT 'a' AS t, * EXCLUDE (dropout_risk) FROM labelled_students
                 UNION ALL SELECT DISTINCT 'b', * FROM unlabelled_students)
  LEFT JOIN att USING (student_id) LEFT JOIN docs USING (student_id) LEFT JOIN hits USING (student_id)
), v AS ({values}), size AS (
  SELECT c, count(*) FILTER (t = 'a') AS na, count(*) FILTER (t = 'b') AS nb,
         count(coalesce(x::VARCHAR, s)) FILTER (t = 'a') AS a, count(coalesce(x::VARCHAR, s)) FILTER (t = 'b') AS b FROM v GROUP BY c
), upto AS (
  SELECT c, x, sum(count(*) FILTER (t = 'a')) OVER w AS ua, sum(count(*) FILTER (t = 'b')) OVER w AS ub
  FROM v WHERE x IS NOT NULL GROUP BY c, x WINDOW w AS (PARTITION BY c ORDER BY x)
), held AS (
  SELECT c, s, count(*) FILTER (t = 'a') AS ua, count(*) FILTER (t = 'b') AS ub FROM v WHERE s IS NOT NULL GROUP BY c, s
), gap AS (
  SELECT c, max(abs(ua / a - ub / b)) AS d FROM upto JOIN size USING (c) WHERE a > 0 AND b > 0 GROUP BY c
  UNION ALL SELECT c, sum(abs(ua / a - ub / b)) / 2 FROM held JOIN size USING (c) WHERE a > 0 AND b > 0 GROUP BY c
)
SELECT c AS column_name, 1 - a / na AS missing_labelled, 1 - b / nb AS missing_unlabelled, d AS distance
FROM size LEFT JOIN gap USING (c)
"""


TRAINING_DRIFT_SQL = _sql()
