"""How early the risk can be seen: prediction quality with what was known by the end of each semester."""

from __future__ import annotations

import os

from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortlens.operators import decisions as D
from cohortlens.operators import series as S
from cohortlens.plans.learners import CLASSES, KEY, LABEL, Preset, fit_folds
from cohortlens.plans.record_jobs import assign_folds, output_dir
from cohortlens.plans.student_features import category_code, learn_categories
from cohortlens.sources.tables import read_table

FOLDS, LEAST = 10, 10
MODEL = Preset("forest", 16, max_depth=6, min_leaf=5, feature_sample="sqrt")
#: Record columns by the semester at whose end they are known.
KNOWN_AFTER = {"entrance_score": 0, "sem1_score": 1, "sem2_score": 2, "sem3_score": 3, "attendance_sem1": 1, "attendance_sem2": 2}


def attendance_by_semester(log: DataFrame) -> DataFrame:
    """``student_id, semester, known``: attendance up to each semester with a row, from one pass over the log.

    Rows are summed per semester first, so the running totals see a few rows per student.
    """
    v = F.col("v")
    sums = S.distinct_rows(log).groupBy(KEY, "semester").agg(
        F.count("v").alias("n"), F.sum("v").alias("total"), F.sum(v * v).alias("squares"), F.count_if(v < 0.75).alias("low"),
        F.min("v").alias("least"), F.avg("v").alias("latest"))
    order = Window.partitionBy(KEY).orderBy("semester")
    upto = {c: F.sum(c).over(order) for c in ("n", "total", "squares", "low")}
    mean = F.try_divide(upto["total"], upto["n"])
    known = [upto["n"], mean, F.sqrt(F.greatest(F.try_divide(upto["squares"], upto["n"]) - mean * mean, F.lit(0.0))),
             F.try_divide(upto["low"], upto["n"]), F.min("least").over(order), F.col("latest"), F.col("latest") - F.first("latest", True).over(order)]
    return sums.select(KEY, "semester", F.array(*[F.round(F.coalesce(k.cast("double"), F.lit(-1.0)), 9) for k in known]).alias("known"))


def backtest(spark: SparkSession, students: DataFrame, log: DataFrame, out: str) -> DataFrame:
    """``semester, students, macro_f1, high_recall`` for each semester in which a labelled student has attendance.

    Each semester has a model of its own, so that nothing later enters it. Scores
    are null while a class has fewer than ten students.
    """
    students = students.dropDuplicates([KEY])
    codes = learn_categories(students)
    by_semester = attendance_by_semester(log).join(students.select(
        KEY, LABEL, *[category_code(c, codes[c]) for c in codes], *[F.coalesce(F.nanvl(c, F.lit(None)), F.lit(-1.0)).alias(c) for c in KNOWN_AFTER]), KEY)
    path = os.path.join(out, "known")
    by_semester.write.mode("overwrite").partitionBy("semester").parquet(path)
    rows, parts = spark.read.parquet(path), []
    sizes: dict[int, dict[int, int]] = {}
    for r in rows.groupBy("semester", LABEL).count().collect():
        sizes.setdefault(r.semester, {})[r[LABEL]] = r["count"]
    for s, classes in sorted(sizes.items()):
        if min(classes.get(c, 0) for c in CLASSES) < LEAST:
            parts.append((s, sum(classes.values()), None, None))
            continue
        columns = [*[f"{c}_code" for c in codes], *[c for c, known in KNOWN_AFTER.items() if known <= s]]
        own = rows.where(F.col("semester") == s).select(
            KEY, LABEL, array_to_vector(F.concat("known", F.array(*columns))).alias("fv"))
        own = own.join(assign_folds(own.select(KEY, LABEL), FOLDS).select(KEY, "fold"), KEY)
        scores = fit_folds(spark, own, own.limit(0), {"forest": MODEL}, os.path.join(out, f"semester_{s}"), FOLDS)
        pairs = scores.join(own.select(KEY, LABEL), KEY).select(LABEL, D.argmax([F.col(p) for p in D.PROBS]).alias("predicted")).persist()
        recall = pairs.where(F.col(LABEL) == 2).agg(F.avg((F.col("predicted") == 2).cast("int"))).first()[0]
        parts.append((s, sum(classes.values()), D.macro_f1(pairs, []).first()[0], recall))
        pairs.unpersist()
    return spark.createDataFrame(parts, "semester int, students long, macro_f1 double, high_recall double")


def early_warning_backtest(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Prediction quality per semester, using only what was known by its end."""
    return backtest(spark, read_table(spark, root, "labelled_students"), read_table(spark, root, "attendance_log"),
                    output_dir(spark, "early_warning_backtest", out))
