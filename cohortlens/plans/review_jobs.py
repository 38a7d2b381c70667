"""Looking into a risk model: the columns it relies on, and the recorded labels it contradicts.

Both reviews use predictions for students whose own label the model never saw.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortlens.operators import decisions as D
from cohortlens.operators import records as R
from cohortlens.plans import student_features as SF
from cohortlens.plans.drift_jobs import BLOCKS, compared_columns
from cohortlens.plans.learners import KEY, LABEL, Preset, fit_folds, predict_stored
from cohortlens.plans.record_jobs import assign_folds, output_dir
from cohortlens.sources.tables import stored

COLUMNS = (*R.CATEGORY_COLUMNS, *R.NUMERIC_COLUMNS, *BLOCKS)
MODEL = Preset("forest", 40, max_depth=7, min_leaf=5, feature_sample="sqrt")
FOLDS, SHUFFLES = 10, 5
#: Values trade places within random groups of about this many students of a fold.
GROUP_ROWS = 20_000
#: Stands for a missing number; below every valid one, so that trees can tell it apart.
MISSING = -1.0


def review_data(students: DataFrame) -> DataFrame:
    """``student_id, dropout_risk, fold, fv`` from one row per labelled student with all of ``COLUMNS``."""
    codes = SF.learn_categories(students)
    values = [SF.category_code(c, codes[c]) for c in R.CATEGORY_COLUMNS]
    values += [F.coalesce(F.nanvl(F.col(c).cast("double"), F.lit(None)), F.lit(MISSING)) for c in (*R.NUMERIC_COLUMNS, *BLOCKS)]
    folds = assign_folds(students.select(KEY, LABEL), k=FOLDS).select(KEY, "fold")
    return students.select(KEY, LABEL, array_to_vector(F.array(*values)).alias("fv")).join(folds, KEY)


def with_strangers(data: DataFrame, seed: int = 42) -> DataFrame:
    """``SHUFFLES`` copies of ``data``, each row with the values (``other``) of another student of its fold.

    Students are dealt to random groups and stand in random order there; each
    takes the values of the next, the last those of the first. So every value is
    used once, and no task sorts a whole fold.
    """
    sizes = data.groupBy("fold").agg(F.ceil(F.count(F.lit(1)) / GROUP_ROWS).alias("groups"))
    drawn = data.join(F.broadcast(sizes), "fold").select("*", F.explode(F.sequence(F.lit(1), F.lit(SHUFFLES))).alias("shuffle"))
    drawn = drawn.withColumn("group", F.pmod(F.xxhash64(F.lit(seed), "shuffle", KEY), "groups"))
    group = Window.partitionBy("shuffle", "fold", "group").orderBy(F.xxhash64(F.lit(seed + 1), "shuffle", KEY), KEY)
    first = F.first("fv").over(group.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return drawn.select(KEY, LABEL, "fold", "shuffle", "fv", F.coalesce(F.lead("fv").over(group), first).alias("other"))


def importance(spark: SparkSession, data: DataFrame, out: str, columns=COLUMNS) -> DataFrame:
    """How far the pooled macro F1 falls when one column's values trade places among the students of a fold."""
    data, places = stored(data, os.path.join(out, "data")), {}
    nobody = data.select(KEY, "fv").where(F.lit(False))
    scores = fit_folds(spark, data, nobody, {"model": MODEL}, os.path.join(out, "folds"), FOLDS, places=places)
    predicted = D.argmax([F.col(p) for p in D.PROBS]).alias("predicted")
    plain = D.macro_f1(scores.join(data.select(KEY, LABEL), KEY).select(LABEL, predicted), [])
    swapped = stored(with_strangers(data), os.path.join(out, "shuffled"))
    column = F.explode(F.sequence(F.lit(0), F.lit(len(columns) - 1))).alias("column")
    mixed = F.zip_with("own", "other", lambda a, b: F.struct(a.alias("a"), b.alias("b")))
    mixed = F.transform(mixed, lambda v, i: F.when(i == F.col("column"), v["b"]).otherwise(v["a"]))

    def again(fold: int) -> DataFrame:
        rows = swapped.where(F.col("fold") == fold).select(
            LABEL, "shuffle", vector_to_array("fv").alias("own"), vector_to_array("other").alias("other"), column)
        rows = rows.select(LABEL, "shuffle", "column", array_to_vector(mixed).alias("fv"))
        return predict_stored(rows, MODEL, [places["model"][fold]]).select(LABEL, "shuffle", "column", predicted)

    parts = [again(f).groupBy("column", "shuffle", LABEL, "predicted").agg(F.count(F.lit(1)).alias("n")) for f in range(FOLDS)]
    shuffled = D.macro_f1(reduce(DataFrame.unionByName, parts), ["column", "shuffle"], weight="n").groupBy("column").agg(
        F.avg("macro_f1").alias("shuffled_macro_f1"))
    names = F.element_at(F.array(*[F.lit(c) for c in columns]), F.col("column") + 1)
    whole = plain.first()["macro_f1"]
    return shuffled.select(names.alias("column_name"), F.lit(whole).alias("macro_f1"), "shuffled_macro_f1",
                           (F.lit(whole) - F.col("shuffled_macro_f1")).alias("importance"))


def feature_importance(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Which record, attendance and notes columns the risk prediction relies on."""
    base = output_dir(spark, "feature_importance", out)
    students = stored(compared_columns(spark, root, "labelled_students"), os.path.join(base, "students"))
    return importance(spark, review_data(students), base)


def contradicted_labels(spark: SparkSession, data: DataFrame, out: str) -> DataFrame:
    """The class that out-of-fold probabilities suggest for each student, and whether it differs from the recorded one.

    A class is in question for a student once its probability reaches the mean that
    students recorded with the class have. The likeliest of these is suggested,
    the lowest on ties, and none if no class gets there.
    """
    data = stored(data, os.path.join(out, "data"))
    nobody = data.select(KEY, "fv").where(F.lit(False))
    scores = fit_folds(spark, data, nobody, {"model": MODEL}, os.path.join(out, "folds"), FOLDS)
    scored = data.select(KEY, LABEL).join(scores.select(KEY, *D.PROBS), KEY)
    usual = scored.agg(*[F.round(F.avg(F.when(F.col(LABEL) == k, F.col(p))), 9) for k, p in enumerate(D.PROBS)]).first()
    likely = [F.when(F.round(p, 9) >= F.lit(limit).cast("double"), F.col(p)).otherwise(F.lit(-1.0)) for p, limit in zip(D.PROBS, usual)]
    suggested = F.when(F.greatest(*likely) >= 0, D.argmax(likely))
    return scored.withColumn("suggested_risk", suggested).select(
        KEY, LABEL, *D.PROBS, "suggested_risk", F.coalesce(F.col("suggested_risk") != F.col(LABEL), F.lit(False)).alias("is_suspect"))


def label_review(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Students whose recorded risk class a model that never saw it contradicts."""
    base = output_dir(spark, "label_review", out)
    students = stored(compared_columns(spark, root, "labelled_students"), os.path.join(base, "students"))
    return contradicted_labels(spark, review_data(students), base)
