"""Jobs on similar students: cases to compare with, and synthetic rows for small classes."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.operators import preprocess as P
from cohortlens.operators import records as R
from cohortlens.operators.neighbours import nearest
from cohortlens.plans.record_jobs import assemble_features, class_ranks, clean_students
from cohortlens.sources.tables import read_table

KEY, LABEL = "student_id", "dropout_risk"
NEIGHBOURS = 5


def similar_students(spark: SparkSession, root: str) -> DataFrame:
    """For each student to be scored, the five most similar labelled students and their risk class."""
    labelled, new = (clean_students(read_table(spark, root, t).dropDuplicates([KEY])) for t in ("labelled_students", "unlabelled_students"))
    stats = P.fit_robust(labelled, R.NUMERIC_COLUMNS)

    def points(df: DataFrame) -> DataFrame:
        scaled = P.robust_scale(df.select(KEY, *R.NUMERIC_COLUMNS), stats)
        return scaled.select(F.col(KEY).alias("id"), F.array(*[F.coalesce(F.col(c).cast("double"), F.lit(0.0)) for c in R.NUMERIC_COLUMNS]).alias("point"))

    found = nearest(points(new), points(labelled), NEIGHBOURS)
    return found.join(labelled.select(F.col(KEY).alias("neighbour_id"), F.col(LABEL).alias("neighbour_risk")), "neighbour_id").select(
        F.col("id").alias(KEY), "neighbour_rank", "neighbour_id", "distance", "neighbour_risk")


def oversample(rows: DataFrame, seed: int = 42) -> DataFrame:
    """Add rows between neighbours of one class until every class is as large as the largest.

    ``rows`` hold ``student_id, dropout_risk, features``, one row per student. A
    new row lies at a random place between a student and one of its five nearest
    of the same class, or on the student itself if it is the only one of its class.
    The students of a class take turns, so that none is used twice more than another.
    """
    sizes = {r[LABEL]: r["count"] for r in rows.groupBy(LABEL).count().collect()}
    out = rows.select(KEY, LABEL, "features", F.lit(False).alias("is_synthetic"))
    ranked, parts = class_ranks(rows.select(KEY, LABEL, "features"), seed), [out]
    for label, size in sizes.items():
        missing = max(sizes.values()) - size
        if not missing:
            continue
        own = ranked.where(F.col(LABEL) == label).withColumn(
            "copies", F.lit(missing // size) + (F.col("rank") < missing % size).cast("int")).where("copies > 0")
        points = rows.where(F.col(LABEL) == label).select(F.col(KEY).alias("id"), F.col("features").alias("point"))
        near = nearest(own.select(F.col(KEY).alias("id"), F.col("features").alias("point")), points, NEIGHBOURS).join(
            points.select(F.col("id").alias("neighbour_id"), "point"), "neighbour_id").groupBy(F.col("id").alias(KEY)).agg(
            F.array_sort(F.collect_list(F.struct("neighbour_rank", "point")))["point"].alias("near"))
        draw = [F.xxhash64(F.lit(seed + i), KEY, "copy") for i in (1, 2)]
        new = own.join(near, KEY, "left").withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies")))).select(
            LABEL, "features", F.pmod(draw[1], F.lit(1 << 30)).cast("double").alias("u"),
            F.coalesce(F.get("near", F.pmod(draw[0], F.greatest(F.size("near"), F.lit(1))).cast("int")), "features").alias("other"))
        between = F.zip_with("features", "other", lambda x, y: x + F.col("u") / float((1 << 30) - 1) * (y - x))
        parts.append(new.select(F.lit(None).cast("string").alias(KEY), LABEL, between.alias("features"), F.lit(True).alias("is_synthetic")))
    return reduce(DataFrame.unionByName, parts)


def smote_oversample(spark: SparkSession, root: str) -> DataFrame:
    """The labelled feature table with synthetic rows for the smaller classes."""
    return oversample(assemble_features(spark, root).where("is_labelled").select(KEY, LABEL, "features"))
