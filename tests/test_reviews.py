"""Importance of columns, review of labels, and places in an order."""

import pytest
from pyspark.sql import functions as F

from cohortlens.operators.ranking import with_places
from cohortlens.plans import review_jobs
from cohortlens.plans.drift_jobs import compared_columns


@pytest.fixture(scope="module")
def students(spark, sf001):
    return compared_columns(spark, sf001, "labelled_students").persist()


def test_places_follow_the_order_whatever_the_ranges(spark, tmp_path):
    rows = [(i % 3, f"s{i:03}") for i in range(200)]
    df = spark.createDataFrame(rows, "p int, id string")
    for ranges in (1, 7, 300):
        got = with_places(df, [F.desc("p"), F.asc("id")], str(tmp_path / str(ranges)), ranges).orderBy("place").collect()
        assert [(r.p, r.id) for r in got] == sorted(rows, key=lambda r: (-r[0], r[1]))
        assert [r.place for r in got] == list(range(1, 201))


def test_every_value_is_handed_on_once(spark, students, monkeypatch):
    monkeypatch.setattr(review_jobs, "GROUP_ROWS", 30)
    data = review_jobs.review_data(students).persist()
    got = review_jobs.with_strangers(data)
    for shuffle in (1, review_jobs.SHUFFLES):
        given = got.where(F.col("shuffle") == shuffle).select("fold", F.col("other").cast("string").alias("v"))
        own = data.select("fold", F.col("fv").cast("string").alias("v"))
        assert given.exceptAll(own).isEmpty() and own.exceptAll(given).isEmpty()
    assert got.where("fv = other").count() < 0.05 * got.count()


def test_a_copy_of_the_label_matters_most_and_a_constant_not_at_all(spark, students, tmp_path):
    changed = students.withColumns({"age": F.lit(20), "att_count": F.col("dropout_risk").cast("long")})
    got = {r.column_name: r for r in review_jobs.importance(spark, review_jobs.review_data(changed), str(tmp_path)).collect()}
    assert set(got) == set(review_jobs.COLUMNS)
    assert got["age"].importance == pytest.approx(0, abs=1e-12)
    assert max(got.values(), key=lambda r: r.importance).column_name == "att_count"
    assert got["age"].macro_f1 > 0.8


def test_wrong_labels_stand_out(spark, students, tmp_path):
    # 50 students of the lowest class are recorded with the highest, made up for the test.
    wrong = students.where("dropout_risk = 0").orderBy(F.xxhash64("student_id")).limit(50).select("student_id", F.lit(True).alias("wrong"))
    marked = students.join(wrong, "student_id", "left").withColumn("dropout_risk", F.when(F.col("wrong"), 2).otherwise(F.col("dropout_risk")))
    got = review_jobs.contradicted_labels(spark, review_jobs.review_data(marked.drop("wrong")), str(tmp_path)).join(wrong, "student_id", "left").toPandas()
    assert len(got) == students.count()
    assert ((got.prob_low + got.prob_medium + got.prob_high - 1).abs() < 1e-6).all()
    changed = got.wrong.notna()
    assert got.is_suspect[changed].mean() > 2 * got.is_suspect[~changed].mean()
