"""Reading CSV files, keeping earlier output, and final decisions in rare cases."""

import os

from pyspark.sql import functions as F

from cohortlens.operators import decisions
from cohortlens.plans import decision_jobs, record_jobs
from cohortlens.sources.tables import read_table


def test_csv_keeps_lines_and_finds_missing_cells(spark, tmp_path):
    # A made-up file with a quoted line break, inner quotes and missing-value markers.
    (tmp_path / "notes.csv").write_text(
        'note_id,score,note_text,written_at\n1,0.5,"first line\nsecond ""line"", end ",2024-01-02 03:04:05\n'
        '2,NA,none,\n3,nan,"NA",2024-01-03 00:00:00\n4,2, \\n ,<NA>\n')
    got = read_table(spark, str(tmp_path), "notes")
    assert [t for _, t in got.dtypes] == ["bigint", "double", "string", "timestamp"]
    rows = got.orderBy("note_id").collect()
    assert [r.note_text for r in rows] == ['first line\nsecond "line", end ', "none", None, " \\n "]
    assert [r.score for r in rows] == [0.5, None, None, 2.0]
    typed = read_table(spark, str(tmp_path), "notes", spark.createDataFrame([], "note_id int, score string").schema)
    assert typed.dtypes == [("note_id", "int"), ("score", "string")] and typed.count() == 4


def test_a_second_run_leaves_the_first_result_readable(spark, sf0001, sf001):
    first = record_jobs.record_features(spark, sf0001)
    before = first.count()
    second = record_jobs.record_features(spark, sf001)
    assert second.count() > before == first.count()


def test_equal_predictions_score_exactly_alike(spark):
    # Class scores of 2/3, 4/5 and 4/7 add up differently in another order.
    pairs = [(0, 0), (0, 1), (1, 1), (1, 1), (2, 2), (2, 2), (2, 0), (1, 2), (0, 2)]
    rows = [(g, a, b) for g in range(40) for a, b in (pairs if g % 2 else pairs[::-1])]
    table = spark.createDataFrame(rows, "g int, dropout_risk int, predicted int").repartition(13)
    scores = {r.macro_f1 for r in decisions.macro_f1(table, ["g"]).collect()}
    assert len(scores) == 1 and 0 < scores.pop() < 1


def test_students_without_every_model_get_no_class(spark, sf0001, tmp_path):
    for name in ("labelled_students", "unlabelled_students"):
        os.symlink(os.path.join(sf0001, f"{name}.parquet"), tmp_path / f"{name}.parquet")
    scores = spark.read.parquet(os.path.join(sf0001, "fold_scores.parquet"))
    students = spark.read.parquet(os.path.join(sf0001, "unlabelled_students.parquet"))
    lost = students.join(scores, "student_id").orderBy("student_id").first().student_id
    scores.where((F.col("student_id") != lost) | (F.col("model") != "self_trained")).write.parquet(
        str(tmp_path / "fold_scores.parquet"))
    got = {r.student_id: r.dropout_risk for r in decision_jobs.submission(spark, str(tmp_path)).collect()}
    assert got[lost] is None and sum(v is not None for v in got.values()) > 5
