"""The wide blocks of a student's features hold the same columns as the jobs for each part."""

import pytest

from cohortlens.operators import records as R
from cohortlens.plans import attendance_jobs, notes_jobs

NOTES = ("notes_sentiment", "keyword_hits", "text_lengths", "lexical_diversity", "text_emphasis", "note_stats")
ATTENDANCE = ("attendance_summary", "attendance_quantiles", "attendance_threshold_shares", "semester_volatility")


@pytest.mark.parametrize("module,whole,parts", [
    (notes_jobs, "notes_features", NOTES), (attendance_jobs, "attendance_features", ATTENDANCE)], ids=["notes", "attendance"])
def test_block_equals_its_parts(spark, sf001, module, whole, parts):
    block = getattr(module, whole)(spark, sf001).toPandas().set_index("student_id").sort_index()
    assert block.index.is_unique
    for name in parts:
        part = getattr(module, name)(spark, sf001).toPandas().set_index("student_id").sort_index()
        shared = [c for c in part.columns if c in block.columns]
        assert shared and len(part) == len(block), name
        for c in shared:
            assert block[c].astype(float).to_numpy() == pytest.approx(part[c].astype(float).to_numpy(), abs=1e-9, nan_ok=True), (name, c)


def test_codes_are_the_same_looked_up_or_joined(spark):
    students = spark.createDataFrame([("a", "x", None), ("b", "y", "q"), ("c", None, "new")], "student_id string, program string, campus string")
    words = R.category_dictionary(students.where("student_id != 'c'"), ("program", "campus"))
    got = [sorted(map(tuple, R.apply_category_codes(students, words, ("program", "campus"), most=most).collect())) for most in (0, 100)]
    assert got[0] == got[1] == [("a", "x", None, 0, 0), ("b", "y", "q", 1, 1), ("c", None, "new", 2, 2)]
