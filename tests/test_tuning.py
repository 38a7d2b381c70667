"""Boosting rounds, settings search and the backtest by semester."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from cohortlens.plans import backtest_jobs, tuning_jobs


def test_patience():
    assert tuning_jobs.stop_early(np.array([5.0, 3, 4, 3, 2, 1]), 2) == (4, 2, 3.0)
    assert tuning_jobs.stop_early(np.array([5.0, 3, 4, 2, 2, 2]), 9) == (6, 4, 2.0)


def test_draws_stay_in_range_and_repeat():
    drawn = tuning_jobs.draw_settings(200, 7)
    assert drawn[:5] == tuning_jobs.draw_settings(5, 7) != tuning_jobs.draw_settings(5, 8)
    for name, (low, high, kind) in tuning_jobs.SETTINGS.items():
        own = [d[name] for d in drawn]
        assert low <= min(own) and max(own) <= high and (kind != "integer" or {low, high} <= set(own))


def test_later_semesters_change_no_earlier_row(spark, sf001, tmp_path):
    students = spark.read.parquet(f"{sf001}/labelled_students.parquet")
    log = spark.read.parquet(f"{sf001}/attendance_log.parquet").where("semester <= 4")
    first = backtest_jobs.backtest(spark, students, log.where("semester <= 2"), str(tmp_path / "a")).collect()
    later = log.withColumn("attendance_pct", F.when(F.col("semester") > 2, F.lit(0.1)).otherwise(F.col("attendance_pct")))
    changed = students.withColumn("sem3_score", F.lit(1.0))
    second = backtest_jobs.backtest(spark, changed.unionByName(changed.limit(20)), later.unionByName(later.where("week = 1")), str(tmp_path / "b")).collect()
    assert len(first) == 2 and len(second) == 4 and second[:2] == first
    assert all(r.macro_f1 > 0.4 for r in second)
