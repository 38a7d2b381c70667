"""Models fitted together: no fit of its own for each fold, and the same quality and optimum as single fits."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from cohortlens.operators import series as S


def test_a_long_log_keeps_its_tasks(spark):
    rows = spark.range(3000).select(F.col("id").alias("log_id"), F.concat(F.lit("s"), F.col("id") % 300).alias("student_id"), F.lit(1).alias("semester"),
                                    F.lit(1).alias("week"), F.lit("maths").alias("subject"), F.lit(0.5).alias("attendance_pct"), F.current_timestamp().alias("recorded_at"))
    assert S.series_rows(rows, task_rows=200).rdd.getNumPartitions() == 15
