"""Importing CSV files as typed tables, with a profile of every column."""

from __future__ import annotations

import math
import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from cohortlens.sources.tables import read_csv, table_path


#: Values whose first count one task holds; a larger table is dealt to as many tasks as that takes.
TASK_VALUES = 4_000_000


def column_profile(table: DataFrame, name: str, task_values: int = TASK_VALUES) -> DataFrame:
    """Rows, missing and distinct values of every column, and the characters of string columns.

    Values meet as ``(column, value)`` pairs, so that all columns take one pass
    and none needs a task of its own. A well compressed file holds more rows than
    a task can count the values of, so the rows are dealt anew.
    """
    tasks = math.ceil(table.count() * len(table.columns) / task_values)
    table = table.repartition(tasks) if tasks > 1 else table
    text = {f.name: isinstance(f.dataType, StringType) for f in table.schema}
    values = F.array(*[F.struct(
        F.lit(c).alias("column_name"), F.md5(F.col(f"`{c}`").cast("string")).alias("value"),
        (F.length(f"`{c}`") if text[c] else F.lit(None)).cast("long").alias("characters")) for c in table.columns])
    counts = table.select(F.explode(values).alias("v")).select("v.*").groupBy("column_name", "value").agg(
        F.count(F.lit(1)).alias("n"), F.sum("characters").alias("characters"))
    profile = counts.groupBy("column_name").agg(
        F.sum("n").alias("rows"), F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), F.lit(0)).alias("missing"),
        F.count("value").alias("distinct_values"), F.sum("characters").alias("characters"))
    strings = F.col("column_name").isin([c for c in table.columns if text[c]])
    return profile.select(F.lit(name).alias("table_name"), "column_name", "rows", "missing", "distinct_values",
                          F.when(strings, F.coalesce("characters", F.lit(0))).alias("characters"))


def import_tables(spark: SparkSession, folder: str, schemas: dict[str, StructType], out: str) -> DataFrame:
    """Write ``<folder>/<table>.csv`` as typed tables below ``out``; returns the profile of all their columns."""
    profiles = []
    for name, schema in schemas.items():
        read_csv(spark, os.path.join(folder, f"{name}.csv"), schema).write.mode("overwrite").parquet(table_path(out, name))
        profiles.append(column_profile(spark.read.schema(schema).parquet(table_path(out, name)), name))
    return reduce(DataFrame.unionByName, profiles)
