"""Places in one order over a whole table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Ranges the order is cut into; each is numbered by a task of its own.
RANGES = 200


def with_places(df: DataFrame, order: list[Column], path: str, ranges: int = RANGES) -> DataFrame:
    """Add ``place``, from 1, of each row in ``order``, which must tell all rows apart.

    Rows are dealt to ranges of the order and stored below ``path`` with their
    range, so that a repeated task can't cut the order elsewhere. A row's place is
    its place in the range plus the rows of all ranges before it.
    """
    dealt = df.repartitionByRange(ranges, *order).withColumn("_range", F.spark_partition_id())
    dealt.write.mode("overwrite").parquet(path)
    rows = df.sparkSession.read.schema(dealt.schema).parquet(path)
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    sizes = rows.groupBy("_range").agg(F.count(F.lit(1)).alias("n")).select(
        "_range", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("_before"))
    inside = F.row_number().over(Window.partitionBy("_range").orderBy(*order))
    return rows.withColumn("_inside", inside).join(F.broadcast(sizes), "_range").select(
        *df.columns, (F.col("_before") + F.col("_inside")).alias("place"))
