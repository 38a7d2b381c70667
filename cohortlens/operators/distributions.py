"""Distributions of many columns at once: exact quantiles, and how far two tables differ.

Values are counted per column first and then ordered in ranges, so that no task
holds all values of a column. A range's place in the order comes from the counts
of the ranges below it.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Ranges per column; each holds about this share of the rows, more only if one value does.
RANGES = 200


def long_values(df: DataFrame, cols) -> DataFrame:
    """``column, value`` for every value of ``cols`` that is neither null nor NaN."""
    pairs = F.array(*[F.struct(F.lit(c).alias("column"), F.col(f"`{c}`").cast("double").alias("value")) for c in cols])
    return df.select(F.explode(pairs).alias("p")).select("p.*").where("value is not null and not isnan(value)")


def running_counts(values: DataFrame, counts: list[str]) -> DataFrame:
    """Each ``column, value`` once, with the sums of ``counts`` over it (same names) and up to it (``upto_*``)."""
    sums = values.groupBy("column", "value").agg(*[F.sum(c).alias(c) for c in counts])
    cuts = values.groupBy("column").agg(
        F.percentile_approx("value", [i / RANGES for i in range(1, RANGES)], 10 * RANGES).alias("cuts"))
    place = sums.join(F.broadcast(cuts), "column").select(
        "column", "value", *counts, F.size(F.filter("cuts", lambda c: c < F.col("value"))).alias("range"))
    ranges = Window.partitionBy("column").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    below = place.groupBy("column", "range").agg(*[F.sum(c).alias(f"all_{c}") for c in counts]).select(
        "column", "range", *[F.coalesce(F.sum(f"all_{c}").over(ranges), F.lit(0)).alias(f"below_{c}") for c in counts])
    inside = Window.partitionBy("column", "range").orderBy("value").rowsBetween(Window.unboundedPreceding, 0)
    return place.join(F.broadcast(below), ["column", "range"]).select(
        "column", "value", *counts, *[(F.sum(c).over(inside) + F.col(f"below_{c}")).alias(f"upto_{c}") for c in counts])


def exact_quantiles(df: DataFrame, cols, probs: list[float]) -> dict[str, list[float] | None]:
    """Quantiles by linear interpolation between the two nearest values; None for a column without values."""
    values = long_values(df, cols).withColumn("n", F.lit(1))
    sizes = {r["column"]: r["n"] for r in values.groupBy("column").agg(F.sum("n").alias("n")).collect()}
    if not sizes:
        return dict.fromkeys(cols)
    wanted = {(c, r) for c, n in sizes.items() for p in probs for r in (math.floor(p * (n - 1)), math.ceil(p * (n - 1)))}
    ranks = df.sparkSession.createDataFrame(sorted(wanted), "column string, rank long")
    at = F.col("rank").between(F.col("upto_n") - F.col("n"), F.col("upto_n") - 1)
    found = running_counts(values, ["n"]).join(F.broadcast(ranks), "column").where(at)
    value = {(r["column"], r["rank"]): r["value"] for r in found.select("column", "rank", "value").collect()}

    def quantile(c: str, p: float) -> float:
        place = p * (sizes[c] - 1)
        low, high = value[c, math.floor(place)], value[c, math.ceil(place)]
        share = place - math.floor(place)
        return low if share == 0 else (1 - share) * low + share * high
    return {c: [quantile(c, p) for p in probs] if c in sizes else None for c in cols}


def largest_gaps(first: DataFrame, second: DataFrame, cols) -> DataFrame:
    """``column, distance``: the largest difference between the shares of rows up to any value.

    Columns without a value in one of the tables have no row.
    """
    both = long_values(first, cols).withColumns({"a": F.lit(1), "b": F.lit(0)}).unionByName(
        long_values(second, cols).withColumns({"a": F.lit(0), "b": F.lit(1)}))
    ends = running_counts(both, ["a", "b"])
    sizes = both.groupBy("column").agg(F.sum("a").alias("all_a"), F.sum("b").alias("all_b")).where("all_a > 0 and all_b > 0")
    gap = F.abs(F.col("upto_a") / F.col("all_a") - F.col("upto_b") / F.col("all_b"))
    return ends.join(F.broadcast(sizes), "column").groupBy("column").agg(F.max(gap).alias("distance"))
