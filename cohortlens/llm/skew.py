"""Joins in which a single key may hold a large share of all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Rows of one key that go to one task; a key with more is dealt to several.
KEY_ROWS = 100_000


def join_spread(rows: DataFrame, facts: DataFrame, key: str, by: str, sizes: DataFrame | None = None) -> DataFrame:
    """Inner join of ``rows`` with ``facts``, which hold each ``key`` once.

    Rows of a key that has more than ``KEY_ROWS`` of them are dealt by a hash of
    column ``by`` to several tasks, and its facts go to each of these. ``sizes``
    gives the number of rows, ``n``, by key where it is known already. The keys
    sent to every executor are at most one for each ``KEY_ROWS`` rows.
    """
    sizes = rows.groupBy(key).agg(F.count(F.lit(1)).alias("n")) if sizes is None else sizes.select(key, "n")
    large = F.broadcast(sizes.where(F.col("n") > KEY_ROWS).select(
        key, F.ceil(F.col("n") / KEY_ROWS).cast("int").alias("_shares")))
    shares = F.coalesce("_shares", F.lit(1))
    dealt = rows.join(large, key, "left").withColumn("_share", F.pmod(F.xxhash64(by), shares).cast("int"))
    copied = facts.join(large, key, "left").withColumn("_share", F.explode(F.sequence(F.lit(0), shares - 1)))
    return dealt.drop("_shares").join(copied.drop("_shares"), [key, "_share"]).drop("_share")
