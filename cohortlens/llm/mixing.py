"""Mixing sources to target weights by capped water-filling.

Each source is to give words in proportion to its weight, but never more than a
fixed number of passes over its text. What a capped source cannot give is shared
among the others by weight until every target can be met. A target is met with
whole passes over the source and one seeded part of a pass.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortlens.llm.staging import stage
from cohortlens.sources.tables import read_table

WORD = r"[^\x20\x09-\x0D]+"
SEED = 20_240_601
#: Words of the mix for each word of the input, and passes that one source may give.
BUDGET_SHARE, MAX_PASSES = 1.5, 2.0
#: Weights of the sources in the order of their names, repeating.
WEIGHTS = (3.0, 1.0, 2.0)


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def draw(doc_id: Column, seed: int) -> Column:
    """Seeded place of a document in the order in which a part of a pass is taken."""
    return F.xxhash64(F.lit(seed), doc_id)


def fill_targets(sources: DataFrame, budget: float, max_passes: float) -> DataFrame:
    """Add ``target`` to ``source, source_size, weight``.

    The targets are ``min(cap, level * weight)`` with one common level. Each
    round clamps the sources above their cap and raises the level for the rest;
    only two sums of the table reach the driver.
    """
    cap = F.col("source_size") * F.lit(float(max_passes))
    level, clamped = 0.0, -1
    while True:
        full = cap <= F.lit(level) * F.col("weight")
        row = sources.agg(F.sum(F.when(full, cap)).alias("given"), F.count(F.when(full, 1)).alias("n"),
                          F.sum(F.when(~full, F.col("weight"))).alias("weight")).first()
        if row["n"] == clamped:
            break
        clamped = row["n"]
        if not row["weight"]:
            return sources.withColumn("target", cap)
        level = (budget - (row["given"] or 0.0)) / row["weight"]
    return sources.withColumn("target", F.least(cap, F.lit(level) * F.col("weight")))


def plan_sources(sized: DataFrame, weights: DataFrame, budget_share: float, max_passes: float) -> DataFrame:
    """What each source gives: ``source, source_size, target, passes, last_draw, closing_draw``.

    ``sized`` has ``source, size, place``. Every document is taken ``passes``
    times, and once more if its place is at most ``last_draw`` or equals
    ``closing_draw``: the one further document whose size comes closest to the
    words still missing. Places are first summed in 4096 ranges a source, so
    only the range in which a pass ends is sorted.
    """
    spark = sized.sparkSession
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    total = sources.agg(F.sum("source_size")).first()[0] or 0
    sources = stage(sources.join(weights.withColumnRenamed("source", "named"),
                                 F.col("source").eqNullSafe(F.col("named"))).drop("named"), "sources")
    plan = fill_targets(sources, total * budget_share, max_passes)
    share = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    plan = stage(plan.withColumn("passes", F.floor(share + 1e-12))
                 .withColumn("rest", F.greatest(F.lit(0.0), F.col("target") - F.col("passes") * F.col("source_size")))
                 .withColumnRenamed("source", "named"), "targets")
    same = F.col("source").eqNullSafe(F.col("named"))

    ranges = sized.groupBy("source", F.shiftright("place", 52).alias("range")).agg(F.sum("size").alias("size"))
    upto = F.sum("size").over(Window.partitionBy("source").orderBy("range"))
    cut = (ranges.withColumn("upto", upto).join(plan.select("named", "rest"), same)
           .where("upto > rest").groupBy("source").agg(F.min(F.struct("range", (F.col("upto") - F.col("size")).alias("before"))).alias("cut"))
           .select(F.col("source").alias("named"), "cut.range", "cut.before"))
    cut = stage(cut, "cuts")

    in_range = sized.join(cut, same & (F.shiftright("place", 52) == F.col("range"))).join(
        plan.select(F.col("named").alias("of"), "rest"), F.col("source").eqNullSafe(F.col("of")))
    reached = F.col("before") + F.sum("size").over(Window.partitionBy("source").orderBy("place"))
    last = (in_range.withColumn("reached", reached).where("reached <= rest").groupBy("source")
            .agg(F.max("place").alias("last"), F.max("reached").alias("reached"))
            .select(F.col("source").alias("ended"), "last", "reached"))
    # Without a document of that range, the pass ends with the range before it;
    # a source without a cut gives no part of a pass or all of it.
    plan = (plan.join(cut.withColumnRenamed("named", "cut_of"), F.col("named").eqNullSafe(F.col("cut_of")), "left")
            .join(last, F.col("named").eqNullSafe(F.col("ended")), "left")
            .withColumn("last_draw", F.coalesce("last", F.greatest(F.shiftleft("range", 52), F.lit(1 - 2**63)) - 1,
                                                F.when(F.col("rest") > 0, F.lit(2**63 - 1))))
            .withColumn("missing", F.col("rest") - F.coalesce("reached", "before", "rest"))
            .select("named", "source_size", "target", "passes", "last_draw", "missing"))
    plan = stage(plan, "ends")

    gap = F.abs(F.col("size") - F.col("missing"))
    closing = (sized.join(plan, same).where((F.col("place") > F.col("last_draw")) & (gap < F.col("missing")))
               .groupBy("source").agg(F.min(F.struct(gap.alias("gap"), "place")).alias("best"))
               .select(F.col("source").alias("closed"), F.col("best.place").alias("closing_draw")))
    plan = plan.join(closing, F.col("named").eqNullSafe(F.col("closed")), "left").drop("closed", "missing")
    return stage(plan.withColumnRenamed("named", "source"), "plan")


def mix(docs: DataFrame, weights: DataFrame, budget_share: float = BUDGET_SHARE,
        max_passes: float = MAX_PASSES, seed: int = SEED) -> DataFrame:
    """Add ``size, source_size, target, copies`` to ``doc_id, text, source``.

    ``weights`` has ``source, weight`` (positive); sources without a row there
    leave the mix. ``copies`` says how often the document enters the mix, 0 for
    not at all. Null sources form one source, null texts have size 0. Rows that
    repeat an id are taken together. The same input and seed give the same mix.
    Columns of ``docs`` with the added names are replaced.
    """
    docs = docs.drop("size", "source_size", "target", "copies")
    place = draw(F.col("doc_id"), seed)
    sized = stage(docs.select("source", word_count(F.col("text")).alias("size"), place.alias("place")), "sizes")
    plan = plan_sources(sized, weights, budget_share, max_passes).withColumnRenamed("source", "planned")
    again = F.coalesce(place <= F.col("last_draw"), F.lit(False)) | F.coalesce(
        place == F.col("closing_draw"), F.lit(False))
    return docs.join(plan, F.col("source").eqNullSafe(F.col("planned"))).select(
        *[docs[c] for c in docs.columns], word_count(F.col("text")).alias("size"), "source_size", "target",
        (F.col("passes") + again.cast("int")).cast("int").alias("copies"))


def alternating_weights(docs: DataFrame) -> DataFrame:
    """Weights 3, 1, 2, repeating, over the sources by name, null last.

    Names are ranked inside ranges, and ranges by their counts, so no task sorts them all.
    """
    names = stage(docs.select("source").distinct().repartitionByRange(F.asc_nulls_last("source"))
                  .withColumn("part", F.spark_partition_id()), "source-names")
    before = names.groupBy("part").agg(F.count(F.lit(1)).alias("n")).withColumn(
        "before", F.sum("n").over(Window.orderBy("part")) - F.col("n")).select("part", "before")
    rank = F.row_number().over(Window.partitionBy("part").orderBy(F.asc_nulls_last("source"))) - 1
    weight = F.element_at(F.array(*map(F.lit, WEIGHTS)), ((F.col("before") + F.col("rank")) % len(WEIGHTS) + 1).cast("int"))
    return names.withColumn("rank", rank).join(before, "part").select("source", weight.alias("weight"))


def mixed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Words that the mix takes from every document."""
    docs = read_table(spark, root, "documents").select("doc_id", "text", "source")
    return mix(docs, alternating_weights(docs)).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
