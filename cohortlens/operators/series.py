"""Attendance-series operators.

A series row is one weekly attendance measurement of one entity. Rows of an
entity are totally ordered by ``(semester, week, log_id)``; ``i`` is the
0-based position in that order and ``n`` the entity's row count.

Scale design
------------
One entity may hold a large share of all rows, so nothing here puts a long
series into one task. An entity of up to ``chunk_rows`` rows is one *chunk*; a
longer one is cut by semester, week and range of ``log_id`` into chunks of about
that size. Order-dependent quantities are computed as a two-level scan:

1. inside each chunk, an ordered window gives local positions, local running
   counts and neighbour values;
2. a small per-chunk summary table, one row for most entities, is scanned per
   entity to get each chunk's offsets and the values that cross chunk borders;
3. the summaries are joined back on the chunk key, which is already the
   partitioning of the row-level data, so the join adds no shuffle of rows.

Everything after that is a per-entity aggregate with map-side partial
aggregation, which is skew-safe by construction.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.functions.columns import norm_category, round9, unit_fraction

KEY = "student_id"
CHUNK_ROWS = 1 << 16
#: Rows of the log that one task sorts; a longer log is dealt to as many tasks as that takes.
TASK_ROWS = 500_000
#: Up to so many long series are looked up in a broadcast table; more are joined by a shuffle.
BROADCAST_ENTITIES = 100_000
LOW = 0.75
SHARE_BELOW = (0.75, 0.60, 0.50, 0.40)
SHARE_AT_LEAST = (1.0, 0.90)
QUANTILES = (("att_q10", 0.10), ("att_q25", 0.25), ("att_median", 0.50),
             ("att_q75", 0.75), ("att_q90", 0.90))


def valid_rows(log: DataFrame, key: str = KEY) -> DataFrame:
    """Rows with a key and a place in the series."""
    return log.where(F.col(key).isNotNull() & F.col("semester").isNotNull() & F.col("week").isNotNull()
                     & F.col("log_id").isNotNull())


def distinct_rows(log: DataFrame, key: str = KEY) -> DataFrame:
    """As ``series_rows``, but without chunks: for features that do not depend on the order."""
    return (valid_rows(log, key)
            .select("log_id", key, "semester", "week", "subject", unit_fraction(F.col("attendance_pct")).alias("v"))
            .dropDuplicates([key, "log_id"]))


def series_sizes(rows: DataFrame, key: str = KEY) -> DataFrame:
    """Number of rows ``n`` of each entity, with its lowest and highest id."""
    return rows.groupBy(key).agg(F.count(F.lit(1)).alias("n"), F.min("log_id").alias("lo"), F.max("log_id").alias("hi"))


def long_series(sizes: DataFrame, key: str = KEY, chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """Entities of more than ``chunk_rows`` rows, with the span of ids that holds about that many."""
    width = F.ceil((F.col("hi") - F.col("lo") + 1) * F.lit(float(chunk_rows)) / F.col("n"))
    return sizes.where(F.col("n") > chunk_rows).select(key, width.alias("id_span"))


def series_rows(log: DataFrame, key: str = KEY, chunk_rows: int = CHUNK_ROWS,
                task_rows: int = TASK_ROWS) -> DataFrame:
    """Clean series rows: non-null key, each ``log_id`` once, ``v`` in 0..1 or NULL.

    The one shuffle of raw rows happens here: rows are hash-partitioned by
    chunk and redelivered copies (identical rows with one ``log_id``) are
    dropped inside those partitions, so later chunk windows and joins reuse
    this partitioning. Counting rows per entity comes first, as a job of its own; the
    number of partitions follows from it, so that a task's share stays the same.
    """
    rows = valid_rows(log, key)
    sizes = series_sizes(rows, key)
    long = long_series(sizes, key, chunk_rows)
    n_rows, n_long = sizes.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count_if(F.col("n") > chunk_rows)).first()
    # Zeros made from a column: rows grouped by a constant would be shuffled again for every later step.
    whole = F.struct(*[F.pmod("log_id", F.lit(1)).cast("long").alias(c) for c in ("semester", "week", "ids")])
    if n_long:
        part = F.struct(F.col("semester").cast("long").alias("semester"), F.col("week").cast("long").alias("week"),
                        F.floor(F.col("log_id") / F.col("id_span")).alias("ids"))
        rows = rows.join(F.broadcast(long) if n_long <= BROADCAST_ENTITIES else long, key, "left")
        chunk = F.when(F.col("id_span").isNull(), whole).otherwise(part)
    else:
        chunk = whole
    rows = rows.select("log_id", key, "semester", "week", "subject",
                       unit_fraction(F.col("attendance_pct")).alias("v"), "recorded_at", chunk.alias("chunk"))
    tasks = math.ceil(n_rows / task_rows)
    # A given number is kept; without one, Spark merges small files of the shuffle into tasks of any number of rows.
    dealt = rows.repartition(max(tasks, log.sparkSession.sparkContext.defaultParallelism), key, "chunk") if tasks > 1 else rows.repartition(key, "chunk")
    return dealt.dropDuplicates([key, "chunk", "log_id"])


def index_series(rows: DataFrame, key: str = KEY, low: float = LOW) -> DataFrame:
    """Add position ``i``, length ``n`` and the neighbour facts used by run features.

    Output columns besides the inputs: ``i``, ``n``, ``is_low`` (v < low),
    ``low_before`` (low rows before ``i``), ``r`` (two-row rolling mean ending
    at ``i``, when both values exist) and ``prev_r`` (the previous existing
    rolling mean).
    """
    cols = [key, "chunk"]
    place = F.struct("semester", "week", "log_id")
    wc = Window.partitionBy(*cols).orderBy("semester", "week", "log_id")
    before = wc.rowsBetween(Window.unboundedPreceding, -1)
    is_low = F.coalesce((F.col("v") < F.lit(low)).cast("int"), F.lit(0))
    local = (rows.withColumn("is_low", is_low)
             .withColumn("li", F.row_number().over(wc) - 1)
             .withColumn("low_before_local", F.coalesce(F.sum("is_low").over(before), F.lit(0)))
             .withColumn("r_local", F.when(F.col("li") >= 1,
                                           (F.lag("v").over(wc) + F.col("v")) / 2)))
    local = local.withColumn("prev_r_local", F.last("r_local", ignorenulls=True).over(before))

    chunks = local.groupBy(*cols).agg(
        F.count(F.lit(1)).alias("cnt"),
        F.sum("is_low").alias("low_cnt"),
        F.min_by("v", place).alias("first_v"),
        F.max_by("v", place).alias("last_v"),
        F.max_by("r_local", F.when(F.col("r_local").isNotNull(), place)).alias("last_internal_r"),
    )
    wk = Window.partitionBy(key).orderBy("chunk")
    wk_before = wk.rowsBetween(Window.unboundedPreceding, -1)
    chunks = (chunks
              .withColumn("offset", F.coalesce(F.sum("cnt").over(wk_before), F.lit(0)))
              .withColumn("low_offset", F.coalesce(F.sum("low_cnt").over(wk_before), F.lit(0)))
              .withColumn("n", F.sum("cnt").over(Window.partitionBy(key)))
              .withColumn("boundary_r", (F.lag("last_v").over(wk) + F.col("first_v")) / 2))
    chunks = chunks.withColumn("chunk_last_r", F.coalesce("last_internal_r", "boundary_r"))
    chunks = chunks.withColumn("prev_chunks_last_r",
                               F.last("chunk_last_r", ignorenulls=True).over(wk_before))
    chunks = chunks.select(*cols, "offset", "low_offset", "n", "boundary_r", "prev_chunks_last_r")

    joined = local.join(chunks, cols, "inner")
    first = F.col("li") == 0
    return joined.select(
        *[c for c in rows.columns],
        (F.col("offset") + F.col("li")).alias("i"),
        F.col("n"),
        F.col("is_low"),
        (F.col("low_offset") + F.col("low_before_local")).alias("low_before"),
        F.when(first, F.col("boundary_r")).otherwise(F.col("r_local")).alias("r"),
        F.when(first, F.col("prev_chunks_last_r"))
        .otherwise(F.coalesce("prev_r_local", "boundary_r", "prev_chunks_last_r")).alias("prev_r"),
    )


# ---------------------------------------------------------------- aggregates

def summary_aggs() -> list[Column]:
    v = F.col("v")
    return [F.avg(v).alias("att_mean"), F.stddev_samp(v).alias("att_std"),
            F.min(v).alias("att_min"), F.max(v).alias("att_max"),
            F.count(v).alias("att_count")]


def share_aggs() -> list[Column]:
    v = F.col("v")
    n = F.count(F.lit(1))
    out = [(F.count_if(v < F.lit(t)) / n).alias(f"below_{round(t * 100)}") for t in SHARE_BELOW]
    out += [(F.count_if(v >= F.lit(t)) / n).alias(f"at_least_{round(t * 100)}") for t in SHARE_AT_LEAST]
    return out


def moment_aggs() -> list[Column]:
    v = F.col("v")
    few = F.count(v) <= 2
    return [F.when(few, F.lit(0.0)).otherwise(F.skewness(v)).alias("att_skew"),
            F.when(few, F.lit(0.0)).otherwise(F.kurtosis(v)).alias("att_kurt")]


def position_aggs() -> list[Column]:
    """Aggregates over indexed rows: trend, early/recent, mid dip, rolling drop."""
    v, i, n = F.col("v"), F.col("i"), F.col("n")
    pairs = F.count(F.when(v.isNotNull(), F.lit(1)))
    n_ = F.max(n)
    early = F.when(n_ >= 4, F.avg(F.when(i < 4, v))).otherwise(F.avg(v))
    recent = F.when(n_ >= 4, F.avg(F.when(i >= n - 4, v))).otherwise(F.avg(v))
    mid = F.avg(F.when((i >= F.floor(n / 4)) & (i < F.floor(3 * n / 4)), v))
    return [
        F.when(pairs < 2, F.lit(0.0)).otherwise(F.regr_slope(v, i.cast("double"))).alias("att_trend"),
        early.alias("early"), recent.alias("recent"), (recent - early).alias("recent_minus_early"),
        F.when(n_ < 6, F.lit(0.0)).otherwise(F.avg(v) - mid).alias("mid_dip"),
        F.when(n_ < 4, F.lit(0.0))
        .otherwise(F.coalesce(F.min(F.col("r") - F.col("prev_r")), F.lit(0.0))).alias("roll_drop"),
    ]


def run_table(indexed: DataFrame, key: str = KEY) -> DataFrame:
    """One row per entity: longest low run, number of runs and the latest run's length.

    Low rows of one run share ``g = i - low_before``; ``g`` grows from run to
    run, so the latest run is the one with the largest ``g``. Other rows fall
    into one ``g = NULL`` group per entity, so every entity appears after a
    single two-level aggregation (no distinct keys, no join).
    """
    g = F.when(F.col("is_low") == 1, F.col("i") - F.col("low_before"))
    runs = indexed.groupBy(key, g.alias("g")).agg(F.count(F.lit(1)).alias("run_len"))
    is_run = F.col("g").isNotNull()
    return runs.groupBy(key).agg(
        F.coalesce(F.max(F.when(is_run, F.col("run_len"))), F.lit(0)).cast("long").alias("att_max_streak"),
        F.count(F.when(is_run, F.lit(1))).alias("low_runs"),
        F.coalesce(F.max_by(F.when(is_run, F.col("run_len")), F.when(is_run, F.col("g"))), F.lit(0))
        .cast("long").alias("latest_run"))


def with_runs(per_key: DataFrame, indexed: DataFrame, key: str = KEY) -> DataFrame:
    return per_key.join(run_table(indexed, key), key, "left")


# ------------------------------------------------------------ public blocks

def attendance_summary(rows: DataFrame, key: str = KEY) -> DataFrame:
    return rows.groupBy(key).agg(*summary_aggs())


def attendance_threshold_shares(rows: DataFrame, key: str = KEY) -> DataFrame:
    return rows.groupBy(key).agg(*share_aggs())


def attendance_moments(rows: DataFrame, key: str = KEY) -> DataFrame:
    return rows.groupBy(key).agg(*moment_aggs())


def attendance_quantiles(rows: DataFrame, key: str = KEY,
                         quantiles=QUANTILES) -> DataFrame:
    """Exact linearly interpolated quantiles per entity.

    Values are first counted per ``(key, v)``, which collapses ties with
    map-side partial aggregation; ranks are then running sums over an entity's
    distinct values, so a long series costs one sort of its distinct values
    rather than an in-memory buffer of all its rows.
    """
    counts = rows.groupBy(key, "v").agg(F.count("v").alias("c"))  # 0 for missing values
    w = Window.partitionBy(key).orderBy("v")
    counts = (counts.withColumn("cum", F.sum("c").over(w.rowsBetween(Window.unboundedPreceding, 0)))
              .withColumn("m", F.sum("c").over(Window.partitionBy(key))))
    aggs = []
    for name, q in quantiles:
        pos = (F.col("m") - 1) * F.lit(q)
        j = F.floor(pos)
        lo = F.min(F.when(F.col("cum") > j, F.col("v")))
        hi = F.min(F.when(F.col("cum") > j + 1, F.col("v")))
        frac = F.max(pos - j)
        aggs.append(F.when(frac == 0, lo).otherwise(lo + frac * (F.coalesce(hi, lo) - lo)).alias(name))
    return counts.groupBy(key).agg(*aggs)


def approx_attendance_quantiles(rows: DataFrame, key: str = KEY, quantiles=QUANTILES,
                                accuracy: int = 10000) -> DataFrame:
    """Quantiles with rank error at most about ``1 / accuracy`` of the series length.

    ``percentile_approx`` keeps a bounded sketch per entity and merges partial
    sketches, so memory does not grow with the series.
    """
    probs = [q for _, q in quantiles]
    arr = F.percentile_approx("v", probs, accuracy)
    per = rows.groupBy(key).agg(arr.alias("_q"))
    return per.select(key, *[F.col("_q")[k].alias(name) for k, (name, _) in enumerate(quantiles)])


def semester_means(rows: DataFrame, key: str = KEY) -> DataFrame:
    return rows.groupBy(key, "semester").agg(F.avg("v").alias("sem_mean"),
                                            F.count(F.lit(1)).alias("rows"))


def semester_decline(rows: DataFrame, key: str = KEY, severe: float = 0.15) -> DataFrame:
    sem = semester_means(rows, key)
    per = sem.groupBy(key).agg(
        F.min_by("sem_mean", "semester").alias("first_sem"),
        F.max_by("sem_mean", "semester").alias("last_sem"),
        F.count(F.lit(1)).alias("num_semesters"))
    per = per.withColumn("sem_decline", F.col("first_sem") - F.col("last_sem"))
    return per.select(key, "first_sem", "last_sem", "sem_decline",
                      F.coalesce((round9(F.col("sem_decline")) > 0).cast("int"), F.lit(0)).alias("is_declining"),
                      F.coalesce((round9(F.col("sem_decline")) > severe).cast("int"), F.lit(0)).alias("decline_severe"),
                      "num_semesters")


def mean_and_decline(rows: DataFrame, key: str = KEY) -> DataFrame:
    """``att_mean`` and ``is_declining`` per student, both from one sum per semester."""
    sem = rows.groupBy(key, "semester").agg(F.sum("v").alias("total"), F.count("v").alias("n"))
    mean = F.try_divide("total", "n")
    per = sem.groupBy(key).agg(F.try_divide(F.sum("total"), F.sum("n")).alias("att_mean"),
                               (F.min_by(mean, "semester") - F.max_by(mean, "semester")).alias("fall"))
    return per.select(key, "att_mean", F.coalesce((round9(F.col("fall")) > 0).cast("int"), F.lit(0)).alias("is_declining"))


def semester_volatility(rows: DataFrame, key: str = KEY) -> DataFrame:
    sem = rows.groupBy(key, "semester").agg(F.stddev_samp("v").alias("sd"))
    return sem.groupBy(key).agg(F.avg("sd").alias("vol_mean"), F.max("sd").alias("vol_max"),
                                F.stddev_samp("sd").alias("vol_std"))


def subject_means(rows: DataFrame, key: str = KEY) -> DataFrame:
    subj = norm_category(F.col("subject"))
    return (rows.withColumn("subject", subj).where(F.col("subject").isNotNull())
            .groupBy(key, "subject").agg(F.avg("v").alias("subj_mean")))


def subject_spread(rows: DataFrame, key: str = KEY) -> DataFrame:
    named = norm_category(F.col("subject"))
    means = rows.groupBy(key, named.alias("subject")).agg(F.avg("v").alias("m"))
    mean = F.when(F.col("subject").isNotNull(), F.col("m"))
    per = means.groupBy(key).agg(F.min(mean).alias("worst_subject"), F.max(mean).alias("best_subject"))
    return per.withColumn("subject_spread", F.col("best_subject") - F.col("worst_subject"))


def subject_pivot(rows: DataFrame, subjects: list[str], key: str = KEY) -> DataFrame:
    """One mean column per subject (values fixed by the caller, e.g. at fit time)."""
    subj = norm_category(F.col("subject"))
    return (rows.withColumn("subject", subj).where(F.col("subject").isNotNull())
            .groupBy(key).pivot("subject", subjects).agg(F.avg("v")))


def series_positions(indexed: DataFrame, key: str = KEY) -> DataFrame:
    return indexed.select("log_id", key, F.col("i").alias("position"),
                          F.col("n").alias("series_length"))


def attendance_trend(indexed: DataFrame, key: str = KEY) -> DataFrame:
    return indexed.groupBy(key).agg(position_aggs()[0])


def position_features(indexed: DataFrame, key: str = KEY) -> DataFrame:
    return indexed.groupBy(key).agg(*position_aggs())


def low_attendance_streak(indexed: DataFrame, key: str = KEY) -> DataFrame:
    return run_table(indexed, key).select(key, "att_max_streak")


def low_streak_runs(indexed: DataFrame, key: str = KEY) -> DataFrame:
    return run_table(indexed, key).select(key, "low_runs", "latest_run")


def attendance_features(rows: DataFrame, indexed: DataFrame, subjects: list[str] | None = None,
                        key: str = KEY) -> DataFrame:
    """The whole series block: one wide row per entity.

    Per-entity aggregates over rows and over indexed rows are fused into as
    few ``agg`` calls as possible; semester and subject features need their
    own finer grouping first.
    """
    base = indexed.groupBy(key).agg(*summary_aggs(), *share_aggs(), *moment_aggs(), *position_aggs())
    base = with_runs(base, indexed, key)
    out = (base.join(attendance_quantiles(rows, key), key, "left")
           .join(semester_decline(rows, key), key, "left")
           .join(semester_volatility(rows, key), key, "left")
           .join(subject_spread(rows, key), key, "left"))
    if subjects:
        piv = subject_pivot(rows, subjects, key)
        piv = piv.select(key, *[F.col(s).alias("subj_" + s.replace(" ", "_")) for s in subjects])
        out = out.join(piv, key, "left")
    return out
