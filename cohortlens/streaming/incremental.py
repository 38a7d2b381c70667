"""Incremental (Structured Streaming) versions of the attendance and notes summaries.

Each job reads its table as a file stream, drops redelivered rows by their
delivery id, keeps exact per-key aggregates in the streaming state store, and
writes the keys changed by each micro-batch into an *upsert log*: one folder per
batch id, overwritten when a batch is replayed, so a restart after a failure
neither loses nor double-counts rows. The current table is the newest row of
every key (:func:`read_upserts`).

Rows count whenever they arrive: there is no watermark, so neither late originals
nor late redeliveries change the result. The price is one state entry per
delivery id, which RocksDB keeps on the executors' disks.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortlens.functions.columns import norm_category, unit_fraction
from cohortlens.operators import text as X
from cohortlens.session import checkpoint_dir
from cohortlens.sources.files import is_file
from cohortlens.sources.tables import read_table, table_path

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
PROVIDER = "spark.sql.streaming.stateStore.providerClass"
WEEK = ["semester", "week", "subject"]


def stream_source(spark: SparkSession, path: str) -> str:
    """A file-stream source for ``path``, which may be one file or a folder of files.

    The file source watches folders, so a single file is named by a glob
    that matches only itself.
    """
    if is_file(spark, path):
        return path[:-1] + "[" + path[-1] + "]"
    return path


def table_stream(spark: SparkSession, path: str, schema: T.StructType, max_files: int | None) -> DataFrame:
    path = stream_source(spark, path)
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(path)


def read_upserts(spark: SparkSession, path: str, keys: list[str]) -> DataFrame:
    """Current state of an upsert log: the row of the newest batch for every key."""
    log = spark.read.parquet(path)
    w = Window.partitionBy(*keys)
    newest = log.withColumn("_newest", F.max("batch_id").over(w))
    return newest.where(F.col("batch_id") == F.col("_newest")).drop("_newest", "batch_id")


def upsert_writer(path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn("batch_id", F.lit(batch_id).cast("long"))
         .write.mode("overwrite").parquet(os.path.join(path, f"batch_id={batch_id}")))
    return write


def run_stream(query_builder, checkpoint: str, wait: bool = True):
    conf = query_builder._spark.conf
    before = conf.get(PROVIDER)
    conf.set(PROVIDER, ROCKSDB)
    try:
        q = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    finally:
        conf.set(PROVIDER, before)
    if wait:
        q.awaitTermination()
    return q


def _folders(spark: SparkSession, name: str, source: str, out: str | None,
             state: str | None) -> tuple[str, str]:
    """Output table and stream state folders; by default one pair per source."""
    tag = hashlib.sha1(source.encode()).hexdigest()[:12]
    base = out or os.path.join(checkpoint_dir(spark), "cohortlens", f"{name}_{tag}")
    return os.path.join(base, "table"), state or os.path.join(base, "_state")


def attendance_summary_stream(spark: SparkSession, source: str, out: str, state: str,
                              max_files: int | None = None):
    """Start (and wait for) the per-student running summary over ``source``."""
    schema = spark.read.parquet(source).schema
    s = table_stream(spark, source, schema, max_files)
    rows = (s.where(F.col("student_id").isNotNull())
            .dropDuplicates(["log_id"])
            .withColumn("v", unit_fraction(F.col("attendance_pct"))))
    agg = rows.groupBy("student_id").agg(
        F.count(F.lit(1)).alias("rows"), F.count("v").alias("att_count"), F.avg("v").alias("att_mean"),
        F.min("v").alias("att_min"), F.max("v").alias("att_max"), F.max("recorded_at").alias("last_recorded_at"))
    writer = agg.writeStream.outputMode("update").foreachBatch(upsert_writer(out))
    return run_stream(writer, state)


def stream_attendance_summary(spark: SparkSession, root: str, out: str | None = None,
                              state: str | None = None, source: str | None = None) -> DataFrame:
    """Keep a per-student attendance summary current from the streamed log; return its state."""
    source = source or table_path(root, "attendance_log")
    table, st = _folders(spark, "stream_attendance_summary", source, out, state)
    attendance_summary_stream(spark, source, table, st)
    return read_upserts(spark, table, ["student_id"]).select(
        "student_id", "rows", "att_count", "att_mean", "att_min", "att_max", "last_recorded_at")


STREAM_ATTENDANCE_SUMMARY_SQL = """
WITH s AS (
  SELECT DISTINCT log_id, student_id, recorded_at,
         CASE WHEN isnan(attendance_pct) OR attendance_pct < 0 OR attendance_pct > 1 THEN NULL ELSE attendance_pct END AS v
  FROM attendance_log WHERE student_id IS NOT NULL
)
SELECT student_id, count(*) AS rows, count(v) AS att_count, avg(v) AS att_mean, min(v) AS att_min,
       max(v) AS att_max, max(recorded_at) AS last_recorded_at
FROM s GROUP BY student_id
"""


def weekly_attendance_stream(spark: SparkSession, source: str, out: str, state: str,
                             max_files: int | None = None):
    """Running totals per semester, week and subject, and in a second stream their distinct students.

    Each stream keeps its own state and upsert log, so no batch reads earlier ones.
    """
    schema = spark.read.parquet(source).schema
    known = table_stream(spark, source, schema, max_files).where(F.col("student_id").isNotNull()).withColumn(
        "subject", norm_category(F.col("subject")))
    v = unit_fraction(F.col("attendance_pct"))
    totals = known.dropDuplicates(["log_id"]).withColumn("v", v).groupBy(*WEEK).agg(
        F.count(F.lit(1)).alias("rows"), F.avg("v").alias("mean_attendance"),
        (F.count_if(F.col("v") < 0.75) / F.count(F.lit(1))).alias("below_75"))
    students = known.select(*WEEK, "student_id").dropDuplicates().groupBy(*WEEK).agg(
        F.count(F.lit(1)).alias("students"))
    for name, table in (("totals", totals), ("students", students)):
        writer = table.writeStream.outputMode("update").foreachBatch(upsert_writer(os.path.join(out, name)))
        run_stream(writer, os.path.join(state, name))


def read_weekly_attendance(spark: SparkSession, path: str) -> DataFrame:
    """Current weekly table from the logs of both streams."""
    logs = [read_upserts(spark, os.path.join(path, name), WEEK) for name in ("totals", "students")]
    both = logs[0].unionByName(logs[1], allowMissingColumns=True)
    return both.groupBy(*WEEK).agg(*[F.max(c).alias(c) for c in ("rows", "students", "mean_attendance", "below_75")])


def stream_weekly_attendance(spark: SparkSession, root: str, out: str | None = None,
                             state: str | None = None, source: str | None = None) -> DataFrame:
    """Keep attendance per semester, week and subject current; return its state."""
    source = source or table_path(root, "attendance_log")
    table, st = _folders(spark, "stream_weekly_attendance", source, out, state)
    weekly_attendance_stream(spark, source, table, st)
    return read_weekly_attendance(spark, table)


STREAM_WEEKLY_ATTENDANCE_SQL = """
WITH s AS (
  SELECT DISTINCT log_id, student_id, semester, week,
         nullif(lower(regexp_replace(subject, '^\\s+|\\s+$', '', 'g')), '') AS subject,
         CASE WHEN isnan(attendance_pct) OR attendance_pct < 0 OR attendance_pct > 1 THEN NULL ELSE attendance_pct END AS v
  FROM attendance_log WHERE student_id IS NOT NULL
)
SELECT semester, week, subject, count(*) AS rows, count(DISTINCT student_id) AS students,
       avg(v) AS mean_attendance, count(*) FILTER (WHERE v < 0.75) / count(*) AS below_75
FROM s GROUP BY semester, week, subject
"""


def notes_keywords_stream(spark: SparkSession, source: str, terms: dict[str, list[str]], out: str,
                          state: str, max_files: int | None = None):
    """Per-student note count and which lexicon terms any note contains.

    Term presence is one ``max`` flag per term (the lexicon is a fixed,
    size-checked list), so the state per student is a few bytes per term.
    """
    all_terms = [(p, t) for p in ("risk", "positive") for t in terms.get(p, [])]
    if len(all_terms) > X.MAX_LEXICON:
        raise ValueError(f"more than {X.MAX_LEXICON} lexicon terms")
    schema = spark.read.parquet(source).schema
    s = table_stream(spark, source, schema, max_files)
    notes = (s.dropDuplicates(["note_id"])
             .withColumn("_low", F.lower(F.col("note_text"))))
    flags = [F.max(F.coalesce((F.instr(F.col("_low"), t) > 0).cast("int"), F.lit(0))).alias(f"_{i}")
             for i, (_, t) in enumerate(all_terms)]
    agg = notes.groupBy("student_id").agg(F.count(F.lit(1)).alias("notes"),
                                         F.max("written_at").alias("last_written_at"), *flags)

    def total(polarity):
        cols = [F.col(f"_{i}") for i, (p, _) in enumerate(all_terms) if p == polarity]
        out_c = F.lit(0)
        for c in cols:
            out_c = out_c + c
        return out_c.cast("int")

    def write(batch: DataFrame, batch_id: int) -> None:
        (batch.select("student_id", "notes", total("risk").alias("risk_terms"),
                      total("positive").alias("positive_terms"), "last_written_at")
         .withColumn("batch_id", F.lit(batch_id).cast("long"))
         .write.mode("overwrite").parquet(os.path.join(out, f"batch_id={batch_id}")))

    writer = agg.writeStream.outputMode("update").foreachBatch(write)
    return run_stream(writer, state)


def stream_notes_keywords(spark: SparkSession, root: str, out: str | None = None,
                          state: str | None = None, source: str | None = None) -> DataFrame:
    """Keep per-student note counts and lexicon hits current from the streamed notes."""
    source = source or table_path(root, "counsellor_notes")
    table, st = _folders(spark, "stream_notes_keywords", source, out, state)
    terms = X.keyword_terms(read_table(spark, root, "keyword_lexicon"))
    notes_keywords_stream(spark, source, terms, table, st)
    return read_upserts(spark, table, ["student_id"]).select(
        "student_id", "notes", "risk_terms", "positive_terms", "last_written_at")


STREAM_NOTES_KEYWORDS_SQL = """
WITH n AS (SELECT DISTINCT * FROM counsellor_notes),
t AS (
  SELECT n.student_id, k.polarity, k.term FROM n, keyword_lexicon k
  WHERE contains(lower(n.note_text), k.term)
  GROUP BY 1, 2, 3
), c AS (
  SELECT student_id, count(*) FILTER (WHERE polarity = 'risk')::INTEGER AS risk_terms,
         count(*) FILTER (WHERE polarity = 'positive')::INTEGER AS positive_terms
  FROM t GROUP BY 1
)
SELECT n.student_id, count(*) AS notes, coalesce(max(c.risk_terms), 0)::INTEGER AS risk_terms,
       coalesce(max(c.positive_terms), 0)::INTEGER AS positive_terms, max(n.written_at) AS last_written_at
FROM n LEFT JOIN c USING (student_id) GROUP BY n.student_id
"""
