"""Streaming summaries equal the batch result, in whatever order the files come.

The newest rows arrive first, the stream restarts midway, and the first file is
delivered again at the end, long after its rows were recorded.
"""

import os
import tempfile

import pyarrow.parquet as pq

from cohortlens.streaming import incremental as I
from conftest import sf_dir
from oracle import assert_same, duck


def _split(table_file: str, folder: str, order: str, parts: int) -> list[str]:
    t = pq.read_table(table_file).sort_by(order)
    step = -(-t.num_rows // parts)
    paths = []
    for k in range(parts):
        paths.append(os.path.join(folder, f"part-{k:03d}.parquet"))
        pq.write_table(t.slice(k * step, step), paths[-1])
    return paths


def _staged(spark, run, table, order, parts=4):
    work = tempfile.mkdtemp(prefix="stream-test-")
    stage = os.path.join(work, "all")
    src = os.path.join(work, "src")
    os.makedirs(stage)
    os.makedirs(src)
    files = _split(os.path.join(sf_dir("sf0.01"), f"{table}.parquet"), stage, order, parts)
    out, state = os.path.join(work, "out"), os.path.join(work, "state")
    # First half of the deliveries, then a restart on the same state with the rest.
    files = files[::-1] + files[-1:]
    parts = len(files)
    for k, f in enumerate(files):
        with open(f, "rb") as a, open(os.path.join(src, f"{k:03d}.parquet"), "wb") as b:
            b.write(a.read())
        if k in (parts // 2 - 1, parts - 1):
            run(src, out, state)
    return out


def test_attendance_summary_survives_restart(spark):
    out = _staged(spark, lambda s, o, st: I.attendance_summary_stream(spark, s, o, st, max_files=1),
                  "attendance_log", "log_id")
    got = I.read_upserts(spark, out, ["student_id"]).select(
        "student_id", "rows", "att_count", "att_mean", "att_min", "att_max", "last_recorded_at")
    assert_same(got, duck(sf_dir("sf0.01"), I.STREAM_ATTENDANCE_SUMMARY_SQL), ["student_id"])


def test_weekly_attendance_survives_restart(spark):
    out = _staged(spark, lambda s, o, st: I.weekly_attendance_stream(spark, s, o, st, max_files=1),
                  "attendance_log", "log_id")
    got = I.read_weekly_attendance(spark, out).select(
        "semester", "week", "subject", "rows", "students", "mean_attendance", "below_75")
    assert_same(got, duck(sf_dir("sf0.01"), I.STREAM_WEEKLY_ATTENDANCE_SQL), ["semester", "week", "subject"])


def test_notes_keywords_survive_restart(spark):
    from cohortlens.operators import text as X
    from cohortlens.sources.tables import read_table
    terms = X.keyword_terms(read_table(spark, sf_dir("sf0.01"), "keyword_lexicon"))
    out = _staged(spark, lambda s, o, st: I.notes_keywords_stream(spark, s, terms, o, st, max_files=1),
                  "counsellor_notes", "note_id")
    got = I.read_upserts(spark, out, ["student_id"]).select(
        "student_id", "notes", "risk_terms", "positive_terms", "last_written_at")
    assert_same(got, duck(sf_dir("sf0.01"), I.STREAM_NOTES_KEYWORDS_SQL), ["student_id"])
