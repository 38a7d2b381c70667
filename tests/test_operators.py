"""Hand-derived cases for the operators, on small tables built here."""

import math

import numpy as np
import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from cohortlens.operators import decisions as D
from cohortlens.operators import preprocess as P
from cohortlens.operators import records as R
from cohortlens.operators import series as S
from cohortlens.operators import text as X
from cohortlens.plans.record_jobs import assign_folds, class_weight_table
from cohortlens.sources.csv_import import column_profile


def approx(a, b, tol=1e-6):
    return a is not None and math.isclose(a, b, rel_tol=tol, abs_tol=tol)


def series_table(spark, values, key="s1", periods=None, cats=None, chunk_rows=1 << 16):
    rows = []
    for i, v in enumerate(values):
        sem = periods[i] if periods else 1
        rows.append(Row(log_id=i + 1, student_id=key, semester=sem, week=i + 1,
                        subject=(cats[i] if cats else "a"), attendance_pct=v, recorded_at=None))
    df = spark.createDataFrame(rows, "log_id long, student_id string, semester int, week int, subject string, "
                                     "attendance_pct double, recorded_at timestamp")
    return S.series_rows(df, chunk_rows=chunk_rows)


EIGHT = [1.0, 0.9, 0.7, 0.6, 0.5, 0.8, 0.1, 0.2]


@pytest.fixture(scope="module")
def eight(spark):
    rows = series_table(spark, EIGHT, periods=[1, 1, 1, 1, 2, 2, 2, 2], cats=["a", "b"] * 4)
    return rows, S.index_series(rows)


def test_series_summary_and_shares(eight):
    rows, _ = eight
    r = S.attendance_summary(rows).first()
    assert approx(r.att_mean, 0.6) and approx(r.att_std, 0.320713) and r.att_count == 8
    sh = S.attendance_threshold_shares(rows).first()
    assert (sh.below_75, sh.below_60, sh.below_50, sh.below_40) == (0.625, 0.375, 0.25, 0.25)
    assert (sh.at_least_100, sh.at_least_90) == (0.125, 0.25)


def test_series_quantiles_and_moments(eight):
    rows, _ = eight
    q = S.attendance_quantiles(rows).first()
    for got, want in zip([q.att_q10, q.att_q25, q.att_median, q.att_q75, q.att_q90],
                         [0.17, 0.425, 0.65, 0.825, 0.93]):
        assert approx(got, want)
    m = S.attendance_moments(rows).first()
    assert approx(m.att_skew, -0.416667) and approx(m.att_kurt, -1.092593)


def test_series_periods_and_categories(eight):
    rows, _ = eight
    d = S.semester_decline(rows).first()
    assert approx(d.first_sem, 0.8) and approx(d.last_sem, 0.4) and approx(d.sem_decline, 0.4)
    assert d.is_declining == 1 and d.decline_severe == 1 and d.num_semesters == 2
    sp = S.subject_spread(rows).first()
    assert approx(sp.worst_subject, 0.575) and approx(sp.best_subject, 0.625) and approx(sp.subject_spread, 0.05)
    v = S.semester_volatility(rows).first()
    assert approx(v.vol_mean, 0.249401) and approx(v.vol_max, 0.316228) and approx(v.vol_std, 0.094507)


def test_series_positions_features(eight):
    _, idx = eight
    p = S.position_features(idx).first()
    assert approx(p.att_trend, -0.111905)
    assert approx(p.early, 0.8) and approx(p.recent, 0.4) and approx(p.recent_minus_early, -0.4)
    assert approx(p.roll_drop, -0.3) and approx(p.mid_dip, -0.05)
    runs = S.run_table(idx).first()
    assert runs.att_max_streak == 3 and runs.low_runs == 2 and runs.latest_run == 2


def test_chunked_positions_match_single_chunk(spark):
    """Tiny chunks (many per student) give the same positions and run features as one chunk."""
    rng = np.random.default_rng(7)
    vals = [None if rng.random() < 0.1 else float(rng.random()) for _ in range(300)]
    big = S.index_series(series_table(spark, vals))
    small = S.index_series(series_table(spark, vals, chunk_rows=7))
    cols = ["log_id", "i", "n", "low_before", "r", "prev_r"]
    a = big.select(*cols).orderBy("log_id").collect()
    b = small.select(*cols).orderBy("log_id").collect()
    assert a == b
    assert [r.i for r in a] == list(range(300))
    fa = S.position_features(big).first().asDict()
    fb = S.position_features(small).first().asDict()
    assert all(fa[k] == fb[k] or approx(fa[k], fb[k], 1e-12) for k in fa)
    assert S.run_table(big).first() == S.run_table(small).first()


def test_long_log_is_dealt_once_to_more_tasks(spark):
    """Steps in the order of a series keep the partitions of its rows, and more rows get more of them."""
    log = spark.range(400).selectExpr("id as log_id", "concat('s', id % 40) as student_id", "1 as semester", "int(id) as week",
                                      "'a' as subject", "0.5 as attendance_pct", "timestamp'2024-01-01' as recorded_at")
    rows = S.series_rows(log, task_rows=20)
    plan = S.index_series(rows)._jdf.queryExecution().executedPlan().toString()
    shuffles = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]
    assert any("chunk" in line and ", 20)" in line for line in shuffles)
    assert not any("log_id" in line for line in shuffles)
    assert S.series_positions(S.index_series(rows)).where("series_length = 10 and position between 0 and 9").count() == 400


def test_series_edges(spark):
    one = S.index_series(series_table(spark, [0.8]))
    f = S.position_features(one).first()
    assert (f.att_trend, f.roll_drop, f.mid_dip, f.recent_minus_early) == (0.0, 0.0, 0.0, 0.0)
    assert S.attendance_summary(series_table(spark, [0.8])).first().att_std is None
    m = S.attendance_moments(series_table(spark, [0.8, 0.8, 0.8])).first()
    assert m.att_skew is None and m.att_kurt is None
    gap = series_table(spark, [0.5, None, 0.5])
    assert approx(S.attendance_threshold_shares(gap).first().below_75, 2 / 3)
    assert S.run_table(S.index_series(gap)).first().att_max_streak == 1
    # NaN, negative and 0..100-scale values are not shares and become NULL.
    bad = series_table(spark, [float("nan"), -1.0, 85.0, 0.5])
    assert S.attendance_summary(bad).first().att_count == 1


def test_row_statistics(spark):
    df = spark.createDataFrame([Row(a=80.0, b=None, c=30.0, d=70.0)], "a double, b double, c double, d double")
    arr = R.present(["a", "b", "c", "d"])
    r = df.select(R.row_mean(arr).alias("m"), R.row_std(arr).alias("s"), R.row_median(arr).alias("md"),
                  (F.array_max(arr) - F.array_min(arr)).alias("rg"), R.row_trend(arr).alias("t"),
                  R.row_count(arr, hi=40).alias("low")).first()
    assert approx(r.m, 60) and approx(r.s, 26.457513) and approx(r.md, 70) and r.rg == 50
    assert approx(r.t, -5) and r.low == 1


def test_impute_and_scale(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (4.0,), (None,)], "x double")
    fills = P.fit_medians(df, ["x"])
    assert fills["x"] == 2.5
    assert P.impute(df, fills).where(F.col("x") == 2.5).count() == 1
    five = spark.createDataFrame([(5.0,)] * 5 + [(9.0,)], "x double")
    stats = P.fit_robust(five, ["x"])
    assert stats["x"] == (5.0, 1.0)
    assert P.robust_scale(five, stats).agg(F.max("x")).first()[0] == 4.0


def test_class_weights(spark):
    counts = spark.createDataFrame([(0, 7200), (1, 3000), (2, 1800)], "dropout_risk int, students long")
    w = {r.dropout_risk: r.weight for r in class_weight_table(counts).collect()}
    assert approx(w[0], 0.555556) and approx(w[1], 1.333333) and approx(w[2], 2.222222)


def test_macro_f1_and_report(spark):
    pairs = spark.createDataFrame(list(zip([0, 0, 0, 0, 1, 1, 2], [0, 0, 0, 1, 1, 2, 2])),
                                  "dropout_risk int, predicted int")
    assert approx(D.macro_f1(pairs, []).first().macro_f1, 0.674603)
    rep = {r.class_name: r for r in D.classification_report(pairs).collect()}
    assert approx(rep["Low Risk"].f1, 0.857143) and approx(rep["Medium Risk"].f1, 0.5)
    assert approx(rep["High Risk"].f1, 0.666667) and approx(rep["weighted avg"].f1, 0.727891)
    assert approx(rep["accuracy"].f1, 0.714286) and rep["accuracy"].precision is None


def test_argmax_ties(spark):
    df = spark.createDataFrame([(0.4, 0.4, 0.2), (0.2, 0.4, 0.4), (0.1, 0.2, 0.7)], "a double, b double, c double")
    got = [r[0] for r in df.select(D.argmax([F.col("a"), F.col("b"), F.col("c")])).collect()]
    assert got == [0, 1, 2]


def test_folds_are_stratified_and_stable(spark):
    rows = [(f"id{i:05d}", i % 3 if i % 5 else 0) for i in range(997)]
    df = spark.createDataFrame(rows, "student_id string, dropout_risk int")
    a = assign_folds(df, k=10, seed=42, buckets=16)
    b = assign_folds(df.repartition(7), k=10, seed=42, buckets=16)
    assert sorted(a.collect()) == sorted(b.collect())
    sizes = a.groupBy("dropout_risk", "fold").count().groupBy("dropout_risk").agg(
        (F.max("count") - F.min("count")).alias("spread"), F.count(F.lit(1)).alias("folds")).collect()
    assert all(r.spread <= 1 and r.folds == 10 for r in sizes)


def test_text_statistics(spark):
    docs = spark.createDataFrame([("s1", "Irregular work. Not attending!"), ("s2", "")], "student_id string, notes string")
    terms = {"risk": ["irregular", "not attending"], "positive": ["regular", "attend"]}
    h = {r.student_id: r for r in X.keyword_hits(docs, terms).collect()}
    assert (h["s1"].risk_hits, h["s1"].positive_hits, h["s1"].net_sentiment) == (2, 2, 0)
    assert (h["s2"].risk_hits, h["s2"].positive_hits) == (0, 0)
    t = {r.student_id: r for r in X.text_lengths(docs).collect()}
    assert (t["s1"].word_count, t["s1"].char_count, t["s1"].sent_count) == (4, 30, 2)
    assert approx(t["s1"].avg_word_len, 6.75) and t["s2"].avg_word_len == 0.0
    e = {r.student_id: r for r in X.text_emphasis(docs).collect()}
    assert e["s1"].exclamations == 1 and approx(e["s1"].uppercase_ratio, 0.066667)
    d = {r.student_id: r for r in X.lexical_diversity(docs).collect()}
    assert d["s1"].unique_words == 4 and d["s2"].unique_words == 0


def test_documents_keep_order_and_empty_notes(spark):
    notes = spark.createDataFrame([(1, "s", "a"), (2, "s", "b"), (3, "s", None), (4, "s", "c"), (4, "s", "c")],
                                  "note_id long, student_id string, note_text string")
    assert X.documents(notes).first().notes == "a b  c"


def test_sentiment_negation_and_boost(spark):
    docs = spark.createDataFrame([("s", "very happy"), ("t", "not happy"), ("u", "")],
                                 "student_id string, notes string")
    val = {"word": {"happy": 2.0}, "negation": {"not": -0.74}, "booster": {"very": 0.293}}
    s = {r.student_id: r for r in X.sentiment(docs, val).collect()}
    a = 2.293
    assert approx(s["s"].compound, a / math.sqrt(a * a + 15))
    assert approx(s["s"].pos, (a + 1) / (a + 1 + 1)) and approx(s["s"].neu, 1 / (a + 2))
    b = -0.74 * 2.0
    assert approx(s["t"].compound, b / math.sqrt(b * b + 15)) and approx(s["t"].neg, (1 - b) / (1 - b + 1))
    assert (s["u"].compound, s["u"].pos, s["u"].neg, s["u"].neu) == (0.0, 0.0, 0.0, 0.0)


def test_tfidf_idf_values(spark):
    terms = spark.createDataFrame([("d1", "both", 1), ("d1", "one", 1), ("d2", "both", 1)],
                                  "student_id string, term string, tf long")
    vocab = X.term_vocabulary(terms, min_df=1)
    w = {(r.student_id, r.term): r.weight for r in X.tfidf(terms, vocab, F.lit(2)).collect()}
    idf_one = math.log(3 / 2) + 1
    assert approx(idf_one, 1.405465)
    n = math.sqrt(1 + idf_one ** 2)
    assert approx(w[("d1", "both")], 1 / n) and approx(w[("d1", "one")], idf_one / n) and approx(w[("d2", "both")], 1.0)


def test_long_texts_are_dealt_to_more_tasks_with_the_same_terms(spark):
    docs = spark.range(40).select(F.concat(F.lit("s"), F.col("id")).alias("student_id"), F.lit("late again and late").alias("notes"))
    few, many = X.ngram_terms(docs, ["and"]), X.ngram_terms(docs, ["and"], task_chars=76)
    assert many.rdd.getNumPartitions() == 10     # 40 texts of 19 characters
    assert sorted(many.collect()) == sorted(few.collect())


def test_profile_of_a_long_table_is_counted_in_more_tasks(spark, tmp_path):
    spark.range(0, 1000, 1, 1).select("id", (F.col("id") % 7).cast("string").alias("name")).write.parquet(str(tmp_path / "t"))
    table = spark.read.parquet(str(tmp_path / "t"))
    few, many = column_profile(table, "t"), column_profile(table, "t", task_values=200)
    assert "RoundRobinPartitioning(10)" in many._jdf.queryExecution().executedPlan().toString()
    assert sorted(many.collect()) == sorted(few.collect())
    assert {r.column_name: r.distinct_values for r in many.collect()} == {"id": 1000, "name": 7}
