"""Laws of the jobs whose result is not one fixed table."""

import numpy as np
from pyspark.sql import functions as F

from cohortlens.plans import attendance_jobs, notes_jobs, record_jobs
from cohortlens.operators import decisions
from cohortlens.operators.records import NUMERIC_COLUMNS
from conftest import sf_dir
from oracle import duck


def test_sketch_quantiles_within_rank_bound(spark):
    root = sf_dir("sf0.01")
    got = attendance_jobs.approx_attendance_quantiles(spark, root).toPandas().set_index("student_id")
    vals = duck(root, attendance_jobs.SERIES_SQL + "SELECT student_id, v FROM s WHERE v IS NOT NULL")
    for sid, grp in vals.groupby("student_id"):
        x = np.sort(grp.v.to_numpy())
        m = len(x)
        for name, q in (("att_q10", 0.1), ("att_median", 0.5), ("att_q90", 0.9)):
            v = got.loc[sid, name]
            ranks = np.nonzero(np.isclose(x, v, rtol=0, atol=1e-12))[0] + 1
            assert len(ranks) and np.min(np.abs(ranks - q * m)) <= 0.01 * m + 1


def test_sketch_median_fill_is_a_training_value_near_the_middle(spark):
    root = sf_dir("sf0.01")
    got = record_jobs.approx_median_impute(spark, root)
    lab = duck(root, "SELECT DISTINCT * FROM labelled_students")
    raw = duck(root, "SELECT * FROM (SELECT DISTINCT * FROM labelled_students UNION ALL BY NAME "
                     "SELECT DISTINCT * FROM unlabelled_students)")
    nulls = raw[raw[list(NUMERIC_COLUMNS)].isna().any(axis=1)].student_id.unique()
    rows = got.where(F.col("student_id").isin(list(nulls))).toPandas()
    for c in NUMERIC_COLUMNS:
        x = np.sort(lab[c].dropna().to_numpy(dtype=float))
        missing = raw[raw[c].isna()].student_id.unique()
        fills = set(rows[rows.student_id.isin(missing)][c])
        assert len(fills) <= 1
        for v in fills:
            r = np.nonzero(x == v)[0] + 1
            assert len(r) and np.min(np.abs(r - len(x) / 2)) <= 0.001 * len(x) + 1


def test_select_by_role(spark):
    roles = {r.column_name: r.role for r in record_jobs.select_by_role(spark, sf_dir("sf0.01")).collect()}
    assert roles["student_id"] == "key" and roles["dropout_risk"] == "label"
    assert roles["program"] == "category" and roles["cgpa"] == "grade" and roles["entrance_score"] == "grade"
    assert roles["attendance_sem1"] == "attendance" and roles["age"] == "numeric"


def test_stratified_folds_on_table(spark):
    f = record_jobs.stratified_folds(spark, sf_dir("sf0.01"))
    spread = f.groupBy("dropout_risk", "fold").count().groupBy("dropout_risk").agg(
        (F.max("count") - F.min("count")).alias("s")).collect()
    assert all(r.s <= 1 for r in spread)
    assert f.count() == f.select("student_id").distinct().count()


def _macro_f1(rows, t1, t2):
    pairs = []
    for label, _, *p in rows:
        w = [p[0], p[1] * t1, p[2] * t2]
        w = [x / sum(w) for x in w]
        pairs.append((label, w.index(max(w))))
    f1 = []
    for c in sorted({x for pair in pairs for x in pair}):
        hits = sum(a == b == c for a, b in pairs)
        f1.append(2 * hits / sum((a == c) + (b == c) for a, b in pairs))
    return sum(f1) / len(f1)


def test_held_out_multipliers_come_from_the_other_folds(spark):
    # Made-up scores near the decision borders, so that the multipliers matter.
    rng = np.random.default_rng(5)
    rows = [(int(rng.integers(3)), int(rng.integers(4)), *map(float, rng.dirichlet([40, 40, 40]))) for _ in range(200)]
    names = ["dropout_risk", "fold", *[f"final__{p}" for p in decisions.PROBS]]
    got = {r.fold: r for r in decisions.held_out_scores(spark.createDataFrame(rows, names)).collect()}
    assert set(got) == {0, 1, 2, 3, None} and got[None].students == 200
    grid = [(a, b) for a in decisions.MULTIPLIER_GRID for b in decisions.MULTIPLIER_GRID]
    for fold in range(4):
        own, others = [r for r in rows if r[1] == fold], [r for r in rows if r[1] != fold]
        best = min(grid, key=lambda g: (-_macro_f1(others, *g), g))
        assert (got[fold].medium_multiplier, got[fold].high_multiplier) == best
        assert abs(got[fold].macro_f1 - _macro_f1(own, *best)) < 1e-12 and got[fold].students == len(own)
    single = decisions.held_out_scores(spark.createDataFrame(rows[:1], names)).orderBy("fold").collect()
    assert [(r.fold, r.medium_multiplier, r.students) for r in single] == [(None, None, 1), (rows[0][1], 1.0, 1)]


def test_latent_components_are_the_leading_singular_vectors(spark):
    root = sf_dir("sf0.001")
    weights = notes_jobs.tfidf_weights(spark, root).toPandas()
    table = weights.pivot(index="student_id", columns="term", values="weight").fillna(0.0)
    got = notes_jobs.notes_lsa(spark, root).toPandas().pivot(index="student_id", columns="component", values="value")
    assert not got.isna().any(axis=None) and set(table.index) <= set(got.index)
    table = table.reindex(got.index, fill_value=0.0)  # students without vocabulary terms
    singular = np.linalg.svd(table.to_numpy(), compute_uv=False)[:got.shape[1]]
    products = got.to_numpy().T @ got.to_numpy()
    assert np.allclose(products, np.diag(singular ** 2), atol=1e-8)
