"""Jobs over stored model probabilities: blends, pseudo labels, decisions, metrics, submission."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.functions.columns import norm_category
from cohortlens.operators import decisions as D
from cohortlens.operators import series as S
from cohortlens.operators import text as X
from cohortlens.operators.records import CATEGORY_COLUMNS
from cohortlens.plans.record_jobs import output_dir
from cohortlens.sources.tables import read_table, write_predictions

P = D.PROBS


def _wide(spark: SparkSession, root: str) -> DataFrame:
    vectors = D.model_vectors(read_table(spark, root, "fold_scores"),
                              read_table(spark, root, "labelled_students"))
    return D.wide_vectors(vectors)


def _unlabelled_ids(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "unlabelled_students").select("student_id").distinct()


def confident_students(wide: DataFrame, unlabelled_ids: DataFrame) -> DataFrame:
    """Unlabelled students with all base and meta models whose stacked top probability is confident."""
    b = D.with_blends(wide)
    need = D.BASE_MODELS + D.META_MODELS
    return (b.where(D.has_models(need) & D.confident("stacked"))
            .join(unlabelled_ids, "student_id", "left_semi"))


def gate_open(wide: DataFrame, unlabelled_ids: DataFrame, minimum: int = D.MIN_PSEUDO) -> bool:
    """Self-training gate: more than ``minimum`` confident unlabelled students (one count on the driver)."""
    return confident_students(wide, unlabelled_ids).count() > minimum


def _final(spark: SparkSession, root: str) -> tuple[DataFrame, bool]:
    wide = _wide(spark, root).persist()
    use_self = gate_open(wide, _unlabelled_ids(spark, root))
    return D.with_blends(wide, use_self=use_self), use_self


# Reference SQL: vectors per (student, model), wide layout and the blends.
def _wide_sql() -> str:
    cols = []
    for m in D.ALL_MODELS:
        for p in P:
            cols.append(f"max({p}) FILTER (WHERE model = '{m}') AS {m}__{p}")
        cols.append(f"max(fold) FILTER (WHERE model = '{m}') AS {m}__fold")
    base = [f"({' + '.join(f'{m}__{p}' for m in D.BASE_MODELS)}) / 7 AS base__{p}" for p in P]
    stacked = [f"0.4 * base__{p} + 0.35 * meta_boost__{p} + 0.25 * meta_linear__{p} AS stacked__{p}" for p in P]
    have9 = " AND ".join(f"{m}__prob_low IS NOT NULL" for m in D.BASE_MODELS + D.META_MODELS)
    return f"""
WITH fs AS (SELECT DISTINCT * FROM fold_scores),
lab AS (SELECT DISTINCT student_id, dropout_risk FROM labelled_students),
vecs AS (
  SELECT fs.student_id, model, avg(prob_low) AS prob_low, avg(prob_medium) AS prob_medium,
         avg(prob_high) AS prob_high, count(*) AS folds, min(fold) AS fold,
         bool_or(lab.student_id IS NOT NULL) AS is_labelled, max(lab.dropout_risk) AS dropout_risk
  FROM fs LEFT JOIN lab USING (student_id) GROUP BY fs.student_id, model
), wide AS (
  SELECT student_id, bool_or(is_labelled) AS is_labelled, max(dropout_risk) AS dropout_risk, {', '.join(cols)}
  FROM vecs WHERE model IN ({', '.join(repr(m) for m in D.ALL_MODELS)}) GROUP BY student_id
), b0 AS (SELECT *, {', '.join(base)} FROM wide),
bl AS (SELECT *, {', '.join(stacked)} FROM b0),
conf AS (
  SELECT * FROM bl WHERE {have9}
    AND round(greatest(stacked__prob_low, stacked__prob_medium, stacked__prob_high), 9) >= 0.85
    AND student_id IN (SELECT student_id FROM unlabelled_students)
), gate AS (SELECT count(*) > 100 AS open FROM conf),
fin AS (
  SELECT bl.*, gate.open AS self_trained_used,
         {', '.join(f"CASE WHEN gate.open THEN 0.7 * stacked__{p} + 0.3 * self_trained__{p} ELSE stacked__{p} END AS final__{p}" for p in P)}
  FROM bl, gate
)
"""


WIDE_SQL = _wide_sql()


def _argmax_sql(prefix: str) -> str:
    a, b, c = (f"{prefix}__{p}" for p in P)
    return (f"CASE WHEN {a} IS NULL OR {b} IS NULL OR {c} IS NULL THEN NULL WHEN {a} >= {b} AND {a} >= {c} THEN 0 "
            f"WHEN {b} >= {c} THEN 1 ELSE 2 END")


def _argmax3(a: str, b: str, c: str) -> str:
    return f"CASE WHEN {a} >= {b} AND {a} >= {c} THEN 0 WHEN {b} >= {c} THEN 1 ELSE 2 END"


def _macro_sql(src: str, by: list[str]) -> str:
    """SQL for macro F1 of ``src`` (columns: by..., dropout_risk, predicted)."""
    g = ", ".join(by)
    gsel = (g + ", ") if by else ""
    return f"""(
  SELECT {gsel}avg(2.0 * tp / (2 * tp + fp + fn)) AS macro_f1 FROM (
    SELECT {gsel}c, sum(tp) AS tp, sum(fp) AS fp, sum(fn) AS fn FROM (
      SELECT {gsel}dropout_risk AS c, CASE WHEN dropout_risk = predicted THEN 1 ELSE 0 END AS tp, 0 AS fp,
             CASE WHEN dropout_risk <> predicted THEN 1 ELSE 0 END AS fn FROM {src}
      UNION ALL
      SELECT {gsel}predicted AS c, 0, 1, 0 FROM {src} WHERE dropout_risk <> predicted
    ) GROUP BY {gsel}c
  ) {'GROUP BY ' + g if by else ''})"""


def confident_rows(spark: SparkSession, root: str) -> DataFrame:
    """Unlabelled students confident enough to pseudo-label, with the label."""
    conf = confident_students(_wide(spark, root), _unlabelled_ids(spark, root))
    return conf.select("student_id", D.argmax(D.vec("stacked")).alias("pseudo_label"),
                       D.top_prob(D.vec("stacked")).alias("confidence"))


CONFIDENT_ROWS_SQL = WIDE_SQL + f"""
SELECT student_id, {_argmax_sql('stacked')} AS pseudo_label,
       greatest(stacked__prob_low, stacked__prob_medium, stacked__prob_high) AS confidence
FROM conf
"""


def append_pseudo_labels(spark: SparkSession, root: str) -> DataFrame:
    """Labelled rows with their base fold plus pseudo rows that join every training fold."""
    wide = _wide(spark, root)
    lab = D.labelled_keys(read_table(spark, root, "labelled_students"))
    folds = wide.select("student_id", F.col("boost_a__fold").alias("fold"))
    labelled = lab.join(folds, "student_id", "left").select(
        "student_id", "dropout_risk", F.col("fold").cast("int"), F.lit(False).alias("is_pseudo"))
    pseudo = (confident_students(wide, _unlabelled_ids(spark, root))
              .join(lab, "student_id", "left_anti")
              .select("student_id", D.argmax(D.vec("stacked")).alias("dropout_risk"),
                      F.lit(-1).alias("fold"), F.lit(True).alias("is_pseudo")))
    return labelled.unionByName(pseudo)


APPEND_PSEUDO_LABELS_SQL = WIDE_SQL + f"""
SELECT lab.student_id, lab.dropout_risk, (SELECT w.boost_a__fold FROM wide w WHERE w.student_id = lab.student_id)::INTEGER AS fold,
       false AS is_pseudo FROM lab
UNION ALL
SELECT student_id, {_argmax_sql('stacked')}, -1, true FROM conf WHERE student_id NOT IN (SELECT student_id FROM lab)
"""


def fold_average(spark: SparkSession, root: str) -> DataFrame:
    """Mean of each model's fold models for students outside the labelled table."""
    scores = D.distinct_scores(read_table(spark, root, "fold_scores"))
    lab = D.labelled_keys(read_table(spark, root, "labelled_students"))
    return (scores.join(lab, "student_id", "left_anti").groupBy("student_id", "model")
            .agg(*[F.avg(p).alias(p) for p in P], F.count(F.lit(1)).alias("folds")))


FOLD_AVERAGE_SQL = """
SELECT student_id, model, avg(prob_low) AS prob_low, avg(prob_medium) AS prob_medium,
       avg(prob_high) AS prob_high, count(*) AS folds
FROM (SELECT DISTINCT * FROM fold_scores)
WHERE student_id NOT IN (SELECT student_id FROM labelled_students)
GROUP BY student_id, model
"""


def _labelled_preds(spark: SparkSession, root: str) -> DataFrame:
    vectors = D.model_vectors(read_table(spark, root, "fold_scores"),
                              read_table(spark, root, "labelled_students"))
    return vectors.where("is_labelled").select(
        "model", "fold", "dropout_risk", D.argmax([F.col(p) for p in P]).alias("predicted"))


def cv_score(spark: SparkSession, root: str) -> DataFrame:
    """Mean over folds of each model's per-fold macro F1."""
    per_fold = D.macro_f1(_labelled_preds(spark, root), ["model", "fold"])
    return per_fold.groupBy("model").agg(F.avg("macro_f1").alias("cv_macro_f1"),
                                         F.count(F.lit(1)).alias("folds"))


LAB_PRED_SQL = WIDE_SQL + f""", lp AS (
  SELECT model, fold, dropout_risk, {_argmax3('prob_low', 'prob_medium', 'prob_high')} AS predicted
  FROM vecs WHERE is_labelled
)
"""

CV_SCORE_SQL = LAB_PRED_SQL + f"""
SELECT model, avg(macro_f1) AS cv_macro_f1, count(*) AS folds FROM {_macro_sql('lp', ['model', 'fold'])} GROUP BY model
"""


def macro_f1(spark: SparkSession, root: str) -> DataFrame:
    """Pooled out-of-fold macro F1 of each model."""
    preds = _labelled_preds(spark, root)
    f1 = D.macro_f1(preds, ["model"])
    n = preds.groupBy("model").agg(F.count(F.lit(1)).alias("students"))
    return f1.join(n, "model")


MACRO_F1_SQL = LAB_PRED_SQL + f"""
SELECT m.model, m.macro_f1, n.students FROM {_macro_sql('lp', ['model'])} m
JOIN (SELECT model, count(*) AS students FROM lp GROUP BY model) n USING (model)
"""


def blend_mean(spark: SparkSession, root: str) -> DataFrame:
    """Equal-weight mean of the seven base models per student."""
    b = D.with_blends(_wide(spark, root)).where(D.has_models(D.BASE_MODELS))
    return b.select("student_id", "is_labelled", *[F.col(f"base__{p}").alias(p) for p in P])


BLEND_MEAN_SQL = WIDE_SQL + f"""
SELECT student_id, is_labelled, {', '.join(f'base__{p} AS {p}' for p in P)} FROM bl
WHERE {' AND '.join(f'{m}__prob_low IS NOT NULL' for m in D.BASE_MODELS)}
"""


def blend_weighted(spark: SparkSession, root: str) -> DataFrame:
    """Final fixed-weight blend, with the self-trained model when the gate opens."""
    fin, used = _final(spark, root)
    return fin.where(D.has_models(D.ALL_MODELS)).select(
        "student_id", "is_labelled", *[F.col(f"final__{p}").alias(p) for p in P],
        F.lit(used).alias("self_trained_used"))


HAVE_ALL_SQL = " AND ".join(f"{m}__prob_low IS NOT NULL" for m in D.ALL_MODELS)

BLEND_WEIGHTED_SQL = WIDE_SQL + f"""
SELECT student_id, is_labelled, {', '.join(f'final__{p} AS {p}' for p in P)}, self_trained_used FROM fin
WHERE {HAVE_ALL_SQL}
"""


def predict_class(spark: SparkSession, root: str) -> DataFrame:
    """Predicted class of every stored probability row."""
    s = D.distinct_scores(read_table(spark, root, "fold_scores"))
    return s.select("student_id", "model", "fold", D.argmax([F.col(p) for p in P]).alias("predicted"))


PREDICT_CLASS_SQL = f"""
SELECT DISTINCT student_id, model, fold, {_argmax3('prob_low', 'prob_medium', 'prob_high')} AS predicted
FROM fold_scores
"""


def reweight_classes(spark: SparkSession, root: str, t1: float = 1.05, t2: float = 1.10) -> DataFrame:
    """Scale medium and high probabilities, renormalise and predict."""
    fin, _ = _final(spark, root)
    rw = D.reweight(D.vec("final"), F.lit(t1), F.lit(t2))
    return fin.where(D.has_models(D.ALL_MODELS)).select(
        "student_id", *[c.alias(p) for c, p in zip(rw, P)], D.argmax(rw).alias("predicted"))


REWEIGHT_CLASSES_SQL = WIDE_SQL + f""", rw AS (
  SELECT student_id, final__prob_low / (final__prob_low + final__prob_medium * 1.05 + final__prob_high * 1.1) AS prob_low,
         final__prob_medium * 1.05 / (final__prob_low + final__prob_medium * 1.05 + final__prob_high * 1.1) AS prob_medium,
         final__prob_high * 1.1 / (final__prob_low + final__prob_medium * 1.05 + final__prob_high * 1.1) AS prob_high
  FROM fin WHERE {HAVE_ALL_SQL}
)
SELECT student_id, prob_low, prob_medium, prob_high, {_argmax3('prob_low', 'prob_medium', 'prob_high')} AS predicted FROM rw
"""


def _grid(fin: DataFrame) -> DataFrame:
    lab = fin.where(D.has_models(D.ALL_MODELS) & F.col("is_labelled"))
    return D.multiplier_grid_scores(lab)


def tune_multipliers(spark: SparkSession, root: str) -> DataFrame:
    """Pooled macro F1 for each medium/high multiplier pair and the best pair."""
    fin, _ = _final(spark, root)
    scores = _grid(fin)
    best = scores.orderBy(F.desc("macro_f1"), "t1", "t2").limit(1).select(
        "t1", "t2", F.lit(True).alias("is_best"))
    return (scores.join(best, ["t1", "t2"], "left")
            .select(F.col("t1").alias("medium_multiplier"), F.col("t2").alias("high_multiplier"), "macro_f1",
                    F.coalesce("is_best", F.lit(False)).alias("is_best")))


def _grid_sql() -> str:
    g = ", ".join(f"({a}::DOUBLE, {b}::DOUBLE)" for a in D.MULTIPLIER_GRID for b in D.MULTIPLIER_GRID)
    return f""", grid(t1, t2) AS (VALUES {g}),
gp AS (
  SELECT t1, t2, dropout_risk, final__prob_low AS a, final__prob_medium * t1 AS b, final__prob_high * t2 AS c
  FROM fin, grid WHERE is_labelled AND {HAVE_ALL_SQL}
), gq AS (
  SELECT t1, t2, dropout_risk, {_argmax3('a / (a + b + c)', 'b / (a + b + c)', 'c / (a + b + c)')} AS predicted FROM gp
), gs AS {_macro_sql('gq', ['t1', 't2'])}
"""


TUNE_MULTIPLIERS_SQL = WIDE_SQL + _grid_sql() + """
SELECT t1 AS medium_multiplier, t2 AS high_multiplier, macro_f1,
       row_number() OVER (ORDER BY macro_f1 DESC, t1, t2) = 1 AS is_best FROM gs
"""


def submission(spark: SparkSession, root: str) -> DataFrame:
    """Final class per distinct unlabelled student after the tuned multipliers; null if any model is missing."""
    fin, _ = _final(spark, root)
    best = _grid(fin).orderBy(F.desc("macro_f1"), "t1", "t2").first()
    t1, t2 = (best["t1"], best["t2"]) if best is not None else (1.0, 1.0)
    rw = D.reweight(D.vec("final"), F.lit(t1), F.lit(t2))
    scored = fin.where(D.has_models(D.ALL_MODELS)).select("student_id", D.argmax(rw).alias("dropout_risk"), rw[2].alias("prob_high"))
    return _unlabelled_ids(spark, root).join(scored, "student_id", "left")


def submission_write(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the predictions CSV (header student_id,dropout_risk), replacing earlier output."""
    path = os.path.join(output_dir(spark, "submission", out), "predictions_csv")
    preds = submission(spark, root).select("student_id", "dropout_risk")
    write_predictions(preds, path)
    return spark.read.option("header", True).schema("student_id string, dropout_risk int").csv(path)


SUBMISSION_SQL = WIDE_SQL + _grid_sql() + """
, best AS (SELECT t1, t2 FROM gs ORDER BY macro_f1 DESC, t1, t2 LIMIT 1),
sc AS (
  SELECT student_id, final__prob_low AS a, final__prob_medium * best.t1 AS b, final__prob_high * best.t2 AS c
  FROM fin, best WHERE """ + HAVE_ALL_SQL + """
)
"""

SUBMISSION_WRITE_SQL = SUBMISSION_SQL + f"""
SELECT u.student_id, {_argmax3('a / (a + b + c)', 'b / (a + b + c)', 'c / (a + b + c)')}::INTEGER AS dropout_risk
FROM (SELECT DISTINCT student_id FROM unlabelled_students) u LEFT JOIN sc USING (student_id)
"""


def held_out_tuned_score(spark: SparkSession, root: str) -> DataFrame:
    """Macro F1 of the tuned decision on students that did not take part in the tuning.

    Each fold's multipliers are the best on the students of all other folds (1
    and 1 without any); the row without a fold scores all folds' predictions.
    """
    fin, _ = _final(spark, root)
    lab = (fin.where(D.has_models(D.ALL_MODELS) & F.col("is_labelled"))
           .select("dropout_risk", F.col("boost_a__fold").cast("int").alias("fold"), *D.vec("final")))
    return D.held_out_scores(lab)


def group_error_rates(spark: SparkSession, root: str) -> DataFrame:
    """Missed and wrongly raised high-risk flags by programme, campus, scholarship, residence and parents' education."""
    fin, _ = _final(spark, root)
    best = _grid(fin).orderBy(F.desc("macro_f1"), "t1", "t2").first()
    t1, t2 = (best["t1"], best["t2"]) if best is not None else (1.0, 1.0)
    flagged = D.argmax(D.reweight(D.vec("final"), F.lit(t1), F.lit(t2))) == 2
    scored = fin.where(D.has_models(D.ALL_MODELS) & F.col("is_labelled")).select(
        "student_id", (F.col("dropout_risk") == 2).alias("high"), flagged.alias("flagged"))
    groups = F.explode(F.array(*[F.struct(F.lit(c).alias("attribute"), norm_category(F.col(c)).alias("group_value"))
                                 for c in CATEGORY_COLUMNS])).alias("g")
    students = read_table(spark, root, "labelled_students").dropDuplicates(["student_id"])
    rows = scored.join(students.select("student_id", *CATEGORY_COLUMNS), "student_id").select("high", "flagged", groups)
    share = F.avg(F.col("flagged").cast("int"))
    return rows.groupBy("g.attribute", "g.group_value").agg(
        F.count(F.lit(1)).alias("students"), share.alias("flagged_share"),
        F.avg(F.when(F.col("high"), F.col("flagged").cast("int"))).alias("high_recall"),
        F.avg(F.when(~F.col("high"), F.col("flagged").cast("int"))).alias("false_alarm_rate"))


GROUP_ERROR_RATES_SQL = WIDE_SQL + _grid_sql() + f"""
, best AS (SELECT t1, t2 FROM gs ORDER BY macro_f1 DESC, t1, t2 LIMIT 1),
sc AS (
  SELECT student_id, dropout_risk = 2 AS high, final__prob_low AS a, final__prob_medium * best.t1 AS b,
         final__prob_high * best.t2 AS c
  FROM fin, best WHERE is_labelled AND {HAVE_ALL_SQL}
), fl AS (
  SELECT student_id, high, {_argmax3('a / (a + b + c)', 'b / (a + b + c)', 'c / (a + b + c)')} = 2 AS flagged FROM sc
), gr AS ({' UNION ALL '.join(
    f"SELECT DISTINCT student_id, '{c}' AS attribute, nullif(lower(regexp_replace({c}, '^\\s+|\\s+$', '', 'g')), '') AS group_value FROM labelled_students"
    for c in CATEGORY_COLUMNS)})
SELECT attribute, group_value, count(*) AS students, avg(flagged::INTEGER) AS flagged_share,
       avg(flagged::INTEGER) FILTER (WHERE high) AS high_recall,
       avg(flagged::INTEGER) FILTER (WHERE NOT high) AS false_alarm_rate
FROM fl JOIN gr USING (student_id) GROUP BY ALL
"""


def label_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Number of unlabelled students per predicted class, with display names."""
    preds = submission(spark, root).where(F.col("dropout_risk").isNotNull())
    names = F.create_map(*[x for k, v in D.CLASS_NAMES.items() for x in (F.lit(k), F.lit(v))])
    return (preds.groupBy("dropout_risk").agg(F.count(F.lit(1)).alias("students"))
            .select("dropout_risk", F.element_at(names, F.col("dropout_risk")).alias("class_name"), "students"))


LABEL_DISTRIBUTION_SQL = SUBMISSION_WRITE_SQL.replace(
    f"SELECT u.student_id, {_argmax3('a / (a + b + c)', 'b / (a + b + c)', 'c / (a + b + c)')}::INTEGER AS dropout_risk",
    f", sub AS (SELECT u.student_id, {_argmax3('a / (a + b + c)', 'b / (a + b + c)', 'c / (a + b + c)')}::INTEGER AS dropout_risk"
) .replace("LEFT JOIN sc USING (student_id)\n", "LEFT JOIN sc USING (student_id))\n") + """
SELECT dropout_risk, ['0-Low', '1-Medium', '2-High'][dropout_risk + 1] AS class_name, count(*) AS students
FROM sub WHERE dropout_risk IS NOT NULL GROUP BY dropout_risk
"""


def stack_features(spark: SparkSession, root: str) -> DataFrame:
    """The seven base models' vectors and classes side by side per student."""
    wide = _wide(spark, root).where(D.has_models(D.BASE_MODELS))
    cols = []
    for m in D.BASE_MODELS:
        v = D.vec(m)
        cols += [v[0].alias(f"{m}_low"), v[1].alias(f"{m}_medium"), v[2].alias(f"{m}_high"),
                 D.argmax(v).alias(f"{m}_class")]
    return wide.select("student_id", "is_labelled", *cols)


STACK_FEATURES_SQL = WIDE_SQL + "SELECT student_id, is_labelled, " + ", ".join(
    f"{m}__prob_low AS {m}_low, {m}__prob_medium AS {m}_medium, {m}__prob_high AS {m}_high, "
    f"{_argmax_sql(m)} AS {m}_class" for m in D.BASE_MODELS) + " FROM wide WHERE " + " AND ".join(
    f"{m}__prob_low IS NOT NULL" for m in D.BASE_MODELS)


def model_scoreboard(spark: SparkSession, root: str) -> DataFrame:
    """Macro F1 per model and fold, pooled per model, and for the blends."""
    fin, _ = _final(spark, root)
    lab = fin.where(F.col("is_labelled"))
    parts = []
    for m in D.ALL_MODELS:
        x = lab.where(F.col(f"{m}__prob_low").isNotNull()).select(
            F.lit(m).alias("name"), F.col(f"{m}__fold").alias("fold"), "dropout_risk",
            D.argmax(D.vec(m)).alias("predicted"))
        parts.append(x)
    bm = lab.where(D.has_models(D.BASE_MODELS)).select(
        F.lit("blend_mean").alias("name"), F.col("boost_a__fold").alias("fold"), "dropout_risk",
        D.argmax(D.vec("base")).alias("predicted"))
    parts.append(bm)
    pf = parts[0]
    for x in parts[1:]:
        pf = pf.unionByName(x)
    pf = pf.persist()
    per_fold = D.macro_f1(pf, ["name", "fold"]).join(
        pf.groupBy("name", "fold").agg(F.count(F.lit(1)).alias("students")), ["name", "fold"])
    pooled = D.macro_f1(pf, ["name"]).join(pf.groupBy("name").agg(F.count(F.lit(1)).alias("students")), "name")
    pooled = pooled.select("name", F.lit(None).cast("int").alias("fold"), "macro_f1", "students")
    blends = []
    for name, need, pre in (("stacked", D.BASE_MODELS + D.META_MODELS, "stacked"), ("final", D.ALL_MODELS, "final")):
        x = lab.where(D.has_models(need)).select(F.lit(name).alias("name"), "dropout_risk",
                                                 D.argmax(D.vec(pre)).alias("predicted"))
        blends.append(D.macro_f1(x, ["name"]).join(x.groupBy("name").agg(F.count(F.lit(1)).alias("students")), "name")
                      .select("name", F.lit(None).cast("int").alias("fold"), "macro_f1", "students"))
    out = per_fold.select("name", F.col("fold").cast("int"), "macro_f1", "students").unionByName(pooled)
    for b in blends:
        out = out.unionByName(b)
    return out


def _scoreboard_sql() -> str:
    parts = []
    for m in D.ALL_MODELS:
        parts.append(f"SELECT '{m}' AS name, {m}__fold AS fold, dropout_risk, {_argmax_sql(m)} AS predicted "
                     f"FROM fin WHERE is_labelled AND {m}__prob_low IS NOT NULL")
    have7 = " AND ".join(f"{m}__prob_low IS NOT NULL" for m in D.BASE_MODELS)
    have9 = " AND ".join(f"{m}__prob_low IS NOT NULL" for m in D.BASE_MODELS + D.META_MODELS)
    parts.append(f"SELECT 'blend_mean', boost_a__fold, dropout_risk, {_argmax_sql('base')} FROM fin "
                 f"WHERE is_labelled AND {have7}")
    return f""", pf AS ({' UNION ALL '.join(parts)}),
st AS (SELECT 'stacked' AS name, dropout_risk, {_argmax_sql('stacked')} AS predicted FROM fin WHERE is_labelled AND {have9}),
fi AS (SELECT 'final' AS name, dropout_risk, {_argmax_sql('final')} AS predicted FROM fin WHERE is_labelled AND {HAVE_ALL_SQL})
SELECT a.name, a.fold::INTEGER AS fold, a.macro_f1, n.students FROM {_macro_sql('pf', ['name', 'fold'])} a
JOIN (SELECT name, fold, count(*) AS students FROM pf GROUP BY 1, 2) n ON a.name = n.name AND a.fold IS NOT DISTINCT FROM n.fold
UNION ALL
SELECT a.name, NULL, a.macro_f1, n.students FROM {_macro_sql('pf', ['name'])} a JOIN (SELECT name, count(*) AS students FROM pf GROUP BY 1) n USING (name)
UNION ALL
SELECT a.name, NULL, a.macro_f1, (SELECT count(*) FROM st) FROM {_macro_sql('st', ['name'])} a
UNION ALL
SELECT a.name, NULL, a.macro_f1, (SELECT count(*) FROM fi) FROM {_macro_sql('fi', ['name'])} a
"""


MODEL_SCOREBOARD_SQL = WIDE_SQL + _scoreboard_sql()


def evaluation_report(spark: SparkSession, root: str) -> DataFrame:
    """Classification report of the final out-of-fold predictions before multipliers."""
    fin, _ = _final(spark, root)
    lab = fin.where(F.col("is_labelled") & D.has_models(D.ALL_MODELS)).select(
        "dropout_risk", D.argmax(D.vec("final")).alias("predicted"))
    return D.classification_report(lab)


def _report_sql() -> str:
    rows = []
    for c, name in D.REPORT_NAMES.items():
        rows.append(f"""SELECT '{name}' AS class_name,
  CASE WHEN count(*) FILTER (WHERE predicted = {c}) = 0 THEN 0.0 ELSE
    count(*) FILTER (WHERE predicted = {c} AND dropout_risk = {c}) / count(*) FILTER (WHERE predicted = {c}) END AS precision,
  CASE WHEN count(*) FILTER (WHERE dropout_risk = {c}) = 0 THEN 0.0 ELSE
    count(*) FILTER (WHERE predicted = {c} AND dropout_risk = {c}) / count(*) FILTER (WHERE dropout_risk = {c}) END AS recall,
  CASE WHEN count(*) FILTER (WHERE predicted = {c} OR dropout_risk = {c}) = 0 THEN 0.0 ELSE
    2.0 * count(*) FILTER (WHERE predicted = {c} AND dropout_risk = {c}) /
    (count(*) FILTER (WHERE predicted = {c}) + count(*) FILTER (WHERE dropout_risk = {c})) END AS f1,
  count(*) FILTER (WHERE dropout_risk = {c}) AS support FROM ev""")
    return f""", ev AS (
  SELECT dropout_risk, {_argmax_sql('final')} AS predicted FROM fin WHERE is_labelled AND {HAVE_ALL_SQL}
), cls AS ({' UNION ALL '.join(rows)})
SELECT * FROM cls
UNION ALL SELECT 'accuracy', NULL, NULL, (SELECT avg(CASE WHEN dropout_risk = predicted THEN 1.0 ELSE 0.0 END) FROM ev),
                 (SELECT count(*) FROM ev)
UNION ALL SELECT 'macro avg', avg(precision), avg(recall), avg(f1), sum(support) FROM cls
UNION ALL SELECT 'weighted avg', sum(precision * support) / sum(support), sum(recall * support) / sum(support),
                 sum(f1 * support) / sum(support), sum(support) FROM cls
"""


EVALUATION_REPORT_SQL = WIDE_SQL + _report_sql()


def intervention_watchlist(spark: SparkSession, root: str) -> DataFrame:
    """High-risk unlabelled students with note risk words and attendance decline as evidence."""
    high = submission(spark, root).where(F.col("dropout_risk") == 2).select("student_id", "prob_high")
    terms = X.keyword_terms(read_table(spark, root, "keyword_lexicon"))
    docs = X.documents(read_table(spark, root, "counsellor_notes").join(high.select("student_id"), "student_id",
                                                                          "left_semi"))
    hits = X.keyword_hits(docs, terms).select("student_id", "risk_hits")
    rows = S.distinct_rows(read_table(spark, root, "attendance_log").join(high.select("student_id"), "student_id",
                                                                           "left_semi"))
    decline = S.semester_decline(rows).select("student_id", "sem_decline", "is_declining")
    return (high.join(hits, "student_id", "left").join(decline, "student_id", "left")
            .select("student_id", "prob_high", "risk_hits", "sem_decline", "is_declining"))


INTERVENTION_WATCHLIST_SQL = SUBMISSION_SQL + f"""
, sub AS (
  SELECT u.student_id, {_argmax3('a / (a + b + c)', 'b / (a + b + c)', 'c / (a + b + c)')}::INTEGER AS cls,
         c / (a + b + c) AS prob_high
  FROM (SELECT DISTINCT student_id FROM unlabelled_students) u JOIN sc USING (student_id)
), docs AS (
  SELECT student_id, string_agg(coalesce(note_text, ''), ' ' ORDER BY note_id) AS d
  FROM (SELECT DISTINCT * FROM counsellor_notes) GROUP BY student_id
), hits AS (
  SELECT student_id, count(*) FILTER (WHERE polarity = 'risk' AND contains(lower(d), term))::INTEGER AS risk_hits
  FROM docs, keyword_lexicon GROUP BY student_id
), ser AS (
  SELECT DISTINCT log_id, student_id, semester,
         CASE WHEN isnan(attendance_pct) OR attendance_pct < 0 OR attendance_pct > 1 THEN NULL ELSE attendance_pct END AS v
  FROM attendance_log WHERE student_id IS NOT NULL
), sm AS (SELECT student_id, semester, avg(v) AS m FROM ser GROUP BY 1, 2),
dec AS (
  SELECT student_id, arg_min(m, semester) - arg_max(m, semester) AS sem_decline
  FROM sm GROUP BY 1
)
SELECT sub.student_id, sub.prob_high, hits.risk_hits, dec.sem_decline,
       CASE WHEN dec.student_id IS NULL THEN NULL WHEN round(dec.sem_decline, 9) > 0 THEN 1 ELSE 0 END AS is_declining
FROM sub LEFT JOIN hits USING (student_id) LEFT JOIN dec USING (student_id)
WHERE sub.cls = 2
"""
