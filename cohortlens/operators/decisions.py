"""Blends, decisions and metrics over stored class probabilities.

Probabilities are kept long, one row per ``(key, model, fold)`` with three
class columns. A model's *vector* for a labelled entity is its out-of-fold
row; for any other entity it is the mean over that model's fold models.
Wide layouts are built with conditional aggregation on the key, so every step
is a group-by with map-side partial aggregation; metrics reduce to confusion
counts, a table of at most (groups x classes x classes) rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

KEY = "student_id"
LABEL = "dropout_risk"
PROBS = ("prob_low", "prob_medium", "prob_high")
BASE_MODELS = ("boost_a", "boost_b", "boost_c", "boost_d", "boost_e", "extra_trees", "forest")
META_MODELS = ("meta_boost", "meta_linear")
SELF_MODEL = "self_trained"
ALL_MODELS = BASE_MODELS + META_MODELS + (SELF_MODEL,)
STACK_WEIGHTS = (("base", 0.40), ("meta_boost", 0.35), ("meta_linear", 0.25))
SELF_WEIGHT = 0.30
CONFIDENCE = 0.85
MIN_PSEUDO = 100
MULTIPLIER_GRID = (0.90, 0.95, 1.00, 1.05, 1.10)
CLASS_NAMES = {0: "0-Low", 1: "1-Medium", 2: "2-High"}
REPORT_NAMES = {0: "Low Risk", 1: "Medium Risk", 2: "High Risk"}


def distinct_scores(scores: DataFrame, key: str = KEY) -> DataFrame:
    """Rows once per (key, model, fold); repeats are exact copies."""
    return scores.dropDuplicates([key, "model", "fold"])


def labelled_keys(labelled: DataFrame, key: str = KEY, label: str = LABEL) -> DataFrame:
    return labelled.select(key, label).dropDuplicates([key])


def model_vectors(scores: DataFrame, labelled: DataFrame, key: str = KEY, label: str = LABEL) -> DataFrame:
    """One vector per (key, model): the row for labelled keys, the fold mean otherwise."""
    lab = labelled_keys(labelled, key, label).withColumn("is_labelled", F.lit(True))
    s = distinct_scores(scores, key).join(lab, key, "left")
    return (s.groupBy(key, "model")
            .agg(*[F.avg(p).alias(p) for p in PROBS],
                 F.count(F.lit(1)).alias("folds"), F.min("fold").alias("fold"),
                 F.coalesce(F.max("is_labelled"), F.lit(False)).alias("is_labelled"),
                 F.max(label).alias(label)))


def wide_vectors(vectors: DataFrame, models=ALL_MODELS, key: str = KEY, label: str = LABEL) -> DataFrame:
    """One row per key with ``<model>_<prob>`` columns, ``<model>_fold`` and presence counts."""
    aggs = [F.max("is_labelled").alias("is_labelled"), F.max(label).alias(label)]
    for m in models:
        is_m = F.col("model") == m
        aggs += [F.max(F.when(is_m, F.col(p))).alias(f"{m}__{p}") for p in PROBS]
        aggs.append(F.max(F.when(is_m, F.col("fold"))).alias(f"{m}__fold"))
    return vectors.where(F.col("model").isin(list(models))).groupBy(key).agg(*aggs)


def has_models(models) -> Column:
    """True when every listed model has a vector for the row."""
    out = F.lit(True)
    for m in models:
        out = out & F.col(f"{m}__{PROBS[0]}").isNotNull()
    return out


def vec(prefix: str) -> list[Column]:
    return [F.col(f"{prefix}__{p}") for p in PROBS]


def mean_vec(models) -> list[Column]:
    out = []
    for p in PROBS:
        total = F.col(f"{models[0]}__{p}")
        for m in models[1:]:
            total = total + F.col(f"{m}__{p}")
        out.append(total / len(models))
    return out


def with_blends(wide: DataFrame, use_self: bool | None = None) -> DataFrame:
    """Add ``base``, ``stacked`` and (when ``use_self``) ``final`` vectors."""
    base = mean_vec(BASE_MODELS)
    out = wide.select("*", *[b.alias(f"base__{p}") for b, p in zip(base, PROBS)])
    stacked = [F.lit(STACK_WEIGHTS[0][1]) * F.col(f"base__{p}")
               + F.lit(STACK_WEIGHTS[1][1]) * F.col(f"meta_boost__{p}")
               + F.lit(STACK_WEIGHTS[2][1]) * F.col(f"meta_linear__{p}") for p in PROBS]
    out = out.select("*", *[s.alias(f"stacked__{p}") for s, p in zip(stacked, PROBS)])
    if use_self is not None:
        if use_self:
            final = [F.lit(1 - SELF_WEIGHT) * F.col(f"stacked__{p}") + F.lit(SELF_WEIGHT) * F.col(f"{SELF_MODEL}__{p}")
                     for p in PROBS]
        else:
            final = [F.col(f"stacked__{p}") for p in PROBS]
        out = out.select("*", *[f.alias(f"final__{p}") for f, p in zip(final, PROBS)])
    return out


def top_prob(cols: list[Column]) -> Column:
    return F.greatest(*cols)


def argmax(cols: list[Column]) -> Column:
    """Class of the largest probability; the lowest class wins ties."""
    a, b, c = cols
    return (F.when(a.isNull() | b.isNull() | c.isNull(), F.lit(None).cast("int"))
            .when((a >= b) & (a >= c), F.lit(0)).when(b >= c, F.lit(1)).otherwise(F.lit(2)))


def confident(prefix: str = "stacked", threshold: float = CONFIDENCE) -> Column:
    """Top probability at or above the threshold (rounded so an exact tie is kept)."""
    return F.round(top_prob(vec(prefix)), 9) >= threshold


def reweight(cols: list[Column], t1: Column | float, t2: Column | float) -> list[Column]:
    w = [cols[0], cols[1] * t1, cols[2] * t2]
    total = w[0] + w[1] + w[2]
    return [x / total for x in w]


def macro_f1(pairs: DataFrame, by: list[str], label: str = LABEL, pred: str = "predicted",
             weight: str | None = None) -> DataFrame:
    """Macro F1 per group over classes present as label or prediction; ``weight`` names a column of row counts."""
    conf = pairs.groupBy(*by, label, pred).agg((F.sum(weight) if weight else F.count(F.lit(1))).alias("n"))
    parts = F.when(F.col(label) == F.col(pred),
                   F.array(F.struct(F.col(label).alias("c"), F.col("n").alias("tp"),
                                    F.lit(0).cast("long").alias("fp"), F.lit(0).cast("long").alias("fn"))))\
        .otherwise(F.array(
            F.struct(F.col(pred).alias("c"), F.lit(0).cast("long").alias("tp"), F.col("n").alias("fp"),
                     F.lit(0).cast("long").alias("fn")),
            F.struct(F.col(label).alias("c"), F.lit(0).cast("long").alias("tp"), F.lit(0).cast("long").alias("fp"),
                     F.col("n").alias("fn"))))
    per_class = (conf.select(*by, F.explode(parts).alias("x")).select(*by, "x.*")
                 .groupBy(*by, "c").agg(F.sum("tp").alias("tp"), F.sum("fp").alias("fp"), F.sum("fn").alias("fn")))
    f1 = 2 * F.col("tp") / (2 * F.col("tp") + F.col("fp") + F.col("fn"))
    # Summed in the order of the classes: equal predictions give exactly equal scores, so ties are seen.
    scores = per_class.groupBy(*by).agg(F.array_sort(F.collect_list(F.struct("c", f1.alias("f1")))).alias("f1s"))
    total = F.aggregate("f1s.f1", F.lit(0.0), lambda a, x: a + x)
    return scores.select(*by, (total / F.size("f1s")).alias("macro_f1"))


def classification_report(pairs: DataFrame, label: str = LABEL, pred: str = "predicted",
                          classes=(0, 1, 2), names=REPORT_NAMES) -> DataFrame:
    """Per-class precision, recall, F1 and support, accuracy, macro and weighted averages."""
    agg = []
    for c in classes:
        agg += [F.count_if((F.col(label) == c) & (F.col(pred) == c)).alias(f"tp{c}"),
                F.count_if((F.col(label) != c) & (F.col(pred) == c)).alias(f"fp{c}"),
                F.count_if((F.col(label) == c) & (F.col(pred) != c)).alias(f"fn{c}")]
    agg += [F.count(F.lit(1)).alias("total"), F.count_if(F.col(label) == F.col(pred)).alias("correct")]
    counts = pairs.agg(*agg)

    def ratio(n, d):
        return F.when(d > 0, n / d).otherwise(F.lit(0.0))

    rows = []
    for c in classes:
        tp, fp, fn = F.col(f"tp{c}"), F.col(f"fp{c}"), F.col(f"fn{c}")
        rows.append(F.struct(F.lit(names[c]).alias("class_name"), ratio(tp, tp + fp).alias("precision"),
                             ratio(tp, tp + fn).alias("recall"), ratio(2 * tp, 2 * tp + fp + fn).alias("f1"),
                             (tp + fn).alias("support")))
    per = counts.select(F.array(*rows).alias("r"), "total", "correct")
    cls = per.select(F.explode("r").alias("x"), "total", "correct").select("x.*", "total", "correct")
    summary = cls.agg(
        F.avg("precision").alias("mp"), F.avg("recall").alias("mr"), F.avg("f1").alias("mf"),
        (F.sum(F.col("precision") * F.col("support")) / F.sum("support")).alias("wp"),
        (F.sum(F.col("recall") * F.col("support")) / F.sum("support")).alias("wr"),
        (F.sum(F.col("f1") * F.col("support")) / F.sum("support")).alias("wf"),
        F.max("total").alias("total"), F.max("correct").alias("correct"))
    extra = summary.select(F.explode(F.array(
        F.struct(F.lit("accuracy").alias("class_name"), F.lit(None).cast("double").alias("precision"),
                 F.lit(None).cast("double").alias("recall"), ratio(F.col("correct"), F.col("total")).alias("f1"),
                 F.col("total").alias("support")),
        _report_row("macro avg", "mp", "mr", "mf"),
        _report_row("weighted avg", "wp", "wr", "wf"))).alias("x")
    ).select("x.*")
    return cls.select("class_name", "precision", "recall", "f1", F.col("support").cast("long")).unionByName(
        extra.select("class_name", "precision", "recall", "f1", F.col("support").cast("long")))


def _report_row(name: str, p: str, r: str, f: str) -> Column:
    return F.struct(F.lit(name).alias("class_name"), F.col(p).alias("precision"), F.col(r).alias("recall"),
                    F.col(f).alias("f1"), F.col("total").alias("support"))


def multiplier_grid_scores(final: DataFrame, label: str = LABEL, grid=MULTIPLIER_GRID) -> DataFrame:
    """Pooled macro F1 for every (medium, high) multiplier pair of the grid.

    The grid is a fixed parameter (25 pairs), inlined as a literal array and
    exploded per row, so the work is linear in the rows and a single
    confusion-count aggregate serves all pairs.
    """
    pairs = F.array(*[F.struct(F.lit(float(a)).alias("t1"), F.lit(float(b)).alias("t2"))
                      for a in grid for b in grid])
    x = final.select(label, *vec("final"), F.explode(pairs).alias("g")).select("*", "g.t1", "g.t2")
    rw = reweight(vec("final"), F.col("t1"), F.col("t2"))
    scored = x.select("t1", "t2", label, argmax(rw).alias("predicted"))
    return macro_f1(scored, ["t1", "t2"], label)


def held_out_scores(final: DataFrame, label: str = LABEL, grid=MULTIPLIER_GRID) -> DataFrame:
    """Per fold the best multipliers on the other folds, and the macro F1 they reach on the fold itself.

    ``final`` has the label, ``fold`` and the final vector. Rows are reduced to
    confusion counts per fold and multiplier pair at once; every later step works
    on that table of at most folds x pairs x 9 rows.
    """
    pairs = F.array(*[F.struct(F.lit(float(a)).alias("t1"), F.lit(float(b)).alias("t2")) for a in grid for b in grid])
    tried = final.select(label, "fold", *vec("final"), F.explode(pairs).alias("g")).select("*", "g.t1", "g.t2")
    counts = (tried.withColumn("predicted", argmax(reweight(vec("final"), F.col("t1"), F.col("t2"))))
              .groupBy("fold", "t1", "t2", label, "predicted").agg(F.count(F.lit(1)).alias("n")))
    # Every fold has rows for every pair, so each pair's folds are all folds.
    folds = F.collect_set("fold").over(Window.partitionBy("t1", "t2"))
    others = (counts.withColumn("folds", folds)
              .withColumn("held_out", F.explode(F.array_except("folds", F.array("fold")))))
    scores = macro_f1(others, ["held_out", "t1", "t2"], label, weight="n")
    order = F.struct(-F.col("macro_f1"), "t1", "t2")
    best = scores.groupBy("held_out").agg(F.min_by(F.struct("t1", "t2"), order).alias("best"))
    chosen = final.select("fold").distinct().join(best, F.col("fold") == F.col("held_out"), "left").select(
        "fold", F.coalesce("best.t1", F.lit(1.0)).alias("t1"),
        F.coalesce("best.t2", F.lit(1.0)).alias("t2"))
    own = counts.join(chosen, ["fold", "t1", "t2"])
    sizes = own.groupBy("fold", "t1", "t2").agg(F.sum("n").alias("students"))
    per_fold = macro_f1(own, ["fold"], label, weight="n").join(sizes, "fold").select(
        "fold", F.col("t1").alias("medium_multiplier"), F.col("t2").alias("high_multiplier"), "macro_f1", "students")
    total = own.withColumn("all", F.lit(True))
    none = F.lit(None)
    pooled = macro_f1(total, ["all"], label, weight="n").join(
        total.groupBy("all").agg(F.sum("n").alias("students")), "all").select(
        none.cast("int").alias("fold"), none.cast("double").alias("medium_multiplier"),
        none.cast("double").alias("high_multiplier"), "macro_f1", "students")
    return per_fold.unionByName(pooled)
