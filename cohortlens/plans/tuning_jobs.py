"""Choosing how to train: the number of boosting rounds, and the settings of tree models."""

from __future__ import annotations

import math
import os
import re
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.operators import decisions as D
from cohortlens.operators import many_fits as M
from cohortlens.plans.learners import (CLASSES, FITS_AT_ONCE, KEY, LABEL, FittedModel, Preset, fit, fit_folds,
                                       fit_rows, record_matrix, with_class_weights)
from cohortlens.plans.record_jobs import assign_folds, output_dir

ROUNDS = "fold int, rounds_run int, best_round int, validation_logloss double"
#: Every fifth training row, by rank within its class, only measures the rounds.
INNER_FOLDS, INNER_SEED = 5, 99
#: Range of each setting: lowest and highest value, and how values are drawn.
SETTINGS = {"rounds": (10, 40, "integer"), "max_depth": (3, 9, "integer"), "min_leaf": (1, 30, "log"),
            "feature_sample": (0.3, 1.0, "uniform")}


def staged_losses(model: FittedModel, held: DataFrame) -> np.ndarray:
    """Mean log loss on ``held`` after every boosting round, from one pass over its rows.

    A row's leaf in every tree tells what each round adds to the score of a
    class, so no shorter model is fitted or applied.
    """
    leaves, rows = [], held.select(LABEL, "fv")
    for k, m in zip(CLASSES, model.models):
        leaves.append([w * np.array(re.findall(r"Predict: (\S+)", t.toDebugString), float) for t, w in zip(m.trees, m.treeWeights)])
        rows = m.setFeaturesCol("fv").setLeafCol(f"leaf{k}").setPredictionCol(f"p{k}").setProbabilityCol(f"q{k}").setRawPredictionCol(
            f"r{k}").transform(rows).drop(f"p{k}", f"q{k}", f"r{k}")

    def losses(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            chance = []
            for k, own in zip(CLASSES, leaves):
                at = batch.column(f"leaf{k}").flatten().to_numpy().reshape(batch.num_rows, -1).astype(int)
                score = np.cumsum(np.stack([values[at[:, i]] for i, values in enumerate(own)], axis=1), axis=1)
                chance.append(1 / (1 + np.exp(-2 * score)))
            right = np.take_along_axis(np.stack(chance), batch.column(LABEL).to_numpy()[None, :, None], 0)[0]
            loss = -np.log(np.maximum(right / sum(chance), 1e-15)).sum(axis=0)
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(loss))), pa.array(loss), pa.array(np.full(len(loss), batch.num_rows))],
                                             names=["round", "loss", "n"])

    rows = rows.select(LABEL, *[vector_to_array(F.col(f"leaf{k}")).alias(f"leaf{k}") for k in CLASSES])
    curve = rows.mapInArrow(losses, "round long, loss double, n long").groupBy("round").agg((F.sum("loss") / F.sum("n")).alias("loss"))
    return np.array([r.loss for r in curve.orderBy("round").collect()])


def losses_of_folds(held: DataFrame, models: list[M.PackedModel]) -> list[np.ndarray]:
    """Mean log loss after every round for the model of each fold, on the rows of ``held`` outside its fold."""
    def losses(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        opened = [m.opened() for m in models]
        for batch in batches:
            if not batch.num_rows:
                continue
            x = batch.column("x").flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)
            fold, label = (batch.column(c).to_numpy() for c in ("fold", "label"))
            for f, parts in enumerate(opened):
                own = fold != f
                bins, truth, loss = M.places(x[own], models[f].cuts), label[own], []
                for scores in zip(*[M.boosted_scores(p, bins) for p in parts]):
                    chance = 1 / (1 + np.exp(-np.stack(scores)))
                    right = chance[truth, np.arange(len(truth))] / chance.sum(axis=0)
                    loss.append(-np.log(np.maximum(right, 1e-15)).sum())
                yield pa.RecordBatch.from_pydict({"model": np.full(len(loss), f), "round": np.arange(len(loss)), "loss": np.array(loss),
                                                  "n": np.full(len(loss), len(truth))})

    curve = fit_rows(held).mapInArrow(losses, "model long, round long, loss double, n long").groupBy("model", "round").agg(
        (F.sum("loss") / F.sum("n")).alias("loss")).orderBy("model", "round").collect()
    return [np.array([r.loss for r in curve if r.model == f]) for f in range(len(models))]


def stop_early(losses: np.ndarray, patience: int) -> tuple[int, int, float]:
    """Rounds run, best round (both from 1) and its loss, if training ends ``patience`` rounds after the best."""
    best = 0
    for i, loss in enumerate(losses):
        if loss < losses[best]:
            best = i
        if i - best >= patience:
            break
    return i + 1, best + 1, float(losses[best])


def rounds_per_fold(data: DataFrame, preset: Preset, patience: int, folds: int) -> list[tuple[int, int, int, float]]:
    """For each fold of ``student_id, dropout_risk, fv``: when boosting on its training rows should stop.

    Rounds are judged on a part of the training rows that the model doesn't see,
    never on the fold itself.
    """
    rows = data.join(assign_folds(data.select(KEY, LABEL), folds).select(KEY, "fold"), KEY).join(
        assign_folds(data.select(KEY, LABEL), INNER_FOLDS, INNER_SEED).select(KEY, F.col("fold").alias("inner")), KEY).persist()

    seen = rows.where("inner > 0")
    n = seen.count()
    if 0 < n <= M.FIT_ROWS:
        fitted = M.fit_all(fit_rows(seen), n, [M.Fit("rounds", f, preset) for f in range(folds)])
        curves = losses_of_folds(rows.where("inner = 0"), [fitted["rounds", f] for f in range(folds)])
        rows.unpersist()
        return [(f, *stop_early(c, patience)) for f, c in enumerate(curves)]

    def one(f: int) -> tuple[int, int, int, float]:
        train = rows.where(F.col("fold") != f)
        model = fit(with_class_weights(train.where("inner > 0").select(KEY, LABEL, "fv")), preset)
        return f, *stop_early(staged_losses(model, train.where("inner = 0")), patience)

    with ThreadPoolExecutor(FITS_AT_ONCE) as pool:
        found = list(pool.map(one, range(folds)))
    rows.unpersist()
    return found


def boosting_rounds(spark: SparkSession, root: str, preset: Preset = Preset("boosted", 20, 0.2, 4, 15, 0.75, "0.75"),
                    patience: int = 5, folds: int = 5) -> DataFrame:
    """The number of boosting rounds at which each fold's validation loss is lowest."""
    data = record_matrix(spark, root).where("is_labelled").select(KEY, LABEL, "fv")
    return spark.createDataFrame(rounds_per_fold(data, preset, patience, folds), ROUNDS)


def draw_settings(trials: int, seed: int, ranges: dict[str, tuple] = SETTINGS) -> list[dict[str, float]]:
    """Settings of every trial; the first trials stay the same when more are asked for."""
    rng, out = np.random.default_rng(seed), []
    for _ in range(trials):
        drawn = {}
        for name, (low, high, kind) in ranges.items():
            u = rng.random()
            drawn[name] = (int(low + u * (high - low + 1)) if kind == "integer" else
                           math.exp(math.log(low) + u * math.log(high / low)) if kind == "log" else low + u * (high - low))
        out.append(drawn)
    return out


def search_forest_settings(spark: SparkSession, root: str, out: str | None = None, trials: int = 6, folds: int = 3,
                           seed: int = 42) -> DataFrame:
    """Random search of forest settings by the mean macro F1 over folds; the best trial is marked.

    With ``out``, a rerun continues after the last finished fold of the last trial.
    """
    base, drawn = output_dir(spark, "search_forest_settings", out), draw_settings(trials, seed)
    data = record_matrix(spark, root).where("is_labelled").select(KEY, LABEL, "fv")
    data = data.join(assign_folds(data.select(KEY, LABEL), folds).select(KEY, "fold"), KEY)
    presets = {f"trial_{i}": Preset("forest", d["rounds"], max_depth=d["max_depth"], min_leaf=round(d["min_leaf"]),
                                    feature_sample=str(d["feature_sample"])) for i, d in enumerate(drawn)}
    scores = fit_folds(spark, data, data.limit(0), presets, os.path.join(base, "trials"), folds)
    pairs = scores.join(data.select(KEY, LABEL), KEY).select("model", "fold", LABEL, D.argmax([F.col(p) for p in D.PROBS]).alias("predicted"))
    mean = {r.model: r.f1 for r in D.macro_f1(pairs, ["model", "fold"]).groupBy("model").agg(F.avg("macro_f1").alias("f1")).collect()}
    best = max(range(trials), key=lambda i: (mean[f"trial_{i}"], -i))
    rows = [(i, d["rounds"], d["max_depth"], round(d["min_leaf"]), d["feature_sample"], mean[f"trial_{i}"], i == best) for i, d in enumerate(drawn)]
    return spark.createDataFrame(rows, "trial int, rounds int, max_depth int, min_leaf int, feature_sample double, cv_macro_f1 double, is_best boolean")
