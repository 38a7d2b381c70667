"""Neighbours, oversampling, quantiles and distances of distributions against plain versions."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from cohortlens.operators import distributions, neighbours
from cohortlens.plans import neighbour_jobs


def plain_nearest(queries, data, k):
    out = []
    for i, q in queries:
        away = sorted((round(float(np.sqrt(((np.array(q) - np.array(x)) ** 2).sum())), 6), j) for j, x in data if j != i)
        out += [(i, r + 1, j, d) for r, (d, j) in enumerate(away[:k])]
    return sorted(out)


@pytest.mark.parametrize("block", [20_000, 7])
def test_neighbours_equal_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(neighbours, "BLOCK_ROWS", block)
    monkeypatch.setattr(neighbours, "PIVOTS", 9)
    rng = np.random.default_rng(2)
    rows = [(f"s{i}", [float(x) for x in rng.integers(0, 6, 3) + 40 * (i % 4)]) for i in range(200)]
    few, other = rows[:3], [(f"q{i}", [float(x) for x in rng.normal(60, 50, 3)]) for i in range(40)]
    schema = "id string, point array<double>"
    for queries, data in ((rows, rows), (other, rows), (rows, few), (few[:1], few[:1])):
        got = neighbours.nearest(spark.createDataFrame(queries, schema), spark.createDataFrame(data, schema), 5).collect()
        assert sorted(map(tuple, got)) == plain_nearest(queries, data, 5)


def test_cells_stay_small_and_find_the_same_neighbours(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "CELL_ROWS", 25)
    rng = np.random.default_rng(5)
    rows = [(f"s{i}", [float(x) for x in rng.normal(size=3)]) for i in range(390)] + [(f"t{i}", [1.0, 1.0, 1.0]) for i in range(10)]
    points = np.array([p for _, p in rows])
    assert np.bincount(neighbours.cells(points, *neighbours.cut_tree(points, 4))).max() <= 35
    frame = spark.createDataFrame(rows, "id string, point array<double>")
    assert sorted(map(tuple, neighbours.nearest(frame, frame, 5).collect())) == plain_nearest(rows, rows, 5)


def test_similar_students(spark, sf001):
    got = neighbour_jobs.similar_students(spark, sf001).toPandas()
    new = spark.read.parquet(f"{sf001}/unlabelled_students.parquet").select("student_id").distinct().count()
    assert len(got) == 5 * new and got.neighbour_risk.notna().all()
    assert got.sort_values("neighbour_rank").groupby("student_id").distance.apply(lambda d: d.is_monotonic_increasing).all()


def test_oversampled_rows_lie_between_neighbours(spark):
    rng = np.random.default_rng(3)
    rows = [(f"s{i}", c, [float(x) for x in rng.normal(c * 10, 1, 2)]) for i, c in enumerate([0] * 40 + [1] * 12 + [2] * 1)]
    frame = spark.createDataFrame(rows, "student_id string, dropout_risk int, features array<double>")
    got = neighbour_jobs.oversample(frame).collect()
    assert sorted(tuple(r)[:3] for r in got if not r.is_synthetic) == sorted(rows)
    assert all(sum(r.dropout_risk == c for r in got) == 40 for c in range(3))
    own = {c: [(i, x) for i, k, x in rows if k == c] for c in range(3)}
    near = {c: plain_nearest(own[c], own[c], 5) for c in range(3)}
    for r in (r for r in got if r.is_synthetic):
        place, at = dict(own[r.dropout_risk]), np.array(r.features)
        segments = [(place[i], place[j]) for i, _, j, _ in near[r.dropout_risk]] or [(x, x) for x in place.values()]
        gaps = [math.dist(a, at) + math.dist(at, b) - math.dist(a, b) for a, b in segments]
        assert r.student_id is None and min(gaps) < 1e-9


def test_quantiles_and_gaps_of_odd_columns(spark):
    rng = np.random.default_rng(4)
    values = [(float(a), None if b < 3 else int(b), None) for a, b in zip(rng.normal(size=3000), rng.integers(0, 9, 3000))]
    values += [(math.nan, 5, None)] * 50
    frame = spark.createDataFrame(values, "a double, b int, c double")
    got = distributions.exact_quantiles(frame, ["a", "b", "c"], [0.1, 0.5, 1.0])
    a, b = [v[0] for v in values if not math.isnan(v[0])], [v[1] for v in values if v[1] is not None]
    assert got["c"] is None
    for name, own in (("a", a), ("b", b)):
        assert got[name] == pytest.approx(np.quantile(own, [0.1, 0.5, 1.0]), rel=1e-12)
    other = frame.where("b > 4")
    there, back = ({r["column"]: r.distance for r in distributions.largest_gaps(x, y, ["a", "b", "c"]).collect()}
                   for x, y in ((frame, other), (other, frame)))
    assert there == back and there["b"] == pytest.approx(sum(x <= 4 for x in b) / len(b)) and "c" not in there
    assert all(r.distance == 0 for r in distributions.largest_gaps(frame, frame.orderBy(F.desc("a")), ["a", "b"]).collect())
