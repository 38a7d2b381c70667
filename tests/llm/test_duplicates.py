"""Near-duplicate documents, repeated passages and similar vectors against brute force."""

import hashlib
import random

import numpy as np
import pytest

import corpus_pipeline
from cohortlens.llm import embedding_links, near_duplicates, passages, skew
from cohortlens.llm.components import connected_components

DOCS = "doc_id long, text string"


def invented_documents(seed: int) -> list[tuple]:
    """Made-up texts with copies, edited copies and shared passages."""
    rng = random.Random(seed)
    some = lambda n: [f"w{rng.randrange(4000)}" for _ in range(n)]
    passage, rows = some(30), []
    for i in range(60):
        base = some(rng.choice([3, 5, 40, 120, 400]))
        if i % 3 == 0:
            base = base + passage + some(20)
        rows.append(" ".join(base))
        for _ in range(rng.choice([0, 0, 1, 6])):
            copy = list(base)
            for _ in range(rng.choice([0, 1, 2, 5])):
                copy[rng.randrange(len(copy))] = "edited"
            rows.append(rng.choice([" ", "\n", "  "]).join(copy).upper() if rng.random() < 0.2 else " ".join(copy))
    rng.shuffle(rows)
    return [(i * 3, t) for i, t in enumerate(rows)] + [(9001, None), (9002, ""), (9003, " \t\n"), (9004, "One"), (9005, "one")]


def shingles(text):
    own = (text or "").encode().lower().split()
    return {tuple(own[i:i + 5]) for i in range(max(1, len(own) - 4))} if own else set()


def lowest_reachable(ids, linked):
    low = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            m = min(low[a], low[b])
            changed |= low[a] != m or low[b] != m
            low[a] = low[b] = m
    return low


@pytest.mark.parametrize("join_bucket, key_rows, percent", [(64, 100_000, 85), (1, 2, 85), (64, 2, 80), (1, 100_000, 80)])
def test_near_duplicates_match_all_pairs(spark, monkeypatch, join_bucket, key_rows, percent):
    # With the smaller limits, every open bucket is compared in blocks, and rows that share a key are dealt to several tasks.
    monkeypatch.setattr(near_duplicates, "JOIN_BUCKET", join_bucket)
    monkeypatch.setattr(skew, "KEY_ROWS", key_rows)
    rows = invented_documents(1)
    sets = {i: shingles(t) for i, t in rows}
    linked = [(a, b) for a in sets for b in sets if a < b and sets[a] and sets[b]
              and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    low = lowest_reachable(sets, linked)
    got = near_duplicates.group_documents(spark.createDataFrame(rows, DOCS), percent).collect()
    assert {(r.doc_id, r.n_shingles, r.component_id, r.kept) for r in got} == {
        (i, len(s), low[i], low[i] == i) for i, s in sets.items()}


@pytest.mark.parametrize("key_rows", [1, 7, 100_000])
def test_components_of_hubs_and_chains(spark, monkeypatch, key_rows):
    monkeypatch.setattr(skew, "KEY_ROWS", key_rows)
    rng = random.Random(3)
    edges = [(50, i) for i in range(51, 90)] + [(i, i + 1) for i in range(100, 130)] + [(120, 70), (7, 7), (None, 3), (51, 50)]
    edges += [(rng.randrange(200, 300), rng.randrange(200, 300)) for _ in range(60)]
    got = connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    real = [(a, b) for a, b in edges if a is not None and a != b]
    assert sorted(map(tuple, got)) == sorted(lowest_reachable({i for e in real for i in e}, real).items())


def test_rows_of_a_frequent_key_are_dealt_to_several_tasks(spark, monkeypatch):
    monkeypatch.setattr(skew, "KEY_ROWS", 10)
    rows = spark.createDataFrame([(1, i) for i in range(95)] + [(2, 1), (3, 1)], "k long, v long")
    facts = spark.createDataFrame([(1, "a"), (2, "b"), (4, "c")], "k long, fact string")
    joined = skew.join_spread(rows, facts, "k", "v")
    assert joined.columns == ["k", "v", "fact"]
    assert sorted(map(tuple, joined.collect())) == [(1, i, "a") for i in range(95)] + [(2, 1, "b")]


def test_estimated_similarity_is_close():
    rng = np.random.default_rng(0)
    pool = rng.integers(0, 2**63, 3000, dtype=np.uint64)
    for shared in (200, 1000, 1800):
        a, b = np.sort(pool[:1900]), np.sort(pool[1900 - shared:2900 - shared + 900])
        true = len(np.intersect1d(a, b)) / len(np.union1d(a, b))
        sketch = near_duplicates.registers([a, b])
        rate = near_duplicates.estimate_similarity(sketch[:1], sketch[1:], np.array([len(a)]), np.array([len(b)]))
        assert abs(rate[0] - true) < 0.12


def test_sketches_of_parts_merge_by_their_maximum():
    rng = np.random.default_rng(1)
    a, b = (np.unique(rng.integers(0, 2**63, 500, dtype=np.uint64)) for _ in range(2))
    parts = near_duplicates.registers([a, b])
    assert (parts.max(axis=0) == near_duplicates.registers([np.union1d(a, b)])[0]).all()


def test_one_document_of_each_group_stays(spark):
    text = " ".join(f"w{i}" for i in range(50))
    rows = [(1, text, "a"), (2, text, "b"), (3, "other words here", "c"), (3, "other words here", "c"),
            (None, text, "d"), (5, None, "e")]
    docs = spark.createDataFrame(rows, DOCS + ", kept string")
    got = near_duplicates.one_of_each_group(docs)
    assert got.columns == docs.columns
    assert sorted(r.kept for r in got.collect()) == ["a", "c", "d", "e"]


def test_corpus_keeps_one_of_copies_that_share_four_fifths(spark):
    own = [f"w{i}" for i in range(104)]
    changed = own[:50] + ["x", "y", "z", "u", "v", "w"] + own[56:]  # 90 of 110 shingles are shared
    docs = spark.createDataFrame([(1, " ".join(own)), (2, " ".join(changed))], DOCS)
    assert near_duplicates.one_of_each_group(docs).count() == 2
    assert [r.doc_id for r in corpus_pipeline.without_near_duplicates(spark, docs, "").collect()] == [1]


def test_empty_tables(spark):
    none = spark.createDataFrame([], DOCS)
    assert near_duplicates.group_documents(none).count() == 0
    assert passages.remove_repeats(none).count() == 0
    assert embedding_links.link_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0


@pytest.mark.parametrize("window,common", [(3, 1000), (5, 1000), (13, 1000), (27, 1000), (13, 3), (4, 3)])
def test_repeated_passages_match_all_windows(spark, monkeypatch, window, common):
    monkeypatch.setattr(passages, "COMMON", common)
    monkeypatch.setattr(passages, "SAMPLE", 2 if common < 1000 else 64)
    rows = invented_documents(2) + [(None, "a b c " * 20), (10_000, "a b c " * 20), (10_001, "a b c " * 9)]
    first, expected = {}, {}
    for i, text in sorted((r for r in rows if r[0] is not None), key=lambda r: r[0]):
        own = (text or "").encode().split()
        keep = [True] * len(own)
        for j in range(len(own) - window + 1):
            if first.setdefault(tuple(own[j:j + window]), i) < i:
                keep[j:j + window] = [False] * window
        expected[i] = (len(own), len(own) - sum(keep), b" ".join(w for w, k in zip(own, keep) if k).decode())
    expected[None] = (60, 0, " ".join(["a b c"] * 20))
    got = passages.remove_repeats(spark.createDataFrame(rows, DOCS), window).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept_text) for r in got} == expected


def test_passage_digest_covers_the_kept_words(spark, sf0001):
    got = passages.document_passages(spark, sf0001).orderBy("doc_id").first()
    text = spark.read.parquet(f"{sf0001}/documents.parquet").where(f"doc_id = {got.doc_id}").first().text
    assert got.n_removed == 0
    assert got.kept_sha256 == hashlib.sha256(b" ".join(text.encode().split())).hexdigest()


def test_similar_vectors_match_all_pairs(spark):
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(60, 16))
    vectors = np.concatenate([centres + rng.normal(size=centres.shape) * s for s in (0, 0.1, 0.2, 0.3, 0.4)])
    vectors = np.concatenate([vectors, vectors[:5], vectors[:3] * 7]).astype(np.float32)
    unit = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1)[:, None]
    near = unit @ unit.T >= 0.9
    np.fill_diagonal(near, False)
    low = lowest_reachable(range(len(vectors)), list(zip(*map(lambda x: x.tolist(), np.nonzero(near)))))
    odd = [(900, None), (901, []), (902, [0.0] * 16), (903, [float("nan")] + [1.0] * 15),
           (904, [None] + [1.0] * 15), (905, [float("inf")] * 16)]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + odd
    got = {r.vec_id: r for r in embedding_links.link_vectors(
        spark.createDataFrame(rows, "vec_id long, embedding array<float>")).collect()}
    assert len(got) == len(rows)
    found, true = sum(r.n_links for r in got.values()), int(near.sum())
    assert 0.97 * true <= found <= true
    assert all(got[i].n_links <= near[i].sum() for i in range(len(vectors)))
    assert sum(got[i].component_id == low[i] for i in low) >= 0.97 * len(low)
    assert all(got[i].n_links == 0 and got[i].component_id == i and got[i].kept for i, _ in odd)


def test_tasks_stay_small_when_all_vectors_share_a_cell(spark, monkeypatch):
    monkeypatch.setattr(embedding_links, "BLOCK", 16)
    monkeypatch.setattr(embedding_links, "VISITORS", 32)
    compare = embedding_links._compare(0.9)

    def small_only(x):
        assert len(x) <= 120, len(x)
        return compare(x)

    monkeypatch.setattr(embedding_links, "_compare", lambda limit: small_only)
    rng = np.random.default_rng(8)
    close = 1 + rng.normal(size=(400, 8)) * 0.01
    rows = [(i, v.tolist()) for i, v in enumerate(close)]
    far = [(1000 + i, v.tolist()) for i, v in enumerate(np.concatenate([np.eye(8), -np.eye(8)]))]
    got = embedding_links.link_vectors(spark.createDataFrame(rows + far, "vec_id long, embedding array<double>")).collect()
    assert {(r.n_links, r.component_id) for r in got if r.vec_id < 1000} == {(399, 0)}
    assert all(r.n_links == 0 for r in got if r.vec_id >= 1000)


def test_codewords_grow_with_the_vectors():
    assert embedding_links.codewords(1000) == 12
    assert all(n / embedding_links.codewords(n) ** 2 <= embedding_links.BLOCK for n in (10**6, 10**8, 10**9))


def test_only_outsiders_of_a_large_bucket_visit_all_blocks(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK", 50)
    rows = [(1, i, 0 if i < 2000 else i) for i in range(2003)] + [(2, i, i % 300) for i in range(300)]
    dealt = near_duplicates._in_blocks(spark.createDataFrame(rows, "key long, id long, component long")).toPandas()
    assert len(dealt[dealt.key == 1]) == 2000 + 3 * (1 + 40)
    met = set()
    for _, x in dealt.groupby(["key", "i", "j"]):
        left, right = x[x.own == x.i.iat[0]], x[x.own == x.j.iat[0]]
        met |= {(x.key.iat[0], *sorted((a, b))) for a, ca in zip(left.id, left.component) for b, cb in zip(right.id, right.component) if ca != cb}
    wanted = {(k, a, b) for k, a, ca in rows for l, b, cb in rows if k == l and a < b and ca != cb}
    assert met == wanted
