"""Searches against brute force; repairs against the search over all edits of short conversations."""

import collections
import itertools
import math
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from cohortlens.llm import conversations, lexical_search, vector_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return [re.sub("[A-Z]", lambda m: m.group().lower(), t) for t in TERM.findall(text or "")]


def ranked(docs, items, k):
    """All scores of all documents, plainly."""
    held = {i: collections.Counter(terms(t)) for i, t in docs if i is not None and terms(t)}
    n, length = len(held), sum(sum(c.values()) for c in held.values())
    holders = collections.Counter(t for c in held.values() for t in c)
    out = []
    for item, text in items:
        scores = []
        for i, own in held.items():
            m = 75 + (25 * sum(own.values()) * n) // length
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * holders[t] + 1))) * ((10**9 * own[t]) // (1000 * own[t] + 12 * m))
                        for t in terms(text) if t in own)
            scores += [(-score, i)] if score else []
        out += [(item, rank + 1, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:k])]
    return sorted(out)


def test_lexical_search_equals_brute_force(spark):
    rng = random.Random(3)
    made_up = ["".join(rng.choices("abcdé漢7", k=rng.randint(1, 3))) for _ in range(60)]
    docs = [(i, rng.choice([" ", "-", "\n"]).join(rng.choices(made_up, k=rng.randint(1, 80)))) for i in range(400)]
    docs += [(400, None), (401, ""), (402, "?! "), (403, "ABC abc Abc " * 2000), (404, docs[7][1]), (405, docs[7][1]), (None, "abc")]
    items = [(0, docs[7][1]), (1, "abc abc ABC nowhere"), (2, ""), (3, None), (4, "nowhere"), (5, " ".join(made_up))]
    frame = spark.createDataFrame([(*d, "old") for d in docs], "doc_id long, text string, score string")
    asked = spark.createDataFrame([(*i, 1) for i in items], "item_id long, text string, doc_id int")
    for k in (3, 20):
        got = sorted(map(tuple, lexical_search.search(frame, asked, k).collect()))
        assert got == ranked(docs, items, k)
    assert lexical_search.search(frame.limit(0), asked).count() == 0
    assert lexical_search.search(frame, asked.limit(0)).columns == ["item_id", "rank", "doc_id", "score"]


def test_lexical_search_in_batches(spark, monkeypatch):
    docs = [(i, f"w{i} w{i % 7} w{i % 11} all") for i in range(60)]
    items = [(i, f"w{i} w{i + 1} all") for i in range(12)]
    monkeypatch.setattr(lexical_search, "BATCH_CHARACTERS", 30)
    got = lexical_search.search(spark.createDataFrame(docs, "doc_id long, text string"),
                                spark.createDataFrame(items, "item_id long, text string"), 5)
    assert sorted(map(tuple, got.collect())) == ranked(docs, items, 5)


def closest(rows, every, k):
    live = {i: [math.floor(256 * float(x)) for x in v] for i, v in rows
            if i is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)}
    out = []
    for q in sorted(i for i in live if i % every == 0):
        scores = sorted((-sum(a * b for a, b in zip(live[q], v)), i) for i, v in live.items() if i != q)
        out += [(q, rank + 1, i, -s) for rank, (s, i) in enumerate(scores[:k])]
    return out


@pytest.mark.parametrize("group,block", [(16_384, 65_536), (3, 40)])
def test_vector_search_equals_brute_force(spark, monkeypatch, group, block):
    monkeypatch.setattr(vector_search, "GROUP_QUERIES", group)
    monkeypatch.setattr(vector_search, "BLOCK_ROWS", block)
    monkeypatch.setattr(vector_search, "SEEDS", 60)
    monkeypatch.setattr(vector_search, "PIVOTS", 12)
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(6, 8)) * 20
    rows = [(i, [float(x) for x in centres[i % 6] + rng.normal(size=8) * 0.2]) for i in range(300)]
    rows += [(i, rows[0][1]) for i in range(300, 340)]
    rows += [(340, None), (341, [None] * 8), (342, [math.nan] * 8), (343, [math.inf] * 8), (345, []), (350, [1.0, 2.0]),
             (355, [0.0] * 8), (360, [3e6] * 8), (None, [1.0] * 8)]
    frame = spark.createDataFrame([(*r, 0) for r in rows + rows[:3]], "vec_id long, embedding array<double>, score int")
    got = vector_search.search(frame, F.col("vec_id") % 5 == 0, 4)
    assert sorted(map(tuple, got.collect())) == closest(rows, 5, 4)


def test_vector_search_of_few_vectors(spark):
    frame = spark.createDataFrame([(0, [1.0]), (1, [2.0])], "vec_id long, embedding array<double>")
    every = F.col("vec_id") >= 0
    assert sorted(map(tuple, vector_search.search(frame, every).collect())) == [(0, 1, 1, 131072), (1, 1, 0, 131072)]
    assert vector_search.search(frame.limit(0), every).count() == 0


def cheapest(symbols):
    """Lowest cost, then first letters, over all ways to edit rows of (initial, fault)."""
    best = {"": (0, "")}
    for initial, fault in symbols:
        best = inserted(best)
        after = {}
        for last, (cost, audit) in best.items():
            role = "a" if last == "u" else "u"
            ways = [(cost + 4, audit + "D", last)]
            if fault in "t":
                ways.append((cost + 3 + 3 * len(fault), audit + "R", role))
                if initial == role or (initial == "s" and last == ""):
                    ways.append((cost + 3 * len(fault), audit + "K", initial))
            for c, a, state in ways:
                after[state] = min(after.get(state, (math.inf, "")), (c, a))
        best = after
    best = inserted(best)
    return min(best[s] for s in ("", "a") if s in best)


def inserted(best):
    for _ in range(3):
        for last, (cost, audit) in list(best.items()):
            role = "a" if last == "u" else "u"
            best[role] = min(best.get(role, (math.inf, "")), (cost + 3, audit + "I"))
    return best


FAULT = {"": conversations.FINE, "t": conversations.TRUNCATED, "b": conversations.BLANK}


def test_every_short_sequence_is_repaired_at_the_lowest_cost():
    kinds = [(r, f) for r in "suax" for f in ("", "t")] + [("u", "b")]
    grammar = conversations.Grammar()
    sequences = [s for n in range(1, 5) for s in itertools.product(kinds, repeat=n)]
    symbols = np.array([conversations.ROLE_CLASS.get(r, 3) * 4 + FAULT[f] for s in sequences for r, f in s])
    packed, owner = grammar.compress(symbols, np.repeat(np.arange(len(sequences)), [len(s) for s in sequences]))
    assert len(packed) < len(symbols) * 0.6 and len(grammar.rules) > 50
    borders = np.searchsorted(owner, np.arange(len(sequences) + 1))
    for s, a, b in zip(sequences, borders, borders[1:]):
        assert conversations.finish(grammar.whole(packed[a:b])) == cheapest(s), s


def test_long_conversation_over_many_tasks(spark):
    """Made-up turns: one conversation holds most rows, and its parts meet at task borders."""
    rng = random.Random(8)
    rows = [("long", i // 2 if i % 9 else None, rng.choice(["user", "assistant", "system", None]),
             rng.choice(["yes.", "no", "", f"turn {i}.", f"turn {i}"])) for i in range(1500)]
    rows += [(f"c{i}", t, r, f"text {i} {t}.") for i in range(40) for t, r in enumerate(["user", "assistant"] * 2)]
    rows += [(None, 0, "user", "hi."), ("none", 3, None, None)]
    frame = spark.createDataFrame([(*r, "x") for r in rows], "conv_id string, turn int, role string, text string, audit string")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "64")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        got = {r.conv_id: r for r in conversations.repair(frame, frame.select("conv_id")).collect()}
        plans = conversations.plan_repairs(frame)
        left = [r for r in conversations.repaired_turns(frame, plans).collect() if r.conv_id == "long"]
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert len(got) == 43 and all(got[f"c{i}"].audit == "KKKK" for i in range(40))
    assert got[None].audit == "KI" and got["none"].audit == "D" and got["none"].blank == 1
    seen, symbols = set(), []
    ordered = sorted(((t, r or " ", x) for c, t, r, x in rows if c == "long"),
                     key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2]))
    for _, role, text in ordered:
        symbols.append((role[0], "b" if not text or (role, text) in seen else "" if text[-1] == "." else "t"))
        seen.add((role, text))
    assert (got["long"].cost, got["long"].audit) == cheapest(symbols)
    assert [r.turn for r in left] == list(range(len(left)))
    assert re.fullmatch("(s?(ua)+)?", "".join(r.role[0] for r in left))


def test_repair_without_rows(spark):
    none = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert conversations.repair(none).count() == 0
    row = conversations.repair(none, spark.createDataFrame([(5,), (5,)], "conv_id long")).first()
    assert (row.conv_id, row.gaps, row.cost, row.audit) == (5, 0, 0, "") and row.repaired_sha256.startswith("e3b0c442")
