"""Classifiers on held-out data; mixing, decontamination and token blocks against plain versions."""

import os
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

import corpus_pipeline
from cohortlens.llm import (contamination, language, mixing, near_duplicates, page_text, piece_counts,
                            recurrent, token_blocks, toxicity)

DOCS = "doc_id long, text string"
ODD_TEXTS = [None, "", " ", "\n\n", "a", " a  b ", "x  y \n z", "　start", "tail \t", "no\x1cbreak \x1f",
             "<|endoftext|> it's 12.5% \r\n done", "漢字 かな 😀😀", "a" * 5000, "word " * 3000]


def test_language_of_held_out_documents(spark, sf001):
    got = language.document_languages(spark, sf001).where("held_out").join(
        spark.read.parquet(f"{sf001}/documents.parquet"), "doc_id")
    assert got.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97


def test_language_of_odd_texts(spark):
    learn = [(1, "der die und ist nicht mit", "de"), (2, "the and with this that is", "en"), (3, None, "en"), (4, "x", None)]
    model = language.train(spark.createDataFrame(learn, DOCS + ", lang string"))
    rows = [(1, None), (2, ""), (3, "12 + 4 = 16 !"), (4, "漢字"), (5, "and this is that"), (6, "und die ist mit"),
            (7, "and this is that with the and " * 8 + "und die ist nicht mit der " * 8), (5, "and this is that")]
    docs = spark.createDataFrame([(*r, "old") for r in rows], DOCS + ", score string")
    got = {r.doc_id: r for r in language.identify(docs, model).collect()}
    assert [got[i].lang_pred for i in (1, 2, 3)] == ["und"] * 3 and got[1].score == 0
    assert got[4].lang_pred in ("de", "en")
    assert (got[5].lang_pred, got[6].lang_pred) == ("en", "de")
    assert sorted(x.lang for x in got[7].languages) == ["de", "en"] and 0.3 < got[7].score < 0.7
    empty = language.train(spark.createDataFrame([], DOCS + ", lang string"))
    assert {r.lang_pred for r in language.identify(docs, empty).collect()} == {"und"}


def test_recurrent_gradients():
    rng = np.random.default_rng(0)
    x, mask = rng.normal(size=(4, 6, 3)), np.ones((4, 6))
    mask[1, 4:] = mask[2, 1:] = 0
    want = rng.normal(size=(4, 6, 8))
    for cell in ("gru", "lstm"):
        net = recurrent.Bidirectional(cell, 3, 4, rng)
        net.ways = [{k: v.astype(float) for k, v in p.items()} for p in net.ways]
        _, kept = net.forward(x, mask, keep=True)
        for p, grads in zip(net.ways, net.backward(x, mask, kept, want)):
            for name, g in grads.items():
                at = tuple(rng.integers(0, n) for n in g.shape)
                loss = []
                for step in (1e-5, -2e-5):
                    p[name][at] += step
                    loss.append((net.forward(x, mask)[0] * want).sum())
                p[name][at] += 1e-5
                assert (loss[0] - loss[1]) / 2e-5 == pytest.approx(g[at], rel=1e-4, abs=1e-7)


def test_toxic_words_are_learnt_and_found_anywhere():
    rng = np.random.default_rng(2)
    some = lambda n: " ".join(f"w{i}" for i in rng.integers(0, 500, n))
    bad = ["grubfoul", "vilemuck", "rotbrain"]  # made up for this test
    make = lambda toxic, n: f"{some(n)} {rng.choice(bad)} {some(5)} {rng.choice(bad)} {some(n)}" if toxic else some(2 * n)
    labels = np.arange(400) % 4 == 0
    model = toxicity.fit([make(t, 40) for t in labels], labels.astype(int), 0.25)
    fresh = [make(t, n) for t in (True, False) for n in (1, 40, 3000)] + [None, " "]
    scores = toxicity.score_texts(model, pa.array(fresh))
    assert (scores[:3] >= 0.7).all() and (scores[3:6] < 0.5).all() and (scores[6:] == 0.25).all()
    one_class = toxicity.fit(["a", "b"], np.array([0, 0]), 0.0)
    assert (toxicity.score_texts(one_class, pa.array(["a", None])) == 0).all()


def test_toxicity_of_held_out_documents(spark):
    # Smaller tables hold too few toxic documents to learn from.
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    got = toxicity.document_toxicity(spark, root).where("held_out").join(
        spark.read.parquet(f"{root}/labels.parquet"), "doc_id").toPandas()
    toxic, clean = (got.score[got.toxic == c].to_numpy() for c in (1, 0))
    assert (toxic[:, None] > clean[None, :]).mean() > 0.85
    assert (toxic >= 0.7).mean() > 0.7 and (clean >= 0.7).mean() < 0.02


def test_toxicity_does_not_depend_on_the_sampled_share(spark):
    # Made up for this test: every toxic text holds the word, and so does every fifth clean one.
    rng = np.random.default_rng(6)
    text = lambda marked: " ".join([*(f"w{i}" for i in rng.integers(0, 60, 12)), "grubfoul" if marked else "plain"])
    rows = [(i, text(i % 11 == 0 or i % 5 == 0), int(i % 11 == 0)) for i in range(2200)]
    labelled = spark.createDataFrame(rows, DOCS + ", toxic int")
    fresh = pa.array([text(True) for _ in range(200)])
    whole, sampled = (toxicity.score_texts(toxicity.train(labelled, n), fresh).mean() for n in (3000, 200))
    assert whole < 0.5 and sampled < 0.5 and abs(whole - sampled) < 0.15


def test_layouts_never_seen_before_are_labelled_right():
    words = [f"w{i}" for i in range(900)]
    model, vectors = page_text.fit(words), page_text.BlockVectors()
    rng, right, total = np.random.default_rng(99), 0, 0
    for _ in range(200):
        page, labels = page_text.compose_layout(words, rng)
        chance = model.article_chance([vectors(page_text.leaf_blocks(page))])[0]
        right += ((chance >= 0.5) == np.array(labels)).sum()
        total += len(labels)
    assert right / total > 0.97


def test_blocks_of_a_torn_page():
    page = ('<title>x</title><script>var a="</p><p>no";</script><!-- <p>no</p> --><div class="Main-text">a &amp;\n <b>b</b>c'
            "<br>d<p>e<p title='>'>f<ul><li>g<li>h</ul>&#105;</section><style>p{}")
    blocks = page_text.leaf_blocks(page)
    assert [t for _, t in blocks][-6:] == ["a & bc d", "e", "f", "g", "h", "i"]
    assert blocks[-6][0] == ("div", ".main", ".text")


@pytest.mark.parametrize("page, texts", [
    ("<html><head><title>t</title><script>'<p>'</script><body><p>a<p>b", ["a", "b"]),
    ("<head><meta charset=x><title>t</title><p>a</p>", ["a"]),
    ("<head><title>t</title>a <b>b</b>", ["a b"]),
    ("<head><title>t</title></head><p>a</p>", ["a"]),
    ('<article><p>a <svg class="i"/> b</p><p>c</p><svg><text>x</text></svg></article><p>d', ["a b", "c", "d"]),
    ("<p>a<svg><path d='m'><p>b", ["a", "b"]),
    ("<p>a <button>x</button> b<button><p>c<style>p{}", ["a b", "c"]),
])
def test_hidden_elements_end_where_they_must(page, texts):
    assert [t for _, t in page_text.leaf_blocks(page)] == texts


def test_pages_without_text(spark):
    model = page_text.fit(["word"])
    rows = [(1, "u", None), (2, None, ""), (3, "u", "<html><nav><li>menu</li></nav></html>"), (None, "u", "<p>")]
    got = page_text.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string"), model)
    assert [r.text for r in got.collect()] == [""] * 4


def test_mix_meets_capped_targets(spark):
    rng = np.random.default_rng(5)
    rows = [(i, " ".join(["w"] * int(n)), s) for i, (n, s) in enumerate(
        zip(rng.integers(0, 60, 900), rng.choice(["a", "b", "c", "d", None], 900, p=[0.5, 0.05, 0.2, 0.2, 0.05])))]
    docs = spark.createDataFrame(rows + [(None, None, "e"), (3, "w w", "a")], DOCS + ", source string").withColumn("size", F.lit("x"))
    weights = mixing.alternating_weights(docs)
    assert {r.source: r.weight for r in weights.collect()} == {"a": 3, "b": 1, "c": 2, "d": 3, "e": 1, None: 2}
    got = mixing.mix(docs, weights).toPandas()
    assert len(got) == len(rows) + 2
    total, targets = got["size"].sum(), {}
    size = got.groupby("source", dropna=False)["size"].sum()
    weight = {"a": 3.0, "b": 1.0, "c": 2.0, "d": 3.0, "e": 1.0}
    rest, free = total * 1.5, {s: weight.get(s, 2.0) for s in size.index}
    while free:
        share = {s: rest * w / sum(free.values()) for s, w in free.items()}
        over = [s for s in free if share[s] >= 2 * size[s]]
        if not over:
            targets |= share
            break
        for s in over:
            targets[s] = 2.0 * size[s]
            rest -= targets[s]
            free.pop(s)
    taken = (got["size"] * got["copies"]).groupby(got["source"], dropna=False).sum()
    for s in size.index:
        own = got[got.source.isna() if s is None or s != s else got.source == s]
        assert own.target.iloc[0] == pytest.approx(targets[s]) and own.source_size.iloc[0] == size[s]
        assert abs(taken[s] - targets[s]) <= 30
    assert got.copies.between(0, 2).all()
    again = mixing.mix(docs.repartition(7), weights).toPandas()
    rows_of = lambda x: sorted(map(str, x[["doc_id", "size", "copies"]].values.tolist()))
    assert rows_of(again) == rows_of(got)


def test_a_pass_may_end_before_the_first_document(spark):
    sized = spark.createDataFrame([("a", 100, 9 - 2**63), ("a", 7, 5), ("b", 10, 2**62)], "source string, size long, place long")
    weights = spark.createDataFrame([("a", 1.0), ("b", 1.0)], "source string, weight double")
    plan = {r.source: r for r in mixing.plan_sources(sized, weights, 0.12, 2.0).collect()}
    assert plan["a"].target == pytest.approx(7.02) and plan["a"].passes == 0
    assert (plan["a"].last_draw, plan["a"].closing_draw) == (-2**63, 5)
    assert plan["b"].closing_draw == 2**62


def test_questions_with_other_values_are_found(spark):
    question = "Yesterday in the morning Anna bought 12 apples for 3 dollars and then gave 12 of them to Bob near the station."
    changed = question.replace("Anna", "Maria").replace("12", "47").replace("3 dollars", "9 euros").replace("Bob", "Paul")
    mixed_up = changed.replace("gave 47", "gave 48")
    filler = "some other words that nobody asked about at all in this long and quiet text . " * 3
    rows = [(1, filler + question + " " + filler), (2, filler + changed), (3, filler + mixed_up), (4, filler), (5, None),
            (6, question.upper()), (None, question), (8, "what colour is the sky"), (2, filler + changed)]
    items = [(1, question), (2, None), (3, ""), (4, "too short"), (5, "What colour is the sky?")]
    docs = spark.createDataFrame(rows, DOCS).withColumn("item_id", F.lit("own"))
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    got = {(r.doc_id, r.item_id) for r in contamination.contaminated_pairs(docs, benchmark).collect()}
    assert got - {(6, 1)} == {(1, 1), (2, 1), (8, 5)}
    left = contamination.without_contaminated(docs, benchmark)
    assert left.columns == docs.columns
    assert {3, 4, 5, None} <= {r.doc_id for r in left.collect()} and left.where("doc_id in (1, 2, 8)").count() == 0
    assert contamination.contaminated_pairs(docs, benchmark.limit(0)).count() == 0
    assert contamination.contaminated_pairs(docs.limit(0), benchmark).count() == 0


@pytest.mark.parametrize("question", [
    "What is 17 + 25 - 9 + 4?", "Solve 3 + 4 * 2 - 6 / 3 + 9 for the value.", "Define entropy.", "12 km 7 kg 9 m 3 cm 4 l"])
def test_questions_of_values_are_found_as_exact_copies(spark, question):
    docs = spark.createDataFrame([(1, f"First some text. {question} Then more."), (2, "What is 18 + 25 - 9 + 4? Solve entropy."),
                                  (3, question.lower()), (4, question.upper())], DOCS)
    benchmark = spark.createDataFrame([(1, question)], "item_id long, text string")
    assert {r.doc_id for r in contamination.contaminated_pairs(docs, benchmark).collect()} == {1, 3, 4}


def test_questions_of_all_lengths_are_found_together(spark):
    questions = [" ".join(f"q{n}x{i}".translate(str.maketrans("0123456789", "abcdefghij")) for i in range(n)) for n in range(1, 13)]
    filler = "and then some other plain words"
    docs = spark.createDataFrame([(n, f"{filler} {q} {filler}") for n, q in enumerate(questions)] + [(99, filler), (98, "and")], DOCS)
    benchmark = spark.createDataFrame(list(enumerate(questions)), "item_id long, text string")
    got = [(r.doc_id, r.item_id, r.coverage) for r in contamination.contaminated_pairs(docs, benchmark).collect()]
    assert sorted(got) == [(n, n, 1.0) for n in range(len(questions))]


def test_names_that_open_a_sentence_may_change(spark):
    question = ("Tom has 12 red marbles. Anna has 7 more marbles than Tom. Ben has twice as many as Anna. "
                "How many marbles does Ben have?")
    changed = question.replace("Tom", "Maria").replace("Anna", "Paul").replace("Ben", "Eva").replace("12", "31").replace("7", "5")
    docs = spark.createDataFrame([(1, changed), (2, "Once more: " + changed), (3, changed.replace("than Maria", "than Eva")),
                                  (4, question.lower())], DOCS)
    benchmark = spark.createDataFrame([(1, question)], "item_id long, text string")
    assert {r.doc_id for r in contamination.contaminated_pairs(docs, benchmark).collect()} == {1, 2, 4}


def test_token_blocks_hold_the_tokenizer_ids(spark, tmp_path):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    rows = list(enumerate(ODD_TEXTS)) + [(3, "\n\n")]
    docs = spark.createDataFrame(rows[::-1], DOCS).withColumn("part", F.lit("x"))
    token_blocks.write_blocks(docs, str(tmp_path / "blocks"), path)
    got = token_blocks.token_digests(token_blocks.read_blocks(spark, str(tmp_path / "blocks"))).collect()
    start, expected = 0, []
    for i, text in sorted(rows, key=lambda r: r[0]):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        expected.append((i, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    assert sorted(map(tuple, got), key=lambda r: r[1]) == expected
    token_blocks.write_blocks(docs.limit(0), str(tmp_path / "none"), path)
    assert token_blocks.token_digests(token_blocks.read_blocks(spark, str(tmp_path / "none"))).count() == 0


def test_blocks_are_not_shuffled_to_find_their_place(spark, tmp_path):
    docs = spark.range(40).select(F.col("id").alias("doc_id"), F.lit("some words").alias("text"))
    token_blocks.write_blocks(docs, str(tmp_path / "blocks"), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")   # as for blocks too large to send
    try:
        blocks = token_blocks.read_blocks(spark, str(tmp_path / "blocks"))
        plan = blocks._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" not in plan and "BroadcastHashJoin" in plan
        assert min(r.start for r in blocks.collect()) == 0
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_shuffled_blocks_hold_the_same_documents(spark):
    rows = [(i, f"text number {i}") for i in range(300) for _ in range(2)]
    docs = spark.createDataFrame(rows, DOCS)
    plain, mixed = (sorted(token_blocks.tokenize_documents(docs, seed=seed).collect(), key=lambda r: r.start) for seed in (None, 5))
    content = lambda rows: sorted((r.doc_id, r.n_tokens, r.ids_crc32) for r in rows)
    assert content(plain) == content(mixed)
    assert all(b.start == a.start + a.n_tokens for a, b in zip(mixed, mixed[1:]))
    assert sum(a.doc_id == b.doc_id for a, b in zip(mixed, mixed[1:])) < 10


def test_piece_counts_match_the_tokenizer(spark, sf0001):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    tokenizer = SentencePieceProcessor(model_file=path)
    texts = ODD_TEXTS + ["a" + " " * n + "(b" + " " * n for n in range(40)] + ["▁a ▁", "  two", "\x00<s>"]
    texts += [r.text for r in spark.read.parquet(f"{sf0001}/documents.parquet").select("text").collect()]
    docs = spark.createDataFrame(list(enumerate(texts)), DOCS).withColumn("n_pieces", F.lit("x"))
    got = {r.doc_id: r.n_pieces for r in piece_counts.count_pieces(docs, piece_counts.read_vocabulary(path)).collect()}
    assert got == {i: len(tokenizer.encode(t or "")) for i, t in enumerate(texts)}


def test_pipeline_stages_take_effect(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    odd = spark.createDataFrame([(10**6, None, "en", "src0", 0), (10**6 + 1, "42 !", None, None, 4)], docs.schema)
    docs = docs.unionByName(odd)
    for name, apply in corpus_pipeline.STAGES[:-1]:
        after = apply(spark, docs, sf0001)
        assert after.columns == docs.columns, name
        after = after.cache()
        if name == "known_language":
            assert after.count() == docs.count() - 2
        if name == "without_near_duplicates":
            assert near_duplicates.group_documents(after, 80).where(~F.col("kept")).count() == 0
        if name == "without_benchmark":
            items = spark.read.parquet(f"{sf0001}/benchmark.parquet")
            assert contamination.contaminated_pairs(after, items).count() == 0
        docs = after
    assert corpus_pipeline.packed_tokens(spark, docs, sf0001).count() == docs.count()


def test_texts_do_not_read_their_neighbours(spark):
    learn = [(i, t, l) for i, (t, l) in enumerate([("der die und ist nicht mit", "de"), ("the and with this that is", "en")] * 3)]
    languages = language.train(spark.createDataFrame(learn, DOCS + ", lang string"))
    toxic = toxicity.fit(["you awful fool", "what a fine day", "awful awful words", "the sun is out"] * 5, np.array([1, 0, 1, 0] * 5), 0.5)
    texts = ["der", "the", "awful", "x", "", None, " fool", "é", "and fine", "words\n"]
    for infer in (lambda t: language.infer_shares(languages, t), lambda t: toxicity.score_texts(toxic, t)):
        alone = [infer(pa.array([t], pa.string()))[0] for t in texts]
        for shift in range(len(texts)):
            order = [(i * 3 + shift) % len(texts) for i in range(len(texts))]
            together = infer(pa.array([texts[i] for i in order], pa.string()))
            for i, row in zip(order, together):
                np.testing.assert_allclose(row, alone[i], rtol=1e-5)


def test_stages_keep_columns_with_their_own_names(spark, sf0001):
    names = ["score", "size", "target", "copies", "source_size", "lang_pred", "languages", "_copy", "_number", "kept", "a.b"]
    docs = spark.read.parquet(f"{sf0001}/documents.parquet").select(
        "*", *[(-F.col("doc_id") - i).alias(c) for i, c in enumerate(names)])
    for name, apply in corpus_pipeline.STAGES[:-1]:
        after = apply(spark, docs, sf0001)
        assert after.columns == docs.columns, name
        changed = [F.col(f"`{c}`") != -F.col("doc_id") - i for i, c in enumerate(names)]
        assert after.count() > 0 and after.where(F.exists(F.array(*changed), lambda c: c)).count() == 0, name


def test_word_cache_of_many_texts():
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    plain = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    plain.encode_special_tokens = True
    rng = np.random.default_rng(4)
    parts = ["a", "it's", " ", "  ", "\n", "\t", "The", "7", "12,5", "é", "漢字", "...", "\r\n", "!?", "word"]
    texts = ["".join(rng.choice(parts, rng.integers(0, 12))) for _ in range(3000)]
    cache = token_blocks.PieceCache(tokenizer, limit=2000)
    for i in range(0, len(texts), 250):
        ids, counts = cache.encode(pa.array(texts[i:i + 250]))
        for text, own in zip(texts[i:i + 250], np.split(ids, np.cumsum(counts)[:-1])):
            assert own.tolist() == plain.encode(text, add_special_tokens=False).ids, repr(text)
