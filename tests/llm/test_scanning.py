"""Word scanning, components and packing against plain Python versions."""

import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from cohortlens.llm import token_blocks, words
from cohortlens.llm.components import connected_components

WORD = re.compile(r"[^\x20\x09-\x0D]+")
TEXTS = st.lists(st.one_of(st.none(), st.text(alphabet="aB é\t\n\x0b ß漢😀", max_size=30)), max_size=8)


@settings(deadline=None, max_examples=150)
@given(TEXTS)
def test_words_match_the_pattern(texts):
    found = words.scan(pa.array(texts, pa.string()))
    got = [[found.text(j).decode() for j in range(a, b)] for a, b in zip(found.first[:-1], found.first[1:])]
    assert got == [WORD.findall(t or "") for t in texts]


def test_equal_words_have_equal_hashes():
    found = words.scan(pa.array(["one two one", "ONE twO", None]))
    exact, lower = found.hashes(), found.hashes(lower=True)
    assert exact[0] == exact[2] and len(set(exact.tolist())) == 4
    assert lower[0] == lower[3] and lower[1] == lower[4] and len(set(lower.tolist())) == 2


def test_groups_keep_every_text_whole_and_in_order():
    texts = ["x" * n for n in (5, 0, 900, 3, 40, 2000, 1)]
    batch = pa.RecordBatch.from_arrays([pa.array(texts)], names=["text"])
    parts = [p.column("text").to_pylist() for p in words.groups(batch, size=100)]
    assert sum(parts, []) == texts and len(parts) > 2


@settings(deadline=None, max_examples=60)
@given(st.integers(1, 32), st.data())
def test_packed_ids_come_back_from_any_place(bits, data):
    ids = data.draw(st.lists(st.integers(0, 2**bits - 1), max_size=40))
    start = data.draw(st.integers(0, len(ids)))
    packed = token_blocks.pack(np.array(ids, np.uint32), bits)
    assert len(packed) == (len(ids) * bits + 7) // 8
    assert token_blocks.unpack(packed, bits, len(ids) - start, start).tolist() == ids[start:]


def test_components_reach_the_smallest_id(spark):
    chain = [(i, i + 1) for i in range(10, 40)]
    star = [(100, i) for i in range(101, 130)]
    rows = chain[::-1] + star + [(7, 7), (None, 3), (200, 100), (200, 100)]
    got = {r.node: r.component for r in connected_components(
        spark.createDataFrame(rows, "a long, b long")).collect()}
    assert got == {i: 10 for i in range(10, 41)} | {i: 100 for i in [*range(100, 130), 200]}


def test_components_of_no_edges(spark):
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0
