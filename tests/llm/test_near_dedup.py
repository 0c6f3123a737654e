import random

import numpy as np
import pytest

from tests.llm.brute import components, shingles
from voltaic.llm.near_dedup import drop_near_duplicates, MAX_SKETCH_BITS, connected, near_duplicates, odd_sketch, samples, shingle_set


@pytest.mark.parametrize("which", ["documents", "odd_docs"])
def test_groups(request, which):
    docs = request.getfixturevalue(which)
    texts = {r.doc_id: r.text or "" for r in docs.select("doc_id", "text").collect()}
    want = components(texts)
    rows = near_duplicates(docs).collect()
    assert len(rows) == len(texts)
    for r in rows:
        assert (r.n_shingles, r.component_id) == (len(shingles(texts[r.doc_id])), want[r.doc_id])
        assert r.kept == (r.doc_id == r.component_id)


def test_a_group_whose_members_differ_from_each_other(spark):
    """Copies with their own changes: links reach from copy to copy, not to one original."""
    rng = random.Random(5)
    base = [f"w{rng.randrange(5_000)}" for _ in range(300)]
    texts, words = {}, list(base)
    for i in range(60):
        words = list(words if i % 2 else base)
        for _ in range(rng.choice([2, 4, 7])):
            words[rng.randrange(300)] = f"new{rng.random()}"
        texts[i] = " ".join(words)
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    assert {r.doc_id: r.component_id for r in near_duplicates(docs).collect()} == components(texts)


def test_sketch_bits_bound_the_differing_samples():
    rng = np.random.default_rng(1)
    for share in (0.02, 0.1, 0.15):
        a = rng.integers(0, 2**63, 1_000).astype(np.uint64)
        b = a.copy()
        n = int(1_000 * share / (2 - share))
        b[:n] = rng.integers(0, 2**63, n)
        x, y = samples(a), samples(b)
        bits = int(np.bitwise_count(odd_sketch(x) ^ odd_sketch(y)).sum())
        assert bits <= 2 * int((x != y).sum()) and bits <= MAX_SKETCH_BITS


def test_long_path_is_one_group(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101)], "a long, b long")
    groups = {r.id: r.group for r in connected(links).collect()}
    assert groups == {**{i: 0 for i in range(41)}, 100: 100, 101: 100}


def test_no_rows_and_no_ids(no_docs, odd_docs):
    assert near_duplicates(no_docs).count() == 0
    rows = near_duplicates(odd_docs.selectExpr("cast(null as long) doc_id", "text")).collect()
    assert len(rows) == odd_docs.count() and all(r.kept and r.component_id is None for r in rows)


def test_shingles_ignore_case_and_white_space():
    assert (shingle_set("A b\tC d\ne F") == shingle_set("a B c  D e f")).all()
    assert len(shingle_set("a b")) == 1 and not len(shingle_set(" \n"))


def test_only_repeated_texts_are_dropped(spark):
    """Rows that share an id may hold different texts."""
    x, y = ("some words that make up a text of their own", "quite another text that nobody else has written")
    docs = spark.createDataFrame([(1, x, 0), (2, x, 0), (2, y, 0), (3, None, 0), (4, "", 0)], "doc_id long, text string, kept int")
    rest = drop_near_duplicates(docs)
    assert rest.columns == docs.columns
    assert sorted((r.doc_id, r.text) for r in rest.where("text != ''").collect()) == [(1, x), (2, y)]
    assert rest.count() == 4
