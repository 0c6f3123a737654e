import math
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from voltaic.llm import text_search, vector_search

WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def ranked(texts, items, k=10):
    """Score every document for every item."""
    def words(text):
        return WORD.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))

    found = [(doc_id, Counter(words(text))) for doc_id, text in texts]
    sizes = [sum(c.values()) for _, c in found]
    n, total = sum(s > 0 for s in sizes), sum(sizes)
    holding = Counter(w for _, c in found for w in c)
    out = []
    for item_id, text in items:
        scores = []
        for (doc_id, counts), size in zip(found, sizes):
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * holding[w] + 1)))
                        * (10**9 * counts[w] // (1000 * counts[w] + 8 * (10 + 90 * size * n // total)))
                        for w in set(words(text)) if w in counts)
            if score > 0:
                scores.append((-score, doc_id))
        out += [(item_id, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scores)[:k], 1)]
    return sorted(out)


def result(df, *keys):
    return sorted(tuple(r) for r in df.collect())


@pytest.mark.parametrize("entries", [300, 2_000_000])
def test_documents_rank_as_if_all_were_scored(spark, documents, monkeypatch, entries):
    monkeypatch.setattr(text_search, "SHARD_ENTRIES", entries)
    texts = [(r.doc_id, r.text) for r in documents.collect()]
    items = [(i, " ".join((texts[7 * i][1] or "").split()[:60])) for i in range(12)] + [(90, ""), (91, None), (92, "nowhere")]
    got = text_search.search_documents(documents, spark.createDataFrame(items, "item_id long, text string"))
    assert got.columns == ["item_id", "rank", "doc_id", "score"]
    assert result(got) == ranked(texts, items)


def test_odd_documents_are_ranked(spark, odd_docs, no_docs):
    texts = [(r.doc_id, r.text) for r in odd_docs.collect()]
    items = [(1, "ONE two-three word"), (2, "日本語 café x")]
    asked = spark.createDataFrame(items, "item_id long, text string")
    assert result(text_search.search_documents(odd_docs, asked)) == ranked(texts, items)
    assert text_search.search_documents(no_docs, asked).count() == 0
    assert text_search.search_documents(odd_docs, asked.limit(0)).count() == 0


def test_items_with_one_id_are_one_item_and_may_lack_it(spark, odd_docs):
    texts = [(r.doc_id, r.text) for r in odd_docs.collect()]
    asked = spark.createDataFrame([(None, "one"), (None, "two"), (None, "one")], "item_id long, text string")
    got = [(-1, *r[1:]) for r in text_search.search_documents(odd_docs, asked).collect()]
    assert sorted(got) == ranked(texts, [(-1, "one two")])


def test_items_in_several_passes_find_the_same(spark, documents, monkeypatch):
    asked = documents.limit(9).select(F.col("doc_id").alias("item_id"), "text")
    want = result(text_search.search_documents(documents, asked))
    monkeypatch.setattr(text_search, "ITEM_CHARS", 4_000)
    assert result(text_search.search_documents(documents, asked)) == want


def matched(vectors, queries, k=10):
    """Compare every query with every vector."""
    whole = {i: [math.floor(1024 * x) for x in v] for i, v in vectors}
    out = []
    for q in queries:
        scores = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items()
                        if i != q and len(v) == len(whole[q]))
        out += [(q, rank, i, -s) for rank, (s, i) in enumerate(scores[:k], 1)]
    return sorted(out)


@pytest.mark.parametrize("scale, length", [(0.1, 24), (300.0, 5), (1e-4, 3), (1.0, 1)])
def test_vectors_match_as_if_all_were_compared(spark, monkeypatch, scale, length):
    monkeypatch.setattr(vector_search, "BLOCK", 100)
    rng = np.random.default_rng(length)
    vectors = [(i, (rng.normal(0, scale, length) * (1 + 9 * (i % 50 == 0))).tolist()) for i in range(900)]
    vectors += [(1_000 + i, vectors[i % 7][1]) for i in range(300)]  # ties
    df = spark.createDataFrame(vectors, "vec_id long, embedding array<double>").repartition(5)
    got = vector_search.best_matches(df, df.where("vec_id % 100 = 0"))
    assert got.columns == ["query_id", "rank", "vec_id", "score"]
    assert result(got) == matched(vectors, [i for i, _ in vectors if i % 100 == 0])


def test_odd_vectors_take_no_part(spark):
    nan, inf = float("nan"), float("inf")
    good = [(0, [1.0, 2.0]), (1, [2.0, 1.0]), (2, [1.0]), (3, [-1.0, 0.5]), (4, [3.0])]
    rows = [*good, (5, None), (6, [1.0, None]), (7, [nan, 1.0]), (8, [1.0, inf]), (None, [1.0, 1.0])]
    df = spark.createDataFrame([(*r, "x", 1) for r in rows], "vec_id long, embedding array<double>, region string, copy int")
    got = vector_search.best_matches(df, df.union(df))
    assert result(got) == matched(good, range(5))
    assert vector_search.best_matches(df.limit(0), df).count() == 0
    assert vector_search.best_matches(df, df.limit(0)).count() == 0


def test_repeated_vectors_are_each_a_match(spark):
    df = spark.createDataFrame([(1, [1.0]), (2, [1.0]), (2, [1.0])], "vec_id long, embedding array<double>")
    assert result(vector_search.best_matches(df, df)) == [(1, 1, 2, 1024**2), (1, 2, 2, 1024**2), (2, 1, 1, 1024**2)]


def test_scores_beyond_64_bits_raise(spark):
    df = spark.createDataFrame([(1, [1e8]), (2, [1e8])], "vec_id long, embedding array<double>")
    with pytest.raises(Exception, match="64 bits"):
        vector_search.best_matches(df, df).collect()
