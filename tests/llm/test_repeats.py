import hashlib
import random

import numpy as np
import pytest

from tests.llm.brute import without_repeats
from voltaic.llm import repeats
from voltaic.llm.repeats import first_owners, remove_repeats, repeat_digest, suffix_order


def test_suffix_order():
    rng = np.random.default_rng(3)
    for n in (1, 2, 3, 4, 5, 6, 7, 50, 301, 302, 303):
        for letters in (1, 2, 4, 200):
            text = rng.integers(1, letters + 1, n)
            order = suffix_order(text, n)
            assert order.tolist() == sorted(range(n), key=lambda i: text[i:].tolist()), (n, letters)
            cut = [text[i:i + 7].tolist() for i in suffix_order(text, 7)]
            assert cut == sorted(cut)


def test_first_owners():
    rng = random.Random(4)
    base = bytes(rng.choices(b"ab", k=400))
    blocks = [base[i:i + rng.randrange(50, 90)] for i in rng.choices(range(300), k=80)]
    owners = np.array([rng.randrange(9) for _ in blocks])
    least = {}
    for b, o in zip(blocks, owners.tolist()):
        for s in range(len(b) - 49):
            least[b[s:s + 50]] = min(o, least.get(b[s:s + 50], o))
    for b, found in zip(blocks, np.split(first_owners(blocks, owners), np.cumsum([len(b) for b in blocks]))):
        assert found.tolist() == [least[b[s:s + 50]] for s in range(len(b) - 49)] + [2**63 - 1] * 49


def made_up_corpus():
    """Texts that share passages, edited copies, periodic texts and windows cut mid-character."""
    rng = random.Random(6)
    words = ["alpha", "béta", "gamma", "δέλτα", "the", "of", "and"]
    passages = [" ".join(rng.choices(words, k=rng.randrange(5, 30))) for _ in range(12)]
    texts = []
    for _ in range(120):
        parts = [" ".join(str(rng.random()) for _ in range(rng.randrange(4))) + rng.choice(passages)
                 for _ in range(rng.randrange(5))]
        texts.append("\n".join(parts))
    texts += [texts[3], texts[3][:-1], "ab" * 300, "xab" * 100 + "ab" * 90, "z" * 49, "z" * 50, "z" * 51]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize("which", ["documents", "odd_docs", "made_up"])
def test_digest(request, spark, which):
    docs = (spark.createDataFrame([(i * 7 % 127, t) for i, t in enumerate(made_up_corpus())], "doc_id long, text string")
            if which == "made_up" else request.getfixturevalue(which))
    texts = {r.doc_id: r.text or "" for r in docs.select("doc_id", "text").collect()}
    want = without_repeats(texts)
    rows = repeat_digest(docs).collect()
    assert len(rows) == len(texts)
    for r in rows:
        removed, spans, kept = want[r.doc_id]
        assert (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) == (
            len(texts[r.doc_id].encode()), removed, spans, hashlib.sha256(kept).hexdigest()), r.doc_id


def test_removal_keeps_columns_and_rows_without_repeats(odd_docs, no_docs):
    rest = remove_repeats(odd_docs)
    assert rest.columns == odd_docs.columns
    texts = {r.doc_id: r.text or "" for r in odd_docs.collect()}
    want = {i: k.decode("utf-8", "ignore") for i, (n, _, k) in without_repeats(texts).items() if not n or k.strip()}
    assert {r.doc_id: r.text or "" for r in rest.collect()} == want
    assert remove_repeats(no_docs).count() == 0
    unnamed = odd_docs.selectExpr("cast(null as long) doc_id", "text")
    assert remove_repeats(unnamed).count() == len(texts)


def test_columns_with_clashing_names_keep_their_values(spark):
    shared = "a passage of more than fifty bytes that both of these documents hold"
    docs = spark.createDataFrame([(1, shared, "a", 1, "x"), (2, shared + " and more", "b", 2, "y")],
                                 "doc_id long, text string, rest string, same_text int, repeats string")
    rows = [tuple(r) for r in remove_repeats(docs).orderBy("doc_id").collect()]
    assert rows == [(1, shared, "a", 1, "x"), (2, " and more", "b", 2, "y")]


def test_a_crowded_mark_is_dealt_by_window(spark, monkeypatch):
    """A phrase in ever new surroundings, made up for the test, fills no task."""
    monkeypatch.setattr(repeats, "MARK_BLOCKS", 20)
    rng = random.Random(8)
    texts = {i: f"{rng.random()} a phrase that many texts share {rng.random()} " + "." * rng.randrange(40, 90)
             for i in range(150)}
    texts |= {i + 150: texts[i][5:] + "x" for i in range(0, 150, 10)}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    want = without_repeats(texts)
    for r in repeat_digest(docs).collect():
        assert (r.n_removed, r.n_spans, r.kept_sha256) == (*want[r.doc_id][:2], hashlib.sha256(want[r.doc_id][2]).hexdigest())
    dealt = []
    most = repeats.MARK_BLOCKS
    crowded = [int(m) for m in np.unique(np.concatenate([repeats.window_marks(repeats._utf8(t)) for t in texts.values()]))]
    columns = [list(texts), list(texts.values()), [0] * len(texts), [crowded] * len(texts), [crowded] * len(texts)]
    for batch in repeats._block_rows(iter([repeats.pa.RecordBatch.from_arrays(
            [repeats.pa.array(c) for c in columns], ["doc_id", "text", "same_text", "shared", "crowded"])])):
        dealt += {(m, b[2:-repeats._PLACE.size]) for m, b in zip(*(c.to_pylist() for c in batch.columns)) if b[:2] != b"\0\0"}
    assert max(np.unique([m for m, _ in dealt], return_counts=True)[1]) < most


def test_chance_matches_of_a_few_words_deal_no_text():
    rng = random.Random(5)
    signs = [chr(c) for c in range(33, 127)]

    def text(phrase: str) -> str:
        return phrase.join("".join(rng.choices(signs, k=80)) for _ in range(40))

    one, other = (set(repeats.window_marks(repeats._utf8(text(" and there is one"))).tolist()) for _ in range(2))
    assert one and other and not one & other


def test_texts_are_dealt_once(spark):
    docs = spark.createDataFrame([(1, "a text", "en")], "doc_id long, text string, lang string")
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # reuse is then part of the plan
    try:
        plan = remove_repeats(docs)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    dealt = [line for line in plan.splitlines() if "REPARTITION_BY_COL" in line and "doc_id" in line and "Reused" not in line]
    assert len(dealt) == 2  # the texts and the spans to cut


def test_texts_are_cut_once(documents):
    """A second run, for the condition on what is left, would take a Python process of its own."""
    assert remove_repeats(documents)._jdf.queryExecution().optimizedPlan().toString().count("ArrowEvalPython") == 1
