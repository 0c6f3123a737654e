import tracemalloc

import numpy as np
import pytest

from tokenizers import Tokenizer

from voltaic.llm.mixing import MixturePlan, fit_mixture, labelled_sample, mix, rated_members, with_rates
from voltaic.llm import toxicity
from voltaic.llm.toxicity import ExampleIndex, drop_toxic, fit_examples, score_toxicity


@pytest.mark.parametrize("common", [0, 5, 512])
def test_nearest_equals_comparing_with_every_example(monkeypatch, common):
    monkeypatch.setattr(toxicity, "COMMON_TERMS", common)
    monkeypatch.setattr(toxicity, "BLOCK_ROUNDS", (1, 3))
    rng = np.random.default_rng(7)
    index = ExampleIndex(terms=np.arange(40, dtype=np.uint64), idf=rng.uniform(0.5, 3, 40))
    counts = [{int(t): int(rng.integers(1, 5)) for t in rng.choice(40, rng.integers(1, 6), replace=False)}
              for _ in range(700)]
    index.vectors = [index.vector(c) for c in counts]
    index.toxic, index.doc_ids = np.zeros(700), np.arange(700)
    index.build()
    dense = np.zeros((700, 40))
    for row, (terms, weights) in zip(dense, index.vectors):
        row[terms] = weights
    asked = [index.vector(c) for c in counts[:60]]
    for (terms, weights), (_, got) in zip(asked, index.nearest(asked)):
        want = np.sort(dense[:, terms] @ weights)[::-1][:15]
        assert np.allclose(got, want[want > 0], atol=1e-5)


@pytest.fixture(scope="module")
def insults(spark):
    """Texts made up for the test: every fourth holds a made-up insult."""
    rows = [(i, f"plain words number{i} here " + ("you blorgface" if i % 4 == 0 else "and peace"), int(i % 4 == 0))
            for i in range(200)]
    return spark.createDataFrame(rows, "doc_id long, text string, toxic int")


def test_toxicity(spark, insults, odd_docs, no_docs):
    index = fit_examples(insults, insults.select("doc_id", "toxic").where("doc_id < 150"))
    for r in score_toxicity(insults, index).collect():
        assert (r.score >= 0.3) == (r.doc_id % 4 == 0)
    assert drop_toxic(insults, index, 0.3).count() == 150
    odd = score_toxicity(odd_docs, index).collect()
    assert len(odd) == odd_docs.count() and all(0 <= r.score < 0.3 for r in odd)
    assert score_toxicity(no_docs, index).count() == 0
    blank = fit_examples(insults, insults.select("doc_id", "toxic").limit(0))
    assert {r.score for r in score_toxicity(insults, blank).collect()} == {0.0}


def test_rare_terms_reach_their_examples(spark):
    """Texts made up for the test: six hold a made-up insult that only five examples show."""
    rows = [(i, f"plain words number{i} here " + ("you snarfwit" if i % 50 == 0 else "and peace"), int(i % 50 == 0))
            for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    index = fit_examples(docs, docs.select("doc_id", "toxic").where("doc_id < 250"))
    scored = {r.doc_id: r for r in score_toxicity(docs.where("doc_id >= 250"), index).collect()}
    assert [i for i, r in scored.items() if r.score >= 0.3] == [250]
    assert all(i % 50 == 0 for i in scored[250].evidence)


def test_mixing_reaches_its_targets(spark, odd_docs, no_docs):
    rows = [(i, "the cat of the house " * 5 if i % 5 else "der hund und das haus " * 5, "en" if i % 5 else "de")
            for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, domain string")
    plan = fit_mixture(docs, docs, {"en": 0.5, "de": 0.5})
    rated = with_rates(docs, plan).collect()
    tokens = {d: sum(r.tokens * r.rate for r in rated if r.domain == d) for d in ("en", "de")}
    assert abs(tokens["en"] / sum(tokens.values()) - 0.5) < 0.02
    kept = mix(docs, fit_mixture(docs, docs, {"en": 0.5, "de": 0.5}, lowest=1.0))
    assert kept.columns == docs.columns and kept.select("doc_id").distinct().count() == 300
    assert with_rates(odd_docs, plan).count() == odd_docs.count() and mix(no_docs, plan).count() == 0
    unlabelled = fit_mixture(no_docs, docs.limit(0), {"en": 0.5, "de": 0.5})
    assert unlabelled.fixed == [0.5, 0.5]


def test_shares_are_those_of_token_ids(spark, documents, tokenizer_file):
    targets = {"en": 0.4, "de": 0.2, "fr": 0.2, "es": 0.2}
    labelled = documents.selectExpr("text", "lang as domain")
    plan = fit_mixture(documents, labelled, targets, tokenizer_file=tokenizer_file)
    rated = rated_members(plan).collect()
    assert len(rated) == documents.count()
    tokenizer = Tokenizer.from_file(tokenizer_file)
    texts = {r.doc_id: r for r in documents.collect()}
    total = dict.fromkeys(targets, 0.0)
    for r in rated:
        assert r.tokens == len(tokenizer.encode(texts[r.doc_id].text or "", add_special_tokens=False).ids)
        total[texts[r.doc_id].lang] += r.tokens * r.rate
    for lang, share in targets.items():
        assert abs(total[lang] / sum(total.values()) - share) < 0.01


def test_labelled_sample_is_bounded_and_repeatable(spark, documents):
    labels = documents.selectExpr("doc_id", "1 as quality")
    a, b = ({r.doc_id for r in labelled_sample(documents, labels, most=50).collect()} for _ in range(2))
    assert a == b and len(a) == 50


def test_mixing_reaches_the_target_of_a_scarce_domain(spark):
    words = {"a": "the cat of the house", "b": "der hund und das haus", "c": "le chat dans les rues",
             "d": "el perro que los ojos"}
    rows = [(i, words[d] + " ", d) for i, d in enumerate("a" * 800 + "b" * 100 + "c" * 99 + "d")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, domain string")
    labelled = spark.createDataFrame([(words[d], d) for d in words for _ in range(50)], "text string, domain string")
    targets = {"a": 0.4, "b": 0.2, "c": 0.2, "d": 0.2}
    for lowest in (0.0, 1.0):
        rated = with_rates(docs, fit_mixture(docs, labelled, targets, lowest=lowest)).collect()
        total = sum(r.tokens * r.rate for r in rated)
        for domain, share in targets.items():
            assert abs(sum(r.tokens * r.rate for r in rated if r.domain == domain) / total - share) < 0.01
    with pytest.raises(ValueError):
        fit_mixture(docs.where("domain = 'a'"), labelled.where("domain = 'a'"), targets)


def test_building_the_index_takes_little_more_room_than_its_postings():
    draw = np.random.default_rng(5)
    vectors = [(np.sort(draw.choice(5_000, 400, replace=False)).astype(np.int32), np.full(400, 0.05, np.float32))
               for _ in range(2_000)]
    index = toxicity.ExampleIndex(terms=np.arange(5_000, dtype=np.uint64), vectors=vectors,
                                  toxic=np.zeros(2_000), doc_ids=np.arange(2_000))
    tracemalloc.start()
    try:
        index.build()
        most = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert most < 2 * index.postings.nbytes


def test_rates_take_no_python_process_of_their_own(documents):
    plan = MixturePlan(["a", "b", "c"], fixed=[0.5, 0.25], lowest=1.0, slopes=np.array([2.0, -8.0, 1.0]))
    rated = with_rates(documents, plan)
    assert {r.rate for r in rated.select("rate").collect()} == {1.0}
    plan.slopes[1] = 4.0
    rated = with_rates(documents, plan)
    assert {r.rate for r in rated.select("rate").collect()} == {3.0}
    assert "ArrowEvalPython" not in rated.select("rate")._jdf.queryExecution().optimizedPlan().toString()


def test_counted_terms_take_little_memory():
    """Made-up words of letters, all of them known."""
    words = ["".join(chr(97 + int(d)) for d in f"{i:07}") for i in range(150_000)]
    terms = np.unique(toxicity._hashes(words)[0])
    count = toxicity.TermCounter(terms)
    tracemalloc.start()
    try:
        for start in range(0, len(words), 500):
            places, n = count(" ".join(words[start:start + 500] * 2))
            assert n.sum() == 500 * 2 * 3 and (np.diff(places) > 0).all()
        held = tracemalloc.get_traced_memory()[0]
    finally:
        tracemalloc.stop()
    assert held < 30_000_000
