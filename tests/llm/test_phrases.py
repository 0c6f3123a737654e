import re
from collections import Counter

import pytest

from voltaic.llm import phrases


def brute_collocations(rows, least, covered=50, top=2_000):
    """Count every phrase of up to three words."""
    counts: dict[str, Counter] = {}
    for lang, text in rows:
        found = counts.setdefault(lang or "und", Counter())
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            found.update(tuple(words[i:i + k]) for k in (1, 2, 3) for i in range(len(words) - k + 1))
    out = []
    for lang, f in counts.items():
        n = sum(c for p, c in f.items() if len(p) == 1)
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        longer = Counter()
        for p, a in candidates.items():
            if len(p) == 3:
                longer[p[:2]] = max(longer[p[:2]], a)
                longer[p[1:]] = max(longer[p[1:]], a)
        scored = []
        for p, a in candidates.items():
            if 100 * longer[p] >= covered * a:
                continue
            score, k = min((10**6 * a * a // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            scored.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out += [(lang, rank, p.decode(), -a, left, right, n, -s) for rank, (s, a, p, left, right) in enumerate(sorted(scored)[:top], 1)]
    return sorted(out)


def found(df):
    assert df.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    return sorted(tuple(r) for r in df.collect())


@pytest.mark.parametrize("least, group_suffixes", [(10, 1_000_000), (2, 1_000), (2, 40)])
def test_phrases_are_those_of_counting_all(documents, least, group_suffixes):
    """Small groups make words, then pairs of words, too heavy for one."""
    rows = [(r.lang, r.text) for r in documents.collect()]
    assert found(phrases.collocations(documents, least=least, group_suffixes=group_suffixes)) == brute_collocations(rows, least)


def test_gathered_counts_may_be_sent_on_early(documents, monkeypatch):
    monkeypatch.setattr(phrases, "GATHERED_SUFFIXES", 500)
    monkeypatch.setattr(phrases, "GATHERED_WORDS", 200)
    rows = [(r.lang, r.text) for r in documents.collect()]
    assert found(phrases.collocations(documents, least=3, top=50)) == brute_collocations(rows, 3, top=50)


def test_odd_texts(odd_docs, no_docs):
    rows = [(r.lang, r.text) for r in odd_docs.collect()]
    assert found(phrases.collocations(odd_docs, least=1)) == brute_collocations(rows, 1)
    assert found(phrases.collocations(no_docs)) == []


def test_scores_of_large_counts_are_exact(spark):
    a, left, right = 7_123_456_789_012, 9_876_543_210_987, 8_123_123_123_123
    row = spark.createDataFrame([(a, left, right)], "a long, l long, r long").select(phrases._score("a", "l", "r"))
    assert row.first()[0] == 10**6 * a * a // (left * right)


def test_words_with_one_hash_get_others(documents, monkeypatch):
    """Made-up hashes that clash until the third try."""
    plain = phrases.word_code
    monkeypatch.setattr(phrases, "word_code", lambda word, seed: plain(word, seed) % 1_000 + 1 if seed < 2 else plain(word, seed))
    rows = [(r.lang, r.text) for r in documents.collect()]
    assert found(phrases.collocations(documents)) == brute_collocations(rows, 10)


def test_words_are_sent_on_within_a_batch(monkeypatch):
    monkeypatch.setattr(phrases, "GATHERED_WORDS", 20)
    texts = [f"new{i} word{i} the".encode() for i in range(100)]
    batch = phrases.pa.RecordBatch.from_arrays([phrases.pa.array(["en"] * 100), phrases.pa.array(texts)], ["lang", "text"])
    sent = [b.to_pylist() for b in phrases._word_rows(iter([batch]), 0)]
    assert max(map(len, sent)) <= 20 + 3
    assert sum(r["n"] for rows in sent for r in rows) == 300


def test_suffixes_are_sent_on_in_small_batches(monkeypatch):
    monkeypatch.setattr(phrases, "SENT_ROWS", 10)
    texts = [f"new{i} word{i} the".encode() for i in range(1_000)]
    batch = phrases.pa.RecordBatch.from_arrays([phrases.pa.array(["en"] * 1_000), phrases.pa.array(texts)], ["lang", "text"])
    sent = [b.to_pylist() for b in phrases._suffix_rows(iter([batch]), 0, 50, {}, {})]
    assert max(map(len, sent)) == 10
    assert sum(len(r["suffixes"]) for rows in sent for r in rows) == 2_000 * 4 * 8


def test_pairs_of_heavy_words_take_one_python_step(documents):
    """Every further step would take a Python process of its own beside each task."""
    pairs = phrases._pairs_after(documents, 0, {"en": phrases.np.array([phrases.word_code(b"the", 0)])})
    plan = pairs._jdf.queryExecution().executedPlan().toString()
    assert plan.count("MapInArrow") == 1
    assert {r.first for r in pairs.collect()} == {phrases.word_code(b"the", 0)}
