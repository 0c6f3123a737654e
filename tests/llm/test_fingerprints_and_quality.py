import pytest
from pyspark.sql import functions as F

from tests.llm.brute import edited, quality_counts, sha, shingles
from voltaic.llm.fingerprints import edit_sensitivity, with_fingerprint, with_likeness
from voltaic.llm.quality import COUNTS, judge_quality


@pytest.mark.parametrize("which", ["documents", "odd_docs"])
def test_edit_sensitivity(request, which):
    docs = request.getfixturevalue(which)
    texts = {r.doc_id: r.text or "" for r in docs.select("doc_id", "text").collect()}
    want = edited(texts)
    rows = {r.doc_id: r for r in edit_sensitivity(docs, rows_per_range=7).collect()}
    assert rows.keys() == texts.keys()
    order = sorted(texts, reverse=True)
    misses = []
    for i, doc_id in enumerate(order):
        r = rows[doc_id]
        assert (r.n_chars, r.edited_sha256) == (len(texts[doc_id]), sha(want[doc_id]))
        a, b, c = (shingles(t) for t in (texts[doc_id], want[doc_id], texts[order[(i + 1) % len(order)]]))
        for other, got in ((b, r.near_edited), (c, r.near_next)):
            assert 0 <= got <= 1
            if min(len(a), len(other)) >= 60:  # smaller sets leave few hashes to estimate from
                misses.append(abs(len(a & other) / min(len(a), len(other)) - got))
    assert len({r.fingerprint for r in rows.values()}) <= len(set(texts.values()))
    assert which == "odd_docs" or len(misses) > 100
    assert not misses or sum(misses) / len(misses) < 0.03 and max(misses) < 0.3


def test_fingerprints_compare_unequal_documents(spark):
    words = [f"w{i}" for i in range(40_000)]
    df = spark.createDataFrame([(" ".join(words), " ".join(words[5_000:6_500]), " ".join(words[:300]) + " x" * 300)],
                               "long string, inside string, half string")
    for c in df.columns:
        df = with_fingerprint(df, c, c)
    for a, b in (("long", "inside"), ("half", "long"), ("inside", "half")):
        df = with_likeness(df, a, b, f"{a}_{b}")
    r = df.first()
    assert r.long_inside == 1 and r.half_long > 0.85 and r.inside_half == 0
    assert 9_000 < len(r.long) < 11_000


def test_fingerprints_of_parts_merge_by_union(spark):
    """The union of the parts' fingerprints is that of the joined shingles."""
    words = [f"w{i}" for i in range(3_000)]
    df = spark.createDataFrame([(" ".join(words), " ".join(words[:1_604]), " ".join(words[1_600:]))], "whole string, a string, b string")
    for c in df.columns:
        df = with_fingerprint(df, c, c)
    r = df.first()
    assert r.whole == sorted({*r.a, *r.b})


def test_short_texts_inside_a_long_one_are_found(spark):
    words = [f"w{i}" for i in range(30_000)]
    df = spark.createDataFrame([(" ".join(words), " ".join(words[i:i + 24])) for i in range(0, 3_000, 30)], "long string, short string")
    for c in df.columns:
        df = with_fingerprint(df, c, c)
    found = [r.alike for r in with_likeness(df, "long", "short", "alike").collect()]
    assert found.count(1.0) >= 97


@pytest.mark.parametrize("which", ["documents", "odd_docs"])
def test_quality_counts(request, which):
    docs = request.getfixturevalue(which)
    texts = {r.doc_id: r.text or "" for r in docs.select("doc_id", "text").collect()}
    rows = judge_quality(docs).collect()
    assert len(rows) == len(texts)
    for r in rows:
        n = quality_counts(texts[r.doc_id])
        assert tuple(r[c] for c in COUNTS) == n, texts[r.doc_id][:60]
        assert r.base_failed == (n[0] < 50 or 100 * n[4] > 50 * n[0]) and not (r.base_failed and r.kept)


def test_noise_differs_from_its_language(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")
    labels = spark.read.parquet(f"{data_dir}/sf0.01/labels.parquet")
    judged = judge_quality(docs).where("not base_failed").join(labels, "doc_id")
    kept = {r.quality: r.share for r in judged.groupBy("quality").agg(F.avg(F.col("kept").cast("int")).alias("share")).collect()}
    assert kept[1] > 0.98 and kept[0] < 0.3


def test_no_documents(no_docs):
    assert edit_sensitivity(no_docs).count() == 0 and judge_quality(no_docs).count() == 0
