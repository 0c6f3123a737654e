"""Near-duplicate documents by MinHash bands, odd sketches and exact set similarity.

A document is the set of its five-word shingles. Two documents are linked when their
sets' Jaccard similarity reaches a threshold, and linked documents form groups.

* Documents with equal sets are one class, represented by the smallest doc_id.
* MinHash samples in BANDS bands of ROWS find candidates: a pair at similarity 0.85
  shares no band with a probability under 1e-6.
* The samples are also folded into an odd sketch, a bitmap in which each sample flips one
  bit. Two sketches differ in at most one bit per sample that only one of them has, so one
  population count rejects candidates that are too far apart.
* A second bitmap folds the whole set in the same way. It differs in no more bits than the
  sets differ in shingles, so for sets up to a few thousand shingles it rejects nearly all
  candidates below the threshold, and never one above it.
* What is left is compared on full sets.

A band bucket may hold a large share of the corpus. Its members are therefore compared with
a few leaders of the bucket, not with each other; only members that no link has joined
by then are compared across groups, and only pairs whose bitmaps are close leave that
comparison. No link between groups is left out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from voltaic.llm.storage import staged

SHINGLE_WORDS = 5
PERCENT = 85
BANDS, ROWS = 20, 4
LEADERS = 4
SKETCH_WORDS = 8
# At the threshold 12 of the 80 samples differ on average, and more than 32 once in 1e8 pairs.
MAX_SKETCH_BITS = 2 * 32

_rng = np.random.default_rng(20)
_MIX = _rng.integers(0, 2**63, SHINGLE_WORDS, np.uint64) * np.uint64(2) + np.uint64(1)
_FLIP = _rng.integers(0, 2**63, BANDS * ROWS, np.uint64)
_SCALE = _rng.integers(0, 2**63, BANDS * ROWS, np.uint64) * np.uint64(2) + np.uint64(1)
_BAND = _rng.integers(0, 2**63, ROWS, np.uint64) * np.uint64(2) + np.uint64(1)


def _mixed(h: np.ndarray) -> np.ndarray:
    """Spread the information of every bit over the whole word."""
    h = (h ^ h >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    return h ^ h >> np.uint64(31)


def shingle_set(text: str | None) -> np.ndarray:
    """Sorted distinct 64-bit hashes of a text's shingles. A-Z are lower-cased and words end
    at ASCII white space; a text of fewer words is one shingle, one without words none."""
    words = np.array([xxh3_64_intdigest(w) for w in (text or "").encode().lower().split()], np.uint64)
    if not len(words):
        return words
    n = min(SHINGLE_WORDS, len(words))
    runs = sum((words[i:len(words) - n + 1 + i] * _MIX[i] for i in range(n)), np.uint64(n))
    return np.unique(_mixed(runs))


def samples(shingles: np.ndarray) -> np.ndarray:
    """The MinHash samples of a non-empty set."""
    best = np.full(len(_FLIP), 2**64 - 1, np.uint64)
    for i in range(0, len(shingles), 4096):
        part = shingles[i:i + 4096, None]
        np.minimum(best, ((part ^ _FLIP) * _SCALE).min(axis=0), out=best)
    return best


def parities(hashes: np.ndarray) -> np.ndarray:
    """Bitmap, as 64-bit words, in which every hash flips one bit."""
    bits = np.bincount((hashes % np.uint64(64 * SKETCH_WORDS)).astype(np.int64), minlength=64 * SKETCH_WORDS) & 1
    return np.packbits(bits.astype(np.uint8)).view(np.uint64)


def odd_sketch(sampled: np.ndarray) -> np.ndarray:
    """Bitmap of the parities of the MinHash samples."""
    return parities(_mixed(sampled + _FLIP))


def _close(a: str, b: str, percent: int) -> F.Column:
    """Whether the bitmaps of two classes, structs of n_shingles, sketch and folded, allow a link."""
    def differing(name: str) -> F.Column:
        words = [F.bit_count(F.col(f"{a}.{name}")[i].bitwiseXOR(F.col(f"{b}.{name}")[i])) for i in range(SKETCH_WORDS)]
        return sum(words[1:], words[0])

    # At the threshold the sets differ in (100 - percent) % of their union.
    total = F.col(f"{a}.n_shingles") + F.col(f"{b}.n_shingles")
    return (((100 + percent) * differing("folded") <= (100 - percent) * total)
            & (differing("sketch") <= MAX_SKETCH_BITS))


def _signatures(docs: DataFrame) -> DataFrame:
    """doc_id, a hash of the text, n_shingles, a 128-bit hash of the set, its bands and its two bitmaps."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch.column(1):
                s = shingle_set(text.as_py())
                if not len(s):
                    rows.append((0, 0, 0, [], [], []))
                    continue
                m = samples(s)
                bands = _mixed((m.reshape(BANDS, ROWS) * _BAND).sum(axis=1, dtype=np.uint64)
                               + np.arange(BANDS, dtype=np.uint64))
                keys = np.array([s.sum(dtype=np.uint64), _mixed(s).sum(dtype=np.uint64)]).view(np.int64)
                rows.append((len(s), *keys.tolist(), bands.view(np.int64), odd_sketch(m).view(np.int64),
                             parities(s).view(np.int64)))
            columns = list(zip(*rows)) if rows else [[]] * 6
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(2), *[pa.array(c, pa.int64()) for c in columns[:3]],
                 *[pa.array(c, pa.list_(pa.int64())) for c in columns[3:]]],
                ["doc_id", "text_hash", "n_shingles", "set1", "set2", "bands", "sketch", "folded"])

    return docs.select(F.col("doc_id").cast("long"), "text", F.xxhash64("text")).mapInArrow(
        run, "doc_id long, text_hash long, n_shingles long, set1 long, set2 long, bands array<long>, sketch array<long>, "
             "folded array<long>")


def _sets(docs: DataFrame) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [shingle_set(t.as_py()).view(np.int64) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.list_(pa.int64()))],
                                             ["id", "shingles"])

    return docs.mapInArrow(run, "id long, shingles array<long>")


def _bitmaps(classes: DataFrame, name: str) -> DataFrame:
    return classes.select(F.col("id").alias(name), F.struct("n_shingles", "sketch", "folded").alias(f"{name}_bits"))


def _linked(near: DataFrame, docs: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) of class representatives whose full sets are similar enough."""
    def side(name: str) -> DataFrame:
        return sets.select(F.col("id").alias(name), F.col("shingles").alias(f"{name}_shingles"))

    near = staged(near, "near-pairs")
    ids = near.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    sets = staged(_sets(docs.select("doc_id", "text").join(ids, "doc_id")), "shingle-sets")
    compared = near.join(side("a"), "a").join(side("b"), "b").select(
        "a", "b", (F.size("a_shingles") + F.size("b_shingles")).alias("total"),
        F.size(F.array_intersect("a_shingles", "b_shingles")).alias("shared"))
    return compared.where(100 * F.col("shared") >= percent * (F.col("total") - F.col("shared"))).select("a", "b")


def connected(links: DataFrame) -> DataFrame:
    """Groups of linked ids: id and group, the smallest id reachable. Every step takes the
    smallest group next to an id and then that group's own group, so paths halve."""
    both = staged(links.select("a", "b").union(links.select("b", "a")).distinct(), "links")
    groups = both.groupBy(F.col("a").alias("id")).agg(F.least("id", F.min("b")).alias("group"))
    while True:
        groups = staged(groups, "groups")
        beside = (both.join(groups.select(F.col("id").alias("b"), "group"), "b")
                  .groupBy(F.col("a").alias("id")).agg(F.min("group").alias("beside")))
        near = groups.join(beside, "id").select("id", F.least("group", "beside").alias("group"), F.col("group").alias("was"))
        above = groups.select(F.col("id").alias("group"), F.col("group").alias("above"))
        moved = staged(near.join(above, "group").select("id", F.least("group", "above").alias("group"), "was"), "groups")
        if moved.where("group < was").isEmpty():
            return groups
        groups = moved.select("id", "group")


def near_duplicates(docs: DataFrame, percent: int = PERCENT) -> DataFrame:
    """Group near-duplicates: doc_id, n_shingles, component_id (the smallest doc_id of the
    group) and kept (whether the document is that one).

    Documents are linked if 100 * |intersection| >= percent * |union| of their shingle sets;
    percent must be 85 or more for the stated miss rate. `docs` needs doc_id and text;
    other columns are ignored. Texts without words are linked with nothing. Rows without
    doc_id are kept and have no component; rows that share one are one document with several
    texts. No documents give no rows.
    """
    return _grouped(docs, percent).drop("text_hash")


def _grouped(docs: DataFrame, percent: int) -> DataFrame:
    """`near_duplicates` with a hash of each text."""
    signed = staged(_signatures(docs), "signatures")
    key = ["n_shingles", "set1", "set2"]
    classes = staged(signed.where("n_shingles > 0 and doc_id is not null").groupBy(*key).agg(
        F.min("doc_id").alias("id"), F.any_value("bands").alias("bands"), F.any_value("sketch").alias("sketch"),
        F.any_value("folded").alias("folded")), "classes")
    members = classes.select("id", F.explode("bands").alias("band"))
    draws = [F.min_by("id", F.xxhash64("id", F.lit(i))).alias(f"leader{i}") for i in range(LEADERS)]
    leaders = members.groupBy("band").agg(F.count("*").alias("n"), *draws).where("n > 1")
    crowded = staged(members.join(leaders, "band"), "band-members")
    stars = (crowded.select("id", F.explode(F.array(*[f"leader{i}" for i in range(LEADERS)])).alias("leader"))
             .where("id != leader").select(F.least("id", "leader").alias("a"), F.greatest("id", "leader").alias("b"))
             .distinct())
    near = (stars.join(_bitmaps(classes, "a"), "a").join(_bitmaps(classes, "b"), "b")
            .where(_close("a_bits", "b_bits", percent)).select("a", "b"))
    links = staged(_linked(near, docs, percent), "star-links")
    groups = connected(links)

    # Members of one bucket that are still in different groups.
    placed = crowded.select("band", "id").join(groups, "id", "left").select(
        "band", "id", F.coalesce("group", "id").alias("group"))
    apart = placed.groupBy("band").agg(F.min("group").alias("low"), F.max("group").alias("high")).where("low < high")
    placed = staged(placed.join(apart.select("band"), "band").withColumnRenamed("id", "a")
                    .join(_bitmaps(classes, "a"), "a"), "apart")
    other = placed.select(F.col("band").alias("b_band"), F.col("a").alias("b"), F.col("group").alias("b_group"), F.col("a_bits").alias("b_bits"))
    rest = (placed.join(other, (F.col("band") == F.col("b_band")) & (F.col("a") < F.col("b"))
                        & (F.col("group") != F.col("b_group")) & _close("a_bits", "b_bits", percent))
            .select("a", "b").distinct())
    groups = connected(links.union(_linked(rest, docs, percent)))

    named = classes.join(groups, "id", "left").select(
        *key, F.coalesce("group", "id").alias("component_id"))
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id"))
    return signed.select("doc_id", "text_hash", *key).join(named, key, "left").select(
        "doc_id", "text_hash", "n_shingles", component.alias("component_id"),
        F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept"))


def drop_near_duplicates(docs: DataFrame, percent: int = PERCENT) -> DataFrame:
    """The documents without all but the smallest doc_id of each group, in the same columns. Of
    rows that share a doc_id, only those whose text is in such a group go."""
    gone = _grouped(docs, percent).where("not kept").select(
        F.col("doc_id").alias("_gone_id"), F.col("text_hash").alias("_gone_text")).distinct()
    same = (F.col("doc_id") == F.col("_gone_id")) & (F.xxhash64("text") == F.col("_gone_text"))
    return docs.join(gone, same, "left_anti")
