"""Toxicity scores from the nearest labelled examples.

Texts are compared by TF-IDF cosine over all terms of the examples: words, and word
beginnings for inflected languages. A term weighs more the more often it occurs in toxic
examples than chance explains; no term is left out. The nearest examples vote, weighted by
closeness, and are returned as evidence.

The examples lie in an inverted index cut into blocks. Lists of rare terms are short and are
added up first. The most common terms, which nearly every example has, are kept as a table by
block instead, with the largest weight of each term in each block. These bound what any
example of a block can reach, and only blocks whose bounds allow for one of the k nearest are
searched, for many texts at a time. The result is that of comparing with every example.

The examples are a bounded sample of the labelled rows (MAX_EXAMPLES), chosen by a
hash. Document frequencies are counted over the whole corpus. Terms are held as 64-bit
hashes in one sorted array; tasks count and weigh them, and the index is put together from
their arrays.
"""

from __future__ import annotations

import re
from collections import ChainMap
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import cached_property

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_digest

from voltaic.llm.storage import staged

MAX_EXAMPLES = 20_000
NEIGHBOURS = 15
BLOCK = 64
GROUP = 8
COMMON_TERMS = 512
# The best bounded blocks are searched first; after so many, texts need fewer of the others.
BLOCK_ROUNDS = (8, 56)
TEXTS_AT_ONCE = 128
BEGINNINGS = (5, 7)
WORD = re.compile(r"[^\W\d_]{3,}")


def word_terms(word: str) -> list[str]:
    """The word and, marked by a star, its beginnings."""
    return [word, *[word[:n] + "*" for n in BEGINNINGS if len(word) >= n]]


def _hashes(words: list[str]) -> tuple[np.ndarray, list[int]]:
    """The hashes of all terms of the words, and how many terms each word has."""
    terms = [word_terms(w) for w in words]
    hashes = b"".join([xxh3_64_digest(t) for found in terms for t in found])
    return np.frombuffer(hashes, ">u8").astype(np.uint64), [len(t) for t in terms]


class TermCounter:
    """Counts the known terms of texts, given as sorted hashes. Words never cross spaces, so what
    stands between two spaces is looked up as a whole once it has been seen, and else by its
    words; the places of their terms are remembered as packed 32-bit numbers."""

    def __init__(self, terms: np.ndarray, remembered: int = 100_000):
        self.terms, self.remembered = terms, remembered
        self.parts: dict[str, bytes] = {}
        self.words: dict[str, bytes] = {}

    def _find(self, words: list[str]) -> dict[str, bytes]:
        hashes, sizes = _hashes(words)
        at = np.searchsorted(self.terms, hashes)
        known = self.terms[np.minimum(at, len(self.terms) - 1)] == hashes if len(self.terms) else np.zeros(len(at), bool)
        places = at[known].astype(np.int32).tobytes()
        ends = (4 * np.cumsum(known)[np.cumsum(sizes) - 1]).tolist()
        return {w: places[start:end] for w, start, end in zip(words, [0, *ends], ends)}

    def _look_up(self, parts: list[str]) -> list[bytes]:
        words = [WORD.findall(p) for p in "\n".join(parts).lower().split("\n")]
        known = self.words
        new = list({w for found in words for w in found if w not in known})
        if new:
            fresh = self._find(new)
            if len(known) < self.remembered:
                known.update(fresh)
            else:
                known = ChainMap(fresh, known)
        return [known[f[0]] if len(f) == 1 else b"".join([known[w] for w in f]) for f in words]

    def __call__(self, text: str | None) -> tuple[np.ndarray, np.ndarray]:
        """The places of the text's terms, in order, and how often each occurs."""
        parts = (text or "").split()
        found = list(map(self.parts.get, parts))
        new = [p for p, f in zip(parts, found) if f is None]
        if new:
            fresh = self._look_up(new)
            found += fresh
            if len(self.parts) < self.remembered:
                self.parts.update(zip(new, fresh))
        places = np.sort(np.frombuffer(b"".join(filter(None, found)), np.int32))
        starts = np.flatnonzero(np.diff(places, prepend=-1))
        return places[starts], np.diff(starts, append=len(places))


@dataclass
class ExampleIndex:
    """Labelled examples as unit vectors over their terms; `idf` holds the terms' weights.
    `prior` is the share of toxic examples."""

    terms: np.ndarray = field(default_factory=lambda: np.zeros(0, np.uint64))
    idf: np.ndarray = field(default_factory=lambda: np.zeros(0))
    vectors: list[tuple[np.ndarray, np.ndarray]] = field(default_factory=list)
    toxic: np.ndarray = field(default_factory=lambda: np.zeros(0))
    doc_ids: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int64))
    prior: float = 0.0

    def vector(self, counts: dict[int, int] | tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """The unit vector of counted terms: by term, or as `TermCounter` gives them."""
        if isinstance(counts, dict):
            terms = np.array(sorted(counts), np.int64)
            counts = terms, np.array([counts[t] for t in terms.tolist()])
        terms, n = counts
        weights = (1 + np.log(n)) * self.idf[terms]
        return terms, weights / max(np.linalg.norm(weights), 1e-12)

    def build(self) -> None:
        """Order examples by the term that ties them most to others, so that blocks are alike,
        and file their postings by term, those of the most common terms first."""
        often = np.zeros(len(self.terms), np.int64)
        for terms, _ in self.vectors:  # a vector has each term once
            often[terms] += 1
        shared = np.sqrt(often)
        order = sorted(range(len(self.vectors)), key=lambda i: (
            int(self.vectors[i][0][np.argmax(self.vectors[i][1] * shared[self.vectors[i][0]])]), i))
        self.toxic, self.doc_ids = self.toxic[order], self.doc_ids[order]
        self.blocks = -(-len(order) // BLOCK)
        self.place = np.empty(len(self.terms), np.int32)
        self.place[np.argsort(-often, kind="stable")] = np.arange(len(self.terms))
        self.starts = np.append(0, np.cumsum(np.sort(often)[::-1]))
        # Filed one example at a time: sorting all postings at once would take several times their room.
        self.postings = np.empty(self.starts[-1], [("row", np.min_scalar_type(len(order))), ("weight", np.float32)])
        free = self.starts[:-1].copy()
        for row, i in enumerate(order):
            terms, weights = self.vectors[i]
            places = self.place[terms]
            at = free[places]
            self.postings["row"][at], self.postings["weight"][at] = row, weights
            free[places] += 1

    @cached_property
    def common(self) -> np.ndarray:
        """The weights of the common terms in each example, made where they are needed: the
        postings take less room on their way to the tasks."""
        starts = self.starts[:COMMON_TERMS + 1]
        table = np.zeros((self.blocks * BLOCK, len(starts) - 1), np.float32)
        filed = self.postings[:starts[-1]]
        table[filed["row"], np.repeat(np.arange(len(starts) - 1), np.diff(starts))] = filed["weight"]
        return table

    @cached_property
    def common_max(self) -> np.ndarray:
        """The largest weight of each common term in each block."""
        return self.common.reshape(self.blocks, BLOCK, -1).max(axis=1)

    def nearest(self, vectors: list[tuple[np.ndarray, np.ndarray]], k: int = NEIGHBOURS) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each unit vector, positions and cosines of the k closest examples, the closest
        first and equal ones in order; only examples that share a term."""
        n, width = self.blocks * BLOCK, self.common.shape[1]
        asked = np.zeros((len(vectors), width), np.float32)
        scores = np.zeros((len(vectors), n), np.float32)
        filed, size = memoryview(self.postings.view(np.uint8)), self.postings.itemsize
        for i, (terms, weights) in enumerate(vectors):
            place, weights = self.place[terms], weights.astype(np.float32)
            rare = place >= width
            asked[i, place[~rare]] = weights[~rare]
            starts, stops = self.starts[place[rare]], self.starts[place[rare] + 1]
            ranges = zip((starts * size).tolist(), (stops * size).tolist())
            found = np.frombuffer(b"".join([filed[a:b] for a, b in ranges]), self.postings.dtype)
            scores[i] = np.bincount(found["row"], found["weight"] * np.repeat(weights[rare], stops - starts), n)

        def floor() -> np.ndarray:
            """What the k-th best reaches at least: the k-th best of small groups' best."""
            best = scores.reshape(len(vectors), GROUP, -1).max(axis=1)
            return np.partition(best, -k, axis=1)[:, -k] if k <= best.shape[1] else np.zeros(len(vectors), np.float32)

        bounds = scores.reshape(len(vectors), self.blocks, BLOCK).max(axis=2) + asked @ self.common_max.T
        order = np.argsort(-bounds.sum(axis=0), kind="stable")
        for start, stop in zip((0, *BLOCK_ROUNDS), (*BLOCK_ROUNDS, self.blocks)):
            # Partial scores only grow, so their floor holds for the whole ones. The margin covers rounding.
            least = floor() - 1e-5
            for block in order[start:stop]:
                need = np.flatnonzero(bounds[:, block] >= least)
                at = slice(block * BLOCK, (block + 1) * BLOCK)
                scores[need, at] += asked[need] @ self.common[at].T
        out = []
        for row, least in zip(scores, floor()):
            at = np.flatnonzero((row >= least - 1e-6) & (row > 0))
            at = at[np.lexsort((at, -row[at].round(6)))[:k]]
            out.append((at, row[at].astype(float)))
        return out

    def score(self, counts: list[tuple[np.ndarray, np.ndarray]]) -> list[tuple[float, list[int]]]:
        """For each text's terms its toxicity from 0 to 1, and the ids of the closest examples.
        One vote of the prior steadies texts that are close to few examples."""
        out: list[tuple[float, list[int]]] = [(self.prior, [])] * len(counts)
        told = [i for i, c in enumerate(counts) if len(c[0]) and len(self.doc_ids)]
        for start in range(0, len(told), TEXTS_AT_ONCE):
            some = told[start:start + TEXTS_AT_ONCE]
            for i, (at, cosines) in zip(some, self.nearest([self.vector(counts[i]) for i in some])):
                votes = cosines**2 / (1.05 - np.minimum(cosines, 1))
                score = (votes @ self.toxic[at] + self.prior) / (votes.sum() + 1)
                out[i] = min(float(score), 1.0), self.doc_ids[at[:3]].tolist()
        return out


def _term_votes(examples: DataFrame) -> DataFrame:
    """In how many examples, and in how many toxic ones, each term occurs."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            seen = [np.unique(_hashes(sorted(set(WORD.findall((text or "").lower()))))[0]) for text in batch["text"]]
            label = np.repeat(batch["toxic"].to_numpy(np.int64), [len(t) for t in seen])
            terms, at = np.unique(np.concatenate([*seen, np.zeros(0, np.uint64)]), return_inverse=True)
            yield pd.DataFrame({"term": terms.view(np.int64), "n": np.bincount(at, minlength=len(terms)),
                                "toxic": np.bincount(at, label, len(terms)).astype(np.int64)})

    return (examples.select("text", "toxic").mapInPandas(run, "term long, n long, toxic long")
            .groupBy("term").agg(F.sum("n").alias("n"), F.sum("toxic").alias("toxic")))


def _document_frequencies(docs: DataFrame, terms: np.ndarray) -> np.ndarray:
    """In how many documents each term occurs, over all documents."""
    shared = docs.sparkSession.sparkContext.broadcast(terms)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        count, total = TermCounter(shared.value), np.zeros(len(shared.value), np.int32)
        for batch in batches:
            for text in batch["text"]:
                total[count(text)[0]] += 1
        term = np.flatnonzero(total)
        yield pd.DataFrame({"term": term, "n": total[term].astype(np.int64)})

    counted = (docs.select("text").mapInPandas(run, "term long, n long")
               .groupBy("term").agg(F.sum("n").alias("n")).toArrow())
    found = np.zeros(len(terms))
    found[counted["term"].to_numpy()] = counted["n"].to_numpy()
    shared.unpersist()
    return found


def _vectors(examples: DataFrame, index: ExampleIndex) -> DataFrame:
    """doc_id, toxic, and the terms and weights of each example that has any."""
    shared = examples.sparkSession.sparkContext.broadcast(index)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        count = TermCounter(shared.value.terms)
        for batch in batches:
            found = [shared.value.vector(count(t)) for t in batch["text"]]
            rows = pd.DataFrame({"doc_id": batch["doc_id"], "toxic": batch["toxic"].astype("int64"),
                                 "terms": [t.astype(np.int32).tobytes() for t, _ in found],
                                 "weights": [w.astype(np.float32).tobytes() for _, w in found]})
            yield rows[[len(t) > 0 for t, _ in found]]

    return examples.mapInPandas(run, "doc_id long, toxic long, terms binary, weights binary")


def fit_examples(docs: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES) -> ExampleIndex:
    """Index labelled examples: `labels` has doc_id and toxic (0 or 1), `docs` doc_id and
    text. Rows without a label are skipped, and equal texts count once. If all examples have
    the same label every text gets that label, and 0 if there is no example at all."""
    chosen = (labels.where("toxic is not null and doc_id is not null").select("doc_id", "toxic")
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_examples))
    examples = staged(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
                      .groupBy(F.xxhash64("text").alias("same"))
                      .agg(F.min_by(F.struct("doc_id", "text", "toxic"), "doc_id").alias("e"))
                      .select("e.*"), "examples")
    n, toxic = examples.agg(F.count("*"), F.sum(F.col("toxic").cast("long"))).first()
    base = (toxic or 0) / max(n, 1)
    index = ExampleIndex(prior=base)
    if not 0 < base < 1:
        return index
    votes = _term_votes(examples).toArrow()
    terms = votes["term"].to_numpy().view(np.uint64)
    order = np.argsort(terms)
    index.terms = terms[order]
    seen, in_toxic = votes["n"].to_numpy()[order], votes["toxic"].to_numpy()[order]
    del votes, terms, order
    deviations = (in_toxic - seen * base) / np.sqrt(seen * base * (1 - base))
    index.idf = np.log(1 + max(docs.count(), 1) / np.maximum(_document_frequencies(docs, index.terms), 1))
    index.idf *= 1 + np.maximum(deviations, 0)
    del seen, in_toxic, deviations
    rows = _vectors(examples, index).toArrow()
    if rows.num_rows:
        order = np.argsort(rows["doc_id"].to_numpy(), kind="stable")
        index.toxic, index.doc_ids = rows["toxic"].to_numpy()[order].astype(float), rows["doc_id"].to_numpy()[order]
        found = [(np.frombuffer(t.as_buffer(), np.int32), np.frombuffer(w.as_buffer(), np.float32))
                 for t, w in zip(rows["terms"], rows["weights"])]
        index.vectors = [found[i] for i in order]
        del rows, found
        index.build()
        index.vectors = []  # the postings hold them
    return index


def score_toxicity(docs: DataFrame, index: ExampleIndex) -> DataFrame:
    """Score every document: doc_id, score (0 to 1) and evidence (ids of up to three of
    the closest examples, the closest first).

    `docs` needs doc_id and text; other columns are ignored. A null or empty text, like
    any without a term of the examples, gets the prior and no evidence. Repeated rows are each
    scored, a null doc_id stays null, and no documents give no rows.
    """
    shared = docs.sparkSession.sparkContext.broadcast(index)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        index = shared.value
        count = TermCounter(index.terms)
        for batch in batches:
            scored = index.score([count(t) for t in batch["text"]])
            yield pd.DataFrame({"doc_id": batch["doc_id"].astype("Int64"), "score": [s for s, _ in scored],
                                "evidence": [e for _, e in scored]})

    return docs.select("doc_id", "text").mapInPandas(run, "doc_id long, score double, evidence array<long>")


def drop_toxic(docs: DataFrame, index: ExampleIndex, threshold: float) -> DataFrame:
    """The documents that score below `threshold`, in the same columns."""
    shared = docs.sparkSession.sparkContext.broadcast(index)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        count = TermCounter(shared.value.terms)
        for texts in batches:
            yield pd.Series([s for s, _ in shared.value.score([count(t) for t in texts])], dtype=float)

    return docs.where(score("text") < threshold)
