"""Ranked search of documents by the words of a text.

A task reads its documents in shards and indexes each shard: for every word that some item
asks for, the documents with it and what the word adds to their scores. For an item, the short
lists are added up first, which leaves one list of documents with partial scores. Together
with the long lists it is then read block by block of documents. Every list knows its largest
value in a block, so blocks and documents that cannot reach the best found so far are skipped,
and the long lists are read for the rest alone. The result is that of scoring every document.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from voltaic.llm.storage import staged

TOP = 10
BLOCK = 128
FIRST_BLOCKS = 8
# A list is long if more than one in so many documents of the shard is on it.
LONG_SHARE = 8
SHARD_ENTRIES = 2_000_000
# Characters of all items that are searched for in one pass over the documents.
ITEM_CHARS = 32_000_000
# Letters, digits and all bytes of non-ASCII characters belong to words; A-Z are lower-cased.
_WORD_BYTES = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)).lower()


def words(text: bytes | None) -> list[bytes]:
    """The words of a UTF-8 text."""
    return (text or b"").translate(_WORD_BYTES).split()


def term_weight(documents: int, holding: int) -> int:
    """What a word counts that `holding` of all documents have."""
    return math.floor(1000 * math.log((2 * documents + 2) / (2 * holding + 1)))


class Shard:
    """Word lists of some documents. `terms` and `counts` are the documents' words and how often
    each occurs, one document after the other, `sizes` words for each."""

    def __init__(self, doc_ids: np.ndarray, discounts: np.ndarray, sizes: np.ndarray, terms: np.ndarray,
                 counts: np.ndarray, weights: np.ndarray):
        by_id = np.argsort(doc_ids, kind="stable")
        place = np.empty(len(by_id), np.int64)
        place[by_id] = np.arange(len(by_id))
        self.doc_ids = doc_ids[by_id]
        self.room = -(-len(doc_ids) // BLOCK) * BLOCK
        docs = np.repeat(place, sizes)
        counts = counts.astype(np.int64)
        adds = weights[terms] * (1_000_000_000 * counts // (1000 * counts + 8 * np.repeat(discounts, sizes)))
        order = np.argsort(terms, kind="stable")
        self.docs, self.adds = docs[order], adds[order]
        self.starts = np.searchsorted(terms[order], np.arange(len(weights) + 1))
        long = np.flatnonzero(np.diff(self.starts) > len(doc_ids) / LONG_SHARE)
        self.long = np.full(len(weights), -1)
        self.long[long] = np.arange(len(long))
        self.rows = np.zeros((len(long), self.room), np.int64)
        for row, term in enumerate(long.tolist()):
            at = slice(self.starts[term], self.starts[term + 1])
            self.rows[row, self.docs[at]] = self.adds[at]
        self.tops = self.rows.reshape(len(long), self.room // BLOCK, BLOCK).max(axis=2)

    def search(self, terms: np.ndarray, k: int, floor: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the documents that may be among the k best and score `floor` or more."""
        long = self.long[terms]
        short, long = terms[long < 0], long[long >= 0]
        spans = [np.arange(a, b) for a, b in zip(self.starts[short], self.starts[short + 1])]
        entries = np.concatenate(spans) if spans else np.zeros(0, np.int64)
        # Sums stay far below 2**53, so doubles hold them exactly.
        sums = np.bincount(self.docs[entries], self.adds[entries], self.room).astype(np.int64)
        if len(self.doc_ids) > k:
            floor = max(floor, int(np.partition(sums, -k)[-k]))
        bounds = sums.reshape(-1, BLOCK).max(axis=1) + self.tops[long].sum(axis=0)
        reach = int(self.tops[long].max(axis=1).sum()) if len(long) else 0
        order, at, step = np.argsort(-bounds, kind="stable"), 0, FIRST_BLOCKS
        found, scores = np.zeros(0, np.int64), np.zeros(0, np.int64)
        while at < len(order):
            blocks = order[at:at + step]
            blocks = blocks[bounds[blocks] >= max(floor, 1)]
            if not len(blocks):
                break  # the bounds only fall from here
            docs = (blocks[:, None] * BLOCK + np.arange(BLOCK)).ravel()
            docs = docs[sums[docs] + reach >= floor]
            total = sums[docs] + self.rows[long[:, None], docs].sum(axis=0)
            good = total >= max(floor, 1)
            found, scores = np.append(found, docs[good]), np.append(scores, total[good])
            best = np.lexsort((found, -scores))[:k]
            found, scores = found[best], scores[best]
            if len(found) == k:
                floor = max(floor, int(scores[-1]))
            at, step = at + step, step * 2
        return self.doc_ids[found], scores


def _word_counts(docs: DataFrame, vocabulary: list[bytes]) -> DataFrame:
    """Each document's number of words, and which of the vocabulary it has how often."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = {w: i for i, w in enumerate(shared.value)}.get
        for batch in batches:
            sizes, terms, counts = [], [], []
            for text in batch.column(1).cast(pa.binary()):
                found = words(text.as_py())
                known = np.fromiter(map(number, found, repeat(-1)), np.int32, len(found))
                known, n = np.unique(known[known >= 0], return_counts=True)
                sizes.append(len(found))
                terms.append(known.tobytes())
                counts.append(n.astype(np.int32).tobytes())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes, pa.int64()),
                                              pa.array(terms, pa.binary()), pa.array(counts, pa.binary())],
                                             ["doc_id", "n_words", "terms", "counts"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, n_words long, terms binary, counts binary")


def _holding(counted: DataFrame, n_terms: int) -> np.ndarray:
    """How many documents have each word of the vocabulary; summed in each task first."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(n_terms, np.int64)
        for batch in batches:
            terms = b"".join(batch.column(0).to_pylist())
            total += np.bincount(np.frombuffer(terms, np.int32), minlength=n_terms)
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(total[found])], ["term", "n"])

    rows = counted.select("terms").mapInArrow(run, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).toArrow()
    out = np.zeros(n_terms, np.int64)
    out[rows["term"].to_numpy()] = rows["n"].to_numpy()
    return out


def _search(docs: DataFrame, items: DataFrame, k: int) -> DataFrame:
    asked: dict[int | None, set[bytes]] = {}
    for item_id, text in items.select("item_id", F.col("text").cast("binary")).collect():
        asked.setdefault(item_id, set()).update(words(text))
    vocabulary = sorted(set().union(*asked.values()))
    number = {w: i for i, w in enumerate(vocabulary)}
    item_ids, searches = list(asked), [np.array(sorted(number[w] for w in found), np.int64) for found in asked.values()]

    counted = staged(_word_counts(docs, vocabulary), "word-counts")
    documents, length = counted.agg(F.count_if(F.col("n_words") > 0), F.sum("n_words")).first()
    weights = np.array([term_weight(documents, n) for n in _holding(counted, len(vocabulary)).tolist()], np.int64)
    shared = docs.sparkSession.sparkContext.broadcast((searches, weights))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        searches, weights = shared.value
        best = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(searches)
        held: list[pa.RecordBatch] = []

        def search_held() -> None:
            rows = pa.Table.from_batches(held)
            held.clear()
            terms = rows["terms"].to_pylist()
            discounts = np.array([10 + 90 * n * documents // length for n in rows["n_words"].to_pylist()], np.int64)
            shard = Shard(rows["doc_id"].to_numpy(), discounts, np.array([len(t) // 4 for t in terms]),
                          np.frombuffer(b"".join(terms), np.int32),
                          np.frombuffer(b"".join(rows["counts"].to_pylist()), np.int32), weights)
            for i, wanted in enumerate(searches):
                ids, scores = best[i]
                more, their = shard.search(wanted, k, int(scores[-1]) if len(ids) == k else 1)
                if len(more):
                    ids, scores = np.append(ids, more), np.append(scores, their)
                    order = np.lexsort((ids, -scores))[:k]
                    best[i] = ids[order], scores[order]

        entries = 0
        for batch in batches:
            if batch.num_rows:
                held.append(batch)
                entries += batch.column("terms").nbytes // 4
            if entries >= SHARD_ENTRIES:
                search_held()
                entries = 0
        if held:
            search_held()
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(np.arange(len(best)), [len(i) for i, _ in best]), pa.int32()),
             *(pa.array(np.concatenate([b[c] for b in best] or [np.zeros(0, np.int64)])) for c in (0, 1))],
            ["item", "doc_id", "score"])

    hits = (counted.where("n_words > 0 and doc_id is not null").select("doc_id", "n_words", "terms", "counts")
            .mapInArrow(run, "item int, doc_id long, score long"))
    order = Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")
    kind = items.schema["item_id"].dataType
    return (hits.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select(F.get(F.lit(item_ids).cast(f"array<{kind.simpleString()}>"), F.col("item")).alias("item_id"),
                    "rank", "doc_id", "score"))


def search_documents(docs: DataFrame, items: DataFrame, k: int = TOP) -> DataFrame:
    """The k documents that fit each item's words best: item_id, rank (from 1), doc_id and score.
    Equal scores go by doc_id.

    `docs` needs doc_id and text, `items` item_id and text; other columns are ignored. Null and
    empty texts have no words, and an item without words finds nothing. Rows of `items` that
    share an id, which may be null, are one item with the words of all. Repeated rows of `docs`
    are each a document; rows without doc_id count in the statistics and are not returned.
    Without documents or items there are no rows. Items with very much text in all are searched
    for in several passes, so that what the tasks share stays small.
    """
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    passes = 1 + chars // ITEM_CHARS
    turn = F.pmod(F.hash("item_id"), F.lit(passes))
    return reduce(DataFrame.unionByName, [_search(docs, items.where(turn == i), k) for i in range(passes)])
