"""Phrases whose words occur together more often than apart, from truncated suffix trees.

The suffixes of a text start at each of its words; a tree over their first DEPTH words holds
every phrase up to that length, and the leaves below a phrase add up to its occurrences.
One tree would not fit in memory. It is partitioned vertically: first words are packed into
groups whose suffixes stay within a budget, and a word with more suffixes than that is
extended by the next word, and by the one after if need be. Each group's trees are built
and counted in one task, without the others.

Words are handled as 64-bit hashes. The table of all words proves that no two of them share
one; otherwise other hashes are taken.
"""

from __future__ import annotations

import heapq
from collections import Counter
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from voltaic.llm.storage import staged

DEPTH = 3
MIN_COUNT = 10
TOP = 2_000
# A phrase is dropped if a longer one has at least this percentage of its occurrences.
COVERED_PERCENT = 50
GROUP_SUFFIXES = 1_000_000
# Words with over one in so many of a group's suffixes are packed, the others are dealt by hash.
PACKED_SHARE = 32
# Words and suffixes that a task gathers before it sends their counts on.
GATHERED_WORDS, GATHERED_SUFFIXES = 200_000, 1_000_000
MERGED_SUFFIXES = 500_000
# Small rows keep the batches small that Spark exchanges with Python.
ROW_SUFFIXES = 64
SENT_ROWS = 2_000
TOP_PARTS = 64
UNKNOWN_LANG = "und"

_BREAK = b"\n"
_CLEAN = bytes.maketrans(b".,;:!?\x0b\x0c\r\t", b"\n\n\n\n\n\n\n\n\n ")
_CLEAN = bytes(_CLEAN[b] for b in range(256)).lower()
_LOCAL_BITS = 21
_SPREAD = np.uint64(0xBF58476D1CE4E5B9)


def tokens(text: bytes | None) -> list[bytes]:
    """The words of a UTF-8 text in order, A-Z lower-cased, with a line feed where a piece ends.
    Empty strings in between mean nothing."""
    return (text or b"").translate(_CLEAN).replace(_BREAK, b" \n ").split(b" ")


def word_code(word: bytes, seed: int) -> int:
    """The word's hash as a signed integer; never 0, which stands for no word."""
    return xxh3_64_intdigest(word, seed) - 2**63 or 1


def _texts(docs: DataFrame) -> DataFrame:
    return docs.select(F.coalesce(F.col("lang").cast("string"), F.lit(UNKNOWN_LANG)).alias("lang"),
                       F.col("text").cast("binary").alias("text"))


def _word_rows(batches: Iterator[pa.RecordBatch], seed: int) -> Iterator[pa.RecordBatch]:
    """lang, word, code and n of the words of all texts. Counts are sent on as soon as GATHERED_WORDS
    words are held, within a batch too, so that new words in every text don't fill the memory."""
    found: dict[str, Counter] = {}
    held = 0

    def counted() -> Iterator[pa.RecordBatch]:
        for lang, words in found.items():
            words.pop(b"", None)
            words.pop(_BREAK, None)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(words), pa.string()), pa.array(list(words), pa.binary()),
                 pa.array([word_code(w, seed) for w in words], pa.int64()), pa.array(list(words.values()), pa.int64())],
                ["lang", "word", "code", "n"])
        found.clear()

    for batch in batches:
        for lang, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            words = found.setdefault(lang, Counter())
            held -= len(words)
            words.update(tokens(text.as_py()))
            held += len(words)
            if held > GATHERED_WORDS:
                yield from counted()
                held = 0
    yield from counted()


def _vocabulary(docs: DataFrame, seed: int) -> DataFrame:
    """lang, word, code and n of all words."""
    return (_texts(docs).mapInArrow(lambda batches: _word_rows(batches, seed), "lang string, word binary, code long, n long")
            .groupBy("lang", "word", "code").agg(F.sum("n").alias("n")))


class _Numbers(dict):
    """Numbers words as they come; 0 is nothing, 1 the end of a piece."""

    def __init__(self):
        super().__init__({b"": 0, _BREAK: 1})

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self)
        return number


class SuffixCounter:
    """Counts the suffixes of one language's texts by their first DEPTH words."""

    def __init__(self, seed: int):
        self.seed = seed
        self.clear()

    def clear(self) -> None:
        self.numbers, self.runs, self.size = _Numbers(), [], 0

    def add(self, text: bytes | None) -> None:
        found = tokens(text)
        run = np.fromiter(map(self.numbers.__getitem__, found), np.int32, len(found))
        self.runs.append(run[run > 0])
        self.runs.append(np.ones(1, np.int32))
        self.size += len(found)

    def full(self) -> bool:
        return self.size >= GATHERED_SUFFIXES or len(self.numbers) >= GATHERED_WORDS

    def counts(self) -> np.ndarray:
        """Rows of up to three word codes (0 where a piece ended) and a count, of all suffixes
        of two words or more."""
        words = np.concatenate([*self.runs, np.ones(2, np.int32)]).astype(np.int64)
        first, second, third = words[:-2], words[1:-1], words[2:]
        long = (first > 1) & (second > 1)
        packed = (first[long] << 2 * _LOCAL_BITS) | (second[long] << _LOCAL_BITS) | third[long]
        packed, n = np.unique(packed, return_counts=True)
        codes = np.array([0, 0, *(word_code(w, self.seed) for w in list(self.numbers)[2:])], np.int64)
        low = (1 << _LOCAL_BITS) - 1
        return np.column_stack([codes[packed >> 2 * _LOCAL_BITS], codes[packed >> _LOCAL_BITS & low], codes[packed & low], n])


def _mixed(*columns: np.ndarray) -> np.ndarray:
    out = np.zeros(len(columns[0]), np.uint64)
    for column in columns:
        out = (out ^ column.view(np.uint64)) * _SPREAD
        out ^= out >> np.uint64(29)
    return out


def packed_groups(sizes: list[int], groups: int) -> list[int]:
    """A group for each size, with about equal sums: the largest first, each to the emptiest group."""
    loads, out = [(0, g) for g in range(groups)], [0] * len(sizes)
    for i in sorted(range(len(sizes)), key=lambda i: (-sizes[i], i)):
        load, out[i] = loads[0]
        heapq.heapreplace(loads, (load + sizes[i], out[i]))
    return out


def group_numbers(suffixes: np.ndarray, groups: int, packed: np.ndarray, heavy_pairs: np.ndarray) -> np.ndarray:
    """The group of each suffix: by its first word; by two words if that one is heavy; by three
    if the pair is heavy too. `packed` has rows of word and group, ordered by word, with group -1
    for heavy words. Pairs are given by their mixed hash."""
    first, second, third = (np.ascontiguousarray(suffixes[:, i]) for i in range(DEPTH))
    group = (_mixed(first) % np.uint64(groups)).astype(np.int64)
    if len(packed):
        at = np.minimum(np.searchsorted(packed[:, 0], first), len(packed) - 1)
        group = np.where(packed[at, 0] == first, packed[at, 1], group)
        heavy = np.flatnonzero(group < 0)
        pair = _mixed(first[heavy], second[heavy])
        whole = _mixed(first[heavy], second[heavy], third[heavy])
        group[heavy] = np.where(np.isin(pair, heavy_pairs), whole, pair) % np.uint64(groups)
    return group


def _gathered_suffixes(batches: Iterator[pa.RecordBatch], seed: int) -> Iterator[tuple[str, np.ndarray]]:
    """A language and counted suffixes of its texts, as often as the memory for them is full."""
    counters: dict[str, SuffixCounter] = {}

    def counted(lang: str) -> tuple[str, np.ndarray]:
        suffixes = counters[lang].counts()
        counters[lang].clear()
        return lang, suffixes

    for batch in batches:
        for lang, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            counter = counters.get(lang) or counters.setdefault(lang, SuffixCounter(seed))
            counter.add(text.as_py())
            if counter.full():
                yield counted(lang)
        # Many languages in one task share its memory.
        while sum(c.size for c in counters.values()) >= GATHERED_SUFFIXES:
            yield counted(max(counters, key=lambda c: counters[c].size))
    for lang in counters:
        yield counted(lang)


def _suffix_rows(batches: Iterator[pa.RecordBatch], seed: int, groups: int, packed: dict[str, np.ndarray],
                 heavy_pairs: dict[str, np.ndarray]) -> Iterator[pa.RecordBatch]:
    """Counted suffixes, up to ROW_SUFFIXES of one group and language in a row. Few rows are sent
    at a time: all at once would take the suffixes' room three times more."""
    none = np.zeros((0, 2), np.int64)
    for lang, suffixes in _gathered_suffixes(batches, seed):
        group = group_numbers(suffixes, groups, packed.get(lang, none), heavy_pairs.get(lang, none[:, 0].view(np.uint64)))
        order = np.argsort(group, kind="stable")
        group = group[order]
        starts = np.union1d(np.unique(group, return_index=True)[1], np.arange(0, len(group), ROW_SUFFIXES))
        stops = np.append(starts[1:], len(group))
        for at in range(0, len(starts), SENT_ROWS):
            some = slice(at, at + SENT_ROWS)
            parts = [suffixes[order[i:j]].tobytes() for i, j in zip(starts[some].tolist(), stops[some].tolist())]
            yield pa.RecordBatch.from_arrays([pa.array(group[starts[some]]), pa.array([lang] * len(parts), pa.string()),
                                              pa.array(parts, pa.binary())], ["group", "lang", "suffixes"])


def _merged(suffixes: np.ndarray) -> np.ndarray:
    """Ordered suffixes, equal ones as one row with their total: the leaves of the trees."""
    suffixes = suffixes[np.lexsort((suffixes[:, 2], suffixes[:, 1], suffixes[:, 0]))]
    starts = np.flatnonzero(np.append(True, (suffixes[1:, :DEPTH] != suffixes[:-1, :DEPTH]).any(axis=1)))
    leaves = suffixes[starts]
    leaves[:, DEPTH] = np.add.reduceat(suffixes[:, DEPTH], starts)
    return leaves


def phrase_counts(leaves: np.ndarray, least: int) -> np.ndarray:
    """Phrases of two and three words that occur `least` times, as rows like the leaves: the
    third word is 0 for a pair, whose occurrences are those of all leaves below it."""
    starts = np.flatnonzero(np.append(True, (leaves[1:, :2] != leaves[:-1, :2]).any(axis=1)))
    pairs = leaves[starts]
    pairs[:, 2], pairs[:, DEPTH] = 0, np.add.reduceat(leaves[:, DEPTH], starts)
    found = np.concatenate([pairs, leaves[leaves[:, 2] != 0]])
    return found[found[:, DEPTH] >= least]


def _trees(suffixes: DataFrame, least: int) -> DataFrame:
    """Count the phrases of every group. Suffixes come ordered by group and language."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, held, size, limit = None, [], 0, MERGED_SUFFIXES

        def counted() -> pa.RecordBatch:
            rows = phrase_counts(_merged(np.concatenate(held)), least) if held else np.zeros((0, 4), np.int64)
            return pa.RecordBatch.from_arrays([pa.array([key[1] if key else None] * len(rows), pa.string()),
                                               *(pa.array(np.ascontiguousarray(c)) for c in rows.T)],
                                              ["lang", "first", "second", "third", "n"])

        for batch in batches:
            for *here, part in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2)):
                if here != key:
                    if held:
                        yield counted()
                    key, held, size, limit = here, [], 0, MERGED_SUFFIXES
                held.append(np.frombuffer(part.as_buffer(), np.int64).reshape(-1, DEPTH + 1))
                size += len(held[-1])
                if size > limit:
                    held = [_merged(np.concatenate(held))]
                    size = len(held[0])
                    limit = max(limit, 2 * size)
        yield counted()

    return (suffixes.repartition("group").sortWithinPartitions("group", "lang")
            .mapInArrow(run, "lang string, first long, second long, third long, n long"))


def _by_lang(rows: list, value) -> dict[str, np.ndarray]:
    out: dict[str, list] = {}
    for row in rows:
        out.setdefault(row.lang, []).append(value(row))
    return {lang: np.array(found) for lang, found in out.items()}


def _counted_phrases(docs: DataFrame, words: DataFrame, seed: int, least: int, group_suffixes: int) -> DataFrame:
    """lang, first, second, third (0 for a pair) and n of all phrases that occur `least` times."""
    total = words.agg(F.sum("n")).first()[0] or 0
    cores = docs.sparkSession.sparkContext.defaultParallelism
    groups = max(4 * cores, -(-total // group_suffixes))
    # No more than PACKED_SHARE words a group, and no more heavy words or pairs than groups.
    limit = max(group_suffixes, least)
    frequent = words.where(F.col("n") > group_suffixes // PACKED_SHARE).select("lang", "code", "n").orderBy("lang", "code").collect()
    group_of = dict(zip([(r.lang, r.code) for r in frequent], packed_groups([r.n if r.n <= limit else 0 for r in frequent], groups)))
    packed = _by_lang(frequent, lambda r: (r.code, group_of[r.lang, r.code] if r.n <= limit else -1))
    heavy_pairs = {}
    if any(r.n > limit for r in frequent):
        # Pairs after a heavy word are counted by Spark, a row for each task and pair at most.
        heavy = {lang: words[words[:, 1] < 0, 0] for lang, words in packed.items()}
        pairs = staged(_pairs_after(docs, seed, heavy).groupBy("lang", "first", "second").agg(F.sum("n").alias("n"))
                       .where(F.col("n") > limit), "heavy-pairs")
        heavy_pairs = _by_lang(pairs.collect(), lambda r: _mixed(np.array([r.first]), np.array([r.second]))[0])
    suffixes = _texts(docs).mapInArrow(lambda batches: _suffix_rows(batches, seed, groups, packed, heavy_pairs),
                                       "group long, lang string, suffixes binary")
    found = _trees(suffixes, least)
    if heavy_pairs:
        # The leaves below a heavy pair lie in several groups, which know only parts of its count.
        key = ["lang", "first", "second"]
        split = F.broadcast(pairs.select(*key, F.col("n").alias("all")))
        found = (found.join(split, key, "left").where("third != 0 or all is null").drop("all")
                 .unionByName(pairs.withColumn("third", F.lit(0).cast("long"))))
    return found


def _pairs_after(docs: DataFrame, seed: int, heavy: dict[str, np.ndarray]) -> DataFrame:
    """lang, first, second and n of the pairs that begin with a heavy word, from each task. They are
    counted where the texts are read: a second Python process for each task would double the memory."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, suffixes in _gathered_suffixes(batches, seed):
            suffixes = suffixes[np.isin(suffixes[:, 0], heavy.get(lang, []))]
            if len(suffixes):
                pairs = phrase_counts(_merged(suffixes), 1)
                pairs = pairs[pairs[:, 2] == 0]
                yield pa.RecordBatch.from_arrays([pa.array([lang] * len(pairs), pa.string()),
                                                  *(pa.array(np.ascontiguousarray(pairs[:, i])) for i in (0, 1, DEPTH))],
                                                 ["lang", "first", "second", "n"])

    return _texts(docs).mapInArrow(run, "lang string, first long, second long, n long")


def _score(a: str, left: str, right: str) -> F.Column:
    """floor(1,000,000 * a * a / (left * right)), exactly."""
    exact = [F.col(c).cast("decimal(19,0)") for c in (a, left, right)]
    return F.call_function("div", F.lit(1_000_000).cast("decimal(7,0)") * exact[0] * exact[0], exact[1] * exact[2])


def collocations(docs: DataFrame, *, least: int = MIN_COUNT, covered_percent: int = COVERED_PERCENT, top: int = TOP,
                 group_suffixes: int = GROUP_SUFFIXES) -> DataFrame:
    """Each language's phrases of two or three words that belong together most.

    Words end at blanks and tabs; phrases do not cross `.,;:!?` or line ends. A phrase that
    occurs a times (`least` or more), cut in two parts that occur l and r times, scores
    1,000,000 * a * a / (l * r), rounded down, at its lowest cut (the first of equal ones).
    Phrases that a longer one covers, by `covered_percent` of their occurrences, are dropped.

    `docs` needs text and lang; other columns are ignored. A null text is empty, a null lang
    is 'und', and repeated rows count each time. Returns lang, rank (from 1, up to `top`), phrase,
    a, l, r, n (words of the language) and score; equal scores go by a, then phrase.
    """
    for seed in count():
        vocabulary = staged(_vocabulary(docs, seed), "vocabulary")
        if vocabulary.groupBy("lang", "code").agg(F.count("*").alias("n")).where("n > 1").isEmpty():
            break
    phrases = staged(_counted_phrases(docs, vocabulary, seed, least, group_suffixes), "phrase-counts")
    known = vocabulary.where(F.col("n") >= least)

    def word(name: str) -> DataFrame:
        return known.select("lang", F.col("code").alias(name), F.col("word").cast("string").alias(f"{name}_word"),
                            F.col("n").alias(f"{name}_n"))

    pairs = staged(phrases.where("third = 0").drop("third").join(word("first"), ["lang", "first"])
                   .join(word("second"), ["lang", "second"]), "word-pairs")
    head = pairs.select("lang", "first", "second", F.col("n").alias("head_n"), "first_n", "first_word", "second_word")
    tail = pairs.select("lang", F.col("first").alias("second"), F.col("second").alias("third"), F.col("n").alias("tail_n"),
                        F.col("second_n").alias("third_n"), F.col("second_word").alias("third_word"))
    triples = phrases.where("third != 0")
    whole = (triples.join(head, ["lang", "first", "second"]).join(tail, ["lang", "second", "third"])
             .withColumns({"early": _score("n", "first_n", "tail_n"), "late": _score("n", "head_n", "third_n")}))
    is_early = F.col("early") <= F.col("late")
    whole = whole.select("lang", F.concat_ws(" ", "first_word", "second_word", "third_word").alias("phrase"),
                         F.col("n").alias("a"), F.when(is_early, F.col("first_n")).otherwise(F.col("head_n")).alias("l"),
                         F.when(is_early, F.col("tail_n")).otherwise(F.col("third_n")).alias("r"),
                         F.least("early", "late").alias("score"))
    longer = (triples.select("lang", "first", "second", "n")
              .union(triples.select("lang", "second", "third", "n"))
              .groupBy("lang", "first", "second").agg(F.max("n").alias("longer")))
    covered = F.coalesce(100 * F.col("longer") >= covered_percent * F.col("n"), F.lit(False))
    short = (pairs.join(longer, ["lang", "first", "second"], "left").where(~covered)
             .select("lang", F.concat_ws(" ", "first_word", "second_word").alias("phrase"), F.col("n").alias("a"),
                     F.col("first_n").alias("l"), F.col("second_n").alias("r"),
                     _score("n", "first_n", "second_n").alias("score")))

    order = [F.desc("score"), F.desc("a"), "phrase"]
    part = F.pmod(F.hash("phrase"), F.lit(TOP_PARTS)).alias("part")
    best = (whole.unionByName(short).select("*", part)
            .withColumn("rank", F.row_number().over(Window.partitionBy("lang", "part").orderBy(*order))).where(F.col("rank") <= top)
            .withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order))).where(F.col("rank") <= top))
    return best.join(vocabulary.groupBy("lang").agg(F.sum("n").alias("n")), "lang").select(
        "lang", "rank", "phrase", "a", "l", "r", "n", "score")
