"""Removing passages that earlier documents hold, with suffix arrays.

A byte is removed if it lies in a string of LENGTH bytes that also starts in a document
with a smaller doc_id. To find such strings, suffixes are sorted and neighbours compared.

Only text that can repeat is sorted. Every LENGTH-byte window has a mark, the smallest hash
of the GRAM-byte strings in it. Equal windows have equal marks, so a mark that occurs in one
document alone rules its windows out. Windows next to each other mostly share a mark; such
a run is a block. Blocks are dealt by mark and a block seen before in a smaller document
goes at once; each task sorts the suffixes of the other blocks with the difference-cover
algorithm (`suffix_order`), which reads sampled triples of bytes, then triples of their
names, until the names span a window.

A mark with more than MARK_BLOCKS blocks, as that of a common phrase in ever new
surroundings, would fill one task. Its windows are dealt one by one, by a hash of all their
bytes: equal windows still meet, and a task holds no more than one of each.

Short strings occur in many documents by chance, the more so the larger the corpus is, so GRAM
decides how much text is dealt in vain. The texts themselves are dealt once, compressed.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator
from struct import Struct

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

LENGTH = 50
GRAM = 20
BLOCK_STARTS = 64
MARK_BITS = 40
SORTED_BYTES = 1_000_000
MARK_BLOCKS = 10_000
MARK_ROWS = 20_000

_BASE = 0x9E3779B97F4A7C15
_SPREAD = 0x9E3779B97F4A7C1
_LETTER = np.random.default_rng(2).integers(0, 2**63, 256, np.uint64)


def _join(a: np.ndarray, b: np.ndarray, a_size: int, b_size: int) -> np.ndarray:
    """Hashes of strings made of a part hashed in a and one hashed in b."""
    n = len(b) - a_size
    return a[:n] * np.uint64(pow(_BASE, b_size, 2**64)) + b[a_size:]


def _hashes(data: np.ndarray, largest: int) -> dict[int, np.ndarray]:
    """Hashes of all strings of 1, 2, 4 and so on up to `largest` bytes, by size and start."""
    h, size = {1: _LETTER[data]}, 1
    while size < largest:
        h[2 * size] = _join(h[size], h[size], size, size)
        size *= 2
    return h


def _string_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """A hash of every string of `length` bytes, by start."""
    h = _hashes(data, 1 << length.bit_length() - 1)
    whole, size = None, 0
    for part in sorted(h, reverse=True):
        if length & part:
            whole, size = h[part] if whole is None else _join(whole, h[part], size, part), size + part
    return (whole ^ whole >> np.uint64(29)) * np.uint64(0xBF58476D1CE4E5B9) >> np.uint64(64 - MARK_BITS)


def window_hashes(data: np.ndarray) -> np.ndarray:
    """A hash of all bytes of every window, by start."""
    return _string_hashes(data, LENGTH)


def window_marks(data: np.ndarray) -> np.ndarray:
    """The mark of every window of a document's bytes, by start."""
    if len(data) < LENGTH:
        return np.zeros(0, np.uint64)
    low, width = _string_hashes(data, GRAM), 1
    while width < LENGTH - GRAM + 1:
        step = min(width, LENGTH - GRAM + 1 - width)
        low, width = np.minimum(low[:-step], low[step:]), width + step
    return low


def _keys(*columns: np.ndarray) -> np.ndarray:
    """Integers that order and equal each other as the tuples that the columns form."""
    packed = columns[0].astype(np.int64)
    for column in columns[1:]:
        size = int(column.max(initial=0)) + 1
        if (int(packed.max(initial=0)) + 1) * size >= 2**63:
            packed = np.unique(packed, return_inverse=True)[1]
        packed = packed * size + column
    return packed


def suffix_order(text: np.ndarray, depth: int) -> np.ndarray:
    """Start positions of all suffixes, ordered by at least their first `depth` symbols.

    Symbols are positive integers. Suffixes that start at 1 or 2 modulo 3 are the sample:
    their first three symbols are named by rank, and ordering the string of names orders
    them. Any other suffix is one symbol and a sampled suffix, and is merged by that.
    """
    n = len(text)
    padded = np.concatenate([text, np.zeros(4, text.dtype)]).astype(np.int64)
    one, two = np.arange(1, n + (n % 3 == 1), 3), np.arange(2, n, 3)
    sample = np.concatenate([one, two])
    names = np.unique(_keys(padded[sample], padded[sample + 1], padded[sample + 2]), return_inverse=True)[1] + 1
    rank = np.zeros(n + 4, np.int64)
    if depth > 3 and names.max(initial=0) < len(names):
        order = suffix_order(names, -(-depth // 3))
        # Equal up to the depth is equal: such suffixes keep different, adjacent ranks.
        rank[sample[order]] = np.arange(1, len(order) + 1)
    else:
        order = np.argsort(names)
        rank[sample] = names
    sampled = sample[order]
    sampled = sampled[sampled < n]
    rest = np.arange(0, n, 3)
    rest = rest[np.argsort(_keys(padded[rest], rank[rest + 1]))]

    def before(at: np.ndarray, symbols: int) -> np.ndarray:
        """How many of the ordered suffixes `at` precede each of the rest, read as so many
        symbols and the sampled suffix behind them."""
        both = np.concatenate([at, rest])
        keys = _keys(*[padded[both + i] for i in range(symbols)], rank[both + symbols])
        return np.searchsorted(keys[:len(at)], keys[len(at):])

    return np.insert(sampled, before(sampled[sampled % 3 == 1], 1) + before(sampled[sampled % 3 == 2], 2), rest)


def first_owners(blocks: list[bytes], owners: np.ndarray) -> np.ndarray:
    """The smallest owner of an equal window, for the window at every byte of the joined blocks.
    A byte at which no window of its block starts has the largest integer."""
    sizes = np.array([len(b) for b in blocks])
    text = np.frombuffer(b"".join(blocks), np.uint8)
    ends = np.cumsum(sizes)
    order = suffix_order(text.astype(np.int64) + 1, LENGTH)
    block = np.searchsorted(ends, order, side="right")
    whole = order + LENGTH <= ends[block]
    order, block = order[whole], block[whole]
    # Neighbours are compared eight bytes at a time; the last eight overlap those before.
    words = np.ndarray(len(text) - 7, "<u8", text, strides=(1,))
    same = np.ones(len(order) - 1, bool)
    for i in (*range(0, LENGTH - 8, 8), LENGTH - 8):
        found = words[order + i]
        same &= found[1:] == found[:-1]
    runs = np.flatnonzero(np.concatenate([[True], ~same]))
    least = np.minimum.reduceat(owners[block], runs)
    owner = np.full(len(text), np.iinfo(np.int64).max)
    owner[order] = np.repeat(least, np.diff(np.append(runs, len(order))))
    return owner


def owned_before(blocks: list[bytes], owners: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """Byte ranges that windows of smaller owners cover: block, start and stop."""
    sizes = np.array([len(b) for b in blocks])
    begins = np.cumsum(sizes) - sizes
    starts = np.flatnonzero(first_owners(blocks, owners) < np.repeat(owners, sizes))
    block = np.repeat(np.arange(len(blocks)), sizes)[starts]
    new = np.ones(len(starts) + 1, bool)
    new[1:-1] = (np.diff(starts) > LENGTH) | (np.diff(block) > 0)
    first, last = np.flatnonzero(new[:-1]), np.flatnonzero(new[1:])
    at = block[first]
    return zip(at.tolist(), (starts[first] - begins[at]).tolist(), (starts[last] - begins[at] + LENGTH).tolist())


def _utf8(text: str | bytes | None) -> np.ndarray:
    return np.frombuffer(text.encode() if isinstance(text, str) else text or b"", np.uint8)


def _batch(schema: str, rows: list[tuple]) -> pa.RecordBatch:
    """Rows as an Arrow batch of a `name type, ...` schema."""
    types = {"long": pa.int64(), "int": pa.int32(), "binary": pa.binary()}
    fields = [c.split() for c in schema.split(", ")]
    columns = list(zip(*rows)) if rows else [[]] * len(fields)
    return pa.RecordBatch.from_arrays([pa.array(c, types[t]) for c, (_, t) in zip(columns, fields)],
                                      [name for name, _ in fields])


_MARK = "doc_id long, mark long, blocks long"
_BLOCK = "mark long, block binary"
_SPAN = "doc_id long, same_text int, start int, stop int"
# A block's bytes are followed by where they stand, in an order that sorts by bytes, then document.
# Size 0 marks a range that is known to go: its size alone takes the place of its bytes.
_SIZE, _GONE, _PLACE = Struct(">H"), Struct(">I"), Struct(">QiI")
_SIGN = 2**63
_TEXT_SIZE, _CODEC = Struct(">I"), pa.Codec("zstd")


def _zipped(text: bytes | None) -> bytes | None:
    """A text's size and its compressed bytes."""
    return None if text is None else _TEXT_SIZE.pack(len(text)) + _CODEC.compress(text, asbytes=True)


def _unzipped(zipped: bytes | None) -> bytes | None:
    if zipped is None:
        return None
    return _CODEC.decompress(memoryview(zipped)[_TEXT_SIZE.size:], _TEXT_SIZE.unpack_from(zipped)[0], asbytes=True)


def _changed(batches: Iterator[pa.RecordBatch], change: Callable[[bytes | None], bytes | None],
             n_columns: int | None = None) -> Iterator[pa.RecordBatch]:
    """The first columns (default: all) of the batches with every text, the second one, changed."""
    for batch in batches:
        columns = batch.columns[:n_columns]
        columns[1] = pa.array([change(text.as_py()) for text in columns[1]], pa.binary())
        yield pa.RecordBatch.from_arrays(columns, batch.schema.names[:n_columns])


def _mark_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The distinct marks of each document, and how many blocks have them. The texts are compressed."""
    found: list[tuple[int, np.ndarray, np.ndarray]] = []
    size = 0

    def gathered() -> pa.RecordBatch:
        doc_ids, marks, blocks = zip(*found)
        found.clear()
        return pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(np.array(doc_ids, np.int64), [len(m) for m in marks])), pa.array(np.concatenate(marks)),
             pa.array(np.concatenate(blocks).astype(np.int64))], ["doc_id", "mark", "blocks"])

    for batch in batches:
        for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            marks = window_marks(_utf8(_unzipped(text.as_py()))).view(np.int64)
            if len(marks):
                found.append((doc_id, *np.unique(marks[np.flatnonzero(np.append(True, np.diff(marks) != 0))], return_counts=True)))
                size += len(found[-1][1])
            if size >= MARK_ROWS:
                yield gathered()
                size = 0
    if found:
        yield gathered()


def _block_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The blocks of shared marks. If a smaller document of the batch has an equal block, the
    block is known to go. Such blocks that touch are sent on as one range, without their bytes and
    under a mark that spreads these rows.
    Of marks with too many blocks every window is a block, under its own hash."""
    for batch in batches:
        first: dict[tuple[int, bytes], int] = {}
        rows = []
        given = [r for r in zip(*(c.to_pylist() for c in batch.columns)) if r[3] and r[0] is not None]
        for doc_id, text, same_text, shared, crowded in sorted(given, key=lambda r: r[0]):
            data = _utf8(text)
            marks = window_marks(data).view(np.int64)
            edges = np.concatenate([[0], np.flatnonzero(np.diff(marks)) + 1, [len(marks)]])
            held = np.flatnonzero(np.isin(marks[edges[:-1]], shared))
            alone = np.isin(marks[edges[held]], crowded or [])
            hashes = window_hashes(data).view(np.int64) if alone.any() else marks
            gone: list[list[int]] = []
            for run, end, single in zip(edges[held].tolist(), edges[held + 1].tolist(), alone.tolist()):
                starts = 1 if single else BLOCK_STARTS
                for start in range(run, end, starts):
                    mark = int(hashes[start] if single else marks[run])
                    stop = min(end, start + starts) + LENGTH - 1
                    block = data[start:stop].tobytes()
                    if first.setdefault((mark, block), doc_id) == doc_id:
                        rows.append((mark, _SIZE.pack(len(block)) + block + _PLACE.pack(doc_id + _SIGN, same_text, start)))
                    elif gone and start <= gone[-1][1]:
                        gone[-1][1] = stop
                    else:
                        gone.append([start, stop])
            rows.extend(((doc_id * _SPREAD + start) % 2**MARK_BITS,
                         _SIZE.pack(0) + _GONE.pack(stop - start) + _PLACE.pack(doc_id + _SIGN, same_text, start))
                        for start, stop in gone)
        yield _batch(_BLOCK, rows)


def _repeated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Spans to remove, from blocks ordered by mark, bytes and document. Only the first
    document of equal blocks has to be compared with other blocks of the mark."""
    spans: list[tuple] = []
    blocks: list[bytes] = []
    places: list[list[tuple[int, int, int]]] = []
    size, opened, last = 0, 0, None

    def compare() -> None:
        owners = np.array([p[0][0] for p in places], np.int64)
        for block, start, stop in owned_before(blocks, owners):
            spans.extend((owner, text, at + start, at + stop) for owner, text, at in places[block])
        blocks.clear()
        places.clear()

    for batch in batches:
        for mark, packed in zip(*(c.to_pylist() for c in batch.columns)):
            block = packed[_SIZE.size:-_PLACE.size]
            doc_id, same_text, start = _PLACE.unpack_from(packed, len(packed) - _PLACE.size)
            doc_id -= _SIGN
            known = packed[:_SIZE.size] == _SIZE.pack(0)
            stop = start + (_GONE.unpack(block)[0] if known else len(block))
            if known:
                spans.append((doc_id, same_text, start, stop))
            elif last != (mark, block):
                if last and last[0] != mark:
                    if len(blocks) == opened + 1:  # a block has nothing to match but others of its mark
                        size -= len(blocks.pop())
                        places.pop()
                    if size >= SORTED_BYTES:
                        compare()
                        size = 0
                    opened = len(blocks)
                last, size = (mark, block), size + len(block)
                blocks.append(block)
                places.append([(doc_id, same_text, start)])
            elif places[-1][0][0] < doc_id:
                spans.append((doc_id, same_text, start, stop))
            else:
                places[-1].append((doc_id, same_text, start))
        yield _batch(_SPAN, spans)
        spans.clear()
    if blocks:
        compare()
        yield _batch(_SPAN, spans)


def _copies(docs: DataFrame) -> DataFrame:
    """Documents whose whole text a smaller one has: doc_id and `copied`, the texts' short
    hashes. They are not searched, since all their windows are known to go."""
    keys = docs.where("doc_id is not null and text is not null").select(
        "doc_id", F.hash("text").alias("same_text"), F.xxhash64("text").alias("long_hash"), F.length("text").alias("size"))
    key = ["same_text", "long_hash", "size"]
    first = keys.groupBy(*key).agg(F.min("doc_id").alias("first"), F.count("*").alias("n")).where("n > 1")
    return (keys.join(first, key).where("doc_id > first")
            .groupBy("doc_id").agg(F.collect_set("same_text").alias("copied")))


def _packed(docs: DataFrame) -> DataFrame:
    """doc_id, text and, as one struct, all other columns, whose names may clash with ours."""
    others = [F.col(f"`{c}`") for c in docs.columns if c not in ("doc_id", "text")]
    return docs.select("doc_id", "text", *([F.struct(*others).alias("others")] if others else []))


def _unpacked(columns: list[str]) -> list[F.Column]:
    return [F.col(c) if c in ("doc_id", "text") else F.col(f"others.`{c}`") for c in columns]


def with_repeats(docs: DataFrame) -> DataFrame:
    """Add `repeats` to every document: the byte ranges (start, stop) of its text, in no order
    and maybe overlapping, that strings of LENGTH bytes from smaller documents cover.

    `docs` needs doc_id and text and keeps its other columns, save one named repeats. Null: no
    ranges. Rows without
    doc_id come after none and before none, so they keep all their text; of rows that share
    a doc_id none is the smaller one. No documents give no rows.
    """
    @F.pandas_udf("string")
    def whole(zipped: pd.Series) -> pd.Series:
        return pd.Series([None if z is None else _unzipped(z).decode() for z in zipped], dtype=object)

    return (_searched(_packed(docs)).withColumn("text", whole("text"))
            .select(*_unpacked([c for c in docs.columns if c != "repeats"]), "repeats"))


def _searched(docs: DataFrame) -> DataFrame:
    """`with_repeats` of packed documents; the texts come back compressed."""
    given = docs.withColumns({"same_text": F.hash("text"), "size": F.octet_length("text"),
                              "text": F.col("text").cast("binary")})
    # All joins are left joins on the same columns and all steps take all columns, so that Spark
    # deals the texts once.
    texts = given.mapInArrow(lambda batches: _changed(batches, _zipped), given.schema).repartition("doc_id")
    others = [c for c in texts.columns if c not in ("doc_id", "text", "same_text")]
    copies = _copies(docs)
    is_copy = F.coalesce(F.array_contains("copied", F.col("same_text")), F.lit(False))
    marks = (texts.join(copies, "doc_id", "left")
             .select("doc_id", F.when(~is_copy & F.col("doc_id").isNotNull(), F.col("text")).alias("text"),
                     "same_text", *others)
             .mapInArrow(_mark_rows, _MARK))
    same_mark = Window.partitionBy("mark")
    crowded = F.when(F.col("all_blocks") > MARK_BLOCKS, F.col("mark"))
    shared = (marks.select("doc_id", "mark", F.count("*").over(same_mark).alias("n"),
                           F.sum("blocks").over(same_mark).alias("all_blocks")).where("n > 1")
              .groupBy("doc_id").agg(F.collect_list("mark").alias("shared"), F.collect_list(crowded).alias("crowded")))
    blocks = (texts.join(shared, "doc_id", "left").join(copies, "doc_id", "left")
              .select("doc_id", "text", "same_text", F.when(~is_copy, F.col("shared")).alias("shared"), "crowded", *others)
              .mapInArrow(lambda batches: _block_rows(_changed(batches, _unzipped, 5)), _BLOCK))
    # Spans are dealt as plain rows: lists of them gathered before the shuffle would be larger.
    spans = (blocks.repartition("mark").sortWithinPartitions("mark", "block")
             .mapInArrow(_repeated, _SPAN).repartition("doc_id").groupBy("doc_id")
             .agg(F.collect_list(F.struct("same_text", "start", "stop")).alias("spans")))
    own = F.filter("spans", lambda x: x["same_text"] == F.col("same_text"))
    whole = F.array(F.struct("same_text", F.lit(0).alias("start"), F.col("size").alias("stop")))
    return (texts.join(spans, "doc_id", "left").join(copies, "doc_id", "left")
            .withColumn("repeats", F.when(is_copy & (F.col("size") >= LENGTH), whole).otherwise(own))
            .select(*docs.columns, "repeats"))


def _kept(text: str | bytes | None, repeats: Iterable[dict] | None) -> tuple[np.ndarray, np.ndarray]:
    """A text's bytes, and which of them stay."""
    data = _utf8(text)
    stays = np.ones(len(data), bool)
    for r in () if repeats is None else repeats:
        stays[r["start"]:r["stop"]] = False
    return data, stays


def repeat_digest(docs: DataFrame) -> DataFrame:
    """What removing repeats does to each document: doc_id, n_bytes, n_removed, n_spans
    (maximal removed runs) and kept_sha256 (of the bytes that stay, in hexadecimal)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, repeats in zip(batch.column(1), batch.column(2)):
                data, stays = _kept(_unzipped(text.as_py()), repeats.as_py())
                runs = np.diff(np.concatenate([[True], stays]).astype(np.int8)) == -1
                rows.append((len(data), int((~stays).sum()), int(runs.sum()),
                             hashlib.sha256(data[stays].tobytes()).hexdigest()))
            columns = list(zip(*rows)) if rows else [[]] * 4
            yield pa.RecordBatch.from_arrays([batch.column(0).cast(pa.int64()), *map(pa.array, columns[:3]),
                                              pa.array(columns[3], pa.string())],
                                             ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"])

    return _searched(docs.select("doc_id", "text")).mapInArrow(
        run, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string")


def remove_repeats(docs: DataFrame) -> DataFrame:
    """The documents without their repeated passages, in the same columns. Characters that a
    cut leaves in part are dropped, and so are documents of which only white space stays."""
    @F.pandas_udf("string")
    def rest(zipped: pd.Series, repeats: pd.Series) -> pd.Series:
        out = []
        for z, r in zip(zipped, repeats):
            data, stays = _kept(_unzipped(z), r)
            out.append(None if z is None else data[stays].tobytes().decode("utf-8", "ignore"))
        return pd.Series(out, dtype=object)

    # Spark would run a deterministic function twice, for the condition and for the result.
    cut = _searched(_packed(docs)).withColumn("text", rest.asNondeterministic()("text", "repeats"))
    return cut.where(F.col("repeats").isNull() | F.col("text").rlike(r"\S")).select(*_unpacked(docs.columns))
