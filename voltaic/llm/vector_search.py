"""Exact search for the vectors with the largest inner products, on bit-sliced attributes.

Components are rounded down to multiples of 1/SCALE. Vectors lie in blocks; a block keeps, for
each component and each of its leading bits, a bitmap over the block's vectors. A query is
rounded too, and its product with every vector of a block at once is a sum of such bitmaps,
added slice by slice with carries. From the most significant slice of that sum downward the
best vectors are selected. Rounding moves a score by no more than a known amount; all vectors
that this amount leaves in question are scored exactly, so the result is that of comparing
with every vector.

Vectors are dealt to regions that fit in a task's memory, and every query visits each
region. Neither side passes through Spark's driver.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SCALE = 1024
TOP = 10
# Leading bits that the bitmaps keep of a vector's and of a query's components.
VECTOR_BITS, QUERY_BITS = 7, 5
BLOCK = 32_768
REGION_BYTES = 128_000_000
_ALL = np.uint64(2**64 - 1)


def _bitmap(bits: np.ndarray) -> np.ndarray:
    """Truth values along the last axis as 64-bit words."""
    packed = np.packbits(bits.astype(np.uint8), axis=-1)
    room = np.zeros((*packed.shape[:-1], -(-packed.shape[-1] // 8) * 8), np.uint8)
    room[..., :packed.shape[-1]] = packed
    return room.view(np.uint64)


def _places(bitmap: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.unpackbits(bitmap.view(np.uint8)))


def add_slices(levels: list[list[np.ndarray]]) -> list[np.ndarray]:
    """The sum of bitmaps, as slices from the least significant one. levels[i] holds stacks of
    bitmaps that count 2**i each."""
    total, carried = [], []
    for i in range(len(levels) + 64):
        stacks = (levels[i] if i < len(levels) else []) + carried
        if i >= len(levels) and not stacks:
            break
        stack, carried = np.concatenate(stacks) if stacks else None, []
        while stack is not None and len(stack) > 1:
            n = max(1, len(stack) // 3)
            a, b = stack[:n], stack[n:2 * n]
            if len(stack) == 2:
                carried.append(a & b)
                stack = a ^ b
            else:
                c, half = stack[2 * n:3 * n], a ^ b
                carried.append(a & b | half & c)
                stack = np.concatenate([half ^ c, stack[3 * n:]])
        total.append(None if stack is None else stack[0])
    words = next((t for t in total if t is not None), np.zeros(0, np.uint64))
    return [np.zeros_like(words) if t is None else t for t in total]


def kth_largest(slices: list[np.ndarray], among: np.ndarray, k: int) -> int:
    """The k-th largest sum among the given vectors, of which there are at least k."""
    above, equal, value = np.zeros_like(among), among, 0
    for i in range(len(slices) - 1, -1, -1):
        ones = equal & slices[i]
        if int(np.bitwise_count(above | ones).sum()) >= k:
            equal, value = ones, value | 1 << i
        else:
            above, equal = above | ones, equal & ~slices[i]
    return value


def at_least(slices: list[np.ndarray], among: np.ndarray, value: int) -> np.ndarray:
    """Those of the given vectors whose sum reaches `value`."""
    if value <= 0:
        return among
    if value >> len(slices):
        return np.zeros_like(among)
    above, equal = np.zeros_like(among), among
    for i in range(len(slices) - 1, -1, -1):
        if value >> i & 1:
            equal = equal & slices[i]
        else:
            above, equal = above | equal & slices[i], equal & ~slices[i]
    return above | equal


class SlicedBlock:
    """Vectors of one length: `ids`, and `values` with a row of rounded components for each."""

    def __init__(self, ids: np.ndarray, values: np.ndarray):
        self.ids, self.values = ids, values
        self.low = values.min(axis=0)
        above = values - self.low
        self.dropped = max(0, int(above.max(initial=0)).bit_length() - VECTOR_BITS)
        kept = above >> self.dropped
        self.slices = np.stack([_bitmap((kept >> i & 1).T) for i in range(VECTOR_BITS)])
        self.everyone = _bitmap(np.ones(len(ids), bool))
        # Scores are bounded by how far the kept and the dropped parts are from their middle.
        kept = kept * float(1 << self.dropped)
        rest = above - kept
        self.kept_middle, self.rest_middle = kept.mean(axis=0), rest.mean(axis=0)
        self.kept_reach = np.sqrt(((kept - self.kept_middle)**2).sum(axis=1).max())
        self.rest_reach = np.sqrt(((rest - self.rest_middle)**2).sum(axis=1).max())
        self.largest = int(np.abs(values).max(initial=0))
        if self.largest < 2**15:
            self.values = values.astype(np.int16)

    def candidates(self, query: np.ndarray, own: int, k: int, floor: float) -> np.ndarray:
        """Positions of all vectors that may be among the k best and score at least `floor`."""
        others = self.everyone & ~_bitmap(self.ids == own)
        short = max(0, int(np.abs(query).max(initial=0)).bit_length() - QUERY_BITS)
        rounded = (np.abs(query) + (1 << short >> 1)) >> short
        negative = query < 0
        flip = np.where(negative, _ALL, np.uint64(0))[:, None]
        levels: list[list[np.ndarray]] = [[] for _ in range(VECTOR_BITS + QUERY_BITS + 1)]
        for j in range(QUERY_BITS + 1):
            used = np.flatnonzero(rounded >> j & 1)
            if len(used):
                for i in range(VECTOR_BITS):
                    levels[i + j].append(self.slices[i, used] ^ flip[used])
        total = add_slices(levels)
        if not len(total[0]):
            return _places(others)
        # A vector's score is middle + unit * its sum, give or take the slack.
        signed = np.where(negative, -rounded, rounded) * float(1 << short)
        unit, left = float(1 << self.dropped + short), query - signed
        middle = (query @ (self.low + self.rest_middle) + left @ self.kept_middle
                  - unit * (2**VECTOR_BITS - 1) * int(rounded[negative].sum()))
        slack = (np.linalg.norm(left) * self.kept_reach + np.linalg.norm(query) * self.rest_reach) * (1 + 1e-9) + 1
        least = (floor - slack - middle) / unit
        if int(np.bitwise_count(others).sum()) > k:
            least = max(least, kth_largest(total, others, k) - 2 * slack / unit)
        return _places(at_least(total, others, int(np.ceil(max(least, 0)))))


class Region:
    """The vectors of one region, in blocks by length."""

    def __init__(self):
        self.waiting: dict[int, list[tuple[np.ndarray, np.ndarray]]] = {}
        self.blocks: dict[int, list[SlicedBlock]] = {}

    def add(self, size: int, ids: np.ndarray, values: np.ndarray) -> None:
        held = self.waiting.setdefault(size, [])
        held.append((ids, values))
        if sum(len(i) for i, _ in held) >= BLOCK:
            self.close(size)

    def close(self, size: int) -> None:
        held = self.waiting.pop(size, [])
        if held:
            self.blocks.setdefault(size, []).append(SlicedBlock(*(np.concatenate(c) for c in zip(*held))))

    def best(self, own: int, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the k best vectors other than `own`, the best first."""
        ids, scores = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for block in self.blocks.get(len(query), []):
            if block.largest * int(np.abs(query).max(initial=0)) * max(len(query), 1) >= 2**63:
                raise OverflowError("inner products of these vectors do not fit in 64 bits")
            at = block.candidates(query, own, k, float(scores[-1]) if len(ids) == k else -np.inf)
            ids = np.append(ids, block.ids[at])
            scores = np.append(scores, block.values[at].astype(np.int64) @ query)
            order = np.lexsort((ids, -scores))[:k]
            ids, scores = ids[order], scores[order]
        return ids, scores


def _by_length(batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """The batch's rows by vector length: length, ids, copy numbers and rounded components."""
    vectors = batch.column("vector")
    sizes = np.diff(vectors.offsets.to_numpy())
    ids, copies = batch.column("id").to_numpy(), batch.column("copy").to_numpy()
    for size in np.unique(sizes).tolist():
        at = np.flatnonzero(sizes == size)
        values = vectors.take(pa.array(at)).flatten().to_numpy(zero_copy_only=False).astype(float)
        scaled = np.floor(values * SCALE)
        if np.abs(scaled).max(initial=0) >= 2**62:
            raise OverflowError("vector components do not fit in 64 bits")
        yield size, ids[at], copies[at], scaled.astype(np.int64).reshape(len(at), size)


def best_matches(vectors: DataFrame, queries: DataFrame, k: int = TOP) -> DataFrame:
    """For each query the k vectors with the largest inner products: query_id, rank (from 1),
    vec_id and score, an integer in units of 1/SCALE squared. Equal scores go by vec_id.

    Both tables need vec_id and embedding; other columns are ignored. Vectors that are null or
    hold a null or non-finite component take no part, nor do rows without an id. A query is
    compared with vectors of its length and another id. Repeated rows of `vectors` are each a
    match; repeated queries are answered once, and queries that share an id one by one. No
    queries or no vectors give no rows. Scores beyond 64 bits raise OverflowError.
    """
    def usable(df: DataFrame) -> DataFrame:
        finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        return (df.select(F.col("vec_id").cast("long").alias("id"), F.col("embedding").cast("array<double>").alias("vector"))
                .where(F.col("id").isNotNull() & F.col("vector").isNotNull() & finite))

    held = usable(vectors)
    n, size = held.agg(F.count("*"), F.coalesce(F.max(F.size("vector")), F.lit(0))).first()
    cores = held.sparkSession.sparkContext.defaultParallelism
    regions = max(min(cores, -(-n // 1_000)), -(-n * size * 3 // REGION_BYTES), 1)
    # Dealt by row number, so that no repeated row or id can fill a region.
    dealt = held.select((F.monotonically_increasing_id() % regions).cast("int").alias("region"),
                        F.lit(False).alias("asks"), "id", F.lit(0).cast("long").alias("copy"), "vector")
    asked = usable(queries).distinct().select(
        F.explode(F.sequence(F.lit(0), F.lit(regions - 1))).alias("region"), F.lit(True).alias("asks"), "id",
        F.xxhash64("vector").alias("copy"), "vector")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        region, number = Region(), None
        for batch in batches:
            regions_here = batch.column("region").to_numpy()
            edges = [0, *(np.flatnonzero(np.diff(regions_here)) + 1).tolist(), len(regions_here)]
            for start, stop in zip(edges[:-1], edges[1:]):
                if start == stop:
                    continue
                part = batch.slice(start, stop - start)
                if regions_here[start] != number:
                    region, number = Region(), regions_here[start]
                asks = part.column("asks").to_numpy(zero_copy_only=False)
                first = int(np.argmax(asks)) if asks.any() else len(asks)
                for length, ids, _, values in _by_length(part.slice(0, first)):
                    region.add(length, ids, values)
                found = []
                if first < len(asks):
                    for length in list(region.waiting):
                        region.close(length)
                    for _, ids, copies, values in _by_length(part.slice(first)):
                        found += [(q, c, *region.best(q, v, k)) for q, c, v in zip(ids.tolist(), copies.tolist(), values)]
                if found:
                    sizes = [len(f[2]) for f in found]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.repeat([f[i] for f in found], sizes)) for i in (0, 1)]
                        + [pa.array(np.concatenate([f[i] for f in found])) for i in (2, 3)],
                        ["query_id", "copy", "vec_id", "score"])

    hits = (dealt.unionByName(asked).repartitionById(regions, F.col("region")).sortWithinPartitions("region", "asks")
            .mapInArrow(run, "query_id long, copy long, vec_id long, score long"))
    order = Window.partitionBy("query_id", "copy").orderBy(F.desc("score"), "vec_id")
    return (hits.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
