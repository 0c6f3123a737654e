"""Packing documents into fixed training windows of several lengths.

A document's ids are cut into full windows of the longest tier; its tail goes to
the shortest tier that holds it. Tiers are packed from long to short: a tail
opens a window, and the gap behind it is filled with tails of shorter tiers, cut
where the window ends. When no shorter tail is left, the window is cut down to
the longest tier length it fills and the rest goes back to a shorter tier. So all
windows are full, but for the last few ids of each Spark partition.

Windows of one tier are dealt to step groups of equal token counts, so that each
training step sees windows of one length and the same number of tokens.
"""

from __future__ import annotations

import zlib
from collections import deque
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from voltaic.llm.tokens import text_encoder

TIERS = (128, 256, 512, 1024)
GROUP_TOKENS = 65_536
PIECES = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, "
          "sequence_id long, offset long, window long, step_group long")
_ARROW = pa.schema([(c.split()[0], pa.int64()) for c in PIECES.split(", ")])


class _Packer:
    """Packs the documents of one partition. A part is (doc_id, ids, start, end)
    with positions in ids; ids are 4 bytes each."""

    def __init__(self, partition: int, tiers: tuple[int, ...], group_tokens: int):
        self.first_id = partition << 33
        self.tiers = sorted(tiers)
        self.group_tokens = group_tokens
        self.waiting = {t: deque() for t in self.tiers}
        self.sequences = 0
        self.groups = 0
        self.open_group: dict[int, tuple[int, int]] = {}
        self.rows: list[tuple] = []

    def _route(self, part: tuple) -> None:
        length = part[3] - part[2]
        self.waiting[next(t for t in self.tiers if t >= length)].append(part)

    def _group(self, window: int) -> int:
        """The tier's open step group, or a new one when that is full."""
        group, tokens = self.open_group.get(window, (0, self.group_tokens))
        if tokens + window > self.group_tokens:
            group, tokens = self.first_id + self.groups, 0
            self.groups += 1
        self.open_group[window] = group, tokens + window
        return group

    def _close(self, parts: Iterable[tuple], window: int) -> None:
        sequence, group, offset = self.first_id + self.sequences, self._group(window), 0
        self.sequences += 1
        for doc_id, ids, start, end in parts:
            crc = zlib.crc32(memoryview(ids)[4 * start:4 * end])
            self.rows.append((doc_id, start, end - start, crc, len(ids) // 4, sequence, offset,
                              window, group))
            offset += end - start

    def _fill(self, parts: list[tuple], gap: int, tiers: list[int]) -> int:
        """Append waiting parts of the given tiers, the longest first; returns the gap left."""
        for tier in reversed(tiers):
            while gap and self.waiting[tier]:
                doc_id, ids, start, end = self.waiting[tier].popleft()
                cut = min(end, start + gap)
                parts.append((doc_id, ids, start, cut))
                gap -= cut - start
                if cut < end:
                    self._route((doc_id, ids, cut, end))
        return gap

    def add(self, doc_id: int | None, ids: bytes) -> None:
        longest, n = self.tiers[-1], len(ids) // 4
        full = n - n % longest
        for start in range(0, full, longest):
            self._close([(doc_id, ids, start, start + longest)], longest)
        if full < n:
            self._route((doc_id, ids, full, n))

    def pack(self) -> None:
        """Pack all that waits, except less than one shortest window."""
        shortest = self.tiers[0]
        for i in reversed(range(len(self.tiers))):
            tier = self.tiers[i]
            while self.waiting[tier]:
                parts: list[tuple] = []
                # The shortest tier has nothing below it and fills its own gaps.
                first = self.waiting[tier].popleft()
                parts.append(first)
                gap = self._fill(parts, tier - (first[3] - first[2]), self.tiers[:i] or [shortest])
                if not gap:
                    self._close(parts, tier)
                    continue
                held = tier - gap
                window = max((t for t in self.tiers if t <= held), default=0)
                if not window:
                    self.waiting[shortest].extend(parts)
                    return
                kept = []
                for doc_id, ids, start, end in parts:
                    cut = min(end, start + window)
                    window -= cut - start
                    if cut > start:
                        kept.append((doc_id, ids, start, cut))
                    if cut < end:
                        self._route((doc_id, ids, cut, end))
                self._close(kept, sum(p[3] - p[2] for p in kept))

    def finish(self) -> None:
        self.pack()
        if rest := list(self.waiting[self.tiers[0]]):
            self.waiting[self.tiers[0]].clear()
            self._close(rest, self.tiers[-1])

    def take(self) -> pa.RecordBatch:
        rows, self.rows = self.rows, []
        columns = zip(*rows) if rows else [[]] * len(_ARROW)
        return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], schema=_ARROW)


def pack_documents(docs: DataFrame, tokenizer_file: str, *, end_id: int = 0,
                   tiers: tuple[int, ...] = TIERS, group_tokens: int = GROUP_TOKENS) -> DataFrame:
    """Pack every document's ids and `end_id` into windows; one row per piece.

    `docs` needs doc_id and text; other columns are ignored. doc_tokens is the
    document's id count, start the piece's first id there, sequence_id and offset
    its place in a window, `window` the length the sequence is padded to and
    step_group the training step that the sequence belongs to. A null or empty
    text is its end id alone; repeated rows are packed one by one; a null doc_id
    stays null. No documents give no rows. Each partition is packed on its own in
    one pass, so nothing is shuffled, and windows differ with the partitioning.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = text_encoder(tokenizer_file).encode
        end = end_id.to_bytes(4, "little")
        packer = _Packer(TaskContext.get().partitionId(), tiers, group_tokens)
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                packer.add(doc_id, encode(text.as_py()) + end)
            packer.pack()
            yield packer.take()
        packer.finish()
        yield packer.take()

    return docs.select("doc_id", "text").mapInArrow(run, PIECES)
