"""Token ids of a corpus as compact binary files.

Ids are replaced by their rank in the corpus (0: the most frequent id) and coded
in one to four bytes. The byte counts stand apart from the data, as two bits each
and four to a control byte, so that numpy decodes a document with one table
lookup and one masked copy instead of a loop over its ids.

A folder of token files has two parts: `ranks` (rank, id) and `documents`, whose
files hold the documents in ascending doc_id order, one row each: part (the file's
number in that order), doc_id, n_tokens, control and data.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from voltaic.llm.storage import key_ranges, range_of, staged
from voltaic.llm.tokens import text_encoder

DOCUMENTS_PER_FILE = 20_000
# A count covers the whole vocabulary, so the ids of several documents are counted at once.
COUNTED_DOCUMENTS = 500
# The four byte counts, less one, that each control byte stands for.
_COUNTS = (np.arange(256)[:, None] >> np.array([0, 2, 4, 6]) & 3).astype(np.uint8)
_BYTE = np.arange(4, dtype=np.uint8)


def encode_ranks(ranks: np.ndarray) -> tuple[bytes, bytes]:
    """Control and data bytes of unsigned 32-bit ranks."""
    ranks = np.ascontiguousarray(ranks, "<u4")
    extra = (ranks > 0xFF).astype(np.uint8) + (ranks > 0xFFFF) + (ranks > 0xFFFFFF)
    data = ranks.view(np.uint8).reshape(-1, 4)[_BYTE <= extra[:, None]]
    quads = np.zeros((-(-len(ranks) // 4), 4), np.uint8)
    quads.reshape(-1)[:len(ranks)] = extra
    control = quads[:, 0] | quads[:, 1] << 2 | quads[:, 2] << 4 | quads[:, 3] << 6
    return control.tobytes(), data.tobytes()


def decode_ranks(control: bytes, data: bytes, n: int) -> np.ndarray:
    """The n ranks that `encode_ranks` coded."""
    extra = _COUNTS[np.frombuffer(control, np.uint8)].reshape(-1)[:n]
    ranks = np.zeros((n, 4), np.uint8)
    ranks[_BYTE <= extra[:, None]] = np.frombuffer(data, np.uint8)
    return ranks.view("<u4").reshape(-1)


def _encoded(docs: DataFrame, tokenizer_file: str, end_id: int) -> DataFrame:
    """A row of doc_id and ids for each document. Further rows say how often (n) each id
    (token) occurs in the documents of one task, so that counting takes no pass of its own."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = text_encoder(tokenizer_file).encode
        end, total = end_id.to_bytes(4, "little"), np.zeros(0, np.int64)

        def rows(doc_ids: pa.Array, ids: pa.Array, token: pa.Array, n: pa.Array) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([doc_ids, ids, token, n], ["doc_id", "ids", "token", "n"])

        for batch in batches:
            ids = [encode(text.as_py()) + end for text in batch.column(1)]
            for start in range(0, len(ids), COUNTED_DOCUMENTS):
                some = np.frombuffer(b"".join(ids[start:start + COUNTED_DOCUMENTS]), "<u4")
                counts = np.bincount(some, minlength=len(total))
                counts[:len(total)] += total
                total = counts
            none = pa.nulls(len(ids), pa.int64())
            yield rows(batch.column(0).cast(pa.int64()), pa.array(ids, pa.binary()), none, none)
        found = np.flatnonzero(total)
        yield rows(pa.nulls(len(found), pa.int64()), pa.nulls(len(found), pa.binary()), pa.array(found), pa.array(total[found]))

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, ids binary, token long, n long")


def write_token_files(docs: DataFrame, path: str, tokenizer_file: str, *, end_id: int = 0,
                      documents_per_file: int = DOCUMENTS_PER_FILE) -> None:
    """Encode every text, append `end_id` and write token files to the new folder `path`.

    `docs` needs doc_id and text; other columns are ignored. A null or empty text
    is its end id alone, documents without an id come first, and repeated rows are
    each written. No documents give files without rows.
    """
    spark = docs.sparkSession
    stored = staged(_encoded(docs, tokenizer_file, end_id), "token-ids")
    encoded = stored.where("token is null")
    # One row per id of the vocabulary at most, whatever the corpus holds.
    by_rank = [r.token for r in stored.where("token is not null").groupBy("token").agg(F.sum("n").alias("n"))
               .orderBy(F.desc("n"), "token").collect()]
    ranks = np.zeros(max(by_rank, default=0) + 1, "<u4")
    ranks[by_rank] = np.arange(len(by_rank))
    spark.createDataFrame(list(enumerate(by_rank)), "rank long, id long").write.parquet(f"{path}/ranks")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = [np.frombuffer(x.as_py(), "<u4") for x in batch.column(2)]
            coded = [encode_ranks(ranks[x]) for x in ids]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array([len(x) for x in ids], pa.int64()),
                 pa.array([c for c, _ in coded], pa.binary()), pa.array([d for _, d in coded], pa.binary())],
                ["part", "doc_id", "n_tokens", "control", "data"])

    bounds = key_ranges(encoded, "doc_id", documents_per_file)
    (encoded.select(range_of("doc_id", bounds).alias("part"), "doc_id", "ids")
     .mapInArrow(run, "part int, doc_id long, n_tokens long, control binary, data binary")
     .repartitionById(max(1, len(bounds)), F.col("part"))
     .sortWithinPartitions("doc_id")
     .write.option("compression", "zstd").parquet(f"{path}/documents"))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The documents of token files: part, doc_id, n_tokens and ids (little-endian
    unsigned 32-bit)."""
    ids = np.array([r.id for r in spark.read.parquet(f"{path}/ranks").orderBy("rank").collect()], "<u4")
    rows = spark.read.parquet(f"{path}/documents")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [ids[decode_ranks(c.as_py(), d.as_py(), n.as_py())].tobytes()
                     for n, c, d in zip(*(batch.column(i) for i in (2, 3, 4)))]
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(texts, pa.binary())],
                                             ["part", "doc_id", "n_tokens", "ids"])

    return rows.select("part", "doc_id", "n_tokens", "control", "data").mapInArrow(
        run, "part int, doc_id long, n_tokens long, ids binary")


def token_digest(spark: SparkSession, path: str) -> DataFrame:
    """Where each document's ids stand in the token files, and their checksum:
    doc_id, start (ids of all documents before it), n_tokens, ids_crc32."""
    found = read_token_files(spark, path).select("part", "doc_id", "n_tokens",
                                                 F.crc32("ids").alias("ids_crc32"))
    # One row per file, from its id counts alone.
    sizes = spark.read.parquet(f"{path}/documents").groupBy("part").agg(F.sum("n_tokens").alias("n"))
    before, offsets = 0, []
    for part, n in sorted(sizes.collect()):
        offsets.append((part, before))
        before += n
    starts = spark.createDataFrame(offsets, "part int, before long")
    earlier = (Window.partitionBy("part").orderBy("doc_id", "ids_crc32")
               .rowsBetween(Window.unboundedPreceding, -1))
    return (found.withColumn("earlier", F.coalesce(F.sum("n_tokens").over(earlier), F.lit(0)))
            .join(F.broadcast(starts), "part")
            .select("doc_id", (F.col("before") + F.col("earlier")).alias("start"), "n_tokens", "ids_crc32"))
