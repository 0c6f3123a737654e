"""Corpus jobs over Parquet tables: each takes (spark, root), reads whole tables
under `root` and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltaic.llm import (chat, fingerprints, mixing, near_dedup, packing, phrases, quality, repeats, text_search,
                         token_files, toxicity, url_filters, vector_search)
from voltaic.session import work_dir

# Sites by top-level domain and language section, and hosts known for spam.
URL_RULES = [
    url_filters.prefix_rule("org/", "allow"),
    url_filters.prefix_rule("example.org/es/", "block"),
    url_filters.prefix_rule("example.org/en/1", "block"),
    url_filters.prefix_rule("com/fr/", "allow"),
    url_filters.prefix_rule("com/de/", "block"),
    *[url_filters.host_word_rule(w) for w in ("spam-farm", "casino", "porn", "warez")],
]
TOXIC_SCORE = 0.3
# Shares of all tokens that each language is to have.
LANGUAGE_TARGETS = {"en": 0.4, "de": 0.2, "fr": 0.2, "es": 0.2}


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def tokenizer_file() -> str:
    """The byte-level BPE file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def document_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint every document and compare it with an edited copy and its neighbour."""
    return fingerprints.edit_sensitivity(_table(spark, root, "documents"))


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Cut passages of 50 bytes or more that an earlier document holds."""
    return repeats.repeat_digest(_table(spark, root, "documents"))


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Allow or block every page by its URL."""
    return url_filters.judge_urls(_table(spark, root, "pages"), URL_RULES)


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Pack every document into training windows of up to 1,024 tokens."""
    return packing.pack_documents(_table(spark, root, "documents"), tokenizer_file())


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Judge the quality of every document."""
    return quality.judge_quality(_table(spark, root, "documents"))


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Score the toxicity of every document; a quarter of the labels is held out."""
    docs, labels = _table(spark, root, "documents"), _table(spark, root, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    index = toxicity.fit_examples(docs, labels.where(~held_out))
    return toxicity.score_toxicity(docs, index).select(
        "doc_id", held_out.alias("held_out"), "score",
        (F.col("score") >= TOXIC_SCORE).cast("int").alias("predicted"), "evidence")


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Group near-duplicate documents and keep one of each group."""
    return near_dedup.near_duplicates(_table(spark, root, "documents"))


def chat_transcripts(spark: SparkSession, root: str) -> DataFrame:
    """Render every logged conversation that is not the beginning of a longer one."""
    return chat.chat_transcripts(_table(spark, root, "conversations"))


def languages_of_labelled(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """A sample of the labelled documents of good quality, with their language as domain."""
    return mixing.labelled_sample(docs, labels.where("quality = 1")).select("text", F.col("lang").alias("domain"))


def mixing_rates(spark: SparkSession, root: str) -> DataFrame:
    """How often to take each document so that every language gets its share of token ids."""
    docs = _table(spark, root, "documents")
    labelled = languages_of_labelled(docs, _table(spark, root, "labels"))
    return mixing.rated_members(mixing.fit_mixture(docs.select("doc_id", "text"), labelled, LANGUAGE_TARGETS,
                                                   tokenizer_file=tokenizer_file()))


def token_files_digest(spark: SparkSession, root: str) -> DataFrame:
    """Write the corpus as token files, read them back and sum up each document."""
    path = work_dir(spark, "token-files")
    token_files.write_token_files(_table(spark, root, "documents"), path, tokenizer_file())
    return token_files.token_digest(spark, path)


def phrase_table(spark: SparkSession, root: str) -> DataFrame:
    """The phrases of every language whose words belong together most."""
    return phrases.collocations(_table(spark, root, "documents"))


def similar_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The best matches among all vectors for every hundredth one."""
    vectors = _table(spark, root, "embeddings")
    return vector_search.best_matches(vectors, vectors.where("vec_id % 100 = 0"))


def benchmark_sources(spark: SparkSession, root: str) -> DataFrame:
    """The documents that fit each benchmark item's words best."""
    return text_search.search_documents(_table(spark, root, "documents"), _table(spark, root, "benchmark"))
