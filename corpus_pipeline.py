"""From raw documents to packed training sequences.

STAGES are (name, function) pairs. A function takes (spark, docs, root): the documents its
predecessor kept and the folder of the other tables. All but the last return documents in
the same columns. `run` applies them in turn, and each result is written before it is used.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from voltaic.llm import jobs, mixing, near_dedup, packing, repeats, toxicity
from voltaic.llm.storage import staged


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents whose nearest labelled examples are toxic."""
    index = toxicity.fit_examples(docs, spark.read.parquet(f"{root}/labels.parquet"))
    return toxicity.drop_toxic(docs, index, jobs.TOXIC_SCORE)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return near_dedup.drop_near_duplicates(docs)


def cut_repeats(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Cut passages that an earlier document holds."""
    return repeats.remove_repeats(docs)


def mix_languages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Repeat documents of scarce languages until each language has its share of tokens. No
    document is dropped."""
    labelled = jobs.languages_of_labelled(docs, spark.read.parquet(f"{root}/labels.parquet"))
    return mixing.mix(docs, mixing.fit_mixture(docs.select("text"), labelled, jobs.LANGUAGE_TARGETS, lowest=1.0,
                                               tokenizer_file=jobs.tokenizer_file()))


def pack(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Pack the documents into training windows."""
    return packing.pack_documents(docs, jobs.tokenizer_file())


STAGES = [
    ("toxicity", drop_toxic),
    ("near-duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeats),
    ("language mix", mix_languages),
    ("packing", pack),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents table under `root`."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
