import os

import pytest

# Made up for the tests: rows that break naive code.
ODD_TEXTS = [
    None, "", " ", "\n\n", "one", "two words", "One TWO three four five", "one two three four five six",
    "a  b   c\td\r\ne\x0bf\x0cg", "naïve café — ünïcödé 日本語 🙂🙂 text", "x<|endoftext|> y", "nul\x00 byte",
    "word " * 3_000, "line one two\nline one two\nline one two\n" * 20, "# * $ % & | < >",
]


@pytest.fixture(scope="session")
def odd_docs(spark):
    """The odd texts twice, with null keys and columns whose names operators use inside."""
    rows = [(i, t, None if i % 3 else "en", None, i, "x") for i, t in enumerate(ODD_TEXTS * 2)]
    return spark.createDataFrame(
        rows, "doc_id long, text string, lang string, source string, n_chars int, words string")


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.limit(0)


@pytest.fixture(scope="session")
def documents(spark, data_dir):
    return spark.read.parquet(os.path.join(data_dir, "sf0.001", "documents.parquet"))


@pytest.fixture(scope="session")
def texts(documents):
    return {r.doc_id: r.text or "" for r in documents.select("doc_id", "text").collect()}


@pytest.fixture(scope="session")
def odd_texts(odd_docs):
    return {r.doc_id: r.text or "" for r in odd_docs.collect()}


@pytest.fixture(scope="session")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
