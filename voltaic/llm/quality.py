"""Rule-based document quality with a language-likeness test.

Counts of words, symbols, repeated lines and repeated phrases give the base rules.
Texts that pass them are compared with their language: the shares of character
classes and of common words in the text against the shares over all documents of
that language, by Jensen-Shannon distance. Shouting, symbol noise and word lists
differ from prose in these shares even where each single count looks harmless.
All of it is built-in DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voltaic.llm.storage import staged

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
# The largest distance from the language that passes, for long texts, and what short
# ones may add for chance: it is divided by the square root of the word count.
CLASS_LIMIT, COMMON_LIMIT = (0.15, 1.5), (0.15, 1.8)
SPACE = r"[\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"
# Frequent function words of English, German, French and Spanish.
COMMON_WORDS = (
    "the of and to in a is that for it was with as on are this "
    "der die und das von zu den mit ist des nicht ein für auf "
    "le la les et que en un une qui dans est pour "
    "el los las del una por con para se su al").split()
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def _kept_chars(text: str, pattern: str) -> Column:
    """How many characters of a text belong to the class of the given pattern."""
    return F.length(F.regexp_replace(text, f"[^{pattern}]+", ""))


def with_repeat_words(df: DataFrame, words: str, name: str) -> DataFrame:
    """Add how many words stand in three-word runs that the text holds twice or more.

    Most texts repeat no run and end there. In the others runs are sorted by hash with their
    positions, so equal ones are neighbours; the sorted positions of repeated runs then give
    the words they cover.
    """
    hashes, runs, placed, at = (f"{name}_{x}" for x in ("hashes", "runs", "placed", "at"))
    df = df.withColumn(hashes, F.transform(words, lambda w: F.xxhash64(w)))
    df = df.withColumn(runs, F.when(F.size(hashes) >= 3, F.transform(
        F.sequence(F.lit(0), F.greatest(F.size(hashes) - 3, F.lit(0))),
        lambda i: F.xxhash64(*[F.get(hashes, i + k) for k in range(3)]))))
    df = df.withColumn(placed, F.when(F.size(F.array_distinct(runs)) < F.size(runs), F.sort_array(
        F.transform(runs, lambda run, i: F.struct(run.alias("run"), i.alias("at"))))))

    def repeated(x: Column, i: Column) -> Column:
        return F.when((F.get(placed, i + 1)["run"] == x["run"]) | (F.get(placed, i - 1)["run"] == x["run"]),
                      x["at"])

    df = df.withColumn(at, F.sort_array(F.array_compact(F.transform(placed, repeated))))
    covered = F.aggregate(at, F.struct(F.lit(0).alias("n"), F.lit(-3).alias("last")),
                          lambda seen, i: F.struct((seen["n"] + F.least(F.lit(3), i - seen["last"])).alias("n"),
                                                   i.alias("last")), lambda seen: seen["n"])
    return df.withColumn(name, F.coalesce(covered, F.lit(0)).cast("long")).drop(hashes, runs, placed, at)


def with_text_counts(docs: DataFrame) -> DataFrame:
    """Add the COUNTS of `text` and its two histograms: `classes` (lower-case and other
    letters, capitals, digits, punctuation, symbols, white space) and `common` (each of
    COMMON_WORDS, then all other words). A null text counts as empty."""
    docs = docs.withColumn("text", F.coalesce("text", F.lit("")))
    docs = docs.withColumn("words", F.filter(F.split("text", SPACE), lambda w: w != ""))
    docs = docs.withColumn("lines", F.filter(F.split("text", "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]")))
    docs = with_repeat_words(docs, "words", "n_repeat_words")
    # Each common word becomes one letter, so that counting it is counting that letter.
    letters = "".join(chr(0x100 + i) for i in range(len(COMMON_WORDS)))
    short = F.filter("words", lambda w: F.octet_length(w) <= max(len(w.encode()) for w in COMMON_WORDS))
    coded = F.array_join(F.transform(short, lambda w: F.substring(
        F.lit("-" + letters), F.array_position(F.lit(COMMON_WORDS), F.lower(w)).cast("int") + 1, F.lit(1))), "")
    docs = docs.withColumns({
        "n_words": F.size("words").cast("long"),
        "word_chars": F.length(F.array_join("words", "")).cast("long"),
        "n_dup_lines": (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long"),
        "marked": F.regexp_replace("text", r"[^\p{Lu}\p{N}\p{P}\p{S}]+", ""),
        "coded": F.replace(coded, F.lit("-"), F.lit(""))})
    docs = docs.withColumns({
        "n_symbols": _kept_chars("marked", SYMBOLS).cast("long"),
        "capitals": _kept_chars("marked", r"\p{Lu}"), "digits": _kept_chars("marked", r"\p{N}")})
    marks = F.length("marked") - F.col("n_symbols") - F.col("capitals") - F.col("digits")
    docs = docs.withColumn("classes", F.array(*[c.cast("double") for c in (
        F.col("word_chars") - F.length("marked"), F.col("capitals"), F.col("digits"), marks, F.col("n_symbols"),
        F.length("text") - F.col("word_chars"))]))
    common = [F.length("coded") - F.length(F.replace("coded", F.lit(x), F.lit(""))) for x in letters]
    docs = docs.withColumn("common", F.array(*[c.cast("double") for c in
                                               (*common, F.col("n_words") - F.length("coded"))]))
    return docs.drop("text", "words", "lines", "marked", "coded", "capitals", "digits")


def shares(histogram: str) -> Column:
    """A histogram's counts divided by their sum (all 0 for an empty one)."""
    total = F.aggregate(histogram, F.lit(0.0), lambda x, y: x + y)
    return F.transform(histogram, lambda x: x / F.greatest(total, F.lit(1.0)))


def distance(p: str, q: str) -> Column:
    """Jensen-Shannon distance, from 0 to 1, of two columns of shares."""
    def gain(x: Column, y: Column) -> Column:
        return F.when(x > 0, x * F.log2(2 * x / (x + y))).otherwise(0.0)

    terms = F.zip_with(p, q, lambda x, y: gain(x, y) + gain(y, x))
    return F.sqrt(F.greatest(F.aggregate(terms, F.lit(0.0), lambda x, y: x + y) / 2, F.lit(0.0)))


def language_references(counted: DataFrame) -> DataFrame:
    """The two histograms summed over all documents of each language, as shares."""
    def summed(name: str, n: int) -> Column:
        return F.array(*[F.sum(F.get(name, F.lit(i))) for i in range(n)]).alias(name)

    sums = counted.groupBy("lang").agg(summed("classes", 6), summed("common", len(COMMON_WORDS) + 1))
    return sums.select(F.col("lang").alias("ref_lang"), shares("classes").alias("ref_classes"),
                       shares("common").alias("ref_common"))


def judge_quality(docs: DataFrame) -> DataFrame:
    """Judge every document: doc_id, the COUNTS, base_failed, class_distance,
    common_distance and kept.

    base_failed: fewer than MIN_WORDS words, or over half of them in repeated three-word
    runs. kept: not base_failed, and both distances from the language within their
    limits. `docs` needs doc_id, text and lang; other columns are ignored. A null text
    is empty and fails; documents without lang are a language of their own; repeated
    rows are each judged; no documents give no rows.
    """
    counted = staged(with_text_counts(docs.select("doc_id", "text", "lang")), "text-counts")
    judged = (counted.join(language_references(counted), F.col("lang").eqNullSafe(F.col("ref_lang")))
              .withColumns({"classes": shares("classes"), "common": shares("common")})
              .withColumns({"class_distance": distance("classes", "ref_classes"),
                            "common_distance": distance("common", "ref_common")}))
    failed = ((F.col("n_words") < MIN_WORDS)
              | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")))

    def within(name: str, limit: tuple[float, float]) -> Column:
        return F.col(name) <= limit[0] + limit[1] / F.sqrt(F.greatest("n_words", F.lit(1)))

    return judged.select("doc_id", *COUNTS, failed.alias("base_failed"), "class_distance", "common_distance",
                         (~failed & within("class_distance", CLASS_LIMIT)
                          & within("common_distance", COMMON_LIMIT)).alias("kept"))
