"""Document fingerprints that compare very unequal documents.

A document is the set of its five-word shingles (case and white space aside), each
hashed to 64 bits. Its fingerprint keeps every hash below a fixed fraction of the hash
range, so fingerprints of parts merge by union and grow with the document. Two fingerprints
are compared by the share of the smaller one that the larger one contains. A text of a few
shingles may keep none of them; it then compares like an empty one, which happens once in
300 texts of 20 shingles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from voltaic.llm.storage import key_ranges, range_of

SHINGLE_WORDS = 5
FRACTION = 1 / 4
ROWS_PER_RANGE = 5_000
_TOP = 2**63 - 1


def _limit(fraction: float) -> int:
    """The signed hash below which the given fraction of all hashes lies."""
    return min(_TOP, int(-(2**63) + fraction * 2**64))


def with_shingles(df: DataFrame, text: str, name: str, n: int = SHINGLE_WORDS) -> DataFrame:
    """Add the hashes of each run of n words, in text order (null text: none). With
    fewer words the whole text is one shingle."""
    words = F.filter(F.split(F.lower(text), r"\s+"), lambda w: w != "")
    hashes = f"{name}_words"
    df = df.withColumn(hashes, F.coalesce(F.transform(words, lambda w: F.xxhash64(w)), F.array().cast("array<long>")))
    runs = F.transform(F.sequence(F.lit(0), F.greatest(F.size(hashes) - n, F.lit(0))),
                       lambda i: F.xxhash64(*[F.get(F.col(hashes), i + k) for k in range(n)]))
    return df.withColumn(name, F.when(F.size(hashes) > 0, runs)
                         .otherwise(F.array().cast("array<long>"))).drop(hashes)


def with_fingerprint(df: DataFrame, text: str, name: str, *, fraction: float = FRACTION) -> DataFrame:
    """Add the fingerprint of a text column: an ascending array of distinct hashes.
    Null, empty and blank texts have none."""
    low = F.filter(name, lambda h: h < _limit(fraction))
    return with_shingles(df, text, name).withColumn(name, F.sort_array(F.array_distinct(low)))


def with_likeness(df: DataFrame, a: str, b: str, name: str) -> DataFrame:
    """Add the estimated share of the smaller document's shingles that the other one
    holds, from 0 to 1: 1 for two empty fingerprints, 0 if only one is empty."""
    smaller = F.least(F.size(a), F.size(b))
    return df.withColumn(name, F.when((F.size(a) == 0) & (F.size(b) == 0), 1.0).when(smaller == 0, 0.0)
                         .otherwise(F.size(F.array_intersect(a, b)) / smaller))


def as_text(fingerprint: str) -> Column:
    """A fingerprint as text: 16 hexadecimal digits for each hash."""
    return F.array_join(F.transform(fingerprint, lambda h: F.lpad(F.hex(h), 16, "0")), "")


def edit_sensitivity(docs: DataFrame, rows_per_range: int = ROWS_PER_RANGE) -> DataFrame:
    """Fingerprint every text, an edited copy of it and its neighbour, and compare them.

    The neighbour is the next document in descending doc_id order, and the first one
    for the last. In the edited copy the neighbour's beginning replaces the last third of
    the text. `docs` needs doc_id and text; other columns are ignored. A null text is
    empty; documents without an id follow all others; repeated rows are neighbours of
    each other; a lone document is its own neighbour; no documents give no rows.

    Texts are dealt once by doc_id range. The largest document of each range is also
    sent to the range above it, whose last document it follows.
    """
    key = F.coalesce("doc_id", F.lit(-(2**63)))
    docs = docs.select("doc_id", key.alias("at"), F.coalesce("text", F.lit("")).alias("text"))
    bounds = key_ranges(docs, "at", rows_per_range)
    own = range_of("at", bounds)
    placed = with_fingerprint(docs, "text", "marks").withColumn("range", own)
    is_top = F.get(F.lit(bounds), F.col("range")) == F.col("at") if bounds else F.lit(False)
    above = F.pmod(F.col("range") + 1, F.lit(max(1, len(bounds))))
    placed = placed.withColumn("place", F.explode(F.when(is_top, F.array(
        F.struct(F.col("range"), F.lit(False).alias("guest")),
        F.struct(above.alias("range"), F.lit(True).alias("guest")))).otherwise(
        F.array(F.struct(F.col("range"), F.lit(False).alias("guest"))))))
    order = Window.partitionBy("place.range").orderBy("place.guest", F.desc("at"))
    size = F.length("text")
    third = F.floor(size / 3).cast("int")
    pairs = (placed.select("doc_id", "at", "text", "marks", "place")
             .withColumns({"next_text": F.lead("text").over(order), "next_marks": F.lead("marks").over(order)})
             .where(~F.col("place.guest"))
             .select("doc_id", size.cast("long").alias("n_chars"), "marks", "next_marks",
                     F.concat(F.substring("text", F.lit(1), size - third),
                              F.substring("next_text", F.lit(1), third)).alias("edited")))
    pairs = with_fingerprint(pairs, "edited", "edited_marks")
    pairs = with_likeness(pairs, "marks", "edited_marks", "near_edited")
    return (with_likeness(pairs, "marks", "next_marks", "near_next")
            .select("doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"),
                    as_text("marks").alias("fingerprint"), as_text("edited_marks").alias("edited_fingerprint"),
                    "near_edited", "near_next"))
