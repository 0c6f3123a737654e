"""Chat transcripts for training from logged conversations.

Chat logs often hold a snapshot after every turn, so most logged conversations are
the beginning of a longer one. Every conversation gets a rolling hash per turn of all
turns so far. A conversation whose last hash is also a hash inside a longer one is a
snapshot of it and is left out; of equal conversations the smallest id stays.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

TURNS_PER_PART = 1_000


def _ordered(turns: DataFrame, *columns: str) -> DataFrame:
    """Distinct turns with their position from 1 and a hash of role and text."""
    turns = (turns.where("conv_id is not null")
             .withColumn("role", F.coalesce("role", F.lit("unknown")))
             .withColumn("text", F.coalesce("text", F.lit("")))
             .select("conv_id", "turn", F.xxhash64("role", "text").alias("said"),
                     F.xxhash64(F.lit(1), "text", "role").alias("said2"), *columns))
    order = Window.partitionBy("conv_id").orderBy("turn", "said")
    new = ~(F.lag("turn").over(order).eqNullSafe(F.col("turn"))
            & F.lag("said").over(order).eqNullSafe(F.col("said")) & (F.row_number().over(order) > 1))
    return (turns.withColumn("new", new).where("new").drop("new")
            .withColumn("position", F.row_number().over(order)))


def maximal_conversations(turns: DataFrame) -> DataFrame:
    """Conversations that no longer one begins with: conv_id and n_turns."""
    upto = Window.partitionBy("conv_id").orderBy("position")
    whole = Window.partitionBy("conv_id")
    prefixes = _ordered(turns).select(
        "conv_id", "position", F.count(F.lit(1)).over(whole).alias("n_turns"),
        *[F.bit_xor(F.xxhash64(F.lit(seed), "position", said)).over(upto).alias(name)
          for seed, said, name in ((1, "said", "prefix"), (2, "said2", "prefix2"))])
    key = ["position", "prefix", "prefix2"]
    # Both sides have one row per distinct hash, however often a beginning occurs.
    inner = prefixes.where("position < n_turns").select(*key).distinct()
    return (prefixes.where("position = n_turns").groupBy(*key).agg(F.min("conv_id").alias("conv_id"))
            .join(inner, key, "left_anti").select("conv_id", F.col("position").alias("n_turns")))


def chat_transcripts(turns: DataFrame, turns_per_part: int = TURNS_PER_PART) -> DataFrame:
    """Collapse snapshots and render what stays: conv_id, n_turns, part and text.

    `turns` needs conv_id, turn, role and text; other columns are ignored. Turns are
    taken in `turn` order (null first) and a repeated row counts once. A null role is
    "unknown" and a null text empty. Rows without conv_id belong to no conversation
    and are left out. A conversation longer than `turns_per_part` turns is several rows,
    numbered by `part` from 0, whose texts follow on each other. No turns give no rows.
    """
    kept = maximal_conversations(turns)
    line = F.concat(F.lit("<|im_start|>"), "role", F.lit("\n"), "text", F.lit("<|im_end|>\n"))
    part = F.floor((F.col("position") - 1) / turns_per_part).cast("int")
    lines = F.array_sort(F.collect_list(F.struct("position", "line")))
    return (_ordered(turns, "role", "text").join(kept, "conv_id")
            .select("conv_id", "n_turns", part.alias("part"), "position", line.alias("line"))
            .groupBy("conv_id", "n_turns", "part").agg(lines.alias("lines"))
            .select("conv_id", "n_turns", "part", F.array_join("lines.line", "").alias("text")))
