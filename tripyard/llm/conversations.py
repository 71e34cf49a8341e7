"""Chat logs reduced to their longest snapshots and rendered as training text.

A chat service that logs the whole history with each reply stores every
conversation many times, each copy a prefix of the next. A rolling hash names each
prefix of a conversation's turns; a conversation whose whole history is a proper
prefix of another one, or equals one with a smaller id, is dropped. What stays is
rendered turn by turn.

Everything runs on built-in functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripyard.llm.frames import checkpointed, read_table

TURN = "<|{role}|>\n{text}<|end|>\n"  # how a turn is written; {role} and {text} are filled in
SPAN = 1024  # turns that are hashed together before spans are


def _rendered(role: Column, text: Column) -> Column:
    start, middle, end = TURN.replace("{role}", "{text}").split("{text}")
    return F.concat(F.lit(start), F.coalesce(role, F.lit("")), F.lit(middle), F.coalesce(text, F.lit("")), F.lit(end))


def _hashes(*parts: Column) -> list[Column]:
    """Two independent hashes of the same values."""
    return [F.xxhash64(F.lit(seed), *parts) for seed in (1, 2)]


def prefix_hashes(turns: DataFrame) -> DataFrame:
    """``conv_id``, ``place`` (from 1), ``h1``, ``h2``: what identifies the first ``place`` turns.

    The hash of a prefix is the sum of its turns' hashes, each mixed with its place,
    so that it rolls on from turn to turn.
    """
    # A hash skips nulls, so they are marked beside the values.
    one, two = _hashes("place", F.isnull("role"), F.isnull("text"), "role", "text")
    # Sums of 31-bit halves can't overflow before 2**32 turns.
    halves = [F.shiftrightunsigned(h, s).bitwiseAND(0x7FFFFFFF) for h in (one, two) for s in (0, 32)]
    turns = turns.select("conv_id", "place", F.floor(F.col("place") / SPAN).alias("span"), *(h.alias(f"t{i}") for i, h in enumerate(halves)))
    spans = turns.groupBy("conv_id", "span").agg(*(F.sum(f"t{i}").alias(f"s{i}") for i in range(4)))
    before = Window.partitionBy("conv_id").orderBy("span").rowsBetween(Window.unboundedPreceding, -1)
    spans = spans.select("conv_id", "span", *(F.coalesce(F.sum(f"s{i}").over(before), F.lit(0)).alias(f"s{i}") for i in range(4)))
    within = Window.partitionBy("conv_id", "span").orderBy("place")
    sums = [F.col(f"s{i}") + F.sum(f"t{i}").over(within) for i in range(4)]
    return turns.join(spans, ["conv_id", "span"]).select(
        "conv_id", "place", F.xxhash64(*sums[:2]).alias("h1"), F.xxhash64(*sums[2:]).alias("h2"))


def _placed(turns: DataFrame) -> DataFrame:
    """Number each conversation's turns from 1; a long one is numbered span by span."""
    first = F.lit(-(1 << 62))
    turns = turns.withColumn("span", F.coalesce(F.floor(F.col("turn") / SPAN), first))
    before = Window.partitionBy("conv_id").orderBy("span").rowsBetween(Window.unboundedPreceding, -1)
    spans = turns.groupBy("conv_id", "span").count().select(
        "conv_id", "span", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("before"))
    within = F.row_number().over(Window.partitionBy("conv_id", "span").orderBy("turn", "role", "text"))
    return turns.withColumn("within", within).join(spans, ["conv_id", "span"]).select(
        "conv_id", "role", "text", (F.col("before") + F.col("within")).alias("place"))


def longest_conversations(turns: DataFrame) -> DataFrame:
    """``conv_id``, ``n_turns``, ``text``: one row for each conversation that no other one continues.

    Turns count in the order of ``turn``, then ``role`` and ``text``; a null ``turn``
    comes first. Rows that repeat conversation, turn, role and text count once. Two
    turns are equal if role and text are; null and empty differ there, but are
    rendered alike. Rows without a conversation id belong to none and are left out.
    Columns other than the four are not read.
    """
    turns = turns.filter("conv_id is not null").select("conv_id", "turn", "role", "text").distinct()
    turns = checkpointed(_placed(turns))

    prefixes = checkpointed(prefix_hashes(turns))
    sizes = turns.groupBy("conv_id").agg(F.max("place").alias("place"))
    whole = prefixes.join(sizes, ["conv_id", "place"])
    first = whole.groupBy("place", "h1", "h2").agg(F.min("conv_id").alias("conv_id"))
    inner = prefixes.join(sizes.withColumnRenamed("place", "n_turns"), "conv_id").filter("place < n_turns")
    longest = first.join(inner.select("place", "h1", "h2").distinct(), ["place", "h1", "h2"], "left_anti")

    kept = turns.join(longest.select("conv_id"), "conv_id", "left_semi")
    spans = kept.groupBy("conv_id", F.floor(F.col("place") / SPAN).alias("span")).agg(_joined("place", _rendered(F.col("role"), F.col("text"))), F.count("*").alias("n"))
    return spans.groupBy("conv_id").agg(F.sum("n").alias("n_turns"), _joined("span", F.col("text")))


def _joined(order: str, text: Column) -> Column:
    """A group's texts end to end, in the order of a column."""
    return F.array_join(F.array_sort(F.collect_list(F.struct(F.col(order), text.alias("text"))))["text"], "").alias("text")


def longest_logged_conversations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All logged conversations without those that another one continues, rendered."""
    return longest_conversations(read_table(spark, sf_dir, "conversations"))
