"""Logged conversations rendered as training text, each told once.

Chat services often log a conversation again after every turn, so the log holds
a snapshot for each prefix. A running hash over the turns names every prefix.
A conversation is dropped if its own hash is also a prefix of a longer one; of
equal conversations the smallest conv_id stays. What is left is rendered.

The hash of a prefix is a sum over its turns, each hashed together with its
position, so it comes from running sums and no turn list is gathered. The turns
are first cut into ranges of their order. Sums run within a range and take over
what earlier ranges hold of the same conversation, so a very long conversation is
spread over many tasks.

Turns are ordered by turn number, then role and text; NULL sorts first. Rows
without conv_id belong to no conversation and are left out. NULL roles and texts
are rendered as empty, but are not equal to empty ones. Extra columns are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ratelake.llm.store import settled

OPEN, CLOSE = "<|im_start|>", "<|im_end|>"
#: Longer conversations continue on further rows, so that no row grows without bound.
TURNS_PER_ROW = 1000


def rendered_turn(role: Column, text: Column) -> Column:
    """One turn between its markers. Markers inside the turn get a space, so that
    text can't pose as another turn."""
    plain = (F.replace(F.coalesce(c, F.lit("")), F.lit("<|im_"), F.lit("<| im_")) for c in (role, text))
    head, body = plain
    return F.concat(F.lit(OPEN), head, F.lit("\n"), body, F.lit(CLOSE + "\n"))


def with_prefix_hashes(turns: DataFrame) -> DataFrame:
    """Number each conversation's turns from 1 (``place``) and hash all turns up
    to each (``prefix``); ``last`` marks the final turn."""
    known = turns.where("conv_id is not null").select("conv_id", "turn", "role", "text")
    ranged = known.repartitionByRange("conv_id", "turn", "role", "text").withColumn("range", F.spark_partition_id())
    ranged = settled(ranged, "turns-in-order")

    here, across = Window.partitionBy("conv_id", "range"), Window.partitionBy("conv_id").orderBy("range")
    earlier = across.rowsBetween(Window.unboundedPreceding, -1)
    shares = ranged.groupBy("conv_id", "range").agg(F.count("*").alias("n"))
    shares = shares.withColumns({"before": F.sum("n").over(earlier), "goes_on": F.lead("range").over(across).isNotNull()})
    # Only the first and last conversation of a range can reach into another one, so
    # these rows, which are broadcast, are at most two per range.
    cut = settled(shares.where("before is not null or goes_on").drop("n"), "cut-conversations")

    order = here.orderBy("turn", "role", "text")
    place = (F.row_number().over(order) + F.coalesce("before", F.lit(0))).alias("place")
    placed = ranged.join(F.broadcast(cut), ["conv_id", "range"], "left").select(
        "conv_id", "range", "turn", "role", "text", place, F.lead("range").over(order).isNull().alias("range_end"), F.coalesce("goes_on", F.lit(False)).alias("goes_on")
    )
    told = ("place", F.col("role").isNull(), "role", F.col("text").isNull(), "text")
    so_far = here.orderBy("place")
    sums = {f"sum_{seed}": F.sum(F.xxhash64(F.lit(seed), *told).cast("decimal(20,0)")).over(so_far) for seed in (1, 2)}
    summed = settled(placed.withColumns(sums).drop("turn"), "range-sums")

    ends = summed.where("range_end").join(F.broadcast(cut.select("conv_id", "range")), ["conv_id", "range"], "left_semi")
    carried = ends.select("conv_id", "range", *(F.sum(c).over(earlier).alias(f"{c}_before") for c in sums))
    total = (F.col(c).cast("decimal(38,0)") + F.coalesce(f"{c}_before", F.lit(0)) for c in sums)
    return summed.join(F.broadcast(carried), ["conv_id", "range"], "left").select(
        "conv_id", "role", "text", "place", F.struct("place", *(t.cast("decimal(38,0)").alias(c) for t, c in zip(total, sums))).alias("prefix"), F.expr("range_end and not goes_on").alias("last")
    )


def format_chats(turns: DataFrame, turns_per_row: int = TURNS_PER_ROW) -> DataFrame:
    """Per maximal conversation: conv_id, part (0 unless it has over
    ``turns_per_row`` turns), copies (equal conversations logged), n_turns and text."""
    hashed = with_prefix_hashes(turns)
    whole = hashed.where("last").groupBy("prefix").agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("copies"))
    continued = hashed.where("not last").select("prefix").distinct()
    part = lambda place: F.floor((place - 1) / turns_per_row).cast("int")
    # One row per part, so that the parts of a long conversation meet their turns in different tasks.
    parts = F.explode(F.sequence(F.lit(0), part(F.col("prefix.place")))).alias("part")
    maximal = whole.join(continued, "prefix", "left_anti").select("conv_id", "copies", parts)
    pieces = hashed.select("conv_id", part(F.col("place")).alias("part"), "place", rendered_turn(F.col("role"), F.col("text")).alias("piece"))
    told = F.array_sort(F.collect_list(F.struct("place", "piece")))
    return pieces.join(maximal, ["conv_id", "part"]).groupBy("conv_id", "part").agg(
        F.first("copies").alias("copies"), F.count("*").alias("n_turns"), F.array_join(told["piece"], "").alias("text")
    )


def maximal_chats(spark: SparkSession, tables: str) -> DataFrame:
    """Every logged conversation that no longer one continues, as training text."""
    return format_chats(spark.read.parquet(f"{tables}/conversations.parquet"))
