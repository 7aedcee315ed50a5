"""Conversations against a plain version that compares every pair of turn lists."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from ratelake.llm.chats import format_chats, with_prefix_hashes


def plain(logged):
    """conv_id -> (copies, turns) of the conversations that no other continues."""
    out = {}
    for conv, told in logged.items():
        longer = any(len(other) > len(told) and other[: len(told)] == told for other in logged.values())
        same = [c for c, other in logged.items() if other == told]
        if not longer and conv == min(same):
            out[conv] = (len(same), len(told))
    return out


def test_maximal_conversations_match_every_pair(spark):
    """Made-up talks of few different words, so that many continue or repeat others."""
    rng = random.Random(5)
    logged = {c: [(rng.choice(["user", None]), rng.choice(["a", "", None])) for _ in range(rng.randrange(1, 6))] for c in range(150)}
    rows = [(c, i, role, text) for c, told in logged.items() for i, (role, text) in enumerate(told)]
    rng.shuffle(rows)
    got = format_chats(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string"))
    want = plain(logged)
    assert 10 < len(want) < 100
    assert {r.conv_id: (r.copies, r.n_turns) for r in got.collect()} == want


def test_a_very_long_conversation_is_split_and_still_one(spark):
    """Made-up turns; 2 repeats conversation 1, 3 is an early snapshot of it."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        said = spark.range(4000).select(F.col("id").alias("turn"), F.lit("user").alias("role"), F.concat(F.lit("t"), "id").alias("text"))
        turns = said.withColumn("conv_id", F.explode(F.array(F.lit(1), F.lit(2), F.lit(3)))).where("conv_id < 3 or turn < 2500")
        hashed = with_prefix_hashes(turns)
        assert hashed.groupBy("prefix").count().where("count = 3").count() == 2500
        assert [(r.conv_id, r.place) for r in hashed.where("last").orderBy("conv_id").collect()] == [(1, 4000), (2, 4000), (3, 2500)]
        got = format_chats(turns).orderBy("part").collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert [(r.conv_id, r.part, r.copies, r.n_turns) for r in got] == [(1, p, 2, 1000) for p in range(4)]
    assert "".join(r.text for r in got) == "".join(f"<|im_start|>user\nt{i}<|im_end|>\n" for i in range(4000))
