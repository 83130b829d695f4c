"""Collapsing logged chat snapshots and rendering what remains.

Chat services often log the whole conversation again after each turn.  A rolling hash of the
turns names every prefix of every conversation; one whose full hash is a proper prefix of another,
longer conversation is a snapshot of it and is dropped.  Of identical conversations the smallest
id stays.  What is left is rendered in a plain chat mark-up.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TURN_START, TURN_END = "<|im_start|>", "<|im_end|>"


def _turn_hash() -> list[Column]:
    """Two 64-bit hashes of role and text; NULL differs from the empty string."""
    parts = [F.struct(F.col(c).isNull(), F.coalesce(c, F.lit(""))) for c in ("role", "text")]
    return [F.xxhash64(F.lit(salt), *parts) for salt in (1, 2)]


def prefix_hashes(turns: DataFrame) -> DataFrame:
    """``conv_id, length, n_turns, prefix`` for every prefix of every conversation.

    Each turn's hash is mixed with its position and summed along the conversation, so a prefix
    costs one addition.  Turns are ordered by ``turn`` (NULL first), then role and text; exact
    repeats of a row count once.  Rows without ``conv_id`` belong to no conversation.
    """
    one, two = _turn_hash()
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = (
        turns.select("conv_id", "turn", "role", "text")
        .where("conv_id is not null")
        .distinct()
        .select("conv_id", "turn", "role", "text", one.alias("one"), two.alias("two"))
        .withColumn("length", F.row_number().over(order))
    )
    sums = [
        F.sum(F.xxhash64(c, "length").bitwiseAND(F.lit((1 << 40) - 1))).over(so_far)
        for c in ("one", "two")
    ]
    return placed.select(
        "conv_id",
        "length",
        F.count("*").over(Window.partitionBy("conv_id")).alias("n_turns"),
        F.struct(sums[0].alias("one"), sums[1].alias("two"), "length").alias("prefix"),
    )


def maximal_conversations(turns: DataFrame) -> DataFrame:
    """``conv_id, n_turns, n_same`` of the conversations that are no prefix of a longer one.

    ``n_same`` counts the identical conversations that the row stands for, itself included.
    """
    prefixes = prefix_hashes(turns).checkpoint()
    whole = (
        prefixes.where("length = n_turns")
        .groupBy("prefix")
        .agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_same"))
    )
    inner = prefixes.where("length < n_turns").select("prefix").distinct()
    return whole.join(inner, "prefix", "left_anti").select(
        "conv_id", F.col("prefix.length").alias("n_turns"), "n_same"
    )


def render(turns: DataFrame) -> DataFrame:
    """``conv_id, chat``: the turns of each conversation in order, as one marked-up text."""
    turn = F.struct("turn", "role", "text")
    marked = F.transform(
        F.array_sort(F.collect_set(turn)),
        lambda t: F.concat(
            F.lit(TURN_START),
            F.coalesce(t["role"], F.lit("")),
            F.lit("\n"),
            F.coalesce(t["text"], F.lit("")),
            F.lit(TURN_END + "\n"),
        ),
    )
    return turns.groupBy("conv_id").agg(F.array_join(marked, "").alias("chat"))


def collapse_and_render(turns: DataFrame) -> DataFrame:
    """``conv_id, n_turns, n_same, chat`` of every maximal conversation."""
    kept = maximal_conversations(turns)
    chats = render(turns.join(kept.select("conv_id"), "conv_id", "left_semi"))
    return kept.join(chats, "conv_id")
