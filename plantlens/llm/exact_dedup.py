"""Exact de-duplication that stays even when one text makes up much of the corpus.

Texts are equal when they are identical after every space, tab and line break is deleted.  A
Misra-Gries summary (``DataFrame.stat.freqItems``) names every digest that holds more than a
``support`` share of the rows, at most ``1 / support`` of them.  The exact winner of each named
digest is broadcast, so the copies of frequent texts are settled where they are read; all
other digests are grouped by an ordinary shuffle in which no group exceeds that share.

Of equal texts the one with the most characters before normalising stays, then the smallest id
(an id beats NULL); of fully repeated rows exactly one stays.  NULL counts as empty text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WHITE_SPACE = " \t\n\x0b\x0c\r"
SUPPORT = 0.001


def text_digest(text: Column) -> Column:
    """SHA-256 in hex of a text without its white space."""
    return F.sha2(F.translate(F.coalesce(text, F.lit("")), WHITE_SPACE, "").cast("binary"), 256)


def _rank(text: Column, doc_id: Column) -> Column:
    """Smallest for the text that stays."""
    length = F.char_length(F.coalesce(text, F.lit("")))
    return F.struct(
        (-length).alias("less_chars"), doc_id.isNull().alias("no_id"), doc_id.alias("doc_id")
    )


def frequent_groups(digests: DataFrame, support: float = SUPPORT) -> DataFrame:
    """``digest, best, group_size`` of the digests that a Misra-Gries summary names.

    ``digests`` has the columns ``digest`` and ``best`` (rows compare by it, the smallest wins).
    The result has at most ``1 / support`` rows.
    """
    named = digests.stat.freqItems(["digest"], support).select(
        F.explode("digest_freqItems").alias("digest")
    )
    return (
        digests.join(F.broadcast(named), "digest", "left_semi")
        .groupBy("digest")
        .agg(F.min("best").alias("best"), F.count("*").alias("group_size"))
    )


def duplicate_groups(docs: DataFrame, support: float = SUPPORT) -> DataFrame:
    """One row per row of ``docs`` (``doc_id``, ``text``) with the decision about it.

    Returns ``doc_id``, ``keep_id`` (the id that stays for this text), ``group_size``, ``kept``
    and ``text_sha256``.  An empty table gives an empty result; other columns are ignored.
    """
    rows = docs.select(
        F.struct(
            _rank(F.col("text"), F.col("doc_id")).alias("rank"),
            F.monotonically_increasing_id().alias("row"),
        ).alias("best"),
        text_digest(F.col("text")).alias("digest"),
    ).checkpoint()  # the row numbers must not change between the passes
    # Which digests are named depends on the order of the rows, and both branches must agree on them.
    frequent = frequent_groups(rows, support).checkpoint()
    mine = F.col("best").alias("mine")
    settled = rows.select("digest", mine).join(F.broadcast(frequent), "digest")
    group = Window.partitionBy("digest")
    others = rows.join(F.broadcast(frequent.select("digest")), "digest", "left_anti").select(
        "digest",
        mine,
        F.min("best").over(group).alias("best"),
        F.count("*").over(group).alias("group_size"),
    )
    return settled.unionByName(others).select(
        F.col("mine.rank.doc_id").alias("doc_id"),
        F.col("best.rank.doc_id").alias("keep_id"),
        "group_size",
        (F.col("mine.row") == F.col("best.row")).alias("kept"),
        F.col("digest").alias("text_sha256"),
    )


def drop_copies(docs: DataFrame, support: float = SUPPORT) -> DataFrame:
    """The rows of ``docs`` that stay, with all their columns."""
    digest = text_digest(F.col("text")).alias("digest")
    best = _rank(F.col("text"), F.col("doc_id")).alias("best")
    frequent = frequent_groups(docs.select(digest, best).checkpoint(), support).checkpoint()
    rows = docs.select(F.struct("*").alias("doc"), digest, best)
    winners = (
        rows.join(F.broadcast(frequent.select("digest", "best")), ["digest", "best"], "left_semi")
        .groupBy("digest")
        .agg(F.first("doc").alias("doc"))
    )
    first = F.row_number().over(Window.partitionBy("digest").orderBy("best"))
    others = (
        rows.join(F.broadcast(frequent.select("digest")), "digest", "left_anti")
        .withColumn("place", first)
        .where("place = 1")
    )
    return winners.select("doc.*").unionByName(others.select("doc.*"))
