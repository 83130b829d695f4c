"""Left joins of a large table with one that has a partner for few of its rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# One bit for each hash value, 64 to a row: 2**26 bits, broadcast as a million rows at most.
WORDS, WORD_BITS = 1 << 20, 64


def left_join_few(rows: DataFrame, few: DataFrame, key: str, keys: DataFrame | None = None) -> DataFrame:
    """``rows`` left joined with ``few`` on ``key``, for when most rows have no partner.

    Rows whose key has a hash value that no partner has stay where they are; only the others are
    shuffled and joined.  The result is that of a plain left join, whatever the share of partners.
    ``keys`` is a table with all keys of ``few``, if one is cheaper to read.
    """
    slot = F.pmod(F.xxhash64(key), F.lit(WORDS * WORD_BITS))
    word, place = F.shiftright(slot, 6), slot.bitwiseAND(WORD_BITS - 1).cast("int")
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), place)
    taken = (few if keys is None else keys).where(F.col(key).isNotNull()).select(word.alias("__word"), bit.alias("__bit"))
    taken = F.broadcast(taken.groupBy("__word").agg(F.bit_or("__bit").alias("__bits")))
    marked = rows.join(taken, word == F.col("__word"), "left")
    may_match = F.col(key).isNotNull() & (F.coalesce(F.getbit("__bits", place), F.lit(0)) == 1)
    joined = marked.where(may_match).select(*rows.columns).join(few, key, "left")
    return joined.unionByName(marked.where(~may_match).select(*rows.columns), allowMissingColumns=True)
