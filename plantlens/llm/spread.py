"""Looking up one row per key for rows in which a single key may be very frequent."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SHARE = 1_000
WAYS = 200


def lookup(rows: DataFrame, table: DataFrame, key: str) -> DataFrame:
    """Left join of ``table`` (at most one row for each ``key``) onto ``rows``.

    A key with more than ``1 / SHARE`` of all rows is frequent; there are fewer than ``SHARE``
    such keys, so their list is broadcast.  Their rows are dealt over ``WAYS`` groups in turn and
    meet one copy of the table's row in each group.  Keys must not be NULL.  ``rows`` must come
    straight from a checkpoint or table, so that its order stays the same when a task is repeated.
    """
    limit = rows.count() / SHARE
    frequent = rows.groupBy(key).count().where(F.col("count") > limit).select(key, F.lit(True).alias("_hot"))
    frequent = F.broadcast(frequent.checkpoint())
    group = F.when(F.col("_hot"), F.col("_row") % WAYS).otherwise(F.lit(0).cast("long"))
    groups = F.when(F.col("_hot"), F.sequence(F.lit(0).cast("long"), F.lit(WAYS - 1).cast("long")))
    numbered = rows.withColumn("_row", F.monotonically_increasing_id())
    dealt = numbered.join(frequent, key, "left").withColumn("_group", group).drop("_hot", "_row")
    copied = (
        table.join(frequent, key, "left")
        .withColumn("_group", F.explode(F.coalesce(groups, F.array(F.lit(0).cast("long")))))
        .drop("_hot")
    )
    return dealt.join(copied, [key, "_group"], "left").drop("_group")
