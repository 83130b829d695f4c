"""Type-2 history of supplier reliability, on plain DataFrames.

Merging extracts one after another has a closed form: per supplier, take the
open version (if any) followed by the supplier's rows in each extract where it
appears unambiguously, in time order.  A new version starts wherever the
tracked values differ, NULL-safely, from the element before; it stays open
until the next one starts.  That is one ``lag`` and one ``lead`` over a window
partitioned by supplier, so any number of extracts merges in a single pass
with no driver-side loop.  A supplier's window holds one row per extract it
appears in, which grows with time, not with the size of the other tables.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plantlens.schemas import HISTORY_SCHEMA, SUPPLIER_COLUMNS

TRACKED = ("on_time_delivery_rate", "tier", "lpi_score")
KEY = "supplier_id"


def empty_history(spark) -> DataFrame:
    return spark.createDataFrame([], HISTORY_SCHEMA)


def split_extracts(extracts: DataFrame, key: str = KEY) -> tuple[DataFrame, DataFrame]:
    """Distinct extract rows split into (usable rows, ambiguous keys).

    Identical repeated rows count once; a key with differing rows in one
    extract is ambiguous there and treated as absent from that extract.
    """
    rows = extracts.select("batch_ts", *SUPPLIER_COLUMNS).distinct()
    counted = rows.withColumn("__n", F.count(F.lit(1)).over(Window.partitionBy(key, "batch_ts")))
    usable = counted.filter(F.col("__n") == 1).drop("__n")
    ambiguous = (
        counted.filter(F.col("__n") > 1)
        .groupBy("batch_ts", key)
        .agg(F.count(F.lit(1)).alias("distinct_rows"))
    )
    return usable, ambiguous


def _same(cols: Sequence[str], prefix: str) -> Column:
    cond = None
    for c in cols:
        eq = F.col(c).eqNullSafe(F.col(f"{prefix}{c}"))
        cond = eq if cond is None else cond & eq
    return cond


def merge_extracts(
    history: DataFrame,
    extracts: DataFrame,
    tracked: Sequence[str] = TRACKED,
    key: str = KEY,
) -> tuple[DataFrame, DataFrame]:
    """Merge every extract in ``extracts`` (all newer than the history) into it.

    Returns ``(new_history, ambiguous_keys)``.  Closed versions pass through
    unchanged; the open version of a key closes when a tracked column changes
    and a new one opens from that extract's ``batch_ts`` with its values.
    Untracked changes are ignored and absent keys stay open.
    """
    usable, ambiguous = split_extracts(extracts, key)
    closed = history.filter(F.col("valid_to").isNotNull())
    open_rows = history.filter(F.col("valid_to").isNull())

    seq = open_rows.select(
        F.col("valid_from").alias("__ts"), F.lit(0).alias("__kind"), *SUPPLIER_COLUMNS
    ).unionByName(usable.select(F.col("batch_ts").alias("__ts"), F.lit(1).alias("__kind"), *SUPPLIER_COLUMNS))
    order = Window.partitionBy(key).orderBy("__ts", "__kind")
    prev = {f"__prev_{c}": F.lag(c).over(order) for c in tracked}
    seq = seq.withColumns(prev).withColumn("__first", F.lag("__ts").over(order).isNull())
    starts = seq.filter((F.col("__kind") == 1) & (F.col("__first") | ~_same(tracked, "__prev_")))
    nxt = Window.partitionBy(key).orderBy("__ts")
    new_versions = starts.select(
        *SUPPLIER_COLUMNS,
        F.col("__ts").alias("valid_from"),
        F.lead("__ts").over(nxt).alias("valid_to"),
    )
    first_new = new_versions.groupBy(key).agg(F.min("valid_from").alias("__close_at"))
    reopened = open_rows.join(first_new, key, "left").select(
        *SUPPLIER_COLUMNS,
        "valid_from",
        F.col("__close_at").alias("valid_to"),
    )
    out = closed.select(HISTORY_SCHEMA.fieldNames()).unionByName(reopened).unionByName(
        new_versions.select(HISTORY_SCHEMA.fieldNames())
    )
    return out, ambiguous


def scd2_snapshot(
    history: DataFrame,
    current: DataFrame,
    as_of,
    key: str = KEY,
    check_cols: Sequence[str] = TRACKED,
) -> tuple[DataFrame, DataFrame]:
    """Merge one batch of current rows, taken at ``as_of``, into the history.

    The pure form of a snapshot: returns ``(new_history, ambiguous_keys)`` and
    writes nothing; ``plans.supplier_history`` stores and guards it.
    """
    batch = current.withColumn("batch_ts", F.lit(as_of).cast("timestamp"))
    return merge_extracts(history, batch, check_cols, key)


def supplier_versions(
    history: DataFrame,
    keys: Sequence[str] | None = None,
    current_only: bool = False,
    key: str = KEY,
) -> DataFrame:
    """Versions with ``version_no`` 1, 2, ... in validity order and ``is_current``.

    ``keys`` keeps only those suppliers; ``current_only`` keeps the open versions.
    Numbering happens before either filter, so a version keeps its number.
    """
    w = Window.partitionBy(key).orderBy("valid_from")
    out = history.withColumns(
        {
            "version_no": F.row_number().over(w).cast("int"),
            "is_current": F.col("valid_to").isNull(),
        }
    )
    if keys is not None:
        out = out.filter(F.col(key).isin(list(keys)))
    if current_only:
        out = out.filter(F.col("is_current"))
    return out


scd2_versions = supplier_versions


def supplier_current(history: DataFrame) -> DataFrame:
    """The open version of every key ever seen."""
    return history.filter(F.col("valid_to").isNull())


def midnight_utc(date_col: Column) -> Column:
    """The instant of midnight UTC starting a date, whatever the session zone."""
    return F.timestamp_seconds(F.unix_date(date_col).cast("bigint") * F.lit(86400))


def as_of_join(
    facts: DataFrame,
    history: DataFrame,
    at: Column,
    key: str = KEY,
    columns: Sequence[str] = ("tier", "on_time_delivery_rate"),
) -> DataFrame:
    """Attach to each fact the version of its key valid at ``at``.

    Versions and facts of a key are sorted together by time and the latest version is carried
    along, so a fact costs the same however many versions its key has.  A version is repeated in
    each month in which it is valid; so one task handles a month of a key, not all of its
    facts.  Every fact is kept; those with no valid version get NULLs.
    """
    f = facts.select(F.struct("*").alias("fact"), F.col(key).alias("key"), at.alias("at"))
    able = F.col("key").isNotNull() & F.col("at").isNotNull()
    last = f.agg(F.max("at").alias("last"))
    version = F.struct(*columns, F.col("valid_from").alias("version_valid_from"), F.col("valid_to"))
    until = F.least(F.coalesce("valid_to", "last"), F.col("last"))
    month = F.make_interval(months=F.lit(1))
    months = F.sequence(F.trunc("valid_from", "month"), F.trunc(until, "month"), month)
    versions = (
        history.crossJoin(F.broadcast(last))
        .where(F.col("valid_from") <= F.col("last"))
        .select(F.col(key).alias("key"), F.col("valid_from").alias("at"), version.alias("version"), F.explode(months).alias("month"))
    )
    merged = f.where(able).withColumn("month", F.trunc("at", "month")).unionByName(versions, allowMissingColumns=True)
    # At the same time, a version comes before the facts that it holds for.
    so_far = Window.partitionBy("key", "month").orderBy("at", F.col("version").isNull())
    found = merged.withColumn("found", F.last("version", ignorenulls=True).over(so_far)).where("fact is not null")
    valid = F.col("found.valid_to").isNull() | (F.col("at") < F.col("found.valid_to"))
    return (
        found.select("fact", F.when(valid, F.col("found")).alias("found"))
        .unionByName(f.where(~able).select("fact"), allowMissingColumns=True)
        .select("fact.*", *[f"found.{c}" for c in columns], "found.version_valid_from")
    )
