"""Jobs that keep the supplier reliability history in a versioned store.

The history is never updated in place: each merge writes a new version and
records, as its tag, the ``batch_ts`` of the last extract it contains.  A
restarted replay reads that tag and merges only newer extracts; an extract
older than the history is rejected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plantlens.operators.history import empty_history, merge_extracts
from plantlens.sources.store import MartStore

HISTORY = "supplier_history"
AMBIGUOUS = "supplier_history_ambiguous_keys"


class StaleExtractError(ValueError):
    """An extract is older than the history it would be merged into."""


# Extract times travel as microseconds since the epoch (UTC), so no local
# time zone of the Python process can shift them.


def _current(store: MartStore, name: str) -> tuple[DataFrame, int | None]:
    entry = store.latest(name)
    if entry is None:
        return empty_history(store.spark), None
    return store.spark.read.parquet(entry.path), int(entry.tag) if entry.tag else None


def _batch_times(extracts: DataFrame) -> list[int]:
    """Distinct extract times, oldest first (one value per extract, not per row)."""
    rows = (
        extracts.select(F.unix_micros("batch_ts").alias("t")).distinct().orderBy("t").collect()
    )
    return [r["t"] for r in rows]


def _ts(micros: int) -> Column:
    return F.timestamp_micros(F.lit(micros))


def _merge_and_write(
    store: MartStore,
    history: DataFrame,
    extracts: DataFrame,
    upto: int,
    name: str,
    report_ambiguous: bool = False,
) -> DataFrame:
    merged, ambiguous = merge_extracts(history, extracts)
    entry = store.write(name, merged, tag=str(upto))
    if report_ambiguous:
        store.write(AMBIGUOUS, ambiguous, tag=str(upto))
    return store.spark.read.parquet(entry.path)


def replay_history(
    store: MartStore,
    extracts: DataFrame,
    name: str = HISTORY,
    batches_per_write: int | None = None,
    until: int | None = None,
) -> DataFrame:
    """Merge, in time order, every extract newer than the stored history.

    With an empty store this rebuilds the full history from nothing.  The
    history is written after every ``batches_per_write`` extracts (``None``,
    the default: once, after all pending extracts, which the windowed merge
    handles in a single pass), and each written version records the last
    extract it holds, so a restart resumes after it.
    ``until`` (microseconds since the epoch) leaves later extracts for later.
    """
    history, last = _current(store, name)
    pending = extracts
    if last is not None:
        pending = pending.filter(F.col("batch_ts") > _ts(last))
    if until is not None:
        pending = pending.filter(F.col("batch_ts") <= _ts(until))
    times = _batch_times(pending)
    if not times:
        return history
    step = len(times) if not batches_per_write else batches_per_write
    lo = None
    for i in range(0, len(times), step):
        hi = times[min(i + step, len(times)) - 1]
        chunk = pending.filter(F.col("batch_ts") <= _ts(hi))
        if lo is not None:
            chunk = chunk.filter(F.col("batch_ts") > _ts(lo))
        history = _merge_and_write(store, history, chunk, hi, name)
        lo = hi
    return history


def snapshot(store: MartStore, extract: DataFrame, name: str = HISTORY) -> DataFrame:
    """Merge one extract (a single ``batch_ts``) into the stored history.

    Re-applying the extract already merged last changes nothing and writes
    nothing; an older one is rejected.
    """
    times = _batch_times(extract)
    if len(times) != 1:
        raise ValueError(f"a snapshot takes one extract, got {len(times)} batch times")
    as_of = times[0]
    history, last = _current(store, name)
    if last is not None and as_of < last:
        raise StaleExtractError(f"extract at {as_of} us is older than the history ({last} us)")
    if last is not None and as_of == last:
        return history
    return _merge_and_write(store, history, extract, as_of, name, report_ambiguous=True)
