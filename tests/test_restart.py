"""Restarts: streams resume from their checkpoint, the daily refresh from its step log."""

import datetime as dt
import os
import shutil
import tempfile

import pytest
from plantlens.operators.staging import stage_deliveries
from plantlens.operators.supply import delivery_stats
from plantlens.plans import incremental
from plantlens.sources.store import MartStore
from plantlens.streaming import streams
from rows import delivery, downtime, line, run, table


def rows_of(df):
    def norm(v):
        return round(v, 9) if isinstance(v, float) else v

    rows = [tuple(norm(v) for v in r) for r in df.collect()]
    return sorted(rows, key=lambda r: tuple((v is None, str(v)) for v in r))


def land(df, landing, file_name):
    """Drop one single Parquet file into a landing folder, as a source system would."""
    staging = tempfile.mkdtemp(prefix="plantlens-file-")
    df.coalesce(1).write.mode("overwrite").parquet(f"{staging}/out")
    (part,) = [f for f in os.listdir(f"{staging}/out") if f.endswith(".parquet")]
    shutil.copyfile(f"{staging}/out/{part}", os.path.join(landing, file_name))


def test_stream_resumes_without_losing_or_repeating(spark):
    landing = tempfile.mkdtemp(prefix="plantlens-landing-")
    work = tempfile.mkdtemp(prefix="plantlens-stream-")
    first = [delivery(f"DEL-{i}", "S1" if i % 3 else None, "M1", [0, 3, -1, None][i % 4]) for i in range(8)]
    second = [delivery(f"DEL-{i}", "S2", "M1", i % 5) for i in range(8, 14)] + first[:2]
    land(table(spark, "fact_supplier_delivery", first), landing, "fact_supplier_delivery-1.parquet")
    ckpt = f"{work}/checkpoint"
    streams.stream_delivery_stats(spark, landing, ckpt)
    land(table(spark, "fact_supplier_delivery", second), landing, "fact_supplier_delivery-2.parquet")
    after_restart = streams.stream_delivery_stats(spark, landing, ckpt)
    again = streams.stream_delivery_stats(spark, landing, ckpt)
    everything = table(spark, "fact_supplier_delivery", first + second)
    expected = delivery_stats(stage_deliveries(everything))
    assert rows_of(after_restart) == rows_of(expected)
    assert rows_of(again) == rows_of(expected)


def test_downtime_stream_counts_late_events(spark):
    landing = tempfile.mkdtemp(prefix="plantlens-landing-")
    work = tempfile.mkdtemp(prefix="plantlens-stream-")
    events = [downtime("D1", "R1", "M1", 10), downtime("D1", "R1", "M1", 10), downtime("D2", None, "M1", 5)]
    land(table(spark, "fact_downtime", events), landing, "fact_downtime-1.parquet")
    land(table(spark, "fact_material_shortage_downtime", []), landing, "fact_material_shortage_downtime-1.parquet")
    streams.stream_downtime_by_run(spark, landing, f"{work}/checkpoint")
    late = [downtime("D3", "R1", "M1", 7, date=dt.date(2024, 3, 9))]
    land(table(spark, "fact_downtime", late), landing, "fact_downtime-2.parquet")
    out = streams.stream_downtime_by_run(spark, landing, f"{work}/checkpoint")
    assert rows_of(out) == [("R1", 27, 27 * 45.0)]


def files(root):
    found = {}
    for folder, _, names in os.walk(root):
        found |= {os.path.join(folder, n): os.stat(os.path.join(folder, n)).st_mtime_ns for n in names}
    return found


def test_incremental_batch_replay_changes_nothing(spark):
    st = MartStore(spark, tempfile.mkdtemp(prefix="plantlens-inc-"))
    lines = table(spark, "dim_line", [line("L1")])
    b1_runs = table(spark, "fact_production_run", [run("R1", "M1", "L1", 300), run("R2", "M1", "L1", 320)])
    b1_events = table(spark, "fact_downtime", [downtime("D9", "R3", "M1", 30)])  # its run comes later
    b2_runs = table(spark, "fact_production_run", [run("R3", "M1", "L1", 310), run("R1", "M1", "L1", 300, date=dt.date(2024, 2, 1))])
    b2_events = table(spark, "fact_downtime", [downtime("D1", "R1", "M1", 20)])
    incremental.merge_batch(st, "b1", b1_runs, b1_events, lines)
    once = rows_of(incremental.merge_batch(st, "b2", b2_runs, b2_events, lines))
    before = files(st.root)
    twice = incremental.merge_batch(st, "b2", b2_runs, b2_events, lines)
    assert rows_of(twice) == once and files(st.root) == before
    by_day = {r.run_date: r for r in twice.collect()}
    assert by_day[dt.date(2024, 3, 1)].downtime_minutes == 50
    assert by_day[dt.date(2024, 2, 1)].downtime_minutes == 20


def test_interrupted_batch_runs_again(spark, monkeypatch):
    st = MartStore(spark, tempfile.mkdtemp(prefix="plantlens-inc-"))
    lines = table(spark, "dim_line", [line("L1")])
    runs = table(spark, "fact_production_run", [run("R1", "M1", "L1", 300)])
    events = table(spark, "fact_downtime", [downtime("D1", "R1", "M1", 20)])

    def stop(*args, **kwargs):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr(st, "write", stop)  # everything but the record of the batch is written
        with pytest.raises(RuntimeError):
            incremental.merge_batch(st, "b1", runs, events, lines)
    (row,) = incremental.merge_batch(st, "b1", runs, events, lines).collect()
    assert (row.units_produced, row.downtime_minutes, row.planned_runtime_min) == (300, 20, 480)


def test_batch_leaves_other_months_alone(spark):
    st = MartStore(spark, tempfile.mkdtemp(prefix="plantlens-inc-"))
    lines = table(spark, "dim_line", [line("L1"), line("L2")])
    months = [dt.date(2024, m, 5) for m in range(1, 7)]
    runs = [run(f"R{m}{n}", "M1", n, 300, date=d) for m, d in enumerate(months) for n in ("L1", "L2")]
    none = table(spark, "fact_downtime", [])
    incremental.merge_batch(st, "all", table(spark, "fact_production_run", runs), none, lines)
    before, rows = files(f"{st.root}/{incremental.MART}"), rows_of(incremental.read_mart(st))
    late = table(spark, "fact_downtime", [downtime("D1", "R2L1", "M1", 48, date=months[4])])
    after = incremental.merge_batch(st, "late", table(spark, "fact_production_run", []), late, lines)
    changed = set(files(f"{st.root}/{incremental.MART}").items()) ^ set(before.items())
    parts = {path for path, _ in changed if path.endswith(".parquet")}
    assert parts and all("run_month=2024-03" in path for path in parts)
    assert len(set(rows_of(after)) - set(rows)) == 1


def test_streams_over_an_empty_landing_folder(spark):
    landing = tempfile.mkdtemp(prefix="plantlens-landing-")
    work = tempfile.mkdtemp(prefix="plantlens-stream-")
    lines = table(spark, "dim_line", [line("L1")])
    st = MartStore(spark, f"{work}/store")
    assert streams.stream_oee_daily(spark, landing, lines, st, f"{work}/c1").count() == 0
    assert streams.stream_delivery_stats(spark, landing, f"{work}/c2").count() == 0
