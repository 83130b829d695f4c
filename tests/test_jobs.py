"""Jobs that write, restart or watch folders, on small tables derived from the test data."""

import os

import pytest
from pyspark.sql import functions as F

from plantlens import __main__ as cli
from plantlens.operators import quality
from plantlens.plans import jobs
from plantlens.schemas import RAW_SCHEMAS
from plantlens.sources.store import MartStore, export_csv
from plantlens.streaming import streams


def read_back(spark, folder, schema):
    # With another mark for NULL the reader tells an empty field from an empty text.
    reader = spark.read.schema(schema).option("header", True).option("escape", '"')
    return reader.option("nullValue", "\0").csv(folder)


def test_csv_keeps_blanks_quotes_and_commas(spark, tmp_path):
    # Texts made up for the test.
    rows = [(1, '  a"b, c '), (2, ""), (3, None), (4, 'say ""x""'), (5, "tab\tend ")]
    table = spark.createDataFrame(rows, "id int, text string")
    store = MartStore(spark, str(tmp_path / "store"))
    store.write("notes", table)
    export_csv(store, ["notes"], str(tmp_path / "out"))
    (run,) = os.listdir(tmp_path / "out")
    back = read_back(spark, str(tmp_path / "out" / run / "notes"), table.schema)
    assert sorted(map(tuple, back.collect())) == rows


def test_streams_read_folders_of_part_files(spark, data_root, tmp_path):
    data_dir = os.path.join(data_root, "odd")
    table = spark.read.schema(RAW_SCHEMAS["fact_supplier_delivery"]).parquet(
        f"{data_dir}/fact_supplier_delivery.parquet"
    )
    table.repartition(3).write.parquet(str(tmp_path / "in" / "fact_supplier_delivery.parquet"))
    found = streams.stream_delivery_stats(spark, str(tmp_path / "in"), str(tmp_path / "check"))
    wanted = {r["supplier_id"]: r["total_deliveries"] for r in jobs.delivery_stats(spark, data_dir).collect()}
    assert {r["supplier_id"]: r["total_deliveries"] for r in found.collect()} == wanted


def test_shortage_stream_over_an_empty_folder_is_empty(spark, data_root, tmp_path):
    (tmp_path / "in").mkdir()
    materials = spark.read.parquet(os.path.join(data_root, "odd", "dim_material.parquet"))
    found = streams.stream_shortages(
        spark, str(tmp_path / "in"), materials, str(tmp_path / "out"), str(tmp_path / "check")
    )
    assert found.count() == 0


def test_two_unique_tests_count_their_own_columns(spark):
    table = spark.createDataFrame([(1, "a"), (2, "a"), (3, None), (4, None)], "id int, name string")
    tests = [quality.DataTest("t", c, "unique") for c in ("id", "name")]
    found = {r["column_name"]: r["failures"] for r in quality.run_checks({"t": table}, tests).collect()}
    assert found == {"id": 0, "name": 1}


def test_dimensions_are_written_typed(spark, data_root):
    data_dir = os.path.join(data_root, "odd")
    found = jobs.stage_dimensions(spark, data_dir).collect()
    assert len(found) == 7
    for row in found:
        written = spark.read.parquet(row["path"])
        raw = spark.read.parquet(f"{data_dir}/{row['table_name']}.parquet")
        assert written.count() == row["row_count"] == raw.count()
        assert len(written.columns) == row["column_count"]


def test_health_reports_on_the_folder_itself(spark, data_root):
    data_dir = os.path.join(data_root, "odd")
    row = jobs.refresh_health(spark, data_dir).first()
    newest = spark.read.parquet(f"{data_dir}/fact_production_run.parquet").agg(F.max("date")).first()[0]
    assert row["newest_production_date"] == newest
    assert row["tests_total"] == 22 and row["tests_passed"] < 22


def test_a_replay_with_the_same_run_id_goes_on(spark, data_root):
    data_dir = os.path.join(data_root, "odd")
    first = jobs.supplier_history_replay(spark, data_dir, run_id="night")
    store = jobs.run_store(spark, data_dir, "history", "night")
    versions = len(store.entries("supplier_history"))
    again = jobs.supplier_history_replay(spark, data_dir, run_id="night")
    assert len(jobs.run_store(spark, data_dir, "history", "night").entries("supplier_history")) == versions
    assert again.count() == first.count()


@pytest.mark.parametrize("job, status", [("run_data_tests", 1), ("plant_benchmark", 0)])
def test_exit_status(spark, data_root, monkeypatch, capsys, job, status):
    assert cli.main([job, os.path.join(data_root, "odd")]) == status
    assert capsys.readouterr().out
