"""Raw tables delivered as CSV files come back exactly, and faulty files stop the load."""

import contextlib
import glob
import io
import os
import tempfile

import pytest

from plantlens.plans import jobs
from plantlens.schemas import SEED_TABLES
from plantlens.sources import raw, store
from plantlens.sources.raw import SchemaMismatchError, Tables, read_csv_table, read_seeds
from plantlens.sources.store import write_csv
from rows import line, table, tables

# Made up to hold everything that CSV has to quote or could change.
NAMES = [
    "plain",
    "comma, and more",
    'a "quoted" word',
    '"',
    "two\nlines",
    "carriage\r\nreturn",
    "lone\rreturn",
    "\n",
    "  blanks around \t",
    "back\\slash \\\" end\\",
    "#no comment",
    "Łódź 工場 😀",
    "NULL",
    "x" * 5_000,
]


def lines(spark, names):
    return table(spark, "dim_line", [dict(line(f"L{n}", None), line_name=name) for n, name in enumerate(names)])


def folder():
    return tempfile.mkdtemp(prefix="plantlens-csv-")


@pytest.mark.parametrize("files", [1, 5])
def test_text_comes_back_exactly(spark, files):
    out = folder()
    write_csv(lines(spark, [*NAMES, "", None]).repartition(files), f"{out}/dim_line.csv")
    back = {r.line_id: (r.plant_id, r.line_name) for r in read_csv_table(spark, out, "dim_line").collect()}
    assert back == {f"L{n}": (None, name or None) for n, name in enumerate([*NAMES, "", None])}


def test_a_large_partition_becomes_several_files(spark, monkeypatch):
    monkeypatch.setattr(store, "ROWS_PER_CSV_FILE", 4)
    given, out = lines(spark, NAMES).coalesce(1), folder()
    write_csv(given, f"{out}/dim_line.csv")
    write_csv(given, f"{out}/single", one_file=True)
    assert [len(glob.glob(f"{out}/{name}/*.csv")) for name in ("dim_line.csv", "single")] == [4, 1]
    back = read_csv_table(spark, out, "dim_line")
    assert back.exceptAll(given).isEmpty() and back.count() == len(NAMES)


@pytest.mark.parametrize("data", ["odd", "sf0.001"])
def test_all_tables_come_back_exactly(spark, data_root, data):
    given, out = Tables(spark, os.path.join(data_root, data)), folder()
    for name in SEED_TABLES:
        write_csv(given[name], f"{out}/{name}.csv")
    back = read_seeds(spark, out)
    for name in SEED_TABLES:
        original = given[name].replace("", None)
        assert back[name].schema == original.schema
        assert back[name].exceptAll(original).isEmpty() and original.exceptAll(back[name]).isEmpty()


def test_report_counts_every_column(spark):
    out = folder()
    runs = [{"run_id": i, "units_produced": u, "defect_rate": d} for i, u, d in [("a", 1, 0.0), ("a", 1, -0.0), ("A", None, 1e-7)]]
    for name, df in tables(spark, dim_line=[line("L1"), line("L2")], fact_production_run=runs).items():
        write_csv(df, f"{out}/{name}.csv")
    report = {(r.table_name, r.column_name): r[2:] for r in jobs.load_csv_seeds(spark, out).collect()}
    assert report["dim_line", "plant_id"] == (2, 0, 1)
    assert report["fact_production_run", "run_id"] == (3, 0, 2)
    assert report["fact_production_run", "units_produced"] == (3, 1, 1)
    assert report["fact_production_run", "defect_rate"] == (3, 0, 2)
    assert report["fact_production_run", "line_id"] == (3, 3, 0)
    assert report["dim_plant", "region"] == (0, 0, 0)


def test_ids_are_dealt_over_more_tasks_the_more_rows_there_are(spark, monkeypatch):
    monkeypatch.setattr(raw, "IDS_PER_TASK", 2)
    out = folder()
    ids = ["a", "a", "b", "A", "", None, "c"]
    for name, df in tables(spark, fact_production_run=[{"run_id": i, "units_produced": 1} for i in ids]).items():
        write_csv(df, f"{out}/{name}.csv")
    report = jobs.load_csv_seeds(spark, out)
    with contextlib.redirect_stdout(io.StringIO()) as plan:
        report.explain()
    assert f"{len(ids) // 2 + 1}), REPARTITION_BY_NUM" in plan.getvalue()
    found = {(r.table_name, r.column_name): r[2:] for r in report.collect()}
    assert found["fact_production_run", "run_id"] == (7, 2, 4)
    assert found["fact_production_run", "units_produced"] == (7, 0, 1)
    assert found["dim_plant", "plant_id"] == (0, 0, 0)


@pytest.mark.parametrize(
    "text",
    [
        "line_id,plant,line_name\nL1,P1,x\n",
        "line_id,plant_id,Line_Name\nL1,P1,x\n",
        "plant_id,line_id,line_name\nP1,L1,x\n",
        "line_id,plant_id\nL1,P1\n",
        "line_id,plant_id,line_name,more\nL1,P1,x,y\n",
    ],
)
def test_wrong_header_stops_the_load(spark, text):
    out = folder()
    with open(f"{out}/dim_line.csv", "w") as file:
        file.write(text)
    with pytest.raises(SchemaMismatchError):
        read_csv_table(spark, out, "dim_line")


def test_wrong_header_or_value_in_a_later_file_stops_the_load(spark):
    header = "line_id,plant_id,line_name\n"
    for name, good, bad in [
        ("dim_line", header + "L1,P1,x\n", "line_id,line_name,plant_id\nL1,x,P1\n"),
        ("dim_line", header + "L1,P1,x\n", header + "L1,P1,x,too many\n"),
        ("dim_work_order", "work_order_id,product_id,customer_order_id,planned_qty,priority,due_date\nW,,C,5,High,2024-01-31\n",
         "work_order_id,product_id,customer_order_id,planned_qty,priority,due_date\nW,,C,5,High,31/01/2024\n"),
    ]:
        out = folder()
        os.mkdir(f"{out}/{name}.csv")
        for number, text in enumerate((good, bad)):
            with open(f"{out}/{name}.csv/part-{number}.csv", "w") as file:
                file.write(text)
        with pytest.raises(Exception, match="(?i)header|malformed"):
            read_csv_table(spark, out, name).collect()
