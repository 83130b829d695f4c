"""Typed readers for the twelve raw tables.

Tables are read as the source systems deliver them: nothing is trimmed,
case-folded, filtered or de-duplicated.  A file whose columns or types differ
from the declared schema is rejected.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from plantlens.schemas import RAW_SCHEMAS, RAW_TABLES, SEED_TABLES


class SchemaMismatchError(ValueError):
    """A raw file does not carry the declared columns and types."""


def _describe(schema: T.StructType) -> list[tuple[str, str]]:
    return [(f.name, f.dataType.simpleString()) for f in schema.fields]


def check_schema(name: str, found: T.StructType, declared: T.StructType) -> None:
    if _describe(found) != _describe(declared):
        raise SchemaMismatchError(
            f"{name}: columns {_describe(found)} differ from the declared {_describe(declared)}"
        )


def table_path(data_dir: str, name: str, fmt: str = "parquet") -> str:
    return f"{data_dir.rstrip('/')}/{name}.{fmt}"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one raw Parquet table and check it against its declared schema."""
    declared = RAW_SCHEMAS[name]
    df = spark.read.parquet(table_path(data_dir, name))
    check_schema(name, df.schema, declared)
    return df


# One form for reading and writing: a header line, NULL as an empty field, quotes doubled, text as it is.
CSV_FORM = {
    "header": "true",
    "nullValue": "",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "dateFormat": "yyyy-MM-dd",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


def read_csv_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one raw header CSV, a file or a folder of part files, with its declared schema.

    An empty field, quoted or not, is NULL; other text stays as it is, line breaks
    included.  A header that names other columns, or a value that does not parse
    as its declared type, fails the read (FAILFAST).  Since a quoted line break can
    stand anywhere, one task reads one file: large tables should come in many files.
    """
    path = table_path(data_dir, name, "csv")
    declared = RAW_SCHEMAS[name]
    reader = spark.read.options(**CSV_FORM).option("multiLine", True)
    # Spark compares the headers of all files itself, but takes other capitals for the same name.
    found = reader.csv(path).columns
    if found != declared.fieldNames():
        raise SchemaMismatchError(f"{name}: header {found} differs from the declared {declared.fieldNames()}")
    return reader.schema(declared).option("enforceSchema", False).option("mode", "FAILFAST").csv(path)


class Tables(Mapping[str, DataFrame]):
    """Lazily read raw tables of one folder, each checked once."""

    def __init__(self, spark: SparkSession, data_dir: str, fmt: str = "parquet"):
        self.spark = spark
        self.data_dir = data_dir
        self.fmt = fmt
        self._cache: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in RAW_SCHEMAS:
            raise KeyError(name)
        if name not in self._cache:
            reader = read_table if self.fmt == "parquet" else read_csv_table
            self._cache[name] = reader(self.spark, self.data_dir, name)
        return self._cache[name]

    def __iter__(self):
        return iter(RAW_TABLES)

    def __len__(self) -> int:
        return len(RAW_TABLES)


def read_seeds(spark: SparkSession, data_dir: str) -> Tables:
    """The raw tables of a folder of header CSV files, ``<table>.csv`` each."""
    return Tables(spark, data_dir, "csv")


def load_report(tables: Mapping[str, DataFrame], names: Iterable[str] = RAW_TABLES) -> DataFrame:
    """One row per table: rows read and rows whose first column is NULL."""
    parts = []
    for name in names:
        df = tables[name]
        key = df.columns[0]
        parts.append(
            df.agg(
                F.count(F.lit(1)).alias("row_count"),
                F.count_if(F.col(key).isNull()).alias("null_key_rows"),
            ).select(F.lit(name).alias("table_name"), "row_count", "null_key_rows")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# Ids hardly repeat, so counting them holds nearly all of them in memory: this many in a task.
IDS_PER_TASK = 500_000


def column_report(tables: Mapping[str, DataFrame], rows: Mapping[str, int]) -> DataFrame:
    """Rows, NULLs and distinct values of every column of every table, all exact.

    Cells are counted by table, column and value, so no column gathers in one task
    and repeated values are added up before they are shuffled.  The first column of a table,
    its id, has next to nothing to add up: ids are dealt out first, over as many tasks as
    the number of ``rows`` of the table asks for, and counted there.
    """
    spark = next(iter(tables.values())).sparkSession
    cells = ids = None
    for name, df in tables.items():
        key, *others = df.schema.fields
        # Adding zero makes -0.0 the same text as 0.0.
        text = [
            (F.col(f.name) + F.lit(0.0) if isinstance(f.dataType, T.DoubleType) else F.col(f.name))
            .cast("string")
            .alias(f.name)
            for f in others
        ]
        part = df.select(*text).unpivot([], [f.name for f in others], "column_name", "value")
        part = part.select(F.lit(name).alias("table_name"), "column_name", "value")
        cells = part if cells is None else cells.unionByName(part)
        dealt = df.select(key.name).repartition(rows[name] // IDS_PER_TASK + 1, key.name)
        counts = dealt.agg(
            F.count(F.lit(1)).alias("row_count"),
            F.count_if(F.col(key.name).isNull()).alias("null_count"),
            F.count_distinct(key.name).alias("distinct_count"),
        ).select(F.lit(name).alias("table_name"), F.lit(key.name).alias("column_name"), "*")
        ids = counts if ids is None else ids.unionByName(counts)
    counted = (
        cells.groupBy("table_name", "column_name", "value")
        .agg(F.count(F.lit(1)).alias("n"))
        .groupBy("table_name", "column_name")
        .agg(
            F.sum("n").alias("row_count"),
            F.sum(F.when(F.col("value").isNull(), F.col("n")).otherwise(0)).alias("null_count"),
            F.count("value").alias("distinct_count"),
        )
    )
    # A table without rows has no cells, but its columns belong in the report.
    every = spark.createDataFrame(
        [(name, column) for name, df in tables.items() for column in df.columns],
        "table_name string, column_name string",
    )
    return every.join(counted.unionByName(ids), ["table_name", "column_name"], "left").fillna(0)


def load_csv_seeds(
    spark: SparkSession, csv_dir: str, store, names: Iterable[str] = SEED_TABLES, parallel_jobs: int = 4
) -> DataFrame:
    """Load header CSV files, publish each table typed, and report on every column.

    Nothing is reported unless all tables could be read to the end.
    """
    seeds = read_seeds(spark, csv_dir)
    frames = {name: seeds[name] for name in names}
    store.ensure()
    with ThreadPoolExecutor(max_workers=parallel_jobs) as pool:
        written = list(pool.map(lambda name: store.write(f"raw_{name}", frames[name]), frames))
    loaded = {name: spark.read.schema(RAW_SCHEMAS[name]).parquet(e.path) for name, e in zip(frames, written)}
    return column_report(loaded, {name: e.row_count for name, e in zip(frames, written)})


def load_raw_tables(
    spark: SparkSession, data_dir: str, store, fmt: str = "parquet", parallel_jobs: int = 4
) -> DataFrame:
    """Read every raw table with its declared schema and publish typed copies.

    Each copy goes to the store as a new version under ``raw_<table>``; the
    row count of the report comes from the copy that was written, so the two
    cannot disagree.  Returns the load report.
    """
    tables = Tables(spark, data_dir, fmt)
    frames = {name: tables[name] for name in RAW_TABLES}
    store.ensure()

    def copy(name: str) -> tuple[str, int, int]:
        df = frames[name]
        key = df.columns[0]
        entry = store.write(
            f"raw_{name}", df, extra_metrics={"null_key_rows": F.count_if(F.col(key).isNull())}
        )
        return name, entry.row_count, int(entry.metrics["null_key_rows"])

    # The copies are independent Spark jobs; submitting a few at once lets the
    # small tables share the cluster instead of waiting for each other.
    with ThreadPoolExecutor(max_workers=parallel_jobs) as pool:
        rows = list(pool.map(copy, RAW_TABLES))
    return spark.createDataFrame(rows, "table_name string, row_count bigint, null_key_rows bigint")
