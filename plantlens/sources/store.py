"""A versioned store of named tables on plain Parquet.

Every write lands in a fresh folder ``<root>/<name>/v=<version>``; only after
Spark has committed it is a line appended to that name's manifest
``<root>/<name>/_versions``.  Readers take the newest manifest entry of a name,
so a build that fails half way leaves the previous version readable and
unchanged, and a job never overwrites the folder it reads.  Each name keeps its
own manifest, so looking up one table never reads the history of the others.
Old versions stay in place.
"""

from __future__ import annotations

import logging
import time
import uuid
from collections.abc import Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from plantlens.sources.raw import CSV_FORM

log = logging.getLogger(__name__)

MANIFEST_DDL = (
    "name string, version string, path string, row_count bigint, written_at timestamp, "
    "tag string"
)


class StoreMissingError(FileNotFoundError):
    """The store has never been written."""


@dataclass
class Entry:
    name: str
    version: str
    path: str
    row_count: int
    tag: str | None = None
    metrics: dict = field(default_factory=dict)


def _new_version() -> str:
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def _is_missing_path(err: AnalysisException) -> bool:
    text = str(err)
    return "PATH_NOT_FOUND" in text or "Path does not exist" in text


class MartStore:
    """Named, versioned Parquet tables under one root folder.

    One job writes to a store at a time.  The instance remembers the versions
    it has listed or written, so a job that looks a table up repeatedly reads
    its manifest once.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._marked = False
        self._known: dict[str, list[Entry]] = {}
        self._written: dict[str, Entry] = {}

    @property
    def marker_path(self) -> str:
        return f"{self.root}/_store"

    def manifest_path(self, name: str) -> str:
        return f"{self.root}/{name}/_versions"

    def manifest(self, name: str) -> DataFrame:
        """The committed versions of ``name``; StoreMissingError if it has none."""
        try:
            return self.spark.read.schema(MANIFEST_DDL).parquet(self.manifest_path(name))
        except AnalysisException as err:
            if _is_missing_path(err):
                raise StoreMissingError(f"{self.root}/{name}") from err
            raise

    def exists(self) -> bool:
        """Whether anything was ever written to this store."""
        if self._marked:
            return True
        try:
            self.spark.read.schema("root string").parquet(self.marker_path)
            self._marked = True
            return True
        except AnalysisException as err:
            if _is_missing_path(err):
                return False
            raise

    def write(
        self,
        name: str,
        df: DataFrame,
        tag: str | None = None,
        extra_metrics: Mapping[str, object] | None = None,
        partition_by: Iterable[str] = (),
    ) -> Entry:
        """Write ``df`` as a new version of ``name`` and record it.

        The row count (and any extra aggregate metrics) are observed while the
        data is written, so no second pass over it is needed.
        """
        version = _new_version()
        path = f"{self.root}/{name}/v={version}"
        obs = Observation(f"{name}_{version}")
        metrics = [F.count(F.lit(1)).alias("row_count")]
        for key, expr in (extra_metrics or {}).items():
            metrics.append(expr.alias(key))
        writer = df.observe(obs, *metrics).write.mode("errorifexists")
        cols = list(partition_by)
        if cols:
            writer = writer.partitionBy(*cols)
        writer.parquet(path)
        got = obs.get
        entry = Entry(name, version, path, int(got["row_count"]), tag, dict(got))
        self._record(entry)
        self._written[name] = entry
        if name in self._known:
            self._known[name].append(entry)
        return entry

    def ensure(self) -> MartStore:
        """Create the store's marker if it is new; call before writing from several threads."""
        if not self.exists():
            self.spark.range(1).select(F.lit(self.root).alias("root")).write.mode("append").parquet(
                self.marker_path
            )
            self._marked = True
        return self

    def _record(self, entry: Entry) -> None:
        self.ensure()
        (
            self.spark.range(1)
            .select(
                F.lit(entry.name).alias("name"),
                F.lit(entry.version).alias("version"),
                F.lit(entry.path).alias("path"),
                F.lit(entry.row_count).cast("bigint").alias("row_count"),
                F.current_timestamp().alias("written_at"),
                F.lit(entry.tag).cast("string").alias("tag"),
            )
            .write.mode("append")
            .parquet(self.manifest_path(entry.name))
        )

    def latest(self, name: str) -> Entry | None:
        """The newest committed version of ``name``, or None; one written here is known without a look."""
        if name in self._written:
            return self._written[name]
        found = self.entries(name)
        return found[-1] if found else None

    def entries(self, name: str) -> list[Entry]:
        """Every committed version of ``name``, oldest first.

        The manifest holds one small row per version, so listing it is a read
        of metadata, not of the table.
        """
        if name not in self._known:
            try:
                rows = self.manifest(name).orderBy("version").collect()
            except StoreMissingError:
                rows = []
            self._known[name] = [
                Entry(r["name"], r["version"], r["path"], r["row_count"], r["tag"]) for r in rows
            ]
        return list(self._known[name])

    def tags(self, name: str) -> set[str]:
        """Tags recorded for ``name`` (batch ids, extract times and the like)."""
        return {e.tag for e in self.entries(name) if e.tag is not None}

    def read_parts(self, name: str, schema=None) -> DataFrame | None:
        """All parts written under ``name`` with distinct tags, newest version per tag.

        This is the append side of the store: each part is written once per
        tag (a batch id), and a part written again after a restart replaces the
        earlier write of the same tag instead of doubling it.
        """
        newest: dict[str, Entry] = {}
        for e in self.entries(name):
            newest[e.tag] = e
        paths = [e.path for e in newest.values()]
        if not paths:
            return None
        # One scan over all parts: the version folders read as a partition
        # column under the table folder, which is then dropped.
        reader = self.spark.read.option("basePath", f"{self.root}/{name}")
        if schema is not None:
            reader = reader.schema(f"{schema}, v string" if isinstance(schema, str) else schema.add("v", "string"))
        return reader.parquet(*paths).drop("v")

    def read(self, name: str, schema=None) -> DataFrame:
        """The newest version of ``name``; a given ``schema`` spares Spark a look into its files."""
        entry = self.latest(name)
        if entry is None:
            raise KeyError(f"no table {name!r} in {self.root}")
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        return reader.parquet(entry.path)

    def read_or_empty(self, name: str, schema) -> DataFrame:
        """The newest version of ``name``, or an empty frame of ``schema`` if there is none."""
        entry = self.latest(name)
        if entry is None:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.parquet(entry.path)

    def publish(self, name: str, df: DataFrame, **kwargs) -> DataFrame:
        """Write a new version, then return it read back and registered as a view."""
        entry = self.write(name, df, **kwargs)
        out = self.spark.read.parquet(entry.path)
        out.createOrReplaceTempView(name)
        return out


# One task reads a CSV file from end to end, so its length bounds what a task has to read.
ROWS_PER_CSV_FILE = 500_000


def write_csv(df: DataFrame, path: str, one_file: bool = False) -> None:
    """Write a new folder of header CSV files in the form that the raw readers take.

    A partition with many rows becomes several files; with ``one_file`` it stays one.
    """
    writer = df.write.mode("errorifexists").options(**CSV_FORM).option("emptyValue", '""')
    writer.option("maxRecordsPerFile", 0 if one_file else ROWS_PER_CSV_FILE).csv(path)


def export_csv(
    store: MartStore,
    names: Iterable[str],
    out_dir: str,
    parallel_jobs: int = 4,
    one_file: Mapping[str, Iterable[str]] | None = None,
) -> DataFrame:
    """Write each named table as a header CSV under ``out_dir/<run>/<name>``.

    A name with no version is skipped with a warning; a store that was never
    written is an error.  NULL is an empty field, an empty string is ``""``,
    text holding commas or quotes is quoted with doubled quotes, and blanks
    around a text are kept.  Returns one row per exported table with its data
    line count.

    Tables of any size have one layout: part files in one folder, each with the
    header, so no single task has to carry a table.  A name in ``one_file`` gets a
    single file instead, sorted by the columns given there; one task then writes it.
    """
    if not store.exists():
        raise StoreMissingError(store.root)
    spark = store.spark
    run = _new_version()

    def export(name: str) -> tuple[str, int] | None:
        entry = store.latest(name)
        if entry is None:
            log.warning("table %s is not in the store; skipped", name)
            return None
        df = spark.read.parquet(entry.path)
        single = bool(one_file) and name in one_file
        if single:
            df = df.repartition(1).sortWithinPartitions(*one_file[name])
        obs = Observation(f"csv_{name}_{run}")
        observed = df.observe(obs, F.count(F.lit(1)).alias("n"))
        write_csv(observed, f"{out_dir.rstrip('/')}/{run}/{name}", one_file=single)
        return name, int(obs.get["n"])

    with ThreadPoolExecutor(max_workers=parallel_jobs) as pool:
        rows = [r for r in pool.map(export, list(names)) if r is not None]
    return spark.createDataFrame(rows, "mart_name string, row_count bigint")
