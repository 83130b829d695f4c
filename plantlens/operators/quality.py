"""Data tests and validation of raw runs.

Each check returns the offending rows; an empty result is a pass.  The test
suite reduces every check to one failure count, computed by aggregates that
Spark evaluates with partial aggregation per partition.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plantlens.operators.oee import clean_shift


def check_unique(df: DataFrame, col: str, count_name: str = "occurrences") -> DataFrame:
    """Non-NULL values of ``col`` that occur on two or more rows, with counts."""
    return (
        df.filter(F.col(col).isNotNull())
        .groupBy(col)
        .agg(F.count(F.lit(1)).alias(count_name))
        .filter(F.col(count_name) > 1)
    )


def check_not_null(df: DataFrame, col: str) -> DataFrame:
    """Rows where ``col`` is NULL (an empty string is not NULL)."""
    return df.filter(F.col(col).isNull())


def check_relationship(child: DataFrame, col: str, parent: DataFrame, key: str) -> DataFrame:
    """Child rows with a non-NULL ``col`` that matches no parent ``key``."""
    keys = parent.select(F.col(key).alias(col))
    return child.filter(F.col(col).isNotNull()).join(keys, col, "left_anti").select(*child.columns)


def check_range(df: DataFrame, col: str, lo: float, hi: float) -> DataFrame:
    """Rows whose non-NULL ``col`` lies outside [lo, hi] (bounds inclusive)."""
    c = F.col(col)
    return df.filter(c.isNotNull() & ((c < F.lit(lo)) | (c > F.lit(hi))))


@dataclass(frozen=True)
class DataTest:
    """One declared test: ``kind`` is unique, not_null, relationships or accepted_range."""

    table_name: str
    column_name: str
    test_name: str
    parent: str | None = None
    parent_key: str | None = None
    lo: float | None = None
    hi: float | None = None


def _unique(table: str, col: str) -> DataTest:
    return DataTest(table, col, "unique")


def _not_null(table: str, col: str) -> DataTest:
    return DataTest(table, col, "not_null")


def _relationship(table: str, col: str, parent: str, key: str) -> DataTest:
    return DataTest(table, col, "relationships", parent=parent, parent_key=key)


def _range(table: str, col: str, lo: float, hi: float) -> DataTest:
    return DataTest(table, col, "accepted_range", lo=lo, hi=hi)


# The declared data tests on staged tables and marts, in declaration order.
DECLARED_TESTS: Sequence[DataTest] = (
    _unique("stage_runs", "run_id"),
    _not_null("stage_runs", "run_id"),
    _not_null("stage_runs", "line_id"),
    _relationship("stage_runs", "line_id", "dim_line", "line_id"),
    _not_null("stage_runs", "machine_id"),
    _relationship("stage_runs", "machine_id", "dim_machine", "machine_id"),
    _unique("stage_downtime", "downtime_id"),
    _not_null("stage_downtime", "downtime_id"),
    _not_null("stage_downtime", "duration_minutes"),
    _unique("stage_deliveries", "delivery_id"),
    _not_null("stage_deliveries", "delivery_id"),
    _not_null("stage_deliveries", "supplier_id"),
    _relationship("stage_deliveries", "supplier_id", "dim_supplier", "supplier_id"),
    _not_null("stage_deliveries", "delay_days"),
    _not_null("oee_daily", "oee"),
    _range("oee_daily", "oee", 0.0, 1.0001),
    _unique("machine_risk_score", "machine_id"),
    _not_null("machine_risk_score", "machine_id"),
    _range("machine_risk_score", "machine_risk_score", 0.0, 100.0),
    _unique("supplier_risk_score", "supplier_id"),
    _not_null("supplier_risk_score", "supplier_id"),
    _range("supplier_risk_score", "supplier_risk_score", 0.0, 100.0),
)


def _row_flag(test: DataTest) -> Column:
    """1 when a row fails a row-level test, else 0."""
    c = F.col(test.column_name)
    if test.test_name == "not_null":
        bad = c.isNull()
    elif test.test_name == "accepted_range":
        bad = c.isNotNull() & ((c < F.lit(test.lo)) | (c > F.lit(test.hi)))
    else:
        bad = c.isNotNull() & F.col(f"__known_{test.column_name}").isNull()
    return F.when(bad, F.lit(1)).otherwise(F.lit(0))


def _table_failures(df: DataFrame, tests: Sequence[DataTest], tables: Mapping[str, DataFrame]) -> DataFrame:
    """Failure counts of every test on one table, from a single pass over it.

    Relationship tests add a known-key flag by a left join to the distinct
    parent keys (small dimensions, broadcast by AQE when they are small
    enough).  Row-level failures are flagged per row; with a unique test the
    rows are first grouped by that key, so the same shuffle also yields the
    repeated-key count, then one global aggregate sums everything.  Each further
    unique test counts its own column by itself.
    """
    for t in tests:
        if t.test_name == "relationships":
            keys = (
                tables[t.parent]
                .select(F.col(t.parent_key).alias(f"__key_{t.column_name}"))
                .filter(F.col(f"__key_{t.column_name}").isNotNull())
                .distinct()
                .withColumn(f"__known_{t.column_name}", F.lit(True))
            )
            df = df.join(keys, df[t.column_name] == keys[f"__key_{t.column_name}"], "left")
    row_tests = [t for t in tests if t.test_name != "unique"]
    flags = df.select(
        *{t.column_name for t in tests if t.test_name == "unique"},
        *[_row_flag(t).alias(f"__f{i}") for i, t in enumerate(row_tests)],
    )
    uniques = [t for t in tests if t.test_name == "unique"]
    sums = [F.sum(f"__f{i}").alias(f"__f{i}") for i in range(len(row_tests))]
    if uniques:
        key = uniques[0].column_name
        grouped = flags.groupBy(key).agg(F.count(F.lit(1)).alias("__n"), *sums)
        totals = grouped.agg(
            F.count_if(F.col(key).isNotNull() & (F.col("__n") > 1)).alias("__u0"),
            *[F.sum(f"__f{i}").alias(f"__f{i}") for i in range(len(row_tests))],
        )
        for i, t in enumerate(uniques[1:], 1):
            repeated = flags.groupBy(t.column_name).count().filter(
                F.col(t.column_name).isNotNull() & (F.col("count") > 1)
            )
            totals = totals.crossJoin(repeated.agg(F.count(F.lit(1)).alias(f"__u{i}")))  # one row each
    else:
        totals = flags.agg(*sums)
    entries = []
    for t in tests:
        count = F.col(f"__u{uniques.index(t)}") if t.test_name == "unique" else F.col(f"__f{row_tests.index(t)}")
        entries.append(
            F.struct(
                F.lit(t.table_name).alias("table_name"),
                F.lit(t.column_name).alias("column_name"),
                F.lit(t.test_name).alias("test_name"),
                F.coalesce(count, F.lit(0)).cast("bigint").alias("failures"),
            )
        )
    return totals.select(F.explode(F.array(*entries)).alias("t")).select("t.*")


def run_checks(tables: Mapping[str, DataFrame], tests: Sequence[DataTest] = DECLARED_TESTS) -> DataFrame:
    """One row per test: table, column, test, failure count and pass/fail status."""
    by_table: dict[str, list[DataTest]] = {}
    for t in tests:
        by_table.setdefault(t.table_name, []).append(t)
    parts = [_table_failures(tables[name], group, tables) for name, group in by_table.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("status", F.when(F.col("failures") == 0, F.lit("pass")).otherwise(F.lit("fail")))


RUN_RULES = (
    "null_run_id",
    "null_line",
    "unknown_line",
    "null_machine",
    "unknown_machine",
    "null_units",
    "defective_above_produced",
    "repeated_run_id",
)


def flag_runs(runs: DataFrame, lines: DataFrame, machines: DataFrame) -> DataFrame:
    """Raw runs with ``reasons``: the array of rules each row breaks.

    Known ids come from left joins to the distinct dimension keys (small
    tables; AQE broadcasts them when they are below the broadcast threshold).
    Repeated run ids come from a partial-then-final count per ``run_id``
    reduced to the ids seen twice or more, a small set joined back, so even a
    run id repeated on a large share of rows never lands in one window task.
    """
    line_keys = lines.select(F.col("line_id").alias("__line"), F.lit(True).alias("__line_known")).dropDuplicates(
        ["__line"]
    )
    machine_keys = machines.select(
        F.col("machine_id").alias("__machine"), F.lit(True).alias("__machine_known")
    ).dropDuplicates(["__machine"])
    repeated = (
        runs.filter(F.col("run_id").isNotNull())
        .groupBy(F.col("run_id").alias("__run"))
        .agg(F.count(F.lit(1)).alias("__copies"))
        .filter(F.col("__copies") > 1)
    )
    flagged = (
        runs.join(line_keys, runs["line_id"] == line_keys["__line"], "left")
        .join(machine_keys, runs["machine_id"] == machine_keys["__machine"], "left")
        .join(repeated, runs["run_id"] == repeated["__run"], "left")
    )
    rules = {
        "null_run_id": F.col("run_id").isNull(),
        "null_line": F.col("line_id").isNull(),
        "unknown_line": F.col("line_id").isNotNull() & F.col("__line_known").isNull(),
        "null_machine": F.col("machine_id").isNull(),
        "unknown_machine": F.col("machine_id").isNotNull() & F.col("__machine_known").isNull(),
        "null_units": F.col("units_produced").isNull(),
        "defective_above_produced": F.coalesce(
            F.col("units_defective") > F.col("units_produced"), F.lit(False)
        ),
        "repeated_run_id": F.col("__copies").isNotNull(),
    }
    reasons = F.filter(
        F.array(*[F.when(rules[r], F.lit(r)) for r in RUN_RULES]), lambda x: x.isNotNull()
    )
    return flagged.withColumn("reasons", reasons).drop(
        "__line", "__line_known", "__machine", "__machine_known", "__run", "__copies"
    )


def quarantine_reasons(flagged: DataFrame) -> DataFrame:
    """One row per distinct (run_id, reason) broken by some row."""
    return flagged.select("run_id", F.explode("reasons").alias("reason")).distinct()


def refresh_health(
    step_log: DataFrame, test_results: DataFrame, as_of=None, window_days: int = 30
) -> DataFrame:
    """Governance figures in one row.

    ``step_log`` has ``step_name, status, finished_at`` per executed refresh
    step; ``test_results`` is the output of ``run_checks``.  Freshness is the
    hours from the latest successful step to ``as_of`` (default: now); the pass rate is passed
    over total tests; failed runs count failed steps in the last
    ``window_days`` days before ``as_of``.
    """
    ts = F.current_timestamp() if as_of is None else F.lit(as_of).cast("timestamp")
    log = step_log.agg(
        F.max(F.when(F.col("status") == "done", F.col("finished_at"))).alias("last_success_at"),
        F.count_if(
            (F.col("status") == "failed")
            & (F.col("finished_at") > ts - F.expr(f"INTERVAL {int(window_days)} DAYS"))
            & (F.col("finished_at") <= ts)
        ).alias("failed_runs_30d"),
    )
    tests = test_results.agg(
        F.count(F.lit(1)).alias("tests_total"),
        F.count_if(F.col("status") == "pass").alias("tests_passed"),
    )
    return log.crossJoin(tests).select(
        ts.alias("as_of"),
        "last_success_at",
        ((F.unix_micros(ts) - F.unix_micros(F.col("last_success_at"))) / F.lit(3.6e9)).alias("freshness_hours"),
        "tests_total",
        "tests_passed",
        F.try_divide(F.col("tests_passed").cast("double"), F.col("tests_total").cast("double")).alias(
            "test_pass_rate"
        ),
        F.col("failed_runs_30d").cast("bigint"),
    )


SHIFTS = ("Day", "Evening", "Night")


def production_gaps(runs: DataFrame) -> DataFrame:
    """Unbroken stretches of shifts for which a line delivered no run.

    A line is expected in every shift from its first run to the end of the newest date of all runs.
    Shifts are numbered through, so a stretch is a jump between two neighbouring numbers of a line, and
    a line has three numbers a day at most, however many runs it sends.  Runs in other shifts
    fill none, and runs without a line belong to no line.
    """
    shift = F.array_position(F.array(*map(F.lit, SHIFTS)), clean_shift(F.col("shift")))
    number = F.unix_date("date") * len(SHIFTS) + shift - 1
    end = runs.agg((F.unix_date(F.max("date")) * len(SHIFTS) + len(SHIFTS) - 1).alias("end"))
    filled = runs.where(F.col("line_id").isNotNull() & (shift > 0)).select("line_id", number.alias("n")).distinct()
    following = F.lead("n").over(Window.partitionBy("line_id").orderBy("n"))
    gaps = (
        filled.withColumn("following", following)
        .crossJoin(F.broadcast(end))
        .select(
            "line_id",
            (F.col("n") + 1).alias("from"),
            (F.coalesce("following", F.col("end") + 1) - 1).alias("to"),
            F.col("following").isNull().alias("is_open"),
        )
        .where(F.col("from") <= F.col("to"))
    )

    def spelled(name: str) -> list[Column]:
        day = F.date_from_unix_date(F.floor(F.col(name) / len(SHIFTS)).cast("int"))
        place = (F.pmod(F.col(name), F.lit(len(SHIFTS))) + 1).cast("int")
        return [day.alias(f"{name}_date"), F.element_at(F.array(*map(F.lit, SHIFTS)), place).alias(f"{name}_shift")]

    missing = (F.col("to") - F.col("from") + 1).cast("bigint").alias("missing_shifts")
    return gaps.select("line_id", *spelled("from"), *spelled("to"), missing, "is_open")
