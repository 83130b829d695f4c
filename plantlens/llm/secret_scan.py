"""Scans of every historical version of many files for secrets, each content once.

A version's content is addressed by its SHA-256.  A ledger, kept in a ``MartStore``, records which
content was scanned by which version of which rule and the spans found.  A scan looks only at
pairs of content and rule version that the ledger lacks, adds them to it, and joins the spans
back to every version that has this content.  Raising a rule's version scans all content again
for this rule alone.
"""

from __future__ import annotations

from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plantlens.llm.spread import lookup
from plantlens.sources.store import MartStore

LEDGER = "scanned"
LEDGER_SCHEMA = "blob string, rule string, spans array<struct<start: long, end: long>>"
FINDINGS = "array<struct<start: long, place: int, end: long, kind: string>>"


@dataclass(frozen=True)
class Rule:
    """Leftmost matches of ``pattern`` whose ``group`` has at least ``least`` characters."""

    kind: str
    pattern: str
    group: int
    least: int
    version: int = 1

    @property
    def name(self) -> str:
        return f"{self.kind}:{self.version}"


RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        least=12,
    ),
    Rule("access", r"AKIA[A-Z0-9]+", group=0, least=18),
    Rule("hex", r"[0-9a-f]{16,}", group=0, least=16),
    Rule("key_block", r"-----BEGIN [A-Z ]*PRIVATE KEY-----[^-]+-----END [A-Z ]*PRIVATE KEY-----", group=0, least=1),
)


def _matches(text: Column, rule: Rule) -> Column:
    """For each match the characters up to its end, in it, and in the group to test.

    The text between two matches is what splitting at the pattern leaves.
    """
    pattern = F.lit(rule.pattern)
    parts = F.arrays_zip(
        F.split(text, rule.pattern, -1).alias("gap"),
        F.regexp_extract_all(text, pattern, F.lit(0)).alias("match"),
        F.regexp_extract_all(text, pattern, F.lit(rule.group)).alias("tested"),
    )
    lengths = F.transform(
        parts,
        lambda p: F.struct(
            (F.char_length(p["gap"]) + F.char_length(p["match"])).cast("long").alias("step"),
            F.char_length(p["match"]).alias("size"),
            F.char_length(p["tested"]).alias("tested"),
        ),
    )
    return F.when(text.rlike(rule.pattern), lengths)


def _scan(due: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    """Ledger rows for ``blob, text, known``, where ``known`` lists the rules applied before."""
    todo = F.array(
        *[
            F.when(
                ~F.array_contains("known", rule.name),
                F.struct(
                    F.lit(rule.name).alias("rule"),
                    F.lit(rule.least).alias("least"),
                    _matches(F.col("text"), rule).alias("matches"),
                ),
            )
            for rule in rules
        ]
    )
    scanned = due.select("blob", F.explode(todo).alias("scan")).where("scan is not null")
    matches = scanned.select("blob", "scan.rule", "scan.least", F.posexplode_outer("scan.matches").alias("nth", "at"))
    so_far = Window.partitionBy("blob", "rule").orderBy("nth").rowsBetween(Window.unboundedPreceding, 0)
    end = F.sum("at.step").over(so_far)
    spans = matches.select(
        "blob",
        "rule",
        F.when(
            F.col("at.tested") >= F.col("least"), F.struct((end - F.col("at.size")).alias("start"), end.alias("end"))
        ).alias("span"),
    )
    return spans.groupBy("blob", "rule").agg(F.collect_list("span").alias("spans"))


def scan_versions(
    versions: DataFrame, ledger: MartStore, rules: tuple[Rule, ...] = RULES
) -> DataFrame:
    """Secrets in every row of ``versions``: ``version, blob, findings``.

    ``versions`` has a column ``text`` and any others, which come back in the struct ``version``, so
    no name can clash.  ``findings`` holds structs of ``start``, ``place`` of the rule in ``rules``,
    ``end`` and ``kind``, in this order; places count code points from 0, the end excluded.  NULL
    counts as empty text and has no findings; repeated rows each get theirs.
    """
    spark = versions.sparkSession
    text = F.coalesce("text", F.lit(""))
    blob = F.sha2(text.cast("binary"), 256).alias("blob")
    others = F.struct(*[F.col(f"`{c}`") for c in versions.columns if c != "text"] or [F.lit(None).alias("none")])
    rows = versions.select(others.alias("version"), blob).checkpoint()
    names = [rule.name for rule in rules]

    def recorded() -> DataFrame:
        found = ledger.read_parts(LEDGER, LEDGER_SCHEMA)
        if found is None:
            found = spark.createDataFrame([], LEDGER_SCHEMA)
        return found.where(F.col("rule").isin(names))

    contents = versions.select(blob, text.alias("text")).groupBy("blob").agg(F.first("text").alias("text"))
    known = recorded().groupBy("blob").agg(F.collect_set("rule").alias("known"))
    due = contents.join(known, "blob", "left").withColumn(
        "known", F.coalesce("known", F.array().cast("array<string>"))
    )
    ledger.write(LEDGER, _scan(due.where(F.size("known") < len(names)), rules), tag=uuid4().hex)

    place = F.array_position(F.array(*map(F.lit, names)), F.col("rule")).cast("int")
    kind = F.split_part("rule", F.lit(":"), F.lit(1))
    # Two scans at the same time may both record a pair.
    spans = recorded().where(F.size("spans") > 0).dropDuplicates(["blob", "rule"])
    found = spans.select(
        "blob",
        F.transform("spans", lambda s: F.struct(s["start"], place.alias("place"), s["end"], kind.alias("kind"))).alias(
            "found"
        ),
    )
    by_blob = found.groupBy("blob").agg(F.array_sort(F.flatten(F.collect_list("found"))).alias("found"))
    return lookup(rows, by_blob, "blob").select(
        "version", "blob", F.coalesce("found", F.array()).cast(FINDINGS).alias("findings")
    )
