"""Structured Streaming jobs over raw table files as they land.

Each job reads its feeds with ``readStream`` (file sources process files in
arrival order and remember which ones they have read in the checkpoint).  Running
sums stay in Spark's state store and are read from there; the OEE mart is merged
by ``foreachBatch``, which records each micro-batch, so one that Spark replays after
a failure is not applied twice.  No row is lost or repeated across restarts.
No watermark is set: late rows must still count, so state is kept for every key.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from plantlens.functions import sample_deviation
from plantlens.operators.oee import downtime_by_run
from plantlens.operators.staging import stage_deliveries, stage_downtime
from plantlens.operators.supply import delivery_stats, derive_shortages
from plantlens.plans import incremental
from plantlens.schemas import RAW_SCHEMAS
from plantlens.sources.store import MartStore


def table_stream(
    spark: SparkSession, source_dir: str, table: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream the Parquet files of one raw table from a landing folder.

    Files and folders of part files named ``<table>*.parquet`` are picked up
    oldest first, with the table's declared schema.
    """
    reader = spark.readStream.schema(RAW_SCHEMAS[table])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(f"{source_dir.rstrip('/')}/{table}*.parquet")


def _run(query_builder, checkpoint: str) -> None:
    query = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


def _running(sums: DataFrame, checkpoint: str) -> DataFrame:
    """Keep grouped sums and counts current, and return them as of the last committed micro-batch.

    The sums live in Spark's state store alone; its reader lists them, so no copy has to be
    rewritten with every micro-batch.  The state of sums and counts is their value so far.
    """
    spark = sums.sparkSession
    _run(sums.writeStream.outputMode("update").format("noop"), checkpoint)
    try:
        state = spark.read.format("statestore").load(checkpoint)
    except PySparkException as error:
        if error.getCondition() != "STDS_COMMITTED_BATCH_UNAVAILABLE":
            raise
        return spark.createDataFrame([], sums.schema)  # nothing has arrived yet
    # The state names its values by function, so several may be called "sum"; a cast goes by position.
    keys = len(state.schema["key"].dataType)
    values = F.col("value").cast(T.StructType(sums.schema.fields[keys:])).alias("value")
    return state.select("key", values).select("key.*", "value.*")


def stream_downtime_by_run(spark: SparkSession, source_dir: str, checkpoint: str) -> DataFrame:
    """Running minutes and cost per run over both downtime feeds."""
    events = stage_downtime(
        table_stream(spark, source_dir, "fact_downtime"),
        table_stream(spark, source_dir, "fact_material_shortage_downtime"),
    )
    return _running(downtime_by_run(events), checkpoint)


def stream_delivery_stats(spark: SparkSession, source_dir: str, checkpoint: str) -> DataFrame:
    """Per-supplier delivery count, late rate and delay spread over the delivery feed.

    Kept as whole-number sums, from which rate and spread follow exactly.
    """
    deliveries = stage_deliveries(table_stream(spark, source_dir, "fact_supplier_delivery"))
    delay = F.col("delay_days").cast("bigint")
    sums = deliveries.groupBy("supplier_id").agg(
        F.count(F.lit(1)).alias("total_deliveries"),
        F.sum(1 - F.col("is_on_time")).alias("late"),
        F.count("delay_days").alias("known"),
        F.sum(delay).alias("delays"),
        F.sum(delay * delay).alias("squares"),
    )
    return _running(sums, checkpoint).select(
        "supplier_id",
        "total_deliveries",
        (F.col("late") / F.col("total_deliveries")).alias("late_rate"),
        sample_deviation("known", "delays", "squares").alias("delay_days_stddev"),
    )


def stream_shortages(
    spark: SparkSession,
    source_dir: str,
    materials: DataFrame,
    out_dir: str,
    checkpoint: str,
) -> DataFrame:
    """Shortage events raised as deliveries arrive, joined to the static materials.

    A stateless stream-static join appended to a Parquet sink; the file sink's
    own log makes each micro-batch land exactly once.  Before any delivery has
    landed the result is empty.
    """
    events = derive_shortages(
        stage_deliveries(table_stream(spark, source_dir, "fact_supplier_delivery")), materials
    )
    _run(events.writeStream.outputMode("append").format("parquet").option("path", out_dir), checkpoint)
    try:
        return spark.read.schema(events.schema).parquet(out_dir)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], events.schema)


_RUN_COLS = RAW_SCHEMAS["fact_production_run"].fieldNames()
_EVENT_COLS = RAW_SCHEMAS["fact_material_shortage_downtime"].fieldNames()


def stream_oee_daily(
    spark: SparkSession, source_dir: str, lines: DataFrame, store: MartStore, checkpoint: str
) -> DataFrame:
    """Daily OEE kept current as runs and downtime arrive, in any order.

    The three feeds are one tagged stream; each micro-batch is merged into the
    stored mart by line-day (see ``plans.incremental``), so late runs update
    their old day and downtime may arrive before or after its run.
    """
    runs = table_stream(spark, source_dir, "fact_production_run").withColumn("__feed", F.lit("run"))
    machine = table_stream(spark, source_dir, "fact_downtime").withColumn("__feed", F.lit("machine"))
    shortage = table_stream(spark, source_dir, "fact_material_shortage_downtime").withColumn(
        "__feed", F.lit("shortage")
    )
    feed = (
        runs.withColumnRenamed("date", "__run_date")
        .unionByName(machine, allowMissingColumns=True)
        .unionByName(shortage, allowMissingColumns=True)
    )

    def apply(batch: DataFrame, epoch_id: int) -> None:
        batch_runs = batch.filter(F.col("__feed") == "run").select(
            *[F.col("__run_date").alias("date") if c == "date" else F.col(c) for c in _RUN_COLS]
        )
        events = batch.filter(F.col("__feed") != "run").select(*_EVENT_COLS)
        incremental.merge_batch(store, f"stream-{epoch_id}", batch_runs, events, lines)

    _run(feed.writeStream.foreachBatch(apply), checkpoint)
    return incremental.read_mart(store)
