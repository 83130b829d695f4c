"""From raw documents to token ids, in five stages.

Each stage takes the session, the documents that the stage before it kept, and the
folder of tables.  All but the last return documents with their columns unchanged.
"""

from __future__ import annotations

from collections.abc import Callable
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from plantlens.llm import stages
from plantlens.session import shared_dir

STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("identify_language", stages.identify_language),
    ("drop_exact_copies", stages.drop_exact_copies),
    ("drop_near_copies", stages.drop_near_copies),
    ("mix_sources", stages.mix_sources),
    ("encode_tokens", stages.encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder.

    Each stage's result is written as Parquet under the cluster's shared folder and read again,
    so a lost executor costs one stage at most.
    """
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    root = f"{shared_dir(spark)}/corpus-{uuid4().hex}"
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{root}/{name}")
        docs = spark.read.parquet(f"{root}/{name}")
    return docs
