"""The operators as stages over documents, for the corpus pipeline.

Every stage takes (spark, docs, folder), where ``docs`` has ``doc_id``, ``text``, ``lang`` and
``source``, and returns the rows that it passes on with their columns as they came.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantlens.llm import bpe, exact_dedup, language, mixing, near_dedup
from plantlens.llm.queries import in_training_fold

REPETITION_LIMIT = 1.5
KEPT_LANGUAGES = ("en",)


def identify_language(
    spark: SparkSession, docs: DataFrame, folder: str, languages: Collection[str] | None = KEPT_LANGUAGES
) -> DataFrame:
    """Keep documents whose text reads as one of ``languages``, whatever their ``lang`` says.

    None keeps every language.  Documents without text or without any letter always go.  Languages that
    no labelled document taught cannot be told, so if none of ``languages`` was, the others stay.
    """
    model = language.train(docs.where(in_training_fold()))
    wanted = set(model.languages if languages is None else languages) & set(model.languages)
    if not wanted:
        return docs.where(language.has_letter(F.col("text")))
    named = docs.select(
        F.struct("*").alias("doc"), language.predict(F.col("text"), model, spark).alias("found")
    )
    return named.where(F.col("found.lang").isin(*wanted)).select("doc.*")


def drop_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of those that differ in white space only."""
    return exact_dedup.drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return near_dedup.drop_near_copies(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat documents of small sources, up to half as often again; none is lost.

    The rows come in the order of the mix, so that every stretch of them holds the target weights.
    """
    words = mixing.count_words(F.col("text"))
    counted = docs.select("doc_id", "source", words.alias("n_tokens"), F.struct("*").alias("whole"))
    mixed = mixing.mix(counted, repetition_limit=REPETITION_LIMIT)
    return mixed.orderBy("block", "place").select("doc.whole.*")


def encode_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """``doc_id``, ``source``, ``n_tokens`` and ``token_ids`` of every document."""
    ids = bpe.encode(F.col("text"), bpe.vocabulary_path())
    encoded = docs.select("doc_id", "source", ids.alias("token_ids"))
    return encoded.select("doc_id", "source", F.size("token_ids").alias("n_tokens"), "token_ids")
