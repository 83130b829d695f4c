"""The operators applied to the tables of a data folder, each as a query of (spark, folder)."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plantlens.llm import (
    bpe,
    chat,
    collocations,
    exact_dedup,
    language,
    mixing,
    near_dedup,
    nearest,
    passages,
    secret_scan,
    unigram,
    vector_codes,
)
from plantlens.session import default_store_root
from plantlens.sources.store import MartStore

HELD_OUT_FOLD, FOLDS = 2, 4
REPETITION_LIMIT = 4.0


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """One Parquet table of the folder."""
    return spark.read.parquet(f"{folder}/{table}.parquet")


def maximal_chats(spark: SparkSession, folder: str) -> DataFrame:
    """Logged conversations that are no snapshot of a longer one, rendered."""
    return chat.collapse_and_render(read(spark, folder, "conversations"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Every document at least once, small sources up to four times, dealt into blocks."""
    docs = read(spark, folder, "documents")
    counted = docs.select("doc_id", "source", mixing.count_words(F.col("text")).alias("n_tokens"))
    mixed = mixing.mix(counted.checkpoint(), repetition_limit=REPETITION_LIMIT)
    return mixed.select("doc.*", "epoch", "weight", "block", "place")


def in_training_fold(doc_id: str = "doc_id"):
    """False for the fold of documents that only measures accuracy."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % FOLDS != HELD_OUT_FOLD


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document, learned from three of four folds."""
    docs = read(spark, folder, "documents")
    model = language.train(docs.where(in_training_fold()))
    found = docs.select(
        "doc_id",
        F.coalesce(~in_training_fold(), F.lit(False)).alias("held_out"),
        language.predict(F.col("text"), model, spark).alias("found"),
    )
    return found.select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score")
    )


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 best matches by inner product for every twentieth vector."""
    return nearest.top_k(read(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0)


def unigram_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every document under a unigram tokenizer."""
    docs = read(spark, folder, "documents")
    return docs.select(
        "doc_id", unigram.count_tokens(F.col("text"), unigram.vocabulary_path()).alias("n_tokens")
    )


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """For every document the one that stays for its text."""
    return exact_dedup.duplicate_groups(read(spark, folder, "documents"))


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    path = bpe.vocabulary_path()
    docs = read(spark, folder, "documents")
    ids = bpe.encode(F.col("text"), path)
    found = docs.select("doc_id", bpe.decode_and_digest(ids, path).alias("found"))
    return found.select(
        "doc_id",
        "found.n_tokens",
        "found.ids_sha256",
        F.sha2(F.col("found.text").cast("binary"), 256).alias("decoded_sha256"),
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near copies that every document belongs to."""
    return near_dedup.near_duplicates(read(spark, folder, "documents"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What remains of every document without passages that occur earlier in the corpus."""
    found = passages.drop_repeated_passages(read(spark, folder, "documents"))
    return found.select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        "n_spans",
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def _joined(findings: Column) -> Column:
    """``kind:start:end`` of each finding, joined by commas."""
    return F.array_join(
        F.transform(findings, lambda f: F.concat_ws(":", f["kind"], f["start"].cast("string"), f["end"].cast("string"))),
        ",",
    )


def secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document holds passwords, access keys and the like, scanned with a new ledger."""
    ledger = MartStore(spark, f"{default_store_root(spark)}/secrets-{uuid4().hex}")
    found = secret_scan.scan_versions(read(spark, folder, "documents").select("doc_id", "text"), ledger)
    base = ("assign", "access", "hex")

    def of_kind(kind: str) -> Column:
        return F.size(F.filter("findings", lambda f: f["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        "version.doc_id",
        *map(of_kind, base),
        F.sha2(_joined(F.filter("findings", lambda f: f["kind"].isin(*base))).cast("binary"), 256).alias("base_sha256"),
        _joined(F.col("findings")).alias("spans"),
    )


def vector_code_table(spark: SparkSession, folder: str) -> DataFrame:
    """A 16-byte code for every vector, with the error it leaves."""
    codes, books = vector_codes.compress(read(spark, folder, "embeddings"))
    return vector_codes.with_label_errors(codes).select(
        "vec_id",
        F.lower(F.hex("codes")).alias("code"),
        "error",
        "label_error",
        F.lit(books.digest()).alias("codebooks_sha256"),
    )


def phrases(spark: SparkSession, folder: str) -> DataFrame:
    """Phrases of two or three words that stand out in each language."""
    return collocations.collocations(read(spark, folder, "documents"))
