"""Word pairs and triples that occur together far more often than their parts suggest.

A phrase can only be frequent if its words are, so only words that reach the threshold get a
number.  Texts are read in blocks, each with a word list of its own; joining these lists to the
numbers needs no row per word of text and sends no vocabulary to all tasks.  The n-grams of
word numbers are counted in counting quotient filters (``counting_filter``), which are dealt
by their leading bits and merged.

Everything is counted for each language apart; NULL is the language ``und``.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plantlens.llm import counting_filter as cf

LEAST, KEEP = 10, 2_000
BLOCK_BYTES = 1 << 23
SEGMENT_BYTES = 1 << 20
NUMBER_GROUPS = 4_096
RANK_GROUPS = 16
TASK_GRAMS = 1 << 20
SHARD_GRAMS = 1 << 20

END = b"\xff"  # in no UTF-8 text
FOLD = bytes(
    END[0] if b in b".,;:!?\n\x0b\x0c\r" else b + 32 if 65 <= b <= 90 else b for b in range(256)
)
BLOCKS = "lang string, words array<struct<word: string, n: long>>, n_tokens long, tokens binary"


def _block(lang: str, texts: list[bytes]) -> dict:
    """Words of some texts, how often each occurs, and the texts as places in that list."""
    data = END.join(texts).translate(FOLD).replace(END, b" " + END + b" ")
    segments, at = [], 0
    while at < len(data):
        cut = data.find(b" ", at + SEGMENT_BYTES)
        cut = cut if cut >= 0 else len(data)
        segments.append(pa.array(data[at:cut].split(), pa.binary()))
        at = cut
    found = pa.chunked_array(segments, pa.binary()).combine_chunks().dictionary_encode()
    tokens = found.indices.to_numpy()
    counts = np.bincount(tokens, minlength=len(found.dictionary))
    words = ["" if w == END else w.decode() for w in found.dictionary.to_pylist()]
    return {
        "lang": lang,
        "words": [{"word": w, "n": int(n)} for w, n in zip(words, counts)],
        "n_tokens": len(tokens),
        "tokens": pa.compress(tokens.astype("<u4").tobytes(), "zstd", asbytes=True),
    }


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema(
        [
            ("lang", pa.string()),
            ("words", pa.list_(pa.struct([("word", pa.string()), ("n", pa.int64())]))),
            ("n_tokens", pa.int64()),
            ("tokens", pa.binary()),
        ]
    )
    waiting: dict[str, list[bytes]] = {}
    size = 0

    def blocks() -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist([_block(*item) for item in waiting.items()], schema)

    for batch in batches:
        for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text")):
            waiting.setdefault(lang, []).append(text.as_buffer().to_pybytes())
            size += len(waiting[lang][-1])
            if size >= BLOCK_BYTES:
                yield blocks()
                waiting, size = {}, 0
    if waiting:
        yield blocks()


def _grams(numbers: np.ndarray):
    """All pairs and triples of neighbouring numbers other than 0; a pair's third number is 0."""
    pair = (numbers[:-1] > 0) & (numbers[1:] > 0)
    triple = np.flatnonzero(pair[:-1] & pair[1:])
    pair = np.flatnonzero(pair)
    return (
        np.r_[numbers[pair], numbers[triple]],
        np.r_[numbers[pair + 1], numbers[triple + 1]],
        np.r_[np.zeros(len(pair), np.uint64), numbers[triple + 2]],
    )


def _count_grams(blocks: DataFrame, packing: cf.Packing, shard_bits: int, least: int) -> DataFrame:
    """``first, second, third, a`` of every n-gram that occurs ``least`` times.

    ``blocks`` has ``n_tokens``, compressed ``tokens`` and ``numbers``, structs of a place in the block's word list and the
    word's number.
    """
    width = packing.width

    def filters(grams: list) -> Iterator[pa.RecordBatch]:
        high, rest = (np.concatenate(part) for part in zip(*grams))
        high, rest, count = cf.add_up(packing, high, rest, np.ones(len(high), np.int64))
        shards, starts = np.unique(high >> np.uint64(width - shard_bits), return_index=True)
        for shard, start, stop in zip(shards.tolist(), starts, [*starts[1:], len(high)]):
            own = slice(start, stop)
            data = cf.pack(width, shard_bits, high[own], rest[own], count[own])
            yield pa.RecordBatch.from_pydict({"shard": [shard], "filter": [data]})

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grams, size = [], 0
        for batch in batches:
            for length, tokens, numbers in zip(*(batch.column(c) for c in ("n_tokens", "tokens", "numbers"))):
                tokens = pa.decompress(tokens.as_buffer(), 4 * length.as_py(), "zstd")
                tokens = np.frombuffer(tokens, "<u4")
                table = np.zeros(int(tokens.max(initial=0)) + 1, np.uint64)
                slot, number = numbers.values.flatten()
                table[slot.to_numpy()] = number.to_numpy()
                grams.append(packing.scramble(*_grams(table[tokens])))
                size += len(grams[-1][0])
                if size >= TASK_GRAMS:
                    yield from filters(grams)
                    grams, size = [], 0
        if size:
            yield from filters(grams)

    def merge(key: tuple[pa.Scalar], table: pa.Table) -> pa.Table:
        shard = key[0].as_py()
        parts = [cf.unpack(width, shard_bits, shard, data.as_py()) for data in table.column("filter")]
        high, rest, counts = cf.add_up(packing, *(np.concatenate(part) for part in zip(*parts)))
        often = counts >= least
        words = packing.restore(high[often], rest[often])
        columns = [*(w.astype(np.int64) for w in words), counts[often]]
        return pa.table(dict(zip(("first", "second", "third", "a"), columns)))

    return (
        blocks.select("n_tokens", "tokens", "numbers")
        .mapInArrow(count, "shard long, filter binary")
        .groupBy("shard")
        .applyInArrow(merge, "first long, second long, third long, a long")
    )


def _number_words(words: DataFrame) -> DataFrame:
    """``words`` with distinct numbers from 1, close together; groups are numbered apart."""
    group = F.pmod(F.xxhash64("lang", "word"), F.lit(NUMBER_GROUPS))
    place = F.row_number().over(Window.partitionBy("group").orderBy("lang", "word"))
    return (
        words.withColumn("group", group)
        .withColumn("number", (place - 1).cast("long") * NUMBER_GROUPS + F.col("group") + 1)
        .drop("group")
    )


def _score(a: str, left: str, right: str) -> Column:
    """floor(1,000,000 a² / (left right)), exact for counts below 10**15."""
    exact = "cast({} as decimal(15, 0))".format
    return F.expr(f"(1000000BD * ({exact(a)} * {exact(a)})) div ({exact(left)} * {exact(right)})")


def collocations(docs: DataFrame, *, least: int = LEAST, keep: int = KEEP) -> DataFrame:
    """The ``keep`` best phrases of each language: ``lang, rank, phrase, a, l, r, n, score``.

    ``docs`` has ``text`` and ``lang``.  Texts are lower-cased (A-Z), end a piece at punctuation and
    line breaks, and are split into words at blanks and tabs.  ``a`` counts a phrase of two or three
    words within pieces; it must reach ``least``.  Cut in two, its parts occur ``l`` and ``r``
    times; ``score`` is that of the cut where it is lowest.  ``n`` counts the language's words.
    A phrase is left out when one longer phrase makes up half of its occurrences or more.

    NULL and empty texts hold no words; repeated rows count each time; other columns are
    ignored; an empty table has no phrases.
    """
    texts = docs.where("text != ''").select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    blocks = (
        texts.mapInArrow(_blocks, BLOCKS).withColumn("block", F.monotonically_increasing_id()).checkpoint()
    )
    entries = blocks.select("block", "lang", F.posexplode("words").alias("slot", "entry")).select(
        "block", "lang", "slot", F.col("entry.word").alias("word"), F.col("entry.n").alias("n")
    ).where("word != ''")
    words = entries.groupBy("lang", "word").agg(F.sum("n").alias("f"))
    frequent = _number_words(words.where(F.col("f") >= least)).checkpoint()
    totals = entries.groupBy("lang").agg(F.sum("n").alias("n"))

    largest = frequent.agg(F.max("number")).first()[0] or 1
    tokens = blocks.agg(F.sum("n_tokens")).first()[0] or 0
    packing = cf.Packing.for_numbers(largest)
    shard_bits = min((2 * tokens // SHARD_GRAMS).bit_length(), packing.width - 1)
    numbers = (
        entries.join(frequent, ["lang", "word"])
        .groupBy("block")
        .agg(F.collect_list(F.struct("slot", "number")).alias("numbers"))
    )
    grams = _count_grams(blocks.join(numbers, "block"), packing, shard_bits, least).checkpoint()

    pairs, triples = grams.where("third = 0").drop("third"), grams.where("third > 0")
    longer = (
        triples.select("first", "second", "a")
        .unionByName(triples.select(F.col("second").alias("first"), F.col("third").alias("second"), "a"))
        .groupBy("first", "second")
        .agg(F.max("a").alias("longer"))
    )
    own_pairs = pairs.join(longer, ["first", "second"], "left").where("longer is null or 2 * longer < a")
    start = pairs.withColumnRenamed("a", "start")
    rest = pairs.toDF("second", "third", "rest")
    phrases = own_pairs.select("first", "second", F.lit(0).cast("long").alias("third"), "a").withColumns(
        {"start": F.lit(None).cast("long"), "rest": F.lit(None).cast("long")}
    ).unionByName(triples.join(start, ["first", "second"]).join(rest, ["second", "third"]))

    def word(name: str) -> DataFrame:
        return frequent.select(
            F.col("number").alias(name), F.col("lang").alias(f"{name}_lang"), F.struct("word", "f").alias(f"{name}_word")
        )

    spelled = (
        phrases.join(word("first"), "first")
        .join(word("second").drop("second_lang"), "second")
        .join(word("third").drop("third_lang"), "third", "left")
        .selectExpr(
            "first_lang as lang",
            "concat_ws(' ', first_word.word, second_word.word, third_word.word) as phrase",
            "a",
            "first_word.f as l1",
            "coalesce(rest, second_word.f) as r1",
            "start as l2",
            "third_word.f as r2",
        )
    )
    cuts = F.least(
        F.struct(_score("a", "l1", "r1").alias("score"), F.lit(1).alias("cut"), F.col("l1").alias("l"), F.col("r1").alias("r")),
        F.when(
            F.col("l2").isNotNull(),
            F.struct(_score("a", "l2", "r2").alias("score"), F.lit(2).alias("cut"), F.col("l2").alias("l"), F.col("r2").alias("r")),
        ),
    )
    scored = spelled.select("lang", "phrase", "a", cuts.alias("cut")).select(
        "lang", F.pmod(F.xxhash64("phrase"), F.lit(RANK_GROUPS)).alias("group"), "phrase", "a", "cut.l", "cut.r", "cut.score"
    )

    def best(rows: DataFrame, *group: str) -> DataFrame:
        order = Window.partitionBy(*group).orderBy(F.desc("score"), F.desc("a"), "phrase")
        return rows.withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= keep)

    # Ranking within groups first leaves a bounded number of phrases for the task of a language.
    return (
        best(best(scored, "lang", "group"), "lang")
        .join(totals, "lang")
        .select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
    )
