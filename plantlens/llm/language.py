"""Language identification with naive Bayes over hashed character n-grams.

Texts are lower-cased and every n-gram of one to three characters is hashed to one of ``BUCKETS``
features.  Training sums the features per language in Spark; the matrix of log-probabilities
(languages x ``BUCKETS``) is small at any corpus size and is broadcast.  Scoring looks up the
features of many texts at once in numpy and adds them up per text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BUCKETS = 1 << 15
ORDERS = (1, 2, 3)
CHUNK = 1 << 20  # characters looked at together
MAX_TRAINING_TEXTS = 50_000  # of each language
UNDETERMINED = "und"
MIXERS = (0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D)


@dataclass(frozen=True)
class LanguageModel:
    """``log_probability[feature, language]`` and the log share of each language."""

    languages: tuple[str, ...]
    prior: np.ndarray
    log_probability: np.ndarray


def _features(text: str) -> Iterator[np.ndarray]:
    """Hashed n-grams of a text of any length, a chunk and an order at a time."""
    codes = np.frombuffer(text.lower().encode("utf-32-le", "replace"), np.uint32)
    for start in range(0, len(codes), CHUNK):
        for order in ORDERS:
            part = codes[start : start + CHUNK + order - 1]
            if len(part) < order:
                continue
            mixed = np.zeros(len(part) - order + 1, np.uint32)
            for at in range(order):
                mixed = (mixed ^ part[at : len(part) - order + 1 + at]) * np.uint32(MIXERS[at])
                mixed ^= mixed >> np.uint32(15)
            yield mixed & np.uint32(BUCKETS - 1)


def _count_features(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    sums: dict[str, np.ndarray] = {}
    for batch in batches:
        for lang, text in zip(batch["lang"], batch["text"]):
            total = sums.setdefault(lang, np.zeros(BUCKETS, np.int64))
            for found in _features(text):
                total += np.bincount(found, minlength=BUCKETS)
    for lang, total in sums.items():
        used = np.flatnonzero(total)
        yield pd.DataFrame({"lang": lang, "feature": used, "n": total[used]})


def _sample(usable: DataFrame, texts: dict[str, int], most: int) -> DataFrame:
    """Different texts of each language: all of up to ``most``, else about ``most`` picked by hash."""
    steps = 1 << 40
    limits = [F.lit(x) for lang, n in texts.items() if n > most for x in (lang, steps * most // n)]
    if limits:
        limit = F.coalesce(F.try_element_at(F.create_map(*limits), F.col("lang")), F.lit(steps))
        usable = usable.where(F.pmod(F.xxhash64("text"), F.lit(steps)) < limit)
    return usable.dropDuplicates(["lang", "text"])


def train(labelled: DataFrame, max_texts: int = MAX_TRAINING_TEXTS) -> LanguageModel:
    """Fit on ``lang`` and ``text``; rows where one of them is NULL teach nothing.

    Of each language about ``max_texts`` different texts are used at most, so that training costs the
    same at any corpus size and no language is left out.  The log shares count all rows.
    """
    usable = labelled.select("lang", "text").where("lang is not null and text is not null")
    sizes = (
        usable.groupBy("lang")
        .agg(F.count("*").alias("rows"), F.count_distinct(F.xxhash64("text")).alias("texts"))
        .collect()
    )
    rows_of = {r["lang"]: r["rows"] for r in sizes}
    counted = (
        _sample(usable, {r["lang"]: r["texts"] for r in sizes}, max_texts)
        .mapInPandas(_count_features, "lang string, feature int, n long")
        .groupBy("lang", "feature")
        .agg(F.sum("n").alias("n"))
        .toPandas()
    )
    languages = tuple(sorted(rows_of))
    counts, rows = np.ones((BUCKETS, len(languages))), np.ones(len(languages))
    for at, lang in enumerate(languages):
        seen = counted[counted["lang"] == lang]
        counts[seen["feature"].to_numpy(), at] += seen["n"].to_numpy()
        rows[at] = rows_of[lang]
    return LanguageModel(
        languages,
        np.log(rows / rows.sum()) if languages else rows,
        np.log(counts / counts.sum(axis=0)).astype(np.float32),
    )


def has_letter(text: Column) -> Column:
    """False for NULL and for texts without any letter."""
    return F.coalesce(text.rlike(r"\p{L}"), F.lit(False))


def predict(text: Column, model: LanguageModel, session) -> Column:
    """Struct of ``lang`` and ``score`` (its posterior probability, 0 to 1) for each text.

    NULL, a text without any letter, and every text of a model that has learned
    nothing are ``und`` with score 0.
    """
    shared = session.sparkContext.broadcast(model)

    @F.arrow_udf("lang string, score double")
    def best(texts: pa.Array, lettered: pa.Array) -> pa.Array:
        fitted = shared.value
        langs, scores = [], []
        for value, has_letter in zip(texts, lettered.to_pylist()):
            if not has_letter or not fitted.languages:
                langs.append(UNDETERMINED)
                scores.append(0.0)
                continue
            likely = fitted.prior.copy()
            for found in _features(value.as_py()):
                times = np.bincount(found, minlength=BUCKETS)
                used = np.flatnonzero(times)
                likely += times[used] @ fitted.log_probability[used]
            first = int(likely.argmax())
            langs.append(fitted.languages[first])
            scores.append(float(1 / np.exp(likely - likely[first]).sum()))
        return pa.StructArray.from_arrays(
            [pa.array(langs, pa.string()), pa.array(scores, pa.float64())], ["lang", "score"]
        )

    return best(text, has_letter(text))
