import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from plantlens.llm import language, queries


def test_held_out_documents_are_recognised(spark, data_root):
    folder = f"{data_root}/sf0.01"
    truth = queries.read(spark, folder, "documents").select("doc_id", "lang")
    found = queries.document_languages(spark, folder).join(truth, "doc_id").where("held_out")
    right, rows = found.agg(F.count_if(F.col("lang") == F.col("lang_pred")), F.count("*")).first()
    assert rows > 150
    assert right / rows > 0.97


def test_odd_texts(spark, odd_docs, no_docs):
    model = language.train(odd_docs)
    found = odd_docs.select("text", language.predict(F.col("text"), model, spark).alias("p")).collect()
    for row in found:
        has_letter = any(c.isalpha() for c in row["text"] or "")
        assert row["p"]["lang"] == ("en" if has_letter else "und")
        assert 0 <= row["p"]["score"] <= 1
    nothing = language.train(no_docs)
    assert odd_docs.select(language.predict(F.col("text"), nothing, spark)["lang"]).distinct().count() == 1


def test_a_rare_language_is_learned_and_a_repeated_text_counts_once(spark):
    # Texts made up for the test: 2,000 rows of one language, a third of them the same, and one of another.
    rows = [("en", "the same text" if k % 3 == 0 else f"the text {k}") for k in range(2000)]
    docs = spark.createDataFrame([*rows, ("de", "ein schöner Satz über große Häuser " * 20)], "lang string, text string")
    model = language.train(docs, 100)
    assert model.languages == ("de", "en")
    used = language._sample(docs, {"en": 1334, "de": 1}, 100).groupBy("lang").count().collect()
    used = {r["lang"]: r["count"] for r in used}
    assert used["de"] == 1 and 60 < used["en"] < 140
    found = docs.where("lang = 'de'").select(language.predict(F.col("text"), model, spark)["lang"])
    assert found.first()[0] == "de"


def test_long_texts_count_every_ngram_once():
    text = "abc" * language.CHUNK
    counted = sum(len(f) for f in language._features(text))
    assert counted == 3 * len(text) - 3


def buckets_by_hand(text):
    codes = [ord(c) for c in text.lower()]
    for order in language.ORDERS:
        for start in range(len(codes) - order + 1):
            mixed = 0
            for at in range(order):
                mixed = (mixed ^ codes[start + at]) * language.MIXERS[at] % 2**32
                mixed ^= mixed >> 15
            yield mixed % language.BUCKETS


def test_predictions_equal_naive_bayes_by_hand(spark):
    # Texts made up for the test; short ones leave the choice open, and one row is repeated.
    known = [("en", "the house"), ("en", "the house"), ("en", "a tree"), ("de", "das Haus"), ("fr", "la maison"), (None, "x")]
    asked = ["the", "das", "a", "maison", "haus the", "ÉTÉ", "12 e", "", None]
    model = language.train(spark.createDataFrame(known, "lang string, text string"))
    frame = spark.createDataFrame([(t,) for t in asked], "text string").coalesce(1)
    found = frame.select("text", language.predict(F.col("text"), model, spark).alias("p")).collect()

    rows = Counter(lang for lang, _ in known if lang)
    seen = defaultdict(Counter)
    for lang, text in {pair for pair in known if pair[0]}:
        seen[lang].update(buckets_by_hand(text))
    for text, p in found:
        if not text:
            assert tuple(p) == ("und", 0)
            continue
        likely = {}
        for lang, counts in seen.items():
            every = language.BUCKETS + counts.total()
            likely[lang] = math.log(rows[lang] / rows.total()) + sum(
                math.log((1 + counts[b]) / every) for b in buckets_by_hand(text)
            )
        best = max(likely, key=likely.get)
        assert p["lang"] == best
        assert p["score"] == pytest.approx(1 / sum(math.exp(v - likely[best]) for v in likely.values()), abs=1e-4)
