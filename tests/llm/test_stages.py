from pyspark.sql import functions as F

from plantlens.llm import mixing, queries, stages


def test_without_labels_only_texts_without_letters_go(spark, odd_docs, folder):
    unlabelled = odd_docs.withColumn("lang", F.lit(None).cast("string"))
    kept = stages.identify_language(spark, unlabelled, folder).collect()
    wanted = [r for r in unlabelled.collect() if any(c.isalpha() for c in r["text"] or "")]
    assert sorted(map(str, kept)) == sorted(map(str, wanted))


def test_language_is_read_from_the_text(spark, folder):
    docs = queries.read(spark, folder, "documents").where("length(text) > 300")
    held_out = docs.where(~queries.in_training_fold())
    # Made up for the test: texts that only measure accuracy get the wrong label.
    wrong = held_out.withColumn("lang", F.when(F.col("lang") == "en", "fr").otherwise("en"))
    corpus = docs.where(queries.in_training_fold()).unionByName(wrong)
    truth = {r["doc_id"]: r["lang"] for r in held_out.collect()}
    kept = stages.identify_language(spark, corpus, folder)
    assert kept.columns == docs.columns
    kept = {r["doc_id"] for r in kept.collect()} & truth.keys()
    english = {i for i, lang in truth.items() if lang == "en"}
    assert len(kept ^ english) <= len(truth) / 50 and len(english) < len(truth)
    everything = stages.identify_language(spark, corpus, folder, languages=None)
    assert everything.count() == corpus.where(F.col("text").rlike(r"\p{L}")).count()


def test_copies_go_and_clashing_columns_stay(spark, odd_docs, no_docs, folder):
    docs = odd_docs.withColumns({"digest": F.lit(1), "best": F.lit(2), "component_id": F.lit(3)})
    for stage in (stages.drop_exact_copies, stages.drop_near_copies):
        kept = stage(spark, docs, folder)
        assert kept.columns == docs.columns
        assert [r["doc_id"] for r in kept.collect()].count(1) <= 1
        assert stage(spark, no_docs, folder).isEmpty()


def test_encoded_documents(spark, odd_docs, folder):
    rows = stages.encode_tokens(spark, odd_docs, folder).collect()
    assert len(rows) == odd_docs.count() and all(r["n_tokens"] == len(r["token_ids"]) for r in rows)


def test_mixed_documents_come_in_the_order_of_the_mix(spark, folder):
    docs = queries.read(spark, folder, "documents")
    counted = docs.select("doc_id", "source", mixing.count_words(F.col("text")).alias("n_tokens"))
    mixed = mixing.mix(counted, repetition_limit=stages.REPETITION_LIMIT).collect()
    wanted = [r["doc"]["doc_id"] for r in sorted(mixed, key=lambda r: (r["block"], r["place"]))]
    assert [r["doc_id"] for r in stages.mix_sources(spark, docs, folder).collect()] == wanted
