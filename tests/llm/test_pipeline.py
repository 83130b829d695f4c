from uuid import uuid4

import corpus_pipeline
from plantlens.llm import bpe, queries
from plantlens.session import shared_dir


def test_whole_run(spark, folder):
    result = corpus_pipeline.run(spark, folder)
    texts = {r["doc_id"]: r for r in queries.read(spark, folder, "documents").collect()}
    rows = result.collect()
    assert 0 < len({r["doc_id"] for r in rows}) < len(texts)
    codec = bpe.load_codec(bpe.vocabulary_path())
    assert all(codec.decode(r["token_ids"]) == texts[r["doc_id"]]["text"] for r in rows)
    english = sum(texts[r["doc_id"]]["lang"] == "en" for r in rows)
    assert english >= 0.98 * len(rows)


def test_no_documents(spark, no_docs):
    folder = f"{shared_dir(spark)}/none-{uuid4().hex}"
    no_docs.write.parquet(f"{folder}/documents.parquet")
    assert corpus_pipeline.run(spark, folder).isEmpty()
