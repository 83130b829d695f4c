import hashlib

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from plantlens.llm import passages, queries, suffixes


def by_hand(docs):
    """Bytes, removed bytes, runs and digest of each (id, text), with a dictionary of all strings."""
    seen, out = set(), {}
    for doc_id, text in sorted(docs):
        data = (text or "").encode()
        gone = np.zeros(len(data) + 1, bool)
        for at in range(len(data) - 99):
            string = data[at : at + 100]
            if string in seen:
                gone[at : at + 100] = True
            seen.add(string)
        kept = bytes(np.frombuffer(data, np.uint8)[~gone[:-1]])
        runs = int((np.diff(gone.astype(int), prepend=0) == 1).sum())
        out[doc_id] = (len(data), int(gone.sum()), runs, hashlib.sha256(kept).hexdigest())
    return out


def test_removed_bytes_equal_a_dictionary_search(spark, folder):
    docs = [(r["doc_id"], r["text"]) for r in queries.read(spark, folder, "documents").collect()]
    found = {r[0]: tuple(r[1:]) for r in queries.repeated_passages(spark, folder).collect()}
    assert found == by_hand(docs)


def test_odd_texts_and_shards_that_overflow(spark, odd_docs, no_docs, tmp_path, monkeypatch):
    # Periodic and overlapping texts, made up for the test.
    line = "".join(chr(97 + k * k % 23) for k in range(260))
    texts = [None, "", "é" * 120, "ab" * 300, line, "x" + line[40:180] + "é" * 70, line[:99], line * 2, "ab" * 60, line, "é" * 120, line[:99]]
    docs = list(enumerate(texts)) + [(20 + k, f"{k} {line[:150]} {k}") for k in range(40)]
    frame = spark.createDataFrame(docs, "doc_id long, text string")
    frame.write.parquet(f"{tmp_path}/documents.parquet")
    found = {r[0]: tuple(r[1:]) for r in queries.repeated_passages(spark, str(tmp_path)).collect()}
    assert found == by_hand(docs)
    assert passages.drop_repeated_passages(odd_docs).count() == odd_docs.count()
    assert passages.drop_repeated_passages(no_docs).count() == 0


def test_an_anchor_with_many_rows_is_worked_off_in_parts(monkeypatch):
    import pandas as pd

    monkeypatch.setattr(passages, "SHARD_ROWS", 3)
    base = bytes(range(97, 122)) * 5
    rows = [(1, k, k, 0, bytes([65 + k % 4]) * 20 + base[:100]) for k in range(11)]
    frame = pd.DataFrame(rows, columns=["anchor", "id", "key", "start", "around"])
    found = pd.concat(passages._find_repeats(iter([frame.iloc[:5], frame.iloc[5:]])))
    spans = {(r.key, r.start, r.end) for r in found.itertuples()}
    assert spans == {(k, 20, 120) for k in (1, 2, 3)} | {(k, 0, 120) for k in range(4, 11)}


def test_a_line_amid_different_texts_is_dealt_over_many_tasks(spark, tmp_path, monkeypatch):
    # Texts made up for the test: one line that all documents share, and nothing else in common.
    monkeypatch.setattr(passages, "SHARD_ROWS", 4)
    line = "".join(chr(97 + k * k % 23) for k in range(130))
    docs = [(k, f"{hashlib.sha512(b'%d' % k).hexdigest()}{line[k % 9:]}{k * 7919}" * (1 + k % 2)) for k in range(60)]
    spark.createDataFrame(docs, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    found = {r[0]: tuple(r[1:]) for r in queries.repeated_passages(spark, str(tmp_path)).collect()}
    assert found == by_hand(docs)


def test_no_rows_of_a_frequent_anchor_are_carried_on(monkeypatch):
    import pandas as pd

    sizes, repeats = [], passages._repeats
    monkeypatch.setattr(passages, "SHARD_ROWS", 3)
    monkeypatch.setattr(passages, "_repeats", lambda rows, known: sizes.append(len(rows)) or repeats(rows, known))
    rows = [(1, 7, k, k, 0, b"%03d" % k + bytes(range(97, 122)) * 4) for k in range(30)]
    frame = pd.DataFrame(rows, columns=["anchor", "parts", "id", "key", "start", "around"])
    found = pd.concat(passages._search(iter([frame.iloc[:15], frame.iloc[15:]])))
    assert max(sizes) == 3
    assert found["digest"].nunique() == 30 + 30 + 10 + 1  # with three digits, two, one and none


@settings(max_examples=100, deadline=None)
@given(st.text(alphabet="ab", min_size=30, max_size=400), st.integers(24, 30))
def test_first_equals(text, length):
    data = text.encode()
    starts = np.arange(len(data) - length + 1)
    first = {}
    wanted = [first.setdefault(data[s : s + length], s) for s in starts.tolist()]
    assert suffixes.first_equals(data, starts, length).tolist() == wanted


def test_frequent_anchors_are_counted_without_gathering_their_rows(spark, monkeypatch):
    monkeypatch.setattr(passages, "SHARD_ROWS", 50)
    rows = spark.range(3000).selectExpr("if(id % 3 = 0, 7, id div 2 + 10) as anchor", "id as key")
    found = passages._with_counts(rows).cache()
    assert found.count() == 3000
    assert {r["n"] for r in found.where("anchor = 7").collect()} == {1000}
    exact = {r["anchor"]: r["count"] for r in rows.groupBy("anchor").count().collect()}
    assert all(r["n"] == exact[r["anchor"]] for r in found.where("anchor != 7").collect())
