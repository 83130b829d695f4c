import random
import re

import pytest

from plantlens.llm import near_dedup, queries
from plantlens.llm.components import connected_components


def shingles(text):
    lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lower)
    if len(words) < 5:
        return {tuple(words)} if words else set()
    return {tuple(words[k : k + 5]) for k in range(len(words) - 4)}


def by_hand(rows):
    """Least id of each document's group, comparing all documents that share a shingle."""
    sets = {r["doc_id"]: shingles(r["text"]) for r in rows}
    holders, least = {}, {i: i for i in sets}

    def root(i):
        while least[i] != i:
            i = least[i]
        return i

    for i, own in sorted(sets.items()):
        met = set().union(*(holders.setdefault(s, []) for s in own)) if own else set()
        for other in met:
            common = len(own & sets[other])
            if 100 * common >= 75 * (len(own) + len(sets[other]) - common):
                a, b = sorted((root(i), root(other)))
                least[b] = a
        for s in own:
            holders[s].append(i)
    return {i: (len(sets[i]), root(i), root(i) == i) for i in sets}


def as_found(frame):
    return {r["doc_id"]: (r["n_shingles"], r["component_id"], r["kept"]) for r in frame.collect()}


@pytest.mark.parametrize("size", ["sf0.001", "sf0.01"])
def test_groups_equal_a_comparison_of_all_documents(spark, data_root, size):
    docs = queries.read(spark, f"{data_root}/{size}", "documents")
    assert as_found(queries.near_duplicate_groups(spark, f"{data_root}/{size}")) == by_hand(docs.collect())


def test_a_large_group_spreads_over_blocks_and_loses_no_link(spark, monkeypatch):
    # Copies of one made-up text with a few to many changed words, and copies of copies.
    monkeypatch.setattr(near_dedup, "BLOCK", 16)
    chance = random.Random(5)
    texts = [[f"w{chance.randrange(900)}" for _ in range(150)]]
    for _ in range(250):
        words = list(chance.choice(texts[:40]))
        for _ in range(chance.randrange(9)):
            words[chance.randrange(150)] = f"x{chance.randrange(10**6)}"
        texts.append(words)
    docs = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(texts)], "doc_id long, text string")
    assert as_found(near_dedup.near_duplicates(docs)) == by_hand(docs.collect())


def test_odd_and_empty_tables(odd_docs, no_docs):
    found = near_dedup.near_duplicates(odd_docs).collect()
    assert len(found) == odd_docs.count()
    groups = {r["doc_id"]: (r["component_id"], r["kept"]) for r in found}
    assert groups[1] == (1, True) and groups[2] == (1, False) and groups[3] == (1, False)
    assert groups[4] == (4, True) and groups[5] == (5, True) and groups[6] == (6, True)
    docs = odd_docs.selectExpr("*", "1 as row_key", "2 as kept", "3 as node")
    kept = near_dedup.drop_near_copies(docs)
    assert kept.columns == docs.columns
    assert sorted(str(r["doc_id"]) for r in kept.collect()) == sorted("1 4 5 6 7 8 9 10 None".split())
    assert near_dedup.near_duplicates(no_docs).count() == 0


def test_components_of_a_long_chain(spark):
    links = [(i, i + 1) for i in range(60)] + [(100, 101), (100, 100), (7, 3)]
    found = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {r["node"]: r["component"] for r in found} == {i: 0 for i in range(61)} | {100: 100, 101: 100}
