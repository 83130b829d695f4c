import hashlib
import re
from collections import defaultdict

from plantlens.llm import exact_dedup, queries


def by_hand(rows):
    """Kept id and group size of each normalised text, one text at a time."""
    groups = defaultdict(list)
    for row in rows:
        text = row["text"] or ""
        no_id = row["doc_id"] is None
        groups[re.sub(r"[\x20\x09-\x0D]", "", text)].append((-len(text), no_id, row["doc_id"] or 0))
    return {
        hashlib.sha256(text.encode()).hexdigest(): (None if min(g)[1] else min(g)[2], len(g))
        for text, g in groups.items()
    }


def check(docs, found):
    wanted = by_hand(docs.collect())
    rows = found.collect()
    assert len(rows) == docs.count()
    assert {r["text_sha256"] for r in rows} == set(wanted)
    for row in rows:
        assert (row["keep_id"], row["group_size"]) == wanted[row["text_sha256"]]
    assert sum(r["kept"] for r in rows) == len(wanted)
    assert all(r["doc_id"] == r["keep_id"] for r in rows if r["kept"])


def test_groups_equal_those_found_by_hand(spark, odd_docs, folder):
    check(odd_docs, exact_dedup.duplicate_groups(odd_docs))
    docs = queries.read(spark, folder, "documents")
    check(docs, queries.exact_duplicates(spark, folder))
    check(docs, exact_dedup.duplicate_groups(docs, support=0.2))


def test_one_copy_stays_with_all_columns(odd_docs, no_docs):
    docs = odd_docs.selectExpr("*", "'mine' as digest", "1 as best", "2 as doc", "3 as place")
    for support in (0.001, 0.3):
        kept = exact_dedup.drop_copies(docs, support)
        assert kept.columns == docs.columns
        rows = kept.collect()
        assert sorted(str(r["doc_id"]) for r in rows) == sorted(["2", "6", "7", "8", "9", "10", "None"])
        assert {r["digest"] for r in rows} == {"mine"}
    assert exact_dedup.drop_copies(no_docs).count() == 0
    assert exact_dedup.duplicate_groups(no_docs).count() == 0
