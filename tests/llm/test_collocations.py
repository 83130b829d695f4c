import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from plantlens.llm import collocations, queries
from plantlens.llm import counting_filter as cf


def plain(rows, least, keep):
    """Counts in dictionaries, scores in Python's whole numbers."""
    grams = defaultdict(Counter)
    for text, lang in rows:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            for size in (1, 2, 3):
                grams[lang or "und"].update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    out = []
    for lang, f in grams.items():
        n = sum(c for g, c in f.items() if len(g) == 1)
        phrases = {g: a for g, a in f.items() if len(g) > 1 and a >= least}
        hidden = {part for g, c in phrases.items() if len(g) == 3 for part in (g[:2], g[1:]) if 2 * c >= f[part]}
        found = []
        for g, a in phrases.items():
            if g not in hidden:
                cuts = [(10**6 * a * a // (f[g[:k]] * f[g[k:]]), k, f[g[:k]], f[g[k:]]) for k in range(1, len(g))]
                score, _, left, right = min(cuts)
                found.append((-score, -a, " ".join(g).encode(), left, right))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(found)[:keep], 1):
            out.append((lang, rank, phrase.decode(), -a, left, right, n, -score))
    return sorted(out)


def run(spark, rows, **options):
    data = spark.createDataFrame([(*r, 1) for r in rows], "text string, lang string, word int")
    return sorted(map(tuple, collocations.collocations(data, **options).collect()))


def made_up(seed, texts):
    pick = random.Random(seed)
    words = ["the", "The", "cat", "sat,", "on", "mat", "naïve", "漢字", "ÉTÉ", "a\tb", "x\x1cy", "end.", "line\n", "\x85", "😀"]
    out = [(" ".join(pick.choices(words, range(len(words), 0, -1), k=pick.randrange(60))), pick.choice(["en", "fr", None])) for _ in range(texts)]
    return out + [(None, "en"), ("", None), (" \t", "de"), ("ha " * 40_000, "en"), ("same again " * 3, "en")] + [("same again now", "xx")] * 30


@pytest.mark.parametrize("keep", [20, 2_000])
def test_equals_counting_everything(spark, keep):
    rows = made_up(1, 400)
    assert run(spark, rows, keep=keep) == plain(rows, 10, keep)


def test_many_shards(spark, monkeypatch):
    rows = made_up(2, 300)
    monkeypatch.setattr(collocations, "SHARD_GRAMS", 500)
    assert run(spark, rows, least=3) == plain(rows, 3, 2_000)


def test_no_texts(spark):
    assert run(spark, []) == []
    assert run(spark, [("one two", "en")]) == []


@pytest.mark.parametrize("largest", [3, 900_000, 2**21, 2**42 - 1])
def test_filters_lose_nothing(largest):
    packing = cf.Packing.for_numbers(largest)
    pick = np.random.default_rng(5)
    words = pick.integers(0, largest, (3, 5_000), np.uint64, endpoint=True)
    high, rest = packing.scramble(*words)
    assert int(max(high.max(), rest.max())).bit_length() <= packing.width
    assert all((a == b).all() for a, b in zip(packing.restore(high, rest), words))
    counts = pick.integers(1, 600, 5_000)
    entries = cf.add_up(packing, high, rest, counts)
    assert entries[2].sum() == counts.sum()
    for shard_bits in (0, 2):
        shards = entries[0] >> np.uint64(packing.width - shard_bits)
        for shard in np.unique(shards).tolist():
            own = [part[shards == shard] for part in entries]
            again = cf.unpack(packing.width, shard_bits, shard, cf.pack(packing.width, shard_bits, *own))
            assert all((a == b).all() for a, b in zip(again, own))


def test_query(spark, folder):
    docs = queries.read(spark, folder, "documents").select("text", "lang").collect()
    assert sorted(map(tuple, queries.phrases(spark, folder).collect())) == plain(map(tuple, docs), 10, 2_000)
