import math

import numpy as np
import pytest

from plantlens.llm import queries, vector_codes

SCHEMA = "vec_id long, embedding array<float>, label int, codes string"


def plain(rows, parts, entries, rounds, scale):
    """All distances of every part in every round."""
    kept = sorted((i, [math.floor(scale * x) for x in v], label) for i, v, label in rows)
    points = np.array([v for _, v, _ in kept]).reshape(len(kept), parts, -1)
    books = points[:entries].swapaxes(0, 1).copy()
    for last in [False] * rounds + [True]:
        distances = ((points[:, :, None] - books) ** 2).sum(-1)
        codes = distances.argmin(-1)
        if not last:
            for part in range(parts):
                for entry in range(books.shape[1]):
                    own = points[codes[:, part] == entry, part]
                    if len(own):
                        books[part, entry] = own.sum(0) // len(own)
    return {i: (bytes(c), e) for (i, _, _), c, e in zip(kept, codes.tolist(), distances.min(-1).sum(-1).tolist())}, books


@pytest.mark.parametrize("spread", [0.01, 1.0])
def test_equals_comparing_everything(spark, spread):
    random = np.random.default_rng(3)
    # Coarse values, so that many parts tie between entries or are equal to one.
    vectors = (random.normal(0, spread, (700, 12)) * 64).round() / 64
    rows = [(n, v.tolist(), n % 3) for n, v in enumerate(vectors)]
    data = spark.createDataFrame([(*r, "clash") for r in rows], SCHEMA)
    codes, books = vector_codes.compress(data, parts=4, entries=30, rounds=3, scale=64)
    wanted, entries = plain(rows, 4, 30, 3, 64)
    assert {r["vec_id"]: (bytes(r["codes"]), r["error"]) for r in codes.collect()} == wanted
    assert (books.entries == entries).all()


def test_left_out_and_repeated_vectors(spark):
    good = [0.5, -0.25, 0.0, 1.0]
    rows = [
        (1, good, None),
        (1, good, None),
        (None, good, 1),
        (2, None, 1),
        (3, [0.5, None, 0.0, 1.0], 1),
        (4, [0.5, float("nan"), 0.0, 1.0], 1),
        (5, [0.5, float("inf"), 0.0, 1.0], 1),
        (6, [], 1),
        (7, [0.5], 1),
    ]
    data = spark.createDataFrame([(*r, None) for r in rows], SCHEMA)
    codes, books = vector_codes.compress(data, parts=2)
    done = vector_codes.with_label_errors(codes).collect()
    assert sorted((r["vec_id"] or 0, r["error"], r["label_error"]) for r in done) == [(0, 0, 0), (1, 0, 0), (1, 0, 0)]
    assert books.entries.shape == (2, 3, 2)


def test_no_vectors(spark):
    codes, _ = vector_codes.compress(spark.createDataFrame([], SCHEMA))
    assert vector_codes.with_label_errors(codes).count() == 0


def test_query(spark, folder):
    table = queries.read(spark, folder, "embeddings").collect()
    rows = [(r["vec_id"], r["embedding"], r["label"]) for r in table]
    wanted, _ = plain(rows, 16, 64, 2, 256)
    label = {i: name for i, _, name in rows}
    got = queries.vector_code_table(spark, folder).collect()
    assert {r["vec_id"]: (bytes.fromhex(r["code"]), r["error"]) for r in got} == wanted
    for row in got:
        same = sum(e for i, (_, e) in wanted.items() if label[i] == label[row["vec_id"]])
        assert row["label_error"] == same
