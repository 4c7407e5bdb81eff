"""Vector codes against plain integer arithmetic, on made-up vectors with odd ones among them."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest

from loglake.llm import vector_codes as vc


def brute_force(rows, entries, rounds):
    """Code and error of each key, and the codebooks, in Python's own integers."""
    rows = sorted((key, [math.floor(1024 * x) for x in v]) for key, v in rows)
    width = len(rows[0][1]) // 4
    parts = [[v[p * width:(p + 1) * width] for _, v in rows] for p in range(4)]
    books = [part[:entries] for part in parts]

    def near(x, book):
        return min((sum((a - b) ** 2 for a, b in zip(x, entry)), k) for k, entry in enumerate(book))

    for _ in range(rounds):
        for p, book in enumerate(books):
            groups = {}
            for x in parts[p]:
                groups.setdefault(near(x, book)[1], []).append(x)
            books[p] = [[sum(c) // len(groups[k]) for c in zip(*groups[k])] if k in groups else entry for k, entry in enumerate(book)]
    found = {}
    for row, (key, _) in enumerate(rows):
        best = [near(parts[p][row], books[p]) for p in range(4)]
        found[key] = ("".join(f"{k:02x}" for _, k in best), sum(far for far, _ in best))
    return found, books


@pytest.mark.parametrize("size", [5, 300])
def test_codes_match_plain_arithmetic(spark, size):
    rng = random.Random(size)
    rows = [(3 * k, [round(rng.gauss(0, 0.3), 1 + k % 3) for _ in range(8)], k % 3, "mine") for k in range(size)]
    rows += [(1, rows[0][1], None, None), (4, rows[0][1], 7, "x"), (7, [-0.0] * 8, 7, "x")]
    odd = [(2, None, 1, "x"), (5, [None] + [0.5] * 7, 1, "x"), (8, [float("nan")] * 8, 1, "x"), (11, [float("-inf")] * 8, 1, "x"),
           (14, [], 1, "x"), (17, [0.5] * 4, 1, "x"), (20, [0.5] * 7, 1, "x")]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int, code string")
    vectors = vc.whole_vectors(table)
    books = vc.learn_codebooks(vectors, "vec_id", entries=16, rounds=3)
    want, want_books = brute_force([r[:2] for r in rows], 16, 3)
    assert books.tolist() == want_books
    found = vc.encoded(vectors, books)
    assert found.columns == ["vec_id", "embedding", "label", "whole", "code", "error"]
    assert {r["vec_id"]: (r["code"], r["error"]) for r in found.collect()} == want
    row = found.withColumn("back", vc.decoded("code", books)).first()
    assert sum((a - 1024 * b) ** 2 for a, b in zip(row["whole"], row["back"])) == row["error"]


def test_products_of_large_numbers_are_exact():
    rng = np.random.default_rng(1)
    x, y = rng.integers(-(2**29), 2**29, (7, 16)), rng.integers(-(2**28), 2**28, (5, 16))
    x[0], y[0] = 2**29, -(2**29)
    want = [[sum(a * b for a, b in zip(r, s)) for s in y.tolist()] for r in x.tolist()]
    assert vc.dot_products(x, y).tolist() == want
    assert len(vc.limbs(x, 24)) == 2


def test_empty_table_and_too_large_components(spark):
    vectors = vc.whole_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>"))
    books = vc.learn_codebooks(vectors, "vec_id")
    assert vc.encoded(vectors, books).collect() == []
    assert len(vc.codebook_digest(books)) == 64
    with pytest.raises(Exception, match="too large"):
        vc.whole_vectors(spark.createDataFrame([(1, [1e30] * 4)], "vec_id long, embedding array<double>"))
