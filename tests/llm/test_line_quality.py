"""The line field against enumeration of all labellings, and its scores on made-up texts it has not seen."""

from __future__ import annotations

import itertools
import random

import numpy as np
import pyarrow as pa

from loglake.llm import line_quality as lq

WORDS = "the river runs past an old mill where people bake bread and sell it at noon".split()


def clean(rng) -> str:
    return "\n".join(" ".join(rng.choices(WORDS, k=rng.randint(6, 14))).capitalize() + "." for _ in range(rng.randint(1, 6)))


def junk(rng) -> str:
    """Made-up junk: shouting, marks after every word, or words said over and over."""
    kind = rng.randrange(3)
    lines = [rng.choices(WORDS, k=10) for _ in range(rng.randint(1, 6))]
    if kind == 0:
        return "\n".join(" ".join(w.upper() + "!!" for w in line) for line in lines)
    return "\n".join(" ".join(w + "%$&" for w in line) if kind == 1 else " ".join([line[0]] * 10) for line in lines)


def test_marginals_match_enumeration():
    rng = np.random.default_rng(3)
    per_text = np.array([3, 1, 5, 1, 2])
    good, change = rng.normal(0, 2, per_text.sum()), rng.normal(0, 1, (2, 2))
    chance, pairs = lq.marginals(good, per_text, change)
    at = 0
    for size in per_text:
        own = good[at:at + size]
        weight = {y: np.exp(own @ np.array(y) + sum(change[a, b] for a, b in zip(y, y[1:]))) for y in itertools.product((0, 1), repeat=int(size))}
        total = sum(weight.values())
        for k in range(size):
            assert np.isclose(chance[at + k], sum(w for y, w in weight.items() if y[k]) / total)
            for a, b in itertools.product((0, 1), repeat=2) if k < size - 1 else ():
                assert np.isclose(pairs[at + k, a, b], sum(w for y, w in weight.items() if y[k:k + 2] == (a, b)) / total)
        assert not pairs[at + size - 1].any()
        at += size


def test_features_do_not_depend_on_the_block():
    texts = [b"", b"One two two\n\nONE!! 22", "é é\n".encode(), b"same line here\nother\nsame line here", b"x" * 5000]
    texts = [np.frombuffer(t, np.uint8) for t in texts]
    together, sizes, per_text = lq.line_features(texts)
    assert per_text.tolist() == [1, 3, 2, 3, 1] and sizes.tolist() == [0, 11, 0, 8, 5, 0, 14, 5, 14, 5000]
    assert np.array_equal(together, np.concatenate([lq.line_features([t])[0] for t in texts]))
    column = pa.array([t.tobytes().decode() for t in texts] + [None])
    assert [len(b) for b in lq.blocks(column)] == [6]


def test_unseen_texts(spark):
    rng = random.Random(5)
    rows = [(clean(rng), 1) for _ in range(150)] + [(junk(rng), 0) for _ in range(80)] + [(None, 1), ("", 0), (clean(rng), 1)]
    weights = lq.learn(spark.createDataFrame(rows, "text string, quality int"))
    new = [(clean(rng), True, 1.5) for _ in range(30)] + [(junk(rng), False, 1.5) for _ in range(30)]
    odd = [(None, None, 0.0), ("", None, 0.0), ("\n\n", None, 0.0), ((clean(rng) + "\n") * 3000, None, 0.0), (new[0][0], True, None)]
    found = lq.score(spark.createDataFrame(new + odd, "text string, fine boolean, quality double"), weights)
    assert found.columns == ["text", "fine", "quality", "score"]
    got = found.collect()
    assert all(0 <= r["score"] <= 1 for r in got)
    assert sum((r["score"] >= 0.5) == r["fine"] for r in got[:60]) >= 58
    assert got[0]["score"] == got[-1]["score"] and got[60]["score"] == got[61]["score"]


def test_nothing_to_learn_from(spark):
    weights = lq.learn(spark.createDataFrame([], "text string, quality int"))
    texts = spark.createDataFrame([("a line",), (None,)], "text string")
    assert [r["score"] for r in lq.score(texts, weights).collect()] == [0.5, 0.5]
    assert lq.score(texts.where("false"), weights).collect() == []
