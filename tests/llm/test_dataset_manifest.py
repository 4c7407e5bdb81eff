"""The manifest's trees and proofs against trees built node by node, on made-up rows with odd ones among them."""

from __future__ import annotations

from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

from loglake.llm import dataset_manifest as dm


def digest(*texts) -> str:
    return sha256("".join(texts).encode()).hexdigest()


def climb(leaves: list[str]):
    """The root, and for each leaf the digests beside its way up."""
    row, beside, at = leaves, [[] for _ in leaves], list(range(len(leaves)))
    while len(row) > 1:
        for k, place in enumerate(at):
            beside[k] += row[place ^ 1:(place ^ 1) + 1]
        row, at = [digest(*row[k:k + 2]) for k in range(0, len(row), 2)], [k // 2 for k in at]
    return row[0], beside


def wanted(rows):
    text = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    trees = {}
    for row in rows:
        trees.setdefault(row[1], []).append((row[0] is not None, row[0] or 0, digest(*map(text, row[:3]))))
    trees = {lang: [leaf for *_, leaf in sorted(found)] for lang, found in trees.items()}
    names = sorted(trees, key=lambda lang: (lang is not None, (lang or "").encode()))
    grown = {lang: climb(leaves) for lang, leaves in trees.items()}
    root, tops = climb([grown[lang][0] for lang in names])
    return sorted((leaf, grown[lang][0], root, "".join(beside + tops[names.index(lang)]))
                  for lang in names for leaf, beside in zip(trees[lang], grown[lang][1]))


@pytest.mark.parametrize("height", [2, 10])
def test_proofs_match_trees_built_node_by_node(spark, height):
    rows = [(k * 7 % 100, "en", f"text {k}", "x") for k in range(37)] + [(k, "é", None, "x") for k in range(17)]
    rows += [(5, None, "", None), (None, None, "no id", "x"), (5, "en", "same id", "x"), (9, "", "alone", "x"), (1, "de", "w" * 100_000, "x")]
    rows += [(3, "fr", "twice", "x")] * 2
    table = spark.createDataFrame(rows, "doc_id long, lang string, text string, score string")
    leaves = table.select(dm.tree_name("lang").alias("tree"), F.col("doc_id").alias("key"), dm.row_digest("doc_id", "lang", "text").alias("leaf"), "score")
    found = dm.with_proofs(leaves, height)
    assert found.columns == ["tree", "key", "leaf", "score", "proof", "subroot", "root"]
    got = found.select("leaf", "subroot", "root", dm.siblings("proof"), dm.folded("leaf", "proof"), dm.folded(F.sha2("leaf", 256), "proof")).collect()
    assert sorted(r[:4] for r in got) == wanted(rows)
    assert all(r[4] == r["root"] != r[5] for r in got)


def test_empty_table(spark):
    leaves = spark.createDataFrame([], "tree string, key long, leaf string")
    assert dm.with_proofs(leaves).collect() == []


def test_addresses_are_a_permutation_with_the_upper_half_first():
    for levels in range(1, 9):
        where = [dm.addresses(d, np.arange(1 << d), levels) for d in range(levels)]
        assert sorted(np.concatenate(where).tolist()) == list(range((1 << levels) - 1))
        upper = levels // 2
        if upper:
            assert max(w.max() for w in where[:upper]) == (1 << upper) - 2
    # Four levels: a root with two children, then four subtrees of three nodes.
    assert dm.addresses(2, np.arange(4), 4).tolist() == [3, 6, 9, 12]
    assert dm.addresses(3, np.arange(8), 4).tolist() == [4, 5, 7, 8, 10, 11, 13, 14]
