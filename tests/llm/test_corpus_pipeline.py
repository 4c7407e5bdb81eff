"""Every stage of the corpus pipeline on made-up documents, with missing and repeated ids and columns of the operators' own names."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline

WORDS = "river mill bread noon people bake sell past where old road stone water green light hill".split()
SCHEMA = ("doc_id long, text string, lang string, source string, n_chars long, score double, spans string, checked int, _rate string, "
          "key string, lang_pred string, component_id string")
STAGES = dict(corpus_pipeline.STAGES)


def prose(seed: int, size: int = 60) -> str:
    return " ".join(random.Random(seed).choices(WORDS, k=size))


def table(spark, rows):
    return spark.createDataFrame([(i, t, "en", s, len(t or ""), 0.5, "mine", 7, "r", "k", "p", "c") for i, t, s in rows], SCHEMA)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame([(1, prose(99, 20)), (2, None)], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def run(spark, folder, stage, rows):
    docs = table(spark, rows)
    out = STAGES[stage](spark, docs, folder)
    assert out.columns == docs.columns
    found = out.collect()
    assert all(tuple(r)[5:] == (0.5, "mine", 7, "r", "k", "p", "c") for r in found)
    return sorted(((r["doc_id"], r["text"]) for r in found), key=str)


def test_language(spark, folder):
    rows = [(1, prose(1), "a"), (None, prose(2), "a"), (None, "123 !", "a"), (3, None, "a"), (3, prose(3), None), (4, "", "a")]
    assert run(spark, folder, "language", rows) == sorted([(1, prose(1)), (None, prose(2)), (3, prose(3))], key=str)


def test_near_copies(spark, folder):
    rows = [(5, prose(1), "a"), (2, prose(1) + " more", "a"), (2, prose(2), "a"), (None, prose(1), "a"), (None, prose(3), "a"), (None, prose(3), "a"),
            (None, prose(4), "a"), (7, None, "a"), (8, "", "a"), (9, prose(5), "a"), (9, prose(5), "a")]
    want = [(2, prose(1) + " more"), (2, prose(2)), (None, prose(3)), (None, prose(4)), (7, None), (8, ""), (9, prose(5))]
    assert run(spark, folder, "near_copies", rows) == sorted(want, key=str)


def test_benchmark_leaks(spark, folder):
    quote = prose(7) + " " + prose(99, 20) + " " + prose(8)
    rows = [(1, quote, "a"), (1, prose(1), "a"), (None, quote, "a"), (None, prose(2), "a"), (3, None, "a"), (4, prose(4), None)]
    assert run(spark, folder, "benchmark_leaks", rows) == sorted([(1, prose(1)), (None, prose(2)), (3, None), (4, prose(4))], key=str)


def test_personal_data(spark, folder):
    # A made-up address.
    rows = [(1, "write to ann@example.org today", "a"), (1, prose(1), "a"), (None, None, "a"), (4, "", "a")]
    assert run(spark, folder, "personal_data", rows) == sorted([(1, "write to <email> today"), (1, prose(1)), (None, None), (4, "")], key=str)


def test_mixture(spark, folder):
    rows = [(k, prose(k), "big" if k % 10 else None) for k in range(400)] + [(None, None, "big")]
    found = run(spark, folder, "mixture", rows)
    assert {r[1] for r in found} <= {r[1] for r in rows}
    rare = sum(r[0] is not None and r[0] % 10 == 0 for r in found)
    assert 60 <= rare <= 140 and 320 <= len(found) <= 480


@pytest.mark.parametrize("stage", list(STAGES))
def test_empty_table(spark, folder, stage):
    assert run(spark, folder, stage, []) == []


def test_whole_run(spark, folder, tmp_path):
    path = str(tmp_path)
    table(spark, [(k, prose(k // 2), "a") for k in range(40)]).write.parquet(f"{path}/documents.parquet")
    spark.read.parquet(f"{folder}/benchmark.parquet").write.parquet(f"{path}/benchmark.parquet")
    out = corpus_pipeline.run(spark, path).collect()
    assert out and all(r["doc_id"] % 2 == 0 for r in out)
