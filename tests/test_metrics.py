"""Classification metrics, exact AUC, hash splits and exact quantiles."""

from __future__ import annotations

import numpy as np
import pytest
from loglake.ml import classify


def test_confusion_and_auc_example(spark):
    df = spark.createDataFrame(
        [(1, 0.9, 1), (1, 0.4, 0), (0, 0.6, 1), (0, 0.1, 0), (1, 0.8, 1)], "label int, probability double, prediction int"
    )
    m = classify.confusion_of(df).first()
    assert (m.tp, m.fp, m.tn, m.fn) == (2, 1, 1, 1)
    assert m.precision == pytest.approx(2 / 3) and m.recall == pytest.approx(2 / 3) and m.f1 == pytest.approx(2 / 3)
    assert classify.exact_auc(df) == pytest.approx(5 / 6)


def test_auc_counts_ties_half(spark):
    df = spark.createDataFrame([(1, 0.5), (0, 0.5), (1, 0.7), (0, 0.2)], "label int, probability double")
    # pairs: (0.5 vs 0.5) 1/2, (0.5 vs 0.2) 1, (0.7 vs 0.5) 1, (0.7 vs 0.2) 1 -> 3.5 / 4
    assert classify.exact_auc(df) == pytest.approx(3.5 / 4)


def test_zero_denominators(spark):
    df = spark.createDataFrame([(0, 0)], "label int, prediction int")
    m = classify.confusion_of(df).first()
    assert (m.precision, m.recall, m.f1) == (0.0, 0.0, 0.0)
    assert classify.exact_auc(df.withColumn("probability", df.prediction.cast("double"))) is None


def test_hash_split_example(spark):
    df = spark.createDataFrame([("f", 7)], "SourceFile string, LineId long")
    import hashlib

    h = int(hashlib.md5(b"42:f:7").hexdigest()[:8], 16)
    want = "train" if h < 0.8 * 2 ** 32 else "test"
    assert classify.key_hash_split(df).first().split == want


def test_hash_split_ignores_partitioning(spark):
    df = spark.createDataFrame([(f"file{i % 5}", i) for i in range(400)], "SourceFile string, LineId long")
    a = sorted(map(tuple, classify.key_hash_split(df.coalesce(1)).collect()))
    b = sorted(map(tuple, classify.key_hash_split(df.repartition(9)).collect()))
    assert a == b
    share = sum(r[2] == "train" for r in a) / len(a)
    assert 0.7 < share < 0.9
