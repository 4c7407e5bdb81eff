"""Toxicity scores by weak supervision.

Many voters look at a text: lists of insults, lists of word stems (one for each
stem length) that are far more common in toxic texts, and the share of words
that they hit.  A generative label model estimates how often each voter fires
on toxic and on clean texts and how far voters repeat each other, and turns
votes into posterior labels.  A logistic regression learns these from the hits.
"""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pandas as pd
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglake.llm.storage import may_be_in, stored

# Common English insults.
INSULTS = frozenset("""
    clown creep disgusting dumb fool idiot imbecile jerk loser moron pathetic scum stupid trash vermin worthless
""".split())
STEMS = (4, 5, 6, 7, 8)
# Labelled texts that lists and classifier are learned from, at most (chosen by a hash of doc_id).
LABELLED_TEXTS = 20_000
# Stems of one length in a list, at most, and how much more common they are in toxic texts.
LIST_SIZE = 2_000
LIFT = 12.0
_WORD = re.compile(r"[^\W\d_]+")


def hits(text: str | None, lists: dict[int, frozenset]) -> list[float]:
    """The number of words in each list, the insults first, and the number of all words."""
    words = Counter(_WORD.findall((text or "").lower()))
    counts = [sum(words[w] for w in INSULTS)]
    for k in STEMS:
        known = lists.get(k, ())
        counts.append(sum(n for w, n in words.items() if w[:k] in known) if known else 0)
    return [*map(float, counts), float(sum(words.values()))]


def features(table: np.ndarray) -> np.ndarray:
    """Hits and hits in a thousand words, both as logarithms."""
    found = table[:, :-1]
    return np.log1p(np.concatenate([found, 1000 * found / np.maximum(table[:, -1:], 1)], axis=1))


def votes(levels: np.ndarray) -> np.ndarray:
    """Which voters call a text toxic, from the level of each list: any hit (1), and over one word in a hundred (2)."""
    return np.concatenate([levels >= 1, levels >= 2], axis=1)


def label_model(patterns: np.ndarray, weights: np.ndarray, prior: float, rounds: int = 50) -> np.ndarray:
    """The posterior of each vote pattern by expectation maximisation; ``weights`` counts its texts.

    Voters that fire together more than the label explains share their weight.
    """
    x, w = patterns.astype(float), weights.astype(float)
    posterior = np.where(x.any(axis=1), 0.95, 0.02)
    for _ in range(rounds):
        fires = [((w * p) @ x + 0.5) / ((w * p).sum() + 1) for p in (posterior, 1 - posterior)]
        spread = x - posterior[:, None] * fires[0] - (1 - posterior)[:, None] * fires[1]
        shared = (spread * w[:, None]).T @ spread
        scale = np.sqrt(np.diag(shared)) + 1e-9
        alone = 1 / np.clip(np.abs(shared / np.outer(scale, scale)).sum(axis=1), 1, None)
        evidence = x * np.log(fires[0] / fires[1]) + (1 - x) * np.log((1 - fires[0]) / (1 - fires[1]))
        posterior = 1 / (1 + np.exp(-np.clip(np.log(prior / (1 - prior)) + evidence @ alone, -30, 30)))
    return posterior


def learn_lists(labelled: DataFrame) -> dict[int, frozenset]:
    """Word stems by length that mark toxic texts among ``labelled`` (text, toxic)."""
    def count(batches):
        for batch in batches:
            total = {}
            for text, toxic in zip(batch["text"], batch["toxic"]):
                seen = set()
                for word, n in Counter(_WORD.findall((text or "").lower())).items():
                    for k in STEMS:
                        if len(word) >= k:
                            row = total.setdefault(word[:k], [0, 0, 0])
                            row[int(toxic)] += n
                            seen.add(word[:k])
                for stem in seen if toxic else ():
                    total[stem][2] += 1
            if total:
                yield pd.DataFrame([(s, *row) for s, row in total.items()], columns=["stem", "clean", "toxic", "texts"])

    sizes = {int(r["toxic"]): r["count"] for r in labelled.groupBy("toxic").count().collect()}
    table = labelled.mapInPandas(count, "stem string, clean long, toxic long, texts long")
    table = table.groupBy("stem").agg(*(F.sum(c).alias(c) for c in ("clean", "toxic", "texts")))
    lift = (F.col("toxic") / max(1, sizes.get(1, 0))) / ((F.col("clean") + 0.5) / max(1, sizes.get(0, 0)))
    table = stored(table.where(F.col("texts") >= 4).where(lift >= LIFT), "stems")
    return {k: frozenset(r[0] for r in table.where(F.length("stem") == k).orderBy(F.desc("toxic"), "stem").limit(LIST_SIZE)
                         .select("stem").collect()) for k in STEMS}


def learn(labelled: DataFrame) -> tuple[dict[int, frozenset], np.ndarray, float]:
    """Lists, coefficients and intercept from ``labelled`` (text, toxic 0 or 1); without toxic or clean texts only insults count."""
    lists = learn_lists(labelled)

    @F.pandas_udf("array<double>")
    def counted(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: hits(t, lists), na_action=None)

    counts = stored(labelled.select("toxic", counted("text").alias("hits")), "hits")
    share = counts.agg(F.avg("toxic")).first()[0] or 0.0
    size = 1 + len(STEMS)
    if not 0 < share < 1:
        return lists, np.array([3.0] + [0.0] * (2 * size - 1)), -2.0
    found, words = F.slice("hits", 1, size), F.element_at("hits", -1)
    level = F.transform(found, lambda h: F.when(h * 100 > words, 2).when(h > 0, 1).otherwise(0))
    levels = counts.groupBy(level.alias("levels")).count().toPandas()
    table = np.array(levels["levels"].tolist()).reshape(-1, size)
    posterior = label_model(votes(table), levels["count"].to_numpy(), share)
    labels = counts.sparkSession.createDataFrame(
        [(list(map(int, level)), float(p)) for level, p in zip(table, posterior)], "levels array<int>, posterior double")
    rates = F.transform(found, lambda h: F.log1p(1000 * h / F.greatest(words, F.lit(1.0))))
    inputs = array_to_vector(F.concat(F.transform(found, F.log1p), rates)).alias("features")
    rows = counts.withColumn("levels", level).join(F.broadcast(labels), "levels").select(inputs, "posterior")
    rows = rows.withColumn("label", F.explode(F.array(F.lit(0.0), F.lit(1.0))))
    rows = rows.withColumn("weight", F.when(F.col("label") == 1, F.col("posterior")).otherwise(1 - F.col("posterior")))
    model = LogisticRegression(weightCol="weight", regParam=1e-3, maxIter=50).fit(rows)
    return lists, model.coefficients.toArray(), float(model.intercept)


def score(documents: DataFrame, model) -> DataFrame:
    """``documents`` (text, any others) with ``score``, how likely each whole text is toxic; NULL counts as empty."""
    lists, weights, intercept = model

    @F.pandas_udf("double")
    def scored(texts: pd.Series) -> pd.Series:
        counts = np.array([hits(t, lists) for t in texts], float).reshape(-1, 2 + len(STEMS))
        return pd.Series(1 / (1 + np.exp(-(features(counts) @ weights + intercept))))

    return documents.withColumn("score", scored("text"))


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The toxicity of every document; four fifths of the labelled ones are learned from."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(True))
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").where(F.col("toxic").isin(0, 1)).where(~held_out)
    labels = labels.groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic")).withColumn("key", F.xxhash64("doc_id"))
    share = min(1.0, LABELLED_TEXTS / max(1, labels.count()))
    labels = stored(labels.where(F.pmod("key", F.lit(1 << 30)) < int(share * (1 << 30))), "labels")
    known = docs.withColumn("key", F.xxhash64("doc_id")).where(may_be_in(labels, "key")).join(labels.select("doc_id", "toxic"), "doc_id")
    out = score(docs.withColumn("held_out", held_out), learn(stored(known.select("text", "toxic"), "labelled")))
    return out.select("doc_id", "held_out", "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
