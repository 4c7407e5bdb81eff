"""Text quality by a linear-chain conditional random field over lines.

Every line is good or bad.  The field looks at each line's characters and
words, at those of the lines before and after it, and at how often a line of
one kind follows one of the other.  Forward and backward sums give the
probability that a line is good; a text's quality is their mean, weighted by
the lines' lengths.  Only texts are labelled for learning, so each of their lines
takes the text's label.

Lines of many texts go through the field together, a step for each place in a
text, in blocks of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglake.llm.storage import may_be_in, stored
from loglake.llm.words import text_bytes, word_hashes

# Labelled texts that the field is learned from, at most (chosen by a hash of doc_id).
LABELLED_TEXTS = 8_000
# Texts that one field is learned from, about; the fields' weights are averaged.
TEXTS_PER_FIELD = 1_000
STEPS = 300
# Bytes of text that are looked at together, unless one text alone is longer.
BLOCK_BYTES = 1 << 20

# Kinds of bytes: white space, lower case, upper case, digits, sentence marks, other ASCII marks, other letters.
_KIND = np.full(256, 6, np.uint8)
_KIND[:128] = 5
_KIND[[9, 10, 11, 12, 13, 32]] = 0
_KIND[97:123], _KIND[65:91], _KIND[48:58] = 1, 2, 3
_KIND[[ord(c) for c in ".,"]] = 4
# Shares of upper case, digits, sentence marks, other marks, repeated words and repeated lines; logarithms of length and words; 1.
OWN = 9
WIDTH = 3 * OWN


def blocks(column: pa.Array) -> Iterator[list[np.ndarray]]:
    """The texts' bytes, a bounded amount at a time."""
    block, size = [], 0
    for data in text_bytes(column):
        if block and size + len(data) > BLOCK_BYTES:
            yield block
            block, size = [], 0
        block.append(data)
        size += len(data)
    if block:
        yield block


def line_features(texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features of every line, its length in bytes, and each text's number of lines; an empty text is one empty line."""
    data = np.concatenate([part for text in texts for part in (text, np.array([10], np.uint8))])
    ends = np.flatnonzero(data == 10)
    lines, size = np.searchsorted(ends, np.cumsum([len(t) + 1 for t in texts]) - 1) + 1, np.diff(ends, prepend=-1) - 1
    per_text = np.diff(lines, prepend=0)
    starts = ends - size
    kinds = _KIND[data]
    counts = np.stack([np.add.reduceat(kinds == k, starts, dtype=np.int64) for k in range(2, 6)], axis=1)
    words = word_hashes(data)
    at = np.searchsorted(ends, np.flatnonzero((kinds > 0) & (np.concatenate(([0], kinds[:-1])) == 0)))
    n_words = np.bincount(at, minlength=len(ends))
    again = np.zeros(len(words), bool)
    again[1:] = (words[1:] == words[:-1]) & (at[1:] == at[:-1])
    again[2:] |= (words[2:] == words[:-2]) & (at[2:] == at[:-2])
    chars, some = np.maximum(size, 1)[:, None], np.maximum(n_words, 1)
    content = np.bincount(at, weights=words.astype(float), minlength=len(ends)) + n_words
    text = np.repeat(np.arange(len(texts)), per_text)
    order = np.lexsort((content, text))
    twice = np.zeros(len(ends))
    same = (content[order][1:] == content[order][:-1]) & (text[order][1:] == text[order][:-1]) & (n_words[order][1:] > 0)
    twice[order[1:][same]] = 1
    twice[order[:-1][same]] = 1
    own = np.concatenate([np.sqrt(counts / chars), np.stack([
        np.bincount(at, weights=again, minlength=len(ends)) / some, twice, np.log1p(size) / 8, np.log1p(n_words) / 8, np.ones(len(ends))], axis=1)], axis=1)
    first, last = np.zeros(len(ends), bool), np.zeros(len(ends), bool)
    first[lines - per_text], last[lines - 1] = True, True
    before, after = np.roll(own, 1, axis=0), np.roll(own, -1, axis=0)
    before[first], after[last] = 0, 0
    return np.concatenate([own, before, after], axis=1), size, per_text


def marginals(good: np.ndarray, per_text: np.ndarray, change: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The probability that each line is good, and of each pair of kinds (bad, good) for it and the line after it.

    ``good`` has the lines' log-odds on their own, ``change`` the weight of a kind
    after another.  A text's last line has no pair: zeros.
    """
    own = np.stack([np.zeros(len(good)), good], axis=1)
    own = np.exp(own - own.max(axis=1, keepdims=True))
    step = np.exp(change - change.max())
    order = np.argsort(-per_text, kind="stable")
    starts, sizes = (np.cumsum(per_text) - per_text)[order], per_text[order]
    active = np.searchsorted(-sizes, -np.arange(sizes[0] if len(sizes) else 0), side="left")
    ahead, back = own.copy(), np.ones_like(own)
    for t in range(len(active)):
        at = starts[:active[t]] + t
        if t:
            ahead[at] *= ahead[at - 1] @ step
        ahead[at] /= ahead[at].sum(axis=1, keepdims=True)
    for t in range(len(active) - 1, 0, -1):
        at = starts[:active[t]] + t
        found = (own[at] * back[at]) @ step.T
        back[at - 1] = found / found.sum(axis=1, keepdims=True)
    chance = ahead * back
    pairs = np.zeros((len(good), 2, 2))
    pairs[:-1] = ahead[:-1, :, None] * step * (own[1:] * back[1:])[:, None, :]
    pairs[np.cumsum(per_text) - 1] = 0
    return chance[:, 1] / chance.sum(axis=1), pairs / np.maximum(pairs.sum(axis=(1, 2), keepdims=True), 1e-300)


def fit(features: np.ndarray, per_text: np.ndarray, labels: np.ndarray, steps: int = STEPS) -> np.ndarray:
    """The field's weights, those of lines and then of the four pairs, by gradient steps on the texts' mean likelihood for each line."""
    weights, mean, power = np.zeros(WIDTH + 4), 0.0, 0.0
    line = np.repeat(labels, per_text).astype(float)
    share = np.repeat(1 / per_text, per_text) / len(per_text)
    follows = np.ones(len(line), bool)
    follows[np.cumsum(per_text) - 1] = False
    seen = np.zeros((len(line), 2, 2))
    seen[follows, line[follows].astype(int), line[follows].astype(int)] = 1
    for k in range(1, steps + 1):
        good, pairs = marginals(features @ weights[:WIDTH], per_text, weights[WIDTH:].reshape(2, 2))
        slope = np.concatenate([(share * (line - good)) @ features, (share[:, None, None] * (seen - pairs)).sum(axis=0).ravel()]) - 1e-4 * weights
        mean, power = 0.9 * mean + 0.1 * slope, 0.99 * power + 0.01 * slope**2
        weights = weights + 0.2 * (mean / (1 - 0.9**k)) / (np.sqrt(power / (1 - 0.99**k)) + 1e-8)
    return weights


def learn(labelled: DataFrame) -> np.ndarray:
    """The weights from ``labelled`` (text, quality 0 or 1), the mean of fields that each saw a part of the texts.

    Without texts all weights are 0, and every score is one half.
    """
    def fields(parts: pd.DataFrame) -> pd.DataFrame:
        found = [line_features(block) for block in blocks(pa.array(parts["text"], pa.large_string()))]
        features, per_text = np.concatenate([f for f, _, _ in found]), np.concatenate([n for _, _, n in found])
        return pd.DataFrame({"weights": [fit(features, per_text, parts["quality"].to_numpy()).tolist()], "texts": [len(parts)]})

    labelled = stored(labelled.select("text", "quality"), "labelled-texts")
    part = F.pmod(F.xxhash64("text"), F.lit(-(-labelled.count() // TEXTS_PER_FIELD) or 1))
    found = labelled.groupBy(part.alias("part")).applyInPandas(fields, "weights array<double>, texts long").toPandas()
    return np.average(np.array(found["weights"].tolist()), axis=0, weights=found["texts"]) if len(found) else np.zeros(WIDTH + 4)


def score(documents: DataFrame, weights: np.ndarray) -> DataFrame:
    """``documents`` (text, any others) with ``score``, the share of each whole text that is good (0 to 1).

    NULL counts as empty, and an empty text as one empty line.
    """
    @F.pandas_udf("double")
    def scored(texts: pd.Series) -> pd.Series:
        out = []
        for block in blocks(pa.array(texts, pa.large_string())):
            features, size, per_text = line_features(block)
            good, _ = marginals(features @ weights[:WIDTH], per_text, weights[WIDTH:].reshape(2, 2))
            starts = np.cumsum(per_text) - per_text
            size = size + 1e-6
            out.append(np.add.reduceat(good * size, starts) / np.add.reduceat(size, starts))
        return pd.Series(np.concatenate(out) if out else [], dtype=float)

    return documents.withColumn("score", scored("text"))


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The quality of every document; four fifths of the labelled ones are learned from."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(True))
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").where(F.col("quality").isin(0, 1)).where(~held_out)
    labels = labels.groupBy("doc_id").agg(F.min("quality").cast("int").alias("quality")).withColumn("key", F.xxhash64("doc_id"))
    share = min(1.0, LABELLED_TEXTS / max(1, labels.count()))
    labels = stored(labels.where(F.pmod("key", F.lit(1 << 30)) < int(share * (1 << 30))), "labels")
    known = docs.withColumn("key", F.xxhash64("doc_id")).where(may_be_in(labels, "key")).join(labels.select("doc_id", "quality"), "doc_id")
    out = score(docs.withColumn("held_out", held_out), learn(known.select("text", "quality")))
    return out.select("doc_id", "held_out", "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))
