"""Language identification with hyperdimensional profiles.

Every letter has a random vector of ones and minus ones.  Three neighbouring
letters are bound into one vector by multiplying their vectors, each rotated by
its place; a text is the bundle (sum) of its trigrams, a language the bundle of
its texts.  The prediction is the language with the largest cosine.
"""

from __future__ import annotations

import sys
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DIMENSIONS = 512
# Texts of one language that its profile is learned from, at most; chosen by a hash of doc_id.
TEXTS_PER_LANGUAGE = 4000
UNKNOWN = "und"
# Texts whose trigrams are held at once.
TOGETHER = 1000


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """The code of every character: itself if it is a letter, else 0."""
    codes = np.arange(sys.maxunicode + 1, dtype=np.uint32)
    return np.where(np.fromiter((chr(c).isalpha() for c in codes), bool, len(codes)), codes, 0).astype(np.int64)


@lru_cache(maxsize=20_000)
def _vector(letter: int) -> np.ndarray:
    return np.random.Generator(np.random.PCG64(letter)).integers(0, 2, DIMENSIONS).astype(np.float32) * 2 - 1


def _bound(trigrams: np.ndarray) -> np.ndarray:
    """One row for each trigram: its letters' vectors, rotated by their place, multiplied."""
    out = np.ones((len(trigrams), DIMENSIONS), np.float32)
    for place, shift in enumerate((42, 21, 0)):
        letters, at = np.unique(trigrams >> shift & 0x1FFFFF, return_inverse=True)
        out *= np.array([np.roll(_vector(c), 2 - place) for c in letters.tolist()], np.float32).reshape(-1, DIMENSIONS)[at]
    return out


def _trigrams(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct trigrams and their counts; runs of characters that aren't letters count as one gap."""
    codes = _letters()[np.frombuffer((text or "").lower().encode("utf-32-le", "surrogatepass"), np.uint32)]
    if not codes.any():
        return codes[:0], codes[:0]
    codes = np.concatenate(([0], codes, [0]))
    codes = codes[np.concatenate(([True], (codes[1:] | codes[:-1]) > 0))]
    return np.unique(codes[:-2] << 42 | codes[1:-1] << 21 | codes[2:], return_counts=True)


def bundles(texts: pd.Series) -> np.ndarray:
    """The unit vector of each text, a row each; zeros for a text without letters."""
    out = np.zeros((len(texts), DIMENSIONS), np.float32)
    for start in range(0, len(texts), TOGETHER):
        found = [_trigrams(t) for t in texts.iloc[start:start + TOGETHER]]
        known = np.unique(np.concatenate([np.zeros(0, np.int64), *(g for g, _ in found)]))
        vectors = _bound(known)
        for row, (grams, counts) in zip(out[start:], found):
            if len(grams):
                row[:] = counts.astype(np.float32) @ vectors[np.searchsorted(known, grams)]
                row /= max(1e-9, float(np.linalg.norm(row)))
    return out


def learn_profiles(texts: DataFrame) -> dict[str, np.ndarray]:
    """A unit vector for each ``lang`` of ``texts`` (doc_id, text, lang); rows with a NULL lang are left out."""
    texts = texts.where("lang is not null")
    # There are as many counts as profiles, so they can be part of the filter, and no text is shuffled.
    counts = [x for r in texts.groupBy("lang").count().collect() for x in (F.lit(r["lang"]), F.lit(TEXTS_PER_LANGUAGE / r["count"]))]
    if not counts:
        return {}
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / float(1 << 30)
    chosen = texts.where(place < F.element_at(F.create_map(*counts), F.col("lang"))).select("lang", "text")

    def sums(batches):
        total = {}
        for batch in batches:
            for lang, vector in zip(batch["lang"], bundles(batch["text"])):
                total[lang] = total.get(lang, 0) + vector
        if total:
            yield pd.DataFrame({"lang": list(total), "total": [v.astype(float).tolist() for v in total.values()]})

    parts = chosen.mapInPandas(sums, "lang string, total array<double>").select("lang", F.posexplode("total").alias("at", "value"))
    table = parts.groupBy("lang", "at").agg(F.sum("value").alias("value")).toPandas()
    profiles = {lang: part.sort_values("at")["value"].to_numpy() for lang, part in table.groupby("lang")}
    return {lang: (v / max(1e-9, np.linalg.norm(v))).astype(np.float32) for lang, v in sorted(profiles.items())}


def identify(documents: DataFrame, profiles: dict[str, np.ndarray]) -> DataFrame:
    """``documents`` with ``lang_pred`` and ``score``, the cosine with that language's profile (0 to 1).

    A text that is NULL or has no letter is ``und`` with score 0, as is every
    text when no profile was learned.  Ties go to the first language by name.
    """
    names, matrix = list(profiles), np.array(list(profiles.values()), np.float32).reshape(-1, DIMENSIONS)

    @F.pandas_udf("lang_pred string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        vectors = bundles(texts)
        scores = vectors @ matrix.T if names else np.zeros((len(texts), 1))
        known = vectors.any(axis=1) & bool(names)
        return pd.DataFrame({"lang_pred": np.where(known, np.array(names or [UNKNOWN], object)[scores.argmax(axis=1)], UNKNOWN),
                             "score": np.where(known, scores.max(axis=1).clip(0, 1), 0.0).astype(float)})

    # A filter on the language would otherwise repeat the prediction below itself.
    return documents.withColumn("_language", predict.asNondeterministic()("text")).select(
        *(documents[c] for c in documents.columns if c not in ("lang_pred", "score")), "_language.*")


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The predicted language of every document; profiles come from three quarters of them."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").withColumn(
        "held_out", F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(True)))
    profiles = learn_profiles(docs.where("not held_out").select("doc_id", "text", "lang"))
    return identify(docs.select("doc_id", "held_out", "text"), profiles).select("doc_id", "held_out", "lang_pred", "score")
