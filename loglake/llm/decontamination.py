"""Find documents that quote benchmark items, also with some words changed.

Fixed masks pick four to six of up to eight neighbouring words; equal picks in
a document and in an item hash alike even when the words between them differ.
Each such hit lines the two texts up, and the lined-up words are then compared:
``WINDOW`` neighbouring words of the item (or all of a shorter one) of which at
least ``SHARE`` agree are a leak.  Wherever the allowed changes fall in such a
window, the masks for its size leave one pick whole, so no leak is missed.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglake.llm.storage import key_table, may_be_in, may_hold, stored
from loglake.llm.words import U64, as_bytes, joined, text_bytes, word_hashes

# The picked places, by the least number of words that an item needs for them.
MASKS = {
    5: ((0, 1, 2, 3), (0, 1, 2, 4), (0, 1, 3, 4), (0, 2, 3, 4)),
    7: ((0, 1, 2, 3, 4), (0, 1, 2, 3, 5), (0, 1, 3, 4, 5), (0, 1, 3, 6, 7)),
    13: ((0, 1, 2, 4, 6, 7), (0, 1, 4, 5, 6, 7)),
}
WINDOW = 13
SHARE = 0.8


def masks_of(size: int) -> list[tuple[int, ...]]:
    """The masks for an item of ``size`` words; one too short for any change is taken whole."""
    least = max((n for n in MASKS if n <= size), default=None)
    return [m for m in MASKS[least] if m[-1] < size] if least else [tuple(range(size))]


def _seeds(masks, table=None):
    """(key, seed, place, mask) of each text for every mask, or for the item's own masks if ``masks`` is None."""
    def run(batches):
        for batch in batches:
            rows = [(np.zeros(0, np.int64), np.zeros(0, U64), np.zeros(0, np.int64), np.zeros(0, np.int64))]
            for key, data in zip(batch.column("key").to_pylist(), text_bytes(batch.column("text"))):
                words = word_hashes(data)
                for mask in (masks_of(len(words)) if masks is None else masks) if len(words) else ():
                    code = sum(1 << m for m in mask)
                    found = joined(words, mask) + U64(code)
                    at = np.flatnonzero(may_hold(table.value, found)) if table else np.arange(len(found))
                    rows.append((np.full(len(at), key, np.int64), found[at], at, np.full(len(at), code, np.int64)))
            key, seed, place, code = map(np.concatenate, zip(*rows))
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in (key, seed.view(np.int64), place, code)],
                                             ["key", "seed", "place", "mask"])

    return run


def overlap(words: np.ndarray, item: np.ndarray, shift: int) -> int:
    """The most words that agree in a window of the item laid on the text at ``shift``; 0 if they are too few."""
    at = np.arange(len(item)) + shift
    inside = (at >= 0) & (at < len(words))
    same = np.zeros(len(item) + 1, np.int64)
    same[1:][inside] = words[at[inside]] == item[inside]
    sums, width = np.cumsum(same), min(WINDOW, len(item))
    most = int((sums[width:] - sums[:-width]).max())
    return most if most >= math.ceil(SHARE * width) else 0


def leaks(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """(doc_id, item_id, agreeing_words) for each document (doc_id, text) that quotes an item (item_id, text).

    Texts that are NULL or have no words quote nothing.  Repeated rows on
    either side give one row.
    """
    docs = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.xxhash64("doc_id", "text").alias("key"))
    items = stored(benchmark.select("item_id", "text", F.xxhash64("item_id", "text").alias("key")).where("text is not null").distinct(), "items")
    fields = "key long, seed long, place long, mask long"
    known = stored(items.select("key", "text").mapInArrow(_seeds(None), fields), "item-seeds")
    masks = [tuple(k for k in range(WINDOW) if r[0] >> k & 1) for r in known.select("mask").distinct().collect()]
    table = docs.sparkSession.sparkContext.broadcast(key_table(known, "seed"))
    hits = docs.select("key", "text").mapInArrow(_seeds(masks, table), fields)
    known = known.select("seed", F.col("key").alias("item_key"), F.col("place").alias("item_place"))
    lined = hits.join(known, "seed").select("key", "item_key", (F.col("place") - F.col("item_place")).alias("shift")).distinct()
    lined = stored(lined.groupBy("key", "item_key").agg(F.collect_list("shift").alias("shifts")), "hits")

    @F.pandas_udf("long")
    def agreeing(texts: pd.Series, quoted: pd.Series, shifts: pd.Series) -> pd.Series:
        out = []
        for text, item, each in zip(texts, quoted, shifts):
            words, item = word_hashes(as_bytes(text)), word_hashes(as_bytes(item))
            out.append(max(overlap(words, item, int(s)) for s in each))
        return pd.Series(out, dtype="int64")

    pairs = (docs.where(may_be_in(lined, "key")).join(lined, "key")
             .join(items.select(F.col("key").alias("item_key"), "item_id", F.col("text").alias("item_text")), "item_key"))
    found = pairs.select("doc_id", "item_id", agreeing("text", "item_text", "shifts").alias("agreeing_words"))
    return found.where("agreeing_words > 0").groupBy("doc_id", "item_id").agg(F.max("agreeing_words").alias("agreeing_words"))


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents that quote a benchmark item."""
    return leaks(spark.read.parquet(f"{sf_dir}/documents.parquet"), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
