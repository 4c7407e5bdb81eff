"""Bottom-k sketches of word shingles: the ``SIZE`` least shingle hashes of a text.

A fingerprint is Base64 text of ascending big-endian 64-bit hashes.  The sketch
of two parts is the least hashes of both sketches, so fingerprints of parts
merge into the fingerprint of the whole (up to shingles that span the parts).
"""

from __future__ import annotations

import base64
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loglake.llm.words import U64, as_bytes, shingles, text_bytes

SIZE = 128


def encode(hashes: np.ndarray) -> str:
    return base64.b64encode(hashes[:SIZE].astype(">u8").tobytes()).decode()


def decode(fingerprint: str | None) -> np.ndarray:
    return np.frombuffer(base64.b64decode(fingerprint or ""), ">u8").astype(U64)


def distinct(sketch: np.ndarray) -> float:
    """Estimated number of distinct shingles; exact below ``SIZE``."""
    return float(len(sketch)) if len(sketch) < SIZE else (SIZE - 1) / (float(sketch[-1]) / 2**64)


def likeness(x: np.ndarray, y: np.ndarray) -> float:
    """Estimated share of common shingles among all of both; 1 for two texts without shingles."""
    both = np.union1d(x, y)[:SIZE]
    return float(np.isin(both, np.intersect1d(x, y)).mean()) if len(both) else 1.0


def sketched(batches: Iterable[pa.RecordBatch], columns: list[str]) -> Iterator[pa.RecordBatch]:
    """Arrow batches with the whole texts of ``columns`` replaced by their fingerprints; a batch's equal texts are read once."""
    for batch in batches:
        known = {}
        for name in columns:
            texts = [data.tobytes() for data in text_bytes(batch.column(name))]
            for text in texts:
                if text not in known:
                    known[text] = encode(shingles(np.frombuffer(text, np.uint8)))
            at = batch.schema.get_field_index(name)
            batch = batch.set_column(at, name, pa.array([known[t] for t in texts], pa.string()))
        yield batch


@F.pandas_udf(T.StringType())
def fingerprint(texts: pd.Series) -> pd.Series:
    """The fingerprint of each whole text; empty for NULL, empty and blank texts."""
    return texts.map(lambda t: encode(shingles(as_bytes(t))), na_action=None)


@F.pandas_udf(T.StringType())
def merged(xs: pd.Series, ys: pd.Series) -> pd.Series:
    """The fingerprint of two parts together."""
    return pd.Series([encode(np.union1d(decode(x), decode(y))) for x, y in zip(xs, ys)], dtype=object)


@F.pandas_udf(T.DoubleType())
def resemblance(xs: pd.Series, ys: pd.Series) -> pd.Series:
    """Estimated Jaccard similarity (0 to 1) of the texts behind two fingerprints."""
    return pd.Series([likeness(decode(x), decode(y)) for x, y in zip(xs, ys)], dtype=float)


@F.pandas_udf(T.DoubleType())
def distinct_shingles(xs: pd.Series) -> pd.Series:
    """Estimated number of distinct shingles behind a fingerprint."""
    return pd.Series([distinct(decode(x)) for x in xs], dtype=float)


def containment(part: str | Column, whole: str | Column) -> Column:
    """Estimated share (0 to 1) of the first text's shingles that the second has too; 1 if the first has none."""
    alike, size = resemblance(part, whole), distinct_shingles(part)
    common = alike / (1 + alike) * (size + distinct_shingles(whole))
    return F.when(size == 0, 1.0).otherwise(F.least(F.lit(1.0), common / size))
