"""Short codes for long vectors, in exact integer arithmetic.

Vectors are cut into parts, and each part is replaced by the index of the
nearest entry in its codebook.  Components are whole numbers (1,024ths), so
codes and codebooks are the same on every machine and in every partitioning.

Distances to all entries come from one matrix product.  Its factors are broken
into limbs so small that the sums of products in double precision stay below
2**53, where they are exact; 64-bit integers put the limbs together again.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loglake.llm.storage import stored

SCALE = 1024
PARTS = 4
ENTRIES = 256
ROUNDS = 4


def limbs(x: np.ndarray, bits: int) -> list[np.ndarray]:
    """Whole numbers as doubles whose sum, each ``bits`` bits above the last, is ``x``; the last one has the sign."""
    found = []
    while len(x) and max(int(x.max()), -int(x.min())) >> bits:
        found.append((x & ((1 << bits) - 1)).astype(float))
        x = x >> bits
    return [*found, x.astype(float)]


def dot_products(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """``x @ y.T`` of 64-bit integers by double-precision products, exact as long as the results fit 64 bits."""
    bits = (53 - max(1, x.shape[1]).bit_length()) // 2
    total, rows = np.zeros((len(x), len(y)), np.int64), limbs(y, bits)
    for i, a in enumerate(limbs(x, bits)):
        for j, b in enumerate(rows):
            if bits * (i + j) < 64:
                total += (a @ b.T).astype(np.int64) << np.int64(bits * (i + j))
    return total


def nearest(x: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each row of ``x``: its nearest entry, the first among equals, and the squared distance."""
    far = (entries * entries).sum(axis=1) - 2 * dot_products(x, entries)
    at = far.argmin(axis=1)
    return at, far[np.arange(len(x)), at] + (x * x).sum(axis=1)


def whole_vectors(table: DataFrame, vector: str = "embedding") -> DataFrame:
    """``table`` with ``whole``, the components in 1,024ths rounded down, where a vector can be used.

    Rows go whose vector is NULL, or has NULL or non-finite components, or whose
    length is no multiple of ``PARTS`` or not the commonest length (of several,
    the greatest).  A component of 2**27 1,024ths or more is an error, as
    distances might leave 64 bits.
    """
    limit = float(1 << 27)
    x = F.col(vector)
    usable = x.isNotNull() & (F.size(x) > 0) & (F.size(x) % PARTS == 0) & F.forall(
        x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) != float("inf")))
    small = F.forall(x, lambda v: F.abs(v.cast("double") * SCALE) < limit)
    whole = F.when(small, F.transform(x, lambda v: F.floor(v.cast("double") * SCALE).cast("int"))).otherwise(
        F.raise_error(F.lit(f"a component of {vector} is too large for exact distances")))
    found = stored(table.where(F.coalesce(usable, F.lit(False))).withColumn("whole", whole), "whole-vectors")
    size = found.groupBy(F.size("whole").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    return found.where(F.size("whole") == (size["size"] if size else 0))


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().astype(np.int64).reshape(len(column), -1)


def _cut(x: np.ndarray) -> list[np.ndarray]:
    return np.split(x, PARTS, axis=1)


def learn_codebooks(vectors: DataFrame, key: str, entries: int = ENTRIES, rounds: int = ROUNDS) -> np.ndarray:
    """Codebooks (part, entry, component) of ``vectors`` (``key``, ``whole``) by k-means over all of them.

    The first entries are the parts of the vectors with the least keys (NULL
    last, then by components); fewer vectors make fewer entries.  An entry moves
    to the mean of its parts, rounded down, and stays if it has none.  Tasks send
    sums and counts only, a row for each part and entry.
    """
    first = vectors.select(key, "whole").orderBy(F.col(key).asc_nulls_last(), "whole").limit(entries).select("whole").toPandas()
    if first.empty:
        return np.zeros((PARTS, 0, 0), np.int64)
    books = np.stack(_cut(np.array(first["whole"].tolist(), np.int64)))

    def sums(batches):
        total = np.zeros((PARTS, books.shape[1], books.shape[2] + 1), np.int64)
        for batch in batches:
            for part, entries, into in zip(_cut(_matrix(batch.column("whole"))), books, total):
                np.add.at(into, nearest(part, entries)[0], np.pad(part, ((0, 0), (0, 1)), constant_values=1))
        part, entry = total[:, :, -1].nonzero()
        yield pa.RecordBatch.from_arrays([pa.array(part), pa.array(entry), pa.array(list(total[part, entry]), pa.list_(pa.int64()))], ["part", "entry", "total"])

    for _ in range(rounds):
        table = vectors.select("whole").mapInArrow(sums, "part long, entry long, total array<long>")
        each = [F.sum(F.get("total", F.lit(k))).alias(f"t{k}") for k in range(books.shape[2] + 1)]
        table = table.groupBy("part", "entry").agg(*each).toPandas().to_numpy(np.int64)
        books = books.copy()
        books[table[:, 0], table[:, 1]] = table[:, 2:-1] // table[:, -1:]
    return books


def encoded(vectors: DataFrame, books: np.ndarray) -> DataFrame:
    """``vectors`` with ``code``, two hexadecimal digits for each part, and ``error``, the squared distance to what it stands for."""
    @F.pandas_udf("code string, error long")
    def encode(whole: pd.Series) -> pd.DataFrame:
        if not len(whole):
            return pd.DataFrame({"code": pd.Series(dtype=str), "error": pd.Series(dtype="int64")})
        found = [nearest(part, entries) for part, entries in zip(_cut(np.stack(whole.to_numpy()).astype(np.int64)), books)]
        codes = np.stack([at for at, _ in found], axis=1).astype(np.uint8).tobytes().hex()
        return pd.DataFrame({"code": [codes[k:k + 2 * PARTS] for k in range(0, len(codes), 2 * PARTS)], "error": sum(far for _, far in found)})

    return vectors.withColumn("_encoded", encode("whole")).select(
        *(vectors[c] for c in vectors.columns if c not in ("code", "error")), "_encoded.*")


def decoded(code: str | Column, books: np.ndarray) -> Column:
    """The vector that a code stands for."""
    @F.pandas_udf("array<double>")
    def decode(codes: pd.Series) -> pd.Series:
        at = np.frombuffer(bytes.fromhex("".join(codes)), np.uint8).reshape(-1, PARTS)
        return pd.Series(list(np.concatenate([book[k] for book, k in zip(books, at.T)], axis=1) / SCALE))

    return decode(code)


def codebook_digest(books: np.ndarray) -> str:
    """SHA-256 of all components in decimal, by part, entry and place, with commas between."""
    return hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()


def embedding_codes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The code of every usable embedding, its error, and the error of all embeddings with its label."""
    vectors = whole_vectors(spark.read.parquet(f"{sf_dir}/embeddings.parquet").select("vec_id", "embedding", "label")).drop("embedding")
    books = learn_codebooks(vectors, "vec_id")
    codes = stored(encoded(vectors, books).drop("whole"), "vector-codes")
    labels = codes.groupBy("label").agg(F.sum("error").alias("label_error"))
    found = codes.join(labels, codes["label"].eqNullSafe(labels["label"])).select("vec_id", "code", "error", "label_error")
    return found.withColumn("codebooks_sha256", F.lit(codebook_digest(books)))
