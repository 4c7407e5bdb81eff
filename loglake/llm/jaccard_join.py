"""Exact similarity join of documents on their word shingles.

Documents with equal shingle sets form one class.  The universe of shingle
hashes is cut into segments, finer for larger sets (a size band); what a class
holds in one segment is a signature.  Two classes that share 80 % of their
shingles differ in at most a ninth of their summed sizes, and every difference
spoils one segment, so among the first ``size / 4 + 1`` signatures of both, in
any order that is the same for all, at least one is common to both; where every
segment is one shingle, ``size / 5 + 1`` will do.  The order
puts signatures of widespread shingles last, because they cost most.

A signature's place in that order says more: at the first one that two sets have
in common, all that come before it are differences.  Too many of them, and the
pair is never formed.  So edited copies of one text, each with many shingles of
its own, don't meet in what is left of the text.  The other pairs are checked on
their whole sets.

Near copies come in large groups, so not every pair of a group is formed: all
members of a signature are checked against the one with the fewest differences
before it, what links is merged, and only members of different components are
then paired.  Such a pair mostly has many signatures in common; it is formed at
the first ones alone.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loglake.llm.storage import components, key_table, may_be_in, may_hold, stored
from loglake.llm.words import U64, as_bytes, mixed, shingles, text_bytes

# Shingles that so many documents of one batch hold count as widespread.
WIDESPREAD = 8
# Below this size every shingle is a segment of its own.
SMALL = 2048
# Of two sets with n_1 and n_2 shingles, neither has more than (5 * n_1 - 4 * n_2) / 9 that the other lacks, seen from its side.
CLOSE = "9 * place_1 <= 5 * n_1 - 4 * n_2 and 9 * place_2 <= 5 * n_2 - 4 * n_1"
# Signatures before each one that tell whether a pair has met already.
EARLIER = 6
# The fewest bits of a sketch; larger sets have about as many bits as shingles.
SKETCH_BITS = 1024


def _sketch(found: np.ndarray) -> bytes:
    """Per bit, whether an odd number of shingles fall on it: differing bits never outnumber differing shingles."""
    bits = max(SKETCH_BITS, 1 << len(found).bit_length())
    odd = np.bincount((found & U64(bits - 1)).astype(np.int64), minlength=bits) & 1
    return np.packbits(odd.astype(np.uint8)).tobytes()


def _differing(x: bytes, y: bytes) -> int:
    """The number of bits in which two sketches differ, the longer one folded to the length of the other."""
    a, b = np.frombuffer(x, np.uint8), np.frombuffer(y, np.uint8)
    size = min(len(a), len(b))
    return int(np.bitwise_count(np.bitwise_xor.reduce(np.concatenate((a, b)).reshape(-1, size))).sum(dtype=np.int64))


def _class(found: np.ndarray) -> int | None:
    """The number of the class of all documents with this shingle set."""
    return int((np.add.reduce(mixed(found)) ^ U64(len(found))).view(np.int64)) if len(found) else None


def _described(batches):
    for batch in batches:
        ids, sets = batch.column("doc_id").to_pylist(), [shingles(t) for t in text_bytes(batch.column("text"))]
        values, counts = np.unique(np.concatenate([*sets, np.zeros(0, U64)]), return_counts=True)
        widespread = values[counts >= WIDESPREAD].view(np.int64)
        nodes = list(map(_class, sets))
        yield pa.RecordBatch.from_arrays([
            pa.array([*ids, None], pa.int64()), pa.array([*batch.column("text_key").to_pylist(), None], pa.int64()),
            pa.array([*map(len, sets), None], pa.int64()), pa.array([*nodes, None], pa.int64()),
            pa.array([*map(_sketch, sets), None], pa.binary()), pa.array([None] * len(ids) + [widespread], pa.list_(pa.int64())),
        ], ["doc_id", "text_key", "n_shingles", "node", "sketch", "widespread"])


def signatures(found: np.ndarray, widespread: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The signatures that a set of ascending shingle hashes must show to meet every partner, and their places.

    A place is the number of shingles before the signature; 0 where segments hold several, as one difference may spoil
    the segment on both sides.
    """
    size, out = len(found), []
    flags, content = may_hold(widespread, found), mixed(found + U64(1))
    for band in sorted({_band(size), _band(size * 5 // 4)}):
        if band:
            segment = found >> U64(64 - 2 * band - 1)
            starts = np.flatnonzero(np.concatenate(([True], segment[1:] != segment[:-1])))
        else:
            starts = np.arange(size)
        costly = np.logical_and.reduceat(flags, starts)
        key = (mixed(np.add.reduceat(content, starts) + U64(band)) >> U64(1)) | (costly.astype(U64) << U64(63))
        key = np.sort(key)[: size // (4 if band else 5) + 1]
        out.append((key, np.zeros(len(key), np.int64) if band else np.arange(len(key))))
    return tuple(map(np.concatenate, zip(*out)))


def _band(size: int) -> int:
    return 0 if size < SMALL else (size.bit_length() - 1) // 2


def _signed(texts: DataFrame, widespread) -> DataFrame:
    """(signature, node, size) of each class; ``size`` holds the signature's place above 32 bits for the number of shingles.

    A task writes a class once, however many copies it reads; copies in several tasks repeat its rows.
    """
    def run(batches):
        written = set()
        for batch in batches:
            rows = [(np.zeros(0, U64), np.zeros(0, np.int64), np.zeros(0, np.int64))]
            for found in map(shingles, text_bytes(batch.column("text"))):
                node = _class(found)
                if node is not None and node not in written:
                    written.add(node)
                    keys, places = signatures(found, widespread.value)
                    rows.append((keys, np.full(len(keys), node, np.int64), places << 32 | len(found)))
            keys, nodes, sizes = map(np.concatenate, zip(*rows))
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in (keys.view(np.int64), nodes, sizes)], ["signature", "node", "size"])

    return texts.mapInArrow(run, "signature long, node long, size long")


def _sized(members: DataFrame, side: int) -> DataFrame:
    """``members`` with each column but the signature named for its side of a pair, and ``size`` taken apart."""
    named = members.select("signature", *(F.col(c).alias(f"{c}_{side}") for c in members.columns if c != "signature"))
    size = F.col(f"size_{side}")
    return named.withColumn(f"place_{side}", F.shiftright(size, 32)).withColumn(f"n_{side}", size.bitwiseAND(0xFFFFFFFF)).drop(size)


def _checked(pairs: DataFrame, nodes: DataFrame, docs: DataFrame, job: str) -> DataFrame:
    """Of the class pairs (a, b), those whose whole sets are similar enough."""
    @F.pandas_udf("boolean")
    def possible(n: pd.Series, m: pd.Series, x: pd.Series, y: pd.Series) -> pd.Series:
        return pd.Series([9 * _differing(a, b) for a, b in zip(x, y)], index=n.index, dtype="int64") <= n + m

    side = lambda name: nodes.select(F.col("node").alias(name), *(F.col(c).alias(f"{c}_{name}") for c in ("n", "sketch", "text_key")))
    near = (pairs.join(side("a"), "a").join(side("b"), "b")
            .where("100 * least(n_a, n_b) >= 80 * greatest(n_a, n_b)").where(possible("n_a", "n_b", "sketch_a", "sketch_b")))
    near = stored(near.select("a", "b", "text_key_a", "text_key_b"), job)
    wanted = near.select(F.explode(F.array("text_key_a", "text_key_b")).alias("text_key")).distinct()
    texts = docs.where(may_be_in(wanted, "text_key")).join(wanted, "text_key", "left_semi").dropDuplicates(["text_key"])

    @F.pandas_udf("boolean")
    def similar(x: pd.Series, y: pd.Series) -> pd.Series:
        known, out = (None, None), []
        for a, b in zip(x, y):
            known = known if known[0] == a else (a, shingles(as_bytes(a)))
            other = shingles(as_bytes(b))
            same = len(np.intersect1d(known[1], other, assume_unique=True))
            out.append(100 * same >= 80 * (len(known[1]) + len(other) - same))
        return pd.Series(out, dtype=bool)

    text = lambda name: texts.select(F.col("text_key").alias(f"text_key_{name}"), F.col("text").alias(f"text_{name}"))
    both = near.join(text("a"), "text_key_a").join(text("b"), "text_key_b")
    return stored(both.where(similar("text_b", "text_a")).select("a", "b"), job)


def similar_documents(documents: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, component_id) for every row of ``documents`` (doc_id, text, any others).

    ``component_id`` is the least doc_id that links of at least 80 % shared
    five-word shingles reach.  Texts that are NULL, empty or blank have no
    shingles and form components of their own.  Repeated rows stay; rows
    without a doc_id take part in links but never name a component that has one.
    """
    docs = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.xxhash64("text").alias("text_key"))
    described = stored(docs.mapInArrow(
        _described, "doc_id long, text_key long, n_shingles long, node long, sketch binary, widespread array<long>"), "shingle-sets")
    rows = described.where("n_shingles is not null").drop("widespread")
    nodes = rows.where("node is not null").groupBy("node").agg(
        F.min("text_key").alias("text_key"), F.min("n_shingles").alias("n"), F.min("sketch").alias("sketch"))
    nodes = stored(nodes, "shingle-classes")
    widespread = docs.sparkSession.sparkContext.broadcast(
        key_table(described.select(F.explode("widespread").alias("shingle")), "shingle"))

    # Dealt out once: the summary of each signature and the join with it read the same shuffle.
    signed = _signed(docs.select("text"), widespread).repartition("signature")
    shared = signed.groupBy("signature").agg(
        F.min("node").alias("low"), F.max("node").alias("high"), F.min_by("node", "size").alias("hub"), F.min("size").alias("hub_size"))
    met = stored(signed.join(shared.where("low != high").select("signature", "hub", "hub_size"), "signature"), "signatures")
    hubs = _sized(met.select("signature", "node", "size", "hub", "hub_size"), 1).select(
        "node_1", "place_1", "n_1", F.col("hub_1").alias("node_2"), F.shiftright("hub_size_1", 32).alias("place_2"),
        F.col("hub_size_1").bitwiseAND(0xFFFFFFFF).alias("n_2"))
    pair = F.least("node_1", "node_2").alias("a"), F.greatest("node_1", "node_2").alias("b")
    tried = stored(hubs.where("node_1 != node_2").where(CLOSE).select(*pair).distinct(), "pairs")
    links = _checked(tried, nodes, docs, "links")

    merged = components(links, "components")
    met = met.select("signature", "node", "size").distinct().join(merged, "node", "left")
    met = met.withColumn("component", F.coalesce("component", "node"))
    apart = met.groupBy("signature").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low != high")
    # If a signature stands before this one in both sets, the pair meets there, with fewer differences before it.
    before = Window.partitionBy("node").orderBy(F.shiftright("size", 32), "signature").rowsBetween(-EARLIER, -1)
    met = stored(met.join(apart.select("signature"), "signature").withColumn("earlier", F.collect_list("signature").over(before)), "signatures")
    rest = (_sized(met, 1).join(_sized(met, 2), "signature").where("component_1 < component_2").where(CLOSE)
            .where(~F.arrays_overlap("earlier_1", "earlier_2")).select(*pair).distinct())
    rest = stored(rest.join(tried, ["a", "b"], "left_anti"), "pairs")
    links = links.unionByName(_checked(rest, nodes, docs, "links"))

    merged = components(links, "components")
    named = rows.join(merged, "node", "left").withColumn("component", F.coalesce("component", "node"))
    names = named.where("component is not null").groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return named.join(names, "component", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def similar_document_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of near copies among all documents."""
    return similar_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"))
