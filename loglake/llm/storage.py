"""Intermediate tables, columns set apart, bounded bit tables of keys, and connected components."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglake.workspace import run_dir

# Bits of a key table: 2 MB, whatever the number of keys.
KEY_BITS = 24


def stored(df: DataFrame, job: str) -> DataFrame:
    """``df`` written to the shared folder and read back: lineage ends here, and its size is known."""
    path = run_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def set_apart(table: DataFrame, *used: str) -> tuple[DataFrame, Callable[..., DataFrame]]:
    """``table`` with the columns ``used`` and one that holds all others, and a function that takes them out again.

    What an operator adds in between can't clash with the table's own columns.
    The function keeps the columns that it is given as further arguments, which
    then replace those of the same name.
    """
    others = [c for c in table.columns if c not in used]
    rows = table.select(*used, *([F.struct(*(F.col(f"`{c}`") for c in others)).alias("_others")] if others else []))

    def together(rows: DataFrame, *added: str) -> DataFrame:
        return rows.select(*(F.col(c) if c in used else F.col("_others")[c].alias(c) for c in table.columns if c not in added), *added)

    return rows, together


def key_table(keys: DataFrame, column: str) -> np.ndarray:
    """A table of ``2**KEY_BITS`` bits in which the bit of every 64-bit key of ``column`` is set.

    It says "absent" only of absent keys, so it may spare a shuffle but never
    decides alone; with more keys it says so less often.
    """
    bit = F.shiftrightunsigned(F.col(column), 64 - KEY_BITS)
    words = (keys.where(F.col(column).isNotNull()).groupBy(F.shiftright(bit, 6).alias("word"))
             .agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), (bit % 64).cast("int"))).alias("bits")).toPandas())
    table = np.zeros(1 << (KEY_BITS - 6), np.uint64)
    table[words["word"].to_numpy(np.int64)] = words["bits"].to_numpy(np.int64).view(np.uint64)
    return table


def may_hold(table: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """For each unsigned key: whether its bit is set."""
    bit = keys >> np.uint64(64 - KEY_BITS)
    return (table[(bit >> np.uint64(6)).astype(np.int64)] >> (bit & np.uint64(63)) & np.uint64(1)).astype(bool)


def may_be_in(keys: DataFrame, column: str) -> Column:
    """A condition on 64-bit ``column`` that holds for all rows with a key in ``keys`` and few others.

    Filtering by it before a join spares the shuffle of rows that can't match.
    """
    table = keys.sparkSession.sparkContext.broadcast(key_table(keys, column))

    @F.pandas_udf("boolean")
    def listed(values: pd.Series) -> pd.Series:
        return pd.Series(may_hold(table.value, values.fillna(0).to_numpy(np.int64).view(np.uint64)))

    return listed(column)


def components(edges: DataFrame, job: str) -> DataFrame:
    """(node, component) of every node of the ``edges`` (a, b): the least node that links reach.

    Alternates two star steps until nothing changes: neighbours above a node
    move to its least neighbour, then neighbours below it do.  The number of
    passes grows with the logarithm of the longest chain; no task needs all
    neighbours of a node.
    """
    edges = stored(edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), job)
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        upper = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        upper = upper.unionByName(least.where("least < a").select("a", F.col("least").alias("b"))).distinct()
        upper = stored(upper, job)
        least = upper.groupBy("a").agg(F.min("b").alias("least"))
        lower = upper.join(least, "a").where("b > least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        edges = stored(lower.unionByName(least.select("a", F.col("least").alias("b"))).distinct(), job)
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
        before = now
