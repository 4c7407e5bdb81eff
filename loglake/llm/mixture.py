"""Mix sources to target weights by Poisson replication.

Each document is repeated as often as a Poisson variable with the mean
repetition rate of its source says, so the expected share of every source is its
weight, and small sources are repeated rather than large ones cut.  The variable
is the inverse of the Poisson distribution at a number hashed from the document
and a seed: the same input gives the same mixture, wherever and how often tasks
run.  All of it is DataFrame expressions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loglake.llm.storage import set_apart, stored

SEED = 17
# Source weights are proportional to (documents of the source) ** BALANCE.
BALANCE = 0.5
# Larger means are the sum of equal parts up to this size, whose probabilities don't vanish.
PART_MEAN = 200.0


def hashed_uniform(seed: int, *columns: str | Column) -> Column:
    """A number in (0, 1) that depends on the columns and the seed alone."""
    return (F.shiftrightunsigned(F.xxhash64(F.lit(seed), *columns), 12) + F.lit(0.5)) / F.lit(float(1 << 52))


def poisson(mean: Column, uniform: Callable[[Column], Column]) -> Column:
    """The least k whose Poisson probability of at most k reaches ``uniform``, a number for each part of the mean."""
    parts = F.greatest(F.lit(1), F.ceil(mean / PART_MEAN)).cast("int")
    mean = mean / parts
    steps = F.sequence(F.lit(1), (mean + 12 * F.sqrt(mean) + 20).cast("int"))

    def one(part: Column) -> Column:
        reach = uniform(part)
        start = F.struct(F.exp(-mean).alias("term"), F.exp(-mean).alias("total"), F.lit(0).alias("k"))

        def step(state: Column, k: Column) -> Column:
            term = state["term"] * mean / k
            return F.when(state["total"] >= reach, state).otherwise(
                F.struct(term.alias("term"), (state["total"] + term).alias("total"), k.alias("k")))

        return F.aggregate(steps, start, step, lambda state: state["k"])

    return F.aggregate(F.sequence(F.lit(1), parts), F.lit(0), lambda total, part: total + one(part))


def repetition_rates(documents: DataFrame, weights: DataFrame | None = None, size: float = 1.0) -> DataFrame:
    """(source, rate): how often a document of each source is repeated on average.

    ``weights`` (source, weight) are scaled to sum to one over the sources that
    have documents; a source without a positive weight gets none.  Without them
    larger sources weigh more, but less than in proportion.  ``size`` is the
    expected size of the mixture in units of the input.
    """
    counts = documents.groupBy("source").agg(F.count("*").alias("documents"))
    if weights is None:
        counts = counts.withColumn("weight", F.pow("documents", F.lit(BALANCE)))
    else:
        given = weights.groupBy(F.col("source").alias("_source")).agg(F.greatest(F.max("weight"), F.lit(0)).cast("double").alias("weight"))
        counts = counts.join(given, F.col("source").eqNullSafe(F.col("_source")), "left").fillna(0.0, ["weight"])
    total = counts.agg(F.sum("documents").alias("all_documents"), F.sum("weight").alias("all_weights"))
    rate = size * F.col("weight") / F.col("all_weights") * F.col("all_documents") / F.col("documents")
    return counts.join(F.broadcast(total)).select("source", F.coalesce(F.when(F.col("all_weights") > 0, rate), F.lit(0.0)).alias("rate"))


def mix(documents: DataFrame, weights: DataFrame | None = None, size: float = 1.0, seed: int = SEED) -> DataFrame:
    """``documents`` (doc_id, text, source, any others), each repeated for its source's rate, in random order.

    NULL is a source like any other.  Repeated input rows are repeated alike.
    Other columns stay, whatever their names.
    The order is that of the output's partitions and their rows.
    """
    rates = stored(repetition_rates(documents, weights, size), "rates")  # its size then tells Spark whether to broadcast it
    rates = rates.select(F.col("source").alias("_source"), F.col("rate").alias("_rate"))
    docs, together = set_apart(documents, "doc_id", "text", "source")
    docs = docs.join(rates, docs["source"].eqNullSafe(F.col("_source")))
    copies = poisson(F.col("_rate"), lambda part: hashed_uniform(seed, part, "doc_id", F.crc32("text")))
    docs = docs.withColumn("_copies", copies).where("_copies > 0")
    docs = docs.withColumn("_copy", F.explode(F.sequence(F.lit(1), "_copies")))
    place = F.xxhash64(F.lit(seed + 1), "doc_id", "_copy", F.crc32("text"))
    docs = docs.withColumn("_place", place)
    return together(docs.repartition("_place").sortWithinPartitions("_place"))


def mixed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents mixed so that no source rules the mixture."""
    return mix(spark.read.parquet(f"{sf_dir}/documents.parquet"))
