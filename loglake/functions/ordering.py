"""Order within a key, without bringing all rows of a key into one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loglake.workspace import checkpointed


def passed_before(df: DataFrame, key: str, order: list[str], mark: Column, out: str) -> DataFrame:
    """``out``: how many rows of the same ``key`` that come earlier by ``order`` are marked.

    A range sort cuts a key with many rows into several parts.  Marks are
    counted within each part, and a part adds those of the parts before it, of
    which there is one number each.
    """
    rows = df.withColumn("_mark", F.coalesce(mark, F.lit(False)).cast("long"))
    rows = rows.repartitionByRange(key, *order).sortWithinPartitions(key, *order)
    # The ids hold the part in their upper bits; they depend on the sort's partitions, so the sorted rows are stored.
    rows = checkpointed(rows.withColumn("_id", F.monotonically_increasing_id())).withColumn("_part", F.shiftrightunsigned("_id", 33))
    earlier = Window.rowsBetween(Window.unboundedPreceding, -1)
    parts = rows.groupBy(key, "_part").agg(F.sum("_mark").alias("_marks"))
    before = F.coalesce(F.sum("_marks").over(earlier.partitionBy(key).orderBy("_part")), F.lit(0))
    parts = parts.select(key, "_part", before.alias("_before"))
    within = F.coalesce(F.sum("_mark").over(earlier.partitionBy(key, "_part").orderBy("_id")), F.lit(0))
    found = rows.withColumn("_within", within).join(parts, [key, "_part"])
    return found.withColumn(out, F.col("_before") + F.col("_within")).select(*df.columns, out)
