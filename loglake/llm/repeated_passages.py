"""Remove every byte that lies in a long string which also occurs elsewhere.

Ranges of windows are grouped by hashes of their bytes, groups of one leave, and
the rest are cut into finer ranges, down to windows of exactly ``LENGTH`` bytes.
Equal groups are then the repeated windows.

The first pass doesn't need all windows.  Every window has an anchor, the
least 16-byte hash in its middle, so equal windows have equal anchors at the
same offset, and an anchor speaks for all windows that chose it.  Two keys of
such a range decide about it:

* the core, the bytes that all possible windows of the range share: if no other
  anchor has the same core, none of the windows is repeated;
* the hull, all bytes of the range's windows: if it occurs twice, all are.

Ranges that neither settles (the edges of repeated passages) are cut into finer
ranges, and at last into single windows, where core and hull are the same.
Groups are only counted, never gathered, so any number of copies may meet.

Passages of over 50 words may be shorter than ``LENGTH``.  They are left in the
text, but documents that have one in common are told apart by winnowing: of the
hashes of ``RUN`` words that fit into ``PASSAGE`` words, each document shows the
least, so two documents with an equal passage show an equal hash.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglake.llm.storage import may_be_in, stored
from loglake.llm.words import U64, joined, text_bytes, word_hashes

LENGTH = 400
GRAM = 16
# Windows that one anchor may speak for, before and after the first cut.
WIDTHS = (300, 50, 1)
# Bytes from the first possible window start to the anchor.
REACH = (LENGTH - GRAM - WIDTHS[0]) // 2 + WIDTHS[0] - 1
# Words of the shortest passage that is always noticed, and of the shortest that may be.
PASSAGE, RUN = 51, 40
_LOW = U64(0xFFFFFFFF)
_FIELDS = "row_key long, low long, high long, anchor long, core long, hull long"


def anchor_ranges(data: np.ndarray) -> np.ndarray:
    """(first window, last window, anchor position) for each run of windows with one anchor."""
    count = len(data) - LENGTH + 1
    if count <= 0:
        return np.zeros((0, 3), np.int64)
    gram = data.astype(U64)
    for size in (1, 2, 4):
        gram = gram[:-size] | (gram[size:] << U64(8 * size))
    gram = (gram[:-8] * U64(0x9E3779B97F4A7C15)) ^ (gram[8:] * U64(0xC2B2AE3D27D4EB4F))
    gram = (gram ^ (gram >> U64(29))) * U64(0xBF58476D1CE4E5B9)
    ranked = (gram & ~_LOW) | np.arange(len(gram), dtype=U64)
    width, first = WIDTHS[0], REACH - WIDTHS[0] + 1
    ranked = ranked[first : first + count + width - 1]
    blocks = np.full(-(-len(ranked) // width) * width, ~U64(0))
    blocks[: len(ranked)] = ranked
    blocks = blocks.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    anchor = (np.minimum(behind[:count], ahead[width - 1 : width - 1 + count]) & _LOW).astype(np.int64)
    starts = np.flatnonzero(np.concatenate(([True], anchor[1:] != anchor[:-1])))
    return np.stack([starts, np.append(starts[1:], count) - 1, anchor[starts]], axis=1)


def _keyed(data: memoryview, low: int, high: int, anchor: int, width: int):
    """The parts, ``width`` windows wide on a grid that hangs on the anchor, of a range of windows."""
    origin = anchor - REACH
    for start in range(origin + (low - origin) // width * width, high + 1, width):
        a, b = max(low, start), min(high, start + width - 1)
        core = data[max(0, start + width - 1) : start + LENGTH]
        yield (a, b, anchor, xxhash.xxh3_64_intdigest(core, start - anchor & 0xFFFF),
               xxhash.xxh3_64_intdigest(data[a : b + LENGTH], a - anchor & 0xFFFF | 0x10000))


def _batch(keys, parts) -> pa.RecordBatch:
    table = np.array(parts, dtype=U64).reshape(-1, 5).view(np.int64)
    return pa.RecordBatch.from_arrays([pa.array(np.array(keys, np.int64)), *(pa.array(c) for c in table.T)],
                                      ["row_key", "low", "high", "anchor", "core", "hull"])


def _ranges(batches):
    for batch in batches:
        keys, parts = [], []
        for key, data in zip(batch.column("row_key").to_pylist(), text_bytes(batch.column("text"))):
            view = memoryview(data)
            for low, high, anchor in anchor_ranges(data).tolist():
                parts += _keyed(view, low, high, anchor, WIDTHS[0])
            keys += [key] * (len(parts) - len(keys))
        yield _batch(keys, parts)


def _finer(width: int):
    def run(batches):
        for batch in batches:
            keys, parts = [], []
            for key, data, ranges in zip(batch.column("row_key").to_pylist(), text_bytes(batch.column("text")),
                                         batch.column("ranges").to_pylist()):
                view = memoryview(data)
                for r in ranges:
                    parts += _keyed(view, r["low"], r["high"], r["anchor"], width)
                keys += [key] * (len(parts) - len(keys))
            yield _batch(keys, parts)

    return run


def _settled(ranges: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The ranges with a repeated hull, and those to look at more closely.

    The latter are one range for each hull of a core that has several: a range
    with a hull of its own may share windows with one whose hull is repeated.
    """
    core = ranges.groupBy("core").count().where("count > 1").select("core")
    kept = stored(ranges.join(core, "core"), "repeated-cores")
    hulls = stored(kept.groupBy("core", "hull").agg(F.count("*").alias("copies"), F.min(F.struct("row_key", "low", "high", "anchor")).alias("one")), "hulls")
    whole = kept.join(hulls.where("copies > 1").select("core", "hull"), ["core", "hull"])
    several = hulls.groupBy("core").count().where("count > 1").select("core")
    return (stored(whole.select("row_key", "low", "high"), "repeated-ranges"),
            stored(hulls.join(several, "core").select("one.*"), "unclear-ranges"))


def passage_marks(data: np.ndarray) -> np.ndarray:
    """The least hash of ``RUN`` words in each passage of ``PASSAGE`` words of a text's bytes, every one once."""
    words = word_hashes(data)
    if len(words) < PASSAGE:
        return words[:0]
    runs = joined(joined(words, range(8)), range(0, RUN, 8))
    return np.unique(np.lib.stride_tricks.sliding_window_view(runs, PASSAGE - RUN + 1).min(axis=1))


def _marks(batches):
    for batch in batches:
        marks = [passage_marks(t) for t in text_bytes(batch.column("text"))]
        keys = np.repeat(batch.column("row_key").to_numpy(), [len(m) for m in marks])
        yield pa.RecordBatch.from_arrays([pa.array(keys, pa.int64()), pa.array(np.concatenate([*marks, np.zeros(0, U64)]).view(np.int64))], ["row_key", "mark"])


def _sharing(docs: DataFrame) -> DataFrame:
    """``row_key`` of the documents with a passage that another document has too."""
    marks = stored(docs.select("row_key", "text").mapInArrow(_marks, "row_key long, mark long"), "passage-marks")
    shared = stored(marks.groupBy("mark").agg(F.min("row_key").alias("a"), F.max("row_key").alias("b")).where("a < b").select("mark"), "shared-marks")
    return stored(marks.where(may_be_in(shared, "mark")).join(shared, "mark").select("row_key").distinct(), "sharing-documents")


def _listed(ranges: DataFrame, *fields: str) -> DataFrame:
    return ranges.groupBy("row_key").agg(F.collect_list(F.struct(*fields)).alias("ranges"))


def _cut(keep_text: bool):
    names = ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "shares_passage", "kept"][: 6 + keep_text]
    types = [pa.int64()] * 4 + [pa.string(), pa.int32(), pa.binary()]

    def run(batches):
        for batch in batches:
            rows = []
            for key, data, ranges, shares in zip(batch.column("doc_id").to_pylist(), text_bytes(batch.column("text")),
                                                 batch.column("ranges").to_pylist(), batch.column("shares").to_pylist()):
                edges = np.zeros(len(data) + 1, np.int64)
                for r in ranges or ():
                    edges[r["low"]] += 1
                    edges[r["high"] + LENGTH] -= 1
                gone = np.cumsum(edges[:-1]) > 0
                kept = data[~gone].tobytes()
                rows.append((key, len(data), int(gone.sum()), int((np.diff(gone.view(np.int8), prepend=0) == 1).sum()),
                             hashlib.sha256(kept).hexdigest(), shares or 0, kept))
            columns = list(zip(*rows)) or [()] * 7
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t, _ in zip(columns, types, names)], names)

    return run


def without_repeats(documents: DataFrame, keep_text: bool = True) -> DataFrame:
    """(doc_id, n_bytes, n_removed, n_spans, kept_sha256, shares_passage, kept) for every row of ``documents`` (doc_id, text, any others).

    ``kept`` holds a text's UTF-8 bytes without those in a repeated string of
    ``LENGTH`` bytes, wherever the other copy is.  A NULL text is empty; a text
    shorter than ``LENGTH`` stays whole; repeated rows are copies of each other.

    ``shares_passage`` is 1 if another document has a passage of over 50 words
    of this one, also if it is too short to be cut out, and 0 if none has as
    much as ``RUN`` words of it in a row; letter case and white space don't count.
    """
    docs = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.xxhash64("doc_id", "text").alias("row_key"))
    ranges = stored(docs.select("row_key", "text").mapInArrow(_ranges, _FIELDS), "anchors")
    found = None
    for width in (*WIDTHS[1:], None):
        whole, unclear = _settled(ranges)
        found = whole if found is None else found.unionByName(whole)
        if width:
            texts = docs.where(may_be_in(unclear, "row_key")).join(_listed(unclear, "low", "high", "anchor"), "row_key")
            ranges = stored(texts.mapInArrow(_finer(width), _FIELDS), "finer-ranges")
    sharing = _sharing(docs)
    touched = may_be_in(found.select("row_key").unionByName(sharing), "row_key")
    notes = _listed(found, "low", "high").join(sharing.withColumn("shares", F.lit(1)), "row_key", "full")
    some = docs.where(touched).join(notes, "row_key", "left")
    rest = docs.where(~touched).withColumns({c: F.lit(None).cast(some.schema[c].dataType) for c in ("ranges", "shares")})
    fields = "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, shares_passage int" + ", kept binary" * keep_text
    return some.unionByName(rest).mapInArrow(_cut(keep_text), fields)


def corpus_without_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What is left of each document when strings that occur elsewhere are cut out."""
    return without_repeats(spark.read.parquet(f"{sf_dir}/documents.parquet"), keep_text=False)
