"""Find and redact personal data with patterns and boosted trees.

Generators with high recall propose spans: mail addresses, IP addresses, card
and phone numbers, and long tokens with digits (keys, passwords).  Spans whose
format checks out (card checksum, number ranges) or that follow a cue word
(``password =``) are always taken.  Gradient
boosted trees, fitted on the proposals whose checks or neighbouring words settle
what they are, judge the rest by their format and context; for each kind the
least score that was precise enough on proposals kept for calibration selects.

All of it is DataFrame expressions and Spark's own trees.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loglake.llm.storage import set_apart, stored

# Patterns start where a run of their first characters starts or where the last match ended, and never step back
# into a run: they find what plain ones find, in time proportional to the text.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    "secret": r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*+[0-9])[A-Za-z0-9+/_-]{16,}+",
}
KINDS = tuple(PATTERNS)
CHECKED = KINDS[:4]
SMALL_NUMBER = "0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])"
CUE = r"(?i)(?:password|passwd|pwd|token|secret|key)[\x20\"'=:]*$"
# Words and short numbers joined by signs, as in paths, dates and hyphenated names.
JOINED_WORDS = r"^(?:[/_+-]*+(?:[A-Z]?[a-z]++|[0-9]{1,8}+)(?![A-Za-z0-9]))++[/_+-]*+$"
# Proposals that the trees are fitted on, at most (chosen by hash); all other settled ones calibrate them.
TRAINING_ROWS = 20_000
PRECISION = 0.95
FEATURES = ("length", "digits", "capitals", "signs", "variety", "assigned", "spoken", "opens", "closes")


def _passes_luhn(digits: Column) -> Column:
    def add(total: Column, place: Column) -> Column:
        digit = F.substring(digits, -place, F.lit(1)).cast("int")
        twice = F.when(digit > 4, digit * 2 - 9).otherwise(digit * 2)
        return total + F.when(place % 2 == 0, twice).otherwise(digit)

    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add) % 10 == 0


def _is_valid(kind: Column, match: Column) -> Column:
    digits = F.regexp_replace(match, "[^0-9]", "")
    size = F.length(digits)
    return (F.when(kind == "email", True)
            .when(kind == "ip", match.rlike(rf"^{SMALL_NUMBER}(?:\.{SMALL_NUMBER}){{3}}$"))
            .when(kind == "card", F.when(size.between(12, 19), _passes_luhn(digits)).otherwise(False))
            .when(kind == "phone", size.between(9, 15)).otherwise(False))


def _is_no_secret(match: Column) -> Column:
    return match.rlike(JOINED_WORDS) | (match.rlike("^[0-9]++$") & _is_valid(F.lit("card"), match))


def _share(match: Column, other: str) -> Column:
    return F.length(F.regexp_replace(match, other, "")) / F.length(match)


def proposals(texts: DataFrame) -> DataFrame:
    """Spans (key, kind, low, high, match, valid, label) and their features in ``texts`` (key, text); code points, end exclusive.

    ``label`` is 1 or 0 where a format check or a cue word settles what a span is, else NULL.
    """
    text = F.col("text")
    found = F.array(*(F.struct(F.lit(kind).alias("kind"), F.split(text, p, -1).alias("gaps"),
                               F.regexp_extract_all(text, F.lit(p), F.lit(0)).alias("matches"))
                      for kind, p in PATTERNS.items()))
    by_kind = texts.where(text.rlike("[@0-9]")).select("key", F.explode(found).alias("f")).select("key", "f.*").where("size(matches) > 0")
    each = by_kind.select("key", "kind", F.posexplode(F.arrays_zip("gaps", "matches", F.slice("gaps", F.lit(2), F.size("gaps")).alias("after"))))
    each = each.where("col.matches is not null").select(
        "key", "kind", "pos", F.char_length("col.gaps").alias("gap"), F.col("col.matches").alias("match"),
        F.expr("right(col.gaps, 24)").alias("before"), F.expr("left(col.after, 1)").alias("next")).distinct()
    so_far = Window.partitionBy("key", "kind").orderBy("pos")
    high = F.sum(F.col("gap") + F.char_length("match")).over(so_far)
    each = each.withColumn("high", high).withColumn("low", F.col("high") - F.char_length("match"))
    match = F.col("match")
    valid = _is_valid(F.col("kind"), match)
    settled = F.when(F.col("kind").isin(*CHECKED), valid).when(F.col("before").rlike(CUE), True).when(_is_no_secret(match), False)
    return each.select(
        "key", "kind", "low", "high", "match", valid.alias("valid"), settled.cast("double").alias("label"),
        F.char_length("match").cast("double").alias("length"), _share(match, "[^0-9]").alias("digits"),
        _share(match, "[^A-Z]").alias("capitals"), _share(match, "[A-Za-z0-9]").alias("signs"),
        (F.size(F.array_distinct(F.split(match, ""))) / F.length(match)).alias("variety"),
        F.col("before").rlike("[=:][\\x20\"']*$").cast("double").alias("assigned"),
        _share(match, "(?i)[^aeiou]").alias("spoken"),
        F.col("before").rlike("(^|[\\s\"'(<])$").cast("double").alias("opens"),
        F.col("next").rlike("^($|[\\s\"')>.,;])").cast("double").alias("closes"))


def added(found: DataFrame) -> DataFrame:
    """Of the proposals of kinds without a check, those after a cue word, and those that the trees select if there is enough to learn from.

    Card numbers, paths and hyphenated words without a cue word are no secrets;
    they show how precise each score is.
    """
    known = found.where("label is not null")
    unchecked = found.where(~F.col("kind").isin(*CHECKED))
    cued = unchecked.where("label = 1").select("key", "kind", "low", "high")
    sizes = {(r["kind"], r["label"]): r["count"] for r in known.groupBy("kind", "label").count().collect()}
    if min(sum(n for (_, label), n in sizes.items() if label == known_as) for known_as in (0.0, 1.0)) < 20:
        return cued
    # Each kind and label has an equal part in the fitting, however common it is, and at least half its rows stay for calibration.
    part = F.coalesce(*(F.when((F.col("kind") == kind) & (F.col("label") == label), F.lit(min(0.5, TRAINING_ROWS / len(sizes) / n)))
                        for (kind, label), n in sorted(sizes.items())))
    fitted = F.pmod(F.xxhash64("key", "low", "kind"), F.lit(1 << 30)) < part * (1 << 30)
    vectors = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    rows = vectors.transform(known.withColumn("fitted", fitted))
    trees = GBTClassifier(maxIter=10, maxDepth=4, seed=1).fit(rows.where("fitted").select("features", "label").coalesce(8))
    score = vector_to_array("probability")[1]

    judged = trees.transform(rows.where(~F.col("fitted") & ~F.col("kind").isin(*CHECKED))).select("kind", "label", F.floor(score * 50).alias("step"))
    steps = judged.groupBy("kind", "step").agg(F.sum("label").alias("right"), F.count("*").alias("all")).collect()
    limits = {}
    for kind in set(KINDS) - set(CHECKED):
        right = rows_above = 0
        for r in sorted((r for r in steps if r["kind"] == kind), key=lambda r: -r["step"]):
            right, rows_above = right + r["right"], rows_above + r["all"]
            if right >= PRECISION * rows_above:
                limits[kind] = max(0.5, r["step"] / 50)
    if not limits:
        return cued
    limit = F.coalesce(*(F.when(F.col("kind") == k, F.lit(v)) for k, v in sorted(limits.items())))
    return cued.unionByName(trees.transform(vectors.transform(unchecked.where("label is null"))).where(score >= limit).select(*cued.columns))


def personal_spans(documents: DataFrame) -> DataFrame:
    """``documents`` (text, any others) with ``checked`` and ``spans``: arrays of (low, rank, kind, high), in text order.

    ``checked`` has the spans that patterns and checks settle, ``spans`` those
    and what the trees add.  A NULL or empty text has none.  Both replace
    columns of these names; other columns stay.
    """
    docs, together = set_apart(documents, "text")
    docs = docs.withColumn("_key", F.xxhash64("text"))
    found = stored(proposals(docs.select(F.col("_key").alias("key"), "text")), "proposals")
    spans = found.where("valid").select("key", "kind", "low", "high", F.lit(True).alias("sure")).unionByName(
        added(found).withColumn("sure", F.lit(False)))
    rank = F.array_position(F.array(*map(F.lit, KINDS)), F.col("kind"))
    span = F.struct("low", rank.alias("rank"), "kind", "high")
    lists = spans.groupBy("key").agg(F.array_sort(F.collect_list(F.when(F.col("sure"), span))).alias("checked"),
                                     F.array_sort(F.collect_list(span)).alias("spans"))
    lists = stored(lists, "spans").withColumnRenamed("key", "_key")
    none = F.array().cast(lists.schema["spans"].dataType)
    return together(docs.join(lists, "_key", "left").withColumns({c: F.coalesce(c, none) for c in ("checked", "spans")}), "checked", "spans")


def redacted(text: str | Column, spans: str | Column) -> Column:
    """The text with ``<kind>`` in place of each span; of overlapping ones the first names what they cover."""
    text, spans = (F.col(c) if isinstance(c, str) else c for c in (text, spans))
    start = F.struct(F.lit(0).cast("long").alias("at"), F.array().cast("array<string>").alias("parts"))

    def cut(state: Column, span: Column) -> Column:
        gap = F.substring(text, (state["at"] + 1).cast("int"), (span["low"] - state["at"]).cast("int"))
        mark = F.concat(gap, F.lit("<"), span["kind"], F.lit(">"))
        return F.struct(F.greatest(state["at"], span["high"]).alias("at"),
                        F.when(span["low"] >= state["at"], F.concat(state["parts"], F.array(mark))).otherwise(state["parts"]).alias("parts"))

    done = lambda state: F.concat(F.array_join(state["parts"], ""), F.substring(text, (state["at"] + 1).cast("int"), F.char_length(text)))
    return F.when(F.size(spans) == 0, text).otherwise(F.aggregate(spans, start, cut, done))


def _written(spans: str) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["low"], s["high"])), ",")


def document_personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The personal data of every document: counts by kind, a digest of the checked spans, and all spans."""
    docs = personal_spans(spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text"))
    count = lambda kind: F.size(F.filter("checked", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return docs.select("doc_id", *map(count, CHECKED), F.sha2(_written("checked"), 256).alias("base_sha256"), _written("spans").alias("spans"))
