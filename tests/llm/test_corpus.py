"""Corpus operators against brute force, round trips and planted cases, on small made-up rows with odd ones among them."""

from __future__ import annotations

import hashlib
import itertools
import math
import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from loglake.llm import decontamination, fingerprints, jaccard_join, language_id, mixture, personal_data, repeated_passages
from loglake.llm import toxicity, web_archive
from loglake.llm.storage import components

WORDS = [a + b for a in ("ka", "lo", "mi", "nu", "pe", "ra", "Si", "to") for b in ("ba", "de", "fi", "go", "hu", "é", "zz")]


def prose(seed: int, size: int) -> str:
    return " ".join(random.Random(seed).choices(WORDS, k=size))


def edited(text: str, seed: int, changes: int) -> str:
    words, rng = text.split(" "), random.Random(seed)
    for _ in range(changes):
        words[rng.randrange(len(words))] = rng.choice(WORDS)
    return " ".join(words)


@pytest.fixture(scope="module")
def texts():
    """Copies, near copies, short, blank, empty and missing texts."""
    rows = [prose(k, 5 + 17 * k % 400) for k in range(40)]
    rows += [edited(rows[k % 8], k, k % 12) for k in range(60)] + [rows[3], rows[3], rows[5] + " " + rows[6]]
    return rows + [None, "", " \t\n", "one", "One", "a b c d", "a b c d e", "x" * 900, "x" * 900 + "y"]


@pytest.fixture(scope="module")
def documents(spark, texts):
    return spark.createDataFrame([(10 + k, t, "s1", k) for k, t in enumerate(texts)], "doc_id long, text string, source string, key long")


def shingle_set(text):
    words = re.findall(r"[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_similar_documents_match_brute_force(documents, texts):
    sets = [shingle_set(t) for t in texts]
    group = list(range(len(sets)))
    for i, x in enumerate(sets):
        for j in range(i):
            if x and 100 * len(x & sets[j]) >= 80 * len(x | sets[j]):
                group = [min(group[i], group[j]) if g in (group[i], group[j]) else g for g in group]
    want = {10 + i: (len(s), 10 + group[i]) for i, s in enumerate(sets)}
    got = {r[0]: (r[1], r[2]) for r in jaccard_join.similar_documents(documents).collect()}
    assert got == want


def test_components_follow_long_chains(spark):
    chain = spark.range(1, 60).select(F.col("id").alias("a"), (F.col("id") - 1).alias("b")).where("a != 30")
    found = {r["node"]: r["component"] for r in components(chain, "test-components").collect()}
    assert found == {n: 0 if n < 30 else 30 for n in range(60)}


def test_repeated_strings_match_brute_force(documents, texts):
    size, seen = repeated_passages.LENGTH, {}
    data = [(t or "").encode() for t in texts]
    for d in data:
        for i in range(len(d) - size + 1):
            seen[d[i:i + size]] = seen.get(d[i:i + size], 0) + 1
    out = {r["doc_id"]: r for r in repeated_passages.without_repeats(documents).collect()}
    assert len(out) == len(texts)
    for k, d in enumerate(data):
        gone = np.zeros(len(d), bool)
        for i in range(len(d) - size + 1):
            if seen[d[i:i + size]] > 1:
                gone[i:i + size] = True
        kept = bytes(b for b, g in zip(d, gone) if not g)
        r = out[10 + k]
        assert (r["n_bytes"], r["n_removed"], bytes(r["kept"])) == (len(d), int(gone.sum()), kept)
        assert r["kept_sha256"] == hashlib.sha256(kept).hexdigest()


def test_passages_too_short_to_cut_are_noticed_in_both_documents(spark):
    passages = {size: prose(700 + size, size) for size in (39, 51, 60)}
    assert all(len(p.encode()) < repeated_passages.LENGTH for p in passages.values())
    rows = [(10 * size + k, f"{prose(10 * size + k, 30 * k)} {p} {prose(size + k, 45)}") for size, p in passages.items() for k in range(2)]
    rows += [(1, prose(1, 300)), (2, None), (3, f"{prose(3, 45)} {prose(3, 45)}"), (4, prose(4, 60)), (4, prose(4, 60))]
    found = repeated_passages.without_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert len(found) == len(rows)
    assert {r["doc_id"] for r in found if r["shares_passage"]} == {510, 511, 600, 601}
    assert all(r["n_removed"] == 0 for r in found if r["shares_passage"])


def test_leaks_tolerate_changed_words(spark):
    items = [(k, prose(900 + k, 15 + k)) for k in range(12)] + [(50, "lone pair"), (51, None), (52, "")]
    clean = [(k, prose(k, 200)) for k in range(30)]
    quotes = [(100 + k, f"{prose(k, 40)} {' '.join(w if i % 7 else 'changed' for i, w in enumerate(t.split()))} {prose(k, 9)}")
              for k, t in items[:12]] + [(150, "a lone pair of"), (151, None)]
    found = decontamination.leaks(spark.createDataFrame(clean + quotes, "doc_id long, text string"),
                                  spark.createDataFrame(items, "item_id long, text string"))
    assert {(r["doc_id"], r["item_id"]) for r in found.collect()} == {(100 + k, k) for k in range(12)} | {(150, 50)}


def allowed(size):
    """All ways to change as many words of an item, or of a window of it, as a leak may have changed."""
    width = min(size, decontamination.WINDOW)
    return width, itertools.combinations(range(width), width - math.ceil(decontamination.SHARE * width))


@pytest.mark.parametrize("size", range(1, 20))
def test_some_mask_survives_every_allowed_change(size):
    width, patterns = allowed(size)
    picks = [{at + m for m in mask} for mask in decontamination.masks_of(size) for at in range(width - mask[-1])]
    assert all(any(pick.isdisjoint(changed) for pick in picks) for changed in patterns)


def test_leaks_match_brute_force(spark):
    # Items of small sizes, quoted with every allowed change and with one change more, and odd rows that share an id.
    items = {size: [f"i{size}w{k}" for k in range(size)] for size in (1, 4, 5, 7, 9, 10, 13)} | {20: ["same"] * 20}
    docs = [(None, "i7w0 " * 9), (1, None), (1, ""), (1, " ".join(items[5])), (1, " ".join(items[5])), (2, "same " * 300), (3, "same " * 10)]
    for size in (4, 5, 7, 9, 10, 13):
        for changed in allowed(size)[1]:
            more = {*changed, next(k for k in range(size) if k not in changed)}
            docs += [(len(docs) + n, " ".join(["before", *("x" if k in c else w.upper() for k, w in enumerate(items[size])), "after"]))
                     for n, c in enumerate((changed, more))]

    def agreeing(text, item):
        width, pad = min(len(item), decontamination.WINDOW), [None] * len(item)
        words = pad + (text or "").lower().split() + pad
        most = max(sum(words[at + k] == item[low + k] for k in range(width))
                   for low in range(len(item) - width + 1) for at in range(len(words) - width + 1))
        return most if most >= decontamination.SHARE * width else 0

    want = {}
    for key, text in docs:
        for size, item in items.items():
            if n := agreeing(text, item):
                want[key, size] = max(n, want.get((key, size), 0))
    found = decontamination.leaks(spark.createDataFrame(docs, "doc_id long, text string").withColumn("item_id", F.lit("another")),
                                  spark.createDataFrame([(k, " ".join(w)) for k, w in items.items()], "item_id long, text string"))
    assert {(r["doc_id"], r["item_id"]): r["agreeing_words"] for r in found.collect()} == want


BASE = (("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"), ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"),
        ("card", r"[0-9]([\x20-]?[0-9])+"), ("phone", r"\+[0-9][\x20().0-9-]+[0-9]"))


def settled(kind, match):
    digits = re.sub("[^0-9]", "", match)
    twice = [int(c) * (1 + k % 2) for k, c in enumerate(reversed(digits))]
    return {"email": True, "ip": kind == "ip" and all(int(p) < 256 for p in match.split(".")), "phone": 9 <= len(digits) <= 15,
            "card": 12 <= len(digits) <= 19 and sum(n - 9 * (n > 9) for n in twice) % 10 == 0}[kind]


def test_checked_spans_match_plain_patterns(spark):
    # Made-up fragments of addresses and numbers, thrown together at random.
    parts = list("ab1234 5.-+@()é😀") + ["@a.b", "1.2.3.4", "4111 1111 1111 1111", "+1 (988) 555-2485", "password=b7db7aa4a5fcc78305"]
    rng = random.Random(3)
    rows = [(k, "".join(rng.choices(parts, k=rng.randint(0, 40)))) for k in range(600)] + [(700, None), (701, "7" * 50_000), (702, "")]
    found = personal_data.personal_spans(spark.createDataFrame(rows, "doc_id long, text string"))
    got = {r[0]: [(s["low"], s["kind"], s["high"]) for s in r[1]] for r in found.select("doc_id", "checked").collect()}
    for key, text in rows:
        want = sorted((m.start(), rank, kind, m.end()) for rank, (kind, p) in enumerate(BASE)
                      for m in re.finditer(p, text or "") if settled(kind, m[0]))
        assert got[key] == [(low, kind, high) for low, _, kind, high in want]


def test_redaction_replaces_spans(spark):
    rows = [(1, "é mail me@site.example.com or +1 (988) 555-2485."), (2, "nothing"), (3, None)]  # made-up contacts
    found = personal_data.personal_spans(spark.createDataFrame(rows, "doc_id long, text string"))
    out = {r[0]: r[1] for r in found.select("doc_id", personal_data.redacted("text", "checked")).collect()}
    assert out == {1: "é mail <email> or <phone>.", 2: "nothing", 3: None}


def made_up_key(seed):
    return hashlib.sha1(str(seed).encode()).hexdigest()


def secrets_in(spark, texts):
    found = personal_data.personal_spans(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    return {r[0]: [texts[r[0]][s["low"]:s["high"]] for s in r[1] if s["kind"] == "secret"] for r in found.select("doc_id", "spans").collect()}


def test_secrets_after_a_cue_word_need_no_examples(spark):
    key = made_up_key(0)
    assert secrets_in(spark, [f"password = {key}", "nothing"]) == {0: [key], 1: []}


def test_secrets_are_found_among_any_number_of_numbers(spark, monkeypatch):
    # Made-up keys; few of them beside the numbers, of which the trees see a small part.
    monkeypatch.setattr(personal_data, "TRAINING_ROWS", 200)
    keys = [made_up_key(k) for k in range(80)]
    texts = [f"token = {k}" for k in keys[:60]] + [f"see {k} there" for k in keys[60:]]
    texts += [", ".join(str(n) for n in range(start, start + 1000)) for start in range(1000, 41_000, 1000)]
    assert secrets_in(spark, texts) == {k: keys[k:k + 1] for k in range(len(texts))}


def test_only_precise_scores_select_secrets(spark):
    # Made-up keys; as many paths and names look like them to trees that know only numbers as a contrast.
    keys = [made_up_key(k) for k in range(80)]
    plain = [f"{'-'.join(prose(k, 4).replace('é', 'e').lower().split())}-{k}" for k in range(200)]
    texts = [f"token = {k}" for k in keys[:60]] + [f"see {k} there" for k in keys[60:]]
    texts += [f"see {p} there" for p in plain] + [f"see {p.replace('-', '/')}/x9z there" for p in plain[:20]] + ["4111111111111111", "1 22 333"]
    assert secrets_in(spark, texts) == {k: keys[k:k + 1] for k in range(len(texts))}


def test_mixture_meets_weights_and_repeats_exactly(spark):
    docs = spark.range(6000).select(F.col("id").alias("doc_id"), F.lit("t").alias("text"), F.lit(1).alias("rate"),
                                    F.when(F.col("id") % 10 == 0, "small").when(F.col("id") % 10 > 1, "large").alias("source"))
    weights = spark.createDataFrame([("small", 1.0), ("large", 1.0), (None, 2.0), ("absent", 9.0)], "source string, weight double")
    out = mixture.mix(docs, weights)
    assert out.columns == docs.columns
    shares = {r["source"]: r["count"] / 6000 for r in out.groupBy("source").count().collect()}
    assert shares == pytest.approx({"small": 0.25, "large": 0.25, None: 0.5}, abs=0.03)
    count = lambda df: sorted(map(tuple, df.groupBy("doc_id").count().collect()))
    assert count(out) == count(mixture.mix(docs.repartition(7), weights))
    assert mixture.mix(docs.limit(0)).count() == 0


def test_poisson_has_its_mean_and_variance(spark):
    for mean in (0.3, 40.0, 700.0):
        drawn = mixture.poisson(F.lit(mean), lambda part: mixture.hashed_uniform(1, part, "id"))
        average, variance = spark.range(20_000).select(drawn.alias("k")).agg(F.avg("k"), F.var_samp("k")).first()
        assert average == pytest.approx(mean, rel=0.03)
        assert variance == pytest.approx(mean, rel=0.06)


def test_fingerprints_estimate_resemblance():
    one = fingerprints.as_bytes(prose(1, 3000))
    other = fingerprints.as_bytes(edited(prose(1, 3000), 2, 100))
    x, y = fingerprints.shingles(one), fingerprints.shingles(other)
    exact = len(np.intersect1d(x, y)) / len(np.union1d(x, y))
    short = [fingerprints.decode(fingerprints.encode(s)) for s in (x, y)]
    assert fingerprints.likeness(*short) == pytest.approx(exact, abs=0.12)
    assert fingerprints.distinct(short[0]) == pytest.approx(len(x), rel=0.25)
    assert fingerprints.likeness(short[0], short[0]) == 1


def test_fingerprints_of_parts_merge(spark):
    df = spark.createDataFrame([(prose(1, 900), prose(2, 900)), (None, ""), ("", "a b")], "a string, b string")
    df = df.select(fingerprints.fingerprint("a").alias("a"), fingerprints.fingerprint("b").alias("b"))
    df = df.withColumn("both", fingerprints.merged("a", "b"))
    rows = df.select(fingerprints.containment("a", "both").alias("inside"), fingerprints.resemblance("a", "b").alias("alike")).collect()
    assert rows[0]["inside"] > 0.8 and rows[0]["alike"] == 0
    assert (rows[1]["inside"], rows[1]["alike"]) == (1, 1)


def test_languages_of_unseen_texts(spark):
    letters = {"aa": "abcdefg ", "bb": "efghijk ", "cc": "éñöü ab "}
    make = lambda lang, seed: "".join(random.Random(seed).choices(letters[lang], k=300))
    known = [(k, make(lang, k), lang) for k in range(20) for lang in letters] + [(99, "zzz", None), (98, None, "aa")]
    profiles = language_id.learn_profiles(spark.createDataFrame(known, "doc_id long, text string, lang string"))
    new = [(k, make(lang, 500 + k), lang) for k in range(10) for lang in letters] + [(77, None, "und"), (78, " 12, 3!", "und")]
    out = language_id.identify(spark.createDataFrame(new, "doc_id long, text string, score string"), profiles).collect()
    assert [r["lang_pred"] for r in out] == [lang for *_, lang in new]
    assert all(0 <= r["score"] <= 1 for r in out)


def test_toxicity_on_held_out_documents(spark, data_root):
    root = os.path.join(data_root, "sf0.1")
    found = toxicity.document_toxicity(spark, root).where("held_out").join(spark.read.parquet(f"{root}/labels.parquet"), "doc_id")
    table = {(r["toxic"], r["predicted"]): r["count"] for r in found.groupBy("toxic", "predicted").count().collect()}
    assert table[1, 1] > 0.85 * (table[1, 1] + table.get((1, 0), 0))
    assert table.get((0, 1), 0) < 0.02 * table[0, 0]


def test_archive_records_link_to_their_source(spark):
    page = ('<html><head><title>A &amp; B</title><script>x<1</script></head>'
            '<body><p>One <b>two</b></p><a href="/next">three</a></body></html>').encode()
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html\r\n\r\n" + page
    source = web_archive.record({"WARC-Type": "response", "WARC-Record-ID": "<urn:uuid:1>", "WARC-Target-URI": "http://a.example/"}, http)
    rows = spark.createDataFrame([(1, bytearray(source)), (2, None), (3, bytearray(b"junk"))], "page_id long, record binary")
    by_type = {r["type"]: r for r in web_archive.derivatives(rows).collect()}
    assert {(r["refers_to"], r["page_id"]) for r in by_type.values()} == {("<urn:uuid:1>", 1)}
    _, named, block = web_archive.fields(bytes(by_type["conversion"]["record"]))
    assert named["WARC-Refers-To"] == "<urn:uuid:1>" and named["WARC-Source-Payload-Digest"] == web_archive.digest(page)
    assert block[: int(named["Content-Length"])] == b"One two\nthree"
    assert "title: A & B" in by_type["metadata"]["text"] and "outlink: /next" in by_type["metadata"]["text"]


def test_empty_tables(spark):
    empty = spark.createDataFrame([], "doc_id long, text string, source string, lang string")
    assert jaccard_join.similar_documents(empty).count() == 0
    assert repeated_passages.without_repeats(empty).count() == 0
    assert decontamination.leaks(empty, empty.select(F.col("doc_id").alias("item_id"), "text")).count() == 0
    assert personal_data.personal_spans(empty).count() == 0
    assert language_id.identify(empty, language_id.learn_profiles(empty)).count() == 0
    assert toxicity.score(empty, toxicity.learn(empty.select("text", F.lit(1).alias("toxic")))).count() == 0


def test_sketches_of_any_size_never_overstate_the_difference():
    rng = np.random.default_rng(5)
    for size, other in ((0, 3), (900, 1000), (1000, 1100), (5000, 4100), (4095, 4096), (70_000, 64_000)):
        pool = np.unique(rng.integers(0, 2**64, size + other, dtype=np.uint64))
        a, b = np.sort(rng.permutation(pool)[:size]), np.sort(rng.permutation(pool)[:other])
        assert jaccard_join._differing(jaccard_join._sketch(a), jaccard_join._sketch(b)) <= len(np.setxor1d(a, b))
        assert jaccard_join._differing(jaccard_join._sketch(a), jaccard_join._sketch(a)) == 0
