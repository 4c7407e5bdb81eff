"""Token counts against a tokenizer that builds the tokens."""

from __future__ import annotations

import random

from tokenizers import Tokenizer, models

from loglake.llm.token_counts import SPACE, Vocabulary, token_count

SCORES = {"a": -1.0, "b": -1.0, "ab": -2.0, "ba": -2.0, "aba": -3.0, SPACE: -1.0, SPACE + "a": -2.0}


def encoded(scores, text):
    model = Tokenizer(models.Unigram([("<unk>", 0.0), *scores.items()], 0, False))
    return len(model.encode(SPACE + text.replace(" ", SPACE), add_special_tokens=False).ids)


def test_counts_with_ties_and_unknown_characters():
    rng = random.Random(1)
    for scores in (SCORES, SCORES | {"b" + SPACE: -2.0}):
        vocabulary = Vocabulary(scores)
        for _ in range(1500):
            text = "".join(rng.choices("ab cé", k=rng.randint(1, 14)))
            assert vocabulary.count(text) == encoded(scores, text), text


def test_missing_and_empty_texts(spark):
    rows = spark.createDataFrame([(None,), ("",), ("ab",)], "text string")
    assert [r[0] for r in rows.select(token_count(spark, SCORES, "text")).collect()] == [0, 0, encoded(SCORES, "ab")]
