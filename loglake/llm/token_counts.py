"""Token counts of texts under a unigram vocabulary, without building the tokens.

An Aho-Corasick automaton lists every vocabulary piece that ends at each
character; dynamic programming keeps, for each position, the best score of a
segmentation up to there and its number of pieces.  Of equal scores the piece
that starts first, so the longest, wins.  A character that no piece covers is
one unknown token, and unknown characters in a row are one token.
"""

from __future__ import annotations

import os
import re
from dataclasses import dataclass, field

import ahocorasick
import pandas as pd
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SPACE = "▁"
# How far an unknown character scores below the worst piece.
UNKNOWN_PENALTY = 10.0
# Words whose counts a task remembers.
REMEMBERED = 500_000


@dataclass
class Vocabulary:
    """Pieces with their scores; spaces are written as ``SPACE``."""

    scores: dict[str, float]
    automaton: object = field(init=False, repr=False)
    known: dict[str, int] = field(init=False, repr=False, default_factory=dict)

    def __post_init__(self):
        self.automaton = ahocorasick.Automaton()
        for piece, score in self.scores.items():
            self.automaton.add_word(piece, (len(piece), score))
        if self.scores:
            self.automaton.make_automaton()
        self.letters = {p for p in self.scores if len(p) == 1}
        self.unknown = min(self.scores.values(), default=0.0) - UNKNOWN_PENALTY
        # No piece holds a space after another character: then words can be counted one by one.
        self.by_word = not any(re.search(f"[^{SPACE}]{SPACE}", p) for p in self.scores)

    def segments(self, text: str) -> int:
        """The number of tokens of a text (not empty) whose spaces are already written as ``SPACE``."""
        size = len(text)
        if self.letters.issuperset(text):
            scores, tokens = [0.0] + [float("-inf")] * size, [0] * (size + 1)
            for end, (length, score) in self.automaton.iter(text):  # by end, and of one end the longest first
                score += scores[end + 1 - length]
                if score > scores[end + 1]:
                    scores[end + 1], tokens[end + 1] = score, tokens[end + 1 - length] + 1
            return tokens[size]
        ends = [[] for _ in range(size)]
        for end, piece in self.automaton.iter(text) if self.scores else ():
            ends[end].append(piece)
        best = [(0.0, 0, False)]
        for end in range(size):
            top = None
            for length, score in sorted(ends[end], reverse=True):
                before = best[end + 1 - length]
                if top is None or before[0] + score > top[0]:
                    top = (before[0] + score, before[1] + 1, False)
            if not any(length == 1 for length, _ in ends[end]):
                before = best[end]
                if top is None or before[0] + self.unknown > top[0]:
                    top = (before[0] + self.unknown, before[1] + (not before[2]), True)
            best.append(top)
        return best[size][1]

    def count(self, text: str | None) -> int:
        """The number of tokens of a whole text; 0 for NULL and empty texts."""
        if not text:
            return 0
        text = SPACE + text.replace(" ", SPACE)
        if not self.by_word:
            return self.segments(text)
        total = 0
        for word in re.findall(f"{SPACE}+[^{SPACE}]*", text):
            tokens = self.known.get(word)
            if tokens is None:
                tokens = self.segments(word)
                if len(self.known) < REMEMBERED and len(word) < 50:
                    self.known[word] = tokens
            total += tokens
        return total


def read_vocabulary(path: str) -> dict[str, float]:
    """Ordinary pieces and scores of a SentencePiece model file."""
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    special = lambda i: model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i)
    return {model.id_to_piece(i): model.get_score(i) for i in range(model.get_piece_size()) if not special(i)}


def token_count(spark: SparkSession, scores: dict[str, float], text: str) -> Column:
    """The number of tokens in the ``text`` column."""
    shared = spark.sparkContext.broadcast(scores)
    made = []

    @F.pandas_udf("long")
    def count(texts: pd.Series) -> pd.Series:
        if not made:
            made.append(Vocabulary(shared.value))
        return texts.map(made[0].count, na_action=None).astype("int64")

    return count(text)


def document_token_counts(spark: SparkSession, sf_dir: str, model: str | None = None) -> DataFrame:
    """(doc_id, n_tokens) of every document; ``model`` defaults to the 32k pieces in the folder TOKENIZER_DIR."""
    scores = read_vocabulary(model or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return docs.select("doc_id", token_count(spark, scores, "text").alias("n_tokens"))
