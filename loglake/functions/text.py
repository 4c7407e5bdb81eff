"""Column expressions for splitting and cleaning raw text lines.

All helpers return ``Column`` objects made of Spark built-ins, so they stay in
whole-stage codegen and behave the same in batch and streaming plans.  Regex
classes (``\\s``, ``\\d``, ``\\w``) are Java's, which are ASCII-only; ``\\b`` is not,
so word edges are written as ``(?<!\\w)`` and ``(?!\\w)``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading or trailing white space (ASCII space, tab, line breaks, vertical tab, form feed).
_EDGE_WS = r"^\s+|\s+$"


def strip_ws(col: Column) -> Column:
    """Remove leading and trailing white space; NULL stays NULL."""
    return F.regexp_replace(col, _EDGE_WS, "")


def ws_tokens(col: Column) -> Column:
    """Split on runs of white space after stripping; a blank line has no tokens."""
    stripped = strip_ws(col)
    return F.when(stripped == "", F.array().cast("array<string>")).otherwise(
        F.split(stripped, r"\s+")
    )


def token(tokens: Column, i: int) -> Column:
    """0-based token, NULL when the line is shorter."""
    return F.get(tokens, i)


def tokens_from(tokens: Column, i: int) -> Column:
    """Tokens ``i`` (0-based) to the end joined by single spaces; NULL when none."""
    rest = F.slice(tokens, i + 1, F.greatest(F.size(tokens) - i, F.lit(0)))
    return F.when(F.size(tokens) > i, F.array_join(rest, " "))


def null_if_empty(col: Column) -> Column:
    return F.nullif(col, F.lit(""))


def extract_or_null(col: Column, pattern: str, group: int = 1) -> Column:
    """First regex match group, NULL when there is no (or an empty) match."""
    return null_if_empty(F.regexp_extract(col, pattern, group))


def first_match(col: Column, pattern: str) -> Column:
    """Whole text of the first match of ``pattern``; NULL when absent."""
    return extract_or_null(col, pattern, 0)


def first_substring_rule(col: Column, rules, default) -> Column:
    """Value of the first ``(substring, value)`` rule whose substring ``col`` contains.

    Case-sensitive; a NULL input falls through to ``default``.
    """
    expr = None
    for needle, value in rules:
        cond = F.coalesce(col.contains(needle), F.lit(False))
        expr = F.when(cond, F.lit(value)) if expr is None else expr.when(cond, F.lit(value))
    return F.lit(default) if expr is None else expr.otherwise(F.lit(default))


def apply_masks(col: Column, masks) -> Column:
    """Apply ordered ``(pattern, replacement)`` regex masks, each to every match."""
    for pattern, replacement in masks:
        col = F.regexp_replace(col, pattern, replacement)
    return col
