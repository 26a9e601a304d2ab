"""Tokenising, hashtag and log-line rules as ``Column -> Column`` functions.

All rules are Spark built-in regular-expression expressions (Java regex
dialect), so they run inside whole-stage code generation with no Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidewater.functions.cleaning import col_

# A Unicode word character: letter, number or underscore.
WORD_CHAR = r"[\p{L}\p{N}_]"
# A hashtag: '#' and the longest run of word characters after it.
HASHTAG_PATTERN = r"#" + WORD_CHAR + "+"
# A Unicode word, with inner apostrophes ("don't" is one word).
UNICODE_WORD_PATTERN = WORD_CHAR + "+(?:'" + WORD_CHAR + "+)*"
# Separator of ASCII words: anything but ASCII letters, digits and '_'.
ASCII_NON_WORD = r"[^A-Za-z0-9_]+"
# A whitespace-free token.
RAW_TOKEN_PATTERN = r"\S+"
# A decimal integer token.
INTEGER_TOKEN = r"^[+-]?[0-9]+$"


def whitespace_tokens(c: str | Column) -> Column:
    """Tokens of the text trimmed and split on runs of whitespace.

    An empty or blank text gives ``[""]``, so token 0 is ``""`` and later
    tokens are NULL under ``F.get``.
    """
    trimmed = F.regexp_replace(col_(c), r"^\s+|\s+$", "")
    return F.split(trimmed, r"\s+")


def space_tokens(c: str | Column) -> Column:
    """Tokens of the text split on every single space; empty tokens stay."""
    return F.split(col_(c), " ", -1)


def token(tokens: Column, i: int) -> Column:
    """Token ``i`` (0-based) or NULL when there are fewer tokens."""
    return F.get(tokens, i)


def tokens_from(tokens: Column, i: int) -> Column:
    """Tokens ``i`` onward (0-based), joined by single spaces."""
    return F.array_join(F.slice(tokens, i + 1, F.greatest(F.size(tokens) - i, F.lit(0))), " ")


def raw_tokens(c: str | Column) -> Column:
    return F.regexp_extract_all(col_(c), F.lit(RAW_TOKEN_PATTERN), 0)


def unicode_words(c: str | Column) -> Column:
    """Lower-cased Unicode words, keeping inner apostrophes."""
    return F.regexp_extract_all(F.lower(col_(c)), F.lit(UNICODE_WORD_PATTERN), 0)


def ascii_words(c: str | Column) -> Column:
    """Lower-cased pieces between non-ASCII-word characters, empty ones dropped."""
    pieces = F.split(col_(c), ASCII_NON_WORD)
    return F.filter(F.transform(pieces, lambda w: F.lower(w)), lambda w: w != "")


def hashtags(c: str | Column) -> Column:
    """Every hashtag of the text, in order, with '#', case and repeats kept."""
    return F.regexp_extract_all(col_(c), F.lit(HASHTAG_PATTERN), 0)


def hashtag_count(c: str | Column) -> Column:
    """Number of hashtags; NULL for NULL or empty text, 0 for text without one."""
    return F.regexp_count(F.nullif(col_(c), F.lit("")), F.lit(HASHTAG_PATTERN)).cast("int")
