"""Tokenising text columns into word arrays, all with JVM-side regular expressions.

The patterns are written with explicit character classes and no look-around,
so the same pattern text means the same thing in Java's and RE2's dialects.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# White space: ASCII blanks and controls plus the Unicode space separators
# (no-break space, en/em spaces, line and paragraph separators, ideographic space).
WHITESPACE_CHARS = (
    r"\t\n\x{0B}\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}"
)
WHITESPACE = "[" + WHITESPACE_CHARS + "]"
# A word of Unicode letters, or of letters and digits.
LETTERS = r"\p{L}+"
LETTERS_DIGITS = r"[\p{L}\p{Nd}]+"
# ASCII word characters: letters, digits and underscore.
ASCII_WORD = r"[A-Za-z0-9_]+"
# Characters kept by the cleaning tokenizer: ASCII letters, digits, white space and '+'.
ALNUM_DROP = "[^a-z0-9+" + WHITESPACE_CHARS + "]"


def _non_empty(words: Column) -> Column:
    return F.filter(words, lambda w: w != F.lit(""))


def whitespace_words(text: Column) -> Column:
    """Pieces between runs of white space, exact text, no empty pieces."""
    return _non_empty(F.split(text, WHITESPACE + "+", -1))


def lower_whitespace_words(text: Column) -> Column:
    return whitespace_words(F.lower(text))


def regex_words(text: Column, pattern: str) -> Column:
    """Every non-overlapping match of ``pattern``, left to right."""
    return F.regexp_extract_all(text, F.lit(pattern), 0)


def letter_words(text: Column) -> Column:
    """Maximal runs of Unicode letters, lower-cased."""
    return regex_words(F.lower(text), LETTERS)


def cleaned_words(text: Column) -> Column:
    """Lower-case, delete all but ASCII letters, digits, white space and '+', split."""
    return whitespace_words(F.regexp_replace(F.lower(text), ALNUM_DROP, ""))


def ascii_letter_words(text: Column) -> Column:
    """Lower-case and keep runs of ASCII letters; anything else separates words."""
    return regex_words(F.lower(text), "[a-z]+")


def tokens(text: Column, mode: str) -> Column:
    """Word array of ``text`` in one of the tokenizer modes.

    ``whitespace``: runs of white space separate, text kept as is.
    ``space``: single spaces separate, empty pieces dropped.
    ``raw``: single spaces separate, empty pieces kept.
    ``alnum``: the cleaning tokenizer (lower case, ASCII letters, digits, '+').
    ``alpha``: lower-cased runs of ASCII letters.
    ``letters``: lower-cased runs of Unicode letters.
    """
    if mode == "whitespace":
        return whitespace_words(text)
    if mode == "space":
        return _non_empty(F.split(text, " ", -1))
    if mode == "raw":
        return F.split(text, " ", -1)
    if mode == "alnum":
        return cleaned_words(text)
    if mode == "alpha":
        return ascii_letter_words(text)
    if mode == "letters":
        return letter_words(text)
    raise ValueError(f"unknown tokenizer mode {mode!r}")


def computed_once(df: DataFrame, column: Column, name: str) -> DataFrame:
    """``df`` with a new column that is computed once per row, however many later columns and filters use it.

    Spark copies an ordinary column into all its uses. It can't do so across ``inline``.
    """
    return df.select("*", F.inline(F.array(F.struct(column.alias(name)))))
