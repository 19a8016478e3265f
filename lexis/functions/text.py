"""Tokenizers and stop-word filters as Spark column expressions.

All of them run inside the JVM (regular expressions and higher-order array
functions), so they stay within whole-stage code generation.  Null, empty or
blank text always gives an empty token list.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import Column
from pyspark.sql import functions as F

# Words: maximal runs of Unicode letters, numbers or underscore, two or more
# code points long, taken after full Unicode lower-casing.
WORD_PATTERN = r"[\p{L}\p{N}_]{2,}"
# Non-word split: anything other than an ASCII letter, digit or underscore.
NONWORD_SPLIT = r"[^a-z0-9_]+"
# White-space split: runs of ASCII white space.
WHITESPACE_SPLIT = r"[ \t\n\u000B\f\r]+"

# The project's own stop words for non-word tokens: link and retweet debris
# plus the commonest articles.
CUSTOM_STOPWORDS = ("http", "https", "amp", "rt", "t", "c", "the", "a", "an")
# The shorter variant used when choosing a pruned vocabulary ("a" and "an" stay).
LINK_STOPWORDS = ("http", "https", "amp", "rt", "t", "c", "the")


def _lowered(text: Column | str) -> Column:
    col = F.col(text) if isinstance(text, str) else text
    return F.lower(F.coalesce(col, F.lit("")))


def words(text: Column | str) -> Column:
    """Lower-cased words of two or more letters, digits or underscores."""
    return F.regexp_extract_all(_lowered(text), F.lit(WORD_PATTERN), 0)


def nonword_tokens(text: Column | str) -> Column:
    """Lower-cased text split at every character outside [a-z0-9_]."""
    return F.array_remove(F.split(_lowered(text), NONWORD_SPLIT), "")


def whitespace_tokens(text: Column | str) -> Column:
    """Lower-cased text split at runs of ASCII white space."""
    return F.array_remove(F.split(_lowered(text), WHITESPACE_SPLIT), "")


def drop_tokens(tokens: Column | str, stopwords: Iterable[str]) -> Column:
    """Remove every token equal to one of ``stopwords``; order and repeats stay."""
    col = F.col(tokens) if isinstance(tokens, str) else tokens
    banned = F.array(*[F.lit(w) for w in sorted(set(stopwords))])
    return F.filter(col, lambda t: ~F.array_contains(banned, t))


def custom_stopword_tokens(text: Column | str) -> Column:
    """Non-word tokens without the project's custom stop words."""
    return drop_tokens(nonword_tokens(text), CUSTOM_STOPWORDS)


def english_stopwords() -> list[str]:
    """Spark ML's standard English stop-word list."""
    return StopWordsRemover.loadDefaultStopWords("english")


def english_stopword_filtered(tokens: Column | str) -> Column:
    """Drop the standard English stop words (compared case-insensitively)."""
    col = F.col(tokens) if isinstance(tokens, str) else tokens
    banned = F.array(*[F.lit(w) for w in sorted({w.lower() for w in english_stopwords()})])
    return F.filter(col, lambda t: ~F.array_contains(banned, F.lower(t)))


def code_point_length(text: Column | str) -> Column:
    """Number of Unicode code points of a string."""
    col = F.col(text) if isinstance(text, str) else text
    return F.char_length(col)


def hashtags(text: Column | str) -> Column:
    """Lower-cased hashtags without '#', in order and with repeats.

    A tag has at least one letter, and its '#' does not directly follow a
    letter, number, underscore or '&' (as in the entity ``&#39;``).
    """
    col = F.col(text) if isinstance(text, str) else text
    found = F.regexp_extract_all(F.coalesce(col, F.lit("")), F.lit(r"(?<![\p{L}\p{N}_&])#([\p{L}\p{N}_]+)"), 1)
    return F.transform(F.filter(found, lambda t: t.rlike(r"\p{L}")), F.lower)
