"""Search tokens, token matching and highlighting as column expressions.

A text is lower-cased; each Han character is one token and each maximal
run of other Unicode letters and digits is one token; everything else
separates tokens. Queries go through the very same expression on a literal,
which Catalyst folds to a constant array, so matching and highlighting never
leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One Han character, or one run of non-Han letters and digits (Java regex).
TOKEN_PATTERN = r"\p{IsHan}|[\p{L}\p{N}&&[^\p{IsHan}]]+"
# A non-Han letter or digit: the characters that extend a word token.
WORD_CHAR = r"[\p{L}\p{N}&&[^\p{IsHan}]]"
HAN_TOKEN = r"^\p{IsHan}$"


def tokenize(text: Column) -> Column:
    """Tokens of ``text`` in text order, repeats kept; empty array for null."""
    toks = F.regexp_extract_all(F.lower(text), F.lit(TOKEN_PATTERN), 0)
    return F.coalesce(toks, F.array().cast("array<string>"))


def query_tokens(query: str | None) -> Column:
    """Tokens of a query string, as a constant-folded array column."""
    return tokenize(F.lit(query).cast("string"))


def match_all(tokens: Column, q_tokens: Column) -> Column:
    """Every query token is among ``tokens``; a query without tokens matches nothing."""
    return (F.size(q_tokens) > 0) & (F.size(F.array_except(q_tokens, tokens)) == 0)


def match_any(tokens: Column, q_tokens: Column) -> Column:
    """At least one query token is among ``tokens``."""
    return F.coalesce(F.arrays_overlap(tokens, q_tokens), F.lit(False))


def matched_count(tokens: Column, q_tokens: Column) -> Column:
    """Number of distinct query tokens found among ``tokens``."""
    return F.size(F.array_intersect(F.array_distinct(q_tokens), tokens))


def term_frequency(tokens: Column, token: Column) -> Column:
    """Occurrences of one token in a token array."""
    return F.size(F.filter(tokens, lambda t: t == token))


def highlight_pattern(q_tokens: Column) -> Column:
    """Regex wrapping every query token occurrence in group 1.

    Han tokens match wherever the character occurs; word tokens match only a
    whole letter-digit run, ignoring case. Tokens hold only letters, digits
    and Han characters, so they need no escaping.
    """
    han = F.array_distinct(F.filter(q_tokens, lambda t: t.rlike(HAN_TOKEN)))
    words = F.array_distinct(F.filter(q_tokens, lambda t: ~t.rlike(HAN_TOKEN)))
    word_alt = F.concat(
        F.lit("(?<!" + WORD_CHAR + ")(?:"), F.array_join(words, "|"), F.lit(")(?!" + WORD_CHAR + ")")
    )
    parts = F.concat(han, F.when(F.size(words) > 0, F.array(word_alt)).otherwise(F.array().cast("array<string>")))
    return F.concat(F.lit("(?iu)("), F.array_join(parts, "|"), F.lit(")"))


def highlight(text: Column, q_tokens: Column, pre: str = "<em>", post: str = "</em>") -> Column:
    """``text`` with each query token occurrence wrapped in ``pre``/``post``.

    Original case and all other characters are kept; a query without tokens
    leaves the text unchanged.
    """
    wrapped = F.regexp_replace(text, highlight_pattern(q_tokens), F.lit(pre + "$1" + post))
    return F.when(F.size(q_tokens) > 0, wrapped).otherwise(text)
