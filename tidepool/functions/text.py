"""Tokenisation and keyword matching as Spark regular expressions.

Java regular expressions run inside the JVM on every executor; no Python is
involved.  Token rules:

* word tokens: maximal runs of letters and digits, in simple lower case;
* language tokens: as word tokens, except that each Han ideograph stands alone;
* white-space tokens: maximal runs of characters that are not white space.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters treated as white space: the Unicode white-space characters plus
# the ASCII file, group, record and unit separators.
WHITESPACE_CLASS = (
    "[\\t\\n\\u000B\\f\\r\\u001C-\\u001F \\u0085\\u00A0\\u1680\\u2000-\\u200A"
    "\\u2028\\u2029\\u202F\\u205F\\u3000]"
)
NOT_WHITESPACE_CLASS = "[^" + WHITESPACE_CLASS[1:]
WORD_CHAR_CLASS = "[\\p{L}\\p{N}_]"
WORD_TOKEN = "[\\p{L}\\p{N}]+"
LANG_TOKEN = "\\p{IsHan}|[\\p{L}\\p{N}&&[^\\p{IsHan}]]+"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def word_tokens(text) -> Column:
    """Lower-cased runs of letters and digits."""
    return F.regexp_extract_all(F.lower(_col(text)), F.lit(WORD_TOKEN), 0)


def language_tokens(text) -> Column:
    """Lower-cased word tokens with every Han ideograph as its own token."""
    return F.regexp_extract_all(F.lower(_col(text)), F.lit(LANG_TOKEN), 0)


def whitespace_tokens(text) -> Column:
    """Maximal runs of non-white-space characters, in order."""
    return F.regexp_extract_all(_col(text), F.lit(NOT_WHITESPACE_CLASS + "+"), 0)


def java_quote(literal: str) -> str:
    """Quote a literal for a Java regular expression."""
    return "\\Q" + literal.replace("\\E", "\\E\\\\E\\Q") + "\\E"


def whole_token_pattern(keyword: str) -> str:
    """Case-insensitive literal match not touching a letter, digit or underscore."""
    return (
        "(?iu)(?<!" + WORD_CHAR_CLASS + ")" + java_quote(keyword) + "(?!" + WORD_CHAR_CLASS + ")"
    )


def contains_token(text, keyword: str) -> Column:
    """True when ``keyword`` occurs in ``text`` as a whole token, ignoring case."""
    return F.regexp_like(_col(text), F.lit(whole_token_pattern(keyword)))
