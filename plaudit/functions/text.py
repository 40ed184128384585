"""Text statistics and character-level cleaning. All functions return null for null input."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    when,
)

# Characters with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
SPACE = r"\p{IsWhite_Space}"
NOT_SPACE = r"\P{IsWhite_Space}"
WORD_CHARACTER = r"[\p{L}\p{N}_]"
CLOSING_MARK = r"""['"’”»)\]]"""

_SENTENCE_BOUNDARY = rf"[.!?]{CLOSING_MARK}*+{SPACE}++(?!\z)"
_URL = rf"(?i)(?:https?://(?:www\.|(?!www))|www\.)[a-z0-9][a-z0-9-]*+(?<!-)\.{NOT_SPACE}{{2,}}"
_REPEATED_CHARACTER = rf"({WORD_CHARACTER})\1\1++"


def text_length(text: Column) -> Column:
    """Return the length in code points."""
    return length(text)


def sentence_count(text: Column) -> Column:
    """Count sentences: 0 for blank text, otherwise 1 plus each terminator followed by whitespace and more text."""
    n_boundaries = regexp_count(text, lit(_SENTENCE_BOUNDARY))
    return n_boundaries + text.rlike(NOT_SPACE).cast("int")


def remove_urls(text: Column) -> Column:
    """Remove URLs that start with a scheme or 'www.', up to the next whitespace."""
    may_contain_url = text.contains("://") | text.contains("w.") | text.contains("W.")
    return when(may_contain_url, regexp_replace(text, _URL, "")).otherwise(text)


def collapse_repeats(text: Column) -> Column:
    """Collapse each run of three or more identical word characters to one, e.g. 'sooo' becomes 'so'."""
    return regexp_replace(text, _REPEATED_CHARACTER, "$1")


def strip_whitespace(text: Column) -> Column:
    """Trim leading and trailing Unicode whitespace."""
    return btrim(text, lit(WHITE_SPACE))


def remove_digits(text: Column) -> Column:
    """Remove all Unicode decimal digits without inserting a space."""
    return regexp_replace(text, r"\p{Nd}+", "")


def find_all(text: Column, pattern: str) -> Column:
    """Return all matches of a regex pattern, from left to right."""
    return regexp_extract_all(text, lit(pattern), 0)
