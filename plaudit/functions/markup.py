"""Extract plain text from HTML."""

from __future__ import annotations

from html.entities import html5

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    coalesce,
    concat,
    conv,
    length,
    lit,
    lpad,
    octet_length,
    regexp_extract,
    regexp_replace,
    split,
    transform,
    unhex,
    when,
)

from plaudit.functions.arrays import bind_once, constant_lookup
from plaudit.functions.text import find_all

# Repeated groups use possessive quantifiers so that a long tag can't overflow the regex engine's stack.
_TAG_REST = r"""(?:[^>=]+|=\s*+(?:"[^"]*"|'[^']*'|(?!["'])))*+>"""
_COMMENT_REST = r"!--(?:[^-]+|-(?!->))*+-->"
_SCRIPT_REST = (
    rf"((?i:script|style))(?=[\s/>]){_TAG_REST}(?:[^<]+|<(?!/(?i:\1)[\s/>]))*+<[^>]*>"
)
_TAG_START = r"(?:[A-Za-z/?]|!(?!--))"
_MARKUP = rf"<(?:{_COMMENT_REST}|{_SCRIPT_REST}|{_TAG_START}{_TAG_REST})"
_HTML_ENTITY = r"&(?:[A-Za-z][A-Za-z0-9]*+;|#[0-9]++;?|#[xX][0-9A-Fa-f]++;?)"

# Each unclosed opening delimiter would trigger a scan to the end of the text. In long texts, one character of each
# is therefore escaped up front, which takes a single pass and is reversed when the other entities are decoded.
# Each rule is (closing pattern, opening prefix, character to escape, entity).
_SHORT_TEXT_LENGTH = 2_000
_UNCLOSED_MARKUP_RULES = (
    (">", "", "<", "&lt;"),
    ("-->", "(?=<!--)", "<", "&lt;"),
    *(
        (r"(?i:</script)[\s/>]", "(?i:<scrip)", letter, f"&#{ord(letter)};")
        for letter in "tT"
    ),
    *(
        (r"(?i:</style)[\s/>]", "(?i:<styl)", letter, f"&#{ord(letter)};")
        for letter in "eE"
    ),
)

_NAMED_ENTITIES = {
    f"&{name}": text for name, text in html5.items() if name.endswith(";")
}
# HTML interprets numeric entities 128 to 159 as Windows-1252 bytes rather than as control characters.
_CP1252_CHARACTERS = "".join(
    bytes([n]).decode("cp1252", "ignore") or chr(n) for n in range(128, 160)
)
_REPLACEMENT_CHARACTER = "\ufffd"


def strip_html(text: Column) -> Column:
    """Remove tags, comments, scripts and styles, join the remaining text with single spaces and decode entities.

    A '<' that doesn't start markup, as in '<3', is kept as text, as is the '<' of an unclosed tag or comment.
    A script or style element with no end tag is treated as an ordinary tag.
    """
    escaped = text
    for closing, prefix, character, entity in _UNCLOSED_MARKUP_RULES:
        escaped = regexp_replace(
            escaped,
            rf"(?s)\G((?:\A.*{closing})?+.*?{prefix}){character}",
            f"$1{entity}",
        )
    parts = split(
        when(octet_length(text) > _SHORT_TEXT_LENGTH, escaped).otherwise(text), _MARKUP
    )
    return unescape_html(
        when(text.contains("<"), array_join(array_remove(parts, ""), " ")).otherwise(
            text
        )
    )


def unescape_html(text: Column) -> Column:
    """Decode one level of HTML entities such as '&amp;', '&#39;' and '&#x263A;'. Any other '&' is left unchanged."""
    look_up_entity = constant_lookup(_NAMED_ENTITIES)

    def decode(part: Column) -> Column:
        return (
            when(~part.startswith("&"), part)
            .when(
                part.startswith("&#"),
                bind_once(_parse_code_point(part), _decode_code_point),
            )
            .otherwise(coalesce(look_up_entity(part), part))
        )

    def decode_all(escaped: Column) -> Column:
        parts = find_all(escaped, f"[^&]+|{_HTML_ENTITY}|&")
        return when(
            escaped.contains("&"), array_join(transform(parts, decode), "")
        ).otherwise(escaped)

    return bind_once(text, decode_all)


def _parse_code_point(entity: Column) -> Column:
    """Parse a numeric entity, returning null if it has too many digits to be a valid code point."""
    digits = regexp_extract(entity, r"#[xX]?0*([0-9A-Fa-f]+)", 1)
    decimal = when(entity.rlike("[xX]"), conv(digits, 16, 10)).otherwise(digits)
    return when(length(digits) <= 7, decimal.cast("int"))


def _decode_code_point(code_point: Column) -> Column:
    is_valid = code_point.between(1, 0x10FFFF) & ~code_point.between(0xD800, 0xDFFF)
    # Prepend a byte order mark so that the decoder doesn't strip an escaped U+FEFF.
    utf32 = unhex(concat(lit("0000FEFF"), lpad(F.hex(code_point), 8, "0")))
    return (
        when(
            code_point.between(128, 159),
            lit(_CP1252_CHARACTERS).substr(code_point - 127, lit(1)),
        )
        .when(is_valid, F.decode(utf32, "UTF-32"))
        .otherwise(_REPLACEMENT_CHARACTER)
    )
