"""Unoptimised pure-Python reference implementation of the text cleaning rules, applied one review at a time."""

from __future__ import annotations

import html
import re
import string
import unicodedata
from collections import Counter
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field, replace
from functools import cache
from html.entities import html5
from itertools import groupby

from plaudit.operators.lemmas import SUFFIX_RULES
from tests.support.tables import read_rows

WHITESPACE_CHARS = "".join(
    c for c in map(chr, range(0x3001)) if c.isspace() and c not in "\x1c\x1d\x1e\x1f"
)
SENTIMENT_TO_LABEL = {"positive": 1, "1": 1, "negative": 0, "0": 0}


def label(sentiment: str | None) -> int | None:
    try:
        number = int(sentiment)
    except (TypeError, ValueError):
        return SENTIMENT_TO_LABEL.get(sentiment)
    return number if str(number) == sentiment and -(2**31) <= number < 2**31 else None


def count_sentences(text: str) -> int:
    tokens = [token for token in re.split(f"[{WHITESPACE_CHARS}]", text) if token]
    return len(tokens) and 1 + sum(
        token.rstrip("'\"’”»)]").endswith((".", "!", "?")) for token in tokens[:-1]
    )


def strip_html(text: str) -> str:
    segments, pos = [""], 0
    while pos < len(text):
        end = _find_markup_end(text, pos) if text[pos] == "<" else None
        if end:
            segments.append("")
        else:
            segments[-1] += text[pos]
        pos = end or pos + 1
    entity_pattern = r"&[A-Za-z0-9]+;|&#[0-9]+;?|&#[xX][0-9a-fA-F]+;?"
    return " ".join(
        re.sub(entity_pattern, _decode_html_entity, segment)
        for segment in segments
        if segment
    )


def _decode_html_entity(escape: re.Match) -> str:
    if escape[0][1] != "#":
        return html5.get(escape[0][1:], escape[0])
    digits = escape[0][2:].rstrip(";").lower()
    # html.unescape drops control characters, but the HTML spec preserves them.
    return html.unescape(escape[0]) or chr(
        int(digits[1:], 16) if digits[0] == "x" else int(digits)
    )


def _find_markup_end(text: str, start: int) -> int | None:
    if text.startswith("<!--", start):
        return text.index("-->", start + 4) + 3 if "-->" in text[start + 4 :] else None
    if not re.match("<[A-Za-z/!?]", text[start : start + 2]):
        return None
    end = _find_tag_end(text, start + 2)
    raw_text_tag = re.match(r"(?ai)<(script|style)[\s/>]", text[start : start + 8])
    closing_tag = (
        raw_text_tag
        and end
        and re.compile(rf"(?ai)</{raw_text_tag[1]}(?:>|[\s/][^>]*>)").search(text, end)
    )
    return closing_tag.end() if closing_tag else end


def _find_tag_end(text: str, start: int) -> int | None:
    quote, expects_value = None, False
    for pos in range(start, len(text)):
        if quote:
            quote = None if text[pos] == quote else quote
        elif text[pos] == ">":
            return pos + 1
        elif text[pos] not in string.whitespace:
            quote = text[pos] if expects_value and text[pos] in "'\"" else None
            expects_value = text[pos] == "="
    return None


def remove_urls(text: str) -> str:
    prefix_pattern = r"http://www\.|https://www\.|www\.|http://(?!www)|https://(?!www)"
    return re.sub(
        rf"(?ai)(?:{prefix_pattern})[a-z0-9](?:[a-z0-9-]*[a-z0-9])?\.[^{WHITESPACE_CHARS}][^{WHITESPACE_CHARS}]+",
        "",
        text,
    )


def collapse_repeats(text: str) -> str:
    runs = ("".join(run) for _, run in groupby(text))
    return "".join(
        (
            r[0]
            if len(r) > 2 and (unicodedata.category(r[0])[0] in "LN" or r[0] == "_")
            else r
        )
        for r in runs
    )


def words(text: str) -> list[str]:
    return re.findall("[A-Za-z]+", text)


def generate_single_edits(word: str, letters: str = string.ascii_lowercase) -> set[str]:
    edits = set()
    for pos in range(len(word) + 1):
        head, tail = word[:pos], word[pos:]
        edits |= {head + tail[1:], head + tail[1::-1] + tail[2:]}
        edits |= {
            head + letter + rest for letter in letters for rest in (tail, tail[1:])
        }
    return edits


def nearest(word: str, lexicon: Mapping[str, int]) -> tuple[str | None, int | None]:
    """Return the best spelling correction and its edit distance, using a bidirectional search over edits."""
    if word in lexicon:
        return word, 0
    letters = set(word)
    candidates = [
        term
        for term in lexicon
        if abs(len(term) - len(word)) <= 2 and len(letters.difference(term)) <= 2
    ]
    candidates = [
        term
        for term in candidates
        if re.fullmatch("[a-z]*", term) and len(set(term) - letters) <= 2
    ]
    single_edits = generate_single_edits(word) if candidates else set()
    ranked_candidates = sorted(candidates, key=lambda term: (-lexicon[term], term))
    for term in ranked_candidates:
        if term in single_edits:
            return term, 1
    for term in ranked_candidates:
        if single_edits & generate_single_edits(term, word):
            return term, 2
    return None, None


def lemma(word: str, nouns: Mapping[str, Iterable[str] | None]) -> str:
    def apply_suffix_rules(forms: Iterable[str]) -> set[str]:
        return {
            form.removesuffix(old) + new
            for form in forms
            for old, new in SUFFIX_RULES.items()
            if form.endswith(old)
        }

    candidates = {
        noun for noun, forms in nouns.items() if forms and word in forms
    } or apply_suffix_rules([word])
    matches = {form for form in candidates | {word} if form in nouns}
    while candidates and not matches:
        candidates = apply_suffix_rules(candidates)
        matches = {form for form in candidates if form in nouns}
    return min(matches, key=lambda form: (len(form), form != word, form), default=word)


@dataclass
class ReferencePreprocessor:
    replacements: dict[tuple[str, str], str]
    stop_words: set[str]
    gazetteer: set[str] | None
    lexicon: dict[str, int]
    nouns: dict[str, list[str] | None]
    _solved: dict[str, str] = field(default_factory=dict, init=False)

    @classmethod
    @cache
    def load(cls, folder: str) -> ReferencePreprocessor:
        return cls(
            {
                (kind, source): replacement
                for source, replacement, kind in read_rows(folder, "replacements")
            },
            {word for (word,) in read_rows(folder, "stop_words")} - {"no", "not"},
            {entity for (entity,) in read_rows(folder, "gazetteer")},
            dict(read_rows(folder, "lexicon")),
            dict(read_rows(folder, "noun_lemmas")),
        )

    def with_own_lexicon(
        self, texts: Iterable[str | None], min_freq: int = 20
    ) -> ReferencePreprocessor:
        counts = Counter(
            word.lower()
            for text in texts
            if text
            for word in words(self.normalize(text))
        )
        lexicon = {word: freq for word, freq in counts.items() if freq >= min_freq}
        return replace(
            self, gazetteer=None, lexicon=lexicon, nouns=dict.fromkeys(lexicon)
        )

    def normalize(self, text: str) -> str:
        text = collapse_repeats(remove_urls(strip_html(text))).strip(WHITESPACE_CHARS)
        text = "".join(
            c if c.isascii() else self.replacements.get(("character", c), "")
            for c in text
        )
        text = re.sub("[A-Za-z]+(['’][A-Za-z]+)*", self._write_out, text)
        return "".join(c for c in text if not c.isdecimal())

    def prepare(self, text: str | None, sentiment: str | None = None) -> tuple:
        """Return the cleaned review, label, sentence count, raw text length and '|'-delimited named entities."""
        if text is None:
            return None, label(sentiment), None, None, None
        tokens = [
            token
            for token in words(self.normalize(text))
            if token.lower() not in self.stop_words
        ]
        names = self._names(tokens)
        name_tokens = set(" ".join(names).split())
        terms = (
            self._final_form(token.lower())
            for token in tokens
            if token not in name_tokens
        )
        review = " ".join(term for term in terms if len(term) > 1)
        return (
            review,
            label(sentiment),
            count_sentences(text),
            len(text),
            "|".join(names),
        )

    def _write_out(self, match: re.Match) -> str:
        word = match[0]
        expanded = self.replacements.get(
            ("contraction", word.lower().replace("’", "'"))
        )
        if expanded is None:
            return word
        return (
            expanded.upper()
            if word.isupper()
            else expanded[:1].upper() + expanded[1:] if word[0].isupper() else expanded
        )

    def _names(self, tokens: list[str]) -> list[str]:
        if self.gazetteer is None:
            runs = (
                list(run)
                for is_capitalised, run in groupby(
                    tokens, lambda token: token[0].isupper()
                )
                if is_capitalised
            )
            return [" ".join(run) for run in runs if len(run) > 1]
        names, start = [], 0
        while start < len(tokens):
            phrases = (" ".join(tokens[start : start + n]) for n in range(8, 0, -1))
            name = next(
                (phrase for phrase in phrases if phrase in self.gazetteer), None
            )
            names += [name] if name else []
            start += len(name.split()) if name else 1
        return names

    def _final_form(self, word: str) -> str:
        if word not in self._solved:
            corrected = nearest(word, self.lexicon)[0] or word
            self._solved[word] = (
                "" if corrected in self.stop_words else lemma(corrected, self.nouns)
            )
        return self._solved[word]
