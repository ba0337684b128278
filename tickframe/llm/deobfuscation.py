"""Transducers that deobfuscate identifiers and map character offsets back to the original text."""

import re
import unicodedata
from bisect import bisect_right
from collections.abc import Callable
from typing import NamedTuple

# Cyrillic and Greek letters and typographic marks, paired with the ASCII characters they resemble.
_LOOKALIKES = (
    ("аеіјорсухѕԁһԛԝ", "aeijopcyxsdhqw"),
    ("АВЕІЈКМНОРСТУХЅ", "ABEIJKMHOPCTYXS"),
    ("αικνορυ", "aikvopu"),
    ("ΑΒΕΖΗΙΚΜΝΟΡΤΥΧ", "ABEZHIKMNOPTYX"),
    ("‐‑‒–−", "-----"),
)
# Soft hyphen, zero-width space and joiners, direction marks, word joiner and byte order mark.
_INVISIBLE_CHARS_PATTERN = "[\u00ad\u200b-\u200f\u2060\ufeff]+"
_DIGIT_WORDS = (
    "zero",
    "one",
    "two",
    "three",
    "four",
    "five",
    "six",
    "seven",
    "eight",
    "nine",
)
# After these words, "dot" is ordinary prose, as in "look at the dot on the map".
_DETERMINERS = ("a", "another", "any", "each", "every", "that", "the", "this")

_DIGIT_WORD_PATTERN = rf"(?:{'|'.join(_DIGIT_WORDS)})\b"
_DOT_PATTERN = r"(?: ?[\[({<] ?(?:dot|\.) ?[\])}>] ?| dot )"
_AT_PATTERN = r"(?: ?[\[({<] ?(?:at|@) ?[\])}>] ?| @ )"
_DOMAIN_PATTERN = (
    rf"(?:[a-z0-9-]++(?:\.|{_DOT_PATTERN})(?=[a-z0-9]))++[a-z]{{2,}}+(?![\w@-])"
)
_USERNAME_END_PATTERN = re.compile(
    r"[a-z](?:[0-9]|[._][a-z0-9])[\w.]*\Z", re.ASCII | re.IGNORECASE
)
# How far to look back from a bare " at " for a username: the maximum length under RFC 5321.
_MAX_USERNAME_LENGTH = 64


class Edit(NamedTuple):
    """A span of a transducer's output and the input span that it replaces."""

    start: int
    end: int
    source_start: int
    source_end: int


class Transducer:
    """Rewrites the matches of a pattern. ``rewrite`` may return ``None`` to skip a match."""

    def __init__(self, pattern: str, rewrite: Callable[[re.Match], str | None]):
        self._pattern = re.compile(pattern, re.ASCII | re.IGNORECASE)
        self._rewrite = rewrite

    def apply(self, text: str) -> tuple[str, list[Edit]]:
        edits = [Edit(0, 0, 0, 0)]

        def replace(match: re.Match) -> str:
            replacement = self._rewrite(match)
            if replacement is None:
                return match[0]
            start = edits[-1].end + match.start() - edits[-1].source_end
            edits.append(Edit(start, start + len(replacement), *match.span()))
            return replacement

        return self._pattern.sub(replace, text), edits


def _get_source_span(position: int, edits: list[Edit]) -> tuple[int, int]:
    """Return the input span that produced the output character at ``position``."""
    edit = edits[bisect_right(edits, position, key=lambda e: e.start) - 1]
    if position < edit.end:
        return edit.source_start, edit.source_end
    source_position = edit.source_end + position - edit.end
    return source_position, source_position + 1


def _rewrite_bare_at(match: re.Match) -> str | None:
    """Rewrite a bare "at" to "@" only if a dot is also obfuscated or a username precedes it.

    Otherwise it is treated as ordinary prose.
    """
    first, *rest = re.split(r"\W+", match["domain"].lower())
    has_obfuscated_dot = "dot" in rest and first not in _DETERMINERS
    preceding_text = match.string[
        max(match.start() - _MAX_USERNAME_LENGTH, 0) : match.start()
    ]
    return (
        "@"
        if has_obfuscated_dot or _USERNAME_END_PATTERN.search(preceding_text)
        else None
    )


def _build_homoglyph_map() -> dict[str, str]:
    """Map lookalike characters, digits of every script and NFKC compatibility forms to ASCII."""
    mapping = {
        char: normalised
        for chars, ascii_chars in _LOOKALIKES
        for char, normalised in zip(chars, ascii_chars)
    }
    for char in map(chr, range(0x80, 0x20000)):
        normalised = (
            str(int(char)) if char.isdecimal() else unicodedata.normalize("NFKC", char)
        )
        if len(normalised) == 1 and normalised.isascii():
            mapping[char] = normalised
    return mapping


class Deobfuscator:
    """Normalises invisible characters, homoglyphs, spelled-out digits, "at" and "dot", in order."""

    def __init__(self):
        homoglyphs = _build_homoglyph_map()
        self._chain = [
            Transducer(_INVISIBLE_CHARS_PATTERN, lambda match: ""),
            Transducer("[^\0-\x7f\xc0-\xff]", lambda match: homoglyphs.get(match[0])),
            Transducer(
                rf"\b({_DIGIT_WORD_PATTERN})(?:[ -](?={_DIGIT_WORD_PATTERN}))?",
                lambda match: str(_DIGIT_WORDS.index(match[1].lower())),
            ),
            Transducer(r"\bplus (?=[0-9])", lambda match: "+"),
            # In "look at jo dot li at example dot com", only the second "at" is an obfuscated "@".
            Transducer(
                rf" at (?=(?P<domain>{_DOMAIN_PATTERN})(?!(?: at |{_AT_PATTERN}){_DOMAIN_PATTERN}))",
                _rewrite_bare_at,
            ),
            Transducer(rf"{_AT_PATTERN}(?={_DOMAIN_PATTERN})", lambda match: "@"),
            Transducer(rf"\b{_DOT_PATTERN}\b", lambda match: "."),
        ]

    def normalise(self, text: str) -> tuple[str, Callable[[int, int], tuple[int, int]]]:
        """Return the normalised text and a function that maps its spans back to the original."""
        edit_history = []
        for transducer in self._chain:
            text, edits = transducer.apply(text)
            edit_history.append(edits)

        def to_source_span(start: int, end: int) -> tuple[int, int]:
            for edits in reversed(edit_history):
                start = _get_source_span(start, edits)[0]
                end = _get_source_span(end - 1, edits)[1]
            return start, end

        return text, to_source_span
