"""Detect and mask plain or obfuscated PII: email and IP addresses, card and phone numbers.

The detectors run on the original text and again on its deobfuscated form, whose matches are mapped
back to the original character offsets. No shuffle is needed, and runtime is linear in text length.
"""

import re
import string
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickframe.llm.arrays import map_texts
from tickframe.llm.corpus import to_valid_utf8, recompute_n_chars
from tickframe.llm.deobfuscation import Deobfuscator

PII_TYPES = ("email", "ip", "card", "phone")

_SPAN_TYPE = "array<struct<kind: string, start: long, end: long, disguised: boolean>>"
_SPAN_ARROW_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "disguised": pa.bool_(),
    }
)

_EMAIL_LOCAL_PART_CHARS = string.ascii_letters + string.digits + "._%+-"
_EMAIL_DOMAIN_PATTERN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
# The negative lookbehind prevents the search from retrying at every digit of a long number.
_IP_PATTERN = re.compile(r"[0-9](?<![0-9][0-9])[0-9]*+(?:\.[0-9]++){3}")
_CARD_PATTERN = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE_PATTERN = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

Span = tuple[str, int, int]


def _is_valid_ip(candidate: str) -> bool:
    octets = [octet.lstrip("0") for octet in candidate.split(".")]
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_valid_card_number(candidate: str) -> bool:
    digits = [int(char) for char in reversed(candidate) if char.isdigit()]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 16 <= len(digits) <= 19 and luhn_sum % 10 == 0


def _is_valid_phone_number(candidate: str) -> bool:
    return 8 <= sum(map(str.isdigit, candidate)) <= 15


def _find_email_spans(text: str) -> Iterator[Span]:
    """Match each domain, then scan backward for the local part, to avoid rescanning long words."""
    min_start = 0
    for match in _EMAIL_DOMAIN_PATTERN.finditer(text):
        start = min_start + len(
            text[min_start : match.start()].rstrip(_EMAIL_LOCAL_PART_CHARS)
        )
        min_start = match.start()
        if start < match.start():
            yield "email", start, match.end()
            min_start = match.end()


def _find_pii_spans(text: str) -> set[Span]:
    """Find the leftmost non-overlapping matches of each PII type, dropping invalid ones."""
    detectors = (
        ("ip", _IP_PATTERN, _is_valid_ip),
        ("card", _CARD_PATTERN, _is_valid_card_number),
        ("phone", _PHONE_PATTERN, _is_valid_phone_number),
    )
    return set(_find_email_spans(text)).union(
        (pii_type, *match.span())
        for pii_type, pattern, is_valid in detectors
        for match in pattern.finditer(text)
        if is_valid(match[0])
    )


def _build_pii_detector() -> Callable[[str], list[tuple[str, int, int, bool]]]:
    deobfuscator = Deobfuscator()

    def detect(text: str) -> list[tuple[str, int, int, bool]]:
        spans = plain_spans = _find_pii_spans(text)
        normalised, to_source_span = deobfuscator.normalise(text)
        if normalised != text:
            spans = plain_spans | {
                (pii_type, *to_source_span(*bounds))
                for pii_type, *bounds in _find_pii_spans(normalised)
            }
        sorted_spans = sorted(spans, key=lambda span: (PII_TYPES.index(span[0]), span))
        return [(*span, span not in plain_spans) for span in sorted_spans]

    return detect


def detect_pii_spans(text_col: str) -> Column:
    """Return the PII spans in a text column, sorted by ``PII_TYPES`` order and then start offset.

    Each span has a ``kind``, a ``start`` and an exclusive ``end`` in code points. ``disguised`` is
    true if the span was only detected after deobfuscation. Spans may overlap.
    """
    detect = _build_pii_detector()

    def detect_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [detect(text) for text in texts.to_pylist()], pa.list_(_SPAN_ARROW_TYPE)
        )

    return map_texts(detect_batch, _SPAN_TYPE, to_valid_utf8(text_col))


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Return each row's ``doc_id`` and the ``spans`` from ``detect_pii_spans`` on its full ``text``.

    Null and empty texts have no spans. IDs are passed through unchanged, including nulls, and
    duplicate rows get identical results. Other columns are ignored regardless of name. Empty input
    produces empty output.
    """
    return docs.select("doc_id", detect_pii_spans("text").alias("spans"))


def mask_pii(docs: DataFrame) -> DataFrame:
    """Replace each PII span in ``text`` with a placeholder such as ``[EMAIL]``, preserving nulls.

    Overlapping spans are merged into one placeholder with the type of the first span. ``n_chars``
    is recomputed if present, and all other columns are unchanged.
    """
    detect = _build_pii_detector()

    def mask_text(text: str) -> str:
        parts, cursor = [], 0
        for pii_type, start, end, _ in sorted(detect(text), key=lambda span: span[1]):
            if start >= cursor:
                parts += [text[cursor:start], f"[{pii_type.upper()}]"]
            cursor = max(cursor, end)
        return "".join(parts) + text[cursor:]

    def mask_batch(texts: pa.Array) -> pa.Array:
        return pa.array([mask_text(text) for text in texts.to_pylist()], pa.string())

    masked_text = F.when(
        F.col("text").isNotNull(),
        map_texts(mask_batch, "string", to_valid_utf8("text")),
    )
    return recompute_n_chars(docs.withColumn("text", masked_text))
