"""Character, word and line counts used by the text quality rules."""

import string

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from tickframe.llm.arrays import to_byte_buffer, map_texts, run_sums, mix64
from tickframe.llm.corpus import to_valid_utf8
from tickframe.llm.words import TokenizedTexts, split_words, word_windows

REPEAT_WINDOW = 5

MEASURES = {
    "n_words": "runs of anything but ASCII white space",
    "word_chars": "code points in words",
    "n_symbols": "characters among # * $ % & | < >",
    "n_dup_lines": "lines with a word that equal an earlier line",
    "n_repeat_words": "words in five-word windows that the text has more than once",
    "n_lines": "lines with a word",
    "n_ended_lines": "lines that end like a sentence",
    "n_punctuation": "ASCII punctuation, symbols included",
    "n_exclamations": "exclamation and question marks",
    "n_digits": "ASCII digits",
    "n_capitals": "ASCII capitals",
    "n_letterless_words": "words of ASCII digits and punctuation alone",
    "n_doubled_words": "words that equal the one before",
    "n_distinct": "distinct words",
    "n_top_word": "occurrences of the most frequent word",
}

_CHARACTER_CLASSES = {
    "n_symbols": "#*$%&|<>",
    "n_punctuation": string.punctuation,
    "n_exclamations": "!?",
    "n_digits": string.digits,
    "n_capitals": string.ascii_uppercase,
}
_SENTENCE_TERMINATORS = tuple(mark.encode() for mark in ".!?\"'”’»。！？")


def _character_counts(words: TokenizedTexts) -> dict[str, np.ndarray]:
    """Count character classes once per distinct word, then sum the counts for each text."""
    data, word_offsets = to_byte_buffer(words.vocabulary)
    per_word = {
        name: run_sums(
            np.isin(np.arange(256), list(chars.encode()))[data], word_offsets
        )
        for name, chars in _CHARACTER_CLASSES.items()
    }
    per_word["word_chars"] = run_sums(data & 0xC0 != 0x80, word_offsets)
    has_no_letters = (
        per_word["n_punctuation"] + per_word["n_digits"] == per_word["word_chars"]
    )
    per_word["n_letterless_words"] = has_no_letters
    return {
        name: run_sums(counts[words.codes], words.offsets)
        for name, counts in per_word.items()
    }


def _repetition_counts(words: TokenizedTexts) -> dict[str, np.ndarray]:
    shingles = word_windows(mix64(words.codes + 1), words.offsets, REPEAT_WINDOW)
    is_repeated = np.zeros(len(words.codes), bool)
    is_repeated[
        shingles.starts[shingles.repeated(), None] + np.arange(REPEAT_WINDOW)
    ] = True

    lengths = np.diff(words.offsets)
    text_word_keys = np.repeat(np.arange(len(lengths)) << 32, lengths) | words.codes
    distinct_keys, counts = np.unique(text_word_keys, return_counts=True)
    max_counts = np.zeros(len(lengths), np.int64)
    np.maximum.at(max_counts, distinct_keys >> 32, counts)
    return {
        "n_words": lengths,
        "n_repeat_words": run_sums(is_repeated, words.offsets),
        "n_doubled_words": run_sums(
            np.diff(text_word_keys, prepend=-1) == 0, words.offsets
        ),
        "n_distinct": np.bincount(distinct_keys >> 32, minlength=len(lengths)),
        "n_top_word": max_counts,
    }


def _line_counts(text: bytes) -> tuple[int, int, int]:
    lines = [line for line in text.split(b"\n") if line and not line.isspace()]
    num_terminated = sum(
        line.rstrip().endswith(_SENTENCE_TERMINATORS) for line in lines
    )
    return len(lines), len(lines) - len(set(lines)), num_terminated


def _compute_measures(texts: pa.Array) -> pa.Array:
    words = split_words(texts)
    line_counts = np.array(
        list(map(_line_counts, texts.cast(pa.binary()).to_pylist())), np.int64
    )
    counts = dict(
        zip(("n_lines", "n_dup_lines", "n_ended_lines"), line_counts.reshape(-1, 3).T)
    )
    counts |= _character_counts(words) | _repetition_counts(words)
    return pa.StructArray.from_arrays(
        [counts[name] for name in MEASURES], list(MEASURES)
    )


def text_measures(text: str) -> Column:
    """Return a struct of ``MEASURES`` computed on the full text; all 0 for null or empty text."""
    return map_texts(
        _compute_measures,
        ", ".join(f"{name} long" for name in MEASURES),
        to_valid_utf8(text),
    )
