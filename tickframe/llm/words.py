"""Vectorized word tokenization and shingling for batches of texts."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tickframe.llm.arrays import hash_rows, sizes_to_offsets, mix64, expand_runs


class TokenizedTexts(NamedTuple):
    """The words of text ``i`` are ``vocabulary[codes[offsets[i]:offsets[i + 1]]]``."""

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Split texts on ASCII whitespace and dictionary-encode the words."""
    tokens = pc.ascii_split_whitespace(texts)
    encoded = tokens.flatten().dictionary_encode()
    codes = encoded.indices.to_numpy()
    # Leading or trailing whitespace produces an empty token.
    is_word = (pc.binary_length(encoded.dictionary).to_numpy() > 0)[codes]
    return TokenizedTexts(
        encoded.dictionary,
        codes[is_word],
        sizes_to_offsets(is_word)[tokens.offsets.to_numpy()],
    )


class Shingles(NamedTuple):
    """The text index, first word index and hash of each word shingle, in text order."""

    texts: np.ndarray
    starts: np.ndarray
    hashes: np.ndarray

    def keys(self) -> np.ndarray:
        """Return hash keys that are equal for identical shingles within the same text."""
        return self.hashes + mix64(self.texts)

    def repeated(self) -> np.ndarray:
        """Return a mask of the shingles that occur more than once in their text."""
        keys = self.keys()
        order = np.argsort(keys)
        duplicate_idx = np.flatnonzero(np.diff(keys[order]) == 0)
        is_repeated = np.zeros(len(keys), bool)
        is_repeated[order[duplicate_idx]] = is_repeated[order[duplicate_idx + 1]] = True
        return is_repeated


def word_windows(word_hashes: np.ndarray, offsets: np.ndarray, width: int) -> Shingles:
    """Return all shingles of ``width`` words. A shorter or empty text yields a single shingle."""
    lengths = np.diff(offsets)
    text_idx, positions = expand_runs(np.maximum(lengths - width + 1, 1))
    # Zero-pad each text to fill short windows and prevent windows from crossing text boundaries.
    padded = np.insert(word_hashes, np.repeat(offsets[1:], width), 0)
    num_windows = len(padded) - width + 1
    hashes = hash_rows(padded[shift : shift + num_windows] for shift in range(width))
    starts = offsets[text_idx] + positions
    return Shingles(text_idx, starts, hashes[starts + text_idx * width])
