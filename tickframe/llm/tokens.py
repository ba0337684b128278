"""Compute token id and token count columns using a ``tokenizer.json`` file."""

import json
import os
from collections.abc import Sequence
from contextlib import suppress
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tickframe.llm.arrays import (
    from_byte_buffer,
    to_byte_buffer,
    map_texts,
    sizes_to_offsets,
)
from tickframe.llm.corpus import to_valid_utf8

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
DEFAULT_TOKENIZER_FILE = "byte_bpe_50k.json"

# Token ids are serialized as little-endian unsigned 32-bit integers.
TOKEN_ID_DTYPE = "<u4"
TOKEN_ID_BYTES = 4

# The regex that byte-level BPE tokenizers use to split text before applying merges.
_PRETOKENIZER_PATTERN = (
    r"(?:'(?:[stmd]|re|ve|ll)| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+)|\s+(?!\S)|\s+"
)
# Lookup table of bytes that cannot start a UTF-8 whitespace character.
_IS_WORD_START_BYTE = ~np.isin(np.arange(256), [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3])
# Larger slices have a higher share of duplicate words, which are encoded only once.
_SLICE_BYTES = 8 * 2**20


def _load_merge_ranks(config: dict) -> dict[bytes, int]:
    """Return the merge ranks of a plain byte-level BPE, or an empty dict for other tokenizers."""
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    unsupported_options = [
        config.get("normalizer"),
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
        *map(model.get, ("dropout", "continuing_subword_prefix", "end_of_word_suffix")),
    ]
    if (
        model.get("type") != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or any(unsupported_options)
    ):
        return {}
    # Printable bytes map to their own code points; the rest map to code points starting at 256.
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    non_printable = sorted(set(range(256)) - set(printable))
    char_to_byte = {chr(b): b for b in printable} | {
        chr(256 + i): b for i, b in enumerate(non_printable)
    }
    merged_tokens = ["".join(pair).replace(" ", "") for pair in model["merges"]]
    ids = [model["vocab"][token] for token in merged_tokens]
    if ids != sorted(set(ids)) or not char_to_byte.keys() <= model["vocab"].keys():
        return {}
    return {
        bytes(map(char_to_byte.get, token)): model["vocab"][token]
        for token in (*char_to_byte, *merged_tokens)
    }


def _split_at_word_starts(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Split texts before each space that precedes a word, which is always a byte-level BPE boundary.

    Returns the dictionary-encoded words and each text's offset into them.
    """
    data, offsets = to_byte_buffer(texts)
    spaces = np.flatnonzero(data[:-1] == ord(" "))
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[spaces[_IS_WORD_START_BYTE[data[spaces + 1]]]] = is_boundary[
        offsets
    ] = True
    boundaries = np.flatnonzero(is_boundary)
    return from_byte_buffer(data, boundaries).dictionary_encode(), np.searchsorted(
        boundaries, offsets
    )


def _to_token_id_array(encoded: Sequence[np.ndarray]) -> pa.ListArray:
    ids = np.concatenate([np.empty(0, TOKEN_ID_DTYPE), *encoded])
    return pa.ListArray.from_arrays(
        sizes_to_offsets([len(text_ids) for text_ids in encoded]), ids
    )


class Encoder:
    """Produces the same ids as ``tokenizers``, without adding special tokens or truncating.

    For a plain byte-level BPE, ``tiktoken`` applies the same merges about ten times faster, and
    only the distinct words of each batch are encoded. The tokenizer is loaded once and broadcast to
    the executors.
    """

    def __init__(self, spark: SparkSession, path: str | None = None):
        """Load the tokenizer from ``path``, which defaults to ``$TOKENIZER_DIR/byte_bpe_50k.json``."""
        file = (
            Path(path)
            if path
            else Path(os.environ[TOKENIZER_DIR_ENV_VAR], DEFAULT_TOKENIZER_FILE)
        )
        tokenizer = Tokenizer.from_file(str(file))
        tokenizer.no_truncation()
        tokenizer.no_padding()
        ranks = _load_merge_ranks(json.loads(tokenizer.to_str()))
        fast_encoder = ranks and tiktoken.Encoding(
            file.name,
            pat_str=_PRETOKENIZER_PATTERN,
            mergeable_ranks=ranks,
            special_tokens={},
        )
        self._added = [
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        ]
        self._token_bytes = np.zeros(max(tokenizer.get_vocab().values()) + 1, np.uint16)
        self._token_bytes[list(ranks.values())] = list(map(len, ranks))
        # The size of both broadcasts is bounded by the vocabulary.
        self._general, self._fast = map(
            spark.sparkContext.broadcast, (tokenizer, fast_encoder)
        )

    def encode(self, text: str) -> np.ndarray:
        if self._fast.value and not any(token in text for token in self._added):
            # tiktoken's regex engine fails on a million consecutive spaces; fall back if it does.
            with suppress(ValueError):
                return self._fast.value.encode_to_numpy(text, disallowed_special=())
        return np.array(
            self._general.value.encode(text, add_special_tokens=False).ids,
            TOKEN_ID_DTYPE,
        )

    def encode_all(self, texts: pa.Array) -> pa.ListArray:
        """Encode a batch of texts, with the same result as calling ``encode`` on each."""
        batch_bytes = to_byte_buffer(texts)[0].tobytes()
        if self._fast.value and not any(
            token.encode() in batch_bytes for token in self._added
        ):
            with suppress(ValueError):
                return self._encode_distinct_words(texts)
        return _to_token_id_array([self.encode(text) for text in texts.to_pylist()])

    def _encode_distinct_words(self, texts: pa.Array) -> pa.ListArray:
        words, offsets = _split_at_word_starts(texts)
        codes = words.indices.to_numpy()
        is_first = np.zeros(len(words.dictionary), bool)
        is_first[codes[offsets[offsets < len(codes)]]] = True
        # Except for each text's first word, words have a leading space, so they can be encoded in
        # a single call without merging across word boundaries.
        data, word_offsets = to_byte_buffer(words.dictionary.filter(~is_first))
        ids = self._fast.value.encode_to_numpy(
            data.tobytes().decode(), disallowed_special=()
        )
        word_offsets = np.searchsorted(
            sizes_to_offsets(self._token_bytes[ids]), word_offsets
        )
        first_word_ids = [
            self.encode(word.decode())
            for word in words.dictionary.filter(is_first).to_pylist()
        ]
        id_lookup = pa.concat_arrays(
            [
                pa.ListArray.from_arrays(word_offsets, ids),
                _to_token_id_array(first_word_ids),
            ]
        )
        lookup_idx = (
            np.where(
                is_first,
                len(word_offsets) - 1 + np.cumsum(is_first),
                np.cumsum(~is_first),
            )
            - 1
        )
        encoded_words = id_lookup.take(lookup_idx[codes])
        return pa.ListArray.from_arrays(
            encoded_words.offsets.take(offsets), encoded_words.values
        )

    def count(self, text_col: str) -> Column:
        """Return the token count of a text column, or 0 for null."""

        def count_tokens(texts: pa.Array) -> pa.Array:
            return self.encode_all(texts).value_lengths().cast(pa.int64())

        return map_texts(count_tokens, "long", to_valid_utf8(text_col), _SLICE_BYTES)

    def first_tokens(self, text_col: Column, count: Column) -> Column:
        """Truncate text to ``count`` tokens, rounding up to a whole character. Null stays null."""

        def truncate(text: str, num_tokens: int) -> str:
            encoded = self._general.value.encode(text, add_special_tokens=False)
            return text[: encoded.token_to_chars(num_tokens - 1)[1]]

        def truncate_batch(texts: pa.Array, counts: pa.Array) -> pa.Array:
            pairs = zip(texts.to_pylist(), counts.to_pylist())
            return pa.array(
                [text and truncate(text, num_tokens) for text, num_tokens in pairs],
                pa.string(),
            )

        return F.arrow_udf(truncate_batch, "string")(F.make_valid_utf8(text_col), count)

    def narrowest_type(self, end_id: int) -> str:
        """Return the uint16 dtype if it fits the vocabulary and ``end_id``, otherwise uint32."""
        return (
            "<u2" if max(len(self._token_bytes) - 1, end_id) < 2**16 else TOKEN_ID_DTYPE
        )

    def ids(self, text_col: str, end_id: int, id_type: str = TOKEN_ID_DTYPE) -> Column:
        """Return the token ids followed by ``end_id``, as ``id_type`` bytes. Null counts as empty."""

        def encode_batch(texts: pa.Array) -> pa.Array:
            id_lists = self.encode_all(texts)
            offsets = id_lists.offsets.to_numpy()
            ids = np.insert(
                id_lists.values.to_numpy().astype(id_type), offsets[1:], end_id
            )
            return from_byte_buffer(
                ids, (offsets + np.arange(len(offsets))) * ids.itemsize
            )

        return map_texts(encode_batch, "binary", to_valid_utf8(text_col), _SLICE_BYTES)
