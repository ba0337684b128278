"""64-bit SimHash fingerprints (Charikar, 2002), computed by a weighted bitwise vote of term hashes.

The fraction of matching bits in two fingerprints estimates the angle between their texts' term
weight vectors: about half match for unrelated texts, and all match for identical texts. A term's
weight grows with its length, a proxy for rarity, and with the logarithm of its frequency. No corpus
statistics are used, so fingerprints can be stored and compared with those from later crawls.
"""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickframe.functions.numeric import ColumnOrName, as_column
from tickframe.llm.arrays import map_texts
from tickframe.llm.block_tables import FINGERPRINT_BITS, RADIUS, assign_hamming_clusters
from tickframe.llm.corpus import id_as_long, to_valid_utf8
from tickframe.llm.words import split_words
from tickframe.sources.tables import materialize

# Cap the length used for weighting, so that long terms such as URLs or hashes do not dominate.
_MAX_TERM_LENGTH = 10

_BIT_SIGNS = (
    np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little")
    * 2.0
    - 1
)


def _compute_fingerprints(texts: pa.Array) -> pa.Array:
    words = split_words(texts)
    lowered = pc.utf8_lower(words.vocabulary)
    trimmed = pc.ascii_trim(lowered, string.punctuation)
    terms = pc.if_else(pc.equal(trimmed, ""), lowered, trimmed).dictionary_encode()
    term_bytes = terms.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, term_bytes), "<u8", len(term_bytes)
    )
    length_weights = (
        np.minimum(pc.utf8_length(terms.dictionary).to_numpy(), _MAX_TERM_LENGTH) ** 2.0
    )

    doc_indices = np.repeat(np.arange(len(texts)), np.diff(words.offsets))
    codes = terms.indices.to_numpy()[words.codes]
    doc_term_keys, counts = np.unique(doc_indices << 32 | codes, return_counts=True)
    term_ids = doc_term_keys & 0xFFFFFFFF
    bin_offsets = doc_term_keys >> 32 << 8
    weights = length_weights[term_ids] * np.frexp(counts)[1]
    # Sum the weights by value for each hash byte, which computes the votes for eight bits at once.
    # The weights are integers, so the sums are exact regardless of order.
    votes = [
        np.bincount(bin_offsets + byte, weights, len(texts) << 8).reshape(-1, 256)
        @ _BIT_SIGNS
        for byte in hashes[term_ids].view(np.uint8).reshape(-1, 8).T
    ]
    return pa.array(np.packbits(np.hstack(votes) > 0, bitorder="little").view("<i8"))


def simhash(text: str) -> Column:
    """Compute the SimHash fingerprint of each full text in a column, as a signed 64-bit integer.

    Texts are split on ASCII whitespace. Terms are lowercased and stripped of leading and trailing
    ASCII punctuation, unless they consist only of punctuation. A term's weight is the square of its
    length (with length capped at 10) times the bit length of its count. A tied vote leaves the bit
    unset, so null, empty and blank texts have the fingerprint 0.
    """
    return map_texts(_compute_fingerprints, "long", to_valid_utf8(text))


def hamming_similarity(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Return the fraction of matching bits in two fingerprints, from 0 to 1."""
    return (
        1 - F.bit_count(as_column(left).bitwiseXOR(as_column(right))) / FINGERPRINT_BITS
    )


def fingerprint_documents(docs: DataFrame, radius: int = RADIUS) -> DataFrame:
    """Compute ``fingerprint``, ``class_id`` and ``n_links`` for each ``doc_id`` and ``text`` row.

    See ``simhash`` and ``assign_hamming_clusters`` for their definitions. Null and empty texts form
    one cluster, and long texts are not truncated. Duplicate rows get identical results and count as
    links of each other. Other columns are ignored, regardless of name. Empty input produces empty
    output.
    """
    fingerprints = docs.select(id_as_long(), simhash("text").alias("fingerprint"))
    return assign_hamming_clusters(materialize(fingerprints, "fingerprints"), radius)
