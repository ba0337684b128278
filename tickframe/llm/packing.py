"""Pack documents into training sequences that each mix the sources in target proportions.

Each source has a queue of its documents' tokens, with documents ordered by hash. Sequences are
filled from the queues by deficit round-robin (Shreedhar and Varghese, 1995). The scheduler state at
any sequence can be computed directly, so each task starts with the same deficits that a sequential
pass over all earlier partitions would produce, and tokens are shuffled only once.
"""

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickframe.llm.arrays import (
    from_byte_buffer,
    to_byte_buffer,
    sizes_to_offsets,
    iter_slices,
)
from tickframe.llm.corpus import id_as_long
from tickframe.llm.prefix_sums import Source, compute_source_offsets, random_sort_key
from tickframe.llm.round_robin import DeficitRoundRobin
from tickframe.llm.tokens import TOKEN_ID_BYTES, TOKEN_ID_DTYPE, Encoder
from tickframe.sources.tables import materialize

SEQUENCE_LENGTH = 1024

PIECE_SCHEMA = (
    "doc_id long, source string, queue_start long, doc_tokens long, start long, length long, "
    "sequence_id long, offset long, ids binary"
)


def _cut(
    docs: pa.RecordBatch, scheduler: DeficitRoundRobin, storage_dtype: str
) -> pa.RecordBatch:
    """Split queued documents into pieces at the boundaries of their queue's round-robin turns."""
    queue_indices = pc.index_in(
        docs["source"], pa.array(scheduler.sources, pa.string())
    ).to_numpy()
    doc_starts = docs["queue_start"].to_numpy()
    doc_sizes = docs["doc_tokens"].to_numpy()
    doc_indices, rounds = scheduler.rounds_serving(queue_indices, doc_starts, doc_sizes)
    turn_start, turn_end, turn_offset = scheduler.turns(
        queue_indices[doc_indices], rounds
    )
    piece_starts = np.maximum(turn_start, doc_starts[doc_indices])
    lengths = np.minimum(turn_end, (doc_starts + doc_sizes)[doc_indices]) - piece_starts
    token_ids = (
        to_byte_buffer(docs["ids"])[0].view(storage_dtype).astype(TOKEN_ID_DTYPE)
    )
    pieces = {
        **{
            name: docs[name].take(doc_indices)
            for name in docs.column_names
            if name != "ids"
        },
        "start": piece_starts - doc_starts[doc_indices],
        "length": lengths,
        "sequence_id": rounds,
        "offset": turn_offset + piece_starts - turn_start,
        "ids": from_byte_buffer(token_ids, sizes_to_offsets(lengths) * TOKEN_ID_BYTES),
    }
    return pa.record_batch(pieces).filter(lengths > 0)


def pack_mixture(
    docs: DataFrame,
    weights: Mapping[Source, float] | None = None,
    sequence_length: int = SEQUENCE_LENGTH,
    eos_token_id: int = 0,
    tokenizer_path: str | None = None,
    seed: int = 0,
    block_size: int = 1,
) -> DataFrame:
    """Tokenize documents and assign every token to exactly one sequence.

    ``docs`` must have ``doc_id``, ``text`` and ``source`` columns. Each document is encoded as its
    token IDs followed by ``eos_token_id``. Returns one row per piece, with its ``start`` within the
    document's ``doc_tokens`` tokens, its ``length`` and ``ids`` (as ``TOKEN_ID_DTYPE`` bytes), and
    its ``offset`` within sequence ``sequence_id``. All sequences except the last are full.

    By default, sources are weighted by token count, so every sequence matches the corpus
    distribution. Custom ``weights`` apply until a source is exhausted. Piece length is roughly a
    source's share of a sequence, which leaves little context when there are many sources. With a
    larger ``block_size``, a source accumulates its deficit until it can emit that many consecutive
    tokens. Proportions then hold across several sequences rather than within each one, and the end
    of each source leaves less than one block unfilled.

    Null or empty text is encoded as just ``eos_token_id``, and long text spans multiple sequences.
    A null source is treated as a separate source. Rows with null IDs and duplicate rows are all
    packed, and can be distinguished by ``source`` and ``queue_start``. The result is independent of
    row order. Other columns are ignored regardless of name. Empty input produces empty output.
    """
    encoder = Encoder(docs.sparkSession, tokenizer_path)
    storage_dtype = encoder.narrowest_type(eos_token_id)
    source = F.col("source").cast("string")
    token_ids = encoder.ids("text", eos_token_id, storage_dtype)
    encoded_df = docs.select(
        id_as_long(),
        source.alias("source"),
        random_sort_key(seed),
        token_ids.alias("ids"),
    )
    token_count = (F.octet_length("ids") / np.dtype(storage_dtype).itemsize).cast(
        "long"
    )
    queued_df, source_sizes = compute_source_offsets(
        materialize(encoded_df.withColumn("size", token_count), "ids", "zstd")
    )
    scheduler = DeficitRoundRobin(
        source_sizes,
        source_sizes if weights is None else weights,
        sequence_length,
        block_size,
    )

    def split_into_pieces(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from (
                _cut(batch[row_slice], scheduler, storage_dtype)
                for row_slice in iter_slices(batch["ids"])
            )

    positioned_df = queued_df.withColumnsRenamed(
        {"size_before": "queue_start", "size": "doc_tokens"}
    )
    positioned_df = positioned_df.select(
        "doc_id", "source", "queue_start", "doc_tokens", "ids"
    )
    return positioned_df.mapInArrow(split_into_pieces, PIECE_SCHEMA)


def assemble_sequences(
    pieces: DataFrame, sequence_length: int = SEQUENCE_LENGTH, padding_id: int = 0
) -> DataFrame:
    """Concatenate the pieces from ``pack_mixture`` into padded sequences.

    Returns one row per ``sequence_id``, with its ``n_tokens`` and padded ``ids``.
    """
    sequences_df = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        # The collected list is bounded: a sequence has at most one piece per token.
        F.array_sort(F.collect_list(F.struct("offset", "ids"))).alias("pieces"),
    )
    token_ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, piece_ids: F.concat(acc, piece_ids)
    )
    padded_ids = F.rpad(
        token_ids,
        sequence_length * TOKEN_ID_BYTES,
        F.lit(np.array(padding_id, TOKEN_ID_DTYPE).tobytes()),
    )
    return sequences_df.select("sequence_id", "n_tokens", padded_ids.alias("ids"))
