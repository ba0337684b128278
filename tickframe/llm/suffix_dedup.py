"""Exact substring deduplication across documents, using suffix arrays.

A single suffix array over the corpus would shuffle many times the corpus size. However, only
suffixes that start with the same ``min_bytes`` window need to be co-located, and those share an
anchor:

1. Documents are hash-partitioned into blocks, and anchors are counted across blocks. Most anchors
   occur in only one document, so their suffixes cannot match and are pruned.
2. The remaining suffixes are sharded by anchor, as short pieces of text that are deduplicated
   within each block first. To limit skew, the windows of a hot anchor are sharded by content hash.
3. Each shard builds its suffix array blockwise with a difference cover. Adjacent suffixes with the
   same window form a group, in which all but those of the earliest document are marked.
4. The marked spans are sent back to their blocks and removed.

Hashes are used only for routing; matches are always compared byte for byte. Stages exchange NumPy
records in message batches (see ``parcels``), and each block sends a bounded number of batches. The
plan is deterministic, so lost partitions can be recomputed.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickframe.llm.anchors import find_anchored_runs, hash_windows
from tickframe.llm.arrays import (
    from_byte_buffer,
    to_byte_buffer,
    sizes_to_offsets,
    is_run_start,
    expand_runs,
)
from tickframe.llm.corpus import (
    wrap_in_row_struct,
    id_as_long,
    null_to_empty,
    recompute_n_chars,
)
from tickframe.llm.parcels import (
    FAN_OUT,
    MESSAGE_BATCH_SCHEMA,
    Exchange,
    make_records,
    unpack_records,
    unpack_payload,
    get_receiver,
)
from tickframe.llm.suffix_sorting import SuffixSorter
from tickframe.session import get_parallelism

MIN_BYTES = 50
BLOCK_BYTES = 8 * 2**20
HOT_RUN_THRESHOLD = 100_000

RESULT_SCHEMA = (
    "doc_id long, n_bytes long, spans array<struct<start:long,end:long>>, kept binary"
)

_WINDOWS_PER_PIECE = 64
_PIECE_BATCH_SIZE = 250_000
_SHARDS_PER_TASK = 32
_MAX_TASKS = 200_000
_MAX_DOC_ID = np.iinfo(np.int64).max

_FINGERPRINT_COUNT_DTYPE = np.dtype(
    [("print", "u4"), ("runs", "u4"), ("several_texts", "?")]
)
_SHARED_FINGERPRINT_DTYPE = np.dtype([("print", "u4"), ("hot", "?")])
# A span marks bytes to remove. If ``echo`` is nonzero, it is a reference instead: the relative
# offset of an identical piece in the same document, whose removals also apply here.
_SPAN_DTYPE = np.dtype([("start", "u4"), ("size", "u4"), ("echo", "i4")])
# Only pieces flagged ``is_new`` carry a payload. The others are already resolved to spans.
_PIECE_DTYPE = np.dtype([*_SPAN_DTYPE.descr, ("doc_id", "i8"), ("is_new", "?")])


def _deduplicate_texts(
    texts: pa.Array, doc_ids: np.ndarray
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the distinct texts, each input's dictionary code, and the minimum id per code."""
    encoded = texts.dictionary_encode()
    codes = encoded.indices.to_numpy()
    min_doc_ids = np.full(len(encoded.dictionary), _MAX_DOC_ID)
    np.minimum.at(min_doc_ids, codes, doc_ids)
    return encoded.dictionary, codes, min_doc_ids


class _DocumentBlock:
    """A block's documents in one byte buffer, sorted so that every stage sees the same offsets."""

    def __init__(self, rows: pa.Table):
        self.rows = rows.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        self.number = rows["block"][0].as_py()
        self.doc_ids = self.rows["doc_id"].fill_null(_MAX_DOC_ID).to_numpy()
        self.data, self.offsets = to_byte_buffer(self.rows["text"].combine_chunks())

    def to_character_border(self, positions: np.ndarray, direction: int) -> np.ndarray:
        """Align positions to UTF-8 character boundaries, moving forwards (1) or backwards (-1)."""
        for _ in range(3):
            is_continuation = self.data.take(positions, mode="clip") & 0xC0 == 0x80
            positions = positions + direction * (
                is_continuation & ~np.isin(positions, self.offsets)
            )
        return positions


@dataclass(frozen=True)
class _DedupStages:
    """The executor-side logic of each stage, applied to one block or shard at a time."""

    min_bytes: int
    exchange: Exchange
    hot_runs: int
    whole_characters: bool

    @property
    def shards(self) -> int:
        return self.exchange.addresses

    def _runs(self, block: _DocumentBlock) -> tuple[np.ndarray, np.ndarray]:
        """Return the block's runs and their keys, sorted by (shard, 32-bit anchor fingerprint)."""
        runs = find_anchored_runs(block.data, block.offsets, self.min_bytes)
        keys = (runs["anchor"] % self.shards << 32 | runs["anchor"] >> 32).astype(
            np.int64
        )
        order = np.argsort(keys)
        return runs.take(order), keys[order]

    def tally_anchors(self, rows: pa.Table) -> pa.Table:
        runs, keys = self._runs(block := _DocumentBlock(rows))
        key_starts = np.flatnonzero(is_run_start(keys))
        text_idx = runs["text"]
        is_multi_doc = np.minimum.reduceat(text_idx, key_starts) < np.maximum.reduceat(
            text_idx, key_starts
        )
        counts = make_records(
            _FINGERPRINT_COUNT_DTYPE,
            keys[key_starts],
            np.diff(key_starts, append=len(keys)),
            is_multi_doc,
        )
        return self.exchange.post(block.number, keys[key_starts] >> 32, counts)

    def find_shared(self, messages: pa.Table) -> pa.Table:
        counts, block_ids = unpack_records(messages, _FINGERPRINT_COUNT_DTYPE)
        _, anchor_idx, block_counts = np.unique(
            counts["print"], return_inverse=True, return_counts=True
        )
        is_shared = counts["several_texts"] | (block_counts > 1)[anchor_idx]
        is_hot = (
            np.bincount(anchor_idx, counts["runs"])[anchor_idx[is_shared]]
            > self.hot_runs
        )
        shared_anchors = make_records(
            _SHARED_FINGERPRINT_DTYPE, counts["print"][is_shared], is_hot
        )
        return self.exchange.post(
            get_receiver(messages), block_ids[is_shared], shared_anchors
        )

    def send_pieces(self, rows: pa.Table, messages: pa.Table) -> pa.Table:
        runs, keys = self._runs(block := _DocumentBlock(rows))
        shared_anchors, shard_ids = unpack_records(messages, _SHARED_FINGERPRINT_DTYPE)
        shared_keys = shard_ids << 32 | shared_anchors["print"]
        key_starts = np.searchsorted(keys, shared_keys)
        anchor_idx, run_pos = expand_runs(
            np.searchsorted(keys, shared_keys, "right") - key_starts
        )
        batches = self._cut(
            block,
            runs.take(key_starts[anchor_idx] + run_pos),
            shared_anchors["hot"][anchor_idx],
        )
        return pa.concat_tables([self._post_pieces(block, *batch) for batch in batches])

    def _cut(
        self, block: _DocumentBlock, runs: np.ndarray, is_hot: np.ndarray
    ) -> Iterator[tuple]:
        """Split runs into pieces, assign each piece a shard, and yield them in bounded batches."""
        strides = np.where(is_hot, 1, _WINDOWS_PER_PIECE)
        piece_counts = (runs["windows"] + strides - 1) // strides
        batch_bounds = (
            np.flatnonzero(np.diff(np.cumsum(piece_counts) // _PIECE_BATCH_SIZE)) + 1
        )
        for batch_idx in np.split(np.arange(len(runs)), batch_bounds):
            run, piece_pos = expand_runs(piece_counts[batch_idx])
            stride = strides[batch_idx[run]]
            is_hot_piece = is_hot[batch_idx[run]]
            run = runs.take(batch_idx[run])
            starts = run["start"] + piece_pos * stride
            sizes = (
                np.minimum(stride, run["windows"] - piece_pos * stride)
                + self.min_bytes
                - 1
            )
            if is_hot_piece.any():
                run["anchor"][is_hot_piece] = hash_windows(
                    block.data, starts[is_hot_piece], self.min_bytes
                )
            yield block.doc_ids[run["text"]], starts, sizes, run["anchor"] % self.shards

    def _post_pieces(
        self, block: _DocumentBlock, doc_ids, starts, sizes, shard_ids
    ) -> pa.Table:
        width = self.min_bytes + _WINDOWS_PER_PIECE
        windows = np.lib.stride_tricks.sliding_window_view(
            np.pad(block.data, (0, width)), width
        )
        texts = from_byte_buffer(
            windows[starts][np.arange(width) < sizes[:, None]], sizes_to_offsets(sizes)
        )
        distinct_texts, codes, min_doc_ids = _deduplicate_texts(texts, doc_ids)
        earliest_idx = np.flatnonzero(doc_ids == min_doc_ids[codes])
        canonical_idx = np.full(len(distinct_texts), len(starts))
        np.minimum.at(canonical_idx, codes[earliest_idx], earliest_idx)
        is_new = canonical_idx[codes] == np.arange(len(starts))
        ref_offsets = np.zeros(len(starts), np.int64)
        ref_offsets[earliest_idx] = (
            starts[canonical_idx[codes[earliest_idx]]] - starts[earliest_idx]
        )
        # Duplicates and references need no matching, so route them by block number instead.
        shard_ids = np.where(is_new, shard_ids, block.number % self.shards)
        pieces = make_records(
            _PIECE_DTYPE, starts, sizes, ref_offsets, doc_ids * is_new, is_new
        )
        payload = from_byte_buffer(
            to_byte_buffer(texts.filter(is_new))[0], sizes_to_offsets(sizes * is_new)
        )
        return self.exchange.post(block.number, shard_ids, pieces, payload)

    def match_pieces(self, messages: pa.Table) -> pa.Table:
        pieces, block_ids = unpack_records(messages, _PIECE_DTYPE)
        new_idx = np.flatnonzero(pieces["is_new"])
        texts = from_byte_buffer(
            unpack_payload(messages), sizes_to_offsets(pieces["size"][new_idx])
        )
        distinct_texts, codes, min_doc_ids = _deduplicate_texts(
            texts, pieces["doc_id"][new_idx]
        )
        is_earliest = pieces["doc_id"][new_idx] == min_doc_ids[codes]
        earliest_idx = new_idx[is_earliest]
        codes = codes[is_earliest]

        # Remove later duplicates in full; from the earliest piece, remove only suffix array matches.
        text_idx, starts, sizes = self._repeated_spans(distinct_texts, min_doc_ids)
        span_offsets = np.searchsorted(text_idx, np.arange(len(distinct_texts) + 1))
        piece_idx, span_pos = expand_runs(np.diff(span_offsets)[codes])
        span_idx = span_offsets[codes[piece_idx]] + span_pos
        piece_idx = earliest_idx[piece_idx]
        partial_spans = make_records(
            _SPAN_DTYPE,
            pieces["start"][piece_idx] + starts[span_idx],
            sizes[span_idx],
            0,
        )
        full_spans = np.delete(
            make_records(_SPAN_DTYPE, *(pieces[name] for name in _SPAN_DTYPE.names)),
            earliest_idx,
        )
        receivers = np.concatenate(
            [block_ids[piece_idx], np.delete(block_ids, earliest_idx)]
        )
        return self.exchange.post(
            get_receiver(messages),
            receivers,
            np.concatenate([partial_spans, full_spans]),
        )

    def _repeated_spans(
        self, texts: pa.Array, doc_ids: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return (text index, start, size) for each run of windows also found under a smaller id."""
        data, offsets = to_byte_buffer(texts)
        text_idx = np.repeat(np.arange(len(texts), dtype=np.int32), np.diff(offsets))
        segment_sizes = np.full((len(texts), 2), self.min_bytes - 1)
        segment_sizes[:, 0] = np.diff(offsets) - segment_sizes[:, 1]
        is_window_start = np.repeat(
            np.tile([True, False], len(texts)), segment_sizes.ravel()
        )
        sorter = SuffixSorter(data)
        is_duplicate = np.zeros(len(data) + 1, bool)
        for bucket in sorter.buckets(is_window_start):
            is_group_start = sorter.opens_prefix(bucket, self.min_bytes)
            ids = doc_ids[text_idx[bucket]]
            min_ids = np.minimum.reduceat(ids, np.flatnonzero(is_group_start))
            is_duplicate[bucket[ids > min_ids[np.cumsum(is_group_start) - 1]]] = True
        starts, ends = (
            np.flatnonzero(np.diff(is_duplicate, prepend=False)).reshape(-1, 2).T
        )
        return (
            text_idx[starts],
            starts - offsets[text_idx[starts]],
            ends - starts + self.min_bytes - 1,
        )

    def _with_echoes(self, spans: np.ndarray) -> np.ndarray:
        """Resolve each reference to the spans starting in its target piece, then sort by start."""
        refs = spans[spans["echo"] != 0]
        direct_spans = spans[spans["echo"] == 0]
        direct_spans = direct_spans.take(np.argsort(direct_spans["start"]))
        target_starts = refs["start"].astype(np.int64) + refs["echo"]
        target_ends = target_starts + refs["size"] - self.min_bytes + 1
        lower, upper = np.searchsorted(
            direct_spans["start"], [target_starts, target_ends]
        )
        ref_idx, span_pos = expand_runs(upper - lower)
        resolved_spans = direct_spans.take(lower[ref_idx] + span_pos)
        resolved_spans["start"] = resolved_spans["start"] - refs["echo"][ref_idx]
        spans = np.concatenate([direct_spans, resolved_spans])
        return spans.take(np.argsort(spans["start"], kind="stable"))

    def remove_spans(self, rows: pa.Table, messages: pa.Table) -> pa.Table:
        block = _DocumentBlock(rows)
        spans = self._with_echoes(unpack_records(messages, _SPAN_DTYPE)[0])
        starts = spans["start"].astype(np.int64)
        max_ends = np.maximum.accumulate(starts + spans["size"])
        text_idx = np.searchsorted(block.offsets, starts, "right") - 1
        is_group_start = is_run_start(text_idx) | (starts > np.roll(max_ends, 1))
        text_idx, starts, ends = (
            text_idx[is_group_start],
            starts[is_group_start],
            max_ends[np.roll(is_group_start, -1)],
        )
        if self.whole_characters:
            starts, ends = block.to_character_border(
                starts, 1
            ), block.to_character_border(ends, -1)

        boundaries = np.column_stack([starts, ends]).ravel()
        segment_sizes = np.diff(boundaries, prepend=0, append=len(block.data))
        keep_mask = np.repeat(np.arange(len(segment_sizes)) % 2 == 0, segment_sizes)
        span_offsets = np.searchsorted(text_idx, np.arange(len(block.offsets)))
        relative_bounds = [
            positions - block.offsets[text_idx] for positions in (starts, ends)
        ]
        spans = pa.StructArray.from_arrays(relative_bounds, ["start", "end"])
        kept_bytes = from_byte_buffer(
            block.data[keep_mask],
            block.offsets - sizes_to_offsets(ends - starts)[span_offsets],
        )
        return pa.table(
            {
                "doc_id": block.rows["doc_id"],
                "n_bytes": np.diff(block.offsets),
                "spans": pa.ListArray.from_arrays(span_offsets, spans),
                "kept": kept_bytes,
                **{
                    name: block.rows[name]
                    for name in block.rows.column_names
                    if name == "row"
                },
            }
        )


def remove_repeated_passages(
    docs: DataFrame,
    min_bytes: int = MIN_BYTES,
    block_bytes: int = BLOCK_BYTES,
    hot_runs: int = HOT_RUN_THRESHOLD,
    fan_out: int = FAN_OUT,
) -> DataFrame:
    """Remove every ``min_bytes`` substring of ``text`` that also occurs under a smaller ``doc_id``.

    Substrings are matched on the UTF-8 bytes of the original input and never cross documents.
    Returns one row per input row, with ``doc_id``, ``n_bytes``, the maximal removed ``spans`` (end
    exclusive) and the ``kept`` bytes. A span boundary may split a multi-byte character.
    ``block_bytes``, ``hot_runs`` (the run count above which an anchor is spread across shards) and
    the exchange's ``fan_out`` are tuning parameters and do not affect the result.

    Null text is treated as empty, long texts are not truncated, and null ids sort last. Duplicates
    within a document, or between rows with the same id, are kept. Other columns are ignored,
    regardless of their names. Empty input produces an empty result.
    """
    texts = docs.select(
        id_as_long(), null_to_empty("text").cast("binary").alias("text")
    )
    return _run_dedup_stages(texts, min_bytes, block_bytes, hot_runs, fan_out)


def drop_repeated_passages(
    docs: DataFrame, min_bytes: int = MIN_BYTES, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Return full rows with the spans found by ``remove_repeated_passages`` removed from ``text``.

    Characters that a span only partly covers are kept. No rows are dropped: a fully duplicated text
    becomes empty, and null stays null. ``n_chars`` is recomputed if the column is present.
    """
    # Empty the text in the row struct to avoid shuffling it twice, while preserving nulls.
    row_without_text = F.col("row").withField("text", F.substring("row.text", 1, 0))
    texts = wrap_in_row_struct(
        docs, id_as_long(), null_to_empty("text").cast("binary").alias("text")
    )
    deduplicated = _run_dedup_stages(
        texts.withColumn("row", row_without_text),
        min_bytes,
        block_bytes,
        whole_characters=True,
    )
    text = F.concat("row.text", F.col("kept").cast("string"))
    rows = deduplicated.select(F.col("row").withField("text", text).alias("row"))
    return recompute_n_chars(rows.select("row.*"))


def _run_dedup_stages(
    texts: DataFrame,
    min_bytes: int,
    block_bytes: int,
    hot_runs: int = HOT_RUN_THRESHOLD,
    fan_out: int = FAN_OUT,
    whole_characters: bool = False,
) -> DataFrame:
    """Run the dedup stages on ``doc_id`` and binary ``text``, passing through any ``row`` column."""
    if min_bytes < 16:
        raise ValueError("Passages must be at least 16 bytes long.")
    min_blocks = (
        texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    ) // block_bytes + 1
    parallelism = get_parallelism(texts.sparkSession)
    # Pieces overlap, so with heavy duplication their total size exceeds the corpus size.
    num_shards = max(2 * min_blocks, parallelism)
    exchange = Exchange(
        num_shards, fan_out, min(num_shards // _SHARDS_PER_TASK, _MAX_TASKS)
    )
    stages = _DedupStages(min_bytes, exchange, hot_runs, whole_characters)
    block_id = F.pmod(F.xxhash64("doc_id", "text"), F.lit(max(min_blocks, parallelism)))
    # Spark shuffles the texts once, and the three stages that need them reuse the shuffle output.
    blocks = exchange.grouped(texts.withColumn("block", block_id), "block")

    deliver = exchange.deliver
    anchor_counts = deliver(
        blocks.applyInArrow(
            lambda rows: stages.tally_anchors(rows), MESSAGE_BATCH_SCHEMA
        )
    )
    shared_anchors = deliver(
        anchor_counts.applyInArrow(
            lambda messages: stages.find_shared(messages), MESSAGE_BATCH_SCHEMA
        )
    )
    pieces = blocks.cogroup(shared_anchors).applyInArrow(
        lambda rows, messages: stages.send_pieces(rows, messages), MESSAGE_BATCH_SCHEMA
    )
    spans = deliver(pieces).applyInArrow(
        lambda messages: stages.match_pieces(messages), MESSAGE_BATCH_SCHEMA
    )
    output_schema = StructType(
        [*StructType.fromDDL(RESULT_SCHEMA), *texts.drop("doc_id", "text").schema]
    )
    return blocks.cogroup(deliver(spans)).applyInArrow(
        lambda rows, messages: stages.remove_spans(rows, messages), output_schema
    )
