"""Repair conversation structure with minimum-cost edits, and keep an audit trail of every edit.

Turns are grouped into segments of bounded size. Only each segment's ``spelling``, a symbol string
that encodes its roles and faults, is passed to ``repair_matrices``; the edits are then applied
without moving the texts. Nearly every conversation fits in one segment and is shuffled once. A
larger one is split into ranges of turns, whose transfer matrices are multiplied to find the start
and end state of each range. Its segments are then repaired independently, with the same result as
repairing the conversation as a whole.
"""

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickframe.llm import repair_matrices as matrices
from tickframe.llm.arrays import map_texts
from tickframe.llm.corpus import skew_safe_join, to_valid_utf8
from tickframe.operators.bars import union_by_name, add_constant_columns
from tickframe.session import get_parallelism
from tickframe.sources.tables import materialize

FAULT_TYPES = ("blank", "duplicate", "truncated")
SEGMENT_BYTES = 2 * 2**20

# Every turn counts as at least this many bytes, which also bounds the number of turns per segment.
_MIN_TURN_WEIGHT = 512
# Number of turns that are factorised in one batch and so share a grammar.
_GRAMMAR_TURNS = 2**17
_SORT_PREFIX_LENGTH = 32

_NON_WHITESPACE_PATTERN = r"[^\x20\x09-\x0D]"
_WHITESPACE_CHARS = "\x20\x09\x0a\x0b\x0c\x0d"
_VALID_TRANSITION_PATTERN = "s(?=u)|u(?=a)|a(?=u)"

_PLAN_TYPE = "cost long, audit string, steps array<struct<edit: string, source: int, role: string>>"
_STEP_ARROW_TYPE = pa.struct(
    [("edit", pa.string()), ("source", pa.int32()), ("role", pa.string())]
)
_PLAN_ARROW_TYPE = pa.struct(
    [
        ("cost", pa.int64()),
        ("audit", pa.string()),
        ("steps", pa.list_(_STEP_ARROW_TYPE)),
    ]
)
_MATRIX_TYPE = "array<array<struct<end: long, cost: long>>>"
_MATRIX_ARROW_TYPE = pa.list_(
    pa.list_(pa.struct([("end", pa.int64()), ("cost", pa.int64())]))
)


def _turn_weight() -> Column:
    return F.greatest(F.octet_length("text"), F.lit(_MIN_TURN_WEIGHT)).cast("long")


def _build_segments(rows: DataFrame, *keys: str) -> DataFrame:
    """Group by ``keys`` into one row per segment, with its sorted ``rows`` and their ``spelling``.

    Each input row represents ``copies`` identical rows. All but the first must be deleted, and are
    encoded as ``=``.
    """
    fault = F.col("fault")
    duplicate_window = Window.partitionBy(*keys, "role", "text").orderBy("turn")
    last_char = F.right(F.rtrim("text", F.lit(_WHITESPACE_CHARS)), F.lit(1))
    first_fault = (
        F.when(~F.col("text").rlike(_NON_WHITESPACE_PATTERN), "blank")
        .when(
            F.col("seen_before") | (F.row_number().over(duplicate_window) > 1),
            "duplicate",
        )
        .when(~last_char.isin(*".!?"), "truncated")
    )
    initial = F.when(
        F.left("role", F.lit(1)).isin(*"sua"), F.left("role", F.lit(1))
    ).otherwise("o")
    symbol = F.when(fault.isNull(), initial).when(
        fault == "truncated", F.upper(initial)
    )
    symbol = F.concat(symbol.otherwise("x"), F.expr("repeat('=', int(copies - 1))"))
    # Among identical rows, the one that can be kept comes first because ``x`` sorts last.
    row = F.struct(
        "turn", "role", "text", symbol.alias("symbol"), initial.alias("initial")
    )
    return (
        rows.repartition(*keys)
        .withColumn("fault", first_fault)
        .groupBy(*keys)
        .agg(
            F.sort_array(F.collect_list(row)).alias("rows"),
            F.sum("copies").alias("n_rows"),
            F.expr("sum(if(fault <=> 'blank', copies, 0)) AS blank"),
            F.expr("count_if(fault IS NULL) AS sound"),
            F.expr("count_if(fault <=> 'truncated') AS truncated"),
        )
        .withColumn("duplicate", F.expr("n_rows - blank - sound - truncated"))
        .withColumn("spelling", F.array_join("rows.symbol", ""))
    )


def _cut(rows: DataFrame, segment_bytes: int) -> DataFrame:
    """Split large conversations for ``_build_segments`` without collecting any into one task."""

    def assign_segment_ids(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        base_id = TaskContext.get().partitionId() << 32
        offset = 0
        for batch in batches:
            cumulative_bytes = offset + np.cumsum(batch["weight"].to_numpy())
            offset = cumulative_bytes[-1]
            yield batch.append_column(
                "segment", pa.array(base_id + cumulative_bytes // segment_bytes)
            )

    distinct = rows.groupBy(*rows.columns).agg(F.count("*").alias("copies"))
    # Range partitioning samples its keys, so use a prefix to keep full texts out of the sample.
    range_keys = (
        "conversation",
        "turn",
        "role",
        F.left("text", F.lit(_SORT_PREFIX_LENGTH)),
    )
    partitioned = distinct.repartitionByRange(
        get_parallelism(rows.sparkSession), *range_keys
    )
    ordered = partitioned.sortWithinPartitions(*rows.columns).withColumn(
        "weight", _turn_weight()
    )
    dedup_key = F.struct(
        "conversation", "role", F.unhex(F.sha2("text", 256)).alias("digest")
    )
    segmented = ordered.mapInArrow(
        assign_segment_ids, f"{ordered.schema.toDDL()}, segment long"
    )
    segmented = materialize(
        segmented.withColumn("words", dedup_key), "large-conversations"
    )

    counts = segmented.groupBy("words").agg(
        F.min(F.struct("turn")).alias("first"), F.count("*")
    )
    duplicates = materialize(
        counts.toDF("words", "first", "uses").filter("uses > 1"), "repeated-turns"
    )
    joined = skew_safe_join(segmented, duplicates, ["words"], "turn", "left")
    return joined.withColumn(
        "seen_before", (F.struct("turn") > F.col("first")).eqNullSafe(True)
    )


def _compute_transfer_matrices(sequences: pa.Array) -> pa.Array:
    products = [
        [
            [path[:2] for path in matrices.matrix_product_row(state, factors)]
            for state in matrices.STATES
        ]
        for factors in matrices.factorise_sequences(sequences.to_pylist())
    ]
    return pa.array(products, _MATRIX_ARROW_TYPE)


def _compute_boundary_states(segments: pa.Table) -> pa.Table:
    """Find each segment's start and end state in the minimum-cost repair of one conversation."""
    segments = segments.sort_by("segment")
    # Each matrix row is still ordered by audit string, so its ropes can record states instead.
    factors = (
        [
            [(path["end"], path["cost"], str(path["end"])) for path in row]
            for row in matrix.as_py()
        ]
        for matrix in segments["matrix"]
    )
    paths = matrices.matrix_product_row(matrices.START, factors)
    [(_, _, (states, _))] = matrices.extended(paths, matrices.CLOSING_MATRIX)
    states = f"{matrices.START}{matrices.flatten_rope(states)[:-1]}{matrices.FINISHED}"
    boundary_states = [states[i : i + 2] for i in range(len(segments))]
    return segments.drop_columns("matrix").append_column("borders", [boundary_states])


def _with_boundary_states(segments: DataFrame) -> DataFrame:
    """Add ``borders``, each segment's start and end state as two digits.

    Each conversation's group holds only one small matrix per segment.
    """
    keys = ["conversation", "segment"]
    symbols = F.replace("spelling", F.lit("="))
    matrix = map_texts(
        _compute_transfer_matrices, _MATRIX_TYPE, symbols, _GRAMMAR_TURNS
    )
    grouped = segments.select(*keys, matrix.alias("matrix")).groupBy("conversation")
    schema = f"{segments.select(keys).schema.toDDL()}, borders string"
    return segments.join(grouped.applyInArrow(_compute_boundary_states, schema), keys)


def _plan_repair(task: str, factors: list[matrices.TransitionMatrix]) -> tuple:
    """Return the cost, audit string and steps that build one segment's repaired turns.

    ``task`` is the segment's ``borders`` followed by its ``spelling``.
    """
    state, end_state = int(task[0]), int(task[1])
    closing = [matrices.CLOSING_MATRIX] if end_state == matrices.FINISHED else []
    paths = matrices.matrix_product_row(state, factors + closing)
    [(cost, rope)] = (path[1:] for path in paths if path[0] == end_state)
    turns = enumerate(re.findall("[^=]=*", task[2:]))
    audit = []
    steps = []
    for edit in matrices.flatten_rope(rope):
        source_index, symbols = (None, "o") if edit == "I" else next(turns)
        audit.append(edit.ljust(len(symbols), "D"))
        if edit != "D":
            steps.append(
                (
                    edit,
                    source_index,
                    None if edit == "K" else matrices.expected_role(state),
                )
            )
        state = matrices.next_state(state, edit, symbols[0])
    return cost + matrices.DELETE_COST * task.count("="), "".join(audit), steps


def _plan_repairs(tasks: pa.Array) -> pa.Array:
    encoded = tasks.dictionary_encode()
    distinct = encoded.dictionary.to_pylist()
    factors = matrices.factorise_sequences(
        [task[2:].replace("=", "") for task in distinct]
    )
    return pa.array(list(map(_plan_repair, distinct, factors)), _PLAN_ARROW_TYPE).take(
        encoded.indices
    )


def _repair_segments(segments: DataFrame) -> DataFrame:
    def build_turn(step: Column) -> Column:
        source = F.get("rows", step.source)
        role = F.coalesce(step.role, source.role)
        text = F.coalesce(source.text, F.lit(""))
        fields = {"role": role, "text": text, "edit": step.edit, "turn": source.turn}
        return F.struct(*(value.alias(name) for name, value in fields.items()))

    plan = map_texts(
        _plan_repairs, _PLAN_TYPE, F.concat("borders", "spelling"), _GRAMMAR_TURNS
    )
    return segments.select("*", F.inline(F.array(plan))).select(
        "conversation.conv_id",
        "segment",
        "is_whole",
        F.transform("steps", build_turn).alias("repaired"),
        "audit",
        "cost",
        *FAULT_TYPES,
        "n_rows",
        F.array_join("rows.initial", "").alias("initials"),
        F.array_compact(F.array_distinct("rows.turn")).alias("turns"),
    )


def repair_conversations(
    turns: DataFrame, segment_bytes: int = SEGMENT_BYTES
) -> DataFrame:
    """Repair conversations given as rows of ``conv_id``, ``turn``, ``role`` and ``text``.

    Return a materialized table of segments for ``get_repaired_turns`` and ``build_repair_report``.

    A row's fault is the first that applies: ``blank``; ``duplicate`` (same role and text as an
    earlier row); ``truncated`` (does not end in one of ``.!?``). Roles are identified by their
    first letter. The repair is the minimum-cost edit sequence that yields a well-formed
    conversation. The edits are Keep (cost 0), Rerole (1), Delete (2, required for blank and
    duplicate rows) and Insert an empty turn (5). Retaining a truncated row adds 5. Ties are broken
    by the lexicographic order of the edits' initials.

    Rows are ordered by ``turn``, nulls first, then by role and text. A null role or text is treated
    as empty, and long texts are never truncated. Rows with a null ``conv_id`` form one ordinary
    conversation. A repeated row counts as a duplicate. Other columns are ignored, whatever their
    names. Empty input gives empty output. ``segment_bytes`` affects only how the work is
    partitioned, not the result.
    """
    rows = turns.select(
        F.struct("conv_id").alias("conversation"),
        F.col("turn").cast("long").alias("turn"),
        *(to_valid_utf8(name).alias(name) for name in ("role", "text")),
    )
    sizes = rows.groupBy("conversation").agg(F.sum(_turn_weight()).alias("size"))
    oversized = materialize(
        sizes.filter(F.col("size") > segment_bytes), "conversation-sizes"
    )
    split_dfs = []
    if not oversized.isEmpty():
        with_size = skew_safe_join(rows, oversized, ["conversation"], "turn", "left")
        split_rows = _cut(
            with_size.filter("size IS NOT NULL").drop("size"), segment_bytes
        )
        segments = materialize(
            _build_segments(split_rows, "conversation", "segment"),
            "conversation-segments",
        )
        split_dfs.append(
            add_constant_columns(_with_boundary_states(segments), is_whole=False)
        )
        rows = with_size.filter("size IS NULL").drop("size")
    unsplit_df = _build_segments(
        rows.selectExpr("*", "1L AS copies", "false AS seen_before"), "conversation"
    )
    unsplit_df = add_constant_columns(
        unsplit_df, borders=f"{matrices.START}{matrices.FINISHED}", is_whole=True
    )
    segments = union_by_name(
        [unsplit_df.withColumn("segment", F.lit(0).cast("long")), *split_dfs]
    )
    return materialize(_repair_segments(segments), "repaired-conversations")


def get_repaired_turns(segments: DataFrame) -> DataFrame:
    """Return the repaired turns as rows of ``conv_id``, zero-based ``turn``, ``role`` and ``text``.

    ``edit`` is the initial of the edit that produced the turn, and ``source_turn`` is its original
    turn number.
    """
    window = Window.partitionBy("conv_id").orderBy("segment")
    num_turns = F.size("repaired")
    split_df = segments.filter("NOT is_whole").withColumn(
        "key", F.struct("conv_id", "segment")
    )
    offsets = split_df.select(
        "key", (F.sum(num_turns).over(window) - num_turns).alias("start")
    )
    unsplit_df = segments.filter("is_whole").selectExpr("*", "0L AS start")
    with_offsets = union_by_name([unsplit_df, split_df.join(offsets, "key")])
    return with_offsets.select("conv_id", "start", F.posexplode("repaired")).selectExpr(
        "conv_id",
        "start + pos AS turn",
        "col.role",
        "col.text",
        "col.edit",
        "col.turn source_turn",
    )


def build_repair_report(segments: DataFrame) -> DataFrame:
    """Return each conversation's fault counts and the ``cost`` and ``audit`` of its repair.

    In addition to the ``FAULT_TYPES``, ``gaps`` counts the turn numbers missing between the first
    and last turn, and ``illegal`` counts invalid role transitions between adjacent turns. ``audit``
    lists the initial of every edit, in order.
    """

    def lag_by_segment(value: Column) -> Column:
        return F.lag(value).over(Window.partitionBy("conv_id").orderBy("segment"))

    first_turn = F.array_min("turns")
    last_turn = F.array_max("turns")
    initials = F.concat_ws(
        "", lag_by_segment(F.right("initials", F.lit(1))), "initials"
    )
    valid_transitions = F.regexp_count(initials, F.lit(_VALID_TRANSITION_PATTERN))
    overlap = (lag_by_segment(last_turn) == first_turn).eqNullSafe(True).cast("int")
    segment_stats = segments.withColumns(
        {"legal": valid_transitions, "new_turns": F.size("turns") - overlap}
    )
    # With this evaluation order, intermediate values overflow only if the final result does.
    gaps = F.max(last_turn) - (F.min(first_turn) + (F.sum("new_turns") - 1))
    audits = F.sort_array(F.collect_list(F.struct("segment", "audit")))["audit"]
    return segment_stats.groupBy("conv_id").agg(
        F.coalesce(gaps, F.lit(0)).alias("gaps"),
        *(F.sum(name).alias(name) for name in FAULT_TYPES),
        (F.sum("n_rows") - 1 - F.sum("legal")).alias("illegal"),
        F.sum("cost").alias("cost"),
        F.array_join(audits, "").alias("audit"),
    )
