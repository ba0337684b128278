"""Test conversation repair against a brute-force edit search. All chat turns are synthetic."""

import heapq
import random
import re
from collections import Counter
from itertools import pairwise, product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import CLUSTER_LIKE_CONF, sort_rows, with_conflicting_columns
from tests.support import session_settings
from tickframe.llm import repair_matrices as matrices
from tickframe.llm.conversations import (
    FAULT_TYPES,
    repair_conversations,
    build_repair_report,
    get_repaired_turns,
)
from tickframe.llm.corpus import CONVERSATION_SCHEMA
from tickframe.llm.re_pair import build_re_pair_grammar
from tickframe.sources.tables import small_table


def brute_force_repair(rows: list[tuple]) -> tuple[int, str, tuple]:
    """Find the minimum-cost edits that give (role, text, fault) rows a valid role sequence.

    Ties are broken by the lexicographically smallest edit script.
    """
    heap, visited = [(0, "", 0, ())], set()
    while True:
        cost, edit_script, position, turns = heapq.heappop(heap)
        initials = "".join(role[:1] or "?" for role, _ in turns)
        if position == len(rows) and re.fullmatch("(s?(ua)+)?", initials):
            return cost, edit_script, turns
        if (
            not re.fullmatch("s?(ua)*u?", initials)
            or (position, initials[-1:]) in visited
        ):
            continue
        visited.add((position, initials[-1:]))
        edits = [(5, "I", 0, [(role, "")]) for role in ("user", "assistant")]
        if position < len(rows):
            role, text, fault = rows[position]
            edits.append((2, "D", 1, []))
            if fault in (None, "truncated"):
                penalty = 5 if fault else 0
                edits.append((penalty, "K", 1, [(role, text)]))
                edits += [
                    (1 + penalty, "R", 1, [(new_role, text)])
                    for new_role in ("user", "assistant")
                ]
        for edit_cost, edit, consumed, added in edits:
            heapq.heappush(
                heap,
                (
                    cost + edit_cost,
                    edit_script + edit,
                    position + consumed,
                    (*turns, *added),
                ),
            )


def reference_repair(rows: list[tuple]) -> tuple[tuple, tuple]:
    """Return the expected report and repaired turns for a conversation's (turn, role, text) rows."""
    rows = [(turn, role or "", text or "") for turn, role, text in rows]
    rows.sort(key=lambda row: (row[0] is not None, row[0] or 0, *row[1:]))
    classified, seen = [], set()
    for _, role, text in rows:
        last_char = text.rstrip(" \t\n\v\f\r")[-1:]
        checks = not last_char, (role, text) in seen, last_char not in ".!?"
        classified.append(
            (
                role,
                text,
                next(
                    (name for name, failed in zip(FAULT_TYPES, checks) if failed), None
                ),
            )
        )
        seen.add((role, text))
    turn_numbers = {turn for turn, _, _ in rows if turn is not None}
    gaps = (
        max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
        if turn_numbers
        else 0
    )
    fault_counts = Counter(fault for _, _, fault in classified)
    invalid_transitions = sum(
        a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in pairwise(rows)
    )
    cost, edit_script, turns = brute_force_repair(classified)
    return (
        gaps,
        *(fault_counts[name] for name in FAULT_TYPES),
        invalid_transitions,
        cost,
        edit_script,
    ), turns


def generate_turns(conv_id: int | None, num_turns: int) -> list[tuple]:
    rng = random.Random(conv_id or 0)
    roles = ["user", "assistant"] * 4 + ["system", "tool", "User", "aide", "", None]
    edge_case_texts = [
        None,
        "",
        " \t\n",
        "Same.",
        "Same.",
        "cut of",
        "Done!\r\n",
        " ",
        "Why? ",
    ]
    rows = []
    for position in range(num_turns):
        turn = rng.choice([position] * 8 + [None, position - 1, position + 3])
        text = rng.choice([f"Turn {position}."] * 12 + edge_case_texts)
        rows.append((conv_id, turn, rng.choice(roles), text))
    return rows + rng.choices(rows, k=num_turns // 6)


def conversations(spark, rows):
    return with_conflicting_columns(
        small_table(spark, CONVERSATION_SCHEMA, rows).repartition(3)
    )


@settings(deadline=None, derandomize=True, database=None)
@given(st.lists(st.lists(st.integers(0, 2), max_size=40), max_size=6))
def test_grammar_round_trips_and_has_no_repeated_pairs(sequences):
    grammar = build_re_pair_grammar(sequences, 3)
    expansions = [[0], [1], [2]]
    for left, right in grammar.rules:
        expansions.append(expansions[left] + expansions[right])
    assert [
        sum((expansions[symbol] for symbol in compressed), [])
        for compressed in grammar.sequences
    ] == sequences
    pairs = [pair for compressed in grammar.sequences for pair in pairwise(compressed)]
    assert len(pairs) == len(set(pairs))


def test_alternating_conversations_compress_to_few_shared_rules():
    grammar = build_re_pair_grammar([[0, 1] * 4096, [2, *[0, 1] * 4096]], 3)
    assert len(grammar.rules) == 13 and list(map(len, grammar.sequences)) == [1, 2]


def test_cost_and_edit_script_match_brute_force_for_all_short_sequences():
    sequences = [
        "".join(symbols)
        for n in range(5)
        for symbols in product(matrices.SYMBOLS, repeat=n)
    ]
    for sequence, factors in zip(sequences, matrices.factorise_sequences(sequences)):
        [(_, cost, rope)] = matrices.matrix_product_row(
            matrices.START, [*factors, matrices.CLOSING_MATRIX]
        )
        faults = (
            "blank" if symbol == "x" else "truncated" if symbol < "a" else None
            for symbol in sequence
        )
        rows = [(symbol.lower(), "", fault) for symbol, fault in zip(sequence, faults)]
        assert (cost, matrices.flatten_rope(rope)) == brute_force_repair(rows)[
            :2
        ], sequence


@pytest.mark.parametrize(
    ("segment_bytes", "cluster"), [(2**21, {}), (2000, CLUSTER_LIKE_CONF)]
)
def test_repairs_match_brute_force_regardless_of_segment_size(
    spark, segment_bytes, cluster
):
    rows_by_id = {
        conv_id: generate_turns(conv_id, conv_id % 12 + 1) for conv_id in range(1, 90)
    }
    rows_by_id[None] = generate_turns(None, 300) + [(None, 7, "user", "Again.")] * 200
    rows_by_id[100] = [
        (100, None, "user", "long " * 100_000 + "?"),
        (100, None, "user", "Well."),
    ]
    expected = {
        key: reference_repair([row[1:] for row in rows])
        for key, rows in rows_by_id.items()
    }
    input_df = conversations(spark, sum(rows_by_id.values(), []))
    with session_settings(spark, cluster):
        segments = repair_conversations(input_df, segment_bytes)
        report = build_repair_report(segments).collect()
        turns = get_repaired_turns(segments).collect()
    assert sort_rows(report) == sort_rows(
        (key, *repair[0]) for key, repair in expected.items()
    )
    assert sort_rows(row[:4] for row in turns) == sort_rows(
        (key, position, *turn)
        for key, repair in expected.items()
        for position, turn in enumerate(repair[1])
    )
    if cluster:
        assert max(len(row.initials) for row in segments.collect()) <= 4


def test_repair_reports_edits_and_handles_empty_input(spark):
    turns = [
        ("system", "Be brief."),
        *(("user", text) for text in ("Hi!", "Hi!", "Hello.", "So")),
    ]
    rows = [(1, 10 * position, *turn) for position, turn in enumerate(turns)]
    segments = repair_conversations(conversations(spark, rows))
    assert build_repair_report(segments).collect() == [(1, 36, 0, 1, 1, 3, 5, "KKDRD")]
    assert sorted(get_repaired_turns(segments).collect())[-1] == (
        1,
        2,
        "assistant",
        "Hello.",
        "R",
        30,
    )
    empty_segments = repair_conversations(conversations(spark, []))
    assert (
        build_repair_report(empty_segments).collect()
        == get_repaired_turns(empty_segments).collect()
        == []
    )
