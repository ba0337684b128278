"""Find minimum-cost edits that make roles alternate, using min-plus products over a shared grammar.

A well-formed conversation is either empty, or an optional system turn followed by user/assistant
turn pairs. This is modelled as a four-state automaton. For each pair of states, the transition
matrix of a run of turns holds the minimum edit cost and the corresponding edit script. Scripts are
stored as ropes for constant-time concatenation. The matrix of each Re-Pair grammar rule is computed
once from the matrices of its two symbols, and is reused by every conversation that uses the rule.

Each turn is encoded by its role: ``s`` (system), ``u`` (user), ``a`` (assistant) or ``o`` (other),
in uppercase if the turn is truncated. A turn that must be deleted is encoded as ``x``.
"""

from collections.abc import Iterable, Iterator, Sequence
from functools import reduce

from tickframe.llm.re_pair import build_re_pair_grammar

START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT = STATES = range(4)
# Only reachable through ``CLOSING_MATRIX``.
FINISHED = 4

SYMBOLS = "suaoSUAOx"
REROLE_COST = 1
DELETE_COST = 2
INSERT_COST = 5
TRUNCATION_COST = 5

# Maps each valid (state, role) pair to the next state.
_TRANSITIONS = {
    (START, "s"): AFTER_SYSTEM,
    (START, "u"): AFTER_USER,
    (AFTER_SYSTEM, "u"): AFTER_USER,
    (AFTER_USER, "a"): AFTER_ASSISTANT,
    (AFTER_ASSISTANT, "u"): AFTER_USER,
}

# A string, or a pair of ropes.
Rope = str | tuple
# The finite entries of a matrix row as (end state, cost, edit script), sorted by edit script.
EditPaths = list[tuple[int, int, Rope]]
TransitionMatrix = list[EditPaths]


def expected_role(state: int) -> str:
    """Return the role assigned by an insertion or a role change in ``state``."""
    return "assistant" if state == AFTER_USER else "user"


def next_state(state: int, edit: str, symbol: str) -> int | None:
    """Return the state after applying ``edit`` to a turn, or None if the transition is invalid."""
    role = symbol.lower() if edit == "K" else expected_role(state)[0]
    return state if edit == "D" else _TRANSITIONS.get((state, role))


def flatten_rope(rope: Rope) -> str:
    pieces, stack = [], [rope]
    while stack:
        if isinstance(node := stack.pop(), str):
            pieces.append(node)
        else:
            stack += reversed(node)
    return "".join(pieces)


def _min_cost_paths(candidates: Iterable[tuple[int, int, Rope]]) -> EditPaths:
    """Return the first minimum-cost path to each state, given candidates sorted by edit script."""
    best_paths = {}
    for path in candidates:
        end_state, cost, _ = path
        if end_state not in best_paths or cost < best_paths[end_state][1]:
            best_paths.pop(end_state, None)
            best_paths[end_state] = path
    return list(best_paths.values())


def extended(paths: EditPaths, matrix: TransitionMatrix) -> EditPaths:
    """Return the min-plus product of a row and a matrix.

    An edit script ends with the edit for its last turn, so no script in a row is a prefix of
    another. Concatenated scripts are therefore ordered by their first part and then their second,
    and the ropes never need to be flattened or compared.
    """
    return _min_cost_paths(
        (end_state, prefix_cost + suffix_cost, (prefix_script, suffix_script))
        for mid_state, prefix_cost, prefix_script in paths
        for end_state, suffix_cost, suffix_script in matrix[mid_state]
    )


def _enumerate_edit_paths(symbol: str, state: int) -> Iterator[tuple[int, int, str]]:
    """Yield each edit of one turn after zero to two insertions; more would only repeat states."""
    truncation_cost = TRUNCATION_COST if symbol.isupper() else 0
    retention_costs = (
        {}
        if symbol == "x"
        else {"K": truncation_cost, "R": REROLE_COST + truncation_cost}
    )
    for num_insertions in range(3):
        for edit, cost in {"D": DELETE_COST, **retention_costs}.items():
            if (end_state := next_state(state, edit, symbol)) is not None:
                yield end_state, num_insertions * INSERT_COST + cost, "I" * num_insertions + edit
        state = next_state(state, "I", symbol)


_TERMINAL_MATRICES = [
    [
        _min_cost_paths(
            sorted(_enumerate_edit_paths(symbol, state), key=lambda path: path[2])
        )
        for state in STATES
    ]
    for symbol in SYMBOLS
]

# The insertions needed to complete a conversation from each state.
CLOSING_MATRIX = [
    [(FINISHED, num_insertions * INSERT_COST, "I" * num_insertions)]
    for num_insertions in (0, 2, 1, 0)
]


def factorise_sequences(role_sequences: Sequence[str]) -> list[list[TransitionMatrix]]:
    """Factorise each role sequence's transition matrix into a few shared grammar-rule matrices."""
    grammar = build_re_pair_grammar(
        ([SYMBOLS.index(symbol) for symbol in roles] for roles in role_sequences),
        len(SYMBOLS),
    )
    matrices = list(_TERMINAL_MATRICES)
    for left, right in grammar.rules:
        matrices.append([extended(paths, matrices[right]) for paths in matrices[left]])
    return [[matrices[symbol] for symbol in sequence] for sequence in grammar.sequences]


def matrix_product_row(state: int, matrices: Iterable[TransitionMatrix]) -> EditPaths:
    """Return the row for ``state`` in the min-plus product of ``matrices``."""
    return reduce(extended, matrices, [(state, 0, "")])
