"""Find the minimum-cost edits that make the roles of a conversation alternate, using dynamic programming.

A trail is a persistent linked list of edits. Appending allocates a single node, so all trellis cells share their
prefixes and no edit sequence is copied. Cost ties are broken lexicographically. The longest common prefix of two
trails is found by binary lifting with rolling hashes, and then verified edit by edit.
"""

from collections.abc import Iterable, Iterator, Mapping, Sequence

# State machine for valid role sequences: an optional system turn, then complete user/assistant exchanges.
START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT = STATES = range(4)
_FINAL_STATES = (START, AFTER_ASSISTANT)
_EXPECTED_ROLE = ("user", "user", "assistant", "user")
_NEXT_STATE = (AFTER_USER, AFTER_USER, AFTER_ASSISTANT, AFTER_USER)

DELETE, INSERT, KEEP, REROLE = b"DIKR"
EDIT_COSTS = {KEEP: 0, REROLE: 1, DELETE: 2, INSERT: 5}
TRUNCATION_COST = 5

# A conversation's shape has two characters per row: the first letter of its role and one of these status flags.
SOUND, BLANK, DUPLICATE, TRUNCATED = "-bdt"

_BASE, _MODULUS = 1_000_003, (1 << 61) - 1


class Trail:
    """An immutable edit sequence, stored as its last ``edit`` and a pointer to its ``parent`` prefix."""

    __slots__ = ("parent", "edit", "length", "digest", "_jumps")

    def __init__(self, parent: "Trail | None" = None, edit: int = 0) -> None:
        self.parent = parent
        self.edit = edit
        self._jumps = [parent]
        self.length = parent.length + 1 if parent else 0
        self.digest = (parent.digest * _BASE + edit + 1) % _MODULUS if parent else 0

    def jump(self, power: int) -> "Trail":
        """Return the ancestor ``2 ** power`` edits back. Jump pointers are computed lazily and cached."""
        while len(self._jumps) <= power:
            self._jumps.append(self._jumps[-1].jump(len(self._jumps) - 1))
        return self._jumps[power]

    def prefix(self, length: int) -> "Trail":
        trail = self
        while trail.length > length:
            trail = trail.jump((trail.length - length).bit_length() - 1)
        return trail

    def __lt__(self, other: "Trail") -> bool:
        min_length = min(self.length, other.length)
        left, right = self.prefix(min_length), other.prefix(min_length)

        def ancestors_differ(power: int) -> bool:
            return (
                1 << power < left.length
                and left.jump(power).digest != right.jump(power).digest
            )

        # Use exponential search, since competing trails usually diverge within the last few edits.
        power_limit = 0
        while ancestors_differ(power_limit):
            power_limit += 1
        for power in reversed(range(power_limit)):
            if ancestors_differ(power):
                left, right = left.jump(power), right.jump(power)
        # Hashes can collide, so walk back to a shared node. Without a collision, it is the immediate parent.
        is_less = self.length < other.length
        while left is not right:
            if left.edit != right.edit:
                is_less = left.edit < right.edit
            left, right = left.parent, right.parent
        return is_less

    def edits(self) -> bytes:
        trail, edits = self, bytearray()
        while trail.parent:
            edits.append(trail.edit)
            trail = trail.parent
        return bytes(reversed(edits))


# Maps each reachable state to the cost and trail of its minimum-cost path.
TrellisColumn = dict[int, tuple[int, Trail]]


def _relax(
    column: TrellisColumn, state: int, cost: int, before: Trail, edit: int
) -> None:
    best = column.get(state)
    if best is None or cost < best[0]:
        column[state] = cost, Trail(before, edit)
    elif cost == best[0] and (trail := Trail(before, edit)) < best[1]:
        column[state] = cost, trail


def _state_after_keep(state: int, initial: str) -> int | None:
    if initial == _EXPECTED_ROLE[state][0]:
        return _NEXT_STATE[state]
    return AFTER_SYSTEM if (state, initial) == (START, "s") else None


def _with_insertions(column: TrellisColumn) -> TrellisColumn:
    """Try one insertion from each state. A second returns to the same expected role, so it never lowers the cost."""
    extended = dict(column)
    for state, (cost, trail) in column.items():
        _relax(extended, _NEXT_STATE[state], cost + EDIT_COSTS[INSERT], trail, INSERT)
    return extended


def _finalize_column(column: TrellisColumn) -> TrellisColumn:
    return {
        state: path
        for state, path in _with_insertions(column).items()
        if state in _FINAL_STATES
    }


def find_min_cost_edits(
    shape: str, start_state: int = START, is_last: bool = True
) -> TrellisColumn:
    """Find the best edits from ``start_state`` to each state. If ``is_last``, every exchange must be complete."""
    column = {start_state: (0, Trail())}
    for initial, status in zip(shape[::2], shape[1::2]):
        next_column: TrellisColumn = {}
        penalty = TRUNCATION_COST * (status == TRUNCATED)
        for state, (cost, trail) in _with_insertions(column).items():
            _relax(next_column, state, cost + EDIT_COSTS[DELETE], trail, DELETE)
            if status not in (BLANK, DUPLICATE):
                _relax(
                    next_column,
                    _NEXT_STATE[state],
                    cost + penalty + EDIT_COSTS[REROLE],
                    trail,
                    REROLE,
                )
                if (next_state := _state_after_keep(state, initial)) is not None:
                    _relax(
                        next_column,
                        next_state,
                        cost + penalty + EDIT_COSTS[KEEP],
                        trail,
                        KEEP,
                    )
        column = next_column
    return _finalize_column(column) if is_last else column


def find_min_cost_path(
    chunks: Iterable[Mapping[int, Sequence[tuple[int, int]]]],
) -> list[int]:
    """Return the end state of each chunk of a long conversation along the minimum-cost path.

    Uses the same dynamic programming, treating each chunk as one edit. A chunk maps every start state to its
    ``(end_state, cost)`` pairs, sorted lexicographically by edit sequence.
    """
    column = {START: (0, Trail())}
    for transitions in chunks:
        next_column: TrellisColumn = {}
        for state, (cost, trail) in column.items():
            for rank, (end_state, chunk_cost) in enumerate(transitions[state]):
                _relax(
                    next_column,
                    end_state,
                    cost + chunk_cost,
                    trail,
                    rank * len(STATES) + end_state,
                )
        column = next_column
    return [edit % len(STATES) for edit in min(column.values())[1].edits()]


def replay_audit(
    shape: str, audit: bytes, start_state: int = START
) -> Iterator[tuple[int | None, str | None]]:
    """Yield each output turn's source row (``None`` if inserted) and new role (``None`` if kept) under ``audit``."""
    state, row = start_state, 0
    for edit in audit:
        if edit == KEEP:
            yield row, None
            state = _state_after_keep(state, shape[2 * row])
        elif edit != DELETE:
            yield row if edit == REROLE else None, _EXPECTED_ROLE[state]
            state = _NEXT_STATE[state]
        row += edit != INSERT
