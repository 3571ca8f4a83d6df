"""Re-Pair compression (Larsson and Moffat, 2000) of one shard's ids, with random-access decoding.

Frequent pairs of adjacent symbols are repeatedly replaced by new symbols. Each round replaces many pairs at once.
Where two overlap, the more frequent one takes priority, as it would if pairs were replaced one at a time.
"""

from typing import NamedTuple

import numpy as np

from barloom.llm import arrays

# A rule takes as much storage as four symbols, so it only saves space with five or more uses.
MIN_PAIR_COUNT = 5
_MARK_INTERVAL = 256
_MIN_GAIN = 0.03
_SLOT_BITS = 18
_PAIRS_PER_BATCH = 1 << 14


class Grammar(NamedTuple):
    """A compressed ``sequence`` of symbols. The lowest symbols map to the ids in ``terminals``, the rest to ``rules``.

    ``rules`` holds two earlier symbols per rule, and ``lengths`` the number of ids each rule expands to. ``marks`` is
    a seek index holding the decoded offset of every 256th symbol in the sequence.
    """

    terminals: np.ndarray
    rules: np.ndarray
    lengths: np.ndarray
    sequence: np.ndarray
    marks: np.ndarray

    def decode(self, start: int, stop: int) -> np.ndarray:
        """Decode the ids in ``[start, stop)``, expanding only the rules that overlap that range."""
        n_terminals = len(self.terminals)
        ids = np.empty(stop - start, "<u4")
        if start == stop:
            return ids
        first, last = np.searchsorted(self.marks, [start, stop - 1], "right")
        symbols = self.sequence[
            (first - 1) * _MARK_INTERVAL : last * _MARK_INTERVAL
        ].astype(np.intp)
        lengths = np.concatenate([np.ones(n_terminals, np.uint32), self.lengths])
        offsets = arrays.lengths_to_offsets(lengths[symbols])[:-1] + (
            self.marks[first - 1] - start
        )
        while len(symbols):
            if offsets.min() < 0 or offsets.max() >= len(ids):
                in_range = (offsets < len(ids)) & (offsets + lengths[symbols] > 0)
                symbols = symbols[in_range]
                offsets = offsets[in_range]
            is_rule = symbols >= n_terminals
            terminal_indices = np.flatnonzero(~is_rule)
            rule_indices = np.flatnonzero(is_rule)
            ids[offsets[terminal_indices]] = self.terminals[symbols[terminal_indices]]
            left, right = (
                self.rules.reshape(-1, 2)
                .take(symbols[rule_indices] - n_terminals, axis=0)
                .T
            )
            symbols = np.concatenate([left, right], dtype=np.intp)
            offsets = offsets[rule_indices]
            offsets = np.concatenate(
                [offsets, offsets + lengths[symbols[: len(offsets)]]]
            )
        return ids


def compress(ids: np.ndarray) -> Grammar:
    """Compress ids into a grammar, stopping when a round shortens the sequence by less than 3% or symbols run out.

    Symbols are 16-bit, or 32-bit if the distinct ids alone take more than three quarters of the 16-bit range.
    """
    terminals = np.flatnonzero(np.bincount(ids))
    dtype = np.uint16 if len(terminals) <= 3 << 14 else np.uint32
    id_to_symbol = np.zeros(terminals.max(initial=0) + 1, dtype)
    id_to_symbol[terminals] = np.arange(len(terminals))
    sequence = id_to_symbol.take(ids)
    lengths = np.ones(len(terminals), np.uint32)
    rules = [np.zeros((0, 2), dtype)]
    while len(sequence) > MIN_PAIR_COUNT and (
        n_free_symbols := np.iinfo(dtype).max + 1 - len(lengths)
    ):
        pairs = _encode_pairs(sequence)
        prev_length = len(sequence)
        sequence, new_rules = _replace(
            sequence,
            _pair_priorities(pairs, _find_frequent_pairs(pairs)[-n_free_symbols:]),
            len(lengths),
        )
        rules.append(new_rules)
        lengths = np.append(lengths, lengths[new_rules].sum(axis=1, dtype=np.uint32))
        if prev_length - len(sequence) < _MIN_GAIN * prev_length:
            break
    marks = arrays.lengths_to_offsets(
        np.add.reduceat(
            lengths.take(sequence), np.arange(0, len(sequence), _MARK_INTERVAL)
        )
    )[:-1]
    return Grammar(
        terminals.astype(np.uint32),
        np.vstack(rules).ravel(),
        lengths[len(terminals) :],
        sequence,
        marks,
    )


def _encode_pairs(sequence: np.ndarray) -> np.ndarray:
    """Pack each pair of adjacent symbols into one integer of twice the width."""
    return np.ndarray(
        len(sequence) - 1,
        f"u{2 * sequence.itemsize}",
        sequence,
        strides=sequence.strides,
    ).copy()


def _find_frequent_pairs(pairs: np.ndarray) -> np.ndarray:
    """Return the pairs that occur at least ``MIN_PAIR_COUNT`` times, in ascending order of frequency."""
    ordered = np.sort(pairs)
    # Drop the first MIN_PAIR_COUNT - 1 occurrences of each pair, which leaves only the frequent pairs.
    repeated = ordered[MIN_PAIR_COUNT - 1 :][
        ordered[MIN_PAIR_COUNT - 1 :] == ordered[: 1 - MIN_PAIR_COUNT]
    ]
    starts = arrays.run_starts(repeated)
    return repeated[
        starts[np.argsort(np.diff(starts, append=len(repeated)), kind="stable")]
    ]


def _pair_priorities(pairs: np.ndarray, frequent_pairs: np.ndarray) -> np.ndarray:
    """Return each pair's one-based index in ``frequent_pairs``, or 0 if it is absent.

    On a hash collision, the less frequent pair is deferred to a later round.
    """

    def hash_to_slots(codes: np.ndarray) -> np.ndarray:
        bits = 8 * codes.itemsize
        return codes * codes.dtype.type(int(arrays.GOLDEN_GAMMA) >> (64 - bits)) >> (
            bits - _SLOT_BITS
        )

    table = np.zeros(1 << _SLOT_BITS, np.int32)
    np.maximum.at(
        table,
        hash_to_slots(frequent_pairs),
        np.arange(1, len(frequent_pairs) + 1, dtype=np.int32),
    )
    priorities = np.empty(len(pairs), np.int32)
    codes = np.append(pairs[:1], frequent_pairs)
    for start in range(0, len(pairs), _PAIRS_PER_BATCH):
        batch = pairs[start : start + _PAIRS_PER_BATCH]
        indices = table.take(hash_to_slots(batch))
        np.multiply(
            indices,
            codes.take(indices) == batch,
            out=priorities[start : start + _PAIRS_PER_BATCH],
        )
    return priorities


def _replace(
    sequence: np.ndarray, priorities: np.ndarray, next_symbol: int
) -> tuple[np.ndarray, np.ndarray]:
    """Replace pairs that have a higher priority than both neighbours. Return the new sequence and the new rules."""
    ranks = np.zeros(len(priorities) + 2, np.int32)
    np.left_shift(priorities, 1, out=ranks[1:-1])
    # Break ties by position parity, so that every other pair is selected in a run of identical symbols.
    ranks[1::2] += 1
    pair_ranks = ranks[1:-1]
    positions = np.flatnonzero(
        (pair_ranks > 1) & (pair_ranks > ranks[:-2]) & (pair_ranks > ranks[2:])
    )
    pair_ids = priorities[positions].astype(np.intp)
    is_frequent = np.bincount(pair_ids) >= MIN_PAIR_COUNT
    replace_mask = is_frequent[pair_ids]
    positions = positions[replace_mask]
    rule_ids = (np.cumsum(is_frequent) - 1)[pair_ids[replace_mask]]
    rule_positions = np.empty(np.count_nonzero(is_frequent), np.intp)
    rule_positions[rule_ids] = positions
    new_rules = np.stack(
        [sequence[rule_positions], sequence[rule_positions + 1]], axis=1
    )
    keep_mask = np.ones(len(sequence), bool)
    sequence[positions], keep_mask[positions + 1] = rule_ids + next_symbol, False
    return sequence.compress(keep_mask), new_rules
