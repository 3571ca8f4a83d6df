"""A minimal acyclic finite-state transducer (FST) from byte strings to lists of ids (Mihov and Maurel, 2001).

Ids are emitted as soon as the input prefix determines them, which lets words share states for common suffixes as
well as common prefixes.
"""

from array import array
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field

import numpy as np

from barloom.llm import arrays

# Terminator appended to every word so that no word is a prefix of another. This byte never occurs in UTF-8.
_END_LABEL = 0xFF


@dataclass
class _TransducerBuilder:
    """Incremental builder for words added in sorted order. Only the states on the last word's path are unminimized."""

    path: list[list[list]] = field(default_factory=lambda: [[]])
    register: dict[tuple, int] = field(default_factory=dict)
    previous: bytes = b""

    def add(self, word: bytes, output: tuple[int, ...]) -> None:
        prefix_len = _common_prefix_length(self.previous, word)
        self.close(prefix_len)
        for depth in range(prefix_len):
            arc = self.path[depth][-1]
            if arc[1]:
                common_len = _common_prefix_length(arc[1], output)
                arc[1], output_suffix, output = (
                    arc[1][:common_len],
                    arc[1][common_len:],
                    output[common_len:],
                )
                for next_arc in self.path[depth + 1] if output_suffix else ():
                    next_arc[1] = output_suffix + next_arc[1]
        for label in word[prefix_len:]:
            self.path[-1].append([label, output, None])
            self.path.append([])
            output = ()
        self.previous = word

    def close(self, depth: int) -> None:
        """Minimize each state deeper than ``depth``: reuse a registered state with the same arcs, or register it."""
        while len(self.path) > depth + 1:
            arcs = tuple(map(tuple, self.path.pop()))
            self.path[-1][-1][2] = self.register.setdefault(arcs, len(self.register))


def _common_prefix_length(left: Sequence, right: Sequence) -> int:
    return next(
        (i for i, (a, b) in enumerate(zip(left, right)) if a != b),
        min(len(left), len(right)),
    )


def compile_transducer(
    entries: Iterable[tuple[bytes, Sequence[int]]],
) -> dict[str, np.ndarray]:
    """Compile distinct UTF-8 words and their ids into a flat-array FST, with arcs sorted by state and label."""
    builder = _TransducerBuilder()
    for word, ids in sorted(
        (word + bytes([_END_LABEL]), tuple(ids)) for word, ids in entries
    ):
        builder.add(word, ids)
    builder.close(0)
    keys, targets, lengths, outputs = (array("q") for _ in range(4))
    for state, arcs in enumerate([*builder.register, builder.path[0]]):
        for label, output, target in arcs:
            keys.append(state << 8 | label)
            targets.append(target)
            lengths.append(len(output))
            outputs.extend(output)
    return {
        "start": np.array([len(builder.register)]),
        "arc_keys": np.array(keys),
        "targets": np.array(targets),
        "output_offsets": arrays.lengths_to_offsets(np.array(lengths)),
        "outputs": np.array(outputs, np.int32),
    }


def transduce(
    automaton: Mapping[str, np.ndarray], data: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Run the FST on all words at once. Return the acceptance mask, the concatenated ids and the id count per word."""
    labels = np.insert(data, offsets[1:], _END_LABEL)
    label_counts = np.diff(offsets) + 1
    label_offsets = arrays.lengths_to_offsets(label_counts)
    path_arcs = np.full(len(labels), -1)
    positions = label_offsets[:-1]
    states = np.repeat(automaton["start"], len(label_counts))
    while len(positions):
        arcs = path_arcs[positions] = arrays.find(
            automaton["arc_keys"], states << 8 | labels[positions]
        )
        active = (arcs >= 0) & (labels[positions] != _END_LABEL)
        positions = positions[active] + 1
        states = automaton["targets"][arcs[active]]
    accepted = path_arcs[label_offsets[1:] - 1] >= 0
    starts = automaton["output_offsets"][path_arcs]
    counts = (automaton["output_offsets"][path_arcs + 1] - starts) * np.repeat(
        accepted, label_counts
    )
    return (
        accepted,
        automaton["outputs"][arrays.concat_ranges(starts, counts)],
        np.diff(arrays.lengths_to_offsets(counts)[label_offsets]),
    )
