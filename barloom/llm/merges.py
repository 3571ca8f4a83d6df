"""Exact byte-level BPE encoding of individual words, for vocabularies with an end-of-word suffix."""

import heapq
import json
from collections.abc import Iterator
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from tokenizers import Regex, Tokenizer, pre_tokenizers

from barloom.llm import arrays

_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
# The Latin Unicode blocks are stable and have no combining marks, so all libraries handle them identically.
_NON_LATIN_PATTERN = r"[^\x00-\x{24F}]"
_MAX_VECTORIZED_LENGTH = 48
_NO_MERGE = 1 << 30


def _bytes_to_unicode() -> list[str]:
    """Map each byte to a character: visible Latin-1 bytes to themselves, the rest to code points from 256 up."""
    extra_codes = iter(range(256, 512))
    return [
        chr(code if chr(code).isprintable() and code != ord(" ") else next(extra_codes))
        for code in range(256)
    ]


def _get_split_pattern(config: dict) -> str:
    """Return the pre-tokenizer regex. The tokenizer must drop whitespace so words can be encoded independently."""
    match config:
        case {
            "normalizer": {"normalizers": normalizers},
            "pre_tokenizer": {
                "pretokenizers": [
                    {
                        "type": "Split",
                        "pattern": {"Regex": pattern},
                        "behavior": "Removed",
                        "invert": True,
                    },
                    {
                        "type": "ByteLevel",
                        "add_prefix_space": False,
                        "use_regex": False,
                    },
                ]
            },
            "model": {"type": "BPE", "dropout": None, "end_of_word_suffix": str()},
            "decoder": None,
        } if (
            normalizers == _NORMALIZERS
        ):
            return pattern
    raise ValueError(
        "expected a lower-casing byte-level BPE tokenizer with word ends and without a decoder"
    )


class MergeRules:
    """Vocabulary and merges from a ``tokenizers`` JSON file. That library only helps pre-tokenize non-Latin words."""

    def __init__(self, path: str | Path) -> None:
        config_json = Path(path).read_text(encoding="utf-8")
        config = json.loads(config_json)
        pattern = _get_split_pattern(config)
        vocab = config["model"]["vocab"]
        suffix = config["model"]["end_of_word_suffix"]
        self.latin_pieces = regex.compile(f" |{pattern}")
        self.normalizer = Tokenizer.from_str(config_json).normalizer
        self.splitter = pre_tokenizers.Split(Regex(pattern), "removed", invert=True)
        self.special_ids = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        special_patterns = [
            regex.escape(token)
            for token in sorted(self.special_ids, key=len, reverse=True)
        ]
        self.specials = regex.compile(f"({'|'.join(special_patterns) or '(?!)'})")
        self.unusual = "|".join([_NON_LATIN_PATTERN, *special_patterns])

        id_to_token = {
            token_id: token for token, token_id in (vocab | self.special_ids).items()
        }
        self.tokens = pa.array(
            [id_to_token.get(token_id) for token_id in range(max(id_to_token) + 1)],
            pa.string(),
        )
        self.inner_bytes = np.array([vocab[char] for char in _bytes_to_unicode()])
        self.last_bytes = np.array(
            [vocab[char + suffix] for char in _bytes_to_unicode()]
        )
        merges = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in config["model"]["merges"]
        ]
        pairs = np.array([vocab[left] << 32 | vocab[right] for left, right in merges])
        self.pairs = np.sort(pairs)
        self.ranks = np.append(np.argsort(pairs), _NO_MERGE)
        self.merged = np.array([vocab[left + right] for left, right in merges])

    def encode(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token IDs and the token count per word. Words must not contain ASCII whitespace."""
        pieces = pa.array(self._pieces(words), pa.string())
        is_separator = pc.equal(pieces, " ").to_numpy(zero_copy_only=False)
        dict_encoded = pieces.filter(~is_separator).dictionary_encode()
        ids, counts = self._merge(dict_encoded.dictionary)
        indices = dict_encoded.indices.to_numpy()
        word_ends = np.cumsum(~is_separator)[is_separator]
        tokens_per_word = np.diff(
            arrays.lengths_to_offsets(counts[indices])[word_ends], prepend=0
        )
        return (
            ids[
                arrays.concat_ranges(
                    arrays.lengths_to_offsets(counts)[indices], counts[indices]
                )
            ].astype(np.int32),
            tokens_per_word,
        )

    def _pieces(self, words: pa.Array) -> list[str]:
        """Split each word into special tokens and normalized pieces, followed by a space. Merges never cross pieces."""
        strings = words.to_numpy(zero_copy_only=False)
        pieces = []
        needs_fallback = pc.match_substring_regex(words, self.unusual).to_numpy(
            zero_copy_only=False
        )
        for start, end in pairwise([*arrays.run_starts(needs_fallback), len(words)]):
            if needs_fallback[start]:
                pieces += [
                    piece
                    for word in strings[start:end]
                    for piece in (*self._unusual_pieces(word), " ")
                ]
            else:
                pieces += self.latin_pieces.findall(
                    " ".join(strings[start:end]).lower() + " "
                )
        return pieces

    def _unusual_pieces(self, word: str) -> Iterator[str]:
        for index, part in enumerate(self.specials.split(word)):
            if index % 2:
                yield part
            else:
                yield from (
                    piece
                    for piece, _ in self.splitter.pre_tokenize_str(
                        self.normalizer.normalize_str(part)
                    )
                )

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self.ranks[arrays.find(self.pairs, left << 32 | right)]

    def _merge(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, offsets = arrays.from_binary_array(pieces)
        symbols = self.inner_bytes[data]
        last_positions = offsets[1:] - 1
        symbols[last_positions] = self.last_bytes[data[last_positions]]
        lengths = np.diff(offsets)
        long_indices = np.flatnonzero(lengths > _MAX_VECTORIZED_LENGTH).tolist()
        precomputed = {
            index: self._merge_long(symbols[offsets[index] : offsets[index + 1]])
            for index in long_indices
        }
        for token, token_id in self.special_ids.items():
            if (index := pieces.index(token).as_py()) >= 0:
                precomputed[index] = [token_id]
        for index, ids in precomputed.items():
            symbols[offsets[index] : offsets[index + 1]] = -1
            symbols[offsets[index] : offsets[index] + len(ids)] = ids
            lengths[index] = 0
        self._merge_in_step(
            symbols, arrays.concat_ranges(offsets[:-1], lengths), lengths[lengths > 0]
        )
        return symbols[symbols >= 0], np.diff(
            arrays.lengths_to_offsets(symbols >= 0)[offsets]
        )

    def _merge_in_step(
        self, symbols: np.ndarray, positions: np.ndarray, lengths: np.ndarray
    ) -> None:
        """Merge each piece's leftmost lowest-rank pair per iteration, in place. Consumed symbols are set to -1."""
        ranks = np.append(
            self._ranks(symbols[positions[:-1]], symbols[positions[1:]]), _NO_MERGE
        )
        ranks[np.cumsum(lengths) - 1] = _NO_MERGE
        while len(lengths):
            offsets = arrays.lengths_to_offsets(lengths)
            best_pairs = np.minimum.reduceat(
                ranks << 32 | np.arange(len(ranks)), offsets[:-1]
            )
            can_merge = best_pairs >> 32 != _NO_MERGE
            rank, index = np.divmod(best_pairs[can_merge], 1 << 32)
            symbols[positions[index]], symbols[positions[index + 1]], ranks[index] = (
                self.merged[rank],
                -1,
                _NO_MERGE,
            )
            with_prev = index[index > offsets[:-1][can_merge]]
            with_next = index[index + 2 < offsets[1:][can_merge]]
            ranks[with_prev - 1] = self._ranks(
                symbols[positions[with_prev - 1]], symbols[positions[with_prev]]
            )
            ranks[with_next] = self._ranks(
                symbols[positions[with_next]], symbols[positions[with_next + 2]]
            )
            is_active = np.repeat(can_merge, lengths)
            is_active[index + 1] = False
            positions = positions[is_active]
            ranks = ranks[is_active]
            lengths = lengths[can_merge] - 1

    def _merge_long(self, piece: np.ndarray) -> list[int]:
        """Merge a long piece using a heap and a linked list, since the vectorized loop would take quadratic time."""
        ranks = self._ranks(piece[:-1], piece[1:]).tolist() + [_NO_MERGE]
        symbols, size = piece.tolist(), len(piece)
        prev_pos = list(range(-1, size))
        next_pos = list(range(1, size + 1))
        heap = sorted(
            rank << 32 | pos for pos, rank in enumerate(ranks) if rank != _NO_MERGE
        )
        rank_cache: dict[tuple[int, int], int] = {}
        while heap:
            rank, pos = divmod(heapq.heappop(heap), 1 << 32)
            if ranks[pos] != rank:
                continue
            right = next_pos[pos]
            symbols[pos], symbols[right], ranks[pos], ranks[right] = (
                int(self.merged[rank]),
                -1,
                _NO_MERGE,
                _NO_MERGE,
            )
            next_pos[pos], prev_pos[next_pos[right]] = next_pos[right], pos
            for left in (prev_pos[pos], pos):
                if left >= 0 and next_pos[left] < size:
                    pair = symbols[left], symbols[next_pos[left]]
                    if pair not in rank_cache:
                        rank_cache[pair] = int(
                            self._ranks(np.array(pair[:1]), np.array(pair[1:]))[0]
                        )
                    ranks[left] = rank_cache[pair]
                    if rank_cache[pair] != _NO_MERGE:
                        heapq.heappush(heap, rank_cache[pair] << 32 | left)
        return [symbol for symbol in symbols if symbol >= 0]
