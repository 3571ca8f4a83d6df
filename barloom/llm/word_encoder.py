"""Encode texts with the ``tokenizers`` library, caching results so each distinct word is tokenized once per worker."""

import json
import os
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, pre_tokenizers

from barloom.llm import arrays
from barloom.llm.words import Words

RaggedArray = tuple[np.ndarray, np.ndarray]

_WORDS_PER_CALL = 256
_GATHER_BATCH_SIZE = 1 << 13
_MAX_CACHE_BYTES = 64 << 20
# A tokenizer with these steps encodes words independently: it normalizes case and Unicode form and drops whitespace.
_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_PRE_TOKENIZER_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
# Those steps keep a run of these lowercase letters as one unchanged pre-token, always split from this punctuation.
_LETTERS, _CAPITALS, _MARKS = "a-zß-öø-ÿ", "A-ZÀ-ÖØ-Þ", '!"#$%&()*+,./:;=>?@_{|}~-'


def _supports_word_level_encoding(tokenizer: Tokenizer) -> bool:
    steps = [
        step and json.loads(step.__getstate__())
        for step in (tokenizer.normalizer, tokenizer.pre_tokenizer)
    ]
    match steps:
        case [
            {"normalizers": normalizers},
            {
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
        ] if (normalizers, pattern) == (
            _NORMALIZERS,
            _PRE_TOKENIZER_PATTERN,
        ) and getattr(
            tokenizer.model, "end_of_word_suffix", None
        ):
            added_tokens = [
                token.content for token in tokenizer.get_added_tokens_decoder().values()
            ]
            return not tokenizer.model.dropout and all(
                token.split() == [token] and "<" in token for token in added_tokens
            )
    return False


def _gather_ragged(
    ids: np.ndarray,
    row_offsets: np.ndarray,
    indices: np.ndarray,
    group_bounds: np.ndarray | slice,
) -> RaggedArray:
    """Concatenate the ragged rows selected by ``indices``. Return their ids and the offsets at ``group_bounds``."""
    starts = row_offsets.take(indices)
    counts = row_offsets[1:].take(indices) - starts
    offsets = arrays.lengths_to_offsets(counts)
    gathered = np.empty(offsets[-1], ids.dtype)
    for i in range(0, len(indices), _GATHER_BATCH_SIZE):
        positions = arrays.concat_ranges(
            starts[i : i + _GATHER_BATCH_SIZE], counts[i : i + _GATHER_BATCH_SIZE]
        )
        gathered[offsets[i] : offsets[i] + len(positions)] = ids.take(positions)
    return gathered, offsets[group_bounds]


class WordEncoder:
    """A caching tokenizer loaded from a JSON string. Encodes whole texts if words cannot be encoded independently."""

    def __init__(self, source: str) -> None:
        # Spark runs a task on every core, so the library's own threads would only compete with them.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(source)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.is_wordwise = _supports_word_level_encoding(self._tokenizer)
        if self.is_wordwise:
            self._for_pieces = Tokenizer(self._tokenizer.model)
            byte_level = pre_tokenizers.ByteLevel(
                add_prefix_space=False, use_regex=False
            )
            self._for_pieces.pre_tokenizer = pre_tokenizers.Sequence(
                [pre_tokenizers.WhitespaceSplit(), byte_level]
            )
            vocabulary = self._tokenizer.get_vocab()
            suffix = self._tokenizer.model.end_of_word_suffix
            self._ends_piece = np.zeros(max(vocabulary.values()) + 1, bool)
            self._ends_piece[
                [
                    token_id
                    for token, token_id in vocabulary.items()
                    if token.endswith(suffix)
                ]
            ] = True
            self._forget()

    def encode(self, texts: pa.Array) -> RaggedArray:
        """Return concatenated token ids and per-text offsets, without adding special tokens. Nulls count as empty."""
        if not self.is_wordwise:
            return _encode_texts(self._tokenizer, texts.fill_null(""))
        words = Words.of(texts)
        dict_encoded = words.strings().dictionary_encode()
        word_indices = dict_encoded.indices.to_numpy().astype(np.intp)
        return _gather_ragged(
            *self._word_ids(dict_encoded.dictionary),
            word_indices,
            arrays.lengths_to_offsets(words.counts),
        )

    def _word_ids(self, words: pa.Array) -> RaggedArray:
        """Return each word's ids. Simple words are looked up in two parts: lowercased letters, trailing punctuation."""
        is_simple = pc.match_substring_regex(
            words, f"^[{_CAPITALS}{_LETTERS}]+[{_MARKS}]*$"
        )
        data, offsets = arrays.from_binary_array(
            pc.if_else(is_simple, pc.utf8_lower(words), words)
        )
        stem_lengths = pc.binary_length(
            pc.if_else(is_simple, pc.ascii_rtrim(words, _MARKS), words)
        ).to_numpy()
        part_offsets = np.append(
            np.stack([offsets[:-1], offsets[:-1] + stem_lengths], axis=1), offsets[-1]
        )
        parts = (
            arrays.to_binary_array(data, part_offsets)
            .view(pa.string())
            .dictionary_encode()
        )
        cache_indices = self._places(parts.dictionary)[parts.indices.to_numpy()]
        return _gather_ragged(
            self._ids, self._bounds, cache_indices, slice(None, None, 2)
        )

    def _forget(self) -> None:
        self._known, self._ids, self._bounds = (
            pa.array([], pa.string()),
            np.zeros(0, np.uint32),
            np.zeros(1, np.int64),
        )

    def _places(self, parts: pa.Array) -> np.ndarray:
        """Return cache indices for distinct ``parts``, encoding any misses. The entire cache is cleared when full."""
        if (
            self._known.nbytes + self._ids.nbytes + self._bounds.nbytes
            > _MAX_CACHE_BYTES
        ):
            self._forget()
        part_indices = (
            pc.index_in(self._known, value_set=parts).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(parts), -1)
        hits = np.flatnonzero(part_indices >= 0)
        cache_indices[part_indices[hits]] = hits
        misses = np.flatnonzero(cache_indices < 0)
        is_pretoken = pc.match_substring_regex(
            parts.take(misses), f"^[{_LETTERS}]+$"
        ).to_numpy(zero_copy_only=False)
        pretokens = parts.take(misses[is_pretoken])
        others = parts.take(misses[~is_pretoken])
        cache_indices[np.append(misses[is_pretoken], misses[~is_pretoken])] = len(
            self._known
        ) + np.arange(len(misses))

        batches = arrays.to_list_array(
            pretokens,
            np.append(np.arange(0, len(pretokens), _WORDS_PER_CALL), len(pretokens)),
        )
        pretoken_ids, _ = _encode_texts(self._for_pieces, pc.binary_join(batches, " "))
        other_ids, other_offsets = _encode_texts(self._tokenizer, others)
        ends = np.append(
            np.flatnonzero(self._ends_piece[pretoken_ids]) + 1,
            len(pretoken_ids) + other_offsets[1:],
        )
        self._known = pa.concat_arrays([self._known, pretokens, others])
        self._bounds = np.append(self._bounds, len(self._ids) + ends)
        self._ids = np.concatenate([self._ids, pretoken_ids, other_ids])
        return cache_indices


@lru_cache(maxsize=1)
def worker_encoder(source: str) -> WordEncoder:
    """Return the encoder shared by all tasks in a Python worker, since the library never frees a tokenizer's cache."""
    return WordEncoder(source)


def _encode_texts(tokenizer: Tokenizer, texts: pa.Array) -> RaggedArray:
    """Encode texts one at a time to limit memory use, since the library's results take about 100 bytes per token."""
    id_lists = [
        tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids
        for text in texts.to_pylist()
    ]
    offsets = arrays.lengths_to_offsets(
        np.array([len(ids) for ids in id_lists], np.int64)
    )
    return np.fromiter(chain.from_iterable(id_lists), np.uint32, offsets[-1]), offsets
