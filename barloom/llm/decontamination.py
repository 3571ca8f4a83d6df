"""Benchmark contamination detection using Wu-Manber multi-pattern search.

Corpus and benchmark texts are normalised to lowercase words, each surrounded by single spaces. Every window (word
n-gram) of a benchmark item is then a byte string that can match only at word boundaries. The benchmark is
distributed to the workers, so the corpus is never shuffled.
"""

import math
from collections.abc import Iterable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barloom.llm import arrays
from barloom.llm.corpus import (
    ID_COLUMNS,
    select_exact_columns,
    map_texts,
    total_text_bytes,
    unpack_passthrough,
    pack_passthrough,
)
from barloom.llm.mapped import map_object, save_object
from barloom.llm.wu_manber import PatternSet
from barloom.operators.relational import repartition_and_group
from barloom.session import resolve_output_dir

_SPACE = ord(" ")
# A word is a run of ASCII alphanumeric or non-ASCII bytes.
_NORMALIZATION_TABLE = bytes(
    code if code > 127 or chr(code).isalnum() else _SPACE for code in range(256)
).lower()


def _normalize_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Normalise each text to `` word word `` and concatenate the results.

    Returns the bytes, the offsets of all spaces, and each text's starting index into those offsets. Adjacent texts
    are separated by two spaces, so no window can match across them.
    """
    data, offsets = arrays.from_binary_array(
        pc.binary_join_element_wise(" ", texts.cast(pa.string()).fill_null(""), " ", "")
    )
    translated = np.frombuffer(data.tobytes().translate(_NORMALIZATION_TABLE), np.uint8)
    in_word = translated != _SPACE
    mask = in_word.copy()
    mask[1:] |= in_word[:-1]
    mask[offsets[:-1]] = True
    normalized = translated[mask]
    return (
        normalized,
        np.flatnonzero(normalized == _SPACE),
        np.searchsorted(np.flatnonzero(mask & ~in_word), offsets),
    )


class WindowMatcher:
    """A searchable index of distinct benchmark windows and the items that contain each one."""

    def __init__(self, items: pa.Table, window: int) -> None:
        data, spaces, bounds = _normalize_texts(items["text"].combine_chunks())
        n_words = np.diff(bounds) - 1
        n_windows = np.where(n_words >= window, n_words - window + 1, n_words > 0)
        starts = arrays.concat_ranges(bounds[:-1], n_windows)
        widths = np.repeat(np.minimum(n_words, window), n_windows)
        text = data.tobytes()
        windows = (
            text[start : end + 1]
            for start, end in zip(spaces[starts], spaces[starts + widths])
        )
        encoded = pa.array(windows, pa.binary()).dictionary_encode()
        window_ids = encoded.indices.to_numpy()
        order = np.argsort(window_ids, kind="stable")

        self.patterns = PatternSet(*arrays.from_binary_array(encoded.dictionary))
        self.n_sources = np.bincount(window_ids)
        self.first_source = arrays.lengths_to_offsets(self.n_sources)[:-1]
        self.sources = arrays.lengths_to_segment_ids(n_windows)[order]
        self.widths = widths[order][self.first_source]
        self.item_ids = items["item_id"].combine_chunks()

    def find(
        self, data: np.ndarray, spaces: np.ndarray, bounds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, pa.Array]:
        """Search normalised texts. Returns matched word positions and parallel arrays of text indices and item ids."""
        starts, window_ids = self.patterns.search(data)
        first_words = np.searchsorted(spaces, starts)
        word_positions = arrays.concat_ranges(first_words, self.widths[window_ids])
        rows, window_ids = _distinct_pairs(
            np.searchsorted(bounds, first_words, "right") - 1, window_ids
        )
        sources = self.sources[
            arrays.concat_ranges(
                self.first_source[window_ids], self.n_sources[window_ids]
            )
        ]
        rows, item_indices = _distinct_pairs(
            np.repeat(rows, self.n_sources[window_ids]), sources
        )
        return word_positions, rows, self.item_ids.take(item_indices)


def _distinct_pairs(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    return np.divmod(np.unique(left << 32 | right), 1 << 32)


def _match_texts(
    texts: pa.Array, matchers: Iterable[WindowMatcher]
) -> tuple[np.ndarray, pa.Array, pa.Array]:
    """Return the word count, matched word positions and matched item ids for each text."""
    data, spaces, bounds = _normalize_texts(texts)
    is_hit, matches = np.zeros(len(spaces), bool), []
    for matcher in matchers:
        word_positions, rows, item_ids = matcher.find(data, spaces, bounds)
        is_hit[word_positions] = True
        matches.append(pa.table({"row": rows, "item_id": item_ids}))

    hit_words = np.flatnonzero(is_hit)
    hit_bounds = np.searchsorted(hit_words, bounds)
    positions = arrays.to_list_array(
        hit_words - np.repeat(bounds[:-1], np.diff(hit_bounds)), hit_bounds
    )
    items = pa.concat_tables(matches).sort_by("row")
    item_bounds = np.searchsorted(items["row"].to_numpy(), np.arange(len(texts) + 1))
    return (
        np.diff(bounds) - 1,
        positions,
        arrays.to_list_array(items["item_id"].combine_chunks(), item_bounds),
    )


def _build_matcher_files(items: DataFrame, n_parts: int, window: int) -> list[str]:
    """Build one matcher per partition on the executors, save them to a new shared directory and return the paths."""
    output_dir = resolve_output_dir(items.sparkSession, None, "benchmark-windows")

    def write_matcher(part: pa.Table) -> pa.Table:
        path = f"{output_dir}/{part['part'][0].as_py()}.arrow"
        save_object(path, WindowMatcher(part, window))
        return pa.table({"file": [path]})

    with_part = items.selectExpr(
        "*", f"pmod(xxhash64(item_id, text), {n_parts}) AS part"
    )
    return [
        row.file
        for row in repartition_and_group(with_part, ["part"])
        .applyInArrow(write_matcher, "file string")
        .collect()
    ]


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    keep: Sequence[str] = ID_COLUMNS,
    part_bytes: int = 2 << 20,
) -> DataFrame:
    """Return one row per document: ``keep``, ``n_words``, ``hit_words`` (0-based positions) and sorted ``item_ids``.

    A window is ``window`` consecutive words of a ``benchmark`` row (``item_id``, ``text``), or all its words if it
    has fewer. A word is a hit if it falls within any match of a window. The benchmark size is computed first. Up to
    ``part_bytes``, it is shipped in the task closure; otherwise the executors compile it, in partitions of about that
    size, into shared files that workers memory-map. Either way the corpus is read once and never shuffled or written.

    Null or empty texts in either input have no words. An item with a null id still produces hits but is omitted from
    ``item_ids``, which is deduplicated. Texts are searched in full regardless of length. Duplicate documents produce
    duplicate rows, an empty corpus produces no rows, and an empty benchmark produces no hits.
    """
    items = (
        select_exact_columns(benchmark, "item_id", "text")
        .filter("text != ''")
        .distinct()
    )
    n_parts = math.ceil(total_text_bytes(items) / part_bytes)
    matcher_files = _build_matcher_files(items, n_parts, window) if n_parts > 1 else []
    in_memory_matchers = (
        [] if matcher_files else [WindowMatcher(items.toArrow(), window)]
    )

    def search(texts: pa.Array) -> tuple[np.ndarray, pa.Array, pa.Array]:
        return _match_texts(texts, in_memory_matchers or map(map_object, matcher_files))

    result_ddl = f"n_words long, hit_words array<int>, item_ids array<{items.schema['item_id'].dataType.simpleString()}>"
    matches = map_texts(
        pack_passthrough(docs, keep, "text"), search, result_ddl, ["kept"]
    )
    with_distinct_ids = matches.withColumn(
        "item_ids", F.sort_array(F.array_compact(F.array_distinct("item_ids")))
    )
    return unpack_passthrough(with_distinct_ids, "n_words", "hit_words", "item_ids")
