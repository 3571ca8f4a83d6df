"""BPE encoding and decoding, with a precomputed lexicon of frequent words to speed up encoding.

Spark counts words across the corpus. The most frequent are encoded once and compiled, with their token ids as
outputs, into a minimal acyclic transducer that workers memory-map. All other words fall back to exact BPE merges,
so the lexicon size affects only speed, never the token ids.
"""

import os
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barloom.llm import arrays
from barloom.llm.corpus import (
    ID_COLUMNS,
    select_exact_columns,
    map_texts,
    checkpoint_rows,
)
from barloom.llm.mapped import map_arrays, save_arrays
from barloom.llm.merges import MergeRules
from barloom.llm.transducer import compile_transducer, transduce
from barloom.llm.words import Words, slice_text_batches
from barloom.session import resolve_output_dir

SLICE_BYTES = 2 << 20
_MAX_WORD_BYTES = 64


def default_tokenizer_path() -> str:
    """Return the path of ``word_bpe_49k.json`` in the directory set by the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def count_words(docs: DataFrame) -> DataFrame:
    """Return the corpus frequency ``n`` of each ``word``, splitting on ASCII whitespace without normalisation."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches, 2 * SLICE_BYTES):
            yield pa.record_batch(
                Words.of(batch["text"]).strings().value_counts().flatten(),
                ["word", "n"],
            )

    partial_counts_df = select_exact_columns(docs, "text").mapInArrow(
        count_partition, "word string, n long"
    )
    return partial_counts_df.groupBy("word").agg(F.sum("n").alias("n"))


def get_frequent_words(docs: DataFrame, max_words: int) -> pa.Array:
    """Return frequent words of up to 64 bytes, using the lowest frequency cutoff that keeps at most ``max_words``.

    The cutoff comes from a histogram of word counts. A top-k would collect every partition's top words in one task.
    """
    counts_df = checkpoint_rows(
        count_words(docs).filter(F.octet_length("word") <= _MAX_WORD_BYTES),
        "word-counts",
    )
    histogram = (
        counts_df.groupBy("n").count().orderBy(F.desc("n")).limit(max_words).toArrow()
    )
    top_freqs = histogram["n"].to_numpy()[
        np.cumsum(histogram["count"].to_numpy()) <= max_words
    ]
    return (
        counts_df.filter(f"n >= {top_freqs[-1]}" if len(top_freqs) else "false")
        .toArrow()["word"]
        .combine_chunks()
    )


class Codec:
    """A tokenizer and its compiled ``lexicon`` file. Works on any corpus, but is fastest on the lexicon's source."""

    def __init__(self, rules: MergeRules, lexicon: str) -> None:
        self.rules, self.lexicon = rules, lexicon

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text. Each distinct word in the batch is looked up or BPE-encoded once."""
        words = Words.of(texts)
        word_dict = words.strings().dictionary_encode()
        in_lexicon, ids, counts = transduce(
            map_arrays(self.lexicon), *arrays.from_binary_array(word_dict.dictionary)
        )
        starts = arrays.lengths_to_offsets(counts)[:-1]
        fallback_ids, counts[~in_lexicon] = self.rules.encode(
            word_dict.dictionary.filter(~in_lexicon)
        )
        starts[~in_lexicon] = (
            len(ids) + arrays.lengths_to_offsets(counts[~in_lexicon])[:-1]
        )

        word_idx = word_dict.indices.to_numpy()
        flat_ids = np.concatenate([ids, fallback_ids])[
            arrays.concat_ranges(starts[word_idx], counts[word_idx])
        ]
        return arrays.to_list_array(
            flat_ids,
            arrays.lengths_to_offsets(counts[word_idx])[
                arrays.lengths_to_offsets(words.counts)
            ],
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list to space-separated tokens, including special tokens. Null and unknown ids are skipped."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        valid = (flat_ids >= 0) & (flat_ids < len(self.rules.tokens))
        offsets = arrays.lengths_to_offsets(valid)[
            arrays.lengths_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
        ]
        return pc.binary_join(
            arrays.to_list_array(self.rules.tokens.take(flat_ids[valid]), offsets), " "
        )


def compile_codec(
    docs: DataFrame,
    tokenizer: str | None = None,
    lexicon_words: int = 150_000,
    output: str | None = None,
) -> Codec:
    """Compile up to ``lexicon_words`` of the most frequent words into a lexicon, dropping ties that exceed the limit.

    ``tokenizer`` is the path of a ``tokenizers`` JSON file. The lexicon is written to ``output`` or to a new shared
    directory. An empty DataFrame produces an empty lexicon, in which case every word falls back to BPE merges.
    """
    spark = docs.sparkSession
    rules = MergeRules(tokenizer or default_tokenizer_path())
    words = get_frequent_words(docs, lexicon_words)
    ids, counts = rules.encode(words)
    entries = zip(
        words.cast(pa.binary()).to_pylist(),
        arrays.to_list_array(ids, arrays.lengths_to_offsets(counts)).to_pylist(),
    )
    lexicon_path = f"{resolve_output_dir(spark, output, 'lexicon')}/lexicon.arrow"
    save_arrays(lexicon_path, compile_transducer(entries))
    return Codec(rules, lexicon_path)


def encode(
    docs: DataFrame, codec: Codec, keep: Sequence[str] = ID_COLUMNS
) -> DataFrame:
    """Return one row per document with the ``keep`` columns and ``token_ids``, without adding special tokens.

    Null or empty text yields no ids, and no truncation or padding is applied. Duplicate rows are preserved, and
    an empty DataFrame produces an empty result.
    """
    return map_texts(
        docs,
        lambda texts: [codec.encode(texts)],
        "token_ids array<int>",
        keep,
        SLICE_BYTES,
    )


def decode(token_ids: Column | str, codec: Codec) -> Column:
    """Decode a column of token ids to text. A null or empty list decodes to an empty string."""

    @F.arrow_udf("string")
    def decoded(ids: pa.Array) -> pa.Array:
        return codec.decode(ids)

    return decoded(token_ids)


def round_trip(
    docs: DataFrame, codec: Codec, keep: Sequence[str] = ID_COLUMNS
) -> DataFrame:
    """Run :func:`encode` and :func:`decode` in one pass, producing ``packed_ids`` and ``decoded`` columns.

    Ids are packed as little-endian uint32, as in training files. Both columns are empty for null or empty text.
    """

    def encode_and_decode(texts: pa.Array) -> tuple[pa.Array, pa.Array]:
        ids = codec.encode(texts)
        return arrays.to_binary_array(
            ids.values.to_numpy().astype("<u4"), ids.offsets.to_numpy()
        ), codec.decode(ids)

    return map_texts(
        docs, encode_and_decode, "packed_ids binary, decoded string", keep, SLICE_BYTES
    )
