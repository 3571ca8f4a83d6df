import hashlib
import random
import re
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from barloom.llm import arrays, jobs
from barloom.llm.decontamination import find_contamination
from barloom.llm.wu_manber import PatternSet
from tests.llm.texts import (
    EDGE_CASE_DOCS,
    sort_rows,
    folder,
    create_docs_df,
    generate_text,
    with_conflicting_columns,
)

BENCHMARK_ITEMS = [
    *((item_id, generate_text(100 + item_id, 30)) for item_id in range(12)),
    (20, generate_text(100, 30)),
    (20, generate_text(101, 12)),
    (21, "Red, green; BLUE"),
    (22, "x"),
    (23, "?!"),
    (24, None),
    (None, "nameless item"),
    (25, "la " * 11),
]
DOCS = [
    (1, f"{generate_text(5, 20)} {generate_text(100, 30)} {generate_text(6, 20)}"),
    (2, f"{generate_text(102, 10)}, {generate_text(110, 12).replace(' ', ' -- ')}"),
    (3, generate_text(103, 9)),
    (4, "infrared green blue; red green blues"),
    (5, "RED-green_blue x"),
    (6, "a nameless item"),
    (7, "la " * 500),
    (8, "red green"),
    (9, "blue"),
    (10, f"{generate_text(7, 50_000)} {generate_text(104, 10)}"),
    *EDGE_CASE_DOCS,
]


def tokenize(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def compute_expected_contamination(doc_id, text):
    ngram_index = defaultdict(set)
    for item_id, item_text in BENCHMARK_ITEMS:
        words = tokenize(item_text)
        for start in range(max(len(words) - 9, bool(words))):
            ngram_index[tuple(words[start : start + 10])].add(item_id)
    words = tokenize(text)
    hit_positions = set()
    matched_ids = set()
    for n in {len(ngram) for ngram in ngram_index}:
        for start in range(len(words) - n + 1):
            if (ngram := tuple(words[start : start + n])) in ngram_index:
                hit_positions |= set(range(start, start + n))
                matched_ids |= ngram_index[ngram] - {None}
    digest = hashlib.sha256(
        ",".join(sorted(map(str, matched_ids))).encode()
    ).hexdigest()
    return (
        doc_id,
        len(words),
        len(hit_positions),
        len(matched_ids),
        digest,
        bool(hit_positions),
    )


def test_report_matches_brute_force(spark, tmp_path):
    rows = sort_rows(
        jobs.contamination_report(spark, folder(tmp_path, DOCS, BENCHMARK_ITEMS))
    )
    assert rows == sort_rows(compute_expected_contamination(*doc) for doc in DOCS)
    assert sorted(row[0] for row in rows if row[-1]) == [1, 2, 5, 6, 7, 10]


def test_sharding_benchmark_does_not_change_results(spark):
    docs = create_docs_df(spark, DOCS)
    items = create_docs_df(spark, BENCHMARK_ITEMS).withColumnRenamed(
        "doc_id", "item_id"
    )
    assert sort_rows(find_contamination(docs, items, part_bytes=900)) == sort_rows(
        find_contamination(docs, items)
    )


def test_sharded_benchmark_with_string_ids_scans_corpus_once(spark):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    docs = create_docs_df(spark, DOCS)
    items = create_docs_df(spark, BENCHMARK_ITEMS).selectExpr(
        "string(doc_id) AS item_id", "text"
    )
    contamination_df = find_contamination(
        docs.mapInArrow(count_rows, docs.schema), items, part_bytes=20
    )
    assert rows_read.value == 0
    assert sort_rows(contamination_df) == sort_rows(find_contamination(docs, items))
    assert rows_read.value == len(DOCS)


@pytest.mark.parametrize("seed", range(6))
def test_search_finds_every_occurrence(seed):
    rng = random.Random(seed)
    text = bytes(
        rng.choices(b"ab\x00"[: 2 + seed % 2], k=rng.choice([0, 5, 3000, 3000]))
    )
    spans = [(rng.randrange(3000), rng.randrange(1, 90)) for _ in range(60)]
    patterns = [text[start : start + size] or b"a" * size for start, size in spans] + [
        text[-30:] + b"\x00"
    ]
    matches = PatternSet(*arrays.from_binary_array(pa.array(patterns))).search(
        np.frombuffer(text, np.uint8)
    )
    expected = [
        (i, j)
        for i in range(len(text))
        for j, pattern in enumerate(patterns)
        if text.startswith(pattern, i)
    ]
    assert sorted(zip(*matches)) == expected


def test_handles_empty_tables_and_conflicting_columns(spark):
    items = with_conflicting_columns(
        create_docs_df(spark, BENCHMARK_ITEMS).withColumnRenamed("doc_id", "item_id")
    )
    assert find_contamination(create_docs_df(spark, []), items).count() == 0
    docs = with_conflicting_columns(
        create_docs_df(spark, [DOCS[4]]), "hit_words", "item_ids", "item_id"
    )
    assert sort_rows(find_contamination(docs, items)) == [
        (5, 4, [0, 1, 2, 3], [21, 22])
    ]
    assert sort_rows(find_contamination(docs, items.limit(0))) == [(5, 4, [], [])]
