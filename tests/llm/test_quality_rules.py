import random
import re
from collections import Counter
from itertools import pairwise

import regex
from pyspark.sql import functions as F

from barloom.llm import jobs
from barloom.llm.quality_rules import (
    BASE_POLICY,
    RULE_BITS,
    POLICIES,
    RULES,
    STANDARD_POLICY,
    STRICT_POLICY,
    compute_rule_ablations,
    evaluate_rules,
)
from tests.llm.texts import (
    EDGE_CASE_DOCS,
    sort_rows,
    folder,
    create_docs_df,
    generate_text,
    plan_uses_python,
    with_conflicting_columns,
)

# Deliberately corrupted synthetic texts, keyed by the rule each one must fail.
LOW_QUALITY_TEXTS = {
    "too_few_words": generate_text(1, 19),
    "repeated_passages": " ".join([generate_text(2, 15)] * 4),
    "symbol_noise": generate_text(3, 60).replace(" ", "## "),
    "stuttering": " ".join(
        f"{word} {word} {word}" for word in generate_text(4, 20).split()
    ),
    "shouting": generate_text(5, 60).upper(),
    "few_letters": " ".join(map(str, range(100, 160))),
    "odd_word_length": " ".join(word * 9 for word in generate_text(6, 60).split()),
    "repeated_lines": generate_text(7, 60) + "\nmenu" * 3,
    "bullet_list": "\n".join(f"- {generate_text(seed, 9)}" for seed in range(8)),
    "teasers": "\n".join(f"{generate_text(seed, 9)}..." for seed in range(8)),
    "short": generate_text(8, 49),
}


def compute_expected_base_metrics(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    n_repeat_words = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(8)
        }
    )
    n_symbols = sum(char in "#*$%&|<>" for char in text)
    base_failed = len(words) < 20 or 100 * n_repeat_words > 30 * len(words)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def test_base_metrics_match_reference(spark, tmp_path):
    rng = random.Random(0)
    noisy_texts = [
        "".join(rng.choices(["a ", "a ", "b\n", "#\r\n"], k=size))
        for size in range(0, 120, 3)
    ]
    boundary_texts = [
        f"{generate_text(9, 15)} {generate_text(10, n_filler)} {generate_text(9, 15)}"
        for n_filler in (69, 70)
    ]
    docs = [
        *enumerate(
            [
                *LOW_QUALITY_TEXTS.values(),
                *noisy_texts,
                *boundary_texts,
                "x " * 8,
                "x " * 9,
            ]
        ),
        *EDGE_CASE_DOCS,
    ]
    result_df = jobs.rule_verdicts(spark, folder(tmp_path, docs))
    assert not plan_uses_python(result_df)
    rows = result_df.collect()
    assert sort_rows(row[:7] for row in rows) == sort_rows(
        (doc_id, *compute_expected_base_metrics(text or "")) for doc_id, text in docs
    )
    assert not any(row.kept and row.base_failed for row in rows)


def compute_expected_style_metrics(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return {
        "n_stutters": sum(word == next_word for word, next_word in pairwise(words)),
        "n_lines": len(lines),
        "n_bullet_lines": sum(
            bool(re.match(r"\s*[-*•‣◦]\s", line, re.ASCII)) for line in lines
        ),
        "n_ellipsis_lines": sum(line.endswith(("...", "…")) for line in lines),
        "n_exclamations": text.count("!"),
        "n_letterless_words": sum(not any(map(str.isalpha, word)) for word in words),
        "n_shouted_words": sum(
            bool(regex.search(r"\p{Lu}{2}", word)) for word in words
        ),
    }


def test_style_metrics_match_reference(spark):
    rng = random.Random(1)
    alphabet = [*"  \t\n\n\x0b\x0c\r\xa0aaÉB7!#-•…😀", "..."]
    docs = [
        *enumerate("".join(rng.choices(alphabet, k=size)) for size in range(200)),
        *EDGE_CASE_DOCS,
    ]
    result_df = evaluate_rules(create_docs_df(spark, docs)).select(
        "doc_id", *compute_expected_style_metrics("")
    )
    assert sort_rows(result_df) == sort_rows(
        (doc_id, *compute_expected_style_metrics(text or "").values())
        for doc_id, text in docs
    )


def test_hash_collisions_do_not_affect_repeated_word_count(spark, monkeypatch):
    monkeypatch.setattr(F, "xxhash64", lambda word: F.length(word).cast("long") % 2)
    docs = [
        *enumerate(
            [
                *LOW_QUALITY_TEXTS.values(),
                generate_text(12, 2000),
                f"{generate_text(13, 9)} {generate_text(14, 500)} {generate_text(13, 9)}",
            ]
        )
    ]
    result_df = evaluate_rules(create_docs_df(spark, docs)).select(
        "doc_id", "n_repeat_words"
    )
    assert sort_rows(result_df) == sort_rows(
        (doc_id, compute_expected_base_metrics(text)[4]) for doc_id, text in docs
    )


def test_each_rule_sets_its_bit_and_clean_text_passes_every_policy(spark):
    evaluated_df = evaluate_rules(
        create_docs_df(
            spark,
            [
                *enumerate(LOW_QUALITY_TEXTS[rule] for rule in RULES),
                (99, generate_text(11, 300)),
            ],
        )
    )
    masks = {row.doc_id: row.failed_rules for row in evaluated_df.collect()}
    assert (
        all(masks[doc_id] & RULE_BITS[rule] for doc_id, rule in enumerate(RULES))
        and masks[99] == 0
    )
    passing_ids = {
        policy: sorted(
            row.doc_id for row in evaluated_df.filter(policy.keeps()).collect()
        )
        for policy in POLICIES
    }
    assert passing_ids == {
        BASE_POLICY: [*range(2, 11), 99],
        STANDARD_POLICY: [7, 8, 9, 10, 99],
        STRICT_POLICY: [99],
    }


def test_ablations_match_dropping_each_rule(spark):
    evaluated_df = evaluate_rules(
        create_docs_df(spark, [*enumerate(LOW_QUALITY_TEXTS.values()), *EDGE_CASE_DOCS])
    )
    masks = [row.failed_rules for row in evaluated_df.collect()]
    ablations = {
        (row.policy, row.rule): row
        for row in compute_rule_ablations(evaluated_df).collect()
    }
    assert len(ablations) == sum(len(policy.rules) for policy in POLICIES)
    for policy in POLICIES:
        for rule in policy.rules:
            row = ablations[policy.version, rule]
            assert row.n_kept == sum(mask & policy.mask == 0 for mask in masks)
            assert row.n_kept + row.n_recovered == sum(
                mask & policy.mask & ~RULE_BITS[rule] == 0 for mask in masks
            )
            assert row.n_failed == sum(mask & RULE_BITS[rule] > 0 for mask in masks)
    assert ablations["v1", "too_few_words"].always_with == RULE_BITS["short"]


def test_empty_input_and_conflicting_columns(spark):
    assert (
        evaluate_rules(create_docs_df(spark, [])).count()
        == compute_rule_ablations(evaluate_rules(create_docs_df(spark, []))).count()
        == 0
    )
    docs_df = create_docs_df(spark, EDGE_CASE_DOCS[:8])
    conflicting_df = with_conflicting_columns(
        docs_df, "n_words", "failed_rules", "words"
    )
    assert sort_rows(
        evaluate_rules(conflicting_df, keep=["doc_id", "n_words"])
    ) == sort_rows(evaluate_rules(docs_df))
