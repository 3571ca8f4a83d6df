"""Extract candidate passages for license template matching, in a single pass using Spark built-in functions.

Every template has a seed, a phrase that must match exactly. Each occurrence aligns the template with the text, and
only the aligned passage is compared with the template, so the cost is linear in the length of the text.
"""

import json
from collections.abc import Sequence
from itertools import groupby
from typing import Any, NamedTuple

import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barloom.llm.corpus import let
from barloom.llm.license_templates import UNRECOGNISED

# Normalization lowercases the text, drops articles and the word "version", and treats "2.0" and "v2" as equal.
NOISE_PATTERN = r"(?<=[0-9])\.0(?![0-9])|v(?=[0-9])|(?<!\p{L})(?:(?:the|an?|version)(?!\p{L})|v(?!\p{L})\.?) ?"
WORD_PATTERN = r"\p{L}++|[0-9]++(?:\.[0-9]++)*+"

# A TELLING_NAME has a version or the word "license", so it is unambiguous. A BARE_NAME, like MIT, may be ambiguous.
WORDING = "wording"
TELLING_NAME = "telling name"
BARE_NAME = "bare name"
OPENING = "opening"
GRANTS = "grants"
DENIES = "denies"
MENTIONS = "mentions"

WORDS_BEFORE, WORDS_AFTER = 16, 8
_DEFAULT_SEED_WORDS = 3

# Patterns for the context before a seed.
NEGATION_PATTERN = (
    r"(?:\bnot|\bnever|n['’]t|\bno\W+longer|\bnor)(?:[^\w.!?]+(?:be|been|being|yet|currently|licensed|released"
    r"|distributed|available|covered|governed|under|by|terms|of|gnu))*[^\w.!?]+\z"
)
DECLARATION_PATTERN = (
    r"(?:\b(?:licensed|licenses|released|distributed|available|provided|published)\b[^.!?]{1,40}?\bunder"
    r"|\bunder\W+terms\W+of)\b(?:[^.!?]|\.(?=\S))*+\z"
    r"|licenses?(?:\W(?:identifier|expression))?[\"'_* ]*+[:=]\W*+.*\z|(?:\A|\n)[# ]*+license\r?\n\W*+\z"
)
LIST_CONTEXT_PATTERN = r"(?:\b(?:under|of|and|or|license)|[:=,/(])[^\w:=,/(]*+\z"
GOVERNED_BY_PATTERN = r"\b(?:under|(?:governed|covered)\W+by|subject\W+to)\W+\z"
CLAUSE_START_PATTERN = r"(?:\A|[\n\t(\[|:;\"#*]|//|[.!?-] |  )[^\w\n]{0,8}\z"
# Patterns for the context after a seed.
CLAUSE_END_PATTERN = (
    r"\A(?:\W{1,3}(?:license|licensed|only|or\Wlater|universal|international)|, (?:[0-9]+ )?\w+ [0-9]{4})?"
    r"\+? ?(?:\z|[^\w ,]| )"
)
VARIANT_PATTERN = r"\A-(?!(?:only|or|license|licensed|style|like)\b)\w"
NEXT_OPERAND_PATTERN = r"\A(?:-only|-or-later)?[+)]* (?:and|or) "
# A declaration prefix (OPENING) only counts if it is a label with a value or is followed by a license name.
LABEL_PATTERN = r"\A\"? ?:[ \t\"(]*+\w"
LINE_START_PATTERN = r"(?:\A|\n)[^\w\n]*+\z"
CROSS_REFERENCE_PATTERN = (
    r"\A\W+(?:terms\W+(?:and\W+conditions\W+)?of\W+)?+(?:of|either\W+this|this|that|these|those|such|same|it|its"
    r"|any|all|one|other|following|terms|conditions|licenses?|sections?|secondary|ordinary|[0-9.]+\W+or\W+earlier)\b"
)
LICENSE_MENTION_PATTERN = (
    r"\A[^.!?]*?(?:\blicense|pl\b|\b(?:apache|bsd|cc|creative|gnu)\b)"
)


class Template(NamedTuple):
    """A tokenized template: its ``words``, ``seeds`` as (offset, length) pairs, and the phrases it ``requires``."""

    license: str
    kind: str
    words: list[str]
    seeds: list[tuple[int, int]]
    requires: list[str]

    @classmethod
    def of(cls, license: str, text: str) -> "Template":
        """Parse a template. If it has no brackets, every word trigram is a seed and its numbers are required."""
        normalized = regex.sub(
            NOISE_PATTERN, "", text.lower().replace("licenc", "licens")
        )
        parts = [
            regex.findall(WORD_PATTERN, part)
            for part in regex.split(r"[\[\]]", normalized)
        ]
        if not (words := [word for part in parts for word in part]) or not all(
            marked := parts[1::2]
        ):
            raise ValueError(
                f"a template of {license}, or a marked phrase in it, has no words"
            )
        if not marked:
            size = min(_DEFAULT_SEED_WORDS, len(words))
            seeds = [(offset, size) for offset in range(len(words) - size + 1)]
            return cls(
                license,
                WORDING,
                words,
                seeds,
                [word for word in words if word[0].isdigit()],
            )
        is_unambiguous = any(
            word[0].isdigit() or word.endswith("license") for word in words
        )
        name_kind = (
            OPENING
            if license == UNRECOGNISED
            else TELLING_NAME if is_unambiguous else BARE_NAME
        )
        seed = len(parts[0]), len(marked[0])
        return cls(
            license,
            name_kind if marked == [words] else WORDING,
            words,
            [seed],
            list(map(" ".join, marked)),
        )

    @property
    def core(self) -> tuple[int, int]:
        """The (offset, length) of the span that every match covers."""
        return self.seeds[0] if len(self.seeds) == 1 else (0, len(self.words))


def nested_literal(value: Any, data_type: str) -> Column:
    """Build a complex-typed literal from JSON, which the optimizer parses only once."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def build_prefilter_pattern(templates: Sequence[Template]) -> str:
    """Build a regex for the longest word of each seed. Texts that do not match have no seed and skip tokenization."""
    seeds = (
        template.words[offset : offset + size]
        for template in templates
        for offset, size in template.seeds
    )
    longest_words = {
        max((word for word in seed if not word[0].isdigit()), key=len, default="")
        for seed in seeds
    }
    by_initial = groupby(sorted(longest_words - {""}), key=lambda word: word[0])
    alternation = "|".join(
        f"{initial}(?:{'|'.join(word[1:] for word in group)})"
        for initial, group in by_initial
    )
    return rf"(?<!\p{{L}})(?:{alternation})v?(?!\p{{L}})" + "|[0-9]" * (
        "" in longest_words
    )


def with_passages(files: DataFrame, templates: Sequence[Template]) -> DataFrame:
    """Replace ``text`` with ``passages``, an array of each aligned ``template`` and the ``words`` it covers.

    A passage spans word positions [``first``, ``last``) and its core spans [``at``, ``stop``). ``stance`` classifies
    it by its context. If a license name is expected to follow, ``reach`` is the maximum distance to it in words.
    """
    seeds: dict[str, list[dict]] = {}
    for template_id, template in enumerate(templates):
        for offset, size in template.seeds:
            phrase = " ".join(template.words[offset : offset + size])
            seed = {
                "template": template_id,
                "place": offset,
                "n_words": size,
                "phrase": phrase,
            }
            seeds.setdefault(template.words[offset], []).append(seed)
    seed_index = nested_literal(
        seeds,
        "map<string, array<struct<template: int, place: int, n_words: int, phrase: string>>>",
    )
    template_specs = nested_literal(
        [
            dict(
                zip(
                    ("place", "size", "length", "kind"), (*t.core, len(t.words), t.kind)
                )
            )
            for t in templates
        ],
        "array<struct<place: int, size: int, length: int, kind: string>>",
    )
    words = F.col("words")

    def find_candidates(pos: Column) -> Column:
        """Pack each seed match's start position and template ID into a long, as deduplicating structs is quadratic."""
        matches = F.filter(
            seed_index[words[pos]],
            lambda seed: _join_slice("words", pos, pos + seed.n_words, " ")
            == seed.phrase,
        )
        return F.transform(
            matches,
            lambda seed: F.shiftleft((pos - seed.place).cast("long"), 32)
            + seed.template,
        )

    def build_passage(candidate: Column) -> Column:
        start = F.shiftright(candidate, 32).cast("int")
        template_id = F.pmod(candidate, 1 << 32).cast("int")
        spec = template_specs[template_id]
        core_start = start + spec.place
        core_end = start + spec.place + spec["size"]
        end = start + spec["length"]
        after = F.substr(
            _join_slice("spans", core_end - 1, core_end + WORDS_AFTER, ""),
            F.length(F.get(words, core_end - 1)) + 1,
        )
        context = F.array(
            _join_slice("spans", core_start - WORDS_BEFORE, core_start, ""),
            _join_slice("words", core_start, core_end, " "),
            after,
        )
        classification = let(
            context,
            lambda texts: _classify_passage(spec.kind, texts[0], texts[1], texts[2]),
        )
        passage_text = _join_slice("words", start, end, " ")
        return _named_struct(
            template=template_id,
            first=start,
            last=end,
            at=core_start,
            stop=core_end,
            judged=classification,
            words=passage_text,
        )

    seed_starts = F.array_compact(
        F.transform(words, lambda word, pos: F.when(word.isin(*seeds), pos))
    )
    passages = F.transform(
        F.array_distinct(F.flatten(F.transform(seed_starts, find_candidates))),
        build_passage,
    )
    lowercased = F.replace(F.lower("text"), F.lit("licenc"), F.lit("licens"))
    normalized = let(
        lowercased,
        lambda text: F.when(
            text.rlike(build_prefilter_pattern(templates)),
            F.regexp_replace(text, NOISE_PATTERN, ""),
        ),
    )
    token_patterns = {
        "words": WORD_PATTERN,
        "spans": rf"(?:{WORD_PATTERN})[^\p{{L}}0-9]*+",
    }
    tokenized = files.withColumn("text", normalized).withColumns(
        {
            name: F.regexp_extract_all("text", F.lit(pattern), 0)
            for name, pattern in token_patterns.items()
        }
    )
    # Mentions only serve to suppress shorter names nested inside them, so single-word mentions can be dropped.
    relevant_passages = F.filter(
        passages, lambda p: (p.judged.stance != MENTIONS) | (p.stop - p.at > 1)
    )
    return tokenized.withColumn("passages", relevant_passages).drop(
        "text", *token_patterns
    )


def _named_struct(**fields: Column) -> Column:
    return F.struct(*(value.alias(name) for name, value in fields.items()))


def _join_slice(array_col: str, start: Column, stop: Column, separator: str) -> Column:
    """Join an array slice, skipping out-of-bounds indices. Inside a lambda, ``slice`` would copy the whole array."""
    return F.array_join(
        F.transform(F.sequence(start, stop - 1), lambda pos: F.get(array_col, pos)),
        separator,
    )


def _classify_passage(
    kind: Column, before: Column, core: Column, after: Column
) -> Column:
    """Return a passage's ``stance`` and ``reach``. A name is a grant if it is declared or is a standalone clause."""
    is_declared = before.rlike(DECLARATION_PATTERN)
    is_standalone = before.rlike(CLAUSE_START_PATTERN) & after.rlike(CLAUSE_END_PATTERN)
    is_label = after.rlike(LABEL_PATTERN) & (
        before.rlike(LINE_START_PATTERN) | core.startswith("spdx")
    )
    names_license = ~after.rlike(CROSS_REFERENCE_PATTERN) & (
        after.rlike(LICENSE_MENTION_PATTERN) | core.startswith("licensed")
    )
    is_prose = core.contains("under")
    is_license_statement = (
        F.when(
            kind == BARE_NAME,
            before.rlike(LIST_CONTEXT_PATTERN)
            & is_declared
            & ~after.rlike(VARIANT_PATTERN),
        )
        .when(
            kind == TELLING_NAME,
            (is_declared | before.rlike(GOVERNED_BY_PATTERN) | is_standalone)
            & ~after.rlike(VARIANT_PATTERN),
        )
        .when(kind == OPENING, F.when(is_prose, names_license).otherwise(is_label))
        .otherwise(True)
    )
    stance = (
        F.when(~is_license_statement, MENTIONS)
        .when(before.rlike(NEGATION_PATTERN), DENIES)
        .otherwise(GRANTS)
    )
    in_expression = after.rlike(NEXT_OPERAND_PATTERN) & before.rlike(
        r"license\W(?:identifier|expression).*\z"
    )
    n_operator_words = F.regexp_count(
        F.regexp_extract(after, NEXT_OPERAND_PATTERN, 0), F.lit(WORD_PATTERN)
    )
    max_distance = F.when(kind == OPENING, F.when(is_prose, 5).otherwise(0)).when(
        in_expression, n_operator_words
    )
    return _named_struct(stance=stance, reach=max_distance)
