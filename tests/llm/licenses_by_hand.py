"""Python reference license scan that tries every template at every word, with no prefilter, index or join."""

import math
from collections import Counter
from typing import NamedTuple

import regex

from barloom.llm import license_passages as rules
from barloom.llm.license_templates import PROPRIETARY, TEMPLATES, UNRECOGNISED

PARSED_TEMPLATES = [rules.Template.of(*template) for template in TEMPLATES]


class Match(NamedTuple):
    rank: tuple
    license: str
    cosine: float
    span: range
    core: range
    stance: str
    reach: int | None


def terms(words):
    return Counter([*words, *zip(words, words[1:])])


DOCUMENT_FREQUENCIES = Counter(
    term for template in PARSED_TEMPLATES for term in terms(template.words)
)


def compute_tfidf(words):
    def idf(term):
        return 1 + math.log(
            (1 + len(PARSED_TEMPLATES)) / (1 + DOCUMENT_FREQUENCIES[term])
        ) / (1 if DOCUMENT_FREQUENCIES[term] else 2)

    return {
        term: (1 + math.log(count)) * idf(term) for term, count in terms(words).items()
    }


def judged(template, prefix, suffix):
    in_prefix = lambda pattern: regex.search(pattern, prefix)
    in_suffix = lambda pattern: regex.search(pattern, suffix)
    is_declaration, max_gap = True, None
    if template.kind == rules.OPENING and "under" in template.words:
        is_declaration = not in_suffix(rules.CROSS_REFERENCE_PATTERN) and (
            in_suffix(rules.LICENSE_MENTION_PATTERN) or "licensed" in template.words
        )
        max_gap = 5
    elif template.kind == rules.OPENING:
        is_declaration = in_suffix(rules.LABEL_PATTERN) and (
            in_prefix(rules.LINE_START_PATTERN) or "spdx" in template.words
        )
        max_gap = 0
    elif template.kind == rules.BARE_NAME:
        is_declaration = (
            in_prefix(rules.DECLARATION_PATTERN)
            and in_prefix(rules.LIST_CONTEXT_PATTERN)
            and not in_suffix(rules.VARIANT_PATTERN)
        )
    elif template.kind == rules.TELLING_NAME:
        is_standalone = in_prefix(rules.CLAUSE_START_PATTERN) and in_suffix(
            rules.CLAUSE_END_PATTERN
        )
        is_declaration = (
            is_standalone
            or in_prefix(rules.DECLARATION_PATTERN)
            or in_prefix(rules.GOVERNED_BY_PATTERN)
        ) and not in_suffix(rules.VARIANT_PATTERN)
    if (
        max_gap is None
        and (operator := in_suffix(rules.NEXT_OPERAND_PATTERN))
        and "license-identifier" in prefix.split("\n")[-1]
    ):
        max_gap = len(regex.findall(rules.WORD_PATTERN, operator[0]))
    return (
        rules.MENTIONS
        if not is_declaration
        else rules.DENIES if in_prefix(rules.NEGATION_PATTERN) else rules.GRANTS
    ), max_gap


def find_matches(text):
    normalized = regex.sub(
        rules.NOISE_PATTERN, "", text.lower().replace("licenc", "licens")
    )
    tokens = list(regex.finditer(rules.WORD_PATTERN, normalized))
    words = [token[0] for token in tokens]
    starts = [token.start() for token in tokens] + [len(normalized)] * 99
    for template_idx, template in enumerate(PARSED_TEMPLATES):
        [(offset, size)] = template.seeds
        for pos in (
            i
            for i in range(len(words))
            if words[i : i + size] == template.words[offset : offset + size]
        ):
            span = range(pos - offset, pos - offset + len(template.words))
            span_vec, ref_vec = compute_tfidf(
                words[max(span.start, 0) : span.stop]
            ), compute_tfidf(template.words)
            score = sum(
                value * span_vec.get(term, 0) for term, value in ref_vec.items()
            ) / math.hypot(*ref_vec.values())
            cosine = score / math.hypot(*span_vec.values())
            if cosine >= 0.6 and all(
                term in span_vec
                for phrase in template.requires
                for term in terms(phrase.split())
            ):
                prefix = normalized[
                    starts[max(pos - rules.WORDS_BEFORE, 0)] : starts[pos]
                ]
                suffix = normalized[
                    tokens[pos + size - 1].end() : starts[
                        pos + size + rules.WORDS_AFTER
                    ]
                ]
                rank = (
                    template.license != UNRECOGNISED,
                    round(score, 9),
                    -template_idx,
                    -pos,
                )
                classification = judged(template, prefix, suffix)
                yield Match(
                    rank,
                    template.license,
                    cosine,
                    span,
                    range(pos, pos + size),
                    *classification,
                )


def detect_licenses(text):
    def suppresses(other, match):
        covered = (
            other.span
            if other.cosine >= 0.9 or match.license == UNRECOGNISED
            else other.core
        )
        return other.rank > match.rank and set(covered) & set(match.core)

    matches = [
        m
        for m in find_matches(text)
        if (m.license, m.stance) != (UNRECOGNISED, rules.MENTIONS)
    ]
    accepted = [
        m
        for m in matches
        if m.stance != rules.MENTIONS
        and not any(suppresses(other, m) for other in matches)
    ]
    accepted.sort(key=lambda m: m.core.start)
    for match, next_match in zip(accepted, [*accepted[1:], None]):
        if match.stance == rules.DENIES:
            yield 1, UNRECOGNISED, None
            continue
        if match.license != UNRECOGNISED:
            yield 2 * (match.license == PROPRIETARY), match.license, match.cosine
        next_is_known = next_match and next_match.license != UNRECOGNISED
        if match.reach is not None and not (
            next_is_known and next_match.core.start <= match.core.stop + match.reach
        ):
            yield 0, UNRECOGNISED, None


def scan_files(files):
    by_path = {
        path: [*detect_licenses(text), *[(3, UNRECOGNISED, None)] * ("LICENSE" in path)]
        for path, text in files
    }
    for path, findings in by_path.items():
        directory, source_dir = path, None
        while not findings and directory:
            source_dir = directory = directory.rpartition("/")[0]
            license_files = [
                other
                for other in by_path
                if "LICENSE" in other and other.rpartition("/")[0] == directory
            ]
            findings = [
                finding for other in license_files for finding in by_path[other]
            ]
        best = [
            finding
            for finding in findings
            if finding[0] == min(tier for tier, _, _ in findings)
        ]
        max_cosines = {
            name: max(finding[2] or 0 for finding in best if finding[1] == name)
            for _, name, _ in best
        }
        min_cosine = min(filter(None, max_cosines.values()), default=None)
        yield path, " AND ".join(sorted(max_cosines)) or None, min_cosine, (
            source_dir if findings else None
        )
