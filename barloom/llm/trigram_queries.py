"""Derive the trigrams that a text must contain to match a regular expression.

Based on Cox, "Regular Expression Matching with a Trigram Index" (2012). The analysis is conservative, allowing false
positives but never false negatives: unsupported constructs are treated as matching anything.
"""

import re
import warnings
from dataclasses import dataclass
from re import _parser as syntax

_MAX_STRINGS = 32
_MAX_CHAR_CLASS_SIZE = 6
# Syntax that Python and the JVM parse differently: nested and intersected character classes, some escapes and flags.
_JVM_INCOMPATIBLE_SYNTAX = re.compile(r"&&|\[(?:\\.|[^\]\\])*\[|\\[v0]|\(\?[a-z]*[ux]")


@dataclass(frozen=True)
class Query:
    """A boolean AND or OR over ``terms``, each of which is a lowercase trigram or a nested query."""

    needs_all: bool
    terms: frozenset["str | Query"]

    def trigrams(self) -> set[str]:
        """Return all trigrams referenced by the query."""
        return {
            gram
            for term in self.terms
            for gram in ([term] if isinstance(term, str) else term.trigrams())
        }


MATCH_ALL = Query(True, frozenset())


def build_trigram_query(pattern: str) -> Query:
    """Build a query that every text matching ``pattern`` satisfies, or ``MATCH_ALL`` if no trigram is required."""
    if _JVM_INCOMPATIBLE_SYNTAX.search(pattern):
        return MATCH_ALL
    try:
        with warnings.catch_warnings(action="ignore"):
            tree = syntax.parse(pattern)
    except re.error:
        return MATCH_ALL
    return _as_query(_analyze_sequence(tree))


def _all_of(queries: list[Query]) -> Query:
    terms = frozenset(
        term
        for query in queries
        for term in (query.terms if query.needs_all else [query])
    )
    return Query(True, terms)


def _any_of(queries: list[Query]) -> Query:
    branches = {_all_of([query]) for query in queries}
    minimal = [
        branch
        for branch in branches
        if not any(other.terms < branch.terms for other in branches)
    ]
    return minimal[0] if len(minimal) == 1 else Query(False, frozenset(minimal))


def _as_query(match_info: set[str] | Query) -> Query:
    """Convert a subpattern's analysis result, either a small set of exact matches or a query, to a query."""
    if isinstance(match_info, Query):
        return match_info
    return _any_of(
        [
            Query(True, frozenset(text[i : i + 3] for i in range(len(text) - 2)))
            for text in match_info
        ]
    )


def _analyze_sequence(nodes: syntax.SubPattern) -> set[str] | Query:
    conjuncts, strings = [], {""}
    for opcode, argument in nodes:
        match_info = _analyze_node(opcode, argument)
        if isinstance(match_info, Query):
            conjuncts += [_as_query(strings), match_info]
            strings = {""}
        elif len(strings) * len(match_info) > _MAX_STRINGS:
            conjuncts.append(_as_query(strings))
            strings = match_info
        else:
            strings = {prefix + suffix for prefix in strings for suffix in match_info}
    return _all_of([*conjuncts, _as_query(strings)]) if conjuncts else strings


def _analyze_node(opcode: int, argument) -> set[str] | Query:
    match opcode:
        case syntax.LITERAL if argument < 128:
            return {chr(argument).lower()}
        case syntax.IN if all(
            kind is syntax.LITERAL and code < 128 for kind, code in argument
        ):
            chars = {chr(code).lower() for _, code in argument}
            return chars if len(chars) <= _MAX_CHAR_CLASS_SIZE else MATCH_ALL
        case syntax.AT | syntax.ASSERT | syntax.ASSERT_NOT:
            return {""}
        case syntax.SUBPATTERN:
            return _analyze_sequence(argument[-1])
        case syntax.BRANCH:
            branches = [_analyze_sequence(branch) for branch in argument[1]]
            if all(isinstance(branch, set) for branch in branches):
                return set().union(*branches)
            return _any_of([_as_query(branch) for branch in branches])
        case syntax.MAX_REPEAT | syntax.MIN_REPEAT | syntax.POSSESSIVE_REPEAT:
            min_repeats, max_repeats, body = argument
            match_info = _analyze_sequence(body)
            if max_repeats == 1 and isinstance(match_info, set):
                return match_info if min_repeats else match_info | {""}
            return _as_query(match_info) if min_repeats else MATCH_ALL
    return MATCH_ALL
