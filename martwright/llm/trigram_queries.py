"""Build queries for the trigrams a text must contain to match a regular expression.

Based on Cox, "Regular Expression Matching with a Trigram Index" (2012). Queries allow false
positives but no false negatives. They use lowercase ASCII trigrams, so they are case-insensitive.
"""

import re
import warnings
from collections.abc import Iterable
from dataclasses import dataclass
from re import _constants as syntax
from re import _parser

# A subpattern is expanded to exact strings only if it matches at most this many.
MAX_EXACT_STRINGS = 32
MAX_CHAR_CLASS_SIZE = 8


@dataclass(frozen=True)
class AllOf:
    parts: frozenset["Query"]


@dataclass(frozen=True)
class AnyOf:
    parts: frozenset["Query"]


Query = str | AllOf | AnyOf
MATCH_ALL = AllOf(frozenset())


def _parts(query: Query, query_type: type) -> frozenset[Query]:
    return query.parts if isinstance(query, query_type) else frozenset([query])


def all_of(queries: Iterable[Query]) -> Query:
    parts = {part for query in queries for part in _parts(query, AllOf)}
    return parts.pop() if len(parts) == 1 else AllOf(frozenset(parts))


def any_of(queries: Iterable[Query]) -> Query:
    """Combine queries with OR, dropping any clause whose terms are a strict superset of another's."""
    clauses = {
        _parts(part, AllOf) for query in queries for part in _parts(query, AnyOf)
    }
    parts = {
        all_of(clause)
        for clause in clauses
        if not any(other < clause for other in clauses)
    }
    return parts.pop() if len(parts) == 1 else AnyOf(frozenset(parts))


def trigrams_in(query: Query) -> set[str]:
    return (
        {query}
        if isinstance(query, str)
        else set().union(*map(trigrams_in, query.parts))
    )


def _build_strings_query(strings: set[str]) -> Query:
    return any_of(
        all_of(text[i : i + 3] for i in range(len(text) - 2)) for text in strings
    )


def _concat_string_sets(string_sets: Iterable[set[str] | None]) -> set[str] | None:
    strings = {""}
    for suffixes in string_sets:
        if suffixes is None or len(strings) * len(suffixes) > MAX_EXACT_STRINGS:
            return None
        strings = {prefix + suffix for prefix in strings for suffix in suffixes}
    return strings


def _union_string_sets(
    string_sets: list[set[str] | None], max_size: int = MAX_EXACT_STRINGS
) -> set[str] | None:
    strings = None if None in string_sets else set().union(*string_sets)
    return strings if strings and len(strings) <= max_size else None


def _enumerate_exact_strings(node: tuple) -> set[str] | None:
    """Return all strings a parsed regex node matches, or None unless they form a small ASCII set."""
    match node:
        case syntax.LITERAL, code if code < 128:
            return {chr(code).lower()}
        case syntax.RANGE, (low, high) if high < 128:
            return {chr(code).lower() for code in range(low, high + 1)}
        case syntax.IN, members:
            return _union_string_sets(
                [_enumerate_exact_strings(member) for member in members],
                MAX_CHAR_CLASS_SIZE,
            )
        case syntax.AT | syntax.ASSERT | syntax.ASSERT_NOT, _:
            return {""}
        case syntax.SUBPATTERN, (*_, inner):
            return _concat_string_sets(map(_enumerate_exact_strings, inner))
        case syntax.BRANCH, (_, branches):
            return _union_string_sets(
                [
                    _concat_string_sets(map(_enumerate_exact_strings, branch))
                    for branch in branches
                ]
            )
        case syntax.MAX_REPEAT | syntax.MIN_REPEAT, (
            min_repeats,
            max_repeats,
            inner,
        ) if (
            max_repeats <= MAX_EXACT_STRINGS
        ):
            inner_strings = _concat_string_sets(map(_enumerate_exact_strings, inner))
            return _union_string_sets(
                [
                    _concat_string_sets([inner_strings] * n)
                    for n in range(min_repeats, max_repeats + 1)
                ]
            )
    return None


def _build_inexact_query(node: tuple) -> Query:
    """Build the query for a node whose matches can't be enumerated."""
    match node:
        case syntax.SUBPATTERN, (*_, inner):
            return _build_sequence_query(inner)
        case syntax.BRANCH, (_, branches):
            return any_of(map(_build_sequence_query, branches))
        case syntax.MAX_REPEAT | syntax.MIN_REPEAT | syntax.POSSESSIVE_REPEAT, (
            min_repeats,
            _,
            inner,
        ):
            return _build_sequence_query(list(inner) * min(min_repeats, 3))
    return MATCH_ALL


def _build_sequence_query(nodes: Iterable[tuple]) -> Query:
    subqueries, exact_run = [], {""}
    for node in nodes:
        strings = _enumerate_exact_strings(node)
        if extended_run := _concat_string_sets([exact_run, strings]):
            exact_run = extended_run
        else:
            subqueries += [
                _build_strings_query(exact_run),
                MATCH_ALL if strings else _build_inexact_query(node),
            ]
            exact_run = strings or {""}
    return all_of([*subqueries, _build_strings_query(exact_run)])


def build_trigram_query(pattern: str) -> Query:
    """Build the trigram query for a regular expression.

    Return MATCH_ALL if no trigram is required, or if Python and Java parse the pattern differently.
    """
    if re.search(r"\\v|\[(?:\\.|[^\]\\])*\[", pattern):
        return MATCH_ALL
    try:
        with warnings.catch_warnings(action="error"):
            return _build_sequence_query(_parser.parse(pattern))
    except (re.error, FutureWarning):
        return MATCH_ALL
