"""Trigram inverted index, and translation of regular expressions into index queries.

Based on Cox, "Regular Expression Matching with a Trigram Index". The index is built on lowercased bytes
and queries use only ASCII, so one index supports both case-sensitive and case-insensitive patterns.
"""

from __future__ import annotations

import re
import warnings
from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from functools import reduce
from re import _parser as syntax

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    expr,
    lit,
    lower,
    map_from_entries,
    shiftright,
    struct,
    try_element_at,
)

# A subpattern that matches more strings than this is split or skipped, which only makes the query less selective.
_MAX_EXACT_STRINGS = 16
# Documents are indexed in overlapping chunks to keep each chunk's array of offsets small.
_CHUNK_BYTES = 8192


@dataclass(frozen=True)
class TrigramQuery:
    """An AND (if `needs_all`) or OR of trigrams and subqueries. An empty AND matches every document."""

    needs_all: bool
    terms: tuple[TrigramQuery | str, ...]

    def trigrams(self) -> set[str]:
        return set().union(
            *(
                {term} if isinstance(term, str) else term.trigrams()
                for term in self.terms
            )
        )


MATCH_ALL = TrigramQuery(True, ())


def _all_of(terms: Iterable[TrigramQuery | str]) -> TrigramQuery:
    return TrigramQuery(
        True, tuple(dict.fromkeys(term for term in terms if term != MATCH_ALL))
    )


def _any_of(terms: Iterable[TrigramQuery]) -> TrigramQuery:
    terms = tuple(dict.fromkeys(terms))
    return MATCH_ALL if MATCH_ALL in terms else TrigramQuery(False, terms)


def _as_query(known: set[str] | TrigramQuery) -> TrigramQuery:
    """Convert a subpattern's set of exact matches to a query. An existing query is returned unchanged."""
    if isinstance(known, TrigramQuery):
        return known
    return _any_of(
        _all_of(text[i : i + 3] for i in range(len(text) - 2)) for text in sorted(known)
    )


def _analyze_alternation(
    alternatives: list[set[str] | TrigramQuery],
) -> set[str] | TrigramQuery:
    if all(isinstance(alternative, set) for alternative in alternatives):
        exact_strings = set().union(*alternatives)
        if len(exact_strings) <= _MAX_EXACT_STRINGS:
            return exact_strings
    return _any_of(map(_as_query, alternatives))


def _analyze_element(opcode: object, value: object) -> set[str] | TrigramQuery:
    match opcode, value:
        case syntax.LITERAL, code if code < 128:
            return {chr(code).lower()}
        case syntax.RANGE, (low, high):
            return _analyze_alternation(
                [
                    _analyze_element(syntax.LITERAL, code)
                    for code in range(low, high + 1)
                ]
            )
        case syntax.IN, members:
            return _analyze_alternation(
                [_analyze_element(*member) for member in members]
            )
        case syntax.BRANCH, (_, branches):
            return _analyze_alternation(
                [_analyze_sequence(branch) for branch in branches]
            )
        case syntax.SUBPATTERN, (*_, subpattern):
            return _analyze_sequence(subpattern)
        case syntax.MAX_REPEAT | syntax.MIN_REPEAT, (0, 1, subpattern):
            return _analyze_alternation([{""}, _analyze_sequence(subpattern)])
        case syntax.MAX_REPEAT | syntax.MIN_REPEAT, (min_repeats, _, subpattern) if (
            min_repeats > 0
        ):
            return _as_query(_analyze_sequence(list(subpattern) * min(min_repeats, 3)))
        case syntax.AT | syntax.ASSERT | syntax.ASSERT_NOT, _:
            return {""}
    return MATCH_ALL


def _analyze_sequence(elements: Iterable[tuple]) -> set[str] | TrigramQuery:
    conjuncts, exact_strings = [], {""}
    for element in elements:
        match_info = _analyze_element(*element)
        if isinstance(match_info, TrigramQuery):
            conjuncts, exact_strings = [*conjuncts, exact_strings, match_info], {""}
        elif len(exact_strings) * len(match_info) > _MAX_EXACT_STRINGS:
            conjuncts, exact_strings = [*conjuncts, exact_strings], match_info
        else:
            exact_strings = {
                prefix + suffix for prefix in exact_strings for suffix in match_info
            }
    return (
        _all_of(map(_as_query, [*conjuncts, exact_strings]))
        if conjuncts
        else exact_strings
    )


def build_trigram_query(pattern: str) -> TrigramQuery:
    """Build a query that every document matching `pattern` satisfies, or `MATCH_ALL` if no trigram is required.

    The pattern is parsed using the regex syntax common to Java and Python. Also returns `MATCH_ALL`
    if Python's parser raises an error or a warning.
    """
    with warnings.catch_warnings():
        warnings.simplefilter("error")
        try:
            return _as_query(_analyze_sequence(syntax.parse(pattern.encode())))
        except (re.error, Warning):
            return MATCH_ALL


def build_index(docs: DataFrame) -> DataFrame:
    """Build a (trigram, page, postings) index from documents with an integer `entry` and a `text` column.

    A page covers 64 consecutive entries, and `postings` is a bitmap with one bit per entry, so a frequent
    trigram's postings are spread over many rows. The index can be persisted or searched directly, in which
    case only the queried trigrams are aggregated.
    """
    lowered = docs.select("entry", lower("text").cast("binary").alias("whole"))
    offsets = lowered.selectExpr(
        "*",
        f"explode(sequence(1, greatest(length(whole), 1), {_CHUNK_BYTES})) AS start",
    )
    chunks = offsets.selectExpr(
        "entry", f"substring(whole, start, {_CHUNK_BYTES + 2}) AS bytes"
    )
    trigrams = chunks.selectExpr(
        "entry", "bytes", "explode(sequence(1, greatest(length(bytes) - 2, 1))) AS at"
    )
    return trigrams.groupBy(
        expr("string(substring(bytes, at, 3))").alias("trigram"),
        shiftright("entry", 6).alias("page"),
    ).agg(expr("bit_or(shiftleft(1L, int(entry & 63)))").alias("postings"))


def _evaluate(query: TrigramQuery | str) -> Column:
    if isinstance(query, str):
        return coalesce(try_element_at("postings", lit(query)), lit(0))
    return reduce(
        lambda a, b: a.bitwiseAND(b) if query.needs_all else a.bitwiseOR(b),
        map(_evaluate, query.terms),
    )


def search_index(index: DataFrame, queries: Mapping[str, TrigramQuery]) -> DataFrame:
    """Return each `entry` that matches at least one query, with the matching query names in `satisfied`."""
    trigrams = sorted(set().union(*(query.trigrams() for query in queries.values())))
    postings = map_from_entries(collect_list(struct("trigram", "postings"))).alias(
        "postings"
    )
    pages = index.filter(col("trigram").isin(trigrams)).groupBy("page").agg(postings)
    bitmaps = [
        struct(lit(name).alias("name"), _evaluate(query).alias("bits"))
        for name, query in queries.items()
    ]
    bits = pages.select("page", array(*bitmaps).alias("answers")).selectExpr(
        "*", "explode(sequence(0, 63)) AS bit"
    )
    return bits.selectExpr(
        "shiftleft(page, 6) + bit AS entry",
        "filter(answers, answer -> getbit(answer.bits, bit) = 1).name AS satisfied",
    ).filter("size(satisfied) > 0")
