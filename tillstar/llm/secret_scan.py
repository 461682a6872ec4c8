"""Finding credentials in documents.

A trigram index names the documents in which a rule can match, and the rule's regular expression is
run on those alone. A rule without mandatory trigrams is run on every document. Only built-in
functions are used.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_position,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    expr,
    inline,
    length,
    lit,
    posexplode,
    regexp_extract_all,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from tillstar.llm.trigrams import (
    MATCH_ALL,
    build_index,
    search_index,
    build_trigram_query,
)
from tillstar.operators.frames import optimizer_barrier, union_by_name
from tillstar.operators.joins import skew_join, join_null_safe
from tillstar.operators.sieve import sift
from tillstar.session import reliable_checkpoint


@dataclass(frozen=True)
class Rule:
    """The leftmost non-overlapping matches of `pattern` in which `group` has at least `min_chars` characters.

    The pattern must not match the empty string.
    """

    kind: str
    pattern: str
    group: int = 0
    min_chars: int = 1


# Assignments to a telling name, cloud access key ids, and long hexadecimal strings.
BASE_RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_chars=8,
    ),
    Rule("access", r"AKIA[A-Z0-9]{12,}"),
    Rule("hex", r"[0-9a-f]{32,}"),
)

# Credentials that can be told by their published format.
FORMAT_RULES = (
    Rule("private_key", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----"),
    Rule("github", r"\bgh[oprsu]_[A-Za-z0-9]{30,}"),
    Rule("slack", r"\bxox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("stripe", r"\b[rs]k_live_[A-Za-z0-9]{16,}"),
    Rule("google", r"\bAIza[A-Za-z0-9_-]{35}"),
    Rule("jwt", r"(?<![\w-])eyJ[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]{8,}"),
    Rule("bearer", r"(?i)\bauthorization: bearer [\w.~+/-]{16,}=*"),
    Rule("url_password", r"://[^\s:/@]{1,64}:[^\s/@]{4,128}@"),
)

RULES = BASE_RULES + FORMAT_RULES

_DOCUMENT_KEY = ["doc_id", "text_hash"]


def _match_lengths(rule: Rule, applies: Column) -> Column:
    """The lengths of a rule's matches, of their tested groups and of the gaps before them; null if none."""

    def lengths(pieces: Column, name: str) -> Column:
        return transform(pieces, lambda piece: length(piece)).alias(name)

    matches = arrays_zip(
        lengths(split("text", rule.pattern), "gap"),
        lengths(regexp_extract_all("text", lit(rule.pattern), 0), "chars"),
        lengths(regexp_extract_all("text", lit(rule.pattern), rule.group), "tested"),
    )
    found = struct(
        lit(rule.kind).alias("kind"),
        lit(rule.min_chars).alias("least"),
        matches.alias("matches"),
    )
    return when(applies & col("text").rlike(rule.pattern), found)


def _verify_candidates(docs: DataFrame, searches: list[Column]) -> DataFrame:
    searched = docs.select(*_DOCUMENT_KEY, inline(array(*searches)))
    return searched.filter("kind IS NOT NULL")


def _compute_spans(found: DataFrame) -> DataFrame:
    """Add up gaps and matches to positions. Repeated rows are folded first, so a window holds one text."""
    matches = found.distinct().select(
        *_DOCUMENT_KEY, "kind", "least", posexplode("matches").alias("number", "match")
    )
    end = F.sum(expr("match.gap + match.chars")).over(
        Window.partitionBy(*_DOCUMENT_KEY, "kind").orderBy("number")
    )
    placed = matches.withColumn("end", end).filter("match.tested >= least")
    return placed.selectExpr(
        *_DOCUMENT_KEY, "kind", "end - match.chars AS start", "end"
    )


def find_secrets(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """One row per document: doc_id and `spans`, a list of (kind, start, end).

    Positions count code points from 0, and `end` is exclusive. Spans are ordered by start and then as
    the rules are; those of different rules may overlap. Null and empty texts have none. Rows with a null
    or repeated id each get the spans of their own text. An empty table gives an empty result.
    """
    text_hash = xxhash64("text")
    docs = docs.select(
        "doc_id",
        "text",
        text_hash.alias("text_hash"),
        coalesce("doc_id", text_hash).alias("entry"),
    )
    queries = {
        rule.kind: query
        for rule in rules
        if (query := build_trigram_query(rule.pattern)) != MATCH_ALL
    }

    found = []
    if queries:
        candidates = reliable_checkpoint(search_index(build_index(docs), queries))
        fetched = skew_join(
            sift(docs, candidates.select("entry")).filter("maybe_wanted"),
            candidates,
            ["entry"],
        )
        indexed = [rule for rule in rules if rule.kind in queries]
        found.append(
            _verify_candidates(
                fetched,
                [
                    _match_lengths(rule, array_contains("satisfied", rule.kind))
                    for rule in indexed
                ],
            )
        )
    if unindexed := [rule for rule in rules if rule.kind not in queries]:
        found.append(
            _verify_candidates(
                docs, [_match_lengths(rule, lit(True)) for rule in unindexed]
            )
        )

    listed = array_position(lit([rule.kind for rule in rules]), col("kind"))
    ordered = sort_array(collect_list(struct("start", listed, "kind", "end")))
    spans = transform(
        ordered,
        lambda span: struct(
            *[span[name].alias(name) for name in ("kind", "start", "end")]
        ),
    )
    per_document = optimizer_barrier(
        _compute_spans(union_by_name(found))
        .groupBy(*_DOCUMENT_KEY)
        .agg(spans.alias("spans")),
        *_DOCUMENT_KEY,
    )
    reported = join_null_safe(
        docs.select(*_DOCUMENT_KEY), per_document, _DOCUMENT_KEY, "left"
    )
    return reported.select("doc_id", coalesce("spans", array()).alias("spans"))
